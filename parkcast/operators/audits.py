"""Data quality checks for input records that were repaired, dropped or would bias the averages."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from parkcast.functions.delimited import CSV
from parkcast.functions.line_scores import is_valid_line_score, line_total
from parkcast.functions.times import loose_date
from parkcast.operators.games import GAME_KEY
from parkcast.operators.groups import join_aggregated
from parkcast.operators.weather import PARK_DAY_KEY
from parkcast.schemas import GAME_LOG_FIELDS, SIDES
from parkcast.sources.responses import (
    parse_archive,
    parse_observations,
    with_hours,
    with_periods,
)


def audit_log_files(
    lines: DataFrame, expected_fields: int = len(GAME_LOG_FIELDS)
) -> DataFrame:
    """Count the empty, complete, short, long and duplicate lines in each file.

    Duplicates are detected by SHA-256 digest to avoid shuffling the full lines.
    """
    field_count = col("fields")
    occurrences = col("count")

    def sum_if(condition: Column, amount: Column = occurrences) -> Column:
        return F.sum(when(condition, amount).otherwise(0))

    distinct_lines = lines.groupBy(
        "file_name",
        unhex(sha2("line", 256)),
        when(col("line") != "", CSV.field_count(col("line"))).alias("fields"),
    ).count()
    return distinct_lines.groupBy("file_name").agg(
        F.sum(occurrences).alias("line_count"),
        sum_if(field_count.isNull()).alias("empty_lines"),
        sum_if(field_count == expected_fields).alias("complete_records"),
        sum_if(field_count < expected_fields).alias("short_records"),
        sum_if(field_count > expected_fields).alias("long_records"),
        sum_if(
            field_count < expected_fields, occurrences * (expected_fields - field_count)
        ).alias("padded_fields"),
        sum_if(field_count.isNotNull(), occurrences - 1).alias("repeated_records"),
    )


def find_rule_violations(games: DataFrame) -> DataFrame:
    """Return one row per game and violated validation `rule`."""

    def check_either_side(predicate) -> Column:
        visiting, home = (
            predicate(
                *(
                    col(f"{side}_{name}")
                    for name in ("score", "home_runs", "line_score")
                )
            )
            for side in SIDES
        )
        return visiting | home

    rules = {
        "no_site": isnull("site_id"),
        "no_date": isnull("date"),
        "no_outcome": isnull("game_time_minutes")
        | check_either_side(
            lambda score, home_runs, line: score.isNull() | home_runs.isNull()
        ),
        "home_runs": check_either_side(
            lambda score, home_runs, line: home_runs > score
        ),
        "line_form": check_either_side(
            lambda score, home_runs, line: ~is_valid_line_score(line)
        ),
        "line_sum": check_either_side(
            lambda score, home_runs, line: line_total(line) != score
        ),
    }
    violated_rules = array(
        *(when(is_violated, rule) for rule, is_violated in rules.items())
    )
    violations = games.select(
        "game_id", explode(violated_rules).alias("rule"), "site_id"
    )

    duplicate_keys = (
        games.groupBy(GAME_KEY)
        .agg(F.min("game_id").alias("first_id"), count("*").alias("loads"))
        .filter("loads > 1")
    )
    duplicates = join_aggregated(games, duplicate_keys, GAME_KEY).filter(
        "game_id > first_id"
    )
    return violations.filter("rule IS NOT NULL").unionByName(
        duplicates.select("game_id", lit("repeat").alias("rule"), "site_id")
    )


def join_coverage(games: DataFrame, weather: DataFrame) -> DataFrame:
    """Count the games dropped and the extra rows produced by the weather join, per park.

    The result is derived from daily row counts, without running the join.
    """
    daily_counts = _counts_per_day(
        played=games.filter("site_id IS NOT NULL"), copies=weather
    )
    return daily_counts.groupBy("site_id").agg(
        expr("sum(played) AS games"),
        expr("sum(copies) AS weather_rows"),
        expr("sum(if(date IS NULL, played, 0)) AS undated_games"),
        expr("sum(if(copies > 0, played, 0)) AS games_with_weather"),
        expr(
            "sum(if(copies = 0 AND date IS NOT NULL, played, 0)) AS games_without_weather"
        ),
        expr("count_if(played = 0) AS idle_weather_days"),
        expr("sum(played * copies) AS joined_rows"),
        expr("sum(played * greatest(copies - 1, 0)) AS surplus_rows"),
    )


def find_schedule_mismatches(games: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return park days where the counts of distinct logged games and schedule rows differ."""
    daily_counts = _counts_per_day(
        logged_games=games.select("site_id", *GAME_KEY).distinct(),
        scheduled_games=schedule.withColumn("date", loose_date(col("date"))),
    )
    status = (
        when(col("scheduled_games") == 0, "not_scheduled")
        .when(col("logged_games") == 0, "not_logged")
        .otherwise("count_differs")
    )
    mismatches = daily_counts.dropna(subset=PARK_DAY_KEY).filter(
        "logged_games != scheduled_games"
    )
    return mismatches.withColumn("status", status)


def feed_health(
    observations: DataFrame, refreshes: DataFrame, archive: DataFrame
) -> DataFrame:
    """Count usable, empty and broken response bodies per feed and UTC fetch date."""

    def classify_response(feed: str, is_usable: Column, body_column: str) -> Column:
        return struct(
            lit(feed).alias("feed"),
            col("fetched_at").cast("date").alias("fetch_date"),
            when(is_usable, "usable")
            .when(col(body_column) != "", "broken")
            .otherwise("empty")
            .alias("state"),
        ).alias("verdict")

    is_valid = isnull("problem")
    forecast_statuses = array(
        classify_response("forecast", isnotnull("periods"), "forecast_body"),
        classify_response("hourly", isnotnull("hours"), "hourly_body"),
    )
    feed_statuses = [
        parse_observations(observations)
        .select("observation_id", classify_response("observation", is_valid, "body"))
        .select("observation_id", "verdict.*")
        .distinct()
        .drop("observation_id"),
        with_hours(with_periods(refreshes)).select(inline(forecast_statuses)),
        parse_archive(archive)
        .select(classify_response("archive", is_valid, "body"))
        .select("verdict.*"),
    ]
    counts = (
        count_if(col("state") == state).alias(f"{state}_bodies")
        for state in ("usable", "empty", "broken")
    )
    return (
        reduce(DataFrame.unionByName, feed_statuses)
        .groupBy("feed", "fetch_date")
        .agg(count("*").alias("responses"), *counts)
    )


def _counts_per_day(**tables: DataFrame) -> DataFrame:
    """Count each table's rows for every park and day present in any of the tables."""
    tagged_tables = (
        df.select(*PARK_DAY_KEY, lit(name).alias("origin"))
        for name, df in tables.items()
    )
    counts = (count_if(col("origin") == name).alias(name) for name in tables)
    return (
        reduce(DataFrame.unionByName, tagged_tables).groupBy(PARK_DAY_KEY).agg(*counts)
    )
