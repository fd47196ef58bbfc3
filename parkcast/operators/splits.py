"""Aggregate game outcomes by weather conditions, counting each game once.

`days` is the output of `games.game_days`, and `games` of `games.join_deduplicated_weather`.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    first,
    floor,
    inline,
    isnotnull,
    least,
    lit,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    when,
    year,
)

from parkcast.functions import outcomes
from parkcast.functions.conditions import COOL_F, WARM_F, code_description
from parkcast.functions.line_scores import parse_inning_runs
from parkcast.functions.wind import field_flow, field_sector
from parkcast.schemas import BATTING_ORDER, SIDES

FACTORS = ("temp_f", "wind_mph", "precipitation_sum")
EXTRA_INNINGS = 10


def aggregate_by_field_wind(days: DataFrame) -> DataFrame:
    """Compute mean outcomes per park and field-relative wind direction."""
    group_cols = ["site_id", "field_wind"]
    return (
        days.filter("bearing IS NOT NULL")
        .withColumn("field_wind", field_sector(col("bearing")))
        .groupBy(group_cols)
        .agg(*outcomes.sum_totals())
        .select(*group_cols, "games", *outcomes.means())
    )


def aggregate_by_oriented_field_wind(
    daily_totals: DataFrame, field_winds: DataFrame
) -> DataFrame:
    """Compute mean outcomes like `aggregate_by_field_wind`, accounting for park orientation.

    Takes the outputs of `games.aggregate_daily_totals` and `weather.with_field_wind`.
    """
    group_cols = ["site_id", "field_wind", "center_field_bearing", "oriented"]
    return (
        daily_totals.join(
            field_winds.select(*group_cols, "date").dropna().distinct(),
            ["site_id", "date"],
        )
        .groupBy(group_cols)
        .agg(*outcomes.sum_totals())
        .select(*group_cols, "games", *outcomes.means())
    )


def aggregate_by_condition(games: DataFrame) -> DataFrame:
    """Compute mean runs, game duration and attendance per weather description."""
    return games.groupBy(
        code_description(col("weather_code")).alias("description")
    ).agg(
        count("*").alias("games"),
        avg("total_runs").alias("runs"),
        avg("game_time_minutes").alias("game_time_minutes"),
        avg("attendance").alias("attendance"),
    )


def build_weather_cube(games: DataFrame) -> DataFrame:
    """Build a cube of mean outcomes over four dimensions, labelling subtotals 'all'.

    Games are pre-aggregated at the finest grain before being expanded into the 16 grouping sets.
    """
    day_night = col("day_night")
    dimensions = {
        "temp_band": (floor(col("temp_f") / 10) * 10).cast("string"),
        "wind_band": (floor(col("wind_mph") / 5) * 5).cast("string"),
        "rain": when(col("precipitation_sum") > 0, "wet").when(
            isnotnull("precipitation_sum"), "dry"
        ),
        "day_night": when(day_night.isin("D", "d"), "D").when(
            day_night.isin("N", "n"), "N"
        ),
    }
    group_cols = list(dimensions)
    return (
        games.withColumns(dimensions)
        .fillna("unknown", group_cols)
        .groupBy(group_cols)
        .agg(*outcomes.total_aggregates())
        .cube(*group_cols)
        .agg(*outcomes.sum_totals())
        .fillna("all", group_cols)
        .select(*group_cols, "games", *outcomes.means())
    )


def compute_correlations(games: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per park, weather factor and outcome.

    The correlation is null if there are fewer than three games or either variable is constant.
    """
    variable_pairs = (
        struct(
            lit(factor).alias("factor"),
            lit(outcome).alias("outcome"),
            when(isnotnull(column), col(factor)).alias("x"),
            when(isnotnull(factor), col(column)).alias("y"),
        )
        for factor, (outcome, column) in product(FACTORS, outcomes.OUTCOMES.items())
    )
    is_defined = (
        (count("x") >= 3) & (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    )
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    return (
        games.select("site_id", inline(array(*variable_pairs)))
        .groupBy("site_id", "factor", "outcome")
        .agg(count("x").alias("games"), when(is_defined, pearson).alias("correlation"))
    )


def compute_season_trends(games: DataFrame) -> DataFrame:
    """Compute means per park and season, with year-over-year changes in runs and duration."""
    prior_year_window = (
        Window.partitionBy("site_id").orderBy("season").rangeBetween(-1, -1)
    )

    def yoy_change(col_name: str) -> Column:
        return col(col_name) - first(col_name).over(prior_year_window)

    return (
        games.groupBy("site_id", year("date").alias("season"))
        .agg(
            count("*").alias("games"),
            avg("total_runs").alias("runs"),
            avg("game_time_minutes").alias("game_time_minutes"),
            avg("temp_f").alias("temp_f"),
        )
        .withColumns(
            {
                "runs_change": yoy_change("runs"),
                "minutes_change": yoy_change("game_time_minutes"),
            }
        )
    )


def aggregate_innings_by_wind(games: DataFrame) -> DataFrame:
    """Aggregate scoring by inning and wind (in, out or cross). Extra innings count as inning 10."""
    line_scores = explode(array(*(f"{side}_line_score" for side in SIDES)))
    return (
        games.filter("bearing IS NOT NULL")
        .select(
            field_flow(col("bearing")).alias("wind"), line_scores.alias("line_score")
        )
        .select(
            "wind",
            posexplode(parse_inning_runs(col("line_score"))).alias("index", "runs"),
        )
        .filter("runs IS NOT NULL")
        .groupBy("wind", least(col("index") + 1, lit(EXTRA_INNINGS)).alias("inning"))
        .agg(
            count("*").alias("half_innings"),
            count_if(col("runs") > 0).alias("scoring_half_innings"),
            F.sum("runs").try_cast("bigint").alias("runs"),
        )
    )


def compute_starter_splits(games: DataFrame) -> DataFrame:
    """Aggregate team results per starting player, role and temperature band."""

    def build_lineup(side: str, opponent: str, role: str, id_cols: list[str]) -> Column:
        return struct(
            lit(role).alias("role"),
            array_distinct(array(*id_cols)).alias("ids"),
            col(f"{side}_score").alias("runs_for"),
            col(f"{opponent}_score").alias("runs_against"),
        )

    lineups = []
    for side, opponent in zip(SIDES, reversed(SIDES)):
        batter_cols = [f"{side}_starting_player_{slot}_id" for slot in BATTING_ORDER]
        lineups.append(build_lineup(side, opponent, "batter", batter_cols))
        lineups.append(
            build_lineup(side, opponent, "pitcher", [f"{side}_starting_pitcher_id"])
        )
    temperature = col("temp_f")
    band = (
        when(temperature < COOL_F, "cold")
        .when(temperature > WARM_F, "hot")
        .otherwise("mild")
    )
    return (
        games.dropna(subset=["temp_f", "home_score", "visiting_score"])
        .select(band.alias("band"), inline(array(*lineups)))
        .withColumn("player_id", explode("ids"))
        .filter("player_id IS NOT NULL")
        .groupBy("player_id", "role", "band")
        .agg(
            count("*").alias("starts"),
            count_if(col("runs_for") > col("runs_against")).alias("wins"),
            avg("runs_for").alias("runs_for"),
            avg("runs_against").alias("runs_against"),
        )
    )
