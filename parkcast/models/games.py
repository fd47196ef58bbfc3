"""Models of weather and park effects on games. `games` comes from `join_deduplicated_weather`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    hypot,
    inline,
    isnotnull,
    least,
    lit,
    nvl2,
    struct,
    translate,
    year,
)

from parkcast.functions.outcomes import OUTCOMES
from parkcast.functions.wind import OUT_TO_CENTER_BEARING, wind_component
from parkcast.models import effects, least_squares
from parkcast.models.generalized import GeneralizedModel
from parkcast.operators.groups import join_aggregated
from parkcast.operators.weather import daily_fahrenheit
from parkcast.schemas import SIDES

HIGH_SCORING_RUNS = 10
DURATION_FACTORS = [
    "season",
    "site_id",
    "visiting_team",
    "game_number",
    "day_night",
    "rain",
    "wind",
]


def out_wind(speed_col: str = "wind_mph", bearing_col: str = "bearing") -> Column:
    """Return the wind component blowing towards center field."""
    return wind_component(col(speed_col), col(bearing_col), OUT_TO_CENTER_BEARING)


def latest_season(games: DataFrame) -> int | None:
    """Return the year of the most recent game."""
    return games.agg(year(F.max("date"))).first()[0]


def hold_out_latest_season(games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split games into training and test sets, using the latest season as the test set."""
    is_holdout = year("date") == lit(latest_season(games))
    return games.filter(~is_holdout), games.filter(is_holdout)


def fit_outcome_regressions(games: DataFrame) -> DataFrame:
    """Regress each outcome on temperature (F), outward wind (mph) and precipitation (mm)."""
    features = {
        "per_temp_f": "temp_f",
        "per_out_wind": "out_wind",
        "per_precipitation": "precipitation_sum",
    }
    train_df = (
        games.withColumn("out_wind", out_wind())
        .select(
            *features.values(),
            *(col(column).alias(name) for name, column in OUTCOMES.items()),
        )
        .unpivot(list(features.values()), list(OUTCOMES), "outcome", "value")
    )
    # Add a placeholder row per outcome so each appears in the result even when there are no games.
    placeholders = games.sparkSession.range(1).select(
        explode(lit(list(OUTCOMES))).alias("outcome")
    )
    train_df = train_df.unionByName(placeholders, allowMissingColumns=True)
    fits = least_squares.fit(train_df, ["outcome"], features, "value")
    return fits.withColumnRenamed("cases", "games")


def fit_park_wind_regressions(games: DataFrame, min_games: int = 30) -> DataFrame:
    """Regress home runs on temperature and wind components for each park with enough games."""
    speed = col("wind_mph")
    bearing = col("bearing")
    wind = {
        "north": wind_component(speed, bearing, 0),
        "east": wind_component(speed, bearing, 90),
    }
    features = {f"per_{name}": name for name in ("temp_f", *wind)}
    return (
        least_squares.fit(
            games.withColumns(wind), ["site_id"], features, "total_home_runs"
        )
        .filter(col("cases") >= min_games)
        .withColumnRenamed("cases", "games")
        .withColumn("wind_effect", hypot("per_north", "per_east"))
        .drop("rmse")
    )


def home_run_model(games: DataFrame) -> GeneralizedModel:
    """Fit a Poisson regression of home runs per game on the daily `high` and `out_wind`."""
    high = daily_fahrenheit(col("temperature_2m_max"))
    train_df = games.filter("total_home_runs >= 0").withColumns(
        {"high": high, "out_wind": out_wind()}
    )
    return GeneralizedModel.fit(
        train_df, ["high", "out_wind"], "total_home_runs", "poisson"
    )


def with_expected_home_runs(forecasts: DataFrame, model: GeneralizedModel) -> DataFrame:
    """Add `expected_home_runs` to each forecast using a fitted `home_run_model`."""
    features = {
        "high": col("high_temperature_f"),
        "out_wind": out_wind("wind_speed_mph", "wind_direction_degrees"),
    }
    predictions = forecasts.withColumns(features).withColumn(
        "expected_home_runs", model.prediction()
    )
    return predictions.drop(*features)


def prepare_scoring_features(games: DataFrame) -> DataFrame:
    """Return games with `temp_f`, `out_wind` and a `high_scoring` label, dropping any with nulls."""
    return games.select(
        "game_id",
        "date",
        "temp_f",
        out_wind().alias("out_wind"),
        (col("total_runs") >= HIGH_SCORING_RUNS).alias("high_scoring"),
    ).dropna()


def high_scoring_model(train_df: DataFrame) -> GeneralizedModel:
    """Fit a logistic regression for `high_scoring` on the output of `prepare_scoring_features`."""
    return GeneralizedModel.fit(
        train_df, ["temp_f", "out_wind"], "high_scoring", "binomial"
    )


def prepare_duration_features(games: DataFrame) -> DataFrame:
    """Return `actual_minutes` and the `DURATION_FACTORS` for games with a recorded duration.

    All factors are known before the game starts.
    """
    return games.filter("game_time_minutes IS NOT NULL").select(
        "game_id",
        "date",
        col("game_time_minutes").alias("actual_minutes"),
        year("date").alias("season"),
        "site_id",
        "visiting_team",
        "game_number",
        translate("day_night", "dn", "DN").alias("day_night"),
        least(ceil(col("precipitation_hours") / 2), lit(6)).alias("rain"),
        floor(out_wind() / 6).alias("wind"),
    )


def duration_model(train_df: DataFrame, penalty: float = 10) -> DataFrame:
    """Estimate the effect of each of the `DURATION_FACTORS` on game duration."""
    return effects.fit(
        train_df, DURATION_FACTORS, "actual_minutes", penalty, precision=1e-5
    )


def with_predicted_minutes(features_df: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_minutes` to upcoming games.

    Rule changes shift the duration of all games from a given season onward, so predictions use
    the effect of the latest season in the model.
    """
    max_season_df = model.filter("factor = 'season'").agg(
        F.max(col("level").try_cast("int"))
    )
    season_effect = effects.get_effect(model, "season", max_season_df.first()[0])
    other_factors = [factor for factor in DURATION_FACTORS if factor != "season"]
    predictions = effects.with_prediction(
        features_df, model, other_factors, "predicted_minutes"
    )
    return predictions.withColumn(
        "predicted_minutes", col("predicted_minutes") + season_effect
    )


def park_run_effects(games: DataFrame, penalty: float = 50) -> DataFrame:
    """Return each park's mean runs per game, both raw and adjusted for team strength."""
    valid_games = games.dropna(
        subset=[
            "site_id",
            *(f"{side}_{name}" for side in SIDES for name in ("team", "score")),
        ]
    )
    matchups = (
        struct(
            col(f"{side}_team").alias("batting"),
            col(f"{opponent}_team").alias("fielding"),
            col(f"{side}_score").alias("score"),
        )
        for side, opponent in zip(SIDES, reversed(SIDES))
    )
    team_scores = valid_games.select("site_id", inline(array(*matchups)))
    model = effects.fit(
        team_scores, ["site_id", "batting", "fielding"], "score", penalty
    )
    park_stats = team_scores.groupBy("site_id").agg(
        expr("count(*) div 2 AS games"), expr("2 * avg(score) AS raw_runs")
    )
    predictions = effects.with_prediction(
        park_stats, model, ["site_id"], "adjusted_runs"
    )
    return predictions.withColumn("adjusted_runs", 2 * col("adjusted_runs"))


def with_expected_mean_temperature(
    forecasts: DataFrame, days: DataFrame, min_days: int = 20
) -> DataFrame:
    """Add the daily mean temperature predicted from each forecast high.

    Uses a linear regression fitted to the park's own `weather_days`, falling back to a pooled fit
    across all parks if the park has too few days.
    """
    days = days.withColumn("high_f", daily_fahrenheit(col("temperature_2m_max")))
    pooled_fit = least_squares.fit(days, [], {"slope": "high_f"}, "temp_f")
    site_fits = least_squares.fit(days, ["site_id"], {"slope": "high_f"}, "temp_f")
    fit_struct = struct("cases", "intercept", "slope").alias("line")
    site_fits = site_fits.filter(
        (col("cases") >= min_days) & isnotnull("slope")
    ).select("site_id", fit_struct)
    return (
        join_aggregated(
            forecasts.filter("high_temperature_f IS NOT NULL"),
            site_fits,
            ["site_id"],
            "left",
        )
        .withColumn("model", nvl2("line", lit("site"), lit("pooled")))
        .withColumn("line", coalesce("line", pooled_fit.select(fit_struct).scalar()))
        .withColumns(
            {
                "training_days": col("line.cases"),
                "expected_mean_f": expr(
                    "line.intercept + line.slope * high_temperature_f"
                ),
            }
        )
        .drop("line")
    )
