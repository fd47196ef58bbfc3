"""Train, persist and apply game and weather models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, expr, log

from parkcast.models import effects, regimes
from parkcast.models import games as models
from parkcast.operators.similarity import is_complete
from parkcast.operators.weather import CONDITION_COLUMNS, PARK_DAY_KEY, weather_days
from parkcast.plans.analysis import played_games
from parkcast.session import checkpoint
from parkcast.sinks.workspace import Workspace
from parkcast.sources.inputs import Inputs

# Keeps the log loss finite when a model assigns zero probability to the true label.
_MIN_PROBABILITY = 1e-15


def outcome_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress runs, home runs and game duration on temperature, outward wind and rain."""
    return models.fit_outcome_regressions(played_games(Inputs(spark, data_dir)))


def park_wind_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the wind direction that favours home runs at each park, and its effect size."""
    return models.fit_park_wind_regressions(played_games(Inputs(spark, data_dir)))


def park_run_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each park's effect on scoring, controlling for team strength."""
    return models.park_run_effects(Inputs(spark, data_dir).games())


def high_to_mean_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the park's daily mean temperature from each forecast high."""
    inputs = Inputs(spark, data_dir)
    predictions = models.with_expected_mean_temperature(
        inputs.targets(), weather_days(inputs.weather())
    )
    return predictions.select(
        "target_id", "site_id", "model", "training_days", "expected_mean_f"
    )


def home_run_forecast_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit home runs per game on high temperature and wind, and score each complete forecast."""
    inputs = Inputs(spark, data_dir)
    model = models.home_run_model(played_games(inputs))
    Workspace(spark, out_dir).table("home_run_model").replace(model.to_table(spark))
    predictions = models.with_expected_home_runs(
        inputs.targets().filter(is_complete()), model
    )
    return predictions.select("target_id", "expected_home_runs")


def high_scoring_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a weather-based classifier for ten-run games, and score the held-out latest season."""
    workspace = Workspace(spark, out_dir)
    features = checkpoint(
        models.prepare_scoring_features(played_games(Inputs(spark, data_dir)))
    )
    training, test = models.hold_out_latest_season(features)
    model = models.high_scoring_model(training)
    workspace.table("high_scoring_model").replace(model.to_table(spark))

    scored = test.select(
        "game_id", "high_scoring", model.prediction().alias("probability")
    )
    likelihood = (
        expr("if(high_scoring, probability, 1 - probability)") + _MIN_PROBABILITY
    )
    workspace.report("high_scoring_model").replace(
        scored.agg(
            count("*").alias("test_games"), avg(-log(likelihood)).alias("log_loss")
        )
    )
    return scored


def game_duration_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict game duration from pre-game features for the held-out latest season."""
    workspace = Workspace(spark, out_dir)
    features = checkpoint(
        models.prepare_duration_features(played_games(Inputs(spark, data_dir)))
    )
    training, test = models.hold_out_latest_season(features)
    model = workspace.table("duration_model").replace(models.duration_model(training))

    predictions = models.with_predicted_minutes(test, model)
    scored = checkpoint(
        predictions.select("game_id", "actual_minutes", "predicted_minutes")
    )
    average_minutes = effects.get_effect(model, effects.MEAN)
    workspace.report("duration_model").replace(
        scored.withColumn("average_minutes", average_minutes).selectExpr(
            "count(*) AS test_games",
            "avg(abs(predicted_minutes - actual_minutes)) AS model_error",
            "avg(abs(average_minutes - actual_minutes)) AS average_error",
        )
    )
    return scored


def weather_regimes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster game days across all parks into eight temperature and wind regimes."""
    assignments = regimes.assign(weather_days(Inputs(spark, data_dir).weather()))
    Workspace(spark, out_dir).table("weather_regimes").replace(
        regimes.summarize_regimes(assignments)
    )
    return assignments.select(*PARK_DAY_KEY, *CONDITION_COLUMNS, "regime")
