"""Data quality audits for game logs, loaded games and weather feeds."""

from pyspark.sql import DataFrame, SparkSession

from parkcast.operators import audits
from parkcast.operators.columns import accepted
from parkcast.sources.gamelogs import parse_games
from parkcast.sources.inputs import Inputs


def gamelog_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete, repaired, rejected and duplicate records in each game log file."""
    return audits.audit_log_files(Inputs(spark, data_dir).log_lines())


def game_record_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loaded games that would distort the averages, with their rule violations."""
    return audits.find_rule_violations(Inputs(spark, data_dir).games())


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weather join's unmatched games and fan-out from duplicates, per park."""
    inputs = Inputs(spark, data_dir)
    return audits.join_coverage(inputs.games(), inputs.weather())


def schedule_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates on which a park's schedule does not match the game logs."""
    inputs = Inputs(spark, data_dir)
    logged_games = accepted(parse_games(inputs.log_lines(), inputs.parks()))
    return audits.find_schedule_mismatches(logged_games, inputs.schedule())


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable, empty and invalid responses per feed and day."""
    inputs = Inputs(spark, data_dir)
    return audits.feed_health(
        inputs.observations(), inputs.refreshes(), inputs.archive()
    )
