"""Parse headerless game logs, which have one 161-field CSV record per line."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_csv, isnull, when

from parkcast.functions.delimited import CSV, UNBALANCED
from parkcast.operators.columns import try_cast_text, with_column_evaluated_once
from parkcast.operators.groups import join_aggregated
from parkcast.schemas import GAME_LOG_FIELDS, to_ddl
from parkcast.sources.text_files import CSV_OPTIONS


def repair_ragged_rows(
    lines: DataFrame, field_names: Iterable[str] = GAME_LOG_FIELDS
) -> DataFrame:
    """Parse non-empty CSV lines into named string columns.

    Short records are padded with nulls. Records with too many fields or unbalanced quotes can't be
    mapped to the schema, so their fields are null, `problem` is set and the raw `line` is retained.
    """
    fields = dict.fromkeys(field_names, "string")
    line = col("line")
    has_extra_fields = CSV.field_count(line) > len(fields)
    problem = when(CSV.is_unbalanced(line), UNBALANCED).when(
        has_extra_fields, "too many fields"
    )
    records = with_column_evaluated_once(lines.filter("line != ''"), "problem", problem)
    valid_line = when(isnull("problem"), col("line"))
    records = with_column_evaluated_once(
        records, "record", from_csv(valid_line, to_ddl(fields), CSV_OPTIONS)
    )
    return records.selectExpr(
        "file_name",
        "line_no",
        "record.*",
        "problem",
        "nvl2(problem, line, NULL) AS line",
    )


def parse_games(lines: DataFrame, parks: DataFrame) -> DataFrame:
    """Parse lines into typed game records with their park's `site_id`. Failed casts yield null."""
    records = repair_ragged_rows(lines)
    games = records.withColumns(
        {
            name: try_cast_text(records[name], data_type)
            for name, data_type in GAME_LOG_FIELDS.items()
            if data_type != "string"
        }
    )
    return with_sites(games, parks)


def with_sites(games: DataFrame, parks: DataFrame) -> DataFrame:
    """Join `site_id` onto game records by `park_id`, using the lowest if several sites match."""
    sites = parks.groupBy("park_id").agg(F.min("site_id").alias("site_id"))
    return join_aggregated(games, sites, ["park_id"], "left").select(
        "file_name", "line_no", "site_id", *GAME_LOG_FIELDS, "problem", "line"
    )
