"""Parse and profile multiple CSV tables of unknown schema from a single DataFrame of lines.

*Records* are lines split into an array of `fields`; a file's first record is its header. Column
names and types for all tables are inferred in one pass. This metadata, `columns`, is also a
DataFrame, so profiling takes a fixed number of passes regardless of the number of tables.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    format_string,
    get,
    lit,
    md5,
    posexplode,
    posexplode_outer,
    regexp_extract,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from parkcast.errors import InputError
from parkcast.functions.delimited import CSV, UNBALANCED, field_value
from parkcast.functions.means import exact_mean
from parkcast.functions.rounding import half_even
from parkcast.operators import profile
from parkcast.operators.baselines import ALL_MONTHS, aggregate_overall_and_monthly
from parkcast.operators.columns import (
    clean_header,
    column_type,
    try_cast_text,
    compatible_types,
    with_column_evaluated_once,
)
from parkcast.operators.groups import join_aggregated, collect_ordered_list
from parkcast.operators.profile import TABLE_KEY
from parkcast.operators.roles import HUMIDITY_NAMES, ROLE_NAMES, match_rank
from parkcast.session import checkpoint

NUMBER_TYPES = ("bigint", "double")
TIME_TYPES = ("date", "timestamp")
_DATA_ROW_FILTER = "line_no > 1"


@dataclass(frozen=True)
class CsvTable:
    """A table's qualified name and a mapping of its cleaned column names to data types."""

    schema_name: str
    table_name: str
    types: Mapping[str, str]


def split_records(lines: DataFrame) -> DataFrame:
    """Parse comma-separated lines into records."""
    return to_records(lines, CSV.fields(col("line")), CSV.is_unbalanced(col("line")))


def to_records(lines: DataFrame, fields: Column, is_unbalanced: Column) -> DataFrame:
    """Add `fields`. Lines with unbalanced quotes are flagged in `problem` and keep their raw text."""
    error_columns = {
        "problem": when(is_unbalanced, UNBALANCED),
        "line": when(is_unbalanced, col("line")),
    }
    return with_column_evaluated_once(lines, "fields", fields).withColumns(
        error_columns
    )


def infer_columns(records: DataFrame) -> DataFrame:
    """Infer each table's column metadata (`index`, `column_name`, `data_type`) from all records.

    Raise `InputError` if files of the same table have different cleaned headers.
    """
    headers = records.filter(f"NOT {_DATA_ROW_FILTER}").select(
        *TABLE_KEY, clean_header(col("fields"))
    )
    if (
        mismatch := headers.distinct()
        .groupBy(TABLE_KEY)
        .count()
        .filter("count > 1")
        .first()
    ):
        raise InputError(
            f"The files of {mismatch.schema_name}.{mismatch.table_name} differ in header"
        )
    return checkpoint(_profile_columns(records))


def iter_table_schemas(columns: DataFrame) -> Iterator[CsvTable]:
    """Iterate over the schemas needed to create the tables, fetching one partition at a time."""
    schema_fields = collect_ordered_list("index", struct("column_name", "data_type"))
    tables = columns.groupBy(TABLE_KEY).agg(schema_fields).toLocalIterator()
    return (CsvTable(*name_parts, dict(types)) for *name_parts, types in tables)


def table_key(schema_name: Column, table_name: Column) -> Column:
    """Hash the schema and table names into a key that is safe to use as a directory name."""
    return md5(concat(md5(schema_name), table_name))


def to_typed_rows(records: DataFrame, table: CsvTable) -> DataFrame:
    """Select one table's data rows and apply its schema. `records` must have a `table_key`."""
    matches_table = col("table_key") == table_key(
        lit(table.schema_name), lit(table.table_name)
    )
    typed_columns = (
        try_cast_text(_value(index), data_type).alias(name)
        for index, (name, data_type) in enumerate(table.types.items())
    )
    return records.filter(matches_table).filter(_DATA_ROW_FILTER).select(*typed_columns)


def to_json_rows(records: DataFrame, columns: DataFrame) -> DataFrame:
    """Serialize the typed rows of all tables to a JSON `row` column in one pass."""

    def to_json_member(column: Column, index: Column) -> Column:
        text = _value(index)
        # Serialize a scalar by wrapping it in a single-element array and stripping the brackets.
        json_array = coalesce(
            *(
                when(
                    column["data_type"] == data_type,
                    to_json(array(try_cast_text(text, data_type))),
                )
                for data_type in ("string", "boolean", *NUMBER_TYPES, *TIME_TYPES)
            )
        )
        json_value = regexp_extract(json_array, r"(?s)^\[(.*)\]\z", 1)
        return format_string('"%s":%s', column["column_name"], json_value)

    schema_fields = collect_ordered_list(
        "index", struct("column_name", "data_type")
    ).alias("columns")
    joined = join_aggregated(
        records.filter(_DATA_ROW_FILTER),
        columns.groupBy(TABLE_KEY).agg(schema_fields),
        TABLE_KEY,
    )
    json_members = array_join(transform("columns", to_json_member), ",")
    return joined.select(*TABLE_KEY, format_string("{%s}", json_members).alias("row"))


def column_counts(rows: DataFrame) -> DataFrame:
    """Return the `row_count` and `non_null_count` for each column `index` of a loaded table."""
    non_null_counts = array(*map(count, rows.columns)).alias("values")
    return rows.agg(count("*").alias("row_count"), non_null_counts).select(
        "row_count", posexplode_outer("values").alias("index", "non_null_count")
    )


def extract_field_values(records: DataFrame, columns: DataFrame) -> DataFrame:
    """Extract each data value of the given columns as `raw_text`, with its column name and type."""
    return (
        records.filter(_DATA_ROW_FILTER)
        .join(columns, TABLE_KEY)
        .withColumn("raw_text", _value("index"))
        .select("file_name", "line_no", "column_name", "data_type", "raw_text")
    )


def parse_time_values(
    records: DataFrame, columns: DataFrame, types: Sequence[str] = TIME_TYPES
) -> DataFrame:
    """Parse all values in date and timestamp columns, keeping the raw text alongside."""
    data_type = col("data_type")
    text = col("raw_text")
    parsed_columns = {
        f"{time_type}_value": when(
            data_type == time_type, try_cast_text(text, time_type)
        )
        for time_type in types
    }
    raw_values = extract_field_values(records, columns.filter(data_type.isin(*types)))
    return raw_values.withColumns(parsed_columns).drop("data_type")


def build_inventory(lines: DataFrame) -> DataFrame:
    """Return each table's `row_count` and role column names. Only header lines are parsed."""
    if lines.isEmpty():
        raise InputError("There are no tables")
    roles = _resolve_role_columns(
        _profile_columns(split_records(lines.filter(f"NOT {_DATA_ROW_FILTER}")))
    )
    role_columns = (
        col(f"{role}.column_name").alias(f"{role}_column") for role in ROLE_NAMES
    )
    row_counts = lines.groupBy(TABLE_KEY).agg(
        count_if(expr(_DATA_ROW_FILTER)).alias("row_count")
    )
    return row_counts.join(roles.select(*TABLE_KEY, *role_columns), TABLE_KEY)


def summarize_tables(records: DataFrame, columns: DataFrame) -> DataFrame:
    """Compute `profile.summary` for every table, including empty ones."""
    roles = _resolve_role_columns(columns)
    summaries = profile.summary(_extract_role_values(records, roles), TABLE_KEY)
    precip_days = when(
        _role_has_type("precipitation", *NUMBER_TYPES), zeroifnull("precip_days")
    )
    return (
        roles.join(summaries, TABLE_KEY, "left")
        .withColumns(
            {"record_count": zeroifnull("record_count"), "precip_days": precip_days}
        )
        .select(summaries.columns)
    )


def humidity_baselines(records: DataFrame, columns: DataFrame) -> DataFrame:
    """Compute the overall and monthly row count and mean humidity for each table."""
    roles = _resolve_role_columns(columns)
    agg_exprs = [
        count("*").alias("record_count"),
        half_even(exact_mean(col("humidity"))).alias("humidity"),
    ]
    baselines = aggregate_overall_and_monthly(
        _extract_role_values(records, roles), agg_exprs, TABLE_KEY
    )
    return (
        roles.select(*TABLE_KEY, col("humidity.column_name").alias("humidity_column"))
        .join(baselines, TABLE_KEY, "left")
        .fillna({"month_number": ALL_MONTHS, "record_count": 0})
        .select(
            *TABLE_KEY, "month_number", "humidity_column", "record_count", "humidity"
        )
    )


def _profile_columns(records: DataFrame) -> DataFrame:
    field = col("field")
    is_data_row = expr(_DATA_ROW_FILTER)
    column_names = posexplode(clean_header(col("found.header"))).alias(
        "index", "column_name"
    )
    data_type = column_type(col("column_name"), get("found.fitting", "index"))
    return (
        records.select(
            *TABLE_KEY, "line_no", posexplode("fields").alias("index", "field")
        )
        # Group by the header text: aggregating it would force a sort-based aggregation of all fields.
        .groupBy(*TABLE_KEY, "index", when(~is_data_row, field).alias("header"))
        .agg(compatible_types(when(is_data_row, field_value(field))).alias("fitting"))
        .groupBy(*TABLE_KEY, "index")
        .agg(F.max("header").alias("header"), F.max("fitting").alias("fitting"))
        .filter("header IS NOT NULL")
        .groupBy(TABLE_KEY)
        .agg(collect_ordered_list("index", struct("header", "fitting")).alias("found"))
        .select("*", column_names)
        .select(*TABLE_KEY, "index", "column_name", data_type.alias("data_type"))
    )


def _resolve_role_columns(columns: DataFrame) -> DataFrame:
    """Return the best-matching column's `index`, name and type per table and role, or null."""
    ranks = {
        role: match_rank(col("column_name"), names)
        for role, names in ROLE_NAMES.items()
    }
    ranks["humidity"] = match_rank(col("column_name"), HUMIDITY_NAMES, partly=False)

    def select_best_match(rank: Column) -> Column:
        return F.min(
            when(rank.isNotNull(), struct(rank, "index", "column_name", "data_type"))
        )

    return columns.groupBy(TABLE_KEY).agg(
        *(select_best_match(rank).alias(role) for role, rank in ranks.items())
    )


def _extract_role_values(records: DataFrame, roles: DataFrame) -> DataFrame:
    """Extract role column values for all tables. Measures remain strings to allow exact sums."""
    date_candidates = (
        when(
            _role_has_type("date", time_type),
            try_cast_text(_value("date.index"), time_type).cast("date"),
        )
        for time_type in TIME_TYPES
    )
    measures = (
        when(_role_has_type(role, *NUMBER_TYPES), _value(f"{role}.index")).alias(role)
        for role in ("temperature", "wind", "precipitation", "humidity")
    )
    joined = join_aggregated(records.filter(_DATA_ROW_FILTER), roles, TABLE_KEY)
    return joined.select(
        *TABLE_KEY, coalesce(*date_candidates).alias("date"), *measures
    )


def _role_has_type(role: str, *types: str) -> Column:
    return col(f"{role}.data_type").isin(*types)


def _value(index: int | str | Column) -> Column:
    return field_value(get("fields", index))
