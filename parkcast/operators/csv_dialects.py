"""Detect each CSV file's delimiter, quote character and date order from all of its lines."""

import re
from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    every,
    get,
    greatest,
    inline,
    lit,
    map_from_entries,
    posexplode,
    regexp_replace,
    rtrim,
    size,
    some,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from parkcast.functions.delimited import Dialect, field_value
from parkcast.functions.times import loose_date, loose_timestamp
from parkcast.operators import csv_tables
from parkcast.operators.groups import join_aggregated, top_n_per_key
from parkcast.operators.profile import TABLE_KEY
from parkcast.session import checkpoint

# Dialects and date orders are listed by preference, which breaks ties when the data is ambiguous.
DIALECTS = [Dialect(*pair) for pair in product(",;\t|", "\"'")]
DATE_ORDERS = {
    "year-month-day": r"(?<year>\d{4})(?<mark>[/.-])(?<month>\d\d?)\k<mark>(?<day>\d\d?)",
    "month-day-year": r"(?<month>\d\d?)(?<mark>[/.-])(?<day>\d\d?)\k<mark>(?<year>\d{4})",
    "day-month-year": r"(?<day>\d\d?)(?<mark>[/.-])(?<month>\d\d?)\k<mark>(?<year>\d{4})",
}


def detect_dialects(lines: DataFrame) -> DataFrame:
    """Detect each file's `delimiter` and `quote`.

    Prefer the dialect that splits the header and yields the most lines with the header's field
    count. Ties are broken by the most quoted fields, then by the most columns.
    """
    line = col("line")

    def evaluate_dialect(preference: int, dialect: Dialect) -> Column:
        raw_fields = dialect.raw_fields(line)
        has_quotes = line.contains(dialect.quote)
        split_field_count = size(split(line, re.escape(dialect.delimiter)))
        quoted_field_count = size(
            F.filter(raw_fields, lambda field: dialect.is_quoted(field))
        )
        return struct(
            lit(preference).alias("preference"),
            when(has_quotes, size(raw_fields))
            .otherwise(split_field_count)
            .alias("width"),
            when(has_quotes, quoted_field_count).otherwise(0).alias("quoted"),
        )

    candidates = array(
        *(evaluate_dialect(*indexed_dialect) for indexed_dialect in enumerate(DIALECTS))
    )
    scores = (
        lines.select("file_name", "line_no", inline(candidates))
        .groupBy("file_name", "preference", "width")
        .agg(
            count("*").alias("lines"),
            F.sum("quoted").alias("quoted"),
            F.min("line_no").alias("first_line"),
        )
        .filter("first_line = 1")
    )
    sort_keys = [col("width") > 1, col("lines"), col("quoted"), col("width")]
    best_dialects = top_n_per_key(
        scores, ["file_name"], [*map(desc, sort_keys), "preference"], 1
    )
    return best_dialects.select(
        "file_name",
        get(lit([dialect.delimiter for dialect in DIALECTS]), "preference").alias(
            "delimiter"
        ),
        get(lit([dialect.quote for dialect in DIALECTS]), "preference").alias("quote"),
    )


def split_records(lines: DataFrame, dialects: DataFrame) -> DataFrame:
    """Parse lines into records using each file's dialect."""

    def apply_dialect(parse_fn: Callable[[Dialect, Column], Column]) -> Column:
        branches = (
            when(
                (col("delimiter") == dialect.delimiter)
                & (col("quote") == dialect.quote),
                parse_fn(dialect, col("line")),
            )
            for dialect in DIALECTS
        )
        return coalesce(*branches)

    fields = apply_dialect(Dialect.fields)
    is_unbalanced = apply_dialect(Dialect.is_unbalanced)
    return csv_tables.to_records(
        lines.join(dialects, "file_name"), fields, is_unbalanced
    )


def detect_date_orders(records: DataFrame, columns: DataFrame) -> DataFrame:
    """Return the `date_order` and parse statistics for each file and column `index`.

    A column is a date column if its name implies it, or if all its values in all files are dates.
    Otherwise `date_order` is null. Each file uses the order that parses the most values. Ties, as
    with 03/04/2025, are marked `ambiguous` and resolved using the same column in other files, then
    the table's other columns. `clock` indicates whether any value in a date column includes a time.
    """
    value = col("value")
    column_key = [*TABLE_KEY, "index"]
    cells = (
        records.select("*", posexplode("fields").alias("index", "field"))
        .withColumn("value", when(col("line_no") > 1, field_value(col("field"))))
        .withColumn("candidate", when(value.rlike(r"^ *\d+[/.-]\d+[/.-]\d"), value))
    )
    parse_counts = (
        count_if(_is_date_or_timestamp(_to_year_first(col("candidate"), order)))
        for order in DATE_ORDERS
    )
    file_stats = checkpoint(
        cells.groupBy(*column_key, "file_name", "delimiter", "quote").agg(
            count(value).alias("value_count"),
            (count_if(col("candidate").contains(":")) > 0).alias("has_clock"),
            array(*parse_counts).alias("reads"),
        )
    )
    max_parsed = array_max("reads")
    total_parse_counts = array(
        *(F.sum(col("reads")[k]) for k in range(len(DATE_ORDERS)))
    )
    column_stats = file_stats.groupBy(column_key).agg(
        total_parse_counts.alias("column_reads"),
        every(max_parsed == col("value_count")).alias("all_read"),
        some(col("has_clock") & (max_parsed > 0)).alias("clock"),
    )
    has_time_type = col("data_type").isin(*csv_tables.TIME_TYPES)
    is_date_column = (max_parsed > 0) & (has_time_type | col("all_read"))
    score_columns = "reads", "column_reads", "table_reads"
    order_scores = (
        struct(
            *(col(name)[k].alias(name) for name in score_columns),
            lit(-k).alias("preference"),
            lit(order).alias("order"),
        )
        for k, order in enumerate(DATE_ORDERS)
    )
    return (
        file_stats.join(column_stats, column_key)
        .join(
            file_stats.groupBy(TABLE_KEY).agg(total_parse_counts.alias("table_reads")),
            TABLE_KEY,
        )
        .join(columns, column_key)
        .select(
            *file_stats.drop("reads", "has_clock").columns,
            when(is_date_column, greatest(*order_scores)["order"]).alias("date_order"),
            when(is_date_column, max_parsed).alias("dates_read"),
            when(is_date_column, sort_array("reads", asc=False)[1] == max_parsed).alias(
                "ambiguous"
            ),
            when(is_date_column, col("clock")).alias("clock"),
        )
    )


def with_time_types(columns: DataFrame, date_orders: DataFrame) -> DataFrame:
    """Update `data_type` in the column metadata for detected date and timestamp columns."""
    detected_type = when(col("clock"), "timestamp").when(~col("clock"), "date")
    date_columns = date_orders.select(*TABLE_KEY, "index", "clock").dropna().distinct()
    return (
        columns.join(date_columns, [*TABLE_KEY, "index"], "left")
        .withColumn("data_type", coalesce(detected_type, "data_type"))
        .select(columns.columns)
    )


def normalize_dates(records: DataFrame, date_orders: DataFrame) -> DataFrame:
    """Normalize each file's date columns to the year-first format that the loader expects."""
    map_entry = struct("index", struct("date_order", "clock"))
    file_formats = (
        date_orders.filter("date_order IS NOT NULL")
        .groupBy("file_name")
        .agg(map_from_entries(collect_list(map_entry)).alias("forms"))
    )

    def normalize_field(field: Column, index: Column) -> Column:
        date_format = try_element_at("forms", index)
        text = coalesce(
            *(
                when(date_format["date_order"] == order, _to_year_first(field, order))
                for order in DATE_ORDERS
            )
        )
        midnight_suffix = when(
            date_format["clock"] & ~field.contains(":"), " 0:00"
        ).otherwise("")
        valid_dates = F.filter(
            array(concat(text, midnight_suffix)), _is_date_or_timestamp
        )
        return coalesce(get(valid_dates, 0), field)

    joined = join_aggregated(records, file_formats, ["file_name"], "left")
    return joined.withColumn("fields", transform("fields", normalize_field)).drop(
        "forms"
    )


def find_unparseable_times(records: DataFrame, columns: DataFrame) -> DataFrame:
    """Return date and timestamp values that fail to parse and load as null, with a `problem`."""
    return (
        csv_tables.parse_time_values(records, columns)
        .filter(
            "raw_text IS NOT NULL AND date_value IS NULL AND timestamp_value IS NULL"
        )
        .selectExpr(
            "file_name", "line_no", "column_name", "raw_text", "'not a date' AS problem"
        )
    )


def _is_date_or_timestamp(text: Column) -> Column:
    return loose_date(text).isNotNull() | loose_timestamp(text).isNotNull()


def _to_year_first(text: Column, order: str) -> Column:
    """A date of the given order as year-month-day, with a space before any clock time."""
    pattern = rf"^ *{DATE_ORDERS[order]}([ T](?<clock>[\d:]+))? *\z"
    reformatted = regexp_replace(text, pattern, "${year}-${month}-${day} ${clock}")
    return when(text.rlike(pattern), rtrim(reformatted))
