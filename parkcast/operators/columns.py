"""Normalize column names and infer data types for tables loaded as strings."""

import re
from collections.abc import Iterable
from functools import reduce
from itertools import chain, count
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    bit_and,
    coalesce,
    concat_ws,
    explode,
    from_json,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    rlike,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

from parkcast.functions.times import loose_date, loose_timestamp

# Bit flags for the types that can be inferred from string values, most specific first.
_TYPE_BITS = {"bigint": 1, "double": 2, "boolean": 4}
# Name patterns that identify string columns containing dates or timestamps.
_TIME_COLUMN_PATTERNS = {
    "date": "(^|_)date$",
    "timestamp": "(timestamp|datetime)(?!.*_date$)",
}
# Values with a leading zero, such as line scores, are codes rather than numbers.
_PLAIN_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?\z"
_WORD = "[a-z0-9]+"
_BEFORE_LEADING_DIGIT = "^(?=[0-9])"


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    With `withColumn`, predicate pushdown copies the expression into every downstream filter on the
    column. Using a generator prevents those filters from being pushed down.
    """
    return df.select("*", explode(array(expr)).alias(name))


def all_not_null(names: Iterable[str]) -> Column:
    """Return a predicate requiring all columns to be non-null that supports Parquet pushdown."""
    return reduce(and_, map(isnotnull, names))


def flag_invalid_rows(df: DataFrame, condition: Column, problem: str) -> DataFrame:
    """Set `problem` on rows that match the condition, preserving any existing value."""
    new_problem = when(condition, problem)
    return df.withColumn(
        "problem",
        coalesce("problem", new_problem) if "problem" in df.columns else new_problem,
    )


def accepted(df: DataFrame) -> DataFrame:
    """Return the rows where `problem` is null, dropping that column."""
    return df.filter("problem IS NULL").drop("problem")


def clean_name(name: str) -> str:
    """Convert a header to a lowercase identifier: 'Temp (F)' -> 'temp_f', '2B' -> 'col_2b'."""
    cleaned = "_".join(re.findall(_WORD, name.lower())) or "column"
    return re.sub(_BEFORE_LEADING_DIGIT, "col_", cleaned)


def clean_column_names(names: Iterable[str]) -> list[str]:
    """Convert headers to unique identifiers. Duplicates get the first unused suffix (_2, _3...)."""
    used_names: dict[str, None] = {}
    for name in map(clean_name, names):
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        used_names[
            next(candidate for candidate in candidates if candidate not in used_names)
        ] = None
    return list(used_names)


def clean_header(header: Column) -> Column:
    """Apply the `clean_column_names` rules to a header stored in a string array column."""

    def append_unique_name(used_names: Column, field: Column) -> Column:
        words = array_join(regexp_extract_all(lower(field), lit(_WORD), 0), "_")
        name = regexp_replace(nullif(words, lit("")), _BEFORE_LEADING_DIGIT, "col_")
        candidates = transform(
            sequence(lit(1), size(used_names) + 1),
            lambda n: concat_ws("_", coalesce(name, lit("column")), when(n > 1, n)),
        )
        return array_append(used_names, array_except(candidates, used_names)[0])

    return aggregate(header, array().cast("array<string>"), append_unique_name)


def normalize_columns(table: DataFrame) -> DataFrame:
    """Rename the table's columns to clean, unique identifiers."""
    return table.toDF(*clean_column_names(table.columns))


def compatible_types(text: Column) -> Column:
    """Aggregate a bitmask of the types compatible with all non-null values, for `column_type`.

    The result is null if there are no non-null values.
    """
    # Failed casts throw an expensive exception internally, so skip the cast for decimal values.
    is_integer = (~text.contains(".") & text.try_cast("bigint").isNotNull()).cast("int")
    return bit_and(
        when(
            text.rlike(_PLAIN_NUMBER),
            _TYPE_BITS["double"] + is_integer * _TYPE_BITS["bigint"],
        )
        .when(text.rlike(r"(?i)^(true|false)\z"), _TYPE_BITS["boolean"])
        .when(text.isNotNull(), 0)
    )


def column_type(name: Column, fitting: Column) -> Column:
    """Return the most specific type in the `fitting` bitmask.

    Fall back to the type implied by the column name, then to string.
    """
    by_values = (
        when(fitting.bitwiseAND(bit) > 0, data_type)
        for data_type, bit in _TYPE_BITS.items()
    )
    by_name = (
        when(name.rlike(pattern), data_type)
        for data_type, pattern in _TIME_COLUMN_PATTERNS.items()
    )
    return coalesce(*by_values, *by_name, lit("string"))


def infer_types(table: DataFrame) -> dict[str, str]:
    """Infer the type of each string column from all its values in one pass."""
    if not table.columns:
        return {}
    type_masks = array(*(compatible_types(table[name]) for name in table.columns))
    types = table.agg(zip_with(lit(table.columns), type_masks, column_type)).first()[0]
    return dict(zip(table.columns, types))


def try_cast_text(text: Column, data_type: str) -> Column:
    """Cast a string column to `data_type`, returning null for invalid values."""
    match data_type:
        case "string":
            return text
        case "date":
            return loose_date(text)
        case "timestamp":
            return loose_timestamp(text)
        case "int":
            return when(rlike(text, lit(r"^-?[0-9]+\z")), text.try_cast(data_type))
        case "array<string>":
            return from_json(text, data_type)
        case _:
            return text.try_cast(data_type)


def coerce_dates(table: DataFrame) -> DataFrame:
    """Cast string columns named `date` or `*_date` to dates."""
    return _coerce_by_name(table, "date")


def coerce_timestamps(table: DataFrame) -> DataFrame:
    """Cast string columns whose names contain `timestamp` or `datetime` to timestamps.

    Columns named `*_date` are excluded.
    """
    return _coerce_by_name(table, "timestamp")


def _coerce_by_name(table: DataFrame, data_type: str) -> DataFrame:
    string_columns = [
        name for name, source_type in table.dtypes if source_type == "string"
    ]
    return table.withColumns(
        {
            name: try_cast_text(table[name], data_type)
            for name in string_columns
            if re.search(_TIME_COLUMN_PATTERNS[data_type], name)
        }
    )
