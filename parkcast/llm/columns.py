"""Column expressions shared by the text operators. All of them run in the JVM."""

import json
import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode_outer,
    from_json,
    get,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
)

# Matches a run of ASCII letters, digits and non-ASCII characters in lowercased text. Characters are
# enumerated because Java's regex engine checks them in one step, but checks ranges sequentially.
WORD_PATTERN = f"[{string.ascii_lowercase}{string.digits}\x80-\U0010ffff]+"


def sanitize_text(col_name: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def tokenize_words(text: Column) -> Column:
    """Split text into an ordered array of words, lowercasing only ASCII letters."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def constant(value, data_type: str) -> Column:
    """Build a single literal column from nested lists and dicts."""
    return from_json(lit(json.dumps(value)), data_type)


def drop_array_nulls(values: Column) -> Column:
    """Remove null elements from an array."""
    return F.filter(values, lambda value: value.isNotNull())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan (e.g. cumulative sum or max) of non-negative numbers.

    The stride doubles on each pass. Appending to an accumulator would take quadratic time.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(initial: Column) -> Column:
        exponents = sequence(lit(0), log2(size(initial) + 1).cast("int"))
        return aggregate(exponents, initial, scan_step)

    return let(values.cast("array<int>"), scan)


def temp_column_name() -> str:
    """Generate a unique column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any of the same name.

    The struct is wrapped in a generator so downstream filters and projections can't re-evaluate it.
    """
    temp_col = temp_column_name()
    exploded_df = df.select("*", explode_outer(array(struct_col)).alias(temp_col))
    field_names = exploded_df.schema[temp_col].dataType.names
    return exploded_df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)
