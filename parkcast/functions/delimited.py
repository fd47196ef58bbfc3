"""Parse delimited text without knowing the column count in advance, as `from_csv` requires."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

NULL_TOKEN = "NULL"
UNBALANCED = "unbalanced quotes"


@dataclass(frozen=True)
class Dialect:
    """A file's delimiter and quote characters. Quotes in a quoted field are escaped by doubling."""

    delimiter: str = ","
    quote: str = '"'

    def field_count(self, line: Column) -> Column:
        """Count the fields in a line, ignoring delimiters inside quotes."""
        quote = re.escape(self.quote)
        stripped = regexp_replace(line, f"{quote}[^{quote}]*+{quote}", "")
        return (
            octet_length(stripped)
            - octet_length(replace(stripped, lit(self.delimiter)))
            + 1
        )

    def is_unbalanced(self, line: Column) -> Column:
        """Check whether a quoted field starts or ends outside the line, as in multiline records."""
        delimiter = re.escape(self.delimiter)
        quote = re.escape(self.quote)
        quote_count = octet_length(line) - octet_length(replace(line, lit(self.quote)))
        return (quote_count % 2 == 1) & line.rlike(
            f"(^|{delimiter}){quote}|{quote}({delimiter}|$)"
        )

    def raw_fields(self, line: Column) -> Column:
        """Split a line into fields, keeping quotes. Quotes not enclosing a field are literal."""
        delimiter = re.escape(self.delimiter)
        quote = re.escape(self.quote)
        field_pattern = (
            f"((?:{quote}[^{quote}]*+{quote})++|[^{delimiter}]*+){delimiter}"
        )
        return regexp_extract_all(
            concat(line, lit(self.delimiter)), lit(field_pattern), 1
        )

    def is_quoted(self, field: Column) -> Column:
        """Check whether a raw field is enclosed in quotes."""
        return field.like(f"{self.quote}%{self.quote}")

    def fields(self, line: Column) -> Column:
        """Parse a line into an array of unquoted strings. Lines without quotes use a fast path."""
        unquoted_fields = transform(
            self.raw_fields(line), lambda field: self._unquoted(field)
        )
        split_fields = split(line, re.escape(self.delimiter))
        return when(line.contains(self.quote), unquoted_fields).otherwise(split_fields)

    def _unquoted(self, field: Column) -> Column:
        inner = substring(field, 2, length(field) - 2)
        unescaped = replace(inner, lit(self.quote * 2), lit(self.quote))
        return when(self.is_quoted(field), unescaped).otherwise(field)


CSV = Dialect()


def field_value(field: Column) -> Column:
    """Return the field, or null if it is empty or equals `NULL_TOKEN`."""
    return when(~field.isin("", NULL_TOKEN), field)
