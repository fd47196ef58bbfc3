"""Helpers for text spans: structs with `start` and exclusive `end` offsets in code points."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

from parkcast.llm.columns import let, drop_array_nulls, prefix_scan

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def merge_spans(spans: Column, end_fields: tuple[str, ...] = ("end",)) -> Column:
    """Sort spans and merge those that overlap.

    A merged span takes the maximum of each of `end_fields`, and other fields from its first span.
    """

    def merge(sorted_spans: Column) -> Column:
        def mark_group_start(span: Column, i: Column) -> Column:
            return when(
                (i == 0) | (span["start"] >= get(sorted_spans, i - 1)["end"]), i
            )

        def merge_group(group_starts: Column, k: Column) -> Column:
            span = sorted_spans[group_starts[k]]
            last = sorted_spans[
                coalesce(get(group_starts, k + 1), size(sorted_spans)) - 1
            ]
            for field in end_fields:
                span = span.withField(field, last[field])
            return span

        return let(
            drop_array_nulls(transform(sorted_spans, mark_group_start)),
            lambda starts: transform(starts, lambda _, k: merge_group(starts, k)),
        )

    extended_spans = sort_array(spans)
    for field in end_fields:
        extended_spans = let(
            extended_spans,
            lambda sorted_spans: _with_running_maximum(sorted_spans, field),
        )
    return let(extended_spans, merge)


def replace_spans(text: Column, spans: Column, replacements: Column) -> Column:
    """Replace `spans[i]` with `replacements[i]`. Spans must be sorted and non-overlapping.

    Slicing fixed-width UTF-32 keeps the runtime linear; UTF-8 is rescanned for every substring.
    """

    def rebuild_text(utf32_bytes: Column) -> Column:
        def extract_gap(i: Column) -> Column:
            start = coalesce(get(spans, i - 1)["end"] * 4, lit(0))
            end = coalesce(get(spans, i)["start"] * 4, length(utf32_bytes))
            # The decoder strips one leading BOM, so prepend one to preserve a U+FEFF in the text.
            with_bom = concat(
                lit(_BYTE_ORDER_MARK), utf32_bytes.substr(start + 1, end - start)
            )
            return decode(with_bom, "UTF-32")

        parts = transform(
            replacements, lambda replacement, i: concat(extract_gap(i), replacement)
        )
        return concat(array_join(parts, ""), extract_gap(size(spans)))

    return when(size(spans) > 0, let(encode(text, "UTF-32"), rebuild_text)).otherwise(
        text
    )


def _with_running_maximum(spans: Column, field: str) -> Column:
    return zip_with(
        spans,
        prefix_scan(spans[field], greatest),
        lambda span, running_max: span.withField(field, running_max),
    )
