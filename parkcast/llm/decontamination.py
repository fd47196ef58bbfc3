"""Finds benchmark passages in training documents using one FM-index per shard.

Each task splits its documents into shards of a few megabytes and indexes their words. Every window
of every benchmark item is looked up by backward search, its occurrences are located, and
overlapping matches are merged into spans to remove. The documents are not shuffled.

A benchmark larger than `block_bytes` is split into blocks, with one pass over the corpus per block.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from parkcast.llm.batches import to_list_array, apply_text_udf, to_struct_array
from parkcast.llm.columns import temp_column_name, sanitize_text, with_struct_fields
from parkcast.llm.fm_index import FmIndex
from parkcast.llm.spans import merge_spans, replace_spans
from parkcast.llm.tables import materialize
from parkcast.llm.words import TokenizedTexts, distinct, expand_ranges, letter_or_digit

WINDOW_WORDS = 13
# A document is contaminated if matches cover at least 1/N of its words.
CONTAMINATION_RATIO_DENOMINATOR = 20
SHARD_BYTES = 2 << 20

_SEPARATOR, _FIRST_WORD = 1, 2
_MATCH_SCHEMA = (
    "n_words long, item_ids array<string>, "
    "spans array<struct<start int, end int, first_word int, end_word int>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    text: str = "text",
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Find benchmark matches and add `n_words`, `item_ids`, `spans`, `n_hit` and `contaminated`.

    `benchmark` has `item_id` and `text`. A window is `window` consecutive words of an item, or the
    whole item if shorter; A-Z are lowercased and ASCII punctuation separates words. `spans` are the
    merged matches, in code points (`start`, `end`) and words (`first_word`, `end_word`), and
    `n_hit` counts their words. `item_ids` are the distinct matching ids, sorted as strings.

    Null and empty texts have no words in either input. Items with a null id match but aren't listed.
    See `parkcast.llm` for the handling of duplicate rows, empty tables and other columns.
    """
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    items = items.distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", *items.columns)))).first()[0] or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)

    def search_block(block_id: int) -> Column:
        block_items = items.filter(
            pmod(xxhash64(*items.columns), lit(n_blocks)) == block_id
        )
        windows = _WindowIndex(block_items.toArrow(), window)
        return apply_text_udf(
            windows.search, sanitize_text(text), _MATCH_SCHEMA, SHARD_BYTES
        )

    if n_blocks == 1:
        results = with_struct_fields(docs, search_block(0))
    else:
        results = _merge_search_results(
            docs, text, (search_block(block_id) for block_id in range(n_blocks))
        )
    n_hit = aggregate(
        "spans",
        lit(0),
        lambda total, span: total + span["end_word"] - span["first_word"],
    )
    is_contaminated = (col("n_hit") > 0) & (
        CONTAMINATION_RATIO_DENOMINATOR * col("n_hit") >= col("n_words")
    )
    return results.withColumn("n_hit", n_hit.cast("long")).withColumn(
        "contaminated", is_contaminated
    )


def remove_contaminated_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Remove the `spans` added by `find_contamination` from the text, keeping the rest."""
    replacements = transform("spans", lambda _: lit(""))
    return docs.withColumn(text, replace_spans(col(text), col("spans"), replacements))


def _merge_search_results(docs: DataFrame, text: str, searches) -> DataFrame:
    """Materialize each search's results per distinct text, merge them and join back to `docs`."""
    join_key = temp_column_name()
    result_col = temp_column_name()
    keyed_docs = docs.withColumn(join_key, sha2(sanitize_text(text), 256))
    partial_results = (
        materialize(
            with_struct_fields(keyed_docs.select(join_key, text), search)
            .drop(text)
            .dropDuplicates([join_key])
        )
        for search in searches
    )
    merged = struct(
        F.max("n_words").alias("n_words"),
        sort_array(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
        merge_spans(flatten(collect_list("spans")), ("end", "end_word")).alias("spans"),
    )
    results = materialize(
        reduce(DataFrame.union, partial_results)
        .groupBy(join_key)
        .agg(merged.alias(result_col))
    )
    return with_struct_fields(keyed_docs.join(results, join_key), col(result_col)).drop(
        join_key, result_col
    )


class _WindowIndex:
    """The distinct windows of a set of benchmark items, stored as rows of vocabulary indices."""

    def __init__(self, items: pa.Table, window: int):
        words = TokenizedTexts(items["text"].combine_chunks(), letter_or_digit)
        self.vocabulary, codes = words.encode()
        lengths = np.minimum(words.counts, window)
        tail_lengths = np.maximum(lengths - 1, 0)
        item_rows, starts = expand_ranges(
            words.firsts[:-1], words.firsts[1:] - tail_lengths
        )
        padded = np.append(codes, np.full(window, -1, codes.dtype))
        windows = np.lib.stride_tricks.sliding_window_view(padded, window)[starts]
        windows[np.arange(window) >= lengths[item_rows, None]] = -1
        self.phrases, phrase_ids = np.unique(windows, axis=0, return_inverse=True)
        self.lengths = (self.phrases >= 0).sum(axis=1)

        # Inverted index: items containing phrase `p` are `ids[holders[bounds[p]:bounds[p + 1]]]`.
        self.ids = items["item_id"].drop_null().unique().sort()
        id_indices = (
            pc.index_in(items["item_id"], self.ids).fill_null(-1).to_numpy()[item_rows]
        )
        posting_phrase_ids, self.holders = self._distinct_pairs(
            phrase_ids[id_indices >= 0], id_indices[id_indices >= 0]
        )
        self.bounds = np.searchsorted(
            posting_phrase_ids, np.arange(len(self.phrases) + 1)
        )

    def search(self, shard: pa.Array) -> pa.Array:
        """Index a shard of texts and return each text's word count, matching item ids and spans."""
        words = TokenizedTexts(shard, letter_or_digit)
        vocabulary, codes = words.encode()
        index = FmIndex(np.insert(codes + _FIRST_WORD, words.firsts[1:], _SEPARATOR))
        symbols = (
            pc.index_in(self.vocabulary, vocabulary).fill_null(-_FIRST_WORD).to_numpy()
        )
        phrase_ids, positions = index.find(
            (symbols + _FIRST_WORD)[self.phrases], self.lengths
        )

        separators = words.firsts[1:] + np.arange(len(shard))
        rows = np.searchsorted(separators, positions)
        return to_struct_array(
            n_words=words.counts,
            item_ids=self._items(rows, phrase_ids, len(shard)),
            spans=_merge_match_spans(words, positions - rows, self.lengths[phrase_ids]),
        )

    def _items(self, rows: np.ndarray, phrase_ids: np.ndarray, n_rows: int) -> pa.Array:
        rows, phrase_ids = self._distinct_pairs(rows, phrase_ids)
        pair_indices, posting_indices = expand_ranges(
            self.bounds[phrase_ids], self.bounds[phrase_ids + 1]
        )
        rows, id_indices = self._distinct_pairs(
            rows[pair_indices], self.holders[posting_indices]
        )
        return to_list_array(self.ids.take(id_indices), rows, n_rows)

    @staticmethod
    def _distinct_pairs(
        first: np.ndarray, second: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.divmod(distinct(first.astype(np.int64) << 32 | second), 1 << 32)


def _merge_match_spans(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Merge overlapping matches, given as word offsets in the shard, into spans for each text."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    is_span_start = starts >= np.append(0, ends)[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    rows = np.searchsorted(words.firsts, starts, side="right") - 1
    continuation_offsets = np.flatnonzero(words.data >> 6 == 0b10)

    def to_code_points(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_starts = to_code_points(words.bounds[rows])
    fields = {
        "start": to_code_points(words.starts[starts]) - text_starts,
        "end": to_code_points(words.ends[ends - 1]) - text_starts,
        "first_word": starts - words.firsts[rows],
        "end_word": ends - words.firsts[rows],
    }
    spans = to_struct_array(
        **{name: values.astype(np.int32) for name, values in fields.items()}
    )
    return to_list_array(spans, rows, len(words.counts))
