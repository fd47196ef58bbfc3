"""Scores document quality with boosted trees trained on text statistics."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from parkcast.llm.batches import apply_text_udf
from parkcast.llm.boosting import Forest, fit_forest
from parkcast.llm.columns import sanitize_text, with_struct_fields
from parkcast.llm.common_words import COMMON_WORDS
from parkcast.llm.training import (
    MAX_TRAINING_ROWS,
    collect_examples,
    sample_labelled_documents,
)
from parkcast.llm.words import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    to_line_buffer,
    mix64,
    not_space,
    run_starts,
)

# Byte classes whose proportions in a text are used as features.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": string.whitespace.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "brackets_and_quotes": b"\"'()-[]",
    "symbols": b"#$%&*+/<=>@\\^_`{|}~",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    text: str = "text",
) -> Forest:
    """Fit a quality model on at most `max_rows` documents listed in `labels` (doc_id, quality)."""

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_build_feature_matrix(texts)))

    sample = sample_labelled_documents(docs, labels, "quality", max_rows, text)
    features = apply_text_udf(extract_features, col("text"), "array<double>")
    return fit_forest(
        *collect_examples(
            sample, features, len(compute_text_statistics(pa.array([""])))
        )
    )


def score_quality(docs: DataFrame, forest: Forest, text: str = "text") -> DataFrame:
    """Add `quality_score`, the probability (0 to 1) that the document is high quality.

    Null and empty texts are scored from their statistics like any other text. See `parkcast.llm`
    for the handling of duplicate rows, empty tables and other columns.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(forest.probabilities(_build_feature_matrix(texts)))

    scores = apply_text_udf(score_batch, sanitize_text(text), "double")
    return with_struct_fields(docs, struct(scores.alias("quality_score")))


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute length, composition and repetition statistics per text. Undefined ratios are 0."""
    words = TokenizedTexts(texts, not_space)
    lines = TokenizedTexts(texts, lambda data: data != ord("\n"))
    hashes = words.hashes()
    lengths = words.ends - words.starts
    row_indices = words.rows()
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[run_starts(row_indices)] = 0
    stopword_hashes = TokenizedTexts(pa.array(COMMON_WORDS), not_space).hashes()
    distinct_word_ratio, top_word_ratio = _diversity_ratios(hashes, words)
    distinct_bigram_ratio, top_bigram_ratio = _diversity_ratios(
        mix64(prev_hashes * HASH_MULTIPLIER + hashes), words
    )

    def mean(values: np.ndarray, tokens: TokenizedTexts = words) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(values))
        return np.diff(prefix_sums[tokens.firsts]) / np.maximum(tokens.counts, 1)

    return _byte_class_ratios(texts) | {
        "bytes": np.diff(words.bounds) - 1,
        "words": words.counts,
        "lines": lines.counts,
        "word_length": mean(lengths),
        "short_words": mean(lengths <= 3),
        "long_words": mean(lengths > 20),
        "common_words": mean(np.isin(hashes, stopword_hashes, kind="sort")),
        "stutters": mean(hashes == prev_hashes),
        "distinct_words": distinct_word_ratio,
        "top_word": top_word_ratio,
        "distinct_pairs": distinct_bigram_ratio,
        "top_pair": top_bigram_ratio,
        "line_length": mean(lines.ends - lines.starts, lines),
        "finished_lines": mean(
            np.isin(lines.data[lines.ends - 1], list(b'.!?"')), lines
        ),
        "distinct_lines": _diversity_ratios(lines.hashes(), lines)[0],
    }


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values()))


def _byte_class_ratios(texts: pa.Array) -> dict[str, np.ndarray]:
    data, bounds = to_line_buffer(texts)
    counts = np.array(
        [
            np.bincount(data[start : end - 1], minlength=256)
            for start, end in pairwise(bounds)
        ]
    )
    sizes = np.maximum(counts.sum(axis=1), 1)
    return {
        name: counts[:, list(byte_values)].sum(axis=1) / sizes
        for name, byte_values in BYTE_CLASSES.items()
    }


def _diversity_ratios(
    hashes: np.ndarray, tokens: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct-token ratio and its most common token's relative frequency."""
    row_indices = tokens.rows()
    sorted_keys = np.sort(row_indices.astype(np.uint64) << 40 | hashes >> 24)
    starts = np.flatnonzero(run_starts(sorted_keys))
    max_counts = np.zeros(len(tokens.counts), np.intp)
    np.maximum.at(
        max_counts, row_indices[starts], np.diff(starts, append=len(sorted_keys))
    )
    sizes = np.maximum(tokens.counts, 1)
    return (
        np.bincount(row_indices[starts], minlength=len(sizes)) / sizes,
        max_counts / sizes,
    )
