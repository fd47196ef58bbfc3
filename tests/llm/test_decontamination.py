import random

import numpy as np
import pytest

from parkcast.llm import jobs
from parkcast.llm.decontamination import find_contamination, remove_contaminated_spans
from parkcast.llm.fm_index import FmIndex, build_suffix_array
from tests.llm import plain
from tests.support import create_df

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize(
    ("length", "symbols"), [(0, 1), (1, 1), (127, 1), (500, 2), (900, 300)]
)
def test_fm_index_matches_linear_scan(length, symbols):
    rng = np.random.default_rng(length)
    text = np.tile(rng.integers(1, symbols + 1, length), 2).tolist()
    terminated = [*text, 0]
    expected_suffix_array = sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    assert build_suffix_array(np.array(terminated)).tolist() == expected_suffix_array

    patterns = rng.integers(0, symbols + 3, (60, 6))
    for row, start in enumerate(range(0, min(len(text) - 6, 300), 10)):
        patterns[row] = text[start : start + 6]
    lengths = rng.integers(1, 7, len(patterns))
    expected = [
        (pattern_id, start)
        for pattern_id, (pattern, size) in enumerate(zip(patterns.tolist(), lengths))
        for start in range(len(text))
        if text[start : start + size] == pattern[:size]
    ]
    assert sorted(zip(*FmIndex(np.array(text)).find(patterns, lengths))) == expected


@pytest.mark.parametrize("block_bytes", [400, 1 << 20])
def test_contamination_matches_brute_force_ngram_lookup(spark, block_bytes):
    rng = random.Random(10)
    items = [
        (k, " ".join(rng.choices("abcé", k=rng.randint(3, 12)))) for k in range(60)
    ]
    items += [
        items[0],
        (7, "b b b b"),
        (70, items[1][1]),
        (None, "One"),
        (71, None),
        (72, "?"),
    ]
    texts = [", ".join(rng.choices("aBcéÉ", k=rng.randint(0, 90))) for _ in range(200)]
    texts += plain.EDGE_CASE_TEXTS
    actual = plain.collect_by_id(
        find_contamination(
            plain.documents(spark, texts),
            create_df(spark, ITEMS_SCHEMA, items),
            5,
            block_bytes=block_bytes,
        )
    )
    expected = plain.compute_contamination(dict(enumerate(texts)), items, window=5)
    assert {
        doc_id: (row.n_words, row.n_hit, row.item_ids) for doc_id, row in actual.items()
    } == expected


def test_flags_five_percent_overlap_and_removes_matched_spans(spark):
    texts = [
        "😀 Red, fox; JUMPS! Ünd red fox",
        "red fox " + "x " * 38,
        "red fox " + "x " * 39,
        None,
    ]
    texts += ["ends in red", "fox starts"]
    items_df = create_df(spark, ITEMS_SCHEMA, [(1, "red fox"), (2, "fox jumps")])
    docs_df = plain.documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    actual = plain.collect_by_id(
        remove_contaminated_spans(find_contamination(docs_df, items_df))
    )
    assert [doc_id for doc_id in sorted(actual) if actual[doc_id].contaminated] == [
        0,
        1,
    ]
    assert actual[0].spans == [(2, 17, 1, 4), (23, 30, 5, 7)]
    assert [actual[doc_id].text for doc_id in (0, 3, 4, 5)] == ["😀 ! Ünd ", *texts[3:]]


def test_empty_benchmark_produces_no_matches(spark):
    [row] = find_contamination(
        plain.documents(spark, ["a b"]), create_df(spark, ITEMS_SCHEMA, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)


def test_sample_overlap_matches_brute_force_ngram_lookup(spark, sample_dir):
    actual = plain.collect_by_id(jobs.benchmark_overlap(spark, sample_dir))
    texts, items = (
        plain.read_column(sample_dir, table) for table in ("documents", "benchmark")
    )
    for doc_id, (n_words, n_hit, ids) in plain.compute_contamination(
        texts, items.items()
    ).items():
        digest = plain.sha256(",".join(ids))
        assert actual[doc_id][1:] == (
            n_words,
            n_hit,
            len(ids),
            digest,
            n_hit > 0 and 20 * n_hit >= n_words,
        )
    assert any(row.contaminated for row in actual.values())
