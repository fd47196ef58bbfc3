from itertools import combinations

import pytest
from pyspark.sql.functions import array, lit, sort_array, xxhash64

from parkcast.llm.spotsigs import (
    TILE_SETS,
    SpotSigsConfig,
    jaccard_similarity,
    match_fingerprints,
    with_signatures,
)
from tests.llm import plain
from tests.support import create_df, collect_sorted_rows


def test_signatures_hash_word_chains_starting_at_anchors(spark):
    docs = plain.documents(
        spark, ["At a rally to kick off a weeklong campaign, crowds met."]
    )
    chains = [
        "a rally kick",
        "to kick off",
        "a weeklong campaign",
        "campaign crowds met",
    ]
    hashes = [xxhash64(*map(lit, chain.split())) for chain in chains]
    signatures_df = with_signatures(docs, SpotSigsConfig(chain=2))
    actual, expected = signatures_df.select(
        "signatures", sort_array(array(*hashes))
    ).first()
    assert actual == expected


def test_signatures_distinguish_texts_without_anchors_or_content_words(spark):
    items = [f"item{k}" for k in range(400)]
    texts = [" | ".join(items), " | ".join(items[:100] + items[300:])]
    texts += ["the the", "of a", "?", None]
    signatures = [
        row.signatures
        for row in with_signatures(plain.documents(spark, texts)).collect()
    ]
    assert len(set(map(tuple, signatures))) == 5 and signatures.count([]) == 2


def test_jaccard_similarity_applies_minimum_threshold(spark):
    cases = [
        ([], [], 1.0),
        ([1], [], 0.0),
        ([1, 2], [2, 3], 0.0),
        ([1, 2], [1, 2, 3, 4], 0.5),
    ]
    pairs = spark.createDataFrame(
        cases, "a array<long>, b array<long>, expected double"
    )
    assert (
        pairs.filter(
            jaccard_similarity(pairs.a, pairs.b, floor=0.5) == pairs.expected
        ).count()
        == 4
    )


@pytest.mark.parametrize("tile_sets", [2, TILE_SETS])
def test_matching_agrees_with_brute_force(spark, tile_sets):
    texts = [
        " ".join(
            plain.apply_random_edits(
                plain.generate_words(source, 10 + 25 * source), seed, seed % 7
            )
        )
        for source in range(8)
        for seed in range(14)
    ]
    docs = plain.documents(spark, texts + plain.EDGE_CASE_TEXTS)
    sigs = {
        row.doc_id: frozenset(row.signatures) for row in with_signatures(docs).collect()
    }
    class_ids = {
        a: min(b for b in sigs if sigs[b] == sigs[a]) if sigs[a] else a for a in sigs
    }
    expected = {
        (a, b): similarity
        for a, b in combinations(sorted(set(class_ids.values())), 2)
        if sigs[a]
        and (similarity := len(sigs[a] & sigs[b]) / len(sigs[a] | sigs[b])) >= 0.8
    }
    members, edges = match_fingerprints(docs, tile_sets=tile_sets)
    assert dict(members.collect()) == class_ids
    assert len(expected) > 50
    assert {
        (a, b): similarity for a, b, similarity in edges.collect()
    } == pytest.approx(expected)


def test_matching_handles_duplicates_null_ids_and_column_collisions(spark):
    text = " ".join(plain.generate_words(1, 200))
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, f"{text} and more"),
        (3, None),
        (None, None),
    ]
    colliding_cols = dict.fromkeys(
        ["row", "column", "part", "slices", "signatures"], lit("other")
    )
    docs = create_df(spark, "doc_id bigint, text string", rows).withColumns(
        colliding_cols
    )
    members, edges = match_fingerprints(docs, tile_sets=1)
    assert collect_sorted_rows(members) == [
        (None, None),
        (None, 1),
        (1, 1),
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert collect_sorted_rows(edges, "class_id", "other_id") == [(1, 2)]


def test_empty_input_returns_no_members_or_edges(spark):
    assert all(df.isEmpty() for df in match_fingerprints(plain.documents(spark, [])))
