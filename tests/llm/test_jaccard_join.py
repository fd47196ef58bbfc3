import random

import pytest

from parkcast.llm import jobs
from parkcast.llm.components import connected_components
from parkcast.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from parkcast.llm.segments import SimilarityCriterion
from tests.llm import plain
from tests.support import create_df


def generate_adversarial_texts() -> list:
    """Generate near-threshold clusters, a transitive chain, prefixes and shared boilerplate."""
    lengths = [1, 3, 4, 9, 12, 17, 25, 40, 66, 100, 150, 400]
    texts = [
        plain.apply_random_edits(
            plain.generate_words(length, length), seed, seed % (3 + length // 15)
        )
        for length in lengths
        for seed in range(30)
    ]
    base_words = plain.generate_words(1, 700)
    texts += [base_words[start : start + 100] for start in range(0, 600, 7)]
    texts += [
        plain.generate_words(2, length)
        for length in (*range(1, 30), 37, 44, 50, 61, 70, 90, 105)
    ]
    texts += [
        plain.generate_words(5, 40) + plain.generate_words(100 + seed, seed % 12)
        for seed in range(80)
    ]
    texts += [random.Random(seed).choices("ab", k=30) for seed in range(80)]
    random.Random(6).shuffle(texts)
    return [" ".join(words) for words in texts] + plain.EDGE_CASE_TEXTS


@pytest.mark.parametrize(
    ("words", "percent", "tile"), [(4, 85, 300), (5, 80, 10**6), (1, 50, 900)]
)
def test_groups_match_all_pairs_reference(spark, words, percent, tile):
    texts = generate_adversarial_texts()
    docs_df = plain.documents(spark, texts)
    groups_df = near_duplicate_groups(
        docs_df, SimilarityCriterion(words, percent), tile_shingles=tile
    )
    expected = plain.find_duplicate_groups(dict(enumerate(texts)), words, percent)
    assert {
        doc_id: row[1:] for doc_id, row in plain.collect_by_id(groups_df).items()
    } == expected


def test_n_links_counts_only_exact_duplicates_and_direct_neighbours(spark):
    words = [f"word{k}" for k in range(120)]
    texts = [" ".join(words[start : start + 100]) for start in (0, 10, 10, 11, 20)] + [
        "",
        "",
        "a",
    ]
    actual = plain.collect_by_id(
        near_duplicate_groups(plain.documents(spark, texts), SimilarityCriterion(1, 80))
    )
    assert [actual[k].component_id for k in range(8)] == [0, 0, 0, 0, 0, 5, 6, 7]
    assert [actual[k].n_links for k in range(8)] == [3, 4, 4, 4, 3, 0, 0, 0]


def test_sample_groups_match_all_pairs_reference(spark, sample_dir):
    actual = plain.collect_by_id(jobs.near_duplicates(spark, sample_dir))
    expected = plain.find_duplicate_groups(
        plain.read_column(sample_dir, "documents"), 4, 85
    )
    assert {doc_id: row[1:] for doc_id, row in actual.items()} == expected


@pytest.mark.parametrize("percent", [30, 80, 85, 99])
def test_similar_sets_share_a_band_covering_their_max_distance(percent):
    criterion = SimilarityCriterion(percent=percent)
    bands = [
        {band: params for band, *params in criterion.bands(size)} for size in range(400)
    ]
    for small in range(1, 120):
        for large in range(small, 100 * small // percent + 1):
            distances = range(large - small, large + small + 1, 2)
            max_distance = max(
                dist for dist in distances if criterion.links(small + large, dist)
            )
            assert not max_distance or any(
                max_distance <= min(bound, bands[large][band][1])
                and bound < num_segments
                for band, (num_segments, bound) in bands[small].items()
                if band in bands[large]
            )


def test_deduplication_keeps_one_row_per_group(spark):
    words = plain.generate_words(7, 200)
    text = " ".join(words)
    near_duplicate = " ".join(words[:-2]).upper()
    rows = [(5, near_duplicate), (3, text), (3, text), (9, text), (None, text)]
    rows += [(1, None), (2, None), (4, "a"), (6, "a"), (6, "b"), (7, "a"), (7, "b")]
    actual = drop_near_duplicates(
        create_df(spark, "doc_id bigint, text string", rows)
    ).collect()
    assert sorted(row.doc_id or 0 for row in actual) == [0, 1, 2, 3, 4, 6, 6]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(8)
    edges = [(k, k + 1) for k in range(300)] + [(1_000, k) for k in range(1_001, 1_500)]
    edges += [tuple(rng.sample(range(2_000, 2_600), 2)) for _ in range(300)]
    actual = dict(
        connected_components(create_df(spark, "a bigint, b bigint", edges)).collect()
    )
    expected = plain.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {
        node: expected[component_id] for node, component_id in actual.items()
    } == expected
    assert len(set(actual.values())) == len(set(expected.values()))
