import math

import numpy as np
import pyarrow as pa
import pytest

from parkcast.llm import jobs
from parkcast.llm.boosting import fit_forest
from parkcast.llm.quality import compute_text_statistics
from parkcast.llm.training import sample_labelled_documents
from tests.llm import plain
from tests.support import create_df


def test_forest_learns_feature_interaction_and_matches_tree_traversal():
    samples = np.random.default_rng(5).random((3_000, 4))
    labels = ((samples[:, 0] > 0.3) != (samples[:, 2] > 0.6)).astype(float)
    forest = fit_forest(samples[:2_000], labels[:2_000])
    probabilities = forest.probabilities(samples[2_000:])
    assert np.mean((probabilities > 0.5) == labels[2_000:]) > 0.97
    for sample, probability in zip(samples[2_000:2_020], probabilities):
        log_odds = forest.base
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            log_odds += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_computes_statistics_for_short_text():
    stats = compute_text_statistics(
        pa.array(["no", "No no of 42.\n\nNo no of 42.", ""])
    )
    expected = {
        "bytes": 26,
        "words": 8,
        "lines": 2,
        "digits": 4 / 26,
        "common_words": 6 / 8,
    }
    expected |= {
        "stutters": 2 / 8,
        "distinct_words": 3 / 8,
        "top_word": 0.5,
        "distinct_lines": 0.5,
    }
    assert {name: stats[name][1] for name in expected} == expected
    assert not any(values[2] for values in stats.values())


def test_sample_respects_max_rows_with_duplicate_ids(spark):
    docs = create_df(
        spark, "doc_id bigint, text string", [(k % 20, f"text {k}") for k in range(200)]
    )
    labels = create_df(
        spark, "doc_id bigint, quality int", [(k % 20, k % 2) for k in range(60)]
    )
    assert sample_labelled_documents(docs, labels, "quality", max_rows=7).count() == 7


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    labels = plain.read_column(sample_dir, "labels", "quality")
    rows = jobs.quality_scores(spark, sample_dir).collect()
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert sum(
        row.predicted == labels[row.doc_id] for row in held_out_rows
    ) >= 0.95 * len(held_out_rows)
