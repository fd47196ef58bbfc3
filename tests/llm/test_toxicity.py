"""Tests for toxicity scoring. The insults and their misspellings are synthetic test data."""

import random
import zlib

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from parkcast.llm import jobs
from parkcast.llm.levenshtein import Trie, max_edit_distance
from parkcast.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm import plain
from tests.support import create_df


@pytest.fixture(scope="module")
def seed_model(spark):
    return fit_toxicity(
        plain.documents(spark, []), create_df(spark, "doc_id bigint, toxic int", [])
    )


def test_levenshtein_automata_match_reference_edit_distance():
    rng = random.Random(1)
    terms = list(
        {"".join(rng.choices("abé", k=rng.randint(2, 11))): 0 for _ in range(40)}
    )
    words = [
        "".join(rng.choices("abéx", [5, 5, 5, 1], k=rng.randint(0, 13)))
        for _ in range(700)
    ]
    terms.append("ab" * 14)
    words += ["ab" * 15, "ba" * 14, "ab" * 16, "a" * 1_000]
    for word, term_index, edits in zip(words, *Trie(terms).nearest(pa.array(words))):
        candidates = [
            (distance, index)
            for index, term in enumerate(terms)
            if abs(len(term) - len(word)) <= 2
            if (distance := plain.edit_distance(word, term)) <= max_edit_distance(term)
        ]
        assert (edits, term_index) == min(candidates, default=(edits, -1))


@pytest.mark.parametrize(
    ("text", "abusive"),
    [
        ("You are an idiot.", True),
        ("you stupiid moorn", True),
        ("What a $tup1d l0ser😀", True),
        ("ST*PID, WORTHLES—IMBECILE!!", True),
        ('She said "you are an idiot" and left.', False),
        ("The word “moron” was once a medical term.", False),
        ('He opened a " and wrote nothing. So go away now, you idiot.', True),
        ("You move closer to the pitch, with your laser.", False),
        ("", False),
    ],
)
def test_flags_seed_terms_and_misspellings_unless_quoted(seed_model, text, abusive):
    assert (seed_model.probabilities(pa.array([text]))[0].as_py() >= 0.5) == abusive


def test_context_does_not_leak_across_documents(seed_model):
    texts = ['you said "', "idiot", '" said you']
    unbatched_scores = [
        seed_model.probabilities(pa.array([text]))[0].as_py() for text in texts
    ]
    assert seed_model.probabilities(pa.array(texts)).to_pylist() == unbatched_scores


def test_learns_toxic_terms_without_overfitting_to_near_duplicates(spark):
    slurs = ["zorblat", "quiffnax", "wuxlotch"]
    texts = [
        plain.generate_words(seed, 60) + slurs[seed % 2 :] * (seed % 5 == 0)
        for seed in range(300)
    ]
    duplicated_doc = [
        f"rare{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300)
    ] + slurs
    texts += [plain.apply_random_edits(duplicated_doc, seed, 3) for seed in range(30)]
    labels = [(k, int(slurs[-1] in text)) for k, text in enumerate(texts)] + [
        (1, None),
        (None, 1),
    ]
    docs = plain.documents(spark, map(" ".join, texts))
    model = fit_toxicity(docs, create_df(spark, "doc_id bigint, toxic int", labels))
    unseen = [
        " ".join(plain.generate_words(999, 60) + suffix)
        for suffix in (["zorbllat", "quifnax"], duplicated_doc[:9])
    ]
    scores = plain.collect_by_id(score_toxicity(plain.documents(spark, unseen), model))
    assert scores[0].toxicity > 0.5 > scores[1].toxicity


def test_held_out_accuracy_meets_threshold_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = plain.read_column(sample_dir, "labels", "toxic")
    spark.read.parquet(f"{sample_dir}/labels.parquet").withColumn(
        "toxic", expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    ).write.parquet(str(tmp_path / "labels.parquet"))
    training_rows = jobs.training_labels(spark, str(tmp_path)).collect()
    assert all(labels[row.doc_id] == row.toxic for row in training_rows)

    rows = jobs.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert sum(
        row.predicted == labels[row.doc_id] for row in held_out_rows
    ) >= 0.9 * len(held_out_rows)
    assert not any(row.predicted > labels[row.doc_id] for row in held_out_rows)
