"""Corpus pipeline tests. The inline documents, including toxic text and PII, are synthetic."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from parkcast.llm.tables import read_table, materialize
from tests.llm import plain
from tests.support import create_df

CONFLICTING_COLUMNS = [
    "toxicity",
    "contaminated",
    "spans",
    "row",
    "n_words",
    "component_id",
    "stays",
    "rows",
]


def test_each_stage_removes_only_expected_documents(spark, sample_dir):
    clean_text, filler_text = (
        " ".join(plain.generate_words(seed, 600)) for seed in (11, 12)
    )
    benchmark_text = plain.read_column(sample_dir, "benchmark")[0]
    synthetic_texts = {
        100: clean_text,
        101: "You stupid, worthless idiot.",
        102: clean_text,
        103: clean_text + " and more",
        104: f"A quiz: {benchmark_text}",
        105: "Mail jo@mail.example.com today.",
        106: f"{filler_text} {' '.join(benchmark_text.split()[:13])}",
    }
    texts = dict(enumerate(plain.EDGE_CASE_TEXTS)) | synthetic_texts
    docs_df = create_df(
        spark, "doc_id bigint, text string", [*texts.items(), (100, clean_text)]
    ).select(
        lit(None).cast("string").alias("lang"),
        "*",
        length("text").cast("long").alias("n_chars"),
        *(lit("kept").alias(name) for name in CONFLICTING_COLUMNS),
    )
    expected_dtypes = docs_df.dtypes
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{101}, {6, 102, 103}, {104}, set()]
    ):
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in removed_ids
        }
        assert docs_df.dtypes == expected_dtypes
        assert {row.doc_id for row in docs_df.collect()} == texts.keys()

    rows = plain.collect_by_id(corpus_pipeline.tokenize(spark, docs_df, sample_dir))
    assert {doc_id: row.text for doc_id, row in rows.items()} == texts | {
        105: "Mail [EMAIL] today."
    }
    for row in rows.values():
        assert row.round_trip and row.n_tokens == len(row.token_ids)
        assert row.n_chars == (None if row.text is None else len(row.text))
        assert all(row[name] == "kept" for name in CONFLICTING_COLUMNS)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, sample_dir, name):
    empty_df = read_table(spark, sample_dir, "documents").filter("false")
    assert (
        dict(corpus_pipeline.STAGES)[name](spark, empty_df, sample_dir).collect() == []
    )


def test_sample_output_has_no_pii_duplicates_or_contamination(spark, sample_dir):
    rows = plain.collect_by_id(
        corpus_pipeline.run_pipeline(spark, sample_dir).drop("token_ids")
    )
    texts = {doc_id: row.text for doc_id, row in rows.items()}
    assert len(texts) > 0.7 * len(plain.read_column(sample_dir, "documents"))
    assert all(row.round_trip for row in rows.values())
    assert not any(map(plain.certain_spans, texts.values()))
    assert len(set(texts.values())) == len(texts)
    overlap = plain.compute_contamination(
        texts, plain.read_column(sample_dir, "benchmark").items()
    )
    assert not any(
        n_hit and 20 * n_hit >= n_words for n_words, n_hit, _ in overlap.values()
    )
