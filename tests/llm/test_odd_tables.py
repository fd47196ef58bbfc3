"""Contract tests for every operator: nulls, duplicates, empty tables and column name collisions."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from parkcast.llm import bpe, pii
from parkcast.llm.cross_entropy import cross_entropy_difference
from parkcast.llm.decontamination import find_contamination
from parkcast.llm.html_text import extract_main_text
from parkcast.llm.jaccard_join import near_duplicate_groups
from parkcast.llm.licenses import scan_licenses
from parkcast.llm.quality import fit_quality, score_quality
from parkcast.llm.spotsigs import with_signatures
from parkcast.llm.tables import repartition_if_small
from parkcast.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm import plain
from tests.support import create_df, physical_plan


def labels(docs):
    return docs.selectExpr(
        "doc_id", "int(doc_id % 2) AS toxic", "int(doc_id % 2) AS quality"
    )


def items(docs):
    return docs.selectExpr("doc_id AS item_id", "text")


# Operators keyed by the output column they add.
OPERATORS = {
    "licenses": scan_licenses,
    "toxicity": lambda docs: score_toxicity(docs, fit_toxicity(docs, labels(docs))),
    "spans": lambda docs: pii.find_personal_data(docs, pii.fit_span_classifier(docs)),
    "text": lambda docs: extract_main_text(docs.withColumn("html", col("text"))),
    "quality_score": lambda docs: score_quality(docs, fit_quality(docs, labels(docs))),
    "signatures": with_signatures,
    "n_tokens": lambda docs: cross_entropy_difference(docs, docs.filter("doc_id > 4")),
    "n_shingles": near_duplicate_groups,
    "token_ids": lambda docs: bpe.encode_documents(
        docs, bpe.Tokenizer(docs.sparkSession)
    ),
    "n_hit": lambda docs: find_contamination(docs, items(docs)),
}
PASSTHROUGH_COLUMNS = [
    "label",
    "count",
    "key",
    "row",
    "word",
    "block",
    "set_key",
    "kind",
    "a.b",
]


def create_edge_case_table(spark, output_col: str):
    rows = [
        *enumerate(plain.EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "no id"),
        (None, None),
    ]
    colliding_names = (
        [*PASSTHROUGH_COLUMNS, output_col.upper()]
        if output_col != "text"
        else PASSTHROUGH_COLUMNS
    )
    extra_cols = [lit("kept").alias(name) for name in colliding_names]
    return (
        create_df(spark, "doc_id bigint, text string", rows).select("*", *extra_cols),
        rows,
    )


@pytest.mark.parametrize("result", OPERATORS)
def test_every_row_gets_a_result(spark, result):
    docs, input_rows = create_edge_case_table(spark, result)
    output_df = OPERATORS[result](docs)
    rows = output_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in input_rows
    )
    assert result.upper() not in output_df.columns
    assert all(
        row[name] == "kept"
        for row in rows
        for name in PASSTHROUGH_COLUMNS
        if name in output_df.columns
    )

    def get_results(*doc_ids) -> list:
        return [row[result] for row in rows if row.doc_id in doc_ids]

    assert None not in get_results(None, *range(len(input_rows)))
    for pair in (get_results(0, 1), get_results(3), get_results(5, 6)):
        assert pair[0] == pair[1]


@pytest.mark.parametrize("result", OPERATORS)
def test_empty_input_returns_empty_output(spark, result):
    output_df = OPERATORS[result](
        create_edge_case_table(spark, result)[0].filter("false")
    )
    assert result in output_df.columns and output_df.collect() == []


@pytest.mark.parametrize("result", ["licenses", "spans", "signatures"])
def test_native_operators_avoid_shuffles_and_python_udfs(spark, sample_dir, result):
    plan = physical_plan(
        OPERATORS[result](spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert "Python" not in plan and "Exchange" not in plan


def test_repartitions_only_with_fewer_partitions_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df, single_partition_df = (
        spark.range(10 * cores, numPartitions=n) for n in (cores, 1)
    )
    assert repartition_if_small(partitioned_df) is partitioned_df
    assert (
        repartition_if_small(single_partition_df)
        .select(spark_partition_id())
        .distinct()
        .count()
        == cores
    )
