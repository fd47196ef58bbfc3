"""Jobs that apply the text operators to the tables in a data directory.

`documents` has `doc_id` and `text`, `labels` has `doc_id`, `quality` and `toxic` for some of them,
`pages` has `page_id`, `url` and `html`, and `benchmark` has `item_id` and `text`. Each job returns
one row per document or page, with large values reduced to SHA-256 digests for comparing runs.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from parkcast.llm import bpe, pii, quality, toxicity
from parkcast.llm.cross_entropy import cross_entropy_difference
from parkcast.llm.decontamination import find_contamination
from parkcast.llm.html_text import extract_main_text
from parkcast.llm.jaccard_join import near_duplicate_groups
from parkcast.llm.license_templates import CORE_NAMES
from parkcast.llm.licenses import scan_licenses
from parkcast.llm.pii_kinds import KINDS
from parkcast.llm.segments import SimilarityCriterion
from parkcast.llm.tables import read_table, repartition_if_small
from parkcast.llm.training import held_out

# Dropping a good document costs more than keeping a poor one.
QUALITY_THRESHOLD = 0.3


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences that each document declares.

    `n_base`, `base_labels`, `first_word` and `last_word` cover only the three core licence names.
    `labels` lists every licence found, and `score` is the highest template coverage.
    """

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    all_matches = col("licenses")
    core_matches = F.filter(
        all_matches, lambda match: match["template"].isin(*(t.text for t in CORE_NAMES))
    )
    return scan_licenses(documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(core_matches).cast("long").alias("n_base"),
        array_min(core_matches["start"]).alias("first_word"),
        array_max(core_matches["start"]).alias("last_word"),
        format_labels(core_matches).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        coalesce(array_max(all_matches["coverage"]), lit(0.0)).alias("score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, using a model trained without the `held_out` labels."""
    scored = toxicity.score_toxicity(
        documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return _to_predictions(scored, col("toxicity"), toxicity.THRESHOLD)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the PII spans in each document, formatted as `kind:start:end`.

    The counts and the digest cover spans identified by format alone (`certain`); `spans` also
    includes those that the classifier accepts.
    """

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    docs = documents(spark, data_dir)
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return pii.find_personal_data(docs, pii.fit_span_classifier(docs)).select(
        "doc_id",
        *(
            count_spans(kind.name).alias(f"n_{kind.name}")
            for kind in KINDS
            if kind.certain
        ),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(
        repartition_if_small(read_table(spark, data_dir, "pages"))
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, using a model trained without the `held_out` labels."""
    docs = documents(spark, data_dir)
    forest = quality.fit_quality(docs, training_labels(spark, data_dir))
    return _to_predictions(
        quality.score_quality(docs, forest), col("quality_score"), QUALITY_THRESHOLD
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank documents by cross-entropy difference: high-quality, non-toxic text vs. the corpus."""
    in_domain_labels = training_labels(spark, data_dir).filter(
        "quality = 1 AND toxic = 0"
    )
    return cross_entropy_difference(documents(spark, data_dir), in_domain_labels)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents with at least 85% Jaccard similarity on four-word shingles."""
    return near_duplicate_groups(
        documents(spark, data_dir), SimilarityCriterion(words=4, percent=85)
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as tokens and decode them again."""

    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        packed = (ids.values.to_numpy().astype("<u4") for ids in id_lists)
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()
        )

    tokenizer = bpe.Tokenizer(spark)
    encoded = bpe.encode_documents(documents(spark, data_dir), tokenizer)
    return bpe.decode_documents(encoded, tokenizer).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        arrow_udf(hash_token_ids, "string")("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document overlaps with benchmark items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs across the available cores."""
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table, excluding the held-out split."""
    return read_table(spark, data_dir, "labels").filter(~held_out())


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the training labels in `data_dir`."""
    return toxicity.fit_toxicity(
        documents(spark, data_dir), training_labels(spark, data_dir)
    )


def _to_predictions(scored: DataFrame, score: Column, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
    )
