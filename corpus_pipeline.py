"""Convert raw documents into training tokens with `run_pipeline(spark, data_dir)`.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage. All
stages but the last preserve the input columns, regardless of their names. Documents are never
dropped for having null or empty text, and an empty input produces an empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from parkcast.llm import bpe, jobs, pii, toxicity
from parkcast.llm.columns import sanitize_text, with_struct_fields
from parkcast.llm.decontamination import find_contamination
from parkcast.llm.jaccard_join import drop_near_duplicates
from parkcast.llm.tables import read_table, repartition_if_small, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `data_dir`."""
    model = jobs.toxicity_model(spark, data_dir)
    is_non_toxic = col("toxicity") < toxicity.THRESHOLD
    return _apply_filter(
        docs, lambda df: toxicity.score_toxicity(df, model).filter(is_non_toxic)
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping one per group."""
    return drop_near_duplicates(repartition_if_small(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their content in the `benchmark` table."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return _apply_filter(
        docs, lambda df: find_contamination(df, benchmark).filter("!contaminated")
    )


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with tags like `[EMAIL]` and recompute `n_chars` for modified rows."""
    docs = repartition_if_small(docs)
    masked_df = pii.mask_personal_data(_pack_rows(docs), pii.fit_span_classifier(docs))
    masked_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        masked_row = masked_row.withField("n_chars", length)
    is_changed = col("text") != col("row.text")
    return masked_df.select(
        when(is_changed, masked_row).otherwise(col("row")).alias("row")
    ).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trip` (whether the IDs decode back to the text)."""
    tokenized_df = with_struct_fields(
        repartition_if_small(docs),
        bpe.Tokenizer(spark).encode_checked(sanitize_text("text")),
    )
    return tokenized_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("tokens", tokenize),
]


def run_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing the output of each stage."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select `text` and pack all columns into a `row` struct so operators can't overwrite them."""
    return docs.select("text", struct("*").alias("row"))


def _apply_filter(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return filter_fn(_pack_rows(repartition_if_small(docs))).select("row.*")
