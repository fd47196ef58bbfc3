"""Helpers for reading a corpus, checkpointing intermediate results and filtering by id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, spark_partition_id

from parkcast.llm.columns import temp_column_name
from parkcast.session import checkpoint

MAX_BROADCAST_IDS = 2_000_000
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table with few partitions across all cores. Large tables are never shuffled.

    The check reads no columns and stops at the first row with a partition id of `num_cores - 1`
    or higher.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.select(spark_partition_id().alias("split"))
    return (
        df.repartition(num_cores)
        if splits.filter(splits.split >= num_cores - 1).isEmpty()
        else df
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage and let Spark clean up its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return checkpoint(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def pick(
    df: DataFrame, ids: DataFrame, how: str = "left_semi", on: str = "doc_id"
) -> DataFrame:
    """Keep rows whose id is in the materialized `ids` table, or exclude them with `left_anti`.

    Up to `MAX_BROADCAST_IDS` ids are broadcast. Above that limit, both sides are shuffled.
    """
    key_col = temp_column_name()
    lookup_ids = ids.select(col(on).alias(key_col))
    if lookup_ids.count() <= MAX_BROADCAST_IDS:
        lookup_ids = broadcast(lookup_ids)
    return df.join(lookup_ids, col(on).eqNullSafe(col(key_col)), how)
