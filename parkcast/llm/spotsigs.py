"""Fingerprints documents with spot signatures (Theobald, Siddharth and Paepcke, 2008).

A spot is a stopword (the anchor) and the chain of content words that follows it. Spots are frequent
in prose and rare in boilerplate, so copies of an article stay similar across page templates.

To cover lists and other languages, a text's first and last chains are also included. In passages
without anchors, one chain in eight is sampled by the hash of its first word.

This module uses only built-in expressions.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    get,
    greatest,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from parkcast.llm.columns import (
    let,
    drop_array_nulls,
    sanitize_text,
    with_struct_fields,
    tokenize_words,
)
from parkcast.llm.common_words import COMMON_WORDS
from parkcast.llm.tables import materialize

# Approximate number of sets on each side of a join tile when many sets share a signature.
TILE_SETS = 500

# Fall back to hash sampling after this many consecutive content words without an anchor.
_FALLBACK_WORDS = 12
_FALLBACK_SPACING = 8
# Tolerance on bounds, so that rounding never prunes a pair that is exactly on a boundary.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSigsConfig:
    """Spot settings: take `chain` content words, `distance` apart, after one of the `anchors`."""

    chain: int = 3
    distance: int = 1
    anchors: tuple[str, ...] = tuple(COMMON_WORDS)


def signatures(text: Column, spots: SpotSigsConfig = SpotSigsConfig()) -> Column:
    """Return a text's sorted, distinct 64-bit spot hashes. Empty only if the text has no words."""
    chain_span = (spots.chain - 1) * spots.distance + 1

    def build_signatures(words: Column) -> Column:
        def hash_spots(positions: Column) -> Column:
            def hash_spot(position: Column, i: Column) -> Column:
                indices = (
                    get(positions, i + k * spots.distance) for k in range(spots.chain)
                )
                chain = [get(words, index) for index in indices]
                is_anchored = position - coalesce(get(positions, i - 1), lit(-1)) > 1
                is_first_or_last = (i == 0) | (i == F.size(positions) - chain_span)
                needs_fallback = (
                    position - get(positions, i - _FALLBACK_WORDS) == _FALLBACK_WORDS
                )
                is_sampled = needs_fallback & (
                    xxhash64(words[position]) % _FALLBACK_SPACING == 0
                )
                signature = xxhash64(get(words, position - 1), *chain)
                return when(is_anchored | is_first_or_last | is_sampled, signature)

            only_anchors = (F.size(positions) == 0) & (F.size(words) > 0)
            hashes = sort_array(
                array_distinct(drop_array_nulls(transform(positions, hash_spot)))
            )
            return when(only_anchors, array(xxhash64(words))).otherwise(hashes)

        content_positions = transform(
            words, lambda word, i: when(~word.isin(*spots.anchors), i)
        )
        return let(drop_array_nulls(content_positions), hash_spots)

    return let(tokenize_words(text), build_signatures)


def serialize_signatures(signature_set: Column) -> Column:
    """Serialize a signature set as a comma-separated string of hexadecimal values."""
    return array_join(transform(signature_set, lambda signature: F.hex(signature)), ",")


def length_partition(size: Column, threshold: float) -> Column:
    """Partition sets by size so that pairs meeting `threshold` are at most one partition apart."""
    return F.floor(log(greatest(size, lit(1))) / (_EPSILON - math.log(threshold)))


def jaccard_similarity(left: Column, right: Column, floor: float = 0.02) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if it is below `floor`.

    The intersection is skipped if the sizes rule out reaching `floor`. Two empty sets score 1.
    """
    sizes = F.size(left), F.size(right)
    within_one_partition = (
        F.abs(length_partition(sizes[0], floor) - length_partition(sizes[1], floor))
        <= 1
    )
    passes_length_filter = least(*sizes) >= floor * greatest(*sizes) - _EPSILON

    def compute_jaccard(overlap: Column) -> Column:
        similarity = overlap / (sizes[0] + sizes[1] - overlap)
        return when(similarity >= floor, similarity).otherwise(0.0)

    return (
        when(sizes[0] + sizes[1] == 0, 1.0)
        .when(
            within_one_partition & passes_length_filter,
            let(F.size(array_intersect(left, right)), compute_jaccard),
        )
        .otherwise(0.0)
    )


def with_signatures(
    docs: DataFrame,
    spots: SpotSigsConfig = SpotSigsConfig(),
    text: str = "text",
    output: str = "signatures",
) -> DataFrame:
    """Add the signature set of each text as the `output` column.

    Identical texts get identical sets, and null and empty texts get the empty set. See
    `parkcast.llm` for the handling of duplicate rows, empty tables and other columns.
    """
    return with_struct_fields(
        docs, struct(signatures(sanitize_text(text), spots).alias(output))
    )


def match_fingerprints(
    docs: DataFrame,
    threshold: float = 0.8,
    spots: SpotSigsConfig = SpotSigsConfig(),
    text: str = "text",
    tile_sets: int = TILE_SETS,
) -> tuple[DataFrame, DataFrame]:
    """Return (members, links) for all documents with signature similarity of at least `threshold`.

    Documents with identical sets form an equivalence class, identified by its smallest id.
    `members` has `doc_id` and `class_id` for each row; a document without words is its own class.
    `links` has `class_id`, a greater `other_id` and their `similarity`. A class whose ids are all
    null has no links.

    To limit skew, sets that share a signature are joined in tiles of about `tile_sets` per side,
    spreading large groups of near-duplicates over many tasks. Tile size never affects the result.
    """
    fingerprints = with_signatures(docs.select("doc_id", text), spots, text).drop(text)
    digest = when(
        F.size("signatures") > 0, sha2(serialize_signatures(col("signatures")), 256)
    )
    fingerprints = materialize(fingerprints.withColumn("digest", digest))
    classes = materialize(
        fingerprints.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("class_id"), first("signatures").alias("signatures"))
    )
    members = fingerprints.drop("signatures").join(
        classes.drop("signatures"), "digest", "left"
    )
    other_classes = classes.select(
        col("class_id").alias("other_id"), col("signatures").alias("other")
    )
    similarity = jaccard_similarity(col("signatures"), col("other"), threshold).alias(
        "similarity"
    )
    candidates = _generate_candidate_pairs(
        _build_prefix_index(classes, threshold), tile_sets
    )
    pairs = candidates.join(classes, "class_id").join(other_classes, "other_id")
    return (
        members.select("doc_id", coalesce("class_id", "doc_id").alias("class_id")),
        with_struct_fields(pairs, struct(similarity))
        .filter("similarity > 0")
        .select("class_id", "other_id", "similarity"),
    )


def _build_prefix_index(classes: DataFrame, threshold: float) -> DataFrame:
    """Index each class's rarest signatures with its length partition, omitting unshared ones.

    Prefix filtering: a set that shares none of its rarest `(1 - threshold) * size + 1` signatures
    can't reach the threshold, so frequent signatures are rarely indexed.
    """
    postings = classes.select(
        "class_id",
        F.size("signatures").alias("size"),
        explode("signatures").alias("signature"),
    )
    shared_signatures = materialize(
        postings.groupBy("signature").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("class_id").orderBy(
        desc("count"), "signature"
    )
    return materialize(
        postings.join(shared_signatures, "signature")
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") >= threshold * col("size") - _EPSILON)
        .select(
            "class_id",
            "signature",
            length_partition(col("size"), threshold).alias("part"),
        )
    )


def _generate_candidate_pairs(index: DataFrame, tile_sets: int) -> DataFrame:
    """Return pairs in the same or adjacent length partitions that share an indexed signature."""
    num_slices = ceil(count("*") / tile_sets).alias("slices")
    sliced_index = index.join(
        materialize(index.groupBy("signature").agg(num_slices)), "signature"
    )

    def salt_and_replicate(salt_col: str, replica_col: str) -> DataFrame:
        salted = sliced_index.withColumn(
            salt_col, pmod(xxhash64("class_id"), col("slices"))
        )
        all_salts = explode(sequence(lit(0), col("slices") - 1))
        return salted.withColumn(replica_col, all_salts).drop("slices")

    probe_partitions = explode(array("part", col("part") + 1))
    probes = salt_and_replicate("column", "row").withColumn("part", probe_partitions)
    join_keys = ["signature", "part", "row", "column"]
    # Tiles are small as input but expensive to join, so AQE must not coalesce partitions by size.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_cols = "class_id", "other_id"
    return (
        salt_and_replicate("row", "column")
        .repartition(num_partitions, *join_keys)
        .join(probes.withColumnRenamed(*id_cols), join_keys)
        .filter("class_id != other_id")
        .select(least(*id_cols).alias("class_id"), greatest(*id_cols).alias("other_id"))
        .distinct()
    )
