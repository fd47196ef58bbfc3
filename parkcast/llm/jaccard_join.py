"""Groups near-duplicate documents using an exact Jaccard similarity join on word shingles.

The join partitions the shingle universe into segments (Deng, Li, Wen and Feng, 2015; see
`segments`). A set that may differ from a match by up to `reach` shingles allocates `reach + 1`
probes across its segments. A segment's first probe finds sets with an identical subset, and its
second finds those one deletion away. Any allocation finds every match, so each set picks the one
with the shortest posting lists, which avoids hot keys caused by boilerplate.

1. Deduplicate identical sets. Prune sets with `reach + 1` subsets that no other set shares.
2. Index the remaining sets with their one-deletion neighbourhoods and allocate their probes.
3. Group sets that probe the same posting lists around a centre, so no list is expanded into pairs.
4. Verify each set against its centre. Only sets that don't link to it are compared further, in
   tiles of bounded size, each of which emits a spanning forest of its links.
5. Run connected components over the links to form the duplicate groups.
6. Count each set's links without materializing them. Sets close enough to their centre to be
   guaranteed to link to each other are aggregated, and all other pairs are verified in tiles.

Shingles and sets are compared by 64-bit hashes. Nothing is capped or sampled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from parkcast.llm.batches import apply_text_udf, to_struct_array
from parkcast.llm.columns import drop_array_nulls, sanitize_text, with_struct_fields
from parkcast.llm.components import connected_components
from parkcast.llm.segments import SimilarityCriterion, segment_keys, assign_segments
from parkcast.llm.tables import pick, materialize

# Target maximum number of shingles on each side of a tile. A set counts as at least 1/500 of this.
TILE_SHINGLES = 1_000_000

# Upper bound on the number of bands per set, even at a 1% similarity threshold.
_MAX_BANDS = 16

_LONG_LIST_TYPE = pa.list_(pa.int64())
_BAND_ASSIGNMENTS_TYPE = pa.list_(
    pa.struct({"band": pa.int64(), "reach": pa.int64(), "keys": _LONG_LIST_TYPE})
)
_SET_BAND_KEYS = ["set_key", "band"]
_POSTING_LIST_KEYS = ["key", "whole"]
_CANDIDATE_GROUP_KEYS = ["centre", "band"]


def near_duplicate_groups(
    docs: DataFrame,
    criterion: SimilarityCriterion = SimilarityCriterion(),
    text: str = "text",
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each input row.

    `n_links` is the number of other rows it links to directly, including exact duplicates.
    `component_id` is the smallest id in its connected component.

    Text is split on ASCII whitespace, with A-Z lower-cased. Null, empty and blank texts have no
    shingles and no links. Repeated rows count as exact duplicates of each other. Rows with a null
    id are linked like any other row, and other columns are ignored.
    """
    profiles, candidates, members = _generate_candidates(docs, criterion, text)
    groups = _assign_components(profiles, members, criterion, tile_shingles)
    link_counts = materialize(
        _count_links_per_row(profiles, candidates, members, criterion, tile_shingles)
    )
    return groups.join(link_counts, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        "component_id",
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    criterion: SimilarityCriterion = SimilarityCriterion(),
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each duplicate group, with all its columns.

    Rows with the same id and text are deduplicated. Different texts that share an id are all kept
    if any of them is. Texts without words and rows with a null id are also kept.
    """
    profiles, _, members = _generate_candidates(docs, criterion, text)
    flagged_ids = materialize(
        _assign_components(profiles, members, criterion, TILE_SHINGLES)
        .dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(expr("bool_or(component_id = doc_id) AS stays"), count("*").alias("rows"))
        .filter("NOT stays OR rows > 1")
    )
    unflagged_docs = pick(docs, flagged_ids, "left_anti")
    repeated_ids = flagged_ids.filter("stays")
    if repeated_ids.isEmpty():
        return unflagged_docs
    return unflagged_docs.union(
        pick(docs, repeated_ids).dropDuplicates(["doc_id", text])
    )


def _generate_candidates(
    docs: DataFrame, criterion: SimilarityCriterion, text: str
) -> tuple[DataFrame, ...]:
    """Return the row profiles, each centre's candidate sets, and their differences from it."""
    texts = docs.select("doc_id", sanitize_text(text).alias("text"))
    profiles = with_struct_fields(texts, _build_profile(criterion)).drop("text")
    profiles = materialize(profiles.withColumn("row", monotonically_increasing_id()))
    unallocated = materialize(_find_unallocated_sets(profiles))
    bands = unallocated.groupBy("set_key").agg(collect_list("band").alias("bands"))
    sets = materialize(
        _build_shingle_sets(pick(texts, unallocated), criterion).join(bands, "set_key")
    )
    candidates = _group_candidates_by_centre(
        materialize(_allocate_probes(_build_inverted_index(sets, criterion)))
    )
    return (
        profiles,
        candidates,
        materialize(_compare_with_centres(candidates, sets.drop("bands"), criterion)),
    )


def _assign_components(
    profiles: DataFrame,
    members: DataFrame,
    criterion: SimilarityCriterion,
    tile_shingles: int,
) -> DataFrame:
    """Add `component_id` to each profile."""
    centre_edges = (
        members.filter("attached")
        .select(col("centre").alias("a"), "set_key")
        .toDF("a", "b")
    )
    tile_edges = _group_into_tiles(
        members, ["centre"], col("attached"), tile_shingles
    ).applyInArrow(lambda tile: _find_spanning_links(tile, criterion), "a long, b long")
    component_ids = materialize(
        _resolve_component_ids(
            profiles, connected_components(centre_edges.union(tile_edges))
        )
    )
    labeled = profiles.join(component_ids, "set_key", "left")
    return labeled.withColumn("component_id", coalesce("component_id", "doc_id"))


def _compute_set_keys(sets: list[np.ndarray]) -> pa.Array:
    keys = np.array(
        [xxhash.xxh3_64_intdigest(shingles) for shingles in sets], np.uint64
    ).view(np.int64)
    return pa.array(keys, mask=np.array([not len(shingles) for shingles in sets]))


def _build_profile(criterion: SimilarityCriterion) -> Column:
    """Build a struct of a text's shingle count, set key (null if empty) and subset keys by band."""

    def assign_bands(shingles: np.ndarray) -> Iterator[tuple]:
        for band, n_segments, max_distance in criterion.bands(len(shingles)):
            keys, non_empty = segment_keys(shingles, band, n_segments)
            yield band, max_distance, keys[non_empty].view(np.int64)

    def profile_batch(texts: pa.Array) -> pa.Array:
        sets = criterion.shingle_sets(texts)
        return to_struct_array(
            n_shingles=[len(shingles) for shingles in sets],
            set_key=_compute_set_keys(sets),
            placings=pa.array(
                [list(assign_bands(shingles)) for shingles in sets],
                _BAND_ASSIGNMENTS_TYPE,
            ),
        )

    return apply_text_udf(
        profile_batch,
        col("text"),
        "n_shingles long, set_key long, "
        "placings array<struct<band long, reach long, keys array<long>>>",
    )


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Keep the profile with the lowest `row` for each set key."""
    set_counts = profiles.groupBy("set_key").agg(
        F.min("row").alias("first"), count("*").alias("n")
    )
    duplicates = profiles.join(
        materialize(set_counts.filter("n > 1")), "set_key"
    ).filter("row != first")
    return pick(profiles, materialize(duplicates.select("row")), "left_anti", on="row")


def _find_unallocated_sets(profiles: DataFrame) -> DataFrame:
    """Return (set, band) pairs with no zero-cost allocation, each with a representative doc_id."""
    band_assignments = (
        _deduplicate_sets(profiles)
        .select("*", posexplode("placings").alias("number", "placing"))
        .select(
            "*", "placing.*", (col("row") * _MAX_BANDS + col("number")).alias("owner")
        )
    )
    unique_key_counts = (
        band_assignments.select("owner", explode("keys").alias("key"))
        .groupBy("key")
        .agg(F.min("owner").alias("owner"), count("*").alias("owners"))
        .filter("owners = 1")
        .groupBy("owner")
        .count()
    )
    return (
        band_assignments.join(unique_key_counts, "owner", "left")
        .filter("coalesce(count, 0) <= reach")
        .select(*_SET_BAND_KEYS, "doc_id")
    )


def _build_shingle_sets(texts: DataFrame, criterion: SimilarityCriterion) -> DataFrame:
    def shingle_batch(batch: pa.Array) -> pa.Array:
        sets = criterion.shingle_sets(batch)
        signed = pa.array(
            [shingles.view(np.int64) for shingles in sets], _LONG_LIST_TYPE
        )
        return to_struct_array(set_key=_compute_set_keys(sets), shingles=signed)

    shingled = apply_text_udf(
        shingle_batch, col("text"), "set_key long, shingles array<long>"
    )
    return (
        with_struct_fields(texts, shingled)
        .select("set_key", "shingles")
        .dropDuplicates(["set_key"])
    )


def _build_inverted_index(sets: DataFrame, criterion: SimilarityCriterion) -> DataFrame:
    """Return postings that can match another set, with both posting list lengths for their key.

    A posting is either a `whole` subset or a one-deletion variant of it. `spare` is the number of
    probes, out of two per segment, that its set may skip.
    """

    def generate_postings(
        set_key: int, shingles: np.ndarray, bands: list[int]
    ) -> Iterator[dict]:
        for band, n_segments, max_distance in criterion.bands(len(shingles)):
            if band in bands:
                keys, _ = segment_keys(shingles, band, n_segments)
                segment_ids = assign_segments(shingles, n_segments)
                n_postings = n_segments + len(shingles)
                yield {
                    "set_key": np.full(n_postings, set_key),
                    "band": np.full(n_postings, band),
                    "spare": np.full(n_postings, 2 * n_segments - max_distance - 1),
                    "segment": np.append(np.arange(n_segments), segment_ids),
                    "key": np.append(keys, keys[segment_ids] - shingles).view(np.int64),
                    "whole": np.arange(n_postings) < n_segments,
                }

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, shingles, bands in zip(*batch.columns):
                unsigned = shingles.values.to_numpy().view(np.uint64)
                yield from map(
                    pa.record_batch,
                    generate_postings(key.as_py(), unsigned, bands.as_py()),
                )

    postings = sets.select("set_key", "shingles", "bands").mapInArrow(
        index_batches,
        "set_key long, band long, spare long, segment long, key long, whole boolean",
    )
    list_lengths = materialize(
        postings.groupBy("key")
        .agg(count_if("whole").alias("wholes"), count_if(~col("whole")).alias("cuts"))
        .filter("wholes > 0 AND wholes + cuts > 1")
    )
    return postings.join(list_lengths, "key")


def _allocate_probes(index: DataFrame) -> DataFrame:
    """Return the posting lists that each set with candidates probes (`looks_up`) or appears in.

    Each set skips its most expensive probes. A segment's second probe never costs less than its
    first, so it is never selected alone. `oddness` is lowest for the most representative sets:
    those whose subsets are most widely shared.
    """
    segment_costs = (
        index.repartition(*_SET_BAND_KEYS)
        .groupBy(*_SET_BAND_KEYS, "spare", "segment")
        .agg(
            expr("sum(if(whole, wholes - 1, 0)) AS equal"),
            expr("sum(if(whole, cuts, wholes)) AS near"),
            collect_list(struct(*_POSTING_LIST_KEYS)).alias("entries"),
        )
    )
    set_window = Window.partitionBy(*_SET_BAND_KEYS)
    is_second_probe = col("unit") == 1
    cost_desc_window = set_window.orderBy(desc("cost"), desc("unit"), "segment")
    is_selected = row_number().over(cost_desc_window) > col("spare")
    costs = posexplode(array("equal", greatest("equal", "near"))).alias("unit", "cost")
    outlier_score = -F.sum(log1p("equal")).over(set_window)
    probes = (
        segment_costs.select("*", costs)
        .withColumn("finds", is_selected & (col("cost") > 0))
        .withColumns({"any": F.max("finds").over(set_window), "oddness": outlier_score})
        .filter("any")
        .select(*_SET_BAND_KEYS, "oddness", "unit", "finds", inline("entries"))
    )

    def build_role(condition: Column, is_probe: bool, is_whole: Column) -> Column:
        return when(
            condition, struct(lit(is_probe).alias("looks_up"), is_whole.alias("whole"))
        )

    is_whole = col("whole")
    has_candidates = col("finds")
    roles = array(
        build_role(~is_second_probe, False, is_whole),
        build_role(has_candidates & ~is_second_probe & is_whole, True, is_whole),
        build_role(has_candidates & is_second_probe, True, ~is_whole),
    )
    return probes.select(
        *_SET_BAND_KEYS, "oddness", "key", inline(drop_array_nulls(roles))
    )


def _group_candidates_by_centre(allocations: DataFrame) -> DataFrame:
    """Return (centre, band, set_key, seeks) for probing sets and their candidates, with duplicates.

    A set's centre is the most representative set in the posting lists it probes. Each list is read
    once per centre, regardless of how many sets probe it.
    """
    postings = allocations.filter("NOT looks_up")
    best = F.min(struct("oddness", "set_key")).alias("best")
    representatives = materialize(postings.groupBy(*_POSTING_LIST_KEYS).agg(best))
    centre = (
        F.min("best")
        .over(Window.partitionBy(*_SET_BAND_KEYS))["set_key"]
        .alias("centre")
    )
    probes = (
        allocations.filter("looks_up")
        .join(representatives, _POSTING_LIST_KEYS)
        .select(centre, *_SET_BAND_KEYS, *_POSTING_LIST_KEYS)
    )
    candidates = (
        probes.select("centre", *_POSTING_LIST_KEYS)
        .distinct()
        .join(postings, _POSTING_LIST_KEYS)
    )
    probing_sets = probes.select(
        *_CANDIDATE_GROUP_KEYS, "set_key", lit(True).alias("seeks")
    )
    return probing_sets.union(
        candidates.select(*_CANDIDATE_GROUP_KEYS, "set_key", lit(False))
    )


def _compare_with_centres(
    candidates: DataFrame, sets: DataFrame, criterion: SimilarityCriterion
) -> DataFrame:
    """Add each member's `size`, `changes` from its centre, and whether they link (`attached`).

    `changes` is the symmetric difference from the centre. Two members have the same symmetric
    difference as their `changes`, which are small and therefore cheap to compare.
    """
    symmetric_diff = concat(
        array_except("shingles", "central"), array_except("central", "shingles")
    )
    combined_size = size("shingles").cast("long") + size("central")
    return (
        candidates.groupBy("centre", "set_key")
        .agg(F.max("seeks").alias("seeks"))
        .filter("set_key != centre")
        .join(sets, "set_key")
        .join(sets.toDF("centre", "central"), "centre")
        .withColumns({"size": size("shingles").cast("long"), "changes": symmetric_diff})
        .withColumn("attached", criterion.links(combined_size, size("changes")))
        .drop("shingles", "central")
    )


def _count_links_per_row(
    profiles: DataFrame,
    candidates: DataFrame,
    members: DataFrame,
    criterion: SimilarityCriterion,
    tile_shingles: int,
) -> DataFrame:
    """Return the per-row `n_links` for every set that has exact duplicates or links.

    To avoid double counting, a pair counts only in the primary band of its smaller set (`at_home`),
    and for each of its sets only at the centre where that set probes. Two members differ by at most
    the sum of their changes, so all members that are `close` to their centre link to each other.
    """
    set_stats = materialize(
        profiles.dropna(subset="set_key")
        .groupBy("set_key")
        .agg(count("*").alias("copies"), F.max("n_shingles").alias("size"))
    )
    band_members = materialize(
        candidates.groupBy(*_CANDIDATE_GROUP_KEYS, "set_key")
        .agg(F.max("seeks").alias("seeks"))
        .join(set_stats, "set_key")
        .join(
            members.select("centre", "set_key", "changes"),
            ["centre", "set_key"],
            "left",
        )
        .withColumn("changes", coalesce("changes", array()))
        .withColumn("at_home", col("size") <= col("band"))
        .withColumn("close", criterion.links(col("size"), size("changes")))
    )
    close_members = band_members.filter("close")
    totals = materialize(
        close_members.groupBy(*_CANDIDATE_GROUP_KEYS).agg(
            expr("sum(copies) AS all_rows"),
            expr("sum(if(at_home, copies, 0)) AS home_rows"),
        )
    )
    guaranteed_counts = close_members.filter("seeks").join(
        totals, _CANDIDATE_GROUP_KEYS
    )
    verified_counts = _group_into_tiles(
        band_members, _CANDIDATE_GROUP_KEYS, col("close"), tile_shingles
    ).applyInArrow(
        lambda tile: _count_tile_links(tile, criterion), "set_key long, n_links long"
    )
    return (
        verified_counts.union(
            guaranteed_counts.selectExpr(
                "set_key", "if(at_home, all_rows - copies, home_rows)"
            )
        )
        .union(set_stats.selectExpr("set_key", "copies - 1"))
        .filter("n_links > 0")
        .groupBy("set_key")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _group_into_tiles(
    members: DataFrame, group_keys: list[str], is_resolved: Column, tile_shingles: int
) -> GroupedData:
    """Build tiles pairing each probing set with all of its group, unless both are resolved."""

    def count_blocks(on_side: Column, name: str) -> Column:
        weight = greatest(size("changes"), lit(tile_shingles // 500 + 1))
        return ceil(F.sum(when(on_side, weight)) / tile_shingles).alias(name)

    def build_side_filters(task: Column) -> tuple[Column, Column]:
        """Return the predicates for a task's left and right sides.

        Task 0 compares unresolved probing sets with all members. Task 1 compares unresolved
        non-probing sets with resolved probing sets.
        """
        is_probing = col("seeks")
        return (
            ~is_resolved & (is_probing == (task == 0)),
            (task == 0) | is_probing & is_resolved,
        )

    def build_grid_shape(task: Column) -> Column:
        return struct(
            task.alias("task"),
            *map(count_blocks, build_side_filters(task), ("rows", "columns")),
        )

    grid_shapes = materialize(
        members.groupBy(*group_keys)
        .agg(
            array(build_grid_shape(lit(0)), build_grid_shape(lit(1))).alias("shapes"),
            count("*").alias("n"),
        )
        .filter("n > 1")
        .select(*group_keys, inline("shapes"))
        .filter("rows > 0 AND columns > 0")
    )
    is_left, (left_filter, right_filter) = col("left"), build_side_filters(col("task"))
    sides = drop_array_nulls(array(when(left_filter, True), when(right_filter, False)))
    block_id = pmod(
        xxhash64("set_key"), when(is_left, col("rows")).otherwise(col("columns"))
    )
    n_opposite_blocks = when(is_left, col("columns")).otherwise(col("rows"))
    tile_coords = when(is_left, array(block_id, "facing")).otherwise(
        array("facing", block_id)
    )
    # Assign a centre's tiles to partitions round-robin. Hash partitioning would cause skew, and
    # Spark would coalesce partitions that are small to read but expensive to verify.
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = pmod(
        F.hash(*group_keys, "task") + col("tile"), lit(n_partitions)
    ).cast("int")
    return (
        members.join(grid_shapes, group_keys)
        .filter(left_filter | right_filter)
        .withColumn("left", explode(sides))
        .withColumn("facing", explode(sequence(lit(0), n_opposite_blocks - 1)))
        .withColumn("tile", tile_coords[0] * col("columns") + tile_coords[1])
        .select(partition_id.alias("turn"), "task", "tile", "left", *members.columns)
        .repartitionById(n_partitions, "turn")
        .groupBy("turn", *group_keys, "task", "tile")
    )


def _verify_tile_pairs(
    tile: pa.Table, criterion: SimilarityCriterion
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index of each left row in a tile and the indices of the right rows it links to."""
    sizes, is_left = (tile[name].to_numpy() for name in ("size", "left"))
    changes = tile["changes"].combine_chunks()
    counts = changes.value_lengths().to_numpy().astype(np.int64)
    offsets = np.append(0, np.cumsum(counts))
    codes = changes.flatten().dictionary_encode().indices.to_numpy()
    right_rows = np.flatnonzero(~is_left)
    # A centre has no changes. The sentinel code keeps its empty slice in bounds if it comes last.
    right_codes = np.append(codes[np.repeat(~is_left, counts)], len(codes))
    right_counts = counts[right_rows]
    right_sizes = sizes[right_rows]
    right_starts = np.cumsum(right_counts) - right_counts

    code_mask = np.zeros(len(codes) + 1, bool)
    for left_row in np.flatnonzero(is_left):
        left_codes = codes[offsets[left_row] : offsets[left_row + 1]]
        code_mask[left_codes] = True
        overlaps = np.add.reduceat(code_mask[right_codes], right_starts, dtype=np.int64)
        code_mask[left_codes] = False
        distances = (
            counts[left_row] + right_counts - 2 * np.minimum(overlaps, right_counts)
        )
        yield left_row, right_rows[
            criterion.links(sizes[left_row] + right_sizes, distances)
        ]


def _count_tile_links(tile: pa.Table, criterion: SimilarityCriterion) -> pa.Table:
    """Count the rows that each probing set links to within a tile.

    Sets marked `close` accumulate their counts on the right side, and all others on the left.
    """
    keys, copies, in_primary_band, is_probing, is_close = (
        tile[name].to_numpy()
        for name in ("set_key", "copies", "at_home", "seeks", "close")
    )
    counts = np.zeros(len(keys), np.int64)
    for left_row, linked in _verify_tile_pairs(tile, criterion):
        neighbours = linked[
            (keys[linked] != keys[left_row])
            & (in_primary_band[linked] | in_primary_band[left_row])
        ]
        counts[left_row] = copies[neighbours].sum()
        counts[neighbours[is_close[neighbours]]] += copies[left_row]
    output_mask = is_probing & (counts > 0)
    return pa.table({"set_key": keys[output_mask], "n_links": counts[output_mask]})


def _find_spanning_links(tile: pa.Table, criterion: SimilarityCriterion) -> pa.Table:
    """Return a spanning forest of a tile's links."""
    keys = tile["set_key"].to_numpy()
    tree_ids = keys.copy()
    edges = []
    for left_row, linked in _verify_tile_pairs(tile, criterion):
        linked_trees, first_indices = np.unique(tree_ids[linked], return_index=True)
        edges += [
            (keys[left_row], keys[right_row])
            for right_row in linked[first_indices[linked_trees != tree_ids[left_row]]]
        ]
        tree_ids[np.isin(tree_ids, linked_trees)] = tree_ids[left_row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _resolve_component_ids(profiles: DataFrame, components: DataFrame) -> DataFrame:
    """Return the `component_id` of every set that has exact duplicates or links."""
    set_components = materialize(
        profiles.dropna(subset="set_key")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .join(components.toDF("set_key", "component"), "set_key", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .select(
            "set_key", "doc_id", coalesce("component", "set_key").alias("component")
        )
    )
    min_doc_ids = materialize(
        set_components.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    return set_components.join(min_doc_ids, "component").select(
        "set_key", "component_id"
    )
