"""Distributed connected components for graphs too large for one machine."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from parkcast.llm.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the edge list (`a`, `b`) to a representative node of its `component`.

    Each iteration contracts every node into the minimum node within two hops, under a new random
    ordering (Łącki, Mirrokni and Włodarczyk, 2018). A star graph takes one iteration, and any graph
    O(log n). Each iteration is materialized to limit recomputation after executor loss.
    """
    edges = materialize(edges.filter("a != b").select("a", "b"))
    mappings = []
    for seed in count():
        mappings.append(materialize(_min_within_two_hops(edges, seed)))
        relabeled_df = edges.join(mappings[-1].toDF("a", "to_a"), "a").join(
            mappings[-1].toDF("b", "to_b"), "b"
        )
        endpoints = "to_a", "to_b"
        edges = materialize(
            relabeled_df.filter("to_a != to_b")
            .select(least(*endpoints).alias("a"), greatest(*endpoints).alias("b"))
            .distinct()
        )
        if edges.isEmpty():
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined_df = mapping.join(
            components.toDF("component", "later"), "component", "left"
        )
        components = joined_df.select(
            "node", coalesce("later", "component").alias("component")
        )
    return components


def _min_within_two_hops(edges: DataFrame, seed: int) -> DataFrame:
    def select_min_component(candidates: DataFrame) -> DataFrame:
        min_component = min_by("component", xxhash64(lit(seed), "component"))
        return candidates.groupBy("node").agg(min_component.alias("component"))

    endpoints = explode(array("a", "b"))
    candidates = edges.select(endpoints.alias("node"), "a", "b").select(
        "node", endpoints.alias("component")
    )
    # Materialize this side of the join so Spark can split partitions skewed by high-degree nodes.
    one_hop_min = materialize(select_min_component(candidates)).toDF(
        "other", "component"
    )
    symmetric_edges = edges.toDF("node", "other").union(edges.select("b", "a"))
    return select_min_component(symmetric_edges.join(one_hop_min, "other"))
