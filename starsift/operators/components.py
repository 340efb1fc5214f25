"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.lookup import lookup
from starsift.sources.workspace import materialize

# Reusing a seed lets the largest cluster keep the lowest hash and merge all its neighbours at once.
_PASSES_PER_SEED = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute `(node, component)` from undirected `(source, target)` edges.

    Each component is identified by one of its nodes. Each pass merges every node into a
    pseudo-randomly chosen neighbour or leaves it unchanged. The graph shrinks by a constant factor
    in expectation, so even a path of a million nodes takes only a few dozen passes, each cheaper
    than the last. A node with only a self-loop is its own component.
    """
    mappings = []
    for n_passes in itertools.count():
        seed = n_passes // _PASSES_PER_SEED
        mappings.append(materialize(_choose_representatives(edges, seed)))
        edges = materialize(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "final")
        resolved = lookup(mapping, final_labels, "component", how="left")
        components = materialize(
            resolved.select("node", F.coalesce("final", "component").alias("component"))
        )
    return components


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    source, target = (
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("priority"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("source", "target")
    )
    candidates = edges.select(
        F.explode(F.array("source", "target")).alias("node"),
        F.least(source, target).alias("best"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("best.node", "best.priority").alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace endpoints with their representatives, then drop self-loops and duplicate edges."""
    relabelled = lookup(edges, mapping.toDF("source", "a"), "source")
    relabelled = lookup(
        relabelled, mapping.toDF("target", "b"), "target", skew_like=edges
    )
    return (
        relabelled.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("source"), F.greatest("a", "b").alias("target"))
        .distinct()
    )
