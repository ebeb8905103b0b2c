"""Connected components for graphs of any size. Each iteration is materialised in the workspace."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from txnrisk.operators.skew import skew_safe_join
from txnrisk.storage.workspace import Snapshot


def connected_components(edges_df: DataFrame) -> Snapshot:
    """Return the ``component`` of each ``node`` in an edge list with columns ``one`` and ``other``.

    Each iteration assigns every node to a nearby leader and merges nodes that share one (Łącki,
    Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018). One
    iteration contracts a star of any size, and shrinks even a path to about a third of its length.
    """
    levels: list[Snapshot] = []
    edges = Snapshot(_deduplicate_edges(edges_df))
    while edges.count or not levels:
        levels.append(_choose_leaders(edges.rows, seed=len(levels)))
        contracted_df = _relabel_nodes(
            _relabel_nodes(edges.rows, "one", levels[-1]), "other", levels[-1]
        )
        previous_edges = edges
        edges = Snapshot(_deduplicate_edges(contracted_df))
        previous_edges.discard()
    edges.discard()

    labels = levels.pop()
    while levels:
        fine_labels, coarse_labels = levels.pop(), labels
        labels = Snapshot(_relabel_nodes(fine_labels.rows, "component", coarse_labels))
        fine_labels.discard()
        coarse_labels.discard()
    return labels


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = least("one", "other").alias("one"), greatest("one", "other").alias(
        "other"
    )
    return edges_df.filter(col("one") != col("other")).select(*endpoints).distinct()


def _choose_leaders(edges_df: DataFrame, seed: int) -> Snapshot:
    """Map each node to the node with the smallest hash within two hops."""
    adjacency_df = edges_df.selectExpr(
        "stack(2, one, other, other, one) AS (node, neighbour)"
    )
    with Snapshot(_find_min_neighbour(adjacency_df, seed)) as one_hop_leaders:
        return Snapshot(
            _find_min_neighbour(
                _relabel_nodes(adjacency_df, "neighbour", one_hop_leaders), seed
            )
        )


def _find_min_neighbour(adjacency_df: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("name"))
        for endpoint in ("node", "neighbour")
    ]
    return adjacency_df.groupBy("node").agg(
        F.min(least(*ranked_endpoints))["name"].alias("component")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: Snapshot) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmapped nodes unchanged."""
    targets_df = mapping.rows.select(
        col("node").alias(column), col("component").alias("target")
    )
    joined_df = skew_safe_join(df, targets_df, [column], "left", mapping.is_small)
    return joined_df.withColumn(column, coalesce("target", column)).drop("target")
