"""Risk propagation from users with known fraud to their merchants, and on to other users."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from txnrisk.operators.skew import skew_safe_join, get_chunk_size
from txnrisk.storage.workspace import Snapshot, cached

_ITERATIONS_PER_SNAPSHOT = 3
_EDGES_PER_PARTITION = 4_000_000


def propagate_risk(
    transactions: DataFrame,
    seed_users: DataFrame,
    iterations: int = 10,
    prior_weight: float = 0.15,
) -> DataFrame:
    """Compute the risk of every user and merchant. The prior is 1 for ``seed_users``, otherwise 0.

    Each iteration sets a merchant's risk to the mean risk of its users, then sets a user's risk to
    a weighted average of their prior and the mean risk of their merchants.

    Node ids are assigned once. The edges are then partitioned once per direction, with high-degree
    nodes salted according to their degree, so that an iteration shuffles only risks, never edges.
    """
    pairs = Snapshot(transactions.select("user_id", "merchant").dropna().distinct())
    priors = seed_users.withColumn("prior", lit(1.0))
    users = _assign_node_ids(
        pairs.rows.groupBy("user_id").count().join(priors, "user_id", "left"), "user"
    )
    merchants = _assign_node_ids(pairs.rows.groupBy("merchant").count(), "merchant")
    joined = skew_safe_join(pairs.rows, users.rows, ["user_id"], small=users.is_small)
    joined = skew_safe_join(
        joined, merchants.rows, ["merchant"], small=merchants.is_small
    )
    edges = Snapshot(joined.drop("user_id", "merchant").fillna({"prior": 0.0}))
    pairs.discard()

    to_merchants = _DirectedEdges(edges, "user", "merchant")
    to_users = _DirectedEdges(edges, "merchant", "user")
    weighted_risk = F.max("prior") * prior_weight + avg("risk") * (1 - prior_weight)
    user_risks = users.rows.withColumn("risk", zeroifnull("prior"))
    snapshot = None
    with cached(to_merchants.edges), cached(to_users.edges):
        for remaining in reversed(range(iterations)):
            merchant_risks = to_merchants.spread(user_risks, avg("risk"))
            if remaining % _ITERATIONS_PER_SNAPSHOT == 0:
                previous_snapshot, snapshot = snapshot, Snapshot(merchant_risks)
                merchant_risks = snapshot.rows
                if previous_snapshot:
                    previous_snapshot.discard()
            user_risks = to_users.spread(merchant_risks, weighted_risk)
        user_risks = Snapshot(user_risks).rows
    edges.discard()
    return _build_risk_report(users, user_risks, "user", "user_id").union(
        _build_risk_report(merchants, merchant_risks, "merchant", "merchant")
    )


def _assign_node_ids(degrees: DataFrame, node_type: str) -> Snapshot:
    nodes = degrees.withColumnRenamed("count", f"{node_type}_degree")
    return Snapshot(nodes.withColumn(f"{node_type}_no", monotonically_increasing_id()))


def _build_risk_report(
    nodes: Snapshot, risks: DataFrame, node_type: str, name_column: str
) -> DataFrame:
    return nodes.rows.join(
        risks.select(f"{node_type}_no", "risk"), f"{node_type}_no"
    ).select(
        lit(node_type).alias("node_type"),
        col(name_column).alias("node_name"),
        col(f"{node_type}_degree").alias("degree"),
        "risk",
    )


def _choose_partition_count(edges: Snapshot) -> int:
    """Scale the partition count to the graph, since Spark does not coalesce cached partitions."""
    parallelism = edges.rows.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, edges.count // _EDGES_PER_PARTITION)


class _DirectedEdges:
    """Edges salted and partitioned for propagating risk from ``origin`` to ``target`` nodes."""

    def __init__(self, edges: Snapshot, origin: str, target: str):
        self._salts = ceil(
            col(f"{origin}_degree") / get_chunk_size(edges.rows, edges.count)
        )
        self._slot = [f"{origin}_no", "salt"]
        self._target = target
        salted = edges.rows.withColumn(
            "salt", pmod(xxhash64(f"{target}_no"), self._salts)
        )
        projected = salted.select(*self._slot, f"{target}_no", "prior")
        self.edges = projected.repartition(_choose_partition_count(edges), *self._slot)

    def spread(self, risks: DataFrame, risk_aggregate: Column) -> DataFrame:
        """Return each target node with its degree and ``risk_aggregate`` over incoming edges."""
        salted = risks.withColumn("salt", explode(sequence(lit(0), self._salts - 1)))
        return (
            self.edges.join(
                salted.select(*self._slot, "risk").hint("shuffle_hash"), self._slot
            )
            .groupBy(f"{self._target}_no")
            .agg(
                count("*").alias(f"{self._target}_degree"), risk_aggregate.alias("risk")
            )
        )
