"""Fraud rings: users linked by *strikes*, the high-value payments at one merchant in one window.

A strike with n users is stored as n membership rows rather than n^2 user pairs. Each iteration is
materialized in the work folder and reads only materialized tables.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, monotonically_increasing_id

from txnrisk.functions.columns import (
    all_not_null,
    is_finite,
    with_non_foldable_constant,
)
from txnrisk.operators.components import connected_components
from txnrisk.operators.scoring import assign_windows
from txnrisk.operators.skew import skew_safe_join
from txnrisk.rules import CURRENT_RULES, RuleSet
from txnrisk.storage.files import Scratch
from txnrisk.storage.tables import Table
from txnrisk.storage.workspace import Snapshot, fits_broadcast, get_work_folder


def find_shared_strikes(
    transactions: DataFrame, rules: RuleSet = CURRENT_RULES
) -> DataFrame:
    """Return one row per ``user_id`` and multi-user ``strike``, with its ``first_user``."""
    strike_key = ["merchant", "window_start"]
    is_high_value = is_finite("amount") & (col("amount") > rules.amount_limit)
    payments = transactions.filter(all_not_null("user_id", "merchant") & is_high_value)
    memberships = (
        assign_windows(payments, rules.window_seconds)
        .select(*strike_key, "user_id")
        .distinct()
    )
    strikes = Snapshot(
        memberships.groupBy(*strike_key)
        .agg(F.min("user_id").alias("first_user"), F.count("*").alias("users"))
        .filter(col("users") > 1)
        .select(
            *strike_key, "first_user", monotonically_increasing_id().alias("strike")
        )
    )
    return skew_safe_join(
        memberships, strikes.rows, strike_key, small=strikes.is_small
    ).drop(*strike_key)


def find_rings(strikes: DataFrame) -> DataFrame:
    """Assign each linked user to a ring, identified by the ring's smallest user id."""
    edges = strikes.select(
        col("first_user").alias("one"), col("user_id").alias("other")
    )
    components = connected_components(edges)
    rings = components.rows.groupBy("component").agg(
        F.min("node").alias("ring_id"), F.count("*").alias("ring_size")
    )
    ring_members = skew_safe_join(
        components.rows, rings, ["component"], small=components.is_small
    )
    return ring_members.select(col("node").alias("user_id"), "ring_id", "ring_size")


def find_reachable_users(sources: DataFrame, strikes: DataFrame) -> DataFrame:
    """Find all users reachable from ``sources``, with the nearest source and the ``hops`` to it.

    This is a multi-source breadth-first search with one iteration per hop. Ties go to the smallest
    source id. Visited strikes are dropped, so each iteration reads only the remaining memberships
    and no user is visited twice.
    """
    schema = {"user_id": "string", "hops": "int", "nearest_source": "string"}
    visited = Table(
        Scratch(get_work_folder(sources.sparkSession, "trace"), "users"), schema
    )
    frontier = sources.selectExpr("user_id", "user_id AS nearest_source")
    memberships = Snapshot(
        strikes.selectExpr("user_id", "strike", "string(NULL) AS offer")
    )
    for hops in count():
        visited.append(with_non_foldable_constant(frontier, "hops", hops), str(hops))
        stored_frontier = visited.read([str(hops)]).drop("hops")
        # Every frontier after the first has fewer rows than the memberships it was derived from.
        can_broadcast = memberships.is_small and (
            hops > 0 or fits_broadcast(stored_frontier)
        )
        with memberships as previous_memberships:
            unvisited = previous_memberships.rows.filter(isnull("offer")).drop("offer")
            memberships = _expand_frontier(unvisited, stored_frontier, can_broadcast)
        if not memberships.measured["offers"]:
            memberships.discard()
            return visited.read()
        candidates_by_user = memberships.rows.filter(all_not_null("offer")).groupBy(
            "user_id"
        )
        frontier = candidates_by_user.agg(F.min("offer").alias("nearest_source"))


def _expand_frontier(
    memberships: DataFrame, frontier: DataFrame, can_broadcast: bool
) -> Snapshot:
    """Snapshot unvisited users' memberships, with each strike's candidate source as ``offer``."""
    joined = skew_safe_join(memberships, frontier, ["user_id"], "left", can_broadcast)
    on_frontier = all_not_null("nearest_source")
    strike_sources = (
        joined.filter(on_frontier)
        .groupBy("strike")
        .agg(F.min("nearest_source").alias("offer"))
    )
    unvisited = joined.filter(~on_frontier).drop("nearest_source")
    return Snapshot(
        skew_safe_join(unvisited, strike_sources, ["strike"], "left", can_broadcast),
        offers=F.count("offer"),
    )
