"""Near-duplicate clustering with ProbMinHash signatures, LSH banding and exact verification.

Documents whose signatures match in a band share a bucket, and the smallest id in a bucket is its
*leader*. All buckets with the same leader form a candidate *group*, so every candidate pair occurs
in some group. Pairs are never materialised. Groups are split into *tiles* of bounded size, and each
task returns only the verified edges needed to connect the similar documents in its tile.

1. Compare each document with the leader it shares the most bands with. This connects nearly every
   cluster, however large, in time linear in its size.
2. A group is resolved once all its members are in one cluster. In unresolved groups, compare every
   member outside the largest cluster with all the others, so no edge between candidates is missed.

Boilerplate or templates shared by many documents produce *skewed* groups with many clusters, which
are pruned before the second pass. A text's *share* is an upper bound on the fraction of its weight
that overlaps a text in another cluster, and two shares bound the similarity of a pair. Texts that
cannot match are dropped, and the rest are compared with their group's most representative text.
This repeats for as long as it halves the estimated comparison cost (the ``crowd`` metric).
"""

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from txnrisk.functions.columns import sum_if
from txnrisk.llm import probminhash
from txnrisk.llm.arrays import map_partitions, map_texts, slice_by_bytes
from txnrisk.llm.id_sets import IdSet
from txnrisk.llm.texts import select_id_and_text
from txnrisk.operators.components import connected_components
from txnrisk.operators.skew import ROW_SALT, skew_safe_join
from txnrisk.storage.workspace import Snapshot

_ROUNDING = 1e-9
# Each text counts as at least 1/_MAX_BLOCK_TEXTS of a block, which bounds comparisons per tile.
_MAX_BLOCK_TEXTS = 128
_MEMBER = ("leader", "doc_id", "size", "label", "share", "typicality")
_OWNER = ("doc_id", "label", "colour")
_SHINGLE = pa.schema(
    {**dict.fromkeys([*_OWNER, "shingle"], pa.int64()), "weight": pa.float64()}
)
# Clusters are assigned colours so that a single bitmask records where a shingle occurs.
_COLOURS = 32
_GREY = 0


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate similarity and LSH candidate generation.

    A pair with similarity s shares no band with probability (1 - s^band_rows)^bands. With the
    defaults that is 1 in 5,000 at 0.8 and 1 in a million at 0.85. A tile holds up to two blocks of
    about ``block_bytes`` of text, which only affects how the work is distributed.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 36
    band_rows: int = 7
    block_bytes: int = 2**20


def near_duplicate_classes(
    docs: DataFrame, rules: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each input row's ``doc_id`` and ``class_id``, the smallest id in its cluster.

    Clusters are connected components of pairs whose exact similarity meets the threshold, ignoring
    case and whitespace. Texts shorter than a shingle must have identical words, so texts with no
    words form one cluster. Rows that share an id are treated as one document, which matches if any
    of its texts does. Rows with a null id get a null ``class_id``.
    """
    ids_df = docs.select(col("doc_id").cast("long"))
    clusters = _find_duplicate_clusters(docs, rules)
    joined_df = skew_safe_join(
        ids_df, clusters.rows, ["doc_id"], "left", clusters.is_small
    )
    return joined_df.select("doc_id", coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_duplicates(
    docs: DataFrame, rules: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster and all rows with a null id.

    If several rows have that smallest id, keep the one whose text sorts first.
    """
    is_canonical = col("doc_id") == col("class_id")
    counts_df = (
        near_duplicate_classes(docs, rules).groupBy("doc_id", "class_id").count()
    )
    duplicates_df = counts_df.filter(
        ~is_canonical | (is_canonical & (col("count") > 1))
    )
    salt = xxhash64("doc_id", "text").alias(ROW_SALT)
    salted_df = docs.select(col("doc_id").cast("long"), salt, struct("*").alias("row"))
    with Snapshot(duplicates_df, repeated=count_if(is_canonical)) as duplicates:
        deduped_df = (
            IdSet(duplicates.rows, "doc_id").without(salted_df).select("doc_id", "row")
        )
        if duplicates.measured["repeated"]:
            repeated_df = IdSet(duplicates.rows.filter(is_canonical), "doc_id").narrow(
                salted_df
            )
            sort_key = struct("row.text", to_json("row"))
            deduped_df = deduped_df.union(
                repeated_df.groupBy("doc_id").agg(min_by("row", sort_key))
            )
    return deduped_df.select("row.*")


def _find_duplicate_clusters(docs: DataFrame, rules: SimilarityConfig) -> Snapshot:
    """Return ``doc_id`` and ``class_id`` per document. Singleton clusters may be omitted."""
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    with ExitStack() as stack:
        enter = stack.enter_context
        members = enter(_build_candidate_groups(texts, rules))
        candidates = enter(_get_candidate_texts(texts, members, rules))
        first_pass = enter(
            _link_up(enter(_build_leader_tiles(members, rules)), candidates, rules)
        )
        digests_df = candidates.rows.selectExpr(
            "doc_id", "doc_id AS label", "md5(text) AS digest"
        )
        labelled = enter(Snapshot(_relabel(digests_df, first_pass)))

        # Identical texts in a cluster have the same matches, so only one needs to be compared.
        distinct_df = labelled.rows.groupBy("label", "digest").agg(
            F.min("doc_id").alias("doc_id")
        )
        unscored_df = distinct_df.withColumns(
            {"share": lit(1.0), "typicality": lit(0.0)}
        )
        unresolved = enter(
            _find_unresolved_groups(members.rows.join(unscored_df, "doc_id"), rules)
        )
        prev_cost = inf
        while 0 < unresolved.measured["crowd"] <= prev_cost / 2:
            prev_cost = unresolved.measured["crowd"]
            unresolved = enter(
                _prune_unmatchable_members(unresolved, candidates, rules)
            )
            if unresolved.measured["crowd"]:
                components = enter(
                    _link_up(
                        enter(_build_representative_tiles(unresolved)),
                        candidates,
                        rules,
                    )
                )
                labelled = enter(Snapshot(_relabel(labelled.rows, components)))
                unresolved = enter(
                    _find_unresolved_groups(
                        _relabel(unresolved.rows, components), rules
                    )
                )
        if unresolved.count:
            second_pass = enter(
                _link_up(
                    enter(_build_cross_cluster_tiles(unresolved)), candidates, rules
                )
            )
            labelled = enter(Snapshot(_relabel(labelled.rows, second_pass)))

        labels_df = labelled.rows.select("doc_id", "label")
        cluster_ids_df = labels_df.groupBy("label").agg(
            F.min("doc_id").alias("class_id")
        )
        clusters_df = skew_safe_join(
            labels_df, cluster_ids_df, ["label"], small=labelled.is_small
        )
        return Snapshot(clusters_df.select("doc_id", "class_id").distinct())


def _build_candidate_groups(texts: DataFrame, rules: SimilarityConfig) -> Snapshot:
    """Return each member's ``doc_id``, ``size`` and number of shared ``bands``, per ``leader``."""
    band_keys = map_texts(
        col("text"), partial(_compute_band_keys, rules=rules), "array<long>"
    )
    size = greatest(
        octet_length("text"), lit(rules.block_bytes // _MAX_BLOCK_TEXTS + 1)
    )
    bands_df = texts.select(
        "doc_id", size.alias("size"), explode(band_keys).alias("key")
    )
    id_bounds = F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    with Snapshot(bands_df) as bands:
        buckets_df = bands.rows.groupBy("key").agg(*id_bounds)
        with Snapshot(buckets_df.filter("leader < last").drop("last")) as collisions:
            return Snapshot(
                skew_safe_join(
                    bands.rows, collisions.rows, ["key"], small=collisions.is_small
                )
                .groupBy("leader", "doc_id")
                .agg(F.max("size").alias("size"), count("*").alias("bands")),
                most_bands=zeroifnull(F.max("bands")),
            )


def _get_candidate_texts(
    texts: DataFrame, members: Snapshot, rules: SimilarityConfig
) -> Snapshot:
    """Return the texts of all documents that belong to a candidate group."""
    # The shared band count can only exceed the number of bands if an id has multiple rows.
    has_duplicate_ids = members.measured["most_bands"] > rules.bands
    with IdSet(members.rows, "doc_id") as member_ids:
        candidates_df = member_ids.narrow(texts)
        return Snapshot(
            candidates_df.distinct() if has_duplicate_ids else candidates_df
        )


def _compute_band_keys(texts: pa.Array, rules: SimilarityConfig) -> pa.Array:
    shingles = probminhash.build_weighted_shingles(texts, rules.shingle_words)
    signatures = probminhash.compute_signatures(shingles, rules.bands * rules.band_rows)
    keys = probminhash.compute_band_keys(signatures, rules.bands)
    return pa.ListArray.from_arrays(
        np.arange(0, keys.size + 1, rules.bands), keys.ravel()
    )


def _build_leader_tiles(members: Snapshot, rules: SimilarityConfig) -> Snapshot:
    """Assign each document to a tile of its closest leader, replicating the leader to each tile."""
    closest_leader = min_by("leader", struct(-col("bands"), "leader")).alias("leader")
    non_leaders = members.rows.filter("doc_id != leader").groupBy("doc_id")
    with Snapshot(
        non_leaders.agg(closest_leader, F.max("size").alias("size"))
    ) as assigned:
        groups_df = assigned.rows.groupBy("leader").agg(
            _blocks(F.sum("size"), rules).alias("blocks")
        )
        joined_df = skew_safe_join(
            assigned.rows, groups_df, ["leader"], small=assigned.is_small
        )
        assignments_df = joined_df.selectExpr(
            "leader", "pmod(xxhash64(doc_id), blocks) AS block", "doc_id"
        )
        leaders_df = groups_df.selectExpr(
            "leader", "explode(sequence(0, blocks - 1))", "leader"
        )
        return Snapshot(
            assignments_df.union(leaders_df).selectExpr(
                "*", "block AS other_block", "doc_id AS label", "true AS asks"
            )
        )


def _find_unresolved_groups(members_df: DataFrame, rules: SimilarityConfig) -> Snapshot:
    """Return members of multi-label groups, each hashed to a ``block`` of its group's ``blocks``.

    The first ``asking_blocks`` are probe blocks. The rest are passive and hold the largest set of
    members that need no comparison with each other: either one cluster, or the members whose shares
    are too low to match one another. The ``crowd`` metric estimates comparison cost by counting
    each probe text once per cluster, in groups with multiple probe blocks.
    """
    is_low_overlap = ~_can_meet_threshold(col("share"), col("share"), rules)
    passive_size = greatest(F.max("size"), F.sum("poor"))
    with Snapshot(members_df.select(*_MEMBER)) as members:
        groups_df = (
            members.rows.groupBy("leader", "label")
            .agg(
                F.sum("size").alias("size"),
                sum_if(is_low_overlap, "size").alias("poor"),
            )
            .groupBy("leader")
            .agg(
                max_by("label", struct("size", "label")).alias("largest"),
                count("*").cast("double").alias("classes"),
                (F.sum("poor") > F.max("size")).alias("mostly_poor"),
                _blocks(F.sum("size") - passive_size, rules).alias("asking_blocks"),
                _blocks(passive_size, rules).alias("silent_blocks"),
            )
            .filter("asking_blocks > 0")
        )
        is_passive = when(col("mostly_poor"), is_low_overlap).otherwise(
            expr("label = largest")
        )
        block = when(
            is_passive, expr("asking_blocks + pmod(xxhash64(doc_id), silent_blocks)")
        )
        assignments_df = skew_safe_join(
            members.rows, groups_df, ["leader"], small=members.is_small
        ).select(
            *_MEMBER,
            "classes",
            "asking_blocks",
            expr("asking_blocks + silent_blocks AS blocks"),
            block.otherwise(expr("pmod(xxhash64(doc_id), asking_blocks)")).alias(
                "block"
            ),
        )
        is_probe_in_skewed_group = expr("asking_blocks > greatest(block, 1)")
        return Snapshot(
            assignments_df, crowd=sum_if(is_probe_in_skewed_group, "classes")
        )


def _can_meet_threshold(
    share: Column, other_share: Column, rules: SimilarityConfig
) -> Column:
    """Check whether ``probminhash.similarity_bound`` for two shares meets the threshold."""
    return 1 / (1 / share + 1 / other_share - 1) >= rules.threshold - _ROUNDING


def _prune_unmatchable_members(
    unresolved: Snapshot, candidates: Snapshot, rules: SimilarityConfig
) -> Snapshot:
    """Score shingle overlap in skewed groups and drop members that cannot match in their group."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
        ):
            shingles = probminhash.build_weighted_shingles(
                chunk["text"], rules.shingle_words
            )
            doc_cols = chunk.select(_OWNER).take(shingles.owners).columns
            hashes = shingles.hashes.view(np.int64)
            yield pa.record_batch([*doc_cols, hashes, shingles.weights], _SHINGLE)

    skewed_df = unresolved.rows.filter("asking_blocks > 1").drop("share", "typicality")
    members_df = skewed_df.select("doc_id", "label").distinct()
    coloured_df = skew_safe_join(
        members_df,
        _assign_cluster_colours(skewed_df),
        ["label"],
        small=unresolved.is_small,
    )
    texts = coloured_df.join(candidates.rows, "doc_id")
    with Snapshot(map_partitions(texts, explode_shingles, _SHINGLE)) as shingles:
        scored = Snapshot(
            skewed_df.join(_compute_shingle_overlaps(shingles), "doc_id").select(
                *_MEMBER, "offer"
            )
        )
    with scored:
        max_shares_df = scored.rows.groupBy("leader").agg(
            F.max("share").alias("best_share")
        )
        joined_df = skew_safe_join(
            scored.rows, max_shares_df, ["leader"], small=scored.is_small
        )
        matchable_df = joined_df.filter(
            _can_meet_threshold(col("share"), least("best_share", "offer"), rules)
        )
        non_skewed_df = unresolved.rows.filter("asking_blocks = 1").select(*_MEMBER)
        return _find_unresolved_groups(
            non_skewed_df.union(matchable_df.select(*_MEMBER)), rules
        )


def _assign_cluster_colours(crowd: DataFrame) -> DataFrame:
    """Assign each label a ``colour`` that is unique within its groups, or else ``_GREY``.

    The colour is a hash of the label. A cluster falls back to ``_GREY`` if its colour collides with
    that of a larger cluster in any of its groups.
    """
    hashed_colour = pmod(xxhash64("label"), lit(_COLOURS - 1)) + 1
    sizes_df = crowd.groupBy("leader", "label").agg(F.sum("size").alias("size"))
    largest_label = max_by("label", struct("size", "label")).alias("label")
    largest_df = sizes_df.groupBy("leader", hashed_colour).agg(largest_label)
    conflicts_df = sizes_df.selectExpr("label", "1 AS lost").union(
        largest_df.selectExpr("label", "-1")
    )
    colour = when(F.sum("lost") == 0, hashed_colour).otherwise(_GREY)
    return conflicts_df.groupBy("label").agg(colour.alias("colour"))


def _compute_shingle_overlaps(shingles: Snapshot) -> DataFrame:
    """Compute ``share``, ``offer`` and ``typicality`` for texts that overlap another cluster.

    A matching text has a single colour, so ``share`` is the maximum overlap with any one colour
    rather than with all of them combined. ``offer`` is the maximum weight that the text's shingles
    can have in a matching text, and so bounds that text's share.
    """
    grey_label = when(col("colour") == _GREY, col("label"))
    shingle_stats_df = shingles.rows.groupBy("shingle").agg(
        expr("bit_or(shiftleft(1L, colour)) AS colours"),
        (F.min(grey_label) < F.max(grey_label)).alias("in_two_grey"),
        F.max("weight").alias("heaviest"),
        count("*").alias("texts"),
    )
    shared_shingles_df = shingle_stats_df.filter(
        "bit_count(colours) > 1 OR in_two_grey"
    )
    other_colours_sql = f"if(colour = {_GREY} AND in_two_grey, colours, colours ^ shiftleft(1L, colour))"
    shares = [
        sum_if(expr(f"bit_get(elsewhere, {bit}) = 1"), "weight")
        for bit in range(_COLOURS)
    ]
    return (
        skew_safe_join(
            shingles.rows, shared_shingles_df, ["shingle"], small=shingles.is_small
        )
        .withColumn("elsewhere", expr(other_colours_sql))
        .groupBy("doc_id")
        .agg(
            least(greatest(*shares), lit(1.0)).alias("share"),
            F.sum("heaviest").alias("offer"),
            F.sum(col("weight") * col("texts")).alias("typicality"),
        )
    )


def _build_representative_tiles(unresolved: Snapshot) -> Snapshot:
    """Build one tile per block of a skewed group, adding the group's most representative text."""
    skewed_df = unresolved.rows.filter("asking_blocks > 1")
    representative = F.max(struct("typicality", "doc_id", "label")).alias("typical")
    representatives_df = skewed_df.groupBy("leader", "blocks").agg(representative)
    replicated_df = representatives_df.selectExpr(
        "leader", "explode(sequence(0, blocks - 1))", "typical.doc_id", "typical.label"
    )
    assignments_df = skewed_df.select("leader", "block", "doc_id", "label").union(
        replicated_df
    )
    return Snapshot(
        assignments_df.selectExpr("*", "block AS other_block", "true AS asks")
    )


def _build_cross_cluster_tiles(unresolved: Snapshot) -> Snapshot:
    """Build tiles that pair each probe block with itself and every later block in its group."""
    paired_blocks_sql = (
        "sequence(0, if(block < asking_blocks, blocks, asking_blocks) - 1)"
    )
    return Snapshot(
        unresolved.rows.selectExpr(
            "*", f"explode({paired_blocks_sql}) AS partner"
        ).selectExpr(
            "leader",
            "least(block, partner) AS block",
            "greatest(block, partner) AS other_block",
            "doc_id",
            "label",
            "block <= partner AS asks",
        )
    )


def _link_up(
    seats: Snapshot, candidates: Snapshot, rules: SimilarityConfig
) -> Snapshot:
    """Verify the tiles assigned in ``seats`` and return the connected components of the labels."""
    if seats.is_small:
        tile_texts_df = candidates.rows.join(broadcast(seats.rows), "doc_id")
    else:
        tile_texts_df = skew_safe_join(seats.rows, candidates.rows, ["doc_id"])
    tiles = tile_texts_df.groupBy("leader", "block", "other_block")
    edges_df = tiles.applyInArrow(
        lambda tile: _verify_tile(tile, rules), "one long, other long"
    )
    return connected_components(edges_df)


def _verify_tile(tile: pa.Table, rules: SimilarityConfig) -> pa.Table:
    """Return edges from each label to the smallest label reachable via probe texts (``asks``)."""
    hashes, weights, offsets = probminhash.build_weighted_shingles(
        tile["text"].combine_chunks(), rules.shingle_words
    )
    unique_hashes, codes = np.unique(hashes, return_inverse=True)
    labels = tile["label"].to_numpy().copy()
    threshold = rules.threshold - _ROUNDING
    is_unvisited = np.ones(len(labels), bool)
    for i in np.flatnonzero(tile["asks"].to_numpy()):
        is_unvisited[i] = False
        if np.all(labels[is_unvisited] == labels[i]):
            break
        probe_slice = slice(offsets[i], offsets[i + 1])
        probe_weights = np.bincount(
            codes[probe_slice], weights[probe_slice], len(unique_hashes)
        )[codes]
        shares = (
            np.add.reduceat(side, offsets[:-1])
            for side in (probe_weights, weights * (probe_weights > 0))
        )
        for j in np.flatnonzero(
            is_unvisited & (probminhash.similarity_bound(*shares) >= threshold)
        ):
            if labels[j] == labels[i]:
                continue
            shared_idx = offsets[j] + np.flatnonzero(
                probe_weights[offsets[j] : offsets[j + 1]]
            )
            if (
                probminhash.similarity(probe_weights[shared_idx], weights[shared_idx])
                >= threshold
            ):
                min_label, max_label = sorted((labels[i], labels[j]))
                labels[labels == max_label] = min_label
    edges = pa.table({"one": labels, "other": tile["label"]})
    return edges.filter(labels != tile["label"].to_numpy())


def _relabel(rows: DataFrame, components: Snapshot) -> DataFrame:
    label_mapping_df = components.rows.withColumnRenamed("node", "label")
    joined_df = skew_safe_join(
        rows, label_mapping_df, ["label"], "left", components.is_small
    )
    return joined_df.withColumn("label", coalesce("component", "label")).drop(
        "component"
    )


def _blocks(size: Column, rules: SimilarityConfig) -> Column:
    return ceil(size / rules.block_bytes)
