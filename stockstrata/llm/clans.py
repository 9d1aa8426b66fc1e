"""Compare items that share a hash bucket without enumerating all candidate pairs.

A group of near-duplicates fills a bucket in every hash table, which yields far too many pairs. So each item first
selects a central *leader* and is compared only with it. Items similar to the same leader form a cluster (the ``clan``
column) that needs no internal comparisons; the other items assigned to that leader form a second, residual cluster.

The remaining comparisons are grouped by cluster. A cluster's members (``hosts``) are compared with the items
(``guests``) of all lower-priority clusters that share a bucket with it, so a large cluster is shuffled once rather
than once per neighbour. Members of a residual cluster (``peers``) are also compared with each other. This work is
split into tiles of bounded size and distributed across tasks. Clustering affects only how the work is partitioned:
no pair that shares a bucket is missed.
"""

from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stockstrata.llm.corpus import stored
from stockstrata.operators.components import connected_components
from stockstrata.operators.joins import lookup_join


def find_shared_buckets(memberships: DataFrame) -> DataFrame:
    """Return the rows of ``memberships (id, bucket)`` in buckets of two or more, with each item's ``centrality``.

    Centrality is the item's collision count, which is highest for the original text in a group of near-duplicates.
    """
    bucket_sizes = stored(memberships.groupBy("bucket").count().filter("count > 1"))
    centrality = F.sum(col("count") - 1).over(Window.partitionBy("id"))
    return stored(
        lookup_join(memberships, bucket_sizes, ["bucket"]).select(
            "id", "bucket", centrality.alias("centrality")
        )
    )


def select_cluster_leaders(shared_buckets: DataFrame) -> DataFrame:
    """Assign each item a leader and return ``(id, leader, rank)``, where a more central leader has a lower rank.

    Each bucket's candidate is its most central member, and each item votes for the most frequent candidate in its
    buckets. Its leader is that candidate's own vote; this pointer-jumping step links peripheral items to the centre.
    """
    candidates = shared_buckets.groupBy("bucket").agg(
        expr("min(struct(-centrality AS rank, id AS leader)) AS candidate")
    )
    votes = stored(
        lookup_join(shared_buckets, stored(candidates), ["bucket"])
        .repartition("id")
        .groupBy("id", "candidate")
        .count()
        .groupBy("id")
        .agg(expr("min(struct(-count AS fewer, candidate)).candidate AS choice"))
    )
    initial_leaders = votes.selectExpr("id", "choice.leader AS chosen")
    return stored(
        lookup_join(initial_leaders, votes.toDF("chosen", "choice"), ["chosen"]).select(
            "id", "choice.*"
        )
    )


def compare_in_tiles(
    hosts: DataFrame,
    guests: DataFrame,
    peers: DataFrame,
    items: DataFrame,
    side_weight: int,
    compare: Callable[[pa.Table, int], pa.Table],
    schema: str,
) -> DataFrame:
    """Compare every host-guest pair and every pair of peers within a cluster, each in exactly one tile.

    ``hosts``, ``guests`` and ``peers`` have columns ``(id, clan)``. ``items`` has ``id``, ``weight`` and the columns
    that ``compare`` needs. Each side is hash-partitioned into parts of about ``side_weight``, and each pair of parts
    forms a tile.

    ``compare(rows, split)`` receives a tile's rows of ``items``. It must compare ``rows[:split]`` with
    ``rows[split:]``; if ``split`` is 0, the tile is a single part of the peers, and all its rows are compared pairwise.
    """
    sides = {1: hosts, -1: guests, 0: peers}
    members = reduce(
        DataFrame.union,
        [df.selectExpr("id", "clan", f"{side} AS side") for side, df in sides.items()],
    )
    members = stored(
        members.repartition("id").distinct().join(items.select("id", "weight"), "id")
    )
    part_counts = members.groupBy("clan", "side").agg(
        expr(f"least(ceil(sum(weight) / {side_weight}), count(*)) AS parts")
    )
    paired_counts = part_counts.join(
        part_counts.selectExpr("clan", "-side AS side", "parts AS other_parts"),
        ["clan", "side"],
    )
    tile_assignments = (
        lookup_join(members, stored(paired_counts), ["clan", "side"])
        .selectExpr(
            "*",
            "pmod(xxhash64(id), parts) AS part",
            "explode(sequence(0, other_parts - 1)) AS other_part",
        )
        .selectExpr(
            "id",
            "clan",
            "struct(side, part) AS own",
            "struct(-side AS side, other_part AS part) AS opposite",
        )
        .withColumn("tile", expr("string((clan, sort_array(array(own, opposite))))"))
        .selectExpr(
            "id", "tile", "own < opposite AS is_first", "own = opposite AS is_alone"
        )
    )

    def compare_tile(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("is_first", "descending"), ("id", "ascending")])
        split = int(rows["is_first"].to_numpy().sum())
        # Hash partitioning can leave one part empty, in which case the tile has no pairs to compare.
        has_pairs = rows["is_alone"][0].as_py() or 0 < split < len(rows)
        return compare(rows, split) if has_pairs else compare(rows.slice(0, 1), 0)

    return (
        tile_assignments.join(items, "id")
        .groupBy("tile")
        .applyInArrow(compare_tile, schema)
    )


def min_id_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component_id)`` for two-column ``edges``, labelling each connected component by its minimum id."""
    members = connected_components(edges)
    min_ids = members.groupBy("component").agg(F.min("node").alias("component_id"))
    return lookup_join(members, min_ids, ["component"]).selectExpr(
        "node AS id", "component_id"
    )
