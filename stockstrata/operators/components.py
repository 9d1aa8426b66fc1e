"""Connected components by iterative local contraction.

Each iteration sorts the edges by node, splits them into blocks and contracts each component within a block to
its node with the lowest random rank. A node's neighbours are in its block, so an iteration removes a constant
fraction of the nodes in expectation, and long chains converge in a logarithmic number of iterations (Łącki,
Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018). The edges of a
high-degree node span several blocks. Once the contracted edges fit in one block, a final iteration resolves them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from stockstrata.operators.joins import lookup_join
from stockstrata.sources.workspace import materialize, materialize_and_measure

LINKS_PER_BLOCK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_block: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Return ``(node, component)`` for every node that is connected to another node.

    ``edges`` must have two bigint columns. ``component`` is the ID of an arbitrary node in the component.
    """
    edges = edges.toDF("node", "neighbour").filter("node <> neighbour")
    edges, metrics = materialize_and_measure(edges, links=count("*"))
    levels = []
    while metrics["links"]:
        if levels and metrics["links"] < edges_per_block:
            levels.append(
                materialize(
                    _block_roots(edges.coalesce(1), len(levels), edges_per_block)
                )
            )
            break
        sorted_edges = edges.union(edges.select("neighbour", "node")).orderBy(
            "node", "neighbour"
        )
        roots = materialize(_block_roots(sorted_edges, len(levels), edges_per_block))
        assignments = roots.groupBy("node").agg(F.min("root").alias("component"))
        levels.append(assignments)
        # A node that appears in several blocks connects its roots in those blocks.
        cross_block_edges = lookup_join(roots, assignments, ["node"]).filter(
            "root <> component"
        )
        edges = cross_block_edges.selectExpr(
            "root AS node", "component AS neighbour"
        ).distinct()
        edges, metrics = materialize_and_measure(edges, links=count("*"))

    components = levels.pop() if levels else edges.toDF("node", "component")
    for level in reversed(levels):
        joined = lookup_join(
            level, components.toDF("component", "wider"), ["component"], "left"
        )
        components = materialize(
            joined.selectExpr("node", "coalesce(wider, component) AS component")
        )
    return components


def _block_roots(edges: DataFrame, seed: int, edges_per_block: int) -> DataFrame:
    """Return one ``(node, root)`` row for each block that a node appears in."""

    def contract_partition(batches):
        import numpy as np
        import pyarrow as pa

        def find_roots(block):
            node, neighbour, node_rank, neighbour_rank = map(
                np.asarray, pa.Table.from_batches(block).columns
            )
            ids, first_index, endpoints = np.unique(
                np.r_[node, neighbour], return_index=True, return_inverse=True
            )
            rank_order = np.argsort(
                np.r_[node_rank, neighbour_rank][first_index], kind="stable"
            )
            endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)
            root = np.arange(len(ids))
            while endpoints.size:
                np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
                while (root != root[root]).any():
                    root = root[root]
                endpoints = root[endpoints]
                endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            return pa.record_batch(
                {"node": ids[rank_order], "root": ids[rank_order][root]}
            )

        block, num_rows = [], 0
        for batch in batches:
            block.append(batch)
            num_rows += batch.num_rows
            if num_rows >= edges_per_block:
                yield find_roots(block)
                block, num_rows = [], 0
        if num_rows:
            yield find_roots(block)

    rank_exprs = (
        f"xxhash64(node, {seed}) AS rank",
        f"xxhash64(neighbour, {seed}) AS neighbour_rank",
    )
    return edges.selectExpr("*", *rank_exprs).mapInArrow(
        contract_partition, "node bigint, root bigint"
    )
