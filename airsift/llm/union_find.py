"""Connected components using union-find within partitions and pointer jumping across them."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from airsift.llm.frames import stored

NODES_IN_MEMORY = 500_000


def find_roots(edges_df: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` with the smallest id in its component as ``root``.

    Root nodes have no rows of their own. Each task reduces its edges to star graphs, each edge is then redirected to
    its root's parent, and edges that share a node are colocated for the next union-find pass. This takes O(log^2 n)
    passes in the worst case (Kiveris et al., 2014), and no task needs to hold an entire component.
    """
    forest_df = _reduce_edges(edges_df.toDF("node", "root"))
    while (
        not (parents_df := _find_min_parents(forest_df)).filter("links > 1").isEmpty()
    ):
        redirected_df = forest_df.join(parents_df, "root", "left").selectExpr(
            "node", "coalesce(parent, root) AS root"
        )
        forest_df = _reduce_edges(redirected_df)
    return forest_df


def _reduce_edges(edges_df: DataFrame) -> DataFrame:
    """Run union-find per partition. Rebalancing splits a skewed node's edges across tasks, and each task emits one."""
    rebalanced_df = edges_df.hint("rebalance", "node").sortWithinPartitions("node")
    return stored(rebalanced_df.mapInArrow(_union_find, "node long, root long"))


def _find_min_parents(forest_df: DataFrame) -> DataFrame:
    """Return each non-root node's minimum ``parent`` and its degree as ``links``, which is 1 in a flat forest.

    The result is materialized because Spark's skew join optimization only applies if neither side aggregates.
    """
    endpoints_df = forest_df.selectExpr(
        "stack(2, node, root, root, NULL) AS (id, parent)"
    )
    node_stats_df = endpoints_df.groupBy(col("id").alias("root")).agg(
        F.min("parent").alias("parent"), count("*").alias("links")
    )
    return stored(node_stats_df.filter("parent IS NOT NULL"))


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        path = []
        while node in parents:
            path.append(node)
            node = parents[node]
        parents.update(dict.fromkeys(path, node))
        return node

    def flush_edges() -> pa.RecordBatch:
        nodes = list(parents)
        roots = [find(node) for node in nodes]
        parents.clear()
        return pa.record_batch(
            {"node": pa.array(nodes, pa.int64()), "root": pa.array(roots, pa.int64())}
        )

    for batch in batches:
        for edge in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
            min_root, max_root = sorted(map(find, edge))
            if min_root != max_root:
                parents[max_root] = min_root
        if len(parents) > NODES_IN_MEMORY:
            yield flush_edges()
    yield flush_edges()
