"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame

from airsift.functions import aliased_columns
from airsift.operators.skew import join_lookup
from airsift.storage.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each connected ``node`` and its ``component`` label, given edges between nodes ``a`` and ``b``.

    Each contraction merges every node into the neighbour with the lowest hash, shrinking the graph by a constant
    factor regardless of its diameter. Once no edges remain, labels are propagated back through the contractions.
    """
    contractions = []
    edges_df = _normalize_edges(edges_df)
    while not edges_df.isEmpty():
        adjacency_df = edges_df.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, near)"
        )
        representative_expr = f"min_by(near, xxhash64(near, {len(contractions)}))"
        mapping_df = materialize(
            adjacency_df.groupBy("node").agg(*aliased_columns(into=representative_expr))
        )
        for end in ("a", "b"):
            edges_df = (
                join_lookup(edges_df, mapping_df.toDF(end, "into"), [end])
                .drop(end)
                .withColumnRenamed("into", end)
            )
        edges_df = _normalize_edges(edges_df)
        contractions.append(mapping_df)

    labels_df = contractions.pop() if contractions else edges_df
    for mapping_df in reversed(contractions):
        joined_df = join_lookup(
            mapping_df, labels_df.toDF("into", "component"), ["into"], "left"
        )
        labels_df = materialize(
            joined_df.selectExpr("node", "coalesce(component, `into`) AS component")
        )
    return labels_df.toDF("node", "component")


def with_component(df: DataFrame, node_col: str, edges_df: DataFrame) -> DataFrame:
    """Add the ``component`` label for the node in ``node_col``. An isolated node forms its own component."""
    labelled_df = join_lookup(
        df,
        connected_components(edges_df).toDF(node_col, "component"),
        [node_col],
        "left",
    )
    return labelled_df.selectExpr(
        *df.columns, f"coalesce(component, {node_col}) AS component"
    )


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return materialize(
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
