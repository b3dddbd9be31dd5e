"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.operators.joins import lookup
from tallylake.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one (`node`, `component`) row per node in a two-column edge list.

    Two nodes share a label if and only if a path connects them; the label is a node in the component.
    Nodes that have only self-loops are excluded.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each pass merges every node
    into its neighbour with the lowest hash. This removes a constant fraction of the nodes regardless
    of graph topology, so a chain of n nodes takes O(log n) progressively cheaper passes.
    """
    edges = _simplify_edges(edges.toDF("a", "b"))
    contractions = []
    while not edges.isEmpty():
        representatives = _select_representatives(edges, pass_no=len(contractions))
        contractions.append(representatives)
        edges = _simplify_edges(
            _relabel(_relabel(edges, "a", representatives), "b", representatives)
        )

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for representatives in reversed(contractions):
        labels = _relabel(representatives, "component", labels)
    return labels.select("node", "component")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, then materialize so that the next pass reads from files."""
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    return materialize(
        non_loop_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _select_representatives(edges: DataFrame, pass_no: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours.

    On even passes, a degree-1 node maps to its neighbour regardless of hash, so a star graph collapses
    in one pass. Doing this on every pass would make the endpoints of an isolated edge swap indefinitely.
    """

    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(pass_no), column)

    bidirectional_edges = edges.toDF("node", "neighbour").unionByName(
        edges.toDF("neighbour", "node")
    )
    nodes = bidirectional_edges.groupBy("node").agg(
        F.min_by("neighbour", hash_node("neighbour")).alias("best"),
        F.count("*").alias("degree"),
    )
    should_merge = hash_node("best") <= hash_node("node")
    if pass_no % 2 == 0:
        should_merge |= F.col("degree") == 1
    return nodes.select(
        "node",
        F.when(should_merge, F.col("best")).otherwise(F.col("node")).alias("component"),
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its label, leaving unlabelled nodes unchanged."""
    label_lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        lookup(df, label_lookup, [column])
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )
