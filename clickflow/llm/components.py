"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Each round replaces every node by its smallest neighbour, if that is smaller,
    and that by its own, until none changes; edges whose ends have met are dropped.
    No round gathers a node's neighbours: minima combine before the shuffle, and
    joins move one row per edge.
    """
    edges = stored(edges.where("a <> b").distinct(), "edges")
    labels = None
    while labels is None or not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("parent"))
        parents = _roots(stored(parents, "parents"))
        if labels is None:
            labels = parents.withColumnRenamed("parent", "component")
        else:
            moved = parents.withColumnRenamed("node", "component")
            labels = stored(
                labels.join(moved, "component", "left").select(
                    "node", F.coalesce("parent", "component").alias("component")
                ),
                "labels",
            )
        edges = (
            edges.join(parents.select(F.col("node").alias("a"), F.col("parent").alias("pa")), "a")
            .join(parents.select(F.col("node").alias("b"), F.col("parent").alias("pb")), "b")
            .where("pa <> pb")
            .select(F.col("pa").alias("a"), F.col("pb").alias("b"))
            .distinct()
        )
        edges = stored(edges, "edges")
    return labels


def _roots(parents: DataFrame) -> DataFrame:
    """``parents`` (node, parent) with each parent replaced by the end of its chain, which halves at every step."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        moved = stored(parents.where("node <> parent").join(above, "parent").where("above <> parent"), "moved")
        if moved.isEmpty():
            return parents
        moved = moved.select("node", "above")
        parents = stored(
            parents.join(moved, "node", "left").select("node", F.coalesce("above", "parent").alias("parent")), "parents"
        )
