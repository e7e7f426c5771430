"""Connected components of a graph of any size, by repeated joins of its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.tables import stored


def star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang the larger (or the smaller) neighbours of each node, and the node itself, on its least neighbour.

    edges has node and parent, with parent < node.
    """
    near = edges.select("node", F.col("parent").alias("other"))
    if large:
        near = near.unionByName(edges.select(F.col("parent").alias("node"), F.col("node").alias("other")))
    least = near.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    moved = near.join(least, "node")
    moved = moved.where("other > node").select(F.col("other").alias("node"), F.col("least").alias("parent")) if large else (
        moved.select(F.col("other").alias("node"), F.col("least").alias("parent")).unionByName(least.select("node", F.col("least").alias("parent")))
    )
    return moved.where("parent < node").distinct()


def components(edges: DataFrame) -> DataFrame:
    """node and root for every node of the graph but the roots themselves; root is the least node of the component.

    edges has two columns of one orderable type. Large and small stars alternate until nothing moves,
    which takes about as many rounds as the logarithm of the longest path. Each round is written out.
    """
    a, b = (F.col(c) for c in edges.columns)
    now = stored(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).where("parent < node").distinct(), "edges")
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
    before = None
    while (after := state(now)) != before:
        before = after
        now = stored(star(star(now, large=True), large=False), "edges")
    return now.select("node", F.col("parent").alias("root"))
