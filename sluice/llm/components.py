"""Connected components of a graph given as edges, by large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Tie neighbours to the least node around them.  ``edges`` has u > v.  A
    large star ties the greater neighbours of every node, a small star the
    lesser ones and the node itself."""
    if large:
        around = edges.union(edges.select("v", "u"))
        least = around.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("v"), F.least("u", "m").alias("m"))
        moved = edges.join(least, "v").select("u", F.col("m").alias("v"))
    else:
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        moved = edges.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.*")
    return moved.where("u <> v").distinct()


def components(edges: DataFrame, label: str = "components") -> DataFrame:
    """(id, component) for every node of the edges (a, b): the least node that
    it is connected with."""
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), label)
    before = None
    while True:
        # stars are stable when neither their number nor their ends change
        state = tuple(now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
        now = stored(_star(_star(now, True), False), label)
    return now.select(F.explode(F.array(F.struct(F.col("u").alias("id"), F.col("v").alias("component")), F.struct(F.col("v").alias("id"), F.col("v").alias("component")))).alias("e")).select("e.*").distinct()
