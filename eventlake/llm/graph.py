"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.common import saved


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """Directed pairs (node, other) with the smallest id among node and its others.

    The minima are written first: both sides of the join then come straight from
    files, which lets adaptive execution split the rows of a very busy node.
    """
    smallest = saved(pairs.groupBy("node").agg(F.min("other").alias("low")), "component-minima")
    return pairs.join(smallest, "node").withColumn("low", F.least("low", "node"))


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node hangs on exactly one id that hangs on nothing itself."""
    ends = F.array(F.struct(F.col("node").alias("id"), F.lit(1).alias("hangs")), F.struct(F.col("other").alias("id"), F.lit(0).alias("hangs")))
    ids = edges.select(F.inline(ends)).groupBy("id").agg(F.sum("hangs").alias("hangs"), F.count("*").alias("times"))
    return ids.agg(F.count_if((F.col("hangs") > 0) & (F.col("times") > 1))).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every id in links (a, b); the component is its smallest id.

    Each round hangs larger neighbours on the smallest known id (large star), then
    smaller ones (small star). The number of rounds grows with the logarithm of the
    longest chain. Every round is a written table; only counts reach the driver.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(),
        "component-links",
    )
    while not _is_settled(edges):
        both = edges.union(edges.select("other", "node"))
        large = _with_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        large = saved(large.distinct(), "component-large")
        small = _with_smallest(large)
        small = small.select(F.explode(F.array("node", "other")).alias("node"), F.col("low").alias("other"))
        edges = saved(small.where("node <> other").distinct(), "component-small")
    roots = edges.select(F.col("other").alias("node")).distinct()
    return edges.union(roots.withColumn("other", F.col("node"))).select("node", F.col("other").alias("component"))
