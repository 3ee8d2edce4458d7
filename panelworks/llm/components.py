"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.llm.tables import stored


def _nearest_root(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself, beside every link of the node."""
    roots = links.groupBy("node").agg(F.min("other").alias("root"))
    return links.join(roots.withColumn("root", F.least("root", "node")), "node")


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)`` but the roots; root is the smallest id reachable.

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its smallest one, then its smaller neighbours and itself.
    Each step keeps the components and only aggregates per node, so a node with
    very many links is pre-aggregated before the shuffle.  Links with a null end
    are ignored.
    """
    def directed(df: DataFrame, high: str, low: str) -> DataFrame:
        return df.where(F.col(high) > F.col(low)).select(F.col(high).alias("node"), F.col(low).alias("other")).distinct()

    edges = stored(directed(links.select(F.greatest("a", "b").alias("h"), F.least("a", "b").alias("l")), "h", "l"), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        upper = directed(_nearest_root(both).where("other > node"), "other", "root")
        rooted = _nearest_root(upper)
        edges = stored(
            directed(rooted, "other", "root").unionByName(directed(rooted, "node", "root")).distinct(), "links")
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if found == state:
            return edges.withColumnRenamed("other", "root")
        state = found
