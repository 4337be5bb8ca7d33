"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.storage import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every linked id, from pairs (a, b).

    Returns ``node, component`` for every id that a link names, its own
    component's smallest id included. Each turn first points every node's
    larger neighbours, then its smaller ones, at the smallest node next to it;
    the graph becomes one star per component after about log(nodes) turns. A
    node with very many links is only ever a minimum, taken before the
    shuffle, and one side of a join that Spark may split. Links with a null
    or equal ends are ignored.
    """
    ends = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")
    links = stored(links.filter("a <> b").select(*ends).distinct(), "links")
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.union(links.select("near", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("low"))
        links = both.filter("near > node").join(lowest, "node").select(F.col("near").alias("node"), F.col("low").alias("near")).distinct()
        links = stored(links, "links")
        lowest = links.groupBy("node").agg(F.min("near").alias("low"))
        moved = links.join(lowest, "node").filter("near <> low").select(F.col("near").alias("node"), F.col("low").alias("near"))
        links = stored(moved.union(lowest).distinct(), "links")
    roots = links.select(F.col("near").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select("node", F.col("near").alias("component")).union(roots)
