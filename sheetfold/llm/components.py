"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest id reachable from every node of the edge table.

    ``edges`` holds two long columns, one undirected edge per row; repeated
    edges and self-loops are allowed, edges with a null end are ignored.
    Returns ``id`` and ``component``, one row per node that has an edge to
    another node.

    Alternates two rewirings until nothing changes: every node links its
    larger neighbours to its smallest one, then every node links all its
    smaller neighbours to the smallest.  Each is one aggregation and one
    join, so neither a long chain nor a huge group ever sits in one task,
    and the number of rounds grows with the logarithm of the graph."""
    a, b = edges.columns
    links = (
        edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where("high > low and low is not null")
        .distinct()
    )
    links, before = checkpointed(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
                links.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
            )
        before = state
        both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
        outward = both.join(smallest, "high").where("low > high").select(F.col("low").alias("high"), F.col("root").alias("low"))
        outward = outward.where("high > low").distinct()
        roots = outward.groupBy("high").agg(F.min("low").alias("root"))
        inward = outward.join(roots, "high").select(F.col("low").alias("high"), F.col("root").alias("low"))
        links = checkpointed(
            inward.where("high > low").union(roots.select("high", F.col("root").alias("low"))).distinct()
        )
