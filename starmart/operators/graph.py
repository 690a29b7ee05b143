"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import stored


def _settled(pairs: DataFrame) -> bool:
    """Whether every ``a`` has one ``b``, which has no smaller neighbour itself."""
    roles = pairs.select(F.col("a").alias("id"), F.lit(1).alias("up")).union(pairs.select("b", F.lit(0)))
    return roles.groupBy("id").agg(F.sum("up").alias("ups"), F.min("up").alias("least")).where("ups > least").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the least id it reaches) for every id in ``edges`` (``a``, ``b``).

    Alternates two steps until every component is a star around its least id.  In the first, every
    node links its larger neighbours to the least node around it; in the second, it links its smaller
    neighbours and itself to the least of them.  Each step is a join with one row for each node, so no
    task needs all neighbours of a node, and the number of rounds grows with the logarithm of a
    component's size.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while not _settled(pairs := stored(pairs, "links")):
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        pairs = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        down = pairs.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = down.union(least).distinct()
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())
