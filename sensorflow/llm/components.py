"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.storage import discard, stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every linked node; a component is named by its smallest node.

    Alternates two rewrites until the links no longer change.  The first joins every larger
    neighbour of a node to the smallest one around it, the second joins every smaller neighbour
    to the smallest.  Both keep components whole, and links settle as stars around the smallest
    node after a number of passes that grows with the logarithm of the graph's size.  Links of a
    null node or of a node to itself are ignored.
    """
    now = stored(
        links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") != F.col("lo"))).distinct(), "links")
    seen = _signature(now)
    while seen[0]:
        both = now.union(now.select("lo", "hi")).toDF("node", "next")
        least = both.groupBy("node").agg(F.least("node", F.min("next")).alias("least"))
        wide = stored(both.join(least, "node").where("next > node").select(F.col("next").alias("hi"), F.col("least").alias("lo")).distinct(), "links")
        least = wide.groupBy("hi").agg(F.min("lo").alias("least"))
        after = stored(
            wide.join(least, "hi").select(F.explode(F.array(
                F.struct(F.col("hi"), F.col("least").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")),
            )).alias("x")).select("x.*").where("hi != lo").distinct(), "links")
        before, seen = seen, _signature(after)
        discard(wide)
        discard(now)
        now = after
        if seen == before:
            break
    return now.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(now.select("lo", "lo").distinct())


def _signature(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    mixed = F.xxhash64("hi", "lo")
    return tuple(links.agg(F.count("*"), F.sum(mixed.cast("decimal(20,0)")), F.bit_xor(mixed)).first())
