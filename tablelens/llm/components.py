"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.output import write_result


def _towards_minimum(links: DataFrame) -> DataFrame:
    """Each node's neighbours linked to the smallest of them and the node itself."""
    both = links.union(links.select("low", "high").toDF("high", "low"))
    least = both.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("least"))
    return (
        both.join(least, "high")
        .where(F.col("low") > F.col("high"))
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _smaller_neighbours(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours linked to the smallest of these."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) of every node that has a link.

    ``links`` holds pairs of integers in its first two columns, in either order and repeated
    or not.  Nodes that are their own root are left out.  Every step rewires links towards
    smaller nodes without ever losing a connection, until the links are stars around their
    roots.  The number of steps grows with the logarithm of the longest chain.  Each step's
    links are written to the shared folder, so a lost executor never repeats earlier steps.
    """
    spark = links.sparkSession
    first, second = (F.col(c) for c in links.columns[:2])
    links = links.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
    links = write_result(spark, links.where("high <> low").distinct(), "component-links")
    before = None
    while True:
        links = write_result(spark, _smaller_neighbours(_towards_minimum(links)), "component-links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = now
