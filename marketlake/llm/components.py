"""Connected components of links between rows, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node it is linked to, for every node of ``links`` (a, b: long) but the smallest.

    Each step hangs the neighbours of a node on the smallest of them; after a
    number of steps that grows with the logarithm of the longest chain, every
    node hangs on the smallest node of its component. Repeated links and links
    of a node with itself change nothing.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while (now := _state(links)) != before:
        before = now
        both_ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both_ways.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("smallest"))
        large_star = (
            both_ways.where("b > a").join(smallest, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("smallest").alias("b"))
        ).distinct()
        hung = stored(large_star)
        smallest = hung.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("smallest"))
        small_star = hung.join(smallest, F.col("a") == F.col("node"))
        links = stored(
            small_star.where("b <> smallest")
            .select(F.col("b").alias("a"), F.col("smallest").alias("b"))
            .unionByName(smallest.select(F.col("node").alias("a"), F.col("smallest").alias("b")))
            .distinct()
        )
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
