"""Connected components of a link table by alternating large-star and small-star steps.

A large-star step connects every larger neighbour of a node with the least node around it, a small-star step
the smaller neighbours. Repeated in turn they pull each component into a star around its least node, in a
number of rounds that grows with the logarithm of its size. Each step is an aggregation, which is combined
before the shuffle, and a join, so a node with very many links is no group of its own anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from districtflow.session import materialize


def _star(links: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Connect what ``neighbours`` (node, other) lists for a node with the least of them and the node itself."""
    least = neighbours.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    return links.join(least, "node")


def _distinct_links(links: DataFrame) -> DataFrame:
    return links.where("high > low").select("high", "low").distinct()


def large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("other")))
    return _distinct_links(_star(both.where("other > node"), both).select(F.col("other").alias("high"), F.col("least").alias("low")))


def small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    starred = _star(down, down)
    return _distinct_links(starred.select(F.col("other").alias("high"), F.col("least").alias("low")).unionByName(
        starred.select(F.col("node").alias("high"), F.col("least").alias("low"))))


def connected_components(links: DataFrame, one: str, two: str) -> DataFrame:
    """``id`` and ``component`` (least id reachable) of every linked id that isn't the least one itself.

    Links may repeat, point both ways or to the same id; null ids are ignored. No links give an empty table.
    """
    links = materialize(_distinct_links(links.select(F.greatest(one, two).alias("high"), F.least(one, two).alias("low"))
                                        .where(F.col(one).isNotNull() & F.col(two).isNotNull())))
    state = None
    while True:
        links = materialize(small_star(large_star(links)))
        reached = links.agg(F.count("*"), F.sum("low"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if reached == state:
            return links.select(F.col("high").alias("id"), F.col("low").alias("component"))
        state = reached
