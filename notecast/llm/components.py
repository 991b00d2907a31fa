"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notecast.llm.batches import staged


def _least(links: DataFrame) -> DataFrame:
    """Each ``a`` with the least of itself and its ``b``."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node of its component) for every node in ``links``.

    ``links`` has columns ``a`` and ``b`` of one type; direction, repeats and
    loops do not matter. Nodes without links get no row.

    Alternating star contraction: first every node hands its larger neighbours
    to its least neighbour, then its smaller ones. Each round shortens paths by
    a large factor, so long chains end after few rounds, and the link table
    never grows. Rounds are written to the shared checkpoint folder.
    """
    links = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct())
    state = None
    while (now := _state(links)) != state:
        state = now
        both = links.union(links.select("b", "a"))
        large = both.join(_least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a != b").distinct()
        small = large.join(_least(large), "a")
        links = staged(
            small.select(F.explode(F.array(F.struct("b", "least"), F.struct(F.col("a").alias("b"), "least"))).alias("x"))
            .select(F.col("x.b").alias("a"), F.col("x.least").alias("b")).where("a != b").distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
