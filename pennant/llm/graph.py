"""Connected components of links between documents or vectors, without collecting them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.session import materialize


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it as a table in the shared folder, cutting its lineage."""
    return materialize(df, "step")


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b); a component is its smallest id.

    Every round hands each id to the best linked one of its neighbours and
    itself, and keeps the links between those. A star is done in one round and
    other shapes lose a share of their ids in each, so few rounds are needed.
    """
    links = settle(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct())
    steps, left = [], links
    while not left.isEmpty():
        both = left.select(F.col("a").alias("id"), F.col("b").alias("to")) \
            .union(left.select(F.col("b").alias("id"), F.col("a").alias("to")))
        order = F.struct("links", F.xxhash64(F.lit(len(steps)), "to").alias("mixed"), "to")
        links_of = both.groupBy(F.col("id").alias("to")).agg(F.count("*").alias("links"))
        ids = both.union(links_of.select("to", "to")).join(links_of, "to")
        head = settle(ids.groupBy("id").agg(F.max(order).getField("to").alias("head")))
        steps.append(head)
        left = left.join(head.toDF("a", "x"), "a").join(head.toDF("b", "y"), "b") \
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        left = settle(left.distinct())
    if not steps:
        return links.select(F.col("a").alias("id"), F.col("a").alias("component"))
    found = steps[0]
    for head in steps[1:]:
        found = found.join(head.toDF("head", "next"), "head", "left") \
            .select("id", F.coalesce("next", "head").alias("head"))
    found = settle(found)
    smallest = found.groupBy("head").agg(F.min("id").alias("component"))
    return found.join(smallest, "head").select("id", "component")
