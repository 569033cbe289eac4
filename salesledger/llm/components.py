"""Connected components of links and roots of trees, by rounds of joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.llm.tables import stored


def _towards_smallest(links: DataFrame) -> DataFrame:
    """``links`` (high, low) with the same components, in which nodes link to smaller ones than before."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("first"))
    larger = both.where("other > node").join(smallest, "node").select("other", "first").toDF("high", "low").distinct()
    smallest = larger.groupBy("high").agg(F.min("low").alias("first"))
    rest = larger.join(smallest, "high").where("low > first").select("low", "first")
    return smallest.union(rest).toDF("high", "low").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns of longs) that isn't its component's smallest.

    Ends after about log(nodes) rounds, each stored; links never reach the driver.
    """
    first, second = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
    links, before = stored(links.where("high > low").distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or not state[0]:
            return links.toDF("node", "component")
        links, before = stored(_towards_smallest(links), "links"), state


def roots(parents: DataFrame) -> DataFrame:
    """``node, root`` for every row of ``parents`` (node and parent, each node once): where its line of parents ends.

    Each round doubles the steps taken, and only nodes that haven't reached the end go on to the next.
    There must be no circles.
    """
    moving, arrived = parents.toDF("node", "root").withColumn("done", F.lit(False)), []
    while True:
        further = reduce(DataFrame.union, [moving, *arrived]).toDF("root", "next", "next_done")
        ahead = moving.select("node", "root").join(further, "root", "left")
        # Without a row of its own the node reached so far is the root.
        ahead = ahead.select("node", F.coalesce("next", "root").alias("root"), F.coalesce("next_done", F.lit(True)).alias("done"))
        ahead = stored(ahead, "roots")
        arrived.append(ahead.where("done"))
        moving = ahead.where("not done")
        if moving.isEmpty():
            return reduce(DataFrame.union, arrived).select("node", "root")
