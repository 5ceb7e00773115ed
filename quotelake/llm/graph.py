"""Work tables and connected components shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` under the cluster's shared checkpoint folder and reads it back.

    Later steps then read finished files, whatever executors are lost.
    """
    path = f"{new_work_dir(df.sparkSession, 'corpus')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``, both bigint).

    A component is named by its smallest node. Each pass hangs all larger
    neighbours of a node under the smallest node around it (first by larger,
    then by smaller neighbours) until only stars are left, so the number of
    passes grows with the logarithm of the longest path and no group is ever
    held together. Links with a null end and links from a node to itself are
    ignored.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "edges")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        seen = state
        both = edges.union(edges.select("v", "u"))
        around = both.groupBy("u").agg(F.min("v").alias("low"))
        hung = (both.join(around, "u").where("v > u")
                .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct())
        lowest = hung.groupBy("u").agg(F.min("v").alias("low"))
        edges = stored(hung.join(lowest, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                       .union(lowest.select("u", "low")).distinct(), "edges")


def sent_whole(df: DataFrame, rows: int) -> DataFrame:
    """Marks ``df``, a stored table, for broadcasting if it has at most ``rows`` rows; else joins shuffle it."""
    return F.broadcast(df) if df.count() <= rows else df


#: How often the nodes that share a key are compared with one of them before all remaining pairs are.
ROUNDS = 2


def crowded(keys: DataFrame) -> DataFrame:
    """The rows of ``keys`` (``key, node``) whose key has several nodes."""
    shared = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high")
    return stored(keys.join(shared.select("key"), "key"), "crowded")


def linked_groups(keyed: DataFrame, confirm: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node, component`` over all links between nodes that share a key.

    ``keyed`` comes from ``crowded``; ``confirm`` takes pairs ``a, b`` and
    returns those that are links. A few times, the nodes of each key are
    compared with one of them, another each time. This joins most of a large
    group without comparing all its pairs. Keys that hold one component are
    finished. In the others, all pairs across components are compared at last,
    so no link is missed.
    """
    open_keys, links, seen = keyed, None, None
    for turn in range(ROUNDS):
        order = F.struct(F.xxhash64("node", F.lit(turn)), "node")
        centres = open_keys.groupBy("key").agg(F.min(order)["node"].alias("centre"))
        pairs = (open_keys.join(centres, "key").where("node != centre").select(F.least("node", "centre").alias("a"), F.greatest("node", "centre")
                                                 .alias("b")).distinct())
        pairs = stored(pairs if seen is None else pairs.join(seen, ["a", "b"], "left_anti"), "pairs")
        found = stored(confirm(pairs), "links")
        links, seen = (found, pairs) if links is None else (links.union(found), seen.union(pairs))
        grouped = (open_keys.select("key", "node").join(components(links), "node", "left")
                   .select("key", "node", F.coalesce("component", "node").alias("component")))
        split = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        open_keys = stored(grouped.join(split.where("low != high").select("key"), "key"), "open")
    across = (open_keys.toDF("key", "a", "component_a").join(open_keys.toDF("key", "b", "component_b"), "key")
              .where("component_a < component_b")
              .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    rest = stored(across.join(seen, ["a", "b"], "left_anti"), "rest")
    return components(links.union(stored(confirm(rest), "links")))
