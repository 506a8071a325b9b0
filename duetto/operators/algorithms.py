"""Graph algorithms over collaboration edges, written as iterated Spark joins and aggregations.

Iterative algorithms run one join-and-aggregate step per round over the whole
edge table and stop when a round changes nothing. Every round's result is cut
from its lineage with a reliable ``checkpoint()`` into the session's shared
checkpoint folder, so plans stay small and a lost executor recomputes only the
last round. Messages to a high-degree artist are combined map-side (``min``,
``sum``, ``min_by`` aggregate partially), and adaptive execution splits the
skewed partitions of joins on a hub's id.

Per-roster algorithms whose answer is a small dense computation (PageRank as
the exact solution of a linear system) run per roster in Arrow-batched pandas
groups: a roster holds at most a few dozen entities.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duetto.operators.graph import both_directions
from duetto.session import checkpoint_root

DAMPING = 0.85


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a round and drop its lineage (reliable checkpoint, shared folder)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def link_components(links: DataFrame) -> DataFrame:
    """(node, component) of an undirected link table (a, b); component = the smallest connected node.

    Large-star and small-star rounds: each node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows, until every link points from a node to
    its component's smallest node. The number of rounds grows with the logarithm of the
    graph, not with its diameter, and the loop ends only when nothing is left to move.
    """
    nodes = links.select(F.col("a").alias("node")).union(links.select(F.col("b").alias("node"))).distinct()
    up = _cut(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = up.union(up.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        moved = large.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        up = _cut(moved.distinct())
        several = up.groupBy("a").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("a")
        chained = up.select("a").join(up.select(F.col("b").alias("a")), "a", "left_semi")
        if several.union(chained).isEmpty():
            break
    found = up.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(artist_id, component, size): component = the smallest id connected to the artist."""
    links = both_directions(edges, keys=()).select(F.col("id").alias("a"), F.col("other").alias("b"))
    labels = link_components(links)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("artist_id"), "component", "size")


def hop_distances(edges: DataFrame, source: str) -> DataFrame:
    """(artist_id, hops): breadth-first distances from ``source`` over undirected edges."""
    spark = edges.sparkSession
    adj = _cut(both_directions(edges, keys=()).select("id", "other"))
    visited = _cut(spark.createDataFrame([(source, 0)], "artist_id string, hops int"))
    frontier = visited
    for level in count(1):
        reached = (
            frontier.join(adj, frontier["artist_id"] == adj["id"])
            .select(F.col("other").alias("artist_id"))
            .distinct()
            .join(visited, "artist_id", "left_anti")
            .withColumn("hops", F.lit(level))
        )
        reached = _cut(reached)
        if reached.limit(1).count() == 0:
            break
        visited = _cut(visited.unionByName(reached))
        frontier = reached
    return visited


def most_fetched_owner(pages: DataFrame) -> str | None:
    """The owner with the most catalogue rows, ties to the smallest id (one scalar)."""
    top = pages.groupBy("owner_id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "owner_id").limit(1)
    row = top.first()
    return None if row is None else row["owner_id"]


def core_numbers(entities: DataFrame, edges: DataFrame) -> DataFrame:
    """(graph_id, idx, core) by iterating the neighbour h-index from the degree.

    The h-index of a node's neighbour values is the largest h such that h of them
    are at least h; iterated from the degrees it falls monotonically to the core
    number (Lü et al., 2016). Each node's neighbour list is bounded by its degree
    within one roster.
    """
    adj = _cut(both_directions(edges).select("graph_id", "id", "other"))
    values = _cut(
        _cut(entities.select("graph_id", "id", "idx"))
        .join(adj.groupBy("graph_id", "id").agg(F.count(F.lit(1)).alias("core")), ["graph_id", "id"], "left")
        .select("graph_id", "id", "idx", F.coalesce("core", F.lit(0)).cast("int").alias("core"))
    )
    while True:
        seen = adj.join(
            values.select("graph_id", F.col("id").alias("other"), F.col("core").alias("nbr")), ["graph_id", "other"]
        )
        lists = seen.groupBy("graph_id", "id").agg(F.sort_array(F.collect_list("nbr"), asc=False).alias("vals"))
        h = F.size(F.filter(F.sequence(F.lit(1), F.size("vals")), lambda i: F.element_at(F.col("vals"), i) >= i))
        hindex = lists.select("graph_id", "id", h.alias("h"))
        updated = values.join(hindex, ["graph_id", "id"], "left").select(
            "graph_id",
            "id",
            "idx",
            F.least("core", F.coalesce("h", F.lit(0))).cast("int").alias("core"),
            (F.coalesce("h", F.lit(0)) < F.col("core")).alias("changed"),
        )
        updated = _cut(updated)
        values = updated.drop("changed")
        if updated.filter("changed").limit(1).count() == 0:
            break
    return values.select("graph_id", "idx", "core")


def _pagerank_group(entities: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """Exact weighted PageRank of one roster: solve (I - d M) r = (1 - d)/n."""
    entities = entities.sort_values("idx")
    n = len(entities)
    if n == 0:
        return pd.DataFrame({"graph_id": [], "idx": [], "id": [], "rank": []})
    w = np.zeros((n, n))
    if len(edges):
        i = edges["i"].to_numpy()
        j = edges["j"].to_numpy()
        np.add.at(w, (i, j), edges["weight"].to_numpy(dtype=float))
        np.add.at(w, (j, i), edges["weight"].to_numpy(dtype=float))
    strength = w.sum(axis=1)
    m = np.where(strength[:, None] > 0, w / np.where(strength > 0, strength, 1.0)[:, None], 1.0 / n).T
    rank = np.linalg.solve(np.eye(n) - DAMPING * m, np.full(n, (1 - DAMPING) / n))
    rank = rank / rank.sum()
    return pd.DataFrame(
        {"graph_id": entities["graph_id"].to_numpy(), "idx": entities["idx"].to_numpy(), "id": entities["id"].to_numpy(), "rank": rank}
    )


def roster_pagerank(entities: DataFrame, edges: DataFrame) -> DataFrame:
    """Weighted PageRank of every roster's entities; isolated entities included."""
    idx = entities.select("graph_id", "id", "idx")
    indexed = (
        edges.join(idx.withColumnRenamed("id", "a").withColumnRenamed("idx", "i"), ["graph_id", "a"])
        .join(idx.withColumnRenamed("id", "b").withColumnRenamed("idx", "j"), ["graph_id", "b"])
        .select("graph_id", "i", "j", "weight")
    )
    return (
        idx.groupBy("graph_id")
        .cogroup(indexed.groupBy("graph_id"))
        .applyInPandas(_pagerank_group, "graph_id long, idx int, id string, rank double")
    )
