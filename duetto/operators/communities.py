"""Communities of a weighted graph by modularity, level by level.

A community is a group with more weight inside than its members' strengths would give by
chance. Artists move to the neighbouring community that gains most by it; then every
community becomes one node, and the nodes move in the same way, until nothing merges.

Scale: a round is one join of the links with the present labels and one aggregation with
map-side sums over numbers instead of ids, and every level works on the far smaller graph of the one before. Artists
that move at once can spoil each other's gain. So a round counts only if it raises the
modularity of the whole graph by a given least amount, otherwise half as many artists try
again, until they could not gain that much between them. Modularity is below 1 and each
level has fewer nodes, so the job always ends.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duetto.operators.graph import both_directions, numbered
from duetto.session import saved

#: A round must add so much to the modularity.
LEAST_GAIN = 0.001


def _wishes(links: DataFrame, labels: DataFrame, total: int) -> DataFrame:
    """For every node: its weight within its own community, the best community, and what moving there gains."""
    sizes = labels.groupBy("label").agg(F.sum("strength").alias("size"))
    sized = labels.join(sizes, "label")
    near = links.join(sized.select(F.col("id").alias("other"), "label", "size"), "other").select("id", "label", "size", "weight")
    own = sized.select("id", "label", "size", F.lit(0).cast("long").alias("weight"))
    votes = near.unionByName(own).groupBy("id", "label").agg(F.sum("weight").alias("weight"), F.first("size").alias("size"))
    mine = labels.select("id", F.col("label").alias("own"), "strength")
    rated = votes.join(mine, "id").withColumn("stays", F.col("label") == F.col("own"))
    others = F.col("size") - F.when(F.col("stays"), F.col("strength")).otherwise(0)
    rated = rated.withColumn("gain", F.col("weight") - F.col("strength") * (others / F.lit(float(total))))
    return rated.groupBy("id").agg(
        F.max(F.when(F.col("stays"), F.col("weight"))).alias("inside"),
        F.min_by("label", F.struct(-F.col("gain"), "label")).alias("best"),
        (F.max("gain") - F.max(F.when(F.col("stays"), F.col("gain")))).alias("gain"),
    )


def _moved(links: DataFrame, nodes: DataFrame, names: DataFrame, total: int, least_gain: float) -> DataFrame:
    """(id, strength, label) of one level: nodes (id, strength) moved until no round gains enough."""
    labels = settled = nodes.withColumn("label", F.col("id"))
    reached, thinning, wanting = -2.0, 1, None
    for turn in count():
        wishes = saved(_wishes(links, labels, total), "community-wishes")
        inside = wishes.agg(F.coalesce(F.sum("inside"), F.lit(0))).first()[0]
        share = F.col("size") / F.lit(float(total))
        sizes = labels.groupBy("label").agg(F.sum("strength").alias("size"))
        modularity = inside / total - (sizes.agg(F.sum(share * share)).first()[0] or 0)
        if modularity >= reached + least_gain:
            reached, settled, thinning = modularity, labels, 1
            wanting = wishes.filter("gain > 0").join(names, "id").select("id", "name", "best", "gain")
        else:
            thinning += 1
        moves = wanting.filter(F.pmod(F.xxhash64("name", F.lit(turn)), F.lit(2**thinning)) == 0)
        hoped = 2 * (moves.agg(F.sum("gain")).first()[0] or 0) / total
        if hoped < least_gain:
            return settled
        moved = settled.join(moves, "id", "left").select("id", "strength", F.coalesce("best", "label").alias("label"))
        labels = saved(moved, "community-labels")


def modularity_communities(edges: DataFrame, least_gain: float = LEAST_GAIN) -> DataFrame:
    """(artist_id, community, size) of edges (a, b, weight); a community is named by one of its artists."""
    artists, numbers = numbered(edges)
    names = artists.select(F.col("n").alias("id"), F.col("id").alias("name"))
    links = saved(both_directions(numbers, keys=()).select("id", "other", "weight"), "community-links")
    nodes = saved(links.groupBy("id").agg(F.sum("weight").alias("strength")), "community-nodes")
    members = nodes.select(F.col("id").alias("artist_id"), F.col("id").alias("community"))
    total = nodes.agg(F.sum("strength")).first()[0]
    n = nodes.count()
    while n:
        labels = _moved(links, nodes, names, total, least_gain)
        nodes = saved(labels.groupBy(F.col("label").alias("id")).agg(F.sum("strength").alias("strength")), "community-nodes")
        before, n = n, nodes.count()
        if n == before:
            break
        merges = labels.select(F.col("id").alias("community"), "label")
        members = saved(members.join(merges, "community").select("artist_id", F.col("label").alias("community")), "communities")
        ends = {end: labels.select(F.col("id").alias(end), F.col("label").alias(f"{end}_label")) for end in ("id", "other")}
        merged = links.join(ends["id"], "id").join(ends["other"], "other").filter("id_label <> other_label")
        merged = merged.groupBy(F.col("id_label").alias("id"), F.col("other_label").alias("other"))
        links = saved(merged.agg(F.sum("weight").alias("weight")), "community-links")
    sizes = members.groupBy("community").agg(F.count("*").alias("size"))
    sized = members.join(sizes, "community")
    for column in ("artist_id", "community"):
        sized = sized.join(names.select(F.col("id").alias(column), F.col("name").alias(f"{column}_name")), column)
    return sized.select(F.col("artist_id_name").alias("artist_id"), F.col("community_name").alias("community"), "size")
