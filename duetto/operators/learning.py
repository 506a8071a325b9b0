"""Learned views of the collaboration graph: embeddings, link scores and missing types.

* Embeddings follow FastRP (Chen et al., 2019): every artist gets a very sparse
  random sign vector from a hash of its id, and the vectors are averaged over
  neighbours (weighted by collaboration weight) for a few rounds; the normalised
  rounds are summed. A vector is one row with a column per dimension, under the
  artist's number, so each round is a join with the edges and a partially aggregated
  sum: a prolific artist's neighbourhood is combined map-side, never collected.
* Link scores rank pairs of artists who are not yet linked by Adamic–Adar over
  their common neighbours in the collaboration graph. Scored are all pairs with
  similar neighbourhoods and those credited together on one recorded track (two
  guests are not linked by a credit).
* Types missing from search hits are predicted by a multinomial logistic
  regression (``pyspark.ml``) on catalogue and graph features and name tokens.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duetto.operators.algorithms import _cut
from duetto.operators.graph import both_directions, numbered
from duetto.session import saved

EMBEDDING_DIM = 32
EMBEDDING_ROUNDS = 3
#: Least Jaccard similarity of two neighbourhoods, and least number of common neighbours, of a scored pair.
LEAST_SIMILARITY = 0.2
LEAST_COMMON = 2
#: Neighbours listed in a block of artists, least number of blocks, and pairs (or paths) counted at a time.
BLOCK_LINKS = 1 << 22
LEAST_BLOCKS = 6
BLOCK_CELLS = 1 << 20
SPARSITY = 3  # one in SPARSITY/... entries of the random projection is non-zero (Achlioptas)


def _l2_normalised(vectors: DataFrame, dims: list[str]) -> DataFrame:
    squares = sum((F.col(d) * F.col(d) for d in dims[1:]), F.col(dims[0]) * F.col(dims[0]))
    unit = [F.when(F.col("norm") > 0, F.col(d) / F.col("norm")).otherwise(F.lit(0.0)).alias(d) for d in dims]
    return vectors.withColumn("norm", F.sqrt(squares)).select("id", *unit)


def fastrp_embeddings(edges: DataFrame, dim: int = EMBEDDING_DIM, rounds: int = EMBEDDING_ROUNDS, seed: int = 7) -> DataFrame:
    """(artist_id, embedding array<double>) for every endpoint of ``edges``."""
    nodes, links = numbered(edges)
    dims = [f"v{d}" for d in range(dim)]
    adj = both_directions(links, keys=()).select("id", "other", F.col("weight").cast("double").alias("w"))
    strength = adj.groupBy("id").agg(F.sum("w").alias("s"))
    transition = saved(adj.join(strength, "id").select("id", "other", (F.col("w") / F.col("s")).alias("p")), "transition")
    scale = math.sqrt(SPARSITY)

    def projected(d: int) -> Column:
        bucket = F.pmod(F.xxhash64(F.col("id"), F.lit(d), F.lit(seed)), F.lit(2 * SPARSITY))
        return F.when(bucket == 0, F.lit(scale)).when(bucket == 1, F.lit(-scale)).otherwise(F.lit(0.0)).alias(dims[d])

    current = saved(nodes.select("n", *[projected(d) for d in range(dim)]).withColumnRenamed("n", "id"), "vectors")
    total = None
    for _ in range(rounds):
        sums = [F.sum(F.col("p") * F.col(d)).alias(d) for d in dims]
        step = transition.join(current.withColumnRenamed("id", "other"), "other").groupBy("id").agg(*sums)
        current = saved(_l2_normalised(step, dims), "vectors")
        total = current if total is None else total.unionByName(current)
    final = _l2_normalised(total.groupBy("id").agg(*[F.sum(d).alias(d) for d in dims]), dims)
    named = final.join(nodes.select(F.col("n").alias("id"), F.col("id").alias("artist_id")), "id")
    return named.select("artist_id", F.array(*dims).alias("embedding"))


def co_credited_pairs(credits: DataFrame) -> DataFrame:
    """(a, b, n_tracks): distinct artists credited together on a recorded track, a < b.

    A track's credit list is a short array inside one row; its pairs are formed
    from that array alone.
    """
    tracks = (
        credits.filter(F.col("has_recording") & F.col("credited_id").isNotNull())
        .groupBy("owner_id", "release_pos", "medium_pos", "track_pos")
        .agg(F.array_sort(F.collect_set("credited_id")).alias("ids"))
        .filter(F.size("ids") >= 2)
    )
    pairs = tracks.select(
        "owner_id",
        "release_pos",
        "medium_pos",
        "track_pos",
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.size("ids") - 1),
                    lambda x: F.transform(
                        F.sequence(x + 1, F.size("ids")),
                        lambda y: F.struct(F.element_at("ids", x).alias("a"), F.element_at("ids", y).alias("b")),
                    ),
                )
            )
        ).alias("pair"),
    )
    return pairs.groupBy(F.col("pair.a").alias("a"), F.col("pair.b").alias("b")).agg(
        F.count(F.lit(1)).alias("n_tracks")
    )


def link_scores(candidates: DataFrame, edges: DataFrame, similar: bool = False) -> DataFrame:
    """Adamic–Adar and common-neighbour counts of the distinct candidate pairs (a, b, n_tracks), a < b, not yet linked.

    With ``similar``, all other unlinked pairs with similar neighbourhoods are scored as well.
    """
    unlinked = candidates.select("a", "b", "n_tracks").join(edges.select("a", "b"), ["a", "b"], "left_anti")
    unlinked = saved(unlinked, "link-candidates")
    nodes, links = numbered(edges)
    wanted = unlinked
    for end in ("a", "b"):
        wanted = wanted.join(nodes.select(F.col("id").alias(end), F.col("n").alias(f"n_{end}")), end)
    scored = _common_neighbours(links, wanted.select(F.col("n_a").alias("a"), F.col("n_b").alias("b")), similar)
    for end in ("a", "b"):
        scored = scored.join(nodes.select(F.col("n").alias(end), F.col("id").alias(f"id_{end}")), end).drop(end)
    scored = scored.withColumnsRenamed({"id_a": "a", "id_b": "b"})
    out = unlinked.join(scored, ["a", "b"], "full").withColumn("n_tracks", F.coalesce("n_tracks", F.lit(0)))
    return out.select(
        "a",
        "b",
        F.col("n_tracks").cast("long"),
        F.coalesce("common_neighbours", F.lit(0)).cast("long").alias("common_neighbours"),
        F.coalesce("adamic_adar", F.lit(0.0)).alias("adamic_adar"),
        (F.coalesce("adamic_adar", F.lit(0.0)) + F.log1p("n_tracks")).alias("score"),
    )


def _common_neighbours(links: DataFrame, wanted: DataFrame, similar: bool) -> DataFrame:
    """(a, b, common_neighbours, adamic_adar) of the wanted pairs, and of the similar ones if asked for.

    Artists are dealt into blocks, and every two blocks meet in one task, which counts the
    common neighbours of their artists. Only neighbour lists are shuffled, once per block,
    never the paths between two artists, whose number grows with the square of a hub's links.
    """
    adj = both_directions(links, keys=()).select("id", "other")
    degree = adj.groupBy(F.col("id").alias("other")).agg(F.count(F.lit(1)).cast("int").alias("deg"))
    near = adj.join(degree, "other").groupBy("id").agg(F.collect_list(F.struct("other", "deg")).alias("near"))
    partners = wanted.union(wanted.select("b", "a")).toDF("id", "partner").groupBy("id").agg(F.collect_list("partner").alias("wanted"))
    n_blocks = max(LEAST_BLOCKS, -(-2 * links.count() // BLOCK_LINKS))
    block, other = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    dealt = near.join(partners, "id", "left").select("id", "near", "wanted", block.alias("block"), other.alias("with"))
    met = dealt.withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")}).drop("with")
    return met.groupBy("low", "high").applyInArrow(
        _block_pairs(similar), "a bigint, b bigint, common_neighbours bigint, adamic_adar double"
    )


class _Lists(NamedTuple):
    """Lists of one block's artists: values[i] belongs to the artist in place owners[i]."""

    owners: np.ndarray
    values: pa.Array

    @classmethod
    def of(cls, column: pa.ChunkedArray) -> _Lists:
        lists = column.combine_chunks()
        sizes = np.asarray(pc.list_value_length(lists).fill_null(0))
        return cls(np.repeat(np.arange(len(sizes)), sizes), lists.flatten())


def _block_pairs(similar: bool) -> Callable[[pa.Table], pa.Table]:
    """Scores the pairs between two blocks, some artists of the first at a time with all of the second."""

    def mark(keep: np.ndarray, rows: np.ndarray, partners: np.ndarray, ids: np.ndarray, value: bool) -> None:
        at = np.minimum(np.searchsorted(ids, partners), len(ids) - 1)
        held = ids[at] == partners
        keep[rows[held], at[held]] = value

    def score(met: pa.Table) -> pa.Table:
        low, high = met["low"][0].as_py(), met["high"][0].as_py()
        met = met.sort_by("id")
        one, two = (met.filter(pc.equal(met["block"], block)) for block in (low, high))
        found = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0),)]
        if len(one) and len(two):
            one_ids, two_ids = np.asarray(one["id"]), np.asarray(two["id"])
            near, wanted, across = _Lists.of(one["near"]), _Lists.of(one["wanted"]), _Lists.of(two["near"])
            one_degree, two_degree = (np.bincount(x.owners, minlength=len(t)) for x, t in ((near, one), (across, two)))
            via, partners = np.asarray(near.values.field("other")), np.asarray(wanted.values)
            rarity = 1 / np.log(np.maximum(np.asarray(near.values.field("deg")), 2))
            reached = np.asarray(across.values.field("other"))
            order = np.argsort(reached)
            reached, ends = reached[order], across.owners[order]
            first = np.searchsorted(reached, via)
            paths = np.searchsorted(reached, via, side="right") - first
            before = np.concatenate([[0], np.cumsum(paths)])
            starts = np.searchsorted(near.owners, np.arange(len(one) + 1))
            at = 0
            while at < len(one):
                to = int(np.searchsorted(before[starts], before[starts[at]] + BLOCK_CELLS, side="right")) - 1
                to = min(max(to, at + 1), at + max(BLOCK_CELLS // len(two), 1), len(one))
                i, j = starts[at], starts[to]
                path = np.repeat(first[i:j] - before[i:j], paths[i:j]) + np.arange(before[i], before[j])
                cell = np.repeat((near.owners[i:j] - at) * len(two), paths[i:j]) + ends[path]
                shape = (to - at, len(two))
                common = np.bincount(cell, minlength=shape[0] * shape[1]).reshape(shape)
                adamic = np.bincount(cell, np.repeat(rarity[i:j], paths[i:j]), shape[0] * shape[1]).reshape(shape)
                keep = np.zeros(shape, dtype=bool)
                if similar:
                    either = one_degree[at:to, None] + two_degree - common
                    keep = (common >= LEAST_COMMON) & (common >= either * LEAST_SIMILARITY - 1e-9)
                    mark(keep, near.owners[i:j] - at, via[i:j], two_ids, False)
                k, m = np.searchsorted(wanted.owners, [at, to])
                mark(keep, wanted.owners[k:m] - at, partners[k:m], two_ids, True)
                if low == high:
                    keep &= one_ids[at:to, None] < two_ids
                row, column = np.nonzero(keep)
                a, b = one_ids[at + row], two_ids[column]
                found.append((np.minimum(a, b), np.maximum(a, b), common[row, column], adamic[row, column]))
                at = to
        return pa.table([np.concatenate(x) for x in zip(*found)], ["a", "b", "common_neighbours", "adamic_adar"])

    return score


def unlinked_pair_scores(credited: DataFrame, edges: DataFrame) -> DataFrame:
    """link_scores of the credited pairs and of all pairs with similar neighbourhoods."""
    return link_scores(credited, edges, similar=True)


NUMERIC_FEATURES = [
    "n_releases",
    "distinct_titles",
    "n_tracks",
    "credits_per_track",
    "self_credit_share",
    "degree",
    "strength",
]


def artist_features(hits: DataFrame, catalogs: DataFrame, credits: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per resolved artist: its stored type, name and catalogue and graph features."""
    artists = hits.filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.min_by("type", "graph_id").alias("type"), F.min_by("name", "graph_id").alias("name")
    )
    titles = F.transform(F.slice("releases", 1, 100), lambda r: r["title"])
    listing = catalogs.select(
        F.col("owner_id").alias("id"),
        F.size(titles).alias("n_releases"),
        F.size(F.array_distinct(titles)).alias("distinct_titles"),
    )
    per_track = credits.groupBy("owner_id", "release_pos", "medium_pos", "track_pos").agg(
        F.count(F.lit(1)).alias("n_credits"), F.max((F.col("credited_id") == F.col("owner_id")).cast("int")).alias("self")
    )
    tracks = per_track.groupBy(F.col("owner_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n_tracks"),
        F.avg("n_credits").alias("credits_per_track"),
        F.avg("self").alias("self_credit_share"),
    )
    graph = both_directions(edges, keys=()).groupBy("id").agg(
        F.count(F.lit(1)).alias("degree"), F.sum("weight").alias("strength")
    )
    out = artists.join(listing, "id", "left").join(tracks, "id", "left").join(graph, "id", "left")
    return out.select(
        "id", "name", "type", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES]
    )


def type_model() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="type", outputCol="label", handleInvalid="keep"),
            RegexTokenizer(inputCol="name_text", outputCol="tokens", pattern=r"\W+", minTokenLength=2),
            HashingTF(inputCol="tokens", outputCol="name_tf", numFeatures=512),
            VectorAssembler(inputCols=[*NUMERIC_FEATURES, "name_tf"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=60, regParam=0.01),
        ]
    )


def predict_types(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit on artists with a known type; return (predictions for unknown types, model inputs)."""
    # The model makes many passes over its input; materialise the features once.
    prepared = _cut(features.withColumn("name_text", F.lower(F.coalesce("name", F.lit("")))))
    known = prepared.filter(F.col("type").isNotNull())
    unknown = prepared.filter(F.col("type").isNull())
    model = type_model().fit(known)
    labels = model.stages[0].labels
    scored = model.transform(unknown.withColumn("type", F.lit(labels[0] if labels else "")))
    named = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels).transform(scored)
    result = named.select(
        F.col("id").alias("artist_id"),
        "name",
        "predicted_type",
        F.array_max(vector_to_array("probability")).alias("probability"),
    )
    return result, prepared
