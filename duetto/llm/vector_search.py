"""Exact top-k search by inner product: branch and bound over dimension blocks.

Vectors lie column by column (the vertical layout). For one query, a chunk's scores grow
block by block; after each block, what a vector can still gain is at most the product of the
two remaining lengths (Cauchy-Schwarz). Vectors that cannot reach the k-th best score any
more are dropped and the survivors packed together, so late blocks touch few of them.

The queries go out in blocks of bounded size, each against one scan of all vectors; a task
returns its k best per query, and Spark merges those.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Most queries sent to the tasks at a time.
QUERY_BLOCK = 20_000
CHUNK = 16_384
DIMENSIONS = 16
SCALE = 256


class Columns:
    """Vectors in vertical layout, with the length that is left after each dimension block."""

    def __init__(self, vectors: np.ndarray):
        self.blocks = range(0, vectors.shape[1], DIMENSIONS)
        self.values = np.ascontiguousarray(vectors.T)
        squares = [np.square(vectors[:, at:], dtype=np.float64).sum(axis=1) for at in (*self.blocks, vectors.shape[1])]
        self.left = np.sqrt(np.stack(squares)) * (1 + 1e-9)


def branch_and_bound(chunk: Columns, ids: np.ndarray, queries: Columns, query_ids: np.ndarray, best: np.ndarray, best_ids: np.ndarray) -> None:
    """Merge a chunk of vectors into the k best (score, id) of every query, held in best and best_ids."""
    k = best.shape[1]
    for q in range(len(query_ids)):
        floor = best[q, -1]
        alive, scores = None, np.zeros(len(ids), dtype=chunk.values.dtype)
        for i, at in enumerate(chunk.blocks):
            values = chunk.values[at : at + DIMENSIONS]
            scores = scores + queries.values[at : at + DIMENSIONS, q] @ (values if alive is None else values[:, alive])
            left = chunk.left[i + 1] if alive is None else chunk.left[i + 1][alive]
            may = scores + queries.left[i + 1, q] * left + 0.5 >= floor
            if not may.all():
                alive = np.flatnonzero(may) if alive is None else alive[may]
                scores = scores[may]
            if not len(scores):
                break
        else:
            found = ids if alive is None else ids[alive]
            own = found != query_ids[q]
            scores, found = scores[own], found[own]
            if len(scores) > 4 * k:
                strong = scores >= np.partition(scores, -k)[-k]
                scores, found = scores[strong], found[strong]
            scores, found = np.concatenate([best[q], scores]), np.concatenate([best_ids[q], found])
            order = np.lexsort((found, -scores))[:k]
            best[q], best_ids[q] = scores[order], found[order]


def _search(query_ids: np.ndarray, query_vectors: np.ndarray, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full((len(query_ids), k), -np.inf)
        best_ids = np.full((len(query_ids), k), np.iinfo(np.int64).max)
        queries = Columns(query_vectors)
        for batch in batches:
            ids = np.asarray(batch.column(0))
            vectors = np.asarray(batch.column(1).flatten()).reshape(len(ids), -1)
            for at in range(0, len(ids), CHUNK):
                branch_and_bound(Columns(vectors[at : at + CHUNK]), ids[at : at + CHUNK], queries, query_ids, best, best_ids)
        held = np.isfinite(best)
        owners = np.repeat(query_ids, held.sum(axis=1))
        arrays = [pa.array(owners), pa.array(best_ids[held]), pa.array(best[held].astype(np.int64))]
        yield pa.RecordBatch.from_arrays(arrays, ["query_id", "vec_id", "score"])

    return search


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The k vectors with the highest inner product for each query: (query_id, rank, vec_id, score).

    Both tables have vec_id and embedding, an array of whole numbers as doubles whose inner
    products stay below 2**53. A query never finds a vector of its own id; ties go to the
    smaller id; fewer than k vectors give fewer rows. Rows that repeat an id count once, with
    their smallest vector; rows without an id, and vectors of another length than the queries
    they meet, take no part. Empty tables give an empty result.
    """
    vectors, queries = (
        t.filter("vec_id is not null and embedding is not null").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
        for t in (vectors, queries)
    )
    queries = queries.withColumn("size", F.size("embedding"))
    found = []
    for size, n in queries.groupBy("size").count().orderBy("size").collect():
        blocks = -(-n // query_block) * 2 if n > query_block else 1
        for block in range(blocks):
            rows = queries.filter((F.col("size") == size) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).toPandas()
            if size and len(rows):
                search = _search(rows["vec_id"].to_numpy(np.int64), np.stack(rows["embedding"]).astype(np.float64), k)
                alike = vectors.filter(F.size("embedding") == size).select("vec_id", "embedding")
                found.append(alike.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint"))
    schema = "query_id bigint, vec_id bigint, score bigint"
    merged = reduce(DataFrame.unionByName, found) if found else vectors.sparkSession.createDataFrame([], schema)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = merged.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all embeddings, in units of 1/256."""
    given = spark.read.parquet(f"{folder}/embeddings.parquet")
    sound = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    vectors = given.filter(sound).select("vec_id", whole.alias("embedding"))
    return top_matches(vectors, vectors.filter("vec_id % 50 = 0"))
