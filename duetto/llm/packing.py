"""Best-fit packing of documents into fixed-length sequences, keeping conflicting ones apart.

The rows are dealt evenly into shards of bounded size, and each shard is packed by one
task. Only ids, word counts and labels travel, never texts. A task goes through its
pieces from long to short and puts each into the open bin with the least room that still
fits and holds no document of the same source or duplicate cluster.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duetto.llm.mixing import word_count

CAPACITY = 2048
SHARD_ROWS = 50_000
#: Labels this frequent in a shard get their own row in the table of bins without them.
FREQUENT = 64

PACKED = "doc_id bigint, piece int, first_word bigint, n_words bigint, bin_id bigint, bin_offset int"


class Bins:
    """Open bins by the room left, each with a bitmap of the labels it holds.

    For every frequent label, `without` counts the bins per room that lack it. A search
    steps from one room with such a bin to the next (its successor) and compares bitmaps
    there, until the tightest compatible bin is found.
    """

    def __init__(self, capacity: int, labels: Sequence[Sequence]):
        counts = Counter(x for row in labels for x in row)
        common = [x for x, n in counts.most_common() if n > 1]
        self.code = {x: i for i, x in enumerate(common)}
        self.frequent = sum(counts[x] >= FREQUENT for x in common)
        self.capacity = capacity
        self.without = np.zeros((self.frequent + 1, capacity + 1), dtype=np.int32)
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.holds: list[int] = []
        self.room: list[int] = []

    def _count(self, bin_id: int, change: int) -> None:
        lacks = np.array([not self.holds[bin_id] >> i & 1 for i in range(self.frequent)] + [True])
        self.without[lacks, self.room[bin_id]] += change

    def _find(self, size: int, codes: list[int], bitmap: int) -> int | None:
        rows = [i for i in codes if i < self.frequent] or [self.frequent]
        open_rooms = self.without[rows[0], size:] > 0
        for i in rows[1:]:
            open_rooms &= self.without[i, size:] > 0
        for room in np.flatnonzero(open_rooms) + size:
            for bin_id in self.by_room[room]:
                if not self.holds[bin_id] & bitmap:
                    return bin_id
        return None

    def place(self, size: int, labels: Sequence) -> tuple[int, int]:
        """Put a piece into the tightest compatible bin or a new one; its bin and offset."""
        codes = [self.code[x] for x in labels if x in self.code]
        bitmap = sum(1 << i for i in codes)
        bin_id = self._find(size, codes, bitmap)
        if bin_id is None:
            bin_id = len(self.room)
            self.room.append(self.capacity)
            self.holds.append(0)
        else:
            self._count(bin_id, -1)
            self.by_room[self.room[bin_id]].remove(bin_id)
        offset = self.capacity - self.room[bin_id]
        self.room[bin_id] -= size
        self.holds[bin_id] |= bitmap
        if self.room[bin_id]:
            self.by_room[self.room[bin_id]].append(bin_id)
            self._count(bin_id, 1)
        return bin_id, offset


def pack_shard(shard: pd.DataFrame, capacity: int, apart: Sequence[str] = ("source", "cluster")) -> pd.DataFrame:
    """Pack the rows (doc_id, size, source, cluster) of one shard; bins are numbered from 0."""
    rows = shard.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable", na_position="last")
    pieces = []
    for number, (doc_id, size) in enumerate(zip(rows["doc_id"], rows["size"])):
        for piece, first in enumerate(range(0, max(size, 1), capacity)):
            pieces.append((number, doc_id, piece, first, min(capacity, size - first)))
    pieces.sort(key=lambda p: -p[4])
    labels = [[(kind, x) for kind, x in zip(apart, row) if not pd.isna(x)] for row in zip(*(rows[c] for c in apart))]
    full = sum(p[4] == capacity for p in pieces)
    bins = Bins(capacity, labels)
    out = []
    for i, (number, doc_id, piece, first, size) in enumerate(pieces):
        if size == capacity:
            at = (i, 0)
        elif size == 0:
            at = (None, None)
        else:
            bin_id, offset = bins.place(size, labels[number])
            at = (full + bin_id, offset)
        out.append((doc_id, piece, first, size, *at))
    packed = pd.DataFrame(out, columns=["doc_id", "piece", "first_word", "n_words", "bin_id", "bin_offset"])
    return packed.astype({c: "Int64" for c in packed.columns})


def pack_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    shard_rows: int = SHARD_ROWS,
    apart: Sequence[str] = ("source", "cluster"),
) -> DataFrame:
    """Pack rows (doc_id, size, source, cluster) into bins of capacity words.

    Returns a row per piece: doc_id, piece (from 0), first_word and n_words (the span of
    the document's words), bin_id and bin_offset. A document longer than a bin is cut into
    full bins and a rest. No bin holds two documents of one source or one cluster; null
    conflicts with nothing. With one dominant source that leaves room in many bins:
    apart=("cluster",) fills them by keeping only duplicates apart. Documents without words get a row without a bin. Repeated rows
    are packed as often as they occur; an empty table gives an empty result.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("size", F.lit(0)).cast("long").alias("size"), "source", "cluster"
    )
    shards = max(1, -(-docs.count() // shard_rows))

    def pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(parts)
        if held:
            packed = pack_shard(pd.concat(held, ignore_index=True).astype({"doc_id": "Int64"}), capacity, apart)
            packed["bin_id"] += TaskContext.get().partitionId() << 32
            yield packed

    return rows.repartition(shards).mapInPandas(pack, PACKED)


def packing_input(docs: DataFrame) -> DataFrame:
    """Documents as pack_documents takes them; texts equal but for case and white space are one cluster."""
    plain = F.regexp_replace(F.lower("text"), r"[\x20\x09-\x0D]+", "")
    return docs.select("doc_id", word_count("text").alias("size"), "source", F.xxhash64(plain).alias("cluster")).withColumn(
        "cluster", F.when(F.col("size") > 0, F.col("cluster"))
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 2,048 words."""
    return pack_documents(packing_input(spark.read.parquet(f"{folder}/documents.parquet")))
