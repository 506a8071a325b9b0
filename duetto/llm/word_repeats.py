"""Removing passages of words that occur more than once in a corpus.

A count-min prefilter (repeat_sketch) names the windows that may be repeated. Only those are
sent, as 96-bit hashes with their place, and grouped exactly. The places found repeated go
back to their documents, whose remaining words are the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duetto.llm.arrays import BASES, run_hashes, small_batches, text_slices, word_bounds, word_hashes
from duetto.llm.repeat_sketch import marked, repeated_cells, sliding_min

WINDOW_WORDS = 35
#: Words of the runs that stand for a window in the sketch.
RUN_WORDS = 16


def _words(texts: pa.Array) -> Iterator[np.ndarray]:
    for part in text_slices(texts):
        starts, ends, first = word_bounds(part.data, part.offsets)
        hashes = word_hashes(part.data, starts, ends)
        yield from (hashes[i:j] for i, j in zip(first[:-1], first[1:]))


def _windows(words: np.ndarray, width: int, base: int = BASES[0]) -> np.ndarray:
    at = np.arange(max(len(words) - width + 1, 0))
    return run_hashes(words, at, at + width, base)


def _runs(texts: pa.Array) -> Iterator[np.ndarray]:
    return (_windows(words, RUN_WORDS) for words in _words(texts))


def covered(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """True for the items of a sequence that a window of width items from one of starts covers."""
    change = np.zeros(length + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + width, length), -1)
    return np.cumsum(change[:-1]) > 0


def _candidates(bitmap) -> callable:
    span = WINDOW_WORDS - RUN_WORDS + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 500):
            names = np.asarray(batch.column(0))
            parts = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), 0)]
            for name, words in zip(names, _words(batch.column(1))):
                if len(words) >= WINDOW_WORDS:
                    at = np.flatnonzero(marked(bitmap.value, sliding_min(_windows(words, RUN_WORDS), span)))
                    parts.append((*(run_hashes(words, at, at + WINDOW_WORDS, b) for b in BASES), at, name))
            one, two, at = (np.concatenate(x) for x in list(zip(*parts))[:3])
            owners = np.repeat(np.array([p[3] for p in parts], np.int64), [len(p[2]) for p in parts])
            arrays = [one.view(np.int64), two.astype(np.uint32).view(np.int32), owners, at.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], ["one", "two", "name", "start"])

    return find


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts and the digest of the words that no repeated window covers."""
    for batch in small_batches(batches, 500):
        rows, texts = [], batch.column(1).cast(pa.large_binary())
        marks = batch.column(2)
        row = 0
        for part in text_slices(texts):
            starts, ends, first = word_bounds(part.data, part.offsets)
            for i, j in zip(first[:-1], first[1:]):
                repeated = np.asarray(marks[row].values) if marks[row].is_valid else np.zeros(0, np.int64)
                kept = ~covered(repeated.astype(np.int64), WINDOW_WORDS, j - i)
                held = part.data[starts[i] : ends[j - 1]].tobytes() if j > i else b""
                at = starts[i] if j > i else 0
                words = [held[a:b] for a, b in zip(starts[i:j][kept] - at, ends[i:j][kept] - at)]
                rows.append((int(j - i), int(j - i - len(words)), hashlib.sha256(b" ".join(words)).hexdigest()))
                row += 1
        n_words, n_removed, digests = zip(*rows)
        arrays = [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(digests)]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "n_removed", "kept_sha256"])


def remove_repeated_words(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every word inside a run of 35 words that starts anywhere else as well.

    Returns one row per row of docs: doc_id, n_words, n_removed and kept_sha256, the digest of
    the remaining words joined by single spaces. Null counts as an empty text. Rows repeated
    exactly repeat each other's words. Other columns are ignored; an empty table gives an
    empty result.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    named = texts.withColumn("name", F.xxhash64("doc_id", "text"))
    span = WINDOW_WORDS - RUN_WORDS + 1
    bitmap = docs.sparkSession.sparkContext.broadcast(repeated_cells(texts.select("text"), _runs, span))
    found = named.select("name", "text").mapInArrow(_candidates(bitmap), "one bigint, two int, name bigint, start int")
    times = F.count(F.lit(1)).over(Window.partitionBy("one", "two"))
    repeated = found.withColumn("times", times).filter("times > 1").groupBy("name").agg(F.collect_list("start").alias("starts"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {id_type}, n_words bigint, n_removed bigint, kept_sha256 string"
    return named.join(repeated, "name", "left").select("doc_id", "text", "starts").mapInArrow(_keep, columns)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word count, removed words and the digest of what is left."""
    return remove_repeated_words(spark.read.parquet(f"{folder}/documents.parquet"))
