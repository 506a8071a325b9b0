"""Removing byte strings that occur more than once in a corpus, by sorting suffixes in buckets.

Equal 400-byte strings have the same anchor, the 100-byte run with the smallest hash in them.
Neighbouring strings with one anchor travel together as one stretch of text. Spark samples
splitters and deals the stretches into ranges by their anchors, in order of the leading bytes, so
equal strings never end up on two sides of a boundary. In its range, a task sorts the suffixes of all
strings that could be equal, digit by digit and going on only where they tie (multikey quicksort);
strings still tied after 400 bytes are repeated. A digit is the hash of its bytes, so its width can
grow from 8 bytes, which part most strings, to 144.

Scale: a count-min prefilter (repeat_sketch) keeps back all stretches whose anchor is unique. In
a range, equal stretches are held once, so many copies of a passage take the space of one. Anchors
with more than CROWD places, such as those of boilerplate, are never gathered: Spark counts their
different stretches and the hashes of the strings in them, partly before the shuffle, and looks up
where the repeated ones stand.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duetto.llm.arrays import mix, run_hashes, small_batches, text_slices
from duetto.llm.repeat_sketch import cells, counted_cells, marked, sliding_min
from duetto.llm.word_repeats import covered
from duetto.session import saved

LENGTH = 400
RUN_BYTES = 100
SPAN = LENGTH - RUN_BYTES + 1
LEAD_BYTES = 32
#: Widths of the digits that suffixes are sorted by; together, one string.
DIGITS = (8, 8, 16, 32, 64, 128, 144)
#: Most strings in a stretch, and bytes of stretches that a task gathers before it sorts. Sorting
#: takes about a hundred times this memory: hashes, their powers and the order of every string.
STRETCH = 1024
GATHER_BYTES = 1 << 19
#: Most places of an anchor whose stretches one task may gather.
CROWD = 1000
#: Strings of a crowded anchor that are counted together as long as they are all equal.
BLOCK = 64

_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def _texts(texts: pa.Array) -> Iterator[np.ndarray]:
    for part in text_slices(texts):
        yield from (part.data[i:j] for i, j in zip(part.offsets[:-1], part.offsets[1:]))


def _byte_runs(text: np.ndarray) -> np.ndarray:
    at = np.arange(max(len(text) - RUN_BYTES + 1, 0))
    return run_hashes(_CODES[text], at, at + RUN_BYTES)


def _runs(texts: pa.Array) -> Iterator[np.ndarray]:
    return map(_byte_runs, _texts(texts))


def _stretches(counted) -> callable:
    """The stretches of all strings whose anchor may be repeated; again tells if it is so within one.

    first is null, or for a crowded anchor the number of strings before the first whole block.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap, crowds = counted.value
        for batch in small_batches(batches, 500):
            rows = []
            for name, text in zip(batch.column(0).to_pylist(), _texts(batch.column(1))):
                if len(text) < LENGTH:
                    continue
                runs = _byte_runs(text)
                lowest = sliding_min(runs, SPAN)
                edges = np.concatenate([[0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1, [len(lowest)]])
                held = marked(bitmap, lowest[edges[:-1]])
                crowded = np.isin(cells(lowest[edges[:-1][held]]), crowds).tolist()
                for i, j, many in zip(edges[:-1][held], edges[1:][held], crowded):
                    anchor = int(i + np.argmax(runs[i : i + SPAN] == lowest[i]))
                    lead = text[anchor : anchor + LEAD_BYTES].tobytes()
                    again = bool(np.count_nonzero(runs[i : j + SPAN - 1] == lowest[i]) > 1)
                    for at in range(i, j, STRETCH):
                        to = min(at + STRETCH, j)
                        stretch = text[at : to + LENGTH - 1].tobytes()
                        rows.append((lead, int(lowest[i].view(np.int64)), again, name, int(at), stretch, (anchor - at) % BLOCK if many else None))
            kinds = (pa.binary(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
            arrays = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 7, kinds)]
            yield pa.RecordBatch.from_arrays(arrays, ["lead", "anchor", "again", "name", "start", "stretch", "first"])

    return cut


def tied_strings(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Indexes into at of the 400-byte strings data[at:at + 400] that equal another one."""
    codes = _CODES[data]
    tied, group, depth = np.arange(len(at)), np.zeros(len(at), dtype=np.int64), 0
    for width in DIGITS:
        begin = at[tied] + depth
        digit = run_hashes(codes, begin, begin + width)
        order = np.lexsort((digit, group)) if depth else np.argsort(digit)
        tied, group, digit = tied[order], group[order], digit[order]
        new = np.ones(len(tied) + 1, dtype=bool)
        new[1:-1] = (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])
        shared = ~(new[:-1] & new[1:])
        tied, group, depth = tied[shared], np.cumsum(new[:-1])[shared], depth + width
        if not len(tied):
            break
    return tied


def _repeated(stretches: dict[tuple[int, bool, bytes], list]) -> Iterator[tuple[int, int, int]]:
    """(name, start, number) of the runs of repeated strings among gathered stretches."""
    variants = defaultdict(list)
    for one in stretches:
        variants[one[0]].append(one)
    sorted_ones = [one for alike in variants.values() for one in alike if len(alike) > 1 or one[1]]
    flags = {}
    if sorted_ones:
        data = np.frombuffer(b"".join(t for *_, t in sorted_ones), np.uint8)
        counts = np.array([len(t) - LENGTH + 1 for *_, t in sorted_ones])
        firsts = np.concatenate([[0], np.cumsum(counts)])
        begins = np.concatenate([[0], np.cumsum([len(t) for *_, t in sorted_ones])])[:-1]
        at = np.repeat(begins - firsts[:-1], counts) + np.arange(firsts[-1])
        tied = np.zeros(len(at), dtype=bool)
        tied[tied_strings(data, at)] = True
        flags = {one: tied[i:j] for one, i, j in zip(sorted_ones, firsts[:-1], firsts[1:])}
    for one, places in stretches.items():
        n = len(one[2]) - LENGTH + 1
        if len(places) > 1:
            runs = [(0, n)]
        elif one in flags:
            change = np.flatnonzero(np.diff(np.concatenate([[0], flags[one].view(np.int8), [0]])))
            runs = [(int(i), int(j - i)) for i, j in zip(change[::2], change[1::2])]
        else:
            continue
        yield from ((name, start + i, k) for name, start in places for i, k in runs)


def _sort_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in order of their anchor; what is gathered is sorted when a new anchor begins."""
    gathered, size, last = defaultdict(list), 0, None

    def result():
        columns = list(zip(*_repeated(gathered))) or [[]] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["name", "start", "number"])

    for batch in small_batches(batches):
        for lead, anchor, again, name, start, text in zip(*(c.to_pylist() for c in batch.columns)):
            if (lead, anchor) != last and size > GATHER_BYTES:
                yield result()
                gathered, size = defaultdict(list), 0
            last = (lead, anchor)
            places = gathered[anchor, again, text]
            size += 0 if places else len(text)
            places.append((name, start))
    yield result()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of the strings of stretches, in blocks that begin at the same distances from an anchor.

    core is the hash of the bytes that all strings of a whole block have in common; 0 for a periodic anchor.
    """
    for batch in small_batches(batches, 100):
        rows = []
        for anchor, kind, n, periodic, first, text in zip(*(c.to_pylist() for c in batch.columns)):
            codes = _CODES[np.frombuffer(text, np.uint8)]
            at = np.arange(len(text) - LENGTH + 1)
            hashes = run_hashes(codes, at, at + LENGTH).view(np.int64)
            begins = np.arange(first - BLOCK if first else 0, len(at), BLOCK)
            cores = run_hashes(codes, begins + BLOCK - 1, begins + LENGTH).view(np.int64)
            for i, core in zip(begins.tolist(), cores.tolist()):
                rows.append((anchor, kind, n, max(i, 0), 0 if periodic else core, hashes[max(i, 0) : i + BLOCK]))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
        arrays = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)]
        yield pa.RecordBatch.from_arrays(arrays, ["anchor", "kind", "n", "start", "core", "hashes"])


def _repeated_in_crowds(stretches: DataFrame) -> DataFrame:
    """(name, start, number) of the repeated strings in stretches, however many share an anchor.

    Equal stretches are counted first, then equal blocks of their strings. Equal strings stand at the
    same distance from their anchor, so only blocks whose core occurs again are taken apart; where an
    anchor recurs within a stretch the distance is not certain, and all its blocks are. What is
    looked up is stored before each join: both sides are then shuffled as they are, and Spark
    can split the places of a very common string or block among tasks.
    """
    stretches = stretches.withColumn("kind", F.xxhash64("first", "stretch"))
    periodic = stretches.filter("again").select("anchor", F.lit(True).alias("periodic")).distinct()
    kinds = stretches.groupBy("anchor", "kind", "first", "stretch").agg(F.count(F.lit(1)).alias("n"))
    kinds = kinds.join(saved(periodic, "byte-periodic"), "anchor", "left").select("anchor", "kind", "n", "periodic", "first", "stretch")
    blocks = kinds.mapInArrow(_blocks, "anchor bigint, kind bigint, n bigint, start bigint, core bigint, hashes array<bigint>")
    blocks = saved(blocks.withColumn("block", F.xxhash64("hashes")), "byte-blocks")
    cores = saved(blocks.groupBy("anchor", "core").agg(F.sum("n").alias("n")).filter("n > 1").drop("n"), "byte-cores")
    blocks = blocks.join(cores, ["anchor", "core"], "left_semi")
    alike = saved(blocks.groupBy("anchor", "block", "hashes").agg(F.sum("n").alias("n")), "byte-alike")
    strings = alike.select("anchor", "block", "n", F.posexplode("hashes").alias("at", "hash"))
    repeated = saved(strings.groupBy("anchor", "hash").agg(F.sum("n").alias("n")).filter("n > 1").drop("n"), "byte-strings")
    marks = strings.join(repeated, ["anchor", "hash"]).groupBy("anchor", "block").agg(F.collect_list("at").alias("marks"))
    found = blocks.select("anchor", "block", "kind", "start", F.size("hashes").alias("size")).join(
        saved(marks, "byte-marks"), ["anchor", "block"]
    )
    run = lambda start, number: F.struct(start.alias("from"), number.cast("long").alias("number"))
    single = F.transform("marks", lambda at: run(F.col("start") + at, F.lit(1)))
    whole = F.array(run(F.col("start"), F.col("size")))
    runs = F.when(F.size("marks") == F.col("size"), whole).otherwise(single)
    found = found.groupBy("anchor", "kind").agg(F.flatten(F.collect_list(runs)).alias("runs"))
    places = stretches.select("anchor", "kind", "name", "start").join(saved(found, "byte-runs"), ["anchor", "kind"])
    return places.select("name", "start", F.inline("runs")).select("name", F.col("start") + F.col("from"), "number")


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 500):
        rows = []
        for text, runs in zip(_texts(batch.column(1)), batch.column(2).to_pylist()):
            starts = [np.arange(r["start"], r["start"] + r["number"]) for r in runs or ()]
            gone = covered(np.concatenate([np.zeros(0, np.int64), *starts]), LENGTH, len(text))
            spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            rows.append((len(text), int(gone.sum()), spans, hashlib.sha256(text[~gone].tobytes()).hexdigest()))
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every byte inside a 400-byte string that starts anywhere else as well.

    Returns one row per row of docs: doc_id, n_bytes, n_removed, n_spans (runs of removed
    bytes) and kept_sha256, the digest of the remaining bytes. Null counts as an empty text;
    strings never cross documents. Other columns are ignored; an empty table gives an empty
    result.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    named = texts.withColumn("name", F.xxhash64("doc_id", "text"))
    bitmap, crowds = counted_cells(texts.select("text"), _runs, SPAN, CROWD)
    counted = docs.sparkSession.sparkContext.broadcast((bitmap, crowds))
    cut = named.select("name", "text").mapInArrow(
        _stretches(counted),
        "lead binary, anchor bigint, again boolean, name bigint, start bigint, stretch binary, first bigint",
    )
    cut = saved(cut, "byte-stretches")
    ranges = cut.filter("first IS NULL").drop("first").repartitionByRange("lead", "anchor").sortWithinPartitions("lead", "anchor")
    found = ranges.mapInArrow(_sort_ranges, "name bigint, start bigint, number bigint")
    if len(crowds):
        found = found.union(_repeated_in_crowds(cut.filter("first IS NOT NULL")))
    repeated = found.groupBy("name").agg(F.collect_list(F.struct("start", "number")).alias("runs"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    return named.join(repeated, "name", "left").select("doc_id", "text", "runs").mapInArrow(_keep, columns)


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, removed bytes and spans, and the digest of what is left."""
    return remove_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
