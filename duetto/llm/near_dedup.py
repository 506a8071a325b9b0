"""Near-duplicate documents: an exact Jaccard join on word shingles by parity sketches.

A document's set holds its distinct five-word shingles as 64-bit hashes. XOR-ing the hashes
of a block of the hash range gives that block's parity: equal blocks have equal parities, and
every shingle that only one of two documents has changes one block at most. Two documents
whose sizes allow at most k such shingles are therefore compared through k + 1 blocks or more
(the pigeonhole): at least one is equal in both. k depends on the size, so documents meet only
within a band of sizes.

Candidates then pass three tests of growing cost: sizes, the Hamming distance of parity sketches
(never more than the number of shingles only one document has), and the sets. Sets are made only
for documents that passed the first two.

Scale: documents with equal sets are one class, which takes part once. In a group of classes
that share a block, a few members are compared with all others first; whoever ends up in one
component needs no further comparison, so a family of thousands of near copies costs a few
comparisons per member, not all pairs. Groups that stay open hold documents with a common passage
and little else in common. Small ones are compared whole. Linked documents share several blocks, so
most members of large ones, which share fewer, are then done. The others are grouped anew by single
shingles, the rarest first: linked documents share one of their rarest fifth, which a common passage
seldom belongs to.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BooleanType

from duetto.llm.arrays import mix, run_hashes, small_batches, text_slices, word_bounds, word_hashes
from duetto.llm.key_filter import key_map, split_by_key
from duetto.operators.algorithms import link_components
from duetto.session import saved

SHINGLE_WORDS = 5
#: Two documents are linked if 100 * common shingles >= SIMILARITY * all their shingles.
SIMILARITY = 80
#: Other block divisions tried for a document with so many empty blocks that one could be missed.
RETRIES = 3
#: In a shared block, this many members are compared with all others in the first round.
FIRST_PIVOTS = 2
PIVOT_GROWTH = 32
#: Groups of at most so many members are then compared whole; larger ones are grouped anew by single shingles.
SMALL_GROUP = FIRST_PIVOTS * PIVOT_GROWTH
#: Bits of the keys that sets are grouped by. Keys that are equal by chance only bring together sets that are then told apart.
KEY_BITS = 40


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its shingles; all words as one if there are fewer than five."""
    for part in text_slices(texts):
        starts, ends, first = word_bounds(part.data, part.offsets)
        words = word_hashes(part.data, starts, ends, lower=True)
        at = np.arange(max(len(words) - SHINGLE_WORDS + 1, 0))
        runs = run_hashes(words, at, at + SHINGLE_WORDS)
        for i, j in zip(first[:-1], first[1:]):
            if j - i >= SHINGLE_WORDS:
                found = np.sort(runs[i : j - SHINGLE_WORDS + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            else:
                yield run_hashes(words[i:j], np.zeros(int(j > i), np.int64), np.full(int(j > i), j - i))


def class_of(shingles: np.ndarray) -> int:
    """A 64-bit name of a set, the same for equal sets."""
    both = np.array([np.bitwise_xor.reduce(shingles), shingles.sum(dtype=np.uint64)], dtype=np.uint64)
    return int((mix(both)[:1] + both[1:]).view(np.int64)[0])


def _bands(largest: int) -> np.ndarray:
    """The first size of each band, a quarter apart, up to beyond the largest size."""
    edges = [4]
    while edges[-1] <= largest:
        edges.append(max(edges[-1] + 1, edges[-1] * 5 // 4))
    return np.array(edges)


BANDS = _bands(1 << 40)


def _spaces(n: int) -> Iterator[tuple[int, int, int]]:
    """The block divisions of a set of n shingles: (band, most differences there, most for this set).

    Two linked sets meet in the band of the smaller one, so a set takes part in its own band
    and in those of its smaller partners. Linked sets of a and b shingles differ in (a + b) / 9
    at most, and b is 5 / 4 a at most.
    """
    smallest, own = np.searchsorted(BANDS, [max(-(-4 * n // 5), 4), n], side="right") - 1
    for band in range(smallest, own + 1):
        top = int(BANDS[band + 1]) - 1
        yield band, top // 4, n // 4 if band == own else min(top // 4, (n + top) // 9)


def _keys_by_band(shingles: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Per band of sizes, keys of a set and how many of them any linked but different set there has too.

    A key is the parity of a non-empty block. If the blocks two linked sets agree on might
    all be empty, both sets know it from their own empty blocks, and both go on to another
    division; after the last, to the shingles themselves.
    """
    n = len(shingles)
    for space, most, own_most in _spaces(n) if n >= 4 else ():
        blocks = most + 2 + most // 32
        ordered, keys = shingles, []
        for turn in range(RETRIES + 1):
            name = np.uint64((space * (RETRIES + 2) + turn) << 32)
            if turn == RETRIES:
                keys.append(mix(shingles ^ name))
                break
            if turn:
                ordered = np.sort(mix(shingles + np.uint64(turn)))
            edges = np.arange(blocks, dtype=np.uint64) * np.uint64((1 << 64) // blocks)
            bounds = np.append(np.searchsorted(ordered, edges), n)
            held = np.flatnonzero(bounds[1:] > bounds[:-1])
            parity = np.bitwise_xor.reduceat(ordered, bounds[held])
            keys.append(mix(parity + name + held.astype(np.uint64)))
            if blocks - len(held) < blocks - own_most:
                break
        yield np.concatenate(keys), 1 if turn else len(held) - own_most


def block_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys such that any two linked but different sets have one in common."""
    return np.concatenate([np.zeros(0, dtype=np.uint64), *(keys for keys, _ in _keys_by_band(shingles))])


def may_link_by(shingles: np.ndarray, shared: np.ndarray) -> bool:
    """False if no set can be linked that has only the (shortened) keys shared in common with this one."""
    for keys, least in _keys_by_band(shingles):
        short = np.unique(np.asarray(_short(keys)))
        if np.count_nonzero(np.isin(short, shared)) >= least - (len(keys) - len(short)):
            return True
    return False


def _short(keys: np.ndarray) -> pa.Array:
    """The leading KEY_BITS of 64-bit keys; the zeros in front of them take no space in a shuffle."""
    return pa.array((keys >> np.uint64(64 - KEY_BITS)).view(np.int64))


def parity_sketch(shingles: np.ndarray) -> bytes:
    """One bit per hash value modulo a power of two above twice the size: the parity of its shingles."""
    bits = max(64, 2 << len(shingles).bit_length())
    ones = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(ones.astype(bool)).tobytes()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        rows = [(len(s), class_of(s), parity_sketch(s)) for s in shingle_sets(batch.column(1))]
        sizes, classes, sketches = zip(*rows) if rows else ((), (), ())
        arrays = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), pa.array(sketches, pa.binary())]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_shingles", "cls", "sketch"])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, cls) of every text; a class is written once per task."""
    seen: set[int] = set()
    for batch in small_batches(batches):
        keys, classes, counts = [np.zeros(0, np.uint64)], [], []
        for shingles in shingle_sets(batch.column(0)):
            if len(shingles) >= 4 and (cls := class_of(shingles)) not in seen:
                seen.add(cls)
                keys.append(block_keys(shingles))
                classes.append(cls)
                counts.append(len(keys[-1]))
        owners = np.repeat(np.array(classes, dtype=np.int64), np.array(counts, dtype=np.int64))
        yield pa.RecordBatch.from_arrays([_short(np.concatenate(keys)), pa.array(owners)], ["key", "cls"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        sets = list(shingle_sets(batch.column(0)))
        arrays = [pa.array([class_of(x) for x in sets], pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary())]
        yield pa.RecordBatch.from_arrays(arrays, ["cls", "shingles"])


def _open_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of (cls, shingles, keys) whose set may be linked with another one by these keys alone."""
    for batch in small_batches(batches):
        rows = zip(batch.column(1), batch.column(2))
        may = [may_link_by(np.frombuffer(x.as_buffer(), np.uint64), np.asarray(keys.values)) for x, keys in rows]
        yield batch.select(["cls", "shingles"]).filter(pa.array(may, pa.bool_()))


def _single_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(cls, key) for every shingle of the sets in (cls, shingles)."""
    for batch in small_batches(batches):
        held = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(1)]
        owners = np.repeat(np.asarray(batch.column(0)), np.array([len(x) for x in held], dtype=np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(owners), _short(np.concatenate([np.zeros(0, np.uint64), *held]))], ["cls", "key"])


@arrow_udf(BooleanType())
def _linked(left: pa.Array, right: pa.Array) -> pa.Array:
    out = []
    for a, b in zip(left, right):
        a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
        joined = np.sort(np.concatenate([a, b]))
        common = int(np.count_nonzero(joined[1:] == joined[:-1]))
        out.append(100 * common >= SIMILARITY * (len(a) + len(b) - common))
    return pa.array(out, pa.bool_())


@arrow_udf(BooleanType())
def _may_link(left: pa.Array, right: pa.Array, left_size: pa.Array, right_size: pa.Array) -> pa.Array:
    """False where the Hamming distance of the sketches rules a link out; the longer one is folded."""
    out = []
    for a, b, most in zip(left, right, (np.asarray(left_size) + np.asarray(right_size)) // 9):
        a, b = sorted((np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b)), key=len)
        if len(b) > len(a):
            b = np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0)
        out.append(int(np.bitwise_count(a ^ b).sum()) <= most)
    return pa.array(out, pa.bool_())


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents by links between those with a similarity of 0.8 or more.

    Returns one row per row of docs: doc_id, n_shingles, component_id, the smallest id
    reachable by links. Lower and upper case A-Z are equal. Null texts and texts without a
    word have no shingles and are linked with nothing; a null id is never a component's name
    unless it stands alone. Other columns are ignored; an empty table gives an empty result.
    """
    given = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = given.schema["doc_id"].dataType.simpleString()
    described = given.mapInArrow(_describe, f"doc_id {id_type}, n_shingles bigint, cls bigint, sketch binary")
    described = saved(described, "near-documents")
    rows = described.drop("sketch").withColumn("alone", F.col("n_shingles") == 0)
    labels = _class_components(given, described)
    rows = rows.join(labels, "cls", "left").withColumn("label", F.coalesce("component", "cls")).drop("component", "cls")
    names = saved(rows.filter("not alone").groupBy("label").agg(F.min("doc_id").alias("component_id")), "near-names")
    named = rows.filter("not alone").join(names, "label").select("doc_id", "n_shingles", "component_id")
    return named.unionByName(rows.filter("alone").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def _class_components(given: DataFrame, described: DataFrame) -> DataFrame:
    """(cls, component) of the classes that share a block with another one."""
    keys = given.select("text").mapInArrow(_index, "key bigint, cls bigint")
    same = Window.partitionBy("key")
    shared = keys.withColumn("low", F.min("cls").over(same)).withColumn("high", F.max("cls").over(same))
    shared = shared.filter("low <> high").select("key", "cls").distinct()
    place = F.row_number().over(Window.partitionBy("key").orderBy("cls"))
    members = saved(shared.withColumn("place", place), "near-members").withColumn("label", F.col("cls"))

    chosen = described.join(members.select("cls").distinct(), "cls", "left_semi")
    first = F.min_by(F.struct("doc_id", "n_shingles", "sketch"), F.struct(F.col("doc_id").isNull(), "doc_id"))
    classes = saved(chosen.groupBy("cls").agg(first.alias("one")).select("cls", "one.*"), "near-classes")
    members = members.join(classes.select("cls", "n_shingles"), "cls").withColumn("rank", F.lit(1))

    found = []

    def components(members: DataFrame, done: int, pivots: int) -> DataFrame:
        """(cls, component) by all links found so far and those of further members of each group."""
        found.append(saved(_compare(members, done, pivots, classes, given), "near-links"))
        return saved(link_components(reduce(DataFrame.unionByName, found)).select(F.col("node").alias("cls"), "component"), "near-labels")

    labels = components(members, 0, FIRST_PIVOTS)
    members = _open_groups(members, labels, FIRST_PIVOTS)
    if members is not None:
        labels = components(members.filter(F.col("size") <= SMALL_GROUP), FIRST_PIVOTS, SMALL_GROUP)
        members = _open_groups(members.filter(F.col("size") > SMALL_GROUP), labels, FIRST_PIVOTS)
    if members is not None:
        members = saved(_labelled(_rarest_shingles(members, classes, given), labels), "near-members")
    done, pivots = 0, SMALL_GROUP
    while members is not None:
        labels = components(members, done, pivots)
        members = _open_groups(members, labels, pivots)
        done, pivots = pivots, pivots * PIVOT_GROWTH
    return labels


def _open_groups(members: DataFrame, labels: DataFrame, pivots: int) -> DataFrame | None:
    """The groups, with their size, whose members after the first pivots are not all in one component; None if there are none."""
    members = _labelled(members.drop("size"), labels)
    left = members.filter(F.col("place") > pivots).groupBy("key")
    left = left.agg(F.min("label").alias("low"), F.max("label").alias("high"), F.max("place").alias("size"))
    open_keys = saved(left.filter("low <> high").select("key", "size"), "near-open")
    return None if open_keys.isEmpty() else saved(members.join(open_keys, "key"), "near-members")


def _labelled(members: DataFrame, labels: DataFrame) -> DataFrame:
    """members with the component of their class so far, the class itself if it has no link."""
    known = members.drop("label").join(labels, "cls", "left")
    return known.withColumn("label", F.coalesce("component", "cls")).drop("component")


def _rarest_shingles(members: DataFrame, classes: DataFrame, given: DataFrame) -> DataFrame:
    """The classes of members, grouped by those of their rarest shingles that another class has too.

    Smaller groups have been compared whole, so the keys that a missing link's two sets have in
    common are all among those of members. Sets with too few of them for a link are left out.
    All classes rank their shingles by one order, (number of classes, hash). Of two linked sets,
    neither can have more than a fifth of its shingles before the first common one.
    """
    keys = members.groupBy("cls").agg(F.collect_list("key").alias("keys"))
    sets = _sets_of(keys.select("cls"), classes, given).join(keys, "cls").select("cls", "shingles", "keys")
    sets = sets.mapInArrow(_open_sets, "cls bigint, shingles binary")
    shingles = saved(sets.mapInArrow(_single_shingles, "cls bigint, key bigint"), "near-shingles")
    shared = shingles.groupBy("key").agg(F.count(F.lit(1)).alias("held_by")).filter("held_by > 1")
    found = shingles.join(shared, "key").join(classes.select("cls", "n_shingles"), "cls")
    own = Window.partitionBy("cls")
    alone = F.col("n_shingles") - F.count(F.lit(1)).over(own)
    ranked = found.withColumn("rank", alone + F.row_number().over(own.orderBy("held_by", "key")))
    ranked = ranked.filter("5 * (rank - 1) <= n_shingles").select("key", "cls", "n_shingles", "rank")
    return ranked.withColumn("place", F.row_number().over(Window.partitionBy("key").orderBy("cls")))


def _sets_of(wanted: DataFrame, classes: DataFrame, given: DataFrame) -> DataFrame:
    """(cls, shingles) of the wanted classes, made anew from one text of each."""
    wanted = saved(classes.join(wanted, "cls", "left_semi").select("cls", F.col("doc_id").alias("wanted_id")), "near-wanted")
    may_be_wanted, _ = split_by_key(given, key_map(wanted, "wanted_id"), "doc_id")
    texts = may_be_wanted.join(wanted.select("wanted_id"), F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi")
    sets = texts.select("text").mapInArrow(_sets, "cls bigint, shingles binary")
    return saved(sets.join(wanted, "cls", "left_semi").dropDuplicates(["cls"]), "near-sets")


def _compare(members: DataFrame, done: int, pivots: int, classes: DataFrame, given: DataFrame) -> DataFrame:
    """Links (a, b) between the members in places done + 1 to pivots and all later ones of other components.

    If a key is the first that two sets have in common, they share at most as many as the one with
    fewer left has from there on; pairs for which that is too few under every key are not compared.
    """
    one = members.filter((F.col("place") > done) & (F.col("place") <= pivots)).alias("x")
    near = "9 * (1 + least(x.n_shingles - x.rank, y.n_shingles - y.rank)) >= 4 * (x.n_shingles + y.n_shingles)"
    pairs = one.join(members.alias("y"), F.expr(f"x.key = y.key and x.place < y.place and x.label <> y.label and {near}"))
    pairs = pairs.select(F.least("x.cls", "y.cls").alias("a"), F.greatest("x.cls", "y.cls").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("cls").alias(side), F.struct("n_shingles", "sketch").alias(f"{side}_is")), side)
    may = _may_link("a_is.sketch", "b_is.sketch", "a_is.n_shingles", "b_is.n_shingles")
    pairs = saved(pairs.filter(may).select("a", "b"), "near-pairs")

    sets = _sets_of(pairs.select(F.col("a").alias("cls")).union(pairs.select("b")).distinct(), classes, given)
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("cls").alias(side), F.col("shingles").alias(f"{side}_set")), side)
    return pairs.filter(_linked("a_set", "b_set")).select("a", "b")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate component: (doc_id, n_shingles, component_id)."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of docs (doc_id, text and any other columns) without near copies of others.

    Of every component the row with the smallest id stays, null first. Rows are told apart by
    id and text: different texts under one id are judged each for itself, and rows equal in
    both stay or go together.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("text"))
    groups = near_duplicates(docs.select(row.alias("row"), "text"), "row")
    dropped = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("dropped_row"))
    return docs.join(dropped, row == F.col("dropped_row"), "left_anti")
