"""A Merkle manifest of a document table: one digest for all rows, and a proof for each.

Every document is a leaf, every language a tree, and the trees' roots are the leaves of a
last tree with the root of the whole table. At each level the nodes are joined with their
siblings by index: the first node of a run looks up the nodes 1, 2, ... places further (for
a fan-out of two, its index XOR 1), and emits the parent. Later, any set of documents can
be checked against the manifest without reading the documents it was built from.

Scale: leaves are numbered by range partitioning with running counts per partition, so a
language with most of the documents is never sorted in one task. Texts are read once and
never shuffled; joins are on unique (tree, index) pairs and move digests only. Proofs are
put together from the top down, one row per run, and reach the documents in the last join.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duetto.session import saved

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: monotonically_increasing_id holds the partition above these bits and the row's place below them.
PLACE_BITS = 33


class Manifest(NamedTuple):
    """leaves: (doc_id, tree, idx, leaf); runs: (tree, idx, chain), one row per run of leaves;
    trees: (tree, subroot, root, place, chain), one row per language."""

    leaves: DataFrame
    runs: DataFrame
    trees: DataFrame
    fanout: int


def encoded(value: Column) -> Column:
    """A field as it enters a digest: its UTF-8 length, a colon and its text; a dash if null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _hash(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, key, tree, leaf) of every row: key stands for the id, tree for the language, null first."""
    return docs.select(
        "doc_id",
        encoded(F.col("doc_id")).alias("key"),
        F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")).alias("tree"),
        _hash(F.concat(*[encoded(F.col(c)) for c in FIELDS])).alias("leaf"),
    )


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """rows with idx, their place from 0 in their tree by order, and size, the tree's number of rows."""
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = saved(ranged.withColumn("row", F.monotonically_increasing_id()), "merkle-order")
    part = F.shiftright("row", PLACE_BITS)
    pieces = placed.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = pieces.select(
        "tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")
    )
    placed = placed.withColumn("part", part).join(starts, ["tree", "part"])
    return placed.withColumn("idx", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """The next level of all trees that still have several nodes, each with the run of digests below it."""
    nodes = nodes.filter("size > 1").select("tree", "size", "idx", "digest")
    parents = nodes.filter(F.col("idx") % fanout == 0).withColumnRenamed("digest", "sibling_0")
    for slot in range(1, fanout):
        sibling = nodes.filter(F.col("idx") % fanout == slot)
        sibling = sibling.select("tree", (F.col("idx") - slot).alias("idx"), F.col("digest").alias(f"sibling_{slot}"))
        parents = parents.join(sibling, ["tree", "idx"], "left")
    run = F.array_compact(F.array(*[f"sibling_{slot}" for slot in range(fanout)]))
    return parents.select(
        "tree",
        F.ceil(F.col("size") / fanout).alias("size"),
        F.floor(F.col("idx") / fanout).alias("idx"),
        run.alias("run"),
    ).withColumn("digest", _hash(F.array_join("run", "")))


def _grow(leaves: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame]:
    """Build the trees over leaves (tree, size, idx, digest).

    Returns the roots (tree, root), and for each run of leaves (tree, idx) its chain: the
    runs of digests on the way from the leaves to the root.
    """
    levels, size = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while size > 1:
        levels.append(saved(_parents(levels[-1], fanout), "merkle-level"))
        size = -(-size // fanout)
    roots = levels[0].filter("size = 1").select("tree", F.col("digest").alias("root"))
    for level in levels[1:]:
        roots = roots.unionByName(level.filter("size = 1").select("tree", F.col("digest").alias("root")))

    no_runs = F.array().cast("array<array<string>>")
    chains = leaves.sparkSession.createDataFrame([], "tree string, idx long, chain array<array<string>>")
    for level in reversed(levels[1:]):
        above = chains.select("tree", F.col("idx").alias("up"), F.col("chain").alias("rest"))
        level = level.withColumn("up", F.floor(F.col("idx") / fanout)).join(above, ["tree", "up"], "left")
        chain = F.concat(F.array("run"), F.coalesce("rest", no_runs))
        chains = level.select("tree", "idx", chain.alias("chain"))
    return roots, chains


def build_manifest(docs: DataFrame, fanout: int = FANOUT) -> Manifest:
    """The manifest of docs (doc_id, source, lang, n_chars, text; others are ignored).

    Leaves stand by doc_id in their language's tree, null first, and rows with one id by
    their digest; languages stand by their bytes, null first. Every fanout neighbours have
    one parent, the last run of a level may be shorter. Equal rows are leaves of their own.
    An empty table gives an empty manifest.
    """
    leaves = saved(_numbered(leaf_digests(docs), ["doc_id", "leaf"]), "merkle-leaves")
    subroots, runs = _grow(leaves.withColumnRenamed("leaf", "digest"), fanout)
    subroots = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("root").alias("digest"))
    tops = saved(_numbered(subroots, ["of"]), "merkle-trees")
    root, top_runs = _grow(tops, fanout)
    trees = _with_chain(tops, top_runs, fanout).join(root, "tree")
    trees = trees.select(F.col("of").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("idx").alias("place"), "chain")
    return Manifest(leaves.drop("size"), runs, saved(trees, "merkle-roots"), fanout)


def _with_chain(leaves: DataFrame, runs: DataFrame, fanout: int) -> DataFrame:
    """leaves with the chain of their run; the only leaf of a tree has an empty one."""
    runs = runs.withColumnRenamed("idx", "up")
    joined = leaves.withColumn("up", F.floor(F.col("idx") / fanout)).join(runs, ["tree", "up"], "left").drop("up")
    return joined.withColumn("chain", F.coalesce("chain", F.array().cast("array<array<string>>")))


def _fold(chain: Column, start: Column, fanout: int) -> Column:
    """Go up a chain from start, a struct of (idx, digest, siblings): the digest at its end, and all siblings passed."""

    def up(at: Column, run: Column) -> Column:
        slot = (at["idx"] % fanout).cast("int")
        left, right = F.slice(run, 1, slot), F.slice(run, slot + 2, fanout)
        whole = F.concat(F.array_join(left, ""), at["digest"], F.array_join(right, ""))
        siblings = F.concat(at["siblings"], F.array_join(F.concat(left, right), ""))
        return _node(F.floor(at["idx"] / fanout), _hash(whole), siblings)

    return F.aggregate(chain, start, up)


def _node(idx: Column, digest: Column, siblings: Column) -> Column:
    return F.struct(idx.cast("long").alias("idx"), digest.alias("digest"), siblings.alias("siblings"))


def check_documents(manifest: Manifest, found: DataFrame) -> DataFrame:
    """Check the rows of found, with the columns of the documents, against a manifest.

    Returns one row per leaf of the manifest: doc_id, leaf, subroot, root, proof_sha256 (a
    digest of the leaf's siblings on the way to the root), folded_root (the root that the
    row found under its id leads to) and verified (that it is the manifest's root). If
    several rows are found under an id, a leaf takes the one equal to it, else the one with
    the least digest. Without any, folded_root is null and the leaf isn't verified. Rows
    under ids that the manifest lacks are not reported.
    """
    now = saved(leaf_digests(found).select("key", F.col("leaf").alias("now")), "merkle-found")
    by_id = now.groupBy("key").agg(F.min("now").alias("other"))
    same = now.distinct().withColumnRenamed("now", "leaf").withColumn("same", F.lit(True))
    leaves = manifest.leaves.join(by_id, "key", "left").join(same, ["key", "leaf"], "left")
    leaves = leaves.withColumn("now", F.when(F.col("same"), F.col("leaf")).otherwise(F.col("other")))

    trees = manifest.trees.withColumnRenamed("chain", "top")
    rows = _with_chain(leaves, manifest.runs, manifest.fanout).join(trees, "tree")
    in_tree = _fold(F.col("chain"), _node(F.col("idx"), F.col("now"), F.lit("")), manifest.fanout)
    rows = rows.withColumn("folded", in_tree)
    to_root = _fold(F.col("top"), _node(F.col("place"), F.col("folded.digest"), F.col("folded.siblings")), manifest.fanout)
    return rows.withColumn("folded", to_root).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        _hash(F.col("folded.siblings")).alias("proof_sha256"),
        F.col("folded.digest").alias("folded_root"),
        F.coalesce(F.col("folded.digest") == F.col("root"), F.lit(False)).alias("verified"),
    )
