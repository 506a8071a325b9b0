"""Exact deduplication by distributed radix partitioning on the texts' own bytes.

All documents start in one group. Every round splits the groups by the next bytes
of the texts (the radix digit, 64 bytes at first and four times wider each round)
and stops for groups that hold one document or whose texts have ended. Two texts
meet in an ended group only if every byte agreed, so no digest decides equality.

Scale: a round counts (group, digit) with map-side combining, so a text with a
billion copies is one row per task, and joins the counts back to the documents,
where adaptive execution splits the partitions of large groups. A filter of fixed size
keeps most documents whose prefix is their own out of that join, so their texts are never
shuffled; only documents that still share a prefix carry their text into the next round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duetto.llm.key_filter import key_map, split_by_key
from duetto.session import saved

FIRST_DIGIT_BYTES = 64
DIGIT_GROWTH = 4
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def exact_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group the rows whose texts are equal once white space is deleted; choose the row that stays.

    Returns one row per row of docs: row_key (unique), doc_id, keep_id, group_size,
    kept, text_sha256. The row with the most code points in its original text stays,
    then the one with the smallest id; of rows equal in both, exactly one. Null text
    counts as empty, and empty texts are equal; a null id sorts after all others.
    Other columns of docs are ignored. An empty table gives an empty result.
    """
    squeezed = F.regexp_replace(F.coalesce(F.col(text_column), F.lit("")), WHITE_SPACE, "")
    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        F.length(F.coalesce(F.col(text_column), F.lit(""))).alias("length"),
        squeezed.cast("binary").alias("rest"),
    ).select("doc_id", "length", F.sha2("rest", 256).alias("text_sha256"), F.lit(0).cast("long").alias("grp"), "rest")

    width, finished = FIRST_DIGIT_BYTES, []
    while True:
        split = _split(rows, width, len(finished))
        finished.append(split.filter("rest is null").drop("rest"))
        rows = split.filter("rest is not null").select("doc_id", "length", "text_sha256", F.col("next").alias("grp"), "rest")
        if rows.isEmpty():
            break
        width *= DIGIT_GROWTH
    return _choose(reduce(DataFrame.unionByName, finished))


def _split(rows: DataFrame, width: int, depth: int) -> DataFrame:
    """One round: rest stays only where the group is shared and its texts go on."""
    rows = rows.withColumn("digit", F.substring("rest", 1, width))
    shared = rows.groupBy("grp", "digit").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = saved(shared.withColumn("next", F.monotonically_increasing_id()), "radix-groups")
    may_share, alone = split_by_key(rows, key_map(shared, "grp", "digit"), "grp", "digit")
    alone = alone.select("doc_id", "length", "text_sha256", F.lit(None).cast("long").alias("next"))
    joined = may_share.join(shared, ["grp", "digit"], "left")
    goes_on = F.col("next").isNotNull() & (F.length("rest") > width)
    rest = F.when(goes_on, F.expr(f"substring(rest, {width + 1})")).alias("rest")
    split = joined.select("doc_id", "length", "text_sha256", "next", rest).unionByName(alone, allowMissingColumns=True)
    return saved(split.withColumn("depth", F.lit(depth)).withColumn("seq", F.monotonically_increasing_id()), "radix-rows")


def _choose(rows: DataFrame) -> DataFrame:
    """Pick the row that stays in every ended group; a row without a group stands alone."""
    row_key = F.struct("depth", "seq")
    order = F.struct((-F.col("length")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "depth", "seq")
    groups = (
        rows.filter("next is not null")
        .groupBy("depth", "next")
        .agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("group_size"))
    )
    groups = saved(groups, "radix-kept")
    alone = F.col("group_size").isNull()
    return rows.join(groups, ["depth", "next"], "left").select(
        row_key.alias("row_key"),
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (row_key == F.struct("best.depth", "best.seq"))).alias("kept"),
        "text_sha256",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays: (doc_id, keep_id, group_size, kept, text_sha256)."""
    return exact_groups(spark.read.parquet(f"{folder}/documents.parquet")).drop("row_key")


def keep_one_copy(docs: DataFrame) -> DataFrame:
    """The rows of docs (doc_id, text and any other columns) without further copies of a text."""
    squeezed = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), WHITE_SPACE, "")
    kept = exact_groups(docs).filter("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_text"))
    named = docs.select(F.struct(*docs.columns).alias("doc"), F.sha2(squeezed.cast("binary"), 256).alias("name"))
    once = named.join(kept, (F.col("name") == F.col("kept_text")) & F.col("doc.doc_id").eqNullSafe(F.col("kept_id")))
    longest = F.max_by("doc", F.length(F.coalesce("doc.text", F.lit(""))))
    return once.groupBy("name", "kept_id").agg(longest.alias("doc")).select("doc.*")
