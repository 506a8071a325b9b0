"""Mixing document sources to target weights by exact word budgets.

Every document gets a random but repeatable key from its id. Ranges of the key are
the buckets of each source; word counts are summed per (source, bucket), those few
sums are accumulated, and each document's position in its source is its bucket's
start plus a running sum inside the bucket. So a source with a third of all
documents is spread over thousands of windows, and no step orders a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
KEY_BITS = 40
BUCKET_BITS = 12
WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2.0


def word_count(text: str) -> F.Column:
    """Number of words of a text column; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_repeats: float) -> DataFrame:
    """Target words of each row of sizes (source, source_size), one row per source.

    The sources, in code point order with null last, take the weights in turn and share
    total_share times all words by them. A target stops at max_repeats times its source;
    what is over goes to the others by weight until no target is above its limit. A source
    reaches its limit in order of limit / weight, so one running sum over the sources finds
    the final level; the table has one row per source, never per document.
    """
    given = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")))
    ranked = ranked.select(
        "source",
        "source_size",
        F.element_at(given, ((F.col("place") - 1) % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * max_repeats).alias("limit"),
        "place",
    )
    order = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * total_share
    left = total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = ranked.withColumn("level", left / weight_left)
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("place_by_limit", "level")))
    level = level.withColumn("place_by_limit", F.row_number().over(order))
    level = level.withColumn("open", open_level.over(everything))
    free = F.col("open").isNotNull() & (F.col("place_by_limit") >= F.col("open.place_by_limit"))
    return level.select(
        "source",
        "source_size",
        F.when(free, F.col("open.level") * F.col("weight")).otherwise(F.col("limit")).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_repeats: float = MAX_REPEATS,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
    keep_rows: bool = False,
) -> DataFrame:
    """How many words the mix takes of every row of docs.

    Returns doc_id, source, size, source_size, target and taken. A source is gone through
    in key order, whole passes first; the last pass ends inside the document where the
    budget ends, so a source's taken words equal its target rounded down. Null is a source
    of its own; texts that are null or have no word take nothing; rows with one id follow
    each other; an empty table gives an empty result. Reruns take the same words. With
    keep_rows, the column doc holds the whole row of docs.
    """
    key = F.shiftrightunsigned(F.xxhash64(F.col(id_column)), 64 - KEY_BITS)
    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        F.col(source_column).cast("string").alias("source"),
        word_count(text_column).alias("size"),
        key.alias("key"),
        *([F.struct(*docs.columns).alias("doc")] if keep_rows else []),
    ).withColumn("bucket", F.shiftright("key", KEY_BITS - BUCKET_BITS))

    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    targets = source_targets(
        buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, total_share, max_repeats
    )
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.withColumn("start", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0))).drop("bucket_size")
    plan = starts.alias("b").join(targets.alias("t"), F.expr("b.source <=> t.source")).select(
        F.col("b.source").alias("of"), F.col("bucket").alias("part"), "start", "source_size", "target"
    )

    inside = Window.partitionBy("source", "bucket").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("ahead", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = placed.join(plan, F.expr("source <=> of and bucket = part"))
    budget = F.floor("target")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0))
    rest = budget - passes * F.col("source_size") - F.col("start") - F.col("ahead")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    columns = ["doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken")]
    return placed.select(*columns, *(["doc"] if keep_rows else []))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words the default mix takes of every document: (doc_id, size, source_size, target, taken, source)."""
    mix = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeat_to_budget(docs: DataFrame) -> DataFrame:
    """The rows of docs as often as the default mix takes them, with the columns of docs.

    The document in which a source's budget ends is taken whole or not at all, whichever is
    nearer. Documents without words weigh nothing and stay once.
    """
    mix = mix_sources(docs, keep_rows=True)
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    return mix.select("doc", F.explode(F.array_repeat(F.lit(0), times))).select("doc.*")
