"""Drill-down lookups of the chord page, answered for every node, chord and hover.

The page shows a node's details or a chord's endpoints when hovered, and keeps the
chords of a hovered node lit. These operators answer the same lookups as tables:
for all nodes and chords of the saved graphs, and for every logged hover event.
Hover events are skewed (some graphs and one automated viewer dominate); their
joins to the narrow profile table are left to adaptive execution, which
broadcasts the profiles when they are small and splits skewed partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duetto.operators.layout import row_sum


def _null(dtype: str):
    return F.lit(None).cast(dtype)


def describe_nodes(profiles: DataFrame) -> DataFrame:
    """Tooltip details of every node, with its strength (sum of its weights)."""
    return profiles.select(
        "graph_id",
        "idx",
        "name",
        "gender",
        "city",
        "country",
        "number_releases",
        row_sum(F.col("colaborations")).alias("value"),
    )


def describe_edges(chords: DataFrame, profiles: DataFrame) -> DataFrame:
    """Both endpoint names and the source-side weight of every chord."""
    names = profiles.select("graph_id", "idx", "name")
    src = names.withColumnRenamed("idx", "source_idx").withColumnRenamed("name", "source_name")
    dst = names.withColumnRenamed("idx", "target_idx").withColumnRenamed("name", "target_name")
    return (
        chords.join(src, ["graph_id", "source_idx"], "left")
        .join(dst, ["graph_id", "target_idx"], "left")
        .select("graph_id", "source_idx", "target_idx", "source_name", "target_name", "source_value")
    )


def focus_nodes(hovers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Distinct hovered nodes that exist in their graph's current document."""
    hovered = hovers.filter(F.col("kind") == "group").select("graph_id", F.col("source_idx").alias("focus_idx")).distinct()
    return hovered.join(
        profiles.select("graph_id", F.col("idx").alias("focus_idx")), ["graph_id", "focus_idx"], "left_semi"
    )


def incident_edges(focus: DataFrame, chords: DataFrame) -> DataFrame:
    """The chords touching each focus node; a self-chord appears once.

    Two equi-joins (as source, as target) replace a join on a disjunction.
    """
    cols = ["graph_id", "focus_idx", "source_idx", "target_idx", "chord_rank"]
    as_source = chords.join(focus.withColumnRenamed("focus_idx", "source_idx"), ["graph_id", "source_idx"]).withColumn(
        "focus_idx", F.col("source_idx")
    )
    as_target = (
        chords.filter(F.col("source_idx") != F.col("target_idx"))
        .join(focus.withColumnRenamed("focus_idx", "target_idx"), ["graph_id", "target_idx"])
        .withColumn("focus_idx", F.col("target_idx"))
    )
    return as_source.select(*cols).unionByName(as_target.select(*cols))


def hover_popularity(hovers: DataFrame) -> DataFrame:
    """Hover counts and distinct viewers per node or chord (copies count once)."""
    return hovers.groupBy("graph_id", "kind", "source_idx", "target_idx").agg(
        F.count_distinct("event_id").alias("n_events"),
        F.count_distinct("viewer_id").alias("n_viewers"),
        F.min("occurred_at").alias("first_at"),
        F.max("occurred_at").alias("last_at"),
    )


def hover_tooltips(hovers: DataFrame, profiles: DataFrame) -> DataFrame:
    """The tooltip of every hover whose node indexes exist in its graph's document."""
    events = hovers.dropDuplicates(["event_id"])
    src = profiles.select(
        "graph_id",
        F.col("idx").alias("source_idx"),
        "name",
        "gender",
        "city",
        "country",
        "number_releases",
        "colaborations",
    )
    dst = profiles.select("graph_id", F.col("idx").alias("target_idx"), F.col("name").alias("other_name"))
    cols = ["event_id", "graph_id", "kind", "name", "other_name", "weight", "gender", "city", "country", "number_releases"]
    groups = (
        events.filter(F.col("kind") == "group")
        .join(src, ["graph_id", "source_idx"])
        .withColumn("other_name", _null("string"))
        .withColumn("weight", _null("long"))
    )
    chords = (
        events.filter(F.col("kind") == "chord")
        .join(src, ["graph_id", "source_idx"])
        .join(dst, ["graph_id", "target_idx"])
        .select(
            "event_id",
            "graph_id",
            "kind",
            "name",
            "other_name",
            F.get(F.col("colaborations"), F.col("target_idx")).alias("weight"),
            _null("string").alias("gender"),
            _null("string").alias("city"),
            _null("string").alias("country"),
            _null("long").alias("number_releases"),
        )
    )
    return groups.select(*cols).unionByName(chords.select(*cols))


def viewer_paths(hovers: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 3600) -> DataFrame:
    """Every distinct hover placed in its viewer's session, numbered in visiting order.

    A viewer's session ends when more than ``gap_seconds`` pass without a hover; the
    next hover starts a new one. Each row keeps the hovered node or chord with
    ``session_start`` (the time of the session's first hover) and ``step`` (1 for
    that hover, counting hovers in (time, event id) order).

    A viewer's events are never gathered into one task: one automated viewer makes
    a large share of all hovers. Events are partitioned by viewer and time bucket
    (``bucket_seconds``), and everything that crosses a bucket edge (the previous
    hover's time, the count of earlier hovers, the latest session start) comes from
    one summary row per non-empty viewer bucket, which is small and bounded by the
    time span rather than by the number of events.
    """
    t = F.unix_micros("occurred_at")
    events = (
        hovers.dropDuplicates(["event_id"])
        .select("viewer_id", "event_id", "occurred_at", "graph_id", "kind", "source_idx", "target_idx")
        .withColumn("t", t)
        .withColumn("bucket", F.floor(t / F.lit(bucket_seconds * 1_000_000)))
    )
    gap_us = gap_seconds * 1_000_000
    by_viewer = Window.partitionBy("viewer_id").orderBy("bucket")
    earlier = by_viewer.rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        events.groupBy("viewer_id", "bucket")
        .agg(F.max("t").alias("last_t"), F.count(F.lit(1)).alias("n"))
        .select(
            "viewer_id",
            "bucket",
            F.lag("last_t").over(by_viewer).alias("prev_bucket_t"),
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        )
    )
    in_bucket = Window.partitionBy("viewer_id", "bucket").orderBy("t", "event_id")
    so_far = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_t = F.coalesce(F.lag("t").over(in_bucket), F.col("prev_bucket_t"))
    placed = (
        events.join(buckets, ["viewer_id", "bucket"])
        .withColumn("pos", F.col("before") + F.row_number().over(in_bucket))
        .withColumn("opens", prev_t.isNull() | (F.col("t") - prev_t > gap_us))
        .withColumn("start_t", F.max(F.when(F.col("opens"), F.col("t"))).over(so_far))
        .withColumn("start_pos", F.max(F.when(F.col("opens"), F.col("pos"))).over(so_far))
    )
    carried = (
        placed.groupBy("viewer_id", "bucket")
        .agg(F.max("start_t").alias("last_start_t"), F.max("start_pos").alias("last_start_pos"))
        .select(
            "viewer_id",
            "bucket",
            F.max("last_start_t").over(earlier).alias("carried_t"),
            F.max("last_start_pos").over(earlier).alias("carried_pos"),
        )
    )
    return placed.join(carried, ["viewer_id", "bucket"]).select(
        "viewer_id",
        F.timestamp_micros(F.coalesce("start_t", "carried_t")).alias("session_start"),
        (F.col("pos") - F.coalesce("start_pos", "carried_pos") + 1).alias("step"),
        "event_id",
        "occurred_at",
        "graph_id",
        "kind",
        "source_idx",
        "target_idx",
    )
