"""Hover events as streams: event-time window counts and viewer sessions.

Events received more than an hour after they occurred are ignored; that rule looks
at the event alone, so the results never depend on the order in which events or
files arrive. A first query writes the counted events to a Parquet folder divided
by day. A second one follows that folder and, for every micro-batch, summarises the
days it touches anew from all their events:

* ten-minute tumbling windows per graph;
* each viewer's half hours. Events of one half hour are never more than 30 minutes
  apart, so a half hour always lies within one session, and sessions are put
  together from these few rows. No task ever holds all events of a viewer.

Copies of an event disappear as a day is summarised, however far apart they arrive.
Nothing is kept in memory between micro-batches: the state is the folder of events
and the stored summaries. Both queries keep a checkpoint, and every commit records
its micro-batch, so a restarted stream neither loses nor double counts events.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duetto import schemas
from duetto.session import work_folder
from duetto.sources.store import SnapshotStore, parts_of
from duetto.streaming.sources import stream_folder, stream_table

LATENESS = "1 hour"
WINDOW = "10 minutes"
SESSION_GAP_US = 30 * 60 * 1_000_000
DAY_US = 24 * 60 * 60 * 1_000_000

COUNTED_EVENTS = T.StructType([*schemas.HOVER_EVENTS.fields, T.StructField("day", T.IntegerType())])

WINDOW_COUNTS = T.StructType(
    [
        T.StructField("graph_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("n_events", T.LongType()),
        T.StructField("n_viewers", T.LongType()),
        T.StructField("n_groups", T.LongType()),
        T.StructField("n_chords", T.LongType()),
    ]
)

HALF_HOURS = T.StructType(
    [
        T.StructField("viewer_id", T.StringType()),
        T.StructField("slot", T.LongType()),
        T.StructField("graph_id", T.LongType()),
        T.StructField("first_at", T.TimestampType()),
        T.StructField("last_at", T.TimestampType()),
        T.StructField("n_events", T.LongType()),
    ]
)


def utc_day(time: str) -> F.Column:
    """Days since the epoch in UTC, whatever the session's time zone."""
    return F.floor(F.unix_micros(time) / F.lit(DAY_US)).cast("int")


def counted_events(events: DataFrame) -> DataFrame:
    """Events received within the allowed lateness, with their day."""
    timely = events.filter(F.col("received_at") <= F.col("occurred_at") + F.expr(f"INTERVAL {LATENESS}"))
    return timely.withColumn("day", utc_day("occurred_at"))


def window_counts(events: DataFrame) -> DataFrame:
    """Per graph and ten-minute window: events, distinct viewers, node and chord hovers."""
    return (
        events.groupBy("graph_id", F.window("occurred_at", WINDOW).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count_distinct("viewer_id").alias("n_viewers"),
            F.count_if(F.col("kind") == "group").alias("n_groups"),
            F.count_if(F.col("kind") == "chord").alias("n_chords"),
        )
        .select("graph_id", F.col("w.start").alias("window_start"), "n_events", "n_viewers", "n_groups", "n_chords")
    )


def half_hours(events: DataFrame) -> DataFrame:
    """Each viewer's events reduced to one row per half hour and graph."""
    slot = F.floor(F.unix_micros("occurred_at") / F.lit(SESSION_GAP_US)).alias("slot")
    return events.groupBy("viewer_id", slot, "graph_id").agg(
        F.min("occurred_at").alias("first_at"), F.max("occurred_at").alias("last_at"), F.count(F.lit(1)).alias("n_events")
    )


def sessions(parts: DataFrame) -> DataFrame:
    """Sessions split by more than 30 minutes without an event, from half hours."""
    slots = parts.groupBy("viewer_id", "slot").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    by_viewer = Window.partitionBy("viewer_id").orderBy("slot")
    idle = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(by_viewer))
    opened = slots.withColumn("opened_at", F.when(idle.isNull() | (idle > SESSION_GAP_US), F.col("first_at")))
    placed = opened.select("viewer_id", "slot", F.max("opened_at").over(by_viewer).alias("session_start"))
    return (
        parts.join(placed, ["viewer_id", "slot"])
        .groupBy("viewer_id", "session_start")
        .agg(
            F.max("last_at").alias("session_end"),
            F.sum("n_events").alias("n_events"),
            F.count_distinct("graph_id").alias("n_graphs"),
        )
    )


def follow_counted_events(
    spark: SparkSession, folder: str, root: str, max_files_per_trigger: int | None = None
) -> str:
    """Write the counted events of the hover stream under ``root``; returns their folder."""
    events = stream_table(spark, folder, "hover_events", schemas.HOVER_EVENTS, max_files_per_trigger)
    path = f"{root}/counted_events"
    (
        counted_events(events)
        .writeStream.format("parquet")
        .partitionBy("day")
        .option("path", path)
        .option("checkpointLocation", f"{root}/_checkpoints/events")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return path


def follow_summary(
    spark: SparkSession, counted: str, root: str, name: str, schema: T.StructType, time: str, summarise: Callable
) -> DataFrame:
    """Keep ``summarise(events)`` stored day by day as counted events arrive; returns all of it.

    ``time`` is the column of the summary whose day is that of the events behind it.
    """
    store = SnapshotStore(spark, f"{root}/summaries")

    def sink(batch: DataFrame, epoch: int) -> None:
        last = store.last_commit()
        if last.get("epoch", -1) >= epoch:
            return
        days = parts_of(batch, F.col("day"))
        events = spark.read.schema(COUNTED_EVENTS).parquet(counted).filter(F.col("day").isin(days))
        rows = summarise(events.dropDuplicates(["event_id"]))
        run = last["run"] + 1
        versions = store.replace_parts(name, rows, utc_day(time), days, run, last)
        store.commit({"run": run, "tables": {name: versions}, "epoch": epoch})

    (
        stream_folder(spark, counted, COUNTED_EVENTS)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{root}/_checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return store.read(name, schema)


def stream_hover_window_counts(
    spark: SparkSession, folder: str, store: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Drain the hover stream into the window counts kept under ``store`` and return them."""
    root = store or work_folder(spark, "hover-windows")
    counted = follow_counted_events(spark, folder, root, max_files_per_trigger)
    return follow_summary(spark, counted, root, "window_counts", WINDOW_COUNTS, "window_start", window_counts)


def stream_hover_sessions(
    spark: SparkSession, folder: str, store: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Drain the hover stream into the half hours kept under ``store`` and return the sessions."""
    root = store or work_folder(spark, "hover-sessions")
    counted = follow_counted_events(spark, folder, root, max_files_per_trigger)
    return sessions(follow_summary(spark, counted, root, "half_hours", HALF_HOURS, "first_at", half_hours))
