"""Collaboration edges and resolved entities kept current from streams of responses.

Search responses and catalogue fetches arrive as two streams. They are unioned
into one stream of envelopes (one of ``search`` / ``page`` is set) so that a
single query owns the stored state. Rows are reduced to what the state keeps before
a micro-batch is held, so none ever holds nested releases. Each micro-batch is applied with
:class:`~duetto.plans.incremental.EdgeRefresher`: merged into the current
searches and fetches, touched rosters recomputed, and the edges table
updated (pairs inserted, changed or deleted). The progress record of each
commit carries the micro-batch id, so a batch replayed after a restart is
skipped: together with the stream checkpoint this gives exactly-once updates.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duetto import schemas
from duetto.operators import entities as ent
from duetto.plans.incremental import EDGE_STATE, SEARCH_STATE, EdgeRefresher, hits_from_searches, page_summary, search_summary
from duetto.session import work_folder
from duetto.streaming.sources import stream_table


def _envelopes(searches: DataFrame, pages: DataFrame) -> DataFrame:
    search_type = searches.select(F.struct(*searches.columns).alias("s")).schema["s"].dataType
    page_type = pages.select(F.struct(*pages.columns).alias("p")).schema["p"].dataType
    left = searches.select(F.struct(*searches.columns).alias("search"), F.lit(None).cast(page_type).alias("page"))
    right = pages.select(F.lit(None).cast(search_type).alias("search"), F.struct(*pages.columns).alias("page"))
    return left.unionByName(right)


def _apply_batches(refresher: EdgeRefresher):
    def apply(batch: DataFrame, epoch: int) -> None:
        if refresher.store.last_commit().get("epoch", -1) >= epoch:
            return
        batch = batch.persist(StorageLevel.DISK_ONLY)
        searches = batch.filter(F.col("search").isNotNull()).select("search.*")
        pages = batch.filter(F.col("page").isNotNull()).select("page.*")
        refresher.apply_summaries(searches, pages, extra={"epoch": epoch})
        batch.unpersist()

    return apply


def run_edge_stream(
    spark: SparkSession,
    searches: DataFrame,
    pages: DataFrame,
    root: str,
    available_now: bool = True,
):
    """Start (and by default drain) the stream that maintains edges under ``root``."""
    refresher = EdgeRefresher(spark, root)
    query = (
        _envelopes(search_summary(searches), page_summary(pages))
        .writeStream.foreachBatch(_apply_batches(refresher))
        .option("checkpointLocation", f"{root}/_stream_checkpoint")
    )
    query = query.trigger(availableNow=True) if available_now else query
    started = query.start()
    if available_now:
        started.awaitTermination()
    return refresher


def stream_collaboration_edges(
    spark: SparkSession, folder: str, store: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Drain both input streams into the edges table under ``store`` and return it."""
    root = store or work_folder(spark, "edge-stream")
    searches = stream_table(spark, folder, "search_responses", schemas.SEARCH_RESPONSES, max_files_per_trigger)
    pages = stream_table(spark, folder, "catalog_pages", schemas.CATALOG_PAGES_CREDIT_PATH, max_files_per_trigger)
    refresher = run_edge_stream(spark, searches, pages, root)
    return refresher.state("edges").select(*EDGE_STATE.fieldNames())


def stream_resolved_entities(
    spark: SparkSession, folder: str, store: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Drain the search stream into the current-search state and return the roster entities."""
    root = store or work_folder(spark, "entity-stream")
    searches = stream_table(spark, folder, "search_responses", schemas.SEARCH_RESPONSES, max_files_per_trigger)
    refresher = EdgeRefresher(spark, root)
    empty_pages = spark.createDataFrame([], schemas.CATALOG_PAGES_CREDIT_PATH)

    def apply(batch: DataFrame, epoch: int) -> None:
        if refresher.store.last_commit().get("epoch", -1) >= epoch:
            return
        batch = batch.persist()
        refresher.apply(batch, empty_pages, extra={"epoch": epoch})
        batch.unpersist()

    (
        searches.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{root}/_stream_checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    state = refresher.store.read("searches", SEARCH_STATE)
    return ent.roster_entities(hits_from_searches(state))
