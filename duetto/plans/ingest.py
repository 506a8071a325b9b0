"""Resumable ingestion: upsert the current search per seed and fetch per roster and owner.

Each run reads the input files that no earlier run took, quarantines unusable rows, merges
the rest into the stored current table by (time, id), and commits the parts it changed
together with the list of files taken. The result does not depend on the order in which rows
landed or on how they were split between runs. Re-running on the same input writes nothing,
and a stopped run is redone from the last commit without losing or duplicating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duetto.operators.current import latest_per_key
from duetto.plans.incremental import EDGE_STATE, EdgeRefresher
from duetto.session import work_folder
from duetto.sources.landed import landed_files, landed_rows, remember_files
from duetto.sources.store import SnapshotStore, hash_part, parts_of
from duetto.sources.tables import Tables

SEARCH_CURRENT = T.StructType(
    [
        T.StructField("graph_id", T.LongType()),
        T.StructField("seed_pos", T.IntegerType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("n_hits", T.IntegerType()),
        T.StructField("first_hit_id", T.StringType()),
    ]
)

SEARCH_QUARANTINE = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("graph_id", T.LongType()),
        T.StructField("seed_pos", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)

CATALOG_CURRENT = T.StructType(
    [
        T.StructField("graph_id", T.LongType()),
        T.StructField("owner_id", T.StringType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("release_count", T.IntegerType()),
        T.StructField("n_releases", T.IntegerType()),
        T.StructField("n_credits", T.LongType()),
        T.StructField("n_null_credits", T.LongType()),
    ]
)

CATALOG_QUARANTINE = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("graph_id", T.LongType()),
        T.StructField("owner_id", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def _upsert(
    spark: SparkSession,
    root: str,
    rows: DataFrame,
    split,
    current_schema: T.StructType,
    quarantine_schema: T.StructType,
    keys: list[str],
    order: list[str],
    quarantine_key: str,
) -> DataFrame:
    store = SnapshotStore(spark, root)
    last = store.last_commit()
    files = landed_files(store, last, rows)
    landed = landed_rows(files, last, rows)
    if landed is None:
        return store.read("current", current_schema, last)
    rows = landed[0]
    usable, rejected = split(rows)
    run = last["run"] + 1
    part = hash_part("graph_id")
    parts = parts_of(rows, part)
    current = latest_per_key(store.read("current", current_schema, last, parts).unionByName(usable), keys, order)
    quarantine = store.read("quarantine", quarantine_schema, last, parts).unionByName(rejected)
    merged = {"current": current, "quarantine": quarantine.dropDuplicates([quarantine_key])}
    tables = {name: store.replace_parts(name, df, part, parts, run, last) for name, df in merged.items()}
    tables["files"] = remember_files(store, files, run, last)
    record = {"run": run, "tables": tables}
    store.commit(record)
    return store.read("current", current_schema, record)


def split_searches(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable responses as current-table rows, and quarantined rows with a reason."""
    ok = (F.col("status") == 200) & F.col("artists").isNotNull()
    usable = rows.filter(ok).select(
        "graph_id",
        "seed_pos",
        "request_id",
        "fetched_at",
        F.size("artists").cast("int").alias("n_hits"),
        F.get(F.col("artists"), 0)["id"].alias("first_hit_id"),
    )
    reason = F.when(F.col("status") != 200, F.lit("status_not_200")).otherwise(F.lit("no_artists"))
    rejected = rows.filter(~ok).select("request_id", "graph_id", "seed_pos", "status", reason.alias("reason"))
    return usable, rejected


def _credit_counts(releases: F.Column) -> tuple[F.Column, F.Column]:
    """Artist-credit entries over all releases, media and tracks, and those lacking an id."""

    def over_tracks(per_track):
        return F.aggregate(
            releases,
            F.lit(0).cast("long"),
            lambda acc, r: acc
            + F.aggregate(
                F.coalesce(r["media"], F.array()),
                F.lit(0).cast("long"),
                lambda acc2, m: acc2
                + F.aggregate(
                    F.coalesce(m["tracks"], F.array()), F.lit(0).cast("long"), lambda acc3, t: acc3 + per_track(t)
                ),
            ),
        )

    total = over_tracks(lambda t: F.coalesce(F.size(t["artist-credit"]), F.lit(0)).cast("long"))
    missing = over_tracks(
        lambda t: F.coalesce(F.size(F.filter(t["artist-credit"], lambda c: c["artist"]["id"].isNull())), F.lit(0)).cast(
            "long"
        )
    )
    return total, missing


def split_pages(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """First pages within their limit as current-table rows; other pages quarantined."""
    n_releases = F.size("releases")
    ok = (F.col("page_offset") == 0) & (n_releases <= F.col("page_limit"))
    total, missing = _credit_counts(F.col("releases"))
    usable = rows.filter(ok).select(
        "graph_id",
        "owner_id",
        "fetch_id",
        "fetched_at",
        "release_count",
        n_releases.cast("int").alias("n_releases"),
        total.alias("n_credits"),
        missing.alias("n_null_credits"),
    )
    reason = F.when(F.col("page_offset") != 0, F.lit("not_first_page")).otherwise(F.lit("over_page_limit"))
    rejected = rows.filter(~ok).select("fetch_id", "graph_id", "owner_id", reason.alias("reason"))
    return usable, rejected


def ingest_search_responses(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Upsert the current successful search per seed into the table under ``store``."""
    root = store or work_folder(spark, "search-ingest")
    return _upsert(
        spark,
        root,
        Tables(spark, folder).search_responses,
        split_searches,
        SEARCH_CURRENT,
        SEARCH_QUARANTINE,
        ["graph_id", "seed_pos"],
        ["fetched_at", "request_id"],
        "request_id",
    )


def ingest_catalog_pages(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Upsert the current fetch per (graph_id, owner_id) into the table under ``store``."""
    root = store or work_folder(spark, "catalog-ingest")
    return _upsert(
        spark,
        root,
        Tables(spark, folder).catalog_pages,
        split_pages,
        CATALOG_CURRENT,
        CATALOG_QUARANTINE,
        ["graph_id", "owner_id"],
        ["fetched_at", "fetch_id"],
        "fetch_id",
    )


def refresh_edges(spark: SparkSession, searches: DataFrame, pages: DataFrame, root: str) -> DataFrame:
    """One refresh run: merge the given rows into the tables under ``root``.

    Rows may come in any order and split over runs in any way, and may come again:
    what is current is decided by each row's own (time, id), never by when it landed.
    """
    refresher = EdgeRefresher(spark, root)
    return refresher.state("edges", refresher.apply(searches, pages))


def refresh_collaboration_edges(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Bring the stored edges table under ``store`` up to date with input files that landed since the last run."""
    t = Tables(spark, folder)
    refresher = EdgeRefresher(spark, store or work_folder(spark, "edge-refresh"))
    record = refresher.apply_landed(t.search_responses, t.catalog_credit_path)
    return refresher.state("edges", record).select(*EDGE_STATE.fieldNames())
