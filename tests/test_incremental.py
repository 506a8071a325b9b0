"""Incremental and streaming maintenance equal the batch result, whatever the batching."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from duetto import schemas
from duetto.plans import base, graph, ingest
from duetto.plans.incremental import EdgeRefresher
from duetto.sources.store import SnapshotStore
from duetto.sources.tables import Tables
from duetto.streaming import edges as edge_streams
from duetto.streaming import hovers as hover_streams


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_refresh_in_runs_equals_full_recompute(spark, folder):
    t = Tables(spark, folder)
    want = spark_rows(graph.collaboration_edges(spark, folder))
    store = tempfile.mkdtemp(prefix="refresh-")
    searches, pages = t.search_responses, t.catalog_credit_path
    cuts = sorted({r[0] for r in searches.select("ingested_at").union(pages.select("ingested_at")).collect()})
    for cut in cuts[:: max(1, len(cuts) // 4)][1:] + [None]:
        if cut is None:
            got = ingest.refresh_edges(spark, searches, pages, store)
        else:
            got = ingest.refresh_edges(
                spark, searches.filter(F.col("ingested_at") <= F.lit(cut)), pages.filter(F.col("ingested_at") <= F.lit(cut)), store
            )
    assert spark_rows(got.select("graph_id", "a", "b", "weight")) == want
    again = ingest.refresh_edges(spark, searches, pages, store)  # nothing new: nothing changes
    assert spark_rows(again.select("graph_id", "a", "b", "weight")) == want


def test_refresh_does_not_depend_on_how_rows_are_split(spark, folder):
    """Each run sees only its own third of the rows, chosen by hash and not by time."""
    t = Tables(spark, folder)
    store = tempfile.mkdtemp(prefix="refresh-split-")
    for part in (2, 0, 1):
        searches = t.search_responses.filter(F.pmod(F.xxhash64("request_id"), F.lit(3)) == part)
        pages = t.catalog_credit_path.filter(F.pmod(F.xxhash64("fetch_id"), F.lit(3)) == part)
        got = ingest.refresh_edges(spark, searches, pages, store)
    assert spark_rows(got.select("graph_id", "a", "b", "weight")) == spark_rows(graph.collaboration_edges(spark, folder))


def test_refresh_leaves_other_parts_in_place(spark, sf0001):
    t = Tables(spark, sf0001)
    refresher = EdgeRefresher(spark, tempfile.mkdtemp(prefix="refresh-parts-"))
    first = refresher.apply(t.search_responses, t.catalog_credit_path)
    roster = t.search_responses.agg(F.min("graph_id")).first()[0]
    one = F.col("graph_id") == roster
    second = refresher.apply(t.search_responses.filter(one), t.catalog_credit_path.filter(one))
    for name, versions in second["tables"].items():
        changed = {p for p, v in versions.items() if first["tables"][name].get(p) != v}
        assert len(changed) <= 1 < len(versions)
    assert spark_rows(refresher.state("edges")) == spark_rows(refresher.state("edges", first))


def _changed_parts(before, after):
    return {
        name: {p for p in versions if before["tables"][name].get(p) != versions[p]} for name, versions in after["tables"].items()
    }


def test_stored_jobs_read_only_files_that_landed(spark, sf0001, tmp_path):
    """A second run writes nothing; one late row rewrites one part of each table it belongs to."""
    folder = str(tmp_path / "in put+%")  # names that need escaping in a URL
    t = Tables(spark, sf0001)
    t.search_responses.repartition(3).write.parquet(f"{folder}/search_responses.parquet")
    t.catalog_pages.repartition(3).write.parquet(f"{folder}/catalog_pages.parquet")
    late = t.search_responses.filter("status = 200 AND size(artists) > 0").orderBy("request_id").limit(1)
    late = late.withColumn("request_id", F.lit(10**12)).withColumn("fetched_at", F.expr("fetched_at + INTERVAL 400 DAYS"))
    late = late.withColumn("artists", F.array().cast(t.search_responses.schema["artists"].dataType)).collect()

    jobs = {ingest.refresh_collaboration_edges: "edges", ingest.ingest_search_responses: "search", ingest.ingest_catalog_pages: "pages"}
    commits = {}
    for job, name in jobs.items():
        store = SnapshotStore(spark, str(tmp_path / name))
        job(spark, folder, store.root)
        commits[name] = store.last_commit()
        job(spark, folder, store.root)
        assert store.last_commit() == commits[name]

    spark.createDataFrame(late, t.search_responses.schema).coalesce(1).write.mode("append").parquet(f"{folder}/search_responses.parquet")
    for job, name in jobs.items():
        store = SnapshotStore(spark, str(tmp_path / name))
        got = job(spark, folder, store.root)
        changed = _changed_parts(commits[name], store.last_commit())
        assert all(len(parts) <= 1 for parts in changed.values())
        assert any(changed.values()) == (name != "pages")
        if name == "edges":
            assert spark_rows(got) == spark_rows(graph.collaboration_edges(spark, folder))


def test_ingest_is_idempotent(spark, folder):
    store = tempfile.mkdtemp(prefix="ingest-")
    first = spark_rows(ingest.ingest_search_responses(spark, folder, store))
    second = spark_rows(ingest.ingest_search_responses(spark, folder, store))
    assert first == second
    t = Tables(spark, folder)
    seeds = t.search_responses.filter("status = 200 AND artists IS NOT NULL").select("graph_id", "seed_pos").distinct()
    assert sum(first.values()) == seeds.count()
    pages_store = tempfile.mkdtemp(prefix="ingest-pages-")
    p1 = spark_rows(ingest.ingest_catalog_pages(spark, folder, pages_store))
    assert p1 == spark_rows(ingest.ingest_catalog_pages(spark, folder, pages_store))


def _split_copy(spark, folder, name, schema, parts, newest_first=False):
    """Copy one table into ``parts`` files, cut by time of arrival, as a stream source folder."""
    out = tempfile.mkdtemp(prefix=f"stream-{name}-")
    df = spark.read.schema(schema).parquet(f"{folder}/{name}.parquet")
    order = "ingested_at" if "ingested_at" in df.columns else "received_at"
    times = sorted({r[0] for r in df.select(order).collect()})
    bounds = [times[len(times) * k // parts] for k in range(1, parts)]
    edges = [None, *bounds, None]
    spans = list(zip(edges, edges[1:]))
    for lo, hi in reversed(spans) if newest_first else spans:  # files land one after another
        part = df
        if lo is not None:
            part = part.filter(F.col(order) >= F.lit(lo))
        if hi is not None:
            part = part.filter(F.col(order) < F.lit(hi))
        part.coalesce(1).write.mode("append").parquet(f"{out}/{name}.parquet")
        time.sleep(1.1)
    return out


def test_edge_stream_equals_batch(spark, folder):
    want = spark_rows(graph.collaboration_edges(spark, folder))
    src = _split_copy(spark, folder, "search_responses", schemas.SEARCH_RESPONSES, 3)
    pages_src = _split_copy(spark, folder, "catalog_pages", schemas.CATALOG_PAGES, 3)
    os.rename(f"{pages_src}/catalog_pages.parquet", f"{src}/catalog_pages.parquet")
    got = edge_streams.stream_collaboration_edges(spark, src, tempfile.mkdtemp(prefix="edge-stream-"), 1)
    assert spark_rows(got) == want


def test_edge_stream_holds_no_nested_releases(spark, sf0001, monkeypatch):
    held = []
    kind = type(spark.range(1))
    persist = kind.persist
    monkeypatch.setattr(kind, "persist", lambda df, *level: held.append(df.schema.simpleString()) or persist(df, *level))
    edge_streams.stream_collaboration_edges(spark, sf0001, tempfile.mkdtemp(prefix="edge-stream-"))
    assert held and not any("releases" in columns for columns in held)


def test_entity_stream_equals_batch(spark, folder):
    want = spark_rows(base.roster_entities(Tables(spark, folder)))
    src = _split_copy(spark, folder, "search_responses", schemas.SEARCH_RESPONSES, 4)
    got = edge_streams.stream_resolved_entities(spark, src, tempfile.mkdtemp(prefix="entity-stream-"), 1)
    assert spark_rows(got) == want


def _counted_events(spark, folder):
    events = spark.read.schema(schemas.HOVER_EVENTS).parquet(f"{folder}/hover_events.parquet")
    timely = events.filter(F.col("received_at") <= F.col("occurred_at") + F.expr("INTERVAL 1 HOUR"))
    return timely.dropDuplicates(["event_id"]).toPandas()


def test_hover_window_stream_equals_brute_force(spark, folder):
    pdf = _counted_events(spark, folder)
    pdf["window_start"] = pdf["occurred_at"].dt.floor("10min")
    want = {}
    for (g, w), grp in pdf.groupby(["graph_id", "window_start"]):
        want[(g, w.to_pydatetime().replace(tzinfo=None))] = (
            len(grp), grp.viewer_id.nunique(), int((grp.kind == "group").sum()), int((grp.kind == "chord").sum())
        )
    src = _split_copy(spark, folder, "hover_events", schemas.HOVER_EVENTS, 3, newest_first=True)
    got_df = hover_streams.stream_hover_window_counts(spark, src, tempfile.mkdtemp(prefix="hover-w-"), 1)
    got = {
        (r.graph_id, r.window_start.replace(tzinfo=None)): (r.n_events, r.n_viewers, r.n_groups, r.n_chords)
        for r in got_df.collect()
    }
    assert got == want


def test_hover_session_stream_equals_brute_force(spark, folder):
    pdf = _counted_events(spark, folder).sort_values(["viewer_id", "occurred_at"])
    want = set()
    for viewer, grp in pdf.groupby("viewer_id"):
        times = list(grp.occurred_at)
        graphs = list(grp.graph_id)
        start = 0
        for i in range(1, len(times) + 1):
            if i == len(times) or (times[i] - times[i - 1]).total_seconds() > 1800:
                want.add((viewer, times[start].to_pydatetime().replace(tzinfo=None), times[i - 1].to_pydatetime().replace(tzinfo=None), i - start, len(set(graphs[start:i]))))
                start = i
    src = _split_copy(spark, folder, "hover_events", schemas.HOVER_EVENTS, 3, newest_first=True)
    store = tempfile.mkdtemp(prefix="hover-s-")
    hover_streams.stream_hover_sessions(spark, src, store, 1)
    events = spark.read.schema(schemas.HOVER_EVENTS).parquet(f"{folder}/hover_events.parquet")
    events.limit(50).write.mode("append").parquet(f"{src}/hover_events.parquet")  # copies, after a restart
    got_df = hover_streams.stream_hover_sessions(spark, src, store, 1)
    got = {
        (r.viewer_id, r.session_start.replace(tzinfo=None), r.session_end.replace(tzinfo=None), r.n_events, r.n_graphs)
        for r in got_df.collect()
    }
    assert got == want
