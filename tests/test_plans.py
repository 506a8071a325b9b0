"""Physical plans: pruned nested scans, pushed filters, no Python in the hot path, no products."""

from __future__ import annotations

import pytest
from builders import page, pages_df, release, track

from duetto.operators import layout as lay
from duetto.operators.catalog import current_credits, explode_releases, flatten_credits, restrict_to_roster
from duetto.plans import catalog, graph, rosters
from duetto.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, sf001):
    text = _plan(graph.collaboration_edges(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "WindowGroupLimit" in text
    assert "length:bigint" not in text and "joinphrase" not in text  # nested fields not needed are not read
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,200)" in text


def test_layout_plan_has_no_self_join(spark, sf001):
    valid, _ = lay.validate_rows(Tables(spark, sf001).weight_matrices)
    text = _plan(lay.chords(valid))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text
    assert text.count("Exchange hashpartitioning(matrix_id") <= 2


@pytest.mark.parametrize("job", [catalog.collect_titles, catalog.count_releases, catalog.capped_catalogues])
def test_releases_are_reduced_before_the_shuffle(spark, sf001, job):
    """The exchange moves titles or counts, never the pages' release arrays."""
    df = job(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    below = text[text.index("Exchange hashpartitioning") :]
    sorted_rows = next(line for line in below.splitlines()[1:] if "Project" in line)
    assert "AS record_list" in sorted_rows or "AS listed" in sorted_rows or "AS number_releases" in sorted_rows
    assert "Exchange" not in below[below.index(sorted_rows) :]


def _exchanged(df) -> list[str]:
    """The columns that go into each exchange of a plan."""
    session = df.sparkSession._jvm.org.apache.spark.sql.execution
    text = df._jdf.queryExecution().explainString(session.ExplainMode.fromString("formatted"))
    sections = [s for s in text.split("\n\n") if ") Exchange" in s.partition("\n")[0]]
    return [line for s in sections for line in s.splitlines() if line.startswith("Input")]


@pytest.fixture
def unbroadcast(spark):
    """Joins as they are planned for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "job",
    [
        rosters.whole_catalogue_edges,
        catalog.flatten_credits,
        catalog.require_recording,
        catalog.drop_self_pairs,
        catalog.restrict_to_roster,
    ],
)
def test_no_exchange_moves_nested_releases(spark, sf001, unbroadcast, job):
    moved = _exchanged(job(spark, sf001))
    assert moved and not any("releases#" in columns for columns in moved)


@pytest.mark.parametrize("job", [catalog.require_recording, catalog.restrict_to_roster])
def test_credited_ids_are_moved_once_per_page(spark, sf001, unbroadcast, job):
    moved = [columns for columns in _exchanged(job(spark, sf001)) if "credits#" in columns]
    assert moved and all("artists#" in columns for columns in moved)


def test_credits_are_not_sorted_to_find_those_of_a_roster(spark, unbroadcast):
    credits = spark.createDataFrame([(1, "a", "b"), (1, "a", "x"), (2, "a", "b")], "graph_id long, owner_id string, credited_id string")
    found = restrict_to_roster(credits, spark.createDataFrame([(1, "a"), (1, "b"), (2, "b")], "graph_id long, id string"))
    assert "Sort" not in _plan(found)
    assert [tuple(r) for r in found.collect()] == [(1, "a", "b")]


def test_current_credits_keep_gaps_in_pages(spark):
    # Made-up page: null releases parts, tracks without credits or recording, null and repeated ids.
    tracks = [track(["x", None, "x", "o"]), track([], {}), track(["y"], {}), (None, None, None, None, None), None]
    releases = [release("r", *tracks), release("no media", media=[]), ("id", None, None, None, None, None)]
    releases.append(release("s", media=[None, (None, None, None), (None, None, [track(["y", "x"])])]))
    pages = pages_df(spark, [page(2, 1, "o", releases, fetched=5), page(1, 1, "o", [release("old", track(["z"]))])])
    want = flatten_credits(explode_releases(pages.filter("fetch_id = 2")))
    got = current_credits(pages).select(*want.columns)
    assert got.count() == 7 and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
