"""The history of the collaboration graph, read back at any moment, is the graph of that moment."""

from __future__ import annotations

import os

import pytest
from builders import at, hit, page, pages_df, release, response, responses_df, track
from compare import spark_rows
from duetto.operators import graph
from duetto.operators.current import current_searches
from duetto.operators.history import edge_history
from duetto.sources.tables import Tables
from pyspark.sql import functions as F


def _graph_at(responses, pages, moment):
    searches = current_searches(responses.filter(F.col("fetched_at") <= F.lit(moment)))
    ids = searches.select("graph_id", F.get("artists", F.lit(0))["id"].alias("id")).filter("id IS NOT NULL").distinct()
    return graph.symmetrize(graph.roster_directed(pages.filter(F.col("fetched_at") <= F.lit(moment)), ids))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_history_holds_the_graph_of_every_moment(spark, data_root, name):
    t = Tables(spark, os.path.join(data_root, name))
    responses, pages = t.search_ids, t.catalog_credit_path
    history = edge_history(responses, pages).persist()
    moments = sorted(r[0] for r in responses.select("fetched_at").union(pages.select("fetched_at")).distinct().collect())
    for k in (1, 2, 3, 5):
        moment = moments[(len(moments) - 1) * k // 5]
        known = history.filter((F.col("valid_from") <= F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))))
        want = spark_rows(_graph_at(responses, pages, moment))
        assert spark_rows(known.select("graph_id", "a", "b", "weight")) == want
    assert want == spark_rows(history.filter("valid_to IS NULL").select("graph_id", "a", "b", "weight"))
    periods = {}
    for r in sorted(history.collect(), key=lambda r: (r.graph_id, r.a, r.b, r.valid_from)):
        before = periods.get((r.graph_id, r.a, r.b))
        assert before is None or before.valid_to < r.valid_from or (before.valid_to == r.valid_from and before.weight != r.weight)
        periods[r.graph_id, r.a, r.b] = r


def test_links_that_vanish_return_and_change_at_one_moment(spark):
    """Made-up fetches: a leaves the roster and returns, b's catalogue changes with a's."""

    def album(title, *credits):
        return release(title, track(credits))

    searches = [
        response(1, 1, 0, [hit("a")], fetched=0),
        response(2, 1, 1, [hit("b")], fetched=1),
        response(3, 1, 0, None, fetched=4, status=503),
        response(4, 1, 0, [], fetched=5),
        response(5, 1, 0, [hit("b")], fetched=6),
        response(6, 1, 0, [hit("a")], fetched=7),
        response(7, 1, 0, [hit("c")], fetched=7.5),
        response(8, 1, 0, [hit("a")], fetched=7.5),
    ]
    pages = [
        page(1, 1, "a", [album("one", "b"), album("two", "b")], fetched=2),
        page(2, 1, "a", [album("one", "b")], fetched=3),
        page(3, 1, "b", [album("three", "a")], fetched=3),
        page(4, 1, "b", [album("four", "a"), album("five", "a", "b")], fetched=8),
        page(5, 1, "b", [], fetched=9),
        page(6, 1, "a", [], fetched=9),
    ]
    got = edge_history(responses_df(spark, searches + searches[:3]), pages_df(spark, pages + pages[2:]))
    rows = [(r.a, r.b, r.start, r.end, r.weight) for r in got.select(
        "a", "b", F.unix_timestamp("valid_from").alias("start"), F.unix_timestamp("valid_to").alias("end"), "weight"
    ).collect()]
    first = int(at(0).timestamp())
    want = {(2, 5, 2), (7, 8, 2), (8, 9, 3)}
    assert sorted(rows) == sorted(("a", "b", first + 60 * s, first + 60 * e, w) for s, e, w in want)
