"""The counting rules on a hand-made catalogue: roster A, B, C, D; X is outside it."""

from __future__ import annotations

import pytest

from builders import page, pages_df, release, response, responses_df, hit, track
from duetto.operators import catalog as cat
from duetto.operators import entities as ent
from duetto.operators import graph
from duetto.operators.current import current_catalogs

G = 1


@pytest.fixture(scope="module")
def tables(spark):
    searches = responses_df(spark, [response(10 + i, G, i, [hit(a)]) for i, a in enumerate("ABCD")])
    a_releases = [
        release("Duo", track(["A", "B"]), track(["A", "B"])),  # two tracks count once
        release("Duo", track(["A", "B"])),  # a reissue counts once, listed twice
        release("duo", track(["A", "B"])),  # case matters
        release("Trio", track(["B", "C", "X"])),  # owner uncredited; B and C not linked; X dropped
        release("Lost", track(["A", "C"], recording={})),  # no recording: skipped
        release("Blank", media=[]),  # listed, no credits
    ]
    rows = [
        page(100, G, "A", a_releases, fetched=10),
        page(100, G, "A", a_releases, fetched=10),  # an exact copy changes nothing
        page(99, G, "A", [release("Old", track(["A", "D"]))], fetched=5),  # an older fetch is ignored
        page(200, G, "B", [release("Duo", track(["A", "B"]))], fetched=10),
        page(300, G, "C", [release("Trio", track(["C"]))], fetched=10),
    ]
    return searches, pages_df(spark, rows)


def _entities(searches):
    return ent.roster_entities(ent.best_match(ent.read_search_results(searches)))


def test_directed_counts(tables):
    searches, pages = tables
    directed = graph.roster_directed(pages, _entities(searches))
    got = {(r.src, r.dst): r.n_titles for r in directed.collect()}
    assert got == {("A", "B"): 3, ("A", "C"): 1, ("B", "A"): 1}


def test_edges_add_both_directions(tables):
    searches, pages = tables
    edges = graph.symmetrize(graph.roster_directed(pages, _entities(searches)))
    assert {(r.a, r.b): r.weight for r in edges.collect()} == {("A", "B"): 4, ("A", "C"): 1}


def test_vectors_and_release_counts(tables):
    searches, pages = tables
    entities = _entities(searches)
    edges = graph.symmetrize(graph.roster_directed(pages, entities))
    vectors = {r.id: r.colaborations for r in graph.adjacency_vectors(edges, entities).collect()}
    assert vectors == {"A": [0, 4, 1, 0], "B": [4, 0, 0, 0], "C": [1, 0, 0, 0], "D": [0, 0, 0, 0]}
    counts = {r.owner_id: (r.number_releases, r.distinct_titles) for r in cat.count_releases(current_catalogs(pages)).collect()}
    assert counts == {"A": (6, 5), "B": (1, 1), "C": (1, 1)}


def test_cap_limits_counted_releases(tables):
    searches, pages = tables
    entities = _entities(searches)
    edges = graph.symmetrize(graph.roster_directed(cat.cap_page(pages, 2), entities))
    assert {(r.a, r.b): r.weight for r in edges.collect()} == {("A", "B"): 2}
    listed = cat.cap_releases(cat.explode_releases(current_catalogs(pages)), 2)
    assert sorted((r.owner_id, r.release_pos) for r in listed.collect()) == [("A", 0), ("A", 1), ("B", 0), ("C", 0)]


def test_flatten_positions_and_recording_flag(tables):
    _, pages = tables
    credits = cat.flatten_credits(cat.explode_releases(current_catalogs(pages))).filter("owner_id = 'A'")
    rows = credits.collect()
    assert len(rows) == 2 + 2 + 2 + 2 + 3 + 2
    lost = [r for r in rows if r.title == "Lost"]
    assert lost and not any(r.has_recording for r in lost)
    assert {(r.release_pos, r.medium_pos, r.track_pos, r.credit_pos) for r in rows if r.release_pos == 0} == {
        (0, 0, 0, 0), (0, 0, 0, 1), (0, 0, 1, 0), (0, 0, 1, 1)
    }


def test_null_title_counts_once(spark):
    searches = responses_df(spark, [response(1, 5, 0, [hit("P")]), response(2, 5, 1, [hit("Q")])])
    pages = pages_df(spark, [page(1, 5, "P", [release(None, track(["Q"])), release(None, track(["Q"]))])])
    entities = _entities(searches)
    directed = graph.roster_directed(pages, entities)
    assert [(r.src, r.dst, r.n_titles) for r in directed.collect()] == [("P", "Q", 1)]
    assert cat.count_releases(current_catalogs(pages)).first().distinct_titles == 1


def test_title_variants_fold_case_and_space(spark):
    pages = pages_df(spark, [page(1, 5, "P", [release("Straße"), release("STRASSE "), release("Other")])])
    variants = cat.title_case_variants(cat.explode_releases(current_catalogs(pages))).collect()
    assert [(r.folded, r.variants, r.n_releases) for r in variants] == [("strasse", ["STRASSE ", "Straße"], 2)]


def test_yearly_counts_split_titles_by_release_year(spark):
    from builders import at
    from duetto import schemas

    def dated(title, date, credits):
        return (f"rel-{title}-{date}", title, [([({"id": "r"}, [((c,),) for c in credits])],)], date)

    searches = responses_df(spark, [response(1, 3, 0, [hit("P")]), response(2, 3, 1, [hit("Q")])])
    releases = [dated("Song", "2001-05-01", ["Q"]), dated("Song", "2003", ["Q"]), dated("Other", "2001", ["Q"]), dated("Odd", None, ["Q"])]
    row = (1, 3, "P", at(0), at(0), 0, 100, 4, releases)
    pages = spark.createDataFrame([row], schemas.CATALOG_PAGES_DATED_CREDIT_PATH)
    got = {(r.src, r.dst, r.year): r.n_titles for r in graph.roster_directed_by_year(pages, _entities(searches)).collect()}
    assert got == {("P", "Q", 2001): 2, ("P", "Q", 2003): 1, ("P", "Q", None): 1}
