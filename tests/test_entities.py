"""Seed resolution rules: first hit, kinds, dense indexes, repeats and failures."""

from __future__ import annotations

from builders import hit, response, responses_df
from duetto import schemas
from duetto.operators import entities as ent


def _resolve(spark, rows):
    return ent.roster_entities(ent.best_match(ent.read_search_results(responses_df(spark, rows))))


def test_search_cases(spark):
    rows = [
        response(1, 1, 0, [hit("p1", gender="female"), hit("other")]),  # the first hit wins
        response(2, 1, 1, [hit("g1", type_="Group", gender="male")]),
        response(3, 1, 2, [hit("n1", type_=None, gender="male")]),
        response(4, 1, 3, [hit("c1", city=None)]),  # no begin-area
        response(5, 1, 4, []),  # no hits: dropped
        response(6, 1, 5, [hit("p1")]),  # the same artist again: kept once, earlier seed
        response(7, 1, 6, [hit("z1")]),
    ]
    got = {r.id: r for r in _resolve(spark, rows).collect()}
    assert (got["p1"].type, got["p1"].gender, got["p1"].idx, got["p1"].seed_pos) == ("author", "female", 0, 0)
    assert (got["g1"].type, got["g1"].gender) == ("Group", "NA")
    assert (got["n1"].type, got["n1"].gender) == (None, "NA")
    assert got["c1"].city is None
    assert sorted(r.idx for r in got.values()) == [0, 1, 2, 3, 4]
    assert got["z1"].idx == 4


def test_current_search_is_latest_successful(spark):
    rows = [
        response(1, 1, 0, [hit("old")], fetched=0),
        response(2, 1, 0, None, fetched=5, status=503),  # a failure never wins
        response(3, 1, 0, [hit("new")], fetched=3),
        response(3, 1, 0, [hit("new")], fetched=3),  # a copy
        response(9, 1, 0, [hit("late")], fetched=2, ingested=100),  # lands late but is older
    ]
    got = _resolve(spark, rows).collect()
    assert [(r.id, r.idx) for r in got] == [("new", 0)]


def test_unresolved_reasons(spark):
    seeds = spark.createDataFrame(
        [(1, 0, "A", None), (1, 1, "B", None), (1, 1, "B", None), (1, 2, "C", None), (1, 3, "D", None)],
        schemas.ROSTER_SEEDS,
    )
    responses = responses_df(
        spark,
        [
            response(1, 1, 0, [hit("a")]),
            response(2, 1, 1, None, status=503),
            response(3, 1, 2, []),
            response(4, 1, 9, []),  # a seed that only appears in responses is not listed
        ],
    )
    got = {r.seed_pos: (r.seed_name, r.reason) for r in ent.unresolved_seeds(seeds, responses).collect()}
    assert got == {1: ("B", "failed"), 2: ("C", "no_hits"), 3: ("D", "never_searched")}


def test_duplicates_and_name_mismatches(spark):
    responses = responses_df(
        spark,
        [response(1, 1, 0, [hit("a", name="Ana  Belén")]), response(2, 1, 3, [hit("a", name="x")]), response(3, 1, 1, [hit("b", name="Other")])],
    )
    hits = ent.best_match(ent.read_search_results(responses))
    dups = ent.duplicate_resolutions(hits).collect()
    assert [(r.id, r.n_seeds, r.kept_pos, r.seed_positions) for r in dups] == [("a", 2, 0, [0, 3])]
    seeds = spark.createDataFrame([(1, 0, " ana belén ", None), (1, 1, "Someone", None)], schemas.ROSTER_SEEDS)
    mismatched = {r.seed_pos for r in ent.seed_hit_mismatches(seeds, hits).collect()}
    assert mismatched == {1}


def test_recode_labels_trims_and_passes_through(spark):
    entities = spark.createDataFrame(
        [(1, 0, "female", "Group", "Land"), (1, 1, "NA", "author", None)],
        "graph_id long, idx int, gender string, type string, country string",
    )
    labels = spark.createDataFrame(
        [("gender", "female", "Mujer"), ("type", "Group", "Grupo "), ("type", "Group", "Grupo"), ("type", "author", "Solista")],
        schemas.LABEL_MAPS,
    )
    got = {r.idx: (r.gender_label, r.type_label, r.country_label) for r in ent.recode_labels(entities, labels).collect()}
    assert got == {0: ("Mujer", "Grupo", "Land"), 1: ("NA", "Solista", None)}
