"""Learned outputs: embedding geometry, brute-force link scores and held-out type accuracy."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest

from duetto.operators import learning as ml
from duetto.plans import base, learning
from duetto.sources.tables import Tables


def test_embeddings_place_twins_together(spark):
    # Made-up graph: "x1" and "x2" share exactly the same collaborators.
    edges = [("a", "x1", 1), ("b", "x1", 1), ("a", "x2", 1), ("b", "x2", 1), ("c", "d", 1), ("d", "e", 2), ("a", "b", 1)]
    df = spark.createDataFrame([(min(a, b), max(a, b), w) for a, b, w in edges], "a string, b string, weight long")
    vec = {r.artist_id: np.array(r.embedding) for r in ml.fastrp_embeddings(df, dim=16).collect()}
    assert all(len(v) == 16 and abs(np.linalg.norm(v) - 1) < 1e-9 for v in vec.values())
    assert np.allclose(vec["x1"], vec["x2"])
    assert vec["x1"] @ vec["x2"] > vec["x1"] @ vec["e"]


def test_embedding_rounds_move_one_row_per_artist(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(ml, "saved", lambda df, name: stored.append((name, df.count(), df.schema.simpleString())) or df)
    edges = spark.createDataFrame([("a", "b", 3), ("b", "c", 1), ("c", "d", 3)], "a string, b string, weight long")
    assert ml.fastrp_embeddings(edges, dim=8).count() == 4
    assert {rows for name, rows, _ in stored if name == "vectors"} == {4}
    assert not any("string" in columns for _, _, columns in stored)


def test_linked_artists_are_closer_than_random_pairs(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    edges = base.global_edges(Tables(spark, folder)).collect()
    vec = {r.artist_id: np.array(r.embedding) for r in learning.artist_embeddings(spark, folder).collect()}
    linked = np.mean([vec[e.a] @ vec[e.b] for e in edges])
    ids = sorted(vec)
    rng = random.Random(3)
    pairs = [rng.sample(ids, 2) for _ in range(2000)]
    assert linked > np.mean([vec[a] @ vec[b] for a, b in pairs])


def test_link_scores_match_brute_force(spark):
    # Made-up graph and candidate pairs.
    edges = [("a", "b", 1), ("a", "c", 1), ("b", "d", 1), ("c", "d", 1), ("d", "e", 1), ("a", "e", 1)]
    candidates = [("a", "d", 2), ("b", "c", 1), ("a", "b", 1), ("c", "e", 1)]
    e = spark.createDataFrame(edges, "a string, b string, weight long")
    c = spark.createDataFrame(candidates, "a string, b string, n_tracks long")
    got = {(r.a, r.b): (r.common_neighbours, r.adamic_adar) for r in ml.link_scores(c, e).collect()}
    adj: dict[str, set[str]] = {}
    for a, b, _ in edges:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    assert ("a", "b") not in got  # already linked
    for a, b, _ in candidates:
        if b in adj[a]:
            continue
        common = adj[a] & adj[b]
        assert got[(a, b)][0] == len(common)
        assert got[(a, b)][1] == pytest.approx(sum(1 / math.log(len(adj[z])) for z in common))


def test_artists_with_common_neighbours_are_scored_without_a_shared_track(spark):
    # Made-up graph: random links and a hub that everybody knows.
    rng = random.Random(4)
    names = [f"n{i:02}" for i in range(30)]
    links = {tuple(sorted(rng.sample(names, 2))) for _ in range(70)} | {("hub", n) for n in names}
    edges = spark.createDataFrame([(*x, 1) for x in sorted(links)], "a string, b string, weight long")
    adj = {n: {a if b == n else b for a, b in links if n in (a, b)} for n in [*names, "hub"]}
    want = {
        (a, b): len(adj[a] & adj[b])
        for a in adj
        for b in adj
        if a < b and b not in adj[a] and len(adj[a] & adj[b]) >= max(2, 0.2 * len(adj[a] | adj[b]))
    }
    none = spark.createDataFrame([], "a string, b string, n_tracks long")
    assert want and {(r.a, r.b): r.common_neighbours for r in ml.unlinked_pair_scores(none, edges).collect()} == want


@pytest.mark.parametrize(("links", "cells"), [(1 << 22, 1 << 20), (30, 20)])
def test_scores_do_not_depend_on_how_artists_are_dealt_into_blocks(spark, monkeypatch, links, cells):
    # Made-up graph: random links and a hub that everybody knows; one candidate isn't in the graph.
    monkeypatch.setattr(ml, "BLOCK_LINKS", links)
    monkeypatch.setattr(ml, "BLOCK_CELLS", cells)
    rng = random.Random(8)
    names = [f"n{i:02}" for i in range(40)]
    linked = {tuple(sorted(rng.sample(names, 2))) for _ in range(110)} | {("hub", n) for n in names}
    adj = {n: {a if b == n else b for a, b in linked if n in (a, b)} for n in [*names, "hub"]}
    credited = {("n00", "unknown"), *(tuple(sorted(rng.sample(names, 2))) for _ in range(30))}
    want = {}
    for a, b in [(a, b) for a in [*adj] for b in [*adj, "unknown"] if a < b and b not in adj[a]]:
        common = adj[a] & adj.get(b, set())
        if (a, b) in credited or len(common) >= max(2, 0.2 * len(adj[a] | adj.get(b, set()))):
            want[a, b] = (int((a, b) in credited), len(common), pytest.approx(sum(1 / math.log(len(adj[z])) for z in common)))
    edges = spark.createDataFrame([(*x, 1) for x in sorted(linked)], "a string, b string, weight long")
    pairs = spark.createDataFrame([(*x, 1) for x in sorted(credited)], "a string, b string, n_tracks long")
    got = ml.unlinked_pair_scores(pairs, edges).collect()
    assert len(got) == len(want)
    assert {(r.a, r.b): (r.n_tracks, r.common_neighbours, r.adamic_adar) for r in got} == want


def test_co_credit_pairs(spark):
    credits = spark.createDataFrame(
        [("o", 0, 0, 0, True, x) for x in ["o", "p", "q"]] + [("o", 0, 0, 1, True, "p"), ("o", 0, 0, 1, True, "q"), ("o", 0, 0, 2, False, "r")],
        "owner_id string, release_pos int, medium_pos int, track_pos int, has_recording boolean, credited_id string",
    )
    got = {(r.a, r.b): r.n_tracks for r in ml.co_credited_pairs(credits).collect()}
    assert got == {("o", "p"): 1, ("o", "q"): 1, ("p", "q"): 2}


def test_type_model_beats_the_majority_on_held_out_artists(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    t = Tables(spark, folder)
    from duetto.operators.current import current_catalogs_by_owner

    features = ml.artist_features(
        base.best_matches(t), current_catalogs_by_owner(t.catalog_listing), learning._owner_credits(t), base.global_edges(t)
    ).filter("type IS NOT NULL")
    prepared = features.withColumn("name_text", features["name"])
    train, test = prepared.randomSplit([0.7, 0.3], seed=11)
    model = ml.type_model().fit(train)
    scored = model.transform(test).select("label", "prediction").collect()
    accuracy = np.mean([r.label == r.prediction for r in scored])
    counts = {}
    for r in train.select("type").collect():
        counts[r.type] = counts.get(r.type, 0) + 1
    majority = max(counts, key=counts.get)
    baseline = np.mean([r.type == majority for r in test.select("type").collect()])
    assert accuracy >= baseline
