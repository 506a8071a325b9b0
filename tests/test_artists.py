"""The artist directory, the country diagram and arranged nodes against plain Python."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from duetto.operators import arrangement
from duetto.operators import layout as lay
from duetto.plans import artists, base
from duetto.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _newest_hits(responses):
    newest = {}
    for r in responses:
        for place, hit in enumerate(r.artists or []):
            key = (r.fetched_at, r.request_id, -place)
            if hit and hit.id is not None and (hit.id not in newest or key > newest[hit.id][0]):
                newest[hit.id] = (key, hit)
    return {artist: hit for artist, (_, hit) in newest.items()}


def test_directory(spark, folder):
    t = Tables(spark, folder)
    responses, names = t.search_responses.collect(), defaultdict(set)
    for r in responses:
        for hit in r.artists or []:
            names[hit.id].add(hit.name)
    for p in t.catalog_pages.collect():
        names[p.owner_id] |= set()
        for release in p.releases:
            for medium in release.media or []:
                for track in medium.tracks or []:
                    for credit in track["artist-credit"] or []:
                        if credit.artist:
                            names[credit.artist.id] |= {credit.name, credit.artist.name}
    newest, want = _newest_hits(responses), {}
    for artist in names.keys() - {None}:
        known = sorted((n for n in names[artist] - {None}), key=lambda n: n.encode())
        if artist in newest:
            h = newest[artist]
            person, town = h.type == "Person", h["begin-area"]
            details = (h.name, h.area and h.area.name, h.gender if person else "NA", "author" if person else h.type, town and town.name)
        else:
            details = (known[0] if known else None, None, None, None, None)
        want[artist] = (*details, known)
    rows = artists.artist_directory(spark, folder).collect()
    got = {r.artist_id: (r.name, r.country, r.gender, r.type, r.city, r.names) for r in rows}
    assert got == want and len(rows) == len(want)


def test_country_diagram(spark, folder, tmp_path):
    t = Tables(spark, folder)
    country = {a: h.area and h.area.name for a, h in _newest_hits(t.search_responses.collect()).items()}
    weights = Counter()
    for e in base.global_edges(t).collect():
        ends = country.get(e.a), country.get(e.b)
        if None not in ends:
            weights[ends] += e.weight
            weights[ends[::-1]] += e.weight
    nodes = sorted({c for c, _ in weights}, key=lambda c: c.encode())
    matrix = [(1, i, [weights[a, b] for b in nodes]) for i, a in enumerate(nodes)]
    valid, _ = lay.validate_rows(spark.createDataFrame(matrix, "matrix_id long, i int, vector array<long>"))
    want = {(nodes[c.source_idx], nodes[c.target_idx]): c for c in lay.chords(valid).collect()}
    got = artists.country_chord_diagram(spark, folder, str(tmp_path)).collect()
    assert len(got) == len(want) > 0
    for row in got:
        chord = want[row.source_country, row.target_country]
        assert (row.chord_rank, row.weight) == (chord.chord_rank, weights[row.source_country, row.target_country])
        for angle in ("source_start", "source_end", "target_start", "target_end"):
            assert row[angle] == pytest.approx(chord[angle], abs=1e-9)
    arcs = {r.country: r.value for r in spark.read.parquet(f"{tmp_path}/arcs").collect()}
    assert arcs == {nodes[i]: sum(vector) for _, i, vector in matrix}


def _length(weights, place):
    n = len(weights)
    steps = [[min(abs(p - q), n - abs(p - q)) for q in place] for p in place]
    return sum((weights[i][j] + weights[j][i]) * steps[i][j] for i in range(n) for j in range(i + 1, n))


def _check_arrangement(weights, place, length, saved):
    n = len(weights)
    assert sorted(place) == list(range(n))
    assert saved == _length(weights, range(n)) and length == _length(weights, place) <= saved
    for i in range(n):
        for j in range(i):
            swapped = list(place)
            swapped[i], swapped[j] = place[j], place[i]
            assert _length(weights, swapped) >= length


def test_no_exchange_shortens_an_arrangement():
    rng = random.Random(4)
    for n in [*range(1, 12), 16]:
        weights = [[rng.choice([0, 0, 0, 1, 2, 30]) for _ in range(n)] for _ in range(n)]
        place, length, saved = arrangement.arrange(np.array(weights, dtype=np.int64))
        _check_arrangement(weights, [int(p) for p in place], length, saved)
