"""Drawn chord diagrams: positions, colours, order, and files that parse as SVG."""

from __future__ import annotations

import json
import math
import os
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from builders import at, write_tables
from duetto import schemas
from duetto.plans.diagrams import render_chord_diagrams

SVG = "{http://www.w3.org/2000/svg}"
COLOURS = ["#301E1E", "#083E77", "#342350", "#567235", "#8B161C", "#DF7C00"]


def _segments(weights, padding=0.15):
    """The angles of every cell's segment, walked node by node and cell by cell."""
    n, total = len(weights), sum(map(sum, weights))
    per_unit = (2 * math.pi - n * padding) / total if total else 0
    found, angle = {}, 0.0
    for i in range(n):
        for j in [*range(i - 1, -1, -1), *range(n - 1, i - 1, -1)]:
            found[i, j] = (angle, angle := angle + weights[i][j] * per_unit)
        angle += padding
    return found


def _expected(weights):
    """{(source, target): (rank, gradient, colours, x1, y1, x2, y2)} of one graph."""
    n, segments = len(weights), _segments(weights)
    pairs = [(i, j) for i in range(n) for j in range(i, n) if weights[i][j] or weights[j][i]]
    pairs.sort(key=lambda p: (-(weights[p[0]][p[1]] + weights[p[1]][p[0]]), p))
    chords = {}
    for rank, (i, j) in enumerate(pairs, 1):
        s, t = (j, i) if weights[i][j] < weights[j][i] else (i, j)
        middles = [sum(segments[cell]) / 2 - math.pi / 2 for cell in ((s, t), (t, s))]
        points = [x for m in middles for x in (350 + 208 * math.cos(m), 415 + 208 * math.sin(m))]
        chords[s, t] = (rank, f"linkGrad-{s}-{t}", COLOURS[s % 6], COLOURS[t % 6], *points)
    return chords


@pytest.fixture(scope="module")
def graphs():
    """Made-up graphs: markup in names, one-sided links, self-loops, no weight, one node, too many nodes."""
    ring = [[1 if abs(i - j) in (1, 40) else 0 for j in range(41)] for i in range(41)]
    return {
        1: ([[0, 3, 1], [3, 0, 0], [0, 0, 4]], ["Ébano & <co>", None, 'say "hi"\x07 🎵']),
        2: ([[0, 0], [0, 0]], ["a", "b"]),
        3: ([[5]], ["alone"]),
        4: (ring, [str(i) for i in range(41)]),
        5: ([[1] * 42] * 42, ["x"] * 42),
    }


@pytest.fixture(scope="module")
def folder(spark, graphs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = []
    for graph_id, (weights, names) in graphs.items():
        artists = [{"id": n, "name": n, "colaborations": w} for n, w in zip(names, weights, strict=True)]
        rows.append((graph_id, graph_id, at(0), "f.json", json.dumps({"artists": artists})))
    write_tables(spark, path, network_documents=spark.createDataFrame(rows, schemas.NETWORK_DOCUMENTS))
    return path


def _close(row, want):
    return row[:4] == want[:4] and all(math.isclose(a, b, abs_tol=1e-6) for a, b in zip(row[4:], want[4:], strict=True))


def test_chords_lie_where_the_page_draws_them(spark, folder, graphs, tmp_path):
    got = {}
    for r in render_chord_diagrams(spark, folder, str(tmp_path)).collect():
        got.setdefault(r.graph_id, {})[r.source_idx, r.target_idx] = (r.chord_rank, *r[4:])
    for graph_id in (1, 3, 4):
        want = _expected(graphs[graph_id][0])
        assert got[graph_id].keys() == want.keys() and all(_close(got[graph_id][k], want[k]) for k in want)
    assert got.keys() == {1, 3, 4}
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()] == [(5, 42, "gaps_fill_the_circle")]


def test_every_graph_has_a_drawing_of_its_own(spark, folder, graphs, tmp_path):
    render_chord_diagrams(spark, folder, str(tmp_path))
    assert sorted(os.listdir(tmp_path / "diagrams")) == ["1.svg", "2.svg", "3.svg", "4.svg"]
    for graph_id in (1, 2, 3, 4):
        weights, names = graphs[graph_id]
        root = ET.parse(tmp_path / "diagrams" / f"{graph_id}.svg").getroot()
        assert [t.text or "" for t in root.iter(f"{SVG}text")] == [(n or "").replace("\x07", "") for n in names]
        chords = [p.get("fill") for p in root.iter(f"{SVG}path") if p.get("class") == "chord"]
        want = sorted(_expected(weights).values())
        assert chords == [f"url(#{gradient})" for _, gradient, *_ in want]
        assert {g.get("id") for g in root.iter(f"{SVG}linearGradient")} == {gradient for _, gradient, *_ in want}


def test_callers_choose_the_order_of_chords(spark, folder, tmp_path):
    for name, order in (("asc", "asc"), ("index", None), ("own", F.col("target_value").desc())):
        found = render_chord_diagrams(spark, folder, str(tmp_path / name), order).filter("graph_id = 1").orderBy("chord_rank")
        order = [(r.source_idx, r.target_idx) for r in found.collect()]
        assert order == {"asc": [(0, 2), (0, 1), (2, 2)], "index": [(0, 1), (0, 2), (2, 2)], "own": [(2, 2), (0, 1), (0, 2)]}[name]
