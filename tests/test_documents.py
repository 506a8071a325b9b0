"""Saved profile documents: parsing, quarantine, current document, and the JSON round trip."""

from __future__ import annotations

import glob
import json
import os

from builders import at
from compare import spark_rows
from duetto import schemas
from duetto.plans import network
from duetto.sources.json_io import read_document_files
from duetto.sources.tables import Tables


def _doc(weights, names=None):
    names = names or [f"n{i}" for i in range(len(weights))]
    return {"artists": [{"id": f"id{i}", "name": names[i], "colaborations": w} for i, w in enumerate(weights)]}


def test_documents_round_trip(spark, sf0001, tmp_path):
    out = str(tmp_path / "docs")
    written = network.build_network_documents(spark, sf0001, out)
    expected = network.network_profiles(Tables(spark, sf0001))
    assert spark_rows(written) == spark_rows(expected)
    files = glob.glob(os.path.join(out, "documents", "*", "graph_id=*", "*.json"))
    texts = [open(p, encoding="utf-8").read() for p in files]
    assert len(texts) == expected.select("graph_id").distinct().count()
    if any(r.city is None or r.gender is None for r in expected.collect()):
        assert ":null" in "".join(texts).replace(" ", "")
    assert "\\u00" not in "".join(texts)
    for text in texts:
        doc = json.loads(text)
        assert list(doc) == ["artists"]
        n = len(doc["artists"])
        assert all(len(p["colaborations"]) == n for p in doc["artists"])
    again = network.build_network_documents(spark, sf0001, out)
    assert spark_rows(network.current_documents(spark, out)) == spark_rows(again)


def test_pretty_printed_files_stay_separate_documents(spark, tmp_path):
    for name, indent in (("a", 4), ("b", "\t"), ("c", None)):
        (tmp_path / f"{name}.json").write_text(json.dumps(_doc([[0, 3], [3, 0]], [name, "Ñu"]), indent=indent))
    rows = read_document_files(spark, str(tmp_path)).collect()
    got = {(os.path.basename(r.file), r.idx): (r.name, r.colaborations) for r in rows}
    assert got == {(f"{n}.json", i): (x, w) for n in "abc" for i, x, w in ((0, n, [0, 3]), (1, "Ñu", [3, 0]))}


def test_document_weights_are_symmetric(spark, sf0001):
    rows = network.network_profiles(Tables(spark, sf0001)).collect()
    by_graph: dict[int, dict[int, list[int]]] = {}
    for r in rows:
        by_graph.setdefault(r.graph_id, {})[r.idx] = r.colaborations
        assert r.number_releases == len(r.record_list)
    for m in by_graph.values():
        for i, row in m.items():
            assert row[i] == 0
            assert all(row[j] == m[j][i] for j in range(len(row)))


def test_written_documents_equal_assembled_ones(spark, sf001, tmp_path):
    assembled = network.roster_documents(spark, sf001)
    written = network.write_documents(spark, sf001, str(tmp_path / "docs"))
    assert spark_rows(written) == spark_rows(assembled)
    profiles = {(r.graph_id, r.idx): r for r in network.roster_profiles(spark, sf001).collect()}
    nested = {}
    for doc in assembled.collect():
        for idx, p in enumerate(doc.artists):
            nested[(doc.graph_id, idx)] = p
    assert nested.keys() == profiles.keys()
    for key, p in nested.items():
        flat = profiles[key].asDict()
        assert all(p[f] == flat[f] for f in schemas.PROFILE.fieldNames())
