"""The chord page's lookups and layouts on one made-up graph of three artists, with the values they must give."""

from __future__ import annotations

import json

import pytest
from builders import at, write_tables

from duetto import schemas
from duetto.plans import layout

WEIGHTS = [[0, 4, 0], [2, 0, 1], [0, 3, 0]]


def _body(weights, names="ABC"):
    """An invented profile document."""
    artists = [
        {"id": f"id-{n}", "name": n, "country": "Land", "gender": "female", "type": "author", "city": None,
         "colaborations": row, "record_list": ["One", "Two"], "number_releases": 2}
        for n, row in zip(names, weights)
    ]
    return json.dumps({"artists": artists})


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("page"))
    documents = [
        (1, 7, at(0), "old.json", _body([[0, 9], [9, 0]], "XY")),
        (2, 7, at(5), "new.json", _body(WEIGHTS)),
        (3, 7, at(9), "cut.json", _body(WEIGHTS)[:40]),
        (4, 8, at(1), "ragged.json", _body([[0, 1], [1]])),
    ]
    hovers = [
        (1, "v", 7, "group", 1, None, at(1), at(1)),
        (1, "v", 7, "group", 1, None, at(1), at(1)),
        (2, "v", 7, "chord", 0, 1, at(2), at(2)),
        (3, "w", 7, "group", 5, None, at(3), at(3)),
        (4, "w", 7, "chord", 2, 9, at(4), at(4)),
        (5, "w", 9, "group", 0, None, at(5), at(5)),
    ]
    matrices = [(1, i, row) for i, row in enumerate(WEIGHTS)] + [(2, 0, [0, 1]), (2, 1, [1])]
    write_tables(
        spark,
        path,
        network_documents=spark.createDataFrame(documents, schemas.NETWORK_DOCUMENTS),
        hover_events=spark.createDataFrame(hovers, schemas.HOVER_EVENTS),
        weight_matrices=spark.createDataFrame(matrices, schemas.WEIGHT_MATRICES),
    )
    return path


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_node_and_edge_details(spark, folder):
    nodes = layout.describe_nodes(spark, folder)
    assert _rows(nodes, "graph_id", "idx", "name", "number_releases", "value") == [(7, 0, "A", 2, 4), (7, 1, "B", 2, 3), (7, 2, "C", 2, 3)]
    edges = layout.describe_edges(spark, folder)
    assert _rows(edges, "source_idx", "target_idx", "source_name", "target_name", "source_value") == [(0, 1, "A", "B", 4), (2, 1, "C", "B", 3)]


def test_chords_of_hovered_nodes(spark, folder):
    """Only node 1 was hovered and exists; both chords touch it, the heavier one first."""
    lit = layout.incident_edges(spark, folder)
    assert _rows(lit, "graph_id", "focus_idx", "source_idx", "target_idx", "chord_rank") == [(7, 1, 0, 1, 1), (7, 1, 2, 1, 2)]


def test_tooltips_skip_copies_and_unknown_nodes(spark, folder):
    tips = layout.hover_tooltips(spark, folder)
    found = _rows(tips, "event_id", "kind", "name", "other_name", "weight", "country", "number_releases")
    assert found == [(1, "group", "B", None, None, "Land", 2), (2, "chord", "A", "B", 4, None, None)]


def test_ingested_documents(spark, folder, tmp_path):
    profiles = layout.ingest_network_documents(spark, folder, str(tmp_path))
    assert _rows(profiles, "graph_id", "doc_id", "idx", "id", "colaborations") == [
        (7, 2, i, f"id-{n}", row) for i, (n, row) in enumerate(zip("ABC", WEIGHTS))
    ]
    assert _rows(spark.read.parquet(f"{tmp_path}/quarantine"), "doc_id", "reason") == [(3, "unparsable"), (4, "ragged_weights")]
    assert _rows(layout.saved_profiles(spark, folder), "idx", "name") == [(0, "A"), (1, "B"), (2, "C")]


@pytest.mark.parametrize("job, arcs", [("chord_layout_from_documents", "nodes"), ("chord_layout_from_matrices", "groups")])
def test_written_layouts(spark, folder, tmp_path, job, arcs):
    getattr(layout, job)(spark, folder, str(tmp_path))
    chords = spark.read.parquet(f"{tmp_path}/chords")
    assert _rows(chords, "source_idx", "target_idx", "source_value", "target_value", "chord_rank") == [(0, 1, 4, 2, 1), (2, 1, 3, 1, 2)]
    nodes = spark.read.parquet(f"{tmp_path}/{arcs}").orderBy("start_angle").collect()
    assert [n["value"] for n in nodes] == [4, 3, 3] and nodes[0].start_angle == 0
    spans = [n.end_angle - n.start_angle for n in nodes]
    assert spans[0] / spans[1] == pytest.approx(4 / 3) and spans[1] == pytest.approx(spans[2])
    if arcs == "groups":
        assert [r.matrix_id for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()] == [2]
