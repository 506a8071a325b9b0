"""Chord layout on hand-made matrices with values derived from the layout formulas."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from duetto.operators import layout as lay

SIX = [
    [0, 1, 1, 4, 3, 0],
    [1, 0, 0, 1, 1, 2],
    [1, 0, 0, 2, 1, 1],
    [4, 1, 2, 0, 15, 1],
    [3, 1, 1, 15, 0, 0],
    [0, 2, 1, 1, 0, 0],
]

ASYM = [[2, 1, 0, 0], [3, 0, 3, 0], [4, 3, 0, 0], [0, 0, 0, 0]]


def rows(spark, matrices: dict[int, list[list[int | None]]]):
    data = [(mid, i, row) for mid, m in matrices.items() for i, row in enumerate(m)]
    return spark.createDataFrame(data, "matrix_id bigint, i int, vector array<bigint>")


def test_six_node_groups_and_chords(spark):
    valid, quarantine = lay.validate_rows(rows(spark, {1: SIX}))
    assert quarantine.count() == 0
    groups = {r.i: r for r in lay.group_intervals(valid, padding=0.15).collect()}
    k = (2 * math.pi - 0.15 * 6) / 66
    assert groups[0].k == pytest.approx(k)
    expected = [(0.000000, 0.734071), (0.884071, 1.291888), (1.441888, 1.849705), (1.999705, 3.875663), (4.025663, 5.656932), (5.806932, 6.133185)]
    for i, (start, end) in enumerate(expected):
        assert groups[i].start_angle == pytest.approx(start, abs=1e-6)
        assert groups[i].end_angle == pytest.approx(end, abs=1e-6)
    chords = sorted(lay.chords(valid, padding=0.15).collect(), key=lambda r: r.chord_rank)
    order = [f"{c.source_idx}-{c.target_idx}:{c.source_value}" for c in chords]
    assert order == "3-4:15 0-3:4 0-4:3 1-5:2 2-3:2 0-1:1 0-2:1 1-3:1 1-4:1 2-4:1 2-5:1 3-5:1".split()
    top = chords[0]
    assert (top.source_start, top.source_end) == pytest.approx((2.652212, 3.875663), abs=1e-6)
    assert (top.target_start, top.target_end) == pytest.approx((4.025663, 5.249115), abs=1e-6)
    second = chords[1]
    assert (second.source_start, second.source_end) == pytest.approx((0.244690, 0.570944), abs=1e-6)
    assert (second.target_start, second.target_end) == pytest.approx((2.244395, 2.570649), abs=1e-6)


def test_asymmetric_matrix_orientation_and_ranks(spark):
    valid, _ = lay.validate_rows(rows(spark, {7: ASYM}))
    k = math.pi / 8
    chords = sorted(lay.chords(valid, padding=0.0).collect(), key=lambda r: r.chord_rank)
    got = [(c.source_idx, c.target_idx, c.source_value, c.target_value, c.mean_value) for c in chords]
    assert got == [(1, 2, 3, 3, 3.0), (0, 0, 2, 2, 2.0), (1, 0, 3, 1, 2.0), (2, 0, 4, 0, 2.0)]
    spans = [((c.source_start / k, c.source_end / k), (c.target_start / k, c.target_end / k)) for c in chords]
    expected = [((6, 9), (9, 12)), ((1, 3), (1, 3)), ((3, 6), (0, 1)), ((12, 16), (0, 0))]
    for (s, t), (es, et) in zip(spans, expected):
        assert s == pytest.approx(es) and t == pytest.approx(et)
    groups = {r.i: (r.start_angle / k, r.end_angle / k) for r in lay.group_intervals(valid, padding=0.0).collect()}
    assert groups == {0: pytest.approx((0, 3)), 1: pytest.approx((3, 9)), 2: pytest.approx((9, 16)), 3: pytest.approx((16, 16))}


def test_zero_matrix_has_null_angles_and_no_chords(spark):
    valid, _ = lay.validate_rows(rows(spark, {3: [[0, 0], [0, 0]]}))
    assert lay.chords(valid).count() == 0
    assert all(r.start_angle is None and r.end_angle is None for r in lay.group_intervals(valid).collect())


def test_invalid_matrices_are_quarantined(spark):
    data = [
        (10, 0, [0, 1]), (10, 1, [1, 0]), (10, 1, [1, 0]),  # an exact repeated row: still valid
        (11, 0, [0, 1]), (11, 2, [1, 0]),  # row 1 missing
        (12, 0, [0, 1]), (12, 1, [1]),  # ragged row
        (13, 0, [0, None]), (13, 1, [1, 0]),  # null element
        (14, 0, [0, -1]), (14, 1, [1, 0]),  # negative element
        (15, 0, [0, 1]), (15, 0, [0, 2]),  # two different rows with one index
    ]
    df = spark.createDataFrame(data, "matrix_id bigint, i int, vector array<bigint>")
    valid, quarantine = lay.validate_rows(df)
    reasons = {r.matrix_id: r.reason for r in quarantine.collect()}
    assert reasons == {
        11: "missing_row",
        12: "ragged_row",
        13: "null_element",
        14: "negative_element",
        15: "repeated_row_index",
    }
    assert {r.matrix_id for r in valid.collect()} == {10}
    assert valid.count() == 2


def test_neighbor_order_is_a_permutation_with_self_last(spark):
    valid, _ = lay.validate_rows(rows(spark, {1: SIX}))
    cells = lay.neighbor_order(valid).collect()
    by_row: dict[int, dict[int, int]] = {}
    for c in cells:
        by_row.setdefault(c.i, {})[c.pos] = c.j
    for i, order in by_row.items():
        assert sorted(order) == list(range(6))
        assert order[5] == i
        assert [order[p] for p in range(6)] == [(i - 1 - p) % 6 for p in range(6)]


def test_segments_tile_their_group(spark):
    valid, _ = lay.validate_rows(rows(spark, {1: SIX, 7: ASYM}))
    groups = {(r.matrix_id, r.i): r for r in lay.group_intervals(valid).collect()}
    segs: dict[tuple[int, int], list] = {}
    for s in lay.segment_intervals(valid).collect():
        segs.setdefault((s.matrix_id, s.i), []).append(s)
    for key, parts in segs.items():
        width = sum(p.end_angle - p.start_angle for p in parts)
        g = groups[key]
        assert width == pytest.approx(g.end_angle - g.start_angle)
        assert min(p.start_angle for p in parts) >= g.start_angle - 1e-12


def test_padding_without_room_for_arcs_is_an_error(spark):
    n = 42
    valid, _ = lay.validate_rows(rows(spark, {1: [[int(i != j) for j in range(n)] for i in range(n)]}))
    with pytest.raises(PySparkException, match="below 2 pi"):
        lay.group_intervals(valid, padding=0.15).collect()


def test_chords_follow_a_given_order(spark):
    valid, _ = lay.validate_rows(rows(spark, {1: SIX}))
    ranked = sorted(lay.chords(valid, order=F.col("hi").desc()).collect(), key=lambda r: r.chord_rank)
    highest = [max(r.source_idx, r.target_idx) for r in ranked]
    assert highest == sorted(highest, reverse=True)
    with pytest.raises(ValueError, match="unknown chord order"):
        lay.chords(valid, order="largest")
