"""Viewer sessions and visiting order against a brute-force sweep per viewer."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from builders import T0
from duetto import schemas
from duetto.operators import explore

GAP = dt.timedelta(minutes=30)


def _us(value):
    """Datetimes as epoch microseconds; naive ones are local times, as Spark returns them."""
    if isinstance(value, dt.datetime):
        return int(value.replace(microsecond=0).timestamp()) * 1_000_000 + value.microsecond
    return value


def brute_force(rows):
    """Sort each viewer's distinct events and cut where the gap exceeds 30 minutes."""
    seen, by_viewer = set(), {}
    for r in rows:
        if r[0] not in seen:
            seen.add(r[0])
            by_viewer.setdefault(r[1], []).append(r)
    out = set()
    for viewer, events in by_viewer.items():
        events.sort(key=lambda r: (r[6], r[0]))
        start, step, prev = None, 0, None
        for r in events:
            if prev is None or r[6] - prev > GAP:
                start, step = r[6], 0
            step += 1
            prev = r[6]
            out.add(tuple(map(_us, (viewer, start, step, r[0], r[6], r[2], r[3], r[4], r[5]))))
    return out


def event(event_id, viewer, minutes, graph_id=1, kind="group", source=0, target=None):
    when = T0 + dt.timedelta(minutes=minutes)
    return (event_id, viewer, graph_id, kind, source, target, when, when)


def run(spark, rows, bucket_seconds):
    df = spark.createDataFrame(rows, schemas.HOVER_EVENTS)
    return {tuple(map(_us, r)) for r in explore.viewer_paths(df, bucket_seconds=bucket_seconds).collect()}


def test_hand_built_edges(spark):
    rows = [
        event(1, "a", 0),
        event(1, "a", 0),  # an exact copy counts once
        event(2, "a", 30),  # exactly 30 minutes later: same session
        event(3, "a", 60.0001),  # just over 30 minutes: a new session
        event(5, "a", 61, kind="chord", source=2, target=3),
        event(4, "a", 61),  # same time as event 5: ordered by event id
        event(6, "a", 600),  # several empty buckets later
        event(7, "b", 5),
        event(8, "b", 5),
    ]
    want = brute_force(rows)
    assert run(spark, rows, 3600) == want
    assert run(spark, rows, 60) == want
    steps = {r[3]: (r[1], r[2]) for r in want}
    assert steps[2] == (_us(T0), 2)
    assert steps[4] == (_us(T0 + dt.timedelta(minutes=60.0001)), 2)
    assert steps[5] == (_us(T0 + dt.timedelta(minutes=60.0001)), 3)


@pytest.mark.parametrize("bucket_seconds", [300, 3600, 86400])
def test_random_events_match_brute_force(spark, bucket_seconds):
    rng = random.Random(bucket_seconds)
    rows, minutes = [], {}
    for event_id in range(600):
        viewer = "busy" if rng.random() < 0.4 else f"v{rng.randrange(8)}"
        minutes[viewer] = minutes.get(viewer, 0) + rng.choice([0, 1, 5, 29, 30, 31, 45, 200])
        rows.append(event(event_id, viewer, minutes[viewer], graph_id=rng.randrange(3), source=rng.randrange(5)))
    rows += rng.sample(rows, 40)
    rng.shuffle(rows)
    assert run(spark, rows, bucket_seconds) == brute_force(rows)
