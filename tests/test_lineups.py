"""Recurring line-ups against all intersections of songs, in plain Python."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from builders import page, pages_df, release, track
from duetto.operators.lineups import recurring_lineups
from duetto.sources.tables import Tables


def _expected(pages):
    latest = {}
    for p in pages:
        for r in p.releases:
            key = (p.owner_id, r.id)
            latest[key] = max(latest.get(key, (p.fetched_at, p.fetch_id)), (p.fetched_at, p.fetch_id))
    songs = defaultdict(set)
    for p in pages:
        for r in p.releases:
            if latest[p.owner_id, r.id] == (p.fetched_at, p.fetch_id):
                for t in (t for m in r.media or [] for t in m.tracks or []):
                    song = (t.recording or {}).get("id")
                    if song is not None:
                        songs[song] |= {c.artist.id for c in t["artist-credit"] or [] if c.artist and c.artist.id is not None}
    songs = [frozenset(s) for s in songs.values() if len(s) > 2]
    groups, new = set(), set(songs)
    while new:
        groups |= new
        new = {g & s for g in new for s in set(songs) if len(g & s) > 2} - groups
    counts = {g: sum(g <= s for s in songs) for g in groups}
    return {tuple(sorted(g, key=str.encode)): n for g, n in counts.items() if n > 1}


def _check(pages):
    rows = recurring_lineups(pages).collect()
    got = {tuple(r.artists): r.n_songs for r in rows}
    assert got == _expected(pages.collect()) and len(got) == len(rows)
    return got


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stored_lineups(spark, data_root, name):
    _check(Tables(spark, os.path.join(data_root, name)).catalog_credit_path)


@pytest.mark.parametrize("everywhere", [[], ["e"], ["c", "e", "z"]])
def test_made_up_lineups(spark, everywhere):
    """Invented songs with many overlapping groups; some artists may be on all of them."""
    rng = random.Random(len(everywhere))
    pages = []
    for fetch in range(12):
        tracks = [
            track([*rng.sample("abcdfgh", rng.randint(0, 6)), None, *everywhere], {"id": f"song {rng.randint(1, 25)}"} if rng.random() < 0.9 else {})
            for _ in range(4)
        ]
        pages.append(page(fetch, 1, rng.choice("ab"), [release(f"r{rng.randint(1, 6)}", *tracks)], fetched=fetch // 2))
    assert _check(pages_df(spark, [*pages, pages[0]]))


def test_no_lineups_without_pages(spark):
    assert _check(pages_df(spark, [])) == {}
