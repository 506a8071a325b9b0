"""Name search against edit distances of all pairs."""

from __future__ import annotations

import os
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from builders import at, hit, response, responses_df
from duetto import schemas
from duetto.operators import name_search
from duetto.plans import rosters


def _plain(name):
    letters = unicodedata.normalize("NFD", name.casefold())
    return " ".join("".join(c for c in letters if not unicodedata.category(c).startswith("M")).split())


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _nearest(seeds, artists):
    """{seed: (id, name, distance)} by comparing every seed with every artist."""
    plain = [(_plain(name), artist_id, name) for artist_id, name in artists]
    found = {}
    for key, name in seeds.items():
        own = _plain(name)
        near = [(_distance(own, other), i, n) for other, i, n in plain if abs(len(own) - len(other)) <= 2]
        best = min((x for x in near if x[0] <= 2), default=None)
        if best:
            found[key] = (best[1], best[2], best[0])
    return found


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_seeds_of_stored_tables(spark, data_root, name):
    folder = os.path.join(data_root, name)
    seeds = {(r.graph_id, r.seed_pos): r.seed_name for r in spark.read.parquet(f"{folder}/roster_seeds.parquet").collect()}
    hits = spark.read.parquet(f"{folder}/search_responses.parquet").select(F.explode("artists").alias("h"))
    artists = {(r.id, r.name) for r in hits.select("h.id", "h.name").collect() if r.id is not None and r.name is not None}
    got = {(r.graph_id, r.seed_pos): (r.artist_id, r.name, r.distance) for r in rosters.offline_name_search(spark, folder).collect()}
    assert got == _nearest(seeds, artists)
    assert len(got) > len(seeds) / 2


def test_misspelt_names_of_every_length(spark):
    """Made-up names of 0 to 80 characters with up to three edits, around the length where the method changes."""
    rng = random.Random(8)
    letters = "abcdeé ß日"
    names = ["".join(rng.choices(letters, k=rng.choice([0, 1, 2, 3, 8, 15, 30, 31, 32, 33, 34, 35, 80]))) for _ in range(300)]
    seeds = {}
    for i, name in enumerate(names * 2):
        typed = list(name)
        for _ in range(rng.randrange(4)):
            place = rng.randrange(len(typed) + 1)
            typed[place : place + rng.randrange(2)] = rng.choice(["", "x", "É"])
        seeds[(1, i)] = "".join(typed)
    hits = [hit(f"id{rng.randrange(250)}", name or " ") for name in names]
    responses = responses_df(spark, [response(1, 1, 0, [*hits, hit(None, "nobody")]), response(2, 1, 1, None, status=503)])
    rows = spark.createDataFrame([(g, p, n, at(0)) for (g, p), n in seeds.items()], schemas.ROSTER_SEEDS)
    found = name_search.search_names(rows.union(rows), responses).collect()
    got = {(r.graph_id, r.seed_pos): (r.artist_id, r.name, r.distance) for r in found}
    assert len(found) == len(got)
    assert got == _nearest(seeds, {(h[0], h[1]) for h in hits})
