"""Selecting the current row of a key among repeated fetches.

Stored responses are appended: a seed may be searched again after a failure, a
catalogue fetched again later, and rows may be copied. The current row of a key is
the one with the greatest ordering tuple (time, then id). ``row_number() = 1``
over the key lets Spark insert a partial ``WindowGroupLimit`` before the shuffle,
so each map task forwards at most one row per key; a key that holds a large share
of all rows (a prolific owner fetched for many rosters) is reduced map-side.
Exact copies share the id, so they tie completely and one of them is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep one row per ``keys``: the greatest by ``order`` (all descending)."""
    order_cols = [F.col(c).desc() if isinstance(c, str) else c for c in order]
    window = Window.partitionBy(*keys).orderBy(*order_cols)
    return df.withColumn("_latest_rank", F.row_number().over(window)).filter("_latest_rank = 1").drop("_latest_rank")


def usable_searches(responses: DataFrame) -> DataFrame:
    """Search responses that answered: status 200 with a hit list (possibly empty)."""
    return responses.filter((F.col("status") == 200) & F.col("artists").isNotNull())


def current_searches(responses: DataFrame) -> DataFrame:
    """The current successful search of each seed (graph_id, seed_pos)."""
    return latest_per_key(usable_searches(responses), ["graph_id", "seed_pos"], ["fetched_at", "request_id"])


def current_catalogs(pages: DataFrame) -> DataFrame:
    """The current catalogue fetch of each (graph_id, owner_id)."""
    return latest_per_key(pages, ["graph_id", "owner_id"], ["fetched_at", "fetch_id"])


def current_catalogs_by_owner(pages: DataFrame) -> DataFrame:
    """The current catalogue fetch of each owner over all rosters."""
    return latest_per_key(pages, ["owner_id"], ["fetched_at", "fetch_id"])
