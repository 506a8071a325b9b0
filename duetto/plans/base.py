"""Shared building blocks of the jobs: the node table and the edge tables of all rosters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duetto.operators import entities as ent
from duetto.operators import graph
from duetto.operators.catalog import collect_titles
from duetto.operators.current import current_catalogs, current_searches
from duetto.sources.tables import Tables

#: What decides the current fetch of a catalogue.
FETCH = ("fetched_at", "fetch_id")


def roster_entities(t: Tables) -> DataFrame:
    """Resolved, de-duplicated and indexed entities of every roster."""
    return ent.roster_entities(ent.best_match(ent.read_search_results(t.search_responses)))


def best_matches(t: Tables) -> DataFrame:
    return ent.best_match(ent.read_search_results(t.search_responses))


def roster_ids(t: Tables) -> DataFrame:
    """(graph_id, id) of every roster entity, read through the narrow id path."""
    current = current_searches(t.search_ids).filter(F.size("artists") > 0)
    hits = current.select("graph_id", F.get(F.col("artists"), 0)["id"].alias("id"))
    return hits.filter(F.col("id").isNotNull()).distinct()


def roster_directed(t: Tables, entities: DataFrame | None = None) -> DataFrame:
    ids = entities.select("graph_id", "id") if entities is not None else roster_ids(t)
    return graph.roster_directed(t.catalog_credit_path, ids)


def record_lists(t: Tables) -> DataFrame:
    """The record list of every current catalogue; only titles are shuffled to find the current fetch."""
    return current_catalogs(collect_titles(t.catalog_listing, carry=FETCH)).drop(*FETCH)


def roster_edges(t: Tables, entities: DataFrame | None = None) -> DataFrame:
    return graph.symmetrize(roster_directed(t, entities))


def global_edges(t: Tables) -> DataFrame:
    return graph.symmetrize(graph.global_directed(t.catalog_credit_path), keys=())
