"""Jobs that look after rosters: names, namesakes, new links, missing pages, songs and suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duetto.operators import name_search, rosters
from duetto.plans import base
from duetto.sources.tables import Tables


def offline_name_search(spark: SparkSession, folder: str) -> DataFrame:
    """The stored artist that each seed's name means, despite typos, accents and spacing."""
    t = Tables(spark, folder)
    return name_search.search_names(t.roster_seeds, t.search_responses)


def new_collaborations(spark: SparkSession, folder: str) -> DataFrame:
    """What each repeated fetch of a catalogue added to the links of its roster."""
    t = Tables(spark, folder)
    return rosters.added_collaborations(t.catalog_credit_path, base.roster_ids(t))


def plan_catalogue_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue pages to request so that every roster artist's whole catalogue is stored."""
    t = Tables(spark, folder)
    return rosters.missing_pages(t.catalog_listing, base.roster_ids(t))


def homonym_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Seeds that resolved to a namesake, with the hit that the roster's other artists worked with."""
    t = Tables(spark, folder)
    return rosters.namesake_corrections(t.search_responses, t.catalog_credit_path)


def shared_songs(spark: SparkSession, folder: str) -> DataFrame:
    """The songs behind every link of every roster."""
    t = Tables(spark, folder)
    return rosters.shared_songs(t.catalog_named_credits, base.roster_ids(t))


def suggest_roster_members(spark: SparkSession, folder: str) -> DataFrame:
    """Ten artists for each roster who worked with most of its members."""
    t = Tables(spark, folder)
    return rosters.suggested_members(t.catalog_named_credits, base.roster_ids(t))


def whole_catalogue_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Every roster's collaborations over whole catalogues instead of first pages."""
    t = Tables(spark, folder)
    return rosters.whole_catalogue_edges(t.catalog_credit_path, base.roster_ids(t))
