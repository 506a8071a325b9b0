"""Jobs over stored catalogue pages: listings, caps, credits and per-catalogue facts.

Each job takes the session and the folder of input tables and returns a lazy
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duetto.operators import catalog as cat
from duetto.operators.current import current_catalogs
from duetto.plans import base
from duetto.sources.tables import Tables


def _current_releases(t: Tables) -> DataFrame:
    return cat.explode_releases(current_catalogs(t.catalog_listing))


def read_releases(spark: SparkSession, folder: str) -> DataFrame:
    """One row per release of every current catalogue, in the service's order."""
    return _current_releases(Tables(spark, folder)).drop("media")


def cap_releases(spark: SparkSession, folder: str, limit: int | None = cat.PAGE_SIZE) -> DataFrame:
    """The releases of each current catalogue within the first page."""
    return cat.cap_releases(_current_releases(Tables(spark, folder)), limit).drop("media", "n_media")


def attach_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Each roster entity joined to the releases of its current catalogue for that roster."""
    t = Tables(spark, folder)
    releases = cat.cap_releases(cat.explode_releases(current_catalogs(t.catalog_listing)))
    return cat.attach_catalog(base.roster_entities(t), releases)


def _credits(t: Tables) -> DataFrame:
    return cat.current_credits(t.catalog_credit_path)


def flatten_credits(spark: SparkSession, folder: str) -> DataFrame:
    """One row per track credit of every current catalogue's first page."""
    return _credits(Tables(spark, folder))


def require_recording(spark: SparkSession, folder: str) -> DataFrame:
    return cat.require_recording(_credits(Tables(spark, folder)))


def drop_self_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return cat.drop_self_pairs(cat.require_recording(_credits(Tables(spark, folder))))


def restrict_to_roster(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    credits = cat.drop_self_pairs(cat.require_recording(_credits(t)))
    return cat.restrict_to_roster(credits, base.roster_entities(t))


def collect_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The record list of every current catalogue."""
    return base.record_lists(Tables(spark, folder))


def count_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Releases and distinct titles of every current catalogue, counted inside each page row."""
    counts = cat.count_releases(Tables(spark, folder).catalog_listing, carry=base.FETCH)
    return current_catalogs(counts).drop(*base.FETCH)


def capped_catalogues(spark: SparkSession, folder: str) -> DataFrame:
    """Current catalogues of which the service has more releases than their page lists."""
    counts = cat.listed_releases(Tables(spark, folder).catalog_listing, carry=base.FETCH)
    return cat.capped_catalogues(current_catalogs(counts).drop(*base.FETCH))


def title_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    releases = cat.cap_releases(_current_releases(Tables(spark, folder)))
    return cat.title_case_variants(releases)
