"""Jobs over the collaboration graphs of all rosters and of the whole catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duetto.operators import graph, history
from duetto.plans import base
from duetto.sources.tables import Tables


def count_collaborations(spark: SparkSession, folder: str) -> DataFrame:
    """Directed distinct-title counts between the entities of each roster."""
    return base.roster_directed(Tables(spark, folder))


def collaboration_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The weighted undirected collaboration graph of every roster."""
    return base.roster_edges(Tables(spark, folder))


def densify(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    entities = base.roster_entities(t)
    return graph.densify(base.roster_directed(t, entities), entities)


def adjacency_vectors(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    entities = base.roster_entities(t)
    return graph.adjacency_vectors(base.roster_edges(t, entities), entities)


def pair_key(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    entities = base.roster_entities(t)
    return graph.label_pairs(base.roster_edges(t, entities), entities)


def asymmetric_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return graph.asymmetric_pairs(base.roster_directed(Tables(spark, folder)))


def graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    entities = base.roster_entities(t)
    fetched = t.catalog_pages.select("graph_id", "owner_id")
    return graph.graph_summary(entities, fetched, base.roster_edges(t, entities))


def global_collaboration_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The whole catalogue's graph: every credited artist, keyed by artist id."""
    return base.global_edges(Tables(spark, folder))


def top_collaborators(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    t = Tables(spark, folder)
    entities = base.roster_entities(t)
    return graph.top_collaborators(base.roster_edges(t, entities), entities, k)


def strongest_pairs(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return graph.strongest_pairs(base.roster_edges(Tables(spark, folder)), k)


def isolated_entities(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    entities = base.roster_entities(t)
    pages = t.catalog_pages.select("graph_id", "owner_id")
    return graph.isolated_entities(entities, base.roster_edges(t, entities), pages)


def entity_roster_memberships(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    entities = base.roster_entities(t)
    return graph.entity_roster_memberships(entities, base.roster_edges(t, entities))


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    entities = base.roster_entities(t)
    return graph.degree_distribution(entities, base.roster_edges(t, entities))


def triangle_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    entities = base.roster_entities(t)
    return graph.triangle_counts(entities, base.roster_edges(t, entities))


def collaborations_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Directed distinct-title counts between roster entities, split by release year."""
    from duetto import schemas

    t = Tables(spark, folder)
    pages = t.read("catalog_pages", schemas.CATALOG_PAGES_DATED_CREDIT_PATH)
    return graph.roster_directed_by_year(pages, base.roster_ids(t))


def edge_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every weight that a roster's link ever had, with the period in which it held."""
    t = Tables(spark, folder)
    return history.edge_history(t.search_ids, t.catalog_credit_path)
