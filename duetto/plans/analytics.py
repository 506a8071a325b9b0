"""Jobs that analyse the collaboration graphs: structure, centrality and communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duetto.operators import algorithms as algo
from duetto.operators.communities import modularity_communities
from duetto.plans import base
from duetto.sources.tables import Tables


def collaboration_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of artists in the whole catalogue's collaboration graph."""
    return algo.connected_components(base.global_edges(Tables(spark, folder)))


def separation_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Hops from the most fetched owner to every artist it reaches."""
    t = Tables(spark, folder)
    source = algo.most_fetched_owner(t.catalog_pages.select("owner_id"))
    if source is None:
        return spark.createDataFrame([], "artist_id string, hops int")
    return algo.hop_distances(base.global_edges(t), source)


def roster_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    entities = base.roster_entities(t)
    return algo.roster_pagerank(entities, base.roster_edges(t, entities))


def k_core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    entities = base.roster_entities(t)
    return algo.core_numbers(entities, base.roster_edges(t, entities))


def community_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Communities of closely collaborating artists in the whole catalogue graph, by modularity."""
    return modularity_communities(base.global_edges(Tables(spark, folder)))
