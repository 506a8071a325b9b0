"""Jobs that resolve roster seeds to entities and report on the resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duetto.operators import entities as ent
from duetto.plans import base
from duetto.sources.tables import Tables


def read_search_results(spark: SparkSession, folder: str) -> DataFrame:
    return ent.read_search_results(Tables(spark, folder).search_responses)


def best_match(spark: SparkSession, folder: str) -> DataFrame:
    return base.best_matches(Tables(spark, folder))


def project_entity(spark: SparkSession, folder: str) -> DataFrame:
    return ent.project_entity(base.best_matches(Tables(spark, folder)))


def normalize_kind(spark: SparkSession, folder: str) -> DataFrame:
    return ent.normalize_kind(ent.project_entity(base.best_matches(Tables(spark, folder))))


def index_roster(spark: SparkSession, folder: str) -> DataFrame:
    return ent.index_roster(base.best_matches(Tables(spark, folder)))


def roster_entities(spark: SparkSession, folder: str) -> DataFrame:
    return base.roster_entities(Tables(spark, folder))


def unresolved_seeds(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ent.unresolved_seeds(t.roster_seeds, t.search_responses)


def duplicate_resolutions(spark: SparkSession, folder: str) -> DataFrame:
    return ent.duplicate_resolutions(base.best_matches(Tables(spark, folder)))


def seed_hit_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ent.seed_hit_mismatches(t.roster_seeds, base.best_matches(t))


def recode_labels(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ent.recode_labels(base.roster_entities(t), t.label_maps)
