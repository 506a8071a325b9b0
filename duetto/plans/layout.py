"""Jobs that lay out stored weight matrices and saved documents as chord diagrams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duetto.operators import explore
from duetto.operators import layout as lay
from duetto.session import work_folder
from duetto.sources.documents import current_profiles, parse_documents, profile_rows
from duetto.sources.tables import Tables


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    valid, _ = lay.validate_rows(Tables(spark, folder).weight_matrices)
    return valid


def matrix_to_cells(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The nonzero cells of every valid matrix; invalid ones are written to ``quarantine`` under ``output``."""
    valid, quarantine = lay.validate_rows(Tables(spark, folder).weight_matrices)
    quarantine.write.parquet(f"{output or work_folder(spark, 'matrix-cells')}/quarantine")
    return lay.nonzero_cells(valid)


def node_strength(spark: SparkSession, folder: str) -> DataFrame:
    return lay.node_strength(_valid(spark, folder))


def graph_scale(spark: SparkSession, folder: str) -> DataFrame:
    return lay.graph_scale(_valid(spark, folder))


def neighbor_order(spark: SparkSession, folder: str) -> DataFrame:
    return lay.neighbor_order(_valid(spark, folder))


def group_intervals(spark: SparkSession, folder: str) -> DataFrame:
    groups = lay.group_intervals(_valid(spark, folder))
    return groups.select("matrix_id", "i", F.col("s").alias("value"), "start_angle", "end_angle")


def segment_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return lay.segment_intervals(_valid(spark, folder))


def pair_reciprocals(spark: SparkSession, folder: str) -> DataFrame:
    return lay.pair_reciprocals(_valid(spark, folder))


def drop_empty_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return lay.drop_empty_pairs(lay.pair_reciprocals(_valid(spark, folder)))


def orient_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return lay.orient_pairs(lay.drop_empty_pairs(lay.pair_reciprocals(_valid(spark, folder))))


def rank_chords(spark: SparkSession, folder: str) -> DataFrame:
    oriented = lay.orient_pairs(lay.drop_empty_pairs(lay.pair_reciprocals(_valid(spark, folder))))
    return lay.rank_chords(oriented)


def chord_layout_from_matrices(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Validate every stored matrix, then write its node arcs and ranked chords.

    Writes ``quarantine`` (invalid matrices with a reason), ``groups`` and ``chords``
    under ``output`` (a new folder under the checkpoint root by default) and
    returns the chords table as written.
    """
    output = output or work_folder(spark, "chord-layout-matrices")
    valid, quarantine = lay.validate_rows(Tables(spark, folder).weight_matrices)
    quarantine.write.parquet(f"{output}/quarantine")
    valid = valid.persist()  # feeds both written tables
    groups = lay.group_intervals(valid).select("matrix_id", "i", F.col("s").alias("value"), "start_angle", "end_angle")
    groups.write.parquet(f"{output}/groups")
    lay.chords(valid).write.parquet(f"{output}/chords")
    valid.unpersist()
    return spark.read.parquet(f"{output}/chords")


def _profiles(t: Tables) -> DataFrame:
    return current_profiles(t.network_documents)


def saved_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile rows of each graph's current saved document; array position becomes ``idx``."""
    return _profiles(Tables(spark, folder))


def document_chords(profiles: DataFrame) -> DataFrame:
    """The ranked chords of every current document's matrix, keyed by graph_id."""
    return lay.chords(profile_rows(profiles), key="graph_id")


def ingest_network_documents(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Parse saved documents, quarantine unusable ones, keep each graph's current one.

    Writes ``quarantine`` and ``profiles`` under ``output`` and returns the profiles.
    """
    output = output or work_folder(spark, "network-documents")
    docs = Tables(spark, folder).network_documents
    _, quarantine = parse_documents(docs)
    quarantine.write.parquet(f"{output}/quarantine")
    current_profiles(docs).write.parquet(f"{output}/profiles")
    return spark.read.parquet(f"{output}/profiles")


def chord_layout_from_documents(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Node arcs (with names) and a chords table for each graph's current document."""
    output = output or work_folder(spark, "chord-layout-documents")
    profiles = _profiles(Tables(spark, folder)).persist()  # feeds both written tables
    rows = profile_rows(profiles)
    groups = lay.group_intervals(rows, key="graph_id").select(
        "graph_id", F.col("i").alias("idx"), F.col("s").alias("value"), "start_angle", "end_angle"
    )
    nodes = groups.join(profiles.select("graph_id", "idx", "name"), ["graph_id", "idx"]).select(
        "graph_id", "idx", "name", "value", "start_angle", "end_angle"
    )
    lay.chords(rows, key="graph_id").write.parquet(f"{output}/chords")
    nodes.write.parquet(f"{output}/nodes")
    profiles.unpersist()
    return spark.read.parquet(f"{output}/nodes")


def describe_edges(spark: SparkSession, folder: str) -> DataFrame:
    profiles = _profiles(Tables(spark, folder))
    return explore.describe_edges(document_chords(profiles), profiles)


def describe_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return explore.describe_nodes(_profiles(Tables(spark, folder)))


def incident_edges(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    profiles = _profiles(t)
    focus = explore.focus_nodes(t.hover_events, profiles)
    return explore.incident_edges(focus, document_chords(profiles))


def hover_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return explore.hover_popularity(Tables(spark, folder).hover_events)


def viewer_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Each viewer's hovers split into sessions (30 minutes of inactivity) and numbered in order."""
    return explore.viewer_paths(Tables(spark, folder).hover_events)


def hover_tooltips(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return explore.hover_tooltips(t.hover_events, _profiles(t))


def roster_chord_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked chords of every roster's live collaboration graph, without a saved document.

    The roster's weight vectors (as a profile document would store them) are laid
    out directly, so the page can be drawn from the current searches and fetches.
    """
    from duetto.operators.graph import adjacency_vectors
    from duetto.plans import base

    t = Tables(spark, folder)
    entities = base.roster_entities(t)
    vectors = adjacency_vectors(base.roster_edges(t, entities), entities)
    rows = vectors.select(
        "graph_id", F.col("idx").alias("i"), F.col("colaborations").alias("vector"), F.size("colaborations").alias("n")
    )
    return lay.chords(rows, key="graph_id")
