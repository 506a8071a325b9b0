"""Jobs about every artist seen, not only roster members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duetto.operators import directory, lineups
from duetto.operators import layout as lay
from duetto.plans import base
from duetto.session import saved, work_folder
from duetto.sources.tables import Tables


def artist_directory(spark: SparkSession, folder: str) -> DataFrame:
    """One record per artist with its newest details and all its names."""
    t = Tables(spark, folder)
    return directory.artist_directory(t.search_responses, t.catalog_names)


def country_chord_diagram(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The chords between countries over the whole catalogue's collaborations.

    Writes the countries' arcs to ``arcs`` under ``output`` (a new folder under the
    checkpoint root by default).
    """
    output = output or work_folder(spark, "country-diagram")
    t = Tables(spark, folder)
    weights = saved(directory.country_weights(base.global_edges(t), directory.newest_hits(t.search_responses)), "country-weights")
    rows, nodes = directory.weight_rows(weights)
    arcs = lay.group_intervals(rows).join(nodes, "i")
    arcs.select(F.col("label").alias("country"), F.col("s").alias("value"), "start_angle", "end_angle").write.parquet(f"{output}/arcs")
    chords = lay.chords(rows)
    for end in ("source", "target"):
        chords = chords.join(nodes.select(F.col("i").alias(f"{end}_idx"), F.col("label").alias(f"{end}_country")), f"{end}_idx")
    angles = ["source_start", "source_end", "target_start", "target_end"]
    return chords.select("chord_rank", "source_country", "target_country", F.col("source_value").alias("weight"), *angles)


def recurring_lineups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of three or more artists who recorded together more than once."""
    return lineups.recurring_lineups(Tables(spark, folder).catalog_credit_path)
