"""Jobs that draw chord diagrams ahead of time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duetto.operators import diagrams
from duetto.operators import layout as lay
from duetto.operators.arrangement import arranged_nodes
from duetto.session import work_folder
from duetto.sources.documents import current_profiles, profile_rows
from duetto.sources.files import write_text_files
from duetto.sources.tables import Tables

CHORD_COLUMNS = [
    "graph_id",
    "chord_rank",
    "source_idx",
    "target_idx",
    "gradient_id",
    "source_color",
    "target_color",
    "x1",
    "y1",
    "x2",
    "y2",
]


def render_chord_diagrams(
    spark: SparkSession, folder: str, output: str | None = None, order: str | Column | None = "desc"
) -> DataFrame:
    """Draw every saved graph's current document and return the chords as drawn.

    Writes under ``output`` (a new folder under the checkpoint root by default) one file
    ``diagrams/<graph_id>.svg`` per graph, the table ``chords``, and ``quarantine``, the
    graphs whose gaps alone fill the circle. ``order`` is the order of the chords from the
    bottom up: by mean weight ("desc" or "asc"), a column of the chords, or None for index
    order.
    """
    output = output or work_folder(spark, "chord-diagrams")
    profiles = current_profiles(Tables(spark, folder).network_documents).persist()  # feeds three written outputs
    rows = profile_rows(profiles)
    too_many = rows.filter(~diagrams.fits(F.col("n"))).select("graph_id", "n", F.lit("gaps_fill_the_circle").alias("reason"))
    too_many.distinct().write.parquet(f"{output}/quarantine")
    rows = rows.filter(diagrams.fits(F.col("n")))
    chords = lay.chords(rows, "graph_id", lay.DEFAULT_PADDING, order)
    diagrams.placed_chords(chords).write.parquet(f"{output}/chords")
    chords = spark.read.parquet(f"{output}/chords")
    drawn = diagrams.drawings(rows, profiles, chords)
    write_text_files(drawn.select(F.concat("graph_id", F.lit(".svg")).alias("name"), F.col("svg").alias("text")), f"{output}/diagrams")
    profiles.unpersist()
    return chords.select(*CHORD_COLUMNS)


def arrange_diagram_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """A place around the circle for every node of the saved graphs, strong partners close together."""
    return arranged_nodes(profile_rows(current_profiles(Tables(spark, folder).network_documents)))
