"""The notebook's whole job: from stored searches and catalogues to profile documents.

Resolve each roster's seeds, count pairwise collaborations from current
catalogues, and write one profile document per roster. The job runs from one
entry point that takes the input folder and an output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duetto.operators import graph
from duetto.plans import base
from duetto.session import work_folder
from duetto.sources.json_io import assemble_network, read_documents, read_network, write_network
from duetto.sources.store import SnapshotStore
from duetto.sources.tables import Tables


def network_profiles(t: Tables) -> DataFrame:
    """One profile per roster entity: attributes, weight vector, record list, release count."""
    entities = base.roster_entities(t)
    vectors = graph.adjacency_vectors(base.roster_edges(t, entities), entities)
    titles = base.record_lists(t).withColumnRenamed("owner_id", "id")
    profiles = entities.join(vectors.select("graph_id", "idx", "colaborations"), ["graph_id", "idx"]).join(
        titles, ["graph_id", "id"], "left"
    )
    record_list = F.coalesce("record_list", F.array().cast("array<string>"))
    return profiles.select(
        "graph_id",
        "idx",
        "id",
        "name",
        "country",
        "gender",
        "type",
        "city",
        "colaborations",
        record_list.alias("record_list"),
        F.size(record_list).cast("long").alias("number_releases"),
    )


def _commit_documents(spark: SparkSession, folder: str, output: str | None) -> str:
    """Write a new set of documents under ``output``, commit it as current and return its path."""
    store = SnapshotStore(spark, output or work_folder(spark, "network-documents-out"))
    last = store.last_commit()
    run = last["run"] + 1
    version = store.new_version(run)
    path = store.table_path("documents", version)
    write_network(roster_documents_of(Tables(spark, folder)), path)
    store.commit({"run": run, "tables": {"documents": version}})
    return path


def roster_documents_of(t: Tables) -> DataFrame:
    return assemble_network(network_profiles(t))


def build_network_documents(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write one JSON profile document per roster under ``output`` and return its profiles.

    Each run writes a new set of documents and commits it as the current output,
    replacing the earlier one for readers (``current_documents``) without deleting
    it. The returned rows are read back from the written documents.
    """
    return read_network(spark, _commit_documents(spark, folder, output))


def write_documents(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The same write as ``build_network_documents``, returning the documents as written.

    Each returned row is one file read back: its roster as ``graph_id`` and the
    ``artists`` array in index order.
    """
    return read_documents(spark, _commit_documents(spark, folder, output))


def roster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every roster entity with its weight vector, record list and release count."""
    return network_profiles(Tables(spark, folder))


def roster_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each roster's profiles nested in index order into one document row, before writing."""
    return roster_documents_of(Tables(spark, folder))


def current_documents(spark: SparkSession, output: str) -> DataFrame:
    """The profiles of the documents most recently committed under ``output``."""
    path = SnapshotStore(spark, output).path_of("documents")
    if path is None:
        raise FileNotFoundError(f"no committed documents under {output}")
    return read_network(spark, path)
