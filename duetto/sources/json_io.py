"""Profile documents as JSON files: one document per roster, ``{"artists": [...]}``.

A written document holds nothing but its artists; its roster is named by the folder
it is in (``graph_id=<roster>``). Null fields are written explicitly
(``ignoreNullFields`` off) and text is written as UTF-8 without escaping, so
documents keep nulls and non-ASCII names. A file is read as one document whatever
its line breaks, so pretty-printed documents from elsewhere can be read as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duetto import schemas

PROFILE_FIELDS = [f.name for f in schemas.PROFILE.fields]

DOCUMENT_LINE = T.StructType(
    [T.StructField("graph_id", T.LongType(), True), T.StructField("artists", T.ArrayType(schemas.PROFILE), True)]
)


def assemble_network(profiles: DataFrame) -> DataFrame:
    """Nest each roster's profiles, in index order, into one document row.

    A roster has at most a few dozen profiles, so each document is a bounded array.
    """
    nested = profiles.groupBy("graph_id").agg(
        F.array_sort(F.collect_list(F.struct("idx", F.struct(*PROFILE_FIELDS).alias("profile")))).alias("items")
    )
    return nested.select("graph_id", F.transform("items", lambda x: x["profile"]).alias("artists"))


def write_network(documents: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write every document into a file of its own in a new folder.

    Readers see a replaced output through the snapshot store's commit, so the
    default refuses to write over an existing folder rather than deleting it.
    """
    documents.write.mode(mode).partitionBy("graph_id").option("ignoreNullFields", "false").json(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Written documents as rows of ``graph_id`` and ``artists``."""
    return spark.read.schema(DOCUMENT_LINE).option("multiLine", "true").json(path).select(*DOCUMENT_LINE.fieldNames())


def _profile_rows(documents: DataFrame, key: str) -> DataFrame:
    """One row per profile; its position in the document becomes ``idx``."""
    rows = documents.select(key, F.posexplode("artists").alias("idx", "p"))
    return rows.select(key, F.col("idx").cast("int").alias("idx"), *[F.col(f"p.{c}").alias(c) for c in PROFILE_FIELDS])


def read_network(spark: SparkSession, path: str) -> DataFrame:
    """The profiles of written documents, by ``graph_id`` and ``idx``."""
    return _profile_rows(read_documents(spark, path), "graph_id")


def read_document_files(spark: SparkSession, path: str) -> DataFrame:
    """The profiles of a folder of document files from any writer, by ``file`` (its full path) and ``idx``."""
    files = spark.read.schema(schemas.NETWORK_DOCUMENT).option("multiLine", "true").json(path)
    return _profile_rows(files.select(F.col("_metadata.file_path").alias("file"), "artists"), "file")
