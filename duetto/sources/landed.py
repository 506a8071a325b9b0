"""Input files that a stored job has not read yet.

A job that keeps its result in a :class:`~duetto.sources.store.SnapshotStore` also keeps
the files it took, in the table ``files``, committed together with the result. The next
run then reads only files that landed, or were rewritten, since. Finding them reads no
column of the input, and the driver learns only the names of the new ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duetto.session import saved
from duetto.sources.store import SnapshotStore, hash_part, parts_of

FILES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("file_size", T.LongType()),
        T.StructField("file_modification_time", T.TimestampType()),
    ]
)


def landed_files(store: SnapshotStore, record: dict, *tables: DataFrame) -> DataFrame:
    """The files of some tables, as read from storage, that the given commit has not taken."""
    listed = [t.select(*[F.col("_metadata")[c].alias(c) for c in FILES.fieldNames()]) for t in tables]
    files = reduce(DataFrame.unionByName, listed).distinct()
    return saved(files.join(store.read("files", FILES, record), FILES.fieldNames(), "left_anti"), "landed-files")


def landed_rows(files: DataFrame, record: dict, *tables: DataFrame) -> list[DataFrame] | None:
    """The tables cut down to the landed files, whose other files are not opened; None if nothing landed."""
    if files.isEmpty():
        return None
    if not record["tables"]:
        return list(tables)
    names = [r.file_path for r in files.select("file_path").collect()]
    return [t.filter(F.col("_metadata.file_path").isin(names)) for t in tables]


def remember_files(store: SnapshotStore, files: DataFrame, run: int, record: dict) -> dict[str, str]:
    """Add taken files to the stored list; returns the version of its parts for the commit."""
    part = hash_part("file_path")
    parts = parts_of(files, part)
    taken = store.read("files", FILES, record, parts).unionByName(files)
    return store.replace_parts("files", taken, part, parts, run, record)
