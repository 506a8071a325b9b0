"""Stored tables that are replaced part by part, with a progress log for resuming.

A table is divided into parts by a small number computed from each row (a hash of
its key, or its day). A run rewrites only the parts its new rows fall into, in a
fresh, uniquely named folder (``<root>/<table>/v<N>-<attempt>``), and then commits
by writing one small JSON record (``<root>/_progress/<N>.json``) that names the
version of every part of every table. Readers and the next run trust only committed
records, so a run stopped at any point leaves the last commit intact and is
simply redone from that commit; merges are idempotent, so redoing
work never double counts. Nothing is ever deleted or overwritten: folders of a
stopped attempt are left unreferenced. File access goes through Hadoop's FileSystem API, so
the root may be on any shared file system the cluster can reach.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PART = "part"
HASH_PARTS = 32


def hash_part(*keys: str) -> Column:
    """The part of a row in a table that is divided by a hash of its key."""
    return F.pmod(F.hash(*keys), F.lit(HASH_PARTS))


def parts_of(df: DataFrame, part: Column) -> list[int]:
    """The parts that the rows of df fall into; a short list, whatever the number of rows."""
    return sorted(r[0] for r in df.select(part.alias(PART)).distinct().collect())


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(self.root).getFileSystem(conf)

    # progress log -----------------------------------------------------------------
    def _progress_dir(self):
        return self._path(f"{self.root}/_progress")

    def last_commit(self) -> dict[str, Any]:
        """The latest committed progress record, or an empty one."""
        folder = self._progress_dir()
        if not self._fs.exists(folder):
            return {"run": 0, "tables": {}}
        runs = [
            int(s.getPath().getName().removesuffix(".json"))
            for s in self._fs.listStatus(folder)
            if s.getPath().getName().endswith(".json")
        ]
        if not runs:
            return {"run": 0, "tables": {}}
        stream = self._fs.open(self._path(f"{self.root}/_progress/{max(runs)}.json"))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            text = "".join(iter(reader.readLine, None))
        finally:
            stream.close()
        return json.loads(text)

    def commit(self, record: dict[str, Any]) -> None:
        """Atomically publish a progress record (write to a temporary name, then rename)."""
        run = record["run"]
        tmp = self._path(f"{self.root}/_progress/.{run}.json.tmp")
        final = self._path(f"{self.root}/_progress/{run}.json")
        out = self._fs.create(tmp, True)
        try:
            out.write(bytearray(json.dumps(record, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(tmp, final):
            raise RuntimeError(f"could not commit progress record {run}")

    # tables -------------------------------------------------------------------------
    def table_path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/{version}"

    def read(
        self, name: str, schema: StructType, record: dict[str, Any] | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """The committed rows of a table (of the given parts only, if any are given)."""
        record = record if record is not None else self.last_commit()
        versions = record.get("tables", {}).get(name, {})
        wanted = versions if parts is None else [str(p) for p in parts if str(p) in versions]
        paths = [f"{self.table_path(name, versions[p])}/{PART}={p}" for p in wanted]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    @staticmethod
    def new_version(run: int) -> str:
        """A version name no earlier attempt can have used."""
        return f"v{run}-{uuid.uuid4().hex[:10]}"

    def replace_parts(
        self, name: str, df: DataFrame, part: Column, touched: Collection[int], run: int, record: dict[str, Any]
    ) -> dict[str, str]:
        """Write df as the new content of the touched parts; returns the version of every part.

        All rows of df belong to touched parts; a touched part without rows becomes empty.
        Files of other parts stay as they are and are carried over from ``record``.
        """
        version = self.new_version(run)
        path = self.table_path(name, version)
        df.withColumn(PART, part).hint("rebalance", PART).write.partitionBy(PART).parquet(path)
        folders = [s.getPath().getName() for s in self._fs.listStatus(self._path(path))]
        new = {f.removeprefix(f"{PART}="): version for f in folders if f.startswith(f"{PART}=")}
        gone = {str(p) for p in touched}
        return {p: v for p, v in record.get("tables", {}).get(name, {}).items() if p not in gone} | new

    def path_of(self, name: str, record: dict[str, Any] | None = None) -> str | None:
        """The folder of an output that is committed as a whole, if any."""
        record = record if record is not None else self.last_commit()
        version = record.get("tables", {}).get(name)
        return None if version is None else self.table_path(name, version)
