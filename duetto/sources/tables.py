"""Readers for the stored tables of the collaboration-network service.

A folder holds one Parquet dataset per table (``<folder>/<name>.parquet``). Each
table is read with its declared schema; the catalogue pages can also be read with
the narrow credit-path schema so that a collaboration count never decodes track
lengths, formats, dates or credited names.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duetto import schemas


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with a declared schema."""
    schema = schema or schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy handles on every input table of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        return read_table(self.spark, self.folder, name, schema)

    @cached_property
    def roster_seeds(self) -> DataFrame:
        return self.read("roster_seeds")

    @cached_property
    def search_responses(self) -> DataFrame:
        return self.read("search_responses")

    @cached_property
    def search_ids(self) -> DataFrame:
        """Search responses with only the hit ids: enough to resolve seeds to artists."""
        return self.read("search_responses", schemas.SEARCH_RESPONSE_IDS)

    @cached_property
    def catalog_pages(self) -> DataFrame:
        return self.read("catalog_pages")

    @cached_property
    def catalog_credit_path(self) -> DataFrame:
        """Catalogue pages with only the fields the collaboration count reads."""
        return self.read("catalog_pages", schemas.CATALOG_PAGES_CREDIT_PATH)

    @cached_property
    def catalog_named_credits(self) -> DataFrame:
        """The credit path with track titles and the stored names of credited artists."""
        return self.read("catalog_pages", schemas.CATALOG_PAGES_NAMED_CREDIT_PATH)

    @cached_property
    def catalog_names(self) -> DataFrame:
        """Catalogue pages with the owner and the names of credited artists only."""
        return self.read("catalog_pages", schemas.CATALOG_PAGES_NAMES)

    @cached_property
    def catalog_listing(self) -> DataFrame:
        """Catalogue pages with release ids, titles and media counts only."""
        return self.read("catalog_pages", schemas.CATALOG_PAGES_LISTING)

    @cached_property
    def network_documents(self) -> DataFrame:
        return self.read("network_documents")

    @cached_property
    def roster_documents(self) -> DataFrame:
        return self.read("roster_documents")

    @cached_property
    def weight_matrices(self) -> DataFrame:
        return self.read("weight_matrices")

    @cached_property
    def hover_events(self) -> DataFrame:
        return self.read("hover_events")

    @cached_property
    def label_maps(self) -> DataFrame:
        return self.read("label_maps")
