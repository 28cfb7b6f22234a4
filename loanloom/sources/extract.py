"""Read-only access to a folder of Parquet tables: the feeds and a warehouse snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.schemas import CLIENTS, LOANS, PAYMENTS, TableSpec
from loanloom.sources.storage import Location, escape_glob


class Extract:
    """Reads ``<folder>/<table>.parquet``, a file or a folder, with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        if not Location(spark, self.folder).exists():
            raise FileNotFoundError(f"the folder of tables does not exist: {folder}")

    def path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{self.file_name(spec)}"

    @staticmethod
    def file_name(spec: TableSpec) -> str:
        prefix = "dwh_" if spec in (CLIENTS, LOANS, PAYMENTS) else ""
        return f"{prefix}{spec.name}.parquet"

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table. Declared columns missing from the files are returned as null."""
        return self.spark.read.schema(spec.ddl).parquet(escape_glob(self.path(spec)))

    def stream(self, spec: TableSpec, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        reader = self.spark.readStream.schema(spec.ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream treats a plain path as a folder; a glob can also match a single file.
        return reader.parquet(f"{escape_glob(self.folder)}/{{{self.file_name(spec)}}}")
