"""Lossless CSV exports for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanloom.sources.storage import Location, escape_glob, unique_name

# RFC 4180 with a header. Spark's defaults would escape with backslashes and trim whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MARKER_FILE = "_loanloom_export"


class CsvExport:
    """An output folder containing only the part files of the latest export.

    Each export is written to a staging folder and renamed into place once complete. Nothing is
    deleted: previous exports stay in ``<folder>.versions``, subject to the owner's retention policy.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def write(self, df: DataFrame) -> str:
        """Write the export and return its folder. Nulls and empty strings become empty fields."""
        current = Location(self.spark, self.folder)
        version_path = f"{self.folder}.versions/{unique_name()}"
        if current.exists() and current.read(_MARKER_FILE) is None:
            raise FileExistsError(f"{self.folder} exists and is not an export")
        df.write.options(**_CSV_OPTIONS, emptyValue="").csv(f"{version_path}-draft")
        staging = Location(self.spark, f"{version_path}-draft")
        staging.create(_MARKER_FILE, "")
        if current.exists():
            current.move(f"{version_path}-replaced")
        staging.move(self.folder)
        return self.folder

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the current export, failing if a header or field does not match the schema."""
        reader = self.spark.read.schema(schema).options(
            **_CSV_OPTIONS,
            multiLine=True,
            lineSep="\n",
            enforceSchema=False,
            mode="FAILFAST",
        )
        return reader.csv(escape_glob(self.folder))
