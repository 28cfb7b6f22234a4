"""Landing zones where source systems drop CSV files, one folder per delivery.

A landing zone is either a folder tree or a Parquet archive of one, with a row per file. Both
list their files and return the records of selected files as ``file_id, is_header, record``.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, takewhile
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions import csv_text
from loanloom.functions.sql_text import create_label_df, named_columns
from loanloom.operators.id_filter import IdFilter
from loanloom.schemas import LANDING_FILES
from loanloom.sources import csv_files, mounted
from loanloom.sources.storage import Location, escape_glob, materialize

_LARGE_FILE_BYTES = 1 << 20
_RECORDS_PER_CHUNK = 5000
_URI_SCHEME_PATTERN = r"^[^:/]+:/+"
_FILE_METADATA = {
    "uri": "_metadata.file_path",
    "size": "_metadata.file_size",
    "modified": "unix_millis(_metadata.file_modification_time)",
}


@dataclass(frozen=True)
class ArchiveLanding:
    """A landing zone packed into a table, best suited to large numbers of small deliveries."""

    entries: DataFrame

    def files(self) -> DataFrame:
        """Return ``file_id, folder, file_name, arrived_at`` for every file in the landing zone."""
        return self.entries.select("file_id", "folder", "file_name", "arrived_at")

    def with_digests(self, files_df: DataFrame) -> DataFrame:
        """Add null ``place`` and ``digest`` columns, since archived files are never replaced."""
        return files_df.select(
            "*", *named_columns(place="bigint(NULL)", digest="bigint(NULL)")
        )

    def headers(self, files_df: DataFrame) -> DataFrame:
        """Return the header ``record`` of each given file."""
        headers_df = self.entries.select(
            "file_id", *named_columns(record=csv_text.extract_header("file_text"))
        )
        return headers_df.join(files_df.select("file_id"), "file_id")

    def records(self, files_df: DataFrame) -> DataFrame:
        """Return all records of the given files, possibly including records of other files.

        The filter is approximate because an exact join would shuffle all file contents. Only
        records of large files are shuffled, in chunks, so that they are parsed in parallel.
        """
        explode_expr = (
            f"posexplode({csv_text.records('file_text')}) AS (position, record)"
        )
        candidates_df = IdFilter(files_df, "file_id").candidates(self.entries)
        is_large = F.octet_length("file_text") > _LARGE_FILE_BYTES
        small_df, large_df = (
            candidates_df.filter(condition).selectExpr("file_id", explode_expr)
            for condition in (~is_large, is_large)
        )
        repartitioned_df = large_df.repartition(
            "file_id", F.expr(f"position div {_RECORDS_PER_CHUNK}")
        )
        return small_df.union(repartitioned_df).selectExpr(
            "file_id", "position = 0 AS is_header", "record"
        )


@dataclass(frozen=True)
class FolderLanding:
    """A landing zone of files of any size under ``root_uri``; ``entries`` has ``uri, size, modified``.

    Files must be fully written when they appear. A file is identified by its relative path, size
    and modification time, so an overwritten file is treated as a new one.
    """

    entries: DataFrame
    root_uri: str

    def files(self) -> DataFrame:
        """Return ``file_id, folder, file_name, arrived_at`` for every file in the landing zone."""
        path_expr = f"url_decode(replace({self._below_root('uri')}, '+', '%2B'))"
        return self._identified().select(
            "file_id",
            *named_columns(
                folder=rf"regexp_replace({path_expr}, r'/?[^/]*\z', '')",
                file_name=f"substring_index({path_expr}, '/', -1)",
                arrived_at="timestamp_millis(modified)",
            ),
        )

    def with_digests(self, files_df: DataFrame) -> DataFrame:
        """Add ``place`` (path hash) and ``digest`` (content hash) for change detection."""
        selected_df = self._identified().join(files_df, "file_id")
        digests_df = self._read(
            files_df, csv_files.digests_of_whole_files, csv_files.content_digests
        )
        return selected_df.join(digests_df, "file_id", "left").select(
            *files_df.columns,
            *named_columns(
                place=f"xxhash64({self._below_root('uri')})",
                digest="xxhash64(size, of_lines)",
            ),
        )

    def headers(self, files_df: DataFrame) -> DataFrame:
        """Return the header ``record`` of each given file."""
        return self.records(files_df).filter("is_header").select("file_id", "record")

    def records(self, files_df: DataFrame) -> DataFrame:
        """Return all records of the given files, reading large files in parallel blocks."""
        return self._read(
            files_df, csv_files.records_of_whole_files, csv_files.read_records
        )

    def _read(
        self, files_df: DataFrame, read_whole: Callable, read_blocks: Callable
    ) -> DataFrame:
        """Union the results of ``read_whole`` on small mounted files and ``read_blocks`` on the rest."""
        spark = files_df.sparkSession
        selected_df = self._identified().join(
            files_df.select("file_id"), "file_id", "left_semi"
        )
        if not mounted.is_mounted(self.root_uri):
            return read_blocks(spark, _collect_paths(selected_df), self._id_in_scans)
        selected_df = materialize(selected_df)
        is_large = F.col("size") > min(
            _LARGE_FILE_BYTES, _get_max_partition_bytes(spark)
        )
        contents_df = mounted.read_files(selected_df.filter(~is_large))
        small_df = read_whole(
            contents_df.select(
                *named_columns(file_id=self._file_id(*_FILE_METADATA)), "content"
            )
        )
        large_paths = _collect_paths(selected_df.filter(is_large))
        return (
            small_df.union(read_blocks(spark, large_paths, self._id_in_scans))
            if large_paths
            else small_df
        )

    def _identified(self) -> DataFrame:
        return self.entries.select(
            "*", *named_columns(file_id=self._file_id(*_FILE_METADATA))
        )

    @property
    def _id_in_scans(self) -> str:
        return self._file_id(*_FILE_METADATA.values())

    def _below_root(self, uri: str) -> str:
        root = re.sub(_URI_SCHEME_PATTERN, "", self.root_uri).rstrip("/")
        return f"substring(regexp_replace({uri}, r'{_URI_SCHEME_PATTERN}', ''), {len(root) + 2})"

    def _file_id(self, uri: str, size: str, modified: str) -> str:
        return f"xxhash64({self._below_root(uri)}, {size}, {modified})"


Landing = ArchiveLanding | FolderLanding


def open_landing(spark: SparkSession, path: str) -> Landing:
    """Open a snapshot of the landing zone. A path ending in ``.parquet`` is read as an archive."""
    location = _require_existing_location(spark, path)
    if _is_archive(path):
        return ArchiveLanding(
            spark.read.schema(LANDING_FILES.ddl).parquet(escape_glob(path))
        )
    if mounted.is_mounted(location.uri()) and location.is_folder():
        return FolderLanding(mounted.list_files(spark, location.uri()), location.uri())
    return FolderLanding(materialize(_list_files(spark, location)), location.uri())


def watch_landing(spark: SparkSession, path: str) -> Landing:
    """Open the landing zone as a stream of entries. Empty and overwritten files are not reported."""
    location = _require_existing_location(spark, path)
    if _is_archive(path):
        parent, _, name = escape_glob(location.absolute()).rpartition("/")
        reader = spark.readStream.schema(LANDING_FILES.ddl)
        return ArchiveLanding(reader.parquet(f"{parent}/{{{name}}}"))
    stream_df = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("recursiveFileLookup", True)
        .load(escape_glob(path))
    )
    return FolderLanding(
        stream_df.select(*named_columns(**_FILE_METADATA)), location.uri()
    )


def _list_files(spark: SparkSession, root: Location) -> DataFrame:
    """List files recursively. Spark skips folders starting with '_' or '.' unless passed explicitly."""
    depth_prefixes = takewhile(
        lambda prefix: root.matching(f"{prefix}*"), ("*/" * n for n in count())
    )
    hidden_patterns = [
        f"{prefix}[_.]*"
        for prefix in depth_prefixes
        if root.matching(f"{prefix}[_.]*/*")
    ]
    root_path = escape_glob(root.absolute())
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    scan_df = reader.load(
        [root_path, *(f"{root_path}/{pattern}" for pattern in hidden_patterns)]
    )
    non_empty_df = materialize(scan_df.select(*named_columns(**_FILE_METADATA)))

    # A scan omits zero-byte files, so collect only those from Spark's file listing.
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    listing_df = DataFrame(
        spark._jsparkSession.createDataset(input_files, string_encoder).toDF(), spark
    )
    same_file = F.regexp_replace("value", _URI_SCHEME_PATTERN, "") == F.regexp_replace(
        "uri", _URI_SCHEME_PATTERN, ""
    )
    empty_file_uris = [
        row.value
        for row in listing_df.join(non_empty_df, same_file, "left_anti").collect()
    ]
    if not empty_file_uris:
        return non_empty_df
    mtimes = [Location(spark, unquote(uri)).modified() for uri in empty_file_uris]
    return non_empty_df.union(
        create_label_df(
            spark, uri=empty_file_uris, size=[0] * len(empty_file_uris), modified=mtimes
        )
    )


def _collect_paths(files_df: DataFrame) -> list[str]:
    """Collect the path list that Spark's readers need. It covers one load, not all deliveries."""
    return [unquote(row.uri) for row in files_df.select("uri").collect()]


def _get_max_partition_bytes(spark: SparkSession) -> int:
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return java_utils.byteStringAsBytes(
        spark.conf.get("spark.sql.files.maxPartitionBytes")
    )


def _require_existing_location(spark: SparkSession, path: str) -> Location:
    if not path:
        raise ValueError("the landing place is not set")
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"the landing place does not exist: {path}")
    return location


def _is_archive(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
