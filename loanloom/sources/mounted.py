"""Executor-side listing and reading of many files on a file system mounted on every node.

Spark's readers load every file's status onto the driver each time they are opened. This module
keeps the listing in a DataFrame instead. Other file systems require Hadoop configuration and
credentials, which are only available to Spark's readers.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import reduce
from itertools import batched
from unicodedata import normalize
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.sql_text import create_label_df
from loanloom.sources.storage import materialize, ship_library

_FILE_SCHEME_PATTERN = re.compile(r"file:(//)?(?=/(?!/))")
# Characters that Spark percent-encodes in file paths.
_URI_UNSAFE_PATTERN = re.compile(r'[\x00-\x20"#%<>?\[\\\]^`{|}\x7f-\x9f\s]')
_FILE_STATUS_SCHEMA = "uri string, size long, modified long"
_FILES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 2 << 20
_BYTES_PER_TASK = 16 << 20


def is_mounted(uri: str) -> bool:
    return bool(_FILE_SCHEME_PATTERN.match(uri))


def list_files(spark: SparkSession, root_uri: str) -> DataFrame:
    """List files recursively as ``uri, size, modified``, matching what Spark's readers report.

    The folders at each depth are distributed across tasks.
    """
    ship_library(spark)
    folders_df = create_label_df(spark, uri=[root_uri])
    n_folders = 1
    level_dfs = []
    while n_folders:
        repartitioned_df = folders_df.repartition(
            min(n_folders, spark.sparkContext.defaultParallelism)
        )
        entries_df = materialize(
            repartitioned_df.mapInArrow(
                _list_folders, f"{_FILE_STATUS_SCHEMA}, is_folder boolean"
            )
        )
        level_dfs.append(entries_df.filter("NOT is_folder").drop("is_folder"))
        folders_df = entries_df.filter("is_folder").select("uri")
        n_folders = folders_df.count()
    return reduce(DataFrame.union, level_dfs)


def read_files(files_df: DataFrame) -> DataFrame:
    """Read small files, given their ``uri`` and ``size``, as ``uri, size, modified, content``."""
    spark = files_df.sparkSession
    ship_library(spark)
    n_files, n_bytes = files_df.selectExpr("count(*)", "coalesce(sum(size), 0)").first()
    parallelism = min(n_files, spark.sparkContext.defaultParallelism)
    repartitioned_df = files_df.select("uri").repartition(
        max(parallelism, 1 + n_bytes // _BYTES_PER_TASK)
    )
    return repartitioned_df.mapInArrow(
        _read_files, f"{_FILE_STATUS_SCHEMA}, content binary"
    )


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for path in _iter_local_paths(batches):
        with open(path, "rb") as file:
            content = file.read()
            buffer.append(
                {**_to_file_status(path, os.fstat(file.fileno())), "content": content}
            )
        n_bytes += len(content)
        if n_bytes >= _BYTES_PER_BATCH or len(buffer) >= _FILES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (
        entry for folder in _iter_local_paths(batches) for entry in _scan_folder(folder)
    )
    for chunk in batched(entries, _FILES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk))


def _scan_folder(folder: str) -> Iterator[dict]:
    """Yield folder entries. Like Spark, skip hidden, partially copied and concurrently deleted files."""
    with suppress(FileNotFoundError), os.scandir(folder) as entries:
        for entry in entries:
            name, is_folder = entry.name, entry.is_dir()
            is_hidden = name[0] == "." or (name[0] == "_" and "=" not in name)
            if (is_folder or not is_hidden) and not name.endswith("._COPYING_"):
                with suppress(FileNotFoundError):
                    yield {
                        **_to_file_status(entry.path, entry.stat()),
                        "is_folder": is_folder,
                    }


def _iter_local_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[str]:
    for batch in batches:
        for uri in batch["uri"].to_pylist():
            yield unquote(_FILE_SCHEME_PATTERN.sub("", uri, count=1))


def _to_file_status(path: str, status: os.stat_result) -> dict:
    path = os.fsencode(path).decode(errors="replace")
    uri = "file:" + _URI_UNSAFE_PATTERN.sub(
        lambda match: quote(normalize("NFC", match[0])), path
    )
    return {
        "uri": uri,
        "size": status.st_size,
        "modified": status.st_mtime_ns // 1_000_000,
    }
