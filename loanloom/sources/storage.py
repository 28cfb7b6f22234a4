"""Shared storage for intermediate results, and small-file I/O on any Hadoop file system."""

from __future__ import annotations

import io
import re
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from urllib.parse import urlsplit
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_choosing_folder, _shipping = Lock(), Lock()
_shipped_to: WeakSet[SparkContext] = WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder shared by all executors.

    It may only be left unset in local mode, where it defaults to a temporary folder.
    """
    sc = spark.sparkContext
    with _choosing_folder:
        active_checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or active_checkpoint_dir
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="loanloom-")
        if (
            active_checkpoint_dir is None
            or urlsplit(folder).path not in active_checkpoint_dir
        ):
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors via one zip per application in the shared folder."""
    package_dir = Path(__file__).resolve().parents[1]
    with _shipping:
        # If the package is not a folder, it was already distributed as a zip via ``--py-files``.
        if spark.sparkContext in _shipped_to or not package_dir.is_dir():
            return
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Location(spark, get_shared_folder(spark))
        zip_name = f"{package_dir.name}_{unique_name()}.zip"
        folder.create(zip_name, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri()}/{zip_name}")
        _shipped_to.add(spark.sparkContext)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique temporary path under the shared folder and delete that path on exit."""
    path = f"{get_shared_folder(spark)}/scratch_{unique_name()}"
    location = Location(spark, path)
    try:
        yield path
    finally:
        location._files.delete(location._path, True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


class Location:
    """A file or folder, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme, for use from any process."""
        return self._files.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Like ``absolute``, but percent-encoded to match the file paths Spark reports."""
        return self._files.makeQualified(self._path).toUri().toString()

    def matching(self, pattern: str) -> bool:
        """Return whether any path under this folder matches the glob pattern."""
        matches = self._files.globStatus(
            self._new_path(f"{escape_glob(self.absolute())}/{pattern}")
        )
        return bool(matches)

    def modified(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._path).getModificationTime()

    def move(self, path: str) -> None:
        """Rename this folder to ``path``, which must not already exist."""
        target_path = self._new_path(path)
        if self._files.exists(target_path) or not self._files.rename(
            self._path, target_path
        ):
            raise FileExistsError(f"{self.absolute()} could not become {path}")

    def read(self, name: str) -> str | None:
        """Read a small text file in this folder, or return None if it does not exist."""
        path = self._new_path(self._path, name)
        if not self._files.exists(path):
            return None
        stream = self._files.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: str | bytes) -> None:
        """Atomically create a small file in this folder, failing if it already exists."""
        temp_path = self._new_path(self._path, f"_{name}.{unique_name()}")
        target_path = self._new_path(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was written by another job"
            )


def unique_name() -> str:
    """Generate a random name for a folder or label."""
    return uuid.uuid4().hex[:16]
