"""Helpers for processing Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.sources.storage import ship_library

MAX_NGRAM_LENGTH = 1024
# Number of rows converted to Python objects at a time.
ROWS_PER_BATCH = 1000
# Spark defaults to 64 MB, and the JVM and each Python worker hold several copies of a batch.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "2m"


def generate_hash_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate pseudo-random odd 64-bit multipliers that are deterministic across machines."""
    multipliers = (
        xxhash.xxh64_intdigest(b"%d" % index, seed) | 1 for index in range(count)
    )
    return np.fromiter(multipliers, np.uint64, count)


_NGRAM_MULTIPLIERS = generate_hash_multipliers(MAX_NGRAM_LENGTH, seed=0)


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute a multilinear hash of each n-gram of ``length`` words from the word hashes."""
    if not 1 <= length <= MAX_NGRAM_LENGTH:
        raise ValueError(f"a run has 1 to {MAX_NGRAM_LENGTH} words, not {length}")
    if len(word_hashes) < length:
        return np.empty(0, np.int64)
    return np.correlate(word_hashes, _NGRAM_MULTIPLIERS[:length]).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the array length."""
    changes = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], changes, [len(values)]])
        if len(values)
        else np.zeros(1, np.int64)
    )


def distinct_values(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, but several times faster on short per-document arrays."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def python_values(array: pa.Array) -> list:
    """Like ``to_pylist``, but converts by column, which is several times faster on nested types."""
    dtype = array.type
    if pa.types.is_list(dtype):
        items = python_values(array.values)
        values = [
            items[start:end]
            for start, end in pairwise(array.offsets.to_numpy().tolist())
        ]
    elif pa.types.is_struct(dtype):
        names = dtype.names
        values = [
            dict(zip(names, row)) for row in zip(*map(python_values, array.flatten()))
        ]
    elif pa.types.is_integer(dtype):
        values = array.fill_null(0).to_numpy().tolist()
    elif pa.types.is_string(dtype):
        return array.to_numpy(zero_copy_only=False).tolist()
    else:
        return array.to_pylist()
    for index in np.flatnonzero(array.is_null()).tolist():
        values[index] = None
    return values


def batch_udf(return_type: str) -> Callable:
    """Prepare the session for UDFs that use this package and return an ``arrow_udf`` decorator."""
    _prepare_session(SparkSession.active())
    return F.arrow_udf(return_type)


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Prepare the session for functions that use this package and apply ``mapInArrow``."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[Mapping]], schema: str
) -> DataFrame:
    """Flat-map each row to the dicts yielded by ``func(*row)``, using Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                columns = batch.slice(start, ROWS_PER_BATCH).to_pydict().values()
                records = [record for row in zip(*columns) for record in func(*row)]
                yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return map_batches(df, process_batches, schema)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by an integer key so that all rows for a key are in one table."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffer and buffer[-1][key][0].as_py() != keys[0]):
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield pa.Table.from_batches(buffer)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library to executors and lower the Arrow batch size unless it is already set."""
    ship_library(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
