"""Helpers for comparing Spark results with reference SQL and building small test tables."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from loanloom import plain_sql
from loanloom.operators import id_filter, skew
from loanloom.schemas import MONEY, TableSpec
from loanloom.sources.extract import Extract

Rows = Iterable[Mapping | tuple]

NOON = datetime(2025, 3, 3, 12)

# Without these settings, small inputs are broadcast or coalesced into one partition and never
# exercise the multi-partition code paths.
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "4",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(18, 2),
}


def shared_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def as_if_large_and_skewed(spark: SparkSession) -> Iterator[None]:
    """Force large-input plans, with a 12-row hot-key threshold and ID bitmaps that overflow."""
    with settings(spark, MULTI_PARTITION_CONF), pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "SAMPLE_SHARE", 1.0)
        patch.setattr(skew, "HOT_KEY_ROWS", 12)
        patch.setattr(skew, "MAX_BROADCAST_ROWS", 2)
        patch.setattr(id_filter, "MAX_WORDS", 3)
        yield


def selected_names(request: pytest.FixtureRequest) -> list[str]:
    """Return the ``name`` parameters of the selected tests that use the requesting fixture."""
    dependent_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    return sorted({item.callspec.params["name"] for item in dependent_tests})


def sorted_column_values(df: DataFrame, column: str) -> list:
    """Return a column's values in ascending order, nulls first."""
    return [row[0] for row in df.select(column).orderBy(column).collect()]


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed at a chosen point."""


def stop(*_: object, **__: object) -> None:
    raise SimulatedCrash


def arrow_table(spec: TableSpec, rows: Rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples in column order, filling omitted values with null."""
    rows = [
        row if isinstance(row, Mapping) else dict(zip(spec.columns, row))
        for row in rows
    ]
    columns = {}
    for name, data_type in spec.columns.items():
        values = [row.get(name) for row in rows]
        if data_type == MONEY:
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def create_df(spark: SparkSession, spec: TableSpec, rows: Rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(spec, rows), spec.ddl)


def write_table(data_dir: Path, spec: TableSpec, rows: Rows) -> None:
    pq.write_table(arrow_table(spec, rows), data_dir / Extract.file_name(spec))


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def expected_rows(query_name: str, data_dir: str | Path) -> list[dict]:
    return run_sql(plain_sql.build_statement(query_name), data_dir).to_pylist()


def assert_matches_sql(
    result_df: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    actual = result_df.toArrow()
    expected = run_sql(plain_sql.build_statement(query_name), data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows are equal as multisets, allowing a small tolerance for floats."""
    actual, expected = (
        sorted(map(_values, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(f.name, str(getattr(f.type, "value_type", f.type))) for f in table.schema]


def _values(row: Mapping | tuple) -> list:
    return list(row.values() if isinstance(row, Mapping) else row)


def _sort_key(row: list) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
