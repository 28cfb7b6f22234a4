"""Selection and validation of delivered files before loading."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from loanloom.functions import csv_text
from loanloom.functions.sql_text import (
    array_of,
    explode_records,
    literal,
    named_columns,
)
from loanloom.schemas import DELIVERED_COLUMNS

Layouts = Mapping[str, Sequence[str]]

_EXPLODE_DATASETS = f"explode({array_of(map(literal, DELIVERED_COLUMNS))}) AS dataset"
_LOWER_NAME = csv_text.ascii_lower("file_name")


def select_dataset_files(files: DataFrame) -> DataFrame:
    """Select one file per folder and dataset; ``file_id`` is null if none matches.

    Prefers an exact name match, then a doubled extension, then a case-insensitive base name match.
    """
    preference = f"""CASE
        WHEN file_name = dataset || '.csv' THEN 1
        WHEN file_name = dataset || '.csv.csv' THEN 2
        WHEN endswith(file_name, '.csv') AND {_LOWER_NAME} = dataset || '.csv' THEN 3
    END"""
    best_match = "min_by(file_id, struct(preference, file_id)) FILTER (WHERE preference IS NOT NULL)"
    return (
        files.selectExpr("*", _EXPLODE_DATASETS)
        .select("*", *named_columns(preference=preference))
        .groupBy("folder", "dataset")
        .agg(*named_columns(file_id=best_match))
    )


def find_matching_files(files: DataFrame) -> DataFrame:
    """Return all files matching a dataset name, since a stream cannot wait for a better match."""
    return (
        files.selectExpr("*", _EXPLODE_DATASETS)
        .filter(f"{_LOWER_NAME} IN (dataset || '.csv', dataset || '.csv.csv')")
        .select("folder", "dataset", "file_id")
    )


def parse_header_names(header_col: str) -> str:
    """Build SQL that parses a header into lowercase, untrimmed names, or null if malformed."""
    return f"transform({csv_text.split_fields(header_col)}, name -> {csv_text.ascii_lower('name')})"


def inspect_files(
    files: DataFrame, records: DataFrame, required_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each file's header ``names``, ``n_records`` and any layout-independent ``fault``.

    A header must contain all ``required_cols`` and no empty or duplicate names.
    """
    # A file has few distinct field counts, so the first aggregation leaves little to shuffle.
    file_stats = (
        records.groupBy(
            "file_id",
            *named_columns(
                header="if(is_header, record, NULL)",
                width=csv_text.count_fields("record"),
            ),
        )
        .count()
        .groupBy("file_id")
        .agg(
            *named_columns(
                header="max(header)",
                n_records="sum(count)",
                broken="any(width IS NULL)",
                widest="max(width)",
            )
        )
    )
    bad_header_conditions = [
        "size(array_distinct(names)) < size(names)",
        "array_contains(names, '')",
    ]
    bad_header_conditions += [
        f"NOT array_contains(names, {literal(name)})" for name in required_cols
    ]
    fault = f"""CASE
        WHEN n_records IS NULL THEN 'empty'
        WHEN broken OR widest > size(names) THEN 'malformed'
        WHEN {" OR ".join(bad_header_conditions)} THEN 'bad_header'
    END"""
    return (
        files.join(file_stats, "file_id", "left")
        .select("*", *named_columns(names=parse_header_names("header")))
        .select(*files.columns, "names", "n_records", *named_columns(fault=fault))
    )


def with_recorded_arrivals(files: DataFrame, arrivals: DataFrame | None) -> DataFrame:
    """Replace ``arrived_at`` with a sort key ordering files by recorded ``arrival``, nulls last."""
    if arrivals is None:
        return files
    join_keys = ["folder", "file_name"]
    joined = files.join(arrivals.select(*join_keys, "arrival"), join_keys, "left")
    sort_key = "struct(arrival IS NULL, arrival, arrived_at)"
    return joined.select("file_id", *join_keys, *named_columns(arrived_at=sort_key))


def infer_layouts(inspected_files: DataFrame, files: DataFrame) -> Layouts:
    """Infer each dataset's columns from its earliest valid file, by ``arrived_at`` in ``files``."""
    valid_files = inspected_files.filter("fault IS NULL").join(
        files.select("file_id", "arrived_at"), "file_id"
    )
    earliest_header = named_columns(names="min_by(names, struct(arrived_at, file_id))")
    return dict(valid_files.groupBy("dataset").agg(*earliest_header).collect())


def validate_files(inspected_files: DataFrame, layouts: Layouts) -> DataFrame:
    """Validate files against their layouts, adding ``status``, ``n_rows`` to load and ``positions``.

    ``positions`` holds the source field index of each layout column, or -1 if it is missing.
    """
    has_only_known_cols = f"size(array_except(names, {_layout_expr(layouts)})) = 0"
    return inspected_files.select(
        "*",
        *named_columns(
            status=f"coalesce(fault, if({has_only_known_cols}, 'loaded', 'bad_header'))"
        ),
    ).select(
        "*",
        *named_columns(
            n_rows="if(status = 'loaded', n_records - 1, 0)",
            positions=f"transform({_layout_expr(layouts)}, n -> int(array_position(names, n)) - 1)",
        ),
    )


def detect_header_drift(
    files: DataFrame, headers: DataFrame, layouts: Layouts
) -> DataFrame:
    """Compare headers with the expected layout, returning one row per file, column and issue."""
    issues = {
        "unknown": "expected_at = 0",
        "repeated": "size(filter(names, name -> name = column_name)) > 1",
        "missing": "position IS NULL",
        "moved": "expected_at > 0 AND position != expected_at",
    }
    return (
        headers.join(files, "file_id")
        .select(
            "*",
            *named_columns(
                names=parse_header_names("record"), expected=_layout_expr(layouts)
            ),
        )
        .select(
            "*", *named_columns(column_name="explode(array_union(names, expected))")
        )
        .select(
            "*",
            *named_columns(
                position="int(nullif(array_position(names, column_name), 0))",
                expected_at="array_position(expected, column_name)",
            ),
        )
        .select(
            "*",
            explode_records(
                {"issue": literal(name), "applies": issues[name]} for name in issues
            ),
        )
        .filter("applies")
        .select("file_id", "column_name", "issue", "dataset", "position")
    )


def _layout_expr(layouts: Layouts) -> str:
    cases = (
        f"WHEN {literal(dataset)} THEN {array_of(map(literal, columns))}"
        for dataset, columns in layouts.items()
    )
    return f"CASE dataset {' '.join(cases)} END"
