"""Validate applications and route them to the client and loan tables or to quarantine."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from loanloom.functions.conversions import exceeds_max_length
from loanloom.functions.sql_text import named_columns
from loanloom.operators.skew import join_summary
from loanloom.schemas import CLIENT_VALUES, CLIENTS, LOAN_VALUES, LOANS, TableSpec

_VALUES = (*CLIENT_VALUES, *LOAN_VALUES)
_TOO_LONG = exceeds_max_length({**CLIENTS.max_lengths, **LOANS.max_lengths})


def screen(applications: DataFrame, load_keys: Sequence[str] = ()) -> DataFrame:
    """Validate and deduplicate to one row per id and ``load_keys``, including the null id.

    A non-null id is ``accepted`` if all its rows are equal and within the column length limits.
    Equality is checked by comparing min and max, which allows partial aggregation before the
    shuffle. If a collation treats different strings as equal, the smallest by code point is kept.
    """
    row_struct = f"struct({', '.join(_VALUES)})"
    return (
        applications.groupBy("loan_id", *load_keys)
        .agg(
            *named_columns(
                conflict=f"min({row_struct}) != max({row_struct})",
                too_long=f"any({_TOO_LONG})",
            ),
            *named_columns(**_min_aggregates(applications, _VALUES)),
        )
        .selectExpr(
            *load_keys,
            "loan_id",
            "loan_id AS client_id",
            *_VALUES,
            "conflict",
            "too_long",
        )
        .select(
            "*",
            *named_columns(
                accepted="loan_id IS NOT NULL AND NOT conflict AND NOT too_long"
            ),
        )
        .drop("too_long")
    )


def _min_aggregates(df: DataFrame, names: Iterable[str]) -> dict[str, str]:
    string_columns = {name for name, dtype in df.dtypes if dtype.startswith("string")}
    return {
        name: f"min({name}{' COLLATE UTF8_BINARY' * (name in string_columns)})"
        for name in names
    }


def rejects(applications: DataFrame, screened: DataFrame) -> DataFrame:
    """Return every application row whose id was rejected, with the rejection ``reason``."""
    rejected_ids = screened.filter("NOT accepted").select("loan_id")
    reason = f"""CASE WHEN loan_id IS NULL THEN 'bad_id'
                      WHEN {_TOO_LONG} THEN 'too_long'
                      ELSE 'conflict' END"""
    return (
        join_summary(
            applications, rejected_ids, ["loan_id"], "left_semi", nulls_match=True
        )
        .select("*", *named_columns(reason=reason))
        .drop(*_VALUES)
    )


def get_strict_load_candidates(applications: DataFrame, spec: TableSpec) -> DataFrame:
    """Return a strict load's insert candidates: one loan per row with an id, or distinct clients."""
    candidates = applications.filter("loan_id IS NOT NULL").selectExpr(
        "*", "loan_id AS client_id"
    )
    if spec != CLIENTS:
        return candidates
    grouped = candidates.groupBy(
        *named_columns(**{f"_{name}": name for name in spec.columns})
    )
    return grouped.agg(
        *named_columns(**_min_aggregates(candidates, spec.columns))
    ).select(*spec.columns)


def exclude_existing_keys(
    df: DataFrame, stored: DataFrame, spec: TableSpec
) -> DataFrame:
    """Drop rows whose key already exists. Loads are insert-only, so the first version is kept."""
    return df.select(*spec.columns).join(stored.select(spec.key), spec.key, "left_anti")


def get_loan_ids_after_load(screened: DataFrame, stored_loans: DataFrame) -> DataFrame:
    """Return the loan ids that would exist after inserting the accepted applications."""
    new_loans = exclude_existing_keys(screened.filter("accepted"), stored_loans, LOANS)
    return stored_loans.select("loan_id").union(new_loans.select("loan_id"))
