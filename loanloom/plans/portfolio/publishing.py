"""Publish scores to the staging table read by the score and expected-loss views."""

from __future__ import annotations

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row

from loanloom.functions.conversions import finite
from loanloom.functions.sql_text import named_columns, total
from loanloom.schemas import SCORES
from loanloom.sources.storage import unique_name
from loanloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

VIOLATION_COLUMNS = ("n_null_ids", "n_repeated_ids", "n_not_finite")


def as_staged_scores(scored_df: DataFrame) -> DataFrame:
    """Map internally computed scores to the staging schema, with null external run metadata."""
    return scored_df.select(
        "loan_id", "pd_score", *named_columns(run_no="NULL", scored_at="NULL")
    )


def validate_runs(uploads: DataFrame) -> DataFrame:
    """Validate each run by counting null IDs, duplicate IDs and non-finite scores."""
    is_non_finite = f"pd_score IS NOT NULL AND {finite('pd_score')} IS NULL"
    return (
        uploads.groupBy("run_no", "loan_id")
        .agg(*named_columns(n="count(*)", not_finite=f"count_if({is_non_finite})"))
        .groupBy("run_no")
        .agg(
            *named_columns(
                n_rows="sum(n)",
                n_null_ids=total("n", "loan_id IS NULL"),
                n_repeated_ids="count_if(n > 1 AND loan_id IS NOT NULL)",
                n_not_finite="sum(not_finite)",
            )
        )
        .select("*", *named_columns(is_valid=" + ".join(VIOLATION_COLUMNS) + " = 0"))
    )


def validate_and_publish_runs(
    warehouse: Warehouse, uploads: DataFrame
) -> Iterator[Row]:
    """Publish valid runs in order, yielding every run's validation result after processing it.

    A valid run atomically overwrites the table. Rejected runs are logged with their violations.
    """
    for run in sorted(validate_runs(uploads).collect()):
        if run.is_valid:
            run_label = f"run-{run.run_no}-{unique_name()}"
            warehouse.table(SCORES).replace(
                uploads.filter(f"run_no = {run.run_no}"), run_label
            )
        else:
            violations = {
                column: run[column] for column in VIOLATION_COLUMNS if run[column]
            }
            log.warning("scoring run %d refused: %s", run.run_no, violations)
        yield run


def publish_runs(warehouse: Warehouse, uploads: DataFrame) -> int | None:
    """Publish all valid runs and return the last published run number, or None if none is valid."""
    return max(
        (
            run.run_no
            for run in validate_and_publish_runs(warehouse, uploads)
            if run.is_valid
        ),
        default=None,
    )
