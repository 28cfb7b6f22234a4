"""Refresh the scored dataset export at the fixed path that a dashboard reads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from loanloom.functions import risk
from loanloom.functions.sql_text import literal, named_columns, total
from loanloom.plans.features.delinquency import ONSET_DAYS
from loanloom.plans.portfolio.publishing import validate_and_publish_runs
from loanloom.plans.warehouse.views import MODEL_DATASET
from loanloom.schemas import SCORES
from loanloom.sources.csv_export import CsvExport
from loanloom.sources.storage import materialize
from loanloom.sources.warehouse import Warehouse


def refresh_export_per_run(
    warehouse: Warehouse, uploads: DataFrame, export: CsvExport
) -> DataFrame:
    """Write an initial export and refresh it after each published run.

    Returns the export's control totals initially and after every run, including rejected ones.
    Only the scores change between exports, so the features are materialized once.
    """
    dataset = materialize(MODEL_DATASET.over(warehouse))

    def join_current_scores() -> DataFrame:
        return dataset.join(
            warehouse.read(SCORES).select("loan_id", "pd_score"), "loan_id", "left"
        )

    def refresh_and_summarise(run_no: int | None, should_refresh: bool) -> DataFrame:
        if should_refresh:
            export.write(join_current_scores())
        totals_df = compute_control_totals(export.read(join_current_scores().schema))
        run_cols = named_columns(
            run_no=f"int({literal(run_no)})", refreshed=str(should_refresh)
        )
        return materialize(totals_df.select(*run_cols, "*"))

    summaries = [refresh_and_summarise(None, True)]
    summaries += [
        refresh_and_summarise(run.run_no, run.is_valid)
        for run in validate_and_publish_runs(warehouse, uploads)
    ]
    return reduce(DataFrame.union, summaries)


def compute_control_totals(export_df: DataFrame) -> DataFrame:
    """Compute row counts and expected-loss totals for reconciling a dashboard with the export."""
    loss_expr = risk.expected_loss("pd_score", "principal")
    return export_df.agg(
        *named_columns(
            n_rows="count(*)",
            n_scored="count(pd_score)",
            n_flagged=f"count_if({risk.flagged()})",
            expected_loss=total(loss_expr),
            late_expected_loss=total(loss_expr, f"max_dpd >= {ONSET_DAYS}"),
        )
    )
