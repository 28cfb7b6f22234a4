"""The eight per-loan repayment features. Payments are not deduplicated, and nulls count as 0."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.functions.sql_text import array_of, named_columns
from loanloom.plans.warehouse.typed_rows import TypingRules, typed_payments
from loanloom.schemas import PAY_FEATURES, TableSpec
from loanloom.sources.storage import materialize
from loanloom.sources.tables import Table

LOOKBACK_DAYS = (90, 180, 365, 730)

IS_UNDERPAID = "coalesce(paid_amount, 0) < coalesce(due_amount, 0)"
IS_MISSED = "coalesce(paid_amount, 0) = 0"

# Unlike an average, these aggregates can be merged across batches of payments.
_TOTAL_AGGREGATES = {
    "n_instalments": "count(*)",
    "dpd_total": "sum(coalesce(dpd_days, 0))",
    "max_dpd": "max(coalesce(dpd_days, 0))",
    **{f"cnt_dpd{days}p": f"count_if(dpd_days >= {days})" for days in (30, 60, 90)},
    "cnt_underpay": f"count_if({IS_UNDERPAID})",
    "cnt_missed": f"count_if({IS_MISSED})",
}
_MERGE_AGGREGATES = {
    name: f"{'max' if name == 'max_dpd' else 'sum'}({name})"
    for name in _TOTAL_AGGREGATES
}
# The average is truncated to whole days.
_AVG_DPD_TEMPLATE = "int({dpd_total} div {n_instalments})"

FEATURE_AGGREGATES = {
    name: _TOTAL_AGGREGATES.get(name, _AVG_DPD_TEMPLATE.format(**_TOTAL_AGGREGATES))
    for name in PAY_FEATURES
}

FEATURE_TABLE = TableSpec(
    "dwh",
    "loan_pay_features",
    {
        "loan_id": "bigint",
        **{name: "int" if name.endswith("_dpd") else "bigint" for name in PAY_FEATURES},
        "dpd_total": "bigint",
    },
    key="loan_id",
)


def compute_pay_features(
    payments: DataFrame, keys: Sequence[str] = ("loan_id",), **extra_aggs: str
) -> DataFrame:
    """Compute the repayment features and any ``extra_aggs`` from batch or streaming payments."""
    return payments.groupBy(*keys).agg(
        *named_columns(**FEATURE_AGGREGATES, **extra_aggs)
    )


def compute_mergeable_features(
    payments: DataFrame, keys: Sequence[str] = ("loan_id",)
) -> DataFrame:
    """Compute the features plus ``dpd_total``, needed to recompute the average on merge."""
    return compute_pay_features(
        payments, keys, dpd_total=_TOTAL_AGGREGATES["dpd_total"]
    )


def merge_features(
    partial_aggs: DataFrame, keys: Sequence[str] = ("loan_id",)
) -> DataFrame:
    """Merge partial aggregates from ``compute_mergeable_features``, matching a full recompute."""
    avg_dpd = _AVG_DPD_TEMPLATE.format(**_MERGE_AGGREGATES)
    merged = partial_aggs.groupBy(*keys).agg(
        *named_columns(**_MERGE_AGGREGATES, avg_dpd=avg_dpd)
    )
    return merged.select(*keys, *PAY_FEATURES, "dpd_total")


def refresh_feature_table(table: Table, new_payments: DataFrame, label: str) -> None:
    """Merge payments into the feature table, upserting only affected loans. Idempotent by label."""
    if table.has(label):
        return
    changes = materialize(compute_mergeable_features(new_payments))
    affected_rows = table.read_for(changes).join(changes, "loan_id", "left_semi")
    table.upsert(merge_features(affected_rows.unionByName(changes)), label)


def diff_feature_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``after`` snapshot with each loan's new payment count and change type."""
    change_type = """CASE WHEN n_before IS NULL THEN 'inserted'
                     WHEN n_before < n_instalments THEN 'updated'
                     ELSE 'unchanged' END"""
    previous_counts = before.selectExpr("loan_id", "n_instalments AS n_before")
    return after.join(previous_counts, "loan_id", "left").select(
        "loan_id",
        *PAY_FEATURES,
        *named_columns(
            n_new="n_instalments - coalesce(n_before, 0)", change=change_type
        ),
    )


def compute_lookback_features(
    payments: DataFrame, lookback_days: Sequence[int] = LOOKBACK_DAYS
) -> DataFrame:
    """Compute features over the instalments due in each lookback window before the application.

    The windows are nested, so each payment is aggregated once, in the shortest window containing
    it. Only those partial aggregates are rolled up into the longer windows.
    """
    lookback_days = sorted(lookback_days)
    shortest_window_cases = " ".join(
        f"WHEN due_day_offset >= {-days} THEN {days}" for days in lookback_days
    )
    recent_payments = payments.filter(
        f"due_day_offset BETWEEN {-lookback_days[-1]} AND 0"
    )
    recent_payments = recent_payments.select(
        "*", *named_columns(shortest=f"CASE {shortest_window_cases} END")
    )
    partial_aggs = (
        compute_mergeable_features(recent_payments, ["loan_id", "shortest"])
        .select(
            "*",
            *named_columns(
                lookback_days=f"explode({array_of(map(str, lookback_days))})"
            ),
        )
        .filter("lookback_days >= shortest")
    )
    return merge_features(partial_aggs, ["loan_id", "lookback_days"]).drop("dpd_total")


def compute_lenient_features(raw_payments: DataFrame) -> DataFrame:
    """Compute features accepting offsets like ``-412.0``, and report what strict casting loses."""
    has_decimal_offset = (
        "(contains(days_instalment, '.') OR contains(days_entry_payment, '.'))"
    )
    payments = typed_payments(raw_payments, TypingRules(whole_floats=True))
    return compute_pay_features(
        payments.filter("loan_id IS NOT NULL"),
        n_recovered=f"count_if({has_decimal_offset} AND dpd_days IS NOT NULL)",
        strict_max_dpd=f"max(if({has_decimal_offset}, 0, coalesce(dpd_days, 0)))",
    )
