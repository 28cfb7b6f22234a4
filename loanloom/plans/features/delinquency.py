"""Instalment-level delinquency analyses: arrears, roll rates, spells and survival curves.

Payments are grouped into instalments by loan, due day and instalment number; rows with a null in
any of these keys are dropped. A loan's instalments are ordered by due day, then by number.

Pooled accounts are skewed keys with too many instalments for one task. Order-dependent logic
therefore uses ``operators.ordered``, which slices them and uses plain windows for all other loans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanloom.functions.sql_text import sum_amounts, named_columns
from loanloom.operators.ordered import (
    apply_by_group_size,
    running_totals,
    with_previous,
)
from loanloom.schemas import MONEY, PAYMENT_VALUES

# Lower bounds, in days past due, of the delinquency buckets after "on time".
DPD_BUCKETS = (1, 30, 60, 90)
ONSET_DAYS = 30

_INSTALMENT_ORDER = ["due_day_offset", "instalment_no"]
_INSTALMENT_KEY = ["loan_id", *_INSTALMENT_ORDER]
_MAX_DPD = "max(coalesce(dpd_days, 0))"


def aggregate_instalments(payments: DataFrame) -> DataFrame:
    """Deduplicate payments and aggregate them to one row per instalment."""
    return (
        payments.dropna(subset=_INSTALMENT_KEY)
        .select(*PAYMENT_VALUES)
        .distinct()
        .groupBy(*_INSTALMENT_KEY)
        .agg(
            *named_columns(
                n_pieces="count(*)",
                owed=f"CAST(max(coalesce(due_amount, 0)) AS {MONEY})",
                paid=sum_amounts("paid_amount"),
                last_pay_day="max(pay_day_offset)",
                delay=_MAX_DPD,
            )
        )
    )


def compute_arrears(payments: DataFrame) -> DataFrame:
    """Return each instalment with its loan's cumulative arrears, negative when overpaid."""
    return apply_by_group_size(payments, "loan_id", _compute_arrears)


def _compute_arrears(payments: DataFrame, sliced: bool) -> DataFrame:
    instalments = aggregate_instalments(payments).drop("delay")
    return running_totals(
        instalments, _INSTALMENT_ORDER, {"short": "owed - paid"}, ["loan_id"], sliced
    ).select(
        *instalments.columns,
        *named_columns(arrears="CAST(short_running AS decimal(38,2))"),
    )


def compute_roll_rates(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Compute each product's DPD bucket transition rates between consecutive instalments."""
    roll_rate = "n_moves / sum(n_moves) OVER (PARTITION BY product_type, from_bucket)"
    return (
        apply_by_group_size(payments, "loan_id", _count_transitions_per_loan)
        .join(loans.select("loan_id", "product_type"), "loan_id")
        .groupBy("product_type", "from_bucket", "to_bucket")
        .agg(*named_columns(n_moves="sum(n_moves)"))
        .select("*", *named_columns(roll_rate=roll_rate))
    )


def _count_transitions_per_loan(payments: DataFrame, sliced: bool) -> DataFrame:
    """Count bucket transitions, returning at most 25 rows per loan regardless of its size."""
    bucket_cases = " ".join(
        f"WHEN delay >= {days} THEN {days}" for days in reversed(DPD_BUCKETS)
    )
    buckets = _aggregate_instalment_dpd(payments).select(
        *_INSTALMENT_KEY, *named_columns(bucket=f"CASE {bucket_cases} ELSE 0 END")
    )
    return (
        with_previous(buckets, _INSTALMENT_ORDER, "bucket", ["loan_id"], sliced)
        .filter("previous_bucket IS NOT NULL")
        .groupBy(
            "loan_id", *named_columns(from_bucket="previous_bucket", to_bucket="bucket")
        )
        .agg(*named_columns(n_moves="count(*)"))
    )


def find_delinquency_spells(payments: DataFrame) -> DataFrame:
    """Find spells of consecutive late instalments per loan; ``cured`` if an on-time one follows."""
    return apply_by_group_size(payments, "loan_id", _find_delinquency_spells)


def _find_delinquency_spells(payments: DataFrame, sliced: bool) -> DataFrame:
    """Group late instalments by the running count of on-time ones (gaps and islands)."""
    on_time_flag = {"timely": "int(delay <= 0)"}
    spells = (
        running_totals(
            _aggregate_instalment_dpd(payments),
            _INSTALMENT_ORDER,
            on_time_flag,
            ["loan_id"],
            sliced,
        )
        .filter("delay > 0")
        .groupBy("loan_id", "timely_running")
        .agg(
            *named_columns(
                first_due_day="min(due_day_offset)",
                last_due_day="max(due_day_offset)",
                n_instalments="count(*)",
                max_dpd="max(delay)",
                cured="timely_running < max(timely_total)",
            )
        )
    )
    return running_totals(
        spells, ["timely_running"], {"spell": "1"}, ["loan_id"], sliced
    ).selectExpr(
        "loan_id",
        "spell_running AS spell_no",
        "first_due_day",
        "last_due_day",
        "n_instalments",
        "max_dpd",
        "cured",
    )


def compute_survival_curve(
    payments: DataFrame, loans: DataFrame, dpd_threshold: int = ONSET_DAYS
) -> DataFrame:
    """Compute each product's Kaplan-Meier curve of instalments until ``dpd_threshold`` is reached.

    A loan that never reaches it is censored at its last instalment. The window functions run on
    the aggregated curve, which has one row per product and instalment number.
    """
    event_times = (
        payments.filter("instalment_no IS NOT NULL")
        .groupBy("loan_id")
        .agg(
            *named_columns(
                onset=f"min(instalment_no) FILTER (WHERE dpd_days >= {dpd_threshold})",
                last="max(instalment_no)",
            )
        )
    )
    window_spec = "PARTITION BY product_type ORDER BY instalment_no"
    survival = f"exp(sum(log1p(-n_onsets / n_at_risk)) OVER ({window_spec}))"
    return (
        event_times.join(loans.select("loan_id", "product_type"), "loan_id")
        .groupBy("product_type", *named_columns(instalment_no="coalesce(onset, last)"))
        .agg(
            *named_columns(
                n_onsets="count(onset)", n_censored="count_if(onset IS NULL)"
            )
        )
        .select(
            "product_type",
            "instalment_no",
            *named_columns(
                n_at_risk=f"sum(n_onsets + n_censored) OVER ({window_spec} DESC)"
            ),
            "n_onsets",
            "n_censored",
        )
        .select(
            "*", *named_columns(survival=f"if(n_onsets = n_at_risk, 0D, {survival})")
        )
    )


def _aggregate_instalment_dpd(payments: DataFrame) -> DataFrame:
    return (
        payments.dropna(subset=_INSTALMENT_KEY)
        .groupBy(*_INSTALMENT_KEY)
        .agg(*named_columns(delay=_MAX_DPD))
    )
