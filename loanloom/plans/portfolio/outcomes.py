"""Observed loan outcomes: default timing and realised losses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from loanloom.functions import risk
from loanloom.functions.sql_text import literal, sum_amounts, named_columns, total
from loanloom.schemas import REPORTING_DATE


def build_collection_cases(
    loans: DataFrame, defaults: DataFrame, recoveries: DataFrame
) -> DataFrame:
    """Return defaulted loans with a positive ``balance``, adding ``recovered`` and ``is_settled``.

    Recoveries are deduplicated and aggregated per loan before the join, so a pooled account
    contributes only one row to it.
    """
    recovery_totals = (
        recoveries.select("recovery_id", "loan_id", "amount")
        .distinct()
        .groupBy("loan_id")
        .agg(*named_columns(amount=sum_amounts("amount")))
    )
    return (
        loans.filter("status_default = 1")
        .join(defaults.filter("balance > 0"), "loan_id")
        .join(recovery_totals, "loan_id", "left")
        .select(
            *loans.columns,
            "balance",
            *named_columns(
                recovered="coalesce(amount, 0)", is_settled="closed_on IS NOT NULL"
            ),
        )
    )


def backtest_expected_loss(
    exposures: DataFrame, dates: DataFrame, cases: DataFrame
) -> DataFrame:
    """Compare expected loss with observed outcomes by product and vintage year.

    The loss is recomputed by successively substituting actual defaults, balances and recoveries.
    """
    settled_cases = cases.filter("is_settled").select("loan_id", "balance", "recovered")
    lgd = literal(risk.LOSS_GIVEN_DEFAULT)
    is_default = "status_default = 1"
    return (
        exposures.join(dates, "loan_id", "left")
        .join(settled_cases, "loan_id", "left")
        .groupBy("product_type", *named_columns(vintage="year(applied_on)"))
        .agg(
            *named_columns(
                n_loans="count(*)",
                n_defaults=f"count_if({is_default})",
                n_settled="count(balance)",
                settled_balance=sum_amounts("balance"),
                recovered=sum_amounts("recovered"),
                expected=total("el"),
                of_defaults=sum_amounts("principal", is_default),
                of_unsettled=sum_amounts(
                    "principal", f"{is_default} AND balance IS NULL"
                ),
            )
        )
        .select(
            "*",
            *named_columns(
                realised_lgd="try_divide(double(settled_balance - recovered), settled_balance)",
                expected_loss="expected",
                with_defaults=f"{lgd} * of_defaults",
                with_balances=f"{lgd} * (of_unsettled + settled_balance)",
                with_recoveries=f"{lgd} * of_unsettled + (settled_balance - recovered)",
            ),
        )
        .drop("expected", "of_defaults", "of_unsettled")
    )


def compute_vintage_curves(
    loans: DataFrame,
    dates: DataFrame,
    defaults: DataFrame,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Compute cumulative defaults by product, monthly cohort and age in months, up to ``as_of``.

    Loans are pre-aggregated by cohort and age at default before exploding by month, so the cost
    of the explode does not grow with cohort size.
    """
    as_of_expr = f"DATE '{as_of}'"
    cohort_cols = ["product_type", "vintage"]

    def build_age_expr(date_expr: str) -> str:
        return f"greatest(12 * (year({date_expr}) - year(vintage)) + month({date_expr}) - month(vintage), 0)"

    is_observed_default = f"status_default = 1 AND defaulted_on <= {as_of_expr}"
    return (
        loans.join(dates.filter(f"applied_on <= {as_of_expr}"), "loan_id")
        .join(defaults, "loan_id", "left")
        .select("*", *named_columns(vintage="trunc(applied_on, 'month')"))
        .groupBy(
            *cohort_cols,
            *named_columns(
                failed_at=f"if({is_observed_default}, {build_age_expr('defaulted_on')}, NULL)"
            ),
        )
        .agg(
            *named_columns(
                n="count(*)",
                lent=sum_amounts("principal"),
                undated="count_if(status_default = 1 AND defaulted_on IS NULL)",
                owed=sum_amounts("balance"),
            )
        )
        .select(
            "*",
            *named_columns(age=f"explode(sequence(0, {build_age_expr(as_of_expr)}))"),
        )
        .groupBy(*cohort_cols, "age")
        .agg(
            *named_columns(
                n_loans="sum(n)",
                exposure=sum_amounts("lent"),
                n_undated="sum(undated)",
                n_defaults=total("n", "failed_at <= age"),
                defaulted_balance=sum_amounts("owed", "failed_at <= age"),
            )
        )
        .select("*", *named_columns(default_rate="n_defaults / n_loans"))
    )
