"""Per-loan models of loss given default (LGD) and exposure at default (EAD).

They replace a constant LGD and full-principal exposure, and are trained on historical defaults
with two targets: ``exposed_share``, the fraction of principal outstanding, and ``lost_share``, the
fraction of that exposure never recovered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanloom.functions import risk
from loanloom.functions.sql_text import literal, named_columns, total
from loanloom.operators.id_filter import IdFilter
from loanloom.plans.features.delinquency import ONSET_DAYS, aggregate_instalments
from loanloom.plans.features.distributions import FeatureColumns
from loanloom.plans.modelling.fitting import FitSettings, fit_models
from loanloom.schemas import MONEY, NUMERIC_FEATURES, PAY_FEATURES
from loanloom.sources.storage import materialize

# The targets are derived from payments, so exclude payment features to avoid target leakage.
APPLICATION_FEATURES = FeatureColumns(
    tuple(name for name in NUMERIC_FEATURES if name not in PAY_FEATURES)
)


def loss_history_from_instalments(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Derive LGD and EAD targets from the instalments of defaulted loans.

    An instalment is delinquent if it was underpaid or at least 30 days late. ``exposed_share`` is
    the fraction of principal not repaid by non-delinquent instalments. ``lost_share`` is the unpaid
    fraction of the amount due on delinquent ones.
    """
    is_delinquent = f"(delay >= {ONSET_DAYS} OR paid < owed)"
    defaulted_loans = loans.filter("status_default = 1")
    payment_totals = (
        aggregate_instalments(IdFilter(defaulted_loans, "loan_id").candidates(payments))
        .groupBy("loan_id")
        .agg(
            *named_columns(
                repaid=total("paid", f"NOT {is_delinquent}"),
                at_stake=total("owed", is_delinquent),
                recovered=total("paid", is_delinquent),
            )
        )
    )
    return defaulted_loans.join(payment_totals, "loan_id").select(
        *loans.columns,
        *named_columns(
            lost_share=_remaining_share_expr("recovered", "at_stake"),
            exposed_share=_remaining_share_expr("repaid", "principal"),
        ),
    )


def loss_history_from_collections(cases: DataFrame) -> DataFrame:
    """Derive LGD and EAD targets from collection cases. ``lost_share`` is null for open cases."""
    return cases.select(
        "*",
        *named_columns(
            lost_share=f"if(is_settled, {_remaining_share_expr('recovered', 'balance')}, NULL)",
            exposed_share=f"1 - {_remaining_share_expr('balance', 'principal')}",
        ),
    )


def predict_expected_loss(
    history: DataFrame, clients: DataFrame, loans: DataFrame, scores: DataFrame
) -> DataFrame:
    """Predict ``lgd``, ``ead`` and ``el`` for each loan, alongside the baseline ``flat_el``.

    Both targets use fractional logistic regression, which bounds predictions to [0, 1]. A target
    that is always 0 or always 1 is predicted as that value. The baseline constants are used as a
    fallback only when a target has no history.
    """
    targets_df = materialize(
        history.join(clients, "client_id", "left")
        .selectExpr(
            "*", "posexplode(array(lost_share, exposed_share)) AS (target, share)"
        )
        .filter("share IS NOT NULL")
    )
    settings = FitSettings(balanced=False)
    model = fit_models(
        targets_df, APPLICATION_FEATURES, [1.0], settings, "share", "array(target)"
    ).model
    target_means = dict(targets_df.groupBy("target").avg("share").collect())
    lgd_expr = (
        f"coalesce(lost, {literal(target_means.get(0, risk.LOSS_GIVEN_DEFAULT))})"
    )
    ead_ratio_expr = f"coalesce(exposed, {literal(target_means.get(1, 1.0))})"

    df = loans.join(scores.select("loan_id", "pd_score"), "loan_id", "left")
    df = df.join(clients, "client_id", "left")
    return model.score(model.score(df, "0", "lost"), "1", "exposed").select(
        "loan_id",
        *named_columns(
            pd="coalesce(pd_score, 0D)",
            lgd=lgd_expr,
            ead=f"CAST(principal * CAST({ead_ratio_expr} AS decimal(13,12)) AS {MONEY})",
            el="pd * lgd * double(ead)",
            flat_el=risk.expected_loss("pd", "principal"),
        ),
    )


def _remaining_share_expr(amount_col: str, total_col: str) -> str:
    return f"CASE WHEN {total_col} > 0 THEN least(greatest(1 - double({amount_col}) / {total_col}, 0D), 1D) END"
