"""Walk-forward backtest of the default model, retrained yearly on point-in-time data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from loanloom.functions.sql_text import array_of, named_columns
from loanloom.operators.ranking import roc_auc
from loanloom.operators.skew import join_summary
from loanloom.plans.features.distributions import FeatureColumns
from loanloom.plans.modelling.fitting import fit_models, with_default_label
from loanloom.schemas import REPORTING_DATE
from loanloom.sources.storage import materialize


def replay_yearly_training(
    dataset_df: DataFrame,
    dates_df: DataFrame,
    defaults_df: DataFrame,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Score each vintage with a model trained on all earlier vintages.

    Training labels are as of 1 January of the scored vintage. Scores and ROC-AUC are null for a
    vintage whose training labels do not include both classes.
    """
    applications_df = dates_df.filter(f"applied_on <= DATE '{as_of}'")
    df = with_default_label(
        dataset_df.join(
            applications_df.selectExpr("loan_id", "year(applied_on) AS vintage"),
            "loan_id",
        ).join(
            defaults_df.selectExpr("loan_id", "year(defaulted_on) AS default_year"),
            "loan_id",
            "left",
        )
    )
    vintages = sorted(row.vintage for row in df.select("vintage").distinct().collect())
    vintages_expr = f"CAST({array_of(map(str, vintages))} AS array<int>)"
    df = df.select(
        "*", *named_columns(card=f"int(array_position({vintages_expr}, vintage)) - 1")
    )
    later_samples_expr = (
        f"filter(sequence(0, {len(vintages) - 1}), other -> other > card)"
    )
    label_expr = (
        f"int((defaulted = 1 AND default_year < {vintages_expr}[sample]) IS TRUE)"
    )
    model = fit_models(
        df, FeatureColumns.of(dataset_df), label=label_expr, samples=later_samples_expr
    ).model

    score_columns = ("loan_id", "vintage", "card", "defaulted", "pd_score")
    scored_df = materialize(model.score(df, "card").select(*score_columns))
    train_counts_df = (
        df.select("*", *named_columns(sample=f"explode({later_samples_expr})"))
        .groupBy("sample")
        .agg(*named_columns(n_train="count(*)", n_train_defaults=f"sum({label_expr})"))
        .withColumnRenamed("sample", "card")
    )
    metrics_df = materialize(
        train_counts_df.join(roc_auc(scored_df.dropna(), ["card"]), "card", "left")
    )
    return join_summary(
        scored_df, metrics_df, ["card"], "left", spread_by=["loan_id"]
    ).select(
        "loan_id",
        "vintage",
        *named_columns(
            default_flag="defaulted",
            n_train="coalesce(n_train, 0)",
            n_train_defaults="coalesce(n_train_defaults, 0)",
        ),
        "pd_score",
        *named_columns(vintage_auc="roc_auc"),
    )
