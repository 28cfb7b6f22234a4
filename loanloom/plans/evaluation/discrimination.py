"""Discrimination metrics: how well scores rank defaults above non-defaults."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame

from loanloom.functions import risk
from loanloom.functions.sql_text import (
    explode_records,
    literal,
    sum_amounts,
    named_columns,
    total,
)
from loanloom.operators.ordered import running_totals
from loanloom.operators.ranking import AUC, roc_auc, cumulative_counts_by_score
from loanloom.schemas import MONEY_TOTAL

SEGMENT_FEATURES = (
    "gender",
    "education",
    "family_status",
    "region_rating",
    "product_type",
)


def scored_loans(loans_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Inner-join loans to scores that are valid probabilities and add the ``defaulted`` label."""
    labelled_df = loans_df.select(
        "*", *named_columns(defaulted=risk.defaulted("status_default"))
    )
    return labelled_df.join(scores_df.filter(risk.IS_PROBABILITY), "loan_id")


def auc_and_gini(scored_df: DataFrame) -> DataFrame:
    """Return one row with the class counts, exact ROC-AUC and Gini coefficient."""
    return roc_auc(scored_df).select("*", *named_columns(gini="2 * roc_auc - 1"))


def auc_interval(scored_df: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Return the exact ROC-AUC and its DeLong confidence interval, using ranks without resampling.

    A loan's placement value is the fraction of the opposite class it is ranked correctly against.
    """
    placements = {
        "defaults": "try_divide(others_running - others / 2, others_total)",
        "others": "1 - try_divide(defaults_running - defaults / 2, defaults_total)",
    }
    aggs = {"auc": AUC}
    for name, placement in placements.items():
        aggs[f"n_{name}"] = f"sum({name})"
        aggs[f"squares_{name}"] = f"sum({name} * pow({placement}, 2))"
    variance = " + ".join(
        f"try_divide(greatest(try_divide(squares_{name}, n_{name}) - auc * auc, 0), n_{name} - 1)"
        for name in placements
    )
    margin = f"{literal(NormalDist().inv_cdf((1 + confidence) / 2))} * sqrt({variance})"
    bounds = {
        "roc_auc": "auc",
        "ci_low": f"greatest(auc - {margin}, 0D)",
        "ci_high": f"least(auc + {margin}, 1D)",
    }
    has_min_samples = "least(n_defaults, n_others) >= 2"
    return (
        cumulative_counts_by_score(scored_df)
        .agg(*named_columns(**aggs))
        .select(
            *named_columns(
                **{
                    name: f"if({has_min_samples}, {sql}, NULL)"
                    for name, sql in bounds.items()
                }
            )
        )
    )


def threshold_curve(scored_df: DataFrame) -> DataFrame:
    """Return metrics using each distinct score as the threshold, flagging loans at or above it."""
    return cumulative_counts_by_score(
        scored_df, exposure=sum_amounts("principal")
    ).select(
        *named_columns(
            threshold="pd_score",
            tp="defaults_total - defaults_running + defaults",
            fp="others_total - others_running + others",
            tpr="try_divide(tp, defaults_total)",
            fpr="try_divide(fp, others_total)",
            precision="tp / (tp + fp)",
            passed_exposure=f"CAST(exposure_running - exposure AS {MONEY_TOTAL})",
        )
    )


def gains_table(scored_df: DataFrame, n_quantiles: int = 10) -> DataFrame:
    """Return default rate, lift and cumulative gain per score quantile, numbered riskiest first."""
    loans_df = scored_df.select("loan_id", "pd_score", "defaulted")
    ranked_df = running_totals(
        loans_df, ["-pd_score", "loan_id"], {"rank": "1", "caught": "defaulted"}
    )
    decile = f"int(1 + {n_quantiles} * (rank_running - 1) div rank_total)"
    return ranked_df.groupBy(*named_columns(decile=decile)).agg(
        *named_columns(
            n_loans="count(*)",
            n_defaults="sum(defaulted)",
            min_score="min(pd_score)",
            max_score="max(pd_score)",
            default_rate="avg(defaulted)",
            lift="try_divide(avg(defaulted), max(caught_total / rank_total))",
            captured_share="try_divide(max(caught_running), max(caught_total))",
        )
    )


def segment_quality(
    scored_df: DataFrame,
    features: Sequence[str] = SEGMENT_FEATURES,
    threshold: float = risk.THRESHOLD,
) -> DataFrame:
    """Return flag rates and the exact ROC-AUC for each value of each feature, including null."""
    segments = explode_records(
        {"feature": literal(name), "segment": f"string({name})"} for name in features
    )

    def flag_rate_expr(count_expr: str) -> str:
        return f"try_divide({total(count_expr, risk.flagged(threshold))}, sum({count_expr}))"

    return (
        cumulative_counts_by_score(
            scored_df.select("defaulted", "pd_score", segments), ["feature", "segment"]
        )
        .groupBy("feature", "segment")
        .agg(
            *named_columns(
                n_loans="sum(defaults + others)",
                n_defaults="sum(defaults)",
                flagged_share=flag_rate_expr("defaults + others"),
                recall=flag_rate_expr("defaults"),
                false_alarm_rate=flag_rate_expr("others"),
                roc_auc=AUC,
            )
        )
    )


def sketched_quality(
    scored_df: DataFrame, group_col: str, n_points: int = 2000
) -> DataFrame:
    """Approximate ROC-AUC and Kolmogorov-Smirnov distance per group, without sorting the loans.

    A quantile sketch reduces each class to ``n_points`` equally weighted scores. Their CDF is
    within ``1/n_points`` of the true CDF everywhere, so the error in both metrics is at most
    ``2/n_points`` for any score distribution, which fixed bins cannot guarantee.
    """
    midpoints = ",".join(str((i + 0.5) / n_points) for i in range(n_points))
    percentiles = f"CAST(split('{midpoints}', ',') AS array<double>)"
    score_window = f"OVER (PARTITION BY {group_col} ORDER BY pd_score)"
    return (
        scored_df.groupBy(group_col, "defaulted")
        .agg(
            *named_columns(
                n="count(*)",
                points=f"percentile_approx(pd_score, {percentiles}, {5 * n_points})",
            )
        )
        .select(group_col, "defaulted", "n", *named_columns(pd_score="explode(points)"))
        .groupBy(group_col, "pd_score")
        .agg(
            *named_columns(
                defaults="count_if(defaulted = 1)",
                others="count_if(defaulted = 0)",
                all_defaults="max(n * defaulted)",
                all_others="max(n * (1 - defaulted))",
            )
        )
        .select(
            "*",
            *named_columns(
                defaults_running=f"sum(defaults) {score_window}",
                others_running=f"sum(others) {score_window}",
            ),
        )
        .groupBy(group_col)
        .agg(
            *named_columns(
                n_loans="max(all_defaults) + max(all_others)",
                n_defaults="max(all_defaults)",
                roc_auc=AUC,
                gap=f"max(abs(defaults_running - others_running)) / {n_points}",
            )
        )
        .select(
            group_col,
            "n_loans",
            "n_defaults",
            "roc_auc",
            *named_columns(ks="nvl2(roc_auc, gap, NULL)"),
        )
    )
