"""Model explainability: per-loan reason codes and permutation feature importance."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanloom.functions import risk
from loanloom.functions.sql_text import (
    array_of,
    create_label_df,
    literal,
    named_columns,
)
from loanloom.operators.ordered import running_totals
from loanloom.operators.ranking import roc_auc
from loanloom.operators.sizing import repartition_if_large
from loanloom.operators.split import SEED
from loanloom.plans.features.distributions import FeatureColumns
from loanloom.plans.modelling.scorecard import Scorecard
from loanloom.sources.storage import materialize

N_REASONS = 3
N_SHUFFLES = 5


def compute_reason_codes(
    dataset_df: DataFrame, model: Scorecard, n_reasons: int = N_REASONS
) -> DataFrame:
    """Return the features that raise each loan's log-odds most over the missing-value baseline.

    Contributions are ranked at nine decimal places so floating-point noise does not affect the
    order. Ranking uses a per-row array sort, which avoids a shuffle.
    """
    point_exprs = model.points()
    feature_names = FeatureColumns.of(dataset_df).names
    contribution_exprs = {
        name: f"{point_exprs.get(name, '0D')} - {model.missing_points(name)}"
        for name in feature_names
    }
    candidates_expr = array_of(
        f"struct(-rint({name} * 1e9) AS place, {literal(name)} AS feature, {name} AS contribution)"
        for name in feature_names
    )
    top_reasons_expr = f"slice(sort_array({candidates_expr}), 1, {n_reasons})"
    return (
        model.look_up(dataset_df)
        .select("loan_id", *named_columns(**contribution_exprs))
        .selectExpr("loan_id", f"posexplode({top_reasons_expr}) AS (index, reason)")
        .filter("reason.place < 0")
        .selectExpr(
            "loan_id",
            "index + 1 AS reason_rank",
            "reason.feature",
            "reason.contribution",
        )
    )


def compute_permutation_importance(
    dataset_df: DataFrame,
    model: Scorecard,
    n_repeats: int = N_SHUFFLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute the mean drop in exact ROC-AUC when each feature is permuted across all loans.

    The model is additive, so permuting a feature only replaces its points with another loan's, and
    one permutation can be reused for all features. Points are summed from scratch in the model's
    feature order so that loans with equal values tie exactly.
    """
    point_exprs = model.points()
    loans_df = materialize(
        model.look_up(dataset_df).select(
            "loan_id",
            *named_columns(
                defaulted=risk.defaulted("default_flag"),
                points=array_of(point_exprs.values()),
            ),
        )
    )
    n_loans = loans_df.count()
    n_rows = n_loans * (n_repeats + 1)

    def repartition_and_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
        return repartition_if_large(left, n_rows, key).join(
            repartition_if_large(right, n_rows, key), key
        )

    # Ordering 0 is the reference; every other ordering supplies a donor loan for each position.
    orderings_df = loans_df.select(
        "loan_id", *named_columns(shuffle=f"explode(sequence(0, {n_repeats}))")
    )
    orderings_df = orderings_df.select(
        "*", *named_columns(draw=f"xxhash64({seed}, shuffle, loan_id)")
    )
    positions_df = running_totals(
        orderings_df, ["draw"], {"place": "1"}, ["shuffle"], n_rows=n_rows
    )
    reference_order_df = positions_df.filter("shuffle = 0").select(
        "place_running", "loan_id"
    )
    reference_loans_df = repartition_and_join(reference_order_df, loans_df, "loan_id")
    donors_df = repartition_and_join(
        positions_df.filter("shuffle > 0"), loans_df, "loan_id"
    )
    donor_points_df = donors_df.selectExpr("place_running", "shuffle", "points AS lent")
    permuted_exprs = {
        name: f"if(swap = {k}, lent[{k}], points[{k}])"
        for k, name in enumerate(point_exprs)
    }
    permuted_df = (
        repartition_and_join(reference_loans_df, donor_points_df, "place_running")
        .selectExpr("*", "posexplode(lent) AS (swap, borrowed)")
        .select(
            "defaulted",
            "shuffle",
            "swap",
            *named_columns(pd_score=model.probability(permuted_exprs)),
        )
    )
    baseline_exprs = {name: f"points[{k}]" for k, name in enumerate(point_exprs)}
    baseline_df = loans_df.select(
        "defaulted", *named_columns(pd_score=model.probability(baseline_exprs))
    )
    base_auc = (
        f"double({literal(roc_auc(baseline_df, n_rows=n_loans).first().roc_auc)})"
    )
    auc_drops_df = (
        roc_auc(
            permuted_df, ["shuffle", "swap"], n_loans * n_repeats * len(point_exprs)
        )
        .groupBy("swap")
        .agg(*named_columns(drops=f"sort_array(collect_list({base_auc} - roc_auc))"))
    )
    # Features that the model does not use have no AUC drops and get zero importance.
    names = FeatureColumns.of(dataset_df).names
    indexes = {name: k for k, name in enumerate(point_exprs)}
    features_df = create_label_df(
        dataset_df.sparkSession, feature=names, swap=[indexes.get(n, -1) for n in names]
    )
    mean_drop = f"aggregate(drops, 0D, (so_far, drop) -> so_far + drop) / {n_repeats}"
    return (
        features_df.join(auc_drops_df, "swap", "left")
        .select(
            "feature",
            *named_columns(
                base_auc=base_auc, auc_drop=f"coalesce({mean_drop}, 0 * base_auc)"
            ),
        )
        .select(
            "feature",
            "base_auc",
            *named_columns(shuffled_auc="base_auc - auc_drop"),
            "auc_drop",
        )
    )
