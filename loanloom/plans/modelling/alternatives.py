"""Alternatives to the standard model: regularisation tuning, per-product models, boosted trees."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.conversions import finite
from loanloom.functions.sql_text import (
    array_of,
    explode_records,
    create_label_df,
    literal,
    named_columns,
)
from loanloom.operators.ordered import UNBOUNDED_FRAME, running_totals
from loanloom.operators.ranking import roc_auc
from loanloom.operators.skew import join_summary
from loanloom.operators.split import SEED
from loanloom.plans.features.distributions import FeatureColumns
from loanloom.plans.modelling.fitting import fit_models, with_default_label
from loanloom.plans.modelling.scorecard import NUMERIC
from loanloom.plans.modelling.training import SplitDataset
from loanloom.sources.storage import materialize

log = logging.getLogger(__name__)

PENALTIES = (0.01, 0.1, 1.0)
N_FOLDS = 4
MIN_LOANS_PER_CLASS = 10
# Use a few shallow trees with large leaves: defaults are rare, so deeper trees overfit.
TREE_SETTINGS = {
    "maxIter": 16,
    "maxDepth": 3,
    "stepSize": 0.4,
    "minInstancesPerNode": 50,
}


def cross_validate(
    dataset_df: DataFrame, c_values: Sequence[float] = PENALTIES, n_folds: int = N_FOLDS
) -> DataFrame:
    """Run k-fold cross-validation and return the out-of-fold ROC-AUC per fold and C value."""
    df = with_default_label(dataset_df).select(
        "*", *named_columns(fold=f"int(pmod(loan_id, {n_folds}))")
    )
    other_folds_expr = f"array_remove(sequence(0, {n_folds - 1}), fold)"
    model = fit_models(
        df, FeatureColumns.of(dataset_df), c_values, samples=other_folds_expr
    ).model

    trials = [(fold, c) for fold in range(n_folds) for c in c_values]
    fold_trials_expr = (
        f"explode(sequence(fold * {len(c_values)}, (fold + 1) * {len(c_values)} - 1))"
    )
    scored_df = model.score(
        df.select("*", *named_columns(trial=fold_trials_expr)), "trial"
    )
    grid_df = create_label_df(
        dataset_df.sparkSession,
        trial=range(len(trials)),
        c=[c for _, c in trials],
        fold=[fold for fold, _ in trials],
        fitted=[trial in model.cards for trial in range(len(trials))],
    )
    n_test_expr = "coalesce(n_defaults + n_others, 0)"
    # Sum the folds in a fixed order so that floating-point error cannot break ties between C values.
    folds_window = f"OVER (PARTITION BY c ORDER BY fold {UNBOUNDED_FRAME})"
    best_c_expr = (
        "first(c) OVER (PARTITION BY fold ORDER BY mean_auc DESC NULLS LAST, c)"
    )
    return (
        grid_df.join(roc_auc(scored_df, ["trial"]), "trial", "left")
        .select(
            "c",
            "fold",
            *named_columns(n_test=n_test_expr, roc_auc="if(fitted, roc_auc, NULL)"),
        )
        .selectExpr(
            "c",
            "fold",
            f"sum(n_test) {folds_window} - n_test AS n_train",
            "n_test",
            "roc_auc",
            f"avg(roc_auc) {folds_window} AS mean_auc",
        )
        .select(
            "*", *named_columns(is_best=f"mean_auc IS NOT NULL AND c = {best_c_expr}")
        )
    )


def score_by_product(
    dataset_df: DataFrame, min_per_class: int = MIN_LOANS_PER_CLASS
) -> DataFrame:
    """Score loans with per-product models, or the portfolio model if a class has too few loans."""
    df = with_default_label(dataset_df)
    eligible_expr = (
        f"least(count_if(defaulted = 0), count_if(defaulted = 1)) >= {min_per_class}"
    )
    eligible_df = (
        df.groupBy("product_type")
        .agg(*named_columns(enough=eligible_expr))
        .filter("enough")
    )
    # Model id 0 is reserved for the portfolio model.
    numbered_df = running_totals(eligible_df, ["product_type"], {"number": "1"})
    model_ids_df = materialize(numbered_df.select("product_type", "number_running"))
    df = join_summary(
        df,
        model_ids_df,
        ["product_type"],
        "left",
        nulls_match=True,
        spread_by=["loan_id"],
    ).select("*", *named_columns(card="int(coalesce(number_running, 0))"))
    model = fit_models(
        df, FeatureColumns.of(dataset_df), samples="array_distinct(array(0, card))"
    ).model
    scored_df = model.score(df, "card")
    return scored_df.select(
        "loan_id", "product_type", *named_columns(own_model="card > 0"), "pd_score"
    )


def score_boosted_challenger(split: SplitDataset, **gbt_params: float) -> DataFrame:
    """Score all loans with the logistic champion and a GBT challenger trained on the same data.

    The challenger encodes each category as its champion scorecard points. This orders categories
    by their risk in the training data, supports any cardinality and handles unseen categories.
    """
    champion = split.fit().model
    point_exprs = champion.points()
    medians_df = champion.terms.filter(f"kind = {literal(NUMERIC)}").select(
        "feature", "fill_number"
    )
    feature_exprs = [
        f"coalesce({finite(name)}, {literal(median)})"
        for name, median in sorted(medians_df.collect())
    ]
    feature_exprs += [
        point_exprs.get(name, "0D") for name in split.features.categorical
    ]
    features_df = materialize(
        champion.look_up(split.rows).select(
            *("loan_id", "defaulted", "in_test"),
            *named_columns(pd_score=champion.probability(point_exprs)),
            array_to_vector(F.expr(array_of(feature_exprs))).alias("inputs"),
        )
    )
    estimator = GBTClassifier(
        featuresCol="inputs",
        labelCol="defaulted",
        seed=SEED,
        **(TREE_SETTINGS | gbt_params),
    )
    challenger = estimator.fit(features_df.filter("NOT in_test"))
    scored_df = materialize(
        challenger.transform(features_df).select(
            "loan_id",
            *named_columns(default_flag="defaulted"),
            "in_test",
            *named_columns(champion_score="pd_score"),
            vector_to_array("probability")[1].alias("challenger_score"),
        )
    )
    model_scores = explode_records(
        {"model": literal(name), "pd_score": f"{name}_score"}
        for name in ("champion", "challenger")
    )
    holdout_df = scored_df.filter("in_test").select(
        *named_columns(defaulted="default_flag"), model_scores
    )
    for row in roc_auc(holdout_df, ["model"]).collect():
        log.info("hold-out ROC-AUC of the %s: %s", row.model, row.roc_auc)
    return scored_df
