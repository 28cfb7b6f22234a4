"""Feature screening by information value, correlation and drift."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from loanloom.functions import risk
from loanloom.functions.sql_text import (
    array_of,
    explode_records,
    create_label_df,
    literal,
    named_columns,
    total,
)
from loanloom.operators.ordered import running_totals
from loanloom.operators.skew import join_summary
from loanloom.plans.features.distributions import FeatureColumns, value_counts
from loanloom.sources.storage import materialize

N_BINS = 10


def compute_information_value(
    dataset: DataFrame, features: FeatureColumns = FeatureColumns()
) -> DataFrame:
    """Compute weight of evidence per bin and information value per feature.

    Numeric bins are numbered from 0; categorical features have one bin per category.
    """
    counts = value_counts(
        dataset, features, n_loans="count(*)", n_defaults="count_if(default_flag = 1)"
    )
    bins = materialize(_bin_by_quantile(counts, "n_loans", "n_defaults"))
    shares = _with_smoothed_shares(
        bins, features, good="n_loans - n_defaults", bad="n_defaults"
    )
    feature_summary = shares.groupBy("feature").agg(
        *named_columns(
            quantiles="sort_array(collect_set(quantile))",
            information_value=f"sum({risk.divergence_term('good', 'bad')})",
        )
    )
    return join_summary(
        shares, feature_summary, ["feature"], n_rows=len(features.names)
    ).select(
        "feature",
        *named_columns(
            bin="coalesce(string(array_position(quantiles, quantile) - 1), category)"
        ),
        *("n_loans", "n_defaults"),
        *named_columns(woe="ln(good / bad)"),
        "information_value",
    )


def compute_psi(
    baseline: DataFrame,
    requests: DataFrame,
    features: FeatureColumns = FeatureColumns(),
) -> DataFrame:
    """Compute each feature's population stability index, with bin edges from the baseline."""
    feature_exprs = [f"double({name}) AS {name}" for name in features.numeric] + list(
        features.categorical
    )
    combined = baseline.selectExpr(*feature_exprs, "true AS is_old").union(
        requests.selectExpr(*feature_exprs, "false")
    )
    counts = value_counts(
        combined, features, old="count_if(is_old)", new="count_if(NOT is_old)"
    )
    bins = materialize(_bin_by_quantile(counts, "old", "new"))
    all_features = create_label_df(baseline.sparkSession, feature=features.names)
    is_missing = "quantile IS NULL AND category IS NULL"
    return (
        _with_smoothed_shares(bins, features, old_share="old", new_share="new")
        .unionByName(all_features, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            *named_columns(
                n_bins="count(old)",
                n_missing_baseline=total("old", is_missing),
                n_missing_requests=total("new", is_missing),
                psi=total(risk.divergence_term("new_share", "old_share")),
            )
        )
    )


def compute_correlations(dataset: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair, over rows where both are non-null.

    A single aggregation computes all moments, grouped by null pattern. Only these few groups are
    then combined for each pair, using the law of total covariance.
    """
    pairs = list(combinations(sorted(columns), 2))
    moments = {
        name: f"struct(avg({name}) AS mean, var_pop({name}) AS var, min({name}) AS low,"
        f" max({name}) AS high)"
        for name in columns
    }
    covariances = array_of(f"covar_pop({a}, {b})" for a, b in pairs)
    exploded_pairs = explode_records(
        {
            "feature_a": literal(a),
            "feature_b": literal(b),
            "a": a,
            "b": b,
            "cov": f"covariances[{k}]",
        }
        for k, (a, b) in enumerate(pairs)
    )
    pair_window = "OVER (PARTITION BY feature_a, feature_b)"
    mean_shifts = {
        f"{x}_shift": f"{x}.mean - sum(n * {x}.mean) {pair_window} / sum(n) {pair_window}"
        for x in "ab"
    }
    denominator = " * ".join(
        f"sqrt(sum(n * ({x}.var + {x}_shift * {x}_shift)))" for x in "ab"
    )
    pearson = f"try_divide(sum(n * (cov + a_shift * b_shift)), {denominator})"
    both_non_constant = "min(a.low) < max(a.high) AND min(b.low) < max(b.high)"
    correlations = (
        dataset.select(*named_columns(**{name: f"double({name})" for name in columns}))
        .groupBy(*named_columns(gaps=array_of(f"{name} IS NULL" for name in columns)))
        .agg(*named_columns(n="count(*)", covariances=covariances, **moments))
        .select("n", exploded_pairs)
        .filter("cov IS NOT NULL")
        .select("*", *named_columns(**mean_shifts))
        .groupBy("feature_a", "feature_b")
        .agg(
            *named_columns(
                n_pairs="sum(n)",
                correlation=f"if({both_non_constant}, {pearson}, NULL)",
            )
        )
    )
    features_a, features_b = zip(*pairs)
    all_pairs = create_label_df(
        dataset.sparkSession, feature_a=features_a, feature_b=features_b
    )
    return all_pairs.join(correlations, ["feature_a", "feature_b"], "left").fillna(
        0, "n_pairs"
    )


def _with_smoothed_shares(
    bins: DataFrame, features: FeatureColumns, **count_exprs: str
) -> DataFrame:
    """Add each bin's share of its feature's total for each count, with 0.5 additive smoothing."""
    sum_exprs = {
        f"{name}_sum": f"sum({expr} + 0.5D)" for name, expr in count_exprs.items()
    }
    share_exprs = {
        name: f"({expr} + 0.5D) / {name}_sum" for name, expr in count_exprs.items()
    }
    totals = bins.groupBy("feature").agg(*named_columns(**sum_exprs))
    joined = join_summary(bins, totals, ["feature"], n_rows=len(features.names))
    return joined.select(*bins.columns, *named_columns(**share_exprs))


def _bin_by_quantile(
    counts: DataFrame, base_count_col: str, other_count_col: str
) -> DataFrame:
    """Group each numeric feature's values into quantile bins weighted by ``base_count_col``.

    A value's bin is derived from the cumulative row count below it, so no bin edge lookup is
    needed. Duplicate edges leave gaps in the ``quantile`` numbering.
    """
    weights = {"rank": f"if(number IS NULL, 0, {base_count_col})"}
    edges_below = (
        f"{N_BINS} * (rank_running - {base_count_col}) div greatest(rank_total, 1)"
    )
    quantile = f"if(number IS NULL, NULL, least({edges_below}, {N_BINS - 1}))"
    return (
        running_totals(counts, ["number", "category"], weights, ["feature"])
        .groupBy("feature", "category", *named_columns(quantile=quantile))
        .agg(
            *named_columns(
                **{name: f"sum({name})" for name in (base_count_col, other_count_col)}
            )
        )
    )
