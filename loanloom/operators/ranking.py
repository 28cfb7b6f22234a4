"""Exact rank-based ROC statistics, without pairwise comparisons."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql_text import named_columns, total
from loanloom.operators import sizing
from loanloom.operators.ordered import running_totals
from loanloom.sources.storage import materialize

# AUC from cumulative counts: for each default, count lower-scored non-defaults, with ties as half.
AUC = """try_divide(sum(defaults * (others_running - others / 2)),
                    double(sum(defaults)) * sum(others))"""
# AUC from score band totals: each default also outranks all non-defaults in lower bands.
_BANDED_AUC = """try_divide(sum(wins + defaults * (others_running - others)),
                              double(sum(defaults)) * sum(others))"""
_SAMPLES_PER_BAND = 100


def cumulative_counts_by_score(
    scored_df: DataFrame, group_cols: Sequence[str] = (), **aggs: str
) -> DataFrame:
    """Return class counts per distinct ``pd_score``, using the 0/1 label ``defaulted``.

    ``defaults``, ``others`` (non-defaults) and any extra ``aggs`` each get a running total in
    ascending score order and a group total. Ties are aggregated before the first shuffle.
    """
    aggs = {
        "defaults": "count_if(defaulted = 1)",
        "others": "count_if(defaulted = 0)",
        **aggs,
    }
    counts_df = scored_df.groupBy(*group_cols, "pd_score").agg(*named_columns(**aggs))
    return running_totals(
        counts_df, ["pd_score"], {name: name for name in aggs}, group_cols
    )


def roc_auc(
    scored_df: DataFrame, group_cols: Sequence[str] = (), n_rows: int = 0
) -> DataFrame:
    """Return class counts and ROC-AUC per group. The AUC is null if either class is empty.

    When ``n_rows`` indicates a large input, the per-score cumulative counts are computed and
    aggregated within each score band instead of being materialized. The result is the same.
    """
    if n_bands := sizing.estimate_partitions(scored_df.sparkSession, n_rows):
        bands_df = materialize(
            _band_totals(
                _partition_by_score_band(scored_df, group_cols, n_rows, n_bands),
                group_cols,
            )
        )
        counts_df = running_totals(
            bands_df, ["_band"], {"others": "others"}, group_cols
        )
        auc_expr = _BANDED_AUC
    else:
        counts_df = cumulative_counts_by_score(scored_df, group_cols)
        auc_expr = AUC
    return counts_df.groupBy(*group_cols).agg(
        *named_columns(
            n_defaults=total("defaults"), n_others=total("others"), roc_auc=auc_expr
        )
    )


def _partition_by_score_band(
    scored_df: DataFrame, group_cols: Sequence[str], n_rows: int, n_bands: int
) -> DataFrame:
    """Partition rows into contiguous score ranges (``_band``). Sampling only sets the boundaries.

    Scores frequent enough to fill a whole band are pre-aggregated before the shuffle.
    """
    # Adding zero normalizes -0.0 to 0.0, so that no band boundary can fall between the two.
    df = scored_df.select(
        *group_cols,
        *named_columns(score="pd_score + 0D", defaults="int(defaulted <=> 1)"),
        *named_columns(others="int(defaulted <=> 0)"),
    )
    sample_df = df.sample(
        fraction=min(1.0, _SAMPLES_PER_BAND * n_bands / n_rows), seed=0
    )
    probabilities = [i / n_bands for i in range(n_bands + 1)]
    boundary_counts = Counter(
        sample_df.approxQuantile("score", probabilities, 0.1 / n_bands)
    )
    if hot_scores := [score for score, count in boundary_counts.items() if count > 1]:
        is_hot = F.col("score").isin(hot_scores).eqNullSafe(True)
        df = df.filter(~is_hot).union(
            _aggregate_by_score(df.filter(is_hot), group_cols)
        )
    splits = sorted({-math.inf, 0.0, *boundary_counts, math.inf})
    bucketizer = Bucketizer(
        splits=splits, inputCol="score", outputCol="_band", handleInvalid="keep"
    )
    banded_df = bucketizer.transform(df).withColumn("_band", F.expr("int(_band)"))
    return banded_df.repartitionById(len(splits), "_band")


def _band_totals(banded_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return class counts and the within-band Mann-Whitney U (``wins``) per group and band."""
    band_keys = [*group_cols, "_band"]
    running_window = f"OVER (PARTITION BY {', '.join(band_keys)} ORDER BY score ROWS UNBOUNDED PRECEDING)"
    return (
        _aggregate_by_score(banded_df, band_keys)
        .select(
            "*",
            *named_columns(
                wins=f"defaults * (sum(others) {running_window} - others / 2)"
            ),
        )
        .groupBy(*band_keys)
        .agg(
            *named_columns(
                defaults="sum(defaults)", others="sum(others)", wins="sum(wins)"
            )
        )
    )


def _aggregate_by_score(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys, "score").agg(
        *named_columns(defaults="sum(defaults)", others="sum(others)")
    )
