"""Score backtesting against observed default rates, plus isotonic and level calibration."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame

from loanloom.functions import risk
from loanloom.functions.sql_text import create_label_df, named_columns, total

# Log-odds of doubles span less than 800, so each product has at most about 200,000 bins (cells).
_CELLS_PER_UNIT = 256
_POWERS = range(4)


def backtest(scored_df: DataFrame) -> DataFrame:
    """Return the mean score, default rate and Brier score per score band, including empty bands."""
    all_bands_df = create_label_df(scored_df.sparkSession, band=range(risk.N_BANDS))
    return (
        scored_df.select(
            "defaulted", "pd_score", *named_columns(band=risk.score_band())
        )
        .unionByName(all_bands_df, allowMissingColumns=True)
        .groupBy("band")
        .agg(
            *named_columns(
                n_loans="count(pd_score)",
                n_defaults=total("defaulted"),
                mean_score="avg(pd_score)",
                default_rate="avg(defaulted)",
                brier="avg(pow(pd_score - defaulted, 2))",
            )
        )
    )


def calibrate_isotonic(scored_df: DataFrame) -> DataFrame:
    """Add ``calibrated_pd`` by fitting an isotonic regression of the outcome on the score.

    Tied scores are aggregated first, so no single score can overload a task. Spark ML then pools
    adjacent violators within score ranges in parallel, and only the pooled results are collected.
    """
    rates_df = scored_df.groupBy("pd_score").agg(
        *named_columns(rate="avg(defaulted)", n="double(count(*))")
    )
    estimator = IsotonicRegression(
        featuresCol="pd_score",
        labelCol="rate",
        weightCol="n",
        predictionCol="calibrated_pd",
    )
    return estimator.fit(rates_df).transform(scored_df)


def calibrate_level(
    scored_df: DataFrame, lgd: float = risk.LOSS_GIVEN_DEFAULT
) -> DataFrame:
    """Find the odds multiplier per product that makes the scores sum to the observed defaults.

    Solving at loan level would take one scan per iteration. Instead, a single pass groups loans
    into narrow log-odds bins and computes moments about each bin's centre. A cubic Taylor series
    then gives the sum of adjusted scores for any multiplier, accurate to about twelve digits.
    """

    def solve_odds_factor(bins: pd.DataFrame) -> pd.DataFrame:
        centres = bins["cell"].to_numpy() / _CELLS_PER_UNIT
        n_loans = bins["n_loans"].sum()
        n_defaults = bins["n_defaults"].sum()

        def sum_shifted_scores(moment_prefix: str, shift: float) -> float:
            p = np.exp(-np.logaddexp(0, -centres - shift))
            slope = p * (1 - p)
            coefficients = (
                p,
                slope,
                slope * (1 - 2 * p) / 2,
                slope * (1 - 6 * slope) / 6,
            )
            return sum(
                coefficients[power] @ bins[f"{moment_prefix}_{power}"].to_numpy()
                for power in _POWERS
            )

        odds_factor = el_after = None
        if 0 < n_defaults < n_loans:
            target_log_odds = np.log(n_defaults / (n_loans - n_defaults))
            low = target_log_odds - centres.max() - 1
            high = target_log_odds - centres.min() + 1
            for _ in range(64):
                shift = (low + high) / 2
                too_low = sum_shifted_scores("loans", shift) < n_defaults
                low, high = (shift, high) if too_low else (low, shift)
            odds_factor = np.exp(shift)
            el_after = lgd * sum_shifted_scores("money", shift)
        product = bins["product_type"].iloc[0]
        el_before = bins["el_before"].sum()
        return pd.DataFrame(
            [(product, n_loans, n_defaults, odds_factor, el_before, el_after)]
        )

    moments = {f"loans_{power}": f"sum(pow(distance, {power}))" for power in _POWERS}
    moments |= {
        f"money_{power}": total(f"principal * pow(distance, {power})")
        for power in _POWERS
    }
    return (
        scored_df.where("pd_score > 0 AND pd_score < 1")
        .select(
            "*",
            *named_columns(
                log_odds="ln(pd_score) - log1p(-pd_score)",
                cell=f"int(rint(log_odds * {_CELLS_PER_UNIT}))",
                distance=f"log_odds - cell / {_CELLS_PER_UNIT}",
            ),
        )
        .groupBy("product_type", "cell")
        .agg(
            *named_columns(
                n_loans="count(*)",
                n_defaults="sum(defaulted)",
                el_before=total(risk.expected_loss("pd_score", "principal", lgd)),
                **moments,
            )
        )
        .groupBy("product_type")
        .applyInPandas(
            solve_odds_factor,
            "product_type string, n_loans bigint, n_defaults bigint,"
            " odds_factor double, el_before double, el_after double",
        )
    )
