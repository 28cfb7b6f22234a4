"""Model quality, stability and calibration queries over a directory of Parquet tables.

Backtests exclude loans without a score between 0 and 1, and scores with no matching loan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.plans.evaluation import (
    calibration,
    classification,
    discrimination,
    monitoring,
)
from loanloom.schemas import CLIENTS, LOANS, SCORE_UPLOADS, SCORES
from loanloom.sources.warehouse import open_tables


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the staged scores at a threshold of 0.5.

    Always returns four rows, one per actual and predicted class. A score of exactly 0.5 predicts a
    default.
    """
    return classification.confusion_matrix(_scored(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and accuracy of the staged scores at a threshold of 0.5.

    Returns one row per class, plus the macro and weighted averages. Defaults are rare, so accuracy
    alone is not informative.
    """
    return classification.report(_scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC and Gini coefficient of the staged scores.

    ROC-AUC is the probability that a default scores higher than a non-default, with ties counted
    as half. It measures ranking quality independently of the threshold.
    """
    return discrimination.auc_and_gini(_scored(spark, data_dir))


def auc_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC-AUC of the staged scores with its 95% confidence interval.

    A change in ROC-AUC that stays within the interval may be noise. All three values are null if
    either class has fewer than two loans.
    """
    return discrimination.auc_interval(_scored(spark, data_dir))


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves, with the unflagged exposure per threshold.

    Used to choose a screening threshold. Returns one row per distinct score, showing the effect of
    flagging all loans at or above it.
    """
    return discrimination.threshold_curve(_scored(spark, data_dir))


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gains table of the staged scores.

    Splits loans into deciles, riskiest first, to show the share of defaults captured by reviewing
    the top 10%, 20% and so on.
    """
    return discrimination.gains_table(_scored(spark, data_dir))


def segment_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking quality and error rates by client and product segment.

    A model that performs well overall can rank poorly or produce more false positives in one
    segment. Returns one row per feature and value, including null.
    """
    clients = open_tables(spark, data_dir).read(CLIENTS)
    scored = _scored(spark, data_dir).join(clients, "client_id", "left")
    return discrimination.segment_quality(scored)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC-AUC and Kolmogorov-Smirnov statistic of each external scoring run.

    Returns one row per run. Uses quantile sketches instead of a sort, so it is cheap enough to run
    after every upload. Both metrics are accurate to within about 0.001.
    """
    tables = open_tables(spark, data_dir)
    latest_uploads = monitoring.latest_uploads(tables.read(SCORE_UPLOADS))
    scored = discrimination.scored_loans(tables.read(LOANS), latest_uploads)
    return discrimination.sketched_quality(scored, "run_no")


def score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each run's score distribution from the staged scores.

    Needs no labels, so it can warn long before defaults are observed. Returns one row per run and
    score band, with the band's contribution to the run's population stability index ``psi``.
    """
    tables = open_tables(spark, data_dir)
    return monitoring.compute_psi(tables.read(SCORE_UPLOADS), tables.read(SCORES))


def score_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score band transitions between consecutive runs.

    A stable distribution can hide many loans changing bands. Returns one row per pair of runs and
    pair of bands; a null band means that the run did not score the loan.
    """
    return monitoring.compute_band_migration(
        open_tables(spark, data_dir).read(SCORE_UPLOADS)
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed default rates in ten score bands.

    Expected loss treats the scores as probabilities; this shows how well that assumption holds.
    """
    return calibration.backtest(_scored(spark, data_dir))


def pd_level_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the PD level per product and report expected loss before and after.

    Class balancing inflates all scores. ``odds_factor`` scales a product's odds so that its scores
    sum to its default count, preserving their ranking.
    """
    return calibration.calibrate_level(_scored(spark, data_dir))


def pd_isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each scored loan's PD by isotonic regression on the observed defaults.

    Unlike a single scaling factor, this also corrects the shape of the calibration curve. Loans
    that share a ``calibrated_pd`` have exactly that default rate.
    """
    calibrated = calibration.calibrate_isotonic(_scored(spark, data_dir))
    return calibrated.select("loan_id", "pd_score", "calibrated_pd")


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = open_tables(spark, data_dir)
    return discrimination.scored_loans(tables.read(LOANS), tables.read(SCORES))
