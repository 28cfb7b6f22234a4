"""Repayment feature, delinquency and screening queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.concurrency import run_concurrently
from loanloom.plans.features import delinquency, distributions, repayment, screening
from loanloom.plans.warehouse.applications import get_loan_ids_after_load, screen
from loanloom.plans.warehouse.payments import PaymentDelivery
from loanloom.plans.warehouse.typed_rows import typed_applications, typed_payments
from loanloom.plans.warehouse.views import MODEL_DATASET
from loanloom.schemas import (
    APPLICATION_FEED,
    CLIENTS,
    LOANS,
    NUMERIC_FEATURES,
    PAYMENT_FEED,
    PAYMENTS,
    SCORE_REQUESTS,
)
from loanloom.sources.warehouse import open_tables, open_trial


def pay_features_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, merge in newly delivered payments and return the diff.

    The table stores mergeable aggregates, so an incremental refresh aggregates only the new
    payments and still matches a full recompute. Returns one row per loan; ``change`` is
    'inserted', 'updated' or 'unchanged'.
    """
    extract, warehouse = open_trial(spark, data_dir)
    existing_payments = extract.read(PAYMENTS)
    table = warehouse.table(repayment.FEATURE_TABLE)
    delivery, _ = run_concurrently(
        spark,
        lambda: PaymentDelivery(typed_payments(extract.read(PAYMENT_FEED))),
        lambda: table.replace(
            repayment.compute_mergeable_features(existing_payments), "stored"
        ),
    )
    before = table.read()
    screened = screen(typed_applications(extract.read(APPLICATION_FEED)))
    loan_ids = get_loan_ids_after_load(screened, extract.read(LOANS))
    repayment.refresh_feature_table(
        table, delivery.new_payments(loan_ids, existing_payments), "delivered"
    )
    return repayment.diff_feature_snapshots(before, table.read())


def pay_features_lenient_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features from the delivered payments, also accepting offsets like ``-412.0``.

    Strict casting turns those into null, which makes late payments look on time. Returns one row
    per loan ID, with the number of recovered payments and the maximum DPD under strict casting.
    """
    return repayment.compute_lenient_features(
        open_tables(spark, data_dir).read(PAYMENT_FEED)
    )


def pay_features_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features over the 90, 180, 365 and 730 days before the application.

    These let a model distinguish recent from older delinquency. Returns one row per loan and
    lookback window in which at least one of its payments was due.
    """
    return repayment.compute_lookback_features(
        open_tables(spark, data_dir).read(PAYMENTS)
    )


def instalment_arrears(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instalment with its loan's cumulative arrears.

    An instalment split across partial payments looks underpaid in each row. Partial payments are
    summed first, so only an actual shortfall counts as arrears.
    """
    return delinquency.compute_arrears(open_tables(spark, data_dir).read(PAYMENTS))


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's transition rates between delinquency buckets.

    Buckets start at 0, 1, 30, 60 and 90 DPD, and transitions are between a loan's consecutive
    instalments. The rates out of a bucket sum to 1 and show how often delinquency cures or worsens.
    """
    tables = open_tables(spark, data_dir)
    return delinquency.compute_roll_rates(tables.read(PAYMENTS), tables.read(LOANS))


def delinquency_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each loan's spells of consecutive late instalments and whether they cured.

    One long spell and many short ones give the same feature counts but mean different things to
    collections. Returns one row per loan and ``spell_no``.
    """
    return delinquency.find_delinquency_spells(
        open_tables(spark, data_dir).read(PAYMENTS)
    )


def delinquency_onset_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's survival curve for time to first reaching 30 days past due.

    A raw delinquency rate is biased towards newer products, whose loans have had less time to
    become delinquent. Returns one row per product and instalment number at which a loan becomes
    delinquent or is censored.
    """
    tables = open_tables(spark, data_dir)
    return delinquency.compute_survival_curve(tables.read(PAYMENTS), tables.read(LOANS))


def numeric_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and the scale of each numeric feature.

    Training imputes missing values with the median and then divides by the population standard
    deviation, or by 1 for a constant feature. Returns one row per feature.
    """
    return distributions.numeric_stats(_read_model_dataset(spark, data_dir))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories and the mode of each categorical feature.

    ``position`` is the category's index in the one-hot encoding; the mode is used to impute nulls.
    Strings are matched exactly, so spelling variants are separate categories.
    """
    tables = open_tables(spark, data_dir)
    return distributions.vocabulary(tables.read(LOANS), tables.read(CLIENTS))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 1st and 99th percentiles of each numeric feature.

    Helps find outliers and imputation values without the sort that exact ranks need. Returns one
    row per feature and percentile; every estimate is an observed value.
    """
    return distributions.approximate_quantiles(_read_model_dataset(spark, data_dir))


def feature_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each binned feature separates defaults from non-defaults.

    Used for feature selection before training. Returns one row per feature and bin, with the bin's
    weight of evidence and the feature's information value. Numeric features are binned by decile.
    """
    return screening.compute_information_value(_read_model_dataset(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric features and the default flag.

    Collinear features make model coefficients hard to interpret. Returns one row per pair of
    columns.
    """
    return screening.compute_correlations(
        _read_model_dataset(spark, data_dir), [*NUMERIC_FEATURES, "default_flag"]
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the scoring requests and the stored loans.

    A high population stability index ``psi`` means that the applicants being scored differ from
    the training population. Retried requests are deduplicated.
    """
    requests = open_tables(spark, data_dir).read(SCORE_REQUESTS).distinct()
    return screening.compute_psi(_read_model_dataset(spark, data_dir), requests)


def _read_model_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return MODEL_DATASET.over(open_tables(spark, data_dir))
