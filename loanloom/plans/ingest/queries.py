"""Raw load and data profiling queries over a directory of Parquet tables.

Loads write to a trial warehouse in the shared folder and return rows read back from it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.sql_text import literal, named_columns
from loanloom.plans.ingest import deliveries, profiling
from loanloom.plans.ingest.raw_load import RawLayer, load_raw
from loanloom.plans.warehouse.typed_rows import RAW_NUMBER_TYPES, typed_payments
from loanloom.schemas import (
    APPLICATION_DATASET,
    APPLICATION_FEED,
    DELIVERED_COLUMNS,
    LANDING_FILES,
    PAYMENT_DATASET,
    PAYMENT_FEED,
)
from loanloom.sources.extract import Extract
from loanloom.sources.landing import open_landing
from loanloom.sources.warehouse import Tables, Warehouse, open_tables


def raw_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries into the string-typed raw tables and report each file's status.

    Returns one row per delivery folder and dataset. ``status`` is 'loaded' or a failure reason:
    'missing', 'empty', 'malformed' or 'bad_header'. Invalid files add no rows and do not block
    other files, so use the report to identify which files the source must resend.
    """
    return load_raw(_landing_path(spark, data_dir), Warehouse.trial(spark))


def raw_load_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid application files and return the raw application table.

    Returns one row per record, with its ``file_id``. Fields are mapped to columns by header name,
    preserving spaces, quotes and line breaks; only missing-value markers become null. This allows
    type casting to be rerun without rereading the files.
    """
    return _load_dataset(spark, data_dir, APPLICATION_DATASET)


def raw_load_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid repayment files and return the raw repayment table.

    Returns one row per record, with its ``file_id``. Numbers are not parsed or reformatted, so
    '007' stays '007' and a null in one row cannot coerce another row's '-12' to '-12.0'.
    """
    return _load_dataset(spark, data_dir, PAYMENT_DATASET)


def raw_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted raw load, rerun it twice and return row counts per file.

    The first run stops with applications committed and repayments only staged. The final counts
    must match those of an uninterrupted load.
    """
    path = _landing_path(spark, data_dir)
    warehouse = Warehouse.trial(spark)
    landing = open_landing(spark, path)
    files_df = deliveries.select_dataset_files(landing.files())
    interrupted_layer = RawLayer(warehouse)
    interrupted_layer.load(
        landing, files_df.filter(files_df.dataset == APPLICATION_DATASET)
    )
    interrupted_layer.stage(landing, files_df)
    load_raw(path, warehouse.reopened())
    load_raw(path, warehouse.reopened())
    return RawLayer(warehouse).rows_per_file().drop("n_without_id")


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in CSV headers before the files are loaded.

    Returns one row per file selected for loading, column name and ``issue``: 'unknown',
    'repeated', 'missing' or 'moved'. The first two cause the load to reject the file.
    """
    landing = open_landing(spark, _landing_path(spark, data_dir))
    files_df = deliveries.select_dataset_files(landing.files())
    return deliveries.detect_header_drift(
        files_df, landing.headers(files_df), DELIVERED_COLUMNS
    )


def raw_conversion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that strict casting turns into null, per feed, delivery and numeric column.

    Casts fail silently, so an upstream change in number format would otherwise show up only as
    degraded model performance.
    """
    return _profile_feeds(
        open_tables(spark, data_dir),
        lambda raw_df, dataset: profiling.audit_conversions(
            raw_df, RAW_NUMBER_TYPES[dataset]
        ),
    )


def approx_raw_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact null counts and approximate distinct counts for all raw columns in one scan.

    Returns one row per feed, column and delivery, plus feed-level totals with a null ``batch_no``.
    Comparing deliveries reveals columns that suddenly become empty or constant.
    """
    return _profile_feeds(
        open_tables(spark, data_dir),
        lambda raw_df, dataset: profiling.estimate_cardinality(
            raw_df, DELIVERED_COLUMNS[dataset]
        ),
    )


def approx_heavy_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that make up roughly 1% or more of a payment delivery.

    These are pooled or anomalous accounts, whose count features would far exceed those of real
    loans. ``n_estimated`` comes from a sketch; ``n_batch`` is exact.
    """
    return profiling.find_heavy_hitter_loans(
        typed_payments(open_tables(spark, data_dir).read(PAYMENT_FEED))
    )


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category values that differ only in case or trailing spaces.

    The model would fit a separate weight for each variant. Returns one row per column and
    spelling, with the most frequent variant as ``preferred``.
    """
    return profiling.find_spelling_variants(
        open_tables(spark, data_dir).read(APPLICATION_FEED)
    )


def _landing_path(spark: SparkSession, data_dir: str) -> str:
    return Extract(spark, data_dir).path(LANDING_FILES)


def _load_dataset(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    landing = open_landing(spark, _landing_path(spark, data_dir))
    files_df = deliveries.select_dataset_files(landing.files())
    layer = RawLayer(Warehouse.trial(spark), {dataset: DELIVERED_COLUMNS[dataset]})
    layer.load(landing, files_df.filter(files_df.dataset == dataset))
    return layer.tables[dataset].read()


def _profile_feeds(
    tables: Tables, profile_fn: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    application_profile_df, payment_profile_df = (
        profile_fn(tables.read(feed), feed.name).select(
            *named_columns(dataset=literal(feed.name)), "*"
        )
        for feed in (APPLICATION_FEED, PAYMENT_FEED)
    )
    return application_profile_df.unionByName(payment_profile_df)
