"""Entry points that run the streaming jobs on a folder of Parquet tables.

Each job reads its feeds as file streams, processes all available data into a trial warehouse,
and returns the resulting state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions import risk
from loanloom.functions.sql_text import named_columns
from loanloom.schemas import (
    APPLICATION_FEED,
    LANDING_FILES,
    LOANS,
    PAYMENT_FEED,
    SCORE_REQUESTS,
    SCORE_UPLOADS,
)
from loanloom.sources.extract import Extract
from loanloom.sources.warehouse import open_trial
from loanloom.streaming import intake, payments, scores
from loanloom.streaming.runner import StreamRunner


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landing files and return one row per file with its row counts in the raw tables.

    Each file whose name matches a dataset is processed exactly once, however late it arrives.
    Invalid files are logged with their status and do not stop the stream.
    """
    extract, runner = _open(spark, data_dir)
    layer = intake.ingest_files(runner, extract.path(LANDING_FILES))
    row_counts = layer.rows_per_file().select(
        "file_id", *named_columns(rows_loaded="n_rows"), "n_without_id"
    )
    file_log = layer.file_log.read().select("file_id", "dataset", "status")
    return file_log.join(row_counts, "file_id", "left").fillna(0)


def stream_loan_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book streamed applications, using the earliest batch for each loan id.

    Returns one row per id not in the loans table. ``status`` is 'booked', 'conflict' or 'too_long',
    and is updated if an earlier batch arrives out of order. Rows without an id are quarantined.
    """
    extract, runner = _open(spark, data_dir)
    return intake.book_loans(runner, extract.stream(APPLICATION_FEED))


def stream_payments_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load streamed payments into the warehouse exactly once and return the appended rows.

    Duplicates are dropped however far apart they arrive. Payments for unknown loans are quarantined.
    """
    extract, runner = _open(spark, data_dir)
    return payments.load_payments(runner, extract.stream(PAYMENT_FEED)).drop(
        "payment_id"
    )


def stream_pay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's repayment features over all streamed payments.

    The feature table is updated incrementally, without waiting for the next batch build. Returns
    one row per loan id, whether or not it is in the loans table.
    """
    extract, runner = _open(spark, data_dir)
    return payments.track_features(runner, extract.stream(PAYMENT_FEED)).drop(
        "dpd_total"
    )


def stream_payment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each new loan's payments are released or still waiting for its application.

    Payments often arrive before their application, and a batch load would drop them. ``n_early``
    counts the payments recovered by buffering.
    """
    extract, runner = _open(spark, data_dir)
    payments.match_payments(
        runner, extract.stream(APPLICATION_FEED), extract.stream(PAYMENT_FEED)
    )
    return payments.get_matching_status(runner.warehouse)


def stream_daily_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate collections and delinquency by sent date.

    Returns one row per day, for early detection of a delinquency spike or a source outage.
    Late-arriving rows update the day they were sent.
    """
    extract, runner = _open(spark, data_dir)
    return payments.track_days(runner, extract.stream(PAYMENT_FEED))


def stream_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed requests with the saved model and return one decision per request.

    Retried requests are deduplicated. ``n_filled`` counts imputed inputs, and ``n_unknown`` counts
    categorical values that the model has not seen.
    """
    extract, runner = _open(spark, data_dir)
    return scores.answer_requests(runner, extract.stream(SCORE_REQUESTS))


def stream_score_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all streamed score uploads and return the staged scores with their expected loss.

    Returns one row per loan id, from the latest run regardless of arrival order. Invalid uploads
    are quarantined.
    """
    extract, runner = _open(spark, data_dir)
    staged_df = scores.upsert_scores(runner, extract.stream(SCORE_UPLOADS))
    expected_loss = risk.expected_loss("coalesce(pd_score, 0D)", "principal")
    joined_df = staged_df.join(extract.read(LOANS), "loan_id", "left")
    return joined_df.select(
        "loan_id", "pd_score", "run_no", *named_columns(el=expected_loss)
    )


def _open(spark: SparkSession, data_dir: str) -> tuple[Extract, StreamRunner]:
    extract, warehouse = open_trial(spark, data_dir)
    return extract, StreamRunner(warehouse)
