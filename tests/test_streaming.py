"""Tests that streams reach the same final state regardless of batching, failures and restarts."""

import math
import shutil
import threading
from contextlib import suppress
from functools import partialmethod
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loanloom.catalogue import QUERIES
from loanloom.operators.concurrency import background
from loanloom.schemas import (
    APPLICATION_FEED,
    LANDING_FILES,
    LOANS,
    PAYMENT_FEED,
    PAYMENTS,
    SCORE_REQUESTS,
    SCORE_UPLOADS,
    SCORES,
)
from loanloom.sources.extract import Extract
from loanloom.sources.tables import Table
from loanloom.sources.warehouse import open_trial
from loanloom.streaming import intake, payments, queries, scores
from loanloom.streaming.runner import StreamRunner
from tests.support import (
    sorted_column_values,
    expected_rows,
    run_sql,
    selected_names,
)

FEEDS = (APPLICATION_FEED, PAYMENT_FEED, LANDING_FILES, SCORE_REQUESTS, SCORE_UPLOADS)

# Each stream is interrupted after it commits to the table listed here.
STOPPED_AFTER = {
    "stream_file_ingest": "delivered_files",
    "stream_loan_intake": "loan_intake",
    "stream_payments_load": "payments",
    "stream_pay_features": "live_pay_features",
    "stream_payment_matching": "released_payments",
    "stream_daily_delinquency": "daily_delinquency",
    "stream_request_scoring": "decisions",
    "stream_score_upsert": "stg_pd_scores",
}


def write_feed_part(
    source_dir: str, data_dir: Path, part: int, n_parts: int = 2
) -> None:
    for name in map(Extract.file_name, FEEDS):
        rows = pq.read_table(Path(source_dir, name))
        (data_dir / name).mkdir(exist_ok=True)
        pq.write_table(rows[part::n_parts], data_dir / name / f"{part}.parquet")


@pytest.fixture(scope="module")
def in_ten_batches(request, spark, awkward, tmp_path_factory):
    """Run each stream over ten out-of-order files and provide its result and warehouse."""
    ignore_feeds = shutil.ignore_patterns(*map(Extract.file_name, FEEDS))
    data_dir = shutil.copytree(
        awkward, tmp_path_factory.mktemp("ten") / "data", ignore=ignore_feeds
    )
    for part in range(10):
        write_feed_part(awkward, data_dir, 7 * part % 10, n_parts=10)
    thread_state = threading.local()

    def run_stream(name):
        thread_state.trial = open_trial(spark, data_dir)
        return QUERIES[name](spark, data_dir), thread_state.trial[1]

    with pytest.MonkeyPatch.context() as patch, background(spark) as submit:
        patch.setattr(
            Extract, "stream", partialmethod(Extract.stream, files_per_batch=1)
        )
        patch.setattr(queries, "open_trial", lambda *_: thread_state.trial)
        return {name: submit(run_stream, name) for name in selected_names(request)}


def list_shuffle_files(spark):
    folders = spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    return {path for folder in folders for path in Path(folder).rglob("shuffle_*.data")}


@pytest.mark.parametrize(
    ("job", "feeds"),
    [
        (intake.book_loans, [APPLICATION_FEED]),
        (payments.load_payments, [PAYMENT_FEED]),
        (payments.match_payments, [APPLICATION_FEED, PAYMENT_FEED]),
        (scores.answer_requests, [SCORE_REQUESTS]),
        (scores.upsert_scores, [SCORE_UPLOADS]),
    ],
)
def test_micro_batch_does_not_shuffle_stored_rows_with_unrelated_ids(
    spread, crowded, job, feeds
):
    extract, warehouse = crowded
    existing_files = list_shuffle_files(spread)
    n_bytes = 0
    job(StreamRunner(warehouse), *map(extract.stream, feeds))
    for path in list_shuffle_files(spread) - existing_files:
        with suppress(FileNotFoundError):
            n_bytes += path.stat().st_size
    assert n_bytes < 500_000


@pytest.fixture(scope="module")
def crowded(spark, awkward):
    """Seed warehouse tables with 200,000 unrelated IDs, which alone would make a 1.6 MB shuffle."""
    extract, warehouse = open_trial(spark, awkward)
    stream_specs = (
        intake.LOAN_INTAKE,
        payments.HELD_PAYMENTS,
        payments.APPLICATIONS_SEEN,
        scores.DECISIONS,
    )
    for spec in (LOANS, PAYMENTS, SCORES, *stream_specs):
        column_exprs = (
            f"{'xxhash64(id) div 2' if name.endswith('_id') else 'NULL'} AS {name}"
            for name in spec.columns
        )
        warehouse.table(spec).append(
            spark.range(200_000).selectExpr(*column_exprs), "others"
        )
    return extract, warehouse


def assert_rows_quarantined(warehouse, query_name, data_dir):
    def count_quarantined(table):
        return warehouse.spark.table(f"{warehouse.prefix}quarantine.{table}").count()

    if query_name == "stream_loan_intake":
        ids = [row["loan_id"] for row in expected_rows("typed_applications", data_dir)]
        assert count_quarantined("applications_without_id") == ids.count(None)
    elif query_name == "stream_payments_load":
        known_ids = run_sql("SELECT loan_id FROM dwh_loans", data_dir)[0].to_pylist()
        ids = [row["loan_id"] for row in expected_rows("typed_payments", data_dir)]
        assert count_quarantined("payments_without_loan") == sum(
            loan_id not in known_ids for loan_id in ids
        )
        payment_ids = sorted_column_values(warehouse.read(PAYMENTS), "payment_id")
        assert len(set(payment_ids)) == len(payment_ids)
    elif query_name == "stream_score_upsert":
        invalid_condition = (
            "(loan_id IS NOT NULL AND pd_score BETWEEN 0 AND 1) IS NOT TRUE"
        )
        rows = run_sql(
            f"SELECT * FROM score_uploads WHERE {invalid_condition}", data_dir
        )
        assert count_quarantined("unusable_scores") == len(rows)


def test_landing_files_are_ingested_incrementally(warehouse, tmp_path):
    for day, text in (
        ("mon day", 'SK_ID_CURR\n"1\n1"\n'),
        ("tuesday", "SK_ID_CURR\n2\n"),
    ):
        (tmp_path / day).mkdir()
        (tmp_path / day / "Application_Train.CSV").write_text(text)
        layer = intake.ingest_files(StreamRunner(warehouse.reopened()), str(tmp_path))
    assert sorted_column_values(
        layer.tables["application_train"].read(), "sk_id_curr"
    ) == ["1\n1", "2"]
    assert sorted_column_values(layer.file_log.read(), "folder") == [
        "mon day",
        "tuesday",
    ]
