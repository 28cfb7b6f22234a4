"""Tests for incremental warehouse builds from the raw tables. The input files are synthetic."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest

from loanloom.operators import id_filter
from loanloom.plans.ingest.raw_load import RawLayer, load_raw
from loanloom.plans.warehouse.incremental import build_from_raw
from loanloom.plans.warehouse.queries import load_reconciliation
from loanloom.plans.warehouse.typed_rows import TypingRules
from loanloom.schemas import LANDING_FILES, LOANS, PAYMENT_DATASET, PAYMENTS
from loanloom.sources.extract import Extract
from loanloom.sources.warehouse import PREFIX_SETTING
from tests.support import (
    NOON,
    SimulatedCrash,
    assert_same_rows,
    sorted_column_values,
    settings,
    stop,
    write_table,
)

PAYMENT_HEADER = "SK_ID_CURR,AMT_PAYMENT,DAYS_INSTALMENT"


@pytest.fixture
def deliver(warehouse, tmp_path):
    """Return a function that loads a batch of (id, credit) and (id, payment) records into the raw tables."""
    landing_files = []

    def load_batch(day, applications, payments):
        file_contents = {
            "application_train.csv": "\n".join(
                ["SK_ID_CURR,AMT_CREDIT", *applications]
            ),
            "installments_payments.csv": "\n".join([PAYMENT_HEADER, *payments]),
        }
        for name, content in file_contents.items():
            landing_files.append((len(landing_files), day, name, NOON, content))
        write_table(tmp_path, LANDING_FILES, landing_files)
        load_raw(
            Extract(warehouse.spark, tmp_path).path(LANDING_FILES), warehouse.reopened()
        )

    return load_batch


def test_incremental_build_loads_corrections_and_early_arriving_payments_without_duplicates(
    warehouse, deliver
):
    deliver("monday", ["1,100", "2,200", "2,999"], ["1,10", "2,20", "3,30", "4,40"])
    build_from_raw(warehouse, "monday")
    assert sorted_column_values(warehouse.read(PAYMENTS), "paid_amount") == [10]

    deliver("tuesday", ["1,555", "2,200", "3,300"], [])
    build_from_raw(warehouse, "tuesday")
    dataset = build_from_raw(warehouse, "wednesday")
    loans_df = dataset.select("loan_id", "principal", "n_instalments")
    assert_same_rows(loans_df.collect(), [(1, 100, 1), (2, 200, 1), (3, 300, 1)])
    assert (
        warehouse.spark.table(f"{warehouse.prefix}quarantine.applications").count() == 2
    )


def test_incremental_build_skips_processed_raw_payments(
    warehouse, deliver, monkeypatch
):
    monkeypatch.setattr(id_filter, "MAX_WORDS", 1)
    deliver("monday", ["1,100", "2,200"], ["1,10,-412.0", "2,20,-412.0", "3,30,-412.0"])
    build_from_raw(warehouse, "monday")
    (processed_file,) = RawLayer(warehouse).tables[PAYMENT_DATASET].read().inputFiles()
    Path(urlsplit(processed_file).path).write_bytes(
        b"spoilt on purpose, so that reading it fails"
    )
    deliver("tuesday", ["3,300", "65,100"], [])
    build_from_raw(warehouse, "tuesday", TypingRules(whole_floats=True))
    payments_df = warehouse.read(PAYMENTS).select("loan_id", "due_day_offset")
    assert_same_rows(payments_df.collect(), [(1, None), (2, None), (3, -412)])


def test_rows_arriving_between_crash_and_retry_are_deferred_to_next_build(
    warehouse, deliver, monkeypatch
):
    deliver("monday", ["1,100"], ["1,10"])
    monkeypatch.setattr(warehouse.table(PAYMENTS), "commit", stop)
    with pytest.raises(SimulatedCrash):
        build_from_raw(warehouse, "monday")
    deliver("tuesday", ["2,200"], ["2,20"])
    for load_id, loan_ids in (("monday", [1]), ("tuesday", [1, 2])):
        build_from_raw(warehouse.reopened(), load_id)
        assert sorted_column_values(warehouse.read(LOANS), "loan_id") == loan_ids
        assert sorted_column_values(warehouse.read(PAYMENTS), "loan_id") == loan_ids


def test_reconciliation_treats_each_raw_load_as_a_batch(spark, warehouse, deliver):
    deliver("monday", ["1,100"], ["1,10", "junk,5"])
    deliver("tuesday", ["1,555"], ["1,20"])
    with settings(spark, {PREFIX_SETTING: warehouse.prefix}):
        report_df = load_reconciliation(spark, warehouse.root)
    expected = [(1, "bad_id", 5), (1, "unknown_loan", 10), (2, "unknown_loan", 20)]
    assert_same_rows(
        report_df.select("batch_no", "outcome", "paid_total").collect(), expected
    )


def test_build_from_raw_is_idempotent(warehouse, awkward):
    load_raw(f"{awkward}/landing_files.parquet", warehouse)
    initial_rows = build_from_raw(warehouse, "monday").collect()
    assert_same_rows(build_from_raw(warehouse, "tuesday").collect(), initial_rows)
