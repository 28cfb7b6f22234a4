"""Tests comparing stored repayment features with a full recomputation on synthetic payments."""

import pytest

from loanloom.plans.features.repayment import FEATURE_TABLE, compute_pay_features
from loanloom.plans.features.stored import refresh_features
from loanloom.plans.warehouse.views import LOAN_PAY_FEATURES, MODEL_DATASET
from loanloom.schemas import PAYMENTS
from loanloom.sources import tables
from loanloom.sources.warehouse import open_trial
from tests.support import assert_same_rows


@pytest.fixture
def warehouse(spark, awkward):
    return open_trial(spark, awkward)[1]


def append_duplicate_payments(warehouse, bucket):
    duplicates_df = (
        warehouse.table(PAYMENTS).read(0).filter(f"pmod(payment_id, 5) = {bucket}")
    )
    warehouse.table(PAYMENTS).append(duplicates_df, f"lot {bucket}")


def assert_features_up_to_date(warehouse):
    features_df = LOAN_PAY_FEATURES.over(warehouse.reopened())
    expected_df = compute_pay_features(warehouse.read(PAYMENTS))
    assert features_df.dtypes == expected_df.dtypes
    assert_same_rows(features_df.collect(), expected_df.collect())


def test_features_are_up_to_date_with_or_without_refresh(warehouse, monkeypatch):
    monkeypatch.setattr(tables, "UPSERTS_BEFORE_COMPACTION", 2)
    assert_features_up_to_date(warehouse)
    assert not warehouse.has_table(FEATURE_TABLE)
    for bucket in range(3):
        refresh_features(warehouse)
        refresh_features(warehouse.reopened())
        assert_features_up_to_date(warehouse)
        append_duplicate_payments(warehouse, bucket)
        assert_features_up_to_date(warehouse)


def test_model_dataset_skips_already_aggregated_payment_files(warehouse):
    refresh_features(warehouse)
    aggregated_files = set(warehouse.read(PAYMENTS).inputFiles())
    append_duplicate_payments(warehouse, 0)
    dataset_df = MODEL_DATASET.over(warehouse)
    assert aggregated_files and aggregated_files.isdisjoint(dataset_df.inputFiles())
    assert_same_rows(dataset_df.collect(), MODEL_DATASET.read(warehouse).collect())


def test_features_are_recomputed_when_payments_are_replaced_or_overridden(warehouse):
    refresh_features(warehouse)
    subset_df = warehouse.read(PAYMENTS).filter("pmod(payment_id, 2) = 0")
    features_df = LOAN_PAY_FEATURES.over(warehouse, payments=subset_df)
    assert_same_rows(features_df.collect(), compute_pay_features(subset_df).collect())
    warehouse.table(PAYMENTS).replace(subset_df, "corrected")
    assert_features_up_to_date(warehouse)
    refresh_features(warehouse)
    assert_features_up_to_date(warehouse)
