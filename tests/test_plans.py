"""Tests for the physical plan properties that jobs rely on at scale."""

import pytest

from loanloom.catalogue import QUERIES
from loanloom.operators import skew
from loanloom.plans.warehouse.payments import PaymentDelivery
from loanloom.plans.warehouse.views import MODEL_DATASET
from loanloom.schemas import LOANS, PAYMENTS
from loanloom.sources.extract import Extract
from tests.support import physical_plan, settings, shared_data_path

UNTRUNCATED_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "5000"}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def sample():
    return shared_data_path("sf0.01")


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("loan_pay_features", 1),
        ("instalment_arrears", 1),
        ("delinquency_spells", 1),
        ("stratified_split", 0),
        ("expected_loss_view", 2),
        ("model_dataset", 4),
        ("saved_model_scoring", 4),
        ("pd_scores_view", 5),
    ],
)
def test_query_has_expected_shuffle_count(spread, sample, name, n_shuffles):
    plan = physical_plan(QUERIES[name](spread, sample))
    n_category_lookups = 4 if name == "saved_model_scoring" else 0
    assert plan.count(" Exchange ") == n_shuffles
    assert plan.count("BroadcastExchange ") == n_category_lookups


def test_top_risk_ids_are_pushed_down_to_payment_and_client_scans(spread, sample):
    scans = physical_plan(QUERIES["top_risk_loans"](spread, sample)).split("FileScan")[
        1:
    ]
    assert len(scans) == 4 and all("PushedFilters: [In(" in scan for scan in scans)


def test_skewed_client_key_triggers_aqe_skew_join(spread, sample):
    extract = Extract(spread, sample)
    loans_df = extract.read(LOANS)
    loans_df = loans_df.withColumn(
        "client_id", loans_df.client_id * (loans_df.loan_id % 2)
    )
    with settings(spread, LOW_SKEW_THRESHOLD_CONF):
        dataset = MODEL_DATASET.over(extract, loans=loans_df)
        dataset.collect()
        assert "skew=true" in physical_plan(dataset)


def test_payment_load_prunes_history_to_loans_in_batch(spread, sample):
    existing_df = Extract(spread, sample).read(PAYMENTS)
    batch_df = existing_df.filter("loan_id % 50 = 1")
    assert (
        PaymentDelivery(batch_df).relevant(existing_df).count() == batch_df.count() > 0
    )


def test_new_payments_are_partitioned_by_loan(spread, sample):
    extract = Extract(spread, sample)
    payments_df = extract.read(PAYMENTS)
    new_df = PaymentDelivery(payments_df).new_payments(
        extract.read(LOANS), payments_df.filter("payment_id % 9 = 0")
    )
    loan_partitions_df = new_df.selectExpr("loan_id", "spark_partition_id()").distinct()
    assert loan_partitions_df.count() == new_df.select("loan_id").distinct().count()


def test_payment_load_shuffles_once_despite_hot_key(spread, sample, monkeypatch):
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
    extract = Extract(spread, sample)
    payments_df = extract.read(PAYMENTS)
    with settings(
        spread, {"spark.sql.shuffle.partitions": "40", **UNTRUNCATED_PLAN_CONF}
    ):
        new_df = PaymentDelivery(payments_df).new_payments(
            extract.read(LOANS), payments_df.filter("dpd_days > 0")
        )
        plan = physical_plan(new_df)
        hot_key_partitions_df = new_df.selectExpr(
            "loan_id", "spark_partition_id()"
        ).filter("loan_id = 3000000")
        assert hot_key_partitions_df.distinct().count() > 4
    assert plan.count("Exchange hashpartitioning") == plan.count("Sort [") == 1
    assert plan.count("GreaterThanOrEqual(loan_id,") >= 2
