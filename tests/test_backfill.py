"""Tests that a backfill shuffles each feed once and handles null, malformed and skewed keys."""

from contextlib import nullcontext

import pytest

from loanloom.operators import sizing
from loanloom.plans.warehouse import backfill, queries
from loanloom.schemas import APPLICATION_FEED, CLIENTS, LOANS, PAYMENT_FEED, PAYMENTS
from loanloom.sources.storage import materialize
from tests.support import (
    as_if_large_and_skewed,
    assert_matches_sql,
    assert_same_rows,
    sorted_column_values,
    physical_plan,
    shared_data_path,
    write_table,
)


@pytest.fixture
def steps(monkeypatch):
    """Record the intermediate DataFrames that a backfill materializes, in order."""
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(backfill, "materialize", materialize_spy)
    return materialized_dfs


def make_payment(batch_no, loan_id="1", instalment="1", pay_day="0"):
    return (loan_id, instalment, "0", pay_day, "10", "10", None, batch_no)


def write_backlog(data_dir, payments, applications=(), loan_ids=(1,), stored=()):
    write_table(data_dir, CLIENTS, [(1,)])
    write_table(data_dir, LOANS, [(loan_id, 1) for loan_id in loan_ids])
    write_table(
        data_dir,
        PAYMENTS,
        [(payment_id, *key) for payment_id, key in enumerate(stored)],
    )
    application_rows = [
        {"sk_id_curr": loan_id, "batch_no": batch_no}
        for batch_no, loan_id in applications
    ]
    write_table(data_dir, APPLICATION_FEED, application_rows)
    write_table(data_dir, PAYMENT_FEED, payments)
    return str(data_dir)


def test_shuffles_once_per_feed_plus_three_id_lists(spread, steps):
    sample_dir = shared_data_path("sf0.01")
    assert_matches_sql(
        queries.warehouse_backfill(spread, sample_dir), "warehouse_backfill", sample_dir
    )
    plans = [physical_plan(df).partition("== Initial Plan ==")[0] for df in steps]
    assert sum(plan.count(" Exchange hashpartitioning") for plan in plans) == 5


@pytest.mark.parametrize("n_copies", [1, 60], ids=["plain", "mass copies"])
def test_handles_null_keys_duplicate_ids_and_early_arriving_payments(
    spark, tmp_path, n_copies
):
    # Synthetic data. Loan 2 is booked in batch 2, and loan 3 is duplicated in the loans table.
    resent_payments = [
        make_payment(batch_no, "2") for batch_no in (1, 3, 3, 4, None)
    ] * n_copies
    edge_case_payments = [
        *(make_payment(batch_no, pay_day=None) for batch_no in (1, 2)),
        *(make_payment(batch_no, "2", "7") for batch_no in (1, 2)),
        *(make_payment(5, loan_id) for loan_id in ("1", "3", "9", "junk", None)),
        make_payment(-(2**31)),
    ]
    applications = [*[(2, "2"), (3, "2")] * n_copies, (6, None), (6, "1")]
    existing_payments = [(1, 1, 0, 0), (1, 1, 0, 0), (1, 1, 0, None), (2, 7, 0, 0)]
    data_dir = write_backlog(
        tmp_path,
        resent_payments + edge_case_payments,
        applications,
        (1, 3, 3),
        existing_payments,
    )
    with as_if_large_and_skewed(spark) if n_copies > 1 else nullcontext():
        report = queries.warehouse_backfill(spark, data_dir).collect()
    expected_counts = [
        (None, 0, 0, n_copies, 0, 0),
        (-(2**31), 0, 0, 0, 0, 1),
        (1, 0, 0, 1, n_copies + 1, 0),
        (2, 1, 1, 1, 0, 1),
        (3, 0, 0, 2 * n_copies, 0, 0),
        (4, 0, 0, 0, 0, n_copies),
        (5, 0, 0, 2, 3, 1),
        (6, 0, 0, 0, 0, 0),
    ]
    assert_same_rows([row[:6] for row in report], expected_counts)
    assert all(row.paid_added == 10 * row.payments_added for row in report)


@pytest.mark.parametrize("n_keys", [2000, 1], ids=["pooled account", "mass copies"])
def test_skewed_loan_is_spread_across_partitions(
    spark, tmp_path, steps, monkeypatch, n_keys
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 200)
    payments = [make_payment(n % 3, instalment=str(n % n_keys)) for n in range(4000)]
    data_dir = write_backlog(tmp_path, payments, stored=[(1, 0, 0, 0)] * 20)
    with as_if_large_and_skewed(spark):
        assert_matches_sql(
            queries.warehouse_backfill(spark, data_dir), "warehouse_backfill", data_dir
        )
        classified_df = next(df for df in steps if "paid_amount" in df.columns)
        partition_counts_df = (
            classified_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        assert max(sorted_column_values(partition_counts_df, "count")) < (
            400 if n_keys > 1 else 1600
        )
