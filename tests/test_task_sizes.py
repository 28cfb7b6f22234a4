"""Tests that partition count, not size, grows with row count, regardless of session settings."""

import pytest

from loanloom.operators import ranking, sizing, skew
from loanloom.operators.ordered import running_totals
from loanloom.plans.features import delinquency
from loanloom.plans.warehouse.payments import IDEMPOTENT, PaymentDelivery
from loanloom.schemas import LOANS, PAYMENT_FEED
from loanloom.streaming.queries import stream_payments_load
from tests.support import assert_same_rows, physical_plan, write_table

ROWS_PER_TASK = 200


@pytest.fixture
def small_tasks(spread, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 12)
    return spread


def max_partition_size(df):
    sizes_df = df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    return max(size for _, size in sizes_df.collect())


def generate_payments(spark, n_loans, payments_per_loan):
    return spark.range(n_loans * payments_per_loan).selectExpr(
        f"id % {n_loans} AS loan_id",
        f"int(id div {n_loans}) + 1 AS instalment_no",
        "30 * instalment_no AS due_day_offset",
        "due_day_offset AS pay_day_offset",
        "CAST(10 AS decimal(18,2)) AS due_amount",
        "CAST(9 AS decimal(18,2)) AS paid_amount",
        "0 AS dpd_days",
    )


def test_arrears_for_many_loans_have_bounded_partitions(small_tasks):
    arrears_df = delinquency.compute_arrears(generate_payments(small_tasks, 1000, 4))
    assert max_partition_size(arrears_df) < 2 * ROWS_PER_TASK
    expected = [(loan_id, n, n) for loan_id in range(1000) for n in range(1, 5)]
    actual_df = arrears_df.selectExpr("loan_id", "instalment_no", "int(arrears)")
    assert_same_rows(actual_df.collect(), expected)


def test_keys_exceeding_task_size_are_detected_as_hot(small_tasks):
    hot_keys = skew.HotKeys.find(
        generate_payments(small_tasks, 10, 2 * ROWS_PER_TASK), "loan_id"
    )
    assert (len(hot_keys.salts), hot_keys.n_rows) == (10, 20 * ROWS_PER_TASK)


def test_large_ranking_has_bounded_partitions(small_tasks):
    ranked_df = running_totals(
        small_tasks.range(4000), ["id"], {"rank": "1"}, n_rows=4000
    )
    assert max_partition_size(ranked_df) < 2 * ROWS_PER_TASK
    assert ranked_df.filter("rank_running = id + 1").count() == 4000


@pytest.mark.parametrize("groups", [[], ["segment"]])
def test_auc_is_exact_with_bounded_score_partitions(small_tasks, groups):
    edge_case = "array(NULL, double('NaN'), double('inf'), double('-inf'), 0D, -0D)[int(id % 6)]"
    scored_df = small_tasks.range(4000).selectExpr(
        "nullif(id % 5, 0) AS segment",
        "int(pmod(hash(id), 7) < 2) AS defaulted",
        f"CASE WHEN id < 90 THEN {edge_case} WHEN id < 2000 THEN 0.5D ELSE id % 700 / 700 END pd_score",
    )
    expected = ranking.roc_auc(scored_df, groups).collect()
    assert set(ranking.roc_auc(scored_df, groups, n_rows=4000).collect()) == set(
        expected
    )
    assert (
        max_partition_size(
            ranking._partition_by_score_band(scored_df, groups, 4000, 20)
        )
        < 2 * ROWS_PER_TASK
    )


def test_large_payment_batch_is_matched_in_bounded_partitions(small_tasks):
    payments_df = generate_payments(small_tasks, 1000, 4)
    loans_df = small_tasks.range(500).toDF("loan_id")
    delivery = PaymentDelivery(payments_df, IDEMPOTENT)
    new_payments_df = delivery.new_payments(
        loans_df, payments_df.filter("instalment_no = 1")
    )
    for df, n_rows in [
        (new_payments_df, 1500),
        (delivery.without_loan(loans_df), 2000),
    ]:
        assert df.count() == n_rows
        assert max_partition_size(df) < ROWS_PER_TASK


def test_large_micro_batch_is_deduplicated_and_written_in_parallel(
    small_tasks, tmp_path
):
    feed_rows = [
        (str(n % 500), str(n // 500), "30", "30", "10", "9") for n in range(2000)
    ]
    write_table(tmp_path, LOANS, [(loan_id, loan_id) for loan_id in range(500)])
    write_table(
        tmp_path, PAYMENT_FEED, [*feed_rows, *feed_rows[:300], *[feed_rows[0]] * 500]
    )
    appended_df = stream_payments_load(small_tasks, str(tmp_path))
    actual = appended_df.select("loan_id", "instalment_no").collect()
    assert_same_rows(actual, [(n % 500, n // 500) for n in range(2000)])
    assert len(appended_df.inputFiles()) >= len(feed_rows) / ROWS_PER_TASK


def test_unmatched_payments_with_hot_keys_are_found_without_sorting_input(small_tasks):
    payments_df = generate_payments(small_tasks, 1000, 4)
    skewed_id = "CASE WHEN loan_id < 400 THEN nullif(loan_id % 3, 2) ELSE loan_id END AS loan_id"
    payments_df = payments_df.selectExpr(*payments_df.columns[1:], skewed_id)
    unmatched_df = PaymentDelivery(payments_df).without_loan(
        small_tasks.range(1, 900).toDF("loan_id")
    )
    assert physical_plan(unmatched_df).count("Sort [") == 2
    expected_df = payments_df.filter("loan_id IS NULL OR loan_id NOT BETWEEN 1 AND 899")
    assert_same_rows(unmatched_df.collect(), expected_df.collect())
