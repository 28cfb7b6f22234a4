"""Streaming jobs for raw payments: loading, features, daily monitoring and matching to loans."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from loanloom.functions.sql_text import sum_amounts, named_columns
from loanloom.operators.concurrency import run_concurrently
from loanloom.operators.id_filter import IdFilter
from loanloom.operators.sizing import repartition_if_large
from loanloom.operators.skew import join_summary
from loanloom.plans.features import repayment
from loanloom.plans.warehouse.payments import (
    IDEMPOTENT,
    PaymentDelivery,
    with_payment_ids,
)
from loanloom.plans.warehouse.typed_rows import RAW_NUMBER_TYPES, typed_payments
from loanloom.plans.warehouse.views import View
from loanloom.schemas import (
    LOANS,
    MONEY_TOTAL,
    PAYMENT_DATASET,
    PAYMENT_VALUES,
    PAYMENTS,
    TableSpec,
)
from loanloom.sources.storage import materialize
from loanloom.sources.warehouse import Warehouse
from loanloom.streaming.runner import Sink, StreamRunner

LIVE_FEATURES = replace(repayment.FEATURE_TABLE, name="live_pay_features")
DAILY_DELINQUENCY = TableSpec(
    "dwh",
    "daily_delinquency",
    {
        "sent_day": "date",
        **dict.fromkeys(
            ("n_payments", "n_dpd30p", "n_underpaid", "n_missed"), "bigint"
        ),
        **dict.fromkeys(("due_total", "paid_total"), MONEY_TOTAL),
    },
    key="sent_day",
)
RELEASED_PAYMENTS = TableSpec(
    "dwh", "released_payments", {**PAYMENT_VALUES, "batch_no": "int"}
)
HELD_PAYMENTS = replace(RELEASED_PAYMENTS, name="held_payments")
APPLICATIONS_SEEN = TableSpec(
    "dwh", "applications_seen", {"loan_id": "bigint", "batch_no": "int"}
)
WAITING_PAYMENTS = View(
    "waiting_payments",
    "SELECT * FROM {held} LEFT ANTI JOIN {seen} USING (loan_id)",
    {"held": HELD_PAYMENTS, "seen": APPLICATIONS_SEEN},
)
PAYMENTS_WITHOUT_LOAN = "payments_without_loan"


def load_payments(runner: StreamRunner, raw_payments: DataFrame) -> DataFrame:
    """Append deduplicated payments for existing loans and return the rows this stream appended.

    Deduplication runs against the payments table, which avoids a growing copy in the state store.
    Payments are compared with rows from other loads by match key. Against the stream's own rows,
    only exact duplicates are dropped, since parts of a split payment may differ only in amount.
    """
    warehouse = runner.warehouse
    stream_name = "payment_stream"
    table = warehouse.table(PAYMENTS)

    def append_batch(batch_df: DataFrame, label: str) -> None:
        delivery = PaymentDelivery(typed_payments(batch_df), IDEMPOTENT)
        loans = materialize(delivery.relevant(warehouse.read(LOANS)).select("loan_id"))
        existing_df = materialize(
            delivery.relevant(table.marked(f"{stream_name}/", "is_own"))
        )
        incoming_df = delivery.new_payments(loans, existing_df.filter("NOT is_own"))
        appended_df = existing_df.filter("is_own")
        new_df = _exclude_appended(
            incoming_df, appended_df, delivery.n_rows + appended_df.count()
        ).sortWithinPartitions("loan_id")
        unmatched_df = delivery.without_loan(loans).select(*batch_df.columns)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.quarantine(PAYMENTS_WITHOUT_LOAN, unmatched_df, label),
            lambda: warehouse.insert(
                PAYMENTS, with_payment_ids(new_df, table), label, loan_id=loans
            ),
        )

    runner.run(Sink(stream_name, raw_payments, append_batch))
    return table.marked(f"{stream_name}/", "is_own").filter("is_own").drop("is_own")


def _exclude_appended(
    incoming_df: DataFrame, appended_df: DataFrame, n_rows: float
) -> DataFrame:
    """Drop already appended payments. Neither input has duplicates, so the shuffle has no skew."""
    combined_df = incoming_df.selectExpr(*PAYMENT_VALUES, "true AS is_new").union(
        appended_df.selectExpr(*PAYMENT_VALUES, "false")
    )
    return (
        repartition_if_large(combined_df, n_rows, *PAYMENT_VALUES)
        .groupBy(*PAYMENT_VALUES)
        .agg(*named_columns(is_new="every(is_new)"))
        .filter("is_new")
    )


def track_features(runner: StreamRunner, raw_payments: DataFrame) -> DataFrame:
    """Incrementally update each loan's repayment features; the state is eight numbers per loan."""
    payments = typed_payments(raw_payments).filter("loan_id IS NOT NULL")
    table = runner.warehouse.table(LIVE_FEATURES)
    runner.run(Sink.upserting(table, repayment.compute_mergeable_features(payments)))
    return table.read()


def track_days(runner: StreamRunner, raw_payments: DataFrame) -> DataFrame:
    """Maintain totals by sent date. There is no watermark, so late rows still update their day."""
    daily_totals = (
        typed_payments(raw_payments)
        .filter("loan_id IS NOT NULL AND sent_at IS NOT NULL")
        .groupBy(*named_columns(sent_day="date(sent_at)"))
        .agg(
            *named_columns(
                n_payments="count(*)",
                n_dpd30p="count_if(dpd_days >= 30)",
                n_underpaid=f"count_if({repayment.IS_UNDERPAID})",
                n_missed=f"count_if({repayment.IS_MISSED})",
                due_total=sum_amounts("due_amount"),
                paid_total=sum_amounts("paid_amount"),
            )
        )
    )
    table = runner.warehouse.table(DAILY_DELINQUENCY)
    runner.run(Sink.upserting(table, daily_totals))
    return table.read()


def match_payments(
    runner: StreamRunner, raw_applications: DataFrame, raw_payments: DataFrame
) -> None:
    """Buffer payments for unknown loans until an application with the same loan id arrives.

    A stream-stream join would keep every payment in state indefinitely, with all payments of a
    pooled account skewed into one partition. Instead, early payments are appended to a table and
    released by the loan's first application. A batch looks up only its own ids and rewrites nothing.
    """
    warehouse = runner.warehouse
    seen, released, held = map(
        warehouse.table, (APPLICATIONS_SEEN, RELEASED_PAYMENTS, HELD_PAYMENTS)
    )
    # Cast inside the micro-batch, so that each pass converts only the columns it needs.
    payments = raw_payments.select(*RAW_NUMBER_TYPES[PAYMENT_DATASET], "batch_no")
    events = payments.selectExpr("*", "true AS is_payment").unionByName(
        raw_applications.select("sk_id_curr", "batch_no"), allowMissingColumns=True
    )

    def match_batch(batch_df: DataFrame, label: str) -> None:
        # Applications are committed last, so a retry of an incomplete batch still sees them as new.
        if seen.has(label):
            return
        typed_df = typed_payments(batch_df).filter("loan_id IS NOT NULL")
        id_filter = IdFilter(typed_df, "loan_id")
        status_df = materialize(
            _get_loan_id_status(
                typed_df,
                id_filter.candidates(warehouse.read(LOANS)),
                id_filter.candidates(seen.read()),
            )
        )
        incoming_df = join_summary(
            typed_df.filter("is_payment").select(*HELD_PAYMENTS.columns),
            status_df.filter("NOT booked"),
            ["loan_id"],
        )
        new_applications = status_df.filter("applied AND NOT applied_before")
        releasable_df = join_summary(
            id_filter.candidates(held.read()),
            new_applications,
            ["loan_id"],
            "left_semi",
        )
        released.append(
            incoming_df.filter("applied")
            .select(*HELD_PAYMENTS.columns)
            .union(releasable_df),
            label,
        )
        held.append(
            incoming_df.filter("NOT applied").sortWithinPartitions("loan_id"), label
        )
        applications = _get_first_batch_per_loan(typed_df.filter("is_payment IS NULL"))
        seen.append(applications.sortWithinPartitions("loan_id"), label)

    WAITING_PAYMENTS.create(warehouse)
    runner.run(Sink("payment_matching", events, match_batch))


def get_matching_status(warehouse: Warehouse) -> DataFrame:
    """Return each loan's payment status (waiting or released) and its count of early payments."""
    applications = _get_first_batch_per_loan(warehouse.read(APPLICATIONS_SEEN)).toDF(
        "loan_id", "application_batch"
    )
    return (
        warehouse.read(RELEASED_PAYMENTS)
        .selectExpr("*", "'released' AS status")
        .union(WAITING_PAYMENTS.over(warehouse).selectExpr("*", "'waiting'"))
        .groupBy("loan_id", "status", "batch_no")
        .agg(*named_columns(n="count(*)", paid=sum_amounts("paid_amount")))
        .join(applications, "loan_id", "left")
        .groupBy("loan_id", "status", "application_batch")
        .agg(
            *named_columns(
                n_payments="sum(n)",
                n_early="sum(if(batch_no < application_batch, n, 0))",
                paid_total=sum_amounts("paid"),
            )
        )
    )


def _get_loan_id_status(
    events: DataFrame, loans: DataFrame, applications: DataFrame
) -> DataFrame:
    """Flag whether each loan id is booked, has an application, and had one before this batch."""
    return (
        events.selectExpr("loan_id", "if(is_payment, 'payment', 'application') AS sign")
        .union(loans.selectExpr("loan_id", "'loan'"))
        .union(applications.selectExpr("loan_id", "'earlier'"))
        .groupBy("loan_id")
        .agg(
            *named_columns(
                booked="any(sign = 'loan')",
                applied="any(sign IN ('application', 'earlier'))",
                applied_before="any(sign = 'earlier')",
            )
        )
    )


def _get_first_batch_per_loan(applications: DataFrame) -> DataFrame:
    return applications.groupBy("loan_id").agg(*named_columns(batch_no="min(batch_no)"))
