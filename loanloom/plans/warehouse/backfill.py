"""Backfill the warehouse from a backlog of batches.

The result is equivalent to running one build per batch in order, but takes a single pass: for each
id and payment key, only the earliest eligible batch matters, which is a min aggregation.
Backfilling a hundred batches therefore costs the same as one build of the same total size.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame

from loanloom.functions.sql_text import sum_amounts, named_columns, total
from loanloom.operators.concurrency import run_concurrently
from loanloom.operators.id_filter import IdFilter
from loanloom.operators.ordered import apply_by_group_size
from loanloom.operators.sizing import estimate_partitions
from loanloom.operators.skew import HotKeys, join_summary
from loanloom.plans.warehouse.applications import screen
from loanloom.plans.warehouse.payments import HAS_NULL_KEY, with_payment_ids
from loanloom.schemas import (
    CLIENTS,
    LOANS,
    MONEY_TOTAL,
    PAYMENT_MATCH_KEY,
    PAYMENT_VALUES,
    PAYMENTS,
    TableSpec,
)
from loanloom.sources.storage import materialize
from loanloom.sources.tables import TableGroup
from loanloom.sources.warehouse import Warehouse

_COUNT_COLUMNS = (
    "clients_added",
    "loans_added",
    "payments_added",
    "payments_orphaned",
    "payments_known",
)
_AMOUNT_COLUMNS = ("principal_added", "paid_added")
APPLIED_BATCHES = TableSpec(
    "dwh",
    "applied_batches",
    {
        "batch_no": "int",
        **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
        **dict.fromkeys(_AMOUNT_COLUMNS, MONEY_TOTAL),
    },
    key="batch_no",
)

# Marks rows that are already stored; sorts before any real batch number.
_STORED_BATCH_SENTINEL = f"{-(2**32)}L"
_KEY_WITHIN_LOAN = ", ".join(PAYMENT_MATCH_KEY[1:])


def backfill(
    warehouse: Warehouse, applications: DataFrame, payments: DataFrame
) -> DataFrame:
    """Load the typed rows of pending batches and return totals for every batch applied so far.

    The three tables and the applied-batch log are committed atomically.
    """
    batch_log = warehouse.table(APPLIED_BATCHES)
    tables = [warehouse.table(spec) for spec in (CLIENTS, LOANS, PAYMENTS)]
    table_group = TableGroup(batch_log, tables)
    applied_batches = [
        row.batch_no for row in batch_log.read().select("batch_no").collect()
    ]
    applications = applications.filter(~applications.batch_no.isin(applied_batches))
    payments = payments.filter(~payments.batch_no.isin(applied_batches)).select(
        "batch_no", *PAYMENT_VALUES
    )
    clients, loans, stored = (table.read() for table in tables)

    earliest_accepted = materialize(
        _get_earliest_accepted(applications, clients, loans)
    )
    outcomes = materialize(
        _classify_payments(
            payments, earliest_accepted.filter("new_loan"), loans, stored
        )
    )
    totals = _compute_batch_totals(applications, earliest_accepted, outcomes)
    new_payments = outcomes.filter("outcome = 'added'")
    batch_log_folder, *inserts = run_concurrently(
        warehouse.spark,
        lambda: batch_log.stage(totals),
        lambda: warehouse.stage(CLIENTS, earliest_accepted.filter("new_client")),
        lambda: warehouse.stage(LOANS, earliest_accepted.filter("new_loan")),
        lambda: warehouse.stage(
            PAYMENTS, with_payment_ids(new_payments, warehouse.table(PAYMENTS))
        ),
    )
    folders = {insert.spec.name: insert.folder for insert in warehouse.checked(inserts)}
    table_group.commit(batch_log_folder, folders)
    return batch_log.read()


def _get_earliest_accepted(
    applications: DataFrame, clients: DataFrame, loans: DataFrame
) -> DataFrame:
    """Return each id's earliest accepted version, with ``new_client`` and ``new_loan`` flags.

    All steps share one shuffle by id. Skewed ids are pre-aggregated by ``screen`` before the shuffle.
    """
    candidates = applications.filter("loan_id IS NOT NULL")
    return (
        apply_by_group_size(
            candidates, "loan_id", lambda df, _: screen(df, ["batch_no"])
        )
        .filter("accepted")
        .groupBy("loan_id")
        .agg(*named_columns(first="min_by(struct(* EXCEPT (loan_id)), batch_no)"))
        .select("loan_id", "first.*")
        .join(
            clients.selectExpr("client_id AS loan_id", "1 AS old_client"),
            "loan_id",
            "left",
        )
        .join(loans.selectExpr("loan_id", "1 AS old_loan"), "loan_id", "left")
        .select(
            "*",
            *named_columns(
                new_client="old_client IS NULL", new_loan="old_loan IS NULL"
            ),
        )
    )


def _classify_payments(
    payments: DataFrame, new_loans: DataFrame, loans: DataFrame, stored: DataFrame
) -> DataFrame:
    """Classify each payment as 'orphaned', 'known' or 'added' as of its batch."""
    loan_filter = IdFilter(payments, "loan_id")
    booked = new_loans.selectExpr("loan_id", "bigint(batch_no) AS booked_in").union(
        loan_filter.candidates(loans).selectExpr("loan_id", _STORED_BATCH_SENTINEL)
    )
    history = (
        loan_filter.candidates(stored)
        .filter(f"NOT {HAS_NULL_KEY}")
        .selectExpr(*PAYMENT_MATCH_KEY, f"{_STORED_BATCH_SENTINEL} AS batch_no")
    )
    hot_keys = (
        HotKeys.find_each(df, ["loan_id"], PAYMENT_MATCH_KEY)
        for df in (payments, history)
    )
    hot_loans, hot_match_keys = map(operator.or_, *hot_keys)
    unioned = payments.unionByName(history, allowMissingColumns=True)
    enriched = _with_batch_history(
        unioned.filter(f"NOT {hot_match_keys.is_hot}"), booked, hot_loans
    ).unionByName(
        _with_batch_history_for_hot_keys(
            unioned.filter(hot_match_keys.is_hot), booked, hot_loans
        )
    )
    outcome = f"""CASE WHEN booked_in IS NULL OR booked_in > batch_no THEN 'orphaned'
                       WHEN {HAS_NULL_KEY} THEN 'added'
                       WHEN first_in = {_STORED_BATCH_SENTINEL} OR last_in >= booked_in THEN 'known'
                       ELSE 'added' END"""
    return enriched.select(
        *named_columns(batch_no="int(batch_no)", outcome=outcome), *PAYMENT_VALUES
    )


def _with_batch_history(
    payments: DataFrame, booked: DataFrame, hot_loans: HotKeys
) -> DataFrame:
    """Add prior batches and the loan's booking batch to each incoming payment, in one shuffle.

    Salting by match key splits skewed loans (pooled accounts) while co-locating each key's rows.
    """
    keys = ["loan_id", "slice"]
    n_salts = hot_loans.n_salts
    payments = payments.select(
        "*", *named_columns(slice=f"int(pmod(xxhash64({_KEY_WITHIN_LOAN}), {n_salts}))")
    )
    booked = booked.select(
        "*", *named_columns(slice=f"explode(sequence(0, {n_salts} - 1))")
    )
    # Each task holds two sort buffers at once, so target half the usual rows per partition.
    n_partitions = estimate_partitions(payments.sparkSession, 2 * hot_loans.n_rows)
    repartitioned = (
        payments.repartition(n_partitions, *keys)
        if n_partitions
        else payments.repartition(*keys)
    )
    return (
        _exclude_stored_rows(_with_prior_batches(repartitioned, *keys))
        .join(booked, keys, "left")
        .drop("slice")
    )


def _with_batch_history_for_hot_keys(
    payments: DataFrame, booked: DataFrame, hot_loans: HotKeys
) -> DataFrame:
    """Like ``_with_batch_history``, for match keys with too many rows for one task.

    Deduplicates to one row per key and batch before applying the window.
    """
    keys = [*PAYMENT_MATCH_KEY, "batch_no"]
    prior_batches = materialize(
        _with_prior_batches(payments.select(*keys).distinct(), "loan_id")
    )
    return hot_loans.join(
        join_summary(_exclude_stored_rows(payments), prior_batches, keys, "left"),
        booked,
        "left",
    )


def _with_prior_batches(payments: DataFrame, *loan: str) -> DataFrame:
    """Add the first and last prior batch that contained each row's match key."""
    window = f"""OVER (PARTITION BY {", ".join(loan)}, {_KEY_WITHIN_LOAN} ORDER BY batch_no
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return payments.select(
        "*",
        *named_columns(
            first_in=f"min(batch_no) {window}", last_in=f"max(batch_no) {window}"
        ),
    )


def _exclude_stored_rows(payments: DataFrame) -> DataFrame:
    return payments.filter(f"NOT batch_no <=> {_STORED_BATCH_SENTINEL}")


def _compute_batch_totals(
    applications: DataFrame, earliest_accepted: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Compute one ``APPLIED_BATCHES`` row per batch, including batches that insert nothing."""
    metric_dfs = (
        applications.select("batch_no"),
        earliest_accepted.select(
            "batch_no",
            *named_columns(
                clients_added="int(new_client)",
                loans_added="int(new_loan)",
                principal_added="if(new_loan, principal, NULL)",
            ),
        ),
        outcomes.select(
            "batch_no",
            *named_columns(
                payments_added="int(outcome = 'added')",
                payments_orphaned="int(outcome = 'orphaned')",
                payments_known="int(outcome = 'known')",
                paid_added="if(outcome = 'added', paid_amount, NULL)",
            ),
        ),
    )
    aggs = {name: total(name) for name in _COUNT_COLUMNS} | {
        name: sum_amounts(name) for name in _AMOUNT_COLUMNS
    }
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        metric_dfs,
    )
    return unioned.groupBy("batch_no").agg(*named_columns(**aggs))
