"""Incremental build from the raw tables, whose cost scales with new data rather than history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanloom.functions import risk
from loanloom.operators.concurrency import run_concurrently
from loanloom.operators.id_filter import IdFilter
from loanloom.operators.skew import join_summary
from loanloom.plans.ingest.raw_load import RawLayer
from loanloom.plans.warehouse import views
from loanloom.plans.warehouse.applications import screen
from loanloom.plans.warehouse.build import Load, LoadRules
from loanloom.plans.warehouse.payments import MatchRules
from loanloom.plans.warehouse.typed_rows import (
    TypingRules,
    typed_applications,
    typed_payments,
)
from loanloom.schemas import (
    APPLICATION_DATASET,
    LOANS,
    PAYMENT_DATASET,
    TableSpec,
    raw_table_spec,
)
from loanloom.sources.ledger import Ledger
from loanloom.sources.storage import materialize
from loanloom.sources.tables import APPEND
from loanloom.sources.warehouse import Warehouse, with_standard_columns

_RAW_PAYMENT_COLUMNS = raw_table_spec(PAYMENT_DATASET).columns

# Raw payments that had no matching loan when processed. The commit to this table is a build's last
# step, and checkpoints the versions of the raw tables and the loan table that the build reached.
EARLY_PAYMENTS = TableSpec(
    "quarantine", "early_payments", {**_RAW_PAYMENT_COLUMNS, "awaited": "bigint"}
)


def build_from_raw(
    warehouse: Warehouse,
    load_id: str,
    typing_rules: TypingRules = TypingRules(),
    strict: bool = False,
    lgd: float = risk.LOSS_GIVEN_DEFAULT,
) -> DataFrame:
    """Load the raw rows that no completed build has processed, and return the modelling view.

    A build records the raw table versions when it first starts, so that it processes the same
    rows when resumed. Matching is null-safe, which makes reprocessing a payment idempotent.
    Payments that arrived before their loan are retried when its application arrives.
    """
    raw_tables, loans_table, early_table = RawLayer(warehouse).tables, *map(
        warehouse.table, (LOANS, EARLY_PAYMENTS)
    )
    build_ledger = Ledger(warehouse.spark, warehouse.path("builds"))
    start_entry = build_ledger.find(load_id) or build_ledger.add(
        "started",
        load_id,
        None,
        {dataset: table.version for dataset, table in raw_tables.items()},
    )
    if not early_table.has(load_id):
        checkpoint = (
            early_table.ledger.entries()[-1].details if early_table.version else {}
        )
        end_versions = {
            dataset: max(start_entry.details[dataset], checkpoint.get(dataset, 0))
            for dataset in raw_tables
        }
        applications_df, payments_df = (
            with_standard_columns(
                raw_tables[name].appended_between(
                    checkpoint.get(name, 0), end_versions[name]
                ),
                name,
            )
            for name in (APPLICATION_DATASET, PAYMENT_DATASET)
        )
        candidates_df = payments_df = payments_df.select(*_RAW_PAYMENT_COLUMNS)
        if checkpoint:
            new_ids_df = _find_unknown_loan_ids(
                typed_applications(applications_df),
                loans_table.read(checkpoint[LOANS.name]),
            )
            pending_df = IdFilter(new_ids_df, "awaited").candidates(early_table.read())
            retry_df = join_summary(pending_df, new_ids_df, ["awaited"], "left_semi")
            candidates_df = payments_df.union(retry_df.select(*_RAW_PAYMENT_COLUMNS))
        rules = LoadRules(typing_rules, MatchRules(nulls_match=True), strict)
        existing_loans_df = loans_table.read()
        _, staged_dir = run_concurrently(
            warehouse.spark,
            Load(warehouse, load_id, applications_df, candidates_df, rules).run,
            lambda: early_table.stage(
                _find_early_payments(
                    payments_df, applications_df, existing_loans_df, typing_rules
                )
            ),
        )
        early_table.commit(
            staged_dir,
            APPEND,
            load_id,
            {**end_versions, LOANS.name: loans_table.version},
        )
    views.PD_SCORES.create(warehouse)
    views.expected_loss(lgd).create(warehouse)
    return views.MODEL_DATASET.read(warehouse)


def _find_early_payments(
    payments_df: DataFrame,
    applications_df: DataFrame,
    loans_df: DataFrame,
    typing_rules: TypingRules,
) -> DataFrame:
    """Return the raw payments that will still have no loan after these applications are loaded."""
    accepted_df = screen(typed_applications(applications_df, typing_rules)).filter(
        "accepted"
    )
    typed_df = typed_payments(payments_df).selectExpr("*", "loan_id AS awaited")
    unknown_ids_df = _find_unknown_loan_ids(
        typed_df, loans_df.select("loan_id").union(accepted_df.select("loan_id"))
    )
    return join_summary(
        typed_df, unknown_ids_df, ["awaited"], "left_semi"
    ).sortWithinPartitions("awaited")


def _find_unknown_loan_ids(df: DataFrame, loans_df: DataFrame) -> DataFrame:
    """Return the distinct loan ids in ``df`` that are missing from ``loans_df``, as ``awaited``."""
    ids_df = materialize(df.select("loan_id").distinct()).dropna()
    known_loans_df = IdFilter(ids_df, "loan_id").candidates(loans_df)
    return materialize(
        ids_df.join(known_loans_df, "loan_id", "left_anti").toDF("awaited")
    )
