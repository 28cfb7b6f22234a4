"""Warehouse loads, views and audits over a directory of Parquet tables.

Loads write to a trial warehouse seeded from the directory's tables, which are left unchanged.
Unless a query says otherwise, all batches of the two feeds are processed as one load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from loanloom.plans.warehouse import applications, audits, strict, views
from loanloom.plans.warehouse.backfill import backfill
from loanloom.plans.warehouse.build import Load, LoadRules
from loanloom.plans.warehouse.payments import IDEMPOTENT
from loanloom.plans.warehouse.typed_rows import (
    TypingRules,
    typed_applications,
    typed_payments,
)
from loanloom.schemas import (
    APPLICATION_FEED,
    CLIENT_VALUES,
    CLIENTS,
    LOAN_VALUES,
    LOANS,
    PAYMENT_FEED,
    PAYMENTS,
    REKEYED_FEED,
    SCORES,
)
from loanloom.sources.warehouse import Tables, Warehouse, open_tables, open_trial

FIRST_LOAD, SECOND_LOAD = "load-1", "load-2"


def warehouse_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clients, loans and payments from the feeds and return the modelling view.

    One row per loan, existing or new, with features over both its existing and new payments.
    Invalid applications are quarantined, and every insert is validated before it is committed.
    """
    return Load.of_feeds(*open_trial(spark, data_dir), FIRST_LOAD).run()


def warehouse_load_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the applications and return the client table; ``is_new`` flags the inserted rows.

    An id is inserted if its rows do not conflict and its strings are within the length limits.
    Existing clients are never updated, so reloading the same applications inserts nothing.
    """
    load = _build_application_load(spark, data_dir)
    load.insert(load.quarantine, CLIENTS)
    return load.warehouse.table(CLIENTS).marked(load.load_id, "is_new")


def warehouse_load_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the applications and return the loan table; ``is_new`` flags the inserted rows.

    Each accepted application becomes one loan, marked as defaulted if its target parses to 1.
    Clients are loaded first, since every loan must reference one.
    """
    load = _build_application_load(spark, data_dir)
    load.insert(load.quarantine, CLIENTS, LOANS)
    return load.warehouse.table(LOANS).marked(load.load_id, "is_new")


def warehouse_load_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clients and their loans after a load that ignores case and trailing spaces.

    Feed applications and those entered manually at branches form one load. Values that differ only
    in case or trailing spaces compare equal, and the lowest variant by code point is stored.
    """
    extract, warehouse = open_trial(spark, data_dir)
    raw_df = extract.read(APPLICATION_FEED).union(extract.read(REKEYED_FEED))
    rules = LoadRules(TypingRules(collation="UTF8_LCASE_RTRIM"))
    load = Load(warehouse, FIRST_LOAD, raw_df, rules=rules)
    load.insert(load.quarantine, CLIENTS, LOANS)
    clients_df = warehouse.table(CLIENTS).marked(FIRST_LOAD, "client_is_new")
    loans_df = warehouse.table(LOANS).marked(FIRST_LOAD, "loan_is_new")
    # Avoid a left outer join: AQE cannot split skew (a client with many loans) on its right side.
    clients_without_loans_df = clients_df.join(
        loans_df.select("client_id").distinct(), "client_id", "left_anti"
    )
    return (
        loans_df.join(clients_df, "client_id")
        .unionByName(clients_without_loans_df, allowMissingColumns=True)
        .select(
            "client_id",
            "loan_id",
            *CLIENT_VALUES,
            *LOAN_VALUES,
            "client_is_new",
            "loan_is_new",
        )
        .fillna(False, "loan_is_new")
    )


def warehouse_load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments appended by a load, with their days past due and surrogate keys.

    A payment is inserted if its loan is known and no existing one has the same loan, instalment,
    due day and pay day. A key containing a null never matches, and duplicates in the load are kept.
    """
    load = Load.of_feeds(*open_trial(spark, data_dir), FIRST_LOAD)
    load.insert(CLIENTS, LOANS, PAYMENTS)
    return load.warehouse.table(PAYMENTS).appended()


def payments_load_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a feed twice with deduplication and null-safe matching; return the appended payments.

    These rules suit a source with at-least-once delivery: the second load inserts nothing.
    Rows that differ only in amount are all inserted, as they may be partial payments.
    """
    extract, warehouse = open_trial(spark, data_dir)
    rules = LoadRules(matching=IDEMPOTENT)
    load = Load.of_feeds(extract, warehouse, FIRST_LOAD, rules)
    load.insert(CLIENTS, LOANS, PAYMENTS)
    load.again(warehouse, SECOND_LOAD).insert(PAYMENTS)
    return warehouse.table(PAYMENTS).appended().drop("payment_id")


def warehouse_load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each batch independently passes strict constraints, and its violations.

    One row per batch and table. A single duplicate id, overlong string or missing client fails the
    whole insert, as in a relational database; the offending ids are quarantined.
    """
    extract, warehouse = open_trial(spark, data_dir)
    return strict.trial_load_batches(
        warehouse, _read_typed_applications(extract), FIRST_LOAD
    )


def warehouse_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build twice from the same feeds and count the rows each run adds to each table.

    This shows the effect of an accidental rerun under the default rules: no clients or loans are
    added, but every payment with a null in its match key is inserted again.
    """
    extract, warehouse = open_trial(spark, data_dir)
    specs = (CLIENTS, LOANS, PAYMENTS)
    tables = [warehouse.table(spec) for spec in specs]
    initial_versions = [table.version for table in tables]
    load = Load.of_feeds(extract, warehouse, FIRST_LOAD)
    load.run()
    first_run_versions = [table.version for table in tables]
    load.again(warehouse.reopened(), SECOND_LOAD).run()
    rerun_versions = [table.version for table in tables]
    return reduce(
        DataFrame.unionByName,
        map(
            audits.growth, tables, initial_versions, first_run_versions, rerun_versions
        ),
    )


def warehouse_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted build, rerun it twice and return each loan's control totals.

    The first run stops with clients and loans committed and payments only staged.
    The totals must equal those of a single uninterrupted build.
    """
    extract, warehouse = open_trial(spark, data_dir)
    interrupted_load = Load.of_feeds(extract, warehouse, FIRST_LOAD)
    staged = interrupted_load.stage(
        interrupted_load.quarantine, CLIENTS, LOANS, PAYMENTS
    )
    warehouse.commit_inserts(
        [insert for insert in staged if insert.spec != PAYMENTS], FIRST_LOAD
    )
    for _ in range(2):
        warehouse = warehouse.reopened()
        Load.of_feeds(extract, warehouse, FIRST_LOAD).run()
    return audits.summarize_payments_by_loan(
        warehouse.read(LOANS), warehouse.read(PAYMENTS)
    )


def warehouse_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a backlog of batches as if they had been loaded sequentially.

    One row per batch, with the row counts and amounts it inserted and the payments it skipped.
    An id's first accepted version is kept, and a payment that arrives before its loan is dropped.
    """
    extract, warehouse = open_trial(spark, data_dir)
    return backfill(
        warehouse, _read_typed_applications(extract), _read_typed_payments(extract)
    )


def application_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the applications that cannot be loaded, for the source to correct.

    One row per rejected raw row. ``reason`` is 'bad_id', 'too_long', or 'conflict' when rows
    with the same id have different values. The quarantine table keeps all their raw columns.
    """
    load = _build_application_load(spark, data_dir)
    load.insert(load.quarantine)
    quarantined_df = load.warehouse.read(load.quarantine)
    return quarantined_df.select("sk_id_curr", "batch_no", "loan_id", "reason")


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the payments that a load drops for having no loan, and sum their amounts.

    One row per unknown id, plus one for all unparseable ids. ``reason`` indicates whether the
    application was never received or was rejected.
    """
    extract, warehouse = open_trial(spark, data_dir)
    validated_df = applications.screen(_read_typed_applications(extract))
    payments_df = _read_typed_payments(extract).select(
        *PAYMENT_FEED.columns, "loan_id", "paid_amount"
    )
    orphans_df = audits.find_orphan_payments(
        payments_df, validated_df, extract.read(LOANS)
    )
    return audits.summarize_orphans_by_loan(
        warehouse.quarantine("orphan_payments", orphans_df, FIRST_LOAD)
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize incoming payments by load outcome: inserted, already stored, or dropped and why.

    One row per batch and outcome. Row counts and amounts sum to the feed's totals, so they can be
    reconciled with the source's control totals.
    """
    tables = open_tables(spark, data_dir)
    validated_df = applications.screen(_read_typed_applications(tables))
    loan_ids_df = applications.get_loan_ids_after_load(validated_df, tables.read(LOANS))
    return audits.reconcile_payments(
        _read_typed_payments(tables), loan_ids_df, tables.read(PAYMENTS)
    )


def ignored_application_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updates to existing clients and loans that the insert-only load ignores.

    One row per id, column and incoming value that differs from the stored one. Late-reported
    defaults matter most, since the model keeps training on the stale label.
    """
    tables = open_tables(spark, data_dir)
    return audits.find_ignored_changes(
        _read_typed_applications(tables), tables.read(CLIENTS), tables.read(LOANS)
    )


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run twelve checks on the stored tables' keys, referential integrity, coverage and duplicates.

    Parquet enforces none of these, and other writers may have modified the tables. One row per
    table and rule, with the number of rows checked and failed.
    """
    tables = open_tables(spark, data_dir)
    return audits.check_integrity(*map(tables.read, (CLIENTS, LOANS, PAYMENTS, SCORES)))


def loan_pay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment-feature view: eight repayment features per loan.

    They are the number of payments, the whole-day average and the maximum of days past due, and
    the counts of payments that were 30, 60 or 90 days late, underpaid, or missed.
    """
    return _read_view(spark, data_dir, views.LOAN_PAY_FEATURES)


def model_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modelling view: each loan with its client, payment features and outcome.

    Missing values are not imputed. A loan without payments has null features rather than zeros,
    which would imply a clean repayment history.
    """
    return _read_view(spark, data_dir, views.MODEL_DATASET)


def pd_scores_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score view for dashboards: each loan's features, published score and outcome.

    An unscored loan has a null score. Newly published scores appear without rebuilding the view.
    """
    return _read_view(spark, data_dir, views.PD_SCORES)


def expected_loss_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected-loss view: each loan's probability of default x 0.45 x its principal.

    An unscored loan is assigned probability 0; a loan without a principal has a null loss.
    """
    return _read_view(spark, data_dir, views.expected_loss())


def _read_view(spark: SparkSession, data_dir: str, view: views.View) -> DataFrame:
    tables = open_tables(spark, data_dir)
    if isinstance(tables, Warehouse):
        return view.over(tables)
    return view.read(Warehouse.trial(spark, tables))


def _read_typed_applications(tables: Tables) -> DataFrame:
    return typed_applications(tables.read(APPLICATION_FEED))


def _read_typed_payments(tables: Tables) -> DataFrame:
    return typed_payments(tables.read(PAYMENT_FEED))


def _build_application_load(spark: SparkSession, data_dir: str) -> Load:
    extract, warehouse = open_trial(spark, data_dir)
    return Load(warehouse, FIRST_LOAD, extract.read(APPLICATION_FEED))
