"""Audit reports on data dropped or ignored by loads, and on warehouse table integrity."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame

from loanloom.functions.sql_text import (
    explode_records,
    literal,
    sum_amounts,
    named_columns,
    total,
)
from loanloom.operators.id_filter import bitmap_bit_mask, bitmap_word_index
from loanloom.operators.skew import HotKeys, join_summary
from loanloom.plans.warehouse.payments import HAS_NULL_KEY, PaymentDelivery
from loanloom.schemas import CLIENT_VALUES, LOAN_VALUES, PAYMENT_VALUES
from loanloom.sources.storage import materialize
from loanloom.sources.tables import Table


def find_orphan_payments(
    payments: DataFrame, screened: DataFrame, loans: DataFrame
) -> DataFrame:
    """Return payments with no matching loan after applications are loaded, with the ``reason``.

    Unmatched ids are computed first. There are usually few enough to avoid shuffling the payments.
    """
    counts_by_loan = _sum_counts_by_key(
        "loan_id",
        payments.selectExpr("loan_id", "1 AS payments"),
        screened.selectExpr("loan_id", "1 AS applications", "int(accepted) AS loans"),
        loans.selectExpr("loan_id", "1 AS loans"),
    )
    unmatched_ids = materialize(
        counts_by_loan.filter("payments > 0 AND loans = 0").selectExpr(
            "id AS loan_id", "applications"
        )
    )
    reason = """CASE WHEN loan_id IS NULL THEN 'bad_id'
                     WHEN applications = 0 THEN 'no_application'
                     ELSE 'application_rejected' END"""
    orphan_payments = join_summary(
        payments, unmatched_ids, ["loan_id"], nulls_match=True
    )
    return orphan_payments.select(*payments.columns, *named_columns(reason=reason))


def summarize_orphans_by_loan(orphan_payments: DataFrame) -> DataFrame:
    """Aggregate the output of ``find_orphan_payments`` by loan id; null ids form one group."""
    return orphan_payments.groupBy("loan_id", "reason").agg(
        *named_columns(
            n_payments="count(*)",
            paid_total=sum_amounts("paid_amount"),
            first_batch="min(batch_no)",
            last_batch="max(batch_no)",
        )
    )


def reconcile_payments(
    payments: DataFrame, loans: DataFrame, stored: DataFrame
) -> DataFrame:
    """Aggregate row counts, loan counts and amounts of incoming payments by batch and load outcome."""
    outcome = f"""CASE WHEN loan_id IS NULL THEN 'bad_id'
                       WHEN NOT is_known THEN 'unknown_loan'
                       WHEN is_stored THEN 'already_stored'
                       WHEN {HAS_NULL_KEY} THEN 'inserted_null_key'
                       ELSE 'inserted' END"""
    return (
        PaymentDelivery(payments.select("batch_no", *PAYMENT_VALUES))
        .marked(loans, stored)
        .groupBy("batch_no", *named_columns(outcome=outcome))
        .agg(
            *named_columns(
                n_rows="count(*)",
                n_loans="count(DISTINCT loan_id)",
                due_total=sum_amounts("due_amount"),
                paid_total=sum_amounts("paid_amount"),
            )
        )
    )


def find_ignored_changes(
    applications: DataFrame, clients: DataFrame, loans: DataFrame
) -> DataFrame:
    """Return incoming values that differ from stored ones, which insert-only loads never update."""
    clients = clients.withColumnRenamed("client_id", "loan_id")
    hot_keys = HotKeys.find(applications, "loan_id")
    return (
        _diff_against_stored(applications, clients, CLIENT_VALUES, hot_keys)
        .unionByName(_diff_against_stored(applications, loans, LOAN_VALUES, hot_keys))
        .groupBy("application_id", "column_name", "incoming_value", "stored_value")
        .agg(*named_columns(n_rows="count(*)", first_batch="min(batch_no)"))
    )


def _diff_against_stored(
    applications: DataFrame,
    stored: DataFrame,
    columns: Collection[str],
    hot_keys: HotKeys,
) -> DataFrame:
    """Return one row per application and column whose value differs from the stored row."""
    stored = stored.selectExpr(
        "loan_id", *(f"{name} AS stored_{name}" for name in columns)
    )
    is_unchanged = " AND ".join(f"{name} <=> stored_{name}" for name in columns)
    unpivoted_values = explode_records(
        {
            "column_name": literal(name),
            "incoming_value": f"string({name})",
            "stored_value": f"string(stored_{name})",
        }
        for name in columns
    )
    return (
        hot_keys.join(applications.select("loan_id", "batch_no", *columns), stored)
        .filter(f"NOT ({is_unchanged})")
        .select(*named_columns(application_id="loan_id"), "batch_no", unpivoted_values)
        .filter("NOT incoming_value <=> stored_value")
    )


def summarize_payments_by_loan(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Return payment counts and amount paid per loan, as control totals for comparing warehouses."""
    totals = payments.groupBy("loan_id").agg(
        *named_columns(
            n_payments="count(*)",
            n_null_key=f"count_if({HAS_NULL_KEY})",
            paid_total=sum_amounts("paid_amount"),
        )
    )
    return (
        loans.select("loan_id", "client_id").join(totals, "loan_id", "left").fillna(0)
    )


def growth(
    table: Table, start_version: int, mid_version: int, end_version: int
) -> DataFrame:
    """Count the rows added by two loads across three table versions, and the final distinct ids.

    Each version of an append-only table contains the previous one, so one scan of the last suffices.
    """
    increments = {
        "n_stored": table.read(start_version),
        "n_first": table.appended_between(start_version, mid_version),
        "n_second": table.appended_between(mid_version, end_version),
    }
    tagged_ids = (
        df.select(*named_columns(id=table.spec.key, part=str(index)))
        for index, df in enumerate(increments.values())
    )
    count_aggs = {
        name: f"count_if(part = {index})" for index, name in enumerate(increments)
    }
    return (
        reduce(DataFrame.union, tagged_ids)
        .groupBy(*named_columns(word=bitmap_word_index("id")))
        .agg(
            *named_columns(
                **count_aggs, n_ids=f"bit_count(bit_or({bitmap_bit_mask('id')}))"
            )
        )
        .select(
            *named_columns(
                table_name=literal(table.spec.name),
                **{name: total(name) for name in increments},
            ),
            *named_columns(
                n_final=total(" + ".join(increments)), n_distinct_ids=total("n_ids")
            ),
        )
    )


def check_integrity(
    clients: DataFrame, loans: DataFrame, payments: DataFrame, scores: DataFrame
) -> DataFrame:
    """Count the rows per table that fail key, referential integrity, coverage and duplicate checks.

    To avoid one join per rule, the tables are unioned and their rows counted per id. Each rule
    on that id is then a predicate on those counts.
    """
    counts_by_client = _sum_counts_by_key(
        "client_id",
        clients.selectExpr("client_id", "1 AS clients"),
        loans.selectExpr("client_id", "1 AS loans"),
    )
    counts_by_loan = _sum_counts_by_key(
        "loan_id",
        loans.selectExpr("loan_id", "1 AS loans"),
        payments.selectExpr(
            "loan_id", "1 AS payments", f"int({HAS_NULL_KEY}) AS null_keys"
        ),
        scores.selectExpr(
            "loan_id", "1 AS scores", "int(pd_score IS NOT NULL) AS filled"
        ),
    )
    counts_by_payment = _sum_counts_by_key(
        "payment_id", payments.selectExpr("payment_id", "1 AS payments")
    )
    counts_by_content = payments.groupBy(*PAYMENT_VALUES).agg(
        *named_columns(payments="count(*)")
    )
    checks = (
        _count_rule_violations(
            counts_by_client,
            ("dwh_clients", "bad_key", "if(id IS NULL OR clients > 1, clients, 0)"),
            ("dwh_clients", "no_loan", "if(id IS NULL OR loans = 0, clients, 0)"),
            ("dwh_loans", "unknown_client", "if(id IS NULL OR clients = 0, loans, 0)"),
        ),
        _count_rule_violations(
            counts_by_loan,
            ("dwh_loans", "bad_key", "if(id IS NULL OR loans > 1, loans, 0)"),
            ("dwh_loans", "no_payment", "if(id IS NULL OR payments = 0, loans, 0)"),
            ("dwh_loans", "no_score", "if(id IS NULL OR filled = 0, loans, 0)"),
            (
                "dwh_payments",
                "unknown_loan",
                "if(id IS NULL OR loans = 0, payments, 0)",
            ),
            ("dwh_payments", "null_match_key", "null_keys"),
            ("stg_pd_scores", "bad_key", "if(id IS NULL OR scores > 1, scores, 0)"),
            ("stg_pd_scores", "unknown_loan", "if(id IS NULL OR loans = 0, scores, 0)"),
        ),
        _count_rule_violations(
            counts_by_payment,
            ("dwh_payments", "bad_key", "if(id IS NULL OR payments > 1, payments, 0)"),
        ),
        _count_rule_violations(
            counts_by_content, ("dwh_payments", "repeated_row", "payments - 1")
        ),
    )
    return reduce(DataFrame.unionByName, checks)


def _sum_counts_by_key(key: str, *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames, group by ``key`` (aliased to ``id``) and sum every other column."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    count_aggs = {name: total(name) for name in unioned.columns if name != key}
    return unioned.groupBy(*named_columns(id=key)).agg(*named_columns(**count_aggs))


def _count_rule_violations(
    counts: DataFrame, *rules: tuple[str, str, str]
) -> DataFrame:
    """Count checked and failed rows for each (table, rule, failed row count expression).

    The table name's suffix after the last underscore names its row count column in ``counts``.
    """
    aggs = {}
    for index, (table, _, failed_expr) in enumerate(rules):
        aggs[f"checked_{index}"] = total(table.rpartition("_")[2])
        aggs[f"failed_{index}"] = total(failed_expr)
    return counts.agg(*named_columns(**aggs)).select(
        explode_records(
            {
                "table_name": literal(table),
                "rule": literal(rule),
                "n_checked": f"checked_{index}",
                "n_failed": f"failed_{index}",
            }
            for index, (table, rule, _) in enumerate(rules)
        )
    )
