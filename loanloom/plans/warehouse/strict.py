"""Validate each batch independently against the warehouse's constraints, in a single pass."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from loanloom.functions.conversions import exceeds_max_length
from loanloom.functions.sql_text import explode_records, literal, named_columns, total
from loanloom.operators.concurrency import run_concurrently
from loanloom.operators.skew import join_summary
from loanloom.schemas import CLIENT_VALUES, CLIENTS, LOAN_VALUES, LOANS, TableSpec
from loanloom.sources.storage import materialize
from loanloom.sources.warehouse import Warehouse

OFFENDING_IDS = "offending_ids"


def trial_table_spec(spec: TableSpec) -> TableSpec:
    """Return the spec for valid inserts, stored by batch since batches are validated separately."""
    columns = {"batch_no": "int", **spec.columns}
    return replace(spec, name=f"{spec.name}_by_batch", columns=columns, key=None)


def trial_load_batches(
    warehouse: Warehouse, applications_df: DataFrame, load_id: str
) -> DataFrame:
    """Report, per batch and table, whether the whole insert is valid, and write those that are.

    Identical client rows are deduplicated, while every row is a candidate loan. A rejected
    insert writes nothing, and its offending ids are quarantined.
    """
    candidates_df = materialize(
        _count_candidates(
            applications_df, warehouse.read(CLIENTS), warehouse.read(LOANS)
        )
    )
    batches_df = materialize(_validate_batches(candidates_df))
    batch_status_df = batches_df.select("batch_no", "clients_pass", "loans_pass")
    candidates_df = join_summary(candidates_df, batch_status_df, ["batch_no"])

    def write_valid_batches(spec: TableSpec) -> None:
        valid_df = candidates_df.filter(f"{spec.name}_pass AND {spec.name}.n_rows > 0")
        warehouse.table(trial_table_spec(spec)).append(valid_df, load_id)

    run_concurrently(
        warehouse.spark,
        lambda: warehouse.quarantine(
            OFFENDING_IDS, _find_violations(candidates_df), load_id
        ),
        lambda: write_valid_batches(CLIENTS),
        lambda: write_valid_batches(LOANS),
    )
    return batches_df.select(
        "batch_no",
        explode_records(
            {
                "table_name": literal(table),
                "n_candidates": f"{table}_rows",
                "n_repeated_ids": f"{table}_repeated",
                "n_too_long": f"{table}_long",
                "n_without_client": "without_client" if table == "loans" else "0L",
                "committed": f"{table}_pass",
                "n_inserted": f"if({table}_pass, {table}_rows, 0)",
            }
            for table in ("clients", "loans")
        ),
    )


def _count_candidates(
    applications_df: DataFrame, clients_df: DataFrame, loans_df: DataFrame
) -> DataFrame:
    """Count insert candidates per batch and id as ``clients`` and ``loans`` (null if none)."""
    client_cols_sql = ", ".join(CLIENT_VALUES)
    loan_cols_sql = ", ".join(LOAN_VALUES)
    counts_df = (
        applications_df.groupBy("batch_no", "loan_id", *CLIENT_VALUES)
        .agg(
            *named_columns(
                copies="count(*)",
                long_loans=f"count_if({exceeds_max_length(LOANS.max_lengths)})",
                loan=f"min(struct({loan_cols_sql}))",
            )
        )
        .groupBy("batch_no", "loan_id")
        .agg(
            *named_columns(
                clients=f"struct(count(*) AS n_rows, count_if({exceeds_max_length(CLIENTS.max_lengths)})"
                " AS n_long)",
                loans="struct(sum(copies) AS n_rows, sum(long_loans) AS n_long)",
                client=f"min(struct({client_cols_sql}))",
                loan="min(loan)",
            )
        )
    )
    existing_clients_df = clients_df.selectExpr(
        "client_id AS loan_id", "1 AS old_client"
    )
    return (
        counts_df.join(existing_clients_df, "loan_id", "left")
        .join(loans_df.selectExpr("loan_id", "1 AS old_loan"), "loan_id", "left")
        .selectExpr(
            "batch_no",
            "loan_id",
            "loan_id AS client_id",
            "if(loan_id IS NOT NULL AND old_client IS NULL, clients, NULL) AS clients",
            "if(loan_id IS NOT NULL AND old_loan IS NULL, loans, NULL) AS loans",
            "client.*",
            "loan.*",
        )
    )


def _validate_batches(candidates_df: DataFrame) -> DataFrame:
    """Return violation counts and status per batch and table. Loans fail if their clients do."""
    agg_exprs = {"need_client": total("loans.n_rows", "clients IS NOT NULL")}
    for table in ("clients", "loans"):
        agg_exprs[f"{table}_rows"] = total(f"{table}.n_rows")
        agg_exprs[f"{table}_repeated"] = f"count_if({table}.n_rows > 1)"
        agg_exprs[f"{table}_long"] = total(f"{table}.n_long")
    return (
        candidates_df.groupBy("batch_no")
        .agg(*named_columns(**agg_exprs))
        .select(
            "*",
            *named_columns(
                clients_pass="clients_repeated + clients_long = 0",
                without_client="if(clients_pass, 0, need_client)",
                loans_pass="loans_repeated + loans_long + without_client = 0",
            ),
        )
    )


def _find_violations(candidates_df: DataFrame) -> DataFrame:
    """Return one row per batch, id, table and violated rule."""
    rules = (
        ("clients", "repeated_id", "clients.n_rows > 1"),
        ("clients", "too_long", "clients.n_long > 0"),
        ("loans", "repeated_id", "loans.n_rows > 1"),
        ("loans", "too_long", "loans.n_long > 0"),
        (
            "loans",
            "without_client",
            "loans.n_rows > 0 AND clients.n_rows > 0 AND NOT clients_pass",
        ),
    )
    rule_checks = explode_records(
        {"table_name": literal(table), "rule": literal(rule), "broken": predicate}
        for table, rule, predicate in rules
    )
    return (
        candidates_df.select("batch_no", "loan_id", rule_checks)
        .filter("broken")
        .drop("broken")
    )
