"""Streaming ingestion of landing files and loan applications."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from loanloom.functions.conversions import exceeds_max_length
from loanloom.functions.sql_text import named_columns
from loanloom.operators.id_filter import IdFilter
from loanloom.plans.ingest.deliveries import find_matching_files
from loanloom.plans.ingest.raw_load import RawLayer
from loanloom.plans.warehouse.typed_rows import typed_applications
from loanloom.schemas import LOAN_VALUES, LOANS, TableSpec
from loanloom.sources.landing import watch_landing
from loanloom.sources.storage import cached, materialize
from loanloom.streaming.runner import Sink, StreamRunner

LOAN_INTAKE = TableSpec(
    "dwh",
    "loan_intake",
    {"loan_id": "bigint", "n_rows": "bigint", "first_batch": "int", "status": "string"}
    | LOAN_VALUES
    # Hash of the earliest batch's values, retained even when the values themselves are nulled.
    | {"version": "string"},
    key="loan_id",
)
APPLICATIONS_WITHOUT_ID = "applications_without_id"


def ingest_files(runner: StreamRunner, landing_path: str) -> RawLayer:
    """Load each file whose name matches a dataset into the raw tables exactly once."""
    landing = watch_landing(runner.warehouse.spark, landing_path)
    layer = RawLayer(runner.warehouse)

    def load_batch(batch_df: DataFrame, _: str) -> None:
        # No label is needed: the files of a replayed batch are already in the file log.
        with cached(batch_df) as entries:
            batch_landing = replace(landing, entries=entries)
            layer.load(batch_landing, find_matching_files(batch_landing.files()))

    runner.run(Sink("landing", landing.entries, load_batch))
    return layer


def book_loans(runner: StreamRunner, raw_applications: DataFrame) -> DataFrame:
    """Maintain one intake row per new loan id, based on its earliest batch, and return the table.

    The table itself holds the stream's state. Each micro-batch is merged with the existing rows
    for the same ids, and only those ids are looked up in the loans table.
    """
    warehouse = runner.warehouse
    table = warehouse.table(LOAN_INTAKE)

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        typed_df = typed_applications(batch_df)
        missing_id_df = typed_df.filter("loan_id IS NULL").select(*batch_df.columns)
        warehouse.quarantine(APPLICATIONS_WITHOUT_ID, missing_id_df, label)
        incoming_df = materialize(
            _merge_intake_rows(_to_intake_rows(typed_df.filter("loan_id IS NOT NULL")))
        )
        booked_df = IdFilter(incoming_df, "loan_id").candidates(warehouse.read(LOANS))
        existing_df = table.read_for(incoming_df).join(
            incoming_df, "loan_id", "left_semi"
        )
        new_df = incoming_df.join(booked_df, "loan_id", "left_anti")
        table.upsert(_merge_intake_rows(new_df.unionByName(existing_df)), label)

    runner.run(Sink(LOAN_INTAKE.name, raw_applications, upsert_batch))
    return table.read().drop("version")


def _to_intake_rows(applications: DataFrame) -> DataFrame:
    """Convert each application to an intake row, as if it were the only one for its loan id."""
    return applications.select(
        "loan_id",
        *named_columns(
            n_rows="1L",
            first_batch="batch_no",
            status=f"if({exceeds_max_length(LOANS.max_lengths)}, 'too_long', 'booked')",
            version=f"md5(to_json(struct({', '.join(LOAN_VALUES)})))",
        ),
        *LOAN_VALUES,
    )


def _merge_intake_rows(intake_df: DataFrame) -> DataFrame:
    """Reduce to one row per loan id by comparing the min and max version in its earliest batch.

    Using min and max makes the result independent of arrival order. A conflict has a null version,
    which sorts first, so it persists when more rows from that batch are merged in.
    """
    value_cols = ", ".join(LOAN_VALUES)
    return (
        intake_df.groupBy("loan_id")
        .agg(
            *named_columns(
                n_rows="sum(n_rows)",
                least=f"min(struct(first_batch, version, status, {value_cols}))",
                greatest="max(struct(-bigint(first_batch) AS earliness, version))",
            )
        )
        .select(
            "loan_id",
            "n_rows",
            *named_columns(
                first_batch="least.first_batch",
                version="if(least.version = greatest.version, least.version, NULL)",
                status="if(version IS NULL, 'conflict', least.status)",
            ),
            *named_columns(
                **{
                    name: f"if(status = 'booked', least.{name}, NULL)"
                    for name in LOAN_VALUES
                }
            ),
        )
    )
