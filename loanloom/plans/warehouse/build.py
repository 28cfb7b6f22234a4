"""Warehouse build: load typed clients, loans and payments in order, then create the views."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame

from loanloom.operators.concurrency import LazyResult, background
from loanloom.plans.warehouse import applications, views
from loanloom.plans.warehouse.payments import (
    PaymentDelivery,
    MatchRules,
    with_payment_ids,
)
from loanloom.plans.warehouse.typed_rows import (
    TypingRules,
    typed_applications,
    typed_payments,
)
from loanloom.schemas import (
    APPLICATION_FEED,
    CLIENTS,
    LOANS,
    PAYMENT_FEED,
    PAYMENTS,
    TableSpec,
)
from loanloom.sources.extract import Extract
from loanloom.sources.storage import materialize
from loanloom.sources.tables import build_key_filter
from loanloom.sources.warehouse import StagedInsert, Warehouse


@dataclass(frozen=True)
class LoadRules:
    """Load options. By default, conflicting or invalid ids are quarantined and the rest inserted.

    A ``strict`` load enforces table constraints as a database would: a single violating row fails
    the whole insert and aborts the load.
    """

    typing: TypingRules = TypingRules()
    matching: MatchRules = MatchRules()
    strict: bool = False


@dataclass(frozen=True)
class Load:
    """An insert-only load of raw rows. Inserts already committed under ``load_id`` are skipped."""

    warehouse: Warehouse
    load_id: str
    raw_applications: DataFrame
    raw_payments: DataFrame | None = None
    rules: LoadRules = LoadRules()
    _prepared: dict[str, LazyResult] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def of_feeds(
        cls,
        extract: Extract,
        warehouse: Warehouse,
        load_id: str,
        rules: LoadRules = LoadRules(),
    ) -> Load:
        """Create a load of all applications and payments in an extract."""
        raw_dfs = extract.read(APPLICATION_FEED), extract.read(PAYMENT_FEED)
        return cls(warehouse, load_id, *raw_dfs, rules)

    def again(self, warehouse: Warehouse, load_id: str) -> Load:
        """Create another load of the same raw rows, reusing cached validation and profiling.

        All rows are reprocessed and matched against the warehouse's contents when that load runs.
        """
        rerun = replace(self, warehouse=warehouse, load_id=load_id)
        rerun._prepared.update(self._prepared)
        return rerun

    @property
    def quarantine(self) -> TableSpec:
        """The table spec for rejected applications, which keeps all their raw columns."""
        columns = {
            **dict(self.raw_applications.dtypes),
            "loan_id": "bigint",
            "reason": "string",
        }
        return TableSpec("quarantine", "applications", columns)

    def run(self) -> DataFrame:
        """Load every table and return the modelling view.

        Rerunning an interrupted load with the same ``load_id`` skips the committed inserts.
        """
        quarantine_specs = [] if self.rules.strict else [self.quarantine]
        payment_specs = [] if self.raw_payments is None else [PAYMENTS]
        self.insert(*quarantine_specs, CLIENTS, LOANS, *payment_specs)
        return views.MODEL_DATASET.read(self.warehouse)

    def insert(self, *specs: TableSpec) -> None:
        """Load only the given tables; parent tables must come before their children."""
        self.warehouse.commit_inserts(self.stage(*specs), self.load_id)

    def stage(self, *specs: TableSpec) -> list[StagedInsert]:
        """Stage new rows concurrently for the tables not yet loaded, without committing."""
        pending = [
            spec for spec in specs if not self.warehouse.table(spec).has(self.load_id)
        ]
        if not pending:
            return []
        with background(self.warehouse.spark) as submit:
            validation_future = submit(self._once, "screened", self._screened)
            futures = [
                submit(self._stage_one, spec, validation_future) for spec in pending
            ]
        return [future.result() for future in futures]

    def _stage_one(
        self, spec: TableSpec, validation_future: Future[DataFrame]
    ) -> StagedInsert:
        """Stage one table's new rows, blocking on validation only when its result is needed."""
        if spec == PAYMENTS:
            insert_df = self._new_payments(validation_future)
        elif spec == self.quarantine:
            typed_df, validated_df = (
                self._typed_applications(),
                validation_future.result(),
            )
            insert_df = self._once(
                "rejects", lambda: applications.rejects(typed_df, validated_df)
            )
        else:
            validated_df = validation_future.result()
            key_filter = self._once(
                "ids", lambda: build_key_filter(validated_df, "loan_id")
            )
            existing_df = self.warehouse.table(spec).read_for(key_filter)
            insert_df = applications.exclude_existing_keys(
                self._offered_to(spec, validated_df), existing_df, spec
            )
        return self.warehouse.stage(spec, insert_df)

    def _once(self, name: str, compute: Callable[[], Any]) -> Any:
        """Memoize a result. It must depend only on the raw rows, as ``again`` reuses the cache."""
        return self._prepared.setdefault(name, LazyResult()).result(compute)

    def _screened(self) -> DataFrame:
        return materialize(applications.screen(self._typed_applications()))

    def _typed_applications(self) -> DataFrame:
        return typed_applications(self.raw_applications, self.rules.typing)

    def _offered_to(self, spec: TableSpec, validated_df: DataFrame) -> DataFrame:
        if self.rules.strict:
            return applications.get_strict_load_candidates(
                self._typed_applications(), spec
            )
        return validated_df.filter("accepted")

    def _new_payments(self, validation_future: Future[DataFrame]) -> DataFrame:
        """Return new payments with ids. Payment profiling overlaps with application validation."""
        typed_df = typed_payments(self.raw_payments, self.rules.typing)
        delivery = self._once(
            "delivery", lambda: PaymentDelivery(typed_df, self.rules.matching)
        )
        table = self.warehouse.table(PAYMENTS)
        loans_df = delivery.relevant(self.warehouse.read(LOANS))
        loans_df = applications.get_loan_ids_after_load(
            validation_future.result(), loans_df
        )
        return with_payment_ids(delivery.new_payments(loans_df, table.read()), table)
