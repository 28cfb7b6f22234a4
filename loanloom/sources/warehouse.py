"""The warehouse all jobs write to: a folder with ``raw``, ``dwh`` and ``quarantine`` schemas."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import product
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.sql_text import literal, named_columns
from loanloom.operators.concurrency import background
from loanloom.operators.constraints import enforce_constraints
from loanloom.schemas import (
    APPLICATION_FEED,
    CLIENTS,
    DELIVERED_COLUMNS,
    LOANS,
    MODEL_TERMS,
    PAYMENT_FEED,
    PAYMENTS,
    SCORES,
    TableSpec,
    raw_table_spec,
)
from loanloom.sources.extract import Extract
from loanloom.sources.ledger import Details, Ledger
from loanloom.sources.storage import Location, get_shared_folder, unique_name
from loanloom.sources.tables import APPEND, HIGHEST_ADDED, REPLACE, Table

PREFIX_SETTING = "spark.loanloom.schemaPrefix"

_ADOPTABLE = (CLIENTS, LOANS, PAYMENTS, SCORES, MODEL_TERMS)


@dataclass(frozen=True)
class StagedInsert:
    """An insert that has been written to ``folder`` but not yet committed.

    ``parents`` optionally maps each foreign key to the subset of parent rows it may reference.
    ``details`` holds metadata from validation, to be recorded with the commit.
    """

    spec: TableSpec
    folder: str
    parents: Mapping[str, DataFrame] = field(default_factory=dict)
    details: Details = field(default_factory=dict)


class Warehouse:
    """Manages schemas and tables, creating them on first use. All state is stored under ``root``.

    ``prefix`` is prepended to schema names so that warehouses can share a catalog. If ``adopt`` is
    given, new client, loan, payment, score and model tables are seeded from that extract.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        adopt: Extract | None = None,
    ):
        if not root:
            raise ValueError("the warehouse folder is not set")
        if not re.fullmatch(r"[A-Za-z0-9_]*", prefix):
            raise ValueError(
                f"a schema prefix has only letters, digits and '_': {prefix!r}"
            )
        self.spark = spark
        self.prefix = prefix
        self._adopt = adopt
        self.root = Location(spark, str(root)).absolute()
        self._schemas: set[str] = set()
        self._tables: dict[str, Table] = {}
        self._views: dict[str, str] = {}
        self._opening = Lock()

    @classmethod
    def trial(cls, spark: SparkSession, adopt: Extract | None = None) -> Warehouse:
        """Create a scratch warehouse in the shared folder, so a job leaves its input unchanged."""
        name = f"trial_{unique_name()}"
        return cls(spark, f"{get_shared_folder(spark)}/{name}", f"{name}_", adopt)

    def reopened(self) -> Warehouse:
        """Return a fresh instance with only the persisted state, as after a job restart."""
        return Warehouse(self.spark, self.root, self.prefix, self._adopt)

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def schema(self, layer: str) -> str:
        """Return the layer's schema name in the catalog, creating the schema if missing."""
        name = self.prefix + layer
        folder = self.path(layer)
        if name not in self._schemas:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {literal(folder)}"
            )
            location = unquote(self.spark.catalog.getDatabase(name).locationUri)
            if location != folder:
                raise ValueError(
                    f"schema {name} belongs to {location}; choose another prefix"
                )
            self._schemas.add(name)
        return name

    def has_table(self, spec: TableSpec) -> bool:
        """Return whether the table exists, without creating it."""
        return bool(Ledger(self.spark, self.path(spec.layer, spec.name)).entries())

    def table(self, spec: TableSpec) -> Table:
        """Open a table, creating it and its schema if missing."""
        if spec.layer == "feed":
            raise LookupError(f"{spec.name} is a feed, which only an extract has")
        with self._opening:
            name = f"{self.schema(spec.layer)}.{spec.name}"
            if name not in self._tables:
                folder = self.path(spec.layer, spec.name)
                self._tables[name] = Table(
                    self.spark, spec, name, folder, self._adopted_path(spec)
                )
            return self._tables[name]

    def read(self, spec: TableSpec) -> DataFrame:
        """Return a table's committed rows.

        The application and payment feeds are read from the raw tables, with one batch per raw load.
        """
        if spec in (APPLICATION_FEED, PAYMENT_FEED):
            raw_df = self.table(raw_table_spec(spec.name)).history()
            batch_cols = named_columns(
                batch_no="commit_no", sent_at="CAST(NULL AS timestamp_ntz)"
            )
            return with_standard_columns(raw_df, spec.name).select(
                *DELIVERED_COLUMNS[spec.name], *batch_cols
            )
        return self.table(spec).read()

    def define_view(self, name: str, sql: str) -> str:
        """Create or replace a view in the ``dwh`` schema and return its qualified name."""
        name = f"{self.schema('dwh')}.{name}"
        if self._views.get(name) != sql:
            self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
            self._views[name] = sql
        return name

    def insert(
        self, spec: TableSpec, df: DataFrame, label: str, **parents: DataFrame
    ) -> None:
        """Validate and append rows. On a constraint violation, raise and commit nothing."""
        if not self.table(spec).has(label):
            self.commit_inserts([self.stage(spec, df, **parents)], label)

    def stage(
        self, spec: TableSpec, df: DataFrame, **parents: DataFrame
    ) -> StagedInsert:
        """Stage rows for a later ``commit_inserts``."""
        return StagedInsert(spec, self.table(spec).stage(df), parents)

    def commit_inserts(self, inserts: Sequence[StagedInsert], label: str) -> None:
        """Commit the inserts in order, raising at the first one that violates a constraint."""
        for insert in self.checked(inserts):
            self.table(insert.spec).commit(insert.folder, APPEND, label, insert.details)

    def checked(self, inserts: Sequence[StagedInsert]) -> Iterator[StagedInsert]:
        """Validate the exact files to be committed, yielding the inserts in order as they pass."""
        with background(self.spark) as submit:
            futures = [submit(self._check, insert, inserts) for insert in inserts]
            for insert, future in zip(inserts, futures):
                yield replace(insert, details=future.result())

    def publish(self, spec: TableSpec, df: DataFrame, label: str) -> None:
        """Replace the table's contents with ``df``, or raise if it violates a constraint."""
        table = self.table(spec)
        if not table.has(label):
            table.commit(self.stage_content(spec, df), REPLACE, label)

    def stage_content(self, spec: TableSpec, df: DataFrame) -> str:
        """Stage and validate rows for ``publish`` without committing, and return their folder."""
        table = self.table(spec)
        folder = table.stage(df)
        enforce_constraints(table.staged(folder), spec)
        return folder

    def quarantine(self, name: str, df: DataFrame, label: str) -> DataFrame:
        """Append rejected rows of any schema to a quarantine table and return its full contents."""
        table = self.table(TableSpec("quarantine", name, dict(df.dtypes)))
        table.append(df, label)
        return table.read()

    def _check(
        self, insert: StagedInsert, all_inserts: Sequence[StagedInsert]
    ) -> Details:
        """Validate an insert. Foreign keys may reference committed rows or rows staged with it."""
        spec = insert.spec
        if spec.key is None:
            return {}
        parents = {
            column: (
                insert.parents[column]
                if column in insert.parents
                else self.read(parent)
            )
            for column, parent in spec.parents.items()
        }
        for column, other in product(parents, all_inserts):
            if other.spec == spec.parents[column]:
                parents[column] = parents[column].union(
                    self.table(other.spec).staged(other.folder)
                )
        table = self.table(spec)
        staged_df = table.staged(insert.folder)
        max_key = enforce_constraints(
            staged_df, spec, self.read(spec), parents, table.numbered_from
        )
        return {HIGHEST_ADDED: max_key or 0}

    def _adopted_path(self, spec: TableSpec) -> str | None:
        if self._adopt is None or spec not in _ADOPTABLE:
            return None
        location = Location(self.spark, self._adopt.path(spec))
        return location.absolute() if location.exists() else None


Tables = Extract | Warehouse


def with_standard_columns(raw_df: DataFrame, dataset: str) -> DataFrame:
    """Add null columns for any standard columns missing from the raw table's first header."""
    missing_cols = [
        name for name in DELIVERED_COLUMNS[dataset] if name not in raw_df.columns
    ]
    return raw_df.select(
        "*", *named_columns(**dict.fromkeys(missing_cols, "string(NULL)"))
    )


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open a report's source tables: a warehouse if the folder contains one, else an extract."""
    if any(Location(spark, f"{folder}/{layer}").exists() for layer in ("raw", "dwh")):
        return Warehouse(spark, folder, spark.conf.get(PREFIX_SETTING, ""))
    return Extract(spark, folder)


def open_trial(spark: SparkSession, data_dir: str) -> tuple[Extract, Warehouse]:
    """Open a Parquet extract and create a trial warehouse seeded from its stored tables."""
    extract = Extract(spark, data_dir)
    return extract, Warehouse.trial(spark, extract)
