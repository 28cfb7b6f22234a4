"""Parquet tables in the Spark catalog with atomic commits.

Each commit is a folder recorded in the table's ledger (its commit log). Reads build a snapshot
DataFrame from the ledger without touching the catalog. To support queries by table name, writers
register the folders as partitions of ``<table>__commits`` and replace a view over them, which
publishes the commit atomically. Data is never overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.sql_text import identifier, literal, map_lookup
from loanloom.operators.id_filter import IdFilter
from loanloom.schemas import TableSpec
from loanloom.sources.ledger import Details, Entry, Ledger
from loanloom.sources.storage import escape_glob, unique_name

CREATE = "create"
APPEND = "append"
UPSERT = "upsert"
REPLACE = "replace"
# Optional commit metadata field holding the maximum key of the committed rows, or 0.
HIGHEST_ADDED = "highest_added"

# Upserts are merged by key on read. Compaction is tiered: this many upserts at one level are merged
# into one at the next, which limits the folder count without rewriting rows that no upsert touched.
UPSERTS_BEFORE_COMPACTION = 16


def build_key_filter(df: DataFrame, key: str) -> IdFilter:
    """Build a filter on the ids in ``key`` for any table's ``read_for``, regardless of key name."""
    return IdFilter(df.selectExpr(f"{key} AS _key"), "_key")


class Table:
    """A table stored in ``folder``, created if missing. Opening an existing table never alters it.

    A new table references the Parquet data at ``adopt`` in place as its initial contents.
    ``append``, ``upsert`` and ``replace`` are idempotent: an already committed label is a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        name: str,
        folder: str,
        adopt: str | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self._name = name
        self.folder = folder
        self.ledger = Ledger(spark, folder)
        entries = self.ledger.entries() or [
            self.ledger.add(CREATE, "", adopt, spec.columns)
        ]
        self.columns = dict(entries[0].details)
        self._ddl = ", ".join(
            f"{identifier(name)} {dtype}" for name, dtype in self.columns.items()
        )
        self._names = list(map(identifier, self.columns))
        self._n_published, self._publishing = 0, Lock()
        self._highest: dict[str, int] = {}

    @property
    def name(self) -> str:
        """The view name to query. The view is created if missing, but never replaced here."""
        with self._publishing:
            if not self._n_published and not self.spark.catalog.tableExists(self._name):
                view_sql = self._attach(self._live())
                self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self._name} AS {view_sql}")
        return self._name

    def read(self, version: int | None = None) -> DataFrame:
        """Return the latest committed snapshot, or the snapshot as of ``version``."""
        return self._rows(self._live(version))

    def read_for(self, keys: DataFrame | IdFilter) -> DataFrame:
        """Return the committed rows matching ``keys``, possibly with false positives.

        The filter is applied before upserts are resolved, so a small update does not shuffle an
        entire large table. A filter from ``build_key_filter`` can be reused across reads.
        """
        id_filter = (
            keys
            if isinstance(keys, IdFilter)
            else build_key_filter(keys, self.spec.key)
        )

        def filter_by_key(df: DataFrame) -> DataFrame:
            return id_filter.candidates(
                df.selectExpr("*", f"{self.spec.key} AS _key")
            ).drop("_key")

        return self._rows(self._live(), filter_by_key)

    def history(self) -> DataFrame:
        """Return all rows of an append-only table, each with the ``commit_no`` that added it."""
        commit_nos = {
            e.folder.rpartition("/")[2]: e.number for e in self._live() if e.number
        }
        folder = "element_at(split(_metadata.file_path, '/'), -2)"
        return self.read().selectExpr(
            "*", f"coalesce({map_lookup([commit_nos], folder)}, 0) AS commit_no"
        )

    @property
    def version(self) -> int:
        """The latest commit number, or 0 for a newly created table."""
        return self.ledger.entries()[-1].number

    def has(self, label: str) -> bool:
        """Return whether a writer's label is committed and, if so, ensure the view reflects it."""
        is_committed = self.ledger.find(label) is not None
        if is_committed:
            self._publish()
        return is_committed

    def highest_key(self) -> int:
        """Return the maximum key, or 0. The next commit records it to avoid rescanning files.

        Files from validated inserts are skipped, since validation already found their maximum key.
        """
        live = self._live()
        key_stats = [e.details for e in live[1:] if "highest_key" in e.details]
        last_stats = key_stats[-1] if key_stats else {"highest_key": 0, "as_of": -1}
        new_entries = [e for e in live if e.folder and e.number > last_stats["as_of"]]
        max_key = max(
            [
                last_stats["highest_key"],
                *(e.details.get(HIGHEST_ADDED, 0) for e in new_entries),
            ]
        )
        if folders_to_scan := [
            e.folder for e in new_entries if HIGHEST_ADDED not in e.details
        ]:
            max_df = self.staged(*folders_to_scan).selectExpr(
                f"greatest(max({self.spec.key}), {max_key}L)"
            )
            max_key = max_df.first()[0]
        self._highest = {"highest_key": max_key, "as_of": live[-1].number}
        return max_key

    @property
    def numbered_from(self) -> int | None:
        """The last result of ``highest_key``, if any. New keys are assigned above this value."""
        return self._highest.get("highest_key")

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` to a new, uncommitted folder, matching columns by name; return its path."""
        # Read the ledger now so that the commit fails if another job commits in between.
        self.ledger.entries()
        folder = f"{self.folder}/{unique_name()}"
        casts = (
            f"CAST({identifier(name)} AS {dtype}) AS {identifier(name)}"
            for name, dtype in self.columns.items()
        )
        df.selectExpr(*casts).write.parquet(folder)
        return folder

    def staged(self, *folders: str) -> DataFrame:
        """Read folders written by ``stage``, whether or not they are committed."""
        return self.spark.read.schema(self._ddl).parquet(*map(escape_glob, folders))

    def commit(
        self, folder: str, action: str, label: str, details: Details | None = None
    ) -> None:
        """Commit a staged folder as an ``APPEND``, an ``UPSERT`` or a ``REPLACE``."""
        self.ledger.add(action, label, folder, {**self._highest, **(details or {})})
        self._publish()

    def append(self, df: DataFrame, label: str) -> None:
        """Append rows without validation; use ``Warehouse.insert`` to enforce constraints."""
        self._write(df, APPEND, label)

    def replace(self, df: DataFrame, label: str) -> None:
        """Replace all rows without validation; use ``Warehouse.publish`` to enforce constraints."""
        self._write(df, REPLACE, label)

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert ``df``, which must have one row per key. Only upserted rows are written."""
        self._write(df, UPSERT, label)
        while True:
            recent = self._live()[-UPSERTS_BEFORE_COMPACTION:]
            level = recent[-1].details.get("level", 0)
            if any(
                e.action != UPSERT or e.details.get("level", 0) > level for e in recent
            ):
                return
            details = {"level": level + 1, "since": recent[0].number}
            self.commit(
                self.stage(self._rows(recent)),
                UPSERT,
                f"{label}/merge-{level}",
                details,
            )

    def added_by(self, label: str) -> DataFrame:
        """Return the rows written by the commit with this label."""
        return self.staged(self._entry(label).folder)

    def appended(self, since: str | None = None) -> DataFrame:
        """Return the rows appended after creation, or from the commit labelled ``since`` onward."""
        return self.appended_between(
            self._entry(since).number - 1 if since else 0, self.version
        )

    def appended_between(self, start: int, end: int) -> DataFrame:
        """Return the rows added to an append-only table in the version range ``(start, end]``."""
        appends = (
            e for e in self._live() if e.action == APPEND and start < e.number <= end
        )
        return self.staged(*(entry.folder for entry in appends))

    def marked(self, label_prefix: str, flag_col: str) -> DataFrame:
        """Read an append-only table, flagging rows whose commit label has the given prefix."""
        folders = {True: [], False: []}
        for entry in filter(lambda entry: entry.folder, self._live()):
            folders[entry.label.startswith(label_prefix)].append(entry.folder)
        matched_df, unmatched_df = (
            self.staged(*paths).selectExpr("*", f"{has_prefix} AS {flag_col}")
            for has_prefix, paths in folders.items()
        )
        return matched_df.union(unmatched_df)

    def superseded_folders(self) -> list[str]:
        """List folders that new readers no longer need, for use in a retention policy."""
        live_commits = {entry.number for entry in self._live()}
        return [
            entry.folder
            for entry in self.ledger.entries()[1:]
            if entry.number not in live_commits
        ]

    def _write(self, df: DataFrame, action: str, label: str) -> None:
        if not self.has(label):
            self.commit(self.stage(df), action, label)

    def _entry(self, label: str) -> Entry:
        if entry := self.ledger.find(label):
            return entry
        raise LookupError(f"{self._name} has no load {label!r}")

    def _live(self, version: int | None = None) -> list[Entry]:
        """Return the ledger entries not superseded by a later replace or compaction."""
        live: list[Entry] = []
        for entry in self.ledger.entries()[: None if version is None else version + 1]:
            since = {REPLACE: 0, UPSERT: entry.details.get("since")}.get(entry.action)
            if since is not None:
                live = [previous for previous in live if previous.number < since]
            live.append(entry)
        return live

    def _rows(
        self, live: list[Entry], prefilter: Callable = lambda df: df
    ) -> DataFrame:
        data_entries = [entry for entry in live if entry.folder]
        if not (rank_expr := self._age(live)):
            return prefilter(self.staged(*(entry.folder for entry in data_entries)))
        commit_dfs = (
            self.staged(e.folder).selectExpr("*", f"{e.number} AS commit_no")
            for e in data_entries
        )
        ranked_df = prefilter(reduce(DataFrame.union, commit_dfs)).selectExpr(
            "*", f"{rank_expr} AS _age"
        )
        return ranked_df.filter("_age = 1").select(*self._names)

    def _age(self, live: list[Entry]) -> str | None:
        """Return SQL ranking each key's versions, latest first, or None if none is superseded."""
        if UPSERT not in [entry.action for entry in live if entry.folder][1:]:
            return None
        return (
            f"row_number() OVER (PARTITION BY {self.spec.key} ORDER BY commit_no DESC)"
        )

    def _publish(self) -> None:
        """Replace the view until it matches the ledger, so a slow writer cannot leave it stale."""
        with self._publishing:
            while (live := self._live())[-1].number >= self._n_published:
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {self._name} AS {self._attach(live)}"
                )
                self._n_published = live[-1].number + 1

    def _attach(self, live: list[Entry]) -> str:
        """Register the commits in the catalog and return the query for the resulting snapshot."""
        columns, selects = ", ".join(self._names), []
        if live[0].action == CREATE and live[0].folder:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._name}__adopted ({self._ddl})"
                f" USING parquet LOCATION {literal(live[0].folder)}"
            )
            selects.append(
                f"SELECT {columns}, 0 AS commit_no FROM {self._name}__adopted"
            )
        if live[-1].action != CREATE or not selects:
            selects.append(
                f"SELECT {columns}, commit_no FROM {self._attach_commits(live)}"
                f" WHERE commit_no IN ({', '.join(str(entry.number) for entry in live)})"
            )
        source_sql = f"({' UNION ALL '.join(selects)})"
        if rank_expr := self._age(live):
            source_sql = (
                f"(SELECT *, {rank_expr} AS _age FROM {source_sql}) WHERE _age = 1"
            )
        return f"SELECT {columns} FROM {source_sql}"

    def _attach_commits(self, live: list[Entry]) -> str:
        """Register the commit folders as partitions of the commits table and return its name."""
        table = f"{self._name}__commits"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({self._ddl}, commit_no int)"
            f" USING parquet PARTITIONED BY (commit_no) LOCATION {literal(self.folder)}"
        )
        partitions = " ".join(
            f"PARTITION (commit_no = {entry.number}) LOCATION {literal(entry.folder)}"
            for entry in live
            if entry.action != CREATE and entry.number >= self._n_published
        )
        if partitions:
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions}")
        return table


class TableGroup:
    """Tables that are appended to together, with a ``record`` table that logs each append.

    The commit to ``record`` is the commit point. It lists the members' staged folders, so if a job
    stops before committing them, the next job to open the group completes the pending commits.
    """

    def __init__(self, record: Table, members: Iterable[Table]):
        self.record = record
        self.members = {table.spec.name: table for table in members}
        self._catch_up()

    def commit(self, record_folder: str, member_folders: Mapping[str, str]) -> None:
        """Append the staged folders; ``member_folders`` maps table names to folders."""
        self.record.commit(record_folder, APPEND, unique_name(), member_folders)
        self._catch_up()

    def _catch_up(self) -> None:
        last_entry = self.record.ledger.entries()[-1]
        if last_entry.action == APPEND:
            for name, folder in last_entry.details.items():
                if not self.members[name].has(last_entry.label):
                    self.members[name].commit(folder, APPEND, last_entry.label)
