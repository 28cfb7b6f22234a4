"""Exactly-once ingestion of delivered CSV files into string-typed raw tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions import csv_text
from loanloom.functions.sql_text import (
    explode_records,
    identifier,
    literal,
    named_columns,
)
from loanloom.operators.concurrency import background
from loanloom.operators.skew import join_summary
from loanloom.plans.ingest import deliveries
from loanloom.plans.ingest.deliveries import Layouts
from loanloom.schemas import (
    CLIENTS,
    DELIVERED_COLUMNS,
    LOANS,
    TableSpec,
    raw_table_spec,
)
from loanloom.sources.landing import Landing, open_landing
from loanloom.sources.storage import materialize, unique_name
from loanloom.sources.tables import Table, TableGroup
from loanloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FILE_LOG = TableSpec(
    "raw",
    "delivered_files",
    {
        "file_id": "bigint",
        "folder": "string",
        "dataset": "string",
        "status": "string",
        "n_rows": "bigint",
        "place": "bigint",
        "digest": "bigint",
    },
)
# File statuses per folder from the latest load, including missing files.
LOAD_REPORT = TableSpec(
    "raw",
    "load_report",
    {
        "folder": "string",
        "dataset": "string",
        "file_id": "bigint",
        "status": "string",
        "rows_loaded": "bigint",
    },
)

_ID_COLUMN = "sk_id_curr"
# Column names used internally by the tables and the warehouse build.
_RESERVED_COLUMNS = {"file_id", "commit_no", "reason", *CLIENTS.columns, *LOANS.columns}


@dataclass(frozen=True)
class StagedFiles:
    """Uncommitted staging folders for the file log and each dataset's rows."""

    log_folder: str
    row_folders: dict[str, str]


class RawLayer:
    """The raw tables and the log of all loaded and rejected files.

    If ``layouts`` is None, a new table's schema is inferred from the first valid file, and files
    must contain the id column to be valid. See ``load_raw`` for ``arrivals``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        layouts: Layouts | None = DELIVERED_COLUMNS,
        arrivals: DataFrame | None = None,
    ):
        self._warehouse = warehouse
        self._is_probing = layouts is None
        self._arrivals = arrivals
        self.file_log = warehouse.table(FILE_LOG)
        self.tables: dict[str, Table] = {}
        existing = (
            name
            for name in DELIVERED_COLUMNS
            if warehouse.has_table(raw_table_spec(name))
        )
        self._open(dict.fromkeys(existing, ()) if layouts is None else layouts)

    @property
    def layouts(self) -> Layouts:
        """The original CSV header names of each table's columns, excluding ``file_id``."""
        return {
            name: [*map(unquote, table.columns)][1:]
            for name, table in self.tables.items()
        }

    def load(self, landing: Landing, files_df: DataFrame) -> None:
        """Load the files in ``files_df`` (folder, dataset, file id) that are not yet logged."""
        if staged := self.stage(landing, files_df):
            self.commit(staged)

    def stage(self, landing: Landing, files_df: DataFrame) -> StagedFiles | None:
        """Validate and stage files that are not yet logged, or return None if there are none."""
        logged_df = self.file_log.read()
        pending_df = files_df.filter("file_id IS NOT NULL").join(
            logged_df, "file_id", "left_anti"
        )
        pending_df = materialize(pending_df)
        if pending_df.isEmpty():
            return None
        records_df = materialize(landing.records(pending_df))
        file_status_df = materialize(self._judge(landing, pending_df, records_df))
        status_counts = file_status_df.groupBy("dataset", "status").count().collect()
        for dataset, status, n_files in status_counts:
            level = logging.INFO if status == "loaded" else logging.WARNING
            log.log(
                level,
                "%s: %d files %s (see %s)",
                dataset,
                n_files,
                status,
                self.file_log.name,
            )
        datasets = [
            dataset for dataset, status, _ in status_counts if status == "loaded"
        ]
        with background(files_df.sparkSession) as submit:
            futures = {
                name: submit(self._stage_rows, name, records_df, file_status_df)
                for name in datasets
            }
            log_folder = self.file_log.stage(file_status_df)
        return StagedFiles(
            log_folder, {name: future.result() for name, future in futures.items()}
        )

    def commit(self, staged: StagedFiles) -> None:
        """Atomically commit the staged log entries and data rows."""
        self._together.commit(staged.log_folder, staged.row_folders)

    def rows_per_file(self) -> DataFrame:
        """Count rows, null values and rows without an id per file by scanning the raw tables."""
        count_dfs = (
            table.read()
            .groupBy("file_id")
            .agg(
                *named_columns(
                    dataset=literal(dataset),
                    n_rows="count(*)",
                    n_null_cells=" + ".join(
                        f"count_if({identifier(name)} IS NULL)"
                        for name in list(table.columns)[1:]
                    ),
                    n_without_id="count_if(sk_id_curr IS NULL)",
                )
            )
            for dataset, table in self.tables.items()
        )
        return reduce(DataFrame.unionByName, count_dfs)

    def column_profile(self, dataset: str) -> DataFrame:
        """Return each source column's ``position`` and its row, null and code point counts."""
        raw_df = self.tables[dataset].read()
        agg_exprs = {
            f"of_{k}": f"struct(count_if({name} IS NULL) AS nulls, sum(length({name})) AS chars)"
            for k, name in enumerate(map(identifier, raw_df.columns[1:]), start=1)
        }
        column_stats = explode_records(
            {
                "dataset": literal(dataset),
                "column_name": literal(name),
                "position": str(k),
                "n_null": f"of_{k}.nulls",
                "n_chars": f"coalesce(of_{k}.chars, 0)",
            }
            for k, name in enumerate(self.layouts[dataset], start=1)
        )
        return raw_df.agg(*named_columns(n_rows="count(*)", **agg_exprs)).select(
            "n_rows", column_stats
        )

    def _open(self, layouts: Layouts) -> None:
        """Add the tables in ``layouts`` to this layer. Existing tables keep their schema."""
        for name, header in layouts.items():
            self.tables[name] = self._warehouse.table(
                raw_table_spec(name, _sanitize_column_names(header))
            )
        self._together = TableGroup(self.file_log, self.tables.values())

    def _judge(
        self, landing: Landing, files_df: DataFrame, records_df: DataFrame
    ) -> DataFrame:
        """Validate files, marking those identical to their previous version as 'unchanged'."""
        required_columns = [_ID_COLUMN] if self._is_probing else []
        latest_digests_df = (
            self.file_log.history()
            .filter("place IS NOT NULL")
            .groupBy("place")
            .agg(*named_columns(last_digest="max_by(digest, commit_no)"))
        )
        inspected_df = (
            deliveries.inspect_files(
                landing.with_digests(files_df), records_df, required_columns
            )
            .join(latest_digests_df, "place", "left")
            .withColumn("fault", F.expr("if(digest = last_digest, 'unchanged', fault)"))
        )
        if self._is_probing and len(self.tables) < len(DELIVERED_COLUMNS):
            inspected_df = materialize(inspected_df)
            file_arrivals_df = deliveries.with_recorded_arrivals(
                landing.files(), self._arrivals
            )
            self._open(deliveries.infer_layouts(inspected_df, file_arrivals_df))
        return deliveries.validate_files(
            inspected_df, {**DELIVERED_COLUMNS, **self.layouts}
        )

    def _stage_rows(
        self, dataset: str, records_df: DataFrame, file_status_df: DataFrame
    ) -> str:
        """Stage the records of valid files, mapping fields to columns by header name."""
        valid_files_df = file_status_df.filter(
            f"status = 'loaded' AND dataset = {literal(dataset)}"
        )
        column_exprs = {
            name: csv_text.null_if_missing(f"get(cells, positions[{index}])")
            for index, name in enumerate(list(self.tables[dataset].columns)[1:])
        }
        positions_df = valid_files_df.select("file_id", "positions")
        df = join_summary(records_df.filter("NOT is_header"), positions_df, ["file_id"])
        df = df.select(
            "file_id",
            "positions",
            *named_columns(cells=csv_text.split_fields("record")),
        )
        return self.tables[dataset].stage(
            df.select("file_id", *named_columns(**column_exprs))
        )


def load_raw(
    landing_path: str,
    warehouse: Warehouse,
    probe_headers: bool = False,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Load both files from each delivery folder and return a per-file status report.

    Invalid files add no rows and do not block other files. With ``probe_headers``, a new raw table
    infers its schema from its first valid file instead of using the standard layout.
    A file overwritten in place is loaded as a new delivery. The report is saved to the
    ``raw.load_report`` table.

    Copied or extracted files lose their timestamps. In that case, ``arrivals`` defines the order
    through ``folder``, ``file_name`` and a sortable ``arrival`` column. Unlisted files sort last.
    """
    landing = open_landing(warehouse.spark, landing_path)
    files_df = deliveries.select_dataset_files(landing.files())
    layer = RawLayer(warehouse, None if probe_headers else DELIVERED_COLUMNS, arrivals)
    layer.load(landing, files_df)
    file_status_df = layer.file_log.read().select("file_id", "status", "n_rows")
    report_df = files_df.join(file_status_df, "file_id", "left").select(
        "folder",
        "dataset",
        "file_id",
        *named_columns(
            status="coalesce(status, 'missing')", rows_loaded="coalesce(n_rows, 0)"
        ),
    )
    warehouse.table(LOAD_REPORT).replace(report_df, unique_name())
    return warehouse.read(LOAD_REPORT)


def _sanitize_column_names(header: Sequence[str]) -> list[str]:
    """Percent-encode header names that would collide in Spark or trigger variable substitution."""
    used_names, names = set(_RESERVED_COLUMNS), []
    for name in header:
        is_safe = (
            name.upper().lower() not in used_names
            and name[0] != "_"
            and not set(name) & set("%$")
        )
        names.append(
            name if is_safe else "".join(f"%{byte:02x}" for byte in name.encode())
        )
        used_names.add(name.upper().lower())
    return names
