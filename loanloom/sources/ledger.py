"""A durable commit log of output folders.

Jobs write to a new folder, validate it, and only then commit an entry that references it. A job
that stops before committing leaves no entry, so its rows are never read. Each entry carries the
label of the load that created it, so a restarted or repeated load can skip completed steps.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from threading import RLock

from pyspark.sql import SparkSession

from loanloom.sources.storage import Location

Details = Mapping[str, str | int]

ENTRIES_PER_PAGE = 100


@dataclass(frozen=True)
class Entry:
    """A committed step with its action, load label and data folder."""

    number: int
    action: str
    label: str
    folder: str | None
    details: Details = field(default_factory=dict)


class Ledger:
    """A log of numbered entries, one small JSON file each. Supports one writer at a time.

    Each full page of entries is also copied into a single file to reduce reads on long ledgers.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._location = Location(spark, f"{folder}/_ledger")
        self._known: list[Entry] = []
        self._lock = RLock()

    def entries(self) -> list[Entry]:
        """Return all entries, oldest first, including any added by other jobs since the last read."""
        with self._lock:
            while (text := self._read_next()) is not None:
                self._known += (Entry(**json.loads(line)) for line in text.splitlines())
            return list(self._known)

    def find(self, label: str) -> Entry | None:
        """Return the first entry with the given label, or None."""
        return next((entry for entry in self.entries() if entry.label == label), None)

    def add(
        self,
        action: str,
        label: str,
        folder: str | None,
        details: Details | None = None,
    ) -> Entry:
        """Append an entry after the last known entry.

        Raises ``FileExistsError`` if another job has already committed that entry number, since
        this step was then computed from stale state.
        """
        with self._lock:
            entry = Entry(len(self._known), action, label, folder, dict(details or {}))
            self._write(f"{entry.number:08d}.json", [entry])
            self._known.append(entry)
            if len(self._known) % ENTRIES_PER_PAGE == 0:
                page = self._known[-ENTRIES_PER_PAGE:]
                self._write(f"{page[0].number:08d}.page", page)
            return entry

    def _write(self, name: str, entries: list[Entry]) -> None:
        self._location.create(
            name, "\n".join(json.dumps(asdict(entry)) for entry in entries)
        )

    def _read_next(self) -> str | None:
        """Read the page starting at the next entry number, falling back to the single entry file."""
        next_number = len(self._known)
        page = next_number % ENTRIES_PER_PAGE == 0 and self._location.read(
            f"{next_number:08d}.page"
        )
        return page or self._location.read(f"{next_number:08d}.json")
