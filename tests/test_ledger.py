"""Tests for loading a ledger that spans multiple pages."""

import pytest

from loanloom.sources import ledger
from loanloom.sources.ledger import Ledger
from loanloom.sources.storage import Location
from tests.support import SimulatedCrash, stop


@pytest.fixture(autouse=True)
def short_pages(monkeypatch):
    monkeypatch.setattr(ledger, "ENTRIES_PER_PAGE", 10)


def test_long_ledger_is_read_from_page_files(spark, tmp_path, monkeypatch):
    writer = Ledger(spark, str(tmp_path))
    entries = [
        writer.add("append", f"batch\n\u2028{n}", None, {"n": n}) for n in range(42)
    ]
    requested_files, original_read = [], Location.read
    monkeypatch.setattr(
        Location,
        "read",
        lambda self, name: requested_files.append(name) or original_read(self, name),
    )
    assert Ledger(spark, str(tmp_path)).entries() == entries
    # The last .page and .json reads probe for files that do not exist.
    page_files = [f"{offset:08d}.page" for offset in (0, 10, 20, 30, 40)]
    assert requested_files == [
        *page_files,
        "00000040.json",
        "00000041.json",
        "00000042.json",
    ]


def test_crash_before_page_write_loses_no_entries(spark, tmp_path, monkeypatch):
    writer = Ledger(spark, str(tmp_path))
    original_create = Location.create

    def crash_on_page_write(self, name, content):
        (stop if name.endswith(".page") else original_create)(self, name, content)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "create", crash_on_page_write)
        for n in range(10):
            writer.add("append", str(n), None)
    restarted_writer = Ledger(spark, str(tmp_path))
    for n in range(len(restarted_writer.entries()), 25):
        restarted_writer.add("append", str(n), None)
    labels = [entry.label for entry in Ledger(spark, str(tmp_path)).entries()]
    assert labels == [str(n) for n in range(25)]
