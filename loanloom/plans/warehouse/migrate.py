"""Migrate an existing warehouse from a relational database."""

from __future__ import annotations

from loanloom.schemas import CLIENTS, LOANS, PAYMENTS
from loanloom.sources.database import Database
from loanloom.sources.warehouse import Warehouse

IMPORT_LABEL = "database-import"


def import_tables(database: Database, schema: str, warehouse: Warehouse) -> None:
    """Copy ``clients``, ``loans`` and ``payments`` from a database schema, preserving their ids.

    Each table is inserted atomically, with the same checks as any other load. Rerunning the import
    copies only the tables that are still missing.
    """
    for spec in (CLIENTS, LOANS, PAYMENTS):
        source_table = f"{schema}.{spec.name}"
        source_df = database.read(
            source_table, spec.key, database.equal_steps(source_table, spec.key)
        )
        warehouse.insert(spec, source_df, IMPORT_LABEL)
