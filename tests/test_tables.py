from types import SimpleNamespace

import pytest

from loanloom.operators.constraints import ConstraintViolation
from loanloom.schemas import CLIENTS, LOANS, TableSpec
from loanloom.sources import tables
from loanloom.sources.extract import Extract
from loanloom.sources.storage import (
    Location,
    materialize,
    get_shared_folder,
    unique_name,
)
from loanloom.sources.tables import TableGroup
from loanloom.sources.warehouse import Warehouse
from tests.support import (
    SimulatedCrash,
    sorted_column_values,
    create_df,
    physical_plan,
    settings,
    stop,
    write_table,
)

NOTES = TableSpec("dwh", "notes", {"id": "bigint", "text": "string"}, key="id")


def create_notes_df(spark, *rows):
    return create_df(spark, NOTES, rows)


def test_staged_rows_are_invisible_until_committed(spark, warehouse):
    table = warehouse.table(NOTES)
    folder = table.stage(create_notes_df(spark, (1, "a")))
    assert (
        spark.table(table.name).count() == warehouse.reopened().read(NOTES).count() == 0
    )
    table.commit(folder, tables.APPEND, "first")
    assert sorted_column_values(spark.table(table.name), "id") == [1]


def test_append_is_idempotent_per_label(spark, warehouse):
    for _ in range(2):
        warehouse.reopened().table(NOTES).append(
            create_notes_df(spark, (1, "a")), "first"
        )
    assert warehouse.read(NOTES).count() == 1


def test_conflicting_concurrent_commit_is_rejected(spark, warehouse):
    slow_writer = warehouse.table(NOTES)
    fast_writer = warehouse.reopened().table(NOTES)
    folder = slow_writer.stage(create_notes_df(spark, (1, "slow")))
    fast_writer.append(create_notes_df(spark, (1, "fast")), "fast")
    with pytest.raises(FileExistsError):
        slow_writer.commit(folder, tables.APPEND, "slow")
    assert sorted_column_values(slow_writer.read(), "text") == ["fast"]


def test_reads_have_snapshot_isolation(spark, warehouse):
    table = warehouse.table(NOTES)
    table.append(create_notes_df(spark, (1, "a")), "first")
    snapshot_df = table.read()
    table.replace(create_notes_df(spark, (2, "b")), "second")
    assert (
        sorted_column_values(snapshot_df, "id"),
        sorted_column_values(table.read(), "id"),
    ) == ([1], [2])
    assert len(table.superseded_folders()) == 1


@pytest.mark.parametrize(
    "use",
    [lambda table: (table.read(), table.name), lambda table: table.has("first")],
    ids=["reader", "resumed writer"],
)
def test_stale_job_cannot_revert_concurrent_commit(spark, warehouse, monkeypatch, use):
    writer = warehouse.table(NOTES)
    writer.replace(create_notes_df(spark, (1, "old")), "first")
    stale_table = warehouse.reopened().table(NOTES)
    original_live = stale_table._live

    def live_with_concurrent_commit(*args):
        snapshot = original_live(*args)
        writer.replace(create_notes_df(spark, (1, "new")), "second")
        return snapshot

    monkeypatch.setattr(stale_table, "_live", live_with_concurrent_commit)
    use(stale_table)
    assert (
        sorted_column_values(spark.table(writer.name), "text")
        == sorted_column_values(writer.read(), "text")
        == ["new"]
    )


def test_retry_refreshes_view_after_crash_before_publish(spark, warehouse, monkeypatch):
    table = warehouse.table(NOTES)
    table.append(create_notes_df(spark, (1, "a")), "first")
    monkeypatch.setattr(table, "_publish", stop)
    with pytest.raises(SimulatedCrash):
        table.append(create_notes_df(spark, (2, "b")), "second")
    warehouse.reopened().table(NOTES).append(create_notes_df(spark, (2, "b")), "second")
    assert sorted_column_values(spark.table(table.name), "id") == [1, 2]


def test_max_key_lookup_scans_only_new_files(spark, warehouse):
    table = warehouse.table(NOTES)
    for label, key in enumerate([7, 9, 8]):
        table.highest_key()
        table.append(create_notes_df(spark, (key, "a")), str(label))
    reopened_table = warehouse.reopened().table(NOTES)
    scanned_folders = []
    reopened_table.staged = lambda *folders: scanned_folders.extend(
        folders
    ) or table.staged(*folders)
    assert reopened_table.highest_key() == 9 and len(scanned_folders) == 1


def test_upserts_overwrite_by_key_and_are_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "UPSERTS_BEFORE_COMPACTION", 3)
    table, expected = warehouse.table(NOTES), {}
    for i, changes in enumerate([{1: "a", 2: "b"}, {2: None}, {3: "c"}, {1: "d"}]):
        table.upsert(create_notes_df(spark, *changes.items()), str(i))
        expected |= changes
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
    assert len(table.superseded_folders()) == 3


def test_repeated_upserts_do_not_rewrite_unchanged_rows(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "UPSERTS_BEFORE_COMPACTION", 2)
    table = warehouse.table(NOTES)
    expected = dict.fromkeys(range(50), "stored")
    table.replace(create_notes_df(spark, *expected.items()), "start")
    for i in range(5):
        table.upsert(create_notes_df(spark, (i % 3, str(i))), str(i))
        expected[i % 3] = str(i)
    assert (
        dict(table.read().collect())
        == dict(spark.table(table.name).collect())
        == expected
    )
    rows_per_commit = [
        table.staged(entry.folder).count() for entry in table.ledger.entries()[2:]
    ]
    assert (
        rows_per_commit == [1, 1, 2, 1, 1, 2, 3, 1]
        and len(table.superseded_folders()) == 6
    )


def test_key_lookup_filters_rows_before_shuffle(spark, warehouse):
    table = warehouse.table(NOTES)
    table.upsert(create_notes_df(spark, (1, "a"), (2, "b"), (3, "c")), "first")
    table.upsert(create_notes_df(spark, (2, "d")), "second")
    matched_df = table.read_for(create_notes_df(spark, (2,), (3,), (4,)))
    plan = physical_plan(matched_df)
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
    assert sorted_column_values(matched_df, "text") == ["c", "d"]


def test_new_catalog_reads_all_data_from_warehouse_folder(spark, tmp_path):
    write_table(tmp_path, CLIENTS, [(1,)])
    root = str(tmp_path / "a warehouse's folder")
    first_warehouse = Warehouse(
        spark, root, f"a{unique_name()}_", Extract(spark, tmp_path)
    )
    first_warehouse.insert(CLIENTS, create_df(spark, CLIENTS, [(2,)]), "first")
    assert sorted_column_values(
        Warehouse(spark, root, f"b{unique_name()}_").read(CLIENTS), "client_id"
    ) == [1, 2]


def test_existing_table_schema_is_not_altered(warehouse):
    warehouse.table(NOTES)
    extended_spec = TableSpec("dwh", "notes", {**NOTES.columns, "extra": "int"})
    assert warehouse.reopened().read(extended_spec).columns == ["id", "text"]


def test_two_warehouses_cannot_share_a_schema(spark, warehouse, tmp_path):
    warehouse.table(NOTES)
    with pytest.raises(ValueError, match="another prefix"):
        Warehouse(spark, str(tmp_path), warehouse.prefix).table(NOTES)


def test_rejected_insert_adds_no_rows(spark, warehouse):
    warehouse.insert(CLIENTS, create_df(spark, CLIENTS, [(1,)]), "first")
    with pytest.raises(ConstraintViolation, match=r"unknown client_id \(2\)"):
        warehouse.insert(LOANS, create_df(spark, LOANS, [(1, 1), (2, 2)]), "first")
    assert warehouse.reopened().read(LOANS).count() == 0


def test_multi_table_append_recovers_after_crash(spark, warehouse, monkeypatch):
    log_table = warehouse.table(NOTES)
    member = warehouse.table(CLIENTS)
    folders = {"clients": member.stage(create_df(spark, CLIENTS, [(7,)]))}
    monkeypatch.setattr(member, "commit", stop)
    with pytest.raises(SimulatedCrash):
        TableGroup(log_table, [member]).commit(
            log_table.stage(create_notes_df(spark, (1, "a"))), folders
        )
    reopened_warehouse = warehouse.reopened()
    for _ in range(2):
        TableGroup(reopened_warehouse.table(NOTES), [reopened_warehouse.table(CLIENTS)])
    assert sorted_column_values(reopened_warehouse.read(CLIENTS), "client_id") == [7]


def test_commit_log_file_is_never_overwritten(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    folder.create("entry", "first")
    with pytest.raises(FileExistsError):
        folder.create("entry", "second")
    assert folder.read("entry") == "first"


def test_shared_folder_uses_session_checkpoint_dir(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")


def test_materialize_uses_updated_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialize(spark.range(3))
    assert any(tmp_path.rglob("part-*"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
