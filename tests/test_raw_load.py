"""Tests for loading raw files from disk. All contents, including malformed ones, are synthetic."""

import os
from contextlib import nullcontext
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from loanloom.plans.ingest import deliveries
from loanloom.plans.ingest.raw_load import LOAD_REPORT, RawLayer, load_raw
from loanloom.plans.warehouse.incremental import build_from_raw
from loanloom.schemas import (
    APPLICATION_DATASET,
    DELIVERED_COLUMNS,
    LANDING_FILES,
    PAYMENT_DATASET,
)
from loanloom.sources import mounted
from loanloom.sources.csv_files import read_records
from loanloom.sources.landing import open_landing
from loanloom.sources.warehouse import Warehouse
from tests.awkward_tables import TRICKY_TEXTS, format_csv, unpack_landing
from tests.support import (
    NOON,
    as_if_large_and_skewed,
    assert_matches_sql,
    assert_same_rows,
    sorted_column_values,
    settings,
    stop,
    write_table,
)

SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}


def write_landing_file(
    root: Path, folder: str, text: str, name: str = "application_train.csv"
) -> None:
    (root / folder).mkdir(parents=True, exist_ok=True)
    (root / folder / name).write_bytes(text.encode())


def read_raw_table(warehouse, dataset=APPLICATION_DATASET):
    return RawLayer(warehouse).tables[dataset].read()


def test_folder_load_matches_archive_load(spread, warehouse, awkward, tmp_path):
    root = tmp_path / "landing"
    unpack_landing(awkward, root)
    landing = open_landing(spread, str(root))
    archive_rows = [
        (file_id, folder, name, NOON, (root / folder / name).read_bytes().decode())
        for file_id, folder, name, _ in landing.files().collect()
    ]
    write_table(tmp_path, LANDING_FILES, archive_rows)
    dataset_files_df = deliveries.select_dataset_files(landing.files())
    results = {
        "raw_load_job": load_raw(str(root), warehouse),
        "raw_load_applications": read_raw_table(warehouse),
        "raw_load_installments": read_raw_table(warehouse, PAYMENT_DATASET),
        "csv_header_drift": deliveries.detect_header_drift(
            dataset_files_df, landing.headers(dataset_files_df), DELIVERED_COLUMNS
        ),
    }
    for name, result_df in results.items():
        assert_matches_sql(result_df, name, tmp_path)


@pytest.mark.parametrize(
    ("ending", "skewed"), [("\n", False), ("\r\n", False), ("\r\n", True)]
)
def test_multiline_records_can_span_file_splits(
    spread, warehouse, tmp_path, ending, skewed
):
    remarks = [*TRICKY_TEXTS, "\n\n", 'long ""\r\n' * 300, "plain"]
    rows = [(str(n), remarks[n % 9], remarks[n % 4]) for n in range(45)]
    text = format_csv(["SK_ID_CURR", "REMARKS", "TARGET"], rows, ending)
    write_landing_file(
        tmp_path, "drop [1], 100% + {more}", "\N{BYTE ORDER MARK}" + ending + text
    )
    skew_context = as_if_large_and_skewed(spread) if skewed else nullcontext()
    with settings(spread, SMALL_PARTITIONS_CONF), skew_context:
        report = load_raw(str(tmp_path), warehouse)
    assert sorted_column_values(report.filter("status = 'loaded'"), "folder") == [
        "drop [1], 100% + {more}"
    ]
    assert_same_rows(
        read_raw_table(warehouse).select("sk_id_curr", "remarks", "target").collect(),
        rows,
    )


def test_records_are_independent_of_file_split_boundaries(spread, tmp_path):
    """Spark recomputes file splits for every scan, and they can change after executor loss."""
    lines = [*[""] * 900, "TARGET", *["1", "TARGET"] * 200]
    write_landing_file(tmp_path, "", "\n".join(lines))
    records_df = read_records(spread, [str(tmp_path / "application_train.csv")], "1L")
    with settings(spread, SMALL_PARTITIONS_CONF):
        counts = records_df.groupBy("is_header", "record").count().collect()
    assert_same_rows(
        counts, [(True, "TARGET", 1), (False, "TARGET", 200), (False, "1", 200)]
    )


def test_invalid_files_are_skipped_without_blocking_valid_files(
    spread, warehouse, tmp_path
):
    body = "1\n" * 900
    files = {
        "loaded": "TARGET\n7",
        "empty": "",
        "empty but for line ends": "\r\n\n",
        "bad_header": "TARGET,OTHER\n1,2\n",
        "malformed, too wide": f"TARGET\n{body}1,2\n",
        "malformed, cut off": f'TARGET\n"{body}',
        "malformed, stray quotes": f'TARGET\n5" disc\n{body}8" disc\n',
        "malformed, text after a quote": f'TARGET\n"{body}"x\n',
        "malformed, half a line end": "TARGET\r\n1\r",
    }
    for folder, text in files.items():
        write_landing_file(tmp_path, folder, text)
    with settings(spread, SMALL_PARTITIONS_CONF):
        report = load_raw(str(tmp_path), warehouse).filter(
            f"dataset = '{APPLICATION_DATASET}'"
        )
    statuses = dict(report.select("folder", "status").collect())
    assert statuses == {folder: folder.split()[0].rstrip(",") for folder in files}
    assert sorted_column_values(read_raw_table(warehouse), "target") == ["7"]


def test_large_archived_file_is_split_across_partitions(spread, tmp_path):
    files = [
        (1, "a", "large.csv", NOON, "TARGET\n" + f"{'1' * 40}\n" * 30_000),
        (2, "a", "b", NOON, "A\n1"),
    ]
    write_table(tmp_path, LANDING_FILES, files)
    landing = open_landing(spread, str(tmp_path / "landing_files.parquet"))
    records_df = landing.records(landing.files()).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    assert records_df.count() == 30_003
    assert sorted_column_values(records_df.filter("is_header"), "record") == [
        "A",
        "TARGET",
    ]
    assert records_df.filter("file_id = 1").select("task").distinct().count() > 1


def test_incremental_runs_load_only_new_files(warehouse, tmp_path):
    write_landing_file(tmp_path, "monday", "SK_ID_CURR\n1\n1\n")
    load_raw(str(tmp_path), warehouse)
    write_landing_file(tmp_path, "tuesday", "SK_ID_CURR\n1\n2\n")
    for _ in range(2):
        load_raw(str(tmp_path), warehouse.reopened())
    assert sorted_column_values(read_raw_table(warehouse), "sk_id_curr") == [
        "1",
        "1",
        "1",
        "2",
    ]
    assert len(RawLayer(warehouse).file_log.ledger.entries()) == 3


def test_schema_is_inferred_once_from_first_header(warehouse, tmp_path):
    write_landing_file(tmp_path, "", "SK_ID_CURR,Own car?\n1,Y\n")
    load_raw(str(tmp_path), warehouse, probe_headers=True)
    write_landing_file(tmp_path, "later", "SK_ID_CURR,PETS\n2,3\n")
    report = load_raw(str(tmp_path), warehouse.reopened(), probe_headers=True)
    assert sorted_column_values(read_raw_table(warehouse), "own car?") == ["Y"]
    assert sorted_column_values(report.filter("status = 'bad_header'"), "folder") == [
        "later"
    ]


def test_schema_inference_requires_valid_header_and_allows_unusual_names(
    warehouse, tmp_path
):
    write_landing_file(tmp_path, "a", "SK_ID_CURR;TARGET\n1;0\n")
    report = load_raw(str(tmp_path), warehouse, probe_headers=True)
    assert sorted_column_values(report, "status") == ["bad_header", "missing"]
    assert not RawLayer(warehouse, None).tables

    header = ["sk_id_curr", "file_id", "É", "é", "${a.b} `100%`", "income"]
    write_landing_file(tmp_path, "b", format_csv(header, [list("123456")]))
    load_raw(str(tmp_path), warehouse.reopened(), probe_headers=True)
    assert RawLayer(warehouse, None).layouts == {APPLICATION_DATASET: header}
    assert read_raw_table(warehouse).first()[1:] == tuple("123456")
    assert build_from_raw(warehouse, "first").select("loan_id", "income").collect() == [
        (1, None)
    ]


def test_overwritten_file_is_reloaded_only_if_content_changed(
    spread, warehouse, tmp_path
):
    body = "SK_ID_CURR\n" + "1\n2\n" * 400
    versions = [
        (body, 800),
        (body, 0),
        (body[:-4] + "2\n1\n", 800),
        ("", 0),
        ("", 0),
        (body, 800),
    ]
    statuses = []
    for i, (text, n_rows) in enumerate(versions):
        write_landing_file(tmp_path, "daily", text)
        with settings(spread, SMALL_PARTITIONS_CONF if i % 2 else {}):
            report = load_raw(str(tmp_path), warehouse.reopened()).dropna().first()
        statuses.append(report.status)
        assert report.rows_loaded == n_rows
    assert statuses == ["loaded", "unchanged", "loaded", "empty", "unchanged", "loaded"]
    assert read_raw_table(warehouse).count() == 2400


def test_discovers_hidden_nested_and_partition_style_folders(warehouse, tmp_path):
    folders = [".dot", "_late", "_late/_later", "day=1", "plain/_inner/deep"]
    for folder in folders:
        write_landing_file(tmp_path, folder, "SK_ID_CURR\n1\n")
    assert (
        sorted_column_values(
            load_raw(str(tmp_path), warehouse).filter("rows_loaded = 1"), "folder"
        )
        == folders
    )
    assert warehouse.read(LOAD_REPORT).filter("status = 'missing'").count() == len(
        folders
    )


def test_missing_landing_or_warehouse_path_fails_without_writing(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(FileNotFoundError):
        load_raw(str(tmp_path / "nowhere"), warehouse)
    with pytest.raises(ValueError, match="not set"):
        load_raw("", warehouse)
    with pytest.raises(ValueError, match="not set"):
        Warehouse(spark, "")
    assert os.listdir(tmp_path) == []


def test_schema_inference_prefers_recorded_arrivals_over_file_times(
    spark, warehouse, tmp_path
):
    name = f"{APPLICATION_DATASET}.csv"
    for folder in ["unlisted", "second", "first"]:
        (tmp_path / folder).mkdir()
        (tmp_path / folder / name).write_text(f"sk_id_curr,{folder}\n1,a\n")
    arrivals_df = spark.createDataFrame(
        [("first", name, 1), ("second", name, 2)],
        "folder string, file_name string, arrival int",
    )
    report = load_raw(
        str(tmp_path), warehouse, probe_headers=True, arrivals=arrivals_df
    )
    assert sorted_column_values(report.filter("status = 'loaded'"), "folder") == [
        "first"
    ]
    assert sorted_column_values(report.filter("status = 'bad_header'"), "folder") == [
        "second",
        "unlisted",
    ]


def test_distributed_file_listing_matches_spark_reader(spark, tmp_path, monkeypatch):
    root = tmp_path / "landing 100%"
    folders = [
        "",
        "_late/.dot/day=1",
        "a [1], %41 + {b}",
        "é\u00a0\u3000?#^`|<>",
        "!$&'();@~",
    ]
    for folder in folders:
        write_landing_file(root, folder, "SK_ID_CURR\n1\n")
        write_landing_file(root, folder, "", "installments_payments.csv")
    for name in ["_SUCCESS", ".hidden", "application_train.csv._COPYING_"]:
        write_landing_file(root, "unfinished", "1", name)
    with monkeypatch.context() as patch:
        patch.setattr(mounted, "is_mounted", lambda _: False)
        expected = open_landing(spark, str(root)).files().collect()
    monkeypatch.setattr(DataFrameReader, "load", stop)
    assert_same_rows(open_landing(spark, str(root)).files().collect(), expected)
    assert len(expected) == 2 * len(folders)


def test_whole_file_and_split_reads_give_same_records_and_digests(
    spark, tmp_path, monkeypatch
):
    bom = "\N{BYTE ORDER MARK}"
    texts = [
        "",
        "\n",
        bom,
        "A\n1",
        f"{bom}A\r\n\r\né\r\n",
        'A\n"1\r\n2"\nA\n\n',
        f"{bom}\nA",
    ]
    for i, text in enumerate(texts):
        write_landing_file(tmp_path, f"drop {i}", text)
    (tmp_path / "latin.csv").write_bytes(b"A\ncaf\xe9\n")
    landing = open_landing(spark, str(tmp_path))

    def collect_records_and_digests():
        return [
            read(landing.files()).collect()
            for read in (landing.records, landing.with_digests)
        ]

    with monkeypatch.context() as patch:
        patch.setattr(mounted, "is_mounted", lambda _: False)
        split_read_results = collect_records_and_digests()
    monkeypatch.setattr(DataFrameReader, "text", stop)
    for actual, expected in zip(collect_records_and_digests(), split_read_results):
        assert_same_rows(actual, expected)
