"""End-to-end tests of the CLI commands, invoked as a scheduler would run them."""

from pathlib import Path

import pytest

from loanloom import cli
from loanloom.catalogue import QUERIES
from loanloom.plans.portfolio import scheduled
from loanloom.sources.database import URL_SETTING, Database
from loanloom.sources.storage import unique_name
from loanloom.sources.warehouse import PREFIX_SETTING
from tests.awkward_tables import unpack_landing
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    sorted_column_values,
    settings,
    stop,
)


@pytest.fixture
def dwh(spark):
    """Yield the ``dwh`` schema name with a prefix unique to this test."""
    prefix = f"cli_{unique_name()}_"
    with settings(spark, {PREFIX_SETTING: prefix}):
        yield f"{prefix}dwh"


def test_crashed_run_resumes_and_produces_reports(
    spark, dwh, awkward, tmp_path, monkeypatch
):
    landing_dir, warehouse_dir, output_dir = (
        str(tmp_path / name) for name in ("landing", "warehouse", "output")
    )
    unpack_landing(awkward, Path(landing_dir))
    run_args = [
        "run",
        "--warehouse",
        warehouse_dir,
        "--landing",
        landing_dir,
        "--run-id",
        "monday",
    ]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(scheduled, "train", stop)
        cli.main(run_args)
    monkeypatch.setattr(scheduled, "load_raw", stop)
    monkeypatch.setattr(scheduled, "build_from_raw", stop)
    cli.main(run_args)
    n_loans = spark.table(f"{dwh}.loans").count()
    assert spark.table(f"{dwh}.v_expected_loss").filter("pd > 0").count() == n_loans > 0
    (report_path,) = Path(warehouse_dir, "reports").glob("training-*.txt")
    assert "Hold-out ROC-AUC" in report_path.read_text()

    initial_scores = spark.table(f"{dwh}.stg_pd_scores").collect()
    cli.main(["score-new", "--warehouse", warehouse_dir, "--run-id", "monday"])
    assert_same_rows(spark.table(f"{dwh}.stg_pd_scores").collect(), initial_scores)

    cli.main(
        ["query", "expected_loss_cube", "--data", warehouse_dir, "--output", output_dir]
    )
    assert sorted_column_values(
        spark.read.parquet(output_dir).filter("level = 7"), "n_loans"
    ) == [n_loans]


def test_external_scores_are_published_and_synced_to_database(
    spark, dwh, awkward, tmp_path
):
    warehouse_args = ["--warehouse", str(tmp_path), "--adopt", awkward]
    cli.main(["publish", *warehouse_args, "--feeds", awkward, "--refresh-export"])
    assert any((tmp_path / "exports" / "scored_dataset").glob("*.csv"))
    published_df = spark.table(f"{dwh}.stg_pd_scores").drop("scored_at")
    assert_matches_sql(published_df, "scores_publish", awkward)

    with pytest.raises(RuntimeError, match=URL_SETTING):
        cli.main(["sync-scores", *warehouse_args])
    database = Database.for_trial(spark)
    with settings(spark, {URL_SETTING: database.url}):
        cli.main(["sync-scores", *warehouse_args, "--table", "scores"])
    assert_same_rows(
        database.read("scores").collect(), published_df.drop("run_no").collect()
    )


def test_backfill_and_stream_commands_process_backlog(spark, dwh, awkward, tmp_path):
    options = ["--warehouse", str(tmp_path), "--adopt", awkward, "--feeds", awkward]
    cli.main(["backfill", *options])
    assert_matches_sql(
        spark.table(f"{dwh}.applied_batches"), "warehouse_backfill", awkward
    )
    cli.main(["stream", "days", *options, "--files-per-batch", "1"])
    assert_matches_sql(
        spark.table(f"{dwh}.daily_delinquency"), "stream_daily_delinquency", awkward
    )


def test_list_command_prints_query_names_and_descriptions(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    cli.main(["list", "roc_auc"])
    assert "ties counting half" in " ".join(capsys.readouterr().out.split())
