"""Tests for score publishing, exports and scheduled runs."""

import logging
import math
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from loanloom.operators.constraints import ConstraintViolation
from loanloom.plans.portfolio import publishing, queries, scheduled
from loanloom.plans.warehouse.build import Load
from loanloom.plans.warehouse.views import MODEL_DATASET
from loanloom.schemas import (
    APPLICATION_FEED,
    CLIENTS,
    LOANS,
    PAYMENT_FEED,
    PAYMENTS,
    SCORE_UPLOADS,
    SCORES,
)
from loanloom.sources.csv_export import CsvExport
from loanloom.sources.database import Database
from loanloom.sources.warehouse import open_trial
from tests import brute_force
from tests.awkward_tables import TRICKY_TEXTS
from tests.support import (
    assert_same_rows,
    sorted_column_values,
    create_df,
    write_table,
)


def test_rejected_runs_are_logged_and_leave_scores_unchanged(spark, warehouse, caplog):
    warehouse.publish(SCORES, create_df(spark, SCORES, [(1, 0.5)]), "first")
    uploads = [(None, 1, 0.1), (1, 2, 0.1), (1, 2, 0.1), (1, 3, math.inf)]
    with caplog.at_level(logging.WARNING):
        assert (
            publishing.publish_runs(warehouse, create_df(spark, SCORE_UPLOADS, uploads))
            is None
        )
    assert sorted_column_values(warehouse.read(SCORES), "pd_score") == [0.5]
    assert [record.args for record in caplog.records] == [
        (1, {"n_null_ids": 1}),
        (2, {"n_repeated_ids": 1}),
        (3, {"n_not_finite": 1}),
    ]


def test_replace_scores_truncates_table_and_preserves_primary_key(spark):
    database = Database.for_trial(spark)
    database.replace_scores(create_df(spark, SCORES, [(5, 0.5)]), "scores")
    rows = [(-(2**63), 0.1 + 0.2), (0, None), (2**63 - 1, 1e-300)]
    database.replace_scores(create_df(spark, SCORES, rows), "scores")
    with pytest.raises(ConstraintViolation):
        database.replace_scores(create_df(spark, SCORES, [(None, 0.5)]), "scores")
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.execute("INSERT INTO scores VALUES (0, 1)")
    assert (
        sorted(map(tuple, database.read("scores", "loan_id", [0, 7]).collect())) == rows
    )


def test_export_writes_strict_csv_and_overwrites_previous_export(spark, tmp_path):
    export = CsvExport(spark, str(tmp_path / "export"))
    schema = "id int, text string"
    export.write(spark.createDataFrame([(99, "earlier")], schema))
    rows = list(
        enumerate([*TRICKY_TEXTS, " x ", "NA", '""', "lone\rreturn", "\\", None])
    )
    folder = export.write(spark.createDataFrame(rows, schema).repartition(2))
    assert_same_rows(export.read(schema).collect(), rows)
    assert folder == str(tmp_path / "export")
    files = Path(folder).rglob("*.csv")
    parsed = [brute_force.parse_csv(file.read_bytes().decode()) for file in files]
    assert [records[0] for records in parsed] == [["id", "text"]] * 2
    actual = [
        (int(key), text or None) for records in parsed for key, text in records[1:]
    ]
    assert_same_rows(actual, rows)


def test_export_does_not_overwrite_unrelated_folder(spark, tmp_path):
    (tmp_path / "theirs.csv").write_text("kept")
    with pytest.raises(FileExistsError):
        CsvExport(spark, str(tmp_path)).write(spark.range(1))
    assert [path.name for path in tmp_path.iterdir()] == ["theirs.csv"]


def test_valid_runs_are_published_in_order(spark, warehouse):
    uploads_df = create_df(
        spark, SCORE_UPLOADS, [(1, 1, 0.1), (None, 2, 0.2), (1, 3, 0.3)]
    )
    published_scores = [
        sorted_column_values(warehouse.read(SCORES), "pd_score")
        for _ in publishing.validate_and_publish_runs(warehouse, uploads_df)
    ]
    assert published_scores == [[0.1], [0.1], [0.3]]


def test_scoring_upserts_only_new_loans(spark, awkward):
    extract, warehouse = open_trial(spark, awkward)
    Load.of_feeds(extract, warehouse, "first").run()
    scored_df = scheduled.score_new_loans(warehouse, "first")
    new_scores = dict(scored_df.select("loan_id", "pd_score").collect())
    old_scores = dict(extract.read(SCORES).select("loan_id", "pd_score").collect())
    assert new_scores.keys() & old_scores.keys()
    actual = warehouse.read(SCORES).select("loan_id", "pd_score").collect()
    assert_same_rows(actual, (old_scores | new_scores).items())
