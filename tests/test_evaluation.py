"""Tests for metrics, calibrations and approximations that have no SQL reference result."""

import numpy as np
import pytest

from loanloom.plans.evaluation import (
    calibration,
    classification,
    discrimination,
    queries,
)
from loanloom.plans.features.queries import approx_feature_quantiles
from loanloom.plans.ingest import profiling
from loanloom.plans.ingest import profiling
from loanloom.plans.ingest.queries import approx_heavy_loans, approx_raw_cardinality
from tests import brute_force
from tests.support import run_sql, shared_data_path

SCORED_SCHEMA = "defaulted int, pd_score double"


@pytest.fixture(params=["awkward", "sf0.01"])
def data_dir(request, awkward):
    return awkward if request.param == "awkward" else shared_data_path(request.param)


def test_classification_report_matches_known_confusion_matrix(spark):
    counts_sql = (
        "VALUES (0, 0.2D, 41596), (0, 0.5D, 29076), (1, 0.49D, 2459), (1, 0.9D, 3747)"
    )
    scored_df = spark.sql(counts_sql).toDF("defaulted", "pd_score", "n")
    report_rows = classification.report(
        scored_df.selectExpr("*", "explode(sequence(1, n))")
    ).collect()
    _, default_row, _, weighted_row = report_rows
    actual = (
        default_row.accuracy,
        default_row.recall,
        default_row.precision,
        weighted_row.f1,
    )
    assert actual == pytest.approx((0.5898, 0.6038, 0.1142, 0.6821), abs=5e-5)


def test_metrics_handle_missing_class(spark):
    scored_df = spark.createDataFrame([(0, 0.1), (0, 0.2)], SCORED_SCHEMA)
    assert tuple(classification.report(scored_df).collect()[1]) == ("1", 0, 0, 0, 0, 1)
    assert tuple(discrimination.auc_and_gini(scored_df).first()) == (0, 2, None, None)
    single_default_df = scored_df.union(
        spark.createDataFrame([(1, 0.3)], SCORED_SCHEMA)
    )
    assert tuple(discrimination.auc_interval(single_default_df).first()) == (
        None,
        None,
        None,
    )
    approx_metrics_df = discrimination.sketched_quality(
        scored_df.selectExpr("*", "1 AS run"), "run"
    )
    assert tuple(approx_metrics_df.first()) == (1, 2, 0, None, None)


def test_auc_confidence_interval_matches_pairwise_reference(spread, data_dir):
    loans = brute_force.table("scored_loans", data_dir)
    concordance = brute_force.compare_score_pairs(loans.actual, loans.pd_score)
    placements = concordance.mean(axis=0), concordance.mean(axis=1)
    margin = (
        1.959964 * sum(values.var(ddof=1) / len(values) for values in placements) ** 0.5
    )
    expected = (
        concordance.mean(),
        concordance.mean() - margin,
        concordance.mean() + margin,
    )
    interval = queries.auc_confidence_interval(spread, data_dir).first()
    assert tuple(interval) == pytest.approx(expected)


def test_isotonic_calibration_matches_pool_adjacent_violators(spread, data_dir):
    loans = brute_force.table("scored_loans", data_dir)
    pools = []
    for score, labels in loans.groupby("pd_score").actual:
        pools.append((labels.sum(), len(labels), [score]))
        while (
            len(pools) > 1
            and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]
        ):
            pools[-2:] = [tuple(a + b for a, b in zip(*pools[-2:]))]
    default_rates = {
        score: n_defaults / size
        for n_defaults, size, scores in pools
        for score in scores
    }
    result = queries.pd_isotonic_calibration(spread, data_dir).toPandas()
    assert sorted(result.loan_id) == sorted(loans.loan_id)
    assert list(result.calibrated_pd) == pytest.approx(
        list(result.pd_score.map(default_rates)), abs=1e-12
    )


def test_level_calibrated_scores_sum_to_default_count(spread, data_dir):
    loans = brute_force.table("scored_loans", data_dir).query("0 < pd_score < 1")
    result = queries.pd_level_calibration(spread, data_dir).collect()
    assert len(result) == loans.product_type.nunique(dropna=False)
    for row in result:
        product_loans = loans[loans.product_type.isin([row.product_type])]
        p = product_loans.pd_score
        loss_amount = 0.45 * product_loans.principal.astype(float)
        assert (row.n_loans, row.n_defaults) == (
            len(product_loans),
            product_loans.actual.sum(),
        )
        calibrated_pd = row.odds_factor * p / (row.odds_factor * p + 1 - p)
        expected = (
            calibrated_pd.sum(),
            (p * loss_amount).sum(),
            (calibrated_pd * loss_amount).sum(),
        )
        assert (row.n_defaults, row.el_before, row.el_after) == pytest.approx(
            expected, rel=1e-11
        )


def test_level_calibration_handles_extreme_scores_and_single_class(spark):
    rows = [(1, 1e-200, "far"), (0, 1e-200, "far"), (0, 0.5, "safe"), (1, 1.0, "safe")]
    scored_df = spark.createDataFrame(rows, f"{SCORED_SCHEMA}, product_type string")
    extreme, single_class = sorted(
        calibration.calibrate_level(
            scored_df.selectExpr("*", "10.00 principal")
        ).collect()
    )
    assert (extreme.odds_factor, extreme.el_after) == pytest.approx(
        (1e200, 4.5), rel=1e-9
    )
    assert tuple(single_class) == ("safe", 1, 0, None, 2.25, None)


def assert_quality_close(row, labels, scores):
    labels, scores = np.asarray(labels), np.asarray(scores)
    assert (row.n_loans, row.n_defaults) == (len(labels), labels.sum())
    if len(set(labels)) < 2:
        assert (row.roc_auc, row.ks) == (None, None)
        return
    scores_by_class = [np.sort(scores[labels == label]) for label in (0, 1)]
    cdfs = [
        np.searchsorted(class_scores, scores) / len(class_scores)
        for class_scores in scores_by_class
    ]
    assert row.roc_auc == pytest.approx(brute_force.auc(labels, scores), abs=0.001)
    assert row.ks == pytest.approx(np.abs(cdfs[0] - cdfs[1]).max(), abs=0.001)


def test_approx_auc_and_ks_match_reference_per_run(spread, data_dir):
    loans = run_sql("SELECT * FROM dwh_loans", data_dir).to_pandas()
    runs = dict(
        list(
            brute_force.table("latest_uploads", data_dir).merge(loans).groupby("run_no")
        )
    )
    result = queries.approx_roc_auc(spread, data_dir).collect()
    assert sorted(row.run_no for row in result) == sorted(runs)
    for row in result:
        run = runs[row.run_no]
        assert_quality_close(row, (run.status_default == 1) * 1, run.pd_score)


def test_approx_auc_and_ks_handle_tightly_clustered_scores(spark):
    scored_df = spark.range(30_000).selectExpr(
        "1 AS run",
        "int(id % 97 = 0 AND id > 9000) AS defaulted",
        "0.5 + id * 1e-13 AS pd_score",
    )
    scored_pdf = scored_df.toPandas()
    approx_metrics = discrimination.sketched_quality(scored_df, "run").first()
    assert_quality_close(approx_metrics, scored_pdf.defaulted, scored_pdf.pd_score)


def test_approx_cardinality_is_within_tolerance(spread, data_dir):
    cells = brute_force.table("raw_cells", data_dir)
    group_cols = ["dataset", "column_name"]
    expected = {
        key: values for key, values in cells.groupby([*group_cols, "batch_no"]).text
    }
    expected |= {(*key, None): values for key, values in cells.groupby(group_cols).text}
    result = approx_raw_cardinality(spread, data_dir).collect()
    assert len(result) == len(expected)
    for row in result:
        values = expected[row[:3]]
        assert (row.n_rows, row.n_null) == (len(values), values.isna().sum())
        assert row.n_distinct == pytest.approx(values.nunique(), rel=0.03)


def test_cardinality_of_empty_input_includes_table_totals(spark):
    profile_df = profiling.estimate_cardinality(
        spark.createDataFrame([], "a string, batch_no int"), ["a"]
    )
    assert profile_df.collect() == [("a", None, 0, 0, 0)]


def test_finds_all_heavy_hitter_loans(spread, data_dir):
    payments = brute_force.table("typed_payments", data_dir).dropna(subset="loan_id")
    counts = payments.value_counts(["batch_no", "loan_id"])
    batch_sizes = payments.batch_no.value_counts()
    heavy_hitters = {
        row[:2]: row for row in approx_heavy_loans(spread, data_dir).collect()
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * batch_sizes[key[0]]
    } <= set(heavy_hitters)
    for key, row in heavy_hitters.items():
        assert (
            row.n_batch == batch_sizes[row.batch_no]
            and counts[key] >= 0.005 * row.n_batch
        )
        assert abs(row.n_estimated - counts[key]) <= 0.001 * row.n_batch


def test_finds_heavy_hitter_at_threshold_when_cardinality_exceeds_sketch_size(spark):
    payments_df = spark.range(500_000).selectExpr(
        "1 AS batch_no",
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS loan_id",
    )
    (row,) = profiling.find_heavy_hitter_loans(payments_df).collect()
    assert row.loan_id == -1 and row.n_estimated == pytest.approx(5000, abs=500)
