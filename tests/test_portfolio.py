"""Tests for the portfolio reports, using a few loans with hand-calculated results."""

import math
from datetime import date
from statistics import NormalDist

import numpy as np
import pytest

from loanloom.plans.portfolio import publishing, queries
from loanloom.plans.portfolio.value_at_risk import simulate_value_at_risk
from loanloom.plans.warehouse import views
from loanloom.schemas import (
    LOAN_DATES,
    LOAN_DEFAULTS,
    LOAN_RECOVERIES,
    LOANS,
    SCORE_UPLOADS,
    SCORES,
)
from loanloom.sources.warehouse import open_trial
from tests.support import assert_same_rows, write_table

DECEMBER = date(2024, 12, 1)


@pytest.fixture
def lender(tmp_path):
    loans = [
        (1, 1, "Cash", 100, 0, 0, 1),
        (2, 1, "Cash", 200, 0, 0, 0),
        (3, 2, "Cash", 400, 0, 0, 1),
    ]
    uploads = [
        (1, 1, 0.4),
        (3, 1, 0.5),
        (1, 2, 0.1),
        (1, 2, 0.1),
        (1, 3, 35.0),
        (2, 3, 0.1),
        (9, 4, 0.5),
    ]
    write_table(tmp_path, LOANS, loans)
    write_table(tmp_path, SCORES, [(1, 0.5), (2, 0.2)])
    write_table(tmp_path, SCORE_UPLOADS, uploads)
    write_table(
        tmp_path, LOAN_DATES, [(loan_id, date(2024, 12, 31)) for loan_id in (1, 2, 3)]
    )
    write_table(
        tmp_path,
        LOAN_DEFAULTS,
        [(1, date(2025, 2, 1), 80, date(2025, 2, 9)), (3, None, 50)],
    )
    write_table(
        tmp_path,
        LOAN_RECOVERIES,
        [(1, 1, None, 30), (1, 1, None, 30), (2, 1, None, -10)],
    )
    return str(tmp_path)


def test_client_exposures_include_cross_default_exposure(spark, lender):
    expected = [(1, 2, 1, 300, 0.5, 40.5, 200), (2, 1, 1, 400, None, 0.0, 0)]
    assert_same_rows(queries.client_exposures(spark, lender).collect(), expected)


def test_stress_scenarios_scale_default_odds_and_report_unscored_loans(spark, lender):
    rows = {
        row.scenario: row
        for row in queries.expected_loss_stress(spark, lender).collect()
    }
    assert {row[2:6] for row in rows.values()} == {(3, 700, 1, 400)}
    assert rows["base"].expected_loss == pytest.approx(40.5)
    assert rows["adverse"].expected_loss == pytest.approx(
        0.55 * (100 * 3 / 5 + 200 * 3 / 11)
    )


def test_score_run_impact_matches_result_of_publishing(spark, lender):
    impact = sorted(queries.score_run_impact(spark, lender).collect())
    assert [row.el_after for row in impact] == pytest.approx([108, 40.5, 1584, 0])
    assert [(row.is_valid, row.n_out_of_range, row.n_dropped) for row in impact] == [
        (True, 0, 1),
        (False, 0, 0),
        (True, 1, 0),
        (True, 0, 2),
    ]
    for row in impact:
        extract, warehouse = open_trial(spark, lender)
        publishing.publish_runs(
            warehouse, extract.read(SCORE_UPLOADS).filter(f"run_no = {row.run_no}")
        )
        losses_df = views.expected_loss().read(warehouse)
        assert losses_df.selectExpr("sum(el)").first()[0] == pytest.approx(row.el_after)


def test_backtest_replaces_assumptions_incrementally(spark, lender):
    expected = ("Cash", 2024, 3, 2, 1, 80, 20, 0.75, 40.5, 225.0, 216.0, 240.0)
    assert_same_rows(
        queries.expected_loss_backtest(spark, lender).collect(), [expected]
    )


def test_vintage_age_uses_calendar_months(spark, lender):
    curve = [(0, 0, 0.0), (0, 0, 0.0), (1, 80, 1 / 3)]
    expected = [
        ("Cash", DECEMBER, age, 3, 700, 1, *point) for age, point in enumerate(curve)
    ]
    assert_same_rows(queries.vintage_default_curves(spark, lender).collect(), expected)


def exact_loss_distribution(loans, correlation=0.15):
    """Return the CDF of integer losses by convolution over a grid of systematic factor values."""
    normal = NormalDist()
    weights = np.zeros(sum(loss for _, loss in loans) + 1)
    for factor in np.linspace(-6, 6, 121):
        conditional_pmf = np.eye(1, len(weights))[0]
        for pd, loss in loans:
            cutoff = normal.inv_cdf(pd) if pd < 1 else math.inf
            p = normal.cdf(
                (cutoff - math.sqrt(correlation) * factor) / math.sqrt(1 - correlation)
            )
            conditional_pmf = (1 - p) * conditional_pmf + p * np.roll(
                conditional_pmf, loss
            )
        weights += normal.pdf(factor) * conditional_pmf
    return np.cumsum(weights) / weights.sum()


@pytest.mark.parametrize(
    "loans",
    [
        [(0.01 + n % 7 / 30, 1 + n % 5) for n in range(400)],
        [(0.07, 900), (1.0, 3), *[(0.3, 2)] * 40],
        [(0.0004, 1)] * 300,
    ],
    ids=["many small loans", "one large loan", "rare defaults"],
)
def test_value_at_risk_approximates_exact_quantiles(spark, loans):
    rows = [(n - 5, pd, 2 * loss, 0.5, pd * loss) for n, (pd, loss) in enumerate(loans)]
    rows += [
        (900, 0.0, 50, 0.5, 0.0),
        (901, 1.5, 50, 0.5, 37.5),
        (902, 0.5, None, 0.5, None),
    ]
    df = spark.createDataFrame(
        rows, "loan_id long, pd double, ead long, lgd double, el double"
    )
    result = simulate_value_at_risk(df).collect()
    cdf = exact_loss_distribution(loans)
    for percent, n_loans, expected_loss, value_at_risk, unexpected_loss in result:
        q = percent / 100
        low, high = np.searchsorted(
            cdf, q + np.array([-0.05, 0.05]) * math.sqrt(q * (1 - q))
        )
        assert (
            low <= value_at_risk <= high
            and unexpected_loss == value_at_risk - expected_loss
        )
        assert (n_loans, expected_loss) == (
            len(loans),
            pytest.approx(sum(p * x for p, x in loans)),
        )
    assert_same_rows(simulate_value_at_risk(df.orderBy("pd")).collect(), result)


def test_value_at_risk_is_zero_without_scored_loans(spark, lender, tmp_path):
    write_table(tmp_path, SCORES, [])
    expected = [(percent, 0, 0.0, 0.0, 0.0) for percent in (50, 90, 95, 99)]
    assert_same_rows(queries.portfolio_value_at_risk(spark, lender).collect(), expected)
