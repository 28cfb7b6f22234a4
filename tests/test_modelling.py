"""Tests for fitted models, using an exact solver on dense arrays as the reference."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from loanloom.plans.features.distributions import FeatureColumns
from loanloom.plans.modelling import alternatives, explaining, queries
from loanloom.plans.modelling.encoding import Encoding, fit_encoding
from loanloom.plans.modelling.fitting import fit_models, with_default_label
from loanloom.plans.modelling.scorecard import NUMERIC, Scorecard
from loanloom.plans.modelling.training import (
    MissingClassError,
    SplitDataset,
    get_dataset_export,
    train,
)
from loanloom.plans.warehouse.views import MODEL_DATASET
from loanloom.schemas import (
    CATEGORICAL_FEATURES,
    CLIENTS,
    LOAN_DEFAULTS,
    LOAN_RECOVERIES,
    LOANS,
    MODEL_TERMS,
    NUMERIC_FEATURES,
    PAYMENTS,
    REPORTING_DATE,
    SCORE_REQUESTS,
    SCORES,
)
from loanloom.sources.extract import Extract
from loanloom.sources.warehouse import open_trial
from tests import awkward_tables
from tests.brute_force import LogisticModel, auc
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    sorted_column_values,
    create_df,
    physical_plan,
    shared_data_path,
    stop,
    write_table,
)

SCORE_TOLERANCE = 1e-4


def to_pandas_by_loan_id(df):
    return df.toPandas().set_index("loan_id")


def assert_scores_close(actual, expected):
    assert sorted(actual.index) == sorted(expected.index)
    assert (actual - expected).abs().mean(skipna=False) < SCORE_TOLERANCE


def make_numeric_scorecard(spark, weights, divisor=1.0):
    terms = [
        (name, NUMERIC, name, "", "", 0.0, divisor, weight)
        for name, weight in weights.items()
    ]
    return Scorecard.of(create_df(spark, MODEL_TERMS, terms))


def test_encoding_imputes_scales_and_ignores_unseen_categories(spark, warehouse):
    schema = "x double, constant int, absent double, kind string"
    categories = ["b", "b", "a", "a", None]
    values = [1.0, 2.0, 4.0, 9.0, math.inf]
    train_df = spark.createDataFrame(
        [(x, 5, None, category) for x, category in zip(values, categories)], schema
    )
    test_df = spark.createDataFrame(
        [(math.nan, 7, 1.0, None), (6.0, None, None, "z")], schema
    )
    stddev = np.std([1, 2, 4, 9, 3])
    for missing_category, one_hot in (
        (None, ([1, 0], [0, 0])),
        ("~", ([0, 0, 1], [0, 0, 0])),
    ):
        fitted = fit_encoding(train_df, FeatureColumns.of(train_df), missing_category)
        fitted.save(warehouse, f"nulls as {missing_category}")
        reloaded = Encoding.load(warehouse.reopened())
        assert reloaded.blocks == fitted.blocks
        first, second = (row.features for row in reloaded.dense(test_df).collect())
        assert first == pytest.approx([3 / stddev, 7, *one_hot[0]])
        assert second == pytest.approx([6 / stddev, 5, *one_hot[1]])


def test_high_cardinality_categories_are_encoded_without_plan_literals(spark):
    dataset = spark.range(52_000).selectExpr(
        "id AS loan_id",
        "id % 97 AS income",
        "concat('school ', id div 2) AS education",
        "int(hash(id div 2) % 5 = 0) AS default_flag",
    )
    folds = alternatives.cross_validate(dataset).collect()
    assert len(folds) == 12 and all(row.roc_auc > 0.9 for row in folds if row.c == 1)
    model = fit_models(with_default_label(dataset), FeatureColumns.of(dataset)).model
    assert model.terms.count() == 26_002
    assert "school 1" not in physical_plan(model.score(dataset))


def test_all_null_features_yield_intercept_only_model(spark):
    df = spark.range(10).selectExpr("double(NULL) AS x", "int(id < 3) AS defaulted")
    scored_df = fit_models(df, FeatureColumns(("x",), ())).model.score(df)
    assert sorted_column_values(scored_df, "pd_score") == [0.5] * 10


def test_large_constant_feature_does_not_change_objective(spark):
    df = spark.range(500).selectExpr(
        "id AS x", "1e15 AS huge", "int(id % 7 < id / 200) AS defaulted"
    )
    with_constant, without_constant = (
        fit_models(df, FeatureColumns(numeric_cols, ())).solutions[0].objective
        for numeric_cols in (("x", "huge"), ("x",))
    )
    assert with_constant == pytest.approx(without_constant, rel=1e-9)


@pytest.mark.parametrize("gap", [1e-2, 1e-4, 3e-5, 1e-6, 1e-10, 0.0])
def test_fit_converges_to_minimum_with_nearly_collinear_features(spark, gap):
    rng = np.random.default_rng(0)
    principal, offset, income = rng.normal(size=(3, 2000))
    features = {
        "income": income,
        "principal": principal,
        "goods_price": principal + gap * offset,
    }
    label = (principal + offset + rng.logistic(size=2000) > 2).astype(int)
    loans = pd.DataFrame(features).reindex(
        columns=[*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    )
    df = spark.createDataFrame(pd.DataFrame({**features, "defaulted": label}))
    c_values = (0.001, 1.0)
    fit = fit_models(df, FeatureColumns(tuple(features), ()), c_values)
    for c, solution in zip(c_values, fit.solutions.values()):
        reference = LogisticModel(loans.assign(label=label), c)
        weights = pd.Series(
            [*solution.weights, solution.intercept], [*features, "intercept"]
        )
        assert solution.converged
        assert reference.objective(weights) == pytest.approx(
            reference.objective(reference.weights), rel=1e-6
        )


def test_fits_constant_only_and_categorical_only_models(spark):
    df = spark.range(40).selectExpr(
        "7 AS x", "string(id % 2) AS kind", "id % 2 AS defaulted"
    )
    constant_loss, combined_loss, categorical_loss = (
        fit_models(df, FeatureColumns(*feature_cols)).solutions[0].objective
        for feature_cols in ((("x",), ()), (("x",), ("kind",)), ((), ("kind",)))
    )
    assert constant_loss == pytest.approx(40 * math.log(2))
    assert (
        combined_loss == pytest.approx(categorical_loss)
        and combined_loss < constant_loss
    )


def test_correlated_features_do_not_slow_convergence(spark):
    dataset = MODEL_DATASET.over(Extract(spark, shared_data_path("sf0.1")))
    assert (
        fit_models(with_default_label(dataset), FeatureColumns.of(dataset))
        .solutions[0]
        .iterations
        < 75
    )


def test_pipeline_model_round_trip_preserves_scores(spark, awkward, tmp_path):
    extract = Extract(spark, awkward)
    model = Scorecard.load(extract)
    requests_df = extract.read(SCORE_REQUESTS)
    model.to_pipeline().save(str(tmp_path / "model"))
    scored_df = PipelineModel.load(str(tmp_path / "model")).transform(requests_df)
    assert sorted_column_values(scored_df, "pd_score") == sorted_column_values(
        model.score(requests_df), "pd_score"
    )


def test_crashed_training_run_preserves_previous_scores(spark, awkward, monkeypatch):
    extract, warehouse = open_trial(spark, awkward)
    monkeypatch.setattr(warehouse.table(SCORES), "commit", stop)
    with pytest.raises(SimulatedCrash):
        train(warehouse)
    assert_same_rows(
        warehouse.reopened().read(SCORES).collect(), extract.read(SCORES).collect()
    )


def test_missing_class_prevents_fitting_and_publishing(spark, tmp_path):
    awkward_tables.write_all_tables(tmp_path)
    write_table(tmp_path, LOANS, [(loan_id, loan_id) for loan_id in range(8)])
    extract, warehouse = open_trial(spark, tmp_path)
    with pytest.raises(MissingClassError):
        train(warehouse)
    assert warehouse.read(SCORES).count() == extract.read(SCORES).count()
    for query in (
        queries.pd_model_fit,
        queries.pd_holdout_evaluation,
        queries.pd_model_reload_scoring,
        queries.pd_boosted_challenger,
    ):
        assert query(spark, tmp_path).count() == 0
    assert (
        to_pandas_by_loan_id(queries.pd_models_by_product(spark, tmp_path))
        .pd_score.isna()
        .sum()
        == 8
    )
    folds_df = queries.pd_cross_validation(spark, tmp_path).drop("c", "fold")
    assert_same_rows(folds_df.collect(), [(6, 2, None, None, False)] * 12)


def test_extreme_values_still_score_between_0_and_1(spark):
    weights = {"a": 5.0, "b": -5.0, "c": 0.0}
    extreme_rows = [(1e308,) * 3, (1e308, 0.0, 0.0), (0.0, 1e308, 0.0)]
    model = make_numeric_scorecard(spark, weights, divisor=1e-300)
    df = spark.createDataFrame(extreme_rows, list(weights))
    assert [row.pd_score for row in model.score(df).collect()] == [0.5, 1, 0]


def test_challenger_holdout_auc_is_comparable_to_champion(spark):
    scored_pdf = to_pandas_by_loan_id(
        queries.pd_boosted_challenger(spark, shared_data_path("sf0.1"))
    )
    holdout_pdf = scored_pdf[scored_pdf.in_test]
    assert scored_pdf.challenger_score.between(0, 1).all()
    champion_auc = auc(holdout_pdf.default_flag, holdout_pdf.champion_score)
    assert (
        auc(holdout_pdf.default_flag, holdout_pdf.challenger_score)
        > champion_auc - 0.02
    )


def test_challenger_learns_nonlinear_relationship(spark):
    dataset = spark.range(3000).selectExpr(
        "id AS loan_id",
        "id % 100 AS income",
        "int(id % 100 BETWEEN 40 AND 59) AS default_flag",
    )
    scored_df = alternatives.score_boosted_challenger(
        SplitDataset.of(dataset), maxIter=3
    )
    holdout_pdf = scored_df.where("in_test").toPandas()
    assert auc(holdout_pdf.default_flag, holdout_pdf.champion_score) < 0.6
    assert auc(holdout_pdf.default_flag, holdout_pdf.challenger_score) > 0.95


def test_permutation_importance_is_deterministic_and_zero_for_constant_feature(spark):
    dataset = spark.range(400).selectExpr(
        "id AS loan_id",
        "id AS signal",
        "3 AS constant",
        "int(id >= 300) AS default_flag",
    )
    model = make_numeric_scorecard(spark, {"signal": 0.01, "constant": 0.01})
    constant, signal = sorted(
        explaining.compute_permutation_importance(dataset, model).collect()
    )
    assert constant.auc_drop == 0 and signal.auc_drop == pytest.approx(0.5, abs=0.05)
    rerun_df = explaining.compute_permutation_importance(dataset.repartition(3), model)
    assert sorted(rerun_df.collect()) == [constant, signal]


def test_permutation_importance_is_independent_of_task_size(spark, monkeypatch):
    dataset = spark.range(400).selectExpr(
        "id AS loan_id",
        "id AS signal",
        "id % 3 AS noise",
        "int(id % 150 > 90) AS default_flag",
    )
    model = make_numeric_scorecard(spark, {"signal": 0.01, "noise": 0.5})
    expected = sorted(
        explaining.compute_permutation_importance(dataset, model).collect()
    )
    monkeypatch.setattr("loanloom.operators.sizing.ROWS_PER_TASK", 200)
    assert (
        sorted(explaining.compute_permutation_importance(dataset, model).collect())
        == expected
    )


@pytest.mark.parametrize(
    ("feature", "values"),
    [
        ("gender", "'M', 'F'"),
        ("region_rating", "3, 1"),
        ("income", "41000.1, 250000.7"),
    ],
)
def test_permuting_binary_feature_preserves_score_ties(spark, feature, values):
    extract = Extract(spark, shared_data_path("sf0.001"))
    constant_exprs = dict.fromkeys(FeatureColumns().numeric, "7.3D") | dict.fromkeys(
        CATEGORICAL_FEATURES, "'x'"
    )
    column_exprs = constant_exprs | {
        feature: f"if(id % 2 = 0, {values})",
        "default_flag": "int(id % 2 = 0)",
    }
    dataset = spark.range(4000).selectExpr(
        "id AS loan_id", *(f"{sql} AS {name}" for name, sql in column_exprs.items())
    )
    result = explaining.compute_permutation_importance(
        dataset, Scorecard.load(extract)
    ).collect()
    (row,) = (row for row in result if row.auc_drop)
    assert row.feature == feature and row.base_auc in (0, 1)
    assert row.shuffled_auc == pytest.approx(0.5, abs=0.5 / math.sqrt(2000))


def run_severity_query(spark, folder, query, loans, **rows_by_table):
    for spec in (CLIENTS, PAYMENTS, SCORES, LOAN_DEFAULTS, LOAN_RECOVERIES):
        write_table(folder, spec, rows_by_table.get(spec.name, []))
    write_table(folder, LOANS, loans)
    return query(spark, folder)


@pytest.mark.parametrize(
    "query", [queries.lgd_ead_models, queries.recovery_severity_models]
)
def test_severity_models_generalise_to_unseen_loans(spark, tmp_path, query):
    rng = random.Random(5)
    true_rates = {"secured": (0.2, 0.5), "unsecured": (0.7, 0.9)}
    loans = []
    payments = []
    defaults = []
    recoveries = []
    for loan_id in range(600):
        product = rng.choice(list(true_rates))
        lgd, ead_ratio = (rate + rng.uniform(-0.1, 0.1) for rate in true_rates[product])
        repaid = round(1000 * (1 - ead_ratio), 2)
        recovered = round(100 * (1 - lgd), 2)
        loans.append((loan_id, loan_id, product, 1000, None, None, int(loan_id < 400)))
        payments.append((1, loan_id, 1, -60, -60, repaid, repaid, 0))
        payments.append((2, loan_id, 2, -30, 0, 100, recovered, 30))
        is_closed = loan_id % 4 > 0
        defaults.append(
            (
                loan_id,
                None,
                round(1000 * ead_ratio),
                REPORTING_DATE if is_closed else None,
            )
        )
        recoveries += (
            [(loan_id, loan_id, None, round(1000 * ead_ratio * (1 - lgd)))]
            * 2
            * is_closed
        )
    tables = {
        "payments": payments,
        "loan_defaults": defaults,
        "loan_recoveries": recoveries,
    }
    result = to_pandas_by_loan_id(
        run_severity_query(
            spark, tmp_path, query, loans, stg_pd_scores=[(599, 0.1)], **tables
        )
    )
    for loan_id, _, product, *_ in loans[400:]:
        predicted = result.lgd[loan_id], float(result.ead[loan_id]) / 1000
        assert predicted == pytest.approx(true_rates[product], abs=0.02)
    assert result.el[599] == pytest.approx(
        0.1 * result.lgd[599] * float(result.ead[599])
    )


def test_severity_falls_back_to_constants_without_history(spark, tmp_path):
    loans = [(1, 1, None, 80)]
    result_df = run_severity_query(
        spark, tmp_path, queries.lgd_ead_models, loans, stg_pd_scores=[(1, 0.5)]
    )
    assert_same_rows(result_df.collect(), [(1, 0.5, 0.45, 80, 18.0, 18.0)])


def test_total_loss_history_predicts_full_lgd_and_ead(spark, tmp_path):
    loans = [(n, n, "Cash", 1000, None, None, 1) for n in range(50)]
    payments = [(n, n, 1, -60, None, 100, 0, None) for n in range(50)]
    result_df = run_severity_query(
        spark, tmp_path, queries.lgd_ead_models, loans, payments=payments
    )
    assert set(result_df.select("lgd", "ead").collect()) == {(1.0, 1000)}
