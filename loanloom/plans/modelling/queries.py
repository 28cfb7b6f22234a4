"""Queries that train, score and explain models on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions import risk
from loanloom.functions.sql_text import literal, named_columns
from loanloom.plans.evaluation.classification import holdout_summary
from loanloom.plans.features.distributions import FeatureColumns
from loanloom.plans.modelling import (
    alternatives,
    backtest,
    explaining,
    fitting,
    severity,
    training,
)
from loanloom.plans.modelling.encoding import fit_encoding
from loanloom.plans.modelling.scorecard import Scorecard
from loanloom.plans.modelling.training import MissingClassError, SplitDataset
from loanloom.plans.portfolio import outcomes
from loanloom.plans.warehouse.views import MODEL_DATASET
from loanloom.schemas import (
    CATEGORICAL_FEATURES,
    CLIENTS,
    LOAN_DATES,
    LOAN_DEFAULTS,
    LOAN_RECOVERIES,
    LOANS,
    PAYMENTS,
    SCORE_REQUESTS,
    SCORES,
)
from loanloom.sources.warehouse import Tables, Warehouse, open_tables, open_trial


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 25% of loans to the test set, preserving exact class proportions.

    Assignment uses a seeded hash of the loan ID, so the split is deterministic regardless of
    cluster or row order.
    """
    return training.assign_train_test_split(open_tables(spark, data_dir).read(LOANS))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class weights that balance defaults and non-defaults in training.

    Defaults are rare, so an unweighted model would predict very few. Returns one row per class
    with its count, proportion and weight.
    """
    loans = open_tables(spark, data_dir).read(LOANS)
    return fitting.compute_class_weights(
        loans.select(*named_columns(defaulted=risk.defaulted("status_default")))
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an encoding on all loans, and return each loan's feature vector.

    ``features`` holds the imputed and scaled numeric features, then the one-hot encoded categories.
    These are the inputs of the probability of default (PD) model, in a form other models can use.
    """
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse.trial(spark)
    dataset = MODEL_DATASET.over(tables)
    labelled_df = fitting.with_default_label(dataset)
    encoding = fit_encoding(labelled_df, FeatureColumns.of(dataset))
    encoding.save(warehouse, "all loans")
    return encoding.dense(labelled_df).select(
        "loan_id", "features", *named_columns(default_flag="defaulted")
    )


def pd_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the PD model on all loans and return its coefficients, or no rows if a class is missing.

    The model is a class-balanced logistic regression with an L2 penalty. Returns one row per term,
    on the scale of ``feature_matrix``, and logs the iteration count and convergence status.
    """
    fit = _fit_all_loans(open_tables(spark, data_dir))
    objective = fit.solutions[0].objective if fit else 0.0
    return fit.model.terms.select(
        "term", "weight", *named_columns(objective=literal(objective))
    )


def pd_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training pipeline and return each loan's label, split and published score.

    Trains on 75% of the loans and evaluates on the rest, then saves the model, exports the scored
    dataset as CSV and overwrites the staged scores.
    """
    _, warehouse = open_trial(spark, data_dir)
    scored_df = training.train(warehouse).scored
    split_df = scored_df.select(
        "loan_id", *named_columns(default_flag="defaulted"), "in_test"
    )
    return split_df.join(
        warehouse.read(SCORES).select("loan_id", "pd_score"), "loan_id"
    )


def pd_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model on the holdout set, or return no rows if the training set lacks a class.

    Returns one row with the confusion matrix, ROC-AUC, accuracy, precision, recall and F1. Uses the
    same split and fit as ``pd_training_job`` but publishes nothing, so the model can be approved
    first.
    """
    split = SplitDataset.of(MODEL_DATASET.over(open_tables(spark, data_dir)))
    try:
        return holdout_summary(split.fit().model.score(split.rows))
    except MissingClassError:
        return holdout_summary(split.rows.selectExpr("*", "0D AS pd_score")).limit(0)


def pd_model_reload_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model, then reload it and score the applicants.

    Verifies that the saved terms are sufficient without the training data. Returns one row per
    request; ``n_unseen`` counts categories unseen in training, which add nothing to the score.
    """
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse.trial(spark)
    fit = _fit_all_loans(tables)
    if not fit:
        return spark.createDataFrame(
            [], "request_id bigint, n_unseen int, pd_score double"
        )
    fit.model.save(warehouse, "all loans")
    model = Scorecard.load(warehouse.reopened())
    scored_df = model.look_up(tables.read(SCORE_REQUESTS)).select(
        "request_id",
        *named_columns(n_unseen=model.count_unknown(CATEGORICAL_FEATURES)),
        *named_columns(pd_score=model.probability(model.points())),
    )
    return scored_df.dropDuplicates(["request_id"])


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's score and predicted class using the saved model.

    Use this to refresh scores between training runs without refitting. A score of 0.5 or more
    predicts a default.
    """
    tables = open_tables(spark, data_dir)
    scored_df = Scorecard.load(tables).score(MODEL_DATASET.over(tables))
    return scored_df.select(
        "loan_id",
        "pd_score",
        *named_columns(predicted_default=f"int({risk.flagged()})"),
    )


def score_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that increase each loan's risk most under the saved model.

    Advisers can use these to explain a poor score to a client. Returns one row per loan and
    ``reason_rank``; loans with fewer adverse features have fewer rows.
    """
    tables = open_tables(spark, data_dir)
    return explaining.compute_reason_codes(
        MODEL_DATASET.over(tables), Scorecard.load(tables)
    )


def pd_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in the saved model's ranking performance when each feature is permuted.

    Unlike a coefficient, this reflects how much the feature varies in the current portfolio.
    Returns one row per feature, averaged over five seeded permutations.
    """
    tables = open_tables(spark, data_dir)
    return explaining.compute_permutation_importance(
        MODEL_DATASET.over(tables), Scorecard.load(tables)
    )


def pd_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four-fold cross-validation over three regularisation strengths and flag the best.

    Returns one row per inverse regularisation strength ``c`` and fold. Encoding and class weights
    are also fitted without the validation fold to prevent data leakage.
    """
    cv_results = alternatives.cross_validate(
        MODEL_DATASET.over(open_tables(spark, data_dir))
    )
    return cv_results.withColumn("c", cv_results.c.cast("decimal(3,2)"))


def pd_models_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each loan with a product-specific model where the product has enough history.

    A feature's effect can differ between cards and cash loans. Products with fewer than ten loans
    in either class fall back to the portfolio model; ``own_model`` indicates which was used.
    """
    return alternatives.score_by_product(
        MODEL_DATASET.over(open_tables(spark, data_dir))
    )


def pd_boosted_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic and boosted-tree scores, or no rows if the training set lacks a class.

    Both models train on the same loans, so their logged holdout ROC-AUC shows how much signal the
    linear model misses.
    """
    split = SplitDataset.of(MODEL_DATASET.over(open_tables(spark, data_dir)))
    try:
        return alternatives.score_boosted_challenger(split)
    except MissingClassError:
        scores_ddl = "champion_score double, challenger_score double"
        return spark.createDataFrame(
            [], f"loan_id bigint, default_flag int, in_test boolean, {scores_ddl}"
        )


def lgd_ead_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected loss from modelled loss given default (LGD) and exposure at default (EAD).

    Returns one row per loan with ``pd``, ``lgd``, ``ead`` and ``el``. ``flat_el`` is a baseline
    that uses a constant LGD of 0.45 and the full principal.
    """
    tables = open_tables(spark, data_dir)
    history = severity.loss_history_from_instalments(
        tables.read(LOANS), tables.read(PAYMENTS)
    )
    return severity.predict_expected_loss(
        history, *map(tables.read, (CLIENTS, LOANS, SCORES))
    )


def recovery_severity_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected loss as in ``lgd_ead_models``, but train on collections data.

    EAD is fitted on balances at the default date, and LGD on recoveries from settled cases.
    Prefer this when collections data is available, as it is more reliable.
    """
    tables = open_tables(spark, data_dir)
    cases = outcomes.build_collection_cases(
        *map(tables.read, (LOANS, LOAN_DEFAULTS, LOAN_RECOVERIES))
    )
    history = severity.loss_history_from_collections(cases)
    return severity.predict_expected_loss(
        history, *map(tables.read, (CLIENTS, LOANS, SCORES))
    )


def pd_out_of_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each year's applicants with a model retrained at the start of that year.

    Each model trains only on earlier loans and on defaults observed by that cutoff. Returns one
    row per dated loan; ``vintage_auc`` is the ROC-AUC for its year.
    """
    tables = open_tables(spark, data_dir)
    dates = tables.read(LOAN_DATES)
    defaults = tables.read(LOAN_DEFAULTS)
    return backtest.replay_yearly_training(MODEL_DATASET.over(tables), dates, defaults)


def _fit_all_loans(tables: Tables) -> fitting.Fit:
    dataset = MODEL_DATASET.over(tables)
    return fitting.fit_models(
        fitting.with_default_label(dataset), FeatureColumns.of(dataset)
    )
