"""Training pipeline: split, fit, evaluate, save, score, export and publish."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

import pandas as pd
from pyspark.sql import DataFrame, Row

from loanloom.functions import risk
from loanloom.functions.sql_text import named_columns
from loanloom.operators.concurrency import background
from loanloom.operators.ranking import roc_auc
from loanloom.operators.split import SEED, TEST_SHARE, stratified_holdout
from loanloom.plans.evaluation import classification
from loanloom.plans.features.distributions import FeatureColumns
from loanloom.plans.modelling.fitting import (
    Fit,
    FitSettings,
    fit_models,
    with_default_label,
)
from loanloom.plans.portfolio.publishing import as_staged_scores
from loanloom.plans.portfolio.reports import get_top_risk_loans
from loanloom.plans.warehouse import views
from loanloom.schemas import SCORES
from loanloom.sources.csv_export import CsvExport
from loanloom.sources.storage import Location, materialize, unique_name
from loanloom.sources.tables import REPLACE
from loanloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


class MissingClassError(ValueError):
    """Raised when the training set does not contain both defaults and non-defaults."""


@dataclass(frozen=True)
class SplitDataset:
    """The modelling view with ``defaulted`` and ``in_test`` columns added."""

    rows: DataFrame
    features: FeatureColumns

    @classmethod
    def of(
        cls, dataset: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SEED
    ) -> SplitDataset:
        """Materialize the view and assign a stratified train/test split."""
        labelled_df = with_default_label(dataset)
        in_test = stratified_holdout(
            labelled_df, "loan_id", "defaulted", test_fraction, seed
        )
        return cls(
            labelled_df.withColumn("in_test", in_test), FeatureColumns.of(dataset)
        )

    def fit(self, settings: FitSettings = FitSettings()) -> Fit:
        """Fit a model on the training set only."""
        fit = fit_models(
            self.rows.where("NOT in_test"), self.features, settings=settings
        )
        if not fit:
            raise MissingClassError(
                "the training loans must include defaults and non-defaults"
            )
        return fit


@dataclass(frozen=True)
class TrainingReport:
    """Summary of a training run. ``scored`` holds each loan's label, split and score."""

    shape: tuple[int, int]
    preview: list[Row]
    fit: Fit
    roc_auc: float | None
    classification: list[Row]
    confusion: list[Row]
    export_folder: str
    scored: DataFrame
    riskiest: Sequence[Row] = ()

    def __str__(self) -> str:
        sections = (
            f"Modelling view: {self.shape[0]} loans, {self.shape[1]} columns",
            _format_table(self.preview),
            f"Fit: {self.fit}",
            f"Hold-out ROC-AUC: {self.roc_auc}",
            _format_table(self.classification),
            _format_table(self.confusion),
            f"Scored dataset: {self.export_folder}",
            "Highest scores:",
            _format_table(self.riskiest),
        )
        return "\n\n".join(sections)


def assign_train_test_split(loans: DataFrame) -> DataFrame:
    """Return each loan's label and train/test assignment, which depend only on the loans table."""
    labels = loans.select(
        "loan_id", *named_columns(default_flag=risk.defaulted("status_default"))
    )
    return labels.withColumn(
        "in_test", stratified_holdout(labels, "loan_id", "default_flag")
    )


def get_dataset_export(warehouse: Warehouse) -> CsvExport:
    """Return the warehouse's CSV export target for the scored modelling view."""
    return CsvExport(warehouse.spark, warehouse.path("exports", "scored_dataset"))


def train(
    warehouse: Warehouse, settings: FitSettings = FitSettings()
) -> TrainingReport:
    """Train on the warehouse's loans and replace its model, CSV export and scores.

    Scores are published last and atomically, so an interrupted run leaves the previous scores in
    place and is safe to retry. The model, scores and text report (saved under ``reports``) share
    the same run label.
    """
    run_label = f"training-{unique_name()}"
    views.MODEL_DATASET.create(warehouse)
    dataset = views.MODEL_DATASET.over(warehouse)
    split = SplitDataset.of(dataset)
    fit = split.fit(settings)
    predictions_df = fit.model.score(split.rows)
    export_df = predictions_df.select(*dataset.columns, "pd_score")
    scored_df = materialize(
        predictions_df.select("loan_id", "defaulted", "in_test", "pd_score")
    )

    test_df = scored_df.where("in_test")
    with background(warehouse.spark) as submit:
        export_future = submit(get_dataset_export(warehouse).write, export_df)
        staging_future = submit(
            warehouse.stage_content, SCORES, as_staged_scores(scored_df)
        )
        auc_future = submit(lambda: roc_auc(test_df).first().roc_auc)
        classification_future = submit(classification.report(test_df).collect)
        confusion_future = submit(classification.confusion_matrix(test_df).collect)
        preview_future = submit(export_df.take, PREVIEW_ROWS)
        count_future = submit(scored_df.count)
    report = TrainingReport(
        shape=(count_future.result(), len(dataset.columns)),
        preview=preview_future.result(),
        fit=fit,
        roc_auc=auc_future.result(),
        classification=classification_future.result(),
        confusion=confusion_future.result(),
        export_folder=export_future.result(),
        scored=scored_df,
    )

    staged_scores_folder = staging_future.result()
    fit.model.save(warehouse, run_label)
    warehouse.table(SCORES).commit(staged_scores_folder, REPLACE, run_label)
    views.PD_SCORES.create(warehouse)
    report = replace(report, riskiest=sorted(get_top_risk_loans(warehouse).collect()))
    Location(warehouse.spark, warehouse.path("reports")).create(
        f"{run_label}.txt", str(report)
    )
    log.info("%s\n%s", run_label, report)
    return report


def _format_table(rows: Sequence[Row]) -> str:
    return pd.DataFrame([row.asDict() for row in rows]).to_string(index=False)
