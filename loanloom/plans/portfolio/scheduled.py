"""Scheduled jobs: the end-to-end expected-loss pipeline and incremental scoring of new loans."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from loanloom.functions import risk
from loanloom.functions.sql_text import named_columns
from loanloom.plans.features.stored import refresh_features
from loanloom.plans.ingest.raw_load import load_raw
from loanloom.plans.modelling.scorecard import Scorecard
from loanloom.plans.modelling.training import train
from loanloom.plans.portfolio.publishing import as_staged_scores
from loanloom.plans.warehouse import views
from loanloom.plans.warehouse.incremental import build_from_raw
from loanloom.plans.warehouse.typed_rows import TypingRules
from loanloom.schemas import CLIENTS, LOANS, PAYMENTS, SCORES
from loanloom.sources.ledger import Ledger
from loanloom.sources.storage import materialize
from loanloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_pipeline(
    landing_path: str,
    warehouse: Warehouse,
    run_id: str,
    typing: TypingRules = TypingRules(),
    probe_headers: bool = False,
    lgd: float = risk.LOSS_GIVEN_DEFAULT,
) -> DataFrame:
    """Load files, build warehouse and features, train and publish; return the expected-loss view.

    Rerunning with the same ``run_id`` resumes from the first incomplete stage.
    """
    stages = {
        "load": lambda: load_raw(landing_path, warehouse, probe_headers),
        "build": lambda: build_from_raw(warehouse, run_id, typing, lgd=lgd),
        "features": lambda: refresh_features(warehouse),
        "train": lambda: train(warehouse),
    }
    completed_stages = Ledger(warehouse.spark, warehouse.path("runs"))
    for name, stage in stages.items():
        if completed_stages.find(f"{run_id}/{name}"):
            log.info("run %s: stage %s is finished already", run_id, name)
        else:
            stage()
            completed_stages.add(name, f"{run_id}/{name}", None)
    return views.expected_loss(lgd).read(warehouse)


def score_new_loans(
    warehouse: Warehouse, load_id: str, lgd: float = risk.LOSS_GIVEN_DEFAULT
) -> DataFrame:
    """Use the saved model to score the loans inserted by ``load_id``, and upsert their scores.

    A loan's payments cannot be loaded before the loan itself, so only payments appended by that
    load or later ones are read, regardless of the size of the history.
    """
    model = Scorecard.load(warehouse)
    loans = warehouse.table(LOANS).added_by(load_id)
    dataset = views.MODEL_DATASET.over(
        warehouse,
        loans=loans,
        clients=warehouse.table(CLIENTS).read_for(loans),
        payments=warehouse.table(PAYMENTS).appended(since=load_id),
    )
    scored = materialize(
        model.score(dataset).select(
            "loan_id",
            *named_columns(has_history="n_instalments IS NOT NULL"),
            "pd_score",
            *named_columns(
                ead="principal", el=risk.expected_loss("pd_score", "principal", lgd)
            ),
        )
    )
    warehouse.table(SCORES).upsert(as_staged_scores(scored), load_id)
    return scored
