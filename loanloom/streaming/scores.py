"""Streaming jobs that score applicant requests and stage uploaded external scores."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanloom.functions import risk
from loanloom.functions.conversions import finite
from loanloom.functions.sql_text import named_columns
from loanloom.plans.modelling.scorecard import Scorecard
from loanloom.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, SCORES, TableSpec
from loanloom.sources.storage import cached
from loanloom.streaming.runner import Sink, StreamRunner

DECISIONS = TableSpec(
    "dwh",
    "decisions",
    {
        "request_id": "bigint",
        "pd_score": "double",
        **dict.fromkeys(("predicted_default", "n_filled", "n_unknown"), "int"),
    },
    key="request_id",
)
UNUSABLE_SCORES = "unusable_scores"


def answer_requests(runner: StreamRunner, requests: DataFrame) -> DataFrame:
    """Append one decision per request id using the saved model, and return all decisions.

    Each decision records how many inputs were imputed and how many were unknown to the model.
    Retries are deduplicated against the table itself. Unlike streaming deduplication, this keeps no
    second copy of every id, and a burst of retries is deduplicated before the shuffle.
    """
    model = Scorecard.load(runner.warehouse)
    feature_exprs = [*map(finite, NUMERIC_FEATURES), *CATEGORICAL_FEATURES]
    table = runner.warehouse.table(DECISIONS)

    def score_batch(batch_df: DataFrame, label: str) -> None:
        decisions = model.look_up(batch_df).select(
            "request_id",
            *named_columns(
                pd_score=model.probability(model.points()),
                predicted_default=f"int({risk.flagged()})",
                n_filled=" + ".join(f"int({expr} IS NULL)" for expr in feature_exprs),
                n_unknown=model.count_unknown(CATEGORICAL_FEATURES),
            ),
        )
        with cached(decisions.dropDuplicates(["request_id"])) as deduped_df:
            new_df = deduped_df.join(
                table.read_for(deduped_df), "request_id", "left_anti"
            )
            table.append(new_df.sortWithinPartitions("request_id"), label)

    runner.run(Sink(DECISIONS.name, requests, score_batch))
    return table.read()


def upsert_scores(runner: StreamRunner, uploads: DataFrame) -> DataFrame:
    """Upsert the latest valid score for each loan and return the staging table.

    Uploads are compared with the stored run number and timestamp, so a late-arriving score
    never overwrites one from a newer run.
    """
    warehouse = runner.warehouse
    table = warehouse.table(SCORES)
    version = "struct(run_no, scored_at, pd_score)"

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        warehouse.quarantine(
            UNUSABLE_SCORES, batch_df.filter(f"NOT {risk.IS_VALID_UPLOAD}"), label
        )
        valid_df = batch_df.filter(risk.IS_VALID_UPLOAD)
        with cached(
            valid_df.groupBy("loan_id").agg(*named_columns(offered=f"max({version})"))
        ) as latest_df:
            staged_df = table.read_for(latest_df)
            joined_df = latest_df.join(
                staged_df.select("loan_id", *named_columns(staged=version)),
                "loan_id",
                "left",
            )
            updates_df = joined_df.filter("staged IS NULL OR offered > staged")
            table.upsert(updates_df.select("loan_id", "offered.*"), label)

    runner.run(Sink("score_uploads", uploads, upsert_batch))
    return table.read()
