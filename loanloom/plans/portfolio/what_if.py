"""What-if analysis of expected loss under stress scenarios or alternative scoring runs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanloom.functions import risk
from loanloom.functions.sql_text import (
    explode_records,
    literal,
    sum_amounts,
    named_columns,
    total,
)
from loanloom.operators.skew import join_summary
from loanloom.plans.portfolio.publishing import VIOLATION_COLUMNS, validate_runs
from loanloom.sources.storage import materialize


@dataclass(frozen=True)
class Scenario:
    """A stress scenario: ``odds_factor`` scales default odds; ``lgd`` is the loss given default."""

    name: str
    odds_factor: float
    lgd: float


SCENARIOS = (
    Scenario("base", 1.0, risk.LOSS_GIVEN_DEFAULT),
    Scenario("adverse", 1.5, 0.55),
    Scenario("severe", 2.5, 0.65),
)


def run_stress_scenarios(
    exposures: DataFrame, scenarios: Sequence[Scenario] = SCENARIOS
) -> DataFrame:
    """Compute loan count, exposure and expected loss per product and scenario.

    Scaling the odds rather than the score keeps every stressed score between 0 and 1. Loans with a
    missing or out-of-range score add no loss; ``n_unscored`` and ``unscored_exposure`` report them.
    """
    exploded_scenarios = explode_records(
        {
            "scenario": literal(scenario.name),
            "factor": literal(float(scenario.odds_factor)),
            "lgd": literal(float(scenario.lgd)),
        }
        for scenario in scenarios
    )
    valid_score = f"if({risk.IS_PROBABILITY}, pd_score, NULL)"
    return (
        exposures.select(
            "product_type",
            "principal",
            *named_columns(pd_score=valid_score),
            exploded_scenarios,
        )
        .select(
            "*",
            *named_columns(
                stressed="factor * pd_score / (1 + (factor - 1) * pd_score)"
            ),
        )
        .groupBy("product_type", "scenario")
        .agg(
            *named_columns(
                n_loans="count(*)",
                exposure=sum_amounts("principal"),
                n_unscored="count_if(pd_score IS NULL)",
                unscored_exposure=sum_amounts("principal", "pd_score IS NULL"),
                mean_pd="avg(stressed)",
                expected_loss=total("stressed * lgd * double(principal)"),
            )
        )
    )


def compute_publishing_impact(
    exposures: DataFrame, uploads: DataFrame, lgd: float = risk.LOSS_GIVEN_DEFAULT
) -> DataFrame:
    """Compute the impact of publishing each run on its own, relative to the staged scores.

    The publishing rules apply: an invalid run is rejected and changes nothing, and a valid run is
    published as is, even with scores outside [0, 1] (``n_out_of_range``). A loan that the run does
    not score would count as risk-free, which lowers expected loss without any change in risk.
    ``el_dropped`` reports that effect separately.
    """
    validation_results = materialize(validate_runs(uploads))
    valid_uploads = join_summary(
        uploads, validation_results.filter("is_valid"), ["run_no"], "left_semi"
    )
    baseline = exposures.selectExpr(
        f"struct(count(pd_score) AS n_scored, {total('el')} AS el)"
    )
    was_flagged = risk.flagged()
    is_flagged = risk.flagged(score="offered")
    change_aggs = {
        "n_out_of_range": "count_if(offered NOT BETWEEN 0 AND 1)",
        "n_rescored": "count(pd_score)",
        "n_newly_scored": "count_if(pd_score IS NULL)",
        "n_newly_flagged": f"count_if({is_flagged} AND {was_flagged} IS NOT TRUE)",
        "n_cleared": f"count_if({was_flagged} AND NOT {is_flagged})",
    }
    candidate_el = total(risk.expected_loss("offered", "principal", lgd))
    impact_by_run = (
        valid_uploads.selectExpr("run_no", "loan_id", "pd_score AS offered")
        .filter("offered IS NOT NULL")
        .join(exposures, "loan_id")
        .groupBy("run_no")
        .agg(
            *named_columns(
                **change_aggs, el_rescored=total("el"), el_offered=candidate_el
            )
        )
    )
    return (
        validation_results.join(impact_by_run, "run_no", "left")
        .fillna(0)
        .withColumn("now", baseline.scalar())
        .select(
            *("run_no", "is_valid", *VIOLATION_COLUMNS, *change_aggs),
            *named_columns(
                n_dropped="if(is_valid, now.n_scored - n_rescored, 0)",
                el_before="now.el",
                el_dropped="if(n_dropped = 0, 0D, now.el - el_rescored)",
                el_after="if(is_valid, el_offered, now.el)",
            ),
        )
    )
