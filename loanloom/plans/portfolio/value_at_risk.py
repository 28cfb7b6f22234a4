"""Monte Carlo value at risk with correlated defaults, under a one-factor Gaussian model.

Every loan is simulated in every scenario, so the result holds for both concentrated and granular
portfolios. Losses are pre-aggregated within each task, so only one value per task and scenario is
shuffled. (Vasicek, "The Distribution of Loan Portfolio Value", 2002.)
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.functions.sql_text import explode_records, named_columns, total
from loanloom.operators.split import SEED
from loanloom.sources.storage import materialize

CORRELATION = 0.15
CONFIDENCE_LEVELS = (50, 90, 95, 99)
# At this sample size, a quantile's rank has a standard error of at most sqrt(q * (1 - q)) / 100.
N_SCENARIOS = 10_000


def simulate_value_at_risk(
    losses: DataFrame,
    correlation: float = CORRELATION,
    confidence_levels: Sequence[int] = CONFIDENCE_LEVELS,
    n_scenarios: int = N_SCENARIOS,
    seed: int = SEED,
) -> DataFrame:
    """Simulate total loss quantiles for expected-loss view rows with 0 < PD <= 1 and positive EAD.

    The systematic factor takes evenly spaced normal quantiles. Each loan's idiosyncratic shock is
    seeded by its id, so the result does not depend on row order.
    """
    if not 0 <= correlation <= 1:
        raise ValueError(f"the correlation must lie between 0 and 1, not {correlation}")

    def simulate_partition_losses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        inv_cdf = NormalDist().inv_cdf
        systematic_factor = np.array(
            [inv_cdf((k + 0.5) / n_scenarios) for k in range(n_scenarios)]
        )
        systematic_term = math.sqrt(correlation) * systematic_factor
        total_losses = np.zeros(n_scenarios)
        for batch in batches:
            for loan_id, pd, default_loss in zip(*batch.to_pydict().values()):
                shock = np.random.default_rng(
                    [seed, loan_id % 2**64]
                ).standard_normal(n_scenarios)
                threshold = inv_cdf(pd) if pd < 1 else math.inf
                total_losses += default_loss * (
                    systematic_term + math.sqrt(1 - correlation) * shock < threshold
                )
        yield pa.record_batch(
            {"scenario": np.arange(n_scenarios), "lost": total_losses}
        )

    at_risk_loans = losses.filter("pd > 0 AND pd <= 1 AND ead > 0")
    n_partitions = int(losses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    loans = materialize(at_risk_loans.repartition(n_partitions, "loan_id"))
    exact_totals = loans.selectExpr(
        f"struct(count(*) AS n_loans, {total('el')} AS expected_loss)"
    )
    quantile_aggs = {
        f"at_{percent}": f"percentile_disc({percent / 100}) WITHIN GROUP (ORDER BY lost)"
        for percent in confidence_levels
    }
    return (
        loans.selectExpr("loan_id", "pd", "lgd * double(ead) AS at_stake")
        .mapInArrow(simulate_partition_losses, "scenario bigint, lost double")
        .groupBy("scenario")
        .agg(*named_columns(lost="sum(lost)"))
        .agg(*named_columns(**quantile_aggs))
        .select(
            explode_records(
                {"percent": str(p), "loss": f"coalesce(at_{p}, 0D)"}
                for p in confidence_levels
            )
        )
        .withColumn("exact", exact_totals.scalar())
        .select(
            "percent",
            "exact.*",
            *named_columns(
                value_at_risk="loss", unexpected_loss="loss - exact.expected_loss"
            ),
        )
    )
