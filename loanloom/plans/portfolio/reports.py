"""Portfolio risk reports: highest-risk loans, segment aggregates and loss concentration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions import risk
from loanloom.functions.sql_text import sum_amounts, named_columns, total
from loanloom.operators.id_filter import IdFilter
from loanloom.operators.ordered import running_totals
from loanloom.plans.features.repayment import compute_pay_features
from loanloom.plans.warehouse.views import PD_SCORES
from loanloom.schemas import CLIENTS, LOANS, SCORES
from loanloom.sources.storage import materialize
from loanloom.sources.warehouse import Tables

TOP_LOANS = 10
CUBE_DIMENSIONS = ("product_type", "region_rating", "education")


def compute_exposures(
    loans: DataFrame, scores: DataFrame, lgd: float = risk.LOSS_GIVEN_DEFAULT
) -> DataFrame:
    """Add ``pd_score`` and ``el`` to each loan; ``el`` is null if score or principal is missing."""
    scored = loans.join(scores.select("loan_id", "pd_score"), "loan_id", "left")
    return scored.select(
        "*", *named_columns(el=risk.expected_loss("pd_score", "principal", lgd))
    )


def get_top_risk_loans(tables: Tables, k: int = TOP_LOANS) -> DataFrame:
    """Return the score view's ``k`` highest-scoring rows, with their ``risk_rank``.

    The top ``k`` are selected using only loans and scores. Their ids are then pushed down as
    filters to the payment and client scans, so features are computed only for those loans.
    """
    scored = tables.read(LOANS).join(tables.read(SCORES), "loan_id", "left")
    ranked = scored.orderBy(F.desc_nulls_last("pd_score"), "loan_id")
    top_loans = ranked.select("loan_id", "client_id").take(k)
    loan_ids = [row.loan_id for row in top_loans]
    clients = tables.read(CLIENTS).filter(
        F.col("client_id").isin([row.client_id for row in top_loans])
    )
    top_scores = PD_SCORES.over(tables, clients=clients).filter(
        F.col("loan_id").isin(loan_ids)
    )
    rank = F.array_position(F.lit(loan_ids).cast("array<bigint>"), F.col("loan_id"))
    return top_scores.select(rank.cast("int").alias("risk_rank"), "*")


def cube(
    exposures: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Aggregate by every subset of the dimensions; ``level`` has a bit set per rolled-up dimension.

    Loans are pre-aggregated at the finest grain, so the cube only expands the aggregated rows.
    """
    is_unscored = "pd_score IS NULL"
    is_defaulted = "status_default = 1"
    count_aggs = {
        "n_loans": "count(*)",
        "n_defaults": f"count_if({is_defaulted})",
        "n_unscored": f"count_if({is_unscored})",
    }
    amount_aggs = {
        "exposure": sum_amounts("principal"),
        "unscored_exposure": sum_amounts("principal", is_unscored),
        "defaulted_exposure": sum_amounts("principal", is_defaulted),
    }
    cube_aggs = {name: total(name) for name in count_aggs} | {
        n: sum_amounts(n) for n in amount_aggs
    }
    return (
        exposures.groupBy(*dimensions)
        .agg(*named_columns(**count_aggs, **amount_aggs, el=total("el")))
        .cube(*dimensions)
        .agg(
            *named_columns(
                level="int(grouping_id())", **cube_aggs, expected_loss=total("el")
            )
        )
        .select("level", *dimensions, *cube_aggs, "expected_loss")
    )


def compute_loss_concentration(exposures: DataFrame) -> DataFrame:
    """Rank loans with positive expected loss, largest first, with cumulative loan and loss shares."""
    losses = exposures.filter("el > 0").select("loan_id", "el")
    return running_totals(
        losses, ["-el", "loan_id"], {"rank": "1", "loss": "el"}
    ).select(
        "loan_id",
        "el",
        *named_columns(
            loss_rank="rank_running",
            loan_share="rank_running / rank_total",
            loss_share="loss_running / loss_total",
        ),
    )


def aggregate_by_client(exposures: DataFrame) -> DataFrame:
    """Aggregate loan counts, exposure and expected loss by client.

    ``cross_default_exposure`` is the principal of the performing loans of a client who has
    defaulted on another loan. Loan-level scores do not capture that risk.
    """
    performing_exposure = sum_amounts("principal", "NOT status_default <=> 1")
    return exposures.groupBy("client_id").agg(
        *named_columns(
            n_loans="count(*)",
            n_defaults="count_if(status_default = 1)",
            exposure=sum_amounts("principal"),
            highest_pd="max(pd_score)",
            expected_loss=total("el"),
            cross_default_exposure=f"if(any(status_default = 1), {performing_exposure}, 0)",
        )
    )


def build_watchlist(
    exposures: DataFrame, payments: DataFrame, k: int = TOP_LOANS
) -> DataFrame:
    """Return the top ``k`` performing loans by expected loss per product and region rating.

    Spark also applies the ``row_number`` filter before the shuffle, so each task emits at most
    ``k`` rows per segment and a dominant product does not create a skewed partition.
    """
    rank = "row_number() OVER (PARTITION BY product_type, region_rating ORDER BY el DESC, loan_id)"
    watchlist = materialize(
        exposures.filter("NOT status_default <=> 1 AND el IS NOT NULL")
        .select(
            "loan_id",
            "product_type",
            "region_rating",
            *named_columns(watch_rank=rank),
            "pd_score",
            "principal",
            "el",
        )
        .filter(f"watch_rank <= {k}")
    )
    pay_features = compute_pay_features(
        IdFilter(watchlist, "loan_id").candidates(payments)
    )
    return watchlist.join(
        pay_features.select("loan_id", "max_dpd", "cnt_missed"), "loan_id", "left"
    )
