"""Score drift of external scoring runs, against the staged baseline and between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanloom.functions import risk
from loanloom.functions.sql_text import array_of, named_columns

_BAND_COUNTS = array_of(f"count_if(band = {band})" for band in range(risk.N_BANDS))


def latest_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return the latest valid score per run and loan, breaking timestamp ties by highest score."""
    return (
        uploads_df.filter(risk.IS_VALID_UPLOAD)
        .groupBy("run_no", "loan_id")
        .agg(*named_columns(pd_score="max(struct(scored_at, pd_score)).pd_score"))
    )


def compute_psi(uploads_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Compute each run's population stability index against the staged scores, with per-band terms."""
    baseline_df = _with_score_band(staged_df.filter(risk.IS_PROBABILITY)).agg(
        *named_columns(counts=_BAND_COUNTS)
    )
    shares = (
        risk.smoothed_share(count_col, "run_no") for count_col in ("n_run", "n_staged")
    )
    return (
        _with_score_band(latest_uploads(uploads_df))
        .groupBy("run_no")
        .agg(*named_columns(counts=_BAND_COUNTS))
        .withColumn("baseline", baseline_df.scalar())
        .selectExpr("run_no", "baseline", "posexplode(counts) AS (band, n_run)")
        .select("run_no", "band", "n_run", *named_columns(n_staged="baseline[band]"))
        .select("*", *named_columns(psi_term=risk.divergence_term(*shares)))
        .select("*", *named_columns(psi="sum(psi_term) OVER (PARTITION BY run_no)"))
    )


def compute_band_migration(uploads_df: DataFrame) -> DataFrame:
    """Count loan transitions between score bands for each pair of consecutive runs.

    Each score is emitted for both run pairs it belongs to, so a single aggregation by pair and
    loan replaces a full outer join per pair.
    """
    runs_df = uploads_df.filter(risk.IS_VALID_UPLOAD).selectExpr(
        "sort_array(collect_set(run_no))"
    )
    run_pairs_expr = """stack(2,
        run_no, get(runs, place + 1), band, int(NULL),
        get(runs, place - 1), run_no, int(NULL), band
    ) AS (from_run, to_run, start, finish)"""
    return (
        _with_score_band(latest_uploads(uploads_df))
        .withColumn("runs", runs_df.scalar())
        .select("*", *named_columns(place="int(array_position(runs, run_no)) - 1"))
        .selectExpr("loan_id", run_pairs_expr)
        .filter("from_run IS NOT NULL AND to_run IS NOT NULL")
        .groupBy("from_run", "to_run", "loan_id")
        .agg(*named_columns(from_band="max(start)", to_band="max(finish)"))
        .groupBy("from_run", "to_run", "from_band", "to_band")
        .agg(*named_columns(n_loans="count(*)"))
        .select(
            "*",
            *named_columns(
                share="n_loans / sum(n_loans) OVER (PARTITION BY from_run, from_band)"
            ),
        )
    )


def _with_score_band(scores_df: DataFrame) -> DataFrame:
    return scores_df.select("*", *named_columns(band=risk.score_band()))
