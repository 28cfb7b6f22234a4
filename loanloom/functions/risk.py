"""Credit-risk constants and SQL expressions shared across jobs."""

from __future__ import annotations

from loanloom.functions.sql_text import literal

# Fraction of the exposure lost when a loan defaults, unless a model overrides it.
LOSS_GIVEN_DEFAULT = 0.45
# A score at or above this predicts a default.
THRESHOLD = 0.5
N_BANDS = 10

IS_PROBABILITY = "pd_score BETWEEN 0 AND 1"
IS_VALID_UPLOAD = f"coalesce(loan_id IS NOT NULL AND {IS_PROBABILITY}, false)"


def defaulted(status: str) -> str:
    """Return 1 for a default and 0 otherwise, including for a null status."""
    return f"int({status} <=> 1)"


def flagged(threshold: float = THRESHOLD, score: str = "pd_score") -> str:
    """Check whether the score predicts a default."""
    return f"({score} >= {literal(float(threshold))})"


def score_band(score: str = "pd_score") -> str:
    """Bin a probability into zero-based, equal-width bands; 1 falls in the highest band."""
    return f"if({score} >= 1, {N_BANDS - 1}, int(floor({score} * {N_BANDS})))"


def expected_loss(
    probability: str, exposure: str, lgd: float = LOSS_GIVEN_DEFAULT
) -> str:
    """Compute probability of default x loss given default x exposure, in floating point."""
    return f"({probability} * {literal(float(lgd))} * double({exposure}))"


def logistic(log_odds: str) -> str:
    """Convert log-odds to a probability, saturating at exactly 0 or 1 for extreme values."""
    return f"(1D / (1D + exp(-({log_odds}))))"


def smoothed_share(count: str, group: str) -> str:
    """Compute a bin's share of its group, with additive smoothing of 0.5 so it is never 0."""
    return f"(({count} + 0.5D) / sum({count} + 0.5D) OVER (PARTITION BY {group}))"


def divergence_term(share: str, base_share: str) -> str:
    """Compute one bin's contribution to a population stability index or information value."""
    return f"(({share} - {base_share}) * ln({share} / {base_share}))"
