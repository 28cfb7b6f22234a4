"""An exact, deterministic stratified train/test split that avoids sorting."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEST_SHARE = 0.25
SEED = 42

# Each pass extends the hash prefix by up to ten bits, giving at most 1,024 buckets per class.
_SHIFTS = (54, 44, 34, 24, 14, 4, 0)


def stratified_holdout(
    df: DataFrame,
    key_col: str,
    label_col: str,
    test_fraction: float = TEST_SHARE,
    seed: int = SEED,
) -> Column:
    """Return a predicate that selects ``ceil(test_fraction * n)`` rows, stratified by class.

    Rows are hashed on the unique ``key_col``, and the lowest hashes in each class of the 0/1
    ``label_col`` are held out. Cutoffs are found by iteratively refining hash histograms, so only
    counts are shuffled. The predicate applies to any DataFrame that has both columns.
    """
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"the test share must lie between 0 and 1, not {test_fraction}"
        )
    key_hash = f"xxhash64({seed}, {key_col})"
    cutoffs: dict[int, int] = {}
    remaining_quotas: dict[int, int] | None = None
    candidates_df = df
    for shift in _SHIFTS:
        histograms = _histograms(
            candidates_df, label_col, f"shiftright({key_hash}, {shift})"
        )
        if remaining_quotas is None:
            class_sizes = {
                label: sum(counts.values()) for label, counts in histograms.items()
            }
            remaining_quotas = class_quotas(class_sizes, test_fraction)
        boundary_filters = []
        for label, counts in histograms.items():
            bucket, remaining_quotas[label] = _find_boundary_bucket(
                counts, remaining_quotas[label]
            )
            cutoffs[label] = bucket << shift
            if remaining_quotas[label]:
                boundary_filters.append(
                    f"{label_col} = {label} AND shiftright({key_hash}, {shift}) = {bucket}"
                )
        if not boundary_filters:
            break
        candidates_df = df.filter(" OR ".join(boundary_filters))
    test_filters = [
        f"{label_col} = {label} AND {key_hash} < {cutoff}"
        for label, cutoff in sorted(cutoffs.items())
    ]
    return F.expr(" OR ".join(test_filters) or "false")


def class_quotas(
    class_sizes: Mapping[int, int], test_fraction: float
) -> dict[int, int]:
    """Allocate test rows to classes using the largest remainder method."""
    n_rows = sum(class_sizes.values())
    n_test = math.ceil(Fraction(str(test_fraction)) * n_rows)
    quotas = {label: n_test * size // n_rows for label, size in class_sizes.items()}
    by_remainder = sorted(
        class_sizes, key=lambda label: (-(n_test * class_sizes[label] % n_rows), label)
    )
    for label in by_remainder[: n_test - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _histograms(
    df: DataFrame, label_col: str, bucket_expr: str
) -> dict[int, dict[int, int]]:
    histograms = defaultdict(dict)
    for label, bucket, count in (
        df.groupBy(label_col, F.expr(bucket_expr)).count().collect()
    ):
        histograms[label][bucket] = count
    return histograms


def _find_boundary_bucket(counts: Mapping[int, int], quota: int) -> tuple[int, int]:
    """Fill the quota with whole buckets in order; return the next bucket and the remaining quota."""
    for bucket in sorted(counts):
        if counts[bucket] > quota:
            return bucket, quota
        quota -= counts[bucket]
    return max(counts) + 1, quota
