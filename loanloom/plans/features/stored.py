"""Incremental maintenance of the repayment feature table, so a run aggregates only new payments.

Each commit is labelled with the payments version it has processed. Readers merge in any payments
appended since then, so they get current features regardless of when the table was last refreshed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from loanloom.plans.features import repayment
from loanloom.plans.features.repayment import FEATURE_TABLE
from loanloom.schemas import PAYMENTS
from loanloom.sources.tables import APPEND
from loanloom.sources.warehouse import Warehouse

_COMMIT_LABEL_TEMPLATE = "payments-{}"


def refresh_features(warehouse: Warehouse) -> None:
    """Update the feature table to the latest committed payments version. Idempotent."""
    payments = warehouse.table(PAYMENTS)
    features = warehouse.table(FEATURE_TABLE)
    features_version = features.version
    payments_version = payments.version
    label = _COMMIT_LABEL_TEMPLATE.format(payments_version)
    if (
        processed_version := _counted(warehouse, features_version, payments_version)
    ) is None:
        features.replace(
            repayment.compute_mergeable_features(payments.read(payments_version)), label
        )
    else:
        repayment.refresh_feature_table(
            features,
            payments.appended_between(processed_version, payments_version),
            label,
        )


def current_features(warehouse: Warehouse) -> DataFrame | None:
    """Return the stored features merged with newer payments, or None without a usable table."""
    if not warehouse.has_table(FEATURE_TABLE):
        return None
    payments = warehouse.table(PAYMENTS)
    features = warehouse.table(FEATURE_TABLE)
    # Read the features version first so a concurrent refresh cannot put it ahead of the payments.
    features_version = features.version
    payments_version = payments.version
    if (
        processed_version := _counted(warehouse, features_version, payments_version)
    ) is None:
        return None
    totals = features.read(features_version)
    if processed_version < payments_version:
        new_totals = repayment.compute_mergeable_features(
            payments.appended_between(processed_version, payments_version)
        )
        totals = repayment.merge_features(totals.unionByName(new_totals))
    return totals.drop("dpd_total")


def _counted(
    warehouse: Warehouse, features_version: int, payments_version: int
) -> int | None:
    """Return the last processed payments version, or None if unknown or not append-only since."""
    label = warehouse.table(FEATURE_TABLE).ledger.entries()[features_version].label
    if not (label_match := re.match(_COMMIT_LABEL_TEMPLATE.format("([0-9]+)"), label)):
        return None
    processed_version = int(label_match[1])
    later_commits = warehouse.table(PAYMENTS).ledger.entries()[
        processed_version + 1 : payments_version + 1
    ]
    return (
        processed_version
        if all(commit.action == APPEND for commit in later_commits)
        else None
    )
