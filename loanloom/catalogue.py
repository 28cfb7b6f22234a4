"""Registry of built-in queries. Each takes a session and a directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loanloom.plans.evaluation import queries as evaluation
from loanloom.plans.features import queries as features
from loanloom.plans.ingest import queries as ingest
from loanloom.plans.modelling import queries as modelling
from loanloom.plans.portfolio import queries as portfolio
from loanloom.plans.warehouse import queries as warehouse
from loanloom.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingest,
        warehouse,
        features,
        modelling,
        evaluation,
        portfolio,
        streaming,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
