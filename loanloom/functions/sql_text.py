"""Helpers for building expressions as SQL strings.

Spark parses a whole expression in one call, whereas each ``Column`` operator makes a separate
JVM call. The same SQL can also be reused in a catalog view.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.schemas import MONEY_TOTAL


def literal(value: str | float | int | None) -> str:
    """Format a value as a SQL literal. ``$`` is escaped since Spark would expand ``${name}``."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value)


def identifier(name: str) -> str:
    """Quote a column name with backticks, for names that come from data."""
    return "`" + name.replace("`", "``") + "`"


def named_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for ``select`` and ``agg``."""
    return [F.expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()]


def array_of(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def select_by_index(choices: Sequence[str], index_expr: str) -> str:
    """Select the choice at the zero-based index given by ``index_expr``."""
    return choices[0] if len(choices) == 1 else f"{array_of(choices)}[{index_expr}]"


def map_lookup(
    mappings: Sequence[Mapping[str, float | int]], key: str, index_expr: str = "0"
) -> str:
    """Look up ``key``, cast to string, in the mapping at ``index_expr``; null if not found."""
    if not any(mappings):
        return "NULL"
    map_exprs = [
        f"map({', '.join(map(literal, chain(*mapping.items())))})"
        for mapping in mappings
    ]
    return f"try_element_at({select_by_index(map_exprs, index_expr)}, string({key}))"


def explode_records(records: Iterable[Mapping[str, str]]) -> Column:
    """Explode each input row into one row per record; a record maps column names to expressions."""
    structs = (
        "struct(" + ", ".join(f"{sql} AS {name}" for name, sql in record.items()) + ")"
        for record in records
    )
    return F.expr(f"inline({array_of(structs)})")


def create_label_df(
    spark: SparkSession, **columns: Iterable[str | float | int]
) -> DataFrame:
    """Create a DataFrame of row labels, so that reports can include groups with no data."""
    rows = (f"({', '.join(map(literal, row))})" for row in zip(*columns.values()))
    return spark.sql(f"VALUES {', '.join(rows)} AS listed({', '.join(columns)})")


def any_null(columns: Iterable[str]) -> str:
    return "(" + " OR ".join(f"{name} IS NULL" for name in columns) + ")"


def total(value: str, where: str | None = None) -> str:
    """Sum ``value``, returning 0 instead of null when there are no values."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"coalesce(sum({value}){filter_clause}, 0)"


def sum_amounts(amount: str, where: str | None = None) -> str:
    """Sum amounts with ``total``, casting so the type stays fixed across repeated aggregation."""
    return f"CAST({total(amount, where)} AS {MONEY_TOTAL})"
