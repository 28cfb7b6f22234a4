"""Validate primary key, foreign key and length constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from loanloom.functions.sql_text import explode_records, literal, named_columns
from loanloom.operators.id_filter import bitmap_bit_mask, bitmap_word_index
from loanloom.schemas import TableSpec

MAX_ERROR_EXAMPLES = 20


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint; ``examples`` holds (rule, offending id) pairs."""

    def __init__(self, table: str, examples: list[tuple[str, str | None]]):
        self.table, self.examples = table, examples
        details = "; ".join(
            f"{rule} ({offending_id})" for rule, offending_id in examples
        )
        super().__init__(f"rows for {table} refused: {details}")


def find_violations(
    df: DataFrame,
    spec: TableSpec,
    existing: DataFrame | None = None,
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return violations (``rule``, ``offending_id``) from appending ``df`` to ``existing``.

    ``parents`` maps each foreign key column to its parent table. Keys are aggregated or
    deduplicated before the shuffle, so hot keys do not cause skew.
    """
    violations = [
        _to_violation_rows(df, _first_violated_row_rule(spec), spec.key).filter(
            "rule IS NOT NULL"
        ),
        _find_duplicate_keys(df, spec.key, existing),
    ]
    for column, parent in (parents or {}).items():
        parent_keys = parent.selectExpr(f"{spec.parents[column].key} AS {column}")
        orphan_keys = (
            df.select(column).dropna().distinct().join(parent_keys, column, "left_anti")
        )
        violations.append(
            _to_violation_rows(orphan_keys, literal(f"unknown {column}"), column)
        )
    return reduce(DataFrame.unionByName, violations)


def enforce_constraints(
    df: DataFrame,
    spec: TableSpec,
    existing: DataFrame | None = None,
    parents: Mapping[str, DataFrame] | None = None,
    numbered_from: int | None = None,
) -> int | None:
    """Raise ``ConstraintViolation`` on any violation; otherwise return the maximum new key.

    Keys must be integers. ``numbered_from`` is an exclusive lower bound on the new keys that avoids
    a scan for their minimum. If the bound is wrong, the result is the same but takes longer.
    """
    range_predicate = "true"
    if numbered_from is not None:
        range_predicate = f"{spec.key} > {numbered_from}L"
    elif existing is not None:
        n_rows, min_key = df.selectExpr(
            "count(*)", f"coalesce(min({spec.key}), 0)"
        ).first()
        if not n_rows:
            return None
        range_predicate = f"{spec.key} >= {min_key}L"
    is_valid, max_key = _check_constraints(
        df, spec, existing, parents or {}, range_predicate
    )
    if not is_valid:
        violations = find_violations(df, spec, existing, parents).orderBy(
            "rule", "offending_id"
        )
        if examples := violations.take(MAX_ERROR_EXAMPLES):
            raise ConstraintViolation(spec.name, list(map(tuple, examples)))
    return max_key


def assign_surrogate_keys(df: DataFrame, key: str, max_key: int) -> DataFrame:
    """Assign surrogate keys above the existing ``max_key``. Write the result once for stable keys.

    Each task uses its own key range, which leaves gaps but avoids a sort and a second pass.
    Overflow produces null, which ``enforce_constraints`` rejects.
    """
    return df.selectExpr(
        "*", f"try_add({max_key}L, monotonically_increasing_id() + 1) AS {key}"
    )


def _check_constraints(
    df: DataFrame,
    spec: TableSpec,
    existing: DataFrame | None,
    parents: Mapping[str, DataFrame],
    range_predicate: str,
) -> tuple[bool, int | None]:
    """Return whether ``df`` satisfies all constraints and ``range_predicate``, and its maximum key.

    A single aggregation gives an exact result without identifying the offending rows. Ids are
    packed into bitmap words, so sequential ids shuffle one row per 64. New keys contain duplicates
    if their count exceeds the number of set bits, and set comparisons use bitwise operations.
    """
    exploded_ids = explode_records(
        {"name": literal(name), "id": name} for name in (spec.key, *parents)
    )
    is_invalid = (
        f"{_first_violated_row_rule(spec)} IS NOT NULL OR NOT {range_predicate}"
    )
    ids = df.select(exploded_ids, *named_columns(is_new="true", broken=is_invalid))
    if existing is not None:
        # When all new keys exceed the existing ones, predicate pushdown skips every existing file.
        existing_in_range = existing.filter(range_predicate)
        ids = ids.union(
            existing_in_range.selectExpr(literal(spec.key), spec.key, "false", "false")
        )
    for name, parent in parents.items():
        ids = ids.union(
            parent.selectExpr(literal(name), spec.parents[name].key, "false", "false")
        )
    is_primary_key = f"name = {literal(spec.key)}"
    bitmap_words = ids.groupBy(
        "name", *named_columns(word=bitmap_word_index("id"))
    ).agg(
        *named_columns(
            broken="any(broken)",
            n_new="count_if(is_new)",
            new=f"bit_or(if(is_new, {bitmap_bit_mask('id')}, 0))",
            old=f"bit_or(if(is_new, 0, {bitmap_bit_mask('id')}))",
            highest=f"max(if(is_new AND {is_primary_key}, id, NULL))",
        )
    )
    has_duplicates = "n_new > bit_count(new) OR (new & old) != 0"
    has_orphans = "(new & ~old) != 0"
    has_violation = f"broken OR if({is_primary_key}, {has_duplicates}, {has_orphans})"
    return bitmap_words.selectExpr(
        f"count_if({has_violation}) = 0", "max(highest)"
    ).first()


def _first_violated_row_rule(spec: TableSpec) -> str:
    """Build a SQL expression for the name of the first violated row-level rule, or null if none."""
    rules = {f"missing {name}": f"{name} IS NULL" for name in (spec.key, *spec.parents)}
    for name, limit in spec.max_lengths.items():
        rules[f"{name} too long"] = f"length({name}) > {limit}"
    cases = " ".join(
        f"WHEN {condition} THEN {literal(rule)}" for rule, condition in rules.items()
    )
    return f"CASE {cases} END"


def _find_duplicate_keys(
    df: DataFrame, key: str, existing: DataFrame | None
) -> DataFrame:
    keys = df.selectExpr(key, "true AS is_new")
    if existing is not None:
        keys = keys.unionByName(existing.selectExpr(key, "false AS is_new"))
    flagged_keys = keys.groupBy(key).agg(
        *named_columns(repeated=f"count({key}) > 1 AND any(is_new)")
    )
    return _to_violation_rows(
        flagged_keys.filter("repeated"), literal(f"repeated {key}"), key
    )


def _to_violation_rows(df: DataFrame, rule_expr: str, id_column: str) -> DataFrame:
    return df.select(
        *named_columns(rule=rule_expr, offending_id=f"string({id_column})")
    )
