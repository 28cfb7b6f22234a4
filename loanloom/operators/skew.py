"""Joins that keep partitions balanced when join keys are skewed.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
shuffle and nothing downstream relies on its partitioning. Lookups here are often aggregates, so
hot keys are salted explicitly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql_text import array_of, identifier, named_columns
from loanloom.operators import sizing

SAMPLE_SHARE = 0.01
# Keys with fewer rows are indistinguishable from sampling noise and too small to slow a task.
HOT_KEY_ROWS = 1000
SALTS_PER_PARTITION = 4
# With a few numeric columns per row, this keeps the broadcast hash table under 100 MB.
MAX_BROADCAST_ROWS = 500_000


@dataclass(frozen=True)
class HotKeys:
    """Values of the ``keys`` columns that are each frequent enough to overload a shuffle partition.

    ``salts`` maps each hot key's hash to its number of salt buckets. There are always fewer hot
    keys than partitions. They only affect row distribution, never the result of a join.
    ``n_rows`` is the estimated row count across all keys, or 0 for small inputs.
    """

    keys: Sequence[str]
    salts: Mapping[int, int] = field(default_factory=dict)
    n_rows: float = field(default=0, compare=False)

    @classmethod
    def find(cls, df: DataFrame, *keys: str) -> HotKeys:
        """Detect hot keys from a sample of the rows."""
        return cls.find_each(df, keys)[0]

    @classmethod
    def find_each(cls, df: DataFrame, *key_sets: Sequence[str]) -> list[HotKeys]:
        """Detect hot keys for several sets of key columns from a single sample."""
        n_partitions = sizing.get_shuffle_partitions(df.sparkSession)
        # Every row shares the constant key, so the largest count estimates the total row count.
        hashes = array_of([*map(_hash_keys, key_sets), "0L"])
        key_counts_df = (
            df.sample(fraction=SAMPLE_SHARE, seed=0)
            .selectExpr(f"posexplode({hashes}) AS (key_set, key_hash)")
            .groupBy("key_set", "key_hash")
            .agg(*named_columns(n_rows=f"count(*) / {SAMPLE_SHARE}D"))
            .filter(f"n_rows >= {HOT_KEY_ROWS}")
            .orderBy(F.desc("n_rows"))
        )
        top_keys = key_counts_df.take(1 + n_partitions * len(key_sets))
        total_rows = top_keys[0].n_rows if top_keys else 0
        if (
            required_partitions := sizing.estimate_partitions(
                df.sparkSession, total_rows
            )
            or 0
        ) > n_partitions:
            is_truncated = len(top_keys) > n_partitions * len(key_sets)
            if is_truncated and top_keys[-1].n_rows > total_rows / required_partitions:
                top_keys = key_counts_df.take(1 + required_partitions * len(key_sets))
            n_partitions = required_partitions
        salts: list[dict[int, int]] = [{} for _ in key_sets]
        for key_set, key_hash, n_rows in top_keys:
            load_factor = n_partitions * n_rows / total_rows
            if key_set < len(key_sets) and load_factor > 1:
                salts[key_set][key_hash] = SALTS_PER_PARTITION * 2 ** math.ceil(
                    math.log2(load_factor)
                )
        return [
            cls(keys, key_salts, total_rows) for keys, key_salts in zip(key_sets, salts)
        ]

    def __or__(self, other: HotKeys) -> HotKeys:
        """Return the union of two tables' hot keys."""
        salts = Counter(self.salts) | Counter(other.salts)
        return HotKeys(self.keys, salts, self.n_rows + other.n_rows)

    @property
    def is_hot(self) -> str:
        """A SQL predicate that is true for rows with a hot key; never null."""
        return self._is_among(self.salts) if self.salts else "false"

    @property
    def n_salts(self) -> str:
        """SQL for a key's salt bucket count. Counts are powers of two, so the CASE has few branches."""
        cases = (
            f"WHEN {self._is_among(key for key in self.salts if self.salts[key] == n)} THEN {n}"
            for n in sorted(set(self.salts.values()))
        )
        return f"(CASE {' '.join(cases)} ELSE 1 END)" if self.salts else "1"

    def _is_among(self, hashes: Iterable[int]) -> str:
        return f"({_hash_keys(self.keys)} IN ({', '.join(f'{value}L' for value in hashes)}))"

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        nulls_match: bool = False,
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Run a salted inner, left, semi or anti join against a lookup with few rows per key.

        ``spread_by`` names columns that vary within a key and are hashed to derive the salt.
        Without it, salts are assigned round-robin, which spreads even exact duplicates. Each task
        then sorts the hot rows by content hash first, so that retries assign the same salts
        regardless of input order.
        The join keys must have the same types on both sides, since their hashes are compared.
        """
        join_keys = list(self.keys)
        if self.salts:
            if spread_by:
                salt_source = _hash_keys(spread_by)
            else:
                salt_source = "monotonically_increasing_id()"
                row_hash = f"if({self.is_hot}, {_hash_keys(map(identifier, df.columns))}, NULL)"
                df = df.sortWithinPartitions(F.expr(row_hash))
            df = df.select(
                "*", *named_columns(_salt=f"int(pmod({salt_source}, {self.n_salts}))")
            )
            lookup = lookup.select(
                "*", *named_columns(_salt=f"explode(sequence(0, {self.n_salts} - 1))")
            )
            join_keys.append("_salt")
        return _join_on_keys(df, lookup, join_keys, how, nulls_match).drop("_salt")

    def join_many(
        self, df: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Like ``join``, for inputs too large and wide to sort within their input partitions.

        Hot keys use a broadcast join against their few lookup rows to avoid a shuffle. The
        remaining rows are joined with a partition count based on the row count.
        """
        non_hot_dfs = (
            sizing.repartition_if_large(
                side.filter(f"NOT {self.is_hot}"), self.n_rows, *self.keys
            )
            for side in (df, lookup)
        )
        joined_df = _join_on_keys(*non_hot_dfs, self.keys, how, nulls_match=False)
        if not self.salts:
            return joined_df
        hot_dfs = df.filter(self.is_hot), F.broadcast(lookup.filter(self.is_hot))
        return joined_df.union(
            _join_on_keys(*hot_dfs, self.keys, how, nulls_match=False)
        )

    def mark(self, df: DataFrame, lookup: DataFrame, flag_col: str) -> DataFrame:
        """Add ``flag_col``, true if the row's key is in ``lookup``, which must have unique keys."""
        joined_df = self.join(
            df, lookup.selectExpr(*self.keys, f"1 AS {flag_col}"), "left"
        )
        return joined_df.withColumn(flag_col, F.expr(f"{flag_col} IS NOT NULL"))


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    spread_by: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Join per-key aggregates back to the detail rows.

    ``summary_df`` must be materialized and have at most one narrow row per key. It is broadcast
    only if its row count, or the known upper bound ``n_rows``, is small enough. Otherwise the hot
    keys of ``df`` are salted, whether or not they appear in ``summary_df``.
    """
    if (summary_df.count() if n_rows is None else n_rows) <= MAX_BROADCAST_ROWS:
        return _join_on_keys(df, F.broadcast(summary_df), join_keys, how, nulls_match)
    return HotKeys.find(df, *join_keys).join(
        df, summary_df, how, nulls_match, spread_by
    )


def _join_on_keys(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str,
    nulls_match: bool,
) -> DataFrame:
    operator = "<=>" if nulls_match else "="
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_condition = F.expr(
        " AND ".join(f"{key} {operator} {alias}" for key, alias in aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def _hash_keys(keys: Iterable[str]) -> str:
    return f"xxhash64({', '.join(keys)})"
