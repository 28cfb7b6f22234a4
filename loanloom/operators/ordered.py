"""Running totals and lag values over groups of any size.

A window function processes a whole group in one task, which does not scale to a global ranking
or a hot key such as a pooled account. This module range-partitions the rows into similarly sized
slices, so a group may span several. Windows run within each slice, and a small boundary table
carries over the state of the preceding slices. Only a slice's first and last group can cross a
boundary, so that table has at most two rows per slice and is safe to broadcast.

For groups known to be small, ``sliced=False`` computes the same columns with plain windows.
``apply_by_group_size`` picks the strategy for each group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql_text import named_columns
from loanloom.operators import sizing, skew
from loanloom.sources.storage import materialize

_RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def apply_by_group_size(
    df: DataFrame, group_col: str, transform: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """Apply ``transform(df, sliced)`` to small and large groups separately and union the results.

    Small groups are shuffled once, with a partition count based on the row count, and all
    per-group aggregations and windows in ``transform`` reuse that partitioning. Only large
    groups incur the cost of range partitioning.
    """
    hot_keys = skew.HotKeys.find(df, group_col)
    small_df = df.filter(f"NOT {hot_keys.is_hot}")
    n_partitions = sizing.estimate_partitions(df.sparkSession, hot_keys.n_rows)
    shuffled_df = (
        small_df.repartition(n_partitions, group_col)
        if n_partitions
        else small_df.repartition(group_col)
    )
    small_result_df = transform(shuffled_df, False)
    if not hot_keys.salts:
        return small_result_df
    return small_result_df.unionByName(transform(df.filter(hot_keys.is_hot), True))


def running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    amounts: Mapping[str, str],
    group_cols: Sequence[str] = (),
    sliced: bool = True,
    n_rows: int = 0,
) -> DataFrame:
    """Add ``<name>_running`` (including the current row) and ``<name>_total`` for each amount.

    ``order_by`` lists ascending sort expressions that uniquely order the rows of a group. Amounts
    must not be null; the amount ``1`` yields each row's rank and its group's size. Pass ``n_rows``
    to bound the partition size; otherwise Spark chooses the partition count.
    """
    scan = _WindowScan(order_by, group_cols, n_rows)
    for name, amount in amounts.items():
        running_col = f"{name}_running"
        total_col = f"{name}_total"
        scan.local[running_col] = (
            f"sum({amount}) OVER ({scan.within_slice} {_RUNNING_FRAME})"
        )
        scan.local[total_col] = (
            f"sum({amount}) OVER ({scan.within_slice} {UNBOUNDED_FRAME})"
        )
        scan.summary[f"_sum_{name}"] = f"sum({amount})"
        scan.carried[f"_before_{name}"] = (
            f"sum(_sum_{name}) OVER ({scan.by_slice} {_PRECEDING_FRAME})"
        )
        scan.carried[f"_all_{name}"] = (
            f"sum(_sum_{name}) OVER ({scan.by_slice} {UNBOUNDED_FRAME})"
        )
        scan.final[running_col] = (
            f"coalesce(_before_{name} + {running_col}, {running_col})"
        )
        scan.final[total_col] = f"coalesce(_all_{name}, {total_col})"
    return scan.over_slices(df) if sliced else scan.over_whole_groups(df)


def with_previous(
    df: DataFrame,
    order_by: Sequence[str],
    column: str,
    group_cols: Sequence[str] = (),
    sliced: bool = True,
) -> DataFrame:
    """Add ``previous_<column>``: the previous row's value in the group, or null for the first row."""
    scan = _WindowScan(order_by, group_cols)
    scan.local["_previous"] = f"lag(struct({column})) OVER ({scan.within_slice})"
    scan.summary["_last"] = f"max_by(struct({column}), struct({', '.join(order_by)}))"
    scan.carried["_carried"] = f"lag(_last) OVER ({scan.by_slice})"
    scan.final[f"previous_{column}"] = f"coalesce(_previous, _carried).{column}"
    return scan.over_slices(df) if sliced else scan.over_whole_groups(df)


@dataclass
class _WindowScan:
    """A window computation defined by four sets of named expressions.

    ``local`` windows run over a group's rows in one slice, and ``summary`` aggregates those rows.
    ``carried`` windows run over a group's summaries. ``final`` combines local and carried values.
    """

    order: Sequence[str]
    groups: Sequence[str]
    n_rows: int = 0
    local: dict[str, str] = field(default_factory=dict)
    summary: dict[str, str] = field(default_factory=dict)
    carried: dict[str, str] = field(default_factory=dict)
    final: dict[str, str] = field(default_factory=dict)

    @property
    def within_slice(self) -> str:
        """The window spec over a group's rows in one slice."""
        partition_keys = ", ".join([*self.groups, "_slice"])
        return f"PARTITION BY {partition_keys} ORDER BY {', '.join(self.order)}"

    @property
    def by_slice(self) -> str:
        """The window spec over a group's summary rows (at most one per slice)."""
        return f"PARTITION BY {', '.join(self.groups) or '_slice >= 0'} ORDER BY _slice"

    def over_whole_groups(self, df: DataFrame) -> DataFrame:
        return self._uncut(df.selectExpr("*", "0 AS _slice"), df.columns)

    def over_slices(self, df: DataFrame) -> DataFrame:
        """Evaluate the windows over range partitions.

        Range boundaries come from a sample, so the partitioned rows are checkpointed before two
        plans depend on them. Sorting first ensures that a slice's total and its running total sum
        floating-point values in the same order.
        """
        keys = [F.expr(key) for key in (*self.groups, *self.order)]
        n_partitions = sizing.estimate_partitions(df.sparkSession, self.n_rows)
        shuffled_df = (
            df.repartitionByRange(n_partitions, *keys)
            if n_partitions
            else df.repartitionByRange(*keys)
        )
        sorted_df = shuffled_df.sortWithinPartitions(*keys)
        sliced_df = materialize(
            sorted_df.selectExpr("*", "spark_partition_id() AS _slice")
        )
        n_slices = sliced_df.rdd.getNumPartitions()
        if n_slices <= 1:
            return self._uncut(sliced_df, df.columns)

        join_keys = [*self.groups, "_slice"]
        boundary_df = (
            sliced_df.groupBy(*join_keys)
            .agg(*named_columns(**self.summary))
            .select(
                *named_columns(
                    **{f"_edge{key}": key for key in join_keys}, **self.carried
                ),
                *named_columns(
                    _is_cut=f"count(*) OVER ({self.by_slice} {UNBOUNDED_FRAME}) > 1"
                ),
            )
            .filter("_is_cut")
        )
        join_condition = F.expr(
            " AND ".join(f"{key} <=> _edge{key}" for key in join_keys)
        )
        return (
            sliced_df.repartitionById(n_slices, "_slice")
            .select("*", *named_columns(**self.local))
            .join(F.broadcast(boundary_df), join_condition, "left")
            .select(*df.columns, *named_columns(**self.final))
        )

    def _uncut(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        windowed_df = df.select(
            "*", *named_columns(**self.local, **dict.fromkeys(self.carried, "NULL"))
        )
        return windowed_df.select(*columns, *named_columns(**self.final))
