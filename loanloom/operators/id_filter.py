"""Pre-filter a large table by a set of ids to avoid a full scan and a shuffle."""

from __future__ import annotations

from itertools import accumulate, chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql_text import named_columns
from loanloom.sources.storage import materialize

# Caps the bitmap size regardless of the number of ids, so it is safe to broadcast.
# A prime modulus keeps regularly spaced ids from colliding on a few words.
MAX_WORDS = 1_000_003
# Maximum number of id ranges in the pushdown predicate. Ranges are split at the widest gaps.
MAX_RANGES = 8


def bitmap_word_index(id_column: str) -> str:
    """Return SQL for the id's bitmap word index. Each word covers 64 consecutive ids."""
    return f"shiftright({id_column}, 6)"


def bitmap_bit_mask(id_column: str) -> str:
    """Return SQL for a 64-bit mask with only this id's bit set."""
    return f"shiftleft(1L, int({id_column} & 63))"


class IdFilter:
    """A bounded-size bitmap filter over the integers in column ``key`` of ``ids``.

    Like a Bloom filter, it allows false positives (ids that share a bit with a listed id) but no
    false negatives. Use it before an exact join, never in place of one. Id range predicates are
    pushed down to the scan so that Parquet can skip files and pages outside those ranges.
    """

    def __init__(self, ids: DataFrame, key: str):
        word_index = f"pmod({bitmap_word_index(key)}, {MAX_WORDS})"
        words = materialize(
            ids.groupBy(*named_columns(_word=word_index)).agg(
                *named_columns(
                    _bits=f"bit_or({bitmap_bit_mask(key)})",
                    low=f"min({key})",
                    high=f"max({key})",
                )
            )
        )
        self._words = F.broadcast(words.select("_word", "_bits"))
        self._passes = F.expr(
            f"{word_index} = _word AND (_bits & {bitmap_bit_mask(key)}) != 0"
        )
        predicates = (
            f"({key} >= {low}L AND {key} <= {high}L)"
            for low, high in _compute_id_ranges(words)
        )
        self._in_range = " OR ".join(predicates) or "false"

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows with a listed id, plus any false positives."""
        return df.filter(self._in_range).join(self._words, self._passes, "left_semi")

    def rest(self, df: DataFrame) -> DataFrame:
        """Return the exact complement of ``candidates``. None of these rows has a listed id."""
        return df.join(self._words, self._passes & F.expr(self._in_range), "left_anti")


def _compute_id_ranges(words: DataFrame) -> list[tuple[int, int]]:
    """Return up to ``MAX_RANGES`` inclusive ranges that cover all ids.

    Ids within about 1% of each other are bucketed first, so at most 8,200 intervals are collected.
    """
    log_bucket = "sign(low) * floor(64 * log2(abs(double(low)) + 1))"
    non_null_df = words.dropna().coalesce(1)
    bounds_df = non_null_df.groupBy(F.expr(log_bucket)).agg(F.min("low"), F.max("high"))
    intervals = sorted((low, high) for _, low, high in bounds_df.collect())
    if not intervals:
        return []
    running_max = list(accumulate((high for _, high in intervals), max))
    gaps = [
        (max_high, low)
        for max_high, (low, _) in zip(running_max, intervals[1:])
        if low > max_high + 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    endpoints = [intervals[0][0], *chain(*widest_gaps), running_max[-1]]
    return list(zip(endpoints[::2], endpoints[1::2]))
