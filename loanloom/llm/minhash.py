"""Find similar shingle sets with MinHash LSH and exact verification, without enumerating all pairs.

Sets whose signatures match on a whole band share a bucket. Each bucket is assigned a *pivot*, and
buckets with the same pivot form a *candidate group*. Comparing each member with its pivot verifies a
group of near-duplicates in linear time, whatever its size. Members that do not match the pivot are
then compared with the rest of their group in bounded-size tiles, so no candidate edge is missed.
(Broder, "On the Resemblance and Containment of Documents", 1997.)
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.functions.sql_text import literal, named_columns
from loanloom.llm.batches import (
    find_run_boundaries,
    map_batches,
    generate_hash_multipliers,
    rebatch_by_key,
)
from loanloom.llm.components import STAR_SCHEMA, build_star_edges
from loanloom.llm.corpus import checkpoint
from loanloom.operators.id_filter import IdFilter
from loanloom.operators.skew import HotKeys

# A tile holds two blocks of about this many members.
BLOCK_MEMBERS = 500
SHINGLES_PER_BATCH = 4096
# Limit the bands per shuffle, since a small set's bucket rows take more space than its text.
BANDS_PER_BATCH = 6


@dataclass(frozen=True)
class LshBanding:
    """The hash functions of a MinHash signature, with one row of multipliers per band."""

    multipliers: np.ndarray

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int) -> LshBanding:
        """Return the most selective banding that achieves ``recall`` for pairs at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        for n_rows in range(max_hashes, 0, -1):
            miss_probability = 1 - threshold**n_rows
            if miss_probability ** (max_hashes // n_rows) <= 1 - recall:
                n_bands = (
                    math.ceil(math.log(1 - recall, miss_probability))
                    if miss_probability
                    else 1
                )
                return cls(
                    generate_hash_multipliers(n_bands * n_rows, seed=2).reshape(
                        n_bands, n_rows
                    )
                )
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def collision_chance(self, similarity: float) -> float:
        n_bands, n_rows = self.multipliers.shape
        return 1 - (1 - similarity**n_rows) ** n_bands

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one bucket id per band for a non-empty array of shingle hashes."""
        values = shingles.view(np.uint64)
        multipliers = self.multipliers[:, :, None]
        signature = (multipliers * values[:SHINGLES_PER_BATCH]).min(axis=2)
        for start in range(SHINGLES_PER_BATCH, len(values), SHINGLES_PER_BATCH):
            batch_hashes = multipliers * values[start : start + SHINGLES_PER_BATCH]
            np.minimum(signature, batch_hashes.min(axis=2), out=signature)
        return signature.sum(axis=1).view(np.int64)


def find_candidate_groups(signed: DataFrame, banding: LshBanding) -> DataFrame:
    """Return ``pivot`` and ``member`` for colliding sets, given each ``member``'s ``buckets``.

    A bucket's pivot is the member whose shared buckets have the largest total size. This tends to
    select the original among its variants, consistently across bands. A member may have many rows.
    """
    entries = _find_bucket_collisions(signed, banding)
    shared_buckets = checkpoint(
        entries.groupBy("bucket").agg(*named_columns(n="count(*)")).filter("n > 1")
    )
    hot_keys = HotKeys.find(entries, "bucket")
    collisions = checkpoint(
        hot_keys.join(entries, shared_buckets, spread_by=["member"]).selectExpr(
            "bucket", "member", "sum(n) OVER (PARTITION BY member) AS company"
        )
    )
    pivots = collisions.groupBy("bucket").agg(
        *named_columns(pivot="max(struct(company, member)).member")
    )
    with_pivot = hot_keys.join(collisions, pivots, spread_by=["member"])
    return checkpoint(with_pivot.select("pivot", "member").distinct())


def _find_bucket_collisions(signed: DataFrame, banding: LshBanding) -> DataFrame:
    """Return distinct ``member`` and ``bucket`` rows for shared buckets, with possible false positives."""
    batch_starts = range(1, len(banding.multipliers) + 1, BANDS_PER_BATCH)
    shared_bucket_dfs = [
        checkpoint(
            signed.selectExpr("member", f"explode({bands_expr}) AS bucket")
            .groupBy("bucket")
            .agg(*named_columns(is_mixed="min(member) < max(member)"))
            .filter("is_mixed")
        )
        for bands_expr in (
            f"slice(buckets, {start}, {BANDS_PER_BATCH})" for start in batch_starts
        )
    ]
    bucket_filter = IdFilter(reduce(DataFrame.union, shared_bucket_dfs), "bucket")
    entries = signed.selectExpr("member", "explode(buckets) AS bucket")
    return checkpoint(bucket_filter.candidates(entries).distinct())


def verify_candidate_pairs(
    members: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return edges with the same connectivity as all within-group pairs with Jaccard >= threshold.

    ``members`` comes from ``find_candidate_groups``, and ``shingle_sets`` has each ``member``'s
    distinct ``shingles``.
    """
    hot_keys = HotKeys.find(members, "pivot")
    pivot_shingles = shingle_sets.selectExpr("member AS pivot", "shingles AS of_pivot")
    jaccard_expr = "n_common / (size(shingles) + size(of_pivot) - n_common)"
    non_pivot_members = members.filter("member != pivot").join(shingle_sets, "member")
    candidates = checkpoint(
        hot_keys.join(non_pivot_members, pivot_shingles, spread_by=["member"])
        .selectExpr("*", "size(array_intersect(shingles, of_pivot)) AS n_common")
        .select(
            "pivot",
            "member",
            *named_columns(is_settled=f"{jaccard_expr} >= {literal(threshold)}"),
        )
    )
    pivot_edges = candidates.filter("is_settled").select("member", "pivot")
    tiles = _assign_tiles(
        _prune_candidates(candidates, shingle_sets, threshold, hot_keys), hot_keys
    )
    return checkpoint(
        pivot_edges.union(
            _find_edges_in_tiles(tiles, shingle_sets, threshold).select("node", "root")
        )
    )


def _prune_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, threshold: float, hot_keys: HotKeys
) -> DataFrame:
    """Drop members of large groups that have too many unshared shingles to reach the threshold.

    Such groups arise when many otherwise different sets contain the same passage.
    """
    group_sizes = candidates.groupBy("pivot").agg(
        *named_columns(n="count(*)", n_open="count_if(NOT is_settled)")
    )
    large_groups = checkpoint(
        group_sizes.filter(f"n > {BLOCK_MEMBERS} AND n_open > 0").select("pivot")
    )
    if large_groups.isEmpty():
        return candidates
    large_group_flags = large_groups.selectExpr("*", "true AS is_packed")
    flagged = hot_keys.join(candidates, large_group_flags, "left", spread_by=["member"])
    prunable_members = (
        shingle_sets.join(flagged.filter("is_packed"), "member", "left_semi")
        .selectExpr("member", "size(shingles) AS size", "explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(*named_columns(n="count(*)", member="min(member)", size="min(size)"))
        .filter("n = 1")
        .groupBy("member", "size")
        .agg(*named_columns(n_own="count(*)"))
        .filter(f"(size - n_own) / size < {literal(threshold)}")
        .selectExpr("member", "true AS is_packed")
    )
    return checkpoint(
        flagged.join(prunable_members, ["member", "is_packed"], "left_anti").drop(
            "is_packed"
        )
    )


def _assign_tiles(candidates: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return ``tile`` and ``member`` assignments for pairwise comparison.

    Each member that did not match its pivot shares a tile with every other candidate in its group.
    """
    block_counts = (
        candidates.groupBy("pivot")
        .agg(
            *named_columns(
                n="count(*)",
                n_open=f"ceil(count_if(NOT is_settled) / {BLOCK_MEMBERS})",
                n_settled=f"ceil(count_if(is_settled) / {BLOCK_MEMBERS})",
            )
        )
        .filter("n > 1 AND n_open > 0")
    )
    hash_expr = "xxhash64(member)"
    return (
        hot_keys.join(candidates, block_counts, spread_by=["member"])
        .select(
            "pivot",
            "member",
            *named_columns(
                own=f"if(is_settled, n_open + pmod({hash_expr}, n_settled), pmod({hash_expr}, n_open))"
            ),
            *named_columns(
                other="explode(sequence(0, n_open - 1 + if(is_settled, 0, n_settled)))"
            ),
        )
        .select(
            "member",
            *named_columns(
                tile="xxhash64(pivot, least(own, other), greatest(own, other))"
            ),
        )
    )


def _find_edges_in_tiles(
    tiles: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    def compare_members(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for table in rebatch_by_key(batches, "tile"):
            members = table["member"].to_numpy()
            shingles = table["shingles"].combine_chunks()
            values = shingles.values.to_numpy()
            offsets = shingles.offsets.to_numpy()
            bounds = find_run_boundaries(table["tile"].to_numpy())
            for start, end in zip(bounds, bounds[1:]):
                tile_shingles = values[offsets[start] : offsets[end]]
                left, right = _find_similar_pairs(
                    tile_shingles, np.diff(offsets[start : end + 1]), threshold
                )
                yield members[start + left], members[start + right]

    tiled_sets = (
        tiles.join(shingle_sets, "member")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return map_batches(
        tiled_sets,
        lambda batches: build_star_edges(compare_members(batches)),
        STAR_SCHEMA,
    )


def _find_similar_pairs(
    shingles: np.ndarray, sizes: np.ndarray, threshold: float
) -> tuple:
    """Return index pairs of the concatenated sets with exact Jaccard similarity >= threshold."""
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]]
    n_columns = int((counts > 1).sum())
    intersections = np.zeros((len(sizes), len(sizes)))
    for start in range(0, n_columns, SHINGLES_PER_BATCH):
        incidence_matrix = np.zeros(
            (len(sizes), min(n_columns - start, SHINGLES_PER_BATCH)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + SHINGLES_PER_BATCH)
        incidence_matrix[rows[in_batch], columns[in_batch] - start] = 1
        intersections += incidence_matrix @ incidence_matrix.T
    left, right = np.nonzero(
        intersections / (sizes[:, None] + sizes - intersections) >= threshold
    )
    return left[left < right], right[left < right]
