import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loanloom.operators import id_filter, skew
from loanloom.operators.constraints import (
    ConstraintViolation,
    enforce_constraints,
    find_violations,
)
from loanloom.operators.id_filter import IdFilter
from loanloom.operators.ordered import (
    apply_by_group_size,
    running_totals,
    with_previous,
)
from loanloom.operators.ranking import roc_auc
from loanloom.operators.skew import HotKeys, join_summary
from loanloom.operators.split import class_quotas, stratified_holdout
from loanloom.schemas import CLIENTS, LOANS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    sorted_column_values,
    create_df,
    physical_plan,
    settings,
)


@pytest.fixture
def lopsided(spread):
    """Return a skewed DataFrame: one group with half the rows, a null group and many small groups."""
    return spread.range(2000).selectExpr(
        "id AS step",
        "CASE WHEN id % 2 = 0 THEN 50 WHEN id % 3 = 0 THEN NULL ELSE id % 101 END AS owner",
        "nullif(id % 7, 3) AS amount",
    )


def largest_partition_share(df):
    partition_sizes = sorted_column_values(
        df.groupBy(F.spark_partition_id()).count(), "count"
    )
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("groups", [["owner"], []])
def test_running_totals_match_window_sum(lopsided, groups):
    window_prefix = f"OVER (PARTITION BY {groups[0] if groups else 'step >= 0'}"
    expected_df = lopsided.selectExpr(
        "*",
        f"sum(step % 5) {window_prefix} ORDER BY step DESC)",
        f"sum(step % 5) {window_prefix})",
    )
    actual_df = running_totals(lopsided, ["-step"], {"fifth": "step % 5"}, groups)
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_with_previous_matches_lag_including_nulls(lopsided):
    expected_df = lopsided.selectExpr(
        "*", "lag(amount) OVER (PARTITION BY owner ORDER BY step)"
    )
    actual_df = with_previous(lopsided, ["step"], "amount", ["owner"])
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_running_totals_distribute_large_group_across_partitions(lopsided):
    large_group_df = lopsided.filter("owner = 50")
    ranked_df = running_totals(large_group_df, ["step"], {"rank": "1"}, ["owner"])
    assert largest_partition_share(ranked_df.filter("rank_running > 0")) < 0.35


def test_float_running_totals_are_monotonic_and_end_at_total(spread):
    df = spread.range(5000).selectExpr("id", "exp(-id / 90) * (1 + sin(id) / 3) AS x")
    rows = running_totals(df.repartition(5), ["id"], {"x": "x"}).orderBy("id").collect()
    running_sums = [row.x_running for row in rows]
    assert running_sums == sorted(running_sums)
    assert running_sums[-1] == rows[0].x_total


def test_running_totals_handle_empty_input(lopsided):
    assert (
        running_totals(lopsided.filter("step < 0"), ["step"], {"n": "1"}).collect()
        == []
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("spread_by", [[], ["step"]])
def test_salted_join_matches_unsalted_join(
    lopsided, monkeypatch, how, nulls_match, spread_by
):
    lookup_df = (
        lopsided.filter("step < 40")
        .selectExpr("owner", "string(owner) AS name")
        .distinct()
    )
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 200)
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
    with settings(lopsided.sparkSession, {"spark.sql.shuffle.partitions": "10"}):
        hot_keys = HotKeys.find(lopsided, "owner")
    assert len(hot_keys.salts) == 2
    join_condition = F.expr(f"a.owner {'<=>' if nulls_match else '='} b.owner")
    expected_df = (
        lopsided.alias("a")
        .join(lookup_df.alias("b"), join_condition, how)
        .select("a.*", "name")
    )
    actual_df = hot_keys.join(lopsided, lookup_df, how, nulls_match, spread_by)
    assert_same_rows(actual_df.collect(), expected_df.collect())


@pytest.mark.parametrize("payload", ["id", "0"], ids=["different rows", "exact copies"])
def test_salting_distributes_hot_key_across_partitions(spread, payload):
    df = spread.range(0, 60_000, 1, 1).selectExpr(
        "1L AS owner", f"{payload} AS payload"
    )
    df = df.checkpoint()
    lookup_df = spread.range(10).groupBy(F.col("id").alias("owner")).count()
    assert largest_partition_share(HotKeys(["owner"]).join(df, lookup_df)) == 1
    assert largest_partition_share(HotKeys.find(df, "owner").join(df, lookup_df)) < 0.6


def test_detects_all_hot_keys_exceeding_partition_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2)
    df = spark.range(30_000).selectExpr("id % 1500 AS wide", "id % 2500 AS wider", "id")
    with settings(spark, {"spark.sql.shuffle.partitions": "3000"}):
        hot_keys_per_column = HotKeys.find_each(df, ["wide"], ["wider"], ["id"])
    assert [len(hot_keys.salts) for hot_keys in hot_keys_per_column] == [1500, 2500, 0]


def test_salting_is_deterministic_when_retry_reorders_rows(spread):
    df = spread.range(0, 60_000, 1, 1).selectExpr(
        "id", "id div 59000 AS owner", "id % 5 AS kind"
    )
    lookup_df = spread.range(2).toDF("owner")
    hot_keys = HotKeys.find(df, "owner")
    assert hot_keys.salts
    first_attempt_df, retry_df = (
        hot_keys.join(
            df.sortWithinPartitions(sort_key).drop("id").checkpoint(), lookup_df
        )
        .groupBy(F.spark_partition_id(), "owner", "kind")
        .count()
        for sort_key in ("id", F.hash("id"))
    )
    assert_same_rows(first_attempt_df.collect(), retry_df.collect())


@pytest.mark.parametrize(("limit", "is_broadcast"), [(102, True), (101, False)])
def test_summary_is_broadcast_only_within_row_limit(
    lopsided, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", limit)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 200)
    summary_df = lopsided.groupBy("owner").agg(F.max("step"))
    joined_df = join_summary(
        lopsided, summary_df.checkpoint(), ["owner"], nulls_match=True
    )
    assert ("Broadcast" in physical_plan(joined_df)) == is_broadcast
    expected_df = lopsided.selectExpr("*", "max(step) OVER (PARTITION BY owner)")
    assert_same_rows(joined_df.collect(), expected_df.collect())


def test_hot_key_missing_from_large_summary_is_distributed_across_partitions(
    spread, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 2)
    df = (
        spread.range(70_000).selectExpr("greatest(id - 60000, 0) AS owner").checkpoint()
    )
    summary_df = spread.range(1, 10).toDF("owner")
    assert (
        largest_partition_share(join_summary(df, summary_df, ["owner"], "left")) < 0.6
    )


def test_id_filter_is_exact_for_sequential_ids(spread):
    ids_df = spread.range(-500, 500, 7)
    candidates_df = IdFilter(ids_df, "id").candidates(spread.range(-1000, 1000))
    assert sorted_column_values(candidates_df, "id") == sorted_column_values(
        ids_df, "id"
    )


def test_id_filter_pushes_down_range_predicates(spread, tmp_path):
    spread.range(-10, 5000).write.parquet(str(tmp_path / "ids"))
    target_ids = [-7, *range(100, 120), *range(4000, 4010), 2**62]
    ids_df = spread.createDataFrame([(key,) for key in target_ids], "id bigint")
    with settings(spread, {"spark.sql.maxMetadataStringLength": "5000"}):
        candidates_df = IdFilter(ids_df, "id").candidates(
            spread.read.parquet(str(tmp_path / "ids"))
        )
        assert (
            "And(GreaterThanOrEqual(id,4000),LessThanOrEqual(id,4009))"
            in physical_plan(candidates_df)
        )
    assert sorted_column_values(candidates_df, "id") == target_ids[:-1]


def test_id_filter_over_capacity_has_false_positives_but_no_false_negatives(
    spread, monkeypatch
):
    monkeypatch.setattr(id_filter, "MAX_WORDS", 3)
    target_ids = [-(2**63), -1, 5, 2**63 - 1]
    ids_df = spread.createDataFrame(
        [(key,) for key in [*target_ids, None]], "id bigint"
    )
    candidate_ids = sorted_column_values(
        IdFilter(ids_df, "id").candidates(ids_df.union(spread.range(6, 1000))), "id"
    )
    assert (
        set(target_ids) < set(candidate_ids)
        and len(candidate_ids) == len(set(candidate_ids)) < 50
    )


@pytest.mark.parametrize(
    ("hot_key_rows", "ways"),
    [(5000, [False]), (200, [False, True]), (1, [False, True])],
    ids=["no large group", "some", "only those that overfill a partition"],
)
def test_only_skewed_groups_are_split(lopsided, monkeypatch, hot_key_rows, ways):
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_key_rows)
    sliced_flags = []

    def add_rank(df, sliced):
        sliced_flags.append(sliced)
        return running_totals(df, ["step"], {"rank": "1"}, ["owner"], sliced).drop(
            "rank_total"
        )

    expected_df = lopsided.selectExpr(
        "*", "row_number() OVER (PARTITION BY owner ORDER BY step)"
    )
    assert_same_rows(
        apply_by_group_size(lopsided, "owner", add_rank).collect(),
        expected_df.collect(),
    )
    assert sliced_flags == ways


@pytest.mark.parametrize(
    ("n_rows", "n_ones"), [(0, 0), (1, 1), (2, 1), (9, 0), (300_001, 24_000)]
)
def test_holdout_has_exact_size_and_class_proportions(spark, n_rows, n_ones):
    df = spark.range(n_rows).selectExpr("id", f"int(id < {n_ones}) AS label")
    holdout_df = df.filter(stratified_holdout(df, "id", "label"))
    class_counts = Counter(dict(holdout_df.groupBy("label").count().collect()))
    assert class_counts.total() == math.ceil(n_rows / 4)
    assert abs(class_counts[1] * n_rows - class_counts.total() * n_ones) < max(
        n_rows, 1
    )


def test_holdout_depends_on_seed_but_not_partitioning_or_row_order(spark):
    df = spark.range(4000).selectExpr("id", "int(id % 11 = 0) AS label")
    shuffled_df = df.repartition(7).orderBy(F.desc("id"))
    holdout_ids = sorted_column_values(
        df.filter(stratified_holdout(df, "id", "label")), "id"
    )
    assert holdout_ids == sorted_column_values(
        df.filter(stratified_holdout(shuffled_df, "id", "label")), "id"
    )
    assert holdout_ids != sorted_column_values(
        df.filter(stratified_holdout(df, "id", "label", seed=1)), "id"
    )
    assert all(
        200 < count < 300
        for count in Counter(key // 1000 for key in holdout_ids).values()
    )


def test_class_quotas_for_large_portfolio():
    assert class_quotas({0: 282_686, 1: 24_825}, 0.25) == {0: 70_672, 1: 6_206}


def test_auc_matches_pairwise_concordance(spread):
    rng = random.Random(3)
    rows = [(rng.randrange(2), rng.choice([0.5, rng.random()])) for _ in range(500)]
    result = roc_auc(
        spread.createDataFrame(rows, "defaulted int, pd_score double")
    ).first()
    assert result.roc_auc == pytest.approx(brute_force.auc(*zip(*rows)), abs=1e-12)


def test_reports_every_constraint_violation_type(spark):
    rows = [(1, 1), (2, 1), (2, 1), (None, 1), (3, None), (4, 9)]
    rows += [(5, 1, "x" * 51), (6, 1, "x" * 50)]
    existing_df = create_df(spark, LOANS, [(1, 1), (8, 1), (8, 1)])
    clients_df = create_df(spark, CLIENTS, [(1,)])
    violations_df = find_violations(
        create_df(spark, LOANS, rows), LOANS, existing_df, {"client_id": clients_df}
    )
    expected = [
        ("repeated loan_id", "1"),
        ("repeated loan_id", "2"),
        ("missing loan_id", None),
        ("missing client_id", "3"),
        ("unknown client_id", "9"),
        ("product_type too long", "5"),
    ]
    assert_same_rows(violations_df.collect(), expected)


@pytest.mark.parametrize(
    ("row", "rule"),
    [
        ((64, 1), "repeated loan_id"),
        ((-1, 1), "repeated loan_id"),
        ((None, 1), "missing loan_id"),
        ((7, None), "missing client_id"),
        ((7, 65), "unknown client_id"),
        ((7, 1, "x" * 51), "product_type too long"),
    ],
)
def test_single_invalid_row_raises_constraint_violation(spark, row, rule):
    valid_rows = [(0, 1), (63, 1), (64, -(2**63)), (2**63 - 1, 1, "x" * 50)]
    existing_df = create_df(spark, LOANS, [(-1, 1), (8, 1), (8, 1)])
    parent_tables = {"client_id": create_df(spark, CLIENTS, [(1,), (-(2**63),)])}
    enforce_constraints(
        create_df(spark, LOANS, valid_rows), LOANS, existing_df, parent_tables
    )
    with pytest.raises(ConstraintViolation, match=rule):
        enforce_constraints(
            create_df(spark, LOANS, [*valid_rows, row]),
            LOANS,
            existing_df,
            parent_tables,
        )
