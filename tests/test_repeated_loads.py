"""Tests that reloading the same rows repeats all matching but no other work."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from loanloom.operators.constraints import ConstraintViolation, enforce_constraints
from loanloom.operators.id_filter import IdFilter
from loanloom.plans.warehouse import applications, audits, queries
from loanloom.plans.warehouse.build import Load
from loanloom.schemas import APPLICATION_FEED, CLIENTS, LOANS, PAYMENT_FEED, PAYMENTS
from loanloom.sources.warehouse import open_trial
from tests.support import (
    assert_same_rows,
    sorted_column_values,
    create_df,
    physical_plan,
    stop,
    write_table,
)


@pytest.fixture
def lender(tmp_path):
    # Synthetic test data, including the unparseable and duplicate rows.
    rows = [
        ("1", "1", "0", "0"),
        *[("2", "1", "0", "0"), ("2", "2")] * 2,
        ("9", "1", "0", "0"),
        (),
    ]
    write_table(tmp_path, CLIENTS, [(1,)])
    write_table(tmp_path, LOANS, [(1, 1), (3, 1)])
    write_table(tmp_path, PAYMENTS, [(1, 1, 1, 0, 0)])
    write_table(tmp_path, APPLICATION_FEED, [("2",), ("2",), ("3",), ("junk",), ()])
    write_table(tmp_path, PAYMENT_FEED, rows)
    return str(tmp_path)


@pytest.fixture
def calls(monkeypatch):
    """Count the calls that validate applications and build ID bitmaps."""
    counts = Counter()

    def count_calls(target, name, label):
        original = getattr(target, name)
        monkeypatch.setattr(
            target, name, lambda *args: counts.update([label]) or original(*args)
        )

    count_calls(applications, "screen", "screenings")
    count_calls(IdFilter, "__init__", "bitmaps")
    return counts


def test_rerun_preprocesses_each_feed_once(spark, lender, calls):
    assert_same_rows(
        queries.warehouse_rerun(spark, lender).collect(),
        [
            ("clients", 1, 2, 0, 3, 3),
            ("loans", 2, 1, 0, 3, 3),
            ("payments", 1, 4, 2, 7, 7),
        ],
    )
    assert calls == {"screenings": 1, "bitmaps": 2}


def test_rerun_sees_rows_inserted_between_loads(spark, lender):
    extract, warehouse = open_trial(spark, lender)
    load = Load.of_feeds(extract, warehouse, "first")
    load.run()
    warehouse.insert(LOANS, create_df(spark, LOANS, [(9, 1)]), "by hand")
    load.again(warehouse.reopened(), "second").run()
    assert sorted_column_values(
        warehouse.table(PAYMENTS).added_by("second"), "loan_id"
    ) == [2, 2, 9]
    assert sorted_column_values(warehouse.read(load.quarantine), "sk_id_curr") == [
        None,
        None,
        "junk",
        "junk",
    ]


def test_growth_audit_scans_once_with_null_and_duplicate_ids(spark, warehouse):
    table = warehouse.table(CLIENTS)
    for label, ids in enumerate([[1, 1, None, -70], [1, 64, None], [2, 64]]):
        table.append(create_df(spark, CLIENTS, zip(ids)), str(label))
    growth_df = audits.growth(table, 1, 2, 3)
    plan = physical_plan(growth_df)
    assert (
        plan.count("FileScan") == plan.count("(1 paths)") == 3
        and "Subquery" not in plan
    )
    assert tuple(growth_df.first()) == ("clients", 4, 3, 2, 9, 4)
    assert tuple(audits.growth(table, 0, 0, 0).first()) == ("clients", 0, 0, 0, 0, 0)


def test_two_idempotent_loads_preprocess_each_feed_once(spark, lender, calls):
    inserted_df = queries.payments_load_idempotent(spark, lender)
    assert_same_rows(
        inserted_df.collect(), [(2, 1, 0, 0, None, None, 0), (2, 2, *[None] * 5)]
    )
    assert calls == {"screenings": 1, "bitmaps": 2}


def with_read_counter(df):
    """Return an instrumented DataFrame and an accumulator counting the rows that tasks read."""
    n_read = df.sparkSession.sparkContext.accumulator(0)
    count_row = F.udf(lambda: n_read.add(1) or True, "boolean").asNondeterministic()
    return df.filter(count_row()), n_read


def test_rows_with_generated_keys_are_validated_in_one_pass(spark):
    df, n_read = with_read_counter(create_df(spark, PAYMENTS, [(6, 900), (70, 900)]))
    existing_df = create_df(spark, PAYMENTS, [(5, 900)])
    loans_df = create_df(spark, LOANS, [(900, 1)])
    assert (
        enforce_constraints(
            df, PAYMENTS, existing_df, {"loan_id": loans_df}, numbered_from=5
        )
        == 70
    )
    assert n_read.value == 2


def test_empty_insert_does_not_scan_existing_rows(spark):
    existing_df, n_read = with_read_counter(create_df(spark, PAYMENTS, [(5, 1)]))
    assert (
        enforce_constraints(
            create_df(spark, PAYMENTS, []),
            PAYMENTS,
            existing_df,
            {"loan_id": existing_df},
        )
        is None
    )
    assert n_read.value == 0


@pytest.mark.parametrize("numbered_from", [None, 0, 5, 99])
def test_incorrect_key_offset_does_not_affect_validation(spark, numbered_from):
    def validate_keys(*keys):
        df = create_df(spark, CLIENTS, zip(keys))
        existing_df = create_df(spark, CLIENTS, [(5,)])
        return enforce_constraints(
            df, CLIENTS, existing_df, numbered_from=numbered_from
        )

    assert validate_keys(-(2**63), 7) == 7
    for keys, rule in [
        ((5, 7), "repeated"),
        ((7, 7), "repeated"),
        ((None,), "missing"),
    ]:
        with pytest.raises(ConstraintViolation, match=f"{rule} client_id"):
            validate_keys(*keys)


def test_max_key_lookup_does_not_scan_validated_inserts(spark, warehouse, monkeypatch):
    for label, keys in enumerate([[-4], [9, 2], [], [8]]):
        warehouse.insert(CLIENTS, create_df(spark, CLIENTS, zip(keys)), str(label))
    reopened_table = warehouse.reopened().table(CLIENTS)
    monkeypatch.setattr(reopened_table, "staged", stop)
    assert reopened_table.highest_key() == 9
    warehouse.table(CLIENTS).append(create_df(spark, CLIENTS, [(12,)]), "unchecked")
    assert warehouse.table(CLIENTS).highest_key() == 12
