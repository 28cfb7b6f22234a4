from collections import Counter

import pytest

from loanloom.operators.constraints import ConstraintViolation
from loanloom.plans.features import repayment
from loanloom.plans.warehouse import audits, queries, strict, views
from loanloom.plans.warehouse.backfill import backfill
from loanloom.plans.warehouse.build import Load, LoadRules
from loanloom.plans.warehouse.typed_rows import (
    TypingRules,
    typed_applications,
    typed_payments,
)
from loanloom.schemas import (
    APPLICATION_FEED,
    CLIENTS,
    LOANS,
    PAYMENT_FEED,
    PAYMENT_MATCH_KEY,
    PAYMENT_VALUES,
    PAYMENTS,
    SCORES,
)
from loanloom.sources.extract import Extract
from loanloom.sources.warehouse import open_trial
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    sorted_column_values,
    expected_rows,
    create_df,
    run_sql,
    stop,
    write_table,
)


def make_load(warehouse, applications=(), payments=(), **rules):
    raw_applications = create_df(warehouse.spark, APPLICATION_FEED, applications)
    raw_payments = create_df(warehouse.spark, PAYMENT_FEED, payments)
    return Load(warehouse, "first", raw_applications, raw_payments, LoadRules(**rules))


def test_payment_features_match_expected_values(spark):
    delays = [29, 30, 60, 90, None]
    amounts = [(5, None), (0, 0), (5, 5), (5, 4), (None, -1)]
    rows = [(i, 1, i, 0, 0, *amounts[i], delays[i]) for i in range(5)]
    features = repayment.compute_pay_features(create_df(spark, PAYMENTS, rows)).first()
    assert tuple(features) == (1, 5, 41, 90, 3, 2, 1, 3, 2)


def test_inserted_payments_get_stable_unique_ids_above_existing_max(spread, awkward):
    inserted_df = queries.warehouse_load_payments(spread, awkward)
    assert_matches_sql(inserted_df.drop("payment_id"), "inserted_payments", awkward)
    ids = sorted_column_values(inserted_df, "payment_id")
    assert len(set(ids)) == len(ids)
    assert ids[0] > max(
        sorted_column_values(Extract(spread, awkward).read(PAYMENTS), "payment_id")
    )
    assert_same_rows(inserted_df.collect(), inserted_df.repartition(3).collect())


def test_payment_id_overflow_raises_constraint_violation(spark, tmp_path):
    write_table(tmp_path, LOANS, [(1, 1)])
    write_table(tmp_path, PAYMENTS, [(2**63 - 1, 1)])
    _, warehouse = open_trial(spark, tmp_path)
    with pytest.raises(ConstraintViolation, match="missing payment_id"):
        make_load(warehouse, payments=[("1",)]).insert(PAYMENTS)


def test_strict_load_deduplicates_clients_but_rejects_duplicate_loans(warehouse):
    load = make_load(
        warehouse, [("1",), ("01",), ("2",), ("junk",)], [("2",)], strict=True
    )
    with pytest.raises(ConstraintViolation) as exc_info:
        load.run()
    assert exc_info.value.examples == [("repeated loan_id", "1")]
    assert sorted_column_values(warehouse.read(CLIENTS), "client_id") == [1, 2]
    assert warehouse.read(LOANS).count() == warehouse.read(PAYMENTS).count() == 0


def test_trial_load_writes_valid_batches_and_quarantines_invalid_ids(spark, warehouse):
    rows = [("1", "M", 1), ("2", "F", 1), ("1", "M", 2), ("1", "F", 2), ("3", "F", 2)]
    columns = ("sk_id_curr", "code_gender", "batch_no")
    raw_df = create_df(
        spark, APPLICATION_FEED, [dict(zip(columns, row)) for row in rows]
    )
    strict.trial_load_batches(warehouse, typed_applications(raw_df), "first")
    trial_loans = warehouse.read(strict.trial_table_spec(LOANS)).select(
        "batch_no", "loan_id"
    )
    assert_same_rows(trial_loans.collect(), [(1, 1), (1, 2)])
    assert_same_rows(
        spark.table(f"{warehouse.prefix}quarantine.offending_ids").collect(),
        [
            (2, 1, "clients", "repeated_id"),
            (2, 1, "loans", "repeated_id"),
            (2, 1, "loans", "without_client"),
            (2, 3, "loans", "without_client"),
        ],
    )


def test_collation_deduplicates_clients_ignoring_case_and_trailing_spaces(warehouse):
    variants = [
        ("1", "M ", "School"),
        ("1", "m", "SCHOOL" + " " * 200),
        ("2", "x", "School"),
    ]
    columns = ("sk_id_curr", "code_gender", "name_education_type")
    rows = [dict(zip(columns, row)) for row in variants]
    make_load(warehouse, rows, typing=TypingRules(collation="UTF8_LCASE_RTRIM")).run()
    clients = warehouse.read(CLIENTS).select("client_id", "gender", "education")
    assert_same_rows(
        clients.collect(), [(1, "M", "SCHOOL" + " " * 94), (2, None, "School")]
    )


def load_batch_by_batch(data_dir):
    """Return the expected loan IDs and payments after loading each batch sequentially."""
    loan_ids = set(run_sql("SELECT loan_id FROM dwh_loans", data_dir)[0].to_pylist())
    stored_payments = run_sql("SELECT * FROM dwh_payments", data_dir).to_pylist()
    versions = expected_rows("application_versions", data_dir)
    payments = expected_rows("typed_payments", data_dir)
    for batch_no in sorted({row["batch_no"] for row in versions + payments}):
        batch_versions = [row for row in versions if row["batch_no"] == batch_no]
        counts = Counter(row["loan_id"] for row in batch_versions)
        loan_ids |= {
            row["loan_id"]
            for row in batch_versions
            if counts[row["loan_id"]] == 1
            and not (row["client_too_long"] or row["loan_too_long"])
        }
        existing_keys = {
            tuple(map(row.get, PAYMENT_MATCH_KEY)) for row in stored_payments
        }
        for row in payments:
            key = tuple(map(row.get, PAYMENT_MATCH_KEY))
            if (
                row["batch_no"] == batch_no
                and key[0] in loan_ids
                and (None in key or key not in existing_keys)
            ):
                stored_payments.append(row)
    return sorted(loan_ids), [
        tuple(map(row.get, PAYMENT_VALUES)) for row in stored_payments
    ]


def test_resumed_backfill_matches_sequential_batch_loads(spark, awkward):
    extract, warehouse = open_trial(spark, awkward)
    applications = typed_applications(extract.read(APPLICATION_FEED))
    payments = typed_payments(extract.read(PAYMENT_FEED))
    backfill(
        warehouse, applications.filter("batch_no < 6"), payments.filter("batch_no < 6")
    )
    report = backfill(warehouse.reopened(), applications, payments)
    assert_matches_sql(report, "warehouse_backfill", awkward)
    expected_loan_ids, expected_payments = load_batch_by_batch(awkward)
    assert sorted_column_values(warehouse.read(LOANS), "loan_id") == expected_loan_ids
    assert_same_rows(
        warehouse.read(PAYMENTS).drop("payment_id").collect(), expected_payments
    )


def test_views_show_new_scores_without_being_rebuilt(spark, tmp_path):
    write_table(tmp_path, LOANS, [(1, 1, None, "100.55"), (2, 2, None, 100), (3, 3)])
    _, warehouse = open_trial(spark, tmp_path)
    scores_view = views.PD_SCORES.create(warehouse)
    loss_view = views.expected_loss().create(warehouse)
    assert sorted_column_values(spark.table(scores_view), "pd_score") == [None] * 3
    warehouse.publish(
        SCORES, create_df(spark, SCORES, [(1, 0.3), (3, 0.4), (9, 0.5)]), "first"
    )
    assert sorted_column_values(spark.table(scores_view), "pd_score") == [
        None,
        0.3,
        0.4,
    ]
    assert sorted_column_values(spark.table(loss_view), "el") == [
        None,
        0,
        pytest.approx(13.57425),
    ]


def test_integrity_audit_detects_primary_and_foreign_key_violations(spark, tmp_path):
    write_table(tmp_path, CLIENTS, [(1,), (1,), (None,), (2,)])
    write_table(tmp_path, LOANS, [(1, 1), (1, 1), (None, None), (3, 9)])
    write_table(tmp_path, PAYMENTS, [(1, 1), (1, 3), (None, None), (2, 8), (3, 8)])
    write_table(tmp_path, SCORES, [(1, None), (1, 0.5), (None, 0.5), (8, 0.5)])
    extract = Extract(spark, tmp_path)
    audit_df = audits.check_integrity(
        *map(extract.read, (CLIENTS, LOANS, PAYMENTS, SCORES))
    )
    assert_matches_sql(audit_df, "warehouse_integrity_audit", tmp_path)
    assert min(sorted_column_values(audit_df, "n_failed")) > 0
