"""Identify new payments in a delivery and assign their surrogate keys."""

from __future__ import annotations

import operator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql_text import any_null, named_columns
from loanloom.operators.concurrency import run_concurrently
from loanloom.operators.constraints import assign_surrogate_keys
from loanloom.operators.id_filter import IdFilter
from loanloom.operators.sizing import repartition_if_large
from loanloom.operators.skew import HotKeys
from loanloom.schemas import PAYMENT_MATCH_KEY, PAYMENT_VALUES
from loanloom.sources.tables import Table

_NULLABLE_KEY = PAYMENT_MATCH_KEY[1:]
_INT_SENTINEL = 2**32
# Sort order for rows with the same match key.
_LOAN, _STORED, _OFFERED = range(3)

HAS_NULL_KEY = any_null(_NULLABLE_KEY)


@dataclass(frozen=True)
class MatchRules:
    """Matching options. By default, a key containing a null never matches and duplicates are kept.

    ``nulls_match`` enables null-safe matching, so that reloading the same rows inserts nothing.
    ``collapse_repeats`` deduplicates incoming rows that are equal in every column.
    """

    nulls_match: bool = False
    collapse_repeats: bool = False


IDEMPOTENT = MatchRules(nulls_match=True, collapse_repeats=True)


class PaymentDelivery:
    """Typed incoming payments, prepared for matching against loans and existing payments.

    Only the loans referenced by the delivery matter, so the rest of the warehouse is filtered out
    before any shuffle. Hot keys (pooled accounts and heavily duplicated payments) are salted.
    """

    def __init__(self, payments: DataFrame, rules: MatchRules = MatchRules()):
        self.payments, self.rules = payments, rules
        self._own_loans, self._hot = run_concurrently(
            payments.sparkSession,
            lambda: IdFilter(payments, "loan_id"),
            lambda: _find_hot_loans_and_keys(self._comparable(payments)),
        )

    @property
    def n_rows(self) -> float:
        """The estimated number of incoming payments, for sizing shuffles."""
        return self._hot[0].n_rows

    def new_payments(self, loans_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return payments of known loans whose match key is not stored yet, using one shuffle.

        Loans, existing keys and incoming payments are sorted together by loan, so one window can
        check both conditions, and each loan's payments are clustered in the output files. Pooled
        accounts are salted by a hash of the match key. Only heavily duplicated match keys need
        salted joins.
        """
        incoming_df = self._comparable(self.payments.select(*PAYMENT_VALUES))
        existing_keys_df = self._comparable(
            self.relevant(existing_df).select(*PAYMENT_MATCH_KEY)
        ).dropna()
        tagged_df = incoming_df.selectExpr("*", f"{_OFFERED} AS kind").unionByName(
            existing_keys_df.selectExpr("*", f"{_STORED} AS kind"),
            allowMissingColumns=True,
        )
        hot_loans, hot_keys = map(
            operator.or_, self._hot, _find_hot_loans_and_keys(existing_keys_df)
        )
        key_sql = ", ".join(_NULLABLE_KEY)
        salted_df = tagged_df.filter(f"NOT {hot_keys.is_hot}").select(
            "*",
            *named_columns(
                slice=f"int(pmod(xxhash64({key_sql}), {hot_loans.n_salts}))"
            ),
        )
        salted_loans_df = self._loan_ids(loans_df).select(
            "*",
            *named_columns(
                kind=str(_LOAN), slice=f"explode(sequence(0, {hot_loans.n_salts} - 1))"
            ),
        )
        window_sql = f"OVER (PARTITION BY loan_id, slice ORDER BY {key_sql}, kind ROWS UNBOUNDED PRECEDING)"
        last_stored_sql = (
            f"last(if(kind = {_STORED}, struct({key_sql}), NULL), true) {window_sql}"
        )
        combined_df = salted_df.unionByName(salted_loans_df, allowMissingColumns=True)
        new_df = self._counted(
            repartition_if_large(combined_df, hot_loans.n_rows, "loan_id", "slice")
            .select(
                "*",
                *named_columns(
                    first_kind=f"first(kind) {window_sql}", last_stored=last_stored_sql
                ),
            )
            .filter(f"kind = {_OFFERED} AND first_kind = {_LOAN}")
            .filter(f"NOT last_stored <=> struct({key_sql})")
            .select(*PAYMENT_VALUES, "slice")
        )
        if hot_keys.salts:
            existing_hot_keys_df = existing_keys_df.filter(hot_keys.is_hot).distinct()
            unmatched_df = hot_keys.join(
                incoming_df.filter(hot_keys.is_hot), existing_hot_keys_df, "left_anti"
            )
            new_hot_df = hot_loans.join(
                unmatched_df, self._loan_ids(loans_df), "left_semi"
            )
            new_df = new_df.unionByName(
                self._counted(new_hot_df), allowMissingColumns=True
            )
        return self._restored(new_df).drop("slice")

    def without_loan(self, loans_df: DataFrame) -> DataFrame:
        """Return the incoming payments whose loan id is null or missing from ``loans_df``."""
        hot_loans, _ = self._hot
        return hot_loans.join_many(self.payments, self._loan_ids(loans_df), "left_anti")

    def marked(self, loans_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Flag each payment with ``is_known`` (loan exists) and ``is_stored`` (key exists)."""
        incoming_df = self._comparable(self.payments)
        hot_loans, hot_keys = self._hot
        flagged_df = self._restored(
            hot_keys.mark(incoming_df, self._stored_keys(existing_df), "is_stored")
        )
        return hot_loans.mark(flagged_df, self._loan_ids(loans_df), "is_known")

    def relevant(self, df: DataFrame) -> DataFrame:
        """Prefilter to the delivery's loans, allowing false positives but no false negatives."""
        return self._own_loans.candidates(df)

    def _counted(self, df: DataFrame) -> DataFrame:
        return df.distinct() if self.rules.collapse_repeats else df

    def _loan_ids(self, loans_df: DataFrame) -> DataFrame:
        return self.relevant(loans_df).select("loan_id")

    def _stored_keys(self, existing_df: DataFrame) -> DataFrame:
        return self._comparable(
            self.relevant(existing_df).select(*PAYMENT_MATCH_KEY)
        ).distinct()

    def _comparable(self, df: DataFrame) -> DataFrame:
        """Replace nulls in the nullable key columns with a sentinel if ``nulls_match`` is set.

        A null-safe join would also work, but Spark uses a different partitioning for it and
        would shuffle both sides again to deduplicate them.
        """
        filled_cols = {
            name: F.expr(f"coalesce({name}, {_INT_SENTINEL})") for name in _NULLABLE_KEY
        }
        return df.withColumns(filled_cols) if self.rules.nulls_match else df

    def _restored(self, df: DataFrame) -> DataFrame:
        restored_cols = {
            name: F.expr(f"int(nullif({name}, {_INT_SENTINEL}))")
            for name in _NULLABLE_KEY
        }
        return df.withColumns(restored_cols) if self.rules.nulls_match else df


def _find_hot_loans_and_keys(payments: DataFrame) -> list[HotKeys]:
    return HotKeys.find_each(payments, ["loan_id"], PAYMENT_MATCH_KEY)


def with_payment_ids(payments: DataFrame, target_table: Table) -> DataFrame:
    """Assign each payment a unique surrogate key greater than any in ``target_table``."""
    return assign_surrogate_keys(
        payments.select(*PAYMENT_VALUES), "payment_id", target_table.highest_key()
    )
