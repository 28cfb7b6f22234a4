"""Schemas and constraints for tables shared across jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
# Cutoff date up to which the loan outcome tables are complete.
REPORTING_DATE = date(2025, 2, 28)


@dataclass(frozen=True)
class TableSpec:
    """A table's layer, name, schema and constraints.

    ``parents`` maps each foreign key column to the table it references.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    key: str | None = None
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    parents: Mapping[str, TableSpec] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


APPLICATION_DATASET = "application_train"
PAYMENT_DATASET = "installments_payments"

# Columns delivered by the source systems, in source order.
DELIVERED_COLUMNS = {
    APPLICATION_DATASET: (
        "sk_id_curr",
        "target",
        "name_contract_type",
        "code_gender",
        "amt_income_total",
        "amt_credit",
        "amt_annuity",
        "amt_goods_price",
        "name_education_type",
        "name_family_status",
        "region_rating_client",
        "sales_channel",
        "remarks",
    ),
    PAYMENT_DATASET: (
        "sk_id_curr",
        "num_instalment_number",
        "days_instalment",
        "days_entry_payment",
        "amt_instalment",
        "amt_payment",
        "pay_channel",
    ),
}


def raw_table_spec(dataset: str, columns: Sequence[str] | None = None) -> TableSpec:
    """Build a raw table spec with string columns, defaulting to the dataset's standard columns."""
    string_columns = dict.fromkeys(columns or DELIVERED_COLUMNS[dataset], "string")
    return TableSpec("raw", dataset, {"file_id": "bigint", **string_columns})


def _feed_table_spec(dataset: str) -> TableSpec:
    """Build a feed table spec with string columns, a batch number and a sent timestamp."""
    string_columns = dict.fromkeys(DELIVERED_COLUMNS[dataset], "string")
    return TableSpec(
        "feed",
        dataset,
        {**string_columns, "batch_no": "int", "sent_at": "timestamp_ntz"},
    )


APPLICATION_FEED = _feed_table_spec(APPLICATION_DATASET)
PAYMENT_FEED = _feed_table_spec(PAYMENT_DATASET)
# Applications entered manually at branches.
REKEYED_FEED = replace(APPLICATION_FEED, name="application_rekeyed")

CLIENT_VALUES = {
    "gender": "string",
    "income": MONEY,
    "education": "string",
    "family_status": "string",
    "region_rating": "int",
}
LOAN_VALUES = {
    "product_type": "string",
    "principal": MONEY,
    "annuity": MONEY,
    "goods_price": MONEY,
    "status_default": "int",
}
PAYMENT_VALUES = {
    "loan_id": "bigint",
    "instalment_no": "int",
    "due_day_offset": "int",
    "pay_day_offset": "int",
    "due_amount": MONEY,
    "paid_amount": MONEY,
    "dpd_days": "int",
}
# Key used to deduplicate incoming payments against stored payments.
PAYMENT_MATCH_KEY = ("loan_id", "instalment_no", "due_day_offset", "pay_day_offset")

CLIENTS = TableSpec(
    "dwh",
    "clients",
    {"client_id": "bigint", **CLIENT_VALUES},
    key="client_id",
    max_lengths={"gender": 1, "education": 100, "family_status": 100},
)
LOANS = TableSpec(
    "dwh",
    "loans",
    {"loan_id": "bigint", "client_id": "bigint", **LOAN_VALUES},
    key="loan_id",
    max_lengths={"product_type": 50},
    parents={"client_id": CLIENTS},
)
PAYMENTS = TableSpec(
    "dwh",
    "payments",
    {"payment_id": "bigint", **PAYMENT_VALUES},
    key="payment_id",
    parents={"loan_id": LOANS},
)
# run_no and scored_at identify the external scoring run; they are null for all other scores.
SCORES = TableSpec(
    "dwh",
    "stg_pd_scores",
    {
        "loan_id": "bigint",
        "pd_score": "double",
        "run_no": "int",
        "scored_at": "timestamp_ntz",
    },
    key="loan_id",
)
MODEL_TERMS = TableSpec(
    "dwh",
    "model_terms",
    {
        "term": "string",
        "kind": "string",
        "feature": "string",
        "category": "string",
        "fill_text": "string",
        "fill_number": "double",
        "divisor": "double",
        "weight": "double",
    },
    key="term",
)

PAY_FEATURES = (
    "n_instalments",
    "avg_dpd",
    "max_dpd",
    "cnt_dpd30p",
    "cnt_dpd60p",
    "cnt_dpd90p",
    "cnt_underpay",
    "cnt_missed",
)
NUMERIC_FEATURES = (
    "income",
    "region_rating",
    "principal",
    "annuity",
    "goods_price",
    *PAY_FEATURES,
)
CATEGORICAL_FEATURES = ("gender", "education", "family_status", "product_type")

SCORE_UPLOADS = TableSpec(
    "feed",
    "score_uploads",
    {
        "loan_id": "bigint",
        "run_no": "int",
        "pd_score": "double",
        "scored_at": "timestamp_ntz",
    },
)
SCORE_REQUESTS = TableSpec(
    "feed",
    "score_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        **dict.fromkeys(NUMERIC_FEATURES, "double"),
        **dict.fromkeys(CATEGORICAL_FEATURES, "string"),
    },
)
LANDING_FILES = TableSpec(
    "feed",
    "landing_files",
    {
        "file_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "arrived_at": "timestamp_ntz",
        "file_text": "string",
    },
)

# Outcome tables for the stored loans.
LOAN_DATES = TableSpec(
    "feed", "loan_dates", {"loan_id": "bigint", "applied_on": "date"}
)
LOAN_DEFAULTS = TableSpec(
    "feed",
    "loan_defaults",
    {
        "loan_id": "bigint",
        "defaulted_on": "date",
        "balance": MONEY,
        "closed_on": "date",
    },
)
LOAN_RECOVERIES = TableSpec(
    "feed",
    "loan_recoveries",
    {
        "recovery_id": "bigint",
        "loan_id": "bigint",
        "booked_on": "date",
        "amount": MONEY,
    },
)
