"""Cast raw string columns to typed application and payment columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanloom.functions.conversions import days_past_due, to_amount, to_integer
from loanloom.functions.sql_text import named_columns
from loanloom.schemas import APPLICATION_DATASET, CLIENTS, LOANS, MONEY, PAYMENT_DATASET

# Numeric raw columns and their target types.
RAW_NUMBER_TYPES = {
    APPLICATION_DATASET: {
        "sk_id_curr": "bigint",
        "target": "int",
        "amt_income_total": MONEY,
        "amt_credit": MONEY,
        "amt_annuity": MONEY,
        "amt_goods_price": MONEY,
        "region_rating_client": "int",
    },
    PAYMENT_DATASET: {
        "sk_id_curr": "bigint",
        "num_instalment_number": "int",
        "days_instalment": "int",
        "days_entry_payment": "int",
        "amt_instalment": MONEY,
        "amt_payment": MONEY,
    },
}


@dataclass(frozen=True)
class TypingRules:
    """Cast options. ``whole_floats`` parses day offsets like ``-412.0``, which are otherwise null.

    ``collation`` controls string equality; ``UTF8_LCASE_RTRIM`` ignores case and trailing spaces
    as many relational databases do. Ignored trailing spaces are truncated at the length limit.
    """

    whole_floats: bool = False
    collation: str | None = None


def typed_applications(
    raw_df: DataFrame, rules: TypingRules = TypingRules()
) -> DataFrame:
    """Add typed client and loan columns. One id serves as both ``loan_id`` and ``client_id``."""
    collate_sql = f" COLLATE {rules.collation}" if rules.collation else ""

    def apply_collation(expr: str, max_length: int) -> str:
        if collate_sql.upper().endswith("_RTRIM"):
            expr = f"if(length(rtrim({expr})) <= {max_length}, left({expr}, {max_length}), {expr})"
        return expr + collate_sql

    return raw_df.select(
        "*",
        *named_columns(
            loan_id=to_integer("sk_id_curr", "bigint"),
            gender=f"if(code_gender{collate_sql} IN ('M', 'F'), rtrim(code_gender), NULL){collate_sql}",
            income=to_amount("amt_income_total"),
            education=apply_collation(
                "name_education_type", CLIENTS.max_lengths["education"]
            ),
            family_status=apply_collation(
                "name_family_status", CLIENTS.max_lengths["family_status"]
            ),
            region_rating=to_integer("region_rating_client"),
            product_type=apply_collation(
                "name_contract_type", LOANS.max_lengths["product_type"]
            ),
            principal=to_amount("amt_credit"),
            annuity=to_amount("amt_annuity"),
            goods_price=to_amount("amt_goods_price"),
            status_default=f"int({to_integer('target')} <=> 1)",
        ),
    )


def typed_payments(raw_df: DataFrame, rules: TypingRules = TypingRules()) -> DataFrame:
    """Add typed payment columns, including days past due."""
    return raw_df.select(
        "*",
        *named_columns(
            loan_id=to_integer("sk_id_curr", "bigint"),
            instalment_no=to_integer("num_instalment_number"),
            due_day_offset=to_integer(
                "days_instalment", whole_floats=rules.whole_floats
            ),
            pay_day_offset=to_integer(
                "days_entry_payment", whole_floats=rules.whole_floats
            ),
            due_amount=to_amount("amt_instalment"),
            paid_amount=to_amount("amt_payment"),
        ),
    ).select(
        "*", *named_columns(dpd_days=days_past_due("due_day_offset", "pay_day_offset"))
    )
