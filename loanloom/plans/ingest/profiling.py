"""Data profiling of the raw string columns before type casting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from loanloom.functions.conversions import to_number, parse_whole_float
from loanloom.functions.sql_text import (
    explode_records,
    create_label_df,
    literal,
    named_columns,
)
from loanloom.schemas import MONEY

CATEGORY_COLUMNS = (
    "code_gender",
    "name_contract_type",
    "name_education_type",
    "name_family_status",
)

# 2^14 HyperLogLog registers have a standard error of 0.8%.
_SKETCH_BITS = 14
_HEAVY_HITTER_SHARE = 0.01


def audit_conversions(raw_df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Count nulls, successful casts and failed casts per batch and numeric column.

    ``n_whole_float`` counts integer casts that fail only due to float formatting, e.g. ``-412.0``.
    """
    count_exprs = {}
    for name, sql_type in column_types.items():
        strict_cast = to_number(name, sql_type)
        lenient_cast = (
            "NULL" if sql_type == MONEY else parse_whole_float(name, sql_type)
        )
        count_exprs[f"{name}_present"] = f"count({name})"
        count_exprs[f"{name}_converted"] = f"count({strict_cast})"
        count_exprs[f"{name}_whole"] = (
            f"count(if(contains({name}, '.'), {lenient_cast}, NULL))"
        )
    column_stats = explode_records(
        {
            "column_name": literal(name),
            "n_null": f"n_rows - {name}_present",
            "n_converted": f"{name}_converted",
            "n_failed": f"{name}_present - {name}_converted",
            "n_whole_float": f"{name}_whole",
        }
        for name in column_types
    )
    batch_counts_df = raw_df.groupBy("batch_no").agg(
        *named_columns(n_rows="count(*)", **count_exprs)
    )
    return batch_counts_df.select("batch_no", column_stats)


def estimate_cardinality(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact null counts and approximate distinct counts per column and batch.

    Rows with a null ``batch_no`` cover all batches. Per-batch sketches are built in a single scan
    and then merged. Values are hashed first because the sketch would ignore empty strings.
    """
    agg_exprs = {}
    for name in columns:
        agg_exprs[f"{name}_null"] = f"count_if({name} IS NULL)"
        hash_expr = f"if({name} IS NULL, NULL, xxhash64({name}))"
        agg_exprs[f"{name}_sketch"] = f"hll_sketch_agg({hash_expr}, {_SKETCH_BITS})"
    column_stats = explode_records(
        {
            "column_name": literal(name),
            "nulls": f"{name}_null",
            "sketch": f"{name}_sketch",
        }
        for name in columns
    )
    column_names_df = create_label_df(raw_df.sparkSession, column_name=columns)
    return (
        raw_df.groupBy("batch_no")
        .agg(*named_columns(size="count(*)", **agg_exprs))
        .select("batch_no", "size", column_stats)
        .groupingSets(
            [["column_name", "batch_no"], ["column_name"]], "column_name", "batch_no"
        )
        .agg(
            *named_columns(
                n_rows="sum(size)",
                n_null="sum(nulls)",
                n_distinct="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
        .join(column_names_df, "column_name", "right")
        .fillna(0, ["n_rows", "n_null", "n_distinct"])
    )


def find_heavy_hitter_loans(
    payments_df: DataFrame, min_share: float = _HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find loans with roughly ``min_share`` or more of a batch's payments, with no false negatives.

    A per-batch frequent-items sketch avoids shuffling all loan ids. With ``m`` counters, its error
    is at most 3.5/m of the batch size, well within the tolerance of 25% of ``min_share``.
    """
    top_k_expr = (
        f"approx_top_k(loan_id, {round(2 / min_share)}, {round(40 / min_share)})"
    )
    return (
        payments_df.filter("loan_id IS NOT NULL")
        .groupBy("batch_no")
        .agg(*named_columns(n_batch="count(*)", top=top_k_expr))
        .selectExpr("batch_no", "inline(top) AS (loan_id, n_estimated)", "n_batch")
        .filter(f"n_estimated >= {literal(0.75 * min_share)} * n_batch")
    )


def find_spelling_variants(
    raw_df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Map values that differ only in case or trailing spaces to their most frequent spelling."""
    variant_window = "OVER (PARTITION BY column_name, folded)"
    return (
        raw_df.unpivot([], list(columns), "column_name", "spelling")
        .filter("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(*named_columns(folded="rtrim(lower(spelling))", n_rows="count(*)"))
        .select(
            "*",
            *named_columns(
                preferred=f"min_by(spelling, struct(-n_rows, spelling)) {variant_window}",
                n_spellings=f"count(*) {variant_window}",
            ),
        )
        .filter("n_spellings > 1")
        .drop("n_spellings")
    )
