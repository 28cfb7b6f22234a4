"""Feature column definitions and distribution statistics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from loanloom.functions.conversions import finite
from loanloom.functions.sql_text import (
    array_of,
    explode_records,
    create_label_df,
    literal,
    named_columns,
    total,
)
from loanloom.operators.ordered import running_totals
from loanloom.operators.skew import join_summary
from loanloom.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from loanloom.sources.storage import materialize

NON_FEATURE_COLUMNS = ("loan_id", "client_id", "default_flag")
PERCENTILES = (1, 25, 50, 75, 99)


@dataclass(frozen=True)
class FeatureColumns:
    """A model's input column names. Defaults to the 17 features of the modelling view."""

    numeric: tuple[str, ...] = NUMERIC_FEATURES
    categorical: tuple[str, ...] = CATEGORICAL_FEATURES

    @classmethod
    def of(
        cls, dataset: DataFrame, exclude: Sequence[str] = NON_FEATURE_COLUMNS
    ) -> FeatureColumns:
        """Infer feature columns and types from the schema, by default excluding IDs and label."""
        fields = [field for field in dataset.schema if field.name not in exclude]
        numeric = tuple(
            field.name for field in fields if isinstance(field.dataType, NumericType)
        )
        return cls(
            numeric, tuple(field.name for field in fields if field.name not in numeric)
        )

    @property
    def names(self) -> tuple[str, ...]:
        return self.numeric + self.categorical


def value_counts(
    df: DataFrame,
    features: FeatureColumns,
    group_cols: Sequence[str] = (),
    **count_exprs: str,
) -> DataFrame:
    """Return the row count ``n``, or the given ``count_exprs``, per ``feature`` and value.

    The value is in ``number`` or ``category``. Both are null for missing values, which include NaN
    and infinities.
    """
    value_exprs = [f"{finite(name)}, string(NULL)" for name in features.numeric]
    value_exprs += [f"double(NULL), string({name})" for name in features.categorical]
    stack_args = ", ".join(f"{index}, {expr}" for index, expr in enumerate(value_exprs))
    return (
        df.selectExpr(
            "*",
            f"stack({len(value_exprs)}, {stack_args}) AS (feature, number, category)",
        )
        .groupBy(*group_cols, "feature", "number", "category")
        .agg(*named_columns(**(count_exprs or {"n": "count(*)"})))
        .withColumn("feature", F.lit(list(features.names))[F.col("feature")])
    )


def summarise_features(
    df: DataFrame, features: FeatureColumns, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the statistics for fitting an encoding: one row per numeric feature or category.

    ``median`` is exact, derived from the ranks of the distinct values. ``std`` is the population
    standard deviation after median imputation. ``index`` is a category's zero-based position among
    its feature's sorted categories.
    """
    ranked = running_totals(
        value_counts(df, features, group_cols),
        ["number", "category"],
        {
            "rank": "if(number IS NULL, 0, n)",
            "mass": "coalesce(n * number, 0)",
            "categories": "int(category IS NOT NULL)",
        },
        [*group_cols, "feature"],
    )
    mean = "try_divide(mass_total, rank_total)"
    # Median imputation adds this term to the sum of squared deviations.
    imputation_term = (
        "double(n_present) * (n_rows - n_present) / n_rows * pow(median - mean, 2)"
    )
    return (
        ranked.groupBy(*group_cols, "feature", "category")
        .agg(
            *named_columns(
                n_rows="sum(n)",
                n_present="max(rank_total)",
                index="greatest(max(categories_running) - 1, 0)",
                low="min(number) FILTER (WHERE 2 * rank_running >= rank_total)",
                high="min(number) FILTER (WHERE 2 * rank_running > rank_total)",
                mean=f"max({mean})",
                squares=f"sum(n * pow(number - {mean}, 2))",
                constant="count(number) = 1",
            )
        )
        .select(
            *group_cols,
            "feature",
            "category",
            "n_rows",
            "n_present",
            "index",
            *named_columns(
                median="(low + high) / 2",
                std=f"if(constant, 0D, sqrt((squares + {imputation_term}) / n_rows))",
                divisor="if(std = 0, 1D, std)",
            ),
        )
    )


def numeric_stats(
    df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Run ``summarise_features`` on numeric columns; those with no values get null statistics."""
    stats = summarise_features(df, FeatureColumns(tuple(columns), ())).select(
        "feature",
        "n_present",
        *named_columns(n_missing="n_rows - n_present"),
        "median",
        "std",
        "divisor",
    )
    all_features = create_label_df(df.sparkSession, feature=columns)
    return all_features.join(stats, "feature", "left").fillna(
        0, ["n_present", "n_missing"]
    )


def vocabulary(loans: DataFrame, clients: DataFrame) -> DataFrame:
    """Index each feature's categories in sorted order and flag the mode used to impute nulls.

    A client counts once per loan. Loans are pre-aggregated by client to avoid skew in the join.
    """
    loan_features, client_features = (
        FeatureColumns(
            (), tuple(name for name in CATEGORICAL_FEATURES if name in df.columns)
        )
        for df in (loans, clients)
    )
    borrowers = loans.groupBy("client_id").count().join(clients, "client_id", "left")
    counts = materialize(
        value_counts(loans, loan_features).union(
            value_counts(borrowers, client_features, n="sum(count)")
        )
    )
    mode = "min_by(category, struct(category IS NULL, -n, category))"
    imputation_stats = counts.groupBy("feature").agg(
        *named_columns(mode=mode, n_null=total("n", "category IS NULL"))
    )
    ranked = running_totals(
        counts.dropna(subset="category"), ["category"], {"k": "1"}, ["feature"]
    )
    return join_summary(
        ranked, imputation_stats, ["feature"], n_rows=len(CATEGORICAL_FEATURES)
    ).select(
        "feature",
        "category",
        *named_columns(
            n_loans="n",
            position="int(k_running - 1)",
            is_mode="category = mode",
            n_after_fill="n + if(category = mode, n_null, 0)",
        ),
    )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str] = NUMERIC_FEATURES,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate quantiles in one scan using small sketches, with rank error up to ``1/accuracy``."""
    probabilities = array_of(literal(percentile / 100) for percentile in percentiles)
    sketches = {
        name: f"struct(count({name}) AS n, percentile_approx(double({name}), {probabilities}, {accuracy})"
        " AS values)"
        for name in columns
    }
    return (
        df.agg(*named_columns(**sketches))
        .select(
            explode_records(
                {"feature": literal(name), "sketch": name} for name in columns
            )
        )
        .selectExpr(
            "*", f"posexplode({array_of(map(str, percentiles))}) AS (index, percent)"
        )
        .select(
            "feature",
            "percent",
            *named_columns(n_present="sketch.n", estimate="sketch.values[index]"),
        )
    )
