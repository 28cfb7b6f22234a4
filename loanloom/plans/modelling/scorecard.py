"""Logistic regression models and their feature encoding, stored as a table of terms.

Each term contributes its weight times a value to the log-odds. For a numeric term, the value is
the feature (imputed with ``fill_number``) divided by ``divisor``. For a categorical term, it is 1
if the feature (imputed with ``fill_text``) equals ``category``, else 0. Scoring is plain SQL: a few
constants per feature and a category lookup join, with no ML runtime or Python workers.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, Row

from loanloom.functions import risk
from loanloom.functions.conversions import finite
from loanloom.functions.sql_text import array_of, literal, map_lookup, named_columns
from loanloom.operators.skew import join_summary
from loanloom.schemas import MODEL_TERMS
from loanloom.sources.storage import materialize
from loanloom.sources.warehouse import Tables, Warehouse

INTERCEPT = "intercept"
NUMERIC = "numeric"
CATEGORY = "category"


@dataclass(frozen=True)
class Scorecard:
    """One or more models, identified by the zero-based scorecard ID ``card`` in ``terms``.

    ``outline`` has one row per scorecard and feature, regardless of cardinality. The ``card``
    parameter of a method is a SQL expression that selects the model for each row.
    """

    terms: DataFrame
    outline: Sequence[Row]

    @classmethod
    def of(cls, terms: DataFrame) -> Scorecard:
        """Build a scorecard from a stored or materialized table with the ``MODEL_TERMS`` schema."""
        terms = terms if "card" in terms.columns else terms.selectExpr("*", "0 AS card")
        slope_expr = _clamp("weight / divisor")
        missing_expr = f"""CASE kind
            WHEN {literal(NUMERIC)} THEN {_clamp(f"fill_number * {slope_expr}")}
            WHEN {literal(CATEGORY)} THEN if(fill_text = category, weight, 0D)
            ELSE weight END"""
        name_expr = f"if(kind = {literal(INTERCEPT)}, '', feature)"
        summary_df = terms.groupBy("card", "kind", *named_columns(name=name_expr)).agg(
            *named_columns(
                n_terms="count(*)",
                slope=_clamp(f"sum({slope_expr})"),
                if_missing=_clamp(f"sum({missing_expr})"),
            )
        )
        return cls(terms, sorted(summary_df.collect()))

    @classmethod
    def load(cls, source: Tables) -> Scorecard:
        """Load the most recently saved model."""
        model = cls.of(source.read(MODEL_TERMS))
        if not model.cards:
            raise LookupError("there is no saved model; train one first")
        return model

    def save(self, warehouse: Warehouse, label: str) -> None:
        """Save scorecard 0 as the current model. Earlier versions are retained but not loaded."""
        warehouse.table(MODEL_TERMS).replace(self.terms.filter("card = 0"), label)

    @property
    def cards(self) -> set[int]:
        """The available scorecard IDs."""
        return {row.card for row in self.outline}

    def features(self, kind: str) -> list[str]:
        return sorted({row.name for row in self.outline if row.kind == kind})

    def score(
        self, df: DataFrame, card: str = "0", output_col: str = "pd_score"
    ) -> DataFrame:
        """Add a probability of default column, which is null where ``card`` matches no model."""
        score_cols = named_columns(
            **{output_col: self.probability(self.points(card), card)}
        )
        return self.look_up(df, card).select(*df.columns, *score_cols)

    def look_up(self, df: DataFrame, card: str = "0") -> DataFrame:
        """Add the category weight columns required by ``points`` and ``count_unknown``."""
        category_exprs = {name: f"string({name})" for name in self.features(CATEGORY)}
        n_terms = sum(row.n_terms for row in self.outline)
        return look_up_categories(
            df, category_exprs, self._category_points, n_terms, card
        )

    def points(self, card: str = "0") -> dict[str, str]:
        """Return a SQL expression for each feature's contribution to the log-odds."""
        contributions = {}
        for name in self.features(NUMERIC):
            slope = self._constant(name, "slope", card)
            missing = self.missing_points(name, card)
            contributions[name] = f"coalesce({finite(name)} * {slope}, {missing})"
        for name in self.features(CATEGORY):
            missing = self.missing_points(name, card)
            contributions[name] = (
                f"if({name} IS NULL, {missing}, coalesce(_of_{name}, 0D))"
            )
        return contributions

    def missing_points(self, feature: str, card: str = "0") -> str:
        """Return SQL for the feature's log-odds contribution when its value is missing."""
        return self._constant(feature, "if_missing", card)

    def probability(self, contributions: Mapping[str, str], card: str = "0") -> str:
        """Return SQL for the probability, summing the intercept and contributions in order.

        If overflows of opposite sign produce NaN, the log-odds fall back to zero.
        """
        log_odds = " + ".join([self.missing_points("", card), *contributions.values()])
        return risk.logistic(f"nanvl({log_odds}, 0D)")

    def count_unknown(self, categorical_cols: Sequence[str]) -> str:
        """Return SQL that counts a row's non-null categories with no term in the model."""
        weight_cols = {name: f"_of_{name}" for name in self.features(CATEGORY)}
        return " + ".join(
            f"int({name} IS NOT NULL AND {weight_cols.get(name, 'NULL')} IS NULL)"
            for name in categorical_cols
        )

    def to_pipeline(self) -> PipelineModel:
        """Convert to a Spark ML pipeline that embeds all terms and runs without this package."""
        category_weights = {name: {} for name in self.features(CATEGORY)}
        for row in self._category_points.filter("card = 0").toLocalIterator():
            category_weights[row.feature][row.category] = row.value
        lookup_sql = "".join(
            f", {map_lookup([category_weights[name]], name)} AS _of_{name}"
            for name in category_weights
        )
        temp_cols = ", ".join(
            ["_scored", *(f"_of_{name}" for name in category_weights)]
        )
        statement = f"""SELECT * EXCEPT ({temp_cols}), {self.probability(self.points())} AS pd_score
            FROM (SELECT *, true AS _scored{lookup_sql} FROM __THIS__)"""
        return PipelineModel([SQLTransformer(statement=statement)])

    @cached_property
    def _category_points(self) -> DataFrame:
        category_terms = self.terms.filter(f"kind = {literal(CATEGORY)}")
        weights_df = category_terms.groupBy("card", "feature", "category").agg(
            *named_columns(value="sum(weight)")
        )
        return materialize(weights_df)

    def _constant(self, feature: str, field: str, card: str) -> str:
        values_by_card = dict.fromkeys(self.cards, 0.0)
        values_by_card |= {
            row.card: row[field] for row in self.outline if row.name == feature
        }
        values = map(values_by_card.get, range(max(values_by_card, default=0) + 1))
        return f"double(get({array_of(map(literal, values))}, {card}))"


def look_up_categories(
    df: DataFrame,
    category_exprs: Mapping[str, str],
    lookup_df: DataFrame,
    max_lookup_rows: int,
    card: str = "0",
) -> DataFrame:
    """Add ``_of_<feature>`` for each feature: its ``value`` in ``lookup_df``, or null if unmatched.

    ``lookup_df`` has columns ``card``, ``feature``, ``category`` and ``value``, and at most
    ``max_lookup_rows`` rows. The join key is a single string so that all features can reuse one
    broadcast when the lookup table is small.
    """
    keyed_df = lookup_df.select(
        *named_columns(_key="concat(card, ' ', feature, '=', category)"), "value"
    )
    for name, category_expr in category_exprs.items():
        df = df.select(
            "*",
            *named_columns(
                _key=f"concat({card}, {literal(f' {name}=')}, {category_expr})"
            ),
        )
        values_df = keyed_df.withColumnRenamed("value", f"_of_{name}")
        df = join_summary(df, values_df, ["_key"], "left", n_rows=max_lookup_rows).drop(
            "_key"
        )
    return df


def _clamp(expr: str) -> str:
    max_double = literal(sys.float_info.max)
    return f"least(greatest({expr}, -{max_double}), {max_double})"
