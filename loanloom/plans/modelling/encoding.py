"""Feature encoding: impute missing values, scale numeric features and one-hot encode categories.

Categories are joined from a lookup table, so features can have arbitrarily high cardinality.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.functions.conversions import finite
from loanloom.functions.sql_text import array_of, literal, named_columns
from loanloom.plans.features.distributions import FeatureColumns, summarise_features
from loanloom.plans.modelling.scorecard import CATEGORY, NUMERIC, look_up_categories
from loanloom.schemas import TableSpec
from loanloom.sources.storage import materialize
from loanloom.sources.warehouse import Warehouse

# One row per model input. ``index`` is relative to the feature; numeric features have no category.
ENCODING = TableSpec(
    "dwh",
    "encoding",
    {
        "sample": "int",
        "feature_no": "bigint",
        "feature": "string",
        "category": "string",
        "index": "bigint",
        "n_rows": "bigint",
        "median": "double",
        "divisor": "double",
        "missing_category": "string",
    },
)


@dataclass(frozen=True)
class FeatureBlock:
    """A feature's slice of the input vector (``start``, ``width``) and its imputation values."""

    feature: str
    kind: str
    width: int
    fill_text: str
    fill_number: float
    divisor: float
    start: int

    @property
    def scaled(self) -> str:
        """The SQL expression that imputes and scales a numeric feature."""
        imputed_expr = f"coalesce({finite(self.feature)}, {literal(self.fill_number)})"
        return f"{imputed_expr} / {literal(self.divisor)}"

    @property
    def centre(self) -> float:
        """The scaled imputation value of a numeric feature."""
        return self.fill_number / self.divisor


@dataclass(frozen=True)
class Encoding:
    """A fitted feature encoding for one or more training samples.

    Numeric features come first, followed by each categorical feature's sorted categories. Numeric
    features are scaled but not centred. Features with no values in training are dropped, and
    unseen categories encode as all zeros.
    """

    table: DataFrame
    blocks: Mapping[int, Sequence[FeatureBlock]]

    @classmethod
    def of(cls, encoding_df: DataFrame) -> Encoding:
        """Build an encoding from a stored or materialized table with the ``ENCODING`` schema."""
        mode_expr = "min_by(category, struct(-n_rows, category))"
        blocks_df = encoding_df.groupBy("sample", "feature_no", "feature").agg(
            *named_columns(
                kind=f"if(count(category) = 0, {literal(NUMERIC)}, {literal(CATEGORY)})",
                width="count(*)",
                fill_text=f"coalesce(max(missing_category), {mode_expr}, '')",
                fill_number="coalesce(max(median), 0D)",
                divisor="coalesce(max(divisor), 1D)",
            )
        )
        blocks = defaultdict(list)
        for sample, _, *fields in sorted(blocks_df.collect()):
            blocks[sample].append(
                FeatureBlock(*fields, sum(block.width for block in blocks[sample]))
            )
        return cls(encoding_df, blocks)

    @classmethod
    def load(cls, warehouse: Warehouse) -> Encoding:
        """Load the most recently saved encoding to apply it to new data."""
        return cls.of(warehouse.read(ENCODING))

    def save(self, warehouse: Warehouse, label: str) -> None:
        """Save a standalone encoding. A fitted model's encoding is saved with its weights."""
        warehouse.table(ENCODING).replace(self.table, label)

    def of_kind(self, kind: str, sample: int = 0) -> list[FeatureBlock]:
        return [block for block in self.blocks[sample] if block.kind == kind]

    def width(self, sample: int = 0) -> int:
        return sum(block.width for block in self.blocks[sample])

    def terms(self) -> DataFrame:
        """Return the model terms and their vector ``position`` per ``sample``, without weights."""
        block_records = [
            {"sample": sample, **asdict(block)}
            for sample, blocks in self.blocks.items()
            for block in blocks
        ]
        blocks_df = self.table.sparkSession.createDataFrame(
            pa.Table.from_pylist(block_records)
        )
        inputs_df = self.table.select("sample", "feature", "category", "index")
        return inputs_df.join(blocks_df, ["sample", "feature"]).select(
            *("sample", "kind", "feature", "fill_text", "fill_number", "divisor"),
            *named_columns(
                position="start + index",
                term="concat_ws('=', feature, category)",
                category="coalesce(category, '')",
            ),
        )

    def dense(self, df: DataFrame) -> DataFrame:
        """Add a ``features`` column with the encoded input as a dense array of doubles."""
        numeric_array = array_of(block.scaled for block in self.of_kind(NUMERIC))
        array_exprs = [f"CAST({numeric_array} AS array<double>)"] + [
            f"transform(sequence(0, {block.width - 1}), k -> double(k <=> _of_{block.feature}))"
            for block in self.of_kind(CATEGORY)
        ]
        features = named_columns(features=f"concat({', '.join(array_exprs)})")
        return self._with_indexes(df, 0).select(*df.columns, *features)

    def covariances(self, sample_df: DataFrame, sample: int) -> np.ndarray:
        """Compute the covariance matrix of the numeric inputs over a sample's rows in one pass."""
        centred_exprs = self._centred(sample)
        if not centred_exprs:
            return np.empty((0, 0))
        # Row 0 (the constant factor) holds the means; the other rows hold the second moments.
        factors_expr = (
            f"posexplode({array_of(['1D', *centred_exprs])}) AS (place, factor)"
        )
        moments_df = (
            sample_df.select(*named_columns(**centred_exprs))
            .selectExpr("*", factors_expr)
            .groupBy("place")
            .agg(
                *named_columns(
                    means=array_of(f"avg(factor * {name})" for name in centred_exprs)
                )
            )
        )
        means, *second_moments = (row.means for row in sorted(moments_df.collect()))
        return np.array(second_moments) - np.outer(means, means)

    def centred_vectors(
        self, sample_df: DataFrame, sample: int, axes: np.ndarray
    ) -> DataFrame:
        """Add a sparse ``features`` vector to a sample's rows, with the numeric inputs rotated.

        Numeric inputs are centred by subtracting ``centre``, then projected onto the columns of
        ``axes``. Centring affects only the intercept and keeps the fit numerically stable for large,
        low-variance features. Spark ML's encoders would embed every category in the query plan as
        column metadata, so the vector is built directly as Spark ML's underlying struct.
        """
        centred_exprs = self._centred(sample)
        entries = {
            str(k): " + ".join(
                f"{literal(weight)} * {name}"
                for weight, name in zip(axis, centred_exprs)
            )
            for k, axis in enumerate(axes.T.tolist())
        }
        for block in self.of_kind(CATEGORY, sample):
            entries[f"int({block.start} + _of_{block.feature})"] = "1D"
        vector_expr = f"""struct(0Y AS type, {self.width(sample)} AS size,
            {array_of(entries)} AS indices, {array_of(entries.values())} AS values)"""
        inputs_df = self._with_indexes(sample_df, sample).select(
            "*", *named_columns(**centred_exprs)
        )
        return inputs_df.select(
            *sample_df.columns, *named_columns(features=vector_expr)
        )

    def _centred(self, sample: int) -> dict[str, str]:
        return {
            f"_centred_{block.start}": f"{block.scaled} - {literal(block.centre)}"
            for block in self.of_kind(NUMERIC, sample)
        }

    def _with_indexes(self, df: DataFrame, sample: int) -> DataFrame:
        encoding_df = self.table.filter(f"sample = {sample}")
        category_exprs = {
            block.feature: f"coalesce(string({block.feature}), {literal(block.fill_text)})"
            for block in self.of_kind(CATEGORY, sample)
        }
        lookup_df = encoding_df.selectExpr(
            "0 AS card", "feature", "category", "index AS value"
        )
        return look_up_categories(df, category_exprs, lookup_df, self.width(sample))


def fit_encoding(
    df: DataFrame,
    features: FeatureColumns,
    missing_category: str | None = None,
    sample_expr: str = "0",
) -> Encoding:
    """Fit medians, scales, modes and categories for each value of ``sample_expr`` in one pass.

    Null categories are imputed with the mode, or treated as a separate category if
    ``missing_category`` is set.
    """
    fill_expr = f"string({literal(missing_category)})"
    prepared_df = df.select(
        *features.numeric,
        *named_columns(
            **{
                name: f"coalesce(string({name}), {fill_expr})"
                for name in features.categorical
            }
        ),
        *named_columns(sample=sample_expr),
    )
    feature_no_expr = (
        f"array_position({array_of(map(literal, features.names))}, feature)"
    )
    encoding_df = (
        summarise_features(prepared_df, features, ["sample"])
        .filter("n_present > 0 OR category IS NOT NULL")
        .select(
            "*", *named_columns(feature_no=feature_no_expr, missing_category=fill_expr)
        )
    )
    return Encoding.of(materialize(encoding_df.select(*ENCODING.columns)))
