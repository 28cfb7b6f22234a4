"""Logistic regression training: feature encoding, class weights and coefficients.

Every model, regardless of feature count, is fitted with Spark ML's L-BFGS on sparse vectors. It
minimises half the squared L2 norm of the coefficients plus C times the weighted log loss; the
intercept is not regularised.

Amounts and payment counts are strongly correlated, which slows L-BFGS convergence. Numeric features
are therefore rotated onto their principal axes, and the fitted coefficients are rotated back.
A rotation changes neither the scores nor the L2 penalty, so the optimum is unchanged.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from loanloom.functions import risk
from loanloom.functions.sql_text import literal, named_columns
from loanloom.operators.concurrency import background, run_concurrently
from loanloom.plans.features.distributions import FeatureColumns
from loanloom.plans.modelling.encoding import Encoding, fit_encoding
from loanloom.plans.modelling.scorecard import CATEGORY, INTERCEPT, NUMERIC, Scorecard
from loanloom.schemas import MODEL_TERMS
from loanloom.sources.storage import escape_glob, materialize, scratch_folder

log = logging.getLogger(__name__)

# Each iteration runs a Spark job, so keep partitions large enough to amortise task startup.
ROWS_PER_TASK = 200_000

_TRAINING_SCHEMA = (
    StructType()
    .add("features", VectorUDT())
    .add("label", "integer")
    .add("say", "double")
)


@dataclass(frozen=True)
class FitSettings:
    """Training options. ``balanced`` gives both classes the same total weight."""

    balanced: bool = True
    missing_category: str | None = None
    max_iterations: int = 300
    tolerance: float = 1e-8


@dataclass(frozen=True)
class Solution:
    """Fitted intercept, coefficients, objective value and convergence status for one sample."""

    sample: int
    intercept: float
    weights: np.ndarray
    objective: float
    iterations: int
    converged: bool

    def __str__(self) -> str:
        status = "converged" if self.converged else "not converged"
        return f"{status} after {self.iterations} iterations, objective {self.objective:.6f}"


@dataclass(frozen=True)
class Fit:
    """Fitted models and their solutions, keyed by scorecard ID. Falsy if no model was fitted."""

    model: Scorecard
    solutions: Mapping[int, Solution]

    def __bool__(self) -> bool:
        return bool(self.solutions)

    def __str__(self) -> str:
        return "; ".join(map(str, self.solutions.values()))


@dataclass(frozen=True)
class _TrainingSet:
    """A sample's Spark ML vectors and the rotation matrix applied to its numeric features."""

    vectors: DataFrame
    axes: np.ndarray


def with_default_label(dataset: DataFrame) -> DataFrame:
    """Add the binary label ``defaulted`` to the modelling view and materialize it for reuse."""
    return materialize(
        dataset.select("*", *named_columns(defaulted=risk.defaulted("default_flag")))
    )


def fit_models(
    df: DataFrame,
    features: FeatureColumns,
    c_values: Sequence[float] = (1.0,),
    settings: FitSettings = FitSettings(),
    label: str = "defaulted",
    samples: str = "array(0)",
) -> Fit:
    """Fit one model per sample and inverse regularisation strength C on a materialized DataFrame.

    ``samples`` is a SQL expression for the IDs of the samples a row belongs to. ``label`` is an
    expression in [0, 1] and may reference ``sample``. Encoding and class weights are fitted per
    sample, and single-class samples are skipped. The scorecard ID for the k-th C value is
    ``sample * len(c_values) + k``.
    """
    spark = df.sparkSession
    df = df.select("*", *named_columns(sample=f"explode({samples})"))
    df = df.select("sample", *features.names, *named_columns(label=f"double({label})"))
    encoding, sample_sizes = run_concurrently(
        spark,
        lambda: fit_encoding(df, features, settings.missing_category, "sample"),
        df.groupBy("sample")
        .agg(*named_columns(n="count(*)", ones="sum(label)"))
        .collect,
    )
    sample_sizes = [size for size in sorted(sample_sizes) if 0 < size.ones < size.n]
    with scratch_folder(spark) as folder, background(spark) as submit:
        training_set_futures = [
            submit(
                _build_training_set, df, encoding, size, min(c_values), settings, folder
            )
            for size in sample_sizes
        ]
        fit_futures = {}
        for size, training_set_future in zip(sample_sizes, training_set_futures):
            for card, c in enumerate(c_values, start=size.sample * len(c_values)):
                fit_futures[card] = submit(
                    _fit_logistic_regression,
                    training_set_future.result(),
                    encoding,
                    size,
                    c,
                    settings,
                )
    solutions = {card: future.result() for card, future in fit_futures.items()}
    return Fit(_build_scorecard(encoding, solutions), solutions)


def compute_class_weights(df: DataFrame) -> DataFrame:
    """Return the count, proportion and balanced weight of each class present in ``defaulted``."""
    return (
        df.agg(
            *named_columns(
                sizes="array(count_if(defaulted = 0), count_if(defaulted = 1))"
            )
        )
        .selectExpr(
            "posexplode(sizes) AS (default_flag, n_loans)",
            "sizes[0] + sizes[1] AS n",
            "size(array_remove(sizes, 0L)) AS n_classes",
        )
        .filter("n_loans > 0")
        .select(
            "*", *named_columns(share="n_loans / n", weight="n / (n_classes * n_loans)")
        )
        .drop("n", "n_classes")
    )


def _build_training_set(
    df: DataFrame,
    encoding: Encoding,
    size: Row,
    c: float,
    settings: FitSettings,
    folder: str,
) -> _TrainingSet | None:
    """Write a sample to Parquet and read it back as Spark ML vectors.

    A fractional label is expanded into one row per class, weighted proportionally. Returns None
    if the sample has no encoded features.
    """
    if not encoding.width(size.sample):
        return None
    negative_weight, positive_weight = (
        literal(size.n / (2 * class_count) if settings.balanced else 1.0)
        for class_count in (size.n - size.ones, size.ones)
    )
    weighted_labels = f"posexplode(array((1 - label) * {negative_weight}, label * {positive_weight})) AS (label, say)"
    sample_df = df.filter(f"sample = {size.sample}")
    axes = _compute_principal_axes(
        encoding.covariances(sample_df, size.sample), 1 / (c * size.n)
    )
    vectors_df = encoding.centred_vectors(sample_df, size.sample, axes)
    path = f"{folder}/{size.sample}"
    vectors_df.selectExpr("features", weighted_labels).filter("say > 0").write.parquet(
        path
    )
    training_df = df.sparkSession.read.schema(_TRAINING_SCHEMA).parquet(
        escape_glob(path)
    )
    return _TrainingSet(training_df.coalesce(math.ceil(size.n / ROWS_PER_TASK)), axes)


def _compute_principal_axes(covariances: np.ndarray, min_variance: float) -> np.ndarray:
    """Return an orthogonal matrix that decorrelates features, leaving constant ones unchanged.

    Spark ML scales every feature to unit variance, which would make the penalty ill-conditioned
    along axes with variance below ``min_variance``. To avoid this, the axis with the next larger
    variance is mixed evenly into those axes.
    """
    non_constant = covariances.diagonal() > 0
    variances, eigenvectors = np.linalg.eigh(
        covariances[np.ix_(non_constant, non_constant)]
    )
    mixed_axes = eigenvectors[:, : np.searchsorted(variances, min_variance) + 1]
    mixing_matrix, _ = np.linalg.qr(np.ones((mixed_axes.shape[1], 1)), mode="complete")
    mixed_axes[:] = mixed_axes[:, ::-1] @ mixing_matrix.T
    axes = np.eye(len(covariances))
    axes[np.ix_(non_constant, non_constant)] = eigenvectors
    return axes


def _fit_logistic_regression(
    training_set: _TrainingSet | None,
    encoding: Encoding,
    size: Row,
    c: float,
    settings: FitSettings,
) -> Solution:
    """Fit a logistic regression, or an intercept-only model if ``training_set`` is None.

    Spark ML averages the loss over row weights that sum to n, so the penalty is also divided by n.
    """
    if training_set is None:
        base_rate = 0.5 if settings.balanced else size.ones / size.n
        loss = -base_rate * math.log(base_rate) - (1 - base_rate) * math.log1p(
            -base_rate
        )
        log_odds = math.log(base_rate / (1 - base_rate))
        return Solution(size.sample, log_odds, np.empty(0), c * size.n * loss, 0, True)
    model = LogisticRegression(
        weightCol="say",
        regParam=1 / (c * size.n),
        standardization=False,
        maxIter=settings.max_iterations,
        tol=settings.tolerance,
    ).fit(training_set.vectors)
    summary = model.summary
    intercept = model.intercept
    weights = model.coefficients.toArray().copy()
    loss = summary.objectiveHistory[-1] * c * size.n - weights @ weights / 2
    numeric_slice = slice(len(training_set.axes))
    weights[numeric_slice] = training_set.axes @ weights[numeric_slice]
    for block in encoding.of_kind(NUMERIC, size.sample):
        intercept -= block.centre * weights[block.start]
    # Each training row has exactly one category per feature, so moving their mean coefficient into
    # the intercept preserves scores and lowers the penalty. L-BFGS is slow in this direction.
    for block in encoding.of_kind(CATEGORY, size.sample):
        block_weights = weights[block.start : block.start + block.width]
        intercept += block_weights.mean()
        block_weights -= block_weights.mean()
    objective = float(loss + weights @ weights / 2)
    iterations = summary.totalIterations
    converged = iterations < settings.max_iterations
    solution = Solution(
        size.sample, intercept, weights, objective, iterations, converged
    )
    level = logging.INFO if converged else logging.WARNING
    log.log(level, "sample %d, C=%g: %s", size.sample, c, solution)
    return solution


def _build_scorecard(
    encoding: Encoding, solutions: Mapping[int, Solution]
) -> Scorecard:
    """Join coefficients to their encoding terms. The intercept (position -1) has no such term."""
    spark = encoding.table.sparkSession
    if not solutions:
        return Scorecard.of(spark.createDataFrame([], MODEL_TERMS.ddl))
    weights = pa.concat_tables(
        pa.table(
            {
                "card": np.full(len(solution.weights) + 1, card),
                "sample": np.full(len(solution.weights) + 1, solution.sample),
                "position": np.arange(-1, len(solution.weights)),
                "weight": np.r_[solution.intercept, solution.weights],
            }
        )
        for card, solution in solutions.items()
    )
    intercept_defaults = dict(
        zip(MODEL_TERMS.columns, (INTERCEPT, INTERCEPT, "", "", "", 0.0, 1.0))
    )
    terms = spark.createDataFrame(weights)
    if len(weights) > len(solutions):
        terms = terms.join(encoding.terms(), ["sample", "position"], "left").fillna(
            intercept_defaults
        )
    else:
        terms = terms.select(
            "*",
            *named_columns(**{k: literal(v) for k, v in intercept_defaults.items()}),
        )
    return Scorecard.of(materialize(terms.select("card", *MODEL_TERMS.columns)))
