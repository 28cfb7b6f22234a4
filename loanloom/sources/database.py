"""JDBC source for relational tables and sink for scores."""

from __future__ import annotations

import os
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.constraints import enforce_constraints
from loanloom.schemas import SCORES
from loanloom.sources.storage import unique_name

SETTINGS_PREFIX = "spark.loanloom.database"
URL_SETTING = f"{SETTINGS_PREFIX}.url"
ROWS_PER_BATCH = 50_000


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``options`` holds extra JDBC options such as ``user`` and ``password``.

    ``connections`` is the maximum number of tasks that may use the database concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Create an instance from the URL and optional credentials in the session config."""
        url = spark.conf.get(URL_SETTING, None)
        if not url:
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        credentials = {
            name: spark.conf.get(f"{SETTINGS_PREFIX}.{name}", None)
            for name in ("user", "password")
        }
        return cls(
            spark, url, {name: value for name, value in credentials.items() if value}
        )

    @classmethod
    def for_trial(cls, spark: SparkSession) -> Database:
        """Return the configured database, falling back to embedded Derby in local mode."""
        is_local_mode = re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
        if spark.conf.get(URL_SETTING, None) or not is_local_mode:
            return cls.from_settings(spark)
        spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
        return cls(spark, f"jdbc:derby:memory:loanloom_{unique_name()};create=true")

    def read(
        self, table: str, key: str | None = None, boundaries: Sequence[int] = ()
    ) -> DataFrame:
        """Read a table or view with one partition per ``key`` range and lowercase column names."""
        predicates = None
        if boundaries:
            inner_predicates = (
                f"{key} >= {low} AND {key} < {high}"
                for low, high in pairwise(boundaries)
            )
            predicates = [
                f"{key} < {boundaries[0]} OR {key} IS NULL",
                *inner_predicates,
                f"{key} >= {boundaries[-1]}",
            ]
        df = self.spark.read.jdbc(
            self.url,
            table,
            predicates=predicates,
            properties={"fetchsize": "10000", **self.options},
        )
        return df.toDF(*(name.lower() for name in df.columns))

    def even_cuts(self, df: DataFrame, key: str) -> list[int]:
        """Return quantile-based partition boundaries that balance rows across connections."""
        probabilities = [step / self.connections for step in range(1, self.connections)]
        return sorted(
            {int(quantile) for quantile in df.approxQuantile(key, probabilities, 0.01)}
        )

    def equal_steps(self, table: str, key: str) -> list[int]:
        """Return partition boundaries that give each connection an equal-width key range."""
        bounds_query = f"(SELECT MIN({key}) AS low_key, MAX({key}) AS high_key FROM {table}) bounds"
        low, high = self.read(bounds_query).first()
        steps = range(1, self.connections) if low is not None else ()
        return sorted({low + (high - low) * step // self.connections for step in steps})

    def replace_scores(self, scores_df: DataFrame, table: str) -> None:
        """Truncate and reload the score table, creating it if it does not exist.

        Constraints are checked first so that invalid input never wipes the existing scores.
        """
        scores_df = scores_df.selectExpr(
            "bigint(loan_id) AS loan_id", "double(pd_score) AS pd_score"
        )
        enforce_constraints(scores_df, SCORES)
        try:
            self.execute(f"SELECT 1 FROM {table} WHERE 1 = 0")
        except Py4JJavaError:
            self.execute(
                f"CREATE TABLE {table}"
                " (loan_id BIGINT NOT NULL PRIMARY KEY, pd_score DOUBLE PRECISION)"
            )
        # Each connection inserts sequentially into its own range of the primary key index.
        sorted_df = scores_df.repartitionByRange("loan_id").sortWithinPartitions(
            "loan_id"
        )
        sorted_df.write.options(
            truncate=True, batchsize=ROWS_PER_BATCH, numPartitions=self.connections
        ).jdbc(self.url, table, mode="overwrite", properties=dict(self.options))

    def execute(self, statement: str) -> None:
        """Execute a statement that Spark's JDBC source does not support, such as adding a key."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.createStatement().execute(statement)
        finally:
            connection.close()
