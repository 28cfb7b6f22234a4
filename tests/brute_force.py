"""Naive single-process reference implementations of the jobs, for small inputs only."""

from __future__ import annotations

import numpy as np
import pandas as pd

from loanloom import plain_sql
from loanloom.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from tests.support import run_sql


def table(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(plain_sql.build_statement(name), data_dir).to_pandas()


def load_loans_with_features(data_dir: str) -> pd.DataFrame:
    loans = table("model_dataset", data_dir).set_index("loan_id")
    return loans.assign(label=(loans.default_flag == 1).astype(int))


def parse_csv(text: str) -> list[list[str]] | None:
    """Parse CSV character by character; return None on malformed quoting or line endings."""
    records = []
    fields = []
    field = ""
    state = "record start"
    for char in text.removeprefix("\N{BYTE ORDER MARK}"):
        if state == "quoted":
            state, field = (
                ("after quote", field) if char == '"' else (state, field + char)
            )
        elif char == "\n":
            if state not in ("record start", "record start, CR"):
                records.append([*fields, field])
            fields, field, state = [], "", "record start"
        elif state.endswith("CR"):
            return None
        elif char == "\r":
            state += ", CR"
        elif char == ",":
            fields = [*fields, field]
            field = ""
            state = "cell start"
        elif char == '"' and state != "bare":
            state, field = "quoted", field + ('"' if state == "after quote" else "")
        elif char == '"' or state == "after quote":
            return None
        else:
            state, field = "bare", field + char
    if state == "quoted" or state.endswith("CR"):
        return None
    return records if state == "record start" else [*records, [*fields, field]]


def compare_score_pairs(labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Compare defaults (rows) to non-defaults (columns): 1 if scored higher, 0.5 if tied, else 0."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[None, labels == 0]) + 1) / 2


def auc(labels: np.ndarray, scores: np.ndarray) -> float:
    return compare_score_pairs(labels, scores).mean()


class LogisticModel:
    """Feature encoding and class-balanced, L2-penalised logistic regression on dense arrays."""

    def __init__(self, train_df: pd.DataFrame, c: float = 1.0):
        numeric_df = self._numbers(train_df).dropna(axis=1, how="all")
        self.medians = numeric_df.median()
        imputed_df = numeric_df.fillna(self.medians)
        self.divisors = imputed_df.std(ddof=0).where(imputed_df.nunique() > 1, 1.0)
        category_counts = {
            name: train_df[name].value_counts() for name in CATEGORICAL_FEATURES
        }
        self.counts = {
            name: counts.sort_index()
            for name, counts in category_counts.items()
            if len(counts)
        }

        self.x = self.encode(train_df)
        self.y = train_df.label.to_numpy()
        self.say = c * len(self.y) / (2 * np.bincount(self.y))[self.y]
        self.penalised = (self.x.columns != "intercept").astype(float)
        x = self.x.to_numpy()
        weights = np.zeros(self.x.shape[1])
        for _ in range(80):
            p = 1 / (1 + np.exp(-x @ weights))
            gradient = x.T @ (self.say * (p - self.y)) + self.penalised * weights
            hessian = (x.T * self.say * p * (1 - p)) @ x + np.diag(self.penalised)
            weights -= np.linalg.solve(hessian, gradient) / 2
        assert np.abs(gradient).max() < 1e-6
        self.weights = pd.Series(weights, self.x.columns)

    def encode(self, df: pd.DataFrame) -> pd.DataFrame:
        x = self._numbers(df)[self.medians.index].fillna(self.medians) / self.divisors
        for name, counts in self.counts.items():
            for category in counts.index:
                x[f"{name}={category}"] = (
                    df[name].fillna(counts.idxmax()) == category
                ) * 1.0
        return x.assign(intercept=1.0)

    def objective(self, weights: pd.Series) -> float:
        weights = weights[self.x.columns].to_numpy()
        z = self.x.to_numpy() @ weights
        return (
            self.say @ (np.logaddexp(0, z) - self.y * z)
            + self.penalised @ weights**2 / 2
        )

    def score(self, df: pd.DataFrame) -> pd.Series:
        return np.exp(-np.logaddexp(0, -(self.encode(df) @ self.weights)))

    @staticmethod
    def _numbers(df: pd.DataFrame) -> pd.DataFrame:
        return (
            df[list(NUMERIC_FEATURES)].astype(float).replace([np.inf, -np.inf], np.nan)
        )
