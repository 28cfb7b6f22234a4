"""Classification metrics at a fixed threshold, computed from ``defaulted`` and ``pd_score``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanloom.functions import risk
from loanloom.functions.sql_text import explode_records, literal, named_columns, total
from loanloom.operators.ranking import AUC, cumulative_counts_by_score

# Confusion matrix cells, keyed by (actual, predicted).
_CONFUSION_CELLS = {(0, 0): "tn", (0, 1): "fp", (1, 0): "fn", (1, 1): "tp"}
_TOTAL_COUNT = "(tn + fp + fn + tp)"
_METRICS = ("precision", "recall", "f1")


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _class_metrics(tp: str, fp: str, fn: str) -> dict[str, str]:
    return {
        "precision": _safe_divide(tp, f"{tp} + {fp}"),
        "recall": _safe_divide(tp, f"{tp} + {fn}"),
        "f1": _safe_divide(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
        "support": f"({tp} + {fn})",
    }


_OTHERS = _class_metrics("tn", "fn", "fp")
_DEFAULTS = _class_metrics("tp", "fp", "fn")
_MACRO_AVG = {name: f"({_OTHERS[name]} + {_DEFAULTS[name]}) / 2" for name in _METRICS}
_WEIGHTED_AVG = {
    name: _safe_divide(
        " + ".join(f"{c[name]} * {c['support']}" for c in (_OTHERS, _DEFAULTS)),
        _TOTAL_COUNT,
    )
    for name in _METRICS
}
_ACCURACY = _safe_divide("tn + tp", _TOTAL_COUNT)


def confusion_matrix(
    scored_df: DataFrame, threshold: float = risk.THRESHOLD
) -> DataFrame:
    """Return the loan count for each (actual, predicted) pair, always as four rows."""
    return _confusion_counts(scored_df, threshold).select(
        explode_records(
            {"actual": str(actual), "predicted": str(predicted), "n_loans": cell}
            for (actual, predicted), cell in _CONFUSION_CELLS.items()
        )
    )


def report(scored_df: DataFrame, threshold: float = risk.THRESHOLD) -> DataFrame:
    """Return per-class and averaged precision, recall and F1. Division by zero yields 0."""
    metrics_by_label = {
        "0": _OTHERS,
        "1": _DEFAULTS,
        "macro avg": {**_MACRO_AVG, "support": _TOTAL_COUNT},
        "weighted avg": {**_WEIGHTED_AVG, "support": _TOTAL_COUNT},
    }
    rows = explode_records(
        {"label": literal(label), **metrics}
        for label, metrics in metrics_by_label.items()
    )
    return _confusion_counts(scored_df, threshold).select(
        rows, *named_columns(accuracy=_ACCURACY)
    )


def holdout_summary(
    scored_df: DataFrame, threshold: float = risk.THRESHOLD
) -> DataFrame:
    """Return one row of model sign-off metrics for the test set (``in_test``)."""
    # Mask the label and score of training loans so they are counted but belong to neither class.
    masked_df = scored_df.select(
        "in_test",
        *named_columns(
            defaulted="if(in_test, defaulted, NULL)",
            pd_score="if(in_test, pd_score, NULL)",
        ),
    )
    is_flagged = risk.flagged(threshold)
    return (
        cumulative_counts_by_score(masked_df, trained="count_if(NOT in_test)")
        .agg(
            *named_columns(
                n_train=total("trained"),
                n_test=total("defaults + others"),
                tn=total("others", f"NOT {is_flagged}"),
                fp=total("others", is_flagged),
                fn=total("defaults", f"NOT {is_flagged}"),
                tp=total("defaults", is_flagged),
                roc_auc=AUC,
            )
        )
        .select(
            "*",
            *named_columns(
                accuracy=_ACCURACY,
                default_precision=_DEFAULTS["precision"],
                default_recall=_DEFAULTS["recall"],
                weighted_f1=_WEIGHTED_AVG["f1"],
            ),
        )
    )


def _confusion_counts(scored_df: DataFrame, threshold: float) -> DataFrame:
    counts = {
        cell: f"count_if(defaulted = {actual} AND int({risk.flagged(threshold)}) = {predicted})"
        for (actual, predicted), cell in _CONFUSION_CELLS.items()
    }
    return scored_df.agg(*named_columns(**counts))
