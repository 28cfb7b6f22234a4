"""Quality filters with cutoffs calibrated to bound the false rejection rate, in pure Spark SQL.

Two base rules always apply: minimum word count and maximum repetition. Every other rule has a
nominal threshold, and a document's *severity* is its largest metric-to-threshold ratio. A cutoff
that suits one language may be too strict for another, so each stratum gets its own severity
cutoff: the strictest one for which an exact binomial test on documents labelled good shows a false
rejection rate of at most ``max_false_rejection``.

The candidate cutoffs are nested, so testing them from lenient to strict is a fixed-sequence test
and needs no multiple-testing correction. A Bonferroni correction across strata makes all bounds
hold simultaneously. (Angelopoulos et al., "Learn then Test", 2021.)

Text statistics are computed once per row. Only counts per stratum and cutoff are aggregated.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanloom.functions.sql_text import array_of, identifier, literal, named_columns
from loanloom.llm.corpus import TEXT, checkpoint
from loanloom.llm.spans import let
from loanloom.operators.skew import join_summary

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Rule name -> (SQL metric over the ``text_statistics`` columns, nominal threshold).
RULES = {
    "symbols": ("n_symbols / n_words", 0.1),
    "capitals": ("n_capitals / word_chars", 0.3),
    "non_letters": ("n_non_letters / word_chars", 0.4),
    "long_words": ("word_chars / n_words", 12.0),
    "repeated_lines": ("n_dup_lines / n_lines", 0.5),
}
CUTOFFS = (1.0, 1.25, 1.5, 2.0, 3.0, 4.0, 6.0, 8.0)

_WORD = literal(r"[^\x20\x09-\x0D]+")


@dataclass(frozen=True)
class RejectionBound:
    """Upper bound on the false rejection rate in each stratum, and its confidence level."""

    max_false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "the share must be between 0 and 1, the confidence between 0.5 and 1"
            )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    bound: RejectionBound = RejectionBound(),
    rules: Mapping[str, tuple[str, float]] = RULES,
    cutoffs: Sequence[float] = CUTOFFS,
) -> DataFrame:
    """Return ``doc_id``, ``stratum``, the ``text_statistics`` and filter results per input row.

    The result columns are ``base_failed``, ``severity``, ``worst_rule``, ``cutoff`` and ``kept``.
    ``labels`` must have ``doc_id`` and ``quality`` (1 means good). The bound applies to good
    documents that pass the base rules. A stratum with too few labels to validate any cutoff gets a
    null cutoff and is filtered by the base rules only; without labels, that is every stratum. A
    document whose severity equals the cutoff is kept.

    Null and empty texts have no words and fail the base rules. Long texts are not truncated. Null
    is treated as its own stratum. Duplicate rows are preserved, but identical texts count only
    once in calibration. A document is good if all its non-null labels are 1. Empty input yields
    empty output, and other columns are ignored.
    """
    rule_severities = array_of(
        f"struct(({metric}) / {literal(float(threshold))} AS severity, {literal(name)} AS worst_rule)"
        for name, (metric, threshold) in rules.items()
    )
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    doc_stats = checkpoint(
        docs.select(
            "doc_id",
            *named_columns(
                stratum=f"string({identifier(stratum_col)})", digest=f"xxhash64({TEXT})"
            ),
            *named_columns(counts=text_statistics(TEXT)),
        )
    )
    scored = (
        doc_stats.select("doc_id", "stratum", "digest", "counts.*")
        .select(
            "*",
            *named_columns(
                worst=f"if(n_words > 0, array_max({rule_severities}), NULL)"
            ),
        )
        .select("*", *named_columns(base_failed=base_failed), "worst.*")
        .drop("worst")
    )
    good_ids = (
        labels.groupBy("doc_id")
        .agg(*named_columns(is_good="bool_and(quality = 1)"))
        .filter("is_good")
    )
    holdout = (
        scored.filter("NOT base_failed")
        .join(good_ids, "doc_id", "left_semi")
        .select("stratum", "digest", "severity")
        .distinct()
    )
    stratum_cutoffs = checkpoint(calibrate_cutoffs(holdout, bound, cutoffs))
    with_cutoffs = join_summary(
        scored,
        stratum_cutoffs,
        ["stratum"],
        "left",
        nulls_match=True,
        spread_by=["doc_id", "digest"],
    )
    keep_condition = "NOT base_failed AND (cutoff IS NULL OR severity <= cutoff)"
    return with_cutoffs.drop("digest").select("*", *named_columns(kept=keep_condition))


def calibrate_cutoffs(
    holdout: DataFrame, bound: RejectionBound, cutoffs: Sequence[float] = CUTOFFS
) -> DataFrame:
    """Return the strictest ``cutoff`` per ``stratum`` that passes the binomial test for ``bound``.

    ``holdout`` holds the ``stratum`` and ``severity`` of documents labelled good.
    """
    rejection_counts = array_of(
        f"struct({cutoff} AS cutoff, count_if(severity > {cutoff}) AS n_rejected)"
        for cutoff in map(literal, map(float, cutoffs))
    )
    strata = checkpoint(
        holdout.groupBy("stratum").agg(
            *named_columns(n_good="count(*)", trials=rejection_counts)
        )
    )
    alpha = (1 - bound.confidence) / max(strata.count(), 1)
    max_rate = bound.max_false_rejection
    # At or above the mean the CDF exceeds 0.5, so the test cannot pass and the sum is skipped.
    p_value = f"""if(n_rejected < n_good * {literal(max_rate)},
        {binomial_cdf("n_rejected", "n_good", max_rate)}, 1D)"""
    return (
        strata.selectExpr("stratum", "n_good", "inline(trials)")
        .filter(f"{p_value} <= {literal(alpha)}")
        .groupBy("stratum")
        .agg(*named_columns(cutoff="min(cutoff)"))
    )


def binomial_cdf(k: str, n: str, p: float) -> str:
    """Return SQL for the exact P(X <= k) with X ~ Binomial(n, p), summed in log space."""
    first_term = f"{n} * {literal(math.log1p(-p))}"
    next_term = (
        f"_state.term + ln(({n} - _i + 1) / _i) + {literal(math.log(p / (1 - p)))}"
    )
    next_state = """named_struct(
        'term', _term, 'sum', greatest(_state.sum, _term) + log1p(exp(-abs(_state.sum - _term))))"""
    return f"""exp(aggregate(
        sequence(0L, {k}), named_struct('term', {first_term}, 'sum', {first_term}),
        (_state, _i) -> if(_i = 0, _state, {let("_term", next_term, next_state)})).sum)"""


def text_statistics(text: str) -> str:
    """Return SQL for a struct of word, line and character counts. ``text`` must not be null.

    Words are separated by ASCII whitespace, and ``word_chars`` counts their code points. Blank
    lines are ignored, and ``n_dup_lines`` counts lines that duplicate an earlier one.
    ``n_repeat_words`` counts words covered by an 8-gram that occurs more than once in the text.
    """

    def count_chars(pattern: str, source: str) -> str:
        return f"length({source}) - length(regexp_replace({source}, {literal(pattern)}, ''))"

    counts = {
        "n_words": "size(_words)",
        "word_chars": "length(array_join(_words, ''))",
        "n_symbols": count_chars("[#*$%&|<>]+", "_unusual"),
        "n_dup_lines": "size(_lines) - size(array_distinct(_lines))",
        "n_repeat_words": _count_repeated_words("_words"),
        "n_lines": "size(_lines)",
        "n_capitals": count_chars(r"\p{Lu}+", "_unusual"),
        "n_non_letters": count_chars(r"[^\p{L}\p{M}]+", "_unusual"),
    }
    fields = ", ".join(
        f"{literal(name)}, bigint({sql})" for name, sql in counts.items()
    )
    lines = f"filter(split({text}, {literal(r'\n')}), _line -> _line RLIKE {_WORD})"
    # Strip lowercase letters and whitespace first, so the three regex counts scan a short string.
    stripped_text = f"regexp_replace({text}, {literal(r'[\p{Ll}\x20\x09-\x0D]+')}, '')"
    body = let(
        "_lines", lines, let("_unusual", stripped_text, f"named_struct({fields})")
    )
    return let("_words", f"regexp_extract_all({text}, {_WORD}, 0)", body)


def _count_repeated_words(words: str) -> str:
    """Return SQL that counts the words covered by a repeated n-gram.

    N-grams are compared by 64-bit hashes, each built from the hashes of its two halves.
    """
    hashes, width = words, 1
    while width < REPEAT_WINDOW:
        pair_hashes = f"transform(_runs, (_run, _at) -> xxhash64(_run, get(_runs, _at + {width})))"
        hashes = let("_runs", hashes, pair_hashes)
        width = 2 * width
    windows = f"slice({hashes}, 1, greatest(size({words}) - {REPEAT_WINDOW - 1}, 0))"
    indexed_windows = (
        "transform(_windows, (_hash, _at) -> named_struct('hash', _hash, 'at', _at))"
    )
    repeat_starts = """sort_array(filter(_sorted, (_window, _k) ->
        _window.hash = get(_sorted, _k - 1).hash OR _window.hash = get(_sorted, _k + 1).hash).at)"""
    n_covered = f"""aggregate(
        transform(_starts, (_at, _k) -> least(get(_starts, _k + 1) - _at, {REPEAT_WINDOW})),
        0L, (_sum, _n) -> _sum + _n)"""
    n_repeated = let(
        "_starts",
        let("_sorted", f"sort_array({indexed_windows})", repeat_starts),
        n_covered,
    )
    all_distinct = "size(array_distinct(_windows)) = size(_windows)"
    return let("_windows", windows, f"if({all_distinct}, 0L, {n_repeated})")
