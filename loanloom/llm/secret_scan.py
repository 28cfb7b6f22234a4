"""Detect secrets in text by known formats and sliding-window entropy, in pure Spark SQL.

Three regexes match common formats. In addition, every long run of token characters is a candidate.
It is assigned to the narrowest matching character class and scanned with that class's window size.
Each step adds one character and drops one, so two counts and the sum of c log c are updated
incrementally. A candidate is flagged if any window's Shannon entropy reaches the class threshold
and it matches no allow-list pattern.

All work is done per row, so there is no shuffle.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql_text import array_of, literal, named_columns
from loanloom.llm import spans
from loanloom.llm.corpus import TEXT, with_new_text
from loanloom.llm.spans import let, find_pattern_spans


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet with its sliding-window size and entropy threshold in bits per character."""

    alphabet: str
    window: int
    min_bits: float


# Ordered narrowest first. About 90% of random window-length strings reach these thresholds.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(string.ascii_uppercase + string.digits, window=20, min_bits=3.5),
    CharacterClass(string.ascii_lowercase + string.digits, window=20, min_bits=3.5),
    CharacterClass(
        string.ascii_letters + string.digits + "+/_-", window=20, min_bits=3.8
    ),
)

# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    # numbers and dates
    r"^[0-9+/_-]+$",
    # words, snake_case or camelCase names and paths, optionally with short numbers between parts
    r"^(?:[A-Z]?[a-z]{3,}+|(?<![A-Za-z0-9])(?:[A-Z]++|[A-Za-z][a-z]?)|[0-9]{1,4}+(?![A-Za-z0-9])"
    r"|[+/_-])++$",
    # UUIDs
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # placeholders and alphabets
    r"(?i)example|placeholder|changeme|abcdefgh|0123456789",
)

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

FORMAT_KINDS = ("assign", "access", "hex")
ENTROPY_KIND = "entropy"


def scan_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` (kind, start, end) for each input row.

    Spans are sorted by start, then kind. An ``assign`` span runs from the keyword to the end of the
    value. The ``allow_list`` regexes suppress only ``entropy`` spans, which may overlap spans of
    other kinds.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows and null
    ids are preserved. Empty input yields empty output, and other columns are ignored.
    """
    return docs.select(
        "doc_id", *named_columns(spans=secret_spans(TEXT, char_classes, allow_list))
    )


def redact_secrets(
    docs: DataFrame,
    replacement: str = "[REDACTED]",
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Mask secrets with ``replacement``, preserving all rows and columns. Null texts stay null."""
    redacted = spans.redact(
        "string(text)", secret_spans(TEXT, char_classes, allow_list), replacement
    )
    return with_new_text(
        docs.select(F.struct("*").alias("doc"), *named_columns(new_text=redacted))
    )


def secret_spans(
    text: str, char_classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> str:
    """Return SQL for the spans of all secrets in ``text``, which must not be null."""
    assigned_value = f"regexp_extract(hit.value, {literal(ASSIGNMENT_PATTERN)}, 2)"
    token_character = _build_regex_class(
        "".join(char_class.alphabet for char_class in char_classes)
    )
    min_window = min(char_class.window for char_class in char_classes)
    candidate_pattern = f"(?<!{token_character}){token_character}{{{min_window},}}+"
    is_allowed = (
        " OR ".join(f"hit.value RLIKE {literal(pattern)}" for pattern in allow_list)
        or "false"
    )
    when_clauses = " ".join(
        f"WHEN hit.value RLIKE {literal(f'^{_build_regex_class(char_class.alphabet)}{{{char_class.window},}}+$')} "
        f"THEN {max_window_entropy('hit.value', char_class)} >= {literal(char_class.min_bits)}"
        for char_class in char_classes
    )
    is_entropy_secret = (
        f"CASE WHEN {is_allowed} THEN false {when_clauses} ELSE false END"
    )
    span_arrays = (
        find_pattern_spans(
            text, "assign", ASSIGNMENT_PATTERN, f"length({assigned_value}) >= 12"
        ),
        find_pattern_spans(text, "access", "AKIA[A-Z0-9]+", "length(hit.value) >= 18"),
        find_pattern_spans(text, "hex", "[0-9a-f]{16,}"),
        find_pattern_spans(text, ENTROPY_KIND, candidate_pattern, is_entropy_secret),
    )
    return spans.sort_spans(
        f"concat({', '.join(span_arrays)})", [*FORMAT_KINDS, ENTROPY_KIND]
    )


def max_window_entropy(value: str, char_class: CharacterClass) -> str:
    """Return SQL for the maximum entropy of any full window of ``value``, in bits per character.

    ``value`` must consist of characters in ``char_class``. For character counts c in a window of
    size w, the entropy is log w - (sum of c log c) / w.
    """
    width = char_class.window
    c_log_c = [count * math.log2(count) if count else 0.0 for count in range(width + 1)]
    deltas = array_of(literal(curr - prev) for prev, curr in zip(c_log_c, c_log_c[1:]))
    # Symbols are 1-based. The outgoing symbol is the sentinel 0 while the first window fills.
    updates = f"""transform(_symbols, (_symbol, _at) -> named_struct(
        'enters', _symbol, 'leaves', coalesce(get(_symbols, _at - {width}), 0),
        'is_full', _at >= {width - 1}))"""
    next_sum = f"""_state.sum + {deltas}[_state.counts[_move.enters]]
        - if(_move.leaves = 0, 0, {deltas}[_state.counts[_move.leaves] - 1])"""
    next_state = """named_struct(
        'counts', transform(
            _state.counts, (_n, _k) -> _n + int(_k = _move.enters) - int(_k = _move.leaves)),
        'sum', _sum, 'least', if(_move.is_full, least(_state.least, _sum), _state.least))"""
    step = (
        f"if(_move.enters = _move.leaves, _state, {let('_sum', next_sum, next_state)})"
    )
    initial_state = f"""named_struct(
        'counts', array_repeat(0, {len(char_class.alphabet) + 1}), 'sum', 0D,
        'least', {literal(c_log_c[width])})"""
    symbols = f"transform(split({value}, ''), _letter -> instr({literal(char_class.alphabet)}, _letter))"
    final_state = let(
        "_symbols",
        symbols,
        f"aggregate({updates}, {initial_state}, (_state, _move) -> {step})",
    )
    return f"({literal(math.log2(width))} - {final_state}.least / {width})"


def _build_regex_class(characters: str) -> str:
    return (
        "[" + "".join(rf"\x{{{ord(char):x}}}" for char in sorted(set(characters))) + "]"
    )
