"""SQL expression builders that find, format and redact text spans within a single row.

A span is a ``struct<kind, start, end>`` with 0-based code point offsets and an exclusive end. All
expressions run in at most O(n log n) in the size of the text and its matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from loanloom.functions.sql_text import array_of, literal


def let(name: str, value: str, body: str) -> str:
    """Return SQL for ``body`` with ``name`` bound to ``value``, which is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, combine: str) -> str:
    """Return SQL for the running sums or maxima of an array of non-negative numbers.

    ``combine`` is a format string such as ``{} + {}``. The scan doubles its stride on each pass,
    because appending to an accumulator would take quadratic time.
    """
    previous = "coalesce(get(_so_far, _at - shiftleft(1, _pass)), 0)"
    step = f"transform(_so_far, (_own, _at) -> {combine.format('_own', previous)})"
    passes = "sequence(0, int(log2(size(_values) + 1)))"
    return let(
        "_values", values, f"aggregate({passes}, _values, (_so_far, _pass) -> {step})"
    )


def find_regex_matches(text: str, pattern: str) -> str:
    """Return SQL for the leftmost non-overlapping matches of ``pattern``.

    Each match is a ``struct<start, end, value, before, after>``, where ``before`` and ``after``
    hold the text up to the neighbouring matches.
    """
    regex = literal(pattern)
    strides = "transform(_found, (_value, _i) -> length(_gaps[_i]) + length(_value))"
    end_offsets = prefix_scan(strides, "{} + {}")
    match_structs = """transform(_found, (_value, _i) -> named_struct(
        'start', _ends[_i] - length(_value), 'end', _ends[_i], 'value', _value,
        'before', _gaps[_i], 'after', _gaps[_i + 1]))"""
    matches = let(
        "_gaps", f"split({text}, {regex})", let("_ends", end_offsets, match_structs)
    )
    match_values = f"regexp_extract_all({text}, {regex}, 0)"
    return let("_found", match_values, f"if(size(_found) = 0, array(), {matches})")


def find_pattern_spans(
    text: str, kind: str, pattern: str, predicate: str = "true"
) -> str:
    """Return SQL for the spans of matches whose text, ``hit.value``, satisfies ``predicate``."""
    span = f"named_struct('kind', {literal(kind)}, 'start', hit.start, 'end', hit.end)"
    return f"transform(filter({find_regex_matches(text, pattern)}, hit -> {predicate}), hit -> {span})"


def sort_spans(spans: str, kinds: Sequence[str]) -> str:
    """Return SQL that sorts spans by start offset, breaking ties by the order of ``kinds``."""
    rank = f"array_position({array_of(map(literal, kinds))}, _span.kind)"
    keyed_span = f"named_struct('start', _span.start, 'rank', {rank}, 'span', _span)"
    return f"sort_array(transform({spans}, _span -> {keyed_span})).span"


def filter_spans_by_kind(spans: str, *kinds: str) -> str:
    return f"filter({spans}, _span -> _span.kind IN ({', '.join(map(literal, kinds))}))"


def format_spans(spans: str) -> str:
    """Return SQL that formats spans as a comma-separated list of ``kind:start:end``."""
    formatted_span = "concat_ws(':', _span.kind, _span.start, _span.end)"
    return f"array_join(transform({spans}, _span -> {formatted_span}), ',')"


def redact(text: str, spans: str, replacement: str) -> str:
    """Return SQL that masks spans with ``replacement``, merging overlapping or adjacent ones."""

    def slice_text(start: str, end: str) -> str:
        substring = f"array_join(transform(sequence({start}, {end} - 1), _k -> _letters[_k]), '')"
        return f"if({start} < {end}, {substring}, '')"

    prev_end = "coalesce(get(_reach, _i - 1), 0)"
    segment = f"concat({slice_text(prev_end, '_span.start')}, {literal(replacement)})"
    segments = f"""transform(
        _spans, (_span, _i) -> if(_i = 0 OR _span.start > {prev_end}, {segment}, ''))"""
    suffix = slice_text("element_at(_reach, -1)", "size(_letters)")
    redacted = let(
        "_letters",
        f"split({text}, '')",
        let(
            "_reach",
            prefix_scan("_spans.end", "greatest({}, {})"),
            f"concat(array_join({segments}, ''), {suffix})",
        ),
    )
    interval = "named_struct('start', _span.start, 'end', _span.end)"
    sorted_intervals = f"sort_array(transform({spans}, _span -> {interval}))"
    return let("_spans", sorted_intervals, f"if(size(_spans) > 0, {redacted}, {text})")


def count_covered_positions(spans: str) -> str:
    """Return SQL that counts positions covered by any span. Spans must be sorted by start."""
    step = """named_struct(
        'n', _state.n + greatest(_span.end - greatest(_span.start, _state.reach), 0),
        'reach', greatest(_state.reach, _span.end))"""
    initial_state = "named_struct('n', 0L, 'reach', 0L)"
    return f"aggregate({spans}, {initial_state}, (_state, _span) -> {step}).n"
