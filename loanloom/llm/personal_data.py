"""Detect personal data (PII) in text by bootstrapped contextual extraction, in pure Spark SQL.

Regexes with validation find the seeds: e-mail addresses, IP addresses, card and phone numbers.
Every identifier-like string is an *instance*, and its surrounding words form its *patterns*.
Bootstrapping alternates two steps on the pattern-instance co-occurrence graph: each pattern is
scored by the fraction of its instances known to be of one kind, then each unlabelled instance
inherits the confidence of its best pattern. For example, if "call me on" often precedes a valid
phone number, other numbers after that phrase are detected even when no seed regex matches them,
and they in turn provide evidence for more patterns. (Agichtein and Gravano, "Snowball", 2000.)

The corpus is read once. Only mentions are shuffled, and frequent patterns and instances are salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql_text import array_of, literal, named_columns, total
from loanloom.llm import corpus, spans
from loanloom.llm.corpus import DOCUMENT_KEY, KEY_COLUMNS, TEXT, checkpoint
from loanloom.llm.spans import let, find_pattern_spans
from loanloom.operators.skew import HotKeys

SEED_KINDS = ("email", "ip", "card", "phone")
DISCOVERED_KIND = "identifier"

# The look-behinds and possessive quantifiers do not affect what matches. They keep Java's regex
# engine from taking quadratic time, or a stack frame per repetition, on long runs.
EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP_ADDRESS_PATTERN = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"

# Matches a number with optional group separators, or a token containing a digit or "@".
IDENTIFIER_PATTERN = (
    r"(?<![\w.%+@/-])(?:[+(]?[0-9][ ().0-9-]{4,}[0-9](?![.%+@/-]?\w)"
    r"|[A-Za-z_.%+/-]*+(?=[0-9@])[\w.%+@/-]*[A-Za-z0-9])"
)
MIN_IDENTIFIER_LENGTH = 6
CONTEXT_CHARACTERS = 64
# Standard normal quantile for a 95% confidence interval.
_Z_SCORE = 1.96


def find_personal_data(
    docs: DataFrame, min_confidence: float = 0.5, max_passes: int = 4
) -> DataFrame:
    """Return ``doc_id`` and the personal data ``spans`` (kind, start, end) for each input row.

    Spans are sorted by kind, then start. Seed kinds come first and never depend on other rows.
    Bootstrapped spans follow, with the kind ``identifier``. A pattern is accepted once the Wilson
    lower bound on its precision reaches ``min_confidence``, which requires at least four seeds.
    ``max_passes`` caps the number of pattern hops from a seed, to limit semantic drift.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows and null
    ids are preserved, but duplicates add no evidence. Empty input yields empty output, and other
    columns are ignored.
    """
    return _find_spans_per_row(docs, min_confidence, max_passes).select(
        "doc_id", "spans"
    )


def redact_personal_data(
    docs: DataFrame,
    replacement: str = "[PERSONAL]",
    min_confidence: float = 0.5,
    max_passes: int = 4,
) -> DataFrame:
    """Mask ``find_personal_data`` spans with ``replacement``, preserving all rows and columns."""
    flagged = _find_spans_per_row(docs, min_confidence, max_passes).filter(
        "size(spans) > 0"
    )
    findings = checkpoint(
        flagged.select(*KEY_COLUMNS, "spans").dropDuplicates(KEY_COLUMNS)
    )
    redacted = spans.redact("string(doc.text)", "coalesce(spans, array())", replacement)
    joined = corpus.with_findings(docs, findings, "left", "64 + 64 * size(spans)")
    return corpus.with_new_text(joined.select("doc", *named_columns(new_text=redacted)))


def find_seed_spans(text: str) -> str:
    """Return SQL for the spans of validated seed regex matches, sorted by kind, then start."""
    digits = "regexp_replace(hit.value, '[^0-9]', '')"
    doubled_digit = "array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(_digit)]"
    luhn_terms = f"""transform(
        split(reverse({digits}), ''), (_digit, _k) -> if(_k % 2 = 0, int(_digit), {doubled_digit}))"""
    luhn_sum = f"aggregate({luhn_terms}, 0, (_sum, _term) -> _sum + _term)"
    is_valid_ip = "forall(split(hit.value, '[.]'), _part -> try_cast(_part AS int) <= 255 IS TRUE)"
    is_valid_card = (
        f"if(length({digits}) BETWEEN 13 AND 19, {luhn_sum} % 10 = 0, false)"
    )
    return f"""concat(
        {find_pattern_spans(text, "email", EMAIL_PATTERN)},
        {find_pattern_spans(text, "ip", IP_ADDRESS_PATTERN, is_valid_ip)},
        {find_pattern_spans(text, "card", CARD_PATTERN, is_valid_card)},
        {find_pattern_spans(text, "phone", PHONE_PATTERN, f"length({digits}) BETWEEN 9 AND 15")})"""


def bootstrap_identifiers(
    mentions: DataFrame, min_confidence: float, max_passes: int
) -> DataFrame:
    """Return ``instance``, ``kind`` and ``confidence`` for identifiers bootstrapped from the seeds.

    ``mentions`` must have the columns ``instance`` and ``patterns``.
    """
    edges = checkpoint(
        mentions.selectExpr("instance", "explode(patterns) AS pattern").distinct()
    )
    seeds = checkpoint(
        mentions.select("instance")
        .distinct()
        .select(
            "instance",
            *named_columns(
                kind=f"get({find_seed_spans('instance')}, 0).kind", confidence="1D"
            ),
        )
    ).filter("kind IS NOT NULL")
    hot_instances, hot_patterns = HotKeys.find_each(edges, ["instance"], ["pattern"])

    discovered, n_discovered = seeds.limit(0), 0
    for _ in range(max_passes):
        labelled_edges = hot_instances.join(
            edges, seeds.union(discovered), "left", spread_by=["pattern"]
        )
        accepted_patterns = _score_patterns(labelled_edges).filter(
            f"confidence >= {literal(min_confidence)}"
        )
        discovered = checkpoint(
            hot_patterns.join(edges, accepted_patterns, spread_by=["instance"])
            .groupBy("instance")
            .agg(*named_columns(best="max(struct(confidence, kind))"))
            .join(seeds, "instance", "left_anti")
            .select("instance", "best.kind", "best.confidence")
        )
        n_previous = n_discovered
        n_discovered = discovered.count()
        if n_discovered == n_previous:
            break
    return discovered


def _score_patterns(labelled_edges: DataFrame) -> DataFrame:
    """Return each pattern's most likely kind and the Wilson lower bound on its precision."""
    votes = array_of(
        f"struct({total('confidence', f'kind = {literal(kind)}')} AS k, {literal(kind)} AS kind)"
        for kind in SEED_KINDS
    )
    margin = f"{_Z_SCORE} * sqrt(greatest(best.k * (n - best.k) / n, 0) + {_Z_SCORE**2 / 4}D)"
    wilson_lower = f"(best.k + {_Z_SCORE**2 / 2}D - {margin}) / (n + {_Z_SCORE**2}D)"
    return (
        labelled_edges.groupBy("pattern")
        .agg(*named_columns(n="count(*)", best=f"array_max({votes})"))
        .select(
            "pattern",
            "best.kind",
            *named_columns(confidence=f"round({wilson_lower}, 9)"),
        )
    )


def _extract_mentions(text: str) -> str:
    """Return SQL for all identifier-like strings, with offsets and hashed context patterns."""

    def tokenize(context: str) -> str:
        return f"regexp_extract_all(lower({context}), {literal(r'\S+')}, 0)"

    last_word = "try_element_at(_left, -1)"
    second_last_word = "try_element_at(_left, -2)"
    phrases = f"""array(
        concat({last_word}, ' _'), concat({second_last_word}, ' ', {last_word}, ' _'),
        concat({last_word}, ' _ ', get(_right, 0)), concat('_ ', get(_right, 0), ' ', get(_right, 1)))"""
    phrases_with_letters = (
        f"filter({phrases}, _phrase -> _phrase RLIKE {literal(r'\p{L}')})"
    )
    patterns = let(
        "_left",
        tokenize(f"right(hit.before, {CONTEXT_CHARACTERS})"),
        let(
            "_right",
            tokenize(f"left(hit.after, {CONTEXT_CHARACTERS})"),
            f"transform({phrases_with_letters}, _phrase -> xxhash64(_phrase))",
        ),
    )
    matches = spans.find_regex_matches(text, IDENTIFIER_PATTERN)
    return f"""transform(
        filter({matches}, hit -> length(hit.value) >= {MIN_IDENTIFIER_LENGTH}),
        hit -> named_struct(
            'start', hit.start, 'end', hit.end, 'instance', hit.value, 'patterns', {patterns}))"""


def _find_spans_per_row(
    docs: DataFrame, min_confidence: float, max_passes: int
) -> DataFrame:
    # Every regex requires a digit or "@", so this cheap prefilter skips most prose.
    candidate_text = f"if({TEXT} RLIKE '[0-9@]', {TEXT}, '')"
    scanned = checkpoint(
        docs.select(
            "doc_id", *named_columns(**DOCUMENT_KEY, searched=candidate_text)
        ).select(
            "doc_id",
            *KEY_COLUMNS,
            *named_columns(
                seeds=find_seed_spans("searched"),
                mentions=_extract_mentions("searched"),
            ),
        )
    )
    mentions = scanned.select(*KEY_COLUMNS, F.inline("mentions"))
    identifiers = bootstrap_identifiers(mentions, min_confidence, max_passes)
    span = f"struct({literal(DISCOVERED_KIND)} AS kind, start, end)"
    discovered_spans = (
        HotKeys.find(mentions, "instance")
        .join(
            mentions, identifiers.select("instance"), spread_by=[*KEY_COLUMNS, "start"]
        )
        .groupBy(*KEY_COLUMNS)
        .agg(*named_columns(discovered=f"sort_array(collect_set({span}))"))
    )
    return scanned.join(discovered_spans, KEY_COLUMNS, "left").select(
        "doc_id",
        *KEY_COLUMNS,
        *named_columns(spans="concat(seeds, coalesce(discovered, array()))"),
    )
