"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import random
import re

from loanloom.llm import queries
from loanloom.llm.personal_data import find_personal_data, redact_personal_data
from tests.llm.support import (
    make_documents_df,
    generate_text,
    read_sample_rows,
    sha256,
    with_edge_case_rows,
)
from tests.support import as_if_large_and_skewed, assert_same_rows, shared_data_path


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(digits):
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


SEED_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"@ . . - + ( ) a b.c 😀 é 1. 25. 0000255 256 4111 1111 +1 99999999999 ٣".split(),
    " ",
    " ",
]


def expected_seed_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in SEED_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_discovered_values(spark, texts, **options):
    detections = find_personal_data(
        make_documents_df(spark, enumerate(texts)), **options
    ).collect()
    spans = (
        (row.doc_id, span)
        for row in detections
        for span in row.spans
        if span.kind == "identifier"
    )
    return sorted(texts[doc_id][span.start : span.end] for doc_id, span in spans)


def test_seed_spans_match_reference_regex_search(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(20, 150))) for _ in range(800)
    ]
    rows = with_edge_case_rows(
        enumerate([*texts, "a@b.c_d@e.f 4111 1111 1111 1111, 1.2.3.4.5.6.7.8"])
    )
    actual = [
        (doc_id, [tuple(span) for span in spans if span.kind != "identifier"])
        for doc_id, spans in find_personal_data(
            make_documents_df(spark, rows)
        ).collect()
    ]
    expected = [(doc_id, expected_seed_spans(text)) for doc_id, text in rows]
    assert {kind for _, spans in expected for kind, *_ in spans} == set(SEED_PATTERNS)
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "a" * 300_000 + " 1",
        "7" * 300_000,
        "1 " * 200_000,
        "x@y" + ".z" * 100_000,
        "é a@b.cd " * 20_000,
    ]
    spans_by_doc_id = dict(
        find_personal_data(make_documents_df(spark, enumerate(texts))).collect()
    )
    assert [len(spans_by_doc_id[doc_id]) for doc_id in range(5)] == [0, 0, 0, 1, 20_000]
    assert spans_by_doc_id[4][-1] == ("email", len(texts[4]) - 7, len(texts[4]) - 1)


CHAINED_DISCOVERY_TEXTS = [
    *(
        f"{generate_text(n, 5)} ring me on +44 20 7946 0{n:03} {generate_text(n, 2, 'bb')}"
        for n in range(200)
    ),
    *(f"ring me on 555-01{n:02}" for n in range(20)),
    *(f"my pager is 555-01{n:02}" for n in range(20)),
    "My pager is PG77-4410.",
    *(f"the order number 8800{n:02} has shipped" for n in range(10)),
    *["the order number +44 20 7946 0999 has shipped"] * 50,
]


def test_bootstraps_patterns_from_seeds_over_multiple_passes(spark):
    local_numbers = sorted([f"555-01{n:02}" for n in range(20)] * 2)
    assert (
        collect_discovered_values(spark, CHAINED_DISCOVERY_TEXTS, max_passes=1)
        == local_numbers
    )
    with as_if_large_and_skewed(spark):
        assert collect_discovered_values(spark, CHAINED_DISCOVERY_TEXTS) == [
            *local_numbers,
            "PG77-4410",
        ]


def test_discovers_no_identifiers_with_too_few_seeds(spark):
    assert (
        collect_discovered_values(
            spark, [*CHAINED_DISCOVERY_TEXTS[:3], "ring me on 555-0100"]
        )
        == []
    )


def test_redaction_preserves_rows_and_schema(spark):
    rows = [(1, "Write to a.b@c.example, from 10.0.0.1"), (1, "nothing"), (None, None)]
    redacted_df = redact_personal_data(make_documents_df(spark, rows + rows[:1]), "#")
    expected = [(1, "Write to #, from #", 18)] * 2 + [
        (1, "nothing", 7),
        (None, None, None),
    ]
    assert redacted_df.dtypes == make_documents_df(spark, rows).dtypes
    assert_same_rows(
        redacted_df.select("doc_id", "text", "n_chars").collect(), expected
    )


def test_empty_corpus_returns_no_rows(spark):
    assert find_personal_data(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_on_sample_tables(spark):
    results_by_doc_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(
            spark, shared_data_path("sf0.01")
        ).collect()
    }
    for row in read_sample_rows("documents", "sf0.01"):
        spans, actual = (
            expected_seed_spans(row["text"]),
            results_by_doc_id[row["doc_id"]],
        )
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert actual[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in SEED_PATTERNS
        )
        assert actual.base_sha256 == sha256(serialised_spans)
        assert actual.spans.startswith(serialised_spans)
