"""All keys, passwords and tokens in this file are synthetic test data."""

import math
import random
import re
import string
from collections import Counter

import pytest

from loanloom.llm import queries
from loanloom.llm.secret_scan import (
    CHARACTER_CLASSES,
    max_window_entropy,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import (
    make_documents_df,
    generate_text,
    read_sample_rows,
    sha256,
    with_edge_case_rows,
)
from tests.support import physical_plan, shared_data_path

SECRET_PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
        r"""\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}
TEXT_FRAGMENTS = [
    "token",
    "API_KEY",
    "paſsword",
    "=",
    " : ",
    '"',
    " ",
    "😀",
    "é",
    "AKIA",
    "Q7ZP4M2",
    "0fa31c9e",
    "\n",
]


def expected_secret_spans(text):
    matches = [
        (match.start(), rank, (kind, *match.span()))
        for rank, (kind, (pattern, is_valid)) in enumerate(SECRET_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return [span for *_, span in sorted(matches)]


def entropy(window):
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(20, 80))) for _ in range(600)
    ]
    texts += [
        "é token=0123456789abcdef " * 20_000,
        "a" * 300_000,
        "token=token=x" + " " * 100_000,
    ]
    return with_edge_case_rows(enumerate(texts))


def test_pattern_spans_match_python_regex_search(spark, rows):
    actual = [
        (doc_id, [tuple(span) for span in spans if span.kind != "entropy"])
        for doc_id, spans in scan_secrets(make_documents_df(spark, rows)).collect()
    ]
    expected = [(doc_id, expected_secret_spans(text)) for doc_id, text in rows]
    assert {kind for _, spans in expected for kind, *_ in spans} == set(SECRET_PATTERNS)
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize(
    "of", CHARACTER_CLASSES, ids=lambda char_class: str(len(char_class.alphabet))
)
def test_sliding_window_entropy_matches_full_recomputation(spark, of):
    rng = random.Random(1)
    values = [
        "".join(
            rng.choices(of.alphabet[: rng.randint(1, 70)], k=rng.randint(of.window, 90))
        )
        for _ in range(100)
    ]
    entropy_df = make_documents_df(spark, enumerate(values)).selectExpr(
        "text", max_window_entropy("text", of)
    )
    for value, max_entropy in entropy_df.collect():
        windows = (value[k : k + of.window] for k in range(len(value) - of.window + 1))
        assert max_entropy == pytest.approx(max(map(entropy, windows)), abs=1e-9)


def test_entropy_scan_detects_random_tokens_without_false_positives(spark):
    rng = random.Random(2)
    alphabets = [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + "0123456789+/",
    ]
    secrets = [
        "".join(rng.choices(alphabet, k=40))
        for alphabet in alphabets
        for _ in range(30)
    ]
    secrets.append("A" * 200 + secrets[-1] + "A" * 200)
    non_secrets = [
        "pneumonoultramicroscopicsilicovolcanoconiosis",
        "AbstractSingletonProxyFactoryBeanWithJumpyQuiz",
        "THEQUICKBROWNFOXJUMPSOVERLAZYDOGS",
        "/usr/local/share/my-project_files/2024/quarterly",
        "3f2b8c1e-9d4a-4e7b-a6c5-0d1e2f3a4b5c",
        "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",
        "31415926535897932384626433",
        "A1A1A1A1A1A1A1A1A1A1A1A1A1",
        generate_text(0, 300),
    ]
    texts = [f"see {value}." for value in secrets + non_secrets]
    spans_by_id = dict(
        scan_secrets(make_documents_df(spark, enumerate(texts))).collect()
    )
    for index, value in enumerate(secrets + non_secrets):
        entropy_spans = [
            span[1:] for span in spans_by_id[index] if span.kind == "entropy"
        ]
        assert entropy_spans == [(4, 4 + len(value))] * (value in secrets), value


def test_allow_list_does_not_suppress_pattern_matches(spark):
    docs_df = make_documents_df(spark, [(1, "9f86d081884c7d659a2feaa0c55ad015")])
    assert [span.kind for span in scan_secrets(docs_df).first().spans] == [
        "hex",
        "entropy",
    ]
    assert [
        span.kind for span in scan_secrets(docs_df, allow_list=["^9f"]).first().spans
    ] == ["hex"]


def test_redaction_replaces_only_detected_spans(spark, rows):
    docs_df = make_documents_df(spark, enumerate(text for _, text in rows))
    spans_by_id = dict(scan_secrets(docs_df).collect())
    redacted_df = redact_secrets(docs_df, "￿")
    assert redacted_df.dtypes == docs_df.dtypes
    for row in redacted_df.collect():
        chars = list(original := rows[row.doc_id][1] or "")
        for _, start, end in spans_by_id[row.doc_id]:
            chars[start:end] = "￿" * (end - start)
        expected = (
            re.sub("￿+", "￿", "".join(chars)) if original else rows[row.doc_id][1]
        )
        assert (row.text, row.spans) == (expected, "untouched")
        assert row.n_chars == (None if expected is None else len(expected))


def test_empty_input(spark):
    assert scan_secrets(make_documents_df(spark, [])).collect() == []


def test_secret_spans_query_on_sample_data(spark):
    report_df = queries.secret_spans(spark, shared_data_path("sf0.01"))
    assert not re.search("Exchange|Python|Arrow", physical_plan(report_df))
    report_by_id = {row.doc_id: row for row in report_df.collect()}
    for row in read_sample_rows("documents", "sf0.01"):
        spans, actual = expected_secret_spans(row["text"]), report_by_id[row["doc_id"]]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert actual[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS
        )
        assert actual.base_sha256 == sha256(",".join(serialized_spans))
        assert set(serialized_spans) <= set(actual.spans.split(","))
        assert not actual.spans or expected_secret_spans(row["text"].lower())
