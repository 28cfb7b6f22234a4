import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from loanloom.llm import queries
from loanloom.llm.quality_rules import (
    RejectionBound,
    binomial_cdf,
    calibrate_cutoffs,
    evaluate_quality,
)
from tests.llm.support import (
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
)
from tests.support import as_if_large_and_skewed, assert_same_rows, shared_data_path

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def expected_counts(text):
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        k + j
        for k, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_statistics_match_reference_counts(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a\n", "b\r\n", "#<é😀\t", "\n", " \n"]
    weights = [20, 20, 4, 1, 1, 1, 1]
    texts = [
        "".join(rng.choices(fragments, weights, k=rng.randint(5, 120)))
        for _ in range(400)
    ]
    rows = with_edge_case_rows(
        enumerate(
            [*texts, "x " * 9, f"{generate_text(0, 100_000)} {generate_text(0, 9)}"]
        )
    )
    result = evaluate_quality(
        make_documents_df(spark, rows), create_labels_df(spark, [])
    ).collect()
    expected = [(doc_id, *expected_counts(text)) for doc_id, text in rows]
    assert_same_rows(
        [[row[name] for name in ("doc_id", *COUNT_COLUMNS)] for row in result], expected
    )
    assert all(
        row.kept == (not row.base_failed) and row.cutoff is None for row in result
    )


def test_binomial_cdf_matches_exact_value(spark):
    cases = spark.createDataFrame(
        [(0, 59), (3, 200), (10, 10), (930, 20_000)], "k long, n long"
    )
    for k, n, actual in cases.selectExpr("*", binomial_cdf("k", "n", 0.05)).collect():
        expected = sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)) / 20**n
        assert actual == pytest.approx(expected, rel=1e-9)


def test_rejection_bound_holds_simultaneously_across_strata(spark):
    rng = random.Random(0)
    strata = [n % 100 for n in range(60_000)]
    holdout = pa.table({"stratum": strata, "severity": [rng.random() for _ in strata]})
    grid = [n / 100 for n in range(80, 101)]
    cutoffs = calibrate_cutoffs(
        spark.createDataFrame(holdout), RejectionBound(0.1, 0.95), grid
    ).collect()
    assert len(cutoffs) == 100
    assert all(0.9 <= row.cutoff <= 0.97 for row in cutoffs)


def test_selects_strictest_cutoff_supported_by_labels_per_stratum(spark):
    def make_text(seed, n_symbols):
        return f"{generate_text(seed, 100)}{'#' * n_symbols}"

    good_docs = [(n, make_text(n, 0), "plain") for n in range(100)]
    good_docs += [(n, make_text(n, 18), None) for n in range(100, 200)]
    good_docs += [(n, make_text(n % 3, 0), "copies") for n in range(200, 300)]
    unlabelled_docs = [
        (1000 + 10 * index + offset, make_text(offset, n_symbols), lang)
        for index, lang in enumerate(["plain", None, "copies"])
        for offset, n_symbols in enumerate([10, 15, 90])
    ]
    labels = [(row[0], 1) for row in good_docs] + [
        (1002, 1),
        (1002, 0),
        (1001, None),
        (None, 1),
        (0, 1),
    ]
    with as_if_large_and_skewed(spark):
        result = evaluate_quality(
            make_documents_df(spark, good_docs + unlabelled_docs),
            create_labels_df(spark, labels),
        ).collect()
    assert {row.stratum: row.cutoff for row in result} == {
        "plain": 1.0,
        None: 2.0,
        "copies": None,
    }
    rejection_reasons = {row.doc_id: row.worst_rule for row in result if not row.kept}
    assert rejection_reasons == dict.fromkeys([1001, 1002, 1012], "symbols")


def test_empty_corpus_returns_no_rows(spark):
    assert (
        evaluate_quality(
            make_documents_df(spark, []), create_labels_df(spark, [(1, 1)])
        ).collect()
        == []
    )


def test_query_keeps_high_quality_and_rejects_low_quality_documents(spark):
    results_by_doc_id = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, shared_data_path("sf0.1")).collect()
    }
    for row in read_sample_rows("documents", "sf0.1")[::10]:
        assert tuple(
            results_by_doc_id[row["doc_id"]][name] for name in COUNT_COLUMNS
        ) == expected_counts(row["text"])
    confusion_matrix = Counter(
        (row["quality"], results_by_doc_id[row["doc_id"]].kept)
        for row in read_sample_rows("labels", "sf0.1")
    )
    assert confusion_matrix[1, False] < 0.1 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]
