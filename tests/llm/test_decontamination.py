import random
import re
import string
from collections import defaultdict

import pytest

from loanloom.llm import corpus, decontamination, queries
from loanloom.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    make_documents_df,
    generate_text,
    read_sample_rows,
    sha256,
    with_edge_case_rows,
)
from tests.support import as_if_large_and_skewed, assert_same_rows, shared_data_path

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def brute_force_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


def collect_contamination(spark, rows, items):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    result = find_contamination(make_documents_df(spark, rows), benchmark)
    return result.select("doc_id", "n_words", "n_hit", "item_ids").collect()


BENCHMARK_ITEMS = [
    (2, generate_text(1, 25)),
    (10, generate_text(1, 12)),
    (10, generate_text(2, 10)),
    (3, "Élan, VITAL!"),
    (4, "one"),
    (5, generate_text(3, 7)),
    (6, None),
    (7, " ... "),
    (None, generate_text(4, 11)),
]
ROWS = with_edge_case_rows(
    enumerate(
        [
            f"{generate_text(5, 9)} {generate_text(1, 25).upper().replace(' ', ', ')} {generate_text(6, 9)}",
            generate_text(1, 9),
            f"{generate_text(2, 10)} x {generate_text(2, 10)}",
            "Élan vital and élan vital",
            f"{generate_text(3, 7)} {generate_text(3, 6)}",
            generate_text(4, 10),
            " ".join(
                generate_text(2, 10).split()[4:] + generate_text(2, 10).split()[:8]
            ),
            f"{generate_text(7, 100_000)} {generate_text(1, 10)}",
        ]
    )
)


def test_matches_brute_force_on_contaminated_and_edge_case_rows(spark):
    assert_same_rows(
        collect_contamination(spark, ROWS, BENCHMARK_ITEMS),
        brute_force_contamination(ROWS, BENCHMARK_ITEMS),
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_saturated_filter_and_salted_join_preserve_results(spark, monkeypatch, seed):
    rng = random.Random(seed)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for n in range(80)]
    items = [
        (n, " ".join(rng.choices("ab", k=rng.randint(4 + 4 * seed, 14))))
        for n in range(12)
    ]
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 6)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 0)
    with as_if_large_and_skewed(spark):
        assert_same_rows(
            collect_contamination(spark, rows, items),
            brute_force_contamination(rows, items),
        )


def test_empty_tables(spark):
    assert collect_contamination(spark, [], BENCHMARK_ITEMS) == []
    assert collect_contamination(spark, [(1, "some words")], []) == [(1, 2, 0, [])]


def test_only_contaminated_rows_are_dropped(spark):
    docs = make_documents_df(spark, ROWS)
    clean_df = drop_contaminated(
        docs, spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    )
    expected = [
        row
        for row, stats in zip(ROWS, brute_force_contamination(ROWS, BENCHMARK_ITEMS))
        if not stats[2]
    ]
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df.select("doc_id", "text").collect(), expected)


def test_query_matches_brute_force_on_sample_tables(spark):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows("documents", "sf0.01")
    ]
    items = [tuple(row.values()) for row in read_sample_rows("benchmark", "sf0.01")]
    expected = [
        (doc_id, n_words, n_hit, len(ids), sha256(",".join(ids)), n_hit > 0, ids)
        for doc_id, n_words, n_hit, ids in brute_force_contamination(rows, items)
    ]
    assert any(row[2] for row in expected)
    result = queries.benchmark_contamination(spark, shared_data_path("sf0.01"))
    assert_same_rows(result.collect(), expected)
