from collections import Counter, defaultdict

import pytest

from loanloom.llm import queries
from loanloom.llm.mixing import weight_by_name, mix_sources
from tests.llm.support import (
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
)
from tests.support import as_if_large_and_skewed, assert_same_rows, shared_data_path

SOURCES = ["big"] * 10 + ["Z", "a", "a", "é", "￿", "😀", "😀", None]
ROWS = with_edge_case_rows(
    [
        (n, generate_text(n, 5 + n * 7 % 50), None, SOURCES[n % len(SOURCES)])
        for n in range(900)
    ]
    + [(1000, None, None, "silent"), (1001, generate_text(0, 20_000), None, "big")]
)


def compute_water_filling_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)
    }
    targets = {}
    while uncapped_weights:
        level = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        sources_over_cap = [
            source
            for source in uncapped_weights
            if level * uncapped_weights[source] > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return targets | {
                source: level * weight for source, weight in uncapped_weights.items()
            }
        for source in sources_over_cap:
            targets[source] = 2.0 * sizes[source]
            del uncapped_weights[source]
    return targets


def assert_mix_matches_targets(allocations, rows):
    doc_sizes_by_source = defaultdict(list)
    sampled_words = Counter()
    for doc_id, text, source in rows:
        doc_sizes_by_source[source].append((doc_id, len((text or "").encode().split())))
    totals = {
        source: sum(size for _, size in doc_sizes)
        for source, doc_sizes in doc_sizes_by_source.items()
    }
    targets = compute_water_filling_targets(totals)
    assert_same_rows(
        [(row.doc_id, row["size"], row.source_size, row.target) for row in allocations],
        [
            (*entry, totals[source], targets[source])
            for source, doc_sizes in doc_sizes_by_source.items()
            for entry in doc_sizes
        ],
    )
    for row in allocations:
        assert row.taken == row.copies * row["size"] and 0 <= row.copies <= 2
        assert abs(row.copies * row.source_size - row.target) < max(row.source_size, 1)
        sampled_words[row.source] += row.taken
    for source, doc_sizes in doc_sizes_by_source.items():
        assert (
            abs(sampled_words[source] - targets[source])
            <= max(size for _, size in doc_sizes) / 2 + 1e-6
        )


def test_targets_match_water_filling_and_are_met_within_half_a_document(spark):
    with as_if_large_and_skewed(spark):
        allocations = (
            queries.production_mix(make_documents_df(spark, ROWS)).accounts().collect()
        )
    assert_mix_matches_targets(
        allocations, [(*row[:2], (*row, None, None)[3]) for row in ROWS]
    )
    reversed_input_allocations = (
        queries.production_mix(make_documents_df(spark, ROWS[::-1]))
        .accounts()
        .collect()
    )
    assert_same_rows(reversed_input_allocations, allocations)


def test_corpus_matches_allocated_copy_counts(spark):
    docs = make_documents_df(spark, ROWS)
    mix = queries.production_mix(docs)
    expected = [
        (row.doc_id, n + 1)
        for row in mix.accounts().collect()
        for n in range(row.copies)
    ]
    assert mix.corpus().columns == docs.columns
    assert_same_rows(mix.corpus().select("doc_id", "epoch").collect(), expected)


def test_seed_determines_fractional_epoch_sample(spark):
    docs = make_documents_df(spark, [(n, "w", None, "only") for n in range(100)])
    first_sample, second_sample = (
        {
            row.doc_id
            for row in mix_sources(docs, weight_by_name({"only": 1}), 0.3, seed=seed)
            .corpus()
            .collect()
        }
        for seed in (1, 2)
    )
    assert (
        len(first_sample) == len(second_sample) == 30 and first_sample != second_sample
    )


def test_caps_epochs_skips_unweighted_sources_and_rejects_negative_weights(spark):
    docs = make_documents_df(
        spark, [(1, "a b", None, "x"), (2, "c", None, "y"), (3, "d")]
    )
    allocations = mix_sources(
        docs, weight_by_name({"x": 1, "y": 0.5}), 10, max_epochs=3
    ).accounts()
    assert_same_rows(
        allocations.select("doc_id", "copies").collect(), [(1, 3), (2, 3), (3, 0)]
    )
    with pytest.raises(ValueError, match="weight"):
        mix_sources(docs, weight_by_name({"x": -1}))


def test_empty_corpus_returns_no_rows(spark):
    assert (
        queries.production_mix(make_documents_df(spark, [])).accounts().collect() == []
    )


def test_query_meets_targets_on_sample_tables(spark):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_sample_rows("documents")
    ]
    assert_mix_matches_targets(
        queries.source_mix(spark, shared_data_path("sf0.001")).collect(), rows
    )
