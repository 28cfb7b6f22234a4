import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from loanloom.llm import corpus, queries, simhash
from loanloom.llm.batches import rebatch_by_key
from loanloom.llm.components import components
from loanloom.llm.corpus import NULL_ID_SENTINEL
from tests.llm.support import (
    make_documents_df,
    generate_text,
    read_sample_rows,
    connected_components,
    with_edge_case_rows,
)
from tests.support import (
    as_if_large_and_skewed,
    assert_same_rows,
    settings,
    shared_data_path,
)


def compute_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_close_pairs(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def brute_force_clusters(rows):
    fingerprints = [compute_simhash(text) for _, text in rows]
    labels = connected_components(fingerprints, find_close_pairs(fingerprints, 2))
    min_ids = {}
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        sort_key = NULL_ID_SENTINEL if doc_id is None else doc_id
        min_ids[labels[fingerprint]] = min(
            min_ids.get(labels[fingerprint], NULL_ID_SENTINEL), sort_key
        )
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        yield doc_id, fingerprint, (
            None
            if min_ids[labels[fingerprint]] == NULL_ID_SENTINEL
            else min_ids[labels[fingerprint]]
        )


def group_by_label(labels):
    groups = {}
    for node, label in labels:
        groups.setdefault(label, []).append(node)
    return sorted(sorted(group) for group in groups.values() if len(group) > 1)


ROWS = with_edge_case_rows(
    [(n, generate_text(n, 40)) for n in range(5)]
    + [(100 - n, f"{generate_text(9, 600)} {generate_text(n, 2)}") for n in range(30)]
    + [
        (-5, generate_text(3, 40).upper()),
        (7, generate_text(7, 100_000)),
        (None, generate_text(8, 50)),
    ]
)


def test_components_match_brute_force(spread):
    actual = simhash.simhash_components(make_documents_df(spread, ROWS)).collect()
    assert_same_rows(
        [(doc_id, fingerprint % 2**64, label) for doc_id, fingerprint, label in actual],
        brute_force_clusters(ROWS),
    )
    assert len({row.fingerprint for row in actual if row.component_id == 71}) > 3


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_anchor_edges_yield_same_components_as_brute_force(spread, max_distance):
    rng = random.Random(max_distance)
    fingerprints = set()
    for bits in [
        *combinations(range(64), 2),
        *(rng.sample(range(64), n % 4 + 1) for n in range(300)),
    ]:
        if len(fingerprints) < 1200 or len(bits) != 2 or bits[1] - bits[0] in (1, 31):
            base = rng.getrandbits(64)
            fingerprints |= {
                base - 2**63,
                (base ^ sum(1 << bit for bit in bits)) - 2**63,
            }
    fingerprints_df = spread.createDataFrame(
        pa.table({"fingerprint": list(fingerprints)})
    )
    with settings(spread, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        edges = (
            simhash.link_fingerprints(fingerprints_df, max_distance)
            .select("node", "root")
            .collect()
        )
    expected = connected_components(
        fingerprints, find_close_pairs(fingerprints, max_distance)
    )
    assert group_by_label(
        connected_components(fingerprints, edges).items()
    ) == group_by_label(expected.items())


def test_near_duplicates_do_not_skew_home_anchors(spark):
    variants = [12345 ^ 1 << a ^ 1 << b for a, b in combinations(range(62), 2)]
    replicated_df = simhash.replicate_to_anchors(
        spark.createDataFrame(pa.table({"fingerprint": variants})), 2
    )
    anchor_counts = replicated_df.filter("is_home").groupBy("anchor").count().collect()
    assert sum(row["count"] for row in anchor_counts) == len(variants)
    assert max(row["count"] for row in anchor_counts) < len(variants) / 10


@pytest.mark.parametrize("links_per_task", [2, 1000])
def test_components_of_path_star_and_random_graphs(spark, monkeypatch, links_per_task):
    monkeypatch.setattr("loanloom.llm.components.LINKS_IN_MEMORY", links_per_task)
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1400)]
    edges += [tuple(rng.sample(range(-(2**63), -(2**63) + 500), 2)) for _ in range(300)]
    with as_if_large_and_skewed(spark):
        actual = components(
            spark.createDataFrame(edges, "x long, y long").repartition(5)
        ).collect()
    expected = connected_components({node for edge in edges for node in edge}, edges)
    assert group_by_label(actual) == group_by_label(expected.items())


def test_rebatch_splits_at_key_boundaries():
    batches = [
        pa.record_batch({"k": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1, 2], [3], [3])
    ]
    groups = [table["k"].to_pylist() for table in rebatch_by_key(batches, "k")]
    assert groups == [[1, 1, 1], [2], [3, 3]]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_dedup_keeps_one_row_per_component(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", broadcast_bytes)
    docs_df = make_documents_df(spark, ROWS)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    fingerprints = [fingerprint for _, fingerprint, _ in brute_force_clusters(ROWS)]
    labels = connected_components(fingerprints, find_close_pairs(fingerprints, 2))
    expected = {
        (labels[fingerprint], min_id)
        for _, fingerprint, min_id in brute_force_clusters(ROWS)
    }
    assert_same_rows(
        [
            (labels[compute_simhash(row.text)], row.doc_id)
            for row in deduped_df.collect()
        ],
        expected,
    )


def test_empty_input(spark):
    assert simhash.simhash_components(make_documents_df(spark, [])).collect() == []


def test_near_duplicate_groups_query_on_sample_data(spark):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows("documents", "sf0.01")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in brute_force_clusters(rows)
    ]
    assert_same_rows(
        queries.near_duplicate_groups(spark, shared_data_path("sf0.01")).collect(),
        expected,
    )
