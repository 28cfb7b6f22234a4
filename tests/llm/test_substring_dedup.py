import random
from itertools import combinations, groupby

import numpy as np
import pytest

from loanloom.llm import corpus, minhash, queries
from loanloom.llm.batches import hash_ngrams, hash_words
from loanloom.llm.corpus import NULL_ID_SENTINEL
from loanloom.llm.minhash import LshBanding
from loanloom.llm.substring_dedup import DedupConfig, remove_duplicate_spans
from tests.llm.support import (
    make_documents_df,
    generate_text,
    read_sample_rows,
    connected_components,
    with_edge_case_rows,
)
from tests.support import as_if_large_and_skewed, assert_same_rows, shared_data_path


def is_near_duplicate(a, b):
    return len(a & b) / len(a | b) >= 0.8


def brute_force_dedup(rows):
    """Yield each row's ID and remaining words after comparing all paragraph pairs and word windows."""
    distinct_docs = {
        (NULL_ID_SENTINEL if doc_id is None else doc_id, text or "")
        for doc_id, text in rows
    }
    paragraphs = {}
    min_id_by_window = {}
    removed_by_doc = {doc: set() for doc in distinct_docs}
    for doc in sorted(distinct_docs):
        lines = [line.split() for line in doc[1].encode().lower().split(b"\n")]
        words, start = [word for line in lines for word in line], 0
        for line in lines:
            if line:
                shingles = {
                    tuple(line[k : k + 5]) for k in range(max(len(line) - 4, 1))
                }
                paragraphs[doc, start, start + len(line)] = set(map(hash, shingles))
            start += len(line)
        for k in range(len(words) - 49):
            if (
                min_id_by_window.setdefault(b" ".join(words[k : k + 50]), doc[0])
                < doc[0]
            ):
                removed_by_doc[doc].update(range(k, k + 50))
    edges = [
        (a, b)
        for a, b in combinations(paragraphs, 2)
        if is_near_duplicate(paragraphs[a], paragraphs[b])
    ]
    duplicate_masks = {
        doc: [False] * len(doc[1].encode().split()) for doc in distinct_docs
    }
    for (doc, start, end), canonical in connected_components(paragraphs, edges).items():
        duplicate_masks[doc][start:end] = [canonical != (doc, start, end)] * (
            end - start
        )
    for doc, mask in duplicate_masks.items():
        for is_duplicate, positions in groupby(range(len(mask)), mask.__getitem__):
            if is_duplicate and len(run := list(positions)) >= min(5, len(mask)):
                removed_by_doc[doc].update(run)
    for doc_id, text in rows:
        removed = removed_by_doc[
            NULL_ID_SENTINEL if doc_id is None else doc_id, text or ""
        ]
        words = (text or "").encode().split()
        yield doc_id, b" ".join(
            word for k, word in enumerate(words) if k not in removed
        )


def collect_remaining_words(result_df):
    return [
        (row.doc_id, b" ".join((row.text or "").encode().split()))
        for row in result_df.collect()
    ]


def replace_words(text, *positions):
    return " ".join(
        f"edit{k}" if k in positions else word for k, word in enumerate(text.split())
    )


def test_removes_duplicate_spans_and_leftover_whitespace(spark):
    paragraph = generate_text(1, 140)
    passage = generate_text(2, 50)
    short_passage = generate_text(3, 49)
    texts = [
        f"{paragraph}\n{generate_text(4, 200)} {passage} {generate_text(5, 9)} {short_passage} x",
        f" Before.\n\n{replace_words(paragraph, 46, 93).upper()}\nAfter. ",
        f"é  {generate_text(6, 300)} {passage.replace(' ', chr(10), 20)} the end\n",
        f"y {short_passage} {generate_text(7, 80)}",
        paragraph,
        None,
    ]
    actual = (
        remove_duplicate_spans(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        texts[0],
        " Before.\n\nAfter. ",
        f"é  {generate_text(6, 300)} the end\n",
        texts[3],
        "",
        None,
    ]
    assert [row.text for row in actual] == expected
    assert [row.removals for row in actual[1:3]] == [
        [(1, 141, "paragraph", 0)],
        [(301, 351, "passage", 0)],
    ]


def test_deduplicates_short_paragraphs_and_documents(spark):
    # Synthetic texts and edits. No duplicate shares 50 consecutive words with its original.
    lines = [generate_text(n, 40) for n in range(4)]
    short_lines = [generate_text(10 + n, n) for n in range(1, 7)]
    texts = [
        "\n".join(lines),
        "\n".join(replace_words(line, 39) for line in lines),
        "\n".join(short_lines),
        "\n".join(["A new title", *short_lines]),
        generate_text(20, 3),
        generate_text(20, 3),
        replace_words(lines[0], 10, 20, 30),
        " \n",
        " \n",
        f"{generate_text(21, 12)}\n{short_lines[0]}\n{generate_text(22, 12)}\n{short_lines[4]}",
    ]
    actual = (
        remove_duplicate_spans(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    expected = [texts[0], "", texts[2], "A new title", texts[4], "", *texts[6:9]]
    expected.append(
        f"{generate_text(21, 12)}\n{short_lines[0]}\n{generate_text(22, 12)}"
    )
    assert [row.text for row in actual] == expected
    assert actual[1].removals == [
        (40 * n, 40 * n + 40, "paragraph", 0) for n in range(4)
    ]
    assert actual[5].removals == [(0, 3, "paragraph", 4), (0, 3, "passage", 4)]
    assert actual[8].removals == []


def test_transitive_duplicates_large_clusters_and_edge_cases_match_brute_force(
    spark, monkeypatch
):
    rng = random.Random(0)
    base = generate_text(1, 150)
    texts = [replace_words(base, *range(10, 10 + 12 * n, 12)) for n in range(11)]
    texts += [
        replace_words(generate_text(2, 90), *rng.sample(range(90), rng.randint(0, 3)))
        for _ in range(60)
    ]
    texts += [
        f"{generate_text(100 + n, n)} {generate_text(3, 70)} {generate_text(200 + n, 25)}"
        for n in range(40)
    ]
    texts += [
        f"{generate_text(4, 60)}\n{generate_text(4, 60)}",
        "again " * 300,
        f"{generate_text(5, 60_000)} {generate_text(3, 55)}",
    ]
    rng.shuffle(texts)
    rows = with_edge_case_rows(enumerate(texts))
    monkeypatch.setattr(minhash, "BLOCK_MEMBERS", 6)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 0)
    with as_if_large_and_skewed(spark):
        assert_same_rows(
            collect_remaining_words(
                remove_duplicate_spans(make_documents_df(spark, rows))
            ),
            brute_force_dedup(rows),
        )


def test_candidate_verification_preserves_components_with_arbitrary_pivot(
    spread, monkeypatch
):
    rng = random.Random(1)
    shingle_sets = {
        n: {*rng.sample(range(16), 13), *range(100 * n + 100, 100 * n + 100 + n % 5)}
        for n in range(90)
    }
    monkeypatch.setattr(minhash, "BLOCK_MEMBERS", 7)
    edges_df = minhash.verify_candidate_pairs(
        spread.createDataFrame(
            [(0, n) for n in shingle_sets], "pivot long, member long"
        ),
        spread.createDataFrame(
            [(n, list(shingles)) for n, shingles in shingle_sets.items()],
            "member long, shingles array<long>",
        ),
        0.8,
    )
    expected = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_near_duplicate(shingle_sets[a], shingle_sets[b])
    ]
    assert len(expected) > 5
    assert connected_components(
        shingle_sets, edges_df.collect()
    ) == connected_components(shingle_sets, expected)


def test_tuned_banding_meets_target_recall_at_threshold():
    banding = LshBanding.tuned(0.8, 0.99, max_hashes=96)
    assert banding.collision_chance(0.8) >= 0.99 > 0.02 > banding.collision_chance(0.3)
    collisions = []
    for seed in range(1500):
        shingles = hash_ngrams(hash_words(generate_text(seed, 104).encode().split()), 5)
        collisions.append(
            (banding.buckets(shingles[:90]) == banding.buckets(shingles[10:])).any()
        )
    assert np.mean(collisions) >= 0.98
    with pytest.raises(ValueError, match="cannot reach"):
        LshBanding.tuned(0.5, 0.999, max_hashes=4)


def test_empty_input_and_invalid_config(spark):
    assert remove_duplicate_spans(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="shingle"):
        remove_duplicate_spans(make_documents_df(spark, []), DedupConfig(min_words=3))


def test_deduplicated_texts_query_on_sample_data(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    result_df = queries.deduplicated_texts(spark, shared_data_path("sf0.001"))
    assert_same_rows(collect_remaining_words(result_df), brute_force_dedup(rows))
    for row in result_df.collect():
        assert row.n_removed_words == len(dict(rows)[row.doc_id].split()) - len(
            row.text.split()
        )
        assert (
            row.has_duplicate == (row.n_removed_words > 0)
            and row.class_id <= row.doc_id
        )


def test_documents_without_duplicates_bypass_removals_join(spread, monkeypatch):
    texts = [(n, " ".join(f"w{n}x{k}" for k in range(8))) for n in range(40)]
    rows = [
        *texts,
        (40, texts[0][1]),
        (40, "a text of its own"),
        (None, texts[1][1]),
        (41, None),
    ]
    joined_ids = []
    original_with_findings = corpus.with_findings

    def with_findings_spy(docs_df, *args):
        joined_ids.extend(row.doc_id for row in docs_df.collect())
        return original_with_findings(docs_df, *args)

    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(corpus, "with_findings", with_findings_spy)
    deduped_df = remove_duplicate_spans(
        spread.createDataFrame(rows, "doc_id long, text string")
    )
    expected = [*texts, (40, ""), (40, "a text of its own"), (None, ""), (41, None)]
    assert sorted((row[:2] for row in deduped_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
    assert sorted(joined_ids, key=repr) == [40, 40, None]
