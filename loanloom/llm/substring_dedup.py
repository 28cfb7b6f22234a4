"""Deduplicate paragraphs and long passages across a corpus.

Identical paragraphs are collapsed first. Those with at least one shingle are bucketed with MinHash
LSH, candidate pairs are verified by exact Jaccard similarity (``minhash``), and only the earliest
paragraph of each connected component is kept. Duplicate passages within or across paragraphs are
detected with a sliding-window min-hash (``passages``).

All signatures are computed in one pass over the corpus. Only documents with a collision are
processed again, and shingles are shuffled only for their candidate paragraphs. An id bitmap filters
the other texts out before the joins, so they are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql_text import named_columns
from loanloom.llm import corpus, minhash, passages
from loanloom.llm.batches import (
    batch_udf,
    distinct_values,
    flat_map,
    hash_ngrams,
    hash_words,
)
from loanloom.llm.components import compute_component_min
from loanloom.llm.corpus import KEY_COLUMNS, as_doc_id, checkpoint
from loanloom.operators.id_filter import IdFilter
from loanloom.operators.skew import HotKeys

_SCAN_SCHEMA = """_id long, _digest long, n_words int, anchors array<long>,
    paragraphs array<struct<start: int, end: int, member: long, buckets: array<long>>>"""
_SET_SCHEMA = "member long, shingles array<long>"
_WORD = re.compile(rb"\S+")


@dataclass(frozen=True)
class DedupConfig:
    """Duplicate detection settings. Words are split on ASCII whitespace, with A-Z lowercased.

    A paragraph is a line with any number of words. Two paragraphs are near-duplicates if the
    Jaccard similarity of their shingles is at least ``threshold``. A pair at the threshold is found
    with probability ``recall``, and more similar pairs with higher probability. Paragraphs shorter
    than a shingle require an exact match. So do passages, which are ``min_words`` or more
    consecutive words, or an entire text of any length.

    Short lines, such as the end of a wrapped sentence, often match by chance. Duplicate lines are
    therefore removed only if a consecutive run is at least one shingle long or covers the text.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 96


def remove_duplicate_spans(
    docs: DataFrame, config: DedupConfig = DedupConfig()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and the ``removals`` for each input row.

    Each removal has ``start`` and ``end`` (word offsets in the original text), ``kind``
    (``paragraph`` or ``passage``) and ``seen_in`` (the id of a document with an earlier
    occurrence). Removals may overlap. Occurrences are ordered by id, nulls last, and then, for
    paragraphs, by position.

    Null, empty and blank texts are returned unchanged, and long texts are processed in full. Rows
    with the same id and text are treated as one document and get the same result. Empty input
    produces empty output, and other columns are ignored.
    """
    removals_by_doc = checkpoint(
        find_duplicate_spans(docs, config)
        .groupBy(*KEY_COLUMNS)
        .agg(
            *named_columns(
                removals="sort_array(collect_set(struct(start, end, kind, seen_in)))"
            )
        )
    )
    texts = docs.select(
        "doc_id", *named_columns(text="string(text)", _id=corpus.DOCUMENT_KEY["_id"])
    )
    id_filter = IdFilter(removals_by_doc, "_id")
    unchanged = id_filter.rest(texts).select(
        "doc_id", "text", *named_columns(removals="array()")
    )
    joined = corpus.with_findings(
        id_filter.candidates(texts).drop("_id"),
        removals_by_doc,
        "left",
        "64 + 72 * size(removals)",
    )

    @batch_udf("binary")
    def remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(texts, starts.to_pylist(), ends.to_pylist())
        return pa.array(
            (s and _remove_word_spans(text.as_py(), s, e) for text, s, e in rows),
            pa.binary(),
        )

    affected_text = F.expr("if(removals IS NULL, NULL, binary(doc.text))")
    deduped_text = remove_spans(affected_text, "removals.start", "removals.end").cast(
        "string"
    )
    return joined.select(
        "doc.doc_id",
        F.coalesce(deduped_text, "doc.text").alias("text"),
        *named_columns(removals="coalesce(removals, array())"),
    ).union(unchanged)


def find_duplicate_spans(
    docs: DataFrame, config: DedupConfig = DedupConfig()
) -> DataFrame:
    """Return one row per removal: document key, ``start``, ``end``, ``kind`` and ``seen_in``."""
    if not 1 <= config.shingle_words <= config.min_words:
        raise ValueError(
            "a shingle has at least one word, and at most those of a passage"
        )
    banding = minhash.LshBanding.tuned(
        config.threshold, config.recall, config.max_hashes
    )
    scanned = checkpoint(_scan_documents(docs, config, banding))
    paragraphs = scanned.select(*KEY_COLUMNS, "n_words", F.inline("paragraphs"))
    location_expr = "struct(_id, _digest, start, end)"
    candidate_groups = minhash.find_candidate_groups(paragraphs, banding)
    distinct = checkpoint(
        paragraphs.groupBy("member").agg(
            *named_columns(earliest=f"min({location_expr})")
        )
    )
    candidate_paragraphs = distinct.select("member", "earliest.*").join(
        candidate_groups, "member", "left_semi"
    )
    texts = passages.get_distinct_texts(scanned)
    candidates = _select_candidates(
        docs, candidate_paragraphs, passages.find_shared_anchors(texts)
    )

    edges = minhash.verify_candidate_pairs(
        candidate_groups, _build_shingle_sets(candidates, config), config.threshold
    )
    representatives = distinct.join(
        compute_component_min(distinct, edges, "member", "earliest"), "member", "left"
    ).select("member", *named_columns(keeper="coalesce(smallest, earliest)"))
    paragraphs = paragraphs.drop("buckets")
    paragraph_spans = (
        HotKeys.find(paragraphs, "member")
        .join(paragraphs, representatives, spread_by=[*KEY_COLUMNS, "start"])
        .filter(f"keeper != {location_expr}")
        .transform(_drop_short_matches, config.shingle_words)
        .select(
            *KEY_COLUMNS,
            "start",
            "end",
            *named_columns(kind="'paragraph'", seen_in=as_doc_id("keeper._id")),
        )
    )
    passage_spans = (
        passages.find_duplicate_passages(
            candidates.filter("anchors IS NOT NULL"), config.min_words
        )
        .union(passages.find_exact_duplicates(scanned, texts))
        .select(
            *KEY_COLUMNS,
            "start",
            "end",
            *named_columns(kind="'passage'", seen_in="holder"),
        )
    )
    return paragraph_spans.union(passage_spans)


def _scan_documents(
    docs: DataFrame, config: DedupConfig, banding: minhash.LshBanding
) -> DataFrame:
    """Compute each document's anchors and each paragraph's span, content hash and LSH buckets."""

    def scan_document(key_id: int, digest: int, text: bytes) -> Iterator[dict]:
        lines = [line.split() for line in text.lower().split(b"\n")]
        hashes = hash_words([word for line in lines for word in line])
        shingles = hash_ngrams(hashes, config.shingle_words)
        paragraphs, end = [], 0
        for n_words in filter(None, map(len, lines)):
            start, end, buckets = end, end + n_words, None
            paragraph_hash = (
                xxhash.xxh3_64_intdigest(hashes[start:end].tobytes()) - 2**63
            )
            if n_words >= config.shingle_words:
                buckets = banding.buckets(
                    shingles[start : end - config.shingle_words + 1]
                )
            paragraphs.append(
                {
                    "start": start,
                    "end": end,
                    "member": paragraph_hash,
                    "buckets": buckets,
                }
            )
        anchors = distinct_values(
            passages.compute_window_anchors(hashes, config.min_words)
        )
        features = {
            "n_words": len(hashes),
            "anchors": anchors,
            "paragraphs": paragraphs,
        }
        yield {"_id": key_id, "_digest": digest, **features}

    return flat_map(corpus.select_keyed_texts(docs), scan_document, _SCAN_SCHEMA)


def _select_candidates(
    docs: DataFrame, candidate_paragraphs: DataFrame, anchors: DataFrame
) -> DataFrame:
    """Select the texts to verify, along with their candidate paragraphs and shared anchors."""
    paragraphs = candidate_paragraphs.groupBy(*KEY_COLUMNS).agg(
        *named_columns(paragraphs="collect_list(struct(start, end, member))")
    )
    collisions = checkpoint(paragraphs.join(anchors, KEY_COLUMNS, "full"))
    row_size_expr = "64 + 48 * coalesce(array_size(paragraphs), 0) + 8 * coalesce(array_size(anchors), 0)"
    lookup = (
        F.broadcast(collisions)
        if corpus.is_broadcastable(collisions, row_size_expr)
        else collisions
    )
    return checkpoint(
        IdFilter(collisions, "_id")
        .candidates(corpus.select_keyed_texts(docs))
        .join(lookup, KEY_COLUMNS)
    )


def _build_shingle_sets(candidates: DataFrame, config: DedupConfig) -> DataFrame:
    def extract_shingles(text: bytes, paragraphs: list[dict]) -> Iterator[dict]:
        shingles = hash_ngrams(hash_words(text.lower().split()), config.shingle_words)
        for paragraph in paragraphs:
            paragraph_shingles = shingles[
                paragraph["start"] : paragraph["end"] - config.shingle_words + 1
            ]
            yield {
                "member": paragraph["member"],
                "shingles": distinct_values(paragraph_shingles),
            }

    shingle_sets = flat_map(
        candidates.select("text", "paragraphs").dropna(), extract_shingles, _SET_SCHEMA
    )
    return checkpoint(shingle_sets.dropDuplicates(["member"]))


def _drop_short_matches(repeated: DataFrame, shingle_words: int) -> DataFrame:
    """Return duplicate paragraphs whose consecutive run covers a full shingle or the whole text."""
    window_sum_prefix = "sum(end - start) OVER (PARTITION BY _id, _digest"
    return (
        repeated.select(
            "*", *named_columns(run=f"end - {window_sum_prefix} ORDER BY start)")
        )
        .select("*", *named_columns(n_in_run=f"{window_sum_prefix}, run)"))
        .filter(f"n_in_run >= least({shingle_words}, n_words)")
    )


def _remove_word_spans(text: bytes, starts: list[int], ends: list[int]) -> bytes:
    """Remove word spans from the text, keeping whichever adjacent separator has more newlines."""
    word_offsets = [word.span() for word in _WORD.finditer(text)]
    retained_spans, max_end = [], 0
    for start, end in zip([*starts, len(word_offsets)], [*ends, len(word_offsets)]):
        if start > max_end:
            retained_spans.append((max_end, start))
        max_end = max(max_end, end)

    def get_whitespace_before(index: int) -> bytes:
        start = word_offsets[index - 1][1] if index else 0
        return text[
            start : word_offsets[index][0] if index < len(word_offsets) else len(text)
        ]

    segments, previous_end = [], None
    for start, end in retained_spans:
        if previous_end is not None:
            separators = get_whitespace_before(previous_end), get_whitespace_before(
                start
            )
            segments.append(
                max(separators, key=lambda separator: separator.count(b"\n"))
            )
        start_byte = word_offsets[start][0] if start else 0
        segments.append(
            text[
                start_byte : (
                    word_offsets[end - 1][1] if end < len(word_offsets) else len(text)
                )
            ]
        )
        previous_end = end
    return b"".join(segments)
