"""Find long passages duplicated verbatim from an earlier document, at any word offset.

A passage inside a longer paragraph barely raises that paragraph's similarity, so LSH banding cannot
find it. This module uses a sliding min-hash instead: each window of words has an *anchor*, the
minimum hash of its n-grams, and identical windows have identical anchors. Adjacent windows usually
share an anchor, so a document has few. Only windows whose anchor occurs in multiple documents are
compared. (Schleimer et al., "Winnowing", 2003.)
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.functions.sql_text import named_columns
from loanloom.llm.batches import (
    find_run_boundaries,
    map_batches,
    hash_ngrams,
    hash_words,
)
from loanloom.llm.corpus import KEY_COLUMNS, checkpoint
from loanloom.operators.skew import HotKeys

MAX_BUFFERED_WINDOWS = 400_000

_WINDOW_SCHEMA = "window long, _id long, _digest long, start int, holder long"


def compute_window_anchors(word_hashes: np.ndarray, window_words: int) -> np.ndarray:
    """Compute the anchor of each window from a text's word hashes."""
    if len(word_hashes) < window_words:
        return np.empty(0, np.int64)
    ngram_words = (window_words + 2) // 3
    min_hashes = hash_ngrams(word_hashes, ngram_words)
    width = 1
    target_width = window_words - ngram_words + 1
    while width < target_width:
        step = min(width, target_width - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return min_hashes


def get_distinct_texts(scanned: DataFrame) -> DataFrame:
    """Return the smallest id, ``n_rows`` and ``anchors`` for each distinct text that has words."""
    grouped_by_digest = scanned.filter("n_words > 0").groupBy("_digest")
    return checkpoint(
        grouped_by_digest.agg(
            *named_columns(_id="min(_id)", n_rows="count(*)", anchors="first(anchors)")
        )
    )


def find_exact_duplicates(scanned: DataFrame, distinct_texts: DataFrame) -> DataFrame:
    """Return each later copy of a distinct text as a single passage, without comparing windows."""
    doc_spans = scanned.selectExpr(*KEY_COLUMNS, "0 AS start", "n_words AS end")
    duplicated_texts = distinct_texts.filter("n_rows > 1").selectExpr(
        "_digest", "_id AS holder"
    )
    return (
        HotKeys.find(doc_spans, "_digest")
        .join(doc_spans, duplicated_texts)
        .filter("holder < _id")
    )


def find_shared_anchors(distinct_texts: DataFrame) -> DataFrame:
    """For each text from ``get_distinct_texts``, return the anchors it shares with another text."""
    entries = distinct_texts.selectExpr(*KEY_COLUMNS, "explode(anchors) AS anchor")
    anchor_counts = entries.groupBy("anchor").agg(*named_columns(n="count(*)"))
    shared_anchors = checkpoint(anchor_counts.filter("n > 1").select("anchor"))
    matches = HotKeys.find(entries, "anchor").join(
        entries, shared_anchors, spread_by=KEY_COLUMNS
    )
    return checkpoint(
        matches.groupBy(*KEY_COLUMNS).agg(*named_columns(anchors="collect_set(anchor)"))
    )


def find_duplicate_passages(candidates: DataFrame, window_words: int) -> DataFrame:
    """Return ``start`` and ``end`` of each run of windows also found under a smaller id (``holder``).

    ``candidates`` has the document key, ``text`` and the shared ``anchors``. Windows are compared by
    64-bit hashes. To limit skew, each task first resolves duplicates within its own batches, so even
    a very frequent window reaches its reducer once per batch rather than once per occurrence.
    """

    def extract_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            for key_id, digest, text, anchors in zip(*batch.columns):
                word_hashes = hash_words(text.as_py().lower().split())
                is_candidate = np.isin(
                    compute_window_anchors(word_hashes, window_words),
                    anchors.values.to_numpy(),
                )
                starts = np.flatnonzero(is_candidate)
                window_hashes = hash_ngrams(word_hashes, window_words)[starts]
                columns = np.broadcast_arrays(
                    window_hashes, key_id.as_py(), digest.as_py(), starts
                )
                buffer.append(np.stack(columns))
                n_buffered += len(starts)
                if n_buffered >= MAX_BUFFERED_WINDOWS:
                    yield _resolve_window_owners(*np.concatenate(buffer, axis=1))
                    buffer, n_buffered = [], 0
        if n_buffered:
            yield _resolve_window_owners(*np.concatenate(buffer, axis=1))

    rank_expr = "dense_rank() OVER (PARTITION BY _id, _digest ORDER BY start)"
    return (
        map_batches(
            candidates.select(*KEY_COLUMNS, "text", "anchors"),
            extract_windows,
            _WINDOW_SCHEMA,
        )
        .selectExpr(
            *KEY_COLUMNS, "start", "min(holder) OVER (PARTITION BY window) AS holder"
        )
        .filter("holder < _id")
        .select("*", *named_columns(run=f"start - {rank_expr}"))
        .groupBy(*KEY_COLUMNS, "run")
        .agg(
            *named_columns(
                start="min(start)",
                end=f"max(start) + {window_words}",
                holder="min(holder)",
            )
        )
        .drop("run")
    )


def _resolve_window_owners(
    window_hashes: np.ndarray, ids: np.ndarray, digests: np.ndarray, starts: np.ndarray
) -> pa.RecordBatch:
    """Set ``holder`` to each window's smallest id in the batch, and salt the window key for other ids."""
    order = np.argsort(window_hashes)
    bounds = find_run_boundaries(window_hashes[order])
    owner_ids = np.empty_like(ids)
    owner_ids[order] = np.repeat(
        np.minimum.reduceat(ids[order], bounds[:-1]), np.diff(bounds)
    )
    columns = [
        window_hashes + (ids - owner_ids),
        ids,
        digests,
        starts.astype(np.int32),
        owner_ids,
    ]
    return pa.record_batch(columns, ["window", *KEY_COLUMNS, "start", "holder"])
