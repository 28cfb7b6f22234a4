"""Detect benchmark contamination in training documents with a prefix-filtered set join.

Each window of a benchmark item is a set of shingles. A document that contains the window contains
all of them, so with shingles ordered by ascending corpus frequency, the prefix that must match is
just the rarest shingle. That token is the only join key between documents and windows. Its position
on both sides gives the candidate alignment; length and positional filters prune alignments where
the window cannot fit, and the remaining candidates are verified by exact word comparison.
(Chaudhuri et al., "A Primitive Operator for Similarity Joins", 2006; Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008.)

The corpus is read once and never shuffled. A bounded-size Bloom filter excludes non-benchmark
shingles from the join. It has no false negatives, and verification removes its false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql_text import array_of, named_columns
from loanloom.llm import corpus, spans
from loanloom.llm.batches import flat_map, hash_ngrams, hash_words
from loanloom.llm.corpus import KEY_COLUMNS, TEXT_BYTES, as_doc_id, checkpoint
from loanloom.operators.skew import HotKeys

# The Bloom filter has 2^n bits, about 64 per shingle, clamped to between 2 MB and 32 MB.
MIN_FILTER_BITS, MAX_FILTER_BITS = 24, 28
_PROBE_SHIFTS = (36, 22, 8)

# Words are runs of ASCII letters, digits and non-ASCII bytes; A-Z are lowercased.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

_WINDOW_SCHEMA = "item_id string, words array<binary>, shingles array<long>"
_SCAN_SCHEMA = """_id long, _digest long, n_words long, passages array<struct<
    start: long, words: array<binary>, tokens: array<struct<at: int, shingle: long>>>>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
) -> DataFrame:
    """Return one row per input row with its overlap with ``benchmark`` (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter.
    Output columns are ``doc_id``, ``n_words``, ``hits`` (``start`` and ``end`` word offsets of each
    window match), ``n_hit`` (number of words covered by a match) and ``item_ids`` (sorted strings).

    Null and empty texts in either input have no words, and texts are never truncated. Duplicate
    documents each produce a row, while item ids are deduplicated. An item with a null id produces
    hits but is not listed. An empty benchmark yields no hits, and empty ``docs`` yields no rows.
    Other columns are ignored.
    """
    scanned, matches = _find_window_matches(
        docs, benchmark, window_words, shingle_words
    )
    hits_by_doc = matches.groupBy(*KEY_COLUMNS).agg(
        *named_columns(
            hits="sort_array(collect_set(struct(start, end)))",
            item_ids="sort_array(array_distinct(flatten(collect_set(item_ids))))",
        )
    )
    return (
        scanned.select(*KEY_COLUMNS, "n_words")
        .join(hits_by_doc, KEY_COLUMNS, "left")
        .select(
            *named_columns(
                doc_id=as_doc_id("_id"),
                n_words="n_words",
                n_hit=f"coalesce({spans.count_covered_positions('hits')}, 0)",
                hits="coalesce(hits, array())",
                item_ids="coalesce(item_ids, array())",
            )
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
) -> DataFrame:
    """Return the rows with no ``find_contamination`` hits, with all columns unchanged."""
    _, matches = _find_window_matches(docs, benchmark, window_words, shingle_words)
    return corpus.exclude_by_key(
        docs, checkpoint(matches.select(*KEY_COLUMNS).distinct())
    )


def _find_window_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the scanned documents and a DataFrame with one row per window match."""
    shingle_words = min(shingle_words, window_words)
    windows = checkpoint(_windows(benchmark, window_words, shingle_words))
    scanned = checkpoint(
        _scan_documents(docs, _ShingleBloomFilter.of(windows, shingle_words))
    )

    # A window extends at most this many words beyond any of its shingles.
    margin = window_words - shingle_words
    tokens = (
        scanned.select(*KEY_COLUMNS, F.inline("passages"))
        .select(*KEY_COLUMNS, "start", "words", F.inline("tokens"))
        .select(
            *KEY_COLUMNS,
            "shingle",
            *named_columns(
                position="start + at",
                n_before=f"least(at, {margin})",
                nearby=f"slice(words, greatest(at - {margin}, 0) + 1, {margin + window_words})",
            ),
        )
    )
    prefixes = checkpoint(_select_rarest_shingles(windows, tokens))
    if corpus.is_broadcastable(
        prefixes, "64 + 24 * (size(words) + size(item_ids)) + n_bytes"
    ):
        candidates = tokens.join(F.broadcast(prefixes), "shingle")
    else:
        hot_keys = HotKeys.find(tokens, "shingle")
        candidates = hot_keys.join(
            tokens, prefixes, spread_by=[*KEY_COLUMNS, "position"]
        )
    matches = (
        candidates.filter("offset <= n_before")
        .filter("n_before - offset + size(words) <= size(nearby)")
        .filter(
            "slice(nearby, greatest(n_before - offset, 0) + 1, size(words)) = words"
        )
        .select(
            *KEY_COLUMNS,
            "item_ids",
            *named_columns(
                start="position - offset", end="position - offset + size(words)"
            ),
        )
    )
    return scanned, matches


def _windows(benchmark: DataFrame, window_words: int, shingle_words: int) -> DataFrame:
    """Return each distinct window with its shingles in text order and the items containing it."""

    def extract_windows(item_id: str | None, text: bytes) -> Iterator[dict]:
        words = text.translate(_NORMALIZATION_TABLE).split()
        if not words:
            return
        window_size = min(window_words, len(words))
        shingle_size = min(shingle_words, window_size)
        item_shingles = hash_ngrams(hash_words(words), shingle_size)
        for start in range(len(words) - window_size + 1):
            shingles = item_shingles[start : start + window_size - shingle_size + 1]
            yield {
                "item_id": item_id,
                "words": words[start : start + window_size],
                "shingles": shingles,
            }

    items = benchmark.select(*named_columns(item_id="string(item_id)", text=TEXT_BYTES))
    windows = flat_map(items, extract_windows, _WINDOW_SCHEMA)
    return windows.groupBy("words", "shingles").agg(
        *named_columns(item_ids="collect_set(item_id)")
    )


def _select_rarest_shingles(windows: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return each window with its rarest shingle and that shingle's ``offset``.

    Windows with a shingle that is absent from the corpus cannot match and are dropped.
    """
    frequencies = tokens.groupBy("shingle").agg(*named_columns(frequency="count(*)"))
    shingles = windows.selectExpr("words", "posexplode(shingles) AS (offset, shingle)")
    rarest_shingles = (
        HotKeys.find(shingles, "shingle")
        .join(shingles, frequencies, "left", spread_by=["words"])
        .groupBy("words")
        .agg(
            *named_columns(
                rarest="min(struct(coalesce(frequency, 0) AS frequency, shingle, offset))"
            )
        )
        .filter("rarest.frequency > 0")
    )
    return rarest_shingles.join(windows, "words").select(
        "rarest.shingle",
        "rarest.offset",
        "words",
        "item_ids",
        *named_columns(n_bytes="aggregate(words, 0L, (n, word) -> n + length(word))"),
    )


@dataclass(frozen=True)
class _ShingleBloomFilter:
    """A Bloom filter of benchmark shingles, along with their distinct lengths in words."""

    bits: np.ndarray
    lengths: list[int]

    @classmethod
    def of(cls, windows: DataFrame, shingle_words: int) -> _ShingleBloomFilter:
        n_windows, lengths = windows.agg(
            F.count("*"), F.expr(f"collect_set(least(size(words), {shingle_words}))")
        ).first()
        n_bits = 2 ** min(
            max((64 * n_windows).bit_length(), MIN_FILTER_BITS), MAX_FILTER_BITS
        )
        slots = array_of(
            f"shiftright(shingle, {shift}) & {n_bits - 1}" for shift in _PROBE_SHIFTS
        )
        bitmasks = (
            windows.selectExpr("explode(shingles) AS shingle")
            .selectExpr(f"explode({slots}) AS slot")
            .groupBy(*named_columns(index="shiftright(slot, 6)"))
            .agg(*named_columns(bits="bit_or(shiftleft(1L, int(slot & 63)))"))
            .toArrow()
        )
        bits = np.zeros(n_bits // 64, np.int64)
        bits[bitmasks["index"].to_numpy()] = bitmasks["bits"].to_numpy()
        return cls(bits, sorted(lengths))

    def passing(self, word_hashes: np.ndarray) -> list[tuple[int, int, int]]:
        """Return the start, end and hash of each word n-gram that may be a benchmark shingle."""
        candidates = []
        for length in self.lengths:
            shingles = hash_ngrams(word_hashes, length)
            starts = np.arange(len(shingles))
            for shift in _PROBE_SHIFTS:
                slots = shingles >> shift & (64 * len(self.bits) - 1)
                hit_indices = np.flatnonzero(self.bits[slots >> 6] >> (slots & 63) & 1)
                starts = starts[hit_indices]
                shingles = shingles[hit_indices]
                if not len(hit_indices):
                    break
            candidates += zip(
                starts.tolist(), (starts + length).tolist(), shingles.tolist()
            )
        return sorted(candidates)


def _scan_documents(docs: DataFrame, bloom_filter: _ShingleBloomFilter) -> DataFrame:
    """Count each document's words and extract the passages covered by Bloom filter hits."""

    def scan_document(key_id: int, digest: int, text: bytes) -> Iterator[dict]:
        words = text.translate(_NORMALIZATION_TABLE).split()
        passages, passage_end = [], -1
        for start, end, shingle in bloom_filter.passing(hash_words(words)):
            if start > passage_end:
                passages.append(passage := {"start": start, "words": [], "tokens": []})
            passage["words"] += words[max(start, passage_end) : end]
            passage["tokens"].append(
                {"at": start - passage["start"], "shingle": shingle}
            )
            passage_end = max(passage_end, end)
        yield {
            "_id": key_id,
            "_digest": digest,
            "n_words": len(words),
            "passages": passages,
        }

    return flat_map(corpus.select_keyed_texts(docs), scan_document, _SCAN_SCHEMA)
