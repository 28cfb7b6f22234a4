"""Detect near-duplicate documents with SimHash and an anchor-point similarity join.

Each 64-bit fingerprint is XOR-folded to 31 bits, which never increases Hamming distance. The
anchors are the 2^26 codewords of the Hamming code of that length. Its covering radius is 1, so
each fingerprint has one *home* anchor at most one bit away. A fingerprint is replicated to every
anchor within the covering radius plus the distance threshold; by the triangle inequality, this
includes the home anchor of each of its neighbours. At each anchor, the home fingerprints are then
compared with all fingerprints sent there, on the full 64 bits. (Afrati et al., "Fuzzy Joins Using
MapReduce", 2012.)

Fingerprints are deduplicated first, so exact duplicates add no comparisons. Near duplicates are
spread over many anchors, since each anchor is home to only 32 folded values.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql_text import named_columns
from loanloom.llm import corpus
from loanloom.llm.batches import (
    batch_udf,
    find_run_boundaries,
    map_batches,
    rebatch_by_key,
)
from loanloom.llm.components import STAR_SCHEMA, compute_component_min, build_star_edges
from loanloom.llm.corpus import (
    DOCUMENT_KEY,
    KEY_COLUMNS,
    TEXT_BYTES,
    as_doc_id,
    checkpoint,
)
from loanloom.operators.skew import HotKeys

HASH_SEED = 42
PARITY_BITS = 5
CODE_BITS = 2**PARITY_BITS - 1
COVERING_RADIUS = 1
COMPARISONS_PER_BATCH = 1 << 20


def simhash_components(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` share an edge. ``component_id`` is the
    smallest id in the document's connected component, including its own.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Long texts are
    not truncated. Duplicate rows are preserved, and ``component_id`` is null only if every id in
    the component is null. Empty input yields empty output, and other columns are ignored.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        *named_columns(doc_id=as_doc_id("_id"), fingerprint="fingerprint"),
        *named_columns(component_id=as_doc_id("keeper._id")),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, preserving all columns.

    Ties on the id, including duplicate rows, are broken by a content hash.
    """
    duplicate_keys = checkpoint(
        _assign_components(docs, shingle_words, max_distance)
        .groupBy(*KEY_COLUMNS)
        .agg(
            *named_columns(
                stays="bool_and(keeper = struct(_id, _digest))", n_rows="count(*)"
            )
        )
        .filter("NOT stays OR n_rows > 1")
    )
    retained_docs = corpus.exclude_by_key(docs, duplicate_keys)
    tied_keys = duplicate_keys.filter("stays")
    if tied_keys.isEmpty():
        return retained_docs
    resolved_ties = (
        corpus.with_findings(docs, tied_keys, "left_semi")
        .groupBy(*KEY_COLUMNS)
        .agg(*named_columns(doc="min_by(doc, xxhash64(to_json(doc)))"))
    )
    return retained_docs.union(resolved_ties.select("doc.*"))


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of UTF-8 bytes: a strict bitwise majority of the XXH64 shingle hashes.

    A-Z are lowercased and words are split on ASCII whitespace. Every occurrence of a shingle
    counts, and a text with fewer than ``shingle_words`` words forms a single shingle.
    """

    def hash_text(data: bytes) -> int:
        words = data.lower().split()
        shingles = map(
            b" ".join, zip(*(words[k:] for k in range(min(shingle_words, len(words)))))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
        )

    @batch_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array((hash_text(data.as_py() or b"") for data in texts), pa.int64())

    return simhash(text)


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return star edges linking near-duplicate values among distinct fingerprints.

    They form the same connected components as the full set of pairs within ``max_distance``.
    """

    def link_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = rebatch_by_key(batches, "anchor")
        return build_star_edges(
            edges
            for table in tables
            for edges in _find_edges_by_anchor(table, max_distance)
        )

    replicas = replicate_to_anchors(fingerprints, max_distance)
    by_anchor = replicas.repartition("anchor").sortWithinPartitions("anchor")
    return map_batches(by_anchor, link_partition, STAR_SCHEMA)


def replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``anchor``, ``is_home`` and ``fingerprint`` for each anchor in a fingerprint's range.

    A neighbouring pair would be compared at both of its home anchors. The lower one is sufficient,
    so replicas for anchors above a fingerprint's own home are filtered out before the shuffle.
    """
    chunks = (
        f"shiftrightunsigned(fingerprint, {shift})" for shift in range(0, 64, CODE_BITS)
    )
    folded = f"int(({' ^ '.join(chunks)}) & {2**CODE_BITS - 1})"
    syndrome = " + ".join(
        f"shiftleft(bit_count(folded & {_parity_mask(bit)}) & 1, {bit})"
        for bit in range(PARITY_BITS)
    )
    masks_json = json.dumps(_flips_by_syndrome(COVERING_RADIUS + max_distance))
    return (
        fingerprints.select("fingerprint", *named_columns(folded=folded))
        .select("*", *named_columns(syndrome=syndrome))
        .select(
            "*",
            *named_columns(
                home="folded ^ shiftrightunsigned(shiftleft(1, syndrome), 1)"
            ),
            *named_columns(
                flip=f"explode(from_json('{masks_json}', 'array<array<int>>')[syndrome])"
            ),
        )
        .filter("folded ^ flip <= home")
        .select(
            *named_columns(anchor="folded ^ flip", is_home="folded ^ flip = home"),
            "fingerprint",
        )
    )


def _parity_mask(bit: int) -> int:
    return sum(1 << pos for pos in range(CODE_BITS) if (pos + 1) >> bit & 1)


def _flips_by_syndrome(radius: int) -> list[list[int]]:
    """Return, for each syndrome, the XOR masks of at most ``radius`` bits that yield a codeword."""
    masks: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for n_bits in range(radius + 1):
        for positions in combinations(range(1, CODE_BITS + 1), n_bits):
            masks[reduce(xor, positions, 0)].append(
                sum(1 << pos - 1 for pos in positions)
            )
    return masks


def _find_edges_by_anchor(
    table: pa.Table, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    fingerprints = table["fingerprint"].to_numpy()
    is_home = table["is_home"].to_numpy()
    boundaries = find_run_boundaries(table["anchor"].to_numpy())
    has_pairs = np.logical_or.reduceat(is_home, boundaries[:-1]) & (
        np.diff(boundaries) > 1
    )
    for start, end in zip(boundaries[:-1][has_pairs], boundaries[1:][has_pairs]):
        candidates = fingerprints[start:end]
        home_fingerprints = candidates[is_home[start:end]]
        batch_size = max(COMPARISONS_PER_BATCH // len(candidates), 1)
        for offset in range(0, len(home_fingerprints), batch_size):
            batch = home_fingerprints[offset : offset + batch_size]
            distance = np.bitwise_count((batch[:, None] ^ candidates).view(np.uint64))
            src_idx, dst_idx = np.nonzero((distance > 0) & (distance <= max_distance))
            if len(src_idx):
                yield batch[src_idx], candidates[dst_idx]


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, fingerprint and ``keeper``, the smallest key in its component."""
    fingerprint_col = fingerprint(F.expr(TEXT_BYTES), shingle_words).alias(
        "fingerprint"
    )
    doc_fingerprints = checkpoint(
        docs.select(*named_columns(**DOCUMENT_KEY), fingerprint_col)
    )
    distinct_fingerprints = checkpoint(
        doc_fingerprints.groupBy("fingerprint").agg(
            *named_columns(earliest="min(struct(_id, _digest))")
        )
    )
    edges = checkpoint(link_fingerprints(distinct_fingerprints, max_distance))
    component_mins = compute_component_min(
        distinct_fingerprints, edges, "fingerprint", "earliest"
    )
    canonical_keys = distinct_fingerprints.join(
        component_mins, "fingerprint", "left"
    ).select("fingerprint", *named_columns(keeper="coalesce(smallest, earliest)"))
    return HotKeys.find(doc_fingerprints, "fingerprint").join(
        doc_fingerprints, canonical_keys
    )
