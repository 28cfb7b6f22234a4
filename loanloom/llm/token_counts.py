"""Compute exact byte-pair encoding (BPE) token counts without materializing the tokens.

A word's symbols are stored in a linked list, and adjacent pairs in a min-heap keyed by merge rank.
Repeatedly popping the lowest-ranked pair and relinking its neighbours takes O(n log n) per word.
The token count is the number of symbols minus the number of merges, so no token ids are emitted.

The ``tokenizers`` library is used only for normalisation and pre-tokenization, since its Unicode
tables define word boundaries. Each task caches its per-word counts. No shuffle is required.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanloom.functions.sql_text import named_columns
from loanloom.llm.batches import batch_udf
from loanloom.llm.corpus import TEXT, TEXT_BYTES

WORD_CACHE_SIZE = 500_000
MAX_CACHED_WORD_LENGTH = 64


def tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row.

    ``tokenizer_file`` is the ``tokenizer.json`` of a byte-level BPE; only the submitting machine
    needs it. No special tokens are added, and any already in the text count as one token each.

    Both counts are 0 for null and empty texts, and long texts are not truncated. Duplicate rows and
    null ids are preserved. Empty input produces empty output, and other columns are ignored.
    """
    n_tokens = token_count(F.expr(TEXT_BYTES), tokenizer_file).alias("n_tokens")
    return docs.select(
        "doc_id", *named_columns(n_bytes=f"bigint(octet_length({TEXT}))"), n_tokens
    )


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Return the token count of each value in a column of UTF-8 bytes."""
    spec = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    _require_plain_bpe(spec)
    model = spec["model"]
    merges = "\n".join(
        pair if isinstance(pair, str) else " ".join(pair) for pair in model["merges"]
    )
    word_suffix = model.get("end_of_word_suffix") or ""
    special_tokens = [token["content"] for token in spec["added_tokens"]]
    pre_tokenizer_json = json.dumps(
        spec | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}
    )

    @batch_udf("long")
    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks = {pair: rank for rank, pair in enumerate(merges.split("\n"))}
        count = _make_token_counter(
            Tokenizer.from_str(pre_tokenizer_json), special_tokens, ranks, word_suffix
        )
        for texts in batches:
            yield pa.array((count(data.as_py() or b"") for data in texts), pa.int64())

    return count_batch_tokens(text)


def count_bpe_tokens(symbols: list[str], ranks: Mapping[str, int]) -> int:
    """Count the symbols remaining after all merges; ``ranks`` is keyed by ``"left right"``.

    Pairs with equal rank are merged left to right. Mutates ``symbols`` in place.
    """
    n_remaining = end = len(symbols)
    get_rank = ranks.get
    heap = [
        (rank, pos)
        for pos in range(end - 1)
        if (rank := get_rank(f"{symbols[pos]} {symbols[pos + 1]}")) is not None
    ]
    heapq.heapify(heap)
    # An empty symbol never merges, so it acts as the sentinel for both ends of the list.
    symbols.append("")
    successors = list(range(1, end + 2))
    predecessors = list(range(-1, end))
    while heap:
        rank, pos = heapq.heappop(heap)
        right_pos = successors[pos]
        left, right = symbols[pos], symbols[right_pos]
        if get_rank(f"{left} {right}") != rank:
            continue
        merged = symbols[pos] = left + right
        symbols[right_pos] = ""
        n_remaining -= 1
        prev_pos = predecessors[pos]
        next_pos = successors[right_pos]
        successors[pos], predecessors[next_pos] = next_pos, pos
        if (rank := get_rank(f"{symbols[prev_pos]} {merged}")) is not None:
            heapq.heappush(heap, (rank, prev_pos))
        if (rank := get_rank(f"{merged} {symbols[next_pos]}")) is not None:
            heapq.heappush(heap, (rank, pos))
    return n_remaining


class _WordCache(dict):
    """Memoize a per-word function, clearing the entire cache when it is full."""

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, word: str | bytes) -> int:
        result = self.compute(word)
        if len(self) >= WORD_CACHE_SIZE:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = result
        return result


def _make_token_counter(
    tokenizer: Tokenizer,
    special_tokens: list[str],
    ranks: Mapping[str, int],
    word_suffix: str,
) -> Callable[[bytes], int]:
    normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    longest_first = sorted(special_tokens, key=len, reverse=True)
    split_on_special_tokens = re.compile(
        "|".join(map(re.escape, longest_first)) or "(?!)"
    ).split
    word_cache = _WordCache(
        lambda word: count_bpe_tokens([*word[:-1], word[-1] + word_suffix], ranks)
    )

    def count_chunk(chunk: bytes) -> int:
        n_tokens = -1
        for part in split_on_special_tokens(chunk.decode(errors="replace")):
            n_tokens += 1
            for word, _ in pre_tokenize(normalise(part)):
                n_tokens += word_cache[word]
        return n_tokens

    # Split only at boundaries that no token can span: on whitespace if the tokenizer drops it,
    # otherwise between a visible character and a space.
    keeps_spaces = bool(pre_tokenize(normalise(" ")))
    split_chunks = (
        re.compile(rb"(?<=[!-~])(?= )").split if keeps_spaces else bytes.split
    )
    count_chunk_cached = _WordCache(count_chunk).__getitem__
    return lambda data: sum(map(count_chunk_cached, split_chunks(data)))


def _require_plain_bpe(spec: Mapping) -> None:
    model = spec["model"]
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("lstrip", "rstrip", "single_word")
    if (
        model.get("type", "BPE") != "BPE"
        or "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only a plain byte-level BPE vocabulary can be counted")
