import json
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanloom.llm import queries
from loanloom.llm.token_counts import count_tokens, count_bpe_tokens, tokenizer_path
from tests.llm.support import (
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, physical_plan, shared_data_path

TEXT_FRAGMENTS = [
    *"a e ing th 's 'LL ' 7 42 ! ?! é é ΟΔΟΣ İ ß ǅ ﬁ 한 가 漢字 😀 ² \x00 \x1c".split(
        " "
    ),
    *(" ", "  ", "\n", "\t", "\x85", " ", "　", "​", "﻿", "́"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>"),
]


def expected_token_counts(name, rows):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    for doc_id, text in rows:
        tokens = tokenizer.encode(text or "", add_special_tokens=False)
        yield doc_id, len((text or "").encode()), len(tokens)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_match_tokenizers_library(spark, name):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 30))) for _ in range(2000)
    ]
    texts += [
        generate_text(0, 50_000),
        generate_text(1, 20_000).replace(" ", ""),
        "a" * 50_001,
    ]
    rows = with_edge_case_rows(enumerate(texts))
    counts_df = count_tokens(make_documents_df(spark, rows), tokenizer_path(name))
    assert_same_rows(counts_df.collect(), expected_token_counts(name, rows))


@given(
    st.text("ab", max_size=30),
    st.permutations(["a a", "a b", "b a", "ab a", "aa b", "ab ab"]),
)
def test_heap_based_bpe_matches_naive_merging(word, merges):
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    symbols = list(word)
    while candidates := [
        (ranks[pair], index)
        for index in range(len(symbols) - 1)
        if (pair := " ".join(symbols[index : index + 2])) in ranks
    ]:
        _, index = min(candidates)
        symbols[index : index + 2] = ["".join(symbols[index : index + 2])]
    assert count_bpe_tokens(list(word), ranks) == len(symbols)


def test_empty_input(spark):
    assert (
        count_tokens(
            make_documents_df(spark, []), tokenizer_path(queries.VOCABULARY_FILE)
        ).collect()
        == []
    )


def test_rejects_non_bpe_tokenizer(spark, tmp_path):
    (path := tmp_path / "pieces.json").write_text(
        json.dumps({"model": {"type": "Unigram"}})
    )
    with pytest.raises(ValueError, match="byte-level BPE"):
        count_tokens(make_documents_df(spark, []), str(path))


def test_document_tokens_query_on_sample_data(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    counts_df = queries.document_tokens(spark, shared_data_path("sf0.001"))
    assert "Exchange" not in physical_plan(counts_df)
    expected = [
        (*row, row[2] > 2048)
        for row in expected_token_counts(queries.VOCABULARY_FILE, rows)
    ]
    assert_same_rows(counts_df.collect(), expected)
