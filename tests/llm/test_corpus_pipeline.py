import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    make_document_table,
    make_documents_df,
    generate_text,
    with_edge_case_rows,
)

CLEAN_DOCS = [
    (n, generate_text(n, 400, lang), lang, "web")
    for n, lang in enumerate(["aa", "bb"] * 15)
]
BAD_DOCS = [
    (100, "1234 !!", "aa", "web"),
    (101, CLEAN_DOCS[4][1], "aa", "web"),
    (102, CLEAN_DOCS[5][1].upper().replace(" ", "\n"), "bb", "web"),
    (103, f"{generate_text(103, 200)} {generate_text(999, 12)}", "aa", "web"),
    # This is a fake password used only for testing.
    (104, f"{generate_text(104, 200)} password=Zq8fK2mW9xL4tB7r end", "aa", "web"),
]


def write_tables(data_dir, rows):
    pq.write_table(make_document_table(rows), data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [generate_text(999, 30)]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_tables(tmp_path, CLEAN_DOCS + BAD_DOCS)
    ).collect()
    expected = {row[0]: row[1] for row in CLEAN_DOCS} | {
        104: f"{generate_text(104, 200)} [REDACTED] end"
    }
    assert {row.doc_id: row.text for row in result} == expected
    assert all(row.n_chars == len(row.text) for row in result)
    n_words = sum(len(text.split()) for text in expected.values())
    assert sum(len(row.text.split()) for row in result) == pytest.approx(
        1.5 * n_words, abs=200
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_preserves_columns(spark, tmp_path, name, stage):
    docs = make_documents_df(
        spark,
        with_edge_case_rows(
            [*CLEAN_DOCS, (50, generate_text(50, 100_000), None, "web")]
        ),
    )
    result = stage(spark, docs, write_tables(tmp_path, []))
    rows = result.collect()
    assert result.columns == docs.columns
    assert {row.doc_id for row in rows} >= {*range(len(CLEAN_DOCS)), 50}
    assert {row.score for row in rows} == {row.doc for row in rows} == {"untouched"}
