"""Synthetic text and edge-case rows that every corpus operator must handle."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Hashable, Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import shared_data_path

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "aa": "ka ki ko ta ti to na ni no ma mi mo".split(),
    "bb": "sch ung ber ver ein lich ach tz pf ge".split(),
    "cc": "да не по ро ли ст ва ни ко ту".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    "😀 é́ İ ß\x00  x  ",
    "1 2 3",
]

# Column names the operators use, for testing name collisions.
COLLIDING_COLUMN_NAMES = """
    _id _digest _salt _span _found hit doc found size draw score lang_pred spans words fingerprint
    component_id n_words start end kept weight target epoch rank new_text digest
""".split()


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(f"{seed} {lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def make_document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    records_with_length = [
        row | {"n_chars": None if row["text"] is None else len(row["text"])}
        for row in records
    ]
    return pa.Table.from_pylist(records_with_length, DOCUMENT_SCHEMA)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose name collisions."""
    df = spark.createDataFrame(make_document_table(rows)).repartition(3)
    return df.withColumns(dict.fromkeys(COLLIDING_COLUMN_NAMES, F.lit("untouched")))


def with_edge_case_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows plus edge-case texts, a duplicate row, a duplicate ID and two null IDs."""
    rows = list(rows)
    edge_case_rows = list(enumerate(EDGE_CASE_TEXTS, 900_000))
    return [
        *rows,
        *edge_case_rows,
        rows[0],
        (rows[1][0], generate_text(-1, 30)),
        (None, rows[2][1]),
        (None, None),
    ]


def read_sample_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{shared_data_path(scale)}/{table}.parquet").to_pylist()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: Hashable) -> Hashable:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
