"""Helpers to read a corpus, checkpoint intermediate data, and join results back to documents."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.sql_text import named_columns
from loanloom.sources.storage import escape_glob, materialize

TEXT = "coalesce(string(text), '')"
TEXT_BYTES = f"binary({TEXT})"

# Ids may be null or duplicated, so the document key combines the id with a hash of the text.
# Null ids sort last.
NULL_ID_SENTINEL = 2**63 - 1
DOCUMENT_KEY = {
    "_id": f"coalesce(bigint(doc_id), {NULL_ID_SENTINEL})",
    "_digest": f"xxhash64({TEXT})",
}
KEY_COLUMNS = list(DOCUMENT_KEY)

MAX_BROADCAST_BYTES = 32 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_conf_lock = Lock()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` from any file system that Spark supports."""
    return spark.read.parquet(escape_glob(f"{str(folder).rstrip('/')}/{name}.parquet"))


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to the shared directory, then clean up its shuffle files.

    Spark would otherwise keep those files until its next garbage collection. It reads the cleanup
    config when a DataFrame is created, so the original value is restored before any job runs.
    """
    conf = df.sparkSession.conf
    with _conf_lock:
        original_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, original_value)
    return materialize(df)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and the text as UTF-8 bytes, treating null text as empty."""
    return docs.select(*named_columns(**DOCUMENT_KEY, text=TEXT_BYTES))


def as_doc_id(key_id: str) -> str:
    """Convert a key's ``_id`` back to a document id, mapping the sentinel to null."""
    return f"nullif({key_id}, {NULL_ID_SENTINEL})"


def is_broadcastable(table: DataFrame, row_bytes: str = "64") -> bool:
    """Check whether a checkpointed table is small enough to broadcast by summing its row sizes."""
    total_bytes = table.agg(F.expr(f"coalesce(sum(bigint({row_bytes})), 0)")).first()[0]
    return total_bytes <= MAX_BROADCAST_BYTES


def with_findings(
    docs: DataFrame, findings: DataFrame, how: str, row_bytes: str = "64"
) -> DataFrame:
    """Join documents to a checkpointed table that has at most one row per document key.

    Document columns are nested in the ``doc`` struct to avoid name collisions. If ``findings`` is
    small it is broadcast to avoid shuffling the texts; otherwise both sides are shuffled by key.
    """
    keyed_docs = docs.select(F.struct("*").alias("doc"), *named_columns(**DOCUMENT_KEY))
    right_df = (
        F.broadcast(findings) if is_broadcastable(findings, row_bytes) else findings
    )
    return keyed_docs.join(right_df, KEY_COLUMNS, how)


def exclude_by_key(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join documents against the checkpointed ``excluded_keys``, preserving all columns."""
    return with_findings(docs, excluded_keys.select(*KEY_COLUMNS), "left_anti").select(
        "doc.*"
    )


def with_new_text(df: DataFrame) -> DataFrame:
    """Flatten the ``doc`` struct, replacing ``text`` with ``new_text`` and updating ``n_chars``."""
    doc_schema = df.schema["doc"].dataType
    columns = {name: F.col("doc")[name] for name in doc_schema.names} | {
        "text": F.col("new_text")
    }
    if "n_chars" in columns:
        new_length = F.length("new_text").cast(doc_schema["n_chars"].dataType)
        is_unchanged = F.expr("new_text <=> doc.text")
        columns["n_chars"] = F.when(is_unchanged, columns["n_chars"]).otherwise(
            new_length
        )
    return df.select(*(column.alias(name) for name, column in columns.items()))
