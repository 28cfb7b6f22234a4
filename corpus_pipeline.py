"""Build a training mix from raw documents using five ``loanloom.llm`` stages.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
columns are preserved. See each stage's underlying operator for how it handles null ids, sources
and labels, duplicate rows, very long texts, empty tables and extra columns.

    spark-submit corpus_pipeline.py FOLDER_OF_TABLES NEW_OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from loanloom.llm import decontamination, language_id, secret_scan, simhash
from loanloom.llm.corpus import read_table
from loanloom.llm.queries import production_language_model, production_mix
from loanloom.session import build_session
from loanloom.sources.storage import escape_glob, get_shared_folder, unique_name


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or have no language covering half their words."""
    return language_id.filter_by_language_score(docs, production_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster (Hamming distance <= 2)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` on the affected rows. Other rows are unchanged."""
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample documents to match source weights; ``epoch`` numbers the copies."""
    return production_mix(docs).corpus()


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``.

    Each stage's output is written as Parquet to a new directory under ``spark.checkpoint.dir`` and
    read back, so losing an executor recomputes at most part of one stage.
    """
    checkpoint_dir = f"{get_shared_folder(spark)}/corpus_{unique_name()}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(escape_glob(f"{checkpoint_dir}/{name}"))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a folder for the mix, which must not exist yet")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
