"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars) and, for the queries
that need them, ``benchmark`` (item_id, text) and ``labels`` (doc_id, quality).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.sql_text import named_columns
from loanloom.llm import (
    decontamination,
    language_id,
    mixing,
    personal_data,
    quality_rules,
    secret_scan,
    simhash,
    spans,
    substring_dedup,
    token_counts,
)
from loanloom.llm.corpus import read_table

# Hold out a quarter of the documents from training, so accuracy can be measured on them.
IS_HOLDOUT = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"
VOCABULARY_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word 10-gram overlap with the benchmark and the matching item ids."""
    contamination = decontamination.find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        *named_columns(
            n_items="bigint(size(item_ids))",
            items_sha256="sha2(array_join(item_ids, ','), 256)",
            contaminated="n_hit > 0",
        ),
        "item_ids",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report e-mail and IP addresses, card and phone numbers and other identifiers per document."""
    findings = personal_data.find_personal_data(_read_documents(spark, data_dir))
    return _build_span_report(findings, personal_data.SEED_KINDS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count ``production_mix`` samples per document, with its source's target."""
    allocations = production_mix(_read_documents(spark, data_dir)).accounts()
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main language, that language's word share and the switch count."""
    docs = _read_documents(spark, data_dir)
    return language_id.identify_languages(docs, production_language_model(docs)).select(
        "doc_id",
        *named_columns(held_out=IS_HOLDOUT, lang_pred="lang"),
        "score",
        *named_columns(n_switches="bigint(greatest(size(segments) - 1, 0))"),
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate paragraphs of any length and passages of 50+ words, keeping the first occurrence.

    ``class_id`` is the smallest id among the document and the documents it duplicates.
    """
    return substring_dedup.remove_duplicate_spans(
        _read_documents(spark, data_dir)
    ).select(
        "doc_id",
        *named_columns(
            class_id="least(doc_id, array_min(removals.seen_in))",
            has_duplicate="size(removals) > 0",
            n_removed_words=spans.count_covered_positions("removals"),
            removed_spans=spans.format_spans("removals"),
        ),
        "text",
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    vocabulary_path = token_counts.tokenizer_path(VOCABULARY_FILE)
    counts = token_counts.count_tokens(
        _read_documents(spark, data_dir), vocabulary_path
    )
    return counts.select("*", *named_columns(over_limit=f"n_tokens > {CONTEXT_TOKENS}"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secret assignments, access keys, hex strings and high-entropy tokens per document."""
    findings = secret_scan.scan_secrets(_read_documents(spark, data_dir))
    return _build_span_report(findings, secret_scan.FORMAT_KINDS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules per document, with cutoffs calibrated on per-language labels."""
    results = quality_rules.evaluate_quality(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    result_cols = ("base_failed", "kept", "worst_rule", "severity", "cutoff")
    return results.select("doc_id", *count_cols, *result_cols)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    return simhash.simhash_components(_read_documents(spark, data_dir)).select(
        "doc_id",
        *named_columns(fingerprint="lpad(lower(hex(fingerprint)), 16, '0')"),
        "component_id",
    )


def production_language_model(docs: DataFrame) -> language_id.LanguageModel:
    """Fit the language identification model on labelled documents outside the holdout set."""
    return language_id.fit_language_model(docs.filter(f"NOT {IS_HOLDOUT}"))


def production_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5x the corpus, with round-robin weights 3, 1, 2 and at most two epochs."""
    return mixing.mix_sources(
        docs, mixing.weight_round_robin(3, 1, 2), budget_share=1.5, max_epochs=2
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _build_span_report(findings: DataFrame, base_kinds: tuple[str, ...]) -> DataFrame:
    """Return counts and a digest of the fixed-pattern spans, plus all spans as a string."""
    counts = {
        f"n_{kind}": f"bigint(size({spans.filter_spans_by_kind('spans', kind)}))"
        for kind in base_kinds
    }
    return findings.select(
        "doc_id",
        *named_columns(
            **counts,
            base_sha256=f"sha2({spans.format_spans(spans.filter_spans_by_kind('spans', *base_kinds))}, 256)",
            spans=spans.format_spans("spans"),
        ),
    )
