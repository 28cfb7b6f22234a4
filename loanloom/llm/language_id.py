"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its character n-grams, its prefixes and suffixes, and its language in a
learned lexicon. Transition weights model how likely the language is to change between two words.
Forward-backward combines both into per-word marginal probabilities given the whole text, so
code-switched text is split into segments. (King and Abney, "Labeling the Languages of Words in
Mixed-Language Documents", 2013.)

Only document-level labels exist, so code-switched training sequences are built by concatenating
document fragments. Shards are fitted in parallel with AdaGrad on the conditional likelihood,
and Spark averages their weights after each epoch. Prediction needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql_text import literal, map_lookup, named_columns
from loanloom.llm import crf
from loanloom.llm.batches import (
    batch_udf,
    find_run_boundaries,
    map_batches,
    lengths_to_offsets,
)
from loanloom.llm.corpus import TEXT, checkpoint
from loanloom.llm.word_features import N_FEATURES, WordFeatures, EncodedWords
from loanloom.operators.skew import join_summary

UNDETERMINED = "und"

FRAGMENT_WORDS = 16
FRAGMENTS_PER_SEQUENCE = 3
FRAGMENTS_PER_STEP = 600
FRAGMENTS_PER_SHARD = 12_000
LEARNING_RATE = 0.2
# To enter the lexicon, a word needs this count and share of its sampled occurrences in one language.
LEXICON_MIN_COUNT, LEXICON_MIN_SHARE = 4, 0.9
# Limit on text bytes times number of languages per prediction batch, to bound task memory.
MAX_CELLS_PER_BATCH = 12 << 20

PREDICTION_SCHEMA = """struct<lang: string, score: double, n_words: long,
    segments: array<struct<lang: string, start: long, end: long>>>"""

_VALID_TEXT = f"make_valid_utf8({TEXT})"


@dataclass(frozen=True)
class LanguageModel:
    """A CRF model for language identification.

    ``weights`` has one column per language, with one row per feature followed by one transition
    row per previous language.
    """

    languages: list[str]
    lexicon: pa.Table
    weights: np.ndarray

    def predict(self) -> Column:
        """Return a ``PREDICTION_SCHEMA`` column computed from the ``text`` column only.

        ``lang`` is the language with the largest expected share of words and ``score`` is that share.
        ``segments`` are runs of words with the same most likely language, as 0-based word offsets.
        The result is ``und`` with score 0 if the text has no letters or the model has no languages.
        """

        @batch_udf(PREDICTION_SCHEMA)
        def predict_languages(texts: pa.Array) -> pa.Array:
            cumulative_bytes = np.cumsum(
                pc.binary_length(texts).to_numpy(), dtype=np.int64
            )
            bounds = find_run_boundaries(
                cumulative_bytes * max(len(self.languages), 4) // MAX_CELLS_PER_BATCH
            )
            return pa.concat_arrays(
                [
                    self._label(texts[start:end])
                    for start, end in zip(bounds, bounds[1:])
                ]
            )

        return predict_languages(F.expr(_VALID_TEXT))

    def _features(self, words: EncodedWords) -> WordFeatures:
        lexicon_indices = pc.index_in(words.vocabulary, self.lexicon["word"])
        lexicon_labels = (
            self.lexicon["label"].take(lexicon_indices).fill_null(len(self.languages))
        )
        return WordFeatures.of(words.vocabulary, lexicon_labels.to_numpy())

    def _messages(
        self, words: EncodedWords, features: WordFeatures, lengths: np.ndarray
    ) -> crf.Messages:
        potentials = crf.compute_potentials(features.scores(self.weights)).take(
            words.codes, axis=0
        )
        return crf.forward_backward(potentials, lengths, self.weights[N_FEATURES:])

    def _label(self, texts: pa.Array) -> pa.StructArray:
        words = EncodedWords.of(texts)
        lang_names = pa.array([*self.languages, UNDETERMINED])
        text_labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        text_offsets = lengths_to_offsets(words.lengths)
        word_labels = np.zeros(0, np.int64)
        bounds = np.zeros(1, np.int64)
        if self.languages and len(words.codes):
            marginals = self._messages(
                words, self._features(words), words.lengths
            ).marginals()
            has_words = words.lengths > 0
            expected_counts = np.add.reduceat(
                marginals, text_offsets[:-1][has_words], dtype=np.float64
            )
            text_labels[has_words] = expected_counts.argmax(axis=1)
            scores[has_words] = (
                expected_counts.max(axis=1) / expected_counts.sum(axis=1)
            ).round(4)
            word_labels = marginals.argmax(axis=1)
            bounds = np.union1d(find_run_boundaries(word_labels), text_offsets)
        segment_offsets = np.searchsorted(bounds[:-1], text_offsets)
        base_offsets = np.repeat(text_offsets[:-1], np.diff(segment_offsets))
        segments = pa.StructArray.from_arrays(
            [
                lang_names.take(word_labels[bounds[:-1]]),
                bounds[:-1] - base_offsets,
                bounds[1:] - base_offsets,
            ],
            ["lang", "start", "end"],
        )
        segments_by_text = pa.ListArray.from_arrays(
            segment_offsets.astype(np.int32), segments
        )
        return pa.StructArray.from_arrays(
            [lang_names.take(text_labels), scores, words.lengths, segments_by_text],
            ["lang", "score", "n_words", "segments"],
        )

    def _gradient(self, fragments: pa.Array, labels: np.ndarray) -> np.ndarray:
        """Return observed minus expected feature counts over sequences of concatenated fragments."""
        words = EncodedWords.of(fragments)
        if not len(words.codes):
            return np.zeros_like(self.weights)
        features = self._features(words)
        true_labels = np.repeat(labels, words.lengths)
        sequence_lengths = np.add.reduceat(
            words.lengths, np.arange(0, len(labels), FRAGMENTS_PER_SEQUENCE)
        )
        messages = self._messages(words, features, sequence_lengths)

        residuals = np.zeros((len(words.vocabulary), len(self.languages)))
        np.add.at(
            residuals,
            words.codes,
            np.eye(len(self.languages))[true_labels] - messages.marginals(),
        )
        successor_indices = np.setdiff1d(
            np.arange(len(true_labels)), lengths_to_offsets(sequence_lengths)
        )
        transition_gradient = -messages.expected_transitions(successor_indices).astype(
            np.float64
        )
        np.add.at(
            transition_gradient,
            (true_labels[successor_indices - 1], true_labels[successor_indices]),
            1,
        )
        return np.concatenate([features.gradient(residuals), transition_gradient])

    def _fit_shard(self, shard: pa.Table) -> pa.Table:
        """Run one AdaGrad epoch on a shard and return each weight's ``change`` by flat index (``cell``)."""
        local_model = replace(self, weights=self.weights.copy())
        squared_grad_sum = np.ones(self.weights.shape)
        sorted_shard = shard.sort_by("draw").combine_chunks()
        for batch in sorted_shard.to_batches(FRAGMENTS_PER_STEP):
            gradient = local_model._gradient(
                batch["fragment"], batch["label"].to_numpy()
            )
            squared_grad_sum += gradient**2
            local_model.weights[:] += (
                LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
            )
        deltas = (local_model.weights - self.weights).ravel()
        updated_indices = np.flatnonzero(deltas)
        return pa.table(
            {
                "cell": updated_indices,
                "change": deltas[updated_indices].astype(np.float64),
            }
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the fields of ``LanguageModel.predict`` for each input row.

    Null texts, empty texts and texts without letters are ``und`` with score 0. Texts are never
    truncated. Ties go to the first language in code-point order. Duplicate rows and null ids are
    preserved, empty input yields no rows, and other columns are ignored.
    """
    return docs.select("doc_id", model.predict().alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose top language has a word share of at least ``min_score``, with all columns.

    If the model has no languages, only texts without letters are dropped.
    """
    prediction = model.predict()
    meets_threshold = prediction["score"] >= (min_score if model.languages else 0.0)
    return docs.filter((prediction["n_words"] > 0) & meets_threshold)


def fit_language_model(
    labelled_docs: DataFrame,
    documents_per_language: int = 1000,
    fragments_per_language: int = 12_000,
    epochs: int = 3,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, ignoring rows that lack either.

    For each language, at most ``documents_per_language`` whole documents are sampled, then at most
    ``fragments_per_language`` of their fragments. Both samples are based on text hashes, so the
    model does not depend on ids, row order or partitioning.
    """
    df = labelled_docs.select(
        *named_columns(lang="string(lang)", text=_VALID_TEXT)
    ).filter("lang IS NOT NULL")
    sampled_docs = _sample_per_language(
        df.filter(f"text RLIKE {literal(r'\p{L}')}"), documents_per_language
    )
    split_expr = f"regexp_extract_all(text, {literal(rf'(?:\S{{1,64}}+\s*+){{1,{FRAGMENT_WORDS}}}+')}, 0)"
    all_fragments = sampled_docs.select(
        "lang", *named_columns(text=f"explode({split_expr})")
    ).distinct()
    sample = checkpoint(_limit_per_language(all_fragments, fragments_per_language))

    fragment_counts = dict(sample.groupBy("lang").count().collect())
    languages = sorted(fragment_counts)
    n_shards = max(math.ceil(sum(fragment_counts.values()) / FRAGMENTS_PER_SHARD), 1)
    label_expr = map_lookup(
        [{name: index for index, name in enumerate(languages)}], "lang"
    )
    fragments = sample.coalesce(n_shards).select(
        *named_columns(label=f"int({label_expr})", fragment="text")
    )
    initial_weights = np.zeros(
        (N_FEATURES + len(languages), len(languages)), np.float32
    )
    model = LanguageModel(languages, _build_lexicon(fragments), initial_weights)
    for epoch in range(epochs if languages else 0):
        model = _train_epoch(model, fragments, epoch, n_shards)
    return model


def _train_epoch(
    model: LanguageModel, fragments: DataFrame, epoch: int, n_shards: int
) -> LanguageModel:
    """Reshuffle the fragments into shards, fit each shard and apply the mean weight update."""
    updates = (
        fragments.select(
            "*", *named_columns(draw=f"xxhash64({epoch}, fragment, label)")
        )
        .select("*", *named_columns(shard=f"int(pmod(draw, {n_shards}))"))
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(lambda shard: model._fit_shard(shard), "cell long, change double")
        .groupBy("cell")
        .agg(*named_columns(change=f"sum(change) / {n_shards}"))
        .toArrow()
    )
    weights = model.weights.copy()
    weights.ravel()[updates["cell"].to_numpy()] += updates["change"].to_numpy()
    return replace(model, weights=weights)


def _sample_per_language(df: DataFrame, max_per_language: int) -> DataFrame:
    """Sample the text with the minimum hash from each of ``max_per_language`` buckets per language.

    Only hashes are aggregated, so unsampled texts are not shuffled and duplicates count once.
    """
    hashed = df.select("*", *named_columns(draw="xxhash64(text)"))
    buckets = hashed.groupBy("lang", F.expr(f"pmod(draw, {max_per_language})"))
    sampled_hashes = checkpoint(
        buckets.agg(*named_columns(draw="min(draw)")).select("lang", "draw")
    )
    return (
        join_summary(hashed, sampled_hashes, ["lang", "draw"], "left_semi")
        .drop("draw")
        .distinct()
    )


def _limit_per_language(df: DataFrame, max_per_language: int) -> DataFrame:
    rank_expr = "row_number() OVER (PARTITION BY lang ORDER BY xxhash64(text), text)"
    return (
        df.select("*", *named_columns(rank=rank_expr))
        .filter(f"rank <= {max_per_language}")
        .drop("rank")
    )


def _build_lexicon(fragments: DataFrame) -> pa.Table:
    """Map each ``word`` that is typical of one language in the sample to that language's ``label``."""

    def extract_labelled_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = EncodedWords.of(batch["fragment"])
            labels = np.repeat(batch["label"].to_numpy(), words.lengths)
            yield pa.record_batch(
                {"word": words.vocabulary.take(words.codes), "label": labels}
            )

    return (
        map_batches(fragments, extract_labelled_words, "word string, label int")
        .groupBy("word", "label")
        .agg(*named_columns(n="count(*)"))
        .groupBy("word")
        .agg(*named_columns(label="max_by(label, n)", n="max(n)", n_all="sum(n)"))
        .filter(f"n >= {LEXICON_MIN_COUNT} AND n >= {LEXICON_MIN_SHARE} * n_all")
        .select("word", "label")
        .toArrow()
        .combine_chunks()
    )
