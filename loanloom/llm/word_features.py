"""Tokenize batches of text and extract hashed word features for language identification."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanloom.llm.batches import generate_hash_multipliers, lengths_to_offsets

FEATURE_BITS = 17
N_FEATURES = 2**FEATURE_BITS + 1
# Placeholder index used when a word is too short for a feature. Its weights stay 0.
PADDING_FEATURE = N_FEATURES - 1

NGRAM_LENGTHS = (1, 2, 3)
AFFIX_LENGTHS = (3, 4)

_STEP, _GRAM, _PREFIX, _SUFFIX, _LEXICON = generate_hash_multipliers(5, seed=1)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words for a batch of texts.

    ``codes`` is a flat array of ``vocabulary`` indices; ``lengths`` holds each text's word count.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on whitespace, strip non-letters, lowercase and dictionary-encode."""
        tokens = pc.utf8_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        letters = pc.replace_substring_regex(
            encoded.dictionary, r"^\PL+|[^\pL\pM]+", ""
        )
        normalised = pc.utf8_lower(letters).dictionary_encode()
        codes = normalised.indices.to_numpy()[encoded.indices.to_numpy()]
        is_word = (pc.binary_length(normalised.dictionary).to_numpy() > 0)[codes]
        offsets = lengths_to_offsets(
            pc.list_value_length(tokens).fill_null(0).to_numpy()
        )
        return cls(
            normalised.dictionary,
            codes[is_word],
            np.diff(lengths_to_offsets(is_word)[offsets]),
        )


@dataclass(frozen=True)
class WordFeatures:
    """Feature indices for distinct words, stored as per-character and per-word arrays."""

    of_letters: list[np.ndarray]
    of_words: list[np.ndarray]
    sizes: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, lexicon_entries: np.ndarray) -> WordFeatures:
        """Extract character n-gram, affix and lexicon features from words padded as ``<word>``."""
        sizes = pc.utf8_length(words).to_numpy() + 2
        padded_text = "<" + "><".join(words.to_numpy(zero_copy_only=False)) + ">"
        code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        offsets = lengths_to_offsets(sizes)
        n_remaining = np.repeat(offsets[1:], sizes) - np.arange(len(code_points))

        char_features = []
        word_features = [
            _hash_to_feature_indices(lexicon_entries.astype(np.uint64), _LEXICON)
        ]
        hashes = np.zeros_like(code_points)
        for length in range(1, max(AFFIX_LENGTHS) + 2):
            hashes = hashes * _STEP + np.roll(code_points, 1 - length)
            if length in NGRAM_LENGTHS:
                char_features.append(
                    np.where(
                        n_remaining >= length,
                        _hash_to_feature_indices(hashes, _GRAM),
                        PADDING_FEATURE,
                    )
                )
            if length - 1 in AFFIX_LENGTHS:
                suffix_starts = np.maximum(offsets[1:] - length, 0)
                for starts, multiplier in (
                    (offsets[:-1], _PREFIX),
                    (suffix_starts, _SUFFIX),
                ):
                    indices = _hash_to_feature_indices(hashes[starts], multiplier)
                    word_features.append(
                        np.where(sizes >= length, indices, PADDING_FEATURE)
                    )
        return cls(char_features, word_features, sizes)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights for each word and language."""
        char_scores = sum(weights.take(indices, axis=0) for indices in self.of_letters)
        word_scores = sum(weights.take(indices, axis=0) for indices in self.of_words)
        return (
            np.add.reduceat(char_scores, lengths_to_offsets(self.sizes)[:-1])
            + word_scores
        )

    def gradient(self, residuals: np.ndarray) -> np.ndarray:
        """Sum the per-word residuals by feature (the transpose of ``scores``)."""
        indices = np.concatenate([*self.of_letters, *self.of_words])
        char_residuals = np.repeat(residuals, self.sizes, axis=0)
        contributions = np.concatenate(
            [char_residuals] * len(self.of_letters) + [residuals] * len(self.of_words)
        )
        gradient = np.stack(
            [np.bincount(indices, column, N_FEATURES) for column in contributions.T],
            axis=1,
        )
        gradient[PADDING_FEATURE] = 0
        return gradient


def _hash_to_feature_indices(values: np.ndarray, multiplier: np.uint64) -> np.ndarray:
    return ((values + np.uint64(1)) * multiplier >> np.uint64(64 - FEATURE_BITS)).view(
        np.int64
    )
