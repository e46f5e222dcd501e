"""Text features for the quality classifier: hashed words and structural statistics."""

from collections.abc import Sequence
from string import ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np

from stockwright.llm.factorization import SparseRows
from stockwright.llm.words import (
    GOLDEN_GAMMA,
    SPLIT_AT_PUNCTUATION,
    lengths_to_offsets,
    mix64,
    split_words,
)

WORD_HASH_BITS = 18

# Byte classes whose relative frequencies in a text are used as features.
_SENTENCE_PUNCTUATION = b".,;:'\"()-"
_BYTE_CLASSES = (
    ascii_uppercase.encode(),
    digits.encode(),
    _SENTENCE_PUNCTUATION,
    b"!?",
    punctuation.encode().translate(None, _SENTENCE_PUNCTUATION + b"!?"),
    b" \t",
    b"\n",
    bytes(range(128, 256)),
)
_BYTE_CLASS_LOOKUP = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)],
    np.int64,
)

_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 20
_SHORT_LINE_BYTES = 30


class TextFeatures(NamedTuple):
    """Per text, an L2-normalized sparse row of ``words`` and a dense row of ``statistics``."""

    words: SparseRows
    statistics: np.ndarray


def _compute_line_ratios(text: bytes) -> list[float]:
    """Return the fractions of lines that are duplicates, are short, or do not end a sentence."""
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    counts = [
        len(lines) - len(set(lines)),
        sum(len(line) < _SHORT_LINE_BYTES for line in lines),
        sum(line[-1] not in b'.!?"' for line in lines),
    ]
    return [count / max(len(lines), 1) for count in counts]


def extract_text_features(texts: Sequence[bytes]) -> TextFeatures:
    """Extract features from full texts. Ratios are square-rooted to spread out small values."""
    words = split_words(texts, SPLIT_AT_PUNCTUATION)
    hashes = mix64(words.hashes())
    text_ids = words.owners()
    word_sizes = words.ends - words.starts
    lengths = np.diff(words.text_bounds)
    n_words = np.maximum(lengths, 1)

    def count_hashes(
        hashes: np.ndarray, text_ids: np.ndarray, bits: int
    ) -> tuple[np.ndarray, ...]:
        """Return the distinct (text index, hash truncated to ``bits``) pairs and their counts."""
        pairs = text_ids << bits | (hashes >> 64 - bits).view(np.int64)
        pairs, counts = np.unique(pairs, return_counts=True)
        return pairs >> bits, pairs & (1 << bits) - 1, counts

    def mean_per_word(text_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, values, len(texts)) / n_words

    bucket_text_ids, buckets, counts = count_hashes(hashes, text_ids, WORD_HASH_BITS)
    trigrams = (hashes[:-2] * GOLDEN_GAMMA + hashes[1:-1]) * GOLDEN_GAMMA + hashes[2:]
    in_same_text = text_ids[:-2] == text_ids[2:]
    trigram_text_ids, _, trigram_counts = count_hashes(
        trigrams[in_same_text], text_ids[2:][in_same_text], 36
    )
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), None, 256) for text in texts]
    )
    ratios = [
        byte_counts
        @ _BYTE_CLASS_LOOKUP
        / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1),
        np.array([_compute_line_ratios(text) for text in texts]),
        mean_per_word(text_ids, word_sizes <= _SHORT_WORD_BYTES),
        mean_per_word(text_ids, word_sizes >= _LONG_WORD_BYTES),
        mean_per_word(bucket_text_ids, counts - 1),
        mean_per_word(bucket_text_ids, counts * (counts - 1)) / n_words,
        mean_per_word(trigram_text_ids, trigram_counts - 1),
    ]
    n_lines = byte_counts[:, ord("\n")] + 1
    length_stats = [lengths, mean_per_word(text_ids, word_sizes), lengths / n_lines]
    statistics = np.column_stack([*map(np.sqrt, ratios), *map(np.log1p, length_stats)])
    offsets = lengths_to_offsets(np.bincount(bucket_text_ids, minlength=len(texts)))
    return TextFeatures(
        SparseRows(offsets, buckets, np.sqrt(counts / n_words[bucket_text_ids])),
        statistics,
    )
