"""Finding and hashing the words of many texts at once, with NumPy, inside a task."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Working arrays take about twenty times the text that they describe.
_SLICE_BYTES = 1 << 21

_SPACE = ord(" ")


def _build_separator_table(separators: bytes) -> bytes:
    return bytes(_SPACE if byte in separators else byte for byte in range(256))


# Tables for ``bytes.translate`` that turn whatever ends a word into a space. All but the first
# also lower-case A-Z.
SPLIT_KEEPING_CASE = _build_separator_table(b" \t\n\v\f\r")
SPLIT_AT_SPACE = SPLIT_KEEPING_CASE.lower()
SPLIT_AT_PUNCTUATION = _build_separator_table(
    bytes(b for b in range(128) if not chr(b).isalnum())
).lower()


class TokenizedTexts(NamedTuple):
    """The words of some texts, as byte ranges of one buffer that has a space before each text."""

    joined: bytes
    starts: np.ndarray
    ends: np.ndarray
    # Per text, the index of its first word, and then the number of all words.
    text_bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Per word, the index of its text."""
        return np.repeat(
            np.arange(len(self.text_bounds) - 1), np.diff(self.text_bounds)
        )

    def strings(self) -> pa.Array:
        """The words themselves."""
        offsets = lengths_to_offsets(self.ends - self.starts)
        letters = self.joined.translate(None, b" ")
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(letters)]
        return pa.Array.from_buffers(pa.large_string(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        pieces = _hash_word_pieces(self, 8)
        return np.add.reduceat(pieces.hashes, pieces.word_bounds[:-1])


class WordPieces(NamedTuple):
    """Words cut into pieces of a few bytes, in text order."""

    hashes: np.ndarray
    # Per word, the index of its first piece, and then the number of all pieces.
    word_bounds: np.ndarray
    # Per text, the index of its first word, and then the number of all words.
    text_bounds: np.ndarray


def slice_by_size(
    texts: pa.Array | pa.ChunkedArray, size: int = _SLICE_BYTES
) -> list[slice]:
    """Consecutive ranges of the texts that each hold about ``size`` bytes."""
    numbers = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // size
    starts = np.flatnonzero(np.diff(numbers, prepend=-1)).tolist()
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(texts)])
    ]


def encode_utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The texts in UTF-8. Null is empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def iter_utf8_batches(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[bytes]]:
    """The texts in UTF-8, a few megabytes at a time but each one whole. Null is empty."""
    return (encode_utf8(texts[part]) for part in slice_by_size(texts))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of unsigned 64-bit integers under which they look random."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, and several times as fast on the hashes of one text."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def split_words(texts: Sequence[bytes], folding: bytes) -> TokenizedTexts:
    """Find the words of the texts, by one of the ``SPLIT_`` tables."""
    joined = b" ".join([b"", *texts, b" " * 8]).translate(folding)
    in_word = np.frombuffer(joined, np.uint8) != _SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    text_bounds = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return TokenizedTexts(joined, starts, ends, text_bounds)


def split_word_pieces(texts: Sequence[bytes], folding: bytes, width: int) -> WordPieces:
    """Cut each word into pieces of ``width`` bytes, 8 at most, hashed with their place in it."""
    return _hash_word_pieces(split_words(texts, folding), width)


def _hash_word_pieces(words: TokenizedTexts, width: int) -> WordPieces:
    joined, starts, ends, text_bounds = words
    counts = -((starts - ends) // width)
    word_bounds = lengths_to_offsets(counts)
    place = np.arange(word_bounds[-1]) - np.repeat(word_bounds[:-1], counts)
    first_byte = np.repeat(starts, counts) + place * width
    surplus_bits = 64 - 8 * np.minimum(np.repeat(ends, counts) - first_byte, width)
    eight_bytes_from = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    content = eight_bytes_from[first_byte] << surplus_bits.view(np.uint64)
    hashes = mix64(content + (place + 1).view(np.uint64) * GOLDEN_GAMMA)
    hashes += surplus_bits.view(np.uint64)
    return WordPieces(hashes, word_bounds, text_bounds)


def compute_shingle_sets(
    texts: Sequence[bytes], shingle_words: int
) -> list[np.ndarray]:
    """Per text, the sorted 64-bit hashes of its distinct runs of ``shingle_words`` words.

    Words end at ASCII white space, and A-Z count as a-z. A text of fewer words is one shingle, and
    one without words has none.
    """
    split = split_words(texts, SPLIT_AT_SPACE)
    words = split.hashes()
    counts = np.diff(split.text_bounds)

    # Zeros after each text fill up a short text's shingle, and keep the next text out of it.
    gaps = np.arange(len(texts)) * shingle_words
    spaced = np.zeros(len(words) + (len(texts) + 1) * shingle_words, np.uint64)
    spaced[np.arange(len(words)) + np.repeat(gaps, counts)] = mix64(words)
    shingles = np.zeros(len(spaced) - shingle_words, np.uint64)
    for offset in range(shingle_words):
        shingles = shingles * GOLDEN_GAMMA + spaced[offset : offset + len(shingles)]

    starts = split.text_bounds[:-1] + gaps
    stops = starts + np.maximum(counts - shingle_words + 1, counts > 0)
    return [sorted_unique(shingles[start:stop]) for start, stop in zip(starts, stops)]
