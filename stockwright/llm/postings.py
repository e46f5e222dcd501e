"""Inverted index for one shard of documents, stored as block-compressed posting lists.

A posting is a document's index in the shard and its term frequency. Its *impact* is that frequency
with BM25 saturation and length normalization, in integer millionths. Each block is compressed
independently and stored with its last document and maximum impact, so a search can bound a block's
score without decompressing it.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from stockwright.llm.words import (
    SPLIT_AT_PUNCTUATION,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

BLOCK_POSTINGS = 32

# Decompressing this many blocks as part of a batch is cheaper than a separate call for one block.
_SHORT_LIST_BLOCKS = 16

SHARD_SCHEMA = pa.schema(
    {
        # Per document, by ascending id.
        "doc_ids": pa.list_(pa.int64()),
        "dampings": pa.list_(pa.int64()),
        # Per posting list.
        "terms": pa.list_(pa.string()),
        "holders": pa.list_(pa.int32()),
        # Per block.
        "last_documents": pa.list_(pa.int32()),
        "block_maxima": pa.list_(pa.int32()),
        "block_bytes": pa.list_(pa.int32()),
        "postings": pa.binary(),
    }
)


def _impacts(term_freqs: np.ndarray, dampings: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * term_freqs // (1000 * term_freqs + dampings)


def compress(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return variable-byte codes and their offsets. The high bit marks a value's last byte."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    offsets = lengths_to_offsets(sizes)
    codes = (values.repeat(sizes) >> 7 * concat_ranges(0, sizes) & 127).astype(np.uint8)
    codes[offsets[1:] - 1] |= 128
    return codes, offsets


def decompress(codes: np.ndarray) -> np.ndarray:
    """Decode the variable-byte codes produced by :func:`compress`."""
    ends = np.flatnonzero(codes >= 128) + 1
    sizes = np.diff(ends, prepend=0)
    return np.add.reduceat((codes & 127) << 7 * concat_ranges(0, sizes), ends - sizes)


def build_shard(
    doc_ids: pa.Array, texts: Sequence[bytes], damping: Callable[[int], int]
) -> pa.RecordBatch:
    """Build one :data:`SHARD_SCHEMA` row from documents sorted by id, skipping any without terms.

    ``damping`` maps a document's length in terms to how slowly its term frequencies saturate.
    """
    words = split_words(texts, SPLIT_AT_PUNCTUATION)
    terms, lengths = words.strings().dictionary_encode(), np.diff(words.text_bounds)
    doc_ids, lengths = doc_ids.filter(lengths > 0), lengths[lengths > 0]
    token_docs = np.arange(len(lengths)).repeat(lengths)
    pairs = terms.indices.to_numpy().astype(np.int64) << 32 | token_docs
    pairs, term_freqs = np.unique(pairs, return_counts=True)
    doc_freqs = np.bincount(pairs >> 32)
    documents = pairs & (1 << 32) - 1

    block_starts = np.flatnonzero(concat_ranges(0, doc_freqs) % BLOCK_POSTINGS == 0)
    block_offsets = np.append(block_starts, len(documents))
    gaps = np.diff(documents, prepend=0)
    gaps[block_starts] = documents[block_starts]
    codes, code_offsets = compress(np.column_stack([gaps, term_freqs]).ravel())
    dampings = np.array([damping(length) for length in lengths.tolist()], np.int64)
    list_columns = {
        "doc_ids": doc_ids,
        "dampings": dampings,
        "terms": terms.dictionary,
        "holders": doc_freqs,
        "last_documents": documents[block_offsets[1:] - 1],
        "block_maxima": np.maximum.reduceat(
            _impacts(term_freqs, dampings[documents]), block_starts
        ),
        "block_bytes": np.diff(code_offsets[2 * block_offsets]),
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in list_columns.items()
    }
    return pa.record_batch(row | {"postings": [codes.tobytes()]}).cast(SHARD_SCHEMA)


class Shard:
    """Reader for a :data:`SHARD_SCHEMA` row. Documents, lists and blocks are indexed from 0.

    Blocks are decompressed lazily and cached for later queries.
    """

    def __init__(self, row: pa.StructScalar) -> None:
        def read_int64(name: str) -> np.ndarray:
            return row[name].values.to_numpy().astype(np.int64)

        self.doc_ids = row["doc_ids"].values
        self.terms = row["terms"].values
        self._dampings = read_int64("dampings")
        self._codes = np.frombuffer(row["postings"].as_buffer(), np.uint8)
        self._byte_bounds = lengths_to_offsets(read_int64("block_bytes"))

        doc_freqs = read_int64("holders")
        n_blocks = -(-doc_freqs // BLOCK_POSTINGS)
        list_ids = np.arange(len(doc_freqs)).repeat(n_blocks)
        remaining = doc_freqs[list_ids] - BLOCK_POSTINGS * concat_ranges(0, n_blocks)
        self._sizes = np.minimum(remaining, BLOCK_POSTINGS)
        self._list_bounds = lengths_to_offsets(n_blocks)
        # Each block's document range starts where the previous block in its list ends.
        self._ends = row["last_documents"].values.to_numpy() + 1
        self._starts = np.roll(self._ends, 1)
        self._starts[self._list_bounds[:-1]] = 0
        self._skips = list_ids << 32 | (self._ends - 1)
        # Block index -1 is the sentinel for "no block" and has a maximum impact of 0.
        self.block_maxima = np.append(read_int64("block_maxima"), 0)
        self.list_maxima = np.maximum.reduceat(
            self.block_maxima, self._list_bounds[:-1]
        )

        self._posting_bounds = lengths_to_offsets(self._sizes)
        self._documents, self._impacts = np.empty(
            (2, self._posting_bounds[-1]), np.int32
        )
        self._is_decompressed = np.zeros(len(self._sizes), bool)

    def blocks_at(self, list_ids: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Return, per list and document, the only block that can contain the document, or -1."""
        blocks = np.searchsorted(self._skips, list_ids[:, None] << 32 | documents)
        return np.where(blocks < self._list_bounds[list_ids + 1, None], blocks, -1)

    def blocks_within(
        self, list_ids: np.ndarray, documents: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lists' blocks that overlap a document range, and the block count per list."""
        first, last = (
            np.searchsorted(self._skips, list_ids << 32 | documents[i]) for i in (0, -1)
        )
        counts = np.minimum(last + 1, self._list_bounds[list_ids + 1]) - first
        return concat_ranges(first, counts), counts

    def ceilings(
        self, list_ids: np.ndarray, weights: np.ndarray, documents: np.ndarray
    ) -> np.ndarray:
        """Return score upper bounds (weighted sums of block maxima) for ascending ``documents``."""
        blocks, n_blocks = self.blocks_within(
            list_ids, range(documents[0], documents[-1] + 1)
        )
        weighted_maxima = weights.repeat(n_blocks) * self.block_maxima[blocks]
        deltas = np.zeros(len(self.doc_ids) + 1, np.int64)
        np.add.at(deltas, self._starts[blocks], weighted_maxima)
        np.subtract.at(deltas, self._ends[blocks], weighted_maxima)
        return deltas.cumsum()[documents]

    def prepare(self, list_ids: np.ndarray) -> None:
        """Decompress, in one batch, the short posting lists among those that queries will read."""
        first_blocks = self._list_bounds[list_ids]
        n_blocks = self._list_bounds[list_ids + 1] - first_blocks
        is_short = n_blocks <= _SHORT_LIST_BLOCKS
        self._decompress_new(concat_ranges(first_blocks[is_short], n_blocks[is_short]))

    def postings(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index into ``blocks``, the document and the impact of each posting in them."""
        self._decompress_new(blocks)
        sizes = self._sizes[blocks]
        positions = concat_ranges(self._posting_bounds[blocks], sizes)
        return (
            np.arange(len(blocks)).repeat(sizes),
            self._documents[positions],
            self._impacts[positions],
        )

    def _decompress_new(self, blocks: np.ndarray) -> None:
        blocks = blocks[~self._is_decompressed[blocks]]
        if not len(blocks):
            return
        starts = self._byte_bounds[blocks]
        sizes = self._sizes[blocks]
        codes = self._codes[
            concat_ranges(starts, self._byte_bounds[blocks + 1] - starts)
        ]
        gaps, term_freqs = decompress(codes).reshape(-1, 2).T
        prefix_sums = lengths_to_offsets(gaps)
        documents = prefix_sums[1:] - prefix_sums[
            lengths_to_offsets(sizes)[:-1]
        ].repeat(sizes)
        positions = concat_ranges(self._posting_bounds[blocks], sizes)
        self._documents[positions] = documents
        self._impacts[positions] = _impacts(term_freqs, self._dampings[documents])
        self._is_decompressed[blocks] = True
