"""Benchmark contamination detection using a single Aho-Corasick automaton.

Benchmark items and documents are normalised the same way: A-Z are lowercased, text is split on
ASCII punctuation and whitespace, and each word is mapped to its id in the benchmark vocabulary. The
automaton holds every window (word n-gram) of every item, so one pass over a text finds all matches,
regardless of the number of windows. Matches are mapped back to offsets in the original text. The
scan requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from stockwright.functions.arithmetic import fill_null, total
from stockwright.llm.automaton import NO_WORD, WindowAutomaton
from stockwright.llm.corpus import unique_column_name
from stockwright.llm.shipping import broadcast_model
from stockwright.llm.words import (
    SPLIT_AT_PUNCTUATION,
    TokenizedTexts,
    lengths_to_offsets,
    split_words,
    iter_utf8_batches,
)

WINDOW_WORDS = 10

# The automaton for this much prose uses about 350 MB per task.
MAX_BENCHMARK_BYTES = 32_000_000

# Each word takes at least two bytes, so this much text fits in the automaton's position range.
_ADDRESSABLE_BYTES = 1 << 28

_PASSAGE_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "item_ids": pa.list_(pa.string()),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "passages": pa.list_(_PASSAGE_TYPE)}
)


class BenchmarkTooLargeError(ValueError):
    """The benchmark's automaton would not fit in task memory."""


class ContaminationScanner:
    """Vocabulary and automaton built from benchmark texts. Words are keyed by 64-bit hash."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window_words: int) -> None:
        hashes, word_counts = [np.zeros(0, np.uint64)], []
        for batch in iter_utf8_batches(texts):
            words = split_words(batch, SPLIT_AT_PUNCTUATION)
            hashes.append(words.hashes())
            word_counts += np.diff(words.text_bounds).tolist()
        ids, vocabulary = pd.factorize(np.concatenate(hashes))
        self._item_ids = item_ids
        self._vocabulary = pd.Index(vocabulary)
        self._automaton = WindowAutomaton(
            ids, lengths_to_offsets(word_counts), window_words
        )

    def scan(self, texts: Sequence[bytes]) -> list[tuple[int, list[tuple]]]:
        """Return each text's word count and passages (merged runs of overlapping matches)."""
        words = split_words(texts, SPLIT_AT_PUNCTUATION)
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        # UTF-8 continuation bytes start with the bits 10.
        continuation_offsets = np.flatnonzero(
            np.frombuffer(words.joined, np.uint8) >> 6 == 2
        )
        results = [(n_words, []) for n_words in np.diff(words.text_bounds).tolist()]
        for text_idx, first_word, end_word, item_ids in self._passages(words):
            offsets = np.array(
                [
                    text_starts[text_idx],
                    words.starts[first_word],
                    words.ends[end_word - 1],
                ]
            )
            text_start, start, stop = (
                offsets - np.searchsorted(continuation_offsets, offsets)
            ).tolist()
            word_offset = int(words.text_bounds[text_idx])
            passage = (
                first_word - word_offset,
                end_word - word_offset,
                start - text_start,
                stop - text_start,
                item_ids,
            )
            results[text_idx][1].append(passage)
        return results

    def _passages(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, int, list[str]]]:
        """Yield each passage's text index, word range within the batch and matching item ids."""
        ids = self._vocabulary.get_indexer(words.hashes())
        text_ends = words.text_bounds[1:]
        starts, ends, windows = self._automaton.matches(
            np.insert(ids, text_ends, NO_WORD)
        )
        text_indices = np.searchsorted(text_ends + np.arange(len(text_ends)), starts)
        max_ends = np.maximum.accumulate(np.append(0, ends))
        passage_starts = np.flatnonzero(starts >= max_ends[:-1]).tolist()
        for first, end in pairwise([*passage_starts, len(starts)]):
            matched_ids = self._item_ids.take(
                self._automaton.holders(windows[first:end])
            )
            item_ids = sorted(matched_ids.drop_null().unique().to_pylist())
            text_idx = int(text_indices[first])
            yield text_idx, int(starts[first]) - text_idx, int(
                max_ends[end]
            ) - text_idx, item_ids


def _collect_benchmark_texts(
    benchmark: DataFrame, columns: Sequence[str], max_bytes: int
) -> list[pa.Array]:
    """Collect item ids and texts to the driver after checking that they fit the size limit."""
    texts = F.explode(F.array(*[F.col(name).cast("string") for name in columns])).alias(
        "content"
    )
    items_df = benchmark.select(F.col("item_id").cast("string"), texts).where(
        "content != ''"
    )
    row_bytes = F.octet_length("content") + fill_null(F.octet_length("item_id"), 0)
    (total_bytes,) = items_df.agg(total(row_bytes)).first()
    if total_bytes > (limit := min(max_bytes, _ADDRESSABLE_BYTES)):
        raise BenchmarkTooLargeError(
            f"the benchmark has {total_bytes:,} bytes and the limit is {limit:,}; a task needs about ten "
            "times the benchmark's size, so raise max_benchmark_bytes only with its memory"
        )
    return [column.combine_chunks() for column in items_df.toArrow().columns]


def _scan_text(docs: DataFrame, scanner: ContaminationScanner) -> Column:
    """Return a struct column with the ``n_words`` and ``passages`` of ``text``."""
    broadcast_scanner = broadcast_model(docs.sparkSession, scanner)

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        results = [
            result
            for batch in iter_utf8_batches(texts)
            for result in broadcast_scanner.value.scan(batch)
        ]
        return pa.array(results, _SCAN_RESULT_TYPE)

    # Mark the UDF nondeterministic so Spark does not run it for a filter and again for the output.
    return scan.asNondeterministic()("text")


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Annotate each document with the passages that match a window of a benchmark item.

    ``benchmark`` has ``item_id`` and the text ``columns``, such as a question and its answer. A
    window is ``window_words`` consecutive words of one column, or the whole value if it is shorter.
    The added columns are ``n_words``, ``n_hit`` (words covered by a match), ``contaminated``,
    ``item_ids`` (sorted as strings) and ``passages``. Each passage has a word range, ``start`` and
    ``end`` code point offsets in the original text, and ``item_ids``. Both ranges are zero-based
    and end-exclusive. Existing columns with these names are overwritten; all others pass through.

    The automaton is broadcast, so a benchmark larger than ``max_benchmark_bytes`` raises
    :class:`BenchmarkTooLargeError` before it is collected.

    Null document or item text has no words, and texts are never truncated. Items with a null id
    still match but are omitted from ``item_ids``, and duplicate ids are listed once. Every row is
    returned, including duplicates, and only its text is inspected. An empty benchmark matches
    nothing, and an empty documents table gives an empty result.
    """
    scanner = ContaminationScanner(
        *_collect_benchmark_texts(benchmark, columns, max_benchmark_bytes), window_words
    )
    result_col = unique_column_name(docs, "found")
    passages = F.col(result_col)["passages"]
    lengths = F.transform(
        passages, lambda passage: passage["end_word"] - passage["first_word"]
    )
    new_columns = {
        "n_words": F.col(result_col)["n_words"],
        "n_hit": F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, x: acc + x),
        "contaminated": F.size(passages) > 0,
        "item_ids": F.sort_array(F.array_distinct(F.flatten(passages["item_ids"]))),
        "passages": passages,
    }
    return (
        docs.withColumn(result_col, _scan_text(docs, scanner))
        .withColumns(new_columns)
        .drop(result_col)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Drop the rows flagged by :func:`with_contamination`, leaving all columns unchanged."""
    packed_df = docs.select("text", F.struct("*").alias("row"))
    flagged_df = with_contamination(
        packed_df, benchmark, columns, window_words, max_benchmark_bytes
    )
    return flagged_df.where(~F.col("contaminated")).select("row.*")
