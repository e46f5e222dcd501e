"""Removing the lines that repeat an earlier line of the corpus, exactly or within a few edits.

One rule holds for lines of every length: two are similar if a few edits turn one into the other,
and these touch no more than a small share of the shorter. By default that is three edits and a
tenth, so ``yes`` is not like ``no``, while a mistyped heading is like the right one.

The near repeats come from a segment-partition join (Pass-Join; Li et al., 2011). A line is split
into one segment more than the edits allowed, so a similar line must hold one of them unchanged and
nearly in place. Lines are indexed by their segments, and probe the index with the few substrings
that could be such a segment. Only lines that meet there are compared.

Exact repeats are folded first, and travel as hashes, so a line on every page costs no more than
any other. No pairs are emitted: a task reports only the lines that have an earlier partner.

A segment that very many different lines share, such as a stock phrase, says little about them. They
are first compared within tiles only, in linear time. Those that find no partner there are cut into
finer pieces, and indexed again by their rarest ones, which is just as exact.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import fill_null
from stockwright.llm.corpus import (
    document_key,
    unique_column_name,
    skew_safe_join,
    with_lookup_struct,
)
from stockwright.llm.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    bigram_sketch,
    is_within_edit_distance,
)
from stockwright.llm.tiles import (
    build_grid_cells,
    assign_to_cells,
    assigned_tile,
    tile_count,
)
from stockwright.operators.relational import prefilter_by_keys
from stockwright.sources.scratch import Materializer, materialize, working_tables

# Lines whose lengths agree in so many leading bits have segments of the same width, and share an
# index. A long line thus probes one index or two, instead of one per possible length.
_LENGTH_BITS = 4

# The lines that meet at one key are dealt into tiles of about this many characters, where a line
# counts as a thousand at least. A task compares two tiles at a time at most.
TILE_CHARS = 2_000_000

# The width of the pieces by which the lines of a crowded key are indexed again.
_QGRAM_CHARS = 8


@dataclass(frozen=True)
class SimilarityRule:
    """Lines may differ by one edit per ``chars_per_edit`` of the shorter, up to ``max_edits``."""

    max_edits: int = 3
    chars_per_edit: int = 10

    def __post_init__(self) -> None:
        if self.max_edits < 0 or self.chars_per_edit < 2:
            raise ValueError(
                f"edits cannot be negative or touch over half of a line: {self}"
            )

    def edits(self, length: Column) -> Column:
        """The edits allowed between a line of this length and one that is no shorter."""
        return F.least(_int_div(length, self.chars_per_edit), F.lit(self.max_edits))


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return (dividend / divisor).cast("int")


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Every line that is not blank, with its ``position`` and a 128-bit hash."""
    numbered = docs.select(document_key().alias("key"), "text").select(
        "key", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    return numbered.select(
        F.struct("key", "number").alias("position"),
        F.xxhash64("line").alias("line_hash"),
        F.xxhash64(F.lit(1), "line").alias("second_hash"),
        F.length("line").alias("length"),
        "line",
    ).filter(~_is_blank(F.col("line")))


def _index_for_length(length: Column, rule: SimilarityRule) -> Column:
    """The index for lines of a length: its ``least`` length, ``edits`` and segment ``width``."""
    step = F.pow(2, F.greatest(F.length(F.bin(length)) - _LENGTH_BITS, F.lit(0))).cast(
        "int"
    )
    least = length - length % step
    edits = rule.edits(least + step - 1)
    width = _int_div(least, edits + 1)
    return F.struct(least.alias("least"), edits.alias("edits"), width.alias("width"))


def _indexes_between(first: Column, last: Column, rule: SimilarityRule) -> Column:
    """The indexes for the lengths from ``first`` to ``last``, in that order."""
    return F.array_distinct(
        F.transform(F.sequence(first, last), lambda n: _index_for_length(n, rule))
    )


def _segment_key(index: Column, segment: Column, shift: Column) -> Column:
    """The key of the substring ``shift`` places from where the lines of an index have a segment.

    The first half of the segments is placed from the start of the line, and the rest from its end.
    """
    edits, width = index["edits"], index["width"]
    from_end = F.col("length") - width * (edits + 1 - segment)
    start = F.when(2 * segment > edits, from_end).otherwise(width * segment)
    substring = F.substring("utf32", 4 * (start + shift) + 1, 4 * width)
    return F.xxhash64(index["least"], segment, substring)


def _blocking_keys(rule: SimilarityRule) -> Column:
    """The keys of a line: first those of its own segments, then those that it probes with.

    Some unchanged segment has no more edits on either side than segments, which bounds its shift.
    Of two lines in different indexes, the longer probes that of the shorter.
    """

    def places(edits: int) -> Column:
        return F.lit(
            [
                [segment, shift]
                for shift in sorted(range(-edits, edits + 1), key=abs)
                for segment in range(abs(shift), edits + 1 - abs(shift))
            ]
        )

    def keys_in(index: Column) -> Column:
        own = F.get(F.array(*map(places, range(rule.max_edits + 1))), index["edits"])
        return F.transform(own, lambda place: _segment_key(index, place[0], place[1]))

    length = F.col("length")
    indexes = _indexes_between(length, length - rule.edits(length), rule)
    return F.flatten(F.transform(indexes, keys_in))


def _with_utf32(lines: DataFrame) -> DataFrame:
    """With four bytes to every character, a substring is found without walking up to it.

    Coming from a generator, the encoding is not repeated in each expression that uses it.
    """
    return lines.withColumn("utf32", F.explode(F.array(F.encode("line", "UTF-32"))))


def _distinct_lines(lines: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Per different line, without its text: an id as ``node``, its first ``position`` and keys."""
    return (
        _with_utf32(lines)
        .withColumn("keys", _blocking_keys(rule))
        .groupBy("line_hash", "second_hash", "length", "keys")
        .agg(F.min("position").alias("position"))
        .drop("second_hash")
        .withColumn("node", F.monotonically_increasing_id())
    )


def _candidate_buckets(
    distinct: DataFrame, rule: SimilarityRule, keep: Materializer
) -> DataFrame:
    """The lines at each key, or ``bucket``, where one line's probe finds another's segment."""
    entries = distinct.withColumn(
        "edits", _index_for_length(F.col("length"), rule)["edits"]
    ).select("node", "length", "edits", F.posexplode("keys").alias("place", "bucket"))
    has_segment = F.bool_or(F.col("place") <= F.col("edits")).alias("has_segment")
    tiles = tile_count("length", TILE_CHARS).alias("tiles")
    buckets = keep(
        entries.groupBy("bucket")
        .agg(F.count("*").alias("lines"), has_segment, tiles)
        .filter((F.col("lines") > 1) & F.col("has_segment"))
        .select("bucket", "tiles")
    )
    entries = prefilter_by_keys(
        entries.select("node", "bucket"), buckets.select("bucket")
    )
    return skew_safe_join(entries, buckets, "bucket")


def _find_later_similar_lines(
    lines: Sequence[str], rule: SimilarityRule
) -> Iterator[int]:
    """The indexes of the lines that are similar to a different one before them."""
    lengths = np.array([len(line) for line in lines])
    limits = np.minimum(lengths // rule.chars_per_edit, rule.max_edits)
    sketches = np.array([bigram_sketch(line) for line in lines], np.uint64)
    for index, line in enumerate(lines[1:], 1):
        edits = np.minimum(limits[:index], limits[index])
        flipped = np.bitwise_count(sketches[:index] ^ sketches[index])
        possible = abs(lengths[:index] - len(line)) <= edits
        possible &= flipped <= SKETCH_BITS_PER_EDIT * edits
        earlier = (
            (lines[other], int(edits[other])) for other in np.flatnonzero(possible)
        )
        if any(
            other != line and is_within_edit_distance(line, other, limit)
            for other, limit in earlier
        ):
            yield index


def _verified(cells: DataFrame, texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """The ``node`` of each line that is similar to an earlier one of its ``cell``."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        found = []
        for _, members in groupby(rows, itemgetter(0)):
            _, nodes, in_order = zip(*members)
            found += (
                nodes[index] for index in _find_later_similar_lines(in_order, rule)
            )
        yield pa.record_batch({"node": pa.array(found, pa.int64())})

    return (
        texts.join(cells, "node")
        .select("cell", "node", "line", "position")
        .repartition("cell")
        .sortWithinPartitions("cell", "position")
        .drop("position")
        .mapInArrow(verify, "node long")
        .distinct()
    )


def _rare_qgram_cells(
    texts: DataFrame, settled: DataFrame, rule: SimilarityRule, keep: Materializer
) -> DataFrame:
    """Cells in which each line that is not ``settled`` meets all of ``texts`` that are like it.

    An edit spoils one piece at most. So of any pieces of a line that outnumber its edits, a similar
    line holds one nearly in place, and the rarest will do.
    """
    length = F.col("length")
    edits = F.col("edits")
    piece = F.col("piece")
    width = F.least("index.width", F.lit(_QGRAM_CHARS))
    encoded = _with_utf32(texts).withColumn("length", F.length("line"))
    encoded = encoded.select("node", length, rule.edits(length).alias("edits"), "utf32")

    def pieces(slack: Column) -> DataFrame:
        """The pieces that lines up to ``slack`` longer or shorter may share with a line."""
        indexes = _indexes_between(length - slack, length + slack, rule)
        start = piece * width + F.col("shift")
        bucket = F.xxhash64(
            "index.least", piece, F.substring("utf32", 4 * start + 1, 4 * width)
        )
        return (
            encoded.withColumn("index", F.explode(indexes))
            .withColumn(
                "piece",
                F.explode(F.sequence(F.lit(0), _int_div(length + slack, width) - 1)),
            )
            .withColumn("shift", F.explode(F.sequence(-slack, slack)))
            .filter(start.between(0, length - width))
            .select("node", length, edits, bucket.alias("bucket"))
        )

    probes = pieces(edits)
    shared = keep(probes.groupBy("bucket").count().filter(F.col("count") > 1))
    by_rarity = Window.partitionBy("node").orderBy(F.asc_nulls_first("count"), "bucket")
    seekers = keep(
        pieces(F.lit(0))
        .join(shared, "bucket", "left")
        .withColumn("rank", F.row_number().over(by_rarity))
        .filter((F.col("rank") <= edits + 1) & F.col("count").isNotNull())
        .join(settled, "node", "left_anti")
    )
    sought = keep(seekers.select("bucket").distinct())
    members = keep(prefilter_by_keys(probes, sought).distinct())
    return build_grid_cells(seekers, members, "length", TILE_CHARS, keep)


def _find_near_duplicate_lines(
    lines: DataFrame, distinct: DataFrame, rule: SimilarityRule, keep: Materializer
) -> DataFrame:
    """The ``node`` of each distinct line that is similar to an earlier one, stored."""
    meetings = keep(_candidate_buckets(distinct, rule, keep))
    wanted = distinct.select("node", "line_hash", "position")
    wanted = keep(wanted.join(meetings, "node", "left_semi"))
    texts = prefilter_by_keys(lines, wanted.select("line_hash")).join(
        wanted, "position"
    )
    texts = keep(texts.select("node", "position", "line").distinct())
    near = keep(
        _verified(assign_to_cells(meetings, assigned_tile("tiles")), texts, rule)
    )

    crowded = meetings.filter(F.col("tiles") > 1)
    if not crowded.count():
        return near
    texts = keep(texts.join(crowded, "node", "left_semi"))
    cells = _rare_qgram_cells(texts, near, rule, keep)
    return keep(near.union(_verified(cells, texts, rule)).distinct())


def dedup_lines(docs: DataFrame, rule: SimilarityRule = SimilarityRule()) -> DataFrame:
    """Take out of ``text`` each line that is equal or similar to an earlier line anywhere.

    Lines end at line feeds and are ordered by ``doc_id``, then by their place in the text. Those of
    ASCII white space alone are layout, and stay. The added columns count a text's lines:
    ``n_lines`` in all, ``n_repeated`` and ``n_similar`` that went as exact and as near repeats, and
    ``n_unique`` that are not blank and stay. Columns with these names are replaced, and all others
    pass through.

    A null text stays null and has no lines. Null ids come last, and different texts with one id are
    ordered by their hash. Repeated rows are one document, so each gets the same result. Lines of
    any length are compared whole, and an empty table gives an empty result.
    """
    lines = _explode_lines(docs)
    with working_tables(docs.sparkSession) as keep:
        distinct = keep(_distinct_lines(lines, rule))
        near = _find_near_duplicate_lines(lines, distinct, rule, keep)
        verdicts = materialize(
            distinct.join(near.withColumn("near", F.lit(True)), "node", "left")
            .groupBy(F.col("position.key").alias("key"))
            .agg(
                F.collect_list(
                    F.when(F.isnull("near"), F.col("position.number"))
                ).alias("unique"),
                F.count("near").alias("n_similar"),
            )
        )

    judged, verdict = with_lookup_struct(docs, document_key(), verdicts)
    split = unique_column_name(judged, "lines")
    unique = F.coalesce(F.col(verdict)["unique"], F.array())
    blank = F.array_compact(
        F.transform(split, lambda line, number: F.when(_is_blank(line), number))
    )
    staying = F.transform(
        F.sort_array(F.concat(unique, blank)), lambda number: F.get(split, number)
    )
    n_lines, n_unique, n_blank = (
        fill_null(F.array_size(numbers), 0).cast("long")
        for numbers in (split, unique, blank)
    )
    n_similar = fill_null(F.col(verdict)["n_similar"], 0)
    results = {
        "text": F.array_join(staying, "\n"),
        "n_lines": n_lines,
        "n_repeated": n_lines - n_blank - n_unique - n_similar,
        "n_similar": n_similar,
        "n_unique": n_unique,
    }
    return (
        judged.withColumn(split, F.split("text", "\n"))
        .withColumns(results)
        .drop(verdict, split)
    )


def drop_repeated_lines(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """:func:`dedup_lines` with the input's columns only, and ``n_chars`` corrected if it is there.

    A document of which nothing but blank lines is left, such as a copy, goes altogether. One that
    had no other lines in the first place, or no text, stays.
    """
    rest = F.struct(docs.colRegex("`(?!text$).*`")).alias("rest")
    cleaned = dedup_lines(docs.select("doc_id", "text", rest), rule)
    emptied = (F.col("n_unique") == 0) & (F.col("n_repeated") + F.col("n_similar") > 0)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.filter(~emptied).select(
        [changed.get(name, F.col("rest")[name]).alias(name) for name in docs.columns]
    )


def get_original_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """For each document that has lost lines, its ``key`` and its ``text`` in ``originals``, stored.

    The original has the document's id and every one of its lines. An id that is null, or that
    several texts share in either table, names no original.
    """

    def sole_texts(rows: DataFrame, name: str) -> DataFrame:
        line_hashes = F.transform(F.split("text", "\n"), lambda line: F.hash(line))
        outline = F.struct(document_key().alias("key"), line_hashes.alias("lines"))
        return (
            rows.select("doc_id", "text")
            .dropna()
            .groupBy("doc_id")
            .agg(
                F.min(outline).alias(name), F.max(F.xxhash64("text")).alias("last_hash")
            )
            .filter(f"{name}.key.text_hash = last_hash")
            .drop("last_hash")
        )

    with working_tables(docs.sparkSession) as keep:
        shortened = keep(
            sole_texts(docs, "now")
            .join(sole_texts(originals, "before"), "doc_id")
            .filter(
                "now.key != before.key AND size(array_except(now.lines, before.lines)) = 0"
            )
            .select(F.col("before.key").alias("original"), "now.key")
        )
        texts = originals.select(document_key().alias("original"), "text")
        texts = prefilter_by_keys(texts, shortened.select("original")).join(
            shortened, "original"
        )
        return materialize(texts.select("key", "text"))
