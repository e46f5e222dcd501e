"""Credential scanning with regular expressions, prefiltered by a trigram inverted index.

Each rule's regex is compiled to a Boolean trigram query. Intersecting the postings yields a small
candidate set, and only those documents are matched against the regex. A rule with no required
trigrams is matched against every text. Executors run only built-in Spark functions.

A posting is a bitmap over 64 consecutive ids. A trigram that occurs in every text is therefore
stored as many small rows rather than one long list, and intersection is a bitwise AND.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import fill_null
from stockwright.llm.corpus import document_key, with_lookup_struct
from stockwright.llm.trigram_query import MATCH_ALL, Query, build_trigram_query
from stockwright.sources.scratch import materialize, working_tables


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as the leftmost, non-overlapping matches of a pattern.

    The pattern must have the same semantics in Java and Python. A match whose ``group`` has fewer
    than ``min_chars`` characters is dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_chars=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY( BLOCK)?-----"),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]{1,100}:[^\s/@]{3,100}@"),
)

RULES = (*GENERIC_RULES, *FORMAT_RULES)

_SPANS_TYPE = "array<struct<start:bigint,rule:int,end:bigint,kind:string>>"


# Duplicate ids share a bit and null ids map to 0. This can add candidates but never drops any.
def _doc_block_id() -> Column:
    return F.shiftright(fill_null("doc_id", 0).cast("long"), 6)


def _doc_bitmask() -> Column:
    return F.expr("shiftleft(1L, int(coalesce(doc_id, 0) & 63))")


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build a bitmap of the ``documents`` containing each ``trigram``, per ``block`` of 64 ids.

    A trigram is three bytes of the lowercased text. Store this table to try new rules without
    reindexing. If it is not stored, Spark computes only the postings that a scan needs.
    """
    texts = docs.filter(F.octet_length("text") >= 3).select(
        _doc_block_id().alias("block"),
        _doc_bitmask().alias("bit"),
        F.lower("text").cast("binary").alias("bytes"),
    )
    starts = F.sequence(F.lit(1), F.length("bytes") - 2)
    trigram = F.substring("bytes", F.col("start"), F.lit(3)).cast("string")
    return (
        texts.withColumn("start", F.explode(starts))
        .withColumn("trigram", trigram)
        .groupBy("trigram", "block")
        .agg(F.bit_or("bit").alias("documents"))
    )


def _evaluate_trigram_query(query: Query | str) -> Column:
    """Evaluate a query on a block's ``postings`` and return the bitmap of matching documents."""
    if isinstance(query, str):
        return fill_null(F.try_element_at("postings", F.lit(query)), 0)
    combine = Column.bitwiseAND if query.needs_all else Column.bitwiseOR
    return reduce(combine, map(_evaluate_trigram_query, query.terms))


def find_candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``block`` with a match and its ``candidates``, an array of one bitmap per query."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "documents")))
    filtered_index = index.filter(F.col("trigram").isin(query_trigrams))
    blocks = filtered_index.groupBy("block").agg(postings.alias("postings"))
    bitmaps = F.array(*map(_evaluate_trigram_query, queries)).cast("array<bigint>")
    candidates = blocks.select("block", bitmaps.alias("candidates"))
    return candidates.filter(F.exists("candidates", lambda bitmap: bitmap != 0))


def _extract_match_lengths(rule: SecretRule, is_candidate: Column) -> Column:
    """Return the lengths of each match's preceding gap, full text and group, or null if no match."""
    pattern = F.lit(rule.pattern)
    segments = {
        "gap": F.split("text", rule.pattern),
        "width": F.regexp_extract_all("text", pattern, 0),
        "group_width": F.regexp_extract_all("text", pattern, rule.group),
    }
    lengths = [
        F.transform(strings, F.length).alias(name) for name, strings in segments.items()
    ]
    return F.when(
        is_candidate & F.col("text").rlike(rule.pattern), F.arrays_zip(*lengths)
    )


def _find_secret_spans(
    texts: DataFrame, rules: Sequence[SecretRule], is_candidate: Sequence[Column]
) -> DataFrame:
    """Return ``spans`` per matching document ``key``, with offsets from a running sum of lengths."""
    matches_per_rule = F.array(*map(_extract_match_lengths, rules, is_candidate))
    matches = (
        texts.select(document_key().alias("key"), matches_per_rule.alias("per_rule"))
        .select("key", F.posexplode_outer("per_rule").alias("rule", "matches"))
        .select("key", "rule", F.posexplode("matches").alias("number", "match"))
        .select("key", "rule", "number", "match.*")
        .distinct()
    )
    window = Window.partitionBy("key", "rule").orderBy("number")
    with_offsets = matches.withColumn(
        "end", F.sum(F.col("gap") + F.col("width")).over(window)
    )
    kind = F.get(F.lit([rule.kind for rule in rules]), "rule").alias("kind")
    span = F.struct((F.col("end") - F.col("width")).alias("start"), "rule", "end", kind)
    min_chars = F.get(F.lit([rule.min_chars for rule in rules]), "rule")
    return (
        with_offsets.filter(F.col("group_width") >= min_chars)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )


def with_secret_spans(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add ``spans`` with the ``start``, ``rule`` index, ``end`` and ``kind`` of each secret.

    Offsets are zero-based code point positions, and the end is exclusive. Spans are sorted by
    start, then rule; spans from different rules may overlap. ``index`` is the stored output of
    :func:`build_trigram_index` for these documents. Null and empty texts have no spans. All rows
    are preserved, and ids may be null or duplicated. Long texts are never truncated. An existing
    ``spans`` column is replaced, other columns pass through, and empty input gives an empty result.
    """
    if not rules:
        raise ValueError("there must be at least one rule")
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    indexed_queries = [query for query in queries if query != MATCH_ALL]
    is_candidate = [
        (
            F.get("candidates", indexed_queries.index(query)).bitwiseAND(_doc_bitmask())
            != 0
            if query in indexed_queries
            else F.lit(True)
        )
        for query in queries
    ]
    with working_tables(docs.sparkSession) as materialize_temp:
        blocks = materialize_temp(
            find_candidates(
                build_trigram_index(docs) if index is None else index, indexed_queries
            )
        )
        texts = docs.select("doc_id", "text", _doc_block_id().alias("block")).join(
            blocks, "block", "left"
        )
        spans = materialize(_find_secret_spans(texts, rules, is_candidate))
    joined, lookup_col = with_lookup_struct(docs, document_key(), spans)
    empty_spans = F.array().cast(_SPANS_TYPE)
    return joined.withColumn(
        "spans", F.coalesce(F.col(lookup_col)["spans"], empty_spans)
    ).drop(lookup_col)
