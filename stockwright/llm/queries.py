"""Queries that run each operator with its production settings on a full table in a data directory."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm.corpus import is_held_out, read_table
from stockwright.llm.decontamination import with_contamination
from stockwright.llm.fingerprints import fingerprints, with_neighbours
from stockwright.llm.html_extraction import with_main_text
from stockwright.llm.language_id import train_language_model, with_language
from stockwright.llm.line_dedup import dedup_lines
from stockwright.llm.mixing import plan_mix, round_robin_weights
from stockwright.llm.near_dedup import near_duplicate_groups
from stockwright.llm.periodic_runs import with_runs
from stockwright.llm.quality import train_quality_model, with_quality_score
from stockwright.llm.search import build_index, search
from stockwright.llm.secret_scan import GENERIC_RULES, with_secret_spans
from stockwright.llm.toxicity import (
    ToxicityModel,
    train_toxicity_model,
    with_toxicity_score,
)
from stockwright.llm.warc import read_pages, write_pages
from stockwright.sources.scratch import materialize, create_scratch_folder

# Mixing weights, assigned to the sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)

# Reference SQL (DuckDB dialect) for the queries with the same names.
_SQL_DIR = files(__package__) / "sql"
ARCHIVED_PAGES_SQL = (_SQL_DIR / "archived_pages.sql").read_text()
BENCHMARK_OVERLAP_SQL = (_SQL_DIR / "benchmark_overlap.sql").read_text()
BEST_MATCHES_SQL = (_SQL_DIR / "best_matches.sql").read_text()
NEAR_DUPLICATES_SQL = (_SQL_DIR / "near_duplicates.sql").read_text()


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate lines removed, and the number removed."""
    return dedup_lines(_read_document_texts(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized data mix."""
    docs = read_table(spark, data_dir, "documents")
    mix_plan = plan_mix(docs, round_robin_weights(docs, SOURCE_WEIGHTS))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = with_main_text(read_table(spark, data_dir, "pages"))
    count_cols = "n_chars", "n_template_blocks", "n_marked_blocks"
    return extracted.select("page_id", "url", "text", *count_cols)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = with_language(docs, train_language_model(docs.filter(~is_held_out())))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files (in scratch space by default) and read the records back."""
    archive_dir = out_dir or create_scratch_folder(spark).path
    write_pages(read_table(spark, data_dir, "pages"), archive_dir)
    size = F.length("payload").cast("long")
    digest = F.sha2("payload", 256)
    pages = read_pages(spark, archive_dir, payload_bytes=size, payload_digest=digest)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share 80% of their four-word shingles."""
    return near_duplicate_groups(
        _read_document_texts(spark, data_dir), shingle_words=4
    ).drop("key")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the generic-rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return with_secret_spans(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        F.sha2(format_spans(filter_spans(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap counts, digest of matched item ids, and spans."""
    annotated = with_contamination(
        _read_document_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    spans = F.transform(
        "passages", lambda passage: F.concat_ws(":", passage.start, passage.end)
    )
    return annotated.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.array_join(spans, ",").alias("spans"),
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding held-out documents."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity_model(_read_document_texts(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    scored = with_toxicity_score(
        _read_document_texts(spark, data_dir), build_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and its neighbour count within Hamming distance 3."""
    return with_neighbours(
        materialize(fingerprints(_read_document_texts(spark, data_dir)))
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matching documents for each benchmark item."""
    return search(
        build_index(_read_document_texts(spark, data_dir)),
        read_table(spark, data_dir, "benchmark"),
    )


def collapsed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic runs and its text with the repeats collapsed."""
    return with_runs(_read_document_texts(spark, data_dir)).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels.

    The recorded length is the only metadata feature, to avoid bias against a language or source.
    """
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    metadata_cols = [name for name in docs.columns if name == "n_chars"]
    scored = with_quality_score(
        docs, train_quality_model(docs, labels.filter(~is_held_out()), metadata_cols)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
