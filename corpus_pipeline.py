"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes the previous stage's output and the input table directory. All but the last
preserve the input schema. Every stage processes texts of any length without truncation, passes
extra columns through regardless of their names, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from stockwright.llm.corpus import read_table
from stockwright.llm.decontamination import drop_contaminated
from stockwright.llm.line_dedup import drop_repeated_lines, get_original_texts
from stockwright.llm.mixing import mixed, round_robin_weights
from stockwright.llm.near_dedup import drop_near_duplicates
from stockwright.llm.queries import SOURCE_WEIGHTS, build_toxicity_model
from stockwright.llm.toxicity import drop_toxic
from stockwright.sources.scratch import materialize, working_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    The filter depends only on the text, so duplicate rows get the same outcome and other columns
    may be null. Null and empty texts are kept. A score equal to the threshold counts as toxic.
    """
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents and drop documents that contain only duplicate lines.

    Each line is kept in the document with the smallest id. Null ids sort last, and ties are broken
    by text hash. Duplicate rows get the same edits, null and empty texts are kept, and ``n_chars``
    is recomputed.
    """
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group that shares 80% of its five-word shingles.

    Line deduplication removes exactly the content a near-duplicate shares with its original. To
    still catch those documents, both the current text and the original in ``sf_dir`` are compared.

    The document with the smallest id is kept. Null ids sort last, and ties are broken by text hash.
    Duplicate rows are reduced to one. Null and empty texts never match and are always kept.
    """
    originals = get_original_texts(docs, read_table(spark, sf_dir, "documents"))
    return drop_near_duplicates(docs, versions=originals)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word sequence with a benchmark item in ``sf_dir``.

    The filter depends only on the text, so no tie-breaking is needed, duplicate rows get the same
    outcome, and other columns may be null. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, numbering each document's copies in ``epoch``.

    If the input already has an ``epoch`` column, the new one is named ``epoch_``. A null source is
    treated as its own source, and ids may be null or non-unique. Duplicate rows count separately
    and are sampled equally often. Null and empty texts contribute no words and are not sampled.
    """
    return mixed(docs, round_robin_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, mix_stage) = STAGES
    with working_tables(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(mix_stage(spark, docs, sf_dir))
