"""Toxicity scoring with class-conditional Kneser-Ney language models.

Spark counts the n-grams of all labelled documents by class. A text's *margin* is its per-token
log-likelihood ratio between the toxic and non-toxic models, and a logistic curve calibrates the
margin to a probability. The token width and the discounts are selected by cross-validation on the
given labels.

The log-likelihood ratio is a sum of n-gram weights, which are broadcast so that scoring needs no
shuffle. If there are too many to broadcast, the rarest are joined instead, with the same result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import fill_null
from stockwright.llm.corpus import unique_column_name, text_hash_key, with_lookup_struct
from stockwright.llm.examples import labelled_keys, with_texts
from stockwright.llm.kneser_ney import (
    CLASSES,
    WEIGHT_PER_NAT,
    Smoothing,
    TokenizerSettings,
    count_ngrams,
    fit_models,
    expand_bigrams,
    log_likelihood_ratio_weights,
)
from stockwright.llm.toxicity_tuning import (
    NUM_FOLDS,
    select_best_settings,
    fit_logistic_curve,
    compute_margins,
)
from stockwright.operators.relational import prefilter_by_keys
from stockwright.sources.scratch import materialize, working_tables

THRESHOLD = 0.3

# The weights for this many n-grams use about 25 MB per task.
MAX_BROADCAST_NGRAMS = 500_000

# Size of the labelled text sample for hyperparameter tuning, which uses about 300 MB per task.
MAX_TUNING_BYTES = 8_000_000


@dataclass(frozen=True)
class NgramWeights:
    """Per-token and per-n-gram contributions to a text's log-likelihood ratio."""

    tokens: TokenizerSettings
    per_token: int
    # A pandas Series of weights, indexed by n-gram.
    frequent: Broadcast
    # The ``ngram`` and ``weight`` of the n-grams that are not broadcast, if any.
    rare: DataFrame | None


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratio weights and the logistic calibration from margin to probability."""

    weights: NgramWeights
    smoothing: Smoothing
    slope: float
    intercept: float


def _split_and_broadcast_weights(
    weights: DataFrame, tokenizer: TokenizerSettings, per_token: int, limit: int
) -> NgramWeights:
    """Broadcast up to ``limit`` of the most frequent stored weights and materialize the rest."""
    frequency = F.col("frequency")
    histogram = weights.groupBy(F.floor(4 * F.log2(frequency))).agg(
        F.max(frequency), F.count("*")
    )
    cutoff, cumulative_count = 0, 0
    for max_frequency, count in sorted(
        (row[1:] for row in histogram.collect()), reverse=True
    ):
        cumulative_count += count
        if cumulative_count > limit:
            cutoff = max_frequency
            break
    collected = weights.where(frequency > cutoff).select("ngram", "weight").toArrow()
    frequent = pd.Series(collected["weight"].to_numpy(), collected["ngram"].to_numpy())
    rare = (
        materialize(weights.where(frequency <= cutoff).select("ngram", "weight"))
        if cutoff
        else None
    )
    return NgramWeights(
        tokenizer,
        per_token,
        weights.sparkSession.sparkContext.broadcast(frequent),
        rare,
    )


def _sum_rare_ngram_weights(
    docs: DataFrame, tokenizer: TokenizerSettings, frequent: Broadcast, rare: DataFrame
) -> DataFrame:
    """Sum the ``weight`` of the ``rare`` n-grams for each distinct text (``key``) that has any.

    Frequent n-grams are filtered out and texts are deduplicated first, so the join has no hot keys.
    """

    def count_rare_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_indices, bigrams in tokenizer.bigrams(batch["text"]):
                ngrams = expand_bigrams(bigrams).ravel()
                occurrences = pd.DataFrame(
                    {"owner": np.resize(text_indices, len(ngrams)), "ngram": ngrams}
                )
                occurrences = occurrences[
                    frequent.value.index.get_indexer(occurrences["ngram"]) < 0
                ]
                row_indices, *columns = (
                    occurrences.value_counts(sort=False)
                    .reset_index()
                    .to_numpy(np.int64)
                    .T
                )
                yield pa.record_batch(
                    [batch["key"].take(row_indices), *columns],
                    ["key", "ngram", "times"],
                )

    texts = docs.select(text_hash_key().alias("key"), "text")
    ngram_counts = texts.mapInArrow(
        count_rare_ngrams, "key struct<high long, low long>, ngram long, times long"
    )
    matched = (
        prefilter_by_keys(ngram_counts, rare.select("ngram"))
        .distinct()
        .join(rare, "ngram")
    )
    total_weight = F.sum(F.col("times") * F.col("weight")).alias("weight")
    return materialize(matched.groupBy("key").agg(total_weight))


def _with_margin(docs: DataFrame, weights: NgramWeights, output_col: str) -> DataFrame:
    """Add the margin of ``text`` as ``output_col``, which is null for texts without words."""
    tokenizer = weights.tokens
    per_token = weights.per_token
    frequent = weights.frequent

    @F.arrow_udf("double")
    def margin_udf(texts: pa.Array, rare_sums: pa.Array) -> pa.Array:
        sums = rare_sums.to_numpy().astype(float)
        lengths = np.zeros(len(texts))
        for text_indices, bigrams in tokenizer.bigrams(texts):
            ngram_weights = (
                frequent.value.reindex(ngrams, fill_value=0)
                for ngrams in expand_bigrams(bigrams)
            )
            sums += np.bincount(
                text_indices,
                per_token + sum(map(np.asarray, ngram_weights)),
                len(texts),
            )
            lengths += np.bincount(text_indices, minlength=len(texts))
        return pa.array(
            compute_margins(sums / WEIGHT_PER_NAT, lengths), mask=lengths == 0
        )

    if weights.rare is None:
        return docs.withColumn(output_col, margin_udf("text", F.lit(0)))
    rare_sums = _sum_rare_ngram_weights(docs, tokenizer, frequent, weights.rare)
    joined, lookup_col = with_lookup_struct(docs, text_hash_key(), rare_sums)
    return joined.withColumn(
        output_col, margin_udf("text", fill_null(F.col(lookup_col)["weight"], 0))
    ).drop(lookup_col)


def _with_score(docs: DataFrame, model: ToxicityModel, output_col: str) -> DataFrame:
    log_odds = F.col(output_col) * model.slope + model.intercept
    probability = fill_null(1 / (1 + F.exp(-log_odds)), 0.0)
    return _with_margin(docs, model.weights, output_col).withColumn(
        output_col, probability
    )


def _fit_calibration(holdout: DataFrame, weights: NgramWeights) -> list[float]:
    """Fit the logistic calibration on labelled texts that were not used to train the weights."""
    # Margins are on a log scale, so rounding leaves at most a few thousand distinct values.
    histogram = (
        _with_margin(holdout, weights, "margin")
        .groupBy(F.round("margin", 2).alias("margin"))
        .agg(F.sum("label"), F.count("*"))
        .collect()
    )
    bins = sorted(row for row in histogram if row.margin is not None)
    return fit_logistic_curve(*np.array(bins).reshape(-1, 3).T)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: tuple[TokenizerSettings, Smoothing] | None = None,
    max_tuning_bytes: int = MAX_TUNING_BYTES,
    max_broadcast_ngrams: int = MAX_BROADCAST_NGRAMS,
) -> ToxicityModel:
    """Train on all documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Unless ``settings`` are given, they are cross-validated on a sample of ``max_tuning_bytes``.
    N-gram counts cover the full text of every labelled document. The calibration is fitted on one
    fold, scored by models trained on the other three. ``max_broadcast_ngrams`` limits how many
    weights are collected and broadcast, and does not affect scores.

    Duplicate texts count once, and as toxic if any of their labels is. Null ids, null texts, other
    label values and other columns are ignored. With no toxic examples, all texts score near 0.
    """
    with working_tables(docs.sparkSession) as materialize_temp:
        fold = F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS))
        keys = materialize_temp(labelled_keys(docs, labels, "toxic"))
        examples = materialize_temp(with_texts(keys, docs).withColumn("fold", fold))
        tokenizer, smoothing = settings or select_best_settings(
            examples, max_tuning_bytes, materialize_temp
        )

        def fit_weights(counts: DataFrame) -> NgramWeights:
            weights, per_token = log_likelihood_ratio_weights(
                fit_models(counts, smoothing, materialize_temp)
            )
            return _split_and_broadcast_weights(
                materialize_temp(weights), tokenizer, per_token, max_broadcast_ngrams
            )

        is_holdout = F.col("fold") == 0
        count_cols = [*CLASSES, *(f"{name}_aside" for name in CLASSES)]
        split_examples = examples.withColumn(
            "part", F.col("label") + 2 * is_holdout.cast("long")
        )
        counts = count_ngrams(split_examples, tokenizer, count_cols)
        counts = materialize_temp(
            counts.where(sum(map(F.col, count_cols)) > smoothing.discount)
        )
        calibration = [0.0, -20.0]
        if not examples.where("label = 1").isEmpty():
            calibration = _fit_calibration(
                examples.where(is_holdout), fit_weights(counts)
            )
        total_counts = {name: F.col(name) + F.col(f"{name}_aside") for name in CLASSES}
        return ToxicityModel(
            fit_weights(counts.withColumns(total_counts)), smoothing, *calibration
        )


def with_toxicity_score(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    The score depends only on the text, which is never truncated, so identical texts get the same
    score. Null texts and texts without words score 0. All rows are preserved, including duplicates,
    and empty input gives an empty result. Existing columns with these names are replaced, and other
    columns pass through.
    """
    scored = _with_score(docs, model, "score")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`with_toxicity_score` predicts as non-toxic, unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        _with_score(docs, model, score_col)
        .where(F.col(score_col) < threshold)
        .drop(score_col)
    )
