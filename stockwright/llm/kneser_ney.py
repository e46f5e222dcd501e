"""Two bigram language models, one per class, that back off to a shared distribution.

Each is an interpolated Kneser-Ney model (Chen and Goodman, 1998) with three levels:

1. The class's discounted bigram counts.
2. The class's token continuation counts (the mass discounted at level 1), discounted again.
3. Each token's remaining discounted mass, pooled across both classes.

A rare n-gram is fully discounted in both classes, so its probability comes from the shared counts
and cancels in the likelihood ratio. The ratio therefore needs only the n-grams whose count exceeds
the discount. Counting and fitting both run in Spark, so the number of n-grams is not limited.
"""

from collections.abc import Callable, Iterator, Sequence
from math import log
from typing import NamedTuple, TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import fill_null, total
from stockwright.llm.words import (
    SPLIT_AT_PUNCTUATION,
    slice_by_size,
    sorted_unique,
    iter_utf8_batches,
    split_word_pieces,
)
from stockwright.sources.scratch import Materializer

Count = TypeVar("Count", Column, np.ndarray)

# Class names, indexed by label.
CLASSES = ("ordinary", "toxic")

# A token is a 31-bit hash greater than the start-of-text token. An n-gram is packed into 64 bits,
# with the first token in the high half and the second in the low half; 0 marks an absent token.
TOKEN_BITS = 32
TOKEN_MASK = (1 << TOKEN_BITS) - 1
_START_TOKEN = 1

# Weights are fixed-point integers, so their sum does not depend on the order of addition.
WEIGHT_PER_NAT = 1 << 20

# Bytes of text whose n-gram counts are pre-aggregated together before the shuffle.
_COUNTED_BYTES = 12 << 20


class TokenizerSettings(NamedTuple):
    """Tokenizer options. Words are lowercased and split into pieces of ``piece_bytes`` bytes.

    This lets inflected forms share a stem and gives short tokens for scripts without spaces.
    If ``repeats`` is false, training counts each bigram once per text, so a text that repeats one
    phrase cannot dominate its class. Scoring always uses every token.
    """

    piece_bytes: int
    repeats: bool

    def bigrams(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, in batches, each token's text index and the bigram ending at that token."""
        offset = 0
        for batch in iter_utf8_batches(pc.utf8_lower(texts)):
            pieces = split_word_pieces(batch, SPLIT_AT_PUNCTUATION, self.piece_bytes)
            tokens = np.maximum(
                (pieces.hashes >> TOKEN_BITS + 1).view(np.int64), _START_TOKEN + 1
            )
            bounds = pieces.word_bounds[pieces.text_bounds]
            prev_tokens = np.append(_START_TOKEN, tokens)
            prev_tokens[bounds] = _START_TOKEN
            text_indices = np.arange(offset, offset + len(batch)).repeat(
                np.diff(bounds)
            )
            yield text_indices, prev_tokens[:-1] << TOKEN_BITS | tokens
            offset += len(batch)

    def counted_bigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate :meth:`bigrams` for training, deduplicating per text unless ``repeats``."""
        text_indices, bigrams = map(np.concatenate, zip(*self.bigrams(texts)))
        if self.repeats:
            return text_indices, bigrams
        by_text = np.split(
            bigrams, np.searchsorted(text_indices, np.arange(1, len(texts)))
        )
        by_text = [sorted_unique(group) for group in by_text]
        return np.arange(len(texts)).repeat(
            [len(group) for group in by_text]
        ), np.concatenate(by_text)


class Smoothing(NamedTuple):
    """Discounting parameters.

    The smaller class is discounted by ``discount``, and the larger by proportionally more. Each is
    further discounted by ``contrast`` times the count expected at the other class's rate. A
    ``contrast`` of 0 is plain absolute discounting; higher values keep incidental topic and
    language differences between the classes out of the likelihood ratio.
    """

    discount: float
    contrast: float

    def of_class(
        self, label: int, counts: Sequence[Count], class_sizes: Sequence[float]
    ) -> Count:
        """Return a class's discount, given an n-gram's per-class counts and the class sizes."""
        rate = counts[1 - label] * (
            self.contrast / class_sizes[1 - label]
        ) + self.discount / min(class_sizes)
        return rate * class_sizes[label]


class BigramModels(NamedTuple):
    """Fitted models, where ``P(second | first) = (own + spared * lower) / count``.

    ``own`` is the count after discounting, ``spared`` the backoff mass, ``lower`` the lower-order
    probability and ``count`` the context count. Each is a struct with one field per class.
    """

    # ``own`` for each bigram above the discount. It is 0 for all other bigrams.
    bigrams: DataFrame
    # ``count`` and ``spared`` for each ``first`` in ``bigrams``. They are equal for other contexts.
    contexts: DataFrame
    # ``lower`` for each ``second`` in ``bigrams`` and each token with a positive ``own`` count.
    unigrams: DataFrame
    # For any other token, ``lower`` is its probability under the shared counts times this factor.
    to_shared: dict[str, float]


def expand_bigrams(bigrams: np.ndarray) -> np.ndarray:
    """Stack three rows: the bigrams, their second tokens only, and their first tokens only."""
    return np.stack([bigrams, bigrams & TOKEN_MASK, bigrams & ~TOKEN_MASK])


def count_ngrams(
    texts: DataFrame, tokenizer: TokenizerSettings, part_names: Sequence[str]
) -> DataFrame:
    """Count each ``ngram`` per ``part``, with one count column for each of ``part_names``.

    The empty n-gram, 0, holds the total token count.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[span]
            for batch in batches
            for span in slice_by_size(batch["text"], _COUNTED_BYTES)
        )
        for chunk in chunks:
            text_indices, bigrams = tokenizer.counted_bigrams(chunk["text"])
            part_ids = chunk["part"].to_numpy()[text_indices]
            for ngrams in (*expand_bigrams(bigrams), np.zeros_like(bigrams)):
                codes, uniques = pd.factorize(ngrams)
                n_unique = len(uniques)
                counts = np.bincount(
                    part_ids * n_unique + codes, minlength=len(part_names) * n_unique
                )
                yield pa.record_batch(
                    [uniques, *np.split(counts, len(part_names))],
                    ["ngram", *part_names],
                )

    schema = ", ".join(f"{name} long" for name in ("ngram", *part_names))
    partial_counts = texts.mapInArrow(count_partition, schema).repartition("ngram")
    return partial_counts.groupBy("ngram").agg(
        *[F.sum(name).alias(name) for name in part_names]
    )


def _per_class_struct(field_fn: Callable[[str], Column]) -> Column:
    return F.struct(*[field_fn(name).alias(name) for name in CLASSES])


def _sum_per_class(column: str) -> Column:
    return _per_class_struct(lambda name: total(F.col(column)[name]))


def _has_discounted_count() -> Column:
    return sum(F.col("own")[name] for name in CLASSES) > 0


def _discounted_counts(smoothing: Smoothing, class_sizes: Sequence[int]) -> Column:
    """Return each class's ``count`` minus its discount, floored at 0."""
    counts = [F.col("count")[name] for name in CLASSES]
    discounted = [
        count - smoothing.of_class(label, counts, class_sizes)
        for label, count in enumerate(counts)
    ]
    return _per_class_struct(
        lambda name: F.greatest(discounted[CLASSES.index(name)], F.lit(0.0))
    )


def fit_models(
    counts: DataFrame, smoothing: Smoothing, persist: Materializer
) -> BigramModels:
    """Fit both models from per-class ``ngram`` counts. Fully discounted n-grams may be omitted."""
    counts = counts.select(
        "ngram",
        F.shiftright("ngram", TOKEN_BITS).alias("first"),
        F.col("ngram").bitwiseAND(TOKEN_MASK).alias("second"),
        sum(map(F.col, CLASSES)).alias("frequency"),
        _per_class_struct(F.col).alias("count"),
    )
    # Add one to each class for the unknown token.
    class_sizes = [
        size + 1
        for size in counts.where("ngram = 0").agg(_sum_per_class("count")).first()[0]
    ]
    discounted = _discounted_counts(smoothing, class_sizes)
    bigrams = counts.where("first > 0 AND second > 0")
    bigrams = persist(
        bigrams.withColumn("own", discounted).where(_has_discounted_count())
    )

    retained_mass = _sum_per_class("own").alias("kept")
    by_first, by_second = (
        bigrams.groupBy(token).agg(retained_mass) for token in ("first", "second")
    )
    backoff_mass = _per_class_struct(
        lambda name: F.col("count")[name] - fill_null(f"kept.{name}", 0)
    )
    contexts = (
        counts.where("second = 0")
        .join(by_first, "first")
        .withColumn("spared", backoff_mass)
    )
    unigrams = persist(
        counts.where("first = 0 AND second > 0")
        .join(by_second, "second", "left")
        .withColumn("count", backoff_mass)
        .withColumn("own", discounted)
        .where(_has_discounted_count() | F.col("kept").isNotNull())
    )

    bigram_mass, unigram_mass = unigrams.agg(
        _sum_per_class("kept"), _sum_per_class("own")
    ).first()
    totals = {
        name: size - bigram_mass[name] for name, size in zip(CLASSES, class_sizes)
    }
    shared_mass = {name: totals[name] - unigram_mass[name] for name in CLASSES}
    shared_count = sum(F.col("count")[name] - F.col("own")[name] for name in CLASSES)
    shared_prob = shared_count / sum(shared_mass.values())
    lower_prob = _per_class_struct(
        lambda name: (F.col("own")[name] + shared_mass[name] * shared_prob)
        / totals[name]
    )
    to_shared = {name: shared_mass[name] / totals[name] for name in CLASSES}
    return BigramModels(
        bigrams, contexts, unigrams.withColumn("lower", lower_prob), to_shared
    )


def log_likelihood_ratio_weights(models: BigramModels) -> tuple[DataFrame, int]:
    """Decompose the toxic-to-ordinary log-likelihood ratio into additive weights.

    Returns a DataFrame of ``ngram``, ``frequency`` and ``weight``, and a base weight per token.
    A token scores the base weight plus any weights listed for its :func:`expand_bigrams` n-grams.
    """
    bigrams, contexts, unigrams, to_shared = models

    def compute_weights(df: DataFrame, factor: Callable[[str], Column]) -> DataFrame:
        weight = F.rint(F.log(factor("toxic") / factor("ordinary")) * WEIGHT_PER_NAT)
        return df.select("ngram", "frequency", weight.cast("long").alias("weight"))

    def backoff_factor(name: str) -> Column:
        return fill_null(F.try_divide(f"spared.{name}", f"count.{name}"), 1)

    def gain_over_backoff(name: str) -> Column:
        backoff_count = F.col("spared")[name] * F.col("lower")[name]
        return 1 + fill_null(F.try_divide(f"own.{name}", backoff_count), 0)

    bigram_stats = bigrams.join(contexts.select("first", "spared"), "first")
    bigram_stats = bigram_stats.join(unigrams.select("second", "lower"), "second")
    ngram_weights = (
        compute_weights(
            unigrams.where(_has_discounted_count()),
            lambda name: F.col("lower")[name] / to_shared[name],
        )
        .union(compute_weights(contexts, backoff_factor))
        .union(compute_weights(bigram_stats, gain_over_backoff))
    )
    return ngram_weights, round(
        log(to_shared["toxic"] / to_shared["ordinary"]) * WEIGHT_PER_NAT
    )
