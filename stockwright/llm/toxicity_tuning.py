"""Hyperparameter cross-validation and margin calibration for the toxicity models."""

from collections.abc import Iterator
from itertools import product
from math import sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.examples import bounded_sample
from stockwright.llm.kneser_ney import Smoothing, TokenizerSettings, expand_bigrams
from stockwright.sources.scratch import Materializer

NUM_FOLDS = 4

TOKENIZER_GRID = [
    TokenizerSettings(*params) for params in product((8, 6, 4), (True, False))
]
SMOOTHING_GRID = [
    Smoothing(*params) for params in product((1.5, 3.0, 6.0), (0.0, 3.0, 9.0))
]

# The margin scale is linear up to this many nats per token and logarithmic beyond it, so that a
# few outliers do not distort the logistic fit.
_MARGIN_UNIT = 0.01


def compute_margins(log_ratios: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each text's per-token log-likelihood ratio, arcsinh-scaled for the logistic fit."""
    return np.arcsinh(log_ratios / np.maximum(lengths, 1) / _MARGIN_UNIT)


def fit_logistic_curve(
    margins: np.ndarray, toxic_counts: np.ndarray, total_counts: np.ndarray
) -> list[float]:
    """Fit a logistic regression to the toxic counts per margin and return its slope and intercept.

    A Gaussian prior centred on a default increasing curve regularizes the fit when there are few
    examples or the classes are perfectly separable.
    """
    features = np.stack([margins, np.ones_like(margins)])
    prior = np.array([1.0, -2.0])
    weights = prior.copy()
    for _ in range(200):
        predicted = (1 + np.tanh(weights @ features / 2)) / 2
        gradient = (
            features @ (total_counts * predicted - toxic_counts) + weights - prior
        )
        hessian = (
            features * total_counts * predicted * (1 - predicted)
        ) @ features.T + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
    return weights.tolist()


def _compute_log_ratios(
    counts: np.ndarray,
    second_token_ids: np.ndarray,
    first_token_ids: np.ndarray,
    smoothing: Smoothing,
) -> np.ndarray:
    """Return each bigram's log-likelihood ratio, given one row of bigram counts per class.

    This is the NumPy equivalent of ``kneser_ney.log_likelihood_ratio_weights``.
    """
    class_sizes = counts.sum(axis=1) + 1

    def compute_discounts(counts: np.ndarray) -> np.ndarray:
        return np.minimum(
            counts, [smoothing.of_class(label, counts, class_sizes) for label in (0, 1)]
        )

    def sum_by_token(token_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.stack(
            [np.bincount(token_ids, class_counts) for class_counts in counts]
        )

    discounts = compute_discounts(counts)
    continuations = sum_by_token(second_token_ids, discounts)
    unigram_discounts = compute_discounts(continuations)
    discount_mass, totals = (
        x.sum(axis=1, keepdims=True) + 1 for x in (unigram_discounts, continuations)
    )
    pooled_probs = np.maximum(unigram_discounts.sum(axis=0), 1) / discount_mass.sum()
    unigram_probs = (
        continuations - unigram_discounts + discount_mass * pooled_probs
    ) / totals
    backoff, context_counts = (
        np.maximum(sum_by_token(first_token_ids, x), 1)[:, first_token_ids]
        for x in (discounts, counts)
    )
    non_toxic_probs, toxic_probs = (
        counts - discounts + backoff * unigram_probs[:, second_token_ids]
    ) / context_counts
    return np.log(toxic_probs / non_toxic_probs)


def compute_out_of_fold_margins(
    sample: pa.Table, tokenizer: TokenizerSettings
) -> Iterator[np.ndarray]:
    """Yield the out-of-fold margin of every text for each setting in ``SMOOTHING_GRID``."""
    text_ids, bigrams = map(np.concatenate, zip(*tokenizer.bigrams(sample["text"])))
    bigram_ids, vocabulary = pd.factorize(bigrams)
    second_token_ids, first_token_ids = (
        pd.factorize(tokens)[0] for tokens in expand_bigrams(vocabulary)[1:]
    )
    folds = sample["fold"].to_numpy()
    labels = sample["label"].to_numpy()
    train_text_ids, train_bigrams = tokenizer.counted_bigrams(sample["text"])
    counts = np.zeros((NUM_FOLDS, 2, len(vocabulary)), np.int32)
    np.add.at(
        counts,
        (
            folds[train_text_ids],
            labels[train_text_ids],
            pd.Index(vocabulary).get_indexer(train_bigrams),
        ),
        1,
    )
    fold_masks = (folds[text_ids] == fold for fold in range(NUM_FOLDS))
    ids_by_fold = [(text_ids[mask], bigram_ids[mask]) for mask in fold_masks]
    for smoothing in SMOOTHING_GRID:
        log_ratio_sums = np.zeros(len(sample))
        for held_out_counts, (fold_text_ids, fold_bigram_ids) in zip(
            counts, ids_by_fold
        ):
            log_ratios = _compute_log_ratios(
                counts.sum(axis=0) - held_out_counts,
                second_token_ids,
                first_token_ids,
                smoothing,
            )
            log_ratio_sums += np.bincount(
                fold_text_ids, log_ratios[fold_bigram_ids], len(sample)
            )
        yield compute_margins(
            log_ratio_sums, np.bincount(text_ids, minlength=len(sample))
        )


def cross_validate(
    sample: DataFrame,
) -> dict[tuple[TokenizerSettings, Smoothing], float]:
    """Return the out-of-fold log loss for each combination of tokenizer and smoothing settings.

    ``sample`` has the columns ``text``, ``label`` and ``fold``. Its size must be bounded, because
    each tokenizer setting is evaluated in one task that holds the whole sample in memory.
    """

    def compute_losses(examples: pa.Table) -> pa.Table:
        examples, losses = examples.sort_by("text"), []
        tokenizer_index = examples["choice"][0].as_py()
        labels = examples["label"].to_numpy()
        for margins in compute_out_of_fold_margins(
            examples, TOKENIZER_GRID[tokenizer_index]
        ):
            slope, intercept = fit_logistic_curve(margins, labels, np.ones(len(labels)))
            losses.append(
                np.logaddexp(0, (1 - 2 * labels) * (slope * margins + intercept)).mean()
            )
        return pa.table({"choice": [tokenizer_index], "losses": [losses]})

    replicated = sample.withColumn(
        "choice", F.explode(F.lit(list(range(len(TOKENIZER_GRID)))))
    )
    grouped = replicated.repartitionByRange(len(TOKENIZER_GRID), "choice").groupBy(
        "choice"
    )
    rows = sorted(
        grouped.applyInArrow(
            compute_losses, "choice long, losses array<double>"
        ).collect()
    )
    return {
        (TOKENIZER_GRID[tokenizer_index], smoothing): loss
        for tokenizer_index, losses in rows
        for smoothing, loss in zip(SMOOTHING_GRID, losses)
    }


def select_best_settings(
    examples: DataFrame, max_bytes: int, materializer: Materializer
) -> tuple[TokenizerSettings, Smoothing]:
    """Return the settings with the lowest loss on a sample of the materialized examples.

    Ties are broken by grid order. Noise in the counts grows with the square root of the number of
    texts, so the discount is scaled up accordingly from the sample to the full dataset.
    """
    sample = materializer(bounded_sample(examples, max_bytes))
    if not (losses := cross_validate(sample)):
        return TOKENIZER_GRID[0], SMOOTHING_GRID[0]
    tokenizer, (discount, contrast) = min(losses, key=losses.get)
    return tokenizer, Smoothing(
        discount * sqrt(examples.count() / sample.count()), contrast
    )
