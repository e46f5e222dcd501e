"""Score document quality with a factorization machine over words, structure and metadata.

Each document is a sparse feature vector of hashed words, structural statistics and optional
metadata columns. The model learns a weight per feature and low-rank interactions between all of
them, for example that repetition is normal in a long text but not in a short one.

Spark draws a bounded sample of the labelled documents, and the model is fitted on the driver. The
model has a fixed size and is broadcast, so scoring is a single pass without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from stockwright.llm.examples import bounded_sample, labelled_keys, with_texts
from stockwright.llm.factorization import (
    RANK,
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from stockwright.llm.quality_features import WORD_HASH_BITS, extract_text_features
from stockwright.llm.shipping import broadcast_model
from stockwright.llm.words import lengths_to_offsets, slice_by_size, encode_utf8
from stockwright.sources.scratch import working_tables

THRESHOLD = 0.7

# Training on this much labelled text uses about 200 MB of memory.
MAX_SAMPLE_BYTES = 16_000_000

# Feature layout: word hash buckets, category hash buckets, a constant, then numeric features.
_NUM_CATEGORY_BUCKETS = 1 << 14
_CATEGORY_OFFSET = 1 << WORD_HASH_BITS
_CONSTANT_FEATURE_INDEX = _CATEGORY_OFFSET + _NUM_CATEGORY_BUCKETS


class _RawFeatures(NamedTuple):
    """Unscaled document features. Missing numeric values are NaN."""

    words: SparseRows
    categories: np.ndarray
    numbers: np.ndarray


class _FeatureScaler(NamedTuple):
    """The mean and standard deviation of each numeric feature in the training sample."""

    means: np.ndarray
    deviations: np.ndarray

    def rows(self, raw_features: _RawFeatures) -> SparseRows:
        """Build the model input, damping outliers and imputing missing values with the mean."""
        words, categories, numeric = raw_features
        scaled = np.arcsinh(np.nan_to_num((numeric - self.means) / self.deviations))
        dense_indices = np.tile(
            _CONSTANT_FEATURE_INDEX + np.arange(1 + len(self.means)), (len(numeric), 1)
        )
        features = np.hstack([_CATEGORY_OFFSET + categories, dense_indices])
        values = np.hstack(
            [np.ones_like(categories), np.ones((len(numeric), 1)), scaled]
        )
        positions = words.bounds[1:].repeat(features.shape[1])
        return SparseRows(
            words.bounds + features.shape[1] * np.arange(len(words.bounds)),
            np.insert(words.features, positions, features.ravel()),
            np.insert(words.values, positions, values.ravel()),
        )


@dataclass(frozen=True)
class QualityModel:
    """The metadata input columns, and the broadcast scaler and factorization machine."""

    metadata: tuple[str, ...]
    fitted: Broadcast


def _encode_metadata(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Log-scale the numeric columns and hash the others as categories, including nulls."""
    numeric, categories = [], []
    for name in columns:
        value = F.col(f"`{name}`")
        if isinstance(docs.schema[name].dataType, NumericType):
            numeric.append(
                F.asinh(F.when(F.abs(value.cast("double")) < float("inf"), value))
            )
        else:
            categories.append(
                F.pmod(F.xxhash64(F.lit(name), value), F.lit(_NUM_CATEGORY_BUCKETS))
            )
    return F.struct(
        F.array(*categories).cast("array<long>").alias("categories"),
        F.array(*numeric).cast("array<double>").alias("numbers"),
    )


def _measure(texts: pa.Array, metadata: pa.StructArray) -> Iterator[_RawFeatures]:
    for batch_slice in slice_by_size(texts):
        words, statistics = extract_text_features(encode_utf8(texts[batch_slice]))
        categories, numeric = (
            field.flatten().to_numpy(zero_copy_only=False).reshape(len(statistics), -1)
            for field in metadata[batch_slice].flatten()
        )
        yield _RawFeatures(words, categories, np.hstack([statistics, numeric]))


def _fit_scaler_and_model(
    sample: pa.Table, rank: int
) -> tuple[_FeatureScaler, FactorizationMachine]:
    sample = sample.sort_by("text")
    words, *dense = zip(*_measure(sample["text"], sample["metadata"].combine_chunks()))
    offsets, features, values = zip(*words)
    sizes = np.concatenate([np.diff(batch_offsets) for batch_offsets in offsets])
    words = SparseRows(
        lengths_to_offsets(sizes), np.concatenate(features), np.concatenate(values)
    )
    raw_features = _RawFeatures(words, *map(np.vstack, dense))

    observed = np.ma.masked_invalid(raw_features.numbers)
    deviations = observed.std(axis=0).filled(0)
    scaler = _FeatureScaler(
        observed.mean(axis=0).filled(0), np.where(deviations > 1e-9, deviations, np.inf)
    )
    n_features = _CONSTANT_FEATURE_INDEX + 1 + len(deviations)
    return scaler, fit_factorization_machine(
        scaler.rows(raw_features), sample["label"].to_numpy(), n_features, rank
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = RANK,
    max_sample_bytes: int = MAX_SAMPLE_BYTES,
) -> QualityModel:
    """Train on a sample of the documents marked 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    The sample holds at most ``max_sample_bytes`` of untruncated texts. The only inputs are the
    text and the columns named in ``metadata``. Training is deterministic regardless of row order.

    Duplicate texts count once, and as positive if any of their labels is. Null ids, null texts and
    other label values are ignored. With no training examples, every document scores 0.5.
    """
    rows = docs.select(
        "doc_id", "text", _encode_metadata(docs, metadata).alias("metadata")
    )
    with working_tables(docs.sparkSession) as keep:
        sampled_keys = bounded_sample(
            keep(labelled_keys(docs, labels, "quality")), max_sample_bytes
        )
        sample = (
            with_texts(sampled_keys, rows, ["metadata"])
            .select("text", "metadata", "label")
            .toArrow()
        )
    fitted = _fit_scaler_and_model(sample, rank) if len(sample) else None
    return QualityModel(tuple(metadata), broadcast_model(docs.sparkSession, fitted))


def with_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``: 1 if ``score >= threshold``, else 0.

    The score depends only on the full, untruncated text and the model's metadata columns. A null
    text is scored as an empty string, which has no words and ratios of 0. Null or non-finite
    numeric values are imputed with the sample mean. Every row is returned, including duplicates,
    and empty input gives an empty result. Existing columns with the added names are overwritten,
    and all others pass through.
    """
    fitted = model.fitted

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        if fitted.value is None:
            return pa.repeat(0.5, len(texts))
        scaler, classifier = fitted.value
        scores = [
            classifier.probabilities(scaler.rows(batch))
            for batch in _measure(texts, metadata)
        ]
        return pa.array(np.concatenate(scores))

    # Mark the UDF nondeterministic, or Spark evaluates it twice when the result is filtered on.
    scores = score_texts.asNondeterministic()(
        "text", _encode_metadata(docs, model.metadata)
    )
    scored = docs.withColumn("score", scores)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
