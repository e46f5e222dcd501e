"""Language identification with a byte-level bidirectional GRU.

The network is trained on a bounded sample of short windows. Inference runs on the executors without
a shuffle: every byte is scored, and each text gets the language with the highest mean probability.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import null_as_false
from stockwright.llm.corpus import unique_column_name
from stockwright.llm.gru import (
    WINDOW_BYTES,
    Weights,
    pooled_probabilities,
    train,
    split_into_windows,
)
from stockwright.llm.words import iter_utf8_batches

UNDETERMINED = "und"

MAX_WINDOWS = 20_000
MAX_LANGUAGES = 1000


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier: the sorted language labels and the network weights."""

    languages: tuple[str, ...]
    weights: Weights


def _has_letter() -> Column:
    return null_as_false(F.col("text").rlike(r"\p{L}"))


def _sample_windows(docs: DataFrame, max_windows: int, seed: int) -> DataFrame:
    """Sample up to ``max_windows`` text windows in random order, roughly balanced by language."""
    labelled = docs.select("text", "lang").filter(F.col("lang").isNotNull())
    lang_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"the column lang has more than {MAX_LANGUAGES} different values"
        )
    sampling_rates = F.map_from_arrays(
        F.lit(list(lang_counts)).cast("array<string>"),
        F.lit(
            [max_windows / len(lang_counts) / count for count in lang_counts.values()]
        ).cast("array<double>"),
    )
    texts = labelled.filter(_has_letter()).select(
        "lang",
        F.col("text").cast("binary").alias("content"),
        F.xxhash64(F.lit(seed), "text").alias("luck"),
    )
    # Stochastically round the expected number of windows per text.
    n_windows = F.floor(
        sampling_rates[F.col("lang")] + F.pmod("luck", F.lit(1 << 50)) / (1 << 50)
    )
    sampled = texts.filter(n_windows > 0).select(
        "*", F.explode(F.sequence(F.lit(1), n_windows)).alias("number")
    )
    window_hash = F.xxhash64("luck", "number")
    start = (
        F.pmod(
            window_hash, F.greatest(F.length("content") - WINDOW_BYTES // 2, F.lit(1))
        )
        + 1
    )
    window = F.substring("content", start.cast("int"), F.lit(WINDOW_BYTES))
    windows = sampled.select(window_hash.alias("luck"), "lang", window.alias("window"))
    return windows.orderBy("luck", "lang").limit(max_windows).drop("luck")


def train_language_model(
    docs: DataFrame,
    *,
    max_windows: int = MAX_WINDOWS,
    units: int | None = None,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier that predicts ``lang`` from ``text``; no other column is read.

    ``max_windows`` caps the number of :data:`WINDOW_BYTES`-byte windows collected to the driver.
    ``units`` is the hidden size per direction, by default two per language, clamped to 8-64. For
    dozens of languages, increase ``max_windows`` and ``steps``. Rows with a null ``lang`` or no
    letters are skipped; if none remain, the model has no languages. Training is deterministic.
    """
    sample = _sample_windows(docs, max_windows, seed).collect()
    if not sample:
        return LanguageModel((), {})
    languages = sorted({row.lang for row in sample})
    labels = np.array([languages.index(row.lang) for row in sample])
    windows, _ = split_into_windows([row.window for row in sample])
    units = units or min(max(2 * len(languages), 8), 64)
    return LanguageModel(tuple(languages), train(windows, labels, units, steps, seed))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and per-language scores in ``lang_shares``.

    A score is the language's mean probability over all bytes of the text, so a bilingual text
    scores in both languages. Ties go to the language that sorts first. Null texts, texts with no
    letters, and all texts under an empty model get :data:`UNDETERMINED`, a score of 0 and null
    shares. All rows are returned, including duplicates. Only ``text`` is read, and it is never
    truncated. Existing columns with the output names are overwritten, all others pass through,
    and empty input gives an empty result.
    """
    weights = model.weights

    @F.arrow_udf("array<double>")
    def predict_probabilities(texts: pa.Array) -> pa.Array:
        if not weights:
            return pa.nulls(len(texts), pa.list_(pa.float64()))
        probs = np.concatenate(
            [pooled_probabilities(weights, batch) for batch in iter_utf8_batches(texts)]
        )
        offsets = pa.array(np.arange(len(probs) + 1) * probs.shape[1], pa.int32())
        return pa.ListArray.from_arrays(offsets, probs.ravel(), mask=texts.is_null())

    shares_col = unique_column_name(docs, "shares")
    languages = F.lit(list(model.languages)).cast("array<string>")
    top_language = F.get(
        languages, F.array_position(shares_col, F.array_max(shares_col)).cast("int") - 1
    )
    return (
        docs.withColumn(
            shares_col, predict_probabilities(F.when(_has_letter(), F.col("text")))
        )
        .withColumns(
            {
                "lang_pred": F.coalesce(top_language, F.lit(UNDETERMINED)),
                "score": F.coalesce(F.round(F.array_max(shares_col), 4), F.lit(0.0)),
                "lang_shares": F.map_from_arrays(languages, shares_col),
            }
        )
        .drop(shares_col)
    )
