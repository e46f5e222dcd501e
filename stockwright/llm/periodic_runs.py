"""Detect and collapse periodic repetition in texts, such as the output of a looping generator.

A run is a maximal span of words that is several times as long as its smallest *period*. Runs of
every period are detected using a Re-Pair grammar of the text's word ids. Texts are processed
independently, so this is a single pass without a shuffle, and each task handles a few megabytes
of text at a time.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from stockwright.functions.arithmetic import ColumnOrName
from stockwright.llm.corpus import unique_column_name
from stockwright.llm.grammar_runs import RunRule, find_runs
from stockwright.llm.words import (
    SPLIT_KEEPING_CASE,
    lengths_to_offsets,
    split_words,
    iter_utf8_batches,
)

_RUN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
_RUNS_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "runs": pa.list_(_RUN_TYPE), "collapsed": pa.string()}
)


def detect_text_runs(texts: Sequence[bytes], rule: RunRule) -> pa.StructArray:
    """Return ``n_words``, the ``runs`` and the ``collapsed`` text for each text."""
    words = split_words(texts, SPLIT_KEEPING_CASE)
    tokens = words.strings()
    text_ids = words.owners()
    offsets = words.text_bounds
    word_ids, _ = pd.factorize(
        text_ids << 32 | tokens.dictionary_encode().indices.to_numpy()
    )
    starts, ends, periods = find_runs(word_ids, offsets, rule)
    runs = [starts - offsets[text_ids[starts]], ends - starts, periods]

    n_opened, n_closed = (
        np.bincount(pos, minlength=len(word_ids) + 1)
        for pos in (starts + periods, ends)
    )
    keep_mask = np.cumsum(n_opened - n_closed)[:-1] == 0
    kept_tokens = pa.LargeListArray.from_arrays(
        lengths_to_offsets(keep_mask)[offsets], tokens.filter(keep_mask)
    )
    result_arrays = [
        pa.array(np.diff(offsets)),
        pa.ListArray.from_arrays(
            np.searchsorted(starts, offsets),
            pa.StructArray.from_arrays(runs, fields=list(_RUN_TYPE)),
        ),
        pc.binary_join(kept_tokens, pa.scalar(" ", tokens.type)).cast(pa.string()),
    ]
    return pa.StructArray.from_arrays(result_arrays, fields=list(_RUNS_RESULT_TYPE))


def with_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Add ``n_words``, the ``runs`` in ``text``, and the ``collapsed`` text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Each run has a
    ``start``, ``length`` and ``period`` in words. Runs are sorted by start, then by period, and
    may overlap. ``collapsed`` drops every word after the first period of any run and joins the
    rest with single spaces. Existing columns with these names are overwritten, and all others
    pass through.

    Null texts and texts without words have no runs and collapse to an empty string. Texts are
    never truncated. Every row is returned, including duplicates, and only ``text`` is read. Empty
    input gives an empty result.
    """

    @F.arrow_udf(from_arrow_type(_RUNS_RESULT_TYPE))
    def detect_runs(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [detect_text_runs(batch, rule) for batch in iter_utf8_batches(texts)]
        )

    result_col = unique_column_name(docs, "found")
    new_columns = {
        field.name: F.col(result_col)[field.name] for field in _RUNS_RESULT_TYPE
    }
    # Mark the UDF nondeterministic, or Spark evaluates it twice when the result is filtered on.
    annotated = docs.withColumn(result_col, detect_runs.asNondeterministic()("text"))
    return annotated.withColumns(new_columns).drop(result_col)


def longest_run(runs: ColumnOrName) -> Column:
    """Return the longest run (the first one on ties), or null if there are no runs."""
    lengths = F.transform(runs, lambda run: run["length"])
    return F.get(runs, F.array_position(lengths, F.array_max(lengths)).cast("int") - 1)
