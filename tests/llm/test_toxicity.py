"""Toxicity scores match two reference Kneser-Ney models and generalize to unseen texts."""

import re
from collections import Counter
from itertools import pairwise
from math import asinh, exp, log
from zlib import crc32

import pyarrow as pa
import pytest

from stockwright.llm.kneser_ney import Smoothing, TokenizerSettings
from stockwright.llm.queries import toxicity_scores
from stockwright.llm.toxicity import (
    drop_toxic,
    train_toxicity_model,
    with_toxicity_score,
)
from stockwright.llm.toxicity_tuning import SMOOTHING_GRID, compute_out_of_fold_margins
from tests.llm.samples import (
    assert_columns_preserved,
    copy_with_changed_columns,
    create_documents_df,
    get_executed_plan,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df

LABELS_SCHEMA = "doc_id bigint, toxic int"


def example(seed, phrase):
    """Embed a phrase in synthetic text; "grumbo" and "go away" are placeholders for toxic terms."""
    return f"{generate_text(30, seed)} {phrase} {generate_text(30, -seed)}"


INSERTED_PHRASES = ["grumbo", "go away", *["away go", ""] * 4]
LABELLED_EXAMPLES = [
    (example(n, INSERTED_PHRASES[n % 10]), int(n % 10 < 2)) for n in range(1, 301)
]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*LABELLED_EXAMPLES)
    # One toxic text has many duplicates, which must not make its neutral words score as toxic.
    rows = [*enumerate(texts), *[(doc_id, texts[9]) for doc_id in range(1000, 1100)]]
    doc_labels = [*enumerate(labels), *[(doc_id, 1) for doc_id in range(1000, 1100)]]
    rows += [(None, "grumbo"), (400, None), (401, ""), (402, "grumbo")]
    doc_labels += [(None, 0), (400, 1), (401, 0), (402, None), (0, 1), (555, 1)]
    docs = create_documents_df(spark, rows)
    doc_labels = create_df(spark, LABELS_SCHEMA, doc_labels)
    return train_toxicity_model(
        docs.selectExpr("*", "1 AS toxic"), with_conflicting_columns(doc_labels)
    )


class ReferenceLanguageModels:
    """Pure-Python reference for the toxic and non-toxic language models, fitted on raw text."""

    def __init__(self, examples, tokenizer_settings, smoothing):
        self.tokens = tokenizer_settings
        self.counts = [Counter(), Counter()]
        for text, label in examples:
            bigrams = self.bigrams(text)
            self.counts[label].update(
                bigrams if tokenizer_settings.repeats else set(bigrams)
            )
        sizes = [counts.total() + 1 for counts in self.counts]

        def compute_discounts(counts, label):
            base_discount = smoothing.discount * sizes[label] / min(sizes)
            factor = smoothing.contrast * sizes[label] / sizes[1 - label]
            discounts = {
                key: base_discount + factor * counts[1 - label][key]
                for key in counts[label]
            }
            return counts[label] & Counter(discounts)

        def sum_by(position, counts):
            sums = Counter()
            for bigram, count in counts.items():
                sums[bigram[position]] += count
            return sums

        self.spared = [compute_discounts(self.counts, label) for label in (0, 1)]
        self.contexts = [
            (sum_by(0, self.counts[label]), sum_by(0, self.spared[label]))
            for label in (0, 1)
        ]
        self.continuations = [
            sum_by(1, discounts) + Counter([None]) for discounts in self.spared
        ]
        self.given = [compute_discounts(self.continuations, label) for label in (0, 1)]
        self.shared = self.given[0] + self.given[1]
        self.masses = [discounts.total() for discounts in self.given]
        self.totals = [counts.total() for counts in self.continuations]

    def bigrams(self, text):
        width = self.tokens.piece_bytes
        words = re.findall(rb"[0-9a-z\x80-\xff]+", text.lower().encode())
        subwords = [
            (offset, word[offset : offset + width])
            for word in words
            for offset in range(0, len(word), width)
        ]
        return list(pairwise(["start", *subwords]))

    def probability(self, label, context, next_token):
        token = next_token if next_token in self.shared else None
        shared_mass = self.masses[label] * self.shared[token] / sum(self.masses)
        discounted_continuation = (
            self.continuations[label][token] - self.given[label][token]
        )
        unigram_prob = (discounted_continuation + shared_mass) / self.totals[label]
        total, backoff = (sums[context] for sums in self.contexts[label])
        discounted_count = (
            self.counts[label][context, next_token]
            - self.spared[label][context, next_token]
        )
        return (
            (discounted_count + backoff * unigram_prob) / total
            if total
            else unigram_prob
        )

    def margin(self, text):
        log_ratios = [
            log(self.probability(1, *bigram) / self.probability(0, *bigram))
            for bigram in self.bigrams(text)
        ]
        return asinh(sum(log_ratios) / len(log_ratios) / 0.01)


@pytest.fixture(scope="module")
def sample_examples(sample_dir):
    """Return 100 labelled texts, few enough to avoid token hash collisions."""
    texts = dict(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    labels = sorted(read_stored_rows(sample_dir, "labels", "toxic", "doc_id"))
    return list({texts[doc_id]: label for label, doc_id in labels}.items())[::4]


@pytest.mark.parametrize(
    "settings",
    [
        (TokenizerSettings(8, True), Smoothing(1.0, 0.0)),
        (TokenizerSettings(4, False), Smoothing(3.0, 2.0)),
    ],
    ids=["textbook", "contrasting"],
)
def test_scores_match_reference_models(spark, sample_examples, settings):
    train_examples = sample_examples[::3] + sample_examples[1::3]
    reference, (texts, labels) = ReferenceLanguageModels(
        train_examples, *settings
    ), zip(*train_examples)
    for label, context in [
        (0, "start"),
        (0, (0, b"the")),
        (1, (0, b"the")),
        (1, "never seen"),
    ]:
        next_token_probs = [
            reference.probability(label, context, token) for token in reference.shared
        ]
        assert sum(next_token_probs) == pytest.approx(1)

    train_dfs = create_documents_df(spark, enumerate(texts)), create_df(
        spark, LABELS_SCHEMA, enumerate(labels)
    )
    model = train_toxicity_model(*train_dfs, settings)
    scored_df = with_toxicity_score(
        create_df(spark, "text string, label int", sample_examples), model
    )
    for row in scored_df.collect():
        expected = 1 / (
            1 + exp(-model.slope * reference.margin(row.text) - model.intercept)
        )
        assert row.score == pytest.approx(expected, abs=1e-4)


def test_out_of_fold_margins_match_reference_models(sample_examples):
    examples = sample_examples
    tokenizer_settings = TokenizerSettings(6, False)
    texts, labels = zip(*examples)
    sample = pa.table(
        {"text": texts, "label": labels, "fold": [n % 4 for n in range(len(texts))]}
    )
    train_examples = [
        example for index, example in enumerate(examples) if index % 4 != 1
    ]
    for smoothing, margins in zip(
        SMOOTHING_GRID,
        compute_out_of_fold_margins(sample, tokenizer_settings),
        strict=True,
    ):
        reference = ReferenceLanguageModels(
            train_examples, tokenizer_settings, smoothing
        )
        assert margins[1::4] == pytest.approx(
            [reference.margin(text) for text in texts[1::4]], abs=1e-9
        )


def test_scores_are_independent_of_broadcast_limit(spark, model):
    texts, labels = zip(*LABELLED_EXAMPLES)
    train_dfs = create_documents_df(spark, enumerate(texts)), create_df(
        spark, LABELS_SCHEMA, enumerate(labels)
    )
    join_model = train_toxicity_model(*train_dfs, max_broadcast_ngrams=4)
    assert (
        0
        < len(join_model.weights.frequent.value)
        <= 4
        < join_model.weights.rare.count()
    )

    rows = [
        *enumerate(texts[:50]),
        (0, texts[0]),
        (None, "go away " * 9),
        (60, None),
        (60, ""),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    actual, expected = (
        with_toxicity_score(docs, variant).collect() for variant in (join_model, model)
    )
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))
    assert (
        with_toxicity_score(create_documents_df(spark, [(1, None)]), join_model)
        .first()
        .score
        == 0
    )


def test_classifies_words_phrases_and_edge_cases(spark, model):
    rows = [
        (1, example(901, "GRUMBO!"), 1),
        (2, example(902, "go, away"), 1),
        (3, example(903, "away go"), 0),
        (4, LABELLED_EXAMPLES[9][0].replace("grumbo", ""), 0),
        (5, generate_text(50_000, "long"), 0),
        (6, generate_text(20_000, "long") + " grumbo bade" * 600, 1),
        (None, "grumbo", 1),
        (7, None, 0),
        (8, " ?", 0),
        (8, " ?", 0),
    ]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string, expected int", rows)
    )
    result = with_toxicity_score(docs.selectExpr("*", "'old' AS score"), model)
    scored = result.collect()
    assert [(row.doc_id, row.predicted) for row in scored] == [
        (row[0], row[2]) for row in rows
    ]
    assert (
        all(0 <= row.score <= 1 for row in scored)
        and scored[-1].score == scored[-3].score == 0
    )
    assert "Exchange" not in get_executed_plan(result)
    assert_columns_preserved(scored)
    assert drop_toxic(docs, model).collect() == docs.filter("expected = 0").collect()


def test_empty_tables(spark, model):
    assert with_toxicity_score(create_documents_df(spark, []), model).collect() == []
    empty_model = train_toxicity_model(
        create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert (
        with_toxicity_score(create_documents_df(spark, [(1, "grumbo")]), empty_model)
        .first()
        .score
        < 0.001
    )


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "toxic"))
    rows = toxicity_scores(spark, sample_dir).collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows)
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion[1, 1] >= confusion[1, 0] and confusion[0, 1] <= 0.03 * confusion[0, 0]
    )

    modified_dir = copy_with_changed_columns(
        sample_dir, tmp_path, toxic=1, lang="xx", source="other"
    )
    assert_rows_equal(toxicity_scores(spark, modified_dir), rows)
