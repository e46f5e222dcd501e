"""Tests for the factorization machine: correctness, feature interactions and quality scoring."""

from collections import Counter
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest

from stockwright.llm.factorization import FactorizationMachine, SparseRows
from stockwright.llm.quality import train_quality_model, with_quality_score
from stockwright.llm.quality_features import extract_text_features
from stockwright.llm.queries import quality_scores
from tests.llm.samples import (
    assert_columns_preserved,
    copy_with_changed_columns,
    create_documents_df,
    get_executed_plan,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, create_df

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture
def machine_and_rows():
    rng = np.random.default_rng(0)
    sizes = [1, 7, 2, 12]
    features = np.concatenate([rng.permutation(15)[:size] for size in sizes])
    rows = SparseRows(np.cumsum([0, *sizes]), features, rng.normal(size=len(features)))
    return FactorizationMachine(rng.normal(0, 0.4, (4, 15))), rows


def test_sum_of_squares_formula_matches_pairwise_sum(machine_and_rows):
    model, rows = machine_and_rows
    weights = model.parameters[0]
    vectors = model.parameters[1:].T
    for row_index, probability in enumerate(model.probabilities(rows)):
        entries = list(zip(*rows.take(np.array([row_index]))[1:]))
        log_odds = sum(weights[i] * x for i, x in entries)
        log_odds += sum(
            vectors[i] @ vectors[j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        )
        assert probability == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_gradient_matches_finite_differences(machine_and_rows):
    (model, rows), labels = machine_and_rows, np.array([1, 0, 0, 1])

    def compute_loss(parameters):
        predicted = FactorizationMachine(parameters).probabilities(rows)
        return -np.log(np.where(labels, predicted, 1 - predicted)).sum()

    active_features, gradient = model.gradient(rows, labels)
    for (row, column), derivative in np.ndenumerate(gradient):
        step = np.zeros_like(model.parameters)
        step[row, active_features[column]] = 1e-6
        difference = compute_loss(model.parameters + step) - compute_loss(
            model.parameters - step
        )
        assert derivative == pytest.approx(difference / 2e-6, abs=1e-5)


def test_text_statistics_match_hand_computed_values():
    features = extract_text_features([b"x y z", b"Go go go go!\nno 4 #", b""])
    byte_stats = np.array([1, 1, 0, 1, 1, 5, 1, 0]) / 19
    line_stats = [0, 1, 1 / 2]
    word_stats = [1, 0, 3 / 6, 12 / 36, 1 / 6]
    expected = [
        *np.sqrt([*byte_stats, *line_stats, *word_stats]),
        *np.log1p([6, 11 / 6, 3]),
    ]
    assert (
        features.statistics[1] == pytest.approx(expected)
        and not features.statistics[2].any()
    )
    assert sorted(features.words.take(np.array([1])).values ** 2 * 6) == pytest.approx(
        [1, 1, 4]
    )


def generate_low_quality_text(num_words, seed):
    """Generate deliberately corrupted text: all caps, symbol-heavy, or one repeated word."""
    tokens = words(num_words, seed)
    return [
        "!! ".join(tokens).upper(),
        "$$$ ".join(tokens),
        f"{tokens[0]} " * num_words,
    ][seed % 3]


def test_learns_interaction_between_words_and_metadata(spark):
    rows = [
        (n, f"{['red', 'blue'][n % 2]} " * 5 + generate_text(8, n), "ab"[n // 2 % 2])
        for n in range(500)
    ]
    labels = {n: int(n % 4 in (0, 3)) for n in range(500)}
    docs_df = create_df(spark, "doc_id bigint, text string, site string", rows)
    train_labels_df = create_df(spark, LABELS_SCHEMA, list(labels.items())[:400])

    def compute_accuracy(**options):
        scored_df = with_quality_score(
            docs_df.filter("doc_id >= 400"),
            train_quality_model(docs_df, train_labels_df, **options),
        )
        return np.mean(
            [row.predicted == labels[row.doc_id] for row in scored_df.collect()]
        )

    assert compute_accuracy(metadata=["site"]) == 1
    assert compute_accuracy(metadata=[]) < 0.7


def test_edge_case_rows(spark):
    rows = [
        (
            n,
            (
                generate_low_quality_text(20 + n, n)
                if n % 4 == 0
                else generate_text(20 + n, n)
            ),
            1.0 * n,
        )
        for n in range(200)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (300, 1),
    ]
    schema = "doc_id bigint, text string, label double"
    train_df = with_conflicting_columns(
        create_df(spark, schema, [*rows, *rows[:9], (300, None, None)])
    )
    model = train_quality_model(
        train_df, create_df(spark, LABELS_SCHEMA, labels), ["label", "a.b"]
    )

    clean_text = generate_text(90, "unseen")
    cases = [
        (1, clean_text, 5.0),
        (1, clean_text, 5.0),
        (None, clean_text, None),
        (2, clean_text, float("nan")),
    ]
    cases += [
        (3, clean_text, float("-inf")),
        (4, generate_low_quality_text(100_000, 1), 5.0),
        (5, None, 0.0),
        (6, "", 0.0),
    ]
    docs_df = with_conflicting_columns(create_df(spark, schema, cases)).selectExpr(
        "*", "'old' AS score"
    )
    result_df = with_quality_score(docs_df, model)
    actual = result_df.collect()
    scores = [row.score for row in actual]
    assert [row.predicted for row in actual[:6]] == [1, 1, 1, 1, 1, 0]
    assert scores[0] == scores[1] and len(set(scores[2:5])) == 1
    assert 0 <= scores[6] == scores[7] <= 1
    assert "Exchange" not in get_executed_plan(result_df)
    assert_columns_preserved(actual)
    assert with_quality_score(docs_df.limit(0), model).collect() == []


def test_score_defaults_to_one_half_without_labels(spark):
    model = train_quality_model(
        create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert with_quality_score(
        create_documents_df(spark, [(1, "a")]), model
    ).collect() == [(1, "a", 0.5, 0)]


def test_held_out_accuracy_has_no_leakage_from_labels_or_other_columns(
    spark, sample_dir, tmp_path
):
    labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = quality_scores(spark, sample_dir).collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows)
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion[0, 1] <= 0.1 * confusion[0, 0]
        and confusion[1, 0] <= 0.03 * confusion[1, 1]
    )

    modified_dir = copy_with_changed_columns(
        sample_dir, tmp_path, quality=0, lang="xx", source="other"
    )
    assert_rows_equal(quality_scores(spark, modified_dir), rows)
