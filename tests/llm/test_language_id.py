"""Tests for the GRU's gradients and for language identification on unseen texts."""

import numpy as np
import pytest

from stockwright.llm import gru
from stockwright.llm.language_id import train_language_model, with_language
from stockwright.llm.queries import predicted_languages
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

LABELLED_TEXT_SCHEMA = "text string, lang string"

# Two synthetic languages that share an alphabet, so only character order distinguishes them.
SYLLABLES_BY_LANGUAGE = {"up": ["abç", "def", "ghi"], "down": ["çba", "fed", "ihg"]}
TRAINING_ROWS = [
    (generate_text(40, n, syllables), lang)
    for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
    for n in range(20)
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*TRAINING_ROWS, ("abc", None), (None, "none"), ("12 34", "digits")]
    return train_language_model(
        create_df(spark, LABELLED_TEXT_SCHEMA, rows), max_windows=1000, steps=40
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: array.astype(float) for name, array in gru.init_weights(3, 2, rng).items()
    }
    windows = gru.split_into_windows([b"abcab" * 19, b"ca"])[0]
    classes = np.array([1, 0])

    def compute_loss(name, perturbation):
        probabilities = gru.position_probabilities(
            weights | {name: weights[name] + perturbation}, windows
        )
        return -np.log(
            probabilities[:, classes, [0, 1]][windows.T != gru.PADDING]
        ).mean()

    for name, gradient in gru.compute_gradients(weights, windows, classes).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_delta = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_position_probabilities_use_bidirectional_context(model):
    text = generate_text(6, 1, SYLLABLES_BY_LANGUAGE["up"]).encode()
    windows, _ = gru.split_into_windows(
        [text, b"x" + text[1:], text[:2] + b"x" + text[3:]]
    )
    probabilities = gru.position_probabilities(model.weights, windows)
    assert probabilities[:, :, 0].sum(axis=1) == pytest.approx(
        1.0 * (np.arange(gru.WINDOW_BYTES) < len(text))
    )
    assert len(set(probabilities[1, 0].tolist())) == 3


def test_classifies_full_texts_and_edge_case_rows(spark, model):
    up_text, down_text = (
        generate_text(30, "new", syllables)
        for syllables in SYLLABLES_BY_LANGUAGE.values()
    )
    rows = [
        (1, up_text),
        (1, up_text),
        (None, down_text),
        (2, f"{up_text} " * 300 + f"{down_text} " * 900),
        (3, None),
        (4, ""),
        (5, "1 + ²"),
    ]
    result_df = with_language(
        with_conflicting_columns(create_documents_df(spark, rows)), model
    )
    result_rows = result_df.collect()
    assert [row.lang_pred for row in result_rows] == [
        "up",
        "up",
        "down",
        "down",
        "und",
        "und",
        "und",
    ]
    assert [row.score for row in result_rows] == pytest.approx(
        [1, 1, 1, 0.75, 0, 0, 0], abs=0.05
    )
    assert result_rows[3].lang_shares == pytest.approx(
        {"down": 0.75, "up": 0.25}, abs=0.05
    )
    assert "Exchange" not in get_executed_plan(result_df)
    assert_columns_preserved(result_rows)


def test_training_does_not_depend_on_row_order(spark):
    first, second = (
        train_language_model(
            create_df(spark, LABELLED_TEXT_SCHEMA, rows), max_windows=25, steps=2
        ).weights
        for rows in (TRAINING_ROWS, TRAINING_ROWS[::-1])
    )
    assert all((first[name] == second[name]).all() for name in first)


def test_empty_tables(spark, model):
    assert with_language(create_documents_df(spark, []), model).collect() == []
    untrained_model = train_language_model(create_df(spark, LABELLED_TEXT_SCHEMA, []))
    assert (
        with_language(create_documents_df(spark, [(1, "word")]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )


def reference_gru_states(weights, direction, window):
    embeddings = weights["embedding"].reshape(3, 2, 257, -1)[:, direction].astype(float)
    state = np.zeros(embeddings.shape[-1])
    for byte in window:
        recurrent_terms = [
            state @ matrix for matrix in weights["recurrent"][:, direction]
        ]
        reset, update = (
            1 / (1 + np.exp(-2 * (embeddings[gate, byte] + recurrent_terms[gate])))
            for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            embeddings[2, byte] + reset * recurrent_terms[2]
        )
        yield state


def test_language_shares_match_reference_gru(spark, model):
    texts = [
        "a",
        generate_text(60, 1, SYLLABLES_BY_LANGUAGE["up"])
        + generate_text(9, 2, SYLLABLES_BY_LANGUAGE["down"]),
        "ç" * 48,
    ]
    forward_weights, backward_weights = model.weights["output"]
    for row in with_language(
        create_documents_df(spark, enumerate(texts)), model
    ).collect():
        text_bytes, probabilities = row.text.encode(), []
        for start in range(0, len(text_bytes), gru.WINDOW_BYTES):
            window = text_bytes[start : start + gru.WINDOW_BYTES]
            backward_states = list(reference_gru_states(model.weights, 1, window[::-1]))
            for forward_state, backward_state in zip(
                reference_gru_states(model.weights, 0, window), backward_states[::-1]
            ):
                exp_logits = np.exp(
                    forward_state @ forward_weights
                    + backward_state @ backward_weights
                    + model.weights["bias"]
                )
                probabilities.append(exp_logits / exp_logits.sum())
        expected = dict(zip(model.languages, np.mean(probabilities, axis=0)))
        assert row.lang_shares == pytest.approx(expected, abs=1e-4)


def test_held_out_accuracy_is_high_without_label_leakage(spark, sample_dir, tmp_path):
    languages = dict(read_stored_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = predicted_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(languages) and np.mean(is_correct) >= 0.97

    relabelled_dir = copy_with_changed_columns(
        sample_dir, tmp_path, lang="xx", source="other"
    )
    assert_rows_equal(predicted_languages(spark, relabelled_dir), rows)
