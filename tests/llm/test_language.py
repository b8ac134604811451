import random

import numpy as np
import pyarrow as pa
import pytest

from repocensus.llm import byte_gru
from repocensus.llm.language import identify_languages, train_language_model
from tests.helpers import assert_same_rows
from tests.llm.corpora import documents, make_df

# Synthetic languages. The first two have identical letter frequencies and differ only in letter order.
SYLLABLES = {
    "up": ["abc", "bca", "cab"],
    "down": ["cba", "acb", "bac"],
    "far": ["жи", "ло", "名"],
}


def generate_text(language, seed, length):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(length)
    )


def make_labelled_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(language, doc_id, 60), language)
        for doc_id, language in enumerate([*SYLLABLES] * 30)
    ]
    rows += [
        (100, None, "mute"),
        (101, "123", "digits"),
        (102, "abc", None),
        (None, "xyz", "anonymous"),
        rows[0],
    ]
    return train_language_model(make_labelled_df(spark, rows), steps=80)


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ["down", "far", "up"]


def test_classifies_unseen_texts_by_byte_sequence(spark, model):
    expected = list(enumerate([*SYLLABLES] * 40, 1_000))
    result_df = identify_languages(
        documents(spark, [(n, generate_text(lang, n, 8)) for n, lang in expected]),
        model,
    )
    assert_same_rows(result_df.select("doc_id", "lang_pred"), expected)


def test_scores_long_text_without_truncation(spark, model):
    text = f"{generate_text('down', 1, 60_000)} {generate_text('up', 2, 140_000)}"
    [row] = identify_languages(documents(spark, [(1, text)]), model).collect()
    assert row.lang_pred == "up" and row.score == row.probabilities[
        "up"
    ] == pytest.approx(0.7, abs=0.03)
    assert row.byte_shares == pytest.approx(
        {"down": 0.3, "far": 0, "up": 0.7}, abs=0.02
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, " 12 … 😀"),
        (3, " 12 … 😀"),
        (4, "жило"),
        (None, "abc"),
    ]
    result_df = identify_languages(documents(spark, rows), model).selectExpr(
        "doc_id", "lang_pred", "score > 0"
    )
    assert_same_rows(
        result_df,
        [*((doc_id, "und", False) for doc_id in (1, 2, 3, 3)), (4, "far", True)],
    )


def test_ties_resolve_to_first_language(spark, model):
    zero_model = model._replace(
        network=byte_gru.Network(*map(np.zeros_like, model.network))
    )
    assert (
        identify_languages(documents(spark, [(1, "abc")]), zero_model).first().lang_pred
        == "down"
    )


def test_empty_input_and_single_language(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    for rows, expected in [([], ("und", 0.0)), ([(1, "abc", "up")], ("up", 1.0))]:
        result_df = identify_languages(
            documents(spark, [(1, "xyz")]),
            train_language_model(make_labelled_df(spark, rows)),
        )
        assert result_df.first()[1:3] == expected


def test_backpropagation_agrees_with_finite_differences():
    rng = np.random.default_rng(0)
    network = byte_gru.Network(
        *(weights.astype(float) for weights in byte_gru.init_network(3, 4, 5, rng))
    )
    symbols = rng.integers(6, size=(9, 4))
    labels = np.array([0, 1, 2, 1])
    symbols[6:, 0] = byte_gru.PADDING

    def compute_loss(**overrides):
        label_probs = byte_gru.predict_probabilities(
            network._replace(**overrides), symbols
        )[:, labels, np.arange(4)]
        return -np.log(label_probs[symbols != byte_gru.PADDING]).mean()

    for name, weights, gradient in zip(
        network._fields, network, byte_gru.compute_gradient(network, symbols, labels)
    ):
        step = 1e-6 * rng.normal(size=weights.shape)
        finite_diff = (
            compute_loss(**{name: weights + step})
            - compute_loss(**{name: weights - step})
        ) / 2
        assert (gradient * step).sum() == pytest.approx(
            finite_diff, rel=1e-5, abs=0
        ), name


def test_prediction_uses_bidirectional_context():
    network = byte_gru.init_network(2, 4, 5, np.random.default_rng(0))
    middle_probs = byte_gru.predict_probabilities(
        network, np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
    )[1, 0]
    assert len(set(middle_probs.tolist())) == 3
