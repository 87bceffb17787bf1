"""Test the attention GRU's gradients and the toxicity model's predictions on unseen text."""

import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    create_corpus_df,
    make_edge_case_rows,
    check_and_drop_extra_columns,
    generate_words,
    generate_text,
)
from tests.support import assert_rows
from townsift.llm.attention_gru import ForwardPass, init_weights
from townsift.llm.queries import read_corpus_table, toxicity_scores
from townsift.llm.toxicity import (
    STRIDE,
    WINDOW,
    ToxicityModel,
    fit_toxicity,
    with_toxicity,
)
from townsift.llm.words import TokenizedTexts
from townsift.sources.tables import create_local_table

# Synthetic placeholders for insults.
INSULTS = ["grumphog", "grumphead", "grumphish", "grumphly"]


def generate_toxic_text(seed, insults=INSULTS):
    rng = random.Random(seed)
    words = generate_words(seed, 40)
    for _ in range(3):
        words.insert(rng.randrange(40), rng.choice(insults))
    return " ".join(words)


def reference_score(model, words):
    """Score a text with an unbatched reference network that processes each window word by word."""
    normalized = TokenizedTexts.normalized(pa.array(words))
    weights = model.weights
    inputs = model.inputs(normalized.vocabulary)[normalized.ids].astype(float)

    def sigmoid(x):
        return 1 / (1 + np.exp(-x))

    def iter_hidden_states(window, direction):
        state = np.zeros(weights["recurrent"].shape[2])
        for embedding in window:
            input_proj = np.split(
                weights["input"][direction] @ embedding
                + weights["bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(weights["recurrent"][direction] @ state, 3)
            update = sigmoid(input_proj[0] + hidden_proj[0])
            reset = sigmoid(input_proj[1] + hidden_proj[1])
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    def score_window(window):
        hidden_states = np.hstack(
            [
                list(iter_hidden_states(window, 0)),
                list(iter_hidden_states(window[::-1], 1))[::-1],
            ]
        )
        attention = np.exp(hidden_states @ weights["attention"])
        return sigmoid(
            attention / attention.sum() @ hidden_states @ weights["output"]
            + weights["offset"][0]
        )

    last_start = max(len(words) - WINDOW, 0)
    return max(
        score_window(inputs[start : start + WINDOW])
        for start in (*range(0, last_start, STRIDE), last_start)
    )


def create_labels_df(spark, rows):
    return create_local_table(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 4 == 0 else generate_text(n, 1 + n % 60))
        for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] * 2 + [
        (None, 1),
        (1, None),
        (9001, 1),
        (9003, 0),
        (777, 1),
    ]
    return fit_toxicity(
        create_corpus_df(spark, rows + make_edge_case_rows()),
        create_labels_df(spark, labels),
    )


def test_gradients_match_finite_differences_and_padding_is_ignored():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, value.shape)
        for name, value in init_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(6, 3, 3))
    mask = np.arange(6)[:, None] < [6, 2, 4]
    window_indices = np.array([0, 2])
    logit_grads = np.array([1.0, -2.0])
    forward_pass = ForwardPass(weights, inputs, mask, for_training=True)
    assert forward_pass.logits[2] == pytest.approx(
        ForwardPass(weights, inputs[:4, :, 2:], mask[:4, 2:]).logits[0]
    )

    input_grads = np.zeros_like(inputs)
    weight_grads, input_grads[:, :, window_indices] = forward_pass.gradients(
        window_indices, logit_grads
    )
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        perturbation = rng.normal(0, 1e-7, values.shape)
        values += perturbation
        finite_difference = (
            ForwardPass(weights, inputs, mask).logits - forward_pass.logits
        )[window_indices] @ logit_grads
        values -= perturbation
        assert finite_difference == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_generalizes_to_unseen_texts_spellings_and_passages_in_long_texts(model):
    long_text = generate_text("long", 5_000)
    toxic_texts = [
        generate_toxic_text("new"),
        generate_toxic_text("new", ["GRUMPHWAD!"]),
        f"{long_text} {generate_toxic_text(1)}",
        f"{generate_toxic_text(1)} {long_text}",
    ]
    assert model.score(pa.array(toxic_texts)).min() >= 0.7
    assert (
        model.score(
            pa.array([long_text, *(generate_text(f"clean {n}", n) for n in range(100))])
        ).max()
        < 0.3
    )


def test_scores_match_reference_across_all_windows(model):
    texts = [generate_words(n, n) for n in (1, 2, 255, 256, 257, 448, 449)]
    texts += [
        generate_words(n, n) + ["grumphog"] + generate_words(-n, 600 - n)
        for n in (0, 255, 400, 600)
    ]
    expected = [reference_score(model, words) for words in texts]
    assert model.score(pa.array(map(" ".join, texts))) == pytest.approx(
        expected, rel=1e-3
    )


def test_unseen_words_have_unique_embeddings(model):
    embeddings = model.inputs(pa.array(f"unseen{n}".encode() for n in range(50_000)))
    assert all(
        len(np.unique(half, axis=0)) == 50_000 for half in np.hsplit(embeddings, 2)
    )


def test_model_is_sensitive_to_word_order():
    def make_text(seed, negated):
        words = generate_words(seed, 30)
        for phrase in ["not grumphog"] if negated else ["grumphog", "not so"]:
            words.insert(random.Random(f"{seed}{phrase}").randrange(30), phrase)
        return " ".join(words)

    model = ToxicityModel.train(
        pa.array(make_text(n, n % 2) for n in range(600)), np.arange(600) % 2 == 0
    )
    assert (
        model.score(pa.array(make_text(f"new {n}", False) for n in range(50))).min()
        >= 0.7
    )
    assert (
        model.score(pa.array(make_text(f"new {n}", True) for n in range(50))).max()
        < 0.3
    )


def test_training_includes_last_window_of_long_text():
    texts = [
        f"{generate_text(n, 1_000)} {generate_toxic_text(n) if n % 2 else ''}"
        for n in range(40)
    ]
    model = ToxicityModel.train(pa.array(texts), np.arange(40) % 2 == 1, steps=60)
    assert (
        model.score(pa.array([generate_toxic_text("new"), generate_text("new", 1_000)]))
        >= 0.7
    ).tolist() == [True, False]


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = [
        *make_edge_case_rows(),
        (None, generate_toxic_text(5)),
        (8, generate_toxic_text(5)),
    ]
    scored = check_and_drop_extra_columns(
        with_toxicity(
            create_corpus_df(spark, rows).selectExpr("*", "'old' AS toxicity"), model
        )
    )
    assert_rows(scored.drop_columns("toxicity"), rows)
    scores = scored["toxicity"].to_pylist()
    assert scores == pytest.approx(
        model.score(scored["text"].combine_chunks()), abs=1e-5
    )
    assert scores.count(0) == 4 and sum(score >= 0.7 for score in scores) == 2
    assert_rows(with_toxicity(create_corpus_df(spark, []), model), [])


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_score_is_zero_when_training_data_lacks_a_class(spark, labels):
    model = fit_toxicity(
        create_corpus_df(spark, [(1, generate_toxic_text(1))]),
        create_labels_df(spark, labels),
    )
    assert model.score(pa.array([generate_toxic_text(1)])).tolist() == [0]


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        ToxicityModel, "train", lambda texts, toxic, steps: toxic.tolist()
    )
    docs_df = create_corpus_df(
        spark, [(n, f"{n:0{10 if n % 2 else 100}}") for n in range(100)] * 2
    )
    labels_df = create_labels_df(spark, [(n, n % 2) for n in range(100)])
    assert (
        sorted(fit_toxicity(docs_df, labels_df, sample_rows=20, sample_bytes=600))
        == [False] * 3 + [True] * 10
    )


def test_query_is_accurate_on_held_out_split(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = (
        toxicity_scores(spark, data_dir)
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert np.mean([row.predicted for row in rows if row.held_out and row.toxic]) >= 0.8
    assert (
        np.mean([row.predicted for row in rows if row.held_out and not row.toxic])
        <= 0.02
    )
