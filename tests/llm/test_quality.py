"""Test the line-level CRF against enumeration, and the quality classifier on held-out documents."""

import random
from itertools import accumulate, pairwise, product

import numpy as np
import pytest
from pytest import approx

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_corpus, junk, prose
from tests.support import to_tuples
from tillhouse.llm.crf import LinearChainCRF, SequenceBatch
from tillhouse.llm.quality import classify_quality, fit_quality_model, label_lines
from tillhouse.operators.frames import create_local_df

LABELS_SCHEMA = "doc_id long, quality int"


def test_marginals_loss_and_gradient_match_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    batch = SequenceBatch(rng.normal(size=(6, 2)), np.array([0, 4, 4, 5, 6]))
    parameters = rng.normal(size=7)
    labels = np.array([1.0, 0, 0, 1, 1, 0])
    labellings = np.array(list(product([0, 1], repeat=6)))

    def compute_probs(parameters):
        unary_scores, prev_scores, next_scores = (
            batch.features @ parameters[:6].reshape(2, 3)
        ).T
        scores = labellings @ unary_scores
        for left, right in pairwise(range(4)):
            scores += (
                labellings[:, right] * prev_scores[left]
                + labellings[:, left] * next_scores[right]
            )
            scores += parameters[6] * (labellings[:, left] == labellings[:, right])
        return np.exp(scores) / np.exp(scores).sum()

    def compute_loss(parameters):
        return -np.log(
            compute_probs(parameters)[(labellings == labels).all(axis=1)].item()
        )

    crf = LinearChainCRF(parameters[:6].reshape(2, 3), parameters[6])
    steps = np.eye(7) / 1e6
    numerical_grad = [
        (compute_loss(parameters + step) - compute_loss(parameters - step)) / 2e-6
        for step in steps
    ]
    assert crf.marginals(batch) == approx(compute_probs(parameters) @ labellings)
    assert crf.loss(batch, labels) == (
        approx(compute_loss(parameters)),
        approx(numerical_grad, abs=1e-6),
    )


@pytest.mark.parametrize(
    ("strength", "agreement"), [(0.1, 6.0), (1.0, -2.0), (500.0, 3.0)]
)
def test_long_chain_marginals_match_sequential_forward_backward(strength, agreement):
    offsets = np.cumsum([0, 0, 1, 2, 3, 64, 65, 0, 5000])
    unary_scores = np.random.default_rng(0).normal(size=offsets[-1]) * strength

    def forward(seq):
        def step(log_odds, score):
            return (
                score
                + np.logaddexp(log_odds + agreement, 0)
                - np.logaddexp(log_odds, agreement)
            )

        return np.array(list(accumulate(seq, step)))

    sequences = np.split(unary_scores, offsets[1:-1])
    log_odds = np.concatenate(
        [forward(seq) + forward(seq[::-1])[::-1] - seq for seq in sequences]
    )
    crf = LinearChainCRF(np.array([[1.0, 0, 0]]), agreement)
    marginals = crf.marginals(SequenceBatch(unary_scores[:, None], offsets))
    assert marginals == approx(np.exp(-np.logaddexp(0, -log_odds)), abs=1e-9)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        (prose if n % 4 else junk)(rng, rng.choice([1, 3, 6, 40])) for n in range(120)
    ]
    labels = [(n, min(n % 4, 1)) for n in range(200)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (0, 1),
    ]
    docs = make_corpus(spark, texts + EDGE_CASE_TEXTS[:3])
    return fit_quality_model(
        docs, create_local_df(spark, labels, LABELS_SCHEMA), sample_size=100
    )


def test_classifies_held_out_documents(spark, model):
    rng = random.Random(1)
    texts = [
        generate(rng, num_lines)
        for num_lines in (1, 2, 5, 3000)
        for generate in (prose, junk)
    ]
    assert (
        collect_by_id(classify_quality(make_corpus(spark, texts), model), "predicted")
        == [1, 0] * 4
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    rng = random.Random(2)
    text = "\n\n".join([prose(rng, 5), junk(rng, 5), prose(rng, 5)])
    docs = make_corpus(spark, [text])
    lengths = [len(line) for line in text.split("\n") if line]
    _, line_numbers, probs, is_good = zip(*sorted(to_tuples(label_lines(docs, model))))
    assert set(range(1, 18)) - set(line_numbers) == {6, 12}
    assert is_good == (True,) * 5 + (False,) * 5 + (True,) * 5
    expected = np.average(probs, weights=lengths)
    assert collect_by_id(classify_quality(docs, model), "score") == [approx(expected)]


def test_blank_texts_score_zero_and_duplicates_score_equally(spark, model):
    docs = make_corpus(spark, EDGE_CASE_TEXTS).selectExpr(
        "*", "'x' AS score", "'x' AS predicted"
    )
    scores = collect_by_id(classify_quality(docs, model), "score")
    assert scores[:3] == [0, 0, 0] and scores[-1] == scores[-2]
    assert all(0 <= score <= 1 for score in scores)


def test_score_is_one_half_without_training_labels(spark):
    model = fit_quality_model(
        make_corpus(spark, []), create_local_df(spark, [], LABELS_SCHEMA)
    )
    assert collect_by_id(
        classify_quality(make_corpus(spark, ["a\nb"]), model), "score"
    ) == [0.5]
