"""Test language identification and mixture proportions on held-out texts."""

import random

import numpy as np
import pytest
from pytest import approx

from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    make_corpus,
    prose,
    generate_sentence,
)
from tests.support import to_tuples
from tillhouse.errors import JobError
from tillhouse.llm.language_id import (
    fit_languages,
    identify_languages,
    mixture_proportions,
)
from tillhouse.operators.frames import create_local_df


def fit_model_from_rows(spark, rows):
    return fit_languages(create_local_df(spark, rows, "text string, lang string"))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [(prose(rng, 40, language), language) for language in [*SYLLABLES] * 5]
    return fit_model_from_rows(
        spark, [*rows, (None, "north"), ("ignored", None), ("12 34", "numbers")]
    )


def test_detects_single_language_in_monolingual_text(spark, model):
    rng = random.Random(1)
    texts = [
        generate_sentence(rng, num_words, lang).upper()
        for num_words in (2, 80_000)
        for lang in SYLLABLES
    ]
    result_df = identify_languages(
        make_corpus(spark, texts).selectExpr("*", "'x' AS languages"), model
    )
    assert (
        collect_by_id(result_df, "languages")
        == [[{"lang": lang, "share": 1}] for lang in SYLLABLES] * 2
    )


def test_estimates_language_proportions_in_mixed_text(spark, model):
    rng = random.Random(2)
    text = generate_sentence(rng, 300, "east") + generate_sentence(rng, 700, "south")
    ((_, primary_lang, score, languages),) = to_tuples(
        identify_languages(make_corpus(spark, [text]), model)
    )
    assert (primary_lang, score) == ("south", approx(0.7, abs=0.03))
    assert [entry["lang"] for entry in languages] == ["south", "east"]


def test_text_without_letters_is_undetermined_and_ties_break_by_name(spark, model):
    result_df = identify_languages(
        make_corpus(spark, [None, "", "12 + 😀 ́", "漢", "漢"]), model
    )
    assert model.languages == sorted(SYLLABLES)
    assert [row[1] for row in sorted(to_tuples(result_df))] == ["und"] * 3 + [
        "east"
    ] * 2


def test_language_is_undetermined_without_training_labels(spark):
    result_df = identify_languages(
        make_corpus(spark, ["text"]), fit_model_from_rows(spark, [])
    )
    assert to_tuples(result_df) == [(0, "und", 0, [])]


def test_rejects_high_cardinality_language_column(spark):
    with pytest.raises(JobError, match="at most 256"):
        fit_model_from_rows(spark, [("a", str(i)) for i in range(257)])


def test_mixture_proportions_match_maximum_likelihood_grid_search():
    likelihoods = np.array([[0.7, 0.2, 0.1], [0.1, 0.3, 0.6]])
    counts = np.array([30.0, 30, 40])
    grid = np.linspace([0, 1], [1, 0], 10_001)
    expected = grid[(np.log(grid @ likelihoods) @ counts).argmax()]
    assert mixture_proportions(likelihoods, counts, tolerance=1e-9) == approx(
        expected, abs=1e-4
    )
