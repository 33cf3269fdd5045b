"""Test the sharded n-gram models against in-memory reference models."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_corpus, prose
from tests.support import assert_same_rows
from tillhouse.llm.cross_entropy import NgramSettings, cross_entropy_difference
from tillhouse.operators.frames import create_local_df

RNG = random.Random(0)
TEXTS = [
    prose(RNG, 3, language) for language in ("north", "south") * 20
] + EDGE_CASE_TEXTS


def expected_rows(target_texts, is_in_target, order):
    entropies = brute_force.compute_cross_entropies(
        TEXTS, target_texts, is_in_target, order
    )
    return [
        (
            doc_id,
            len((text or "").split()),
            target_entropy,
            corpus_entropy,
            target_entropy - corpus_entropy,
        )
        for doc_id, (text, (target_entropy, corpus_entropy)) in enumerate(
            zip(TEXTS, entropies)
        )
    ]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_sharded_scores_match_reference(spark, order):
    settings = NgramSettings(order, block_bytes=1500, shard_tokens=300)
    docs = make_corpus(spark, TEXTS).selectExpr(
        "*", "'x' AS target", "'x' AS block", "'x' AS score"
    )
    target_ids_df = create_local_df(
        spark, zip([None, 3, *range(0, 100, 3)]), "doc_id long"
    )
    scored_df = cross_entropy_difference(docs, target_ids_df, settings)
    is_in_target = [doc_id % 3 == 0 for doc_id in range(len(TEXTS))]
    assert_same_rows(scored_df, expected_rows(TEXTS[::3], is_in_target, order))


@pytest.mark.parametrize("fan_out", [2, 4])
def test_scores_are_independent_of_block_to_shard_fan_out(spark, fan_out):
    settings = NgramSettings(block_bytes=500, shard_tokens=300, fan_out=fan_out)
    docs = make_corpus(spark, TEXTS)
    scored_df = cross_entropy_difference(
        docs, docs.select("doc_id").filter("doc_id % 3 = 0"), settings
    )
    is_in_target = [doc_id % 3 == 0 for doc_id in range(len(TEXTS))]
    assert_same_rows(scored_df, expected_rows(TEXTS[::3], is_in_target, order=2))


def test_documents_similar_to_external_target_score_lowest(spark):
    target_texts = [prose(random.Random(1), 400), None]
    scored_table = cross_entropy_difference(
        make_corpus(spark, TEXTS), make_corpus(spark, target_texts)
    ).toArrow()
    assert_same_rows(
        scored_table, expected_rows(target_texts, [False] * len(TEXTS), order=2)
    )
    scores = scored_table.sort_by("doc_id")["score"].to_pylist()[:40]
    assert max(scores[::2]) < min(scores[1::2])


def test_preserves_rows_with_null_ids_duplicate_ids_or_very_long_text(spark):
    ids = [None, 1, 1, 2]
    texts = ["a b", "a b", "a b", "a b " * 500_000]
    docs = create_local_df(spark, zip(ids, texts), "doc_id long, text string")
    entropies = brute_force.compute_cross_entropies(
        texts, texts[1:], [False, True, True, True], order=2
    )
    expected = [
        (doc_id, len(text.split()), *pair)
        for doc_id, text, pair in zip(ids, texts, entropies)
    ]
    assert_same_rows(
        cross_entropy_difference(docs, docs.select("doc_id")).drop("score"), expected
    )


def test_empty_target_treats_all_words_as_unknown(spark):
    scored_df = cross_entropy_difference(
        make_corpus(spark, ["a a", "b c"]), make_corpus(spark, [])
    )
    assert collect_by_id(scored_df, "target_entropy") == [1, 1]
