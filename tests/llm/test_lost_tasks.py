"""Test that operator results are unchanged when tasks fail after emitting rows and are retried."""

import random

import pytest
from pyspark import TaskContext

from tests.llm.corpus import junk, prose
from tests.support import assert_same_rows
from tillhouse.llm import language_id, mixing, pii, quality, secret_scan, simhash
from tillhouse.llm.cross_entropy import NgramSettings, cross_entropy_difference
from tillhouse.operators.frames import create_local_df
from tillhouse.sources.scratch import materialize


def keep_good(docs):
    return quality.filter_by_quality(docs, quality.fit_quality_model(docs, docs))


def score_against_good(docs):
    target_ids_df = docs.filter("quality = 1").select("doc_id")
    return cross_entropy_difference(
        docs, target_ids_df, NgramSettings(block_bytes=2000, fan_out=2)
    )


def mix(docs):
    weights_df = mixing.assign_cyclic_weights(docs, (1, 2, 3))
    return mixing.mix_sources(
        docs, weights_df, mixing.MixSettings(block_words=16)
    ).blocks()


def identify_languages(docs):
    return language_id.identify_languages(docs, language_id.fit_languages(docs)).drop(
        "languages"
    )


# Multi-pass operators that materialize intermediate results for use in later passes.
OPERATORS = [
    keep_good,
    score_against_good,
    mix,
    identify_languages,
    secret_scan.redact_secrets,
    pii.redact_personal_data,
    simhash.drop_near_duplicates,
]


@pytest.fixture(scope="module")
def docs(large):
    """A corpus in which each text appears twice. Email addresses and tokens are synthetic."""
    rng, rows = random.Random(0), []
    for i in range(30):
        language, is_good = rng.choice(["north", "south"]), i % 4 > 0
        text = prose(rng, 3, language) if is_good else junk(rng)
        text += f" me{i}@mail.invalid token=made-up-{i}"
        rows += [
            (len(rows) + copy_idx, text, language, "abc"[copy_idx], int(is_good))
            for copy_idx in (0, 1)
        ]
    schema = "doc_id long, text string, lang string, source string, quality int"
    return materialize(create_local_df(large, rows, schema).repartition(2))


@pytest.mark.parametrize("operator", OPERATORS)
def test_task_retries_do_not_change_results(docs, side_by_side, operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost by the test")

    @side_by_side
    def compare_results(operator):
        flaky_df = docs.mapInArrow(fail_first_attempt, docs.schema)
        expected = operator(docs).toArrow()
        assert len(expected) >= 30
        assert_same_rows(operator(flaky_df), expected)
