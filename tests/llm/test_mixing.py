"""Test that source mixing meets its target sizes in whole blocks and yields consistent views."""

import random
from collections import Counter

import numpy as np
import pytest
from pytest import approx

from tests.support import assert_same_rows, to_tuples
from tillhouse.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    distribute_draws,
    mix_sources,
    multinomial_counts,
    permute,
)
from tillhouse.operators.frames import create_local_df

SETTINGS = MixSettings(block_words=8, shard_blocks=4)
SOURCE_SIZES = {"Z": 3100, "a": 100, "b": 500, "é": 0, None: 2300}
# Of 6000 words, "a" would get 1500 but is capped at 300. After redistribution, "b" would get 2850
# but is capped at 1500.
TARGET_SIZES = {"Z": 1400, "a": 300, "b": 1500, "é": 0, None: 2800}


@pytest.fixture(scope="module")
def docs(spark):
    """A corpus in which each word encodes its document id and position."""
    rng = random.Random(0)
    rows = [(-1, None, "é"), (-2, " \n", "Z")]
    for source, remaining in SOURCE_SIZES.items():
        while size := min(remaining, rng.choice([1, 7, 8, 30, 400])):
            rows.append(
                (len(rows), " \t".join(f"{len(rows)}:{i}" for i in range(size)), source)
            )
            remaining -= size
    df = create_local_df(spark, rows, "doc_id long, text string, source string")
    return df.selectExpr("*", "length(text) AS n_chars", "'x' AS size", "'y' AS row")


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, assign_cyclic_weights(docs, (1, 2, 3)), SETTINGS)


def test_sources_meet_targets_and_documents_are_sampled_at_most_three_times(docs, mix):
    usage = to_tuples(mix.usage())
    sampled_by_source = Counter()
    for _, size, source_size, target, sampled_words, source in usage:
        assert (source_size, target) == (
            SOURCE_SIZES[source],
            approx(TARGET_SIZES[source]),
        )
        assert 0 <= sampled_words <= 3 * size
        sampled_by_source[source] += sampled_words
    assert sampled_by_source == TARGET_SIZES and len(usage) == docs.count()


def test_blocks_documents_and_usage_are_consistent(docs, mix):
    blocks = to_tuples(mix.blocks())
    mixed_df = mix.documents()
    word_counts = Counter(word for *_, block in blocks for word in block)
    assert mixed_df.dtypes == docs.dtypes
    rows = to_tuples(mixed_df)
    assert Counter(word for row in rows for word in row[1].split()) == word_counts
    assert all(row[3:] == (len(row[1]), "x", "y") for row in rows)
    sampled_by_doc = {row[0]: row[4] for row in to_tuples(mix.usage()) if row[4]}
    assert (
        Counter(int(word.partition(":")[0]) for word in word_counts.elements())
        == sampled_by_doc
    )

    # Only the last block in each epoch of a source is partial.
    assert Counter(min(len(block), 9) for *_, block in blocks).keys() <= {4, 8}
    assert sum(len(block) < 8 for *_, block in blocks) == 8
    assert len({block[:2] for block in blocks}) == len(blocks)
    assert (
        max(Counter(shard for shard, *_ in blocks).values())
        <= SETTINGS.shard_blocks + 1
    )


def test_mix_is_deterministic_after_repartitioning(docs, mix):
    repartitioned_mix = mix_sources(
        docs.repartition(3), assign_cyclic_weights(docs, (1, 2, 3)), SETTINGS
    )
    assert_same_rows(repartitioned_mix.blocks(), mix.blocks())


def test_duplicate_rows_are_separate_documents_and_unweighted_sources_are_excluded(
    large,
):
    rows = [
        (None, "a b", "x"),
        (1, "c d", "x"),
        (1, "c d", "x"),
        (2, "e f g h i j", "y"),
    ]
    docs = create_local_df(large, rows, "doc_id long, text string, source string")
    weights_df = create_local_df(
        large, [("x", 1), ("y", None), ("z", 5)], "source string, weight int"
    )
    assert_same_rows(mix_sources(docs, weights_df).documents(), rows[:3] * 2)


@pytest.mark.parametrize("tasks", [1, 2, 7, 12])
def test_source_draws_are_distributed_evenly_across_tasks(spark, tasks):
    quotas = [(key, draws) for key in range(-13, 13) for draws in (1, 2, 6, 7, 8, 100)]
    expected = []
    for key, draws in quotas:
        for task in range(tasks):
            start, stop = ((draws * n + key % tasks) // tasks for n in (task, task + 1))
            expected += [(key, stop - start, task, start)] * (stop > start)
    assignments_df = distribute_draws(
        create_local_df(spark, quotas, "source_key long, draws long"), tasks
    )
    assert_same_rows(assignments_df, expected)


def test_many_small_sources_are_not_cross_joined_with_tasks(spark):
    quotas_df = spark.range(100_000).selectExpr(
        "xxhash64(id) AS source_key", "2L AS draws"
    )
    totals_df = distribute_draws(quotas_df, tasks=10**7).selectExpr(
        "count(*) AS rows", "sum(draws) AS draws"
    )
    assert to_tuples(totals_df) == [(200_000, 200_000)]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_returns_seed_dependent_permutation(size):
    first, second = (
        permute(
            np.arange(size), np.full(size, size), np.full(size, seed, np.uint64)
        ).tolist()
        for seed in (1, 99)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or sorted(first) != first != second


def test_shard_counts_approximate_multinomial_without_exceeding_quotas():
    rng = np.random.default_rng(0)
    quotas = np.array([10_000, 30_000, 0])
    counts = np.array([multinomial_counts(rng, 100, quotas) for _ in range(2000)])
    assert counts.mean(axis=0) == approx([25, 75, 0], abs=0.5)
    assert counts[:, 0].var() == approx(100 * 0.25 * 0.75, rel=0.1)
    assert multinomial_counts(rng, 9, np.array([1, 8])).tolist() == [1, 8]
