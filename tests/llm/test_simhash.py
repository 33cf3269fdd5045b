"""Tests comparing SimHash fingerprints and near-duplicate groups with brute-force results."""

import random
from itertools import combinations

import pytest

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_corpus, prose
from tests.support import assert_same_rows, to_tuples
from tillhouse.llm.simhash import (
    SimHashSettings,
    build_covering_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
    simhash,
)
from tillhouse.llm.texts import CHUNK_BYTES
from tillhouse.operators.frames import create_local_df


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("fixed", [0, 2**58 - 1])
def test_masks_cover_all_bit_flips_within_radius(radius, fixed):
    masks = build_covering_masks(radius, fixed)
    assert all(mask & fixed == fixed != mask for mask in masks)
    for bits in combinations(
        [1 << bit for bit in range(fixed.bit_length(), 64)], radius
    ):
        assert any(mask & sum(bits) == 0 for mask in masks)


def test_splitting_oversized_buckets_preserves_connectivity(either_size):
    rng = random.Random(0)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(40), 4)) for _ in range(500)
    }
    df = create_local_df(either_size, zip(fingerprints), "fingerprint long")
    groups = {fp: {fp} for fp in fingerprints}
    for src, dst in to_tuples(
        build_fingerprint_edges(df, SimHashSettings(bucket_size=8))
    ):
        merged = groups[src] | groups[dst]
        groups |= dict.fromkeys(merged, merged)
    expected = brute_force.find_connected_groups(fingerprints, radius=2)
    assert set(map(frozenset, groups.values())) == set(map(frozenset, expected))
    assert 1 < len(expected) < len(fingerprints)


def test_near_duplicate_groups_are_transitive(spark):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "SAME\ttext ", "É b", "é b", "a b c d", prose(rng, 400)]
    for _ in range(4):
        words = prose(rng, 30).split()
        texts += [" ".join(words[start:]) for start in rng.sample(range(12), 12)]
    fingerprints = [brute_force.simhash(text) for text in texts]
    groups = brute_force.find_connected_groups(fingerprints, radius=2)
    group_ids = {
        fp: min(map(fingerprints.index, group)) for group in groups for fp in group
    }
    assert any(
        (a ^ b).bit_count() > 2 for group in groups for a, b in combinations(group, 2)
    )

    docs = make_corpus(spark, texts).selectExpr(
        "*", "'x' AS fingerprint", "'x' AS component_id"
    )
    actual = [
        (doc_id, fp % 2**64, group)
        for doc_id, fp, group in to_tuples(find_near_duplicate_groups(docs))
    ]
    assert sorted(actual) == [
        (doc_id, fp, group_ids[fp]) for doc_id, fp in enumerate(fingerprints)
    ]


def test_shingles_span_chunk_boundaries(spark):
    gap = " " * (CHUNK_BYTES + 1)
    word = "É" * CHUNK_BYTES
    texts = [gap.join("AbCdEf"[:count]) + gap for count in range(7)]
    texts += [word, f"a {word} b\n{word}\tc d", prose(random.Random(2), 8000)]
    fingerprints_df = make_corpus(spark, texts).select("doc_id", simhash().alias("own"))
    assert [fp % 2**64 for fp in collect_by_id(fingerprints_df, "own")] == list(
        map(brute_force.simhash, texts)
    )


def test_deduplication_keeps_one_row_per_group(large):
    expected = [
        (1, "a b c", "x"),
        (1, "other words", "x"),
        (None, "no id", "x"),
        (4, None, "x"),
    ]
    duplicates = [
        (2, "A  b c", "y"),
        (None, "a b c", "y"),
        (5, "", "y"),
        *expected * 300,
    ]
    docs = create_local_df(
        large, duplicates + expected, "doc_id long, text string, winner string"
    )
    assert_same_rows(drop_near_duplicates(docs), expected)
