"""Test prefix hash operations against direct string comparison."""

import random
from os.path import commonprefix

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    generate_random_texts,
)
from tests.support import to_tuples
from tillhouse.llm import fingerprints
from tillhouse.operators.frames import create_local_df

TEXTS = EDGE_CASE_TEXTS + generate_random_texts(["a", "ab", "😀"], 60, longest=5)


def test_prefix_hashes_match_polynomials_and_digest_uses_final_hashes(spark):
    def compute_prefix_hashes(text):
        return [
            [
                sum((ord(c) + 1) * base**i for i, c in enumerate(text[:end])) % modulus
                for end in range(len(text) + 1)
            ]
            for base, modulus in zip(fingerprints.BASES, fingerprints.MODULI)
        ]

    docs = make_corpus(spark, TEXTS).selectExpr(
        "*", "'x' AS fingerprint", "'x' AS n_chars"
    )
    expected = [compute_prefix_hashes(text or "") for text in TEXTS]
    assert (
        collect_by_id(docs.withColumn("all", fingerprints.prefix_hashes()), "all")
        == expected
    )
    digests = collect_by_id(fingerprints.fingerprint_documents(docs), "fingerprint")
    digest_fields = (
        [len(rows[0]) - 1, *(row[-1] for row in rows)] for rows in expected
    )
    assert digests == [
        "".join(f"{field:08x}" for field in fields) for fields in digest_fields
    ]
    assert len(set(digests)) == len({text or "" for text in TEXTS})


def test_longest_common_extension_and_span_equality_at_arbitrary_offsets(spark):
    rng = random.Random(0)
    offsets = [None, -1, 0, 0, 1, 1, 2, 3, 5, 99]
    rows = [(*rng.choices(TEXTS, k=2), *rng.choices(offsets, k=3)) for _ in range(3000)]
    result_df = create_local_df(
        spark, rows, "a string, b string, i int, j int, n int"
    ).select(
        "*",
        fingerprints.longest_common_extension("a", "i", "b", "j"),
        fingerprints.spans_equal("a", "i", "b", "j", "n"),
    )
    for a, b, i, j, n, extension, is_equal in to_tuples(result_df):
        a, b = a or "", b or ""
        in_bounds = i in range(len(a) + 1) and j in range(len(b) + 1)
        assert extension == (len(commonprefix([a[i:], b[j:]])) if in_bounds else 0)
        assert is_equal == (in_bounds and n in range(extension + 1))


def test_similarity_is_fraction_covered_by_common_prefix_and_suffix(spark):
    long_text = "ab" * 500_000
    cases = {
        (None, ""): (0, 0, 1),
        ("", "a"): (0, 0, 0),
        ("aa", "aaaa"): (2, 0, 0.5),
        ("😀bcde", "😀bXde"): (2, 2, 0.8),
        (long_text, long_text): (len(long_text), 0, 1),
        (long_text, long_text[:777_777] + "!" + long_text[777_778:]): (
            777_777,
            222_222,
            0.999999,
        ),
    }
    pairs_df = create_local_df(spark, cases, "a string, b string")
    result_df = pairs_df.select(
        fingerprints.compare_fingerprints("a", "b").alias("result")
    ).select("result.*")
    for (left, right, *metrics), expected in zip(
        to_tuples(result_df), cases.values(), strict=True
    ):
        assert tuple(metrics) == expected and (left == right) == (expected[2] == 1)
