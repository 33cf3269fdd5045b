"""Tests comparing the indexed secret scan with a full scan. All credentials here are fake."""

import re

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_random_texts,
    collect_spans_by_id,
)
from tests.support import assert_same_rows, to_tuples, values
from tillhouse.llm.secret_scan import BASE_RULES, RULES, find_secrets, redact_secrets
from tillhouse.llm.spans import SpanRule
from tillhouse.llm.trigram_index import (
    MATCH_ALL,
    build_index,
    doc_key,
    search,
    build_trigram_query,
)
from tillhouse.operators.frames import create_local_df

TEXT_FRAGMENTS = [
    "Token",
    "API_key",
    "apikey",
    "passwd",
    "ſecret",
    "=",
    ": ",
    '"',
    " ",
    "😀",
    "\n",
    "AKIA",
]
TEXT_FRAGMENTS += ["ABCD2345", "0123456789ab", "x"]


def matches_query(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(part, text) for part in query.parts
    )


@pytest.mark.parametrize(
    "pattern",
    [
        "abc",
        "(?i)Ab[cd]a",
        "ab?cda",
        "(abc|d+cab)a*",
        "a{2,}bc",
        "(ab){4}c",
        r"\babc.(?=a)a[^b]",
    ],
)
def test_trigram_query_is_selective_with_no_false_negatives(pattern):
    query = build_trigram_query(pattern)
    texts = generate_random_texts([*"abcdA ", "ab", "abab"], 5000, longest=8)
    matching = [text for text in texts if re.search(pattern, text)]
    assert matching and all(matches_query(query, text) for text in matching)
    assert (
        sum(matches_query(query, text) for text in texts) < len(texts) / 2
        or query == MATCH_ALL
    )


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{24,}", "abc|d", "(abc)*x", "éèê", r"\p{L}abc", "(?iu)ask", "[a[b]]cd"],
)
def test_pattern_without_required_trigram_falls_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_all_rules_except_hex_use_the_index():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_full_index_supports_new_rules(spark):
    texts = ["an ABC", "bcd", "abc bcd", "abcd", "xyz", None]
    docs = make_corpus(spark, texts)
    index = build_index(docs)
    hits_df = search(index, {"q": build_trigram_query("abcd|xyz")})
    candidates_df = docs.join(hits_df, doc_key() == hits_df["doc_key"]).select("doc_id")
    assert sorted(to_tuples(candidates_df)) == [(2,), (3,), (4,)]
    spans = collect_spans_by_id(
        find_secrets(docs, [SpanRule("word", "abcd|xyz")], index)
    )
    assert spans == [[], [], [], [(0, 4, "word")], [(0, 3, "word")], []]


@pytest.mark.parametrize("rows", [1000, 100_000])
def test_posting_lists_are_bounded_for_hot_trigram(spark, rows):
    docs = spark.range(rows).selectExpr("id AS doc_id", "'abc' AS text")
    lengths = [
        len(postings)
        for postings in values(build_index(docs, segment_size=100), "postings")
    ]
    assert sum(lengths) == rows and max(lengths) < 200


def test_spans_match_full_scan_without_python_udfs(large):
    secret_heavy_text = "😀token=abcdef " * 20_000 + "f" * 300_000
    texts = [
        *generate_random_texts(TEXT_FRAGMENTS, 1500),
        *EDGE_CASE_TEXTS,
        "token: token: abcdefg",
        secret_heavy_text,
    ]
    spans_df = find_secrets(make_corpus(large, texts), BASE_RULES)
    assert collect_spans_by_id(spans_df) == [
        brute_force.secrets(text) for text in texts
    ]
    assert not re.search(
        "Python|Arrow", spans_df._jdf.queryExecution().executedPlan().toString()
    )


def test_redaction_preserves_all_rows_and_columns(spark):
    cases = {
        "use ghp_" + "Z" * 36 + " now": "use <GITHUB> now",
        "postgres://me:made-up@db.invalid": "postgres<URL_PASSWORD>db.invalid",
        "é token = " + "0" * 30 + "; xoxb-made-up-token": "é <ASSIGN>; <SLACK>",
        "clean": "clean",
        None: None,
    }
    rows = [(doc_id, text, "x", "y") for text in cases for doc_id in (None, 1, 1)]
    docs = create_local_df(
        spark, rows, "doc_id long, text string, spans string, doc_key string"
    )
    assert_same_rows(
        redact_secrets(docs),
        [(doc_id, cases[text], *rest) for doc_id, text, *rest in rows],
    )
