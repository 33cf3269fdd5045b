"""Test PII seed detection against a regex reference, and bootstrapping. All PII is synthetic."""

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    generate_random_texts,
    collect_spans_by_id,
)
from tests.support import assert_same_rows
from tillhouse.llm.pii import find_personal_data, redact_personal_data
from tillhouse.operators.frames import create_local_df

CARD_NUMBER = "4111111111111111"
TEXT_FRAGMENTS = [
    *"@.+- (😀é\n",
    "ann",
    "a@b.example",
    "255",
    "256",
    "0",
    "1.2.",
    "555 0100",
    CARD_NUMBER,
]


def test_base_spans_match_reference_and_are_kept_in_final_spans(spark):
    texts = [
        *generate_random_texts(TEXT_FRAGMENTS, 1500, longest=9),
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "0000000000001.2.3.4",
    ]
    result_df = find_personal_data(
        make_corpus(spark, texts).selectExpr("*", "'x' AS spans", "1 AS row")
    )
    base_spans = collect_spans_by_id(result_df, "base_spans")
    assert base_spans == [brute_force.personal_data(text) for text in texts]
    assert {kind for spans in base_spans for *_, kind in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert all(
        set(base) <= set(final)
        for base, final in zip(base_spans, collect_spans_by_id(result_df))
    )


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(either_size):
    cases = {
        f"Ring me on +1 202 555 01{n:02}.": "Ring me on <PHONE>." for n in range(100)
    }
    cases |= {
        f"Ring me on +1 303 555 01{n:02}.": "Ring me on <PHONE>." for n in range(100)
    }
    # "pager" never precedes a seed, so it is learned from numbers that the first pattern discovers.
    cases |= {f"Ring me on 555-01{n:02}.": "Ring me on <PHONE>." for n in range(20)}
    cases |= {f"Pager 555-01{n:02}": "Pager <PHONE>" for n in [*range(20), 77]}
    cases["It was 555-0177, I think"] = "It was <PHONE>, I think"
    for clean_text in [
        "Ring me on Monday.",
        "Ring me on 3 May.",
        "Order 555-0188",
        "Version 2.0.",
    ]:
        cases[clean_text] = clean_text
    assert collect_by_id(
        redact_personal_data(make_corpus(either_size, cases)), "text"
    ) == list(cases.values())


def test_no_pattern_is_learned_from_duplicate_seeds_or_mixed_pii_types(spark):
    texts = [f"card {CARD_NUMBER}"] * 50 + [
        f"the 192.0.2.{n} the a{n}@b.example" for n in range(50)
    ]
    result_df = find_personal_data(
        make_corpus(spark, [*texts, "card 123456", "the 123456"])
    )
    assert collect_spans_by_id(result_df)[-2:] == [[], []]


def test_redaction_preserves_rows_and_columns_and_handles_long_repetitive_text(spark):
    repetitive_text = " ; ".join(
        fragment * 100_000 for fragment in ["1", "a", "1 ", "a.", "a--", "+1"]
    )
    cases = {
        f"192.0.2.1 {CARD_NUMBER} {CARD_NUMBER}": "<IP> <CARD> <CARD>",
        "😀 to zoë.b@mail.example!": "😀 to <EMAIL>!",
        "192.0.2.1@mail.example": "<EMAIL>",
        "é 192.0.2.1, " * 10_000: "é <IP>, " * 10_000,
        f"{repetitive_text} ; {CARD_NUMBER}": f"{repetitive_text} ; <CARD>",
        "": "",
    }
    rows = [(7, text, 0, "x") for text in cases] + [
        (None, CARD_NUMBER, 0, "x"),
        (1, None, 0, "x"),
    ] * 2
    docs = create_local_df(
        spark, rows, "doc_id long, text string, n_chars long, text_hash string"
    )
    expected = [(7, text, len(text), "x") for text in cases.values()]
    expected += [(None, "<CARD>", 6, "x"), (1, None, 0, "x")] * 2
    assert_same_rows(redact_personal_data(docs), expected)
