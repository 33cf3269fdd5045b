"""Test that the streaming tokenizer matches the tokenizers library for any input chunking."""

import os
import random
from itertools import batched, product

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, make_corpus, generate_random_texts
from tests.support import to_tuples, values
from tillhouse.llm import bpe
from tillhouse.llm.pieces import split_pieces
from tillhouse.llm.queries import TOKENIZER_FILE, load_default_merges
from tillhouse.operators.frames import create_local_df

TEXT_FRAGMENTS = [
    *" \n\t'sl1!é漢😀 \x1c\x85",
    "  ",
    "'re",
    "the",
    "ing",
    "<|endoftext|>",
    "<|endof",
]
TEXTS = generate_random_texts(TEXT_FRAGMENTS, 600) + [
    fragment * 700 + "x" for fragment in TEXT_FRAGMENTS
]


@pytest.fixture(scope="module")
def merges():
    return load_default_merges()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def encode_in_chunks(
    encoder: bpe.Encoder, text: str, chunk_size: int
) -> tuple[list[int], int]:
    """Return the token ids and the encoder's peak buffer size between chunks."""
    ids, max_buffered = [], 0
    for chunk in batched(text, chunk_size):
        ids += encoder.feed("".join(chunk))
        max_buffered = max(max_buffered, encoder.held)
    return [*ids, *encoder.feed("", is_last=True)], max_buffered


@pytest.mark.parametrize("size", [1, 3, 50, 10_000])
def test_token_ids_are_independent_of_chunk_size(merges, library, size):
    encoder = bpe.Encoder(merges)
    for text in TEXTS:
        assert (
            encode_in_chunks(encoder, text, size)[0] == library.encode(text).ids
        ), repr(text)


def test_pre_tokenization_matches_library_for_every_character(library):
    # Unicode planes 4 to 13 are unassigned, and 15 and 16 are for private use.
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0xE0000, 0xE0200),
        0x10FFFF,
    ]
    for batch in batched(code_points, 64):
        text = "".join(f"a{chr(code_point)}1{chr(code_point)}!" for code_point in batch)
        splits = library.pre_tokenizer.pre_tokenize_str(text)
        assert split_pieces(text) == [
            text[start:end] for _, (start, end) in splits
        ], hex(batch[0])


def test_encoding_matches_library_for_recent_unicode_letters(merges, library):
    encoder = bpe.Encoder(merges)
    for text in generate_random_texts(
        [*"\u1c89\u088f\U000105c0\U00010940\U00011de0 a1!", "'s", "'re"], 300
    ):
        assert encode_in_chunks(encoder, text, 3)[0] == library.encode(text).ids, ascii(
            text
        )


def test_encodes_very_long_word_in_constant_memory(merges, library):
    word = "".join(random.Random(0).choices("etaoinshr", k=30_000))
    ids, max_buffered = encode_in_chunks(bpe.Encoder(merges), word, 100)
    assert ids == library.encode(word).ids
    assert max_buffered < merges.window + 20 < 300


def test_token_ids_are_independent_of_cache_size(merges, library, monkeypatch):
    monkeypatch.setattr(bpe, "_CACHED_PIECES", 4)
    text = " ".join(TEXTS)
    assert bpe.Encoder(merges).encode(text).tolist() == library.encode(text).ids


def test_lookahead_keeps_prefix_tokens_stable_for_random_merge_lists():
    rng = random.Random(0)
    for _ in range(60):
        tokens, rules = [b"a", b"b"], []
        while len(rules) < 4:
            if b"".join(rule := tuple(rng.choices(tokens, k=2))) not in tokens:
                tokens.append(b"".join(rule))
                rules.append(rule)
        vocabulary = [bytes([byte]) for byte in range(256)] + tokens[2:]
        merges = bpe.MergeList(
            {token: token_id for token_id, token in enumerate(vocabulary)}, rules
        )
        text = bytes(rng.choices(b"ab", k=30))
        stable_ids, end = [], 0
        for token in merges.merge(text):
            end += len(vocabulary[token])
            stable_ids += [token] * (end <= len(text) - merges.lookahead)
        for suffix in (
            combo for length in range(6) for combo in product(b"ab", repeat=length)
        ):
            assert merges.merge(text + bytes(suffix))[: len(stable_ids)] == stable_ids


def test_merge_chain_requires_lookahead_equal_to_its_length():
    chain = [(b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")]
    assert (bpe.compute_lookahead(chain), bpe.compute_lookahead(chain[::-1])) == (4, 1)


def test_incremental_decoding_matches_library_for_arbitrary_ids(merges, library):
    rng = random.Random(0)
    decoder = bpe.Decoder(merges)
    for _ in range(500):
        ids = rng.choices([*range(94, 256), 262, 8582, 50_256, 60_000], k=8)
        chunks = [decoder.feed([token]) for token in ids] + [
            decoder.feed([], is_last=True)
        ]
        assert "".join(chunks) == library.decode(ids, skip_special_tokens=False)


def test_encode_decode_round_trip_preserves_text(spark, merges, library):
    texts = [*EDGE_CASE_TEXTS, "".join(TEXTS) * 5]
    docs = make_corpus(spark, texts).selectExpr("*", "'x' AS ids", "'x' AS out")
    rows = sorted(to_tuples(bpe.encode_documents(docs, merges, round_trip=True)))
    assert rows == [
        (doc_id, library.encode(text or "").ids, text or "")
        for doc_id, text in enumerate(texts)
    ]


def test_null_and_unknown_ids_decode_to_empty_string(spark, merges):
    ids_df = create_local_df(
        spark, [(None,), ([],), ([64, None, -1, 65],)], "ids array<int>"
    )
    assert values(ids_df.select(bpe.decode("ids", merges).alias("text")), "text") == [
        "",
        "",
        "ab",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_merge_list(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
