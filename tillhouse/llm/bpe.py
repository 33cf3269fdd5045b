"""A streaming byte-level BPE encoder and the matching incremental decoder.

Further input can change earlier tokens only through a chain of merges whose ranks increase from
right to left, so the merge list bounds how far a change propagates (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). The encoder buffers that lookahead plus one token, and emits
each token once no further input can change it. Memory use is independent of both text length and
word length.
"""

import codecs
import json
import re
from array import array
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.pieces import split_pieces
from tillhouse.llm.texts import (
    make_chunked_udf,
    list_array,
    lengths_to_offsets,
    sanitize_utf8,
    struct_array,
)

# A piece (pre-token) is known to be complete once this many characters follow it.
_PIECE_LOOKAHEAD = 2

# Number of characters or ids read per chunk.
_READ_SIZE = 8192
_CACHED_PIECES, _CACHED_LENGTH = 330_000, 32


class MergeList:
    """A byte-level BPE vocabulary with its merge rules and optional special tokens.

    `lookahead` is the number of bytes that must follow a token before it is final. The first token
    of any `window` bytes is therefore always final.
    """

    def __init__(
        self,
        vocabulary: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int] | None = None,
    ):
        self.special = dict(special_tokens or {})
        id_to_token = {token_id: token for token, token_id in vocabulary.items()}
        id_to_token |= {
            token_id: token.encode() for token, token_id in self.special.items()
        }
        self.spelling = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
        ]
        self.lookahead = compute_lookahead(merges)
        self.window = self.lookahead + max(map(len, vocabulary))
        self._byte_ids = [vocabulary[bytes([byte])] for byte in range(256)]
        self._merged = [vocabulary[left + right] for left, right in merges]
        # Merge ranks indexed by left and right token id, and by byte pair for the initial lookup.
        self._ranks: list[dict[int, int]] = [{} for _ in self.spelling]
        for rank, (left, right) in enumerate(merges):
            self._ranks[vocabulary[left]][vocabulary[right]] = rank
        self._byte_ranks = [
            [self._ranks[left].get(right, len(merges)) for right in self._byte_ids]
            for left in self._byte_ids
        ]

    def merge(self, window: bytes) -> list[int]:
        """Tokenize a short window by repeatedly applying the lowest-rank merge, leftmost first."""
        pair_ranks = self._ranks
        unranked = len(self._merged)
        ids = [self._byte_ids[byte] for byte in window]
        ranks = [self._byte_ranks[left][right] for left, right in pairwise(window)]
        while ranks and (min_rank := min(ranks)) < unranked:
            pos = ranks.index(min_rank)
            ids[pos] = token_id = self._merged[min_rank]
            del ids[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = pair_ranks[ids[pos - 1]].get(token_id, unranked)
            if pos < len(ranks):
                ranks[pos] = pair_ranks[token_id].get(ids[pos + 1], unranked)
        return ids


def compute_lookahead(merges: Sequence[tuple[bytes, bytes]]) -> int:
    """Compute how many bytes back from the end of the input further input can change a token.

    Merges apply in rank order. If a merge's right token is unstable, so are its left token and its
    result, which start earlier by the left token's length. Takes the maximum over all such chains.
    """
    lookaheads = {bytes([byte]): 0 for byte in range(256)}
    for left, right in merges:
        if (
            left not in lookaheads
            or right not in lookaheads
            or left + right in lookaheads
        ):
            raise ValueError(
                f"Merge {left!r} {right!r} must make a new token from earlier ones"
            )
        lookaheads[left] = lookaheads[left + right] = max(
            lookaheads[left], len(left) + lookaheads[right]
        )
    return max(lookaheads.values())


def load_merge_list(path: str) -> MergeList:
    """Load a byte-level BPE model from a Hugging Face tokenizers JSON file.

    Only the driver needs access to the file. Truncation and padding settings are ignored.
    """
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    added_tokens = tokenizer["added_tokens"]
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or tokenizer["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, ("dropout", "ignore_merges", "end_of_word_suffix")))
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{path} isn't a plain byte-level BPE tokenizer")

    # The file stores printable Latin-1 bytes as is and maps the rest to U+0100 onwards.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unicode_to_byte = dict(
        enumerate((byte for byte in range(256) if byte not in printable), 0x100)
    )

    def to_bytes(token: str) -> bytes:
        return token.translate(unicode_to_byte).encode("latin-1")

    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return MergeList(
        {
            to_bytes(token): idx
            for token, idx in model["vocab"].items()
            if token not in special_tokens
        },
        [(to_bytes(left), to_bytes(right)) for left, right in merges],
        special_tokens,
    )


class _PieceCache(dict):
    """Cache of packed token ids for short pieces. When full, it evicts the newest half.

    Frequent pieces tend to be inserted early, so they survive eviction.
    """

    def __init__(self, encode: Callable[[str], array]):
        self._encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self._encode(piece).tobytes()
        if len(piece) <= _CACHED_LENGTH:
            if len(self) >= _CACHED_PIECES:
                for _ in range(_CACHED_PIECES // 2):
                    self.popitem()
            self[piece] = ids
        return ids


class Encoder:
    """Streaming encoder from text to token ids. Output is independent of chunk boundaries."""

    def __init__(self, merges: MergeList):
        self._merges = merges
        longest_first = sorted(merges.special, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._special_lookahead = max(map(len, longest_first), default=1) - 1
        self._cache = _PieceCache(self._finish)
        # Characters not yet assigned to a piece, and the pending bytes of the preceding piece.
        self._text, self._window = "", b""

    @property
    def held(self) -> int:
        """Number of buffered characters and bytes that have not been emitted yet."""
        return len(self._text) + len(self._window)

    def encode(self, text: str) -> array:
        """Encode a complete text into token ids."""
        ids = array("i")
        for start in range(0, len(text), _READ_SIZE):
            ids += self.feed(
                text[start : start + _READ_SIZE], start + _READ_SIZE >= len(text)
            )
        return ids

    def feed(self, chunk: str, is_last: bool = False) -> array:
        """Consume `chunk` and return the finalized ids. `is_last` flushes and resets the state."""
        ids = array("i")
        *segments, text = self._special.split(self._text + chunk)
        for plain_text, special_token in zip(segments[::2], segments[1::2]):
            ids += self._finish_all(split_pieces(plain_text))
            ids.append(self._merges.special[special_token])
        if is_last:
            self._text = ""
            return ids + self._finish_all(split_pieces(text))

        stable_end = scan_end = max(len(text) - self._special_lookahead, 0)
        pieces = split_pieces(text[:scan_end])
        partial_piece = ""
        while pieces and scan_end - stable_end < _PIECE_LOOKAHEAD:
            partial_piece = pieces.pop()
            stable_end -= len(partial_piece)
        # The last few characters of a piece are enough to find where it ends.
        prefix = partial_piece[: -(_PIECE_LOOKAHEAD + 1)]
        self._text = text[stable_end + len(prefix) :]
        return ids + self._finish_all(pieces) + self._slide(prefix.encode())

    def _finish_all(self, pieces: list[str]) -> array:
        ids = self._finish(pieces.pop(0)) if pieces and self._window else array("i")
        ids.frombytes(b"".join(map(self._cache.__getitem__, pieces)))
        return ids

    def _finish(self, suffix: str) -> array:
        """Complete the current piece with `suffix` and return its remaining ids."""
        ids = self._slide(suffix.encode())
        ids.fromlist(self._merges.merge(self._window))
        self._window = b""
        return ids

    def _slide(self, data: bytes) -> array:
        """Slide the window over more bytes of a piece and emit the tokens that become final."""
        merges, ids, start = self._merges, array("i"), 0
        data = self._window + data
        window_size = merges.window
        while (end := start + window_size) <= len(data):
            for token_id in merges.merge(data[start:end]):
                if start + len(merges.spelling[token_id]) > end - merges.lookahead:
                    break
                start += len(merges.spelling[token_id])
                ids.append(token_id)
        self._window = data[start:]
        return ids


class Decoder:
    """Streaming decoder from token ids to text. It only buffers an incomplete UTF-8 sequence.

    Invalid UTF-8 is replaced with U+FFFD, and out-of-vocabulary ids are skipped.
    """

    def __init__(self, merges: MergeList):
        self._spelling = pa.array(merges.spelling)
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def decode(self, ids: Sequence[int]) -> str:
        """Decode a complete sequence of token ids into text."""
        return "".join(
            self.feed(ids[start : start + _READ_SIZE], start + _READ_SIZE >= len(ids))
            for start in range(0, len(ids), _READ_SIZE)
        )

    def feed(self, ids: Sequence[int], is_last: bool = False) -> str:
        """Consume `ids` and return completed characters. `is_last` flushes and resets the state."""
        ids = np.asarray(ids, np.int64)
        tokens = self._spelling.take(ids[(ids >= 0) & (ids < len(self._spelling))])
        joined = pc.binary_join(list_array(np.array([0, len(tokens)]), tokens), b"")
        return self._characters.decode(joined[0].as_py(), is_last)


def encode_documents(
    docs: DataFrame, merges: MergeList, round_trip: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, plus the ``decoded`` text if `round_trip`.

    Null or empty text produces no ids. Special tokens that appear in the text are encoded as such,
    but none are added.
    """
    encoder = Encoder(merges)
    decoder = Decoder(merges)

    def encode_texts(texts: list[str]) -> pa.Array:
        encoded = [encoder.encode(text) for text in texts]
        offsets = lengths_to_offsets([len(ids) for ids in encoded])
        ids = list_array(offsets, np.frombuffer(b"".join(encoded), np.int32))
        if round_trip:
            return struct_array(ids=ids, decoded=pa.array(map(decoder.decode, encoded)))
        return struct_array(ids=ids)

    encode_udf = make_chunked_udf(
        encode_texts, "ids array<int>" + ", decoded string" * round_trip
    )
    return docs.select("doc_id", encode_udf(sanitize_utf8()).alias("out")).select(
        "doc_id", "out.*"
    )


def decode(ids: Column | str, merges: MergeList) -> Column:
    """Decode a column of token id arrays with `Decoder`. Null ids and arrays produce no text."""
    decoder = Decoder(merges)

    @F.arrow_udf("string")
    def decode_ids(id_arrays: pa.Array) -> pa.Array:
        return pa.array(
            [decoder.decode(row.values.drop_null().to_numpy()) for row in id_arrays]
        )

    return decode_ids(F.coalesce(ids, F.array()))
