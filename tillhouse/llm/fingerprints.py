"""Document fingerprinting with polynomial prefix hashes.

A fingerprint is the array of a text's prefix hashes, modulo several primes. Any span's hash can be
derived from two entries, which allows constant-time span comparison and a binary search for the
longest common extension of two positions. The last entry and the text length together form a
short digest.

Positions are zero-based code point offsets. The collision probability for distinct spans is about
2**-93, unless the input is crafted by an adversary who knows the bases below.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.texts import (
    make_chunked_udf,
    to_code_points,
    list_array,
    lengths_to_offsets,
    sanitize_utf8,
    struct_array,
)

# The three largest primes below 2**31, each paired with a primitive root as its base.
MODULI = (2_147_483_647, 2_147_483_629, 2_147_483_587)
BASES = (911_382_331, 972_663_749, 1_327_217_891)

Position = Column | str | int


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_chars`` and ``fingerprint`` (the text's `digest`) for each row."""
    length = F.length(sanitize_utf8()).cast("long")
    return docs.select("doc_id", length.alias("n_chars"), digest().alias("fingerprint"))


def digest(text: Column | str = "text") -> Column:
    """Encode a text's length and hashes as 32 hex digits (all zeros for null or empty text)."""

    def compute_digests(texts: list[str]) -> pa.Array:
        return _PrefixHashes(texts).digests()

    return make_chunked_udf(compute_digests, "string")(sanitize_utf8(text))


def prefix_hashes(text: Column | str = "text") -> Column:
    """Return the hash of every prefix, from empty to the full text, for each of the `MODULI`."""

    def hash_prefixes(texts: list[str]) -> pa.Array:
        arrays = [row for text in texts for row in _PrefixHashes([text]).prefixes()]
        by_modulus = list_array(
            lengths_to_offsets([len(row) for row in arrays]), np.concatenate(arrays)
        )
        return list_array(np.arange(len(texts) + 1) * len(MODULI), by_modulus)

    return make_chunked_udf(hash_prefixes, "array<array<long>>")(sanitize_utf8(text))


def longest_common_extension(
    left: Column | str, left_start: Position, right: Column | str, right_start: Position
) -> Column:
    """Return the number of consecutive matching code points from a start position in each text.

    Returns 0 if either position is null or out of bounds.
    """

    def compute_extensions(
        left_texts: list, left_starts: list, right_texts: list, right_starts: list
    ) -> pa.Array:
        left_hashes = _PrefixHashes(left_texts)
        right_hashes = _PrefixHashes(right_texts)
        left_offsets = left_hashes.place(left_starts)
        right_offsets = right_hashes.place(right_starts)
        return pa.array(
            _extension_lengths(left_hashes, left_offsets, right_hashes, right_offsets)
        )

    return make_chunked_udf(compute_extensions, "long")(
        sanitize_utf8(left),
        _to_long_column(left_start),
        sanitize_utf8(right),
        _to_long_column(right_start),
    )


def spans_equal(
    left: Column | str,
    left_start: Position,
    right: Column | str,
    right_start: Position,
    length: Position,
) -> Column:
    """Check two spans for equality; false if a start or the length is null or out of bounds."""

    def compare_spans(
        left_texts: list,
        left_starts: list,
        right_texts: list,
        right_starts: list,
        lengths: list,
    ):
        span_hashes = []
        both_in_bounds = True
        lengths = np.array(lengths)
        for texts, starts in [(left_texts, left_starts), (right_texts, right_starts)]:
            hashes = _PrefixHashes(texts)
            in_bounds = (np.minimum(starts, lengths) >= 0) & (
                lengths <= hashes.lengths - starts
            )
            offsets = hashes.place(starts)
            span_hashes.append(
                hashes.span_hashes(
                    offsets, offsets + lengths * in_bounds, _inverse_powers(offsets)
                )
            )
            both_in_bounds &= in_bounds
        return pa.array(both_in_bounds & np.equal(*span_hashes).all(axis=0))

    return make_chunked_udf(compare_spans, "boolean")(
        sanitize_utf8(left),
        _to_long_column(left_start),
        sanitize_utf8(right),
        _to_long_column(right_start),
        _to_long_column(length),
    )


def compare_fingerprints(left: Column | str, right: Column | str) -> Column:
    """Compare two texts by fingerprint and return a struct describing their similarity.

    ``left`` and ``right`` hold each text's `digest`. ``prefix`` and ``suffix`` are the lengths of
    the common prefix and the non-overlapping common suffix. ``likeness`` is the fraction of the
    longer text they cover, and is 1 only for equal texts, including two empty ones.
    """

    def compare_texts(left_texts: list[str], right_texts: list[str]) -> pa.Array:
        left_hashes = _PrefixHashes(left_texts)
        right_hashes = _PrefixHashes(right_texts)
        prefix = _extension_lengths(
            left_hashes, left_hashes.starts, right_hashes, right_hashes.starts
        )
        max_suffix = np.minimum(left_hashes.lengths, right_hashes.lengths) - prefix
        suffix = _search_match_lengths(
            left_hashes,
            left_hashes.stops,
            right_hashes,
            right_hashes.stops,
            max_suffix,
            direction=-1,
        )
        max_lengths = np.maximum(left_hashes.lengths, right_hashes.lengths)
        return struct_array(
            left=left_hashes.digests(),
            right=right_hashes.digests(),
            prefix=prefix,
            suffix=suffix,
            likeness=np.where(
                max_lengths > 0, (prefix + suffix) / max_lengths.clip(1), 1.0
            ),
        )

    schema = "left string, right string, prefix long, suffix long, likeness double"
    return make_chunked_udf(compare_texts, schema)(
        sanitize_utf8(left), sanitize_utf8(right)
    )


def _to_long_column(value: Position) -> Column:
    return F.coalesce(
        F.lit(value) if isinstance(value, int) else value, F.lit(-1)
    ).cast("long")


_MODULI = np.array(MODULI)[:, None]


class _PrefixHashes:
    """Prefix sums of (code point + 1) * base**offset over a batch of concatenated texts."""

    _powers = np.ones((len(MODULI), 1), np.int32)

    def __init__(self, texts: Sequence[str]):
        code_points, offsets = to_code_points(texts)
        code_points += 1
        self.starts = offsets[:-1]
        self.stops = offsets[1:]
        self.lengths = np.diff(offsets)
        self._sums = np.zeros((len(MODULI), len(code_points) + 1), np.int64)
        for sums, powers, modulus in zip(
            self._sums, self._powers_up_to(len(code_points)), MODULI
        ):
            terms = code_points * powers
            # In NumPy, floor division by a constant is several times faster than modulo.
            terms -= terms // modulus * modulus
            np.cumsum(terms, out=sums[1:])

    @classmethod
    def _powers_up_to(cls, count: int) -> np.ndarray:
        while (num_cached := cls._powers.shape[1]) < count:
            multiplier = np.array(
                [
                    [pow(base, num_cached, modulus)]
                    for base, modulus in zip(BASES, MODULI)
                ]
            )
            cls._powers = np.hstack(
                [cls._powers, cls._powers * multiplier % _MODULI], dtype=np.int32
            )
        return cls._powers[:, :count]

    def prefixes(self) -> np.ndarray:
        return self._sums % _MODULI

    def place(self, positions: Sequence[int]) -> np.ndarray:
        """Map per-text positions to batch offsets, using the text's end if out of bounds."""
        positions = np.array(positions)
        in_bounds = (positions >= 0) & (positions <= self.lengths)
        return self.starts + np.where(in_bounds, positions, self.lengths)

    def span_hashes(
        self, anchors: np.ndarray, ends: np.ndarray, inv_powers: np.ndarray
    ) -> np.ndarray:
        """Hash the spans between `anchors` and `ends`, given the anchors' `_inverse_powers`."""
        return (
            (self._sums[:, ends] - self._sums[:, anchors])
            % _MODULI
            * inv_powers
            % _MODULI
        )

    def digests(self) -> pa.Array:
        hashes = self.span_hashes(self.starts, self.stops, _inverse_powers(self.starts))
        digest_fields = np.vstack([self.lengths, hashes]).T.astype(">u4")
        return pa.array([row.tobytes().hex() for row in digest_fields], pa.string())


def _inverse_powers(offsets: np.ndarray) -> np.ndarray:
    """Compute base**-offset, the factor that makes a span's hash independent of its position."""
    inv_powers = np.ones((len(MODULI), len(offsets)), np.int64)
    factor = np.array(
        [[pow(base, -1, modulus)] for base, modulus in zip(BASES, MODULI)]
    )
    for bit in range(int(offsets.max(initial=0)).bit_length()):
        inv_powers = np.where(
            offsets >> bit & 1, inv_powers * factor % _MODULI, inv_powers
        )
        factor = factor * factor % _MODULI
    return inv_powers


def _extension_lengths(
    left: _PrefixHashes,
    left_offsets: np.ndarray,
    right: _PrefixHashes,
    right_offsets: np.ndarray,
) -> np.ndarray:
    max_lengths = np.minimum(left.stops - left_offsets, right.stops - right_offsets)
    return _search_match_lengths(
        left, left_offsets, right, right_offsets, max_lengths, direction=1
    )


def _search_match_lengths(
    left: _PrefixHashes,
    left_offsets: np.ndarray,
    right: _PrefixHashes,
    right_offsets: np.ndarray,
    high: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Binary search for the longest hash match from each pair of offsets, up to length `high`."""
    left_inv_powers = _inverse_powers(left_offsets)
    right_inv_powers = _inverse_powers(right_offsets)
    low = np.zeros_like(high)
    while (low < high).any():
        mid = (low + high + 1) // 2
        is_equal = np.equal(
            left.span_hashes(
                left_offsets, left_offsets + direction * mid, left_inv_powers
            ),
            right.span_hashes(
                right_offsets, right_offsets + direction * mid, right_inv_powers
            ),
        ).all(axis=0)
        low = np.where(is_equal, mid, low)
        high = np.where(is_equal, high, mid - 1)
    return low
