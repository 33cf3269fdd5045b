"""Pre-tokenization for byte-level BPE: split text into the pieces within which merges apply.

A piece is a run of letters, digits or other symbols with an optional leading space, an English
contraction, or whitespace. The character classes are listed explicitly because the tokenizers
library uses Unicode 16, and a regex engine on another version would split some texts differently.
"""

import re
import unicodedata
from itertools import groupby

Ranges = list[tuple[int, int]]

# Letters (L) and digits (N) added in Unicode 15.1 and 16, not fully supported before Python 3.14.
_RECENT_UNICODE_RANGES = {
    "L": "1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 "
    "11380-11389 1138B 1138E 11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D "
    "16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0 2EBF0-2EE5D",
    "N": "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA",
}
_LAST_BASIC, _LAST_LETTER = 0xFFFF, 0x323AF

# The characters with Unicode's White_Space property.
_WHITESPACE_CHARS = (
    r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
)


def _get_letter_and_digit_ranges() -> tuple[Ranges, Ranges]:
    ranges: dict[str, Ranges] = {category: [] for category in _RECENT_UNICODE_RANGES}
    for category, hex_ranges in _RECENT_UNICODE_RANGES.items():
        for first, _, last in (
            hex_range.partition("-") for hex_range in hex_ranges.split()
        ):
            ranges[category].append((int(first, 16), int(last or first, 16)))
    runs = groupby(
        range(_LAST_LETTER + 1),
        lambda code_point: unicodedata.category(chr(code_point))[0],
    )
    for category, run in runs:
        if category in ranges:
            code_points = list(run)
            ranges[category].append((code_points[0], code_points[-1]))
    return ranges["L"], ranges["N"]


_LETTERS, _DIGITS = _get_letter_and_digit_ranges()


def _build_char_class(ranges: Ranges, max_code_point: int) -> str:
    return "".join(
        f"{chr(first)}-{chr(last)}" for first, last in ranges if last <= max_code_point
    )


def _compile_piece_pattern(max_code_point: int) -> re.Pattern:
    letter = _build_char_class(_LETTERS, max_code_point)
    digit = _build_char_class(_DIGITS, max_code_point)
    return re.compile(
        f" ?+[{letter}]++|'(?:s|t|re|ve|m|ll|d)| ?+[{digit}]++| ?+[^{_WHITESPACE_CHARS}{letter}{digit}]++"
        f"|[{_WHITESPACE_CHARS}]+(?![^{_WHITESPACE_CHARS}])|[{_WHITESPACE_CHARS}]+"
    )


# Python's re uses a bitmap for the Basic Multilingual Plane (BMP) but scans other ranges linearly,
# so the full pattern is only used for texts with non-BMP letters or digits.
_BASIC_PIECES = _compile_piece_pattern(_LAST_BASIC)
_ALL_PIECES = _compile_piece_pattern(_LAST_LETTER)
_NON_BMP_ALNUM_PATTERN = re.compile(
    rf"[\U00010000-\U0010ffff](?<=[{_build_char_class(_LETTERS + _DIGITS, _LAST_LETTER)}])"
)


def split_pieces(text: str) -> list[str]:
    """Pre-tokenize `text` into pieces that concatenate back to the original."""
    return (
        _ALL_PIECES if _NON_BMP_ALNUM_PATTERN.search(text) else _BASIC_PIECES
    ).findall(text)
