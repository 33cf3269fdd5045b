"""Find, format and redact text spans using only Spark built-in functions.

A span is a struct of ``start``, ``end`` and ``kind``. Positions are 0-based code point offsets, and
the end is exclusive. No operation here is quadratic in the text length or the number of spans.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: int, end: int, kind: string>>"

# Spark scans from the start of a string to find a position, so texts are split into pages first.
_PAGE_SIZE = 1024


@dataclass(frozen=True)
class SpanRule:
    """A rule that tags the leftmost non-overlapping matches of a Java regex as spans of `kind`.

    `accept` is an optional predicate on the matched text. Rejected matches are dropped, and their
    text is not searched again.
    """

    kind: str
    pattern: str
    accept: Callable[[Column], Column] | None = None

    def spans(self, text: Column) -> Column:
        """Return the spans in `text` that match this rule, in order."""
        matches = find_matches(text, self.pattern)
        if self.accept:
            matches = F.filter(matches, lambda match: self.accept(match["value"]))
        return F.transform(
            matches, lambda match: span(match["start"], match["end"], self.kind)
        )


def span(start: Column, end: Column, kind: Column | str) -> Column:
    return F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"))


def empty_spans() -> Column:
    return F.array().cast(SPANS_TYPE)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding per-element evaluation in lambdas."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of an array of counts in a logarithmic number of passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def run_scan(initial: Column) -> Column:
        last_step = F.floor(F.log2(F.greatest(F.size(initial), F.lit(1)))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), initial, scan_step)

    return let(values, run_scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``start``, ``end``, ``value``, and the text ``before`` and ``after`` it.

    ``before`` and ``after`` extend to the adjacent matches. The pattern must not match an empty
    string.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(segment_lengths, lambda x, acc: x + acc),
            lambda end, i: F.struct(
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def locate_if_nonempty(matches: Column) -> Column:
        match_structs = let(
            F.split(text, pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return F.when(F.size(matches) > 0, match_structs).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_if_nonempty)


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start, then by the order of `kinds`, then by end."""

    def with_sort_key(span_struct: Column) -> Column:
        rank = F.array_position(F.lit(list(kinds)), span_struct["kind"])
        return F.struct(span_struct["start"], rank, span_struct.alias("span"))

    return F.sort_array(F.transform(spans, with_sort_key))["span"]


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with a placeholder for its kind, such as ``<EMAIL>``.

    The spans must be sorted by start. Overlapping spans are merged and use the first span's kind.
    Text with no spans is returned unchanged.
    """

    def paged_substring(pages: Column, start: Column, end: Column) -> Column:
        first_page = (start / _PAGE_SIZE).cast("int")
        length = end - start
        page_slice = F.slice(
            pages, first_page + 1, (length / _PAGE_SIZE).cast("int") + 2
        )
        return F.substr(F.array_join(page_slice, ""), start % _PAGE_SIZE + 1, length)

    def replace_spans(pages: Column, max_ends: Column) -> Column:
        def redact_segment(span_struct: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.format_string("<%s>", F.upper(span_struct["kind"]))
            preceding_text = paged_substring(pages, prev_end, span_struct["start"])
            return F.when(
                span_struct["start"] >= prev_end, F.concat(preceding_text, placeholder)
            )

        trailing_text = F.substr(text, F.element_at(max_ends, -1) + 1)
        return F.concat(
            F.array_join(F.transform(spans, redact_segment), ""), trailing_text
        )

    text_pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_SIZE}}}+"), 0)
    running_max_ends = prefix_scan(spans["end"], F.greatest)
    redacted = let(
        text_pages,
        lambda pages: let(
            running_max_ends, lambda max_ends: replace_spans(pages, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
