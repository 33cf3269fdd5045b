"""Credential scanning with a trigram index, using only Spark built-in functions.

Each rule's pattern is compiled to a trigram query and matched only against the candidate documents
returned by the index. Rules without a required trigram fall back to a full scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.spans import SpanRule, sort_spans, empty_spans, redact
from tillhouse.llm.texts import replace_text, text_or_empty
from tillhouse.llm.trigram_index import (
    MATCH_ALL,
    build_index,
    doc_key,
    search,
    build_trigram_query,
)
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.scratch import materialize

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def _has_min_value_length(assignment: Column) -> Column:
    return F.length(F.regexp_extract(assignment, _ASSIGNMENT_PATTERN, 2)) >= 6


# Match assigned values of at least 6 characters, cloud access key ids, and long hex strings.
BASE_RULES = (
    SpanRule("assign", _ASSIGNMENT_PATTERN, _has_min_value_length),
    SpanRule("access", r"AKIA[A-Z0-9]{16,}"),
    SpanRule("hex", r"[0-9a-f]{24,}"),
)

# Documented formats of other common credentials.
FORMAT_RULES = (
    SpanRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SpanRule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SpanRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SpanRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SpanRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SpanRule("bearer", r"(?i)authorization: *bearer +[A-Za-z0-9._~+/=-]{16,}"),
    SpanRule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SpanRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, sorted by start and then by rule order.

    Null or empty text has no spans. Rows with null or duplicate ids are each matched on their own
    text. `index` may be a precomputed `build_index` result for the same documents; if omitted, an
    index is built over the rules' trigrams.
    """
    return _with_secret_spans(docs.select("doc_id", "text"), rules, index).select(
        "row.doc_id", "spans"
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SpanRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return all rows with each `find_secrets` span replaced by its kind. Null text stays null."""
    spans_df = _with_secret_spans(docs, rules, index)
    return replace_text(spans_df, redact(F.col("row.text"), F.col("spans")))


def _with_secret_spans(
    docs: DataFrame, rules: Sequence[SpanRule], index: DataFrame | None
) -> DataFrame:
    all_queries = {
        str(i): build_trigram_query(rule.pattern) for i, rule in enumerate(rules)
    }
    index_queries = {
        name: query for name, query in all_queries.items() if query != MATCH_ALL
    }
    keyed_df = docs.select(F.struct("*").alias("row"), doc_key().alias("doc_key"))
    if index_queries:
        if index is None:
            index = build_index(
                docs, set().union(*(q.trigrams() for q in index_queries.values()))
            )
        keyed_df = lookup_join(
            keyed_df, materialize(search(index, index_queries)), ["doc_key"]
        )

    def match_rule(query_name: str, rule: SpanRule) -> Column:
        spans = rule.spans(text_or_empty("row.text"))
        if query_name not in index_queries:
            return spans
        return F.when(F.array_contains("queries", query_name), spans).otherwise(
            empty_spans()
        )

    spans = F.concat(empty_spans(), *map(match_rule, all_queries, rules))
    return keyed_df.select(
        "row", sort_spans(spans, [rule.kind for rule in rules]).alias("spans")
    )
