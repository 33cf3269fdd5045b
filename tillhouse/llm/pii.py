"""PII detection by bootstrapping from seeds, using only Spark's built-in functions.

Rules match well-formed email addresses, IP addresses, card numbers and phone numbers. The words
around these seeds become context patterns, such as "call me _". Patterns and the identifiers they
match form a bipartite graph. A pattern is scored per kind from its known identifiers, and a
high-confidence pattern propagates its score to unknown ones, which can in turn support further
patterns (Riloff and Jones, "Learning Dictionaries for Information Extraction by Multi-Level
Bootstrapping", 1999). Once accepted, an identifier is detected regardless of its context.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.spans import (
    SpanRule,
    sort_spans,
    let,
    find_matches,
    empty_spans,
    redact,
    span,
)
from tillhouse.llm.texts import (
    CONTENT_KEY,
    replace_text,
    text_or_empty,
    with_content_key,
)
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.scratch import materialize


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def passes_luhn_check(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
        checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0)

    return let(_extract_digits(value), passes_luhn_check)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers don't affect what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
SEED_RULES = (
    SpanRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    SpanRule("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    SpanRule("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    SpanRule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)

# Every identifier contains one of these characters, so texts without any are skipped.
_PII_MARKER_PATTERN = "[0-9@]"
_MIN_LENGTH = 6

# Candidate identifiers: digit groups or a word containing a marker, plus any attached characters.
# A number only continues across a space before a short group, so adjacent numbers aren't merged.
_NUMBER_PATTERN = (
    r"[+(]?[0-9](?:[()./:-]{0,2}+[0-9]|\)?\x20\(?[0-9]{1,6}+(?!\.?[0-9]))*+"
)
_WORD_WITH_MARKER_PATTERN = rf"(?<![\p{{L}}_][.%+-])(?=(?:[\p{{L}}_]++[.%+-]?+)++{_PII_MARKER_PATTERN})[\p{{L}}_]"
_CANDIDATE_PATTERN = rf"(?<![\p{{L}}0-9_])(?:{_NUMBER_PATTERN}|{_WORD_WITH_MARKER_PATTERN})(?:[.@%+-]?+[\p{{L}}0-9_])*+"

# Context patterns use words within this many characters of an identifier, on the same line.
_CONTEXT_CHARACTERS = 64


@dataclass(frozen=True)
class BootstrapSettings:
    """Seed rules and pattern acceptance criteria. Every rule match must contain a digit or an @.

    Seeds have confidence 1. For each kind, a pattern's confidence is the sum of its identifiers'
    confidences divided by (its total distinct identifier count + the smoothing term `doubt`).
    Patterns that reach `min_confidence` propagate their confidence to identifiers they discover.
    """

    rules: Sequence[SpanRule] = SEED_RULES
    min_confidence: float = 0.7
    doubt: float = 3.0


@dataclass(frozen=True)
class BootstrapResult:
    """The materialized output of bootstrapping on a corpus.

    `patterns` holds each accepted ``pattern`` with its ``kind`` and ``confidence``. `documents`
    holds ``base_spans`` and ``spans`` for each content key with at least one span.
    """

    patterns: DataFrame
    documents: DataFrame


def find_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, rule-matched ``base_spans`` and all detected ``spans``.

    Both arrays are sorted by start offset, then by rule, and are empty for null or empty text. Each
    identifier is counted once, so duplicate rows get identical spans and don't affect other rows.
    """
    keys = with_content_key(docs.select("doc_id", "text")).select(
        "row.doc_id", *CONTENT_KEY
    )
    docs_with_spans = lookup_join(
        materialize(keys), bootstrap(docs, settings).documents, CONTENT_KEY
    )
    span_columns = (
        F.coalesce(name, empty_spans()).alias(name) for name in ("base_spans", "spans")
    )
    return docs_with_spans.select("doc_id", *span_columns)


def redact_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Replace each span from `find_personal_data` with a tag for its kind, such as ``<EMAIL>``.

    All rows are returned. Texts with no detected PII are unchanged, and nulls are preserved.
    """
    # Exclude texts that can't contain an identifier from the join to avoid shuffling them.
    candidate_docs = with_content_key(docs.filter(_has_pii_marker()))
    docs_with_spans = lookup_join(
        candidate_docs, bootstrap(docs, settings).documents, CONTENT_KEY
    )
    redacted = replace_text(docs_with_spans, redact(F.col("row.text"), F.col("spans")))
    return redacted.union(docs.filter(~_has_pii_marker()))


def bootstrap(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> BootstrapResult:
    """Iteratively score the pattern-identifier graph until no new identifiers are accepted.

    If patterns of different kinds discover an identifier in the same iteration, the highest
    confidence determines its kind. Ties go to the kind whose name sorts last.
    """
    extracted = materialize(_extract_spans_and_mentions(docs, settings.rules))
    mentions = extracted.select(*CONTENT_KEY, F.inline("mentions"))
    edges = _build_pattern_edges(mentions, settings)
    seeds = (
        mentions.filter(F.isnotnull("seed_kind"))
        .select("instance", "seed_kind")
        .distinct()
    )
    known_instances = materialize(
        seeds.toDF("instance", "kind").withColumn("confidence", F.lit(1.0))
    )
    while True:
        patterns = materialize(
            _select_confident_patterns(edges, known_instances, settings)
        )
        if patterns.isEmpty():
            break
        new_instances = materialize(
            _discover_instances(edges, patterns, known_instances)
        )
        if new_instances.isEmpty():
            break
        known_instances = known_instances.unionByName(new_instances)

    accepted_mentions = lookup_join(
        mentions.drop("patterns"), known_instances, ["instance"], "inner"
    )
    base_spans = extracted.select(
        *CONTENT_KEY, F.inline("base_spans"), F.lit(True).alias("is_base")
    )
    pii_span = span(F.col("start"), F.col("end"), F.col("kind"))
    kinds = [rule.kind for rule in settings.rules]
    documents = (
        base_spans.unionByName(accepted_mentions, allowMissingColumns=True)
        .groupBy(*CONTENT_KEY)
        .agg(
            sort_spans(F.collect_set(F.when(F.col("is_base"), pii_span)), kinds).alias(
                "base_spans"
            ),
            sort_spans(F.collect_set(pii_span), kinds).alias("spans"),
        )
    )
    return BootstrapResult(patterns, materialize(documents))


def _has_pii_marker() -> Column:
    return text_or_empty().rlike(_PII_MARKER_PATTERN)


def _extract_spans_and_mentions(
    docs: DataFrame, rules: Sequence[SpanRule]
) -> DataFrame:
    """Extract ``base_spans`` and candidate ``mentions`` in a single pass over the texts."""

    def find_rule_spans(text: Column) -> Column:
        return F.concat(empty_spans(), *(rule.spans(text) for rule in rules))

    def build_mention(match: Column) -> Column:
        return F.struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.xxhash64(match["value"]).alias("instance"),
            F.get(find_rule_spans(match["value"]), 0)["kind"].alias("seed_kind"),
            _extract_context_patterns(match["before"], match["after"]).alias(
                "patterns"
            ),
        )

    text = text_or_empty("row.text")
    candidates = F.filter(
        find_matches(text, _CANDIDATE_PATTERN),
        lambda m: F.length(m["value"]) >= _MIN_LENGTH,
    )
    return with_content_key(
        docs.select("doc_id", "text").filter(_has_pii_marker())
    ).select(
        *CONTENT_KEY,
        find_rule_spans(text).alias("base_spans"),
        F.transform(candidates, build_mention).alias("mentions"),
    )


def _extract_context_patterns(before: Column, after: Column) -> Column:
    """Return a mention's left unigram, left bigram and right bigram patterns, where present."""
    width = F.lit(_CONTEXT_CHARACTERS)
    left = F.substring_index(F.right(before, width), "\n", -1)
    right = F.substring_index(F.left(after, width), "\n", 1)
    context_words = (
        F.regexp_extract_all(F.lower(side), F.lit(r"\p{L}+"), 0)
        for side in (left, right)
    )

    def build_patterns(context: Column) -> Column:
        prev_word, second_prev_word = (
            F.try_element_at(context[0], F.lit(i)) for i in (-1, -2)
        )
        next_word, second_next_word = (
            F.try_element_at(context[1], F.lit(i)) for i in (1, 2)
        )
        space, placeholder = F.lit(" "), F.lit("_")
        return F.array(
            F.concat(prev_word, space, placeholder),
            F.concat(second_prev_word, space, prev_word, space, placeholder),
            F.concat(placeholder, space, next_word, space, second_next_word),
        )

    return F.filter(
        let(F.array(*context_words), build_patterns),
        lambda pattern: pattern.isNotNull(),
    )


def _build_pattern_edges(mentions: DataFrame, settings: BootstrapSettings) -> DataFrame:
    """Return distinct (``pattern``, ``instance``) edges with each pattern's instance count.

    Patterns are pruned if they couldn't reach `min_confidence` even if every instance were a seed.
    """
    pairs = mentions.select(F.explode("patterns").alias("pattern"), "instance")
    edges = materialize(pairs.distinct())
    degree = F.col("degree")
    degrees = edges.groupBy("pattern").agg(F.count("*").alias("degree"))
    eligible_patterns = degrees.filter(
        degree / (degree + settings.doubt) >= settings.min_confidence
    )
    return materialize(
        lookup_join(edges, materialize(eligible_patterns), ["pattern"], "inner")
    )


def _select_confident_patterns(
    edges: DataFrame, known_instances: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    # Decimal sums are order-independent, so reruns accept the same patterns.
    confidence_sum = F.sum(F.col("confidence").cast("decimal(10, 9)")).cast("double")
    return (
        lookup_join(edges, known_instances, ["instance"], "inner")
        .groupBy("pattern", "kind")
        .agg((confidence_sum / (F.max("degree") + settings.doubt)).alias("confidence"))
        .filter(F.col("confidence") >= settings.min_confidence)
    )


def _discover_instances(
    edges: DataFrame, patterns: DataFrame, known_instances: DataFrame
) -> DataFrame:
    return (
        lookup_join(edges, patterns, ["pattern"], "inner")
        .groupBy("instance")
        .agg(F.max(F.struct("confidence", "kind")).alias("best"))
        .select("instance", "best.*")
        .join(known_instances, "instance", "anti")
    )
