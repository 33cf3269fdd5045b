"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

The lines of a text form a linear chain. Each line is classified from its own features and its
neighbours' features and labels. The document score is the length-weighted mean probability of
"good" over its lines, i.e. the expected fraction of good text. Blank lines are skipped.
"""

import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.crf import LinearChainCRF, SequenceBatch, fit_crf
from tillhouse.llm.texts import (
    make_chunked_udf,
    to_code_points,
    list_array,
    map_characters,
    lengths_to_offsets,
    sanitize_utf8,
    struct_array,
)
from tillhouse.sources.scratch import materialize

QUALITY_THRESHOLD = 0.3

# Labelled documents are split into training passages of at most this many lines.
PASSAGE_LINES = 32

_CHAR_CLASSES = _LETTER, _CAPITAL, _DIGIT, _SPACE, _STOP, _PAUSE, _SYMBOL = range(7)
_NUM_FEATURES = len(_CHAR_CLASSES) + 9


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 10_000, penalty: float = 0.1
) -> LinearChainCRF:
    """Fit a CRF on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in `labels`.

    Lines inherit their document's label. Passages are concatenated in pairs so that the CRF also
    sees transitions between good and bad text. Training uses at most `sample_size` passages from
    at most `sample_size` ids, sampled by hash, which bounds the data collected to the driver.

    Other labels and null ids are ignored, and an id with conflicting labels is treated as bad.
    With no labels, every line has a 0.5 probability of being good.
    """
    sampled_labels = materialize(
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )
    features_udf = make_chunked_udf(_passages, "array<array<double>>")
    passages = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", F.posexplode_outer(features_udf(sanitize_utf8())))
        .filter(F.isnotnull("col"))
        .orderBy(F.xxhash64("doc_id", "pos"), "quality", "col")
        .limit(sample_size)
        .toArrow()
    )
    lengths = pc.list_value_length(passages["col"]).to_numpy() // _NUM_FEATURES
    features = pc.list_flatten(passages["col"]).to_numpy().reshape(-1, _NUM_FEATURES)
    pair_offsets = np.append(lengths_to_offsets(lengths)[:-1:2], len(features))
    line_labels = np.repeat(passages["quality"].to_numpy(), lengths).astype(float)
    return fit_crf(SequenceBatch(features, pair_offsets), line_labels, penalty)


def quality_score(model: LinearChainCRF, text: Column | str = "text") -> Column:
    """Return a text's quality score from 0 to 1. Null, empty or blank text scores 0."""

    def score_quality(texts: list[str]) -> pa.Array:
        sequences, _, lengths = _build_line_sequences(texts)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(sequences.bounds))
        weighted_sums = np.bincount(
            text_indices, lengths * model.marginals(sequences), len(texts)
        )
        return pa.array(
            weighted_sums / np.bincount(text_indices, lengths, len(texts)).clip(1)
        )

    return make_chunked_udf(score_quality, "double")(sanitize_utf8(text))


def classify_quality(
    docs: DataFrame, model: LinearChainCRF, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, `quality_score` as ``score``, and ``predicted`` (1 if good)."""
    scored_df = docs.select("doc_id", quality_score(model).alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: LinearChainCRF, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows with `quality_score` >= `threshold` unchanged, including duplicates."""
    return docs.filter(quality_score(model) >= threshold)


def label_lines(docs: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return ``doc_id``, 1-based ``line_no``, ``p_good`` and ``is_good`` per non-blank line."""

    def score_lines(texts: list[str]) -> pa.Array:
        sequences, line_numbers, _ = _build_line_sequences(texts)
        line_scores = struct_array(
            line_no=line_numbers, p_good=model.marginals(sequences)
        )
        return list_array(sequences.bounds, line_scores)

    score_lines_udf = make_chunked_udf(
        score_lines, "array<struct<line_no: long, p_good: double>>"
    )
    lines_df = docs.select("doc_id", F.inline_outer(score_lines_udf(sanitize_utf8())))
    return lines_df.filter(F.isnotnull("line_no")).withColumn(
        "is_good", F.col("p_good") >= 0.5
    )


def _passages(texts: list[str]) -> pa.Array:
    """Split each text into passages and return the flattened line features of each passage."""
    sequences, _, _ = _build_line_sequences(texts)
    passage_starts = [
        range(*bounds, PASSAGE_LINES)
        for bounds in zip(sequences.bounds, sequences.bounds[1:])
    ]
    offsets = np.array(
        [
            *(start for starts in passage_starts for start in starts),
            len(sequences.features),
        ]
    )
    passages = list_array(offsets * _NUM_FEATURES, sequences.features.ravel())
    return list_array(
        lengths_to_offsets([len(starts) for starts in passage_starts]), passages
    )


def _build_line_sequences(
    texts: Sequence[str],
) -> tuple[SequenceBatch, np.ndarray, np.ndarray]:
    """Return one feature sequence per text, plus each non-blank line's number and length."""
    lines, line_stats, text_offsets = [], [], [0]
    for text in texts:
        seen = set()
        for line_number, line in enumerate(map(str.strip, text.split("\n")), 1):
            if words := line.split():
                line_stats.append(
                    (line_number, len(words), len(set(words)), line in seen)
                )
                seen.add(line)
                lines.append(line)
        text_offsets.append(len(lines))
    line_numbers, words, distinct_words, is_duplicate = (
        np.array(line_stats, np.int64).reshape(-1, 4).T
    )

    code_points, line_offsets = to_code_points(lines)
    lengths = np.diff(line_offsets)
    char_classes = map_characters(code_points, _classify_char)
    bin_indices = (
        np.repeat(np.arange(len(lines)) * len(_CHAR_CLASSES), lengths) + char_classes
    )
    counts = np.bincount(
        bin_indices, minlength=len(lines) * len(_CHAR_CLASSES)
    ).reshape(-1, len(_CHAR_CLASSES))
    # All features are scaled to [0, 1] so that an outlier line cannot dominate the rest.
    features = [
        np.sqrt(counts / lengths[:, None]),
        np.ones(len(lines)),
        lengths / (lengths + 100),
        1 / words,
        np.sqrt(words / lengths),
        (1 - distinct_words / words) ** 2,
        1 - np.log1p(distinct_words) / np.log1p(words),
        is_duplicate,
        char_classes[line_offsets[:-1]] == _CAPITAL,
        char_classes[line_offsets[1:] - 1] == _STOP,
    ]
    return (
        SequenceBatch(np.column_stack(features), np.array(text_offsets)),
        line_numbers,
        lengths,
    )


def _classify_char(character: str) -> int:
    if character.isupper():
        return _CAPITAL
    if character.isspace():
        return _SPACE
    if character in ".?。？":
        return _STOP
    if character in ",;:'\"()-，、":
        return _PAUSE
    category = unicodedata.category(character)[0]
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category, _SYMBOL)
