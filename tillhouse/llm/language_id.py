"""Language identification that models each document as a mixture of languages.

Each language is a distribution over character n-grams. Expectation-maximisation (EM) estimates a
document's mixture proportions. Languages are then added greedily in descending order of proportion
while each improves the log-likelihood by more than a penalty, so a text is only classified as
multilingual on strong evidence. Based on Lui, Lau and Baldwin, "Automatic Detection and
Language Identification of Multilingual Documents" (2014).
"""

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import JobError
from tillhouse.llm.texts import (
    CHUNK_BYTES,
    make_chunked_udf,
    to_code_points,
    map_characters,
    sanitize_utf8,
    iter_chunk_bounds,
)
from tillhouse.sources.scratch import materialize

UNDETERMINED = "und"

# N-grams are hashed into 2**BUCKET_BITS buckets, so a model takes 1 MB per language.
BUCKET_BITS, MAX_LANGUAGES = 18, 256

# Smoothing weights for interpolating with the cross-language mean and a uniform distribution.
_BORROWED, _UNSEEN = 0.01, 0.01

_MIXTURE_TYPE = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A character `order`-gram model whose `likelihoods` has shape (buckets, languages)."""

    languages: Sequence[str]
    likelihoods: np.ndarray
    order: int


def fit_languages(docs: DataFrame, order: int = 4) -> LanguageModel:
    """Fit an n-gram model on all rows with a non-null ``lang``, including duplicates.

    Languages whose texts contain no letters are excluded from the model.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                counts = np.zeros(1 << BUCKET_BITS, np.int64)
                for start, stop in iter_chunk_bounds(
                    pc.binary_length(texts).to_numpy(), CHUNK_BYTES
                ):
                    np.add.at(
                        counts, _ngrams(texts[start:stop].to_pylist(), order)[0], 1
                    )
                buckets = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(buckets)),
                        "bucket": buckets,
                        "n": counts[buckets],
                    }
                )

    ngram_counts = materialize(
        docs.filter(F.isnotnull("lang"))
        .select(F.col("lang").cast("string"), sanitize_utf8().alias("text"))
        .mapInArrow(count_ngrams, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
    )
    distinct_langs = (
        ngram_counts.select("lang").distinct().orderBy("lang").limit(MAX_LANGUAGES + 1)
    )
    languages = [row.lang for row in distinct_langs.collect()]
    if len(languages) > MAX_LANGUAGES:
        raise JobError(
            f"A model holds at most {MAX_LANGUAGES} languages, but lang has more values"
        )

    table = ngram_counts.toArrow()
    lang_indices = pc.index_in(
        table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    frequencies = np.zeros((1 << BUCKET_BITS, len(languages)), np.float32)
    frequencies[table["bucket"].to_numpy(), lang_indices] = table["n"].to_numpy()
    frequencies /= frequencies.sum(axis=0, dtype=float)
    background = (
        _BORROWED * frequencies.sum(axis=1, keepdims=True) / max(len(languages), 1)
    )
    likelihoods = (
        (1 - _BORROWED - _UNSEEN) * frequencies
        + background
        + _UNSEEN / len(frequencies)
    )
    return LanguageModel(languages, likelihoods, order)


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 4.0
) -> DataFrame:
    """Return each row's ``doc_id``, primary language ``lang_pred``, ``score`` and ``languages``.

    ``languages`` lists each ``lang`` and its ``share`` of the text, sorted by descending share and
    then by name; ``score`` is the top share. An additional language is included only if it improves
    the log-likelihood by more than `penalty` * log(1 + n-gram count).

    Null texts and texts without letters are labelled ``und`` with score 0, as are all texts if the
    model has no languages.
    """

    def infer_languages(texts: list[str]) -> pa.Array:
        buckets, offsets = _ngrams(texts, model.order)
        mixtures = []
        for text, (start, stop) in zip(texts, pairwise(offsets)):
            selected = []
            if model.languages and any(map(str.isalpha, text)):
                unique_buckets, counts = np.unique(
                    buckets[start:stop], return_counts=True
                )
                likelihoods = model.likelihoods.take(unique_buckets, axis=0).T.astype(
                    float, order="C"
                )
                selected = _select_languages(likelihoods, counts.astype(float), penalty)
            mixtures.append(
                [(model.languages[lang_index], share) for lang_index, share in selected]
            )
        return pa.array(mixtures, _MIXTURE_TYPE)

    mixture_udf = make_chunked_udf(
        infer_languages, "array<struct<lang: string, share: double>>"
    )
    primary = F.get("languages", 0)
    return docs.select(
        "doc_id", mixture_udf(sanitize_utf8()).alias("languages")
    ).select(
        "doc_id",
        F.coalesce(primary["lang"], F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce(primary["share"], F.lit(0.0)).alias("score"),
        "languages",
    )


def _ngrams(texts: Sequence[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of all n-grams containing a letter, and each text's offset into them.

    Hashing is case-insensitive and treats anything but letters and combining marks as a space.
    """
    padding = " " * (order - 1)
    code_points, offsets = to_code_points(
        [*(padding + text for text in texts), padding]
    )
    letters = map_characters(code_points, _normalize_char).astype(np.uint32)
    hashes = np.zeros(offsets[-2], np.uint32)
    for i in range(order):
        hashes += letters[i : i + len(hashes)]
        hashes *= np.uint32(0x9E3779B1)
    valid_indices = np.flatnonzero(hashes)
    return hashes[valid_indices] >> (32 - BUCKET_BITS), np.searchsorted(
        valid_indices, offsets[:-1]
    )


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def _select_languages(
    likelihoods: np.ndarray, counts: np.ndarray, penalty: float
) -> list[tuple[int, float]]:
    """Select rows of `likelihoods` by penalised likelihood and return (index, proportion) pairs."""
    ranked = np.argsort(-mixture_proportions(likelihoods, counts), kind="stable")
    proportions = np.ones(1)
    log_likelihood = np.log(likelihoods[ranked[0]]) @ counts
    min_gain = penalty * math.log1p(counts.sum())
    for num_languages in range(2, len(ranked) + 1):
        candidate = likelihoods[ranked[:num_languages]]
        candidate_proportions = mixture_proportions(candidate, counts)
        candidate_log_likelihood = np.log(candidate_proportions @ candidate) @ counts
        if candidate_log_likelihood - min_gain <= log_likelihood:
            break
        proportions = candidate_proportions
        log_likelihood = candidate_log_likelihood
    return sorted(
        zip(ranked.tolist(), proportions.tolist()), key=lambda pair: (-pair[1], pair[0])
    )


def mixture_proportions(
    likelihoods: np.ndarray, counts: np.ndarray, tolerance: float = 1e-3
) -> np.ndarray:
    """Estimate mixture proportions for the rows of `likelihoods` by EM, given per-column counts."""
    frequencies = counts / counts.sum()
    proportions = np.full(len(likelihoods), 1 / len(likelihoods))
    while True:
        # EM step: split each n-gram's frequency by its posterior, then sum per language.
        previous = proportions
        proportions = proportions * (
            likelihoods @ (frequencies / (proportions @ likelihoods))
        )
        if (proportions - previous).max() < tolerance:
            return proportions / proportions.sum()
