"""Reports that run the operators on a lake's ``documents``, ``labels`` and ``embeddings`` tables.

Each report takes a Spark session and the lake directory, and returns results for every document
or query.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe, mixing, pii, pivot_search, quality, secret_scan, simhash
from tillhouse.llm.crf import LinearChainCRF
from tillhouse.llm.cross_entropy import cross_entropy_difference
from tillhouse.llm.language_id import fit_languages, identify_languages
from tillhouse.llm.spans import SpanRule, format_spans
from tillhouse.sources.paths import SharedPath

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "byte_bpe_50k.json"

# The fold each model holds out from training for evaluation, as (fold, num_folds).
QUALITY_TEST_FOLD = (0, 5)
LANGUAGE_TEST_FOLD = (2, 4)


def read_table(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    return spark.read.parquet((SharedPath(spark, lake_dir) / f"{name}.parquet").pattern)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to `fold` (CRC-32 of its string form); false if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def train_quality_model_from_lake(
    spark: SparkSession, docs: DataFrame, lake_dir: str
) -> LinearChainCRF:
    """Train the quality model on `docs` using the lake's labels, excluding the test fold."""
    labels = read_table(spark, lake_dir, "labels").filter(~in_fold(*QUALITY_TEST_FOLD))
    return quality.fit_quality_model(docs, labels)


def load_default_merges(tokenizer_dir: str | None = None) -> bpe.MergeList:
    """Load BPE merges from `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.load_merge_list(os.path.join(directory, TOKENIZER_FILE))


def nearest_vectors(
    spark: SparkSession,
    lake_dir: str,
    k: int = 5,
    query_stride: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Return the top `k` inner products for each vector whose id is divisible by `query_stride`.

    Vectors are first quantized to `scale` levels per unit, which makes scores and ties exact.
    """
    vectors = read_table(spark, lake_dir, "embeddings")
    vectors = vectors.withColumn("embedding", pivot_search.quantize("embedding", scale))
    queries = vectors.filter(F.col("vec_id") % query_stride == 0)
    return pivot_search.search_top_k(
        queries, pivot_search.build_pivot_index(vectors), k
    )


def document_quality(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each document's quality ``score``, ``predicted`` label and ``held_out`` flag."""
    docs = read_table(spark, lake_dir, "documents")
    predictions = quality.classify_quality(
        docs, train_quality_model_from_lake(spark, docs, lake_dir)
    )
    held_out = in_fold(*QUALITY_TEST_FOLD).alias("held_out")
    return predictions.select("doc_id", held_out, "score", "predicted")


def likeness_to_good_text(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each document's cross-entropy difference, using those labelled good as the target."""
    target_ids = (
        read_table(spark, lake_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )
    return cross_entropy_difference(
        read_table(spark, lake_dir, "documents"), target_ids
    )


def source_mix(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix weighted by `SOURCE_WEIGHTS`."""
    docs = read_table(spark, lake_dir, "documents")
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, keep=["doc_id"]).usage()


def token_digests(
    spark: SparkSession, lake_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, lake_dir, "documents")
    return bpe.encode_documents(
        docs, load_default_merges(tokenizer_dir), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest for the base rules, plus all spans."""
    spans_df = secret_scan.find_secrets(read_table(spark, lake_dir, "documents"))
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    base_spans = F.filter("spans", lambda span: span["kind"].isin(base_kinds))
    return _build_span_report(
        spans_df.withColumn("base_spans", base_spans), secret_scan.BASE_RULES
    )


def personal_data_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest for the seed rules, plus all spans."""
    spans_df = pii.find_personal_data(read_table(spark, lake_dir, "documents"))
    return _build_span_report(spans_df, pii.SEED_RULES)


def _build_span_report(
    spans_df: DataFrame, base_rules: Sequence[SpanRule]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("base_spans", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    return spans_df.select(
        "doc_id",
        *(count_spans(rule.kind) for rule in base_rules),
        F.sha2(format_spans(F.col("base_spans")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each document's predicted languages and whether its ``lang`` was ``held_out``."""
    docs = read_table(spark, lake_dir, "documents")
    held_out = in_fold(*LANGUAGE_TEST_FOLD)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    all_languages = F.array_join(F.col("languages.lang"), ",").alias("languages")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", all_languages
    )


def near_duplicates(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, lake_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
