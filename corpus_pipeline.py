"""Turn raw documents into training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes the session, the previous stage's output, and the data lake directory. All but
the last preserve the input columns, including extra ones. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py LAKE OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe, mixing, pii, quality, queries, simhash
from tillhouse.session import build_session
from tillhouse.sources.scratch import IterationCheckpointer


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null, empty and blank texts.

    The classifier is trained on the lake's ``labels`` table. If no labels apply, all non-blank
    texts are kept. Duplicates are not removed.
    """
    return quality.filter_by_quality(
        docs, queries.train_quality_model_from_lake(spark, docs, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact or near-duplicate texts.

    Null and empty texts form one group. Fully identical rows are deduplicated too.
    """
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashSettings(shingle_words=3, radius=2)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with type placeholders. All rows are kept; null and empty texts are unchanged."""
    return pii.redact_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to match their weights. Each document appears zero to three times.

    A document on the boundary of a sampled block is trimmed to the words inside that block. Null
    counts as its own source, texts without words are dropped, and duplicate rows are treated as
    separate documents.
    """
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    ).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids`` and ``n_tokens``.

    Null and empty texts have no tokens. ``decoded_sha256`` is the digest of the decoded ids, so it
    matches the digest of the original text.
    """
    return bpe.encode_documents(
        docs, queries.load_default_merges(), round_trip=True
    ).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the lake's ``documents`` table, checkpointing to Parquet after each."""
    docs = queries.read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a lake's documents into training tokens."
    )
    parser.add_argument("lake", help="the folder of the documents and labels tables")
    parser.add_argument("output", help="a new folder for the tokens, as Parquet")
    options = parser.parse_args()
    run(build_session(), options.lake).write.parquet(options.output)
