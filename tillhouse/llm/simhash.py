"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

Two documents are connected if the Hamming distance between their 64-bit fingerprints is at most
`radius`. For any `radius` bits, at least one mask in a covering family excludes them all, so every
such pair shares a bucket and none is missed (Pagh, "Locality-sensitive Hashing without False
Negatives", 2016).

Fingerprints are deduplicated first. A bucket too large for one task is split with another covering
family over the bits in which its members may still differ. Each bucket emits only enough edges to
preserve its connected components, never all pairs.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, cycle, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.texts import (
    CHUNK_BYTES,
    CONTENT_KEY,
    WHITE_SPACE,
    make_chunked_udf,
    list_array,
    lengths_to_offsets,
    text_or_empty,
    with_content_key,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.graph import connected_components
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.scratch import materialize

BITS, SEED = 64, 42

_WORD_END = re.compile(rf"{WHITE_SPACE}|\Z".encode())


@dataclass(frozen=True)
class SimHashSettings:
    """Words per shingle, maximum Hamming distance, and maximum fingerprints compared at once.

    Each fingerprint is assigned to 2**(radius + 1) - 1 buckets. `bucket_size` limits how many
    fingerprints a task compares at a time and never affects the result.
    """

    shingle_words: int = 3
    radius: int = 2
    bucket_size: int = 1024

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 1 <= 2**self.radius <= self.bucket_size:
            raise ValueError(
                "Shingles need a word, and buckets room for 2**radius fingerprints"
            )


def simhash(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Return a text's fingerprint as a long: the bits set in over half its XXH64 shingle hashes.

    Only ASCII letters are lowercased. Every occurrence of a shingle is counted. A text with fewer
    than `shingle_words` words is a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_texts(texts: list[bytes]) -> pa.Array:
        majority_bits = np.zeros((len(texts), BITS), bool)
        for row, text in enumerate(texts):
            bit_counts = num_shingles = 0
            for shingles in _iter_shingle_chunks(text, shingle_words):
                hashes = [xxhash.xxh64_digest(shingle, SEED) for shingle in shingles]
                bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(
                    -1, BITS
                )
                bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint32)
                num_shingles = num_shingles + len(hashes)
            majority_bits[row] = bit_counts > num_shingles // 2
        return pa.array(np.packbits(majority_bits).view(">i8").astype(np.int64))

    return make_chunked_udf(fingerprint_texts, "long")(
        text_or_empty(text).cast("binary")
    )


def _iter_shingle_chunks(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield a text's shingles in chunks, reading about `CHUNK_BYTES` of text at a time."""
    words, start, is_short = [], 0, True
    while start < len(text):
        stop = _WORD_END.search(text, start + CHUNK_BYTES).end()
        words, start = words + text[start:stop].lower().split(), stop
        if len(words) >= shingle_words:
            yield map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
            )
            words, is_short = words[len(words) - shingle_words + 1 :], False
    if words and is_short:
        yield [b" ".join(words)]


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, `simhash` as ``fingerprint``, and ``component_id``.

    The component id is the smallest id in the row's connected component, including its own; it is
    null only if all those ids are null. Texts with no words are grouped like any others.
    """
    fingerprint = simhash("text", settings.shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select("doc_id", fingerprint))
    return _with_component_min(fingerprints, "doc_id", "component_id", settings)


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group: the one with the smallest id.

    Null ids sort last. Ties between rows with the same id are broken by content hash.
    """
    keyed_df = with_content_key(docs)
    sort_key = F.struct(
        F.isnull("row.doc_id").alias("has_no_id"), "row.doc_id", *CONTENT_KEY
    )
    fingerprint = simhash("row.text", settings.shingle_words).alias("fingerprint")
    fingerprints = materialize(keyed_df.select(sort_key.alias("identity"), fingerprint))
    canonical_keys = materialize(
        _with_component_min(fingerprints, "identity", "winner", settings)
        .filter(F.col("identity") == F.col("winner"))
        .select(*(f"identity.{name}" for name in CONTENT_KEY))
        .distinct()
    )
    # Each task shuffles only its first row per key, so heavy duplication keeps the shuffle small.
    dedup_window = Window.partitionBy(*CONTENT_KEY).orderBy(
        _hash_non_text_columns("row")
    )
    deduped_df = keyed_df.withColumn(
        "repeat", F.row_number().over(dedup_window)
    ).filter(F.col("repeat") == 1)
    return deduped_df.join(canonical_keys, list(CONTENT_KEY), "semi").select("row.*")


def _hash_non_text_columns(struct_col: str) -> Column:
    return F.xxhash64(
        F.col(struct_col)
        .withField("text", F.isnull(f"{struct_col}.text"))
        .cast("string")
    )


def _with_component_min(
    fingerprints: DataFrame, input_col: str, output_col: str, settings: SimHashSettings
) -> DataFrame:
    """Add `output_col`, the minimum of `input_col` over each fingerprint's connected component."""
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(input_col).alias(output_col))
    )
    edges = build_fingerprint_edges(distinct_df.select("fingerprint"), settings)
    components = connected_components(edges).toDF("fingerprint", "component")
    connected_df = materialize(distinct_df.join(components, "fingerprint"))
    component_mins = materialize(
        connected_df.groupBy("component").agg(F.min(output_col).alias("least"))
    )
    propagated_mins = lookup_join(
        connected_df, component_mins, ["component"], "inner"
    ).select("fingerprint", "least")
    groups = distinct_df.join(propagated_mins, "fingerprint", "left").select(
        "fingerprint", F.coalesce("least", output_col).alias(output_col)
    )
    return lookup_join(fingerprints, groups, ["fingerprint"], "inner")


def build_covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Build masks that all include `fixed_bits`, such that one excludes any `radius` other bits.

    Each free bit is assigned a nonzero binary vector of length radius + 1. Each such vector v
    defines a mask of the bits whose vector has an odd dot product with v. For any `radius` vectors,
    some v has an even dot product with all of them. Unit vectors are assigned first so that every
    mask gains at least one bit.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [1 << bit for bit in range(BITS) if not fixed_bits >> bit & 1]
    return [
        fixed_bits
        + sum(
            bit
            for bit, bit_vector in zip(free_bits, cycle(vectors))
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def build_fingerprint_edges(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges that span the near-duplicate components of distinct ``fingerprint`` values."""
    bucket_cols = ["table", "key"]
    num_tables = len(build_covering_masks(settings.radius))
    df, masks, bucket_levels = fingerprints.withColumn("table", F.lit(0)), [0], []
    while True:
        masks = list(
            chain.from_iterable(
                build_covering_masks(settings.radius, mask) for mask in masks
            )
        )
        mask = F.get(F.lit(np.array(masks, np.uint64).view(np.int64)), "table")
        first_table = F.col("table") * num_tables
        df = df.select(
            "fingerprint",
            F.explode(F.sequence(first_table, first_table + num_tables - 1)).alias(
                "table"
            ),
        ).withColumn("key", F.col("fingerprint").bitwiseAND(mask))
        bucket_sizes = df.groupBy(*bucket_cols).count()
        oversized_df = materialize(
            bucket_sizes.filter(F.col("count") > settings.bucket_size).select(
                *bucket_cols
            )
        )
        if oversized_df.isEmpty():
            bucket_levels.append(df.groupBy(*bucket_cols))
            break
        bucket_levels.append(
            lookup_join(df, oversized_df, bucket_cols, "anti").groupBy(*bucket_cols)
        )
        df = materialize(lookup_join(df, oversized_df, bucket_cols, "semi"))

    @F.arrow_udf("array<long>")
    def find_bucket_roots(buckets: pa.Array) -> pa.Array:
        members = buckets.flatten().to_numpy()
        offsets = lengths_to_offsets(buckets.value_lengths().to_numpy())
        roots = members.copy()
        for start, stop in pairwise(offsets):
            roots[start:stop] = _find_component_roots(
                members[start:stop], settings.radius
            )
        return list_array(offsets, roots)

    members = F.sort_array(F.collect_list("fingerprint")).alias("members")
    return (
        union_all(level.agg(members) for level in bucket_levels)
        .filter(F.size("members") > 1)
        .select(F.inline(F.arrays_zip("members", find_bucket_roots("members"))))
        .toDF("fingerprint", "linked")
        .filter(F.col("fingerprint") != F.col("linked"))
    )


def _find_component_roots(members: np.ndarray, radius: int) -> np.ndarray:
    """Map each fingerprint to the first member of its connected component within the bucket."""
    adjacency = np.bitwise_count((members[:, None] ^ members).view(np.uint64)) <= radius
    roots = adjacency.argmax(axis=1)
    while (
        (new_roots := np.where(adjacency, roots, len(members)).min(axis=1)) < roots
    ).any():
        roots = new_roots[new_roots]
    return members[roots]
