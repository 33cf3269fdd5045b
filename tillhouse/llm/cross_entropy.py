"""Score documents by the cross-entropy difference of two matched n-gram models.

The target model is trained on the target texts and the background model on all documents. They
share the same order, smoothing and vocabulary: words that recur in the target, with all others
mapped to one unknown token. A document's score is its mean per-token loss under the target model
minus that under the background model (Moore and Lewis, "Intelligent Selection of Language Model
Training Data", 2010). Lower scores mean greater similarity to the target.

The vocabulary and counts grow with the corpus, so neither is collected, broadcast or pruned. Texts
are tokenized once into bucketed blocks that are never reshuffled. Each block sends its distinct
n-grams and their counts to the shards that own their 64-bit hashes, and receives the corpus-wide
counts. If the number of shards exceeds the fan-out limit, requests are routed through relays,
which aggregate them and then scatter the responses back. This way no task receives requests from
every block, even for the most frequent n-gram.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.texts import (
    iter_run_bounds,
    list_array,
    sanitize_utf8,
    iter_chunk_bounds,
    splitmix64_mix,
)
from tillhouse.operators.skew import select_join_keys, lookup_join, shuffle_partitions
from tillhouse.sources.scratch import materialize, materialize_bucketed

_MODELS = ("target", "background")
_SPECIAL_TOKENS = _END, _UNKNOWN = 0, 1

# Blocks and shards exchange integer arrays compressed by `_pack`. A relay's id is the ``shard`` of
# its incoming requests and the ``block`` of its outgoing requests.
_REQUEST_SCHEMA = "block long, shard int, keys binary, counts binary"


@dataclass(frozen=True)
class NgramSettings:
    """Hyperparameters for both models, and partitioning settings.

    A word is in the vocabulary if it occurs at least `min_count` times in the target. `weight`
    interpolates each order's relative frequency with the next lower order. A task holds about
    `block_bytes` of text, or the n-grams of `shard_tokens` tokens, at a time, and splits them into
    at most `fan_out` requests. These last three settings don't affect the results.
    """

    order: int = 2
    min_count: int = 2
    weight: float = 0.5
    block_bytes: int = 6 << 20
    shard_tokens: int = 2_000_000
    fan_out: int = 4096

    def __post_init__(self) -> None:
        if self.order < 1 or self.fan_out < 2:
            raise ValueError(
                "An n-gram needs a word, and questions at least two ways to go"
            )


@dataclass(frozen=True)
class _Hop:
    """One routing stage towards the shards: the number of hash `ranges` and `receivers` per range.

    The next hop splits each range into `fan_out` subranges. The last has one receiver per range.
    """

    fan_out: int
    ranges: int
    receivers: int

    @classmethod
    def first(cls, n_shards: int, max_fan_out: int) -> "_Hop":
        n_hops = next(n for n in count(1) if max_fan_out**n >= n_shards)
        fan_out = next(n for n in count(1) if n**n_hops >= n_shards)
        return cls(fan_out, fan_out, fan_out ** (n_hops - 1))

    def onward(self) -> "_Hop":
        return _Hop(
            self.fan_out, self.ranges * self.fan_out, self.receivers // self.fan_out
        )


def cross_entropy_difference(
    docs: DataFrame, target: DataFrame, settings: NgramSettings = NgramSettings()
) -> DataFrame:
    """Score each row against `target`, which holds external ``text`` or else ``doc_id`` values.

    Returns ``doc_id``, ``n_words``, ``target_entropy`` and ``background_entropy`` in bits per
    token, and their difference as ``score``. Tokens are lowercased, whitespace-separated words
    followed by an end token. Null or empty text has only the end token.

    Each token is scored with leave-one-out counts, so neither model favours its training texts.
    Duplicate rows are each counted, and a null id never matches the target. With an empty target,
    all words are out of vocabulary and the scores carry no information about them.
    """
    blocks = _build_tokenized_blocks(docs, target, settings.block_bytes)
    target_positions = materialize(_locate_target_documents(blocks, target))
    n_tokens, background_size = blocks.agg(
        F.sum("n_tokens"), F.sum("n_background")
    ).first()
    n_keys = (n_tokens or 0) * max(settings.order - 1, 1)
    n_shards = max(
        math.ceil(n_keys / settings.shard_tokens), shuffle_partitions(blocks)
    )
    hop = _Hop.first(n_shards, settings.fan_out)

    def map_blocks(
        func: Callable[[_Block], pa.Table], schema: str, *message_dfs: DataFrame
    ) -> DataFrame:
        messages = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), message_dfs
        )
        cogrouped = blocks.groupBy("block").cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda row, group: func(_Block(row, group, settings)), schema
        )

    vocabulary = materialize(
        _query_shards(
            map_blocks(
                lambda block: block.word_questions(hop),
                _REQUEST_SCHEMA,
                target_positions,
            ),
            hop,
            partial(_lookup_vocabulary, min_count=settings.min_count),
            "known binary, n_known long, n_target long",
        )
    )
    n_known, target_size = vocabulary.agg(F.sum("n_known"), F.sum("n_target")).first()
    requests = map_blocks(
        lambda block: block.ngram_questions(hop),
        _REQUEST_SCHEMA,
        target_positions,
        vocabulary,
    )
    totals = _query_shards(requests, hop, _lookup_ngram_counts, "totals binary")
    scored = map_blocks(
        lambda block: block.entropies(
            [target_size, background_size], n_known + len(_SPECIAL_TOKENS)
        ),
        f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, "
        "target_entropy double, background_entropy double",
        target_positions,
        vocabulary,
        totals,
    )
    return scored.withColumn(
        "score", F.col("target_entropy") - F.col("background_entropy")
    )


def _query_shards(
    questions: DataFrame,
    hop: _Hop,
    handler: Callable[[pa.Table], pa.Table],
    response_schema: str,
) -> DataFrame:
    """Route requests to their shards and return one row per request, produced by `handler`."""
    schema = f"block long, shard int, {response_schema}"
    n_partitions = max(hop.fan_out, shuffle_partitions(questions))

    def map_receivers(
        requests: DataFrame, func: Callable, output_schema: str
    ) -> DataFrame:
        # Assign receivers to partitions round-robin; hash partitioning would cause collisions.
        grouped = requests.repartitionById(n_partitions, "shard").groupBy("shard")
        return grouped.applyInArrow(lambda group: func(group), output_schema)

    if hop.receivers == 1:
        return map_receivers(questions, handler, schema)
    questions = materialize(questions)
    next_hop = hop.onward()
    merged = map_receivers(
        questions, partial(_relay_requests, hop=next_hop), _REQUEST_SCHEMA
    )
    relay_responses = _query_shards(merged, next_hop, handler, response_schema)
    by_relay = relay_responses.withColumn("block", F.col("block").cast("int")).groupBy(
        "block"
    )
    cogrouped = questions.groupBy("shard").cogroup(by_relay)
    return cogrouped.applyInArrow(
        lambda requests, responses: _relay_responses(requests, responses), schema
    )


def _build_tokenized_blocks(
    docs: DataFrame, target: DataFrame, block_bytes: int
) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for start, stop in iter_chunk_bounds(sizes, block_bytes):
                yield _tokenize(batch[start:stop])

    texts = docs.select(
        "doc_id", sanitize_utf8().alias("text"), F.lit(False).alias("is_outside")
    )
    if "text" in target.columns:
        texts = texts.union(target.select(F.lit(None), sanitize_utf8(), F.lit(True)))
    blocks = texts.mapInArrow(
        tokenize,
        f"doc_ids array<{dict(texts.dtypes)['doc_id']}>, lengths binary, is_outside binary, "
        "words binary, tokens binary, n_tokens long, n_background long",
    )
    return materialize_bucketed(
        blocks.withColumn("block", F.monotonically_increasing_id()), "block"
    )


def _locate_target_documents(blocks: DataFrame, target: DataFrame) -> DataFrame:
    """Collect, per block, the positions of documents whose ids are in `target`, as ``named``."""
    positions = blocks.select("block", F.posexplode("doc_ids").alias("place", "doc_id"))
    if "text" in target.columns:
        positions = positions.limit(0)
    else:
        positions = lookup_join(
            positions, select_join_keys(target, ["doc_id"]), ["doc_id"], "semi"
        )
    return positions.groupBy("block").agg(F.collect_list("place").alias("named"))


def _tokenize(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Tokenize a batch into one row: ``words`` holds sorted hashes and ``tokens`` indexes them."""
    split = pc.utf8_split_whitespace(pc.utf8_lower(docs["text"]))
    is_word = pc.not_equal(split.flatten(), "")
    doc_indices = pc.list_parent_indices(split).filter(is_word).to_numpy()
    word_counts = np.bincount(doc_indices, minlength=len(docs))
    encoded = split.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.array([*map(xxhash.xxh64_intdigest, distinct_words), _END], np.uint64)
    words, inverse = np.unique(hashes, return_inverse=True)
    tokens = np.insert(
        inverse[encoded.indices.to_numpy()], np.cumsum(word_counts), inverse[-1]
    )

    lengths = word_counts + 1
    is_external = docs["is_outside"].to_numpy(zero_copy_only=False)
    arrays = {
        "lengths": lengths,
        "is_outside": is_external,
        "words": words,
        "tokens": tokens,
    }
    return pa.record_batch(
        {
            "doc_ids": list_array(np.array([0, len(docs)]), docs["doc_id"]),
            **{name: [_pack(array)] for name, array in arrays.items()},
            "n_tokens": [len(tokens)],
            "n_background": [lengths[~is_external].sum()],
        }
    )


class _Block:
    """A tokenized block deserialized in a task, with the `messages` addressed to it."""

    def __init__(self, row: pa.Table, messages: pa.Table, settings: NgramSettings):
        self._row = row
        self._messages = messages
        self._settings = settings
        self._words = _unpack(row["words"][0])
        self._tokens = _unpack(row["tokens"][0])
        self._lengths = _unpack(row["lengths"][0])
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._is_scored = _unpack(row["is_outside"][0]) == 0
        is_target = ~self._is_scored
        is_target[pc.list_flatten(messages["named"]).to_numpy()] = True
        # Mask of shape (models, tokens): whether the token is in that model's training data.
        self._is_counted = np.array([is_target, self._is_scored]).repeat(
            self._lengths, axis=1
        )

    def word_questions(self, hop: _Hop) -> pa.Table:
        target_counts = np.bincount(
            self._tokens[self._is_counted[0]], minlength=len(self._words)
        )
        return _build_requests(
            self._row["block"][0], self._words.view(np.uint64), target_counts[None], hop
        )

    def ngram_questions(self, hop: _Hop) -> pa.Table:
        keys, key_indices = self._ngrams()
        indices_by_model = (key_indices[:, mask].ravel() for mask in self._is_counted)
        counts = np.array(
            [np.bincount(indices, minlength=len(keys)) for indices in indices_by_model]
        )
        return _build_requests(self._row["block"][0], keys, counts, hop)

    def entropies(self, corpus_sizes: list[int], vocabulary_size: int) -> pa.Table:
        """Compute each document's mean loss under both models, given `corpus_sizes` in tokens."""
        starts, lengths, (keys, key_indices) = (
            self._starts,
            self._lengths,
            self._ngrams(),
        )
        columns = {"doc_id": self._row["doc_ids"][0].values, "n_words": lengths - 1}
        all_totals = _assemble_responses(self._messages, "totals", len(keys))
        for model, totals, corpus_size, is_counted in zip(
            _MODELS, all_totals, corpus_sizes, self._is_counted
        ):
            counts = totals[key_indices[0]] - is_counted
            likelihood = (counts + 1) / (corpus_size - is_counted + vocabulary_size)
            n_other_docs = counts[starts + lengths - 1]
            for ngram_indices in key_indices[1:]:
                # An n-gram's context is the (n-1)-gram that ends one token earlier.
                context_counts = np.roll(counts, 1)
                context_counts[starts] = n_other_docs
                counts = totals[ngram_indices] - is_counted
                weight = self._settings.weight * (context_counts > 0)
                likelihood = (
                    weight * counts / context_counts.clip(1) + (1 - weight) * likelihood
                )
            columns[f"{model}_entropy"] = (
                np.add.reduceat(-np.log2(likelihood), starts) / lengths
            )
        return pa.table(columns).filter(self._is_scored)

    def _ngrams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted n-gram hashes and the index of the n-gram ending at each token.

        Out-of-vocabulary words map to the unknown token. The index array has one row per order.
        N-grams never cross document boundaries.
        """
        (known,) = _assemble_responses(self._messages, "known", len(self._words))
        is_known = (known > 0) | (self._words == _END)
        tokens = np.where(is_known, self._words, _UNKNOWN).view(np.uint64)[self._tokens]
        hashes = [splitmix64_mix(tokens)]
        for order in range(2, self._settings.order + 1):
            contexts = np.roll(hashes[-1], 1)
            contexts[self._starts] = _END
            hashes.append(splitmix64_mix(splitmix64_mix(contexts + order) + tokens))
        encoded = pa.array(np.concatenate(hashes)).dictionary_encode()
        keys, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
        return keys, inverse.astype(np.int32)[encoded.indices.to_numpy()].reshape(
            len(hashes), -1
        )


def _build_requests(
    sender: pa.Scalar, keys: np.ndarray, counts: np.ndarray, hop: _Hop
) -> pa.Table:
    """Split sorted keys and counts into one request per hash range, delta-encoding the keys."""
    range_ids = ((keys >> 32) * hop.ranges >> 32).view(np.int64)
    spans = [slice(*bounds) for bounds in iter_run_bounds(range_ids)]
    receiver = xxhash.xxh64_intdigest(str(sender).encode()) % hop.receivers
    return pa.table(
        {
            "block": pa.repeat(sender.cast(pa.int64()), len(spans)),
            "shard": np.int32(
                [range_ids[span.start] * hop.receivers + receiver for span in spans]
            ),
            "keys": [
                _pack(np.diff(keys[span].view(np.int64), prepend=0)) for span in spans
            ],
            "counts": [_pack(counts[:, span]) for span in spans],
        }
    )


def _assemble_responses(messages: pa.Table, column: str, n_keys: int) -> np.ndarray:
    """Concatenate the responses to one sender into an array with a column per key, in key order."""
    packed = messages.select(["shard", column]).drop_null().sort_by("shard")[column]
    responses = [_unpack(response) for response in packed]
    n_rows = sum(map(len, responses)) // n_keys
    return np.hstack([response.reshape(n_rows, -1) for response in responses])


def _sum_counts_by_key(
    questions: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return a receiver's distinct keys, their total counts, and each request's key indices."""
    request_keys = [np.cumsum(_unpack(deltas)) for deltas in questions["keys"]]
    keys, inverse = np.unique(
        np.concatenate(request_keys).view(np.uint64), return_inverse=True
    )
    indices_by_request = np.split(
        inverse, np.cumsum([len(chunk) for chunk in request_keys])[:-1]
    )
    n_rows = len(_unpack(questions["counts"][0])) // len(request_keys[0])
    totals = np.zeros((n_rows, len(keys)), np.int64)
    for indices, counts in zip(indices_by_request, questions["counts"]):
        totals[:, indices] += _unpack(counts).reshape(n_rows, -1)
    return keys, totals, indices_by_request


def _relay_requests(questions: pa.Table, hop: _Hop) -> pa.Table:
    """Aggregate a relay's incoming requests and forward them with the relay as the sender."""
    keys, totals, _ = _sum_counts_by_key(questions)
    return _build_requests(questions["shard"][0], keys, totals, hop)


def _relay_responses(questions: pa.Table, responses: pa.Table) -> pa.Table:
    """Split a relay's responses by original request. Extra columns are summed in the first row."""
    payload_column, *sum_columns = responses.drop_columns(
        ["block", "shard"]
    ).column_names
    keys, _, indices_by_request = _sum_counts_by_key(questions)
    values = _assemble_responses(responses, payload_column, len(keys))
    is_first = np.arange(len(questions)) == 0
    return pa.table(
        {
            "block": questions["block"],
            "shard": questions["shard"],
            payload_column: [
                _pack(values[:, indices]) for indices in indices_by_request
            ],
            **{
                name: is_first * pc.sum(responses[name]).as_py() for name in sum_columns
            },
        }
    )


def _lookup_vocabulary(questions: pa.Table, min_count: int) -> pa.Table:
    """Flag each request's in-vocabulary words. The first row also carries the shard's totals."""
    words, (totals,), indices_by_request = _sum_counts_by_key(questions)
    is_known = (totals >= min_count) & (words != _END)
    is_first = np.arange(len(questions)) == 0
    return pa.table(
        {
            "block": questions["block"],
            "shard": questions["shard"],
            "known": [_pack(is_known[indices]) for indices in indices_by_request],
            "n_known": is_first * is_known.sum(),
            "n_target": is_first * totals.sum(),
        }
    )


def _lookup_ngram_counts(questions: pa.Table) -> pa.Table:
    """Return both models' corpus-wide counts for the n-grams in each request."""
    _, totals, indices_by_request = _sum_counts_by_key(questions)
    responses = pa.array([_pack(totals[:, indices]) for indices in indices_by_request])
    return questions.select(["block", "shard"]).append_column("totals", responses)


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle integers (group their bytes by significance) and compress them with zstd."""
    byte_planes = values.astype("<i8", order="C").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(byte_planes.tobytes(), 1)


def _unpack(packed: pa.Scalar) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        8, -1
    )
    return np.ascontiguousarray(byte_planes.T).view("<i8").ravel()
