"""Mix sources according to target weights, in blocks with a fixed word count.

1. Each source's documents are concatenated in pseudorandom order and split into blocks.
2. Each output shard samples its per-source slot counts from a multinomial. Probabilities are
   proportional to each source's remaining quota, so shards vary but every target is met.
3. A source's n-th slot maps to a block through that source's pseudorandom permutation. Blocks are
   sampled without replacement within an epoch, and each epoch uses its own permutation.
4. Slots and blocks are joined on block index.

Only sizes and indices are shuffled until the text is requested. No step puts an entire source in
one task or collects the list of sources to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.texts import (
    WHITE_SPACE,
    WORD,
    replace_text,
    splitmix64_mix,
    text_or_empty,
)
from tillhouse.operators.ordered import SplitWindow, rank_rows
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.scratch import materialize

# Each task samples up to this many consecutive shards from its proportional part of every source.
_SHARDS_PER_TASK = 64
_FEISTEL_ROUNDS = 4


@dataclass(frozen=True)
class MixSettings:
    """Settings for sampling a fraction `share` of all words, each at most `max_epochs` times."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """A materialized data mix, with usage, document and block views.

    `rows` holds each document as ``row`` with its ``row_no`` and ``size``. `sources` holds each
    source's ``source_size`` and ``target``. `pieces` maps a row's word range [``first``, ``stop``)
    to an offset (``place``) within a ``shard`` and ``slot``, and records its ``epoch``.
    """

    rows: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return per-row ``doc_id``, ``size``, ``source_size``, ``target`` and words ``taken``."""
        sampled_counts = self.pieces.groupBy("row_no").agg(
            F.sum(_piece_size()).alias("taken")
        )
        doc_sizes = self.rows.select("row_no", "row.doc_id", "size", "source_key")
        targets = self.sources.select("source_key", "source_size", "target", "source")
        return (
            lookup_join(doc_sizes, targets, ["source_key"], "inner")
            .join(sampled_counts, "row_no", "left")
            .select("doc_id", "size", "source_size", "target", "taken", "source")
            .fillna(0, "taken")
        )

    def documents(self) -> DataFrame:
        """Return the mix as a corpus, with one row per document per epoch that samples from it.

        Fully sampled texts are unchanged; the rest keep only their sampled words.
        """
        ranges = F.sort_array(F.collect_list(F.struct("first", "stop")))
        samples = self.pieces.groupBy("row_no", "epoch").agg(
            F.sum(_piece_size()).alias("taken"), ranges.alias("ranges")
        )
        words_with_whitespace = F.regexp_extract_all(
            "row.text", F.lit(f"{WORD}{WHITE_SPACE}*"), 0
        )

        def join_sampled_words(words: Column) -> Column:
            return F.array_join(
                F.flatten(F.transform("ranges", lambda r: _slice_words(words, r))), ""
            )

        partial_text = F.transform(F.array(words_with_whitespace), join_sampled_words)[
            0
        ]
        text = F.when(F.col("taken") == F.col("size"), F.col("row.text")).otherwise(
            partial_text
        )
        return replace_text(self.rows.join(samples, "row_no"), text)

    def blocks(self) -> DataFrame:
        """Return training blocks: the ``words`` and ``source`` for each ``shard`` and ``slot``."""
        piece = F.struct("shard", "slot", "place", "first", "stop")
        pieces_by_row = self.pieces.groupBy("row_no").agg(
            F.collect_list(piece).alias("pieces")
        )
        all_words = F.regexp_extract_all("row.text", F.lit(WORD), 0)

        def attach_words(words: Column) -> Column:
            return F.transform(
                "pieces", lambda p: p.withField("words", _slice_words(words, p))
            )

        sorted_pieces = F.sort_array(F.collect_list(F.struct("place", "words")))
        return (
            self.rows.join(pieces_by_row, "row_no")
            .select(
                "source", F.inline(F.transform(F.array(all_words), attach_words)[0])
            )
            .groupBy("shard", "slot", "source")
            .agg(F.flatten(sorted_pieces["words"]).alias("words"))
        )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight``, cycling through `weights` in name order, nulls last."""
    ranked = rank_rows(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "rank"
    )
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(weights)), weight_index).alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    keep: Sequence[str] = ("*",),
) -> Mix:
    """Sample `docs` so that each ``source`` contributes words in proportion to its ``weight``.

    Targets are capped at `max_epochs` times the source size, and the excess is redistributed to
    the other sources by weight. Each source contributes its target rounded to the nearest word, so
    its final block and its last sampled block may be partial. The result is deterministic for a
    given input and seed.

    Null is treated as a regular source. Sources without a positive weight and texts without words
    are never sampled. Duplicate rows count as separate documents, and duplicate weights are summed.
    Only the columns in `keep` are materialized; `Mix.usage` requires only ``doc_id``.
    """
    rows = materialize(
        docs.select(
            F.struct(*keep).alias("row"),
            F.monotonically_increasing_id().alias("row_no"),
            F.xxhash64("doc_id", "text", F.lit(settings.seed)).alias("shuffled"),
            "source",
            _source_key().alias("source_key"),
            F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size"),
        )
    )
    sources = _with_target_sizes(rows, weights, settings)
    slots = _draw_slots(sources, settings)

    doc_sizes = rows.where(F.col("size") > 0).select(
        "row_no", "source_key", "shuffled", "size"
    )
    source_window = SplitWindow(
        ["source_key"], ["shuffled", "row_no"], is_hot=F.lit(True)
    )
    end = F.col("end")
    block_size = settings.block_words
    start = end - F.col("size")
    block_start = F.col("block") * block_size
    spanned_blocks = F.sequence(_div(start, block_size), _div(end - 1, block_size))
    pieces = (
        source_window.running_sum(doc_sizes, end=F.col("size"))
        .withColumn("block", F.explode(spanned_blocks))
        .join(slots, ["source_key", "block"])
        .withColumn("first", F.greatest(start, block_start) - start)
        .withColumn("stop", F.least(end, block_start + F.col("length")) - start)
        .withColumn("place", F.greatest(start, block_start) - block_start)
        .where(_piece_size() > 0)
        .select("shard", "slot", "place", "epoch", "row_no", "first", "stop")
    )
    return Mix(rows, sources, materialize(pieces))


def _source_key() -> Column:
    return F.xxhash64(F.col("source").cast("string"))


def _piece_size() -> Column:
    return F.col("stop") - F.col("first")


def _slice_words(words: Column, piece: Column) -> Column:
    start = piece["first"].cast("int")
    stop = piece["stop"].cast("int")
    return F.slice(words, start + 1, stop - start)


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _with_target_sizes(
    rows: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's size and target, redistributing until no target exceeds its cap."""
    weight = F.col("weight")
    size = F.col("source_size")
    weights_by_source = weights.where(weight > 0).groupBy(
        _source_key().alias("source_key")
    )
    sources = materialize(
        rows.groupBy("source_key", "source")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights_by_source.agg(F.sum(weight).cast("double").alias("weight")),
            "source_key",
            "left",
        )
        .fillna(0, "weight")
    )
    cap = size * settings.max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (settings.share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _draw_slots(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Assign a source, ``block``, ``epoch`` and ``length`` to each ``shard`` and ``slot``."""
    size = F.col("source_size")
    target_words = F.col("words")
    block_size = settings.block_words
    blocks_per_epoch, partial_epoch_blocks = (
        _div(n + block_size - 1, block_size) for n in (size, target_words % size)
    )
    quotas = (
        sources.select(
            "source_key", size, F.round("target").cast("long").alias("words")
        )
        .where(target_words > 0)
        .withColumn(
            "draws", _div(target_words, size) * blocks_per_epoch + partial_epoch_blocks
        )
    )
    num_shards = max(
        1,
        math.ceil((quotas.agg(F.sum("draws")).first()[0] or 0) / settings.shard_blocks),
    )
    num_tasks = math.ceil(num_shards / _SHARDS_PER_TASK)
    shards_per_task = math.ceil(num_shards / num_tasks)
    return (
        distribute_draws(quotas, num_tasks)
        .groupBy("task")
        .applyInPandas(
            lambda task_quotas: _fill_shards(task_quotas, shards_per_task, settings),
            "shard long, slot long, source_key long, block long, epoch long, length long",
        )
    )


def distribute_draws(quotas: DataFrame, tasks: int) -> DataFrame:
    """Split each source's ``draws`` evenly, returning ``first_draw`` and ``draws`` per ``task``.

    Rows are emitted only for tasks that sample from a source, so the cost scales with the number
    of draws regardless of the number of sources and tasks.
    """
    draws = F.col("draws")
    split_index = F.col("turn")
    task = F.col("task")
    # Offset the rounding per source so that small sources don't all land in the same task.
    offset = F.pmod("source_key", F.lit(tasks))

    def count_draws_before(task_id: Column) -> Column:
        return _div(draws * task_id + offset, tasks)

    task_for_draw = _div((split_index + 1) * tasks - offset - 1, draws)
    return (
        quotas.withColumn(
            "turn", F.explode(F.sequence(F.lit(0), F.least(draws, F.lit(tasks)) - 1))
        )
        .withColumn("task", F.when(draws < tasks, task_for_draw).otherwise(split_index))
        .withColumn("first_draw", count_draws_before(task))
        .withColumn("draws", count_draws_before(task + 1) - F.col("first_draw"))
        .drop("turn")
    )


def _fill_shards(
    quotas: pd.DataFrame, num_shards: int, settings: MixSettings
) -> pd.DataFrame:
    """Distribute one task's draws across its shards and map each draw to a block."""
    quotas, task = quotas.sort_values("source_key"), int(quotas["task"].iloc[0])
    rng = np.random.default_rng([settings.seed, task])
    remaining = quotas["draws"].to_numpy(copy=True)
    assignments = []
    for shards_left in range(num_shards, 0, -1):
        counts = multinomial_counts(
            rng, math.ceil(remaining.sum() / shards_left), remaining
        )
        remaining -= counts
        assignments.append(rng.permutation(np.repeat(np.arange(len(quotas)), counts)))

    slots = quotas.iloc[np.concatenate(assignments)].reset_index(drop=True)
    keys = slots["source_key"].to_numpy()
    sizes = slots["source_size"].to_numpy()
    draw_indices = (
        slots["first_draw"] + slots.groupby("source_key").cumcount()
    ).to_numpy()
    block_size = settings.block_words
    epochs, blocks = np.divmod(draw_indices, (sizes + block_size - 1) // block_size)
    lengths = (
        np.minimum(sizes, slots["words"].to_numpy() - epochs * sizes)
        - blocks * block_size
    )
    # Keep a source's partial block last so that an epoch's first n blocks have a known size.
    is_full = blocks < sizes // block_size
    seeds = splitmix64_mix(
        splitmix64_mix((keys + settings.seed).view(np.uint64)) + epochs.view(np.uint64)
    )
    blocks[is_full] = permute(
        blocks[is_full], (sizes // block_size)[is_full], seeds[is_full]
    )
    return pd.DataFrame(
        {
            "shard": np.repeat(
                task * num_shards + np.arange(num_shards),
                [len(shard) for shard in assignments],
            ),
            "slot": np.concatenate([np.arange(len(shard)) for shard in assignments]),
            "source_key": keys,
            "block": blocks,
            "epoch": epochs,
            "length": lengths.clip(max=block_size),
        }
    )


def multinomial_counts(
    rng: np.random.Generator, num_slots: int, quotas: np.ndarray
) -> np.ndarray:
    """Sample `num_slots` slots in proportion to `quotas`, resampling any that exceed a quota."""
    counts = np.zeros_like(quotas)
    while num_unfilled := num_slots - counts.sum():
        remaining = quotas - counts
        counts += np.minimum(
            rng.multinomial(num_unfilled, remaining / remaining.sum()), remaining
        )
    return counts


def permute(indices: np.ndarray, sizes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of range(size) determined by its seed.

    Uses a Feistel network over the next power of four, cycle walking until the index is back in
    range, so the permutation is never materialized.
    """
    half_bits = (np.frexp(sizes)[1].astype(np.uint64) + 1) // 2
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        shift = half_bits[pending]
        mask = (np.uint64(1) << shift) - 1
        left = permuted[pending] >> shift
        right = permuted[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = (
                right,
                left
                ^ splitmix64_mix(splitmix64_mix(seeds[pending] + round_index) + right)
                & mask,
            )
        permuted[pending] = left << shift | right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted.astype(np.int64)
