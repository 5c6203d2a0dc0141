"""Score whole documents with a recurrent language model trained on the corpus itself.

Tokens are ASCII-lowercased words, plus one end-of-document token. The most frequent tokens each get a
dedicated network unit, and the rest are hashed by suffix into shared units. A token's probability is the
predicted probability of its unit times the token's smoothed share of that unit. The vocabulary is therefore
unbounded: the network has a fixed size, while the full token counts stay in a table.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010). Training documents are
hash-partitioned into shards. Each task trains a model replica on its shard, and Spark averages the replicas.
Each round starts from the previous round's averaged weights and uses four times as many shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmill.llm.batches import (
    LOWERCASE_TABLE,
    sizes_to_offsets,
    slices_by_size,
    mix64,
    split_batches,
)
from riskmill.llm.documents import document_key
from riskmill.llm.gru import NUM_UNITS, Weights, init_weights, log_likelihoods, train
from riskmill.operators.skew import HotKeys, skew_join, get_shuffle_partitions
from riskmill.sinks.scratch import MaterializedTable, ScratchSpace

# Additive smoothing: the pseudocount for every token, including those unseen in training.
SMOOTHING = 0.5
# Limits on the number and byte length of tokens whose counts are broadcast. The rest are looked up with a join.
COMMON_TOKENS = 1 << 18
_COMMON_TOKEN_BYTES = 64

# Cannot collide with a real word, because words are lowercased.
_END_TOKEN = b"END"
_ENDINGS = 256
_TEXT_BYTES = 8 << 20
_TOKENS_IN_MEMORY = 6_000_000
_WAVE_GROWTH = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Hidden state size and training hyperparameters. ``shard_tokens`` is the average token count per shard."""

    hidden: int = 16
    learning_rate: float = 0.03
    shard_tokens: int = 1_500_000
    seed: int = 0


def score_documents(
    documents: DataFrame,
    held_out: Column | None = None,
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on all documents except those where ``held_out`` is true, then score every document.

    The result has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    and two log10 probabilities of the whole text: ``base_score`` from unigram counts alone, and ``score``
    from the network. A null or empty text consists of just the end token. Duplicate rows are all counted and
    scored, ids may be null, other columns are ignored, and empty input returns no rows. With no training
    data, the scores depend only on the smoothing.
    """
    scratch = ScratchSpace(documents.sparkSession, "language-model")
    is_held_out = F.lit(False) if held_out is None else held_out.eqNullSafe(True)
    texts = documents.select(
        F.col("doc_id").cast("long"),
        document_key(),
        is_held_out.alias("held_out"),
        "text",
    )
    counts = scratch.save(
        _count_tokens(texts.filter("NOT held_out")),
        tokens=F.coalesce(F.sum("count"), F.lit(0)),
    )
    vocabulary = Vocabulary.of(counts)
    encoded = scratch.save(
        _encode(texts, vocabulary).withColumn("row", F.monotonically_increasing_id())
    ).rows

    total_tokens = counts.totals["tokens"]
    weights = _fit(
        encoded.filter("NOT held_out"), vocabulary.unit_counts, total_tokens, training
    )
    rare_tokens = skew_join(
        encoded.select("row", F.explode("rare").alias("token")), counts.rows, ["token"]
    )
    known_count = F.count("*").alias("rare_known")
    rare_stats = rare_tokens.groupBy("row").agg(
        known_count, F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("rare_gain")
    )
    log_counts = f"n_tokens * log10({SMOOTHING}D) + gain + coalesce(rare_gain, 0)"
    return (
        _score_units(encoded, weights, vocabulary.unit_counts)
        .join(rare_stats, "row", "left")
        .selectExpr(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_common + coalesce(rare_known, 0) AS n_known",
            f"{total_tokens}L AS train_tokens",
            f"{log_counts} - n_tokens * log10({total_tokens + SMOOTHING * (counts.count + 1)}D) AS base_score",
            f"{log_counts} + per_count AS score",
        )
    )


@dataclass(frozen=True)
class Vocabulary:
    """The common ``tokens`` with their ``counts`` and ``units``, plus the total smoothed token count per unit."""

    tokens: pa.Array
    counts: np.ndarray
    units: np.ndarray
    unit_counts: np.ndarray

    @classmethod
    def of(cls, counts: MaterializedTable) -> Vocabulary:
        """Build a vocabulary using the lowest count cutoff that fits ``COMMON_TOKENS``. The top tokens get dedicated units."""
        short_tokens = counts.rows.filter(F.length("token") <= _COMMON_TOKEN_BYTES)
        histogram = (
            short_tokens.groupBy("count")
            .agg(F.count("*"))
            .orderBy(F.desc("count"))
            .limit(COMMON_TOKENS)
            .collect()
        )
        cutoffs = [
            count
            for (count, _), n in zip(histogram, accumulate(n for _, n in histogram))
            if n <= COMMON_TOKENS
        ]
        is_end = F.col("token") == F.lit(_END_TOKEN)
        selected = short_tokens.filter(
            is_end | (F.col("count") >= min(cutoffs, default=math.inf))
        ).withColumn("is_end", is_end)
        common = selected.toArrow().sort_by(
            [("is_end", "descending"), ("count", "descending"), ("token", "ascending")]
        )

        num_dedicated = min(len(common), NUM_UNITS - _ENDINGS)
        common_counts = common["count"].to_numpy()
        units = common["ending"].to_numpy().astype(np.uint16)
        unit_counts = np.full(NUM_UNITS, SMOOTHING)
        for suffix_unit, total, num_distinct in (
            counts.rows.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
        ):
            unit_counts[suffix_unit] += total + SMOOTHING * num_distinct
        np.subtract.at(
            unit_counts,
            units[:num_dedicated],
            common_counts[:num_dedicated] + SMOOTHING,
        )
        unit_counts[:num_dedicated], units[:num_dedicated] = common_counts[
            :num_dedicated
        ] + SMOOTHING, np.arange(num_dedicated)
        return cls(
            common["token"].combine_chunks().cast(pa.binary()),
            common_counts,
            units,
            unit_counts,
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the dictionary of distinct tokens, each token's dictionary index, and each text's token offset."""
    lowercased = (
        text.translate(LOWERCASE_TABLE)
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    )
    terminated = pa.array([(text + b" " + _END_TOKEN).lstrip() for text in lowercased])
    token_lists = pc.ascii_split_whitespace(terminated.view(pa.string()))
    tokens = token_lists.values.view(pa.binary()).dictionary_encode()
    return tokens.dictionary, tokens.indices.to_numpy(), token_lists.offsets.to_numpy()


def _suffix_units(tokens: pa.Array) -> np.ndarray:
    """Hash each token's last three bytes to a shared unit. Suffixes capture language, inflection and punctuation."""
    suffixes = pc.binary_slice(tokens, -3).dictionary_encode()
    values = np.array(
        [int.from_bytes(suffix, "big") for suffix in suffixes.dictionary.to_pylist()],
        np.uint64,
    )
    return (NUM_UNITS - 1 - mix64(values) % np.uint64(_ENDINGS)).astype(np.int32)[
        suffixes.indices.to_numpy()
    ]


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _TEXT_BYTES):
            tokens, token_ids, _ = _tokenize(batch["text"])
            yield pa.record_batch(
                {
                    "token": tokens,
                    "ending": _suffix_units(tokens),
                    "count": np.bincount(token_ids),
                }
            )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "token binary, ending int, count long"
    )
    return partial_counts.groupBy("token", "ending").agg(F.sum("count").alias("count"))


def _encode(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each text as ``units`` and ``rare`` tokens. ``gain`` sums the common tokens' log10 count ratios to an unseen token."""
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(
        (vocabulary.tokens, vocabulary.counts, vocabulary.units)
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_tokens, common_counts, common_units = broadcast_vocab.value
        for batch in split_batches(batches, _TEXT_BYTES):
            tokens, token_ids, offsets = _tokenize(batch["text"])
            matches = pc.index_in(common_tokens, tokens)
            common_ids = matches.drop_null().to_numpy()
            in_batch = matches.is_valid().to_numpy(zero_copy_only=False)
            units, gains = _suffix_units(tokens).astype("<u2"), np.zeros(len(tokens))
            units[common_ids], gains[common_ids] = common_units[in_batch], np.log10(
                common_counts[in_batch] / SMOOTHING + 1
            )
            token_gains = gains[token_ids]
            rare_positions = np.flatnonzero(token_gains == 0)
            rare_offsets = np.searchsorted(rare_positions, offsets)
            columns = {
                "n_common": np.diff(offsets - rare_offsets),
                "gain": np.add.reduceat(token_gains, offsets[:-1]),
                "units": pa.array(
                    [
                        sequence.tobytes()
                        for sequence in np.split(units[token_ids], offsets[1:-1])
                    ]
                ),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, tokens.take(token_ids[rare_positions])
                ),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "key", "held_out")} | columns
            )

    encoded_fields = "n_common long, gain double, units binary, rare array<binary>"
    return texts.mapInArrow(
        encode_partition, f"doc_id long, key string, held_out boolean, {encoded_fields}"
    )


def _fit(
    encoded: DataFrame, unit_counts: np.ndarray, tokens: int, training: TrainingConfig
) -> Weights:
    weights = init_weights(unit_counts, training.hidden, training.seed)
    num_shards = math.ceil(tokens / training.shard_tokens)
    # Salt hot keys with the row id, or all copies of a heavily duplicated document would hash to one shard.
    salt = F.when(HotKeys.find(encoded, ["key"]).contain(["key"]), F.col("row"))
    hashed = encoded.select(
        F.xxhash64(F.lit(training.seed), "key", salt).alias("draw"), "units"
    )
    sharded = hashed.withColumn("shard", F.pmod("draw", F.lit(max(num_shards, 1))))
    start, round_size = 0, 1
    while start < num_shards:
        end = start + round_size if num_shards - start >= 2 * round_size else num_shards
        weights = _train_wave(
            sharded.filter(F.col("shard").between(start, end - 1)),
            weights,
            training.learning_rate,
        )
        start, round_size = end, round_size * _WAVE_GROWTH
    return weights


def _train_wave(shards: DataFrame, weights: Weights, learning_rate: float) -> Weights:
    """Train a model replica on each shard and average the replicas, weighted by token count."""

    def train_replica(shard: pa.Table) -> pa.Table:
        units = np.frombuffer(
            b"".join(shard.sort_by("draw")["units"].to_pylist()), "<u2"
        )
        blocks = np.array_split(units, math.ceil(len(units) / _TOKENS_IN_MEMORY))
        values = np.concatenate(
            [
                tensor.ravel()
                for tensor in train(weights, blocks, learning_rate).values()
            ]
        )
        return pa.table(
            {
                "weight": np.arange(len(values)),
                "value": values,
                "tokens": np.full(len(values), len(units)),
            }
        )

    repartitioned = shards.repartition(get_shuffle_partitions(shards), "shard")
    replicas = repartitioned.groupBy("shard").applyInArrow(
        train_replica, "weight long, value float, tokens long"
    )
    averaged = (
        replicas.groupBy("weight")
        .agg(F.expr("float(sum(double(value) * tokens) / sum(tokens)) AS value"))
        .toArrow()
    )
    if not len(averaged):
        return weights
    offsets = sizes_to_offsets([tensor.size for tensor in weights.values()])[1:-1]
    parts = np.split(averaged.sort_by("weight")["value"].to_numpy(), offsets)
    return {
        name: part.reshape(tensor.shape)
        for (name, tensor), part in zip(weights.items(), parts)
    }


def _score_units(
    encoded: DataFrame, weights: Weights, unit_counts: np.ndarray
) -> DataFrame:
    """Add ``n_tokens`` and ``per_count``, the sum of log10(unit probability / unit count) over the sequence."""
    log_counts = np.log10(unit_counts)
    passthrough_cols = ["row", "doc_id", "held_out", "n_common", "gain"]

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.binary_length(batch["units"]).to_numpy().astype(np.int64) // 2
            for rows in slices_by_size(lengths, _TOKENS_IN_MEMORY):
                sequences = [
                    np.frombuffer(packed, "<u2")
                    for packed in batch["units"][rows].to_pylist()
                ]
                scores = log_likelihoods(weights, sequences) / math.log(10)
                scores -= [log_counts[sequence].sum() for sequence in sequences]
                columns = [
                    *batch[rows].select(passthrough_cols).columns,
                    lengths[rows],
                    scores,
                ]
                yield pa.record_batch(
                    columns, [*passthrough_cols, "n_tokens", "per_count"]
                )

    schema = "row long, doc_id long, held_out boolean, n_common long, gain double, n_tokens long, per_count double"
    return encoded.select(*passthrough_cols, "units").mapInArrow(
        score_partition, schema
    )
