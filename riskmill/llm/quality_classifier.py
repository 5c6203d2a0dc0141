"""A weakly supervised quality classifier that needs no hand-labelled data.

Overlapping heuristics vote on every document, and a label model estimates their accuracies from those
votes. Its posteriors serve as soft labels for a logistic regression over hashed text features. The trained
classifier runs without the heuristics: it is cheaper, and can score documents on which they all abstain.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmill.llm.batches import HashedWords, combine, mix64, slices_by_text_bytes
from riskmill.llm.documents import text_or_empty
from riskmill.llm.label_model import Heuristic, LabelModel, vote_vector
from riskmill.llm.measures import compute_text_metrics
from riskmill.llm.quality_rules import SURFACE_RULES
from riskmill.operators.skew import get_shuffle_partitions

FEATURE_BITS = 18

# Maps a byte to its character class: "a" for lowercase or non-ASCII, "A" for uppercase, "0" for a digit.
_CHAR_CLASS_TABLE = bytes.maketrans(
    f"{string.ascii_lowercase}{string.ascii_uppercase}{string.digits}\t\n\v\f\r".encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b" " * 5 + b"a" * 128,
)
_SHARD_BYTES = 4 << 20
_MINIBATCH_SIZE = 16
_EPOCHS = 6
_LEARNING_RATE = 2.0
# Initial Adagrad accumulator value. Prevents a feature seen only once or twice from taking a full step.
_DAMPING = 0.01


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression weights for the hashed features, and the label model that produced the training labels."""

    labels: LabelModel
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        heuristics: Sequence[Heuristic] = SURFACE_RULES,
        training_documents: int = 20_000,
        seed: int = 0,
    ) -> QualityClassifier:
        """Fit the label model on all documents, and the classifier on a sample of about ``training_documents``.

        The sample is selected by text hash and deduplicated. Its shards are fitted in parallel
        and their weights averaged. A text with no words is labelled bad. Empty input produces
        a classifier with all-zero weights, which predicts 0.5 for every text.
        """

        def with_votes(df: DataFrame) -> DataFrame:
            metrics = df.select(
                "text",
                F.inline(F.array(compute_text_metrics(F.col("text"), repeats=False))),
            )
            return metrics.withColumn("votes", vote_vector(heuristics))

        texts = documents.select(text_or_empty().alias("text"))
        vote_stats = (
            with_votes(texts)
            .groupBy("votes")
            .agg(F.count("*"), F.sum(F.octet_length("text")))
            .collect()
        )
        label_model = LabelModel.from_counts(
            {tuple(votes): count for votes, count, _ in vote_stats}, len(heuristics)
        )

        sample_fraction = min(
            1.0, training_documents / max(sum(count for _, count, _ in vote_stats), 1)
        )
        num_shards = max(
            math.ceil(
                sample_fraction * sum(size for *_, size in vote_stats) / _SHARD_BYTES
            ),
            1,
        )
        sample_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 11)
        sample = texts.filter(sample_hash < sample_fraction * 2**53).distinct()
        label = F.when(
            F.col("n_words") > 0, label_model.probability(F.col("votes"))
        ).otherwise(0.0)
        labelled = with_votes(sample).select(
            sample_hash.alias("draw"), "text", label.alias("label")
        )
        sharded = labelled.withColumn("shard", F.col("draw") % num_shards).repartition(
            get_shuffle_partitions(labelled), "shard"
        )
        shard_weights = sharded.groupBy("shard").applyInArrow(
            _fit_shard, "feature long, weight double"
        )
        averaged = (
            shard_weights.groupBy("feature")
            .agg((F.sum("weight") / num_shards).alias("weight"))
            .toArrow()
        )
        weights = np.zeros(1 << FEATURE_BITS, np.float32)
        weights[averaged["feature"].to_numpy()] = averaged["weight"].to_numpy()
        return cls(label_model, weights)

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``quality``, the probability that the whole text is good, and ``kept``, true if it meets the threshold.

        A text that is null or has no words scores 0. Rows are scored independently, so ids and duplicates have no effect.
        """
        broadcast_weights = documents.sparkSession.sparkContext.broadcast(self.weights)

        @F.arrow_udf("double")
        def predict_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for rows in slices_by_text_bytes(texts):
                    features = SparseFeatures.of(texts[rows])
                    yield pa.array(
                        features.probabilities(broadcast_weights.value)
                        * features.has_words
                    )

        return documents.withColumn("quality", predict_quality("text")).withColumn(
            "kept", F.col("quality") >= threshold
        )


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse matrix in COO format: each entry has a ``text`` index, a hashed ``feature`` index and a ``value``.

    Each word adds 1 / word count to two features: its lowercase form and its word shape, such as
    ``Aaaa,``. The remaining features are a bias term and the fractions of duplicate words and duplicate bigrams.
    """

    text: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    has_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> SparseFeatures:
        """Extract features from whole texts."""
        words = HashedWords.of(texts)
        shapes = HashedWords.of(texts, _CHAR_CLASS_TABLE)
        word_counts = np.diff(words.bounds)
        text_ids = np.arange(len(texts))
        word_text_ids = np.repeat(text_ids, word_counts)
        word_weights = 1 / np.maximum(word_counts, 1)
        entries = [
            (word_text_ids, hashes, word_weights[word_text_ids])
            for hashes in (words.hashes, mix64(shapes.hashes))
        ]
        same_text = word_text_ids[1:] == word_text_ids[:-1]
        bigrams = combine(words.hashes, range(2))[same_text]
        duplicate_counts = _count_duplicate_hashes(
            words.hashes, word_text_ids, len(texts)
        ), _count_duplicate_hashes(bigrams, word_text_ids[1:][same_text], len(texts))
        dense_features = 1, *(word_weights * count for count in duplicate_counts)
        for feature_hash, feature_value in zip(
            mix64(np.arange(1, 4, dtype=np.uint64)), dense_features
        ):
            entries.append(
                (
                    text_ids,
                    np.full(len(texts), feature_hash),
                    np.broadcast_to(feature_value, len(texts)),
                )
            )
        row_indices, hashes, values = map(np.concatenate, zip(*entries))
        return cls(
            row_indices,
            (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64),
            values,
            word_counts > 0,
        )

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        """Return the sigmoid of each text's weighted feature sum."""
        logits = np.bincount(
            self.text, weights[self.feature] * self.value, len(self.has_words)
        )
        return (1 + np.tanh(logits / 2)) / 2


def _count_duplicate_hashes(
    hashes: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count the hashes in each text that duplicate an earlier one. The text index is packed into the high bits."""
    id_bits = np.uint64(num_texts.bit_length())
    packed = np.sort(
        (text_ids.astype(np.uint64) << (np.uint64(64) - id_bits)) | (hashes >> id_bits)
    )
    return np.bincount(text_ids[1:][packed[1:] == packed[:-1]], minlength=num_texts)


def _fit_shard(shard: pa.Table) -> pa.Table:
    """Fit a logistic regression on soft labels using minibatch Adagrad."""
    batches = shard.sort_by("draw").combine_chunks().to_batches(_MINIBATCH_SIZE)
    minibatches = []
    for batch in batches:
        features = SparseFeatures.of(batch["text"])
        minibatches.append(
            (
                features,
                *np.unique(features.feature, return_inverse=True),
                batch["label"].to_numpy(),
            )
        )
    weights = np.zeros(1 << FEATURE_BITS)
    squared_grad_sums = np.full(1 << FEATURE_BITS, _DAMPING)
    for features, active_ids, inverse_indices, labels in minibatches * _EPOCHS:
        errors = features.probabilities(weights) - labels
        gradients = np.bincount(inverse_indices, errors[features.text] * features.value)
        squared_grad_sums[active_ids] += gradients * gradients
        weights[active_ids] -= (
            _LEARNING_RATE * gradients / np.sqrt(squared_grad_sums[active_ids])
        )
    nonzero_ids = np.flatnonzero(weights)
    return pa.table({"feature": nonzero_ids, "weight": weights[nonzero_ids]})
