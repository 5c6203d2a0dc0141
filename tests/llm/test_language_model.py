"""Test the GRU against its equations, token counts against plain Python, and scores on held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskmill.llm import gru, language_model, queries
from riskmill.llm.language_model import TrainingConfig, score_documents
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    VOCABULARY,
    lowercase_ascii,
    make_prose,
    table,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import assert_same_rows, rows


@pytest.fixture
def weights():
    rng = np.random.default_rng(0)
    return {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in gru.init_weights(np.ones(gru.NUM_UNITS), 3).items()
    }


def reference_log_likelihood(weights, sequence):
    """Compute the log likelihood one unit at a time using the standard GRU equations."""
    state, total = np.zeros(3), 0.0
    for prev_unit, unit in zip([gru.EOS_UNIT, *sequence], sequence):
        input_proj = (
            weights["input"] @ weights["embedding"][prev_unit] + weights["bias"][:, 0]
        ).reshape(3, -1)
        hidden_proj = (weights["recurrent"] @ state).reshape(3, -1)
        update, reset = 1 / (1 + np.exp(-2 * (input_proj + hidden_proj)[:2]))
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(unit, gru.CLASS_SIZE)
        for layer, target in (
            (weights["classes"], class_id),
            (weights["members"][class_id], member_id),
        ):
            logits = layer @ [*state, 1]
            total += logits[target] - np.log(np.exp(logits).sum())
    return total


def test_state_is_carried_across_windows_but_not_across_documents(weights):
    rng = np.random.default_rng(1)
    sequences = [
        np.append(rng.integers(1, gru.NUM_UNITS, length), gru.EOS_UNIT)
        for length in (0, 3, 15, 16, 40, 5, 100)
    ]
    assert gru.log_likelihoods(weights, sequences) == pytest.approx(
        [reference_log_likelihood(weights, seq) for seq in sequences]
    )


def test_hierarchical_softmax_sums_to_one(weights):
    log_probs = [
        gru.log_likelihoods(weights, [np.array([unit])])
        for unit in range(gru.NUM_UNITS)
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradients_match_finite_differences(weights):
    rng = np.random.default_rng(2)
    window = rng.integers(1, 70, (7, 2)).astype(np.uint16)
    window[0] = window[3, 0] = gru.EOS_UNIT
    gradients, _ = gru.compute_gradients(weights, window, np.zeros((3, 2)))
    for name, values in weights.items():
        step = 1e-6 * rng.normal(size=values.shape)
        perturbed = (weights | {name: values + sign * step} for sign in (1, -1))
        ll_plus, ll_minus = (
            gru.log_likelihoods(params, list(window[1:].T)).sum()
            for params in perturbed
        )
        assert (gradients[name] * step).sum() == pytest.approx(
            (ll_minus - ll_plus) / 2 / window[1:].size, rel=1e-5
        )


@pytest.mark.parametrize(
    "common_tokens", [2**18, 20], ids=["all counts sent", "rare counts joined"]
)
def test_counts_and_base_scores_are_exact(spark, monkeypatch, busy_from, common_tokens):
    monkeypatch.setattr(language_model, "COMMON_TOKENS", common_tokens)
    busy_from(common_tokens)
    records = (
        [(n, make_prose(n, n)) for n in (*range(30), 2000)]
        + [(3, "flood " + "w" * 100)] * 30
        + EDGE_CASE_DOCUMENTS
    )
    tokenized = [
        (
            n,
            n is not None and n % 5 == 1,
            [*split_on_whitespace(lowercase_ascii(text)), None],
        )
        for n, text in records
    ]
    counts = Counter(
        token for _, held_out, tokens in tokenized if not held_out for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def compute_baseline(tokens):
        score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        return sum(token in counts for token in tokens), counts.total(), score

    scored = rows(
        score_documents(
            with_conflicting_columns(table(spark, records)), F.col("doc_id") % 5 == 1
        )
    )
    assert_same_rows(
        [row[:-1] for row in scored],
        [
            (n, held_out, len(tokens), *compute_baseline(tokens))
            for n, held_out, tokens in tokenized
        ],
    )
    assert all(-math.inf < row[-1] < 0 for row in scored)


def test_shard_averaged_model_learns_word_order_without_held_out_leakage(spark):
    def make_ordered_words(offset):
        return [VOCABULARY[(offset + n) % 50] for n in range(60)]

    def train_and_score(*held_out):
        records = [
            *((n, " ".join(make_ordered_words(n))) for n in range(900)),
            *zip((-1, -2), map(" ".join, held_out)),
        ]
        scored = score_documents(
            table(spark, records),
            F.col("doc_id") < 0,
            TrainingConfig(shard_tokens=14_000),
        )
        return {row.doc_id: row for row in scored.collect()}

    scores = train_and_score(
        make_ordered_words(7), random.Random(0).sample(make_ordered_words(7), 60)
    )
    train_only_scores = train_and_score()
    assert scores[-1].base_score == pytest.approx(scores[-2].base_score)
    assert scores[-2].score < scores[-1].base_score < 3 * scores[-1].score
    assert [scores[n].score for n in range(300)] == pytest.approx(
        [train_only_scores[n].score for n in range(300)], rel=1e-4
    )


def test_handles_empty_corpus_or_training_set(spark):
    assert rows(score_documents(table(spark, []))) == []
    ((*base, score),) = rows(score_documents(table(spark, [(1, "a b")]), F.lit(True)))
    assert base == [1, True, 3, 0, 0, pytest.approx(0)] and -math.inf < score < 0


def test_gru_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    held_out = rows(
        queries.language_model_scores(spark, medium_dir).filter("held_out"),
        "base_score",
        "score",
    )
    assert (
        sum(score > base_score for base_score, score in held_out)
        > 0.95 * len(held_out)
        > 100
    )
