"""A GRU language model over sequences of units, trained or scored within a single task.

The next unit is predicted with a two-level hierarchical softmax: first its class, then its index within the
class, so each step costs two small softmaxes instead of one large one. Sequences are concatenated into a batch
of parallel streams and processed one window at a time. The hidden state carries over between windows and is
reset after each ``EOS_UNIT``. Gradients stop at the start of the window (truncated BPTT). Arrays have shape
(step, feature, batch).
"""

import heapq
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

NUM_CLASSES = 32
CLASS_SIZE = 32
NUM_UNITS = NUM_CLASSES * CLASS_SIZE
# End-of-sequence marker. Also used as the input for predicting the first unit.
EOS_UNIT = 0

BPTT_STEPS = 16
_TRAINING_BATCH_SIZE = 256
_SCORING_BATCH_SIZE = 512
# Small datasets use a smaller batch size so that they still produce this many updates.
_MIN_UPDATES = 300
# Decay rates of Adam's first and second moment estimates (beta1 and beta2).
_MOMENTUM, _SMOOTHING = 0.9, 0.99

Weights = dict[str, np.ndarray]


def init_weights(frequencies: np.ndarray, hidden_size: int, seed: int = 0) -> Weights:
    """Initialise the network to predict the given positive unigram frequencies, regardless of context."""
    rng = np.random.default_rng(seed)
    probs_by_class = frequencies.reshape(NUM_CLASSES, CLASS_SIZE) / frequencies.sum()
    weights = {
        "embedding": rng.normal(0, 0.1, (NUM_UNITS, hidden_size)),
        "input": rng.normal(0, hidden_size**-0.5, (3 * hidden_size, hidden_size)),
        "recurrent": rng.normal(
            0, 0.3 * hidden_size**-0.5, (3 * hidden_size, hidden_size)
        ),
        # Initial update gates range from open to nearly closed, so some features retain long-range context.
        "bias": np.concatenate(
            [np.linspace(1, -2, hidden_size), np.zeros(2 * hidden_size)]
        )[:, None],
        "classes": np.zeros((NUM_CLASSES, hidden_size + 1)),
        "members": np.zeros((NUM_CLASSES, CLASS_SIZE, hidden_size + 1)),
    }
    weights["classes"][:, -1] = np.log(probs_by_class.sum(axis=1))
    weights["members"][:, :, -1] = np.log(
        probs_by_class / probs_by_class.sum(axis=1, keepdims=True)
    )
    return {name: values.astype(np.float32) for name, values in weights.items()}


def log_likelihoods(weights: Weights, sequences: Sequence[np.ndarray]) -> np.ndarray:
    """Return the total log-likelihood (natural log) of each sequence."""
    units, seq_ids = _pack_sequences(sequences)
    totals = np.zeros(len(sequences) + 1)
    state = _zero_state(weights, units.shape[1])
    for start in range(0, len(seq_ids), BPTT_STEPS):
        window = units[start : start + BPTT_STEPS + 1]
        cache = _forward_recurrence(weights, window[:-1], state)
        pred = _forward_prediction(weights, cache.after, window[1:])
        totals += np.bincount(
            seq_ids[start : start + BPTT_STEPS].ravel()[pred.order],
            pred.log_probability,
            len(totals),
        )
        state = cache.after[-1]
    return totals[:-1]


def train(
    weights: Weights, blocks: Iterable[np.ndarray], learning_rate: float
) -> Weights:
    """Run one epoch of Adam over blocks of concatenated sequences and return the updated weights.

    The learning rate decays linearly to 0 within each block.
    """
    weights = {name: values.copy() for name, values in weights.items()}
    first_moment, second_moment = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    num_updates = 0
    for block in blocks:
        units = _build_training_batch(block)
        state = _zero_state(weights, units.shape[1])
        for start in range(0, len(units) - 1, BPTT_STEPS):
            grads, state = compute_gradients(
                weights, units[start : start + BPTT_STEPS + 1], state
            )
            num_updates += 1
            step_size = (
                learning_rate
                * (1 - start / len(units))
                * (units.shape[1] / _TRAINING_BATCH_SIZE) ** 0.5
            )
            step_size *= (1 - _SMOOTHING**num_updates) ** 0.5 / (
                1 - _MOMENTUM**num_updates
            )
            for name, grad in grads.items():
                first_moment[name] += (1 - _MOMENTUM) * (grad - first_moment[name])
                second_moment[name] += (1 - _SMOOTHING) * (
                    grad * grad - second_moment[name]
                )
                weights[name] -= (
                    step_size
                    * first_moment[name]
                    / (np.sqrt(second_moment[name]) + 1e-5)
                )
    return weights


def compute_gradients(
    weights: Weights, window: np.ndarray, state: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the window's mean next-unit prediction loss, and the final hidden state."""
    cache = _forward_recurrence(weights, window[:-1], state)
    pred = _forward_prediction(weights, cache.after, window[1:])
    output_grads, grad_states = _backward_prediction(weights, pred, cache.after.shape)
    grads = output_grads | _backward_recurrence(
        weights, cache, window[:-1], grad_states
    )
    return {name: grad / window[1:].size for name, grad in grads.items()}, cache.after[
        -1
    ]


@dataclass
class _RecurrenceCache:
    """Forward activations for one window. ``gates`` stacks the update gate, reset gate and candidate state."""

    embedded: np.ndarray
    continues: np.ndarray
    before: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    after: np.ndarray


@dataclass
class _PredictionCache:
    """Predictions for one window, sorted by target class (``order``). Errors are probability minus one-hot target."""

    order: np.ndarray
    by_class: list[tuple[int, slice]]
    features: np.ndarray
    class_errors: np.ndarray
    member_errors: np.ndarray
    log_probability: np.ndarray


def _zero_state(weights: Weights, batch_size: int) -> np.ndarray:
    return np.zeros(
        (weights["recurrent"].shape[1], batch_size), weights["recurrent"].dtype
    )


def _forward_recurrence(
    weights: Weights, inputs: np.ndarray, state: np.ndarray
) -> _RecurrenceCache:
    hidden_size = len(state)
    embedded = weights["embedding"].take(inputs, axis=0)
    state_mask = (inputs != EOS_UNIT).astype(state.dtype)
    gates = weights["input"] @ embedded.transpose(0, 2, 1)
    gates += weights["bias"]
    hidden_projs = np.empty_like(gates)
    prev_states, next_states = np.empty((2, len(inputs), *state.shape), state.dtype)
    for step in range(len(inputs)):
        prev_state = np.multiply(state, state_mask[step], out=prev_states[step])
        hidden_proj = np.matmul(
            weights["recurrent"], prev_state, out=hidden_projs[step]
        )
        update_reset = gates[step, : 2 * hidden_size]
        candidate = gates[step, 2 * hidden_size :]
        # Each gate is sigmoid(2x), computed with tanh for speed.
        update_reset += hidden_proj[: 2 * hidden_size]
        np.tanh(update_reset, out=update_reset)
        update_reset += 1
        update_reset *= 0.5
        candidate += update_reset[hidden_size:] * hidden_proj[2 * hidden_size :]
        np.tanh(candidate, out=candidate)
        state = np.add(
            prev_state,
            update_reset[:hidden_size] * (candidate - prev_state),
            out=next_states[step],
        )
    return _RecurrenceCache(
        embedded, state_mask, prev_states, hidden_projs, gates, next_states
    )


def _forward_prediction(
    weights: Weights, states: np.ndarray, targets: np.ndarray
) -> _PredictionCache:
    classes, members = np.divmod(targets.ravel(), CLASS_SIZE)
    order = np.argsort(classes.astype(np.uint8), kind="stable")
    classes, members = classes[order], members[order]
    offsets = np.searchsorted(classes, np.arange(NUM_CLASSES + 1)).tolist()
    class_slices = [
        (c, slice(offsets[c], offsets[c + 1]))
        for c in range(NUM_CLASSES)
        if offsets[c] < offsets[c + 1]
    ]

    with_bias = np.ones((*targets.shape, states.shape[1] + 1), states.dtype)
    with_bias[:, :, :-1] = states.transpose(0, 2, 1)
    features = with_bias.reshape(targets.size, -1).take(order, axis=0)
    class_logits = weights["classes"] @ features.T
    member_logits = np.empty((CLASS_SIZE, targets.size), states.dtype)
    for class_id, rows in class_slices:
        np.matmul(
            weights["members"][class_id], features[rows].T, out=member_logits[:, rows]
        )
    log_probability = _softmax_errors(class_logits, classes) + _softmax_errors(
        member_logits, members
    )
    return _PredictionCache(
        order, class_slices, features, class_logits, member_logits, log_probability
    )


def _softmax_errors(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the log probability of each column's target, overwriting ``logits`` in place with the errors."""
    target_idx = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.take(target_idx)
    exp_sums = np.exp(logits, out=logits).sum(axis=0)
    logits *= 1 / exp_sums
    logits.reshape(-1)[target_idx] -= 1
    return target_logits - np.log(exp_sums)


def _backward_prediction(
    weights: Weights, pred: _PredictionCache, shape: tuple[int, ...]
) -> tuple[Weights, np.ndarray]:
    grad_members = np.zeros_like(weights["members"])
    grad_features = pred.class_errors.T @ weights["classes"][:, :-1]
    for class_id, rows in pred.by_class:
        errors = pred.member_errors[:, rows]
        grad_members[class_id] = errors @ pred.features[rows]
        grad_features[rows] += errors.T @ weights["members"][class_id, :, :-1]
    inverse_order = np.empty_like(pred.order)
    inverse_order[pred.order] = np.arange(len(inverse_order))
    steps, hidden_size, batch_size = shape
    grad_states = (
        grad_features.take(inverse_order, axis=0)
        .reshape(steps, batch_size, hidden_size)
        .transpose(0, 2, 1)
        .copy()
    )
    return {
        "classes": pred.class_errors @ pred.features,
        "members": grad_members,
    }, grad_states


def _backward_recurrence(
    weights: Weights,
    cache: _RecurrenceCache,
    inputs: np.ndarray,
    grad_states: np.ndarray,
) -> Weights:
    steps, hidden_size, batch_size = grad_states.shape
    grad_gates = np.empty_like(cache.gates)
    grad_recurrent = np.zeros_like(weights["recurrent"])
    grad_next = 0
    for step in reversed(range(steps)):
        update, reset, candidate = cache.gates[step].reshape(3, hidden_size, batch_size)
        grad_update, grad_reset, grad_candidate_proj = grad_gates[step].reshape(
            3, hidden_size, batch_size
        )
        grad_state = grad_states[step] + grad_next
        grad_gated = grad_state * update
        grad_skip = grad_state - grad_gated
        grad_candidate = grad_gated * (1 - candidate * candidate)
        np.multiply(
            2 * update * grad_skip, candidate - cache.before[step], out=grad_update
        )
        # Recurrent weights affect the candidate through the reset gate; input weights affect it directly.
        np.multiply(grad_candidate, reset, out=grad_candidate_proj)
        np.multiply(
            grad_candidate_proj * cache.recalled[step, 2 * hidden_size :],
            2 - 2 * reset,
            out=grad_reset,
        )
        grad_recurrent += grad_gates[step] @ cache.before[step].T
        grad_next = (
            weights["recurrent"].T @ grad_gates[step] + grad_skip
        ) * cache.continues[step]
        grad_candidate_proj[:] = grad_candidate

    grad_embedded = weights["input"].T @ grad_gates
    units = inputs.ravel().astype(np.intp)
    feature_grads = [
        np.bincount(units, grad_embedded[:, feature].ravel(), NUM_UNITS)
        for feature in range(hidden_size)
    ]
    return {
        "embedding": np.stack(feature_grads, axis=1).astype(grad_states.dtype),
        "input": (grad_gates @ cache.embedded).sum(axis=0),
        "recurrent": grad_recurrent,
        "bias": grad_gates.sum(axis=0).sum(axis=1, keepdims=True),
    }


def _build_training_batch(units: np.ndarray) -> np.ndarray:
    """Split concatenated sequences into streams, each prefixed with its preceding unit. The last wraps around."""
    batch_size = min(
        max(len(units) // (BPTT_STEPS * _MIN_UPDATES), 1), _TRAINING_BATCH_SIZE
    )
    targets = np.resize(units, (batch_size, -(-len(units) // batch_size))).T
    return np.ascontiguousarray(np.vstack([np.roll(targets[-1], 1), targets]))


def _pack_sequences(sequences: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pack whole sequences into parallel streams, longest first.

    Return the units, prefixed with a row of ``EOS_UNIT``, and the sequence index of each unit.
    """
    lengths = [len(sequence) for sequence in sequences]
    batch_size = min(-(-sum(lengths) // max(lengths)), _SCORING_BATCH_SIZE)
    stream_heap = [(0, stream) for stream in range(batch_size)]
    assignments = []
    for seq_id in sorted(range(len(sequences)), key=lambda i: -lengths[i]):
        start, stream = stream_heap[0]
        heapq.heapreplace(stream_heap, (start + lengths[seq_id], stream))
        assignments.append((seq_id, start, stream))
    units = np.full((max(stream_heap)[0] + 1, batch_size), EOS_UNIT, np.uint16)
    seq_ids = np.full((max(stream_heap)[0], batch_size), len(sequences), np.int32)
    for seq_id, start, stream in assignments:
        units[start + 1 : start + 1 + lengths[seq_id], stream] = sequences[seq_id]
        seq_ids[start : start + lengths[seq_id], stream] = seq_id
    return units, seq_ids
