"""A small gated recurrent language model in numpy.

Documents run side by side in lanes, one after another in each, and a lane's state is
carried from window to window until its document ends.  So a document of any length is
read whole, and memory depends on the window alone.  The state after each word predicts
the next one in two steps: first its class, then the word within its class.  Training
sends errors back to the start of a window (truncated backpropagation).

A token is a number below ``members * word_classes`` (a word with an output of its own,
whose class is the number divided by ``members``), or that plus the number of an open
class, whose words share one output.  Only the class of such a word is predicted here.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

Weights = dict[str, np.ndarray]
ROWS = 1024  # so many predictions at once stay in a processor's cache


def start_weights(counts: np.ndarray, word_classes: int, members: int, hidden: int, seed: int = 0) -> Weights:
    """Weights that predict every token by its share in ``counts``, whatever came before."""
    rng = np.random.default_rng(seed)
    shares = np.log(np.maximum(counts, 1e-6))
    own = shares[:members * word_classes].reshape(word_classes, members)
    per_class = np.concatenate([np.logaddexp.reduce(own, axis=1), shares[members * word_classes:]])
    weights = {
        "input": rng.normal(0, 0.3, (len(counts), 2 * hidden)),
        "state": rng.normal(0, 1 / np.sqrt(hidden), (hidden, 2 * hidden)),
        "class": np.zeros((hidden, len(per_class))), "class_bias": per_class - np.logaddexp.reduce(per_class),
        "word": np.zeros((word_classes, hidden, members)), "word_bias": own - own.max(axis=1, keepdims=True),
    }
    return {name: w.astype(np.float32) for name, w in weights.items()}


def windows(docs: Iterable[np.ndarray], end: int, width: int, steps: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Run ``docs`` side by side in ``width`` lanes; a lane takes the next one when its last is done.
    Once none is left, the lanes still in use take more steps at a time, so that few long documents take few windows.

    Yields, per step and lane, the token read before, the token to predict, the number of its
    document (-1 behind the last one) and 0 where a document starts, else 1; and the lanes in use."""
    coming = enumerate(docs)
    empty = np.empty(0, np.int64)
    waiting, owners, last = [empty] * width, [empty] * width, np.full(width, end)
    while True:
        for lane in range(width):
            while len(waiting[lane]) < steps and (doc := next(coming, None)):
                waiting[lane] = np.concatenate([waiting[lane], doc[1]])
                owners[lane] = np.concatenate([owners[lane], np.full(len(doc[1]), doc[0])])
        used = np.flatnonzero([len(w) for w in waiting])
        if not len(used):
            return
        longest = max(len(waiting[lane]) for lane in used) if len(used) < width else steps
        steps_now = max(steps, min(longest, steps * width // len(used)))
        target, owner = np.full((steps_now, len(used)), end), np.full((steps_now, len(used)), -1)
        for at, lane in enumerate(used.tolist()):
            size = min(steps_now, len(waiting[lane]))
            target[:size, at], waiting[lane] = waiting[lane][:size], waiting[lane][size:]
            owner[:size, at], owners[lane] = owners[lane][:size], owners[lane][size:]
        read = np.concatenate([last[None, used], target[:-1]])
        last[used] = target[-1]
        yield read, target, owner, (read != end).astype(np.float32), used


def _halves(x: np.ndarray) -> list[np.ndarray]:
    """The columns of the gate and those of the candidate, each in memory of its own."""
    return [np.ascontiguousarray(half) for half in np.split(x, 2, axis=1)]


def _run(w: Weights, read: np.ndarray, keep: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """States after each step, with what training needs: states before, gates, candidates, recurrent parts."""
    (gate_input, new_input), (gate_state, new_state) = _halves(w["input"]), _halves(w["state"])
    gates, news = gate_input.take(read, axis=0), new_input.take(read, axis=0)
    states, begun, mixed = (np.empty_like(gates) for _ in range(3))
    part = np.empty_like(state)
    for t, (before, gate, new, mix) in enumerate(zip(begun, gates, news, mixed)):
        before[:] = state
        before[keep[t] == 0] = 0
        gate += np.matmul(before, gate_state, out=part)
        gate *= 0.5
        np.tanh(gate, out=gate)
        gate *= 0.5
        gate += 0.5
        np.matmul(before, new_state, out=mix)
        new += np.multiply(gate, mix, out=part)
        np.tanh(new, out=new)
        state = np.subtract(new, before, out=states[t])
        state *= gate
        state += before
    return states, begun, gates, news, mixed


def _spread(weight: np.ndarray, states: np.ndarray, training: bool, large: bool) -> tuple:
    """Log sums of the exponentials of ``states @ weight``; in training also the gradients of these sums, by
    state and summed up by weight."""
    shares, top = states @ weight, 0.0
    if large:  # exponentials might overflow
        top = shares.max(axis=1)
        shares -= top[:, None]
    np.exp(shares, out=shares)
    if not training:
        return top + np.log(shares @ np.ones(len(weight.T), weight.dtype)), None, None
    back = weight.T.copy()
    back[:, -1] = 1
    errors = shares @ back
    total = errors[:, -1:].copy()
    errors /= total
    return top + np.log(total[:, 0]), errors[:, :-1], (states / total).T @ shares


def _outputs(w: Weights, states: np.ndarray, target: np.ndarray, grads: Weights | None = None) -> tuple:
    """Log probabilities of the targets and, with ``grads``, the error of the states."""
    word_classes, hidden, members = w["word"].shape
    own, training = word_classes * members, grads is not None
    order = np.argsort(target.astype(np.int16), kind="stable")
    target, states = target[order], np.column_stack([states[order], np.ones(len(order), states.dtype)])
    # biases are the weights of a state that is always one
    groups = np.vstack([w["class"], w["class_bias"]])
    words = np.concatenate([w["word"], w["word_bias"][:, None]], axis=1)
    large = any((np.abs(x[..., :-1, :]).sum(axis=-2) + x[..., -1, :]).max() > 60 for x in (groups, words))
    by_token = np.vstack([(words.transpose(0, 2, 1) + groups.T[:word_classes, None]).reshape(own, -1), groups.T[word_classes:]])
    chosen = by_token.take(target, axis=0)
    logs = np.einsum("ij,ij->i", states, chosen)
    errors, group_grads, word_grads = -chosen[:, :-1], np.zeros_like(groups), np.zeros_like(words)
    edges = np.searchsorted(target, np.arange(0, own + 1, members)).tolist()
    parts = [(i, i + ROWS, groups, group_grads) for i in range(0, len(target), ROWS)]
    parts += [(i, j, words[c], word_grads[c]) for c, (i, j) in enumerate(pairwise(edges)) if i < j]
    for i, j, weight, grad in parts:
        total, error, found = _spread(weight, states[i:j], training, large)
        logs[i:j] -= total
        if training:
            errors[i:j] += error
            grad += found
    if training:
        first = np.flatnonzero(np.diff(target, prepend=-1))
        sums = np.zeros_like(by_token)
        sums[target[first]] = np.add.reduceat(states, first)
        of_words = sums[:own].reshape(word_classes, members, -1)
        word_grads -= of_words.transpose(0, 2, 1)
        group_grads -= np.vstack([of_words.sum(axis=1), sums[own:]]).T
        grads |= {"class": group_grads[:-1], "class_bias": group_grads[-1], "word": word_grads[:, :-1], "word_bias": word_grads[:, -1]}
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return logs[back], errors[back]


def log_likelihoods(w: Weights, docs: Iterable[np.ndarray], end: int, width: int = 256,
                    steps: int = 32) -> Iterator[tuple[int, float]]:
    """Number and natural log probability of each document, as they are done; each ends with ``end``."""
    state, totals = np.zeros((width, w["state"].shape[0]), np.float32), Counter()
    for read, target, owner, keep, used in windows(docs, end, width, steps):
        states, *_ = _run(w, read, keep, state[used])
        state[used], valid = states[-1], owner >= 0
        logs, _ = _outputs(w, states[valid], target[valid])
        seen, at = np.unique(owner[valid], return_inverse=True)
        for doc, total in zip(seen.tolist(), np.bincount(at, logs).tolist()):
            totals[doc] += total
        for doc in owner[valid & (target == end)].tolist():
            yield doc, totals.pop(doc)


def gradients(w: Weights, read: np.ndarray, target: np.ndarray, valid: np.ndarray, keep: np.ndarray,
              state: np.ndarray) -> tuple[Weights, np.ndarray]:
    """Gradients of a window's negative log-likelihood, and the state after it."""
    states, begun, gates, news, mixed = _run(w, read, keep, state)
    grads: Weights = {}
    _, part = _outputs(w, states[valid], target[valid], grads)
    errors = np.zeros_like(states)
    errors[valid] = part
    gate_state, new_state = (np.ascontiguousarray(half.T) for half in _halves(w["state"]))
    past = 1 - gates  # share of the state before in the state after
    slope = gates * past
    to_new, to_gate, mixed = gates * (1 - news * news), (news - begun) * slope, mixed * slope
    gate_errors, new_errors, recurrent = (np.empty_like(states) for _ in range(3))
    back, part = np.zeros_like(state), np.empty_like(state)
    for t in reversed(range(len(read))):
        back += errors[t]
        new = np.multiply(back, to_new[t], out=new_errors[t])
        gate = np.multiply(back, to_gate[t], out=gate_errors[t])
        gate += np.multiply(new, mixed[t], out=part)
        np.multiply(new, gates[t], out=recurrent[t])
        back *= past[t]
        back += np.matmul(gate, gate_state, out=part)
        back += np.matmul(recurrent[t], new_state, out=part)
        back[keep[t] == 0] = 0
    flat = begun.reshape(-1, state.shape[1]).T
    grads["state"] = np.hstack([flat @ x.reshape(-1, state.shape[1]) for x in (gate_errors, recurrent)])
    order = np.argsort(read.astype(np.int16), axis=None, kind="stable")
    tokens = read.ravel()[order]
    first = np.flatnonzero(np.diff(tokens, prepend=-1))
    grads["input"] = np.zeros_like(w["input"])
    grads["input"][tokens[first]] = np.hstack([np.add.reduceat(x.reshape(-1, state.shape[1])[order], first)
                                        for x in (gate_errors, new_errors)])
    return grads, states[-1]


def train(w: Weights, docs: Iterable[np.ndarray], end: int, rate: float = 0.01, width: int = 64,
          steps: int = 32) -> Weights:
    """``w`` after one pass over ``docs`` with one Adam step a window."""
    w = {name: x.copy() for name, x in w.items()}
    mean, square = ({name: np.zeros_like(x) for name, x in w.items()} for _ in range(2))
    state = np.zeros((width, w["state"].shape[0]), np.float32)
    for i, (read, target, owner, keep, used) in enumerate(windows(docs, end, width, steps), 1):
        valid = owner >= 0
        grads, state[used] = gradients(w, read, target, valid, keep, state[used])
        seen = int(valid.sum())
        full = seen / (width * steps)  # windows that hold little move little
        step = rate * full * (1 - 0.99 ** i) ** 0.5 / (1 - 0.9 ** i)
        for name, grad in grads.items():
            grad /= seen
            mean[name] += 0.1 * (grad - mean[name])
            square[name] += 0.01 * (grad * grad - square[name])
            w[name] -= step * mean[name] / (np.sqrt(square[name]) + 1e-6)
    return w
