"""A character-level bidirectional LSTM with a CRF layer, trained and run in NumPy.

The network computes emission scores for every character, and the CRF adds tag transition scores
(Huang, Xu and Yu, "Bidirectional LSTM-CRF Models for Sequence Tagging", 2015). Hard (piecewise linear)
activations make inference cheap enough to run on every character of a corpus.

Texts are processed in overlapping windows, hundreds per batch. Each character takes its scores from the
window in which it has context on both sides. Viterbi decoding then runs over the whole text, so a span
that crosses a window boundary is neither split nor duplicated.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from wayfold.llm.arrays import Ragged, changes, prefix_sums

Span = tuple[str, int, int]

_CORE, _MARGIN = 336, 24
_WINDOW_BATCH_SIZE = 512
_PADDING, _BEYOND_ASCII = 0, 127
# Map all digits to one symbol and all uppercase letters to another.
_SYMBOL_LOOKUP = np.array(
    [
        48 if chr(code).isdigit() else 65 if chr(code).isupper() else code
        for code in range(128)
    ],
    "u1",
)


class Weights(NamedTuple):
    """Model parameters. Tag 0 means "outside any span", and axes of size 2 index the LSTM direction."""

    embedding: np.ndarray  # embedding_dim x symbols
    gates: np.ndarray  # 2 x (4 * hidden_size) x (hidden_size + embedding_dim + 1)
    output: np.ndarray  # 2 x tags x hidden_size
    transitions: np.ndarray  # from tag x to tag


@dataclass(frozen=True)
class Tagger:
    """A sequence tagger that detects spans of the given ``kinds``."""

    kinds: tuple[str, ...]
    weights: Weights

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's ``(kind, start, end)`` spans, in code points. Texts are tagged independently."""
        symbols = _encode(texts)
        tags = best_path(symbols.holding(self._read(symbols)), self.weights.transitions)
        positions = np.flatnonzero(tags)
        text_ids = np.searchsorted(symbols.offsets, positions, "right") - 1
        span_starts = np.flatnonzero(
            changes(tags[positions])
            | changes(text_ids)
            | changes(positions - np.arange(len(positions)))
        )
        spans_by_text = [[] for _ in texts]
        for idx, length in zip(
            span_starts, np.diff(span_starts, append=len(positions)).tolist()
        ):
            start = int(positions[idx] - symbols.offsets[text_ids[idx]])
            spans_by_text[text_ids[idx]].append(
                (self.kinds[tags[positions[idx]] - 1], start, start + length)
            )
        return spans_by_text

    def _read(self, symbols: Ragged) -> np.ndarray:
        """Compute emission scores for every character, in batches of overlapping windows."""
        core_starts = Ragged.ranges(
            symbols.offsets[:-1], -(-symbols.sizes // _CORE), step=_CORE
        )
        text_start = core_starts.spread(symbols.offsets[:-1])
        text_end = core_starts.spread(symbols.offsets[1:])
        scores = [np.zeros((len(self.kinds) + 1, 0), np.float32)]
        num_batches = -(-len(core_starts.values) // _WINDOW_BATCH_SIZE)
        for batch in (
            np.array_split(np.arange(len(core_starts.values)), num_batches)
            if num_batches
            else ()
        ):
            positions = core_starts.values[batch, None] + np.arange(
                -_MARGIN, _CORE + _MARGIN
            )
            in_bounds = (positions >= text_start[batch, None]) & (
                positions < text_end[batch, None]
            )
            windows = (symbols.values.take(positions, mode="clip") * in_bounds).T
            scores_by_tag = tag_scores(self.weights, windows)[
                _MARGIN:-_MARGIN
            ].transpose(1, 2, 0)
            scores.append(
                np.stack(
                    [
                        emissions[in_bounds[:, _MARGIN:-_MARGIN]]
                        for emissions in scores_by_tag
                    ]
                )
            )
        return np.concatenate(scores, axis=1).T


def train_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]],
    kinds: Sequence[str],
    hidden_size: int = 12,
    embedding_dim: int = 7,
    steps: int = 400,
    batch_size: int = 48,
    window_size: int = 96,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on texts with labelled spans, using Adam on the CRF likelihood of random windows."""
    rng = np.random.default_rng(seed)
    symbols = _encode(
        [text + chr(_PADDING) * 4 for text, _ in examples]
        + [chr(_PADDING) * window_size]
    )
    tags = np.zeros(len(symbols.values), np.int64)
    for offset, (_, spans) in zip(symbols.offsets, examples):
        for kind, start, end in spans:
            tags[offset + start : offset + end] = kinds.index(kind) + 1

    weights = initial_weights(len(kinds) + 1, hidden_size, embedding_dim, rng)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
    for step in range(1, steps + 1):
        positions = (
            rng.integers(0, len(tags) - window_size + 1, batch_size)
            + np.arange(window_size)[:, None]
        )
        _, grads = loss_and_gradient(
            weights, symbols.values[positions], tags[positions]
        )
        grad_scale = 1 / max(
            np.sqrt(sum(np.square(grad).sum() for grad in grads)), 1e-9
        )
        learning_rate = 0.03 * min(step / 20, 1 - step / (steps + 1))
        for param, grad, (exp_avg, exp_avg_sq) in zip(weights, grads, moments):
            exp_avg += 0.1 * (grad_scale * grad - exp_avg)
            exp_avg_sq += 0.02 * (np.square(grad_scale * grad) - exp_avg_sq)
            param -= (
                learning_rate
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.98**step)) + 1e-6)
            )
    return Tagger(tuple(kinds), weights)


def initial_weights(
    num_tags: int, hidden_size: int, embedding_dim: int, rng: np.random.Generator
) -> Weights:
    """Return small random weights, with input and output gate biases of 0.5 and a range of forget gate biases."""
    gates = rng.normal(0, 0.06, (2, 4, hidden_size, hidden_size + embedding_dim + 1))
    gates[:, 3] *= 3
    gates[:, :3, :, -1] = 0.5
    gates[:, 1, :, -1] = np.linspace(0.4, 0.95, hidden_size)
    params = (
        rng.normal(0, 0.5, (embedding_dim, len(_SYMBOL_LOOKUP))),
        gates.reshape(2, 4 * hidden_size, -1),
        rng.normal(0, 0.2, (2, num_tags, hidden_size)),
        4 * (np.eye(num_tags) - 1),
    )
    return Weights(*(param.astype(np.float32) for param in params))


def tag_scores(
    weights: Weights, windows: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Run the forward pass over ``windows`` (position x window) and return scores (position x tag x window).

    If ``tape`` is given, each step's activations are appended to it for backpropagation.
    """
    (seq_len, batch_size), (_, num_tags, hidden_size), dtype = (
        windows.shape,
        weights.output.shape,
        weights.gates.dtype,
    )
    windows = np.ascontiguousarray(windows, np.intp)
    scores = np.zeros((seq_len, num_tags, batch_size), dtype)
    state = np.zeros((2, weights.gates.shape[2], batch_size), dtype)
    cell = np.zeros((2, hidden_size, batch_size), dtype)
    state[:, -1] = 1
    embedded = weights.embedding.take(windows, axis=1, mode="clip")
    # Use full arrays as clipping bounds, as NumPy compares them several times faster than scalars.
    high = np.ones((2, 4, hidden_size, batch_size), dtype)
    low = high * np.array([0, 0, 0, -1], dtype)[:, None, None]
    for step in range(seq_len):
        state[0, hidden_size:-1], state[1, hidden_size:-1] = (
            embedded[:, step],
            embedded[:, ~step],
        )
        gates = (weights.gates @ state).reshape(high.shape)
        np.minimum(np.maximum(gates, low, out=gates), high, out=gates)
        input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)
        prev_cell, cell = cell, forget_gate * cell
        cell += input_gate * candidate
        np.minimum(np.maximum(cell, low[:, 3], out=cell), high[:, 3], out=cell)
        if tape is not None:
            tape.append(
                (state.copy(), gates, (gates > low) & (gates < high), prev_cell, cell)
            )
        forward, backward = weights.output @ np.multiply(
            output_gate, cell, out=state[:, :hidden_size]
        )
        scores[step] += forward
        scores[~step] += backward
    return scores


def loss_and_gradient(
    weights: Weights, windows: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Compute the negative log-likelihood of ``tags`` and its gradient, using backpropagation through time."""
    tape, hidden_size = [], weights.output.shape[2]
    loss, d_scores, d_transitions = _crf_loss(
        tag_scores(weights, windows, tape), weights.transitions, tags
    )
    d_scores = np.stack([d_scores, d_scores[::-1]], axis=1).astype(weights.gates.dtype)
    d_gates = np.zeros_like(weights.gates)
    d_output = np.zeros_like(weights.output)
    d_embedded = np.zeros((len(weights.embedding), *windows.shape))
    d_lstm_output = weights.output.swapaxes(1, 2) @ d_scores
    d_hidden = d_cell = 0
    for step, (state, gates, unclipped, prev_cell, cell) in reversed(
        list(enumerate(tape))
    ):
        input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)
        d_output += d_scores[step] @ (output_gate * cell).swapaxes(1, 2)
        d_hidden = d_hidden + d_lstm_output[step]
        d_cell = (d_cell + d_hidden * output_gate) * (np.abs(cell) < 1)
        d_preact = (
            np.stack(
                [
                    d_cell * candidate,
                    d_cell * prev_cell,
                    d_hidden * cell,
                    d_cell * input_gate,
                ],
                axis=1,
            )
            * unclipped
        )
        d_preact = d_preact.reshape(2, 4 * hidden_size, -1)
        d_gates += d_preact @ state.swapaxes(1, 2)
        d_state = weights.gates.swapaxes(1, 2) @ d_preact
        d_embedded[:, step] += d_state[0, hidden_size:-1]
        d_embedded[:, ~step] += d_state[1, hidden_size:-1]
        d_hidden = d_state[:, :hidden_size]
        d_cell = d_cell * forget_gate
    d_embedding = np.stack(
        [
            np.bincount(windows.ravel(), row.ravel(), len(_SYMBOL_LOOKUP))
            for row in d_embedded
        ]
    )
    return loss, Weights(d_embedding, d_gates, d_output, d_transitions)


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its gradients using the forward-backward algorithm, rescaling at every step."""
    scores = (scores - scores.max(axis=1, keepdims=True)).astype(float)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions.astype(float))
    forward = np.empty_like(exp_scores)
    backward = np.ones_like(exp_scores)
    norms = np.empty(tags.shape)
    for step in range(len(exp_scores)):
        unnormalized = exp_scores[step] * (
            exp_transitions.T @ forward[step - 1] if step else 1
        )
        norms[step] = unnormalized.sum(axis=0)
        forward[step] = unnormalized / norms[step]
    weighted_backward = exp_scores / norms[:, None]
    for step in range(len(exp_scores) - 1, 0, -1):
        weighted_backward[step] *= backward[step]
        backward[step - 1] = exp_transitions @ weighted_backward[step]

    one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(float)
    transition_counts = np.tensordot(one_hot[:-1], one_hot[1:], ([0, 2], [0, 2]))
    expected_counts = exp_transitions * np.tensordot(
        forward[:-1], weighted_backward[1:], ([0, 2], [0, 2])
    )
    loss = (
        np.log(norms).sum()
        - (scores * one_hot).sum()
        - (transitions * transition_counts).sum()
    )
    return loss, forward * backward - one_hot, expected_counts - transition_counts


def best_path(scores: Ragged, transitions: np.ndarray) -> np.ndarray:
    """Decode the best tag sequence for each text's ``scores`` (character x tag), starting and ending outside a span.

    A run of span tags can only be on the best path if it outscores the outside tag. Positions ruled out by an
    upper bound on that gain are guaranteed to be outside, so Viterbi only runs on the remaining segments.
    """
    transition_gains = transitions - transitions[0, 0]
    max_inner_gain = transition_gains[1:, 1:].max()
    gains = scores.values[:, 1:].max(axis=1) - scores.values[:, 0] + max_inner_gain
    cum_gains = np.concatenate([[0], np.cumsum(gains, dtype=float)])
    max_run_gain = np.maximum.accumulate(cum_gains[:0:-1])[
        ::-1
    ] - np.minimum.accumulate(cum_gains[:-1])
    candidates = np.flatnonzero(
        max_run_gain
        > max_inner_gain
        - transition_gains[0, 1:].max()
        - transition_gains[1:, 0].max()
        - 1e-3
    )

    text_ids = np.searchsorted(scores.offsets, candidates, "right")
    segment_starts = np.flatnonzero(
        changes(candidates - np.arange(len(candidates))) | changes(text_ids)
    )
    tags = np.zeros(len(gains), np.uint8)
    tags[candidates] = _viterbi(
        Ragged(scores.values[candidates], np.append(segment_starts, len(candidates))),
        transitions,
    )
    return tags


def _viterbi(scores: Ragged, transitions: np.ndarray) -> np.ndarray:
    """Decode all sequences as one batch, sorted longest first so the active ones always form a prefix."""
    order = np.argsort(-scores.sizes)
    starts = scores.offsets[order]
    sizes = scores.sizes[order]
    active_counts = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0))).tolist()
    best_scores = np.full((len(starts), len(transitions)), -np.inf)
    best_scores[:, 0] = 0
    backpointers = np.zeros(scores.values.shape, np.uint8)
    for step, count in enumerate(active_counts):
        idx = starts[:count] + step
        path_scores = best_scores[:count, :, None] + transitions
        backpointers[idx], best_scores[:count] = (
            path_scores.argmax(axis=1),
            path_scores.max(axis=1) + scores.values[idx],
        )

    tags = np.zeros(len(backpointers), np.uint8)
    current_tags = (best_scores + transitions[:, 0]).argmax(axis=1)
    for step, count in zip(
        itertools.count(len(active_counts) - 1, -1), reversed(active_counts)
    ):
        idx = starts[:count] + step
        tags[idx] = current_tags[:count]
        current_tags[:count] = backpointers[idx, current_tags[:count]]
    return tags


def _encode(texts: Sequence[str]) -> Ragged:
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return Ragged(
        _SYMBOL_LOOKUP.take(np.minimum(code_points, _BEYOND_ASCII)),
        prefix_sums([len(text) for text in texts]),
    )
