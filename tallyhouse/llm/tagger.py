"""A character-level bidirectional LSTM with CRF transitions (Lample et al., 2016), in NumPy.

Tag 0 marks characters outside any span, and tag k those in a span of the k-th kind. The network
is kept small because it runs on every character of the corpus: it couples the input and forget
gates (Greff et al., 2017) and uses hard sigmoid and softsign activations, which are much cheaper
than ``tanh``. Arrays have shape (position, feature, window).
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.batches import sizes_to_offsets, chunk_by_weight

# ASCII characters use their code point as their id. All others map to _OTHER; _BEYOND is padding.
_OTHER, _BEYOND = 128, 129
_EMBEDDING, _HIDDEN = 5, 12
# Texts are decoded in overlapping windows of STRIDE + 2 * MARGIN characters.
STRIDE, MARGIN = 400, 24
_WINDOW_BATCH_SIZE = 1024
_TRAINING_WIDTH, _TRAINING_BATCH = 80, 48


class Span(NamedTuple):
    """A labelled range of code point offsets, end exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Tagger:
    """A trained sequence tagger: its span kinds and model weights."""

    kinds: Sequence[str]
    weights: dict[str, np.ndarray]

    def find_spans(self, texts: Iterable[str]) -> Iterator[list[Span]]:
        """Yield the predicted spans for each full text. Results are independent of batching."""
        for text_batch in chunk_by_weight(
            map(_sliding_windows, texts), len, 8 * _WINDOW_BATCH_SIZE
        ):
            windows = np.concatenate(text_batch)
            chunks = np.array_split(windows, -(-len(windows) // _WINDOW_BATCH_SIZE))
            paths = np.concatenate([self._decode(chunk.T).T for chunk in chunks])
            for text_paths in np.split(
                paths, sizes_to_offsets(list(map(len, text_batch)))[1:-1]
            ):
                yield (
                    self._runs(_merge_window_paths(text_paths))
                    if text_paths.any()
                    else []
                )

    def _decode(self, char_ids: np.ndarray) -> np.ndarray:
        emissions = _emissions(self.weights, char_ids)
        transitions = self.weights["transitions"]
        emissions[:, 0][char_ids == _BEYOND] = 1e4
        is_candidate = _may_hold_span(emissions, transitions)
        paths = np.zeros(char_ids.shape, np.uint8)
        if is_candidate.any():
            paths[:, is_candidate] = _viterbi(
                emissions.compress(is_candidate, axis=2), transitions
            )
        return paths

    def _runs(self, tags: np.ndarray) -> list[Span]:
        boundaries = np.flatnonzero(np.diff(tags, prepend=0, append=0)).tolist()
        runs = zip(boundaries, boundaries[1:])
        return [
            Span(self.kinds[tags[start] - 1], start, end)
            for start, end in runs
            if tags[start]
        ]


def train_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]],
    kinds: Sequence[str],
    steps: int = 500,
    learning_rate: float = 0.03,
    seed: int = 0,
) -> Tagger:
    """Train on labelled spans, maximising the CRF likelihood of random windows with Adam."""
    rng = np.random.default_rng(seed)
    char_ids, tags = _build_training_stream(examples, kinds)
    weights = _init_weights(len(kinds) + 1, rng)
    exp_avg = dict.fromkeys(weights, 0.0)
    exp_avg_sq = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1):
        starts = rng.integers(len(char_ids) - _TRAINING_WIDTH + 1, size=_TRAINING_BATCH)
        positions = np.arange(_TRAINING_WIDTH)[:, None] + starts
        gradients = _gradients(weights, char_ids[positions], tags[positions])
        norm = max(sum(float((g**2).sum()) for g in gradients.values()) ** 0.5, 1e-9)
        step_size = learning_rate * min(step / 10, 1, 2 * (steps + 1 - step) / steps)
        for name, gradient in gradients.items():
            exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * gradient / norm
            exp_avg_sq[name] = 0.98 * exp_avg_sq[name] + 0.02 * (gradient / norm) ** 2
            rms = np.sqrt(exp_avg_sq[name] / (1 - 0.98**step)) + 1e-6
            weights[name] -= step_size * exp_avg[name] / (1 - 0.9**step) / rms
    return Tagger(tuple(kinds), weights)


def _encode_chars(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), _OTHER).astype(
        np.uint8
    )


def _sliding_windows(text: str) -> np.ndarray:
    n_windows = max(-(-len(text) // STRIDE), 1)
    padded = np.full(n_windows * STRIDE + 2 * MARGIN, _BEYOND, np.uint8)
    padded[MARGIN : MARGIN + len(text)] = _encode_chars(text)
    return sliding_window_view(padded, STRIDE + 2 * MARGIN)[::STRIDE]


def _merge_window_paths(paths: np.ndarray) -> np.ndarray:
    """Merge the tag paths of overlapping windows into one path for the full text.

    Adjacent windows are joined at the position closest to the middle of their overlap where their
    tags agree. This avoids spurious transitions and lets a span cross any number of windows.
    """
    tags = paths[:, MARGIN:-MARGIN].flatten()
    tails = paths[:-1, STRIDE:]
    heads = paths[1:, : 2 * MARGIN]
    for idx in np.flatnonzero(tails[:, MARGIN] != heads[:, MARGIN]):
        matching_positions = np.flatnonzero(tails[idx] == heads[idx])
        split = min(
            matching_positions, key=lambda pos: abs(pos - MARGIN), default=MARGIN
        )
        start = (idx + 1) * STRIDE - MARGIN
        tags[start : start + 2 * MARGIN] = np.concatenate(
            [tails[idx, :split], heads[idx, split:]]
        )
    return tags


def _build_training_stream(
    examples: Sequence[tuple[str, Sequence[Span]]], kinds: Sequence[str]
) -> np.ndarray:
    """Concatenate the character ids and tags of all examples, with padding between texts."""
    segments = [np.tile(np.array([[_BEYOND], [0]], np.uint8), _TRAINING_WIDTH)]
    for text, spans in examples:
        tags = np.zeros(len(text), np.uint8)
        for kind, start, end in spans:
            tags[start:end] = kinds.index(kind) + 1
        segments += [np.stack([_encode_chars(text), tags]), segments[0][:, :MARGIN]]
    return np.concatenate(segments, axis=1)


def _init_weights(n_tags: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    # Letters share one initial embedding and digits another, to generalise within each class.
    embedding = rng.normal(0, 1, (_EMBEDDING, _BEYOND + 1))
    for char_id in range(_OTHER + 1):
        if char_id == _OTHER or chr(char_id).isalnum():
            embedding[:, char_id] = embedding[
                :, ord("0" if chr(char_id).isdigit() else "A")
            ]
    # Rows are the forget gate, the output gate and the candidate; the last column is the bias.
    cell_weights = rng.normal(0, 0.08, (2, 3 * _HIDDEN, _EMBEDDING + _HIDDEN + 1))
    cell_weights[:, 2 * _HIDDEN :] *= 6
    cell_weights[:, :, -1] = np.repeat([0.6, 0.7, 0], _HIDDEN)
    weights = {
        "embedding": embedding,
        "cells": cell_weights,
        "readout": rng.normal(0, 0.5, (2, n_tags, _HIDDEN + 1)),
        "transitions": 4 * (np.eye(n_tags) - 1),
    }
    return {name: array.astype(np.float32) for name, array in weights.items()}


def _emissions(
    weights: dict[str, np.ndarray], char_ids: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Compute emission scores per position and tag, batching both directions on a leading axis."""
    embedding = weights["embedding"]
    readout = weights["readout"]
    n_steps, n_windows = char_ids.shape
    inputs = np.ones((2, _EMBEDDING + _HIDDEN + 1, n_windows), embedding.dtype)
    hidden = inputs[:, _EMBEDDING:-1]
    hidden[...] = 0
    cell_state = hidden.copy()
    embedding_table = embedding.T.copy()
    scores = np.empty((n_steps, 2, readout.shape[1], n_windows), embedding.dtype)
    for step, step_ids in enumerate(np.stack([char_ids, char_ids[::-1]], axis=1)):
        inputs[:, :_EMBEDDING] = embedding_table.take(step_ids, axis=0).transpose(
            0, 2, 1
        )
        cell_inputs = None if tape is None else inputs.copy()
        preactivations = weights["cells"] @ inputs
        gates = (
            preactivations[:, : 2 * _HIDDEN]
            .clip(0, 1)
            .reshape(2, 2, _HIDDEN, n_windows)
        )
        candidate = _softsign(preactivations[:, 2 * _HIDDEN :])
        # A weighted mean of the previous state and the candidate is bounded: no activation needed.
        state_diff = cell_state - candidate
        cell_state = gates[:, 0] * state_diff
        cell_state += candidate
        np.multiply(gates[:, 1], cell_state, out=hidden)
        np.matmul(readout, inputs[:, _EMBEDDING:], out=scores[step])
        if tape is not None:
            tape.append(
                (
                    cell_inputs,
                    gates,
                    candidate,
                    state_diff,
                    cell_state,
                    inputs[:, _EMBEDDING:].copy(),
                )
            )
    return scores[:, 0] + scores[::-1, 1]


def _softsign(values: np.ndarray) -> np.ndarray:
    scale = np.abs(values)
    scale += 1
    return np.divide(values, scale, out=scale)


def _gradients(
    weights: dict[str, np.ndarray], char_ids: np.ndarray, tags: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute gradients of the windows' negative log likelihood by backpropagation through time."""
    tape = []
    emissions = _emissions(weights, char_ids, tape)
    d_emissions, d_transitions = _crf_gradients(emissions, weights["transitions"], tags)
    cell_inputs, gates, candidate, state_diff, cell_state, readout_inputs = map(
        np.stack, zip(*tape)
    )

    d_scores = np.stack([d_emissions, d_emissions[::-1]], axis=1)
    d_readout_inputs = weights["readout"][:, :, :-1].transpose(0, 2, 1) @ d_scores
    # Derivatives of the cell state and output w.r.t. the three pre-activations, for all steps.
    gate_derivs = np.stack([state_diff, cell_state], axis=2) * (
        (gates > 0) & (gates < 1)
    )
    candidate_deriv = (1 - gates[:, :, :1]) * (1 - np.abs(candidate[:, :, None])) ** 2
    d_components = np.concatenate([gate_derivs, candidate_deriv], axis=2)
    d_preactivations = d_components.reshape(len(tape), 2, 3 * _HIDDEN, -1)
    cell_weights_t = weights["cells"].transpose(0, 2, 1).copy()
    d_hidden = d_cell_state = 0
    for step in reversed(range(len(tape))):
        d_hidden = d_hidden + d_readout_inputs[step]
        d_cell_state = d_cell_state + d_hidden * gates[step, :, 1]
        d_components[step, :, ::2] *= d_cell_state[:, None]
        d_components[step, :, 1] *= d_hidden
        d_cell_state = d_cell_state * gates[step, :, 0]
        d_hidden = cell_weights_t[:, _EMBEDDING:-1] @ d_preactivations[step]

    flat_ids = np.stack([char_ids, char_ids[::-1]], axis=1).ravel()
    d_inputs = (cell_weights_t[:, :_EMBEDDING] @ d_preactivations).transpose(2, 0, 1, 3)
    return {
        "embedding": np.stack(
            [np.bincount(flat_ids, d.ravel(), _BEYOND + 1) for d in d_inputs]
        ),
        "cells": (d_preactivations @ cell_inputs.transpose(0, 1, 3, 2)).sum(axis=0),
        "readout": (d_scores @ readout_inputs.transpose(0, 1, 3, 2)).sum(axis=0),
        "transitions": d_transitions,
    }


def _crf_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return expected minus observed tag and transition counts, using scaled forward-backward."""
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = exp_emissions.copy()
    backward = exp_emissions.copy()
    for step in range(1, len(exp_emissions)):
        forward[step] *= exp_transitions.T @ forward[step - 1]
        forward[step] /= forward[step].sum(axis=0)
        backward[-1 - step] *= exp_transitions @ backward[-step]
        backward[-1 - step] /= backward[-1 - step].sum(axis=0)

    expected = forward.copy()
    expected[:-1] *= exp_transitions @ backward[1:]
    totals = expected.sum(axis=1, keepdims=True)
    observed = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        emissions.dtype
    )
    sum_axes = ((0, 2), (0, 2))
    expected_transitions = exp_transitions * np.tensordot(
        forward[:-1] / totals[:-1], backward[1:], sum_axes
    )
    observed_transitions = np.tensordot(observed[:-1], observed[1:], sum_axes)
    return expected / totals - observed, expected_transitions - observed_transitions


def _may_hold_span(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask that is False for windows that provably have no span and can skip Viterbi.

    A window is pruned if tagging any run of characters cannot improve its score, even with the
    best tag at each position and the best transitions into, within and out of the run.
    """
    relative = transitions - transitions[0, 0]
    max_entry = relative[0, 1:].max()
    max_inner = relative[1:, 1:].max()
    max_exit = relative[1:, 0].max()
    # Upper bound on the gain of a run ending at each position. Window edges have no transition.
    gains = emissions[:, 1:].max(axis=1) - emissions[:, 0]
    for step in range(1, len(gains)):
        gains[step] += np.maximum(gains[step - 1] + max_inner, max_entry)
    gains[:-1] += max_exit
    return gains.max(axis=0) > 0


def _viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag path for each window."""
    trellis = emissions.copy()
    for step in range(1, len(trellis)):
        trellis[step] += (trellis[step - 1][:, None] + transitions[:, :, None]).max(
            axis=0
        )
    path = [trellis[-1].argmax(axis=0)]
    for scores in trellis[-2::-1]:
        path.append((scores + transitions.take(path[-1], axis=1)).argmax(axis=0))
    return np.array(path[::-1])
