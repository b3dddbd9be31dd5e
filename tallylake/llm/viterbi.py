"""Batched Viterbi decoding with a constant penalty for every label change."""

from __future__ import annotations

import numpy as np

_LANE_LENGTH = 128


def decode_spans(
    scores: np.ndarray, bounds: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start step and label of each span on the Viterbi paths, in order.

    `scores` is an integer matrix with one row per label and one column per step. Sequence `s` covers steps
    `bounds[s]:bounds[s + 1]`. Ties are broken by keeping the current label, then by the lowest label.
    """
    forward = _forward_pass(scores, bounds, penalty)
    # A path must have switched into a label wherever that label trailed the best by more than the penalty.
    steps = np.arange(scores.shape[1], dtype=np.int32)
    last_switch = np.maximum.accumulate(
        np.where(forward < -penalty, steps + 1, 0), axis=1
    )

    labels = np.full(len(steps), -1)
    first, end = bounds[:-1], bounds[1:]
    while (active := first < end).any():
        first, last = first[active], end[active] - 1
        label = forward[:, last].argmax(axis=0)
        end = np.maximum(last_switch[label, last], first)
        labels[end] = label
    starts = np.flatnonzero(labels >= 0)
    return starts, labels[starts]


def _forward_pass(scores: np.ndarray, bounds: np.ndarray, penalty: int) -> np.ndarray:
    """Return the score of the best path ending at each label and step, relative to the best at that step.

    The steps are split into short lanes that are processed together with vectorized operations. A lane is
    recomputed whenever the previous lane's exit state changes. Since the deficit a label carries forward
    is capped at the penalty, a lane's scores soon stop depending on its entry state, and two or three
    iterations converge to the exact result for any sequence length.
    """
    n_labels, n_steps = scores.shape
    n_lanes = n_steps // _LANE_LENGTH + 1
    emissions = (
        np.pad(scores, ((0, 0), (0, n_lanes * _LANE_LENGTH - n_steps)))
        .reshape(n_labels, n_lanes, _LANE_LENGTH)
        .transpose(2, 0, 1)
        .copy()
    )
    floors = np.full(n_lanes * _LANE_LENGTH, -penalty, scores.dtype)
    floors[bounds] = 0
    floors = floors.reshape(n_lanes, _LANE_LENGTH).T.copy()

    forward = np.empty_like(emissions)
    entry_states = np.zeros((n_labels, n_lanes), scores.dtype)
    stale_lanes = np.arange(n_lanes)
    while len(stale_lanes):
        state = entry_states[:, stale_lanes]
        lane_scores = emissions.take(stale_lanes, axis=2)
        for step_scores, floor in zip(
            lane_scores, floors.take(stale_lanes, axis=1), strict=True
        ):
            step_scores += np.maximum(state, floor)
            step_scores -= step_scores.max(axis=0)
            state = step_scores
        forward[:, :, stale_lanes] = lane_scores
        exit_states = np.maximum(forward[-1, :, :-1], -penalty)
        stale_lanes = (
            np.flatnonzero((exit_states != entry_states[:, 1:]).any(axis=0)) + 1
        )
        entry_states[:, 1:] = exit_states
    return forward.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_steps]
