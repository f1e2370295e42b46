"""Hidden Markov models over integer symbols: the scaled forward algorithm and Baum-Welch training on Spark."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airsift.llm.arrays import (
    TimeMajorLayout,
    lengths_to_offsets,
    slices_by_size,
    segment_sums,
    unpack_sequences,
)

# Total emission pseudocount per state, distributed in proportion to the corpus symbol frequencies.
PRIOR_PSEUDOCOUNT = 100.0

_CELLS_PER_BATCH = 4 << 20
_INITIAL_SELF_TRANSITION_PROB = 0.9


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM: ``initial[i]``, ``transitions[i, j]`` from state i to j, ``emissions[s, i]`` for symbol s in state i."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's log10 likelihood over all state paths. Per-step scaling prevents underflow."""
        layout = TimeMajorLayout(lengths)
        _, scales = self._forward(
            self.emissions.take(layout.arrange(symbols), axis=0), layout
        )
        return segment_sums(
            np.log10(scales)[layout.places], lengths_to_offsets(lengths)
        )

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return expected initial, transition and emission counts, stacked row-wise with one column per state."""
        layout = TimeMajorLayout(lengths)
        symbols = layout.arrange(symbols).astype(np.intp)
        forward, scales = self._forward(self.emissions.take(symbols, axis=0), layout)
        scaled_emissions = self.emissions.take(symbols, axis=0) / scales[:, None]
        transition_weights = np.zeros(self.transitions.shape)
        transitions_t = np.ascontiguousarray(self.transitions.T)
        for step, prev_step in pairwise(reversed(layout.steps)):
            prev_active = slice(
                prev_step.start, prev_step.start + step.stop - step.start
            )
            transition_weights += forward[prev_active].T @ scaled_emissions[step]
            backward = scaled_emissions[step] @ transitions_t
            scaled_emissions[prev_active] *= backward
            forward[prev_active] *= backward
        emission_counts = np.column_stack(
            [
                np.bincount(symbols, posterior, len(self.emissions))
                for posterior in forward.T
            ]
        )
        return np.vstack(
            [
                forward[layout.steps[0]].sum(axis=0),
                transition_weights * self.transitions,
                emission_counts,
            ]
        )

    def _forward(
        self, beliefs: np.ndarray, layout: TimeMajorLayout
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the scaled forward pass, replacing emission probabilities with filtered state probabilities in place."""
        scales = np.empty(len(beliefs), beliefs.dtype)
        ones = np.ones_like(self.initial)
        predicted = self.initial[None, :]
        for step in layout.steps:
            belief = beliefs[step]
            belief *= predicted[: len(belief)]
            belief /= np.dot(belief, ones, out=scales[step])[:, None]
            predicted = belief @ self.transitions
        return beliefs, scales


def baum_welch(
    sequences: DataFrame,
    frequencies: np.ndarray,
    n_states: int,
    n_iterations: int,
    seed: int = 0,
) -> HiddenMarkovModel:
    """Fit an HMM to the ``symbols`` column (packed 16-bit integers), given the overall symbol ``frequencies``.

    Each iteration broadcasts the model, computes expected counts per partition and aggregates them. The model and the
    totals have a fixed size of at most 65,536 rows by ``n_states`` columns. Sorting sequences by length speeds this up.
    """
    symbol_probs = (frequencies + 1) / (frequencies + 1).sum()
    # Start with sticky transitions and random emissions to break symmetry between states in the first iteration.
    emission_noise = np.random.default_rng(seed).lognormal(
        size=(len(symbol_probs), n_states)
    )
    transitions = (
        _INITIAL_SELF_TRANSITION_PROB * np.eye(n_states)
        + (1 - _INITIAL_SELF_TRANSITION_PROB) / n_states
    )
    counts = np.vstack(
        [np.ones(n_states), transitions, symbol_probs[:, None] * emission_noise]
    )
    prior = np.concatenate(
        [np.full(1 + n_states, 1 / n_states), PRIOR_PSEUDOCOUNT * symbol_probs]
    )

    columns = [f"state_{state}" for state in range(n_states)]
    schema_ddl = ", ".join(["event long", *(f"{column} double" for column in columns)])
    for _ in range(n_iterations):
        broadcast_model = sequences.sparkSession.sparkContext.broadcast(
            _model_from_counts(counts.astype(np.float32))
        )
        partial_counts = sequences.select("symbols").mapInArrow(
            partial(_compute_expected_counts, model=broadcast_model, columns=columns),
            schema_ddl,
        )
        totals = (
            partial_counts.groupBy("event")
            .agg(*(F.sum(column).alias(column) for column in columns))
            .toArrow()
        )
        broadcast_model.destroy()
        counts = np.repeat(prior[:, None], n_states, axis=1)
        counts[totals["event"].to_numpy()] += np.column_stack(
            [totals[column].to_numpy() for column in columns]
        )
    return _model_from_counts(counts)


def _model_from_counts(counts: np.ndarray) -> HiddenMarkovModel:
    transitions, emission_counts = np.split(counts, [1 + counts.shape[1]])
    transitions = transitions / transitions.sum(axis=1, keepdims=True)
    return HiddenMarkovModel(
        transitions[0], transitions[1:], emission_counts / emission_counts.sum(axis=0)
    )


def _compute_expected_counts(
    batches: Iterator[pa.RecordBatch], model: Broadcast, columns: list[str]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((1 + len(columns) + len(model.value.emissions), len(columns)))
    for batch in batches:
        symbols, offsets = unpack_sequences(batch["symbols"], "<u2")
        lengths = np.diff(offsets)
        for chunk in slices_by_size(lengths, _CELLS_PER_BATCH // len(columns)):
            counts += model.value.expected_counts(
                symbols[offsets[chunk.start] : offsets[chunk.stop]], lengths[chunk]
            )
    event_ids = np.flatnonzero(counts.any(axis=1))
    yield pa.record_batch(
        {"event": event_ids, **dict(zip(columns, counts[event_ids].T))}
    )
