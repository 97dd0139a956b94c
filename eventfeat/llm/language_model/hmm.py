"""Hidden Markov model over integer symbols, with Baum-Welch training and exact likelihoods.

Each sequence is a binary value of packed 16-bit symbols. Tasks run the scaled forward-backward
algorithm over batches of complete sequences, and Spark sums their expected counts. See Rabiner,
"A Tutorial on Hidden Markov Models" (1989).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from eventfeat.llm.common.batches import slice_by_size, sizes_to_offsets, concat_ranges

SYMBOL_TYPE = np.dtype("<u2")

# Additive smoothing for the expected counts, so that no sequence has zero probability.
PSEUDO_COUNT = 0.1

_MAX_CELLS_PER_BATCH = 4 << 20
_INITIAL_SELF_TRANSITION_PROB = 0.98


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM defined by initial, [from, to] transition and [symbol, state] emission probabilities."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def first_guess(
        cls, frequencies: np.ndarray, num_states: int, seed: int
    ) -> HiddenMarkovModel:
        """Create an initial model with randomly perturbed emission probabilities.

        A high self-transition probability helps the states learn topics early in training.
        """
        noise = np.random.default_rng(seed).exponential(
            size=(len(frequencies), num_states)
        )
        transitions = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(num_states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / num_states
        )
        emissions = frequencies[:, None] * (noise + 0.5)
        return cls(
            np.full(num_states, 1 / num_states),
            transitions,
            emissions / emissions.sum(axis=0),
        )

    @property
    def states(self) -> int:
        return len(self.initial)

    def reestimated(self, sequences_df: DataFrame) -> HiddenMarkovModel:
        """Run one Baum-Welch iteration over the `symbols` column and return the updated model."""
        state_cols = [f"state_{state}" for state in range(self.states)]
        shape = (1 + self.states + len(self.emissions), self.states)

        def accumulate_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(shape)
            for batch in batches:
                for trellis in _build_trellises(batch["symbols"], self.states):
                    counts += self._expected_counts(trellis)
            row_indices = np.flatnonzero(counts.any(axis=1))
            yield pa.record_batch(
                [row_indices, *counts[row_indices].T], ["row", *state_cols]
            )

        schema = ", ".join(["row bigint", *(f"{name} double" for name in state_cols)])
        partial_counts_df = sequences_df.select("symbols").mapInArrow(
            accumulate_counts, schema
        )
        row_indices, *sums = (
            partial_counts_df.groupBy("row").sum(*state_cols).toArrow().columns
        )
        counts = np.full(shape, PSEUDO_COUNT)
        counts[row_indices.to_numpy()] += np.column_stack(
            [column.to_numpy() for column in sums]
        )
        initial = counts[0]
        transitions = counts[1 : 1 + self.states]
        emissions = counts[1 + self.states :]
        return HiddenMarkovModel(
            initial / initial.sum(),
            transitions / transitions.sum(axis=1)[:, None],
            emissions / emissions.sum(axis=0),
        )

    def log10_likelihoods(self, sequences: pa.Array) -> np.ndarray:
        """Return each non-empty sequence's log10 likelihood, marginalized over all state paths."""
        log_likelihoods = np.zeros(len(sequences))
        for trellis in _build_trellises(sequences, self.states):
            _, scales = self._forward(trellis, np.float64)
            log_likelihoods += np.bincount(
                trellis.owners, np.log10(scales), len(sequences)
            )
        return log_likelihoods

    def _forward(self, trellis: _Trellis, dtype: type) -> tuple[np.ndarray, np.ndarray]:
        """Return the filtered state distribution and the scale factor at each position."""
        state_probs = self.emissions.astype(dtype).take(trellis.symbols, axis=0)
        scales = np.empty(len(state_probs), dtype)
        transitions = self.transitions.astype(dtype)
        ones = np.ones_like(transitions)
        priors = self.initial.astype(dtype)[None, :]
        for start, stop in pairwise(trellis.steps):
            step_probs = state_probs[start:stop]
            step_probs *= priors[: stop - start]
            totals = step_probs.dot(ones)
            step_probs /= totals
            scales[start:stop] = totals[:, 0]
            priors = step_probs.dot(transitions)
        return state_probs, scales

    def _expected_counts(self, trellis: _Trellis) -> np.ndarray:
        """Return the expected initial, transition and emission counts, stacked in that order."""
        state_probs, _ = self._forward(trellis, np.float32)
        transitions = self.transitions.astype(np.float32)
        transitions_t = transitions.T.copy()
        transition_weights = np.zeros_like(self.transitions)
        offsets = trellis.steps
        # The backward pass smooths the filtered distributions in place, conditioning each one on
        # the whole sequence.
        for t in range(len(offsets) - 2, 0, -1):
            step_probs = state_probs[offsets[t] : offsets[t + 1]]
            prev_probs = state_probs[offsets[t - 1] : offsets[t - 1] + len(step_probs)]
            posterior_ratio = step_probs / prev_probs.dot(transitions)
            transition_weights += prev_probs.T.dot(posterior_ratio)
            prev_probs *= posterior_ratio.dot(transitions_t)
        emission_counts = [
            np.bincount(trellis.symbols, posterior, len(self.emissions))
            for posterior in state_probs.T
        ]
        initial_counts = state_probs[: offsets[1]].sum(axis=0, dtype=np.float64)
        return np.vstack(
            [
                initial_counts,
                transition_weights * self.transitions,
                np.column_stack(emission_counts),
            ]
        )


@dataclass(frozen=True)
class _Trellis:
    """Sequences packed in time-major order, longest first, so each time step is a contiguous slice.

    `steps` holds the slice offsets, and `owners` maps each position to its sequence index.
    """

    symbols: np.ndarray
    owners: np.ndarray
    steps: list[int]


def _build_trellises(sequences: pa.Array, num_states: int) -> Iterator[_Trellis]:
    """Pack sequences of similar length into size-bounded trellises without splitting any."""
    lengths = pc.binary_length(sequences).to_numpy() // SYMBOL_TYPE.itemsize
    symbols = np.frombuffer(b"".join(sequences.to_pylist()), SYMBOL_TYPE)
    starts = sizes_to_offsets(lengths)
    longest_first = np.argsort(-lengths, kind="stable")
    for batch_slice in slice_by_size(
        lengths[longest_first], _MAX_CELLS_PER_BATCH // num_states
    ):
        batch_indices = longest_first[batch_slice]
        active_counts = (
            len(batch_indices) - np.cumsum(np.bincount(lengths[batch_indices]))[:-1]
        )
        sequence_ids = batch_indices[
            concat_ranges(np.zeros_like(active_counts), active_counts)
        ]
        positions = starts[sequence_ids] + np.repeat(
            np.arange(len(active_counts)), active_counts
        )
        yield _Trellis(
            symbols[positions].astype(np.intp),
            sequence_ids,
            sizes_to_offsets(active_counts).tolist(),
        )
