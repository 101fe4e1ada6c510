"""Forward and forward-backward algorithms for a discrete HMM, vectorised across sequences.

State 0 emits only symbol 0, the end-of-text symbol. It is also the start state, so the model
defines a distribution over complete texts of any length.
"""

from typing import NamedTuple

import numpy as np

from skygauge.llm.arrays import expand_groups

END_SYMBOL = 0
# Cap the prior: with a large vocabulary it would dominate the counts and keep the states alike.
MAX_PRIOR_COUNTS = 6145


class HiddenMarkovModel(NamedTuple):
    """``transitions[i, j]`` is P(state j | state i), and ``emissions[s, j]`` is P(s | state j)."""

    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(
        cls, unigram: np.ndarray, n_states: int, seed: int
    ) -> "HiddenMarkovModel":
        """Initialise with a self-transition bias and randomly perturbed ``unigram`` emissions."""
        rng = np.random.default_rng(seed)
        transitions = rng.gamma(1.0, size=(n_states, n_states)) + n_states * np.eye(
            n_states
        )
        emissions = unigram[:, None] * rng.gamma(1.0, size=(len(unigram), n_states))
        return cls._normalised(transitions, emissions)

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, unigram: np.ndarray
    ) -> "HiddenMarkovModel":
        """Run the M-step with a ``unigram`` emission prior of up to one pseudocount per symbol."""
        transitions, emissions = np.split(counts, [counts.shape[1]])
        prior = min(len(unigram), MAX_PRIOR_COUNTS) * unigram[:, None]
        return cls._normalised(transitions + 0.1, emissions + prior)

    @classmethod
    def _normalised(
        cls, transitions: np.ndarray, emissions: np.ndarray
    ) -> "HiddenMarkovModel":
        emissions[END_SYMBOL, :] = emissions[:, END_SYMBOL] = 0
        emissions[END_SYMBOL, END_SYMBOL] = 1
        return cls(
            transitions / transitions.sum(1, keepdims=True),
            emissions / emissions.sum(0),
        )

    def expected_counts(
        self, symbols: np.ndarray, offsets: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        """Run the E-step on short segments; return transition counts stacked on emission counts.

        A segment that starts mid-text may follow any state except the end state.
        """
        n_symbols, n_states = self.emissions.shape
        segment_idx, step = expand_groups(np.diff(offsets))
        # Pad shorter segments with a symbol that every state emits with probability 1.
        padded = np.full((step.max(initial=0) + 1, len(is_text_start)), n_symbols)
        padded[step, segment_idx] = symbols
        emissions = np.vstack([self.emissions, np.ones(n_states)]).astype(np.float32)
        transitions = self.transitions.astype(np.float32)
        ones = np.ones(n_states, np.float32)

        emission_probs = emissions.take(padded, axis=0)
        forward = np.empty((len(padded) + 1, len(is_text_start), n_states), np.float32)
        is_end = np.arange(n_states) == END_SYMBOL
        forward[0] = np.where(is_text_start[:, None], is_end, ~is_end / (n_states - 1))
        for t in range(len(padded)):
            predicted = forward[t] @ transitions
            emission_probs[t] /= ((predicted * emission_probs[t]) @ ones)[:, None]
            np.multiply(predicted, emission_probs[t], out=forward[t + 1])

        transition_weights = np.zeros((n_states, n_states))
        backward = np.ones_like(forward[0])
        for t in reversed(range(len(padded))):
            forward[t + 1] *= backward
            backward *= emission_probs[t]
            transition_weights += (forward[t].T * (padded[t] < n_symbols)) @ backward
            backward = backward @ transitions.T
        posteriors = forward[1:].reshape(-1, n_states).T
        emit_counts = np.array(
            [np.bincount(padded.ravel(), p, n_symbols + 1) for p in posteriors]
        )
        return np.vstack(
            [transition_weights * self.transitions, emit_counts.T[:n_symbols]]
        )

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each sequence's exact log10 likelihood with the scaled forward algorithm."""
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        starts = offsets[longest_first]
        n_active = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        ones = np.ones(len(self.transitions))
        forward = np.zeros((len(lengths), len(ones)))
        forward[:, END_SYMBOL] = 1
        log_likelihoods = np.zeros(len(lengths))
        for t, n in enumerate(n_active.tolist()):
            forward = forward[:n] @ self.transitions
            forward *= self.emissions.take(symbols[starts[:n] + t], axis=0)
            scale = forward @ ones
            forward /= scale[:, None]
            log_likelihoods[:n] += np.log10(scale)
        return log_likelihoods[np.argsort(longest_first)]
