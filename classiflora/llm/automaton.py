"""An Aho-Corasick automaton with vectorised transitions for scanning many words at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

ROOT = 0
NO_MATCH = -1

_CODE_BITS = 21
_CACHE_SLOTS = 1_048_573


class Automaton:
    """Multi-pattern matcher whose state is the longest pattern prefix that is a suffix of the input so far.

    To list the matches at a state, start at `longest[state]` and follow the `shorter[pattern]` output links.
    """

    def __init__(self, patterns: Sequence[str]):
        pattern_ids = {
            pattern: pattern_id for pattern_id, pattern in enumerate(patterns)
        }
        prefixes = sorted(
            {pattern[:end] for pattern in patterns for end in range(len(pattern) + 1)},
            key=len,
        )
        state_by_prefix = {prefix: state for state, prefix in enumerate(prefixes)}
        self._children: dict[int, int] = {}
        self._failures, self.longest = [ROOT], [NO_MATCH]
        for state, prefix in enumerate(prefixes[1:], start=1):
            parent = state_by_prefix[prefix[:-1]]
            code_point = ord(prefix[-1])
            self._failures.append(self.step(self._failures[parent], code_point))
            self._children[parent << _CODE_BITS | code_point] = state
            self.longest.append(
                pattern_ids.get(prefix, self.longest[self._failures[state]])
            )
        self.shorter = [
            self.longest[self._failures[state_by_prefix[pattern]]]
            for pattern in patterns
        ]
        self._cached_moves, self._cached_states = np.full((2, _CACHE_SLOTS), -1)

    def step(self, state: int, code_point: int) -> int:
        """Return the next state after consuming one code point."""
        while (
            child := self._children.get(state << _CODE_BITS | code_point)
        ) is None and state != ROOT:
            state = self._failures[state]
        return child or ROOT

    def step_all(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Apply `step` to arrays, using a fixed-size cache because a full transition table could be huge."""
        transition_keys = states << _CODE_BITS | code_points
        slots = transition_keys % _CACHE_SLOTS
        next_states = self._cached_states[slots]
        cache_misses = self._cached_moves[slots] != transition_keys
        if cache_misses.any():
            uncached_keys, inverse_indices = np.unique(
                transition_keys[cache_misses], return_inverse=True
            )
            target_states = np.array(
                [
                    self.step(*divmod(key, 1 << _CODE_BITS))
                    for key in uncached_keys.tolist()
                ]
            )
            next_states[cache_misses] = target_states[inverse_indices]
            update_slots, first_indices = np.unique(
                uncached_keys % _CACHE_SLOTS, return_index=True
            )
            self._cached_moves[update_slots], self._cached_states[update_slots] = (
                uncached_keys[first_indices],
                target_states[first_indices],
            )
        return next_states
