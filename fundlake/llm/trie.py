"""A double-array trie (Aoe, 1989) with vectorised key matching at every position of a byte array."""

from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np

ROOT = 0
NO_MATCH = -1

# Sentinel label outside the byte range. No key contains it, so it terminates every traversal.
STOP = 256


class DoubleArrayTrie(NamedTuple):
    """State ``s`` transitions on byte ``b`` to ``t = base[s] + b`` if ``check[t] == s``.

    ``value[t]`` holds the value of the key ending at state ``t``, or ``NO_MATCH``.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build the trie using first-fit slot allocation for each state's children. Keys must be non-empty."""
        capacity = 2 * sum(map(len, entries)) + 4 * STOP
        occupied = bytearray(b"\1" * STOP + bytes(capacity))
        bases, parents, values = {}, {}, {}
        stack = [(ROOT, 0, sorted(entries))]
        # Separate cursors: single children fill gaps from the left, while sibling groups resume at the last group's slot.
        search_from = {True: STOP, False: STOP}
        while stack:
            state, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                values[state], keys = entries[keys[0]], keys[1:]
            children = {
                label: list(group)
                for label, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            min_label, has_one_child = min(children), len(children) == 1
            slot = occupied.find(0, search_from[has_one_child])
            while any(occupied[slot - min_label + label] for label in children):
                slot = occupied.find(0, slot + 1)
            search_from[has_one_child], bases[state] = slot, slot - min_label
            occupied.extend(bytes(max(slot + 4 * STOP - len(occupied), 0)))
            for label, group in children.items():
                child = bases[state] + label
                occupied[child], parents[child] = 1, state
                stack.append((child, depth + 1, group))

        def to_dense(slots: dict[int, int], default: int) -> np.ndarray:
            array = np.full(occupied.rfind(1) + STOP + 1, default, np.int32)
            array[list(slots)] = list(slots.values())
            return array

        return cls(
            to_dense(bases, 0), to_dense(parents, NO_MATCH), to_dense(values, NO_MATCH)
        )

    def matches(
        self, labels: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the length, start positions and values of matching keys, for each length starting at 1.

        ``labels`` contains byte values, with each string terminated by ``STOP``.
        """
        starts = np.arange(len(labels), dtype=np.int32)
        states = np.full(len(labels), ROOT, np.int32)
        length = 0
        while len(starts):
            next_states = self.base.take(states) + labels[length:].take(starts)
            active = np.flatnonzero(self.check.take(next_states) == states)
            starts = starts.take(active)
            states = next_states.take(active)
            length = length + 1
            values = self.value.take(states)
            matched = np.flatnonzero(values != NO_MATCH)
            yield length, starts.take(matched), values.take(matched)
