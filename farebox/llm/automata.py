"""Running a table-driven automaton over many texts at once."""

from __future__ import annotations

import numpy as np

# A table holds, for each state and symbol, the next state's row offset and a count to add.
COUNT_BITS = 8
COUNT_MASK = (1 << COUNT_BITS) - 1


def walk(table: np.ndarray, symbols: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each lane reads symbols[start:end] from state 0; returns its summed counts and last row offset.

    All lanes take a step together, the longest first, so that those still reading are
    always a leading part.
    """
    order = np.argsort(start - end, kind="stable")
    at, length = start[order], (end - start)[order]
    reading = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), side="left")
    state, count = np.zeros(len(at), table.dtype), np.zeros(len(at), np.int64)
    for step, n in enumerate(reading.tolist()):
        got = table[state[:n] + symbols[at[:n] + step]]
        count[:n] += got & COUNT_MASK
        state[:n] = got >> COUNT_BITS
    counts, states = np.empty_like(count), np.empty_like(state)
    counts[order], states[order] = count, state
    return counts, states
