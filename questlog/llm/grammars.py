"""A run-length grammar of a long sequence, built by recompression, that tells how far two places agree.

Rounds of two kinds alternate.  Block compression turns each run of equal symbols
into one symbol.  Pair compression deals all symbols into left and right ones and
joins every left one with a right one after it.  Both decide by content alone, so
equal stretches are parsed alike but for a few symbols at their edges, and a
comparison can climb to ever longer symbols and come down again at the first
difference.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from questlog.llm.hashing import mix

_FACTOR = np.uint64(0xD1342543DE82EF95)
FEW = 32


class Level(NamedTuple):
    """The symbols of one round.  ``down`` gives the place of each one's first part in the round below."""

    symbols: np.ndarray
    down: np.ndarray
    up: np.ndarray  # where the symbol that starts here stands one round higher, or -1
    left: np.ndarray | None  # symbols left in a run of equal ones; None where the next round joins pairs


class Grammar:
    """Answers for many pairs of places at once how many symbols from there on are equal.

    The last symbol of ``sequence`` must occur nowhere else in it.
    """

    def __init__(self, sequence: np.ndarray):
        self.levels: list[Level] = []
        symbols, down, blocks, idle = sequence, np.arange(len(sequence)), True, 0
        while len(symbols) > FEW and idle < 8:
            starts_here = np.ones(len(symbols), bool)
            if blocks:
                starts_here[1:] = symbols[1:] != symbols[:-1]
                starts = np.flatnonzero(starts_here)
                lengths = np.diff(starts, append=len(symbols))
                left = np.repeat(starts + lengths, lengths) - np.arange(len(symbols))
                joined = np.where(lengths > 1, mix(symbols[starts] * _FACTOR + lengths.astype(np.uint64)), symbols[starts])
            else:
                is_left = (mix(symbols + np.uint64(len(self.levels))) & np.uint64(1)).astype(bool)
                starts_here[1:] = ~(is_left[:-1] & ~is_left[1:])
                starts, left = np.flatnonzero(starts_here), None
                after = np.minimum(starts + 1, len(symbols) - 1)
                paired = np.diff(starts, append=len(symbols)) == 2
                joined = np.where(paired, mix(symbols[starts] ^ mix(symbols[after] + _FACTOR)), symbols[starts])
            up = np.where(starts_here, np.cumsum(starts_here) - 1, -1)
            self.levels.append(Level(symbols, down, up, left))
            idle = idle + 1 if len(starts) == len(symbols) else 0
            symbols, down, blocks = joined, starts, not blocks
        self.levels.append(Level(symbols, down, np.full(len(symbols), -1), None))

    def common(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many symbols from ``x`` on equal those from ``y`` on, for pairs of different places."""
        a, b = x.copy(), y.copy()
        reached = np.full(len(x), len(self.levels) - 1)
        live = np.arange(len(x))
        for depth, level in enumerate(self.levels):
            walking = live
            while len(walking):
                if depth < len(self.levels) - 1:
                    walking = walking[(level.up[a[walking]] < 0) | (level.up[b[walking]] < 0)]
                equal = level.symbols[a[walking]] == level.symbols[b[walking]]
                reached[walking[~equal]] = depth
                walking = walking[equal]
                if level.left is None:
                    steps, uneven = 1, np.zeros(len(walking), bool)
                else:
                    left = level.left[a[walking]], level.left[b[walking]]
                    steps, uneven = np.minimum(*left), left[0] != left[1]
                a[walking] += steps
                b[walking] += steps
                reached[walking[uneven]] = depth
                walking = walking[~uneven]
            stopped = np.zeros(len(x), bool)
            stopped[live] = reached[live] == depth
            live = live[~stopped[live]]
            if not len(live):
                break
            a[live], b[live] = level.up[a[live]], level.up[b[live]]
        for depth in range(len(self.levels) - 1, -1, -1):
            level = self.levels[depth]
            here = np.flatnonzero(reached >= depth)
            walking = here
            while len(walking):
                walking = walking[level.symbols[a[walking]] == level.symbols[b[walking]]]
                steps = 1 if level.left is None else np.minimum(level.left[a[walking]], level.left[b[walking]])
                a[walking] += steps
                b[walking] += steps
            if depth:
                a[here], b[here] = level.down[a[here]], level.down[b[here]]
        return a - x
