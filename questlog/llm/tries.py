"""Double-array tries of phrases, read by all positions of a text at once.

A state is a cell.  The first word of a phrase leads to the cell of its number; each
further word is read digit by digit.  The child of state ``s`` for digit ``d`` lies in
cell ``base[s] + d``, and ``check`` of that cell names ``s``.  A phrase's last cell
holds its number in place of a base.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

FREE = -1
DIGITS = 64  # values of a digit, so no state has more children
ATTEMPTS = 100


class Trie(NamedTuple):
    """Phrases of ``size`` words; ``words`` holds the keys of the words in order, ``phrases`` the ids of the phrases."""

    size: int
    words: np.ndarray
    base: np.ndarray
    check: np.ndarray
    phrases: np.ndarray

    def states(self, keys: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions where a phrase starts, and its number.  ``joined`` tells which words have the next one in their piece of text."""
        codes = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        known = self.words[codes] == keys
        at = np.flatnonzero(known)
        state = codes[at]
        for depth in range(1, self.size):
            alive = joined[at + depth - 1]
            at, state = at[alive], state[alive]
            alive = known[at + depth]
            at, state = at[alive], state[alive]
            for unit in _units(len(self.words)):
                cells = self.base[state] + codes[at + depth] // unit % DIGITS
                alive = self.check[cells] == state
                at, state = at[alive], cells[alive]
        return at, self.base[state]


def _units(words: int) -> list[int]:
    """What a one counts for in each digit of a word's number, highest first."""
    units = [1]
    while units[0] * DIGITS < words:
        units.insert(0, units[0] * DIGITS)
    return units


def _place(base: np.ndarray, check: np.ndarray, first: int, parents: np.ndarray, digits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both arrays with cells for the children of all ``parents``, and the cell of each child.

    A parent needs a base that puts all its children into free cells.  Those with
    many children choose first and draw until one fits; the few that find none get
    new cells at the end.
    """
    draw = np.random.default_rng(len(digits))
    nodes, node = np.unique(parents, return_inverse=True)
    children = np.bincount(node)
    room = 2 * len(digits) + DIGITS
    base, check = np.append(base, np.zeros(room, np.int32)), np.append(check, np.full(room, FREE, np.int32))
    placed, most = np.zeros(len(nodes), np.int64), DIGITS
    while most:
        rows = np.flatnonzero((children[node] <= most) & (children[node] > most // 2))
        for _ in range(ATTEMPTS):
            if not len(rows):
                break
            tried = draw.integers(first, len(check) - DIGITS, len(nodes))
            wanted = tried[node[rows]] + digits[rows]
            _, earliest = np.unique(wanted, return_index=True)
            fails = np.ones(len(rows), bool)
            fails[earliest] = False
            fails |= check[wanted] != FREE
            bad = np.bincount(node[rows], fails, len(nodes))[node[rows]] > 0
            placed[node[rows[~bad]]] = tried[node[rows[~bad]]]
            check[wanted[~bad]] = parents[rows[~bad]]
            rows = rows[bad]
        if len(rows):
            left, own = np.unique(node[rows], return_inverse=True)
            placed[left] = len(check) + DIGITS * np.arange(len(left))
            more = np.full(DIGITS * len(left), FREE, np.int32)
            more[DIGITS * own + digits[rows]] = parents[rows]
            base, check = np.append(base, np.zeros(len(more), np.int32)), np.append(check, more)
        most //= 2
    base[nodes] = placed
    return base, check, placed[node] + digits


def build_trie(keys: np.ndarray, phrases: np.ndarray) -> Trie:
    """A trie of phrases: row i of ``keys`` has the word keys of phrase ``phrases[i]``."""
    words, codes = np.unique(keys, return_inverse=True)
    codes = codes.reshape(keys.shape)
    base, check = np.zeros(len(words) + DIGITS, np.int32), np.full(len(words) + DIGITS, FREE, np.int32)
    state = codes[:, 0]
    for depth in range(1, keys.shape[1]):
        for unit in _units(len(words)):
            steps, which = np.unique(state * DIGITS + codes[:, depth] // unit % DIGITS, return_inverse=True)
            base, check, cells = _place(base, check, len(words), *np.divmod(steps, DIGITS))
            state = cells[which]
    base[state] = np.arange(len(keys))
    return Trie(keys.shape[1], words, base, check, phrases)
