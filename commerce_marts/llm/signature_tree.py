"""Finds linked sets within one group, with signature trees.

Leaves hold a few sets each. Every node has the bitmaps of its sets OR-combined and the range of
their sizes, which bound how much any set below it can overlap with one below another node. A
traversal of node pairs skips those whose bound is too low, and those whose sets are already in
one component.

Linked sets are of similar size, so each tree holds only sets of one band of sizes. Its bitmaps are
as wide as these need, and one very long set doesn't widen those of short ones.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np

FANOUT = 8


class _Node:
    __slots__ = ("bits", "children", "excess", "largest", "members", "smallest", "whole")

    def __init__(self, children: list[_Node], members: list[int]):
        self.children, self.members, self.whole = children, members, False
        self.bits = 0
        for c in children:
            self.bits |= c.bits
        if children:
            self.smallest = min(c.smallest for c in children)
            self.largest = max(c.largest for c in children)
            self.excess = max(c.excess for c in children)


def _leaf(i: int, tokens: np.ndarray, width: int) -> _Node:
    node = _Node([], [i])
    marks = np.zeros(width, dtype=bool)
    marks[tokens & np.uint64(width - 1)] = True
    node.bits = int.from_bytes(np.packbits(marks).tobytes())
    node.smallest = node.largest = len(tokens)
    # Tokens that share a bit with another one may overlap without being seen in the bitmap.
    node.excess = len(tokens) - node.bits.bit_count()
    return node


def link(sets: list[np.ndarray], components: list, percent: int = 80) -> list[int]:
    """Join sets whose intersection is at least ``percent`` of their union.

    ``sets`` are sorted distinct 64-bit tokens; sets with equal entries in ``components`` count as
    joined already. Returns, for each set, the position of a set that stands for its component.
    """
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    first: dict = {}
    for i, c in enumerate(components):
        root[i] = first.setdefault(c, i)
    for band in _bands(sets, percent):
        _link_band(sets, band, find, root, percent)
    return [find(i) for i in range(len(sets))]


def _bands(sets: list[np.ndarray], percent: int) -> list[list[int]]:
    """Positions of the sets by the number of binary digits of their size. A set that may be linked
    with larger ones of the next band is in both."""
    bands: dict[int, list[int]] = {}
    for i, n in enumerate(map(len, sets)):
        for digits in {n.bit_length(), (100 * n // percent).bit_length()} if n else ():
            bands.setdefault(digits, []).append(i)
    return list(bands.values())


def _link_band(sets: list[np.ndarray], band: list[int], find: Callable[[int], int], root: list[int], percent: int) -> None:
    """Join the linked sets of a band in ``root``, by a traversal of its tree."""
    width = 1 << max(6, (16 * max(len(sets[i]) for i in band)).bit_length())
    order = sorted(band, key=lambda i: (sets[i][:4].tolist(), len(sets[i])))
    level = [_leaf(i, sets[i], width) for i in order]
    while len(level) > 1:
        level = [_Node(part, [i for c in part for i in c.members])
                 for part in (level[k:k + FANOUT] for k in range(0, len(level), FANOUT))]

    def whole(node: _Node) -> bool:
        """Whether all sets below the node are in one component; once true, it stays so."""
        if not node.whole:
            node.whole = all(map(whole, node.children)) and len({find(c.members[0]) for c in node.children}) < 2
        return node.whole

    todo = [(n, n) for n in level]
    while todo:
        a, b = todo.pop()
        if a is b:
            if not whole(a):
                todo += combinations(a.children, 2)
                todo += [(c, c) for c in a.children if c.children]
            continue
        # Linked sets overlap in percent / (100 + percent) of their sizes' sum, and the smaller
        # has at least percent of the larger one's size.
        if 100 * a.largest < percent * b.smallest or 100 * b.largest < percent * a.smallest:
            continue
        most = (a.bits & b.bits).bit_count() + min(a.excess, b.excess)
        if (100 + percent) * most < percent * (a.smallest + b.smallest):
            continue
        if find(a.members[0]) == find(b.members[0]) and whole(a) and whole(b):
            continue
        if a.children or b.children:
            # A node above a single set has as many members as a leaf, but only the node can be opened.
            first_larger = (len(a.members), len(a.children)) >= (len(b.members), len(b.children))
            larger, other = (a, b) if first_larger else (b, a)
            todo += [(c, other) for c in larger.children]
            continue
        i, j = a.members[0], b.members[0]
        shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
            root[find(i)] = find(j)
