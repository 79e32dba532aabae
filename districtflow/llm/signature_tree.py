"""Finding similar sets with signature trees.

A set's signature is a bitmap with a bit for each of its tokens. A node stands for a run of neighbouring sets and
holds the bits that any of them has, the range of their sizes, and the most tokens that share a bit within one
set. Two nodes bound the overlap of any two sets below them, so most pairs are ruled out high up in the tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FANOUT = 8
#: Pairs of nodes that are looked at together.
BATCH = 512
LEAST_BITS, MOST_BITS = 256, 1 << 15


class SignatureTree:
    """``levels[0]`` holds the sets themselves, every further level a node for ``FANOUT`` nodes of the one below."""

    def __init__(self, sets: list[np.ndarray], bits: int):
        shift = np.uint64(64 - bits.bit_length() + 1)
        signatures = np.zeros((len(sets), bits), bool)
        for row, tokens in zip(signatures, sets):
            row[tokens >> shift] = True
        sizes = np.array([len(tokens) for tokens in sets])
        level = np.packbits(signatures, axis=1).view(np.uint64), sizes, sizes, sizes - signatures.sum(axis=1)
        self.levels = [level]
        while len(level[0]) > FANOUT:
            starts = np.arange(0, len(level[0]), FANOUT)
            level = tuple(join.reduceat(part, starts, axis=0) for join, part in zip((np.bitwise_or, np.minimum, np.maximum, np.maximum), level))
            self.levels.append(level)


def _may_link(a: tuple, b: tuple, percent: int) -> np.ndarray:
    """Whether a set below node a and one below b can be similar enough, for each pair of nodes."""
    (bits_a, least_a, most_a, spare_a), (bits_b, least_b, most_b, spare_b) = a, b
    shared = np.bitwise_count(bits_a & bits_b).sum(axis=1, dtype=np.int64)
    overlap = np.minimum(np.minimum(most_a, most_b), shared + np.minimum(spare_a, spare_b))
    return (100 + percent) * overlap >= percent * (least_a + least_b)


def similar(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    """Whether the Jaccard similarity of two sets of sorted distinct tokens is ``percent`` or more."""
    both = len(np.intersect1d(one, two, assume_unique=True))
    return 100 * both >= percent * (len(one) + len(two) - both)


def connecting_pairs(sets: list[np.ndarray], groups: np.ndarray, percent: int, split: int = 0) -> Iterator[tuple[int, int]]:
    """Positions of similar sets whose links connect all that are connected by similar pairs.

    ``groups`` has a number per set; sets of equal number are connected already. With a ``split``, only pairs of a
    set before that position and one from there on are looked for.
    """
    order = np.array(sorted(range(len(sets)), key=lambda i: (i >= split, int(sets[i][0]), len(sets[i]))), np.int64)
    sets, groups = [sets[i] for i in order], np.unique(groups[order], return_inverse=True)[1]
    typical = int(np.median([len(tokens) for tokens in sets]))
    bits = int(np.clip(1 << (4 * typical).bit_length(), LEAST_BITS, MOST_BITS))
    first = SignatureTree(sets[:split] or sets, bits)
    second = SignatureTree(sets[split:], bits) if split else first
    top = min(len(first.levels), len(second.levels)) - 1
    wholes = [np.arange(len(tree.levels[top][0])) for tree in (first, second)]
    stack = [(top, *(grid.ravel() for grid in np.meshgrid(*wholes, indexing="ij")))]
    while stack:
        level, a, b = stack.pop()
        if not split:
            ordered = a <= b if level else a < b
            a, b = a[ordered], b[ordered]
        if len(a) > BATCH:
            stack += [(level, a[i:i + BATCH], b[i:i + BATCH]) for i in range(0, len(a), BATCH)]
            continue
        step = FANOUT ** level
        low, high = ([join.reduceat(part, np.arange(0, len(part), step)) for part in (groups[:split or None], groups[split:])]
                     for join in (np.minimum, np.maximum))
        # Nothing to find between nodes whose sets are all in one group.
        apart = (low[0][a] != high[0][a]) | (low[1][b] != high[1][b]) | (low[0][a] != low[1][b])
        a, b = a[apart], b[apart]
        near = _may_link(*(tuple(part[nodes] for part in tree.levels[level]) for tree, nodes in ((first, a), (second, b))), percent)
        a, b = a[near], b[near]
        if level:
            inner = np.arange(FANOUT)
            one, two = (x.ravel() for x in np.broadcast_arrays(FANOUT * a[:, None, None] + inner[:, None], FANOUT * b[:, None, None] + inner))
            there = (one < len(first.levels[level - 1][0])) & (two < len(second.levels[level - 1][0]))
            stack.append((level - 1, one[there], two[there]))
            continue
        for i, j in zip(a, b + split):
            if groups[i] != groups[j] and similar(sets[i], sets[j], percent):
                groups[groups == groups[j]] = groups[i]
                yield int(order[i]), int(order[j])
