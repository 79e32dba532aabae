"""Counting pairs of ids where small ids are the frequent ones.

Pairs of ranked ids fall into square tiles. A tile with many pairs is counted directly, one cell per pair; the
pairs of all other tiles are sorted and counted as (one, two, count) rows, and so are pairs with an unranked id.
"""

from __future__ import annotations

import numpy as np

#: Ids below this are ranks by falling frequency; all others are hashes with the highest usable bit set.
RANKED_BITS = 18
RANKED = 1 << RANKED_BITS
UNRANKED = np.int64(1 << 62)
TILE_BITS = 9
#: Pairs from which a tile of 2^18 cells is counted directly.
DENSE_TILE = 1 << 16


def pair_hash(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """An unranked id for each pair of ids."""
    x = one.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + two.astype(np.uint64)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x ^= x >> np.uint64(31)
        x *= np.uint64(factor)
    return ((x ^ (x >> np.uint64(29))) >> np.uint64(2)).astype(np.int64) | UNRANKED


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of equal sorted keys."""
    starts = np.flatnonzero(np.append(len(keys) > 0, keys[1:] != keys[:-1])[:len(keys)])
    return starts, np.diff(np.append(starts, len(keys)))


def count_pairs(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs and how often each occurs."""
    ranked = (one < RANKED) & (two < RANKED)
    a, b = one[ranked], two[ranked]
    tile = (a >> TILE_BITS) << (RANKED_BITS - TILE_BITS) | (b >> TILE_BITS)
    load = np.bincount(tile, minlength=1 << 2 * (RANKED_BITS - TILE_BITS))
    dense = np.flatnonzero(load >= DENSE_TILE)
    number = np.full(len(load), -1)
    number[dense] = np.arange(len(dense))
    slot = number[tile]
    direct, mask, side = slot >= 0, (1 << TILE_BITS) - 1, RANKED_BITS - TILE_BITS

    cells = np.bincount(slot[direct] << 2 * TILE_BITS | (a[direct] & mask) << TILE_BITS | b[direct] & mask)
    hit = np.flatnonzero(cells)
    at = dense[hit >> 2 * TILE_BITS]
    found = [((at >> side) << TILE_BITS | hit >> TILE_BITS & mask, (at & (1 << side) - 1) << TILE_BITS | hit & mask, cells[hit])]

    keys = np.sort(a[~direct] << RANKED_BITS | b[~direct])
    starts, counts = _runs(keys)
    found.append((keys[starts] >> RANKED_BITS, keys[starts] & RANKED - 1, counts))

    a, b = one[~ranked], two[~ranked]
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    starts = np.flatnonzero(np.append(len(a) > 0, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))[:len(a)])
    found.append((a[starts], b[starts], np.diff(np.append(starts, len(a)))))
    return tuple(np.concatenate(part) for part in zip(*found))
