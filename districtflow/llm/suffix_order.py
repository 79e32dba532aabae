"""Suffix order of many short byte strings by two-stage sorting, and which neighbours share a long prefix."""

from __future__ import annotations

import numpy as np


class SuffixOrder:
    """Orders suffixes of strings that are joined into one array with a terminator after each.

    ``text`` holds every byte plus one, with 0 as terminator. A suffix that is smaller than its successor (the
    suffix one byte further) is sorted directly; every other one follows from the place of its successor, when
    the buckets of first bytes are scanned from the least on. Only the ``wanted`` positions and those needed to
    reach them are ordered, and only by their first ``depth`` bytes.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.text, self.depth = text, depth
        padded = np.concatenate([text, np.zeros(depth + 8, np.uint8)])
        words = padded.astype(np.uint64)
        for shift, bits in ((1, 8), (2, 16), (4, 32)):
            words = (words[:-shift] << np.uint64(bits)) | words[shift:]
        self.words = words  # eight bytes from each position on, as one big-endian number
        self.offsets = [*range(0, depth - 7, 8), *([depth - 8] if depth % 8 else [])]

    def ascending(self) -> np.ndarray:
        """Whether each suffix is smaller than its successor; terminators count as such."""
        text = self.text
        ends = np.append(np.flatnonzero(text[:-1] != text[1:]), len(text) - 1)  # of runs of one byte
        after = np.repeat(np.append(text, 0)[ends + 1], np.diff(ends, prepend=-1))
        return (text < after) | (text == 0)

    def order(self, wanted: np.ndarray) -> np.ndarray:
        """The positions marked in ``wanted`` in the order of their suffixes."""
        text, ascending = self.text, self.ascending()
        # A position that isn't sorted directly needs its successor, and so on up to one that is.
        distance = np.flatnonzero(ascending)
        starts = np.flatnonzero(wanted)
        reach = distance[np.searchsorted(distance, starts)]
        marks = np.zeros(len(text) + 1, np.int64)
        np.add.at(marks, starts, 1)
        np.add.at(marks, reach + 1, -1)
        needed = np.cumsum(marks[:-1]) > 0

        direct = np.flatnonzero(needed & ascending)
        direct = direct[np.lexsort([self.words[direct + o] for o in reversed(self.offsets)])]
        induced = needed & ~ascending
        first = text[direct]
        bounds = np.searchsorted(first, np.arange(257))
        buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
        result = []

        def scan(positions: np.ndarray, byte: int) -> np.ndarray:
            """Put the predecessors into their buckets, and return those that belong to the present one."""
            before = positions[positions > 0] - 1
            before = before[induced[before]]
            by_byte = before[np.argsort(text[before], kind="stable")]
            values, at = np.unique(text[by_byte], return_index=True)
            same = by_byte[:0]
            for value, part in zip(values.tolist(), np.split(by_byte, at[1:]) if len(at) else []):
                if value == byte:
                    same = part
                else:
                    buckets[value].append(part)
            return same

        for byte in range(256):
            waiting = np.concatenate(buckets[byte]) if buckets[byte] else direct[:0]
            while len(waiting):
                result.append(waiting)
                waiting = scan(waiting, byte)
            sorted_directly = direct[bounds[byte]:bounds[byte + 1]]
            if len(sorted_directly):
                result.append(sorted_directly)
                scan(sorted_directly, byte)
        ordered = np.concatenate(result) if result else direct
        return ordered[wanted[ordered]]

    def same_prefix(self, ordered: np.ndarray) -> np.ndarray:
        """For each suffix but the first, whether its common prefix with the one before has ``depth`` bytes."""
        same = np.ones(max(0, len(ordered) - 1), bool)
        for offset in self.offsets:
            words = self.words[ordered + offset]
            same &= words[1:] == words[:-1]
        return same
