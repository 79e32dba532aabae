"""Remove passages that already occur in an earlier document, found by suffix sorting.

Every string of ``length`` bytes is a window. Its anchor is the least hash of the 16-byte pieces inside it, so
equal windows have equal anchors wherever they stand, and neighbouring windows mostly share theirs. That deals
all windows into bins that can be compared one by one:

1. Anchors are counted by a shuffle, in slices whose number grows with the corpus, and those of several documents
   are joined back to them. So unique text is ruled out alike at every size.
2. Text around the other anchors is sent to the bins. A task sends equal pieces of text once, for the earliest
   of its documents; the others are known to repeat it.
3. Each bin's text is put into suffix order. Windows that are equal are neighbours there, and all but those of
   the earliest document are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from districtflow.llm.common import small_batches, text_or_empty
from districtflow.llm.suffix_order import SuffixOrder

PIECE = 16
SEGMENT_BYTES = 1 << 20
ROWS_AT_ONCE = 2000
ANCHORS_AT_ONCE = 100_000
#: Bytes of text whose anchors are counted together; there is about one anchor in 19 bytes.
SLICE_BYTES = 128 << 20
BIN_BYTES = 2 << 20
NO_ID = (1 << 63) - 1
NO_ANCHORS = np.empty(0, np.uint64)
FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD)]


def window_anchors(text: np.ndarray, length: int) -> np.ndarray:
    """The anchor of the window at each position; ``length`` is 32 at least and the text no shorter than it."""
    hashes = text.astype(np.uint64) + np.uint64(1)
    for shift, factor in zip((1, 2, 4, 8), FACTORS):
        hashes = hashes[:-shift] * factor + hashes[shift:]
    hashes ^= hashes >> np.uint64(32)
    hashes *= FACTORS[4]
    hashes ^= hashes >> np.uint64(29)
    covered, wanted = 1, length - PIECE + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def anchor_runs(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Anchor, first and last start of every run of windows with the same anchor, by segments of a long text."""
    for begin in range(0, len(text) - length + 1, SEGMENT_BYTES):
        anchors = window_anchors(np.frombuffer(text, np.uint8)[begin:begin + SEGMENT_BYTES + length - 1], length)
        changes = np.flatnonzero(anchors[1:] != anchors[:-1])
        first = np.concatenate(([0], changes + 1))
        yield anchors[first], first + begin, np.append(changes, len(anchors) - 1) + begin


def anchor_marks(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 32-bit hashes of each anchor: one to deal anchors into slices, one to tell them apart there."""
    mixed = anchors * FACTORS[1]
    return (mixed >> np.uint64(32)).astype(np.int64), mixed.astype(np.uint32).view(np.int32)


def _compress(columns: Sequence[np.ndarray]) -> bytes:
    return pa.compress(b"".join(c.tobytes() for c in columns), "zstd", asbytes=True)


def _decompress(data: bytes, n: int, kinds: Sequence[type]) -> list[np.ndarray]:
    """Columns of ``n`` numbers each, as ``_compress`` took them."""
    sizes = [np.dtype(kind).itemsize * n for kind in kinds]
    plain = pa.decompress(data, sum(sizes), "zstd", asbytes=True)
    return [np.frombuffer(plain, kind, n, sum(sizes[:i])) for i, kind in enumerate(kinds)]


def shared_anchors(texts: DataFrame, length: int, n_slices: int) -> DataFrame:
    """``id``, ``check`` and ``mark`` of every anchor that other rows have too, each in a row of its own.

    Marks of different anchors may be equal, which lets a little unique text through. A slice and a text are
    small against 2^32, so that is rare at every size. A task sends an anchor to its slice for two rows at most.
    Further rows are known to share it and go elsewhere, so an anchor that very many documents have crowds into
    no task.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, ROWS_AT_ONCE):
            found = [np.unique(np.concatenate([NO_ANCHORS, *(a for a, _, _ in anchor_runs(text.as_py(), length))])) for text in batch["bytes"]]
            anchors, owner = np.concatenate(found), np.repeat(np.arange(len(found)), [len(f) for f in found])
            if not len(anchors):
                continue
            order = np.argsort(anchors, kind="stable")
            anchors, owner = anchors[order], owner[order]
            known = np.concatenate((np.zeros(min(2, len(anchors)), bool), anchors[2:] == anchors[:-2]))
            slices, marks = anchor_marks(anchors)
            slices = slices % n_slices + np.where(known, n_slices, 0)
            order = np.lexsort((owner, slices))
            owner, slices, marks = owner[order], slices[order], marks[order]
            ids, checks = batch["id"].fill_null(NO_ID).to_numpy()[owner], batch["check"].to_numpy()[owner]
            borders = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(slices)]
            yield pa.record_batch([pa.array(slices[borders[:-1]]), pa.array(np.diff(borders).astype(np.int32)),
                                   pa.array([_compress([ids[a:b], checks[a:b], marks[a:b]]) for a, b in zip(borders, borders[1:])], pa.binary())],
                                  names=["slice", "n", "columns"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in small_batches(batches) for row in batch.to_pylist())
        for number, group in groupby(rows, itemgetter("slice")):
            parts = (_decompress(row["columns"], row["n"], (np.int64, np.int32, np.int32)) for row in group)
            if number < n_slices:
                columns = [np.concatenate(column) for column in zip(*parts)]
                ordered = np.sort(columns[2])
                kept = np.isin(columns[2], ordered[1:][ordered[1:] == ordered[:-1]])
                parts = [[column[kept] for column in columns]]
            for part in parts:
                yield from pa.table(dict(zip(("id", "check", "mark"), part))).to_batches(ANCHORS_AT_ONCE)

    return (texts.mapInArrow(gather, "slice long, n int, columns binary").repartition("slice").sortWithinPartitions("slice")
            .mapInArrow(count, "id long, check int, mark int"))


ROW = "bin long, n int, columns binary, text_size int, text binary"
SPANS = "id long, check int, start int, end int"


def known_repeats(parts: list[bytes], ids: np.ndarray) -> np.ndarray:
    """Which pieces of text are equal to one with a smaller id."""
    earliest: dict[bytes, int] = {}
    for part, id_ in zip(parts, ids.tolist()):
        if earliest.get(part, NO_ID) >= id_:
            earliest[part] = id_
    return ids > np.fromiter(map(earliest.__getitem__, parts), np.int64, len(parts))


def _packed(columns: Sequence[np.ndarray], text: bytes | None) -> tuple:
    """Columns of a group of pieces and their text as one compressed row; see ``_unpacked``."""
    return (len(columns[0]), _compress(columns), len(text or b""), text and pa.compress(text, "zstd", asbytes=True))


def _unpacked(row: dict) -> tuple[list[np.ndarray], bytes | None]:
    columns = _decompress(row["columns"], row["n"], (np.int64, np.int32, np.int32, np.int32))
    return columns, row["text"] and pa.decompress(row["text"], row["text_size"], "zstd", asbytes=True)


def candidate_text(texts: DataFrame, length: int, n_bins: int) -> DataFrame:
    """Text around anchors whose marks are in ``marks``, by bin; rows without text hold spans that are known to repeat others."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, ROWS_AT_ONCE):
            parts, found = [], []
            for id_, check, text, marks in zip(batch["id"].to_pylist(), batch["check"].to_pylist(), batch["bytes"], batch["marks"]):
                text, shared = text.as_py(), marks.values.to_numpy()
                for anchors, first, last in anchor_runs(text, length):
                    kept = np.flatnonzero(np.isin(anchor_marks(anchors)[1], shared))
                    ends = last[kept] + length
                    parts += [text[s:e] for s, e in zip(first[kept].tolist(), ends.tolist())]
                    found.append((np.full(len(kept), NO_ID if id_ is None else id_), np.full(len(kept), check, np.int32),
                                  first[kept].astype(np.int32), (ends - first[kept]).astype(np.int32),
                                  ((anchors[kept] * FACTORS[2]) >> np.uint64(8)).astype(np.int64) % n_bins))
            if not parts:
                continue
            *columns, bins = map(np.concatenate, zip(*found))
            repeats = known_repeats(parts, columns[0])
            order = np.lexsort((repeats, bins))
            borders = np.flatnonzero((np.diff(bins[order]) != 0) | (np.diff(repeats[order]) != 0)) + 1
            rows = [(int(bins[g[0]]), *_packed([c[g] for c in columns], None if repeats[g[0]] else b"".join([parts[i] for i in g.tolist()])))
                    for g in np.split(order, borders)]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.binary()])],
                                  names=["bin", "n", "columns", "text_size", "text"])

    return texts.mapInArrow(cut, ROW)


def repeated_windows(text: bytes, ids: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of pieces of text that are joined in ``text``: piece, first and last start of runs of repeated windows."""
    begins = np.cumsum(sizes + 1) - sizes - 1
    piece_of = np.repeat(np.arange(len(sizes)), sizes + 1)
    joined = np.zeros(len(piece_of), np.uint8)
    wanted = np.arange(len(joined)) - begins[piece_of]
    inside = wanted < sizes[piece_of]
    joined[inside] = np.frombuffer(text, np.uint8) + np.uint8(1)
    suffixes = SuffixOrder(joined, length)
    ordered = suffixes.order(wanted <= sizes[piece_of] - length)
    groups = np.flatnonzero(np.concatenate(([True], ~suffixes.same_prefix(ordered))))
    owners = ids[piece_of[ordered]]
    earliest = np.repeat(np.minimum.reduceat(owners, groups), np.diff(np.append(groups, len(ordered))))
    found = np.sort(ordered[owners > earliest])
    borders = np.flatnonzero(np.diff(found) != 1)
    first, last = found[np.concatenate(([0], borders + 1))] if len(found) else found, found[np.append(borders, len(found) - 1)] if len(found) else found
    return piece_of[first], first - begins[piece_of[first]], last - begins[piece_of[first]]


def repeated_spans(candidates: DataFrame, length: int) -> DataFrame:
    """``id``, ``check``, ``start`` and ``end`` of text that repeats an earlier document; spans may overlap."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, group in groupby(rows, itemgetter("bin")):
            parts, found = [], []
            for columns, text in map(_unpacked, group):
                if text is None:
                    yield _span_batch(*columns[:3], columns[2] + columns[3])
                else:
                    ends = np.cumsum(columns[3]).tolist()
                    parts += [text[s:e] for s, e in zip([0, *ends], ends)]
                    found.append(columns)
            if parts:
                ids, checks, starts, sizes = map(np.concatenate, zip(*found))
                repeats = known_repeats(parts, ids)
                yield _span_batch(ids[repeats], checks[repeats], starts[repeats], (starts + sizes)[repeats])
                left = np.flatnonzero(~repeats)
                piece, first, last = repeated_windows(b"".join([parts[i] for i in left.tolist()]), ids[left], sizes[left], length)
                piece = left[piece]
                yield _span_batch(ids[piece], checks[piece], starts[piece] + first, starts[piece] + last + length)

    return candidates.repartition("bin").sortWithinPartitions("bin").mapInArrow(compare, SPANS)


def _span_batch(ids: np.ndarray, checks: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(ids), *(pa.array(c.astype(np.int32)) for c in (checks, starts, ends))], names=["id", "check", "start", "end"])


def cut_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the spans, and the number of gaps this leaves."""
    parts, at, gaps = [], 0, 0
    for start, end in sorted(spans):
        if start > at or not gaps:
            parts.append(text[at:start])
            gaps += 1
        at = max(at, end)
    return b"".join([*parts, text[at:]]), gaps


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which a document with a smaller id has too.

    Returns one row per input row: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (gaps) and ``kept``, the
    remaining bytes. Strings are compared as they are in the input, so a chain of copies keeps its first text
    only. Null and empty texts have no bytes. Rows without an id come after all others, and rows with the same
    id don't repeat each other.
    """
    data = text_or_empty(text_col).cast("binary")
    # The check tells rows apart that share an id.
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.hash(data).alias("check"), data.alias("bytes"))
    n_bytes = texts.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    n_slices, n_bins = n_bytes // SLICE_BYTES + 1, n_bytes // BIN_BYTES + 1
    # Both joins read the same columns by the same key, so that the text is shuffled once for the two.
    keyed = texts.select(F.coalesce("id", F.lit(NO_ID)).alias("key"), "check", "id", "bytes")
    marks = (shared_anchors(texts, length, n_slices).withColumnRenamed("id", "key").repartition("key", "check")
             .groupBy("key", "check").agg(F.collect_list("mark").alias("marks")))
    candidates = keyed.join(marks, ["key", "check"]).select("id", "check", "bytes", "marks")
    spans = repeated_spans(candidate_text(candidates, length, n_bins), length)
    by_text = spans.groupBy(F.col("id").alias("key"), "check").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch["bytes"]]
            cut = [cut_spans(t, [(s["start"], s["end"]) for s in spans or []]) for t, spans in zip(texts, batch["spans"].to_pylist())]
            counts = [[len(t) for t in texts], [len(t) - len(kept) for t, (kept, _) in zip(texts, cut)], [gaps for _, gaps in cut]]
            yield pa.record_batch([batch["id"], *(pa.array(c, pa.int64()) for c in counts), pa.array([kept for kept, _ in cut], pa.binary())],
                                  names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (keyed.join(by_text, ["key", "check"], "left").select("id", "bytes", "spans")
            .mapInArrow(remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col))
