"""Exact Jaccard join of documents on word shingles, grouped into connected components.

1. Similar sets differ in a bounded number of shingles. Shingles are dealt into one part more than that, so two
   similar sets agree in a whole part at least. Documents that share a part meet in a cluster; no pair is missed.
2. Clusters are cut into chunks. In each chunk, a signature tree finds the pairs that connect its documents, the
   cluster's first document among them.
3. Most documents of a cluster are connected by then. Only the others are compared with the rest of the cluster,
   chunk by chunk, so a large group of near copies costs work in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from districtflow.llm.common import small_batches
from districtflow.llm.components import connected_components
from districtflow.llm.shingles import shingle_hashes
from districtflow.llm.signature_tree import connecting_pairs
from districtflow.session import materialize

#: What a chunk holds at most on average: documents, and shingles of all of them.
CHUNK_SETS = 512
CHUNK_SHINGLES = 2_000_000
#: One part to spare for so many differences. That is enough for a similarity of ``LEAST_PERCENT``.
SPARE_PARTS = 10
LEAST_PERCENT = 80
TILE = ["cluster", "chunk", "others"]


def _mix(x: np.ndarray, salt: int) -> np.ndarray:
    x = (x ^ np.uint64(0x9E3779B97F4A7C15 * (salt + 1) & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


@cache
def size_classes(percent: int, largest: int) -> np.ndarray:
    """Least sizes of the classes up to size ``largest``; similar sets are of one class or of two neighbouring ones."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts)


def part_keys(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two different sets have one in common if their similarity is ``percent`` or more.

    For each class that the larger set of a pair can be of, tokens are dealt into more parts than a similar pair has
    differences. Empty parts say nothing and have no key, so there are some parts to spare; if even more are empty,
    the tokens are dealt once more in another way. Of two similar sets, the one that is through first shares a part
    that isn't empty.
    """
    starts = size_classes(percent, 1 << max(len(tokens), 1).bit_length() + 1)
    own = int(np.searchsorted(starts, len(tokens), side="right"))
    keys = []
    for number in (own, own + 1):
        differences = 2 * int(starts[number] - 1) * (100 - percent) // (100 + percent)
        spare = differences // SPARE_PARTS + 1
        n_parts = differences + 1 + spare
        # Without differences, sets are equal.
        deal, missing = 0, differences > 0 and 100 * len(tokens) >= percent * int(starts[number - 1])
        while missing:
            part = ((_mix(tokens, 2 * deal) >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)).astype(np.int64)
            content = np.zeros(n_parts, np.uint64)
            np.add.at(content, part, _mix(tokens, 2 * deal + 1))
            filled = np.flatnonzero(np.bincount(part, minlength=n_parts))
            keys.append(_mix(content[filled] + filled.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93), (number << 16) + deal))
            missing, deal = len(filled) < n_parts - spare, deal + 1
    return np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)


def sketches(texts: DataFrame, n_words: int, percent: int) -> DataFrame:
    """``id``, ``n_shingles``, ``set_key`` (equal for equal sets) and the part keys of each ``id``, ``text``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingle_hashes(text.as_py(), n_words) for text in batch["text"]]
            yield pa.record_batch([
                batch["id"], pa.array(map(len, sets), pa.int64()), pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([part_keys(s, percent) for s in sets], pa.list_(pa.int64()))], names=["id", "n_shingles", "set_key", "parts"])

    return texts.mapInArrow(sketch, "id long, n_shingles long, set_key binary, parts array<long>")


def _sets(texts: DataFrame, n_words: int) -> DataFrame:
    """The texts' shingles in place of the texts."""
    kept = [c for c in texts.columns if c != "text"]

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = pa.array([shingle_hashes(text.as_py(), n_words).tobytes() for text in batch["text"]], pa.binary())
            yield pa.record_batch([*(batch[c] for c in kept), sets], names=[*kept, "shingles"])

    return texts.mapInArrow(shingle, ", ".join(f"{c} {t}" for c, t in texts.drop("text").dtypes) + ", shingles binary")


def _stars(pairs: list[tuple[int, int]]) -> dict[int, int]:
    """The least id that each linked id is connected to."""
    members: dict[int, list[int]] = {}
    least: dict[int, int] = {}
    for pair in pairs:
        low, high = sorted(least.setdefault(one, one) for one in pair)
        if low != high:
            moved = members.pop(high, [high])
            members.setdefault(low, [low]).extend(moved)
            least.update(dict.fromkeys(moved, low))
    return least


def tile_links(members: DataFrame, percent: int) -> DataFrame:
    """Links that connect the members of each tile: ``id``, ``grp`` (known connections), ``side`` and ``shingles``.

    Tiles with members on both sides are searched for pairs across only. ``two`` is the least id that the found
    pairs connect ``one`` with.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in small_batches(batches, 100) for row in batch.to_pylist())
        for _, tile in groupby(rows, itemgetter(*TILE)):
            tile = list(tile)
            sets = [np.frombuffer(row["shingles"], np.uint64) for row in tile]
            before = sum(row["side"] == 0 for row in tile)
            pairs = connecting_pairs(sets, np.array([row["grp"] for row in tile]), percent, before % len(tile))
            links = {one: two for one, two in _stars([(tile[i]["id"], tile[j]["id"]) for i, j in pairs]).items() if one != two}
            yield pa.record_batch([pa.array(links.keys(), pa.int64()), pa.array(links.values(), pa.int64())], names=["one", "two"])

    return members.repartition(*TILE).sortWithinPartitions(*TILE, "side", "id").mapInArrow(search, "one long, two long")


def _n_chunks() -> Column:
    return F.greatest(F.ceil(F.count("*") / CHUNK_SETS), F.ceil(F.sum(F.octet_length("shingles") / 8) / CHUNK_SHINGLES)).cast("int")


def _chunk(count: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(count)).cast("int")


def _each(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def cluster_links(members: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar members (``id``, ``shingles``) of each ``cluster``."""
    members = members.join(members.groupBy("cluster").agg(_n_chunks().alias("n_chunks")), "cluster")
    members = materialize(members.withColumn("chunk", _chunk("n_chunks")))
    within = members.select("cluster", "chunk", F.lit(0).alias("others"), "id", F.col("id").alias("grp"), F.lit(0).alias("side"), "shingles")
    first = members.where("id = cluster").withColumnRenamed("chunk", "own").withColumn("chunk", _each("n_chunks")).where("chunk != own")
    links = materialize(tile_links(within.unionByName(first.select("cluster", "chunk", F.lit(0).alias("others"), "id", F.col("id").alias("grp"),
                                                                   F.lit(0).alias("side"), "shingles")), percent))

    # The first document is the least of its cluster, so all that is connected with it has its id by now.
    known = links.select(F.col("one").alias("id"), F.col("two").alias("known"))
    split = members.where("n_chunks > 1").join(known, "id", "left").withColumn("grp", F.coalesce("known", "id")).drop("known")
    main = split.groupBy("cluster", "grp").count().groupBy("cluster").agg(F.max_by("grp", F.struct("count", "grp")).alias("main"))
    strays = split.join(main, "cluster").where("grp != main").drop("main")
    counts = strays.groupBy("cluster").agg(_n_chunks().alias("n_others"))
    rest = split.join(counts, "cluster").withColumn("others", _each("n_others")).withColumn("side", F.lit(0))
    strays = strays.join(counts, "cluster").withColumn("others", _chunk("n_others")).withColumn("chunk", _each("n_chunks")).withColumn("side", F.lit(1))
    columns = [*TILE, "id", "grp", "side", "shingles"]
    return links.unionByName(tile_links(rest.select(*columns).unionByName(strays.select(*columns)), percent))


def similar_sets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n_words: int = 3, percent: int = 90) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` (80 to 100), directly or in steps.

    Returns one row per input row: the id, ``n_shingles`` and ``component_id`` (least id of the group). Texts without
    words, null ones included, have no shingles and are groups of their own. Rows without an id can't be linked and
    have no component. Different texts of one id count as one document. Texts may have any length; other columns are
    ignored. An empty table gives no rows.
    """
    if not LEAST_PERCENT <= percent <= 100:
        raise ValueError(f"similarity of {percent} percent: expected {LEAST_PERCENT} to 100")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketched = materialize(sketches(texts, n_words, percent))
    linkable = sketched.where("n_shingles > 0 AND id IS NOT NULL")
    classes = linkable.groupBy("set_key").agg(F.min(F.struct("id", "parts")).alias("first"))

    # The least id so far is enough: rows of a part come in order of their id.
    so_far = Window.partitionBy("part").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = classes.select("first.id", F.explode("first.parts").alias("part"))
    meetings = parts.withColumn("hub", F.first("id").over(so_far)).where("id > hub").select("id", "hub").distinct()
    clusters = materialize(connected_components(meetings, "id", "hub"))
    members = clusters.select("id", F.col("component").alias("cluster")).unionByName(
        clusters.select(F.col("component").alias("id"), F.col("component").alias("cluster")).distinct())

    sets = _sets(texts.join(members, "id"), n_words).where(F.octet_length("shingles") > 0)
    components = connected_components(cluster_links(sets, percent), "one", "two")
    named = (classes.select("set_key", F.col("first.id").alias("class_id"))
             .join(components.withColumnRenamed("id", "class_id"), "class_id", "left")
             .select("set_key", F.coalesce("component", "class_id").alias("component")))
    found = sketched.drop("parts").join(named, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), component).alias("component_id"))
