"""Near duplicates by MinHash: universal hash minima, banding, verification, connected components.

1. Each text becomes a set of word shingles and a signature, the least value of many hash functions over the
   set. Equal sets are one class from here on, so copies cost nothing further.
2. Signatures are cut into bands. Classes that agree in a band are candidates and join one cluster. With 64
   bands of 8 rows, two sets with a similarity of 0.8 miss each other with a chance of 1 in 100,000.
3. Clusters are compared in tiles of bounded size: a large cluster is cut into chunks, and each pair of chunks
   is a task's work. Inside a tile signatures rule out most pairs, and the rest is confirmed on the full sets.
   Pairs that are connected already need no comparison, and only links that connect something are returned.
4. The links' connected components are the groups of near copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from districtflow.llm.common import small_batches
from districtflow.llm.components import connected_components
from districtflow.llm.shingles import shingle_hashes, signature, universal_hashes
from districtflow.session import materialize

BANDS = 64
ROWS = 8
SEED = 7
#: Members of a cluster that are compared with each other, or with as many others, in one go.
CHUNK_MEMBERS = 512
#: Agreement of signatures below the threshold that can't be chance: over six standard deviations.
SLACK = 0.12


def sketches(docs: DataFrame, n_words: int) -> DataFrame:
    """``id``, ``n_shingles``, ``set_key`` (equal for equal sets) and one key per band for each ``id``, ``text``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = universal_hashes(BANDS * ROWS, SEED)
        for batch in small_batches(batches):
            sizes, keys, bands = [], [], []
            for text in batch["text"]:
                shingles = shingle_hashes(text.as_py(), n_words)
                sizes.append(len(shingles))
                keys.append(blake2b(shingles.tobytes(), digest_size=16).digest())
                if len(shingles):
                    rows = signature(shingles, a, b).reshape(BANDS, ROWS)
                    bands.append([int.from_bytes(blake2b(row.tobytes(), digest_size=8, salt=i.to_bytes(2, "big")).digest(), "big", signed=True)
                                  for i, row in enumerate(rows)])
                else:
                    bands.append([])
            yield pa.record_batch([batch["id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                                   pa.array(bands, pa.list_(pa.int64()))], names=["id", "n_shingles", "set_key", "bands"])

    return docs.mapInArrow(sketch, "id long, n_shingles long, set_key binary, bands array<long>")


def _tile_links(members: list[dict], threshold: float) -> Iterator[tuple[int, int]]:
    """Links that connect the members of one tile, confirmed on the full sets."""
    sets = [np.frombuffer(m["shingles"], np.uint64) for m in members]
    ids, chunks = [m["id"] for m in members], np.array([m["chunk"] for m in members])
    a, b = universal_hashes(BANDS * ROWS, SEED)
    signatures = np.array([signature(s, a, b) for s in sets])
    group = np.arange(len(members))
    across = len(set(chunks.tolist())) > 1
    for i in range(len(members) - 1):
        rest = slice(i + 1, None)
        open_pairs = group[rest] != group[i]
        if across:
            open_pairs &= chunks[rest] != chunks[i]
        candidates = np.flatnonzero(open_pairs) + i + 1
        agreement = (signatures[candidates] == signatures[i]).mean(axis=1)
        for j in candidates[agreement >= threshold - SLACK]:
            if group[j] != group[i]:
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= round(100 * threshold) * (len(sets[i]) + len(sets[j]) - both):
                    group[group == group[j]] = group[i]
                    yield ids[i], ids[j]


def cluster_links(members: DataFrame, n_words: int, threshold: float) -> DataFrame:
    """Links within clusters; ``members`` has ``id``, ``text``, ``cluster``, ``chunk`` and ``n_chunks``."""
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = pa.array([shingle_hashes(t.as_py(), n_words).tobytes() for t in batch["text"]], pa.binary())
            yield pa.record_batch([*(batch[c] for c in ("id", "cluster", "chunk", "n_chunks")), sets],
                                  names=["id", "cluster", "chunk", "n_chunks", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in small_batches(batches) for row in batch.to_pylist())
        for _, tile in groupby(rows, itemgetter("cluster", "first", "second")):
            links = list(_tile_links(list(tile), threshold))
            yield pa.record_batch([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["one", "two"])

    sets = members.mapInArrow(shingle, "id long, cluster long, chunk int, n_chunks int, shingles binary")
    # Chunk c takes part in the tiles (c, c) and (c, d) for every other chunk d.
    tiles = (sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1)))
             .withColumn("first", F.least("chunk", "other")).withColumn("second", F.greatest("chunk", "other")).drop("other", "n_chunks"))
    return (tiles.repartition("cluster", "first", "second").sortWithinPartitions("cluster", "first", "second", "id")
            .mapInArrow(compare, "one long, two long"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n_words: int = 5,
                threshold: float = 0.8) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``threshold`` or more, directly or in steps.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (least id of the group) and
    ``kept`` (whether the row has that id). Texts without words, null ones included, have no shingles and are
    groups of their own. Rows without an id can't be linked; they have no component and are kept. An empty
    table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketched = materialize(sketches(texts, n_words))
    linkable = sketched.where("n_shingles > 0 AND id IS NOT NULL")
    classes = linkable.groupBy("set_key").agg(F.min(F.struct("id", "bands")).alias("first"))

    buckets = classes.select("first.id", F.explode("first.bands").alias("band"))
    hubs = buckets.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last").select("band", "hub")
    clusters = materialize(connected_components(buckets.join(hubs, "band").select("id", "hub").distinct(), "id", "hub"))
    members = clusters.select("id", F.col("component").alias("cluster")).unionByName(
        clusters.select(F.col("component").alias("id"), F.col("component").alias("cluster")).distinct())
    chunks = members.groupBy("cluster").agg(F.ceil(F.count("*") / CHUNK_MEMBERS).cast("int").alias("n_chunks"))
    members = members.join(chunks, "cluster").withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("n_chunks")).cast("int"))

    links = cluster_links(texts.join(members, "id"), n_words, threshold)
    components = connected_components(links, "one", "two")
    named = (classes.select("set_key", F.col("first.id").alias("class_id"))
             .join(components.withColumnRenamed("id", "class_id"), "class_id", "left")
             .select("set_key", F.coalesce("component", "class_id").alias("component")))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    found = sketched.drop("bands").join(named, "set_key", "left").withColumn("component_id", F.when(F.col("id").isNotNull(), component))
    return found.select(F.col("id").alias(id_col), "n_shingles", "component_id",
                        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
