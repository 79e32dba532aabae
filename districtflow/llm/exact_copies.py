"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of a fixed number of bytes. The distinct blocks are sorted and numbered, so a
block becomes an integer name; adjacent names are then paired and the distinct pairs numbered in turn, until
one name is left per text. Two texts of the same block count get the same last name exactly when they are
equal, so nothing rests on a digest being unique.

A block's bytes cross the network once, after equal blocks of a task were merged. Texts find their blocks in
the dictionary by a 128-bit key, and the dictionary shows whether two different blocks share a key; if so,
the keys are drawn anew with another seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from districtflow.llm.common import lower_ascii, text_or_empty
from districtflow.session import materialize

BLOCK_BYTES = 4096
NO_PARTNER = -1


def _keys(block: Column, seed: int) -> list[Column]:
    return [F.xxhash64(F.lit(seed), block).alias("key_a"), F.xxhash64(block, F.lit(seed + 1)).alias("key_b")]


def _block_dictionary(blocks: DataFrame, seed: int) -> DataFrame:
    """One row per key with the integer name of its block and the number of blocks under that key."""
    distinct = blocks.select(*_keys(F.col("block"), seed), "block").distinct()
    named = distinct.sortWithinPartitions("block").select("key_a", "key_b", F.monotonically_increasing_id().alias("name"))
    return named.groupBy("key_a", "key_b").agg(F.min("name").alias("name"), F.count("*").alias("n_blocks_of_key"))


def _name_pairs(parts: DataFrame) -> DataFrame:
    """Halve each text's sequence: name every pair of neighbours, the last one paired with nothing if left over."""
    def side(parity):
        return F.max(F.when(F.col("position") % 2 == parity, F.col("name")))

    pairs = (parts.groupBy("row", "n_blocks", F.ceil(F.col("n_left") / 2).alias("n_left"),
                           F.floor(F.col("position") / 2).alias("position"))
             .agg(side(0).alias("first"), F.coalesce(side(1), F.lit(NO_PARTNER)).alias("second")))
    names = (pairs.select("first", "second").distinct().sortWithinPartitions("first", "second")
             .withColumn("name", F.monotonically_increasing_id()))
    return pairs.join(names, ["first", "second"]).select("row", "n_blocks", "n_left", "position", "name")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose texts are identical after lower-casing A-Z.

    Returns one row per input row: the id, ``keep_id`` (largest id of its group), ``group_size``, ``kept``
    and ``text_sha256`` of the normalised text. A null text counts as empty; empty texts form one group.
    Null ids sort below all others. Of rows that repeat the kept id, one is kept. An empty table gives no rows.
    """
    blocks = F.transform(
        F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.length("bytes") - 1) / block_bytes)).cast("int")),
        lambda i: F.substring(F.col("bytes"), i * block_bytes + 1, F.lit(block_bytes)))
    texts = (docs.select(F.col(id_col).alias("id"), lower_ascii(text_or_empty(text_col)).cast("binary").alias("bytes"))
             .withColumn("blocks", blocks))

    seed = 0
    while True:
        dictionary = materialize(_block_dictionary(texts.select(F.explode("blocks").alias("block")), seed))
        if dictionary.where("n_blocks_of_key > 1").isEmpty():
            break
        seed += 2
    rows = materialize(texts.select(
        F.monotonically_increasing_id().alias("row"), "id", F.sha2("bytes", 256).alias("text_sha256"),
        F.transform("blocks", lambda b: F.struct(*_keys(b, seed))).alias("keys")))

    parts = (rows.select("row", F.size("keys").cast("long").alias("n_blocks"), F.posexplode("keys").alias("position", "key"))
             .select("row", "n_blocks", F.col("n_blocks").alias("n_left"), F.col("position").cast("long").alias("position"), "key.*")
             .join(dictionary, ["key_a", "key_b"]).select("row", "n_blocks", "n_left", "position", "name"))
    parts = materialize(parts)
    named = parts.where("n_left = 1")
    parts = parts.where("n_left > 1")
    while not parts.isEmpty():
        parts = materialize(_name_pairs(parts))
        named = named.unionByName(parts.where("n_left = 1"))
        parts = parts.where("n_left > 1")

    members = named.select("row", "n_blocks", "name").join(rows.select("row", "id", "text_sha256"), "row")
    groups = members.groupBy("n_blocks", "name").agg(
        F.max(F.struct("id", "row")).alias("best"), F.count("*").alias("group_size"))
    return members.join(groups, ["n_blocks", "name"]).select(
        F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")
