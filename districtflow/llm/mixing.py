"""Mix sources to temperature weights and lay the mix out as block permutations.

With token shares ``p``, a source gets weight ``p ** exponent``, normalised. Exponent 1 keeps the shares, 0
makes all sources equal. The exponent is bisected: either the most even mix in which no source is repeated more
often than a limit, or, within that limit, the mix closest to the shares that still reaches a target entropy. The largest source is
read once, so no document is lost, and the others as often as their weight asks.

Documents are dealt into blocks per source. Each pass over a source visits its blocks in another pseudo-random
order, and the last pass ends when the source's token budget is used up. Only the table of blocks is ordered;
the documents themselves join it, so a source with most of the corpus is spread over as many tasks as it has
blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from districtflow.llm.common import BLANKS, text_or_empty
from districtflow.session import materialize

BLOCKS_PER_SOURCE = 256
MAX_REPEATS = 2.0
#: Exponents tried per job; each job narrows the interval to one of the gaps between them.
TRIED_AT_ONCE = 15
ROUNDS = 6


def n_words(text_col: str) -> Column:
    text = F.btrim(text_or_empty(text_col), F.lit(BLANKS))
    return F.when(text == "", 0).otherwise(F.size(F.split(text, f"[{BLANKS}]+"))).cast("long")


def mix_figures(shares: DataFrame, exponents: list[float]) -> list[Row]:
    """For each exponent: the mix's entropy in bits, and the repeats of the rarest source if the largest has one."""
    raised = F.pow("share", F.col("exponent"))
    sums = (shares.where("share > 0").withColumn("exponent", F.explode(F.array(*map(F.lit, exponents))))
            .groupBy("exponent").agg(F.sum(raised).alias("total"), F.sum(raised * F.ln("share")).alias("logs"),
                                     F.pow(F.max("share") / F.min("share"), 1 - F.first("exponent")).alias("repeats")))
    entropy = (F.ln("total") - F.col("exponent") * F.col("logs") / F.col("total")) / F.ln(F.lit(2.0))
    return sums.select("exponent", "repeats", entropy.alias("entropy")).orderBy("exponent").collect()


def mixing_exponent(shares: DataFrame, max_repeats: float = MAX_REPEATS, target_entropy: float | None = None) -> float:
    """Bisect the exponent in [0, 1]; the interval that holds the answer shrinks sixteenfold with each job.

    It is the smallest exponent that repeats no source more than ``max_repeats`` times. With ``target_entropy``
    it is the largest one whose mix reaches that entropy, unless the limit on repeats asks for a larger one.
    """
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tried = [low + (high - low) * i / (TRIED_AT_ONCE + 1) for i in range(TRIED_AT_ONCE + 2)]
        # Both figures fall as the exponent grows, so the exponents that are too small come first.
        too_small = [r["exponent"] for r in mix_figures(shares, tried)
                     if r["repeats"] > max_repeats or (target_entropy is not None and r["entropy"] >= target_entropy)]
        low = max(too_small, default=low)
        high = min([e for e in tried if e > low], default=low) if too_small else low
    return high


def block_schedule(blocks: DataFrame, exponent: float, seed: int) -> DataFrame:
    """Visits of blocks: ``source``, ``block``, ``pass``, ``position`` in the run (0 to 1), ``fraction`` to take.

    ``blocks`` has ``source``, ``block`` and ``tokens``. The fraction is below 1 only for the block in which
    the source's budget ends.
    """
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("source_tokens"))
    largest = sources.agg(F.max("source_tokens")).first()[0] or 1
    repeats = F.when(F.col("source_tokens") > 0, F.pow(largest / F.col("source_tokens"), F.lit(1 - exponent))).otherwise(1.0)
    sources = sources.withColumn("repeats", repeats)
    visits = (blocks.join(sources, blocks["source"].eqNullSafe(sources["source"])).drop(sources["source"])
              .withColumn("pass", F.explode(F.sequence(F.lit(1), F.ceil("repeats").cast("int")))))
    order = Window.partitionBy("source", "pass").orderBy(F.xxhash64(F.lit(seed), "pass", "block"), "block")
    before = F.sum("tokens").over(order) - F.col("tokens")
    budget = (F.col("repeats") - F.col("pass") + 1) * F.col("source_tokens") - before
    fraction = F.when(F.col("pass") <= F.floor("repeats"), 1.0).when(F.col("tokens") > 0, budget / F.col("tokens")).otherwise(0.0)
    place = (F.col("pass") - 1 + (F.row_number().over(order) - 0.5) / F.count("*").over(Window.partitionBy("source", "pass")))
    return (visits.withColumn("fraction", F.least(F.lit(1.0), fraction)).withColumn("position", F.least(F.lit(1.0), place / F.col("repeats")))
            .where("fraction > 0").select("source", "block", "pass", "position", "fraction"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                max_repeats: float = MAX_REPEATS, target_entropy: float | None = None, seed: int = 0) -> DataFrame:
    """Repeat each document as often as its source's weight asks; sorting by ``position`` gives the mixed order.

    Returns the columns of ``docs`` with ``pass`` (1 for the first visit) and ``position``. Every row occurs at
    least once. Rows without a source form a source of their own; empty texts weigh nothing and occur once per
    visit of their block. Tokens are counted as words, in texts of any length. An empty table stays empty. Columns
    named ``pass`` or ``position`` are replaced.
    """
    block = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(BLOCKS_PER_SOURCE))
    blocks = materialize(docs.select(F.col(source_col).alias("source"), block.alias("block"), n_words(text_col).alias("tokens"))
                         .groupBy("source", "block").agg(F.sum("tokens").alias("tokens")))
    total = blocks.agg(F.sum("tokens")).first()[0] or 1
    shares = materialize(blocks.groupBy("source").agg((F.sum("tokens") / total).alias("share")))
    schedule = materialize(block_schedule(blocks, mixing_exponent(shares, max_repeats, target_entropy), seed))
    schedule = schedule.select(F.struct("source", "block").alias("_key"), F.struct("pass", "position", "fraction").alias("_visit"))
    drawn = F.pmod(F.xxhash64(F.lit(seed + 1), F.col(id_col)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (docs.withColumn("_key", F.struct(F.col(source_col).alias("source"), block.alias("block")))
            .join(schedule, "_key").where(drawn < F.col("_visit.fraction"))
            .withColumn("pass", F.col("_visit.pass")).withColumn("position", F.col("_visit.position")).drop("_key", "_visit"))
