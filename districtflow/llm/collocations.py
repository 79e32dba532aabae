"""Phrases whose words occur together far more often than apart, per language.

1. Words are counted, and the most frequent ones get their rank as id; the ids of all others are hashes.
2. Every task turns its texts into ids and counts neighbouring pairs in tiles (``tiles``).
3. Frequent pairs are ranked like words. A phrase of three words is then a pair of a ranked pair and a word, and
   is counted in the same way; and so on for longer ones.
4. Each phrase is scored at its weakest cut, and phrases that mostly occur inside a longer one are dropped.

Only the ranked words and phrases, at most 2^18 of each length, go through the driver to all tasks. They save
work and space; counts are the same without them. Hashes have 62 bits.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from districtflow.llm.common import small_batches
from districtflow.llm.shingles import LOWER
from districtflow.llm.tiles import RANKED, UNRANKED, count_pairs, pair_hash
from districtflow.session import materialize

#: Characters that end a piece of text; phrases never cross them.
STOPS = b".,;:!?\n\x0b\x0c\r"
TOKEN = re.compile(rb"[.,;:!?\n-\r]|[^ \t.,;:!?\n-\r]+")
EDGE = re.compile(rb"[ \t.,;:!?\n-\r]")
#: Bytes of one text that are split into words at a time; a longer word is still one word.
SLICE = 1 << 20
#: Distinct words, and ids, that a task gathers before it hands on their counts.
HELD_WORDS = 200_000
HELD_IDS = 1_500_000
#: Longer words never become ranked ones, which bounds what is sent to all tasks.
RANKED_WORD_BYTES = 64
BREAK = -1
UNKNOWN_LANG = "und"


def _tokens(text: str) -> Iterator[list[bytes]]:
    data = text.encode("utf-8", "surrogatepass").translate(LOWER)
    start = 0
    while start < len(data):
        edge = EDGE.search(data, start + SLICE) if len(data) - start > SLICE else None
        end = edge.start() if edge else len(data)
        yield TOKEN.findall(data, start, end)
        start = end


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``word``, ``key`` (its hash) and ``n``, the number of occurrences, of every word."""
    def rows(counts: dict[str, Counter]) -> pa.RecordBatch:
        found = [(lang, word, n) for lang, words in counts.items() for word, n in words.items() if word not in STOPS]
        return pa.record_batch([
            pa.array([lang for lang, _, _ in found], pa.string()), pa.array([word.decode("utf-8", "replace") for _, word, _ in found], pa.string()),
            pa.array([_word_hash(lang, word) for lang, word, _ in found], pa.int64()), pa.array([n for _, _, n in found], pa.int64())],
            names=["lang", "word", "key", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for batch in small_batches(batches):
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                words = counts.setdefault(lang, Counter())
                for tokens in _tokens(text.as_py() or ""):
                    words.update(tokens)
                    if sum(map(len, counts.values())) > HELD_WORDS:
                        yield rows(counts)
                        counts = {}
                        words = counts.setdefault(lang, Counter())
        yield rows(counts)

    counted = docs.mapInArrow(count, "lang string, word string, key long, n long")
    return counted.groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


def _word_hash(lang: str, word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word, xxhash.xxh3_64_intdigest(lang)) >> 2 | int(UNRANKED)


class Ids:
    """Turns texts into ids: of words by their rank or hash, of phrases by the rank or hash of their parts."""

    def __init__(self, words: pa.Table, phrases: list[pa.Table]):
        self.words: dict[str, dict[bytes, int]] = {}
        for rank, (lang, word) in enumerate(zip(words["lang"].to_pylist(), words["word"].to_pylist())):
            self.words.setdefault(lang, {})[word.encode()] = rank
        self.phrases = []
        for table in phrases:
            keys = pair_hash(table["one"].to_numpy(), table["two"].to_numpy())
            order = np.argsort(keys)
            self.phrases.append((keys[order], order))

    def of_words(self, lang: str, tokens: list[bytes]) -> np.ndarray:
        ranks = self.words.setdefault(lang, {})
        if b"." not in ranks:
            ranks.update((bytes([stop]), BREAK) for stop in STOPS)
        ids = np.fromiter((ranks.get(token, RANKED) for token in tokens), np.int64, len(tokens))
        for i in np.flatnonzero(ids == RANKED):
            ids[i] = _word_hash(lang, tokens[i])
        return ids

    def of_phrases(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrases one word longer than those of the last table: the id of all words but the last, and the last word's."""
        ends, phrase = np.arange(len(ids)), ids
        for keys, ranks in [*self.phrases, (None, None)]:
            whole = (phrase[:-1] != BREAK) & (ids[ends[1:]] != BREAK) & (ends[1:] == ends[:-1] + 1)
            one, two = phrase[:-1], ids[ends[1:]]
            if keys is None:
                return one[whole], two[whole]
            joined = pair_hash(one, two)
            at = np.minimum(np.searchsorted(keys, joined), max(len(keys) - 1, 0))
            ranked = keys[at] == joined if len(keys) else np.zeros(len(joined), bool)
            phrase = np.where(ranked, ranks[at] if len(ranks) else 0, joined)
            phrase[~whole] = BREAK
            ends = ends[1:]


def phrase_counts(docs: DataFrame, words: pa.Table, phrases: list[pa.Table]) -> DataFrame:
    """``one``, ``two`` and ``n`` of all phrases one word longer than those in the last table of ``phrases``."""
    session = docs.sparkSession.sparkContext
    shared = session.broadcast((words, phrases))
    overlap = len(phrases) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = Ids(*shared.value)
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            return pa.record_batch([pa.array(part) for part in count_pairs(*ids.of_phrases(np.concatenate(held)))], names=["one", "two", "n"])

        for batch in small_batches(batches):
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                for tokens in _tokens(text.as_py() or ""):
                    held.append(ids.of_words(lang, tokens))
                    size += len(tokens)
                    if size > HELD_IDS:
                        yield counted()
                        held = [np.concatenate(held)[-overlap:]]
                        size = overlap
                held.append(np.array([BREAK]))
        if held:
            yield counted()

    return docs.mapInArrow(count, "one long, two long, n long").groupBy("one", "two").agg(F.sum("n").alias("n"))


def _ranked(table: DataFrame, columns: list[str]) -> tuple[pa.Table, DataFrame]:
    """The most frequent rows of ``table``, for all tasks, and the same rows with their rank."""
    top = table.orderBy(F.desc("n"), *columns).limit(RANKED).select(*columns).toArrow()
    ranks = top.append_column("rank", pa.array(np.arange(len(top)), pa.int64()))
    return top, table.sparkSession.createDataFrame(ranks)


def frequent_phrases(docs: DataFrame, min_count: int, max_words: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to ``max_words`` words that occur ``min_count`` times or more, and the word total per language.

    ``docs`` has ``lang`` and ``text``. Phrases have ``lang``, ``phrase`` (words joined by blanks), ``words`` and ``n``.
    """
    counted = materialize(word_counts(docs))
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counted.where(F.col("n") >= min_count)
    top_words, ranks = _ranked(frequent.where(F.octet_length("word") <= RANKED_WORD_BYTES), ["lang", "word"])
    named = frequent.join(ranks, ["lang", "word"], "left").select(
        F.coalesce("rank", "key").alias("id"), "lang", F.array("word").alias("words"), "n")
    words = last = materialize(named)
    found, tables = [words], []
    for _ in range(max_words - 1):
        longer = materialize(phrase_counts(docs, top_words, tables).where(F.col("n") >= min_count))
        top, ranks = _ranked(longer, ["one", "two"])
        tables.append(top)
        joined = longer.join(last.select(F.col("id").alias("one"), "lang", F.col("words").alias("head")), "one").join(
            words.select(F.col("id").alias("two"), F.col("words").alias("tail")), "two").join(ranks, ["one", "two"], "left")
        last = materialize(joined.select(F.coalesce("rank", _spark_pair_hash("one", "two")).alias("id"), "lang",
                                         F.concat("head", "tail").alias("words"), "n"))
        found.append(last)
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    return phrases.select("lang", F.array_join("words", " ").alias("phrase"), "words", "n"), totals


def _pair_hash(one: pa.Array, two: pa.Array) -> pa.Array:
    return pa.array(pair_hash(one.to_numpy(), two.to_numpy()))


def _spark_pair_hash(one: str, two: str) -> Column:
    return F.arrow_udf(_pair_hash, "long")(one, two)


def _part(words: str, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", min_count: int = 10, max_words: int = 3,
                 top: int = 2000, inside_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of two to ``max_words`` words per language.

    A-Z is lower-cased, pieces end at ``.,;:!?`` and line ends, words at blanks and tabs. A phrase that occurs a
    times and is cut into parts that occur l and r times scores floor(1000000 a a / (l r)); its lowest cut counts,
    the first one of equal cuts. A phrase is dropped if a longer phrase that holds it occurs at least
    ``inside_percent`` percent as often.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``, by falling
    score and a, then by phrase. A null language is 'und', null and empty texts have no words, repeated rows
    count again, texts may have any length, and other columns are ignored. An empty table gives no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANG)).alias("lang"), F.col(text_col).cast("string").alias("text"))
    phrases, totals = frequent_phrases(texts, min_count, max_words)
    counts = phrases.select("lang", "phrase", "n")
    candidates = phrases.where(F.size("words") > 1)

    size = F.size("words")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", F.col("n").alias("a"), "cut", _part("words", F.lit(1), F.col("cut")).alias("first"),
                       _part("words", F.col("cut") + 1, size - F.col("cut")).alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    wide = {name: F.col(name).cast("decimal(15,0)") for name in "alr"}  # products fit 38 digits
    score = F.call_function("div", wide["a"] * wide["a"] * F.lit(1_000_000).cast("decimal(7,0)"), wide["l"] * wide["r"])
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))

    longer = candidates.where(size > 2).select("lang", F.col("n").alias("around"), "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
    longer = longer.select("lang", "around", "words", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start"))
    around = longer.groupBy("lang", _part("words", F.col("start"), F.col("length")).alias("phrase")).agg(F.max("around").alias("around"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < inside_percent * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang")
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r",
                       F.col("total").alias("n"), F.col("weakest.score").cast("long").alias("score"))
