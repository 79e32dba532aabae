"""Quality rules for documents: counting rules plus divergence from the document's language.

Each language gets two reference histograms from all of its documents: shares of character classes, and shares
of its most common short words. A document is compared with both by the Jensen-Shannon distance (base 2, so 0
is the same distribution and 1 has nothing in common). Lists, tables, symbol noise and word salad lie far from
the references. Short texts have noisy histograms, so a distance counts only from a least number of words on, and
the limit for common words narrows as texts get longer.

Everything is a column expression; the references have one row per configured language and are broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from districtflow.llm.common import BLANKS, text_or_empty

LANGUAGES = ("de", "en", "es", "fr")
#: Name of the pooled reference for documents in any other language or in none.
OTHER = "*"
N_COMMON_WORDS = 24
#: Only words of up to so many characters are counted for the references: function words are short.
COMMON_WORD_CHARS = 5
#: A histogram is compared only for documents of so many words at least.
LEAST_WORDS = 30
MAX_CLASS_DISTANCE = 0.3
#: No text may lie further from the common words than this, however short it is.
MAX_WORD_DISTANCE = 0.45
#: Where a very long text must stay, as a share of the distance that a text without any common word has.
MAX_WORD_SHARE = 0.65
WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance", "base_failed", "kept")
CLASSES = ("n_letters", "n_blanks", "n_digits", "n_symbols", "n_marks")


def _without(column: str, pattern: str) -> Column:
    return F.regexp_replace(column, pattern, "")


def _with_repeats(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in five-word windows that are found more than once in the text.

    A window's hash is built from the hashes of its halves, so each step touches an array once. The steps are
    columns of their own, which keeps Spark from computing them again for every element.
    """
    def joined(left, right, distance):
        return F.zip_with(left, F.slice(right, F.lit(distance + 1), F.size("words")), lambda a, b: F.xxhash64(a, b))

    n_windows = F.greatest(F.lit(0), F.size("words") - WINDOW + 1)
    docs = (docs.withColumn("_one", F.transform("words", lambda w: F.xxhash64(w)))
            .withColumn("_two", joined("_one", "_one", 1)).withColumn("_four", joined("_two", "_two", 2))
            .withColumn("_windows", F.slice(joined("_four", "_one", 4), F.lit(1), n_windows)))
    ordered = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
    docs = docs.withColumn("_ordered", F.when(F.size("_windows") > F.size(F.array_distinct("_windows")), ordered))
    same = F.zip_with("_ordered", F.slice("_ordered", F.lit(2), F.size("_ordered")),
                      lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["start"], b["start"])))
    starts = F.array_sort(F.flatten(F.filter(same, lambda pair: pair.isNotNull())))
    begin = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("total"))
    covered = F.aggregate(starts, begin, lambda seen, i: F.struct(
        i.alias("last"), (seen["total"] + F.least(F.lit(WINDOW), i - seen["last"])).alias("total")), lambda seen: seen["total"])
    return (docs.withColumn("n_repeat_words", F.when(F.col("_ordered").isNull(), F.lit(0).cast("long")).otherwise(covered))
            .drop("_one", "_two", "_four", "_windows", "_ordered"))


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that the rules use, and the ``words``; null text counts as empty."""
    blank = f"[{BLANKS}]"
    docs = docs.withColumn("_text", text_or_empty(text_col)).withColumn("_trimmed", F.btrim("_text", F.lit(BLANKS)))
    docs = docs.withColumn("words", F.when(F.col("_trimmed") == "", F.array().cast("array<string>"))
                           .otherwise(F.split("_trimmed", blank + "+")))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    docs = _with_repeats(docs.withColumn("_rest", _without("_text", rf"[\p{{L}}{BLANKS}]+")).withColumn("_lines", lines))
    return (docs.withColumn("n_words", F.size("words").cast("long"))
            .withColumn("n_chars_read", F.length("_text"))
            .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
            .withColumn("n_symbols", (F.length("_rest") - F.length(_without("_rest", "[#*$%&|<>]"))).cast("long"))
            .withColumn("n_digits", (F.length("_rest") - F.length(_without("_rest", r"\p{N}"))).cast("long"))
            .withColumn("n_letters", F.col("word_chars") - F.length("_rest"))
            .withColumn("n_blanks", F.length("_text") - F.col("word_chars"))
            .withColumn("n_marks", F.length("_rest") - F.col("n_symbols") - F.col("n_digits"))
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .drop("_trimmed", "_rest", "_lines"))


def _with_language(docs: DataFrame, lang_col: str, languages: Sequence[str]) -> DataFrame:
    return docs.withColumn("_language", F.when(F.col(lang_col).isin(*languages), F.col(lang_col)).otherwise(OTHER))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def language_references(counted: DataFrame, n_common: int = N_COMMON_WORDS) -> DataFrame:
    """One row per ``_language``: class shares, the most common short words, and their shares with the rest last.

    ``no_common_distance`` is how far a text without any of these words lies from the reference.
    """
    def entry(kind, word, n):
        return F.struct(F.lit(kind).alias("kind"), word.alias("word"), n.cast("long").alias("n"))

    totals = [entry(c, F.lit(""), F.col(c)) for c in (*CLASSES, "n_chars_read", "n_words")]
    short = F.transform(F.filter("words", lambda w: F.length(w) <= COMMON_WORD_CHARS), lambda w: entry("word", F.lower(w), F.lit(1)))
    frequencies = (counted.select("_language", F.inline(F.concat(F.array(*totals), short)))
                   .groupBy("_language", "kind", "word").agg(F.sum("n").alias("n")))
    by_rank = Window.partitionBy("_language", "kind").orderBy(F.desc("n"), "word")
    ranked = frequencies.withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= n_common)

    def total(kind):
        return F.sum(F.when(F.col("kind") == kind, F.col("n")))

    found = ranked.groupBy("_language").agg(
        F.array(*[total(c) / total("n_chars_read") for c in CLASSES]).alias("class_shares"), total("n_words").alias("all_words"),
        F.array_sort(F.collect_list(F.when(F.col("kind") == "word", F.struct("rank", "word", "n")))).alias("common"))
    found = found.withColumn("shares", F.transform("common.n", lambda n: n / F.col("all_words")))
    found = found.withColumn("word_shares", F.concat("shares", F.array(1 - _sum(F.col("shares")))))
    none = F.concat(F.transform("shares", lambda s: F.lit(0.0)), F.array(F.lit(1.0)))
    return found.select("_language", "class_shares", F.col("common.word").alias("common_words"), "word_shares",
                        jensen_shannon(none, F.col("word_shares")).alias("no_common_distance"))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance of two arrays of shares over the same bins: 0 if equal, 1 if they share no bin."""
    def toward_middle(x, y):
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: toward_middle(x, y) + toward_middle(y, x))
    squared = _sum(terms) / 2
    return F.sqrt(F.when(squared < 0, 0.0).otherwise(squared))


def word_limit(most: float, share: float) -> Column:
    """The largest word distance allowed for a document of ``n_words``.

    Even words drawn from the reference itself lie away from it: by chance, the square of the distance is about
    ``bins / (8 ln 2 n_words)``. The pooled reference mixes languages, so a good text may have none of its common
    words; there only ``most`` holds.
    """
    by_chance = F.size("common_words") / (8 * math.log(2) * F.col("n_words"))
    narrow = F.sqrt(F.pow(share * F.col("no_common_distance"), F.lit(2)) + by_chance)
    return F.when(F.col("_language") == OTHER, F.lit(most)).otherwise(F.least(F.lit(most), narrow))


def judge(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", languages: Sequence[str] = LANGUAGES,
          least_words: int = LEAST_WORDS, max_class_distance: float = MAX_CLASS_DISTANCE,
          max_word_distance: float = MAX_WORD_DISTANCE, max_word_share: float = MAX_WORD_SHARE) -> DataFrame:
    """Each document as a struct ``row`` beside its ``MEASURES``, so that no column of the table can clash with them.

    ``base_failed``: under ten words, or over a fifth of the words lie in repeated five-word windows.
    Distances are null below ``least_words`` words and then reject nothing; texts of any length are counted whole.
    A null text counts as empty and fails; a null language is compared with the reference of all other languages.
    An empty table stays empty.
    """
    columns, carried = docs.columns, [f"_carried_{i}" for i in range(len(docs.columns))]
    docs = docs.select("*", F.col(text_col), F.col(lang_col)).toDF(*carried, "text", "lang")
    counted = _with_language(text_counts(docs), "lang", languages)
    # The references have one row for each configured language and one for the others.
    joined = counted.join(F.broadcast(language_references(counted)), "_language", "left")
    long_enough = F.col("n_words") >= least_words
    spaced = F.concat(F.lit(" "), F.lower(F.array_join("words", "  ")), F.lit(" "))

    def share(word):
        token = F.concat(F.lit(" "), word, F.lit(" "))
        return (F.octet_length("_spaced") - F.octet_length(F.replace("_spaced", token, F.lit("")))) / F.octet_length(token) / F.col("n_words")

    compared = (joined.withColumn("_spaced", F.when(long_enough, spaced))
                .withColumn("_common", F.when(long_enough, F.transform("common_words", share)))
                .withColumn("class_distance", F.when(long_enough, jensen_shannon(
                    F.array(*[F.col(c) / F.col("n_chars_read") for c in CLASSES]), F.col("class_shares"))))
                .withColumn("word_distance", jensen_shannon(
                    F.concat("_common", F.array(F.greatest(F.lit(0.0), 1 - _sum(F.col("_common"))))), F.col("word_shares")))
                .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))))
    far = ((F.coalesce("class_distance", F.lit(0.0)) > max_class_distance)
           | F.coalesce(F.col("word_distance") > word_limit(max_word_distance, max_word_share), F.lit(False)))
    # The verdict comes out of a generator: a filter on it then can't be moved below and compute everything again.
    return (compared.withColumn("kept", F.explode(F.array(~F.col("base_failed") & ~far)))
            .select(F.struct(*[F.col(name).alias(c) for name, c in zip(carried, columns)]).alias("row"), *MEASURES))


def quality_rules(docs: DataFrame, **limits) -> DataFrame:
    """Add the ``MEASURES`` of ``judge``, which also takes the limits, to each document.

    All other columns stay; a column that has the name of a measure is replaced by it.
    """
    return judge(docs, **limits).select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c not in MEASURES], *MEASURES)
