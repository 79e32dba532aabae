import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from districtflow.llm.quality import jensen_shannon, quality_rules, text_counts

SCHEMA = "doc_id long, text string, lang string, shares string"


def counted_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if line.strip("\x20\t\n\x0b\x0c\r")]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


@pytest.mark.parametrize("text", [
    None, "", " \n\t ", "one", "a b c d e a b c d e", "a b c d a b c d", "x " * 50, "a b c d e f a b c d e f a b c d e", "line\nline\n\n \nline\r\n",
    "#1 **bold** a|b <p> 100% é ü 🙂", "w1 w2 w3 w4 w5 " * 3 + "tail of other words that do not repeat"])
def test_counts(spark, text):
    row = text_counts(spark.createDataFrame([(1, text, "en", "")], SCHEMA)).first()
    assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == counted_by_hand(text)


def test_jensen_shannon_distance(spark):
    def by_hand(p, q):
        middle = [(a + b) / 2 for a, b in zip(p, q)]
        return math.sqrt(sum(sum(x * math.log2(x / m) for x, m in zip(s, middle) if x) for s in (p, q)) / 2)

    pairs = [([0.5, 0.5], [0.5, 0.5]), ([1.0, 0.0], [0.0, 1.0]), ([0.2, 0.3, 0.5], [0.5, 0.25, 0.25])]
    found = spark.createDataFrame(pairs, "p array<double>, q array<double>").select(jensen_shannon(F.col("p"), F.col("q")).alias("d")).collect()
    assert [r["d"] for r in found] == pytest.approx([by_hand(p, q) for p, q in pairs], abs=1e-9)


def test_word_lists_and_symbols_fail_and_prose_stays(spark):
    prose = ["the cat and the dog sat on the mat in the house of the man", "a bird in the tree sang to the girl and the boy by the lake",
             "it was the end of the day and the sun was low in the sky"]
    rows = [(i, " ".join(f"{prose[(i + j) % 3]} number{i * j}." for j in range(3)), "en" if i % 5 else None, "") for i in range(60)]
    junk = [(100, " | ".join(f"catalogue{i}entry" for i in range(60)), "en", ""), (101, " ".join(f"w{i}###$$$%%%" for i in range(60)), "en", ""),
            (102, "the same five words again " * 12, "en", ""), (103, "too short", "en", ""), (104, None, None, "")]
    kept = {r["doc_id"]: r["kept"] for r in quality_rules(spark.createDataFrame(rows + junk, SCHEMA)).collect()}
    assert all(kept[i] for i, *_ in rows)
    assert not any(kept[i] for i, *_ in junk)


def test_long_texts_without_common_words_fail_and_short_prose_stays(spark):
    draw = random.Random(5)
    common = {"en": "the of and to in is that it for was on with".split(), "de": "der die und den von zu das mit auf ist im ein".split()}

    def text(lang, n_words, share=0.25):  # made-up words, of which a share is common in the language
        words = [draw.choice(common[lang]) if draw.random() < share else "".join(draw.choices("abcdefghilmnorstu", k=draw.randint(6, 10))) for _ in range(n_words)]
        return " ".join(words) + "."

    prose = [(i, text(lang, n), lang, "") for i, (lang, n) in enumerate([("en", 300), ("de", 300), ("en", 32), ("de", 32)] * 20)]
    other = [(200, text("en", 200, 0), "en", ""), (201, text("de", 1000, 0), "de", ""), (202, text("de", 300), "en", "")]
    # Documents in languages without a reference of their own share one, so its words needn't be in a good text.
    mixed = [(300 + i, text("en", 300), "xx", "") for i in range(20)] + [(330, text("de", 300), None, "")]
    kept = {r["doc_id"]: r["kept"] for r in quality_rules(spark.createDataFrame(prose + other + mixed, SCHEMA)).collect()}
    assert sorted(i for i, k in kept.items() if not k) == [200, 201, 202]


def test_columns_of_the_table_stay(spark):
    clashing = "words string, common_words string, _text string, row string, n_words string"
    docs = spark.createDataFrame([(1, "a few words of text", "en", "", "w", "c", "t", "r", "n")], f"{SCHEMA}, {clashing}")
    found = quality_rules(docs).first()
    assert (found["words"], found["common_words"], found["_text"], found["row"], found["n_words"]) == ("w", "c", "t", "r", 5)


def test_empty_table(spark):
    assert quality_rules(spark.createDataFrame([], SCHEMA)).count() == 0
