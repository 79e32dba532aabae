import random
import time

import pytest
from pyspark.sql import functions as F

from districtflow.llm.disclosure import KINDS, PATTERNS, find_personal_data, matches, nearby_terms, protected_values, sanitise, span_list

SCHEMA = "doc_id long, text string, found string"

# Addresses, numbers and names are made up for these tests.


@pytest.mark.parametrize("text, spans", [
    ("🙂 a.b@c.example.com, x@y", ["email:2:19"]),
    ("1.2.3.4 and 1.2.3.256 and 1.2.3.4.5", ["ip:0:7", "ip:26:33"]),
    ("4785 3805-9239 1139 or 4785380592391138", ["card:0:19"]),
    ("+1 (743) 555-3824 or +12 34", ["phone:0:17"]),
    ("", [])])
def test_values(text, spans):
    assert [f"{KINDS[rank]}:{start}:{end}" for rank, start, end, _ in protected_values(text)] == spans


def test_matches_equal_those_of_the_plain_patterns():
    draw = random.Random(6)
    for pieces in (["a", "b.c", "@", "_", "-", ".", " ", "é"], ["1", "22", "300", ".", ".", " ", "007"]):
        for _ in range(3000):
            text = "".join(draw.choices(pieces, k=draw.randint(1, 25)))
            for kind, pattern in PATTERNS.items():
                assert [m.span() for m in matches(kind, text)] == [m.span() for m in pattern.finditer(text)], text


@pytest.mark.parametrize("text, n_found", [
    ("7" * 1_000_000, 0), ("a" * 1_000_000 + " @", 0), ("a@" + "b" * 1_000_000, 0), ("1." + "0" * 1_000_000 + ".2.3", 1), ("ab-1-" * 200_000 + "@", 0),
    ("1.2.3.4 " * 20_000, 20_000), ("+1" * 500_000, 0)])
def test_long_runs_take_little_time(text, n_found):
    started = time.monotonic()
    found = protected_values(text)
    assert len(found) == n_found and sum(1 for _ in nearby_terms(text, found)) >= 0
    assert time.monotonic() - started < 10


def texts_about_a_person():
    filler = ["on", "by", "river", "tall", "green", "walks", "today", "maybe"]
    told = [(i, f"{filler[i % 8]} {filler[(3 * i + 1) % 8]} Zaphrod lives {filler[(5 * i + 2) % 8]} +1 (743) 555-3824 then {filler[7 * i % 8]} spoke", "")
            for i in range(8)]
    return told + [(20 + i, "lives then spoke on by river tall green today walks maybe " * 100, "") for i in range(5)]


def test_terms_that_occur_only_near_a_value_are_found(spark):
    rows = texts_about_a_person()
    found = find_personal_data(spark.createDataFrame(rows, SCHEMA)).select("doc_id", span_list(F.col("found")).alias("spans")).collect()
    for row in found:
        text = dict((i, t) for i, t, _ in rows)[row["doc_id"]]
        words = [text[int(s.split(":")[1]):int(s.split(":")[2])] for s in filter(None, row["spans"].split(","))]
        assert words == (["+1 (743) 555-3824", "Zaphrod"] if row["doc_id"] < 20 else [])


def test_telling_terms_are_found_wherever_they_stand(spark):
    far = "ZAPHROD and others. " + "river tall green today walks maybe " * 20 + "+1 (743) 555-3824 " + "then lives spoke " * 20 + "said Zaphrod"
    rows = texts_about_a_person() + [(50, far, ""), (51, "a letter to Zaphrod, not to zaphrod@example.com", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r["doc_id"]: r["found"] for r in find_personal_data(docs, generalise_from=0.8).collect()}
    terms = {i: [dict((n, t) for n, t, _ in rows)[i][s["start"]:s["end"]] for s in found[i] if KINDS[s["rank"]] == "term"] for i in (0, 50, 51)}
    assert terms == {0: ["Zaphrod"], 50: ["ZAPHROD", "Zaphrod"], 51: ["Zaphrod"]}
    texts = {r["doc_id"]: r["text"] for r in sanitise(docs.drop("found")).collect()}
    assert not any("zaphrod" in texts[i].lower() for i in (0, 50, 51))


@pytest.mark.parametrize("name", ["Li", "민준"])
def test_short_names_are_found_and_short_words_are_not(spark, name):
    rows = [(i, t.replace("Zaphrod", name), "") for i, t, _ in texts_about_a_person()]
    found = {r["doc_id"]: r["found"] for r in find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all([t[s["start"]:s["end"]] for s in found[i]] == (["+1 (743) 555-3824", name] if i < 20 else []) for i, t, _ in rows)


def test_copies_of_one_text_prove_nothing(spark):
    rows = [(i, "Zaphrod lives here +1 (743) 555-3824 now", "") for i in range(9)]
    found = find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(len(r["found"]) == 1 for r in found)


def test_sanitised_texts(spark):
    rows = texts_about_a_person() + [(40, None, ""), (41, "", ""), (None, "write to a@b.co", "")]
    texts = {r["doc_id"]: r["text"] for r in sanitise(spark.createDataFrame(rows, SCHEMA).drop("found")).collect()}
    assert texts[40] is None and texts[41] == "" and texts[None] == "write to [email]" and texts[20] == rows[8][1]
    assert all("Zaphrod" not in texts[i] and "[phone]" in texts[i] and "555" not in texts[i] for i in range(8))
    assert find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0
