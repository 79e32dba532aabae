import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from districtflow.llm.secrets import find_secrets, span_list, window_entropy

SCHEMA = "doc_id long, text string, base string"

# All credentials below are made up for these tests.
CASES = [
    (None, "", ""), ("", "", ""),
    ('é🙂 token=abc token: "abcdefgh" AKIA0123456789ABCD', "assign:13:29,access:31:49", ""),
    ("passwd=token: abcdefghij", "", ""),
    ("API_KEY='0123456789abcdef0123456789abcdef'", "assign:0:41,hex:9:41", ""),
    ("AKIA123 0123456789abcdef", "", ""),
    ("key Zk8sQ2mV7tLw0RbYx5NcHd3GfJp1 end", "", "entropy:4:32"),
    ("key=9F86D081884C7D659A2FEAA0C55AD015", "", "entropy:0:36"),
    ("at id/9f86d081884c7d659a2feaa0c5 now", "", "entropy:3:32"),
    ("at v2b/123456789012345678901234567890 and id/550e8400-e29b-41d4-a716-446655440000", "", ""),
    ("id 550e8400-e29b-41d4-a716-446655440000", "", ""),
    ("docs/a-slug-with-many-words-in-it-2024/index and " + "x" * 400, "", ""),
]


@pytest.mark.parametrize("text, base, more", CASES)
def test_spans(spark, text, base, more):
    row = find_secrets(spark.createDataFrame([(1, text, "")], SCHEMA)).select(
        span_list(F.col("base")).alias("base"), span_list(F.col("found")).alias("found")).first()
    assert row["base"] == base
    assert sorted(filter(None, row["found"].split(","))) == sorted(filter(None, (base + "," + more).split(",")))


def test_entropy_equals_a_fresh_count_of_every_window(spark):
    def by_hand(value, window=24):
        windows = [Counter(value[i:i + window]).values() for i in range(len(value) - window + 1)]
        return max([0, *(-sum(n / window * math.log2(n / window) for n in w) for w in windows)])

    values = ["", "short", "a" * 40, "0123456789abcdef" * 4, "Zk8sQ2mV7tLw0RbYx5NcHd3GfJp1" + "a" * 30 + "b1" * 9]
    found = spark.createDataFrame([(v,) for v in values], "v string").select("v", window_entropy(F.col("v")).alias("bits")).collect()
    assert {r["v"]: r["bits"] for r in found} == pytest.approx({v: by_hand(v) for v in values}, abs=1e-9)


def test_empty_table(spark):
    assert find_secrets(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_runs(spark):
    texts = ["ab-1-" * 200_000, "1-" * 500_000, "x" * 1_000_000, "0123456789" * 100_000]
    rows = find_secrets(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)).orderBy("doc_id").select(span_list(F.col("found"))).collect()
    assert [r[0] for r in rows] == ["", "", "", "hex:0:1000000"]


def test_formats_equal_a_plain_recount(spark):
    patterns = {"assign": (r"""(?:[Pp][Aa][Ss][Ss][Ww][Dd]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
                "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32)}
    draw = random.Random(5)
    pieces = ["token", "PassWd", "api_key", "APIKEY", ":", "=", " ", '"', "'", "AKIA", "ABCDEFGH", "0123456789abcdef", "é🙂", "x.y", "-", "12", "zz"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(1, 40))) for _ in range(300)]
    rows = find_secrets(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)).select("doc_id", span_list(F.col("base"))).collect()
    for number, spans in rows:
        found = sorted((m.start(), rank, m.end(), kind) for rank, (kind, (pattern, group, least)) in enumerate(patterns.items())
                       for m in re.finditer(pattern, texts[number]) if len(m[group]) >= least)
        assert spans == ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in found), texts[number]
