"""Phrases against a plain recount of all texts, and tile counts against numpy's."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from districtflow.llm import collocations, tiles


def _recount(docs, min_count, max_words, top):
    totals, counts = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    frequent = {p for p, n in counts.items() if len(p) > 2 and n >= min_count}
    rows = {}
    for lang, *words in frequent:
        a = counts[(lang, *words)]
        inside = any(100 * counts[p] >= 50 * a for p in frequent if p[0] == lang and len(p) > len(words) + 1
                     and any(list(p[i:i + len(words)]) == words for i in range(1, len(p) - len(words) + 1)))
        if not inside:
            cuts = [(1_000_000 * a * a // (left * right), k, left, right) for k in range(1, len(words))
                    for left, right in [(counts[(lang, *words[:k])], counts[(lang, *words[k:])])]]
            score, _, left, right = min(cuts)
            rows.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), a, left, right, totals[lang], score))
    return {(lang, rank, phrase.decode(), *rest) for lang, found in rows.items()
            for rank, (_, _, phrase, *rest) in enumerate(sorted(found)[:top], 1)}


def _texts(seed, n):
    rng = random.Random(seed)
    words = ["the", "The", "new", "york", "city", "of", "ärger", "日本", "x" * 90, "a", "b", "c"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [(rng.choice(["en", "de", None]), "".join(w + rng.choice([" ", " ", " ", "\t", ". ", ",", "\n", "  "])
              for w in rng.choices(words, weights, k=rng.randint(0, 60)))) for _ in range(n)]
    return texts + [("en", None), ("en", ""), ("en", " ,, \n")] + [("en", "new york city")] * 30


@pytest.mark.parametrize("max_words, ranked", [(3, 1 << 18), (3, 4), (4, 3)])
def test_phrases_equal_a_recount(spark, monkeypatch, max_words, ranked):
    # Few ranked ids and small buffers, so that hashes and every seam between buffers are used too.
    monkeypatch.setattr(collocations, "RANKED", ranked)
    texts = _texts(max_words, 120)
    docs = spark.createDataFrame([(*t, "x") for t in texts], "lang string, text string, phrase string").repartition(3)
    found = {tuple(r) for r in collocations.collocations(docs, min_count=5, max_words=max_words, top=40).collect()}
    assert found == _recount(texts, 5, max_words, 40)


def test_long_texts_are_read_in_slices(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SLICE", 40)
    tokens = [t for part in collocations._tokens("one two, " * 50 + "x" * 500 + " end") for t in part]
    assert tokens == [b"one", b"two", b","] * 50 + [b"x" * 500, b"end"]


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_pairs_in_dense_and_sparse_tiles(monkeypatch):
    rng = np.random.default_rng(2)
    one, two = (np.minimum(rng.zipf(1.3, 200_000), tiles.RANKED + 5).astype(np.int64) for _ in range(2))
    one[one >= tiles.RANKED] = tiles.UNRANKED + one[one >= tiles.RANKED]
    expected = Counter(zip(one.tolist(), two.tolist()))
    for limit in (1 << 16, 100):
        monkeypatch.setattr(tiles, "DENSE_TILE", limit)
        assert {(a, b): n for a, b, n in zip(*(x.tolist() for x in tiles.count_pairs(one, two)))} == expected
    empty = np.empty(0, np.int64)
    assert [len(x) for x in tiles.count_pairs(empty, empty)] == [0, 0, 0]
