"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from districtflow.llm import similar_sets
from districtflow.llm.signature_tree import connecting_pairs, similar


def _components(docs, n_words, percent):
    sets = []
    for _, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        size = min(n_words, len(words))
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set())
    group = list(range(len(docs)))
    for i, one in enumerate(sets):
        for j in range(i):
            both = len(one & sets[j])
            if one and sets[j] and 100 * both >= percent * (len(one) + len(sets[j]) - both):
                group = [group[i] if g == group[j] else g for g in group]
    least = {g: min(docs[i][0] for i in range(len(docs)) if group[i] == g) for g in set(group)}
    return {(docs[i][0], len(sets[i]), least[group[i]]) for i in range(len(docs))}


def _texts(seed):
    """Made-up texts of all lengths, with copies that differ in more and more words, and chains of such copies."""
    rng = random.Random(seed)
    texts = [None, "", " \n", "One", "one", "one two", "One two three four"]
    for length in (5, 12, 30, 60, 150, 400):
        for _ in range(3):
            words = [str(rng.randrange(300)) for _ in range(length)]
            for step in range(25):
                texts.append(" ".join(words))
                if step % 5 == 4:
                    words = words[:] + [str(rng.randrange(300))]
                elif rng.random() < 0.9:
                    words = words[:]
                    words[rng.randrange(len(words))] = str(rng.randrange(300))
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("seed, chunk, percent", [(1, 512, 80), (2, 7, 90)])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, seed, chunk, percent):
    monkeypatch.setattr(similar_sets, "CHUNK_SETS", chunk)
    docs = _texts(seed)
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, cluster string").repartition(5)
    assert {tuple(r) for r in similar_sets.similar_sets(table, percent=percent).collect()} == _components(docs, 3, percent)


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (4, "a b c d"), (6, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(str, similar_sets.similar_sets(table).toPandas().fillna(-1).astype(int).values.tolist()))
    assert found == ["[-1, 2, -1]", "[4, 2, 4]", "[5, 2, 4]", "[5, 2, 4]", "[6, 0, 6]"]
    assert similar_sets.similar_sets(table.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_part(percent):
    rng = np.random.default_rng(percent)
    checked = 0
    for _ in range(3000):
        one = np.unique(rng.integers(0, 1 << 63, rng.integers(1, 200), dtype=np.uint64))
        changed = rng.random(len(one)) < rng.uniform(0, 0.3)
        more = rng.integers(0, 1 << 63, rng.integers(0, 1 + len(one) // 8), dtype=np.uint64)
        two = np.unique(np.concatenate([one[~changed], more]))
        if len(two) and not np.array_equal(one, two) and similar(one, two, percent):
            checked += 1
            assert set(similar_sets.part_keys(one, percent)) & set(similar_sets.part_keys(two, percent))
    assert checked > 300
    assert len(similar_sets.part_keys(np.unique(rng.integers(0, 1 << 63, 300_000, dtype=np.uint64)), percent)) < 300_000


@pytest.mark.parametrize("split", [0, 40])
def test_tree_finds_what_connects(split):
    rng = np.random.default_rng(4)
    base = [np.unique(rng.integers(0, 1 << 63, 100, dtype=np.uint64)) for _ in range(6)]
    sets = [np.unique(np.concatenate([s[rng.random(len(s)) > 0.04], rng.integers(0, 1 << 63, 2, dtype=np.uint64)]))
            for s in (base[i] for i in rng.integers(0, 6, 150))]

    def groups(pairs):
        group = list(range(len(sets)))
        for i, j in pairs:
            group = [group[i] if g == group[j] else g for g in group]
        return {frozenset(i for i in range(len(sets)) if group[i] == g) for g in group}

    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if (not split or j < split <= i) and similar(sets[i], sets[j], 90)]
    assert groups(connecting_pairs(sets, np.arange(len(sets)), 90, split)) == groups(pairs)
