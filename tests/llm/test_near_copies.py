import random
import re
from itertools import combinations

from districtflow.llm.components import connected_components
from districtflow.llm.near_copies import near_copies

SCHEMA = "doc_id long, text string, id string, cluster string"


def sets_by_hand(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def components_by_hand(nodes, links):
    group = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def edited(draw, words, share):
    return [f"new{draw.randrange(10**6)}" if draw.random() < share else w for w in words]


def test_groups_equal_brute_force_on_a_spread_out_group(spark):
    draw = random.Random(1)
    base = [f"word{draw.randrange(500)}" for _ in range(160)]
    texts = [" ".join(edited(draw, base, draw.choice([0, 0.01, 0.02, 0.04]))) for _ in range(60)]
    texts += [" ".join(f"w{draw.randrange(300)}" for _ in range(80)) for _ in range(20)]
    texts += [None, "", " \n", "one two", "One  TWO", "one", texts[0].upper(), texts[1]]
    sets = {i: sets_by_hand(t, 4) for i, t in enumerate(texts)}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = components_by_hand(sets, links)
    assert 1 < len(set(expected.values())) < len(texts)
    found = near_copies(spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA), n_words=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        i: (len(sets[i]), expected[i], expected[i] == i) for i in sets}


def test_large_groups_are_compared_across_chunks(spark, monkeypatch):
    monkeypatch.setattr("districtflow.llm.near_copies.CHUNK_MEMBERS", 4)
    draw = random.Random(2)
    base = [f"word{i}" for i in range(100)]
    rows = [(i, " ".join([*base, f"tail{draw.randrange(10**6)}"]), "", "") for i in range(30)]
    found = near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["component_id"] for r in found} == {0} and [r["doc_id"] for r in found if r["kept"]] == [0]


def test_rows_without_id_and_empty_table(spark):
    found = near_copies(spark.createDataFrame([(None, "a b c d e f", "", ""), (3, "a b c d e f", "", ""), (3, "a b c d e f", "", "")], SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in found) == [(0, None, True), (3, 3, True), (3, 3, True)]
    assert near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    links = chain + [(7, i) for i in range(8, 30)] + [(3, 3), (5, 4), (4, 5), (None, 1)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(8, 30)} | {5: 4}
