import random

import numpy as np
import pytest

from districtflow.llm.repeated_passages import remove_repeated_passages, shared_anchors
from districtflow.llm.suffix_order import SuffixOrder

SCHEMA = "doc_id long, text string, key string"


def removed_by_hand(texts, length=50):
    least = {}
    for i, text in texts.items():
        for k in range(len(text) - length + 1):
            least[text[k:k + length]] = min(i, least.get(text[k:k + length], i))
    result = {}
    for i, text in texts.items():
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if least[text[k:k + length]] < i:
                gone[k:k + length] = b"\1" * length
        result[i] = (len(text), sum(gone), len([run for run in bytes(gone).split(b"\0") if run]), bytes(b for b, g in zip(text, gone) if not g))
    return result


def test_suffix_order_equals_plain_sorting():
    draw = random.Random(3)
    for trial in range(200):
        depth, letters = draw.choice([8, 13, 50]), draw.choice([2, 20])
        strings = [bytes(draw.randrange(letters) for _ in range(draw.randint(0, 120))) for _ in range(draw.randint(1, 6))]
        strings += [b"\0" * 100, b"\1" * 70] * (trial % 3 == 0)
        text = np.frombuffer(b"".join(bytes(b + 1 for b in s) + b"\0" for s in strings), np.uint8)
        wanted, begin = np.zeros(len(text), bool), 0
        for s in strings:
            wanted[begin:begin + max(0, len(s) - depth + 1)] = True
            begin += len(s) + 1
        suffixes = SuffixOrder(text, depth)
        ordered = suffixes.order(wanted)
        prefixes = [text.tobytes()[i:i + depth] for i in ordered]
        assert sorted(ordered) == list(np.flatnonzero(wanted)) and prefixes == sorted(prefixes)
        assert list(suffixes.same_prefix(ordered)) == [a == b for a, b in zip(prefixes, prefixes[1:])]


@pytest.mark.parametrize("slice_bytes", [128 << 20, 100])
def test_removal_equals_brute_force(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr("districtflow.llm.repeated_passages.SLICE_BYTES", slice_bytes)
    draw = random.Random(8)

    def prose(n):
        return "".join(draw.choices("abcdefg éü", k=n))

    passages = [prose(n) for n in (50, 49, 60, 120, 400)]
    texts = [prose(draw.randint(0, 80)) + "".join(draw.choice(passages) + prose(draw.randint(0, 40)) for _ in range(draw.randint(0, 4))) for _ in range(120)]
    texts += [None, "", "z" * 49, "z" * 200, "z" * 90, "z" * 50, texts[5], texts[5], texts[5] + "!", texts[3][7:]]
    expected = removed_by_hand({i: (t or "").encode() for i, t in enumerate(texts)})
    rows = [(i, t, "") for i, t in enumerate(texts)]
    draw.shuffle(rows)
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found} == expected


def test_rows_without_id_repeated_rows_and_empty_table(spark):
    text = "a passage that is a little longer than fifty bytes, so it counts"
    rows = [(4, text, ""), (4, text, ""), (None, text, ""), (5, text + " too", "")]
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or 9, bytes(r["kept"]).decode()) for r in found) == [(4, text), (4, text), (5, " too"), (9, "")]
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_longer_than_a_segment(spark, monkeypatch):
    monkeypatch.setattr("districtflow.llm.repeated_passages.SEGMENT_BYTES", 64)
    draw = random.Random(9)
    texts = {i: "".join(draw.choices("abcdef", k=700)) for i in range(3)}
    texts[3] = texts[0][10:400] + texts[1][:300]
    expected = removed_by_hand({i: t.encode() for i, t in texts.items()})
    found = remove_repeated_passages(spark.createDataFrame([(i, t, "") for i, t in texts.items()], SCHEMA)).collect()
    assert {r["doc_id"]: r["n_removed"] for r in found} == {i: e[1] for i, e in expected.items()}


@pytest.mark.parametrize("n_slices", [1, 50])
def test_unique_text_is_ruled_out(spark, n_slices):
    draw = random.Random(10)
    rows = [(i, i, "".join(draw.choices("abcdefghij", k=2000)).encode()) for i in range(300)]
    shared = "".join(draw.choices("abcdefghij", k=200)).encode()
    rows += [(i, i, rows[i - 300][2][:900] if i < 303 else shared) for i in range(300, 310)]
    texts = spark.createDataFrame(rows, "id long, check int, bytes binary").repartition(3)
    assert {r["id"] for r in shared_anchors(texts, 50, n_slices).collect()} == {0, 1, 2, *range(300, 310)}
