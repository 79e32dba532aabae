import hashlib

from districtflow.llm.exact_copies import exact_copies

SCHEMA = "doc_id long, text string, keep_id string"


def test_groups_of_equal_texts(spark):
    long_text = "Aé" * 30_000
    rows = [(1, "Hello World", "x"), (2, "hello world", "x"), (3, "hÉllo", "x"), (4, "héllo", "x"), (5, None, "x"), (6, "", None),
            (7, long_text, "x"), (8, long_text.replace("A", "a"), "x"), (9, long_text + "b", "x"), (None, "hello world", "x")]
    found = {r["doc_id"]: r for r in exact_copies(spark.createDataFrame(rows, SCHEMA), block_bytes=1000).collect()}
    assert {i: (r["keep_id"], r["group_size"], r["kept"]) for i, r in found.items()} == {
        1: (2, 3, False), 2: (2, 3, True), None: (2, 3, False), 3: (3, 1, True), 4: (4, 1, True), 5: (6, 2, False), 6: (6, 2, True),
        7: (8, 2, False), 8: (8, 2, True), 9: (9, 1, True)}
    assert found[1]["text_sha256"] == hashlib.sha256(b"hello world").hexdigest()


def test_of_repeated_rows_one_is_kept(spark):
    rows = [(1, "same", "")] * 3 + [(0, "SAME", "")]
    found = exact_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 4 and sum(r["kept"] for r in found) == 1 and {r["group_size"] for r in found} == {4}


def test_block_order_matters(spark):
    a, b, c = "a" * 10, "b" * 10, "c" * 10
    texts = [a + b + c, a + c + b, b + a + c, a + b, a + b + c + a, a + b + c]
    found = exact_copies(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA), block_bytes=10).collect()
    assert {r["doc_id"]: r["keep_id"] for r in found} == {0: 5, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5}


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0
