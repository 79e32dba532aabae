import hashlib
import random
from collections import Counter

import pytest

from districtflow.llm.warc import ROLL_BYTES, read_archives, remove_archives, write_archives

SCHEMA = "page_id long, url string, html string, payload string"
ROWS = [(1, "u", "x" * 2000, ""), (2, None, "x" * 2000, ""), (2, None, "x" * 2000, ""), (3, "v", None, ""), (None, "n", "x" * 2000, ""),
        (4, "é\r\nü", "é" * 700, ""), (5, "w", "é" * 700, ""), (1, "u", "y" * 1500, ""), (6, "s", "WARC/1.1\r\n\r\n", ""), (7, "t", "WARC/1.1\r\n\r\n", "")]


def test_round_trip(spark, tmp_path):
    folder = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(ROWS, SCHEMA), folder, shard_bytes=3000, roll_bytes=700)
    records = read_archives(spark, folder).collect()
    expected = []
    for page_id, _, html, _ in ROWS:
        payload = (html or "").encode()
        refers_to = {"x" * 2000: 2, "é" * 700: 5}.get(html)
        refers_to = None if page_id is None or page_id == refers_to else refers_to
        expected.append((page_id or 0, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if refers_to else "response", refers_to,
                         None if refers_to else payload))
    found = [(r["page_id"] or 0, r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"], r["payload"]) for r in records]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_files_do_not_depend_on_the_order_of_rows(spark, tmp_path):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    runs = [{r["name"]: r["sha1"] for r in write_archives(df, str(tmp_path / name), shard_bytes=3000, roll_bytes=700).collect()}
            for name, df in (("a", docs), ("b", docs.repartition(5)))]
    assert runs[0] == runs[1] and len(runs[0]) > 3
    for name, digest in runs[0].items():
        assert hashlib.sha1((tmp_path / "a" / name).read_bytes()).hexdigest() == digest
    assert not (tmp_path / "a" / "_temporary").exists()


def records_by_shard(manifest):
    found = Counter()
    for row in manifest.collect():
        found[row["name"].split("-")[1]] += row["n_records"]
    return sorted(found.values())


def test_outlying_repeated_and_missing_ids_are_spread(spark, tmp_path):
    def shards(name, ids):
        rows = [(page_id, "u", f"{i:04d}" + "x" * 996, "") for i, page_id in enumerate(ids)]
        return records_by_shard(write_archives(spark.createDataFrame(rows, SCHEMA), str(tmp_path / name), shard_bytes=20_000))

    assert shards("usual", range(200)) == [20] * 10
    assert shards("outlying", [*range(200), -2 ** 62, 2 ** 62]) == [5, 17, *[20] * 9]
    for name, page_id in (("missing", None), ("repeated", 7)):
        found = shards(name, [*range(100, 200), *[page_id] * 200])
        assert sum(found) == 300 and len(found) >= 14 and max(found) <= 40


def test_usual_settings_fill_several_files(spark, tmp_path):
    draw = random.Random(3)
    pages = spark.createDataFrame([(i, "u", draw.randbytes(1 << 19).hex(), "") for i in range(24)], SCHEMA)
    manifest = write_archives(pages, str(tmp_path / "rolled")).orderBy("name").collect()
    assert [r["name"] for r in manifest] == ["pages-00000-00000.warc.gz", "pages-00000-00001.warc.gz"]
    assert all(r["n_bytes"] <= ROLL_BYTES for r in manifest)


def test_folders_of_others_are_safe(spark, tmp_path):
    with pytest.raises(ValueError):
        remove_archives(str(tmp_path))
    with pytest.raises(FileExistsError):
        write_archives(spark.createDataFrame(ROWS, SCHEMA), str(tmp_path))
    folder = str(tmp_path / "new")
    assert write_archives(spark.createDataFrame([], SCHEMA), folder).count() == 0 and read_archives(spark, folder).count() == 0
    remove_archives(folder)
    assert not (tmp_path / "new").exists()
