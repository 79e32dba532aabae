"""Write pages as WARC archives, sharded the same way on every run, and read them back.

Records are dealt into shards of neighbouring ids. The boundaries come from counts of payload bytes by ranges of
ids, not from a sample, so a repeated run writes the same files byte for byte. Each
task sorts its shards by id and streams records into files, starting the next one when the compressed size
reaches a limit. Files get temporary names; the attempts that succeeded are listed, renamed, and only then
recorded in the manifest that readers go by. A task that is lost and run again leaves an unlisted file, which
is removed at the end.

Of equal payloads one is stored, the others become revisit records that point to it. The marks for revisits
are merged into the sorted stream of pages, so payloads are shuffled once.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from districtflow.llm.common import text_or_empty
from districtflow.session import materialize

#: Ids are counted in 2 ** RANGE_BITS ranges, heavy ranges again in 2 ** NARROWER_BITS each.
RANGE_BITS, NARROWER_BITS = 12, 5
MAX_SHARDS = 4096
SHARD_BYTES = 64 << 20
#: HTML shrinks to about a fifth, so a shard usually fills more than one file.
ROLL_BYTES = 8 << 20
LEAST_REVISIT_BYTES = 1000
DATE = "2000-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
MANIFEST = "manifest.parquet"
MANIFEST_COLUMNS = ["name", "temporary", "n_records", "n_bytes", "sha1"]
MANIFEST_TYPES = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
MANIFEST_SCHEMA = "name string, temporary string, n_records long, n_bytes long, sha1 string"
#: Folders that this process has written.
_WRITTEN: set[str] = set()


def id_ranges(rows: DataFrame, most_bytes: int) -> list[tuple[int, int]]:
    """Bytes of payload per range of ids, in order of the first id; only single ids can exceed ``most_bytes``.

    The ids are counted in ranges of equal width. Those that are too heavy are counted again in narrower ones, so
    outlying ids cost another count or two but don't push all others into one range.
    """
    low, high = rows.agg(F.min("page_id"), F.max("page_id")).first()
    found, left = [], rows.where("page_id IS NOT NULL")
    shift = 0 if low is None else max(0, (high - low).bit_length() - RANGE_BITS)
    while low is not None:
        cell = F.shiftright("page_id", shift)
        sizes = left.groupBy(cell.alias("cell")).agg(F.sum("size").alias("size")).collect()  # bounded: few ranges can be heavy
        heavy = [r["cell"] for r in sizes if r["size"] > most_bytes and shift]
        found += [(r["cell"] << shift, r["size"]) for r in sizes if r["size"] <= most_bytes or not shift]
        if not heavy:
            break
        left, shift = left.where(cell.isin(heavy)), max(0, shift - NARROWER_BITS)
    return sorted(found)


def shard_of(rows: DataFrame, shard_bytes: int = SHARD_BYTES) -> tuple[Column, int]:
    """Shard number by ``page_id`` and ``digest``, and the number of shards.

    A shard is a range of ids with about ``shard_bytes`` of payload, more if that made over ``MAX_SHARDS``. Rows
    without an id, and those of a single id that is heavier than a shard, are spread over several by their digest.
    """
    sizes = rows.select("page_id", F.octet_length("payload").alias("size"))
    total, without_id = sizes.agg(F.sum("size"), F.sum(F.when(F.col("page_id").isNull(), F.col("size")))).first()
    shard_bytes = max(shard_bytes, (total or 0) // MAX_SHARDS)
    # For each range of shards: its first id (null ids come first), first shard and number of shards.
    n_shards = 0 if without_id is None else without_id // shard_bytes + 1
    starts, firsts, counts = [], [0], [max(1, n_shards)]
    filled = shard_bytes
    for start, size in id_ranges(sizes, shard_bytes // 4):  # whole ranges then fill a shard well
        if filled + size > shard_bytes:
            starts.append(start)
            firsts.append(n_shards)
            counts.append(max(1, math.ceil(size / shard_bytes)))
            n_shards += counts[-1]
            filled = 0
        filled += size

    def longs(values):
        return F.array(*map(F.lit, values)).cast("array<long>")

    at = F.size(F.filter(longs(starts), lambda start: start <= F.col("page_id")))
    return (F.get(longs(firsts), at) + F.crc32("digest") % F.get(longs(counts), at)).cast("int"), max(1, n_shards)


def record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One gzip member with a response record, or a revisit record if ``refers_to`` is given."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = HTTP_HEAD + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id(page_id, digest), "WARC-Date": date,
        "WARC-Target-URI": None if url is None else " ".join(url.split()), "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": digest, "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "WARC-Refers-To": None if refers_to is None else record_id(refers_to, digest),
        "Page-ID": page_id, "Page-Refers-To": refers_to, "Page-Length": len(payload), "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode("utf-8", "replace") + block + b"\r\n\r\n") + packer.flush()


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an archive, one at a time."""
    with gzip.GzipFile(fileobj=stream) as archive:
        while line := archive.readline():
            if line == b"\r\n":
                continue
            fields = {}
            while (line := archive.readline()) not in (b"\r\n", b""):
                name, _, value = line.decode("utf-8").partition(":")
                fields[name] = value.strip()
            yield fields, archive.read(int(fields["Content-Length"]))


class _Roll:
    """Appends records to files of bounded size under temporary names."""

    def __init__(self, folder: str, roll_bytes: int):
        self.files, self.folder = fs.FileSystem.from_uri(folder)
        self.roll_bytes, self.attempt = roll_bytes, uuid.uuid4().hex
        self.shard = self.stream = None
        self.number = 0

    def add(self, shard: int, record: bytes) -> Iterator[tuple]:
        if shard != self.shard or self.size + len(record) > self.roll_bytes:
            yield from self.close()
            self.number = self.number + 1 if shard == self.shard else 0
            self.shard, self.size, self.records, self.digest = shard, 0, 0, hashlib.sha1()
            self.name = f"pages-{shard:05d}-{self.number:05d}.warc.gz"
            self.temporary = f"_temporary/{self.attempt}-{self.name}"
            self.stream = self.files.open_output_stream(f"{self.folder}/{self.temporary}", compression=None)
        self.stream.write(record)
        self.digest.update(record)
        self.size += len(record)
        self.records += 1

    def close(self) -> Iterator[tuple]:
        if self.stream:
            self.stream.close()
            self.stream = None
            yield self.name, self.temporary, self.records, self.size, self.digest.hexdigest()


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, roll_bytes: int = ROLL_BYTES) -> DataFrame:
    """Write ``page_id``, ``url``, ``html`` as archives into a new ``folder`` and return its manifest.

    ``folder`` must be a path that every executor can write. Null html is an empty payload, a null url leaves
    the field out. Of equal payloads of ``LEAST_REVISIT_BYTES`` or more, the one with the largest id is the
    response; rows that repeat that id are responses too, and rows without an id always are.
    """
    files, path = fs.FileSystem.from_uri(folder)
    if files.get_file_info(path).type != fs.FileType.NotFound:
        raise FileExistsError(folder)
    files.create_dir(f"{path}/_temporary", recursive=True)
    _WRITTEN.add(folder)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        text_or_empty("html").cast("binary").alias("payload")).withColumn("digest", F.sha2("payload", 256))
    shard, n_shards = shard_of(rows, shard_bytes)
    large = rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).select("page_id", "digest")
    stored = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to")
    marks = (large.join(stored, "digest").where("page_id < refers_to").distinct()
             .select(shard.alias("shard"), "page_id", F.lit(0).alias("step"), "refers_to", "digest",
                     F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload")))
    stream = marks.unionByName(rows.select(shard.alias("shard"), "page_id", F.lit(1).alias("step"), F.lit(None).cast("long").alias("refers_to"),
                                           "digest", "url", "payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roll, marked, current = _Roll(folder, roll_bytes), {}, None
        done = []
        for batch in batches:
            for row in zip(*(batch[c] for c in ("shard", "page_id", "refers_to", "digest", "url", "payload"))):
                shard_no, page_id, refers_to, digest, url, payload = (v.as_py() for v in row)
                if page_id != current:
                    marked, current = {}, page_id
                if payload is None:
                    marked[digest] = refers_to
                else:
                    done += roll.add(shard_no, warc_record(page_id, url, payload, marked.get(digest)))
        done += roll.close()
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done) if done else [[]] * 5, MANIFEST_TYPES)], names=MANIFEST_COLUMNS)

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        there, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                if there.get_file_info(f"{root}/{row['temporary']}").type != fs.FileType.NotFound:
                    there.move(f"{root}/{row['temporary']}", f"{root}/{row['name']}")
            yield batch

    written = materialize(stream.repartitionByRange(n_shards, "shard").sortWithinPartitions("shard", "page_id", "step", "digest", "url")
                          .mapInArrow(write, MANIFEST_SCHEMA))
    written.mapInArrow(commit, MANIFEST_SCHEMA).drop("temporary").write.parquet(f"{folder}/{MANIFEST}")
    files.delete_dir(f"{path}/_temporary")
    return pages.sparkSession.read.parquet(f"{folder}/{MANIFEST}")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the archives in the manifest, payloads of responses checked against their digest.

    Returns ``page_id``, ``url``, ``payload`` (null for revisits), ``payload_bytes``, ``payload_digest`` (SHA-1
    in hex), ``record_type`` and ``refers_to``.
    """
    names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def whole(value):
        return None if value is None else int(value)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        for name in (n.as_py() for batch in batches for n in batch["name"]):
            rows, size = [], 0
            with files.open_input_stream(f"{root}/{name}", compression=None) as stream:
                for fields, block in read_records(stream):
                    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    payload = block.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None
                    if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"{name}: payload of {fields['WARC-Record-ID']} doesn't match its digest")
                    rows.append((whole(fields.get("Page-ID")), fields.get("WARC-Target-URI"), payload, int(fields["Page-Length"]), digest,
                                 fields["WARC-Type"], whole(fields.get("Page-Refers-To"))))
                    size += len(block)
                    if size > 8 << 20:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                        rows, size = [], 0
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    manifest = spark.read.parquet(f"{folder}/{MANIFEST}").select("name")
    # A given number of partitions keeps Spark from merging them: the names are short, but the files are not.
    return manifest.repartition(max(1, min(manifest.count(), MAX_SHARDS)), "name").mapInArrow(
        read, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long")


def remove_archives(folder: str) -> None:
    """Remove the folder of a ``write_archives`` call of this run."""
    if folder not in _WRITTEN:
        raise ValueError(f"{folder} was not written by this run")
    files, path = fs.FileSystem.from_uri(folder)
    files.delete_dir(path)
    _WRITTEN.discard(folder)
