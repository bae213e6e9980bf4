"""WARC archives as a Spark data source, for reading and writing.

After ``register(spark)``, ``spark.read.format("warc").load(folder)`` gives one row per record. Every record is a gzip member of its
own that carries its compressed length, so a reader can inflate the headers alone and jump to the next
record. Filters on columns that come from headers are applied there; payloads of other records are never
decoded, and with option ``payload`` set to ``false`` none is.

Options: ``path`` (a folder with a manifest from the writer, or any folder or file of ``.warc`` and
``.warc.gz``), ``payload`` (``true``, ``false``, or ``check``: verify it against its digest and drop it).
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition,
                                    StringStartsWith, WriterCommitMessage)

from surveyspark.session import Workspace

SCHEMA = ("record_id string, record_type string, target_uri string, payload_bytes long, payload_digest string, "
          "refers_to string, payload binary")
MANIFEST = "manifest.json"
_HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
            "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
_HEAD = 16_384  # compressed bytes that are read to find a record's headers


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _member(data: bytes) -> bytes:
    """A gzip member whose extra field ``sl`` holds its compressed and its plain length."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    size = 10 + 2 + 12 + len(body) + 8
    extra = struct.pack("<H2sHQ", 12, b"sl", 8, size)
    return b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + extra + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


class _Stream:
    """Plain bytes of one record, inflated or read only as far as they are asked for."""

    def __init__(self, file, start: int):
        self.file, self.start = file, start
        file.seek(start)
        self.raw = file.read(_HEAD)
        self.read_to = start + len(self.raw)
        self.packed = self.raw[:2] == b"\x1f\x8b"
        self.inflater = zlib.decompressobj(31) if self.packed else None
        # grows in place, so that a large payload is copied once and not with every piece
        self.plain = bytearray(self.inflater.decompress(self.raw, 4096) if self.packed else self.raw)
        self.length = None
        if self.packed and self.raw[3:4] == b"\x04" and self.raw[12:14] == b"sl":
            self.length = struct.unpack("<Q", self.raw[16:24])[0]

    def more(self) -> bool:
        """Add further bytes; False at the end of the record's member or of the file."""
        if self.packed and self.inflater.eof:
            return False
        data = self.inflater.unconsumed_tail if self.packed else b""
        if not data:
            self.file.seek(self.read_to)
            data = self.file.read(1 << 20)
            self.read_to += len(data)
        if not data:
            return False
        self.plain += self.inflater.decompress(data, 1 << 20) if self.packed else data
        return True

    def until(self, mark: bytes, start: int) -> int:
        at = self.plain.find(mark, start)
        while at < 0:
            start = max(start, len(self.plain) - len(mark) + 1)
            if not self.more():
                break
            at = self.plain.find(mark, start)
        return at

    def take(self, start: int, end: int) -> bytes:
        while len(self.plain) < end and self.more():
            pass
        return bytes(memoryview(self.plain)[start:end])

    def next(self, end: int) -> int:
        """Where the next record starts, given where this one's plain bytes end."""
        if not self.packed:
            return self.start + end
        if self.length:
            return self.start + self.length
        while not self.inflater.eof:  # another writer's member: its end is only known once inflated
            self.plain = bytearray()
            if not self.more():
                break
        return self.read_to - len(self.inflater.unused_data)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {k.strip().lower(): v.strip() for k, v in pairs}


def _bare(value: str | None) -> str | None:
    return value.strip("<>") if value else None


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path, self.payload = options["path"], options.get("payload", "true").lower()
        self.wanted: list[tuple[str, str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over the filters that headers can answer; Spark applies the others."""
        for x in filters:
            name = x.attribute[0] if hasattr(x, "attribute") else None
            if name in _HEADERS and isinstance(x, (EqualTo, In)):
                self.wanted.append(("in", name, tuple(x.value) if isinstance(x, In) else (x.value,)))
            elif name in _HEADERS and isinstance(x, StringStartsWith):
                self.wanted.append(("starts", name, (x.value,)))
            else:
                yield x

    def partitions(self) -> list[InputPartition]:
        """One partition per archive file; the writer bounds their size."""
        store, root = _open(self.path)
        if store.get_file_info(root).type == fs.FileType.File:
            names = [root]
        else:
            found = sorted(x.path for x in store.get_file_info(fs.FileSelector(root, recursive=True)))
            names = [x for x in found if x.endswith((".warc", ".warc.gz"))]
            manifests = [x for x in found if x.rsplit("/", 1)[-1].startswith(MANIFEST)]
            if manifests:
                names = []
                for manifest in manifests:
                    with store.open_input_stream(manifest) as f:
                        names += [f"{root}/{x}" for x in json.loads(f.read())]
        return [InputPartition(x) for x in names] or [InputPartition(None)]

    def _kept(self, row: dict) -> bool:
        return all(row[name] is not None and (row[name] in values if kind == "in" else row[name].startswith(values))
                   for kind, name, values in self.wanted)

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        if partition.value is None:
            return
        store, _ = _open(self.path)
        with store.open_input_file(partition.value) as file:
            size, at = file.size(), 0
            while at < size:
                record = _Stream(file, at)
                head = record.until(b"\r\n\r\n", 0)
                if head < 0:
                    break
                fields = _fields(record.plain[:head])
                block, length = head + 4, int(fields.get("content-length", 0))
                row = {k: _bare(fields.get(h.lower())) for k, h in _HEADERS.items()}
                if self._kept(row):
                    yield self._row(row, fields, record, block, length)
                at = record.next(block + length + 4)

    def _row(self, row: dict, fields: dict, record: _Stream, start: int, length: int) -> tuple:
        end, size = start + length, length
        if fields.get("content-type", "").startswith("application/http"):
            cut = record.until(b"\r\n\r\n", start)
            if 0 <= cut < end:
                size = int(_fields(record.plain[start:cut]).get("content-length", end - cut - 4))
                start = cut + 4
        payload = None
        if self.payload != "false" and row["record_type"] != "revisit":
            payload = record.take(start, end)
            if self.payload == "check":
                if len(payload) != size or row["payload_digest"] != _labelled(hashlib.sha1(payload).digest()):
                    raise ValueError(f"record {row['record_id']} does not match its length or digest")
                payload = None
        return (row["record_id"], row["record_type"], row["target_uri"], size, row["payload_digest"], row["refers_to"], payload)


def _labelled(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


class WarcWriter(DataSourceWriter):
    """Writes rows of ``SCHEMA``, with the payload's SHA-1 in hexadecimal digits as ``payload_digest``.

    Each task writes files under new names; only those of successful tasks get into the write's manifest. Archives
    of earlier writes to the same folder stay readable."""

    def __init__(self, options: dict[str, str]):
        self.path, self.limit = options["path"], int(options.get("maxFileBytes", 1 << 30))

    def write(self, rows: Iterator) -> WriterCommitMessage:
        store, root = _open(self.path)
        store.create_dir(root)
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        done, file = WriterCommitMessage(), None
        done.files = []
        for row in rows:
            if file is None or file.tell() >= self.limit:
                if file:
                    file.close()
                done.files.append(f"{uuid.uuid4().hex}.warc.gz")
                file = store.open_output_stream(f"{root}/{done.files[-1]}", compression=None)
            file.write(_member(self._record(row, date)))
        if file:
            file.close()
        return done

    @staticmethod
    def _record(row, date: str) -> bytes:
        payload = bytes(row["payload"] or b"")
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
        block = http.encode() + payload
        uri = "".join((row["target_uri"] or "").split())
        head = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <{row['record_id']}>", f"WARC-Date: {date}",
                f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: {_labelled(bytes.fromhex(row['payload_digest']))}",
                "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
        if row["refers_to"]:
            head += [f"WARC-Refers-To: <{row['refers_to']}>",
                     "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"

    def commit(self, messages: list) -> None:
        store, root = _open(self.path)
        store.create_dir(root)
        with store.open_output_stream(f"{root}/{MANIFEST}-{uuid.uuid4().hex}") as f:
            f.write(json.dumps(sorted(x for m in messages if m for x in m.files)).encode())

    def abort(self, messages: list) -> None:
        store, root = _open(self.path)
        for name in (x for m in messages if m for x in m.files):
            store.delete_file(f"{root}/{name}")


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the format known to a session and let Spark push filters down to Python sources."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def archive_pages(pages: DataFrame, path: str, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html",
                  least_bytes: int = 0) -> None:
    """Write every page as one record to a new folder of archives.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest id is written
    in full (``response``), the others as ``revisit`` records that refer to it. A null payload is empty.
    Rows that repeat the largest id are all written in full. Record ids are ``urn:page:ID``.
    """
    body = F.coalesce(F.encode(payload_col, "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(uri_col).cast("string").alias("target_uri"), body.alias("payload"))
    rows = rows.withColumn("payload_bytes", F.octet_length("payload").cast("long")).withColumn("sha1", F.sha1("payload"))
    urn = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    register(pages.sparkSession)
    with Workspace(pages.sparkSession) as ws:
        copied = ws.table(rows.where(F.col("payload_bytes") >= least_bytes).groupBy("sha1")
                          .agg(F.max("id").alias("latest"), F.count("*").alias("copies")).where("copies > 1"))
        revisit = F.col("latest").isNotNull() & ~F.col("latest").eqNullSafe(F.col("id"))
        (rows.join(copied, "sha1", "left")
         .select(urn("id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
                 "target_uri", "payload_bytes", F.col("sha1").alias("payload_digest"),
                 F.when(revisit, urn("latest")).alias("refers_to"), F.when(~revisit, F.col("payload")).alias("payload"))
         .write.format("warc").mode("append").save(path))
