"""Web archives (WARC) with every record in a gzip member of its own, and an index of their places.

Some crawlers compress a whole archive as one gzip stream, which can only be read from its beginning.
``normalise`` inflates such a file once and writes each record anew so that readers can start at any.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.llm.common import file_store, make_folder, stored

IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "file string, offset long, length long, record_id string, record_type string"
READ = 1 << 20


def captures(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (``page_id, url, html``) with what its archive record says.

    Returns ``page_id, url, payload, record_type, refers_to``. ``payload`` is the html in UTF-8, null
    counting as empty. Of equal payloads the smallest ``page_id`` is a ``response`` and the others are
    ``revisit`` records that refer to it; rows that share that id, or have none, are responses.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    first = rows.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    again = F.col("page_id") > F.col("first")
    return rows.join(first, "sha1", "left").select(
        "page_id", "url", "payload", F.when(again, "revisit").otherwise("response").alias("record_type"), F.when(again, F.col("first")).alias("refers_to")
    )


def record(page_id: int | None, url: str | None, payload: bytes, record_type: str, refers_to: int | None, date: str) -> bytes:
    """The bytes of one record. A revisit leaves out the payload; its HTTP header still tells the full length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if record_type == "response" else b"")
    head = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    if record_type == "revisit":
        head |= {"WARC-Profile": IDENTICAL, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + body + b"\r\n\r\n"


def headers(block: bytes) -> tuple[dict[str, str], bytes]:
    """The named fields of a header block (names in lower case), and what follows it."""
    head, _, rest = block.partition(b"\r\n\r\n")
    fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}, rest


def records_of(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and bytes of every record of a gzip stream, in one pass, however its members are cut."""
    inflate, held = zlib.decompressobj(31), bytearray()

    def more() -> bool:
        nonlocal inflate
        data = inflate.unused_data or stream.read(READ)
        if not data:
            return False
        if inflate.eof:
            inflate = zlib.decompressobj(31)
        held.extend(inflate.decompress(data))
        return True

    while True:
        searched = 0
        while (end := held.find(b"\r\n\r\n", searched)) < 0:
            searched = max(0, len(held) - 3)
            if not more():
                if held.strip():
                    raise ValueError("the archive ends within a record")
                return
        fields, _ = headers(bytes(held[: end + 4]))
        size = end + 4 + int(fields["content-length"]) + 4
        while len(held) < size:
            if not more():
                raise ValueError("the archive ends within a record")
        yield fields, bytes(held[:size])
        del held[:size]


def write_streams(pages: DataFrame, folder: str, date: str) -> None:
    """Write the records of ``pages`` as archives of one gzip stream each, as a crawler leaves them."""
    make_folder(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (store, root), deflate = file_store(folder), zlib.compressobj(6, zlib.DEFLATED, 31)
        name = f"crawl-{TaskContext.get().partitionId():06d}.warc.gz"
        part = f"{root}/_{name}.{uuid.uuid4().hex}"
        with store.open_output_stream(part, compression=None) as out:
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    out.write(deflate.compress(record(*row, date)))
            out.write(deflate.flush())
        store.move(part, f"{root}/{name}")  # a repeated attempt replaces it whole
        yield pa.RecordBatch.from_pydict({"file": [name]})

    stored(captures(pages).mapInArrow(write, "file string"))


def normalise(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite all archives (``*.warc.gz``) of folder ``source`` into ``target``, with an index beside each.

    Returns one row per archive: ``file, records``. A gzip stream can only be inflated in order, so each
    archive is one task, which holds one record at a time. The index ``<file>.idx`` has a JSON line per
    record with its member's ``offset`` and ``length``.
    """
    make_folder(target)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                (read, old), (write, new) = file_store(source), file_store(target)
                part, lines, offset = f"{new}/_{name}.{uuid.uuid4().hex}", [], 0
                with read.open_input_stream(f"{old}/{name}", compression=None) as stream, write.open_output_stream(part, compression=None) as out:
                    for fields, data in records_of(stream):
                        deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
                        member = deflate.compress(data) + deflate.flush()
                        out.write(member)
                        lines.append({"file": name, "offset": offset, "length": len(member), "record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type")})
                        offset += len(member)
                with write.open_output_stream(f"{part}.idx", compression=None) as out:
                    out.write("".join(json.dumps(line) + "\n" for line in lines).encode())
                write.move(part, f"{new}/{name}")
                write.move(f"{part}.idx", f"{new}/{name}.idx")
                yield pa.RecordBatch.from_pydict({"file": [name], "records": [len(lines)]})

    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(source)
    files = listed.select(F.element_at(F.split("path", "/"), -1).alias("file"), "length")
    tasks = max(1, files.count())
    return stored(files.repartitionByRange(tasks, "file").select("file").mapInArrow(rewrite, "file string, records long"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, each inflated from its place in the index.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to, payload``. A response's length
    and digest are computed from its payload, a revisit's are those its headers give of the full payload.
    """

    def number(urn: str | None) -> int | None:
        digits = (urn or "").strip("<>").rpartition(":")[2]
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_store(folder)
        opened, archive = None, None
        for batch in batches:
            rows = []
            for line in batch.to_pylist():
                if line["file"] != opened:
                    opened, archive = line["file"], store.open_input_file(f"{root}/{line['file']}")
                archive.seek(line["offset"])
                fields, block = headers(zlib.decompress(archive.read(line["length"]), 31))
                http, payload = headers(block[:-4])
                kind = fields["warc-type"]
                whole = kind == "response"
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode() if whole else fields["warc-payload-digest"].removeprefix("sha1:")
                rows.append((number(fields["warc-record-id"]), len(payload) if whole else int(http["content-length"]), digest, kind, number(fields.get("warc-refers-to")), payload if whole else None))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    index = spark.read.schema(INDEX).option("pathGlobFilter", "*.idx").json(folder)
    return index.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")
