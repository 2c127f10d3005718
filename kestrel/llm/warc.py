"""Web pages as WARC archives: a deterministic sharded writer and a reader.

Pages are sorted by id and cut into ranges of a fixed number of pages; each range is a run of gzip
archives that roll over at a size limit.  A payload that several pages share is stored once, with the smallest
id, and the others refer to it.  Tasks write under temporary names of their own and report what
they wrote; Spark keeps the reports of successful attempts only, and only those files get their
final names before the manifest appears.  A lost or repeated task thus leaves no half archive.
"""

from __future__ import annotations

import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import read_table
from kestrel.session import output_dir

ROLL_BYTES = 1 << 28
PAGES_PER_RANGE = 5000
SHARED_PAYLOAD_BYTES = 100
CAPTURED_AT = "1970-01-01T00:00:00Z"
_READ_BYTES = 1 << 20
_ROWS_OUT = 1000
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "file string, temporary string, records long, bytes long, sha256 string"
_RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def _header(value: str) -> str:
    """A header value on one line: control characters are percent-encoded."""
    return "".join(f"%{ord(c):02X}" if ord(c) < 32 or ord(c) == 127 else c for c in value)


def _record(page_id: int | None, url: str | None, payload: bytes, first: int | None, captured_at: str) -> bytes:
    """One WARC record; a revisit of page ``first`` if that is given."""
    digest = hashlib.sha256(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {captured_at}",
        *([] if url is None else [f"WARC-Target-URI: {_header(url)}"]),
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        *([] if first is None else [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {_REVISIT_PROFILE}"]),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _shared_payloads(pages: DataFrame) -> DataFrame:
    """``(page_id, digest, first)`` for every page whose payload a page of a smaller id has too."""
    sized = pages.filter(F.octet_length("html") >= SHARED_PAYLOAD_BYTES).select("page_id", F.sha2("html", 256).alias("digest"))
    firsts = sized.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return sized.join(firsts, "digest").filter("page_id > first").select("page_id", "digest", "first").distinct()


def _range_number(pages: DataFrame) -> Column:
    """The range that a row's ``page_id`` falls into; a range begins at every ``PAGES_PER_RANGE``-th page in id order."""
    size = PAGES_PER_RANGE
    places = pages.select("page_id").filter("page_id IS NOT NULL").orderBy("page_id").rdd.zipWithIndex()
    borders = np.unique(np.array(places.filter(lambda x: x[1] and x[1] % size == 0).map(lambda x: x[0][0]).collect(), np.int64))

    @F.arrow_udf("long")
    def number(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(borders, ids.fill_null(-(1 << 63)).to_numpy(zero_copy_only=False), side="right"), pa.int64())

    return number(F.col("page_id").cast("long"))


def write_archives(
    pages: DataFrame, path: str, roll_bytes: int = ROLL_BYTES, captured_at: str = CAPTURED_AT, level: int = 6,
) -> None:
    """Write ``pages(page_id, url, html)`` as gzip WARC files to the new folder ``path``, with a manifest.

    Equal payloads of at least 100 bytes are stored once, by the smallest page id; the others
    become revisit records.  A null html is an empty payload, a null url is left out, and pages
    without an id are stored in full.  Rows that repeat the smallest id are stored in full each.
    The same pages give the same files, however they are partitioned.  An empty table gives an empty manifest.
    """
    shared = _shared_payloads(pages).withColumns({"url": F.lit(None).cast("string"), "html": F.lit(None).cast("string")})
    own = pages.select("page_id", "url", "html").withColumns({"digest": F.lit(None).cast("string"), "first": F.lit(None).cast("long")})
    # References travel as rows just before their page, so that page texts are shuffled only once.
    rows = own.unionByName(shared).withColumn("range", _range_number(pages)).repartition("range").sortWithinPartitions(
        "range", "page_id", F.col("digest").isNull(), "html", "url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        part, number, done, firsts, current = None, 0, [], {}, None
        out = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["range"] != part:
                    if out is not None:
                        out.close()
                        done.append((f"pages-{part:06d}-{number:05d}.warc.gz", temporary, records, size, digest.hexdigest()))
                        out = None
                    part, number = row["range"], 0
                if row["page_id"] != current:
                    current, firsts = row["page_id"], {}
                if row["digest"] is not None:
                    firsts[row["digest"]] = row["first"]
                    continue
                payload = (row["html"] or "").encode()
                first = firsts.get(hashlib.sha256(payload).hexdigest()) if firsts else None
                if out is None:
                    temporary = f"unfinished-{uuid.uuid4().hex}"
                    out, digest, size, records = store.open_output_stream(f"{folder}/{temporary}", compression=None), hashlib.sha256(), 0, 0
                packer = zlib.compressobj(level, zlib.DEFLATED, 31)
                member = packer.compress(_record(row["page_id"], row["url"], payload, first, captured_at)) + packer.flush()
                out.write(member)
                digest.update(member)
                size, records = size + len(member), records + 1
                if size >= roll_bytes:
                    out.close()
                    done.append((f"pages-{part:06d}-{number:05d}.warc.gz", temporary, records, size, digest.hexdigest()))
                    out, number = None, number + 1
        if out is not None:
            out.close()
            done.append((f"pages-{part:06d}-{number:05d}.warc.gz", temporary, records, size, digest.hexdigest()))
        names = ["file", "temporary", "records", "bytes", "sha256"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in done], _manifest_schema())

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for batch in batches:
            for row in batch.to_pylist():
                if store.get_file_info(f"{folder}/{row['temporary']}").type != fs.FileType.NotFound:
                    store.move(f"{folder}/{row['temporary']}", f"{folder}/{row['file']}")
            yield batch

    rows.mapInArrow(write, _MANIFEST).write.parquet(f"{path}/written")
    written = pages.sparkSession.read.schema(_MANIFEST).parquet(f"{path}/written")
    written.mapInArrow(publish, _MANIFEST).write.parquet(f"{path}/manifest")


def _manifest_schema() -> pa.Schema:
    return pa.schema([("file", pa.string()), ("temporary", pa.string()), ("records", pa.int64()),
                      ("bytes", pa.int64()), ("sha256", pa.string())])


def _members(file: io.RawIOBase) -> Iterator[bytes]:
    """Decompressed gzip members of a file, one at a time."""
    unpacker, parts, data = zlib.decompressobj(31), [], file.read(_READ_BYTES)
    while data:
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data if unpacker.eof else b""
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []
        data = data or file.read(_READ_BYTES)
    if parts:
        raise ValueError("the archive ends within a record")


def _parse(record: bytes) -> dict:
    """Fields of one record; the payload of a response is held against its digest."""
    head, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    stored = fields["WARC-Type"] == "response"
    if stored and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    page, first = (fields.get(n, "").removeprefix("<urn:page:").rstrip(">") for n in ("WARC-Record-ID", "WARC-Refers-To"))
    return {
        "page_id": int(page) if page else None, "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": int(first) if first else None, "payload_digest": digest,
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload": payload if stored else None,
    }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives that :func:`write_archives` put into ``path``, one row each.

    ``payload_digest`` and ``payload_bytes`` are of the full payload, also for a revisit, whose
    ``payload`` is null and stored with page ``refers_to``.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for batch in batches:
            for name in batch["file"].to_pylist():
                with store.open_input_stream(f"{folder}/{name}", compression=None) as file:
                    rows = []
                    for record in _members(file):
                        rows.append(_parse(record))
                        if len(rows) >= _ROWS_OUT:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema)

    manifest = spark.read.schema(_MANIFEST).parquet(f"{path}/manifest").select("file")
    # Archives are large and their names small, so the number of tasks follows the archives, not the names' size.
    return manifest.repartition(max(1, manifest.count()), "file").mapInArrow(read, _RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages and returns what the archives hold: type, payload size and digest of each record."""
    folder = output_dir(spark, "page-archives")
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
