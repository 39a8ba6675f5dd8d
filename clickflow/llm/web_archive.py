"""Web archives packed in ZIP files: writing pages and reading them back by range.

Each ZIP holds two stored (uncompressed) members: ``archive/data.warc.gz``, in
which every WARC record is a gzip member of its own, and ``indexes/index.jsonl``,
one line per record with its offset and length. A reader needs only the ZIP's
central directory and the index to fetch any stretch of records.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import uuid
import zipfile
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.common import stored, table
from clickflow.session import new_run_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LOCAL_HEADER_BYTES = 30


def _open_store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def warc_record(page_id, url, record_type, refers_to, digest, size, payload, captured) -> bytes:
    """One WARC 1.1 record holding an HTTP response; a revisit has its headers only."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block += payload or b""
    name = "" if page_id is None else page_id
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    headers = [
        "WARC/1.1", f"WARC-Type: {record_type}", f"WARC-Record-ID: <urn:page:{name}>", f"WARC-Date: {captured}",
        f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}",
    ]
    if record_type == "revisit":
        headers += [f"WARC-Profile: {IDENTICAL}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_warc(stream) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """(record headers, HTTP headers, payload) of each record of a decompressed stream."""
    while first := stream.readline():
        if not first.strip():
            continue
        headers = _read_headers(stream)
        block = io.BytesIO(stream.read(int(headers["content-length"])))
        block.readline()
        yield headers, _read_headers(block), block.read()


def _read_headers(stream) -> dict[str, str]:
    headers = {}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8").partition(":")
        headers[name.lower()] = value.strip()
    return headers


def plan_records(pages: DataFrame, min_revisit_bytes: int = 100) -> DataFrame:
    """``pages`` as records: which are responses and which revisit an equal, earlier payload.

    Of equal payloads of at least ``min_revisit_bytes``, the smallest ``page_id``
    is the response. Null html is an empty payload. Rows that repeat the
    response's ``page_id`` are responses too, and so are payloads that only
    pages without ``page_id`` hold.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    records = records.withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload"))
    first = records.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first"))
    revisits = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    return records.join(first, "digest", "left").select(
        "page_id", "url", "digest", "size",
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        F.when(revisits, F.col("first")).alias("refers_to"),
        F.when(~revisits, F.col("payload")).alias("payload"),
    )


def write_archives(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes one archive per partition of ``pages`` below ``path`` and lists them (archive, n_records).

    A retried task writes a new file; only files in the returned list count.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        store, folder = _open_store(path)
        store.create_dir(folder, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.zip"
        index, offset = [], 0
        with store.open_output_stream(f"{folder}/{name}") as out, zipfile.ZipFile(out, "w") as archive:
            with archive.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True) as member:
                for batch in batches:
                    for r in batch.to_pylist():
                        record = gzip.compress(warc_record(**r, captured=captured), 4, mtime=0)
                        member.write(record)
                        index.append({"page_id": r["page_id"], "offset": offset, "length": len(record)})
                        offset += len(record)
            with archive.open(zipfile.ZipInfo(INDEX), "w", force_zip64=True) as member:
                member.writelines(json.dumps(entry).encode() + b"\n" for entry in index)
        yield pa.RecordBatch.from_pydict({"archive": [f"{path}/{name}"], "n_records": [len(index)]})

    return stored(plan_records(pages).mapInArrow(write, "archive string, n_records long"), "archive-list")


def member_start(file, info: zipfile.ZipInfo) -> int:
    """Offset of a stored member's bytes: they follow its local header, name and extra field."""
    if info.compress_type != zipfile.ZIP_STORED:
        raise ValueError(f"{info.filename} is compressed; only stored members can be read by range")
    header = file.read_at(LOCAL_HEADER_BYTES, info.header_offset)
    return info.header_offset + LOCAL_HEADER_BYTES + sum(int.from_bytes(header[i : i + 2], "little") for i in (26, 28))


def locate_records(archives: DataFrame, stretch_bytes: int = 8 << 20) -> DataFrame:
    """Stretches of whole records (archive, offset, length) of about ``stretch_bytes``, from ZIP directories and indexes.

    An archive without an index is one stretch.
    """

    def locate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for archive in (a for frame in frames for a in frame["archive"]):
            store, path = _open_store(archive)
            rows = []
            with store.open_input_file(path) as file, zipfile.ZipFile(file) as directory:
                members = {info.filename: info for info in directory.infolist()}
                start = member_start(file, members[RECORDS])
                if INDEX in members:
                    with directory.open(INDEX) as lines:
                        for entry in map(json.loads, lines):
                            if not rows or rows[-1][2] >= stretch_bytes:
                                rows.append([archive, start + entry["offset"], 0])
                            rows[-1][2] += entry["length"]
                else:
                    rows.append([archive, start, members[RECORDS].file_size])
            yield pd.DataFrame(rows, columns=["archive", "offset", "length"])

    return archives.select("archive").mapInPandas(locate, "archive string, offset long, length long")


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of the listed ``archives``, range-read stretch by stretch.

    A response's size and digest come from its payload as read, a revisit's from
    its headers, which describe the payload it refers to.
    """
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"

    def page(urn: str | None) -> int | None:
        name = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(name) if name else None

    def rows(archive: str, offset: int, length: int) -> Iterator[tuple]:
        store, path = _open_store(archive)
        with store.open_input_file(path) as file:
            stretch = io.BytesIO(file.read_at(length, offset))
        with gzip.open(stretch) as stream:
            for head, http, payload in read_warc(stream):
                full = head["warc-type"] == "response"
                size = len(payload) if full else int(http["content-length"])
                digest = hashlib.sha256(payload).hexdigest() if full else head["warc-payload-digest"].split(":")[1]
                found = (page(head["warc-record-id"]), head["warc-target-uri"], head["warc-type"],
                         page(head.get("warc-refers-to")), size, digest)
                yield (*found, payload if full else None) if with_payload else found

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stretch in batch.to_pylist():
                columns = zip(*rows(**stretch), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names
                )

    long, text = pa.int64(), pa.string()
    names = [c.split()[0] for c in schema.split(", ")] + ["payload"] * with_payload
    types = [long, text, text, long, long, text] + [pa.binary()] * with_payload
    stretches = stored(locate_records(archives), "archive-stretches")
    spread = stretches.repartition(F.col("archive"), F.col("offset"))
    return spread.mapInArrow(read, schema + ", payload binary" * with_payload)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages, then lists every record as read back from the archives."""
    archives = write_archives(table(spark, data_dir, "pages"), new_run_dir(spark, "web-archives"))
    return read_archives(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
