"""Web archives (WARC): writing pages as records and reading archives back in sequence.

Every record is a gzip member of its own, so a damaged record does not spoil the next one
and any record can be reached by its offset.  Of pages with equal payloads only one is stored in
full; the others become revisit records that refer to it.  The reader decompresses each archive
piece by piece, cuts records by their Content-Length and verifies their digests.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Payloads of fewer bytes are stored again each time: a reference would not be shorter.
LEAST_SHARED_BYTES = 100
ARCHIVE_BYTES = 1_000_000_000
CHUNK = 1 << 18
LONGEST_HEADER = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
RECORD_SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def with_duplicates(pages: DataFrame) -> DataFrame:
    """Pages with payload, digest, the id of the page that holds the same payload, and their copy number.

    ``first_page`` is set where a payload of at least ``LEAST_SHARED_BYTES`` occurs more than
    once; ``copy`` numbers repeated rows of one page from 1.
    """
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload")).select(
        "*", F.sha2("payload", 256).alias("digest"), F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page_key"))
    keys = (rows.where(F.length("payload") >= LEAST_SHARED_BYTES)
            .groupBy("digest", "page_key").agg(F.first("page_id").alias("page_id"), F.count("*").alias("n")))
    shared = keys.groupBy("digest").agg(F.min("page_id").alias("first_page"), F.sum("n").alias("n")).where("n > 1").select("digest", "first_page", F.lit(True).alias("shared"))
    of_page = keys.join(shared, "digest").select("digest", "page_key", "first_page", "shared")
    same = Window.partitionBy("digest", "page_key").orderBy("url")
    return rows.join(of_page, ["digest", "page_key"], "left").withColumn("copy", F.row_number().over(same))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, shared: bool | None, first_page: int | None, copy: int, date: str) -> bytes:
    """One WARC record as a gzip member."""
    name = lambda page, n: f"<urn:page:{'' if page is None else page}:{n}:{digest[:16]}>"
    revisit = bool(shared) and not (page_id == first_page and copy == 1)
    block = HTTP_HEAD.format(len(payload)).encode() + (b"" if revisit else payload)
    head = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name(page_id, copy), "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "urn:unknown"),
        "WARC-Payload-Digest": f"sha256:{digest}", "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        **({"WARC-Refers-To": name(first_page, 1), "WARC-Profile": PROFILE} if revisit else {}),
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) into archives in ``folder``.

    ``folder`` is a path or URI that all executors reach.  Returns the finished archives
    (``path``, ``records``); a task that was repeated leaves an archive that is not among them.
    Null html is an empty payload; repeated rows are repeated records; no rows give no archives.
    """
    spark = pages.sparkSession

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, path, n, size = None, "", 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    path, n, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/{path}", compression=None)
                member = record(**row, date=date)
                out.write(member)
                n, size = n + 1, size + len(member)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{path}", "records": n}])
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{path}", "records": n}])

    rows = with_duplicates(pages).select("page_id", "url", "payload", "digest", "shared", "first_page", "copy")
    rows.mapInArrow(write, "path string, records long").write.parquet(f"{folder}/finished")
    return spark.read.schema("path string, records long").parquet(f"{folder}/finished")


def read_records(stream) -> Iterator[dict]:
    """The records of one archive in sequence; ``stream`` has ``read(n)``.

    Raises ValueError where a member is cut short, a length does not fit or a digest differs.
    """
    raw = stream.read(CHUNK)
    while raw:
        member, text = zlib.decompressobj(31), bytearray()

        def more() -> None:
            nonlocal raw
            if member.eof or not (raw := raw or stream.read(CHUNK)):
                raise ValueError("a record ends before its length")
            text.extend(member.decompress(raw, CHUNK))
            raw = member.unused_data if member.eof else member.unconsumed_tail

        while (end := text.find(b"\r\n\r\n")) < 0:
            if len(text) > LONGEST_HEADER:
                raise ValueError("a record's header has no end")
            more()
        version, *lines = text[:end].decode().split("\r\n")
        head = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        if not version.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {version[:20]!r}")
        del text[: end + 4]
        length = int(head["content-length"])
        while len(text) < length + 4:
            more()
        while not member.eof:  # only the member's own check sum may follow
            more()
        if bytes(text[length:]) != b"\r\n\r\n":
            raise ValueError("a record is longer than its length")
        block = bytes(text[:length])
        if head.get("warc-block-digest", "").removeprefix("sha256:") not in ("", hashlib.sha256(block).hexdigest()):
            raise ValueError(f"the block of {head['warc-record-id']} doesn't match its digest")
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = head.get("warc-payload-digest", "").removeprefix("sha256:")
        full = head["warc-type"] != "revisit"
        digest = hashlib.sha256(payload).hexdigest() if full else stated
        if full and stated not in ("", digest):
            raise ValueError(f"the payload of {head['warc-record-id']} doesn't match its digest")
        size = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
        yield {"record_id": head["warc-record-id"], "record_type": head["warc-type"], "target_uri": head.get("warc-target-uri"), "refers_to": head.get("warc-refers-to"),
               "payload_bytes": len(payload) if full else int(size[1]) if size else None, "payload_digest": digest, "payload": payload if full else None}
        raw = raw or stream.read(CHUNK)


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives whose ``path`` is given, a task for each archive.

    A revisit has no payload; its size and digest are those of the payload it stands for.
    """
    types = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
                       ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, own = fs.FileSystem.from_uri(path)
                with store.open_input_stream(own, compression=None) as stream:
                    rows, size = [], 0
                    for r in read_records(stream):
                        rows.append(r)
                        size += len(r["payload"] or b"")
                        if size > 16 * CHUNK or len(rows) >= 10_000:
                            yield pa.RecordBatch.from_pylist(rows, types)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, types)

    paths = archives.select("path")
    return paths.repartition(max(1, paths.count())).mapInArrow(read, RECORD_SCHEMA)


def page_of(record_id):
    """The page id in a record's name; null for a page without one."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d*):", 1).try_cast("long")
