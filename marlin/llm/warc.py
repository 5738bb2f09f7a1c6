"""Writing web pages to WARC archives, and a splittable reader of such archives.

Archives are plain files of gzip members, one per record. They have no index,
so the reader cuts them into byte ranges. A task looks for the gzip magic in
its range, takes a place for the start of a record only if the bytes there
decode to a WARC header, and owns the records that start inside its range,
reading past its end where the last one needs it.

``write_archives`` stores equal payloads once: of the pages with the same
payload, the one with the largest id is stored as response, and the others as
revisit records that refer to it. Rows that share this largest id are all
responses, as are pages without an id. A null payload is an empty one.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
SCHEMA = (
    "record_id string, record_type string, target_uri string, payload_digest string, "
    "payload_bytes long, refers_to string, complete boolean, payload binary"
)
_PAGE = "urn:page:"


def _members(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    """One gzip member for each page, without its last byte.

    A member ends with the length of its content as four little-endian bytes, the last of which is 0
    below 16 MiB; after a longer one comes an empty member, so that every record ends with a 0.
    """
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            payload, digest = row["payload"] or b"", row["digest"]
            http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
            revisit = row["refers_to"] is not None
            block = http if revisit else http + payload
            fields = {
                "WARC-Type": "revisit" if revisit else "response",
                "WARC-Record-ID": f"<{_PAGE}{row['id'] or ''}>",
                "WARC-Date": date,
                "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", row["url"] or ""),
                "WARC-Payload-Digest": f"sha1:{digest}",
                "Content-Type": "application/http; msgtype=response",
                "Content-Length": str(len(block)),
            }
            if revisit:
                fields["WARC-Refers-To"] = f"<{_PAGE}{row['refers_to']}>"
                fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
            head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v) + "\r\n"
            record = head.encode() + block + b"\r\n\r\n"
            packer = zlib.compressobj(6, zlib.DEFLATED, 31)
            member = packer.compress(record) + packer.flush()
            if member[-1]:
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member += packer.flush()
            out.append(member[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["member"])


def write_archives(
    pages: DataFrame, path: str, page_id: str, url: str, payload: str, date: str = "2024-01-01T00:00:00Z", least: int = 1000
) -> None:
    """Write one record per row of ``pages`` to WARC files in the new folder ``path``.

    Payloads of ``least`` bytes or more are stored once. Spark's text writer puts the members into
    files, with the 0 that ends each of them as its line separator, so archives go to any file system
    that Spark writes to and a repeated task leaves no partial file.
    """
    body = F.coalesce(F.encode(pages[payload].cast("string"), "UTF-8"), F.lit(b""))
    rows = pages.select(pages[page_id].alias("id"), pages[url].alias("url"), body.alias("payload"), F.sha1(body).alias("digest"))
    large = rows.where(F.octet_length("payload") >= least)
    shared = large.groupBy("digest").agg(F.max("id").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n")
    small = F.octet_length("payload") < least
    rows = rows.join(shared, "digest", "left")
    refers_to = F.when(~small & (F.col("id") != F.col("keeper")), F.col("keeper")).alias("refers_to")
    members = rows.select(F.col("id").cast("string").alias("id"), "url", "payload", "digest", refers_to.cast("string").alias("refers_to"))
    members = members.mapInArrow(lambda batches: _members(batches, date), "member binary")
    members.select(F.col("member").cast("string")).write.option("lineSep", "\u0000").text(path)


class _Range:
    """Bytes of a file from ``start`` on, read in blocks; only what is still needed stays in memory."""

    def __init__(self, file, start: int, block: int = 1 << 20):
        self.file, self.at, self.block, self.data = file, start, block, b""
        file.seek(start)

    def more(self) -> bool:
        new = self.file.read(self.block)
        self.data += new
        return bool(new)

    def drop(self, n: int) -> None:
        self.data, self.at = self.data[n:], self.at + n


def _record(source: _Range, keep_payload: bool) -> tuple[dict, int] | None:
    """The record whose member starts at the range's first byte and the length of that member.

    None if no WARC header is there. The payload is hashed while it is unpacked. A record that ends
    early or has damaged bytes is returned with complete = False.
    """
    unpack, head, used, ended = zlib.decompressobj(31), b"", 0, False
    record, sha, length, kept, body, want = None, hashlib.sha1(), 0, [], b"", 0
    while not unpack.eof and not ended:
        if used >= len(source.data) and not source.more():
            break
        chunk = source.data[used : used + 65536]
        try:
            out = unpack.decompress(chunk)
        except zlib.error:
            if record is None:
                return None
            ended = True
            break
        used += len(chunk) - len(unpack.unused_data)
        if record is None:
            head += out
            if not head.startswith(b"WARC/"[: len(head)]):
                return None
            top, found, rest = head.partition(b"\r\n\r\n")
            if not found:
                continue
            fields = dict(re.findall(r"(?m)^([\w-]+):[ \t]*(.*?)\r?$", top.decode("utf-8", "replace")))
            record = {k.lower(): v for k, v in fields.items()}
            want, out, http = int(record.get("content-length") or 0), rest, "application/http" in record.get("content-type", "")
            part = None if http else b""
        out = out[:want]
        want -= len(out)
        if part is None:  # in the HTTP header
            body += out
            top, found, out = body.partition(b"\r\n\r\n")
            if not found:
                continue
            sizes = re.findall(rb"(?mi)^content-length:\s*(\d+)", top)
            record["declared"], part = int(sizes[0]) if sizes else None, b""
        sha.update(out)
        length += len(out)
        if keep_payload:
            kept.append(out)
        if used > source.block:  # a long record: what was unpacked isn't needed any more
            source.drop(used)
            record["dropped"], used = record.get("dropped", 0) + used, 0
    if record is None:
        return None
    revisit = record.get("warc-type") == "revisit"
    bare = lambda key: record[key].strip("<> ") if key in record else None
    digest = (bare("warc-payload-digest") or "").removeprefix("sha1:") if revisit else sha.hexdigest()
    row = {
        "record_id": bare("warc-record-id"),
        "record_type": record.get("warc-type"),
        "target_uri": record.get("warc-target-uri"),
        "payload_digest": digest,
        "payload_bytes": record.get("declared") if revisit else length,
        "refers_to": bare("warc-refers-to"),
        "complete": unpack.eof and want == 0,
        "payload": b"".join(kept) if keep_payload and not revisit else None,
    }
    return row, used


def scan_range(file, start: int, stop: int, keep_payload: bool = True) -> Iterator[dict]:
    """The records of an open archive that start at byte ``start`` or later and before ``stop``."""
    source = _Range(file, start)
    while source.at < stop:
        at = source.data.find(MAGIC)
        if at < 0 or source.at + at >= stop:
            source.drop(max(0, len(source.data) - 2) if at < 0 else at)
            if source.at >= stop or not source.more():
                return
            continue
        source.drop(at)
        found = _record(source, keep_payload)
        if found is None:
            source.drop(1)
            continue
        yield found[0]
        source.drop(found[1] if found[0]["complete"] else 1)


def read_archives(spark: SparkSession, path: str, payload: bool = True, range_bytes: int = 32 << 20) -> DataFrame:
    """One row per record of the WARC files in folder ``path``, however large the files are.

    Columns: record_id, record_type, target_uri, payload_digest (SHA-1 in hexadecimal), payload_bytes,
    refers_to, complete and, unless ``payload`` is False, payload. For a revisit record, digest and length
    are those of the payload it stands for. A cut-off record has complete = False. Tasks open files
    through Arrow, so ``path`` needs a file system that both Spark and Arrow know.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes).cast("long")))
    ranges = files.where("length > 0").select("path", starts.alias("start"))
    ranges = ranges.repartition(max(1, ranges.count()), "path", "start")

    def read(batches):
        for batch in batches:
            for where in batch.to_pylist():
                system, name = pyarrow.fs.FileSystem.from_uri(where["path"])
                with system.open_input_file(name) as file:
                    rows, size = [], 0
                    for row in scan_range(file, where["start"], where["start"] + range_bytes, payload):
                        rows.append(row)
                        size += len(row["payload"] or b"") + 500
                        if size > 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    text = ("record_id", "record_type", "target_uri", "payload_digest")
    schema = pa.schema(
        [*((c, pa.string()) for c in text), ("payload_bytes", pa.int64()), ("refers_to", pa.string()), ("complete", pa.bool_()), ("payload", pa.binary())]
    )
    records = ranges.mapInArrow(read, SCHEMA)
    return records if payload else records.drop("payload")


def page_number(record_id: Column) -> Column:
    """The page id inside a record id that ``write_archives`` made; null if it has none."""
    return F.regexp_extract(record_id, f"^{_PAGE}(-?[0-9]+)$", 1).try_cast("long")
