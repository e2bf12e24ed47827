"""Web archives of Zstandard frames: one record per frame, after a frame that holds the dictionary.

An archive begins with a skippable frame whose content is the dictionary, itself compressed or not.
Each record is one frame compressed with that dictionary, so it can be decoded on its own.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.llm.shared_files import one_task_each, read_file, task_file_name, write_file
from clickcast.llm.workspace import Workspace
from clickcast.sources.tables import read_table

FRAME = b"\x28\xb5\x2f\xfd"
DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
ARCHIVE_BYTES = 32 << 20  # an archive is closed once it holds this much
DICTIONARY_BYTES = 64 << 10
DICTIONARY_PAGES = 400  # pages that the dictionary is made from
SHORTEST_REVISIT = 100  # bytes; shorter payloads are stored again, as a reference saves nothing
PAGE_URN = "urn:page:"

_REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
RECORD_SCHEMA = ("page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
                 "refers_to bigint, url string, payload string, error string")


def build_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary trained on sample payloads; their beginnings where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(s[:4096] for s in samples)[:DICTIONARY_BYTES]


def _header_value(text: str) -> str:
    """A value that stays on its header line: control characters are percent-encoded."""
    return "".join(f"%{ord(c):02X}" if c < " " or c == "\x7f" else c for c in text)


def record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str,
           refers_to: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that names the page which holds it."""
    lines = [("WARC-Type", "response" if refers_to is None else "revisit"),
             ("WARC-Record-ID", f"<{PAGE_URN}{'' if page_id is None else page_id}>"), ("WARC-Date", date),
             ("WARC-Payload-Digest", f"sha256:{digest}"), ("X-Payload-Length", str(size))]
    if url is not None:
        lines.append(("WARC-Target-URI", _header_value(url)))
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block = f"{head}Content-Length: {size}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    else:
        lines += [("WARC-Refers-To", f"<{PAGE_URN}{refers_to}>"),
                  ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    lines += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines) + "\r\n").encode() + block + b"\r\n\r\n"


def dictionary_frame(dictionary: bytes) -> bytes:
    packed = zstandard.ZstdCompressor().compress(dictionary)
    return DICTIONARY_FRAME + struct.pack("<I", len(packed)) + packed


def frame_end(data: bytes, at: int) -> int:
    """Where the Zstandard frame that begins at ``at`` ends, from its header and block sizes."""
    flags = data[at + 4]
    single = flags >> 5 & 1
    at += 5 + (not single) + (0, 1, 2, 4)[flags & 3] + ((1 if single else 0), 2, 4, 8)[flags >> 6]
    while True:
        block = int.from_bytes(data[at: at + 3], "little")
        at += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)
        if at > len(data):
            raise ValueError("the frame is cut off")
        if block & 1:
            return at + 4 * (flags >> 2 & 1)


def _page(value: str | None) -> int | None:
    number = (value or "").strip("<>").removeprefix(PAGE_URN)
    return int(number) if number.lstrip("-").isdigit() else None


def parse_record(data: bytes) -> dict:
    """The columns of :data:`RECORD_SCHEMA` of one record; ``error`` says what is wrong with it."""
    out = dict.fromkeys(("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload", "error"))
    head, gap, rest = data.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, colon, v in (x.partition(":") for x in lines) if colon}
    out |= {"page_id": _page(fields.get("warc-record-id")), "record_type": fields.get("warc-type"),
            "refers_to": _page(fields.get("warc-refers-to")), "url": fields.get("warc-target-uri")}
    missing = [k for k in _REQUIRED if k not in fields]
    if not first.startswith("WARC/1.") or not gap:
        return out | {"error": "not a record"}
    if missing or not fields["content-length"].isdigit():
        return out | {"error": f"missing or bad header: {', '.join(missing) or 'content-length'}"}
    if len(rest) != int(fields["content-length"]) + 4 or not rest.endswith(b"\r\n\r\n"):
        return out | {"error": "the length differs from Content-Length"}
    digest, payload = fields.get("warc-payload-digest", "").removeprefix("sha256:"), rest[:-4].partition(b"\r\n\r\n")[2]
    if out["record_type"] == "revisit":
        size = fields.get("x-payload-length", "")
        return out | {"payload_digest": digest, "payload_bytes": int(size) if size.isdigit() else None}
    own = hashlib.sha256(payload).hexdigest()
    return out | {"payload": payload.decode("utf-8", "replace"), "payload_bytes": len(payload), "payload_digest": own,
                  "error": "the payload differs from its digest" if digest and digest != own else None}


def read_records(data: bytes) -> Iterator[dict]:
    """All records of one archive. After a damaged frame, reading goes on at the next one."""
    at, tool = 0, zstandard.ZstdDecompressor()
    if data[:4] == DICTIONARY_FRAME:
        at = 8 + struct.unpack_from("<I", data, 4)[0]
        held = data[8:at]
        held = tool.decompressobj().decompress(held) if held[:4] == FRAME else held
        tool = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held)) if held else tool
    while at < len(data):
        try:
            if data[at: at + 4] != FRAME:
                raise ValueError("no frame begins here")
            end = frame_end(data, at)
            yield parse_record(tool.decompressobj().decompress(data[at:end]))
        except (ValueError, IndexError, zstandard.ZstdError) as problem:
            yield parse_record(b"") | {"error": f"damaged frame at byte {at}: {problem}"}
            end = data.find(FRAME, at + 4)
            end = len(data) if end < 0 else end
        at = end


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, html`` rows as archives; returns ``name, records`` for each archive.

    A null ``html`` is an empty payload. Of pages with equal payloads of at least a hundred bytes, the
    one with the smallest id holds it and the others refer to that one (rows that repeat the smallest
    id hold it too). Run the result once, and read the archives that it lists.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    # Drawn by a hash, about four times as many pages as needed compete, however many there are.
    chance = F.pmod(F.xxhash64("page_id", "url"), F.lit(1 << 40))
    few = pages.where(chance <= 4 * DICTIONARY_PAGES * (1 << 40) // max(1, pages.count()))
    picked = few.select(F.substring("html", 1, 20_000).alias("html"), chance.alias("c")).orderBy("c", "html").limit(DICTIONARY_PAGES)
    dictionary = spark.sparkContext.broadcast(build_dictionary([r["html"].encode() for r in picked.collect()]))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    pages = pages.withColumns({"size": F.octet_length("html").cast("bigint"), "digest": F.sha2("html", 256)})
    long = F.col("size") >= SHORTEST_REVISIT
    holders = pages.where(long).groupBy("digest").agg(F.min("page_id").alias("holder"), F.count("*").alias("n"))
    holders = holders.where("n > 1").select(F.col("digest").alias("key"), "holder")
    # Short payloads get a key of their own: many equal ones would otherwise meet in one task.
    key = F.when(long, F.col("digest")).otherwise(F.concat(F.lit("short "), F.xxhash64("page_id", "url").cast("string")))
    placed = pages.withColumn("key", key).join(holders, "key", "left").select(
        "page_id", "url", "size", "digest", F.when(F.col("holder") != F.coalesce("page_id", F.col("holder") + 1), F.col("holder")).alias("refers_to"), "html")
    placed = placed.withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw = dictionary.value
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(raw)) if raw else zstandard.ZstdCompressor()
        begin = dictionary_frame(raw) if raw else b""
        parts, size, done = [begin], 0, 0

        def close() -> pa.RecordBatch:
            name = task_file_name(done, ".warc.zst")
            write_file(folder, name, b"".join(parts))
            return pa.record_batch({"name": pa.array([name]), "records": pa.array([len(parts) - 1], pa.int64())})

        for batch in batches:
            for p, url, n, digest, refers, html in zip(*(c.to_pylist() for c in batch.columns)):
                parts.append(packer.compress(record(p, url, None if html is None else html.encode(), n, digest, refers, date)))
                size += len(parts[-1])
                if size >= ARCHIVE_BYTES:
                    yield close()
                    parts, size, done = [begin], 0, done + 1
        if len(parts) > 1:
            yield close()

    return placed.mapInArrow(write, "name string, records bigint")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of the archives that ``archives.name`` lists, as :data:`RECORD_SCHEMA` rows."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                            ("payload", pa.string()), ("error", pa.string())])
        for batch in batches:
            for name in batch.column("name").to_pylist():
                rows = []
                for row in read_records(read_file(folder, name)):
                    rows.append(row)
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return one_task_each(archives.select("name"), "name").mapInArrow(read, RECORD_SCHEMA)


def page_archives(spark: SparkSession, table_dir: str) -> DataFrame:
    """Archive all web pages, repeated payloads once, and list what the archives hold."""
    work = Workspace(spark, "page-archives")
    folder = work.path("archives")
    written = work.save(write_archives(read_table(spark, table_dir, "pages"), folder), "written")
    return read_archives(written, folder).drop("payload")
