"""WARC files in Zstandard: one frame per record, compressed with a dictionary kept in the file.

A file starts with a skippable frame that holds the dictionary. A record that repeats an earlier
payload is written as a revisit: it keeps the HTTP headers, leaves out the payload and names the
record that has it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.session import materialize, scratch_root

DICTIONARY_MAGIC = 0x184D2A5D
FILE_BYTES = 32 << 20
_RECORD_ID = "<urn:page:{}>"


class ArchiveError(ValueError):
    """An archive or one of its records is malformed."""


def write_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """One uncompressed record; with ``refers_to`` a revisit of that page's record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _RECORD_ID.format(page_id),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join((url or "about:blank").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = _RECORD_ID.format(refers_to)
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _headers(lines: bytes, first: bytes) -> dict[str, str]:
    start, *rest = lines.split(b"\r\n")
    if not start.startswith(first) or any(b":" not in line for line in rest):
        raise ArchiveError(f"bad header lines: {lines[:80]!r}")
    return {name.strip().lower(): value.strip() for name, _, value in (line.decode().partition(":") for line in rest)}


def parse_record(record: bytes) -> dict:
    """page_id, url, record_type, refers_to, payload (None for a revisit), payload_bytes and payload_digest.

    Raises ``ArchiveError`` unless the version, required headers, both lengths and the digest fit.
    """
    head, gap, rest = record.partition(b"\r\n\r\n")
    headers = _headers(head, b"WARC/1.")
    required = ["warc-type", "warc-record-id", "warc-target-uri", "warc-payload-digest", "content-length"]
    if not gap or any(name not in headers for name in required) or headers["warc-type"] not in ("response", "revisit"):
        raise ArchiveError(f"missing or unknown headers: {sorted(headers)}")
    if len(rest) != int(headers["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ArchiveError(f"{headers['warc-record-id']}: {len(rest) - 4} bytes, but its header says {headers['content-length']}")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    length, digest = int(_headers(http, b"HTTP/")["content-length"]), base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:"))
    revisit = headers["warc-type"] == "revisit"
    if revisit and (payload or "warc-refers-to" not in headers) or not revisit and (len(payload) != length or hashlib.sha1(payload).digest() != digest):
        raise ArchiveError(f"{headers['warc-record-id']}: the payload doesn't fit its headers")
    number = lambda value: int(value.removeprefix("<urn:page:").removesuffix(">"))
    return {
        "page_id": number(headers["warc-record-id"]), "url": headers["warc-target-uri"], "record_type": headers["warc-type"],
        "refers_to": number(headers["warc-refers-to"]) if revisit else None, "payload": None if revisit else payload,
        "payload_bytes": length, "payload_digest": digest.hex(),
    }


def read_archive(content: bytes) -> Iterator[dict]:
    """The records of one file's bytes, each frame decoded and validated on its own."""
    if len(content) < 8:
        raise ArchiveError("no dictionary frame")
    magic, size = struct.unpack("<II", content[:8])
    if magic != DICTIONARY_MAGIC or len(content) < 8 + size:
        raise ArchiveError("no dictionary frame")
    dictionary = content[8 : 8 + size]
    decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    rest = memoryview(content)[8 + size :]
    while rest:
        frame = decoder.decompressobj()
        try:
            record = frame.decompress(rest)
        except zstandard.ZstdError as error:
            raise ArchiveError(f"broken frame: {error}") from error
        if not frame.eof:
            raise ArchiveError("the last frame is cut off")
        rest = rest[len(rest) - len(frame.unused_data) :]
        yield parse_record(record)


def train_dictionary(payloads: list[bytes], size: int = 64 << 10) -> bytes:
    """A dictionary of at most ``size`` bytes; empty when the samples are too few or small."""
    try:
        return zstandard.train_dictionary(size, payloads).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(pages: DataFrame, folder: str, max_samples: int = 1_000, level: int = 6) -> DataFrame:
    """Write (page_id, url, html) as archives under ``folder`` and return their table (path, n_records).

    The payload is the html in UTF-8; null counts as empty. Of pages with equal payloads of at least
    1,000 bytes the one with the largest id is the response and the others are revisits of it. Rows that repeat
    that id are responses too; rows without an id can't be named in a record and are left out.
    The dictionary is trained on about ``max_samples`` pages, however many tasks read them. Tasks write files of unique names, and only
    those of tasks that succeeded are in the table, so a lost or repeated task leaves no wrong record.
    ``folder`` may lie in any store that pyarrow writes to, and must be shared by all executors.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")).filter("page_id is not null")
    chance = F.pmod(F.xxhash64("page_id", F.monotonically_increasing_id()), F.lit(1 << 30))
    samples = pages.filter(chance < (max_samples << 30) // max(pages.count(), 1)).select(F.substring("payload", 1, 20_000).alias("payload"))
    header = train_dictionary([bytes(row["payload"]) for row in samples.collect() if row["payload"]])
    digests = pages.filter(F.octet_length("payload") >= 1000).groupBy(F.sha1("payload").alias("digest"))
    repeated = materialize(digests.agg(F.max("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    marked = pages.withColumn("digest", F.when(F.octet_length("payload") >= 1000, F.sha1("payload")))
    marked = marked.join(repeated, "digest", "left").withColumn("refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        compressor = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(header) if header else None)
        out, path, count, written = None, "", 0, []
        for batch in batches:
            for page_id, url, payload, refers_to in zip(batch["page_id"], batch["url"], batch["payload"], batch["refers_to"]):
                if out is None:
                    path, count = f"{root}/{uuid.uuid4().hex}.warc.zst", 0
                    out = store.open_output_stream(path, compression=None)
                    out.write(struct.pack("<II", DICTIONARY_MAGIC, len(header)) + header)
                out.write(compressor.compress(write_record(page_id, url, payload, None if pd.isna(refers_to) else int(refers_to))))
                count += 1
                if out.tell() >= FILE_BYTES:
                    out.close()
                    written.append((path, count))
                    out = None
        if out is not None:
            out.close()
            written.append((path, count))
        yield pd.DataFrame(written, columns=["path", "n_records"])

    return materialize(marked.select("page_id", "url", "payload", "refers_to").mapInPandas(write, "path string, n_records long"))


def read_archives(spark: SparkSession, archives: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives in this table, validated; see ``parse_record`` for the columns.

    Each file is read and decoded by one task; ``write_archives`` closes a file at ``FILE_BYTES``.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, n_records in zip(batch["path"], batch["n_records"]):
                with store.open_input_stream(path, compression=None) as file:
                    content = file.read()
                rows, seen = [], 0
                for record in read_archive(content):
                    rows.append(record)
                    seen += 1
                    if len(rows) == 500:
                        yield _records(rows)
                        rows = []
                if seen != n_records:
                    raise ArchiveError(f"{path} has {seen} records, not {n_records}")
                yield _records(rows)

    schema = "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string"
    return archives.repartition(spark.sparkContext.defaultParallelism * 4).mapInPandas(read, schema)


def _records(rows: list[dict]) -> pd.DataFrame:
    columns = ["page_id", "url", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"]
    return pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64"})


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives under the session's checkpoint folder."""
    root = scratch_root(spark, "archives")
    return root if "://" in root or root.startswith("file:") else f"file://{root}"
