"""Web archives of Zstandard frames with a shared dictionary.

An archive starts with a skippable frame that holds the dictionary its records
were compressed with. Each record is one frame, so it can be read on its own. A
page whose content was stored before becomes a revisit record, which names the
stored response instead of repeating it.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import run_folder, staged
from rivulet.sources.tables import load

DICTIONARY_FRAME = 0x184D2A5D
DATA_FRAME = b"\x28\xb5\x2f\xfd"

#: Shorter payloads are always stored, as a revisit record would be no smaller.
LEAST_REVISITED = 100

#: Records an archive's dictionary is trained on, and its size in bytes.
DICTIONARY_RECORDS, DICTIONARY_BYTES = 300, 32_768

READ_BYTES = 1 << 20
SAME_CONTENT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"


class ArchiveError(ValueError):
    """An archive that breaks the format."""


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """The record of one page. A revisit keeps the length and digest of the content it leaves out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE}{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": "sha256:" + hashlib.sha256(payload).hexdigest(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": SAME_CONTENT, "WARC-Refers-To": f"<{PAGE}{refers_to}>"}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archive(out: BinaryIO, records: Iterable[bytes], level: int = 3) -> int:
    """Write records as frames after the dictionary frame; returns their number.

    The dictionary comes from the first records. Too few or too uniform ones
    give none, and the archive then starts with its first record.
    """
    records = iter(records)
    first = [r for _, r in zip(range(DICTIONARY_RECORDS), records)]
    dictionary = None
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, first) if len(first) > 7 else None
    except zstandard.ZstdError:
        dictionary = None
    if dictionary:
        packed = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed)
    compressor = zstandard.ZstdCompressor(level=level, dict_data=dictionary, write_checksum=True)
    n = 0
    for part in (first, records):
        for record in part:
            out.write(compressor.compress(record))
            n += 1
    return n


def parse_record(data: bytes) -> Record:
    """Take a record apart, checking its version, headers and lengths."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not found or not version.startswith("WARC/1."):
        raise ArchiveError("a frame doesn't start with WARC headers")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise ArchiveError(f"a header without a colon: {line[:80]!r}")
        headers[name.strip().lower()] = value.strip()
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing:
        raise ArchiveError(f"a record without {', '.join(sorted(missing))}")
    length = headers["content-length"]
    if not length.isdigit() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ArchiveError(f"a record of {len(rest) - 4} bytes says it has {length}")
    return Record(headers, rest[:-4])


def read_archive(stream: BinaryIO) -> Iterator[Record]:
    """Read an archive record by record, holding one record at a time."""
    data = stream.read(8)
    dictionary = None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", data[4:])[0]
        packed = stream.read(size)
        if len(packed) != size:
            raise ArchiveError("the dictionary is cut off")
        raw = zstandard.ZstdDecompressor().decompress(packed) if packed.startswith(DATA_FRAME) else packed
        dictionary, data = zstandard.ZstdCompressionDict(raw), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data := data or stream.read(READ_BYTES):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not data and not (data := stream.read(READ_BYTES)):
                raise ArchiveError("the last record is cut off")
            try:
                parts.append(frame.decompress(data))
            except zstandard.ZstdError as error:
                raise ArchiveError(f"a damaged frame: {error}") from error
            data = frame.unused_data
        yield parse_record(b"".join(parts))


def page_row(record: Record) -> tuple:
    """Page, length and digest of the full content, record type and the page referred to."""
    headers = record.headers
    http, _, payload = record.block.partition(b"\r\n\r\n")
    digest = headers["warc-payload-digest"].removeprefix("sha256:")
    size = int(http.rsplit(b":", 1)[1])
    if headers["warc-type"] == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ArchiveError(f"the content of {headers['warc-record-id']} doesn't have its stated length and digest")

    def page(name: str) -> int | None:
        number = headers.get(name, "").strip("<>").removeprefix(PAGE)
        return int(number) if number else None

    return page("warc-record-id"), size, digest, headers["warc-type"], page("warc-refers-to")


def revisits(pages: DataFrame) -> DataFrame:
    """Pages whose content an earlier page has: ``of_page`` and ``refers_to``, the smallest page with it."""
    content = F.coalesce(F.encode("html", "utf-8"), F.lit(b""))
    short = pages.select("page_id", F.sha2(content, 256).alias("digest"), F.octet_length(content).alias("size")) \
        .filter(F.col("size") >= LEAST_REVISITED).drop("size")
    first = short.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return short.join(first.drop("n"), "digest").filter("page_id > refers_to") \
        .groupBy(F.col("page_id").alias("of_page")).agg(F.min("refers_to").alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write all pages as archives below ``folder``, one per task: ``path`` and ``records``.

    ``folder`` may be in any store that Arrow's file systems reach. A repeated
    task writes a new file, and only the files listed in the result count.
    """

    def run(batches):
        store, base = pafs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"

        def records():
            for batch in batches:
                columns = [batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to")]
                for page_id, url, html, refers_to in zip(*columns):
                    yield page_record(page_id, url, (html or "").encode(), refers_to)

        with store.open_output_stream(f"{base}/{name}") as out:
            n = write_archive(out, records())
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [n]})

    joined = pages.select(F.col("page_id").cast("long"), "url", "html").join(
        revisits(pages), F.col("page_id") == F.col("of_page"), "left").drop("of_page")
    return staged(joined.mapInArrow(run, "path string, records long"), "archive-list")


def read_archives(paths: DataFrame) -> DataFrame:
    """One row per record of the archives in the column ``path``.

    ``payload_bytes`` and ``payload_digest`` (SHA-256) are those of the full
    content, also for revisits. A damaged archive raises ``ArchiveError``.
    """

    def run(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = pafs.FileSystem.from_uri(path)
                with store.open_input_stream(name) as stream:
                    rows = [page_row(r) for r in read_archive(stream)]
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return paths.select("path").mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, "
                                                "record_type string, refers_to long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the ``pages`` table and list what the archives hold.

    Of pages with equal content of at least 100 bytes, the smallest ``page_id``
    is stored and the others revisit it. Null content is empty.
    """
    written = write_archives(load(spark, folder, "pages"), run_folder(spark, "archives"))
    return read_archives(written.repartition(spark.sparkContext.defaultParallelism * 2, "path"))
