"""WARC archives compressed with Zstandard, written and read by Spark tasks.

An archive starts with a skippable frame that holds a dictionary, followed by
one compressed frame for each record, so a record can be read on its own and
small pages still compress well.  The reader takes the dictionary from that
frame, decodes one frame at a time, and checks versions, required headers,
lengths and digests; a fault raises :class:`ArchiveError`.

It also reads archives from other writers: of format 1.0, without a dictionary or
with a compressed one, with records of any type and with other digests.

Pages with equal payloads are stored once: the one with the smallest id as a
``response``, the others as ``revisit`` records that name it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetally.llm.staging import raw_texts, staged
from sharetally.session import fresh_dir

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 8 << 20  # an archive is closed once it has reached this size
DICTIONARY_BYTES = 64 << 10
_DICTIONARY_FRAME = 0x184D2A5D
_SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
_FRAME = 0xFD2FB528
_READ_BYTES = 64 << 10
_VERSION = b"WARC/1.1"
_VERSIONS_READ = (b"WARC/1.0", _VERSION)
_DATE = "1970-01-01T00:00:00Z"  # pages carry no fetch time


class ArchiveError(ValueError):
    """An archive that breaks the format."""


def record_id(page_id: int | None, digest: str) -> str:
    """The same id for a page and payload in every archive, so that revisits can name it."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'page:{page_id}:{digest}')}>"


def build_record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One uncompressed record.  A revisit keeps the HTTP headers, which state
    the payload's length, but not the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", record_id(page_id, digest)),
               ("WARC-Date", _DATE), ("WARC-Target-URI", "".join(url.split())), ("X-Page-ID", "" if page_id is None else str(page_id)),
               ("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "application/http; msgtype=response")]
    if refers_to is not None:
        headers += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                    ("WARC-Refers-To", record_id(refers_to, digest)), ("X-Refers-To-Page-ID", str(refers_to))]
    headers.append(("Content-Length", str(len(block))))
    lines = b"".join(f"{name}: {value}\r\n".encode() for name, value in headers)
    return _VERSION + b"\r\n" + lines + b"\r\n" + block + b"\r\n\r\n"


def build_archive(records: list[bytes]) -> bytes:
    """The archive of some records.  Too few or too uniform records to train a
    dictionary on give an empty one."""
    import zstandard

    samples, size = [], 0
    for record in records:
        if size < 100 * DICTIONARY_BYTES // 4:
            samples.append(record[:32 << 10])
            size += len(samples[-1])
    trained = b""
    if len(samples) > 20:
        try:
            trained = zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 10), samples).as_bytes()
        except zstandard.ZstdError:
            pass
    compressor = zstandard.ZstdCompressor(
        level=3, dict_data=zstandard.ZstdCompressionDict(trained) if trained else None, write_checksum=True)
    frames = [compressor.compress(record) for record in records]
    return struct.pack("<II", _DICTIONARY_FRAME, len(trained)) + trained + b"".join(frames)


def _headers(data: bytes) -> tuple[bytes, dict[str, str], bytes]:
    """The first line, the headers by lower-case name, and what follows them."""
    head, mark, rest = data.partition(b"\r\n\r\n")
    if not mark:
        raise ArchiveError(f"headers don't end: {data[:80]!r}")
    first, *lines = head.split(b"\r\n")
    fields, name = {}, ""
    for line in lines:
        text = line.decode("utf-8", "replace")
        if name and text[:1] in (" ", "\t"):  # goes on from the line before
            fields[name] += " " + text.strip()
            continue
        name, colon, value = text.partition(":")
        if not colon or not name or name != name.strip():
            raise ArchiveError(f"not a header: {line[:80]!r}")
        name = name.lower()
        fields[name] = value.strip()
    return first, fields, rest


def _check_digest(stated: str | None, content: bytes, what: str) -> None:
    """Compare with a digest in hexadecimal or base 32; unknown kinds pass."""
    kind, _, value = (stated or "").partition(":")
    if kind.lower() in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(kind, content).digest()
        if value.lower() != digest.hex() and value.upper().rstrip("=") != base64.b32encode(digest).decode().rstrip("="):
            raise ArchiveError(f"{what} doesn't match its digest")


def parse_record(data: bytes) -> dict:
    """A record's ``headers``, ``payload`` and ``payload_bytes``, checked.

    The payload of an HTTP message is its body as sent, that of other records the
    whole block.  A revisit has none; its length is what the HTTP headers
    say, or None.  A body that was cut off or sent in a transfer coding may differ from the
    length and digest stated for it."""
    version, fields, rest = _headers(data)
    if version not in _VERSIONS_READ:
        raise ArchiveError(f"not a record of a known version: {version[:20]!r}")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - set(fields)
    if missing:
        raise ArchiveError(f"record lacks {sorted(missing)}")
    length = int(fields["content-length"]) if fields["content-length"].isdecimal() else -1
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ArchiveError(f"record's block has {len(rest) - 4} bytes, its header says {fields['content-length']}")
    payload, http = rest[:length], {}
    _check_digest(fields.get("warc-block-digest"), payload, "block")
    if payload and fields.get("content-type", "").lower().startswith("application/http"):
        _, http, payload = _headers(payload)
    stated = int(http["content-length"]) if http.get("content-length", "").isdecimal() else None
    if fields["warc-type"] == "revisit":
        return {"headers": fields, "payload_bytes": stated, "payload": None}
    if "transfer-encoding" not in http and "warc-truncated" not in fields:
        if stated not in (None, len(payload)):
            raise ArchiveError(f"payload has {len(payload)} bytes, its header says {stated}")
        _check_digest(fields.get("warc-payload-digest"), payload, "payload")
    return {"headers": fields, "payload_bytes": len(payload), "payload": payload}


def _decoder(dictionary: bytes):
    """A decoder for frames that use a dictionary, which may be a frame itself."""
    import zstandard

    if dictionary[:4] == struct.pack("<I", _FRAME):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def read_archive(archive: BinaryIO) -> Iterator[dict]:
    """The records of one archive, in order; holds one at a time."""
    import zstandard

    decoder, ahead, first = _decoder(b""), archive.read(_READ_BYTES), True
    while ahead:
        if len(ahead) < 8:
            ahead += archive.read(_READ_BYTES)
        if len(ahead) < 8:
            raise ArchiveError("the archive ends within a frame")
        kind, size = struct.unpack_from("<II", ahead)
        try:
            if kind in _SKIPPABLE_FRAMES:
                content = ahead[8:8 + size]
                content += archive.read(size - len(content))
                if len(content) < size:
                    raise ArchiveError("the archive ends within a skippable frame")
                if first and kind == _DICTIONARY_FRAME:
                    decoder = _decoder(content)
                ahead = ahead[8 + size:]
            elif kind == _FRAME:
                frame, parts = decoder.decompressobj(), []
                while not frame.eof:
                    if not ahead:
                        raise ArchiveError("the archive ends within a record")
                    parts.append(frame.decompress(ahead))
                    ahead = b"" if frame.eof else archive.read(_READ_BYTES)
                ahead = frame.unused_data
                yield parse_record(b"".join(parts))
            else:
                raise ArchiveError(f"neither a record nor a skippable frame: {ahead[:8]!r}")
        except zstandard.ZstdError as fault:
            raise ArchiveError(f"damaged frame: {fault}") from fault
        ahead, first = ahead or archive.read(_READ_BYTES), False


def _open_store(path: str):
    """The file system of a path or address, and the path there."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_store(folder)
        part, attempt = TaskContext.get().partitionId(), TaskContext.get().taskAttemptId()
        records, size, done = [], 0, []

        def close() -> None:
            # A task that runs again writes the same names: a file appears whole or not at all.
            name = f"{root}/pages-{part:06d}-{len(done):06d}.warc.zst"
            with store.open_output_stream(f"{name}.{attempt}.part", compression=None) as out:
                out.write(build_archive(records))
            store.move(f"{name}.{attempt}.part", name)
            done.append((name.rpartition("/")[2], len(records)))

        for batch in batches:
            for page_id, url, html, digest, refers_to in zip(
                    batch.column("page_id").to_pylist(), batch.column("url").to_pylist(), raw_texts(batch.column("html")),
                    batch.column("digest").to_pylist(), batch.column("refers_to").to_pylist()):
                records.append(build_record(page_id, url or "", html, digest, refers_to))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    close()
                    records, size = [], 0
        if records:
            close()
        yield pa.RecordBatch.from_pydict({"archive": [n for n, _ in done], "records": [n for _, n in done]},
                                         schema=pa.schema([("archive", pa.string()), ("records", pa.int64())]))

    return run


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each page to archives in ``folder``, which all
    executors reach; returns ``archive, records``.

    A null ``html`` is an empty payload.  Of the pages whose equal payloads
    have at least 100 bytes, the one with the smallest ``page_id`` is the
    response.  A page with a null ``page_id`` is stored too, and is never one
    that others refer to; a page given twice is stored twice."""
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256)).withColumn(
        "page", F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    digests = staged(rows.select("page", "page_id", "digest", F.octet_length("html").alias("bytes")), "page-digests")
    shared = digests.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1 AND first IS NOT NULL")
    copies = digests.join(shared, "digest").where("NOT page_id <=> first").select(
        "page", "digest", F.col("first").alias("refers_to")).distinct()
    ready = rows.join(copies, ["page", "digest"], "left").select("page_id", "url", "html", "digest", "refers_to")
    return staged(ready.mapInArrow(_write(folder), "archive string, records bigint"), "archive-list")


_RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                      ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                      ("payload", pa.binary()), ("record_id", pa.string()), ("refers_to_record", pa.string())])
_BATCH_BYTES = 8 << 20  # of payloads that leave a task at once


def _as_row(record: dict) -> tuple:
    fields, payload = record["headers"], record["payload"]
    page_id, refers_to = fields.get("x-page-id"), fields.get("x-refers-to-page-id")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
    if payload is not None and (digest is None or ":" in digest):
        digest = hashlib.sha256(payload).hexdigest()
    return (int(page_id) if page_id else None, fields.get("warc-target-uri"), record["payload_bytes"], digest, fields["warc-type"],
            int(refers_to) if refers_to else None, payload, fields["warc-record-id"], fields.get("warc-refers-to"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _RECORDS)], schema=_RECORDS)

    for batch in batches:
        for path in batch.column("path").to_pylist():
            store, name = _open_store(path)
            rows, size = [], 0
            with io.BufferedReader(store.open_input_stream(name, compression=None), _READ_BYTES) as archive:
                for record in read_archive(archive):
                    rows.append(_as_row(record))
                    size += len(record["payload"] or b"")
                    if size >= _BATCH_BYTES:
                        yield packed(rows)
                        rows, size = [], 0
            if rows:
                yield packed(rows)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives (``*.warc.zst``) in ``folder``: ``page_id, url,
    payload_bytes, payload_digest, record_type, refers_to, payload, record_id,
    refers_to_record``.

    The digest is the payload's SHA-256 in hexadecimal.  A revisit's payload is
    null; its length and digest are those stated for the full payload, a digest of
    another kind with its name before it.  Archives from other writers have no page
    ids.  Each archive is read as a stream by one task."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder).select("path")
    return files.mapInArrow(_read, "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string,"
                                   " refers_to bigint, payload binary, record_id string, refers_to_record string")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write the pages to new archives in the work folder and read them back."""
    folder = fresh_dir(pages.sparkSession, "archives")
    write_archives(pages, folder)
    return read_archives(pages.sparkSession, folder)
