"""Write pages to WARC archives and read archives back in parallel.

Every record is a gzip member of its own, so an archive can be read from any
member on. The reader cuts archives into byte ranges. A task looks for gzip's
magic number in its range, checks a candidate by decoding it up to its WARC
header, and owns the records that start in its range, reading past the end of
the range for the last one.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.llm.scratch import small_side, written

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 32 << 20
MOST_TASKS = 100_000
READ_BYTES = 1 << 20
PAGE_URI = "urn:page:"
DATE = "1970-01-01T00:00:00Z"
# A member's last byte is the high byte of its content length, which is 0 below this length.
SHORT_BYTES = 1 << 24
_EMPTY_MEMBER = zlib.compress(b"", wbits=31)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member; a revisit keeps the payload's length and digest but not the payload."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<{PAGE_URI}{'' if page_id is None else page_id}>"), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="%/:=&?~#+!$,;'@()*[]")))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{PAGE_URI}{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
               ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    content = head.encode() + block + b"\r\n\r\n"
    member = zlib.compress(content, 6, wbits=31)
    return member if len(content) < SHORT_BYTES else member + _EMPTY_MEMBER


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: str = DATE) -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives in the folder ``path``.

    Of equal payloads of at least ``least_bytes``, the row with the largest
    ``page_id`` is the response and the others are revisits of it. Rows that
    repeat this ``page_id`` are responses too, as are rows whose equals all
    lack one. A null ``html`` is an empty payload; a null ``url`` is left out.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        payload.alias("payload"))
    keyed = rows.withColumn("digest", F.sha1("payload"))
    newest = (keyed.where(F.length("payload") >= least_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("newest"), F.count("*").alias("pages")).where("pages > 1"))
    # Few digests repeat. Once counted they are usually small enough to send, and no payload is shuffled.
    newest = small_side(written(newest.select("digest", "newest"), "repeated-payloads"))
    refers_to = F.when(F.col("newest").eqNullSafe(F.col("page_id")), None).otherwise(F.col("newest"))
    rows = keyed.join(newest, "digest", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = lambda x: None if pd.isna(x) else int(x)
        for batch in batches:
            yield pd.DataFrame({"member": [record(number(p), u, bytes(b), number(r), date)[:-1]
                                           for p, u, b, r in batch.itertuples(index=False)]})

    # Spark's text writer puts rows on any storage and commits them; the separator it appends is
    # the zero byte that ends every member.
    (rows.select(F.col("page_id").cast("decimal(20,0)"), "url", "payload", F.col("refers_to").cast("decimal(20,0)"))
     .mapInPandas(records, "member binary").select(F.col("member").cast("string"))
     .write.option("lineSep", "\0").text(path))


def _open(path: str):
    """Open a file for reading at any place, on whatever storage its address names."""
    if path.startswith("file:"):
        path = "file://" + path[5:].replace("//", "", 1) if path.startswith("file://") else "file://" + path[5:]
    storage, inner = fs.FileSystem.from_uri(path)
    return storage.open_input_file(inner)


def _member(source, data: bytes, at: int, position: int) -> tuple[bytes, bytes, int] | None:
    """Decode the member at ``data[at]``, reading on from ``position`` as needed.

    Returns its content, the data behind it and the new position; None if it is no WARC record.
    A record that breaks off or cannot be decoded behind its header is a ``ValueError``.
    """
    decoder, pieces, head = zlib.decompressobj(wbits=31), [], b""
    data = data[at:]
    while True:
        try:
            pieces.append(decoder.decompress(data))
        except zlib.error as error:
            if len(head) == 5:
                raise ValueError("damaged record") from error
            return None
        if len(head) < 5:
            head = b"".join(pieces)[:5]
            if not b"WARC/".startswith(head):
                return None
        if decoder.eof:
            return (b"".join(pieces), decoder.unused_data, position) if len(head) in (0, 5) else None
        source.seek(position)
        data = source.read(READ_BYTES)
        if not data:
            if len(head) == 5:
                raise ValueError("record breaks off")
            return None
        position += len(data)


def records_from(source, start: int, end: int) -> Iterator[bytes | None]:
    """Contents of the WARC records whose members start in ``[start, end)``; None for each damaged stretch.

    Members follow each other without a gap, so whatever else lies behind one
    is damage. It belongs to the range of the record before it.
    """
    source.seek(start)
    data = source.read(READ_BYTES)
    position = start + len(data)
    joined = start == 0  # whether a member must start where ``data`` does
    while True:
        while len(data) < len(MAGIC) and (more := _read_at(source, position)):
            data, position = data + more, position + len(more)
        if joined and data and not data.startswith(MAGIC):
            yield None
            joined = False
        at = data.find(MAGIC)
        if at < 0:
            data = data[-2:]
            if position - len(data) >= end or not (more := _read_at(source, position)):
                return
            data, position = data + more, position + len(more)
            continue
        if position - len(data) + at >= end:
            return
        try:
            found, damaged = _member(source, data, at, position), False
        except ValueError:
            found, damaged = None, True
        if found:
            content, data, position = found
            joined = True
            if content:
                yield content
            continue
        if joined or damaged:
            yield None
        data, joined = data[at + 1:], False


def _read_at(source, position: int) -> bytes:
    source.seek(position)
    return source.read(READ_BYTES)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _page(value: str | None) -> int | None:
    number = (value or "").strip("<>").removeprefix(PAGE_URI)
    return int(number) if number.lstrip("-").isdigit() else None


def parse(content: bytes) -> tuple:
    """Page id, type, id referred to, URL, payload length, digest and payload of a record."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    digest = fields.get("warc-payload-digest", "").rpartition(":")[2]
    if fields["warc-type"] == "response" and payload_digest(payload) != digest:
        raise ValueError(f"payload of {fields.get('warc-record-id')} does not match its digest")
    return (_page(fields.get("warc-record-id")), fields["warc-type"], _page(fields.get("warc-refers-to")),
            fields.get("warc-target-uri"), int(_fields(http).get("content-length", len(payload))), digest,
            payload if fields["warc-type"] == "response" else None)


def read_archives(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read all records of the archives in ``path``, whatever their sizes; an empty folder gives no rows.

    Returns ``page_id``, ``record_type``, ``refers_to``, ``url``,
    ``payload_bytes``, ``payload_digest`` and ``payload`` (null for revisits).
    A stretch of an archive that cannot be read, such as a broken record, gives
    a row of the type ``damaged``, null but for its archive in ``url``. A
    response that does not match its digest is an error.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "length")
    ranges = files.select("path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes)))
                          .alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = dict.fromkeys(("page_id", "refers_to", "payload_bytes"), "Int64")
        columns = ["page_id", "record_type", "refers_to", "url", "payload_bytes", "payload_digest", "payload"]
        for batch in batches:
            for name, length, start in batch.itertuples(index=False):
                rows, held = [], 0
                with _open(name) as source:
                    for content in records_from(source, start, min(length, start + range_bytes)):
                        if content is None:
                            rows.append((None, "damaged", None, name, None, None, None))
                            continue
                        rows.append(parse(content))
                        held += len(content)
                        if held > 8 * READ_BYTES:
                            yield pd.DataFrame(rows, columns=columns).astype(numbers)
                            rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns).astype(numbers)

    # With a fixed number, adaptive execution does not merge these tiny rows into one task.
    tasks = min(MOST_TASKS, max(1, ranges.count()))
    return (ranges.repartition(tasks, "path", "start")
            .mapInPandas(read, "page_id long, record_type string, refers_to long, url string, payload_bytes long, "
                               "payload_digest string, payload binary"))
