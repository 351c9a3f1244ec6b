"""Legacy ARC archives of web pages converted to WARC.

An ARC file is a run of records, each a header line followed by as many bytes as the
line declares.  The file's first record tells the version: header lines have five
fields in version 1 and ten in version 2.  WARC records say more, so identifiers,
timestamps, record types and digests are made from what the header line and the
content hold.  A payload that several records share is written once; the others
become ``revisit`` records that refer to it.

Archives are read as lines, which tasks put together again by the declared lengths, so
a task holds one record at a time, however large its file is.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import cut_lineage
from tarmac.sources.storage import data_files

# Fields of a header line by version of the ARC format.
ARC_FIELDS = {
    1: ("url", "ip", "date", "type", "length"),
    2: ("url", "ip", "date", "type", "result", "checksum", "location", "offset", "filename", "length"),
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARC_RECORD = ("source string, number bigint, version int, record_id string, warcinfo_id string, record_type string, "
              "captured string, url string, ip string, content_type string, http_header binary, payload binary, "
              "payload_digest string, block_digest string, header_digest string")
WARC_RECORD = ("source string, record_id string, record_type string, captured string, url string, content_type string, "
               "refers_to string, http_header binary, payload binary, payload_bytes bigint, payload_digest string")


def archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file`` and ``line`` of all files in ``folder``, the lines of a file in order
    and in one partition.  Gzipped files are never split, so only others are shuffled."""
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("line"),
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("seq"))
    if not all(name.endswith(".gz") for name in data_files(spark, folder)):
        lines = lines.repartition("file").sortWithinPartitions("file", "start", "seq")
    return lines.select("file", "line")


class _Files:
    """The files of a partition, read by line or by length."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        self._rows = ((f.as_py(), v.as_py()) for b in batches for f, v in zip(b.column(0), b.column(1)))
        self._next, self._back, self.name = next(self._rows, None), [], None

    def open(self) -> bool:
        """Go on to the next file, if there is one."""
        self._back, self.name = [], self._next and self._next[0]
        return self._next is not None

    def line(self) -> bytes | None:
        """The next line without its line feed; None at the end of the file."""
        if self._back:
            return self._back.pop()
        if self._next is None or self._next[0] != self.name:
            return None
        line, self._next = self._next[1], next(self._rows, None)
        return line

    def take(self, n: int) -> tuple[bytes, bool]:
        """The next ``n`` bytes, and whether the file has that many."""
        parts, size = [], 0
        while size < n and (line := self.line()) is not None:
            parts += line, b"\n"
            size += len(line) + 1
        data = b"".join(parts)
        if size > n:
            self._back.append(data[n:-1])
        return (data[:n], True) if size >= n else (data[:-1], False)


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as web archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _http(content: bytes) -> tuple[bytes | None, bytes]:
    """A response's header with the empty line that ends it, and its payload."""
    if not content.startswith(b"HTTP/"):
        return None, content
    ends = [(at + len(gap)) for gap in (b"\r\n\r\n", b"\n\n") if (at := content.find(gap)) >= 0]
    cut = min(ends, default=len(content))
    return content[:cut], content[cut:]


def _arc_header(line: bytes, version: int) -> dict | None:
    names = ARC_FIELDS[version]
    parts = line.rstrip(b"\r").decode("utf-8", "replace").rsplit(" ", len(names) - 1)
    header = dict(zip(names, parts))
    good = len(parts) == len(names) and all(
        header[k].isascii() and header[k].isdigit() for k in ("date", "length")) and len(header["date"]) in (12, 14)
    return header if good else None


def _arc_records(files: _Files) -> Iterator[dict]:
    """The records of all ARC files; lines between records that are no header are skipped."""
    while files.open():
        version, number, info = 1, 0, None
        while (line := files.line()) is not None:
            opening = line.startswith(b"filedesc://")
            if opening:
                version = 2 if _arc_header(line, 2) else 1
            if not (header := _arc_header(line, version)):
                continue
            content, whole = files.take(int(header["length"]))
            record_id = f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{files.name}#{number}')}"
            http, payload = _http(content)
            date = header["date"].ljust(14, "0")
            if opening:
                info, kind, content_type = record_id, "warcinfo", "application/warc-fields"
                payload = f"format: WARC File Format 1.1\r\ndescription: from {header['url']}, ARC version {version}\r\n".encode()
            elif http is not None:
                kind, content_type = "response", "application/http; msgtype=response"
            else:
                kind, content_type = "resource", header["type"]
            yield {
                "source": files.name, "number": number, "version": version, "record_id": record_id,
                "warcinfo_id": None if opening else info, "record_type": kind,
                "captured": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:]}Z",
                "url": None if opening else header["url"], "ip": header["ip"], "content_type": content_type,
                "http_header": http, "payload": payload, "whole": whole}
            number += 1


def _in_batches(rows: Iterator[list], schema: pa.Schema, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += 500 + sum(len(v) for v in row if isinstance(v, bytes))
        if total > size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _arrow_schema(spark: SparkSession, ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(spark.createDataFrame([], ddl).schema)


def read_arc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of the ARC files in ``folder`` (plain or gzipped, versions 1 and 2),
    with what a WARC record of each needs.  ``payloads=False`` leaves the payloads null.

    Identifiers come from the file's path and the record's number in it, so reading
    again gives the same ones.  A record that its file cuts short has what is there.
    """
    schema = _arrow_schema(spark, ARC_RECORD)

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for r in _arc_records(_Files(batches)):
                http, payload = r["http_header"], r["payload"]
                r |= {"payload_digest": digest(payload), "block_digest": digest((http or b"") + payload),
                      "header_digest": digest(http or b""), "payload": payload if payloads else None}
                yield [r[name] for name in schema.names]
        yield from _in_batches(rows(), schema)

    return archive_lines(spark, folder).mapInArrow(tasks, ARC_RECORD)


def _line(name: str, value: Column) -> Column:
    """A header line, or null if there is no value."""
    return F.concat(F.lit(f"{name}: "), value)


def convert_archives(spark: SparkSession, source: str, target: str, first: list[Column] | None = None) -> None:
    """Write the ARC files of ``source`` as gzipped WARC files to the new folder ``target``.

    Of responses with equal payloads the first in the order ``first`` stays a
    response, by default the earliest captured; the others refer to it.  ``first`` may
    use the columns of :func:`read_arc` but the payload.
    """
    order = first or [F.col("captured")]
    kept = (read_arc(spark, source, payloads=False).filter("record_type = 'response'")
            .groupBy("payload_digest").agg(F.min(F.struct(
                *[c.alias(f"o{i}") for i, c in enumerate(order)], "source", "number", "record_id", "url", "captured")).alias("kept"))
            .select("payload_digest", "kept.record_id", "kept.url", "kept.captured")
            .toDF("payload_digest", "kept_id", "kept_url", "kept_at"))
    # The side with one small row for each payload is the one that is held in memory.
    records = read_arc(spark, source).join(kept.hint("shuffle_hash"), "payload_digest", "left")
    again = (F.col("record_type") == "response") & (F.col("kept_id") != F.col("record_id"))
    kind = F.when(again, F.lit("revisit")).otherwise(F.col("record_type"))
    payload = F.when(again, F.lit(b"")).otherwise(F.col("payload"))
    block = F.concat(F.coalesce("http_header", F.lit(b"")), payload)
    in_brackets = lambda c: F.concat(F.lit("<"), c, F.lit(">"))
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), _line("WARC-Type", kind), _line("WARC-Record-ID", in_brackets(F.col("record_id"))),
        _line("WARC-Date", F.col("captured")), _line("WARC-Target-URI", F.col("url")),
        _line("WARC-IP-Address", F.when(~F.col("ip").isin("0.0.0.0", "-", ""), F.col("ip"))),
        _line("WARC-Warcinfo-ID", in_brackets(F.col("warcinfo_id"))),
        _line("WARC-Profile", F.when(again, F.lit(SAME_PAYLOAD))),
        _line("WARC-Refers-To", F.when(again, in_brackets(F.col("kept_id")))),
        _line("WARC-Refers-To-Target-URI", F.when(again, F.col("kept_url"))),
        _line("WARC-Refers-To-Date", F.when(again, F.col("kept_at"))),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _line("WARC-Block-Digest", F.concat(F.lit("sha1:"), F.when(again, F.col("header_digest")).otherwise(F.col("block_digest")))),
        _line("Content-Type", F.col("content_type")), _line("Content-Length", F.octet_length(block).cast("string")))
    record = F.concat(F.encode(head, "UTF-8"), F.lit(b"\r\n\r\n"), block).cast("string")
    (records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("zlib.compress.level", "BEST_SPEED").text(target))


def _warc_records(files: _Files) -> Iterator[dict]:
    while files.open():
        while (line := files.line()) is not None:
            if not line.startswith(b"WARC/"):
                continue
            header = {}
            while (line := files.line()) is not None and (line := line.rstrip(b"\r")):
                name, _, value = line.decode("utf-8", "replace").partition(":")
                header[name.strip().lower()] = value.strip()
            length = header.get("content-length", "")
            content, _ = files.take(int(length) if length.isascii() and length.isdigit() else 0)
            http, payload = _http(content)
            kind = header.get("warc-type")
            whole = kind != "revisit"
            yield {
                "source": files.name, "record_id": header.get("warc-record-id", "").strip("<>") or None, "record_type": kind,
                "captured": header.get("warc-date"), "url": header.get("warc-target-uri"),
                "content_type": header.get("content-type"),
                "refers_to": header.get("warc-refers-to", "").strip("<>") or None, "http_header": http,
                "payload": payload if whole else None, "payload_bytes": len(payload) if whole else None,
                "payload_digest": digest(payload) if whole else header.get("warc-payload-digest", "").removeprefix("sha1:") or None}


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of the WARC files in ``folder``, plain or gzipped.

    Sizes and digests are those of the payload as read; a revisit has no payload, so its
    size is null and its digest the declared one (see :func:`with_originals`).
    """
    schema = _arrow_schema(spark, WARC_RECORD)

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches(([None if name == "payload" and not payloads else r[name] for name in schema.names]
                                for r in _warc_records(_Files(batches))), schema)

    return archive_lines(spark, folder).mapInArrow(tasks, WARC_RECORD)


def with_originals(records: DataFrame) -> DataFrame:
    """``records`` without payloads, each revisit with the payload size of the record it
    refers to and that record's HTTP header as ``original_header``."""
    records = cut_lineage(records.drop("payload"))
    whole = records.filter("record_type <> 'revisit'").select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("original_bytes"),
        F.col("http_header").alias("original_header"))
    return (records.join(whole, "refers_to", "left")
            .withColumn("payload_bytes", F.coalesce("payload_bytes", "original_bytes")).drop("original_bytes"))
