"""Write pages to WARC archives and read them back, record by record.

An archive is a series of gzip members, one per record, so a reader can start at any record and a
damaged one does not hide the others. Pages with equal payloads are stored once: one of them is a
`response` record, the others are `revisit` records that refer to it and repeat only its digest.

Archives are written and read by the tasks, through the shared folder of the cluster. Neither side
holds more than one record at a time.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORDS = (
    "record_id string, record_type string, target_uri string, payload_digest string, payload_bytes long, "
    "refers_to string, digest_ok boolean, payload binary"
)
_CHUNK = 1 << 18
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DATE = "2000-01-01T00:00:00Z"


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str = _DATE) -> bytes:
    """One record as a gzip member: a response, or with `refers_to` a revisit without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": _REVISIT_PROFILE}
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(head.encode()) + packer.compress(block + b"\r\n\r\n") + packer.flush()


class Members:
    """The uncompressed bytes of an archive, read in order and in pieces."""

    def __init__(self, source):
        self._source, self._left, self._held = source, b"", bytearray()
        self._unzip = zlib.decompressobj(31)

    def _more(self) -> bool:
        """Unpack one more piece of the current member; False at its end."""
        if self._unzip.eof:
            return False
        data = self._left or self._source.read(_CHUNK)
        if not data:
            raise EOFError("the archive ends inside a record")
        self._held += self._unzip.decompress(data, _CHUNK)
        self._left = self._unzip.unused_data if self._unzip.eof else self._unzip.unconsumed_tail
        return True

    def next_member(self) -> bool:
        """Go to the next member, past what is left of this one; False at the end of the archive."""
        while self._more():
            self._held.clear()
        self._held.clear()
        self._left = self._left or self._source.read(_CHUNK)
        self._unzip = zlib.decompressobj(31)
        return bool(self._left)

    def until(self, mark: bytes) -> bytes:
        """Everything up to and with `mark`."""
        searched = 0
        while (at := self._held.find(mark, searched)) < 0:
            searched = max(0, len(self._held) - len(mark) + 1)
            if not self._more():
                raise EOFError("a record's header is cut off")
        return self.take(at + len(mark))

    def take(self, size: int) -> bytes:
        """The next `size` bytes."""
        while len(self._held) < size:
            if not self._more():
                raise EOFError("a record is shorter than its Content-Length")
        data = bytes(self._held[:size])
        del self._held[:size]
        return data


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode().split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def read_records(source) -> Iterator[dict]:
    """The records of one archive, an open binary file that is at its start.

    `digest_ok` tells whether the block, and in a response the payload, match their digests.
    Raises EOFError where the archive is cut off, and zlib.error where it is damaged.
    """
    members = Members(source)
    # A new reader stands before the first member, which starts with the first bytes.
    members._left = source.read(_CHUNK)
    more = bool(members._left)
    while more:
        fields = _fields(members.until(b"\r\n\r\n"))
        block = members.take(int(fields["content-length"]))
        head, _, payload = block.partition(b"\r\n\r\n")
        revisit = fields["warc-type"] == "revisit"
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        ok = base32_sha1(block) == fields["warc-block-digest"].removeprefix("sha1:")
        yield {
            "record_id": fields["warc-record-id"].strip("<>"),
            "record_type": fields["warc-type"],
            "target_uri": fields["warc-target-uri"],
            "payload_digest": digest,
            "payload_bytes": int(_fields(head)["content-length"]),
            "refers_to": fields["warc-refers-to"].strip("<>") if revisit else None,
            "digest_ok": ok and (revisit or base32_sha1(payload) == digest),
            "payload": None if revisit else payload,
        }
        more = members.next_member()


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0) -> DataFrame:
    """Write `pages` (page_id, url, html) to WARC archives below `folder`, an URI that all tasks can write to.

    Of pages with equal payloads of at least `revisit_bytes` bytes, the one with the largest page_id
    is stored as a response and the others as revisits. Returns the table of archives (path, records).

    A null html is an empty payload, a null url becomes `about:blank`. Rows without a page_id are
    stored as responses with a record id of their own. Of rows that share the largest page_id, all
    are responses. A task that runs again writes new files; only those that the returned table names
    count. An empty table gives no archives.
    """
    html = F.coalesce("html", F.lit(""))
    sums = pages.select(F.col("page_id").cast("string").alias("page_id"), F.col("page_id").alias("_id"), "url", html.alias("html"))
    sums = sums.withColumn("_sum", F.sha1("html"))
    shared = (
        sums.where(F.octet_length("html") >= revisit_bytes)
        .groupBy("_sum").agg(F.max("_id").alias("_last"), F.min("_id").alias("_first"))
        .where("_first < _last").select("_sum", "_last")
    )
    refers_to = F.when((F.col("_id") < F.col("_last")) & (F.octet_length("html") >= revisit_bytes), F.col("_last").cast("string"))
    linked = sums.join(shared, "_sum", "left").select("page_id", "url", F.col("html").cast("binary").alias("html"), refers_to.alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, records, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            if out is None:
                system, inner = fs.FileSystem.from_uri(path)
                system.create_dir(inner.rpartition("/")[0])
                out = system.open_output_stream(inner, compression=None)
            for page, url, payload, last in zip(batch["page_id"], batch["url"], batch["html"], batch["refers_to"], strict=True):
                name = page_record(page) if page is not None else f"urn:uuid:{uuid.uuid4()}"
                out.write(record_bytes(name, url, bytes(payload), last and page_record(last)))
                records += 1
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "records": [records]})

    return linked.mapInPandas(write, "path string, records long")


def page_record(page_id: str) -> str:
    """The record id of a page."""
    return f"urn:page:{page_id}"


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of all `archives` (path), as `RECORDS`; without `payloads` their column is null.

    Each archive is read by one task. The files are spread over the tasks by their paths.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                system, inner = fs.FileSystem.from_uri(path)
                with system.open_input_stream(inner, compression=None) as source:
                    rows, held = [], 0
                    for record in read_records(source):
                        if not payloads:
                            record["payload"] = None
                        rows.append(record)
                        held += 500 + len(record["payload"] or b"")
                        if held > 1 << 23:
                            yield pd.DataFrame(rows)
                            rows, held = [], 0
                    if rows:
                        yield pd.DataFrame(rows)

    # Adaptive execution would join partitions that hold nothing but paths; it keeps an explicit number.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("path").repartition(tasks, "path").mapInPandas(read, RECORDS)
