"""Web archives: pages written as WARC records and read back.

Writing: every record is a gzip member of its own. Of the pages with one payload, the one with the largest id is a
response and the others are revisits that name it. Spark's text writer puts the members into the archive files, so an
archive lies wherever Spark can write and a failed task leaves no part of one. That writer ends every value with a fixed
byte: the zero that a gzip member ends with anyway, since its last byte counts the 16-megabyte steps of its size.

Reading: each archive is read in sequence. The reader inflates a member bit by bit, takes the block by its Content-Length
and checks the payload against its digest. Whatever is wrong with a record stands in its ``problem``, and reading goes on
with the next member. Archives of other writers are read too: their records have a ``page_id`` only if they name one, and
kinds other than responses and revisits are passed over.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .scratch import settle

CHUNK = 65_536
MEMBER_START = b"\x1f\x8b\x08"
PAGE_KINDS = ("response", "revisit")
RECORD_ID = "<urn:page:{}>"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Pages come without the time at which they were fetched.
DATE = "1970-01-01T00:00:00Z"
FIELDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit (``refers_to`` set) leaves its payload out but keeps its HTTP headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    kept = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": RECORD_ID.format(page_id),
        "WARC-Date": DATE,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(kept),
    }
    if url:
        # A line end within a url would start another header.
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        fields |= {"WARC-Refers-To": RECORD_ID.format(refers_to), "WARC-Profile": PROFILE}
    header = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return header.encode() + b"\r\n" + kept + b"\r\n\r\n"


def member(text: bytes) -> bytes:
    """A gzip member that ends with a zero byte. A larger one is followed by an empty member, which readers pass over."""
    packed = gzip.compress(text, compresslevel=6, mtime=0)
    return packed if packed.endswith(b"\0") else packed + gzip.compress(b"", mtime=0)


def write_warc(pages: DataFrame, path: str) -> None:
    """Archive ``pages`` (page_id, url, html) in the new folder ``path``, one archive a task.

    Spark's partition sizes bound the archives: spark.sql.adaptive.advisoryPartitionSizeInBytes, or for few revisits
    spark.sql.files.maxPartitionBytes. Payloads are shuffled once at most.

    A null html is an empty payload, and empty payloads count as equal. A null url leaves its header out, and a line end
    within one is percent-encoded. Ids must be unique and not null. Other columns are ignored. An empty table gives a folder
    without records.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keys = settle(pages.select("page_id", F.sha1(payload).alias("key")), "payloads")
    shared = keys.groupBy("key").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = keys.join(shared, "key").where("page_id < refers_to").select(F.col("page_id").alias("of"), "refers_to")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    # A response refers to itself here: pandas would turn a column with nulls into doubles, which large ids don't fit.
    refers_to = F.coalesce("refers_to", "page_id").alias("refers_to")
    rows = rows.join(revisits, rows["page_id"] == revisits["of"], "left").select("page_id", "url", "payload", refers_to)

    def to_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            members = []
            for page_id, url, payload, refers_to in batch.itertuples(index=False):
                known = None if refers_to == page_id else refers_to
                text = record(page_id, url, payload, len(payload), digest_of(payload), known)
                members.append(member(text).removesuffix(b"\0"))
            yield pd.DataFrame({"member": members})

    members = rows.mapInPandas(to_members, "member binary")
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)


class Inflater:
    """Reads the gzip members of an archive one after another, a chunk at a time."""

    def __init__(self, archive: bytes):
        self.archive, self.at = memoryview(archive), 0

    def next_member(self) -> bool:
        self.inflate, self.held, self.start = zlib.decompressobj(wbits=31), b"", self.at
        return self.at < len(self.archive)

    def finish(self) -> None:
        """Pass over the rest of the member. If it is damaged, its end is the next place that looks like a member's start."""
        try:
            while self.more():
                self.held = b""
        except zlib.error:
            self.at = self.start + 1
            while self.at < len(self.archive):
                found = bytes(self.archive[self.at : self.at + CHUNK]).find(MEMBER_START)
                if found >= 0:
                    self.at += found
                    return
                self.at += CHUNK - len(MEMBER_START) + 1

    def more(self) -> bool:
        """Inflate the next chunk; False at the end of the member or of a broken archive."""
        while not self.inflate.eof:
            if not (chunk := self.inflate.unconsumed_tail):
                chunk = self.archive[self.at : self.at + CHUNK]
                self.at += len(chunk)
            out = self.inflate.decompress(chunk, CHUNK)
            if self.inflate.eof:
                self.at -= len(self.inflate.unused_data)
            if out:
                self.held += out
                return True
            if not chunk:
                break
        return False

    def until(self, mark: bytes) -> bytes:
        """Everything up to and with ``mark``."""
        while mark not in self.held:
            if not self.more():
                raise ValueError("header without an end")
        found, _, self.held = self.held.partition(mark)
        return found + mark

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in pieces."""
        while size > 0:
            if not self.held and not self.more():
                raise ValueError("record shorter than its Content-Length")
            piece, self.held = self.held[:size], self.held[size:]
            size -= len(piece)
            yield piece


def headers(text: bytes) -> dict[str, str]:
    lines = text.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def number_in(record_id: str | None) -> int | None:
    """The page id in a record id, null in ids of other writers."""
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.removeprefix("-").isdecimal() else None


def read_records(archive: bytes, with_payload: bool) -> Iterator[tuple]:
    """Records of one archive: the columns of FIELDS, the problem if any, and the payload if asked for."""
    source = Inflater(archive)
    while source.next_member():
        fields: dict[str, str] = {}
        try:
            if source.more() or not source.inflate.eof:  # else the member is empty
                fields = headers(source.until(b"\r\n\r\n"))
                if fields["warc-type"] in PAGE_KINDS:
                    yield page_record(source, fields, with_payload)
        except (ValueError, KeyError, zlib.error) as error:
            yield number_in(fields.get("warc-record-id")), None, fields.get("warc-type"), None, None, None, str(error), b""
        source.finish()


def page_record(source: Inflater, fields: dict[str, str], with_payload: bool) -> tuple:
    """The rest of a record whose headers are read."""
    http = source.until(b"\r\n\r\n")
    size, hashed, kept = int(fields["content-length"]) - len(http), hashlib.sha1(), []
    for piece in source.take(size):
        hashed.update(piece)
        if with_payload:
            kept.append(piece)
    if b"".join(source.take(4)) != b"\r\n\r\n":
        raise ValueError("record longer than its Content-Length")
    kind, found = fields["warc-type"], base64.b32encode(hashed.digest()).decode()
    digest = fields.get("warc-payload-digest", f"sha1:{found}" if kind == "response" else "").removeprefix("sha1:")
    full_size = int(headers(http).get("content-length", size))
    problem = "payload differs from its digest" if kind == "response" and found != digest else None
    number, refers_to = number_in(fields.get("warc-record-id")), number_in(fields.get("warc-refers-to"))
    return number, fields.get("warc-target-uri"), kind, refers_to, full_size, digest or None, problem, b"".join(kept)


def read_warc(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """Records of all archives in ``path``: page_id, url, record_type, refers_to, payload_bytes, payload_digest, problem.

    ``with_payload`` adds the payload itself; a revisit has none. Size and digest are those of the full payload.
    """
    archives = spark.read.format("binaryFile").load(path).select("content")
    columns = f"{FIELDS}, problem string, payload binary"
    names = [field.split()[0] for field in columns.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                rows, held = [], 0
                for row in read_records(archive, with_payload):
                    rows.append(row)
                    held += len(row[-1]) + 1_000
                    if held > 16_000_000:
                        yield frame(rows)
                        rows, held = [], 0
                yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        table = pd.DataFrame(rows, columns=names, dtype=object)
        return table.astype({name: "Int64" for name in ("page_id", "refers_to", "payload_bytes")})

    records = archives.mapInPandas(read, columns)
    return records if with_payload else records.drop("payload")
