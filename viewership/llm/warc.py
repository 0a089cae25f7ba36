"""Web archives (WARC 1.1) that are written with an index and read through it.

Every task writes one archive of gzip members, a member for each record, and returns an
index row for each: file, offset, length, URL and payload digest. Readers choose records
from the index. Their byte ranges are sorted within each file, and neighbours become one
read. A page whose payload is in the archive already is a revisit record, which names the
record that has it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewership.llm.files import open_folder, write_file
from viewership.session import checkpoint_root

INDEX = "file string, offset long, length long, url string, payload_digest string, page_id long"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def mark_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """`pages` (page_id, url, html) as page_id, url, payload and refers_to. Of pages with
    equal payloads of at least min_bytes, all but that with the largest page_id refer to
    it. A null page is an empty payload; a null page_id counts as the smallest."""
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("sha1", F.sha1("payload"))
    held = (pages.where(F.octet_length("payload") >= min_bytes).groupBy("sha1")
            .agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1").drop("n"))
    other = ~F.col("page_id").eqNullSafe(F.col("latest"))
    return pages.join(held, "sha1", "left").select("page_id", "url", "payload", F.when(other, F.col("latest")).alias("refers_to"))


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
            "WARC-Date": date, "WARC-Target-URI": url and "".join(url.split()), "WARC-Payload-Digest": f"sha1:{digest}",
            "WARC-Refers-To": refers_to is not None and f"<urn:page:{refers_to}>",
            "WARC-Profile": refers_to is not None and PROFILE,
            "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", compresslevel=5, mtime=0)


def _page(uri: str | None) -> int | None:
    name = (uri or "None>").rpartition(":")[2].rstrip(">")
    return None if name == "None" else int(name)


def _parse(member: bytes) -> tuple:
    """The columns of RECORD from one gzip member."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    revisit = fields["WARC-Type"] == "revisit"
    return (_page(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"],
            _page(fields.get("WARC-Refers-To")), None if revisit else payload)


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes the result of mark_revisits() to archives in `folder`; returns their index.
    `date` is the capture time given to all records."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"part-{task.partitionId():06d}.warc.gz"
        rows: list[tuple] = []

        def members() -> Iterator[bytes]:
            offset = 0
            for batch in batches:
                for page_id, url, payload, refers_to in zip(*(batch[c] for c in ("page_id", "url", "payload", "refers_to"))):
                    payload = payload.as_py()
                    member = _record(page_id.as_py(), url.as_py(), payload, refers_to.as_py(), date)
                    rows.append((name, offset, len(member), url.as_py(), hashlib.sha1(payload).hexdigest(), page_id.as_py()))
                    offset += len(member)
                    yield member

        write_file(folder, name, members(), task.taskAttemptId())
        if rows:
            types = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             ["file", "offset", "length", "url", "payload_digest", "page_id"])

    return records.mapInArrow(write, INDEX).checkpoint()


def read_records(selected: DataFrame, folder: str, gap: int = 1 << 16, read_bytes: int = 1 << 23,
                 task_bytes: int = 1 << 24) -> DataFrame:
    """The records of the selected index rows. Ranges at most `gap` bytes apart are read
    together, up to `read_bytes` at a time. A task reads about `task_bytes`."""
    tasks = 1 + (selected.agg(F.sum("length")).first()[0] or 0) // task_bytes
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            names, offset, length = (np.asarray(batch[c]) for c in ("file", "offset", "length"))
            first = 0
            while first < len(names):
                last = first + 1
                while (last < len(names) and names[last] == names[first] and offset[last] - offset[last - 1] - length[last - 1] <= gap
                       and offset[last] + length[last] - offset[first] <= read_bytes):
                    last += 1
                with system.open_input_file(f"{path}/{names[first]}") as f:
                    data = f.read_at(int(offset[last - 1] + length[last - 1] - offset[first]), int(offset[first]))
                at = offset[first:last] - offset[first]
                found = [_parse(data[a:a + n]) for a, n in zip(at, length[first:last])]
                types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)],
                                                 ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])
                first = last

    return (selected.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset")
            .sortWithinPartitions("file", "offset").mapInArrow(read, RECORD))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All `pages` written to archives, and what the archives say about each."""
    folder = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    index = write_archives(mark_revisits(spark.read.parquet(f"{root}/pages.parquet")), folder)
    return read_records(index, folder).drop("payload")
