"""Web archives (WARC) as a Spark data source.

``spark.read.format("warc").load(folder)`` gives a row per record, and
``df.write.format("warc").save(folder)`` writes one archive per task.
Conditions on the record's headers are checked before its payload is
read; payloads that nobody asked for are skipped.  Call ``register``
once per session.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import operator
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql import datasource as D
from pyspark.sql.types import StructType

SCHEMA = (
    "record_type string, record_id string, target_uri string, record_date string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "record_date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_TESTS = {
    D.EqualTo: operator.eq,
    D.GreaterThan: operator.gt,
    D.GreaterThanOrEqual: operator.ge,
    D.LessThan: operator.lt,
    D.LessThanOrEqual: operator.le,
    D.In: lambda a, b: a in b,
    D.StringStartsWith: lambda a, b: a.startswith(b),
    D.StringEndsWith: lambda a, b: a.endswith(b),
    D.StringContains: lambda a, b: b in a,
}


def register(spark: SparkSession) -> None:
    """Makes the ``warc`` format known and lets Spark hand its conditions down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(record: dict, date: str) -> bytes:
    """One archive record; a revisit holds the HTTP head of its payload alone."""
    payload = record["payload"] or b""
    revisit = record["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    values = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": record.get("target_uri"),
        "WARC-Payload-Digest": "sha1:" + payload_digest(payload),
        "WARC-Refers-To": f"<{record['refers_to']}>" if record.get("refers_to") else None,
        "WARC-Profile": _REVISIT if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    # A line break inside a value would end its header.
    lines = [f"{k}: {v.replace('\r', '%0D').replace('\n', '%0A')}\r\n" for k, v in values.items() if v is not None]
    return ("WARC/1.1\r\n" + "".join(lines) + "\r\n").encode() + body + b"\r\n\r\n"


def _head(stream) -> dict[str, str]:
    """Header lines up to the blank one, by lower-case name."""
    found: dict[str, str] = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_records(stream, wanted, with_payload: bool) -> Iterator[dict]:
    """Records whose headers pass ``wanted``; the others' contents are stepped over."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the blank lines between records
        head = _head(stream)
        end = stream.tell() + int(head.get("content-length", 0))
        record = {column: head.get(name.lower()) for column, name in _HEADERS.items()}
        for column in ("record_id", "refers_to"):
            record[column] = record[column] and record[column].strip("<>")
        record["payload_digest"] = record["payload_digest"] and record["payload_digest"].removeprefix("sha1:")
        record |= {"payload_bytes": None, "payload": None}
        if wanted(record):
            if head.get("content-type", "").startswith("application/http"):
                stream.readline()
                length = _head(stream).get("content-length")
            else:
                length = end - stream.tell()
            if with_payload and record["record_type"] != "revisit":
                record["payload"] = stream.read(end - stream.tell())
                length = len(record["payload"])
                if record["payload_digest"] not in (None, payload_digest(record["payload"])):
                    raise ValueError(f"the payload of {record['record_id']} does not match its digest")
            record["payload_bytes"] = None if length is None else int(length)
            yield record
        stream.seek(end)


@dataclass
class _File(D.InputPartition):
    path: str


@dataclass
class _Written(D.WriterCommitMessage):
    name: str | None


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


class WarcReader(D.DataSourceReader):
    def __init__(self, path: str, schema: StructType) -> None:
        self.path, self.columns, self.tests = path, schema.names, []
        self.types = pa.schema([(f.name, _ARROW[f.dataType.simpleString()]) for f in schema])

    def pushFilters(self, filters: list[D.Filter]) -> Iterable[D.Filter]:
        for f in filters:
            column = getattr(f, "attribute", (None,))
            if len(column) == 1 and column[0] in _HEADERS and (type(f) in _TESTS or isinstance(f, D.IsNotNull)):
                self.tests.append(f)
            else:
                yield f

    def wanted(self, record: dict) -> bool:
        """Whether the headers pass every condition; a missing header passes none."""
        for f in self.tests:
            value = record[f.attribute[0]]
            if value is None or not (isinstance(f, D.IsNotNull) or _TESTS[type(f)](value, f.value)):
                return False
        return True

    def partitions(self) -> list[_File]:
        store, root = _store(self.path)
        files = store.get_file_info(fs.FileSelector(root, recursive=True))
        # Spark asks for at least one partition.
        return [_File(f.path) for f in files if f.is_file and f.path.endswith((".warc", ".warc.gz"))] or [_File("")]

    def read(self, partition: _File) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        store, _ = _store(self.path)
        with store.open_input_file(partition.path) as raw:
            stream = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else raw
            held, size = [], 0
            for record in read_records(stream, self.wanted, "payload" in self.columns):
                held.append({c: record[c] for c in self.columns})
                size += len(record["payload"] or b"") + 500
                if size > 8 << 20:
                    yield pa.RecordBatch.from_pylist(held, schema=self.types)
                    held, size = [], 0
            if held:
                yield pa.RecordBatch.from_pylist(held, schema=self.types)


_ARROW = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}


class WarcWriter(D.DataSourceArrowWriter):
    """Writes beside the folder's archives first; a task's file moves in when the job commits."""

    def __init__(self, path: str) -> None:
        self.path, self.job = path, uuid.uuid4().hex[:12]
        self.date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        store, root = _store(self.path)
        stream, name = None, f"{uuid.uuid4().hex}.warc.gz"
        for batch in iterator:
            for record in batch.to_pylist():
                if stream is None:
                    store.create_dir(f"{root}/_{self.job}", recursive=True)
                    stream = store.open_output_stream(f"{root}/_{self.job}/{name}.part", compression=None)
                # Every record is a gzip member of its own, so archives can be cut and joined.
                stream.write(gzip.compress(encode_record(record, self.date), 1, mtime=0))
        if stream is None:
            return _Written(None)
        stream.close()
        return _Written(name)

    def commit(self, messages: list[_Written | None]) -> None:
        store, root = _store(self.path)
        store.create_dir(root, recursive=True)
        for m in messages:
            if m and m.name:
                store.move(f"{root}/_{self.job}/{m.name}.part", f"{root}/{m.name}")

    def abort(self, messages: list[_Written | None]) -> None:
        """Unfinished files keep a name that no reader looks at."""


class WarcSource(D.DataSource):
    """``record_type``, ``record_id`` and ``payload`` are needed for writing; see ``SCHEMA`` for reading.

    A schema without ``payload`` reads headers alone.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; choose a new folder and mode('append')")
        return WarcWriter(self.options["path"])
