"""A keyed table that every micro-batch of a stream is merged into.

Rows are spread over a fixed number of parts by their key.  For each
micro-batch a task merges the new rows of one part with the stored ones
and writes the part anew; the commit then names, under the micro-batch's
number, the file that holds each part::

    root/parts/7/<unique name>.parquet
    root/commits/000000000012.json

Readers take the newest commit, so they see each micro-batch as a whole or
not at all.  A micro-batch that Spark repeats after a restart finds its
commit and changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as D
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from linework.session import arrow_location
from linework.streaming.population import start_append


@dataclass
class PartFile(D.WriterCommitMessage):
    """The file that now holds a part; none if the part had no new rows."""

    part: int
    path: str | None


def _newest_commit(files: fs.FileSystem, base: str) -> tuple[int, dict[int, str]]:
    """The number of the last commit and the file of each part; -1 and none before the first."""
    found = files.get_file_info(fs.FileSelector(f"{base}/commits", allow_not_found=True))
    numbers = [int(f.base_name[:-5]) for f in found if f.base_name.endswith(".json")]
    if not numbers:
        return -1, {}
    with files.open_input_stream(_commit_path(base, max(numbers))) as stream:
        return max(numbers), {int(p): path for p, path in json.loads(stream.read()).items()}


def _commit_path(base: str, number: int) -> str:
    return f"{base}/commits/{number:012d}.json"


class UpsertWriter(D.DataSourceStreamArrowWriter):
    """Merges one micro-batch after the other; each task holds one part."""

    def __init__(self, uri: str, base: str, key: str):
        self.uri, self.base, self.key = uri, base, key

    def write(self, iterator: Iterator[pa.RecordBatch]) -> PartFile:
        part = TaskContext.get().partitionId()
        batches = [b for b in iterator if b.num_rows]
        if not batches:
            return PartFile(part, None)
        files, _ = fs.FileSystem.from_uri(self.uri)
        rows = pa.Table.from_batches(batches)
        stored = _newest_commit(files, self.base)[1].get(part)
        if stored:
            with files.open_input_file(stored) as source:
                old = pq.read_table(source)
            replaced = pc.is_in(old[self.key], value_set=rows[self.key].combine_chunks())
            rows = pa.concat_tables([old.filter(pc.invert(replaced)), rows.cast(old.schema)])
        folder = f"{self.base}/parts/{part}"
        files.create_dir(folder, recursive=True)
        path = f"{folder}/{uuid.uuid4().hex}.parquet"
        with files.open_output_stream(path) as sink:
            pq.write_table(rows, sink)
        return PartFile(part, path)

    def commit(self, messages: list[PartFile], batchId: int) -> None:
        files, _ = fs.FileSystem.from_uri(self.uri)
        last, parts = _newest_commit(files, self.base)
        if batchId <= last:
            return
        parts |= {m.part: m.path for m in messages if m.path}
        files.create_dir(f"{self.base}/commits", recursive=True)
        # A commit is complete as soon as readers can see its name.
        hidden = f"{self.base}/commits/.{uuid.uuid4().hex}"
        with files.open_output_stream(hidden) as sink:
            sink.write(json.dumps(parts).encode())
        files.move(hidden, _commit_path(self.base, batchId))

    def abort(self, messages: list[PartFile], batchId: int) -> None:
        """Nothing to undo: files that no commit names are never read."""


class UpsertSource(D.DataSource):
    @classmethod
    def name(cls) -> str:
        return "upsert"

    def streamWriter(self, schema: StructType, overwrite: bool) -> UpsertWriter:
        return UpsertWriter(self.options["uri"], self.options["base"], self.options["key"])


def start_upsert(
    changes: DataFrame, root: str, checkpoint: str, key: str, n_parts: int = 8, **options
) -> StreamingQuery:
    """Start merging a stream of changed rows into the table under ``root``.

    A micro-batch may hold a key once; its row replaces the stored one.
    ``n_parts`` must stay the same for a table; choose it so that a part
    fits one task.  A table belongs to one ``checkpoint``, whose numbers
    its commits carry.  ``options`` are those of ``start_append``.
    """
    spark = changes.sparkSession
    spark.dataSource.register(UpsertSource)
    uri, base = arrow_location(spark, root)
    # Rows straight from a stateful Python function can't be shuffled; packing them copies them first.
    packed = changes.select(F.struct("*").alias("row")).repartition(n_parts, F.col(f"row.{key}"))
    return start_append(packed.select("row.*"), None, checkpoint, fmt="upsert", uri=uri, base=base, key=key, **options)


def read_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The table after its last complete micro-batch; None before the first."""
    uri, base = arrow_location(spark, root)
    parts = _newest_commit(fs.FileSystem.from_uri(uri)[0], base)[1]
    if not parts:
        return None
    return spark.read.parquet(*[root.rstrip("/") + path[len(base):] for path in parts.values()])
