"""Text files as lines: plain, with byte offsets, and with line numbers.

Files are read recursively; names starting with ``_`` or ``.`` (files
or folders) are hidden and skipped.  A line ends at LF, CR or CRLF; a
final line without terminator counts and an empty file has no lines.
Paths are reported relative to the root folder given, as plain text.

Byte offsets and line numbers are exact however files are split:

1. A small aggregate counts bytes and lines per read split.  A window
   over those per-split rows (one row per split, not per line) gives
   each split its base offset and base line number within its file.
2. The lines are read again with LF as the only separator, so each row
   still carries its CRs and the exact bytes it consumed.  An Arrow
   batch function runs the in-split offsets over the rows, which a read
   task delivers in file order, and cuts rows at any other CR.
   Both passes read the same splits, which are fixed when the frame is made.
3. The per-split bases (checkpointed: one small row per split) are
   joined back; the join copies them to every task when their count is
   within bounds.

No step shuffles the text itself.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.operators.joins import checked_broadcast
from linework.session import hadoop_fs

# Opening a file takes about as long as reading this many bytes.
FILE_OPEN_COST = 128 << 10


def qualified_root(spark: SparkSession, root: str) -> str:
    """The fully qualified, decoded URI of ``root`` without a trailing slash."""
    fs, jpath = hadoop_fs(spark, root)
    return fs.makeQualified(jpath).toUri().getPath().rstrip("/")


def decoded_path(c: Column) -> Column:
    """A file-path URI as plain text (``%20`` becomes a space; ``+`` stays)."""
    return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def _relative(root_path: str) -> Column:
    """Path of the scanned file relative to the root, as plain text."""
    plain = decoded_path(F.col("_metadata.file_path"))
    # Strip the scheme and authority, keep the path part.
    path_part = F.regexp_replace(plain, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.substring(path_part, len(root_path) + 1, 1 << 30)


def file_selection(path_regex: str | None = None, min_size: int | None = None, root_path: str = "") -> Column | None:
    """Predicate on ``_metadata`` choosing files before they are read.

    ``path_regex`` must match the whole relative path; ``min_size`` keeps
    files strictly larger than that many bytes (off when <= 0).
    """
    cond = None
    if path_regex is not None:
        cond = _relative(root_path).rlike(r"\A(?:" + path_regex + r")\z")
    if min_size is not None and min_size > 0:
        size = F.col("_metadata.file_size") > F.lit(min_size)
        cond = size if cond is None else cond & size
    return cond


@contextlib.contextmanager
def split_size(spark: SparkSession, max_bytes: int | None, open_cost: int | None = None):
    """Pack files into read tasks of at most ``max_bytes`` for the enclosed actions."""
    keys = {}
    if max_bytes is not None:
        keys["spark.sql.files.maxPartitionBytes"] = str(max_bytes)
    if open_cost is not None:
        # A zero open cost lets Spark compute a zero split size on tiny inputs.
        keys["spark.sql.files.openCostInBytes"] = str(max(1, open_cost))
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def small_files_together(spark: SparkSession):
    """Let the enclosed actions read many small files in one task.

    Spark counts 4 MB for opening a file, which fills a task with a few
    files however small they are.  A lower cost set by the caller stays.
    """
    usual = spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    return split_size(spark, None, min(usual, FILE_OPEN_COST))


def _reader(spark: SparkSession, root: str, line_sep: str | None):
    r = spark.read.option("recursiveFileLookup", "true")
    if line_sep is not None:
        r = r.option("lineSep", line_sep)
    return r.text(root)


def read_lines(
    spark: SparkSession, root: str, path_regex: str | None = None, min_size: int | None = None
) -> DataFrame:
    """(path, line) of every line of the selected files under ``root``.

    Files failing the path or size test are pruned from the listing and
    never opened.
    """
    rp = qualified_root(spark, root)
    df = _reader(spark, root, None)
    cond = file_selection(path_regex, min_size, rp)
    if cond is not None:
        df = df.where(cond)
    return df.select(_relative(rp).alias("path"), F.col("value").alias("line"))


# ---- exact offsets and line numbers -------------------------------------------

_POS_SCHEMA = "_uri string, _block bigint, _off bigint, _no bigint, line string"


def _in_split_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Running byte offset and line number of each line within its read split.

    Rows arrive in file order within a split, and splits are contiguous
    within a task; the running sums restart when (file, split) changes and
    carry over batch boundaries.
    """
    carry_key = None
    carry_off = 0
    carry_no = 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        uri = batch.column(0)
        block = batch.column(1)
        value = batch.column(2)
        crlf = pc.ends_with(value, "\r").to_numpy(zero_copy_only=False).astype(np.int64)
        body = pc.replace_substring_regex(value, "\r$", "")
        pieces = pc.split_pattern(body, "\r")
        flat = pieces.flatten()
        offsets = pieces.offsets.to_numpy()
        counts = np.diff(offsets)
        nflat = len(flat)
        width = pc.binary_length(flat).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        last = offsets[1:] - 1
        width[last] += crlf
        row_of_piece = np.repeat(np.arange(batch.num_rows), counts)

        n = batch.num_rows
        row_new = np.ones(n, dtype=bool)
        if n > 1:
            changed = pc.or_(
                pc.not_equal(uri.slice(1), uri.slice(0, n - 1)),
                pc.not_equal(block.slice(1), block.slice(0, n - 1)),
            )
            row_new[1:] = changed.to_numpy(zero_copy_only=False)
        first_key = (uri[0].as_py(), block[0].as_py())
        continues = carry_key == first_key
        if continues:
            row_new[0] = False

        # segment id per piece; a new segment starts at the first piece of a new row-key
        piece_new = np.zeros(nflat, dtype=bool)
        piece_new[offsets[:-1][row_new]] = True
        seg = np.cumsum(piece_new)
        csum = np.cumsum(width)
        excl = csum - width
        seg_start = np.zeros(seg[-1] + 1 if nflat else 1, dtype=np.int64)
        seg_no_start = np.zeros_like(seg_start)
        starts = np.flatnonzero(piece_new)
        seg_start[seg[starts]] = excl[starts]
        seg_no_start[seg[starts]] = starts
        off = excl - seg_start[seg]
        no = np.arange(nflat) - seg_no_start[seg]
        if continues:
            head = seg == 0
            off[head] += carry_off
            no[head] += carry_no
        # state for the next batch: the key of the last row and its running totals
        carry_key = (uri[n - 1].as_py(), block[n - 1].as_py())
        if nflat:
            carry_off = int(off[-1] + width[-1])
            carry_no = int(no[-1] + 1)
        yield pa.RecordBatch.from_arrays(
            [
                pc.take(uri, pa.array(row_of_piece)),
                pc.take(block, pa.array(row_of_piece)),
                pa.array(off, pa.int64()),
                pa.array(no, pa.int64()),
                flat,
            ],
            names=["_uri", "_block", "_off", "_no", "line"],
        )


def _planned_once(df: DataFrame) -> DataFrame:
    """``df`` with its read splits fixed now.

    Spark cuts files into splits anew for each action, by settings and by
    the number of executors at that time.  Passes over this frame share
    one set of splits, whatever changes between them.
    """
    spark = df.sparkSession
    rows = df._jdf.queryExecution().toRdd()
    rows.getNumPartitions()
    return DataFrame(spark._jsparkSession.internalCreateDataFrame(rows, df._jdf.schema(), False), spark)


def read_positioned_lines(
    spark: SparkSession, root: str, path_regex: str | None = None, min_size: int | None = None
) -> DataFrame:
    """(path, offset, line_no, line) of every line of the selected files.

    ``offset`` is the byte offset of the line's first byte in its own file
    and ``line_no`` its 0-based number there; both restart in every file.
    """
    rp = qualified_root(spark, root)
    cond = file_selection(path_regex, min_size, rp)

    df = _reader(spark, root, "\n")
    if cond is not None:
        df = df.where(cond)
    with small_files_together(spark):
        scan = _planned_once(
            df.select(
                F.col("_metadata.file_path").alias("_uri"),
                F.col("_metadata.file_block_start").alias("_block"),
                F.col("value"),
            )
        )
    body = F.regexp_replace("value", "\r\\z", "")
    per_split = scan.groupBy("_uri", "_block").agg(
        F.sum(F.octet_length("value") + 1).alias("_bytes"),
        F.sum(F.size(F.split(body, "\r", -1))).alias("_lines"),
    )
    earlier = Window.partitionBy("_uri").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_split.select(
        "_uri",
        "_block",
        F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_base_off"),
        F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_base_no"),
    )
    # One row per split: saved once, so sizing it for the broadcast does
    # not scan the text again.
    bases = bases.checkpoint(eager=True)
    positions = scan.mapInArrow(_in_split_positions, _POS_SCHEMA)
    joined = positions.join(checked_broadcast(bases), ["_uri", "_block"])
    return joined.select(
        _relative_from(F.col("_uri"), rp).alias("path"),
        (F.col("_base_off") + F.col("_off")).alias("offset"),
        (F.col("_base_no") + F.col("_no")).alias("line_no"),
        "line",
    )


def _relative_from(uri: Column, root_path: str) -> Column:
    plain = decoded_path(uri)
    path_part = F.regexp_replace(plain, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.substring(path_part, len(root_path) + 1, 1 << 30)
