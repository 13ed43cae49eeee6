"""Hadoop SequenceFiles of (key, value) pairs.

Rows stay in the JVM on both paths: a DataFrame is viewed as a typed
pair RDD, its values converted to Writables and saved through Hadoop's
SequenceFile output format; reading converts the Writables back and
builds the DataFrame from the JVM RDD.  This keeps 64-bit keys as
``LongWritable`` (Python-side conversion would narrow small numbers to
``IntWritable``) and keeps rows out of Python.  It uses the JVM helpers
PySpark itself uses for Hadoop formats, through the classic (non
Connect) session.

``write_per_file`` writes one SequenceFile per value of a grouping
column (for example one per source text file), in a single job.  Hadoop's
output format writes one file per task, so there tasks encode the pairs
themselves.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from linework.operators.joins import checked_broadcast
from linework.session import arrow_location, hadoop_fs, path_exists
from linework.sources.lines import small_files_together

_WRITABLES = {
    "bigint": "org.apache.hadoop.io.LongWritable",
    "int": "org.apache.hadoop.io.IntWritable",
    "string": "org.apache.hadoop.io.Text",
    "double": "org.apache.hadoop.io.DoubleWritable",
    "boolean": "org.apache.hadoop.io.BooleanWritable",
}
_SPARK_TYPES = {v: k for k, v in _WRITABLES.items()}


def _encoder(jvm, spark_type: str):
    enc = jvm.org.apache.spark.sql.Encoders
    return {"bigint": enc.LONG, "int": enc.INT, "string": enc.STRING, "double": enc.DOUBLE, "boolean": enc.BOOLEAN}[
        spark_type
    ]()


SEQUENCE_FILE_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
MAP_FILE_FORMAT = "org.apache.hadoop.mapreduce.lib.output.MapFileOutputFormat"


def write_pairs(
    spark: SparkSession,
    df: DataFrame,
    out: str,
    key: str = "key",
    value: str = "value",
    output_format: str = SEQUENCE_FILE_FORMAT,
) -> None:
    """Save (key, value) as SequenceFiles under ``out``, one file per partition.

    With ``MAP_FILE_FORMAT`` each partition becomes a MapFile (a sorted
    SequenceFile plus its key index); its keys must then be sorted within
    the partition.
    """
    sc = spark.sparkContext
    jvm = sc._jvm
    kt = df.schema[key].dataType.simpleString()
    vt = df.schema[value].dataType.simpleString()
    enc = jvm.org.apache.spark.sql.Encoders.tuple(_encoder(jvm, kt), _encoder(jvm, vt))
    typed = df.select(key, value)._jdf.__getattr__("as")(enc).rdd()
    to_writable = jvm.org.apache.spark.api.python.JavaToWritableConverter()
    writables = jvm.org.apache.spark.api.python.PythonHadoopUtil.convertRDD(typed, to_writable, to_writable)
    tag = jvm.scala.reflect.ClassTag.AnyRef()
    pairs = jvm.org.apache.spark.api.java.JavaPairRDD.fromRDD(writables, tag, tag)
    cls = jvm.java.lang.Class.forName
    conf = jvm.org.apache.hadoop.conf.Configuration(sc._jsc.hadoopConfiguration())
    # Tasks move their files into place at task commit; the job commit
    # then has no per-file renames left to do.
    conf.set("mapreduce.fileoutputcommitter.algorithm.version", "2")
    pairs.saveAsNewAPIHadoopFile(
        out,
        cls(_WRITABLES[kt]),
        cls(_WRITABLES[vt]),
        cls(output_format),
        conf,
    )


TASK_BYTES = 64 << 20  # what one task reads
_LONGEST_HEADER = 512  # more than the magic bytes and two class names take


def header_types(head: bytes) -> tuple[str, str]:
    """Spark types of the key and value classes named in the first bytes of a SequenceFile."""
    if head[:3] != b"SEQ" or len(head) < 6:
        raise ValueError("not a SequenceFile")
    end = 5 + head[4]  # a class name follows its length
    names = head[5:end].decode(), head[end + 1 : end + 1 + head[end]].decode()
    if not all(n in _SPARK_TYPES for n in names):
        raise ValueError(f"pairs of {names[0]} and {names[1]} can't be read as columns")
    return _SPARK_TYPES[names[0]], _SPARK_TYPES[names[1]]


def _read_headers(uri: str, base: str, root_length: int):
    """A task function giving the types in each file's header; files are named by their Hadoop paths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.fs as pafs

        fs, _ = pafs.FileSystem.from_uri(uri)
        for batch in batches:
            found = set()
            for path in batch.column(0).to_pylist():
                with fs.open_input_file(base + path[root_length:]) as file:
                    try:
                        found.add(header_types(file.read(_LONGEST_HEADER)))
                    except ValueError as e:
                        raise ValueError(f"{path}: {e}") from None
            columns = [pa.array([t[i] for t in found], pa.string()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "value"])

    return run


def stored_types(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """The different (key, value) types of the SequenceFiles under ``path``.

    Tasks read the header of every file; only the different pairs of types
    reach the driver.  Hidden and empty files don't count.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    # A MapFile folder is read through its data file; its index has other types.
    files = files.where((F.col("length") > 0) & ~F.col("path").endswith("/index")).select("path")
    fs, jpath = hadoop_fs(spark, path)
    root = fs.makeQualified(jpath).toString()
    types = files.mapInArrow(_read_headers(*arrow_location(spark, path), len(root)), "key string, value string")
    with small_files_together(spark):
        return sorted(tuple(r) for r in types.distinct().collect())


def _common_type(types: set[str]) -> str:
    """The type that holds the values of all ``types`` exactly."""
    if len(types) == 1:
        return next(iter(types))
    return {("bigint", "int"): "bigint", ("double", "int"): "double"}.get(tuple(sorted(types)), "string")


def read_pairs(spark: SparkSession, path: str, with_file: bool = True) -> DataFrame:
    """(file, key, value) of every pair in the SequenceFiles under ``path``, recursively.

    Key and value types come from the headers of all files.  Where these
    differ, a column gets the type that holds all its values exactly: the
    wider number type, or else their text.  ``file`` is the plain-text path
    (with scheme) of the SequenceFile each pair came from.
    """
    sc = spark.sparkContext
    jvm = sc._jvm
    types = stored_types(spark, path)
    if not types:
        raise FileNotFoundError(f"no SequenceFile under {path}")
    wanted = {"key": _common_type({k for k, _ in types}), "value": _common_type({v for _, v in types})}
    mixed = len(types) > 1
    kt, vt = ("string", "string") if mixed else types[0]
    conf = jvm.org.apache.hadoop.conf.Configuration(sc._jsc.hadoopConfiguration())
    conf.set("mapreduce.input.fileinputformat.input.dir.recursive", "true")
    conf.set("mapreduce.input.fileinputformat.list-status.num-threads", "16")
    cls = jvm.java.lang.Class.forName
    raw = sc._jsc.newAPIHadoopFile(
        path,
        cls("org.apache.hadoop.mapreduce.lib.input.SequenceFile" + ("AsText" if mixed else "") + "InputFormat"),
        cls(_WRITABLES[kt]),
        cls(_WRITABLES[vt]),
        conf,
    )
    # Each file is a split of its own; small ones are read many to a task.
    fs, jpath = hadoop_fs(spark, path)
    tasks = max(4 * sc.defaultParallelism, fs.getContentSummary(jpath).getLength() // TASK_BYTES)
    raw = raw.coalesce(min(tasks, max(1, raw.getNumPartitions())))
    ser_conf = sc._jsc.broadcast(jvm.org.apache.spark.util.SerializableConfiguration(sc._jsc.hadoopConfiguration()))
    to_java = jvm.org.apache.spark.api.python.WritableToJavaConverter(ser_conf)
    javas = jvm.org.apache.spark.api.python.PythonHadoopUtil.convertRDD(raw.rdd(), to_java, to_java)
    enc = jvm.org.apache.spark.sql.Encoders.tuple(_encoder(jvm, kt), _encoder(jvm, vt))
    pairs = DataFrame(spark._jsparkSession.createDataset(javas, enc).toDF(), spark).toDF("key", "value")
    # The Hadoop scan records the file of the split each task reads; it is
    # taken in the same stage, directly above the scan.
    file = [F.input_file_name().alias("file")] if with_file else []
    return pairs.select(*file, *[F.col(c).cast(t).alias(c) for c, t in wanted.items()])


_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def dense_numbers(df: DataFrame, out: str) -> DataFrame:
    """``df`` with ``out`` = 0, 1, 2, ... (BIGINT) in its order, computed without a single-task sort.

    Row ids are pinned by a checkpoint; the rows per partition (one small
    row per partition) are prefix-summed and each row's index within its
    partition is added.
    """
    pinned = df.withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    parts = pinned.withColumns(
        {"_part": F.shiftright("_rid", _ROW_BITS), "_idx": F.col("_rid").bitwiseAND((1 << _ROW_BITS) - 1)}
    )
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    numbered = parts.join(checked_broadcast(bases), "_part")
    return numbered.withColumn(out, F.col("_base") + F.col("_idx")).drop(
        "_rid", "_part", "_idx", "_base"
    ).checkpoint(eager=True)


def _vint(n: int) -> bytes:
    """A length as Hadoop writes it: one byte up to 127, else the number of bytes and then these."""
    if n <= 127:
        return bytes([n])
    size = (n.bit_length() + 7) // 8
    return bytes([256 - 112 - size]) + n.to_bytes(size, "big")


def _text(value: str) -> bytes:
    data = value.encode("utf-8")
    return _vint(len(data)) + data


_ENCODERS = {
    "bigint": partial(struct.pack, ">q"),
    "int": partial(struct.pack, ">i"),
    "double": partial(struct.pack, ">d"),
    "boolean": partial(struct.pack, ">?"),
    "string": _text,
}
_SYNC_BYTES = 100 * 1024  # a reader that starts inside a file looks for the next mark


def _write_files(uri: str, base: str, kinds: tuple[str, str], suffix: str):
    """A task function writing a file for each group; a group's pairs follow each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.fs as pafs

        fs, _ = pafs.FileSystem.from_uri(uri)
        encode_key, encode_value = (_ENCODERS[k] for k in kinds)
        group, out, target, hidden, files = None, None, "", "", 0

        def close() -> None:
            # Files get their names once complete, so an attempt that fails leaves none behind.
            if out is not None:
                out.close()
                fs.move(hidden, target)

        for batch in batches:
            for name, key, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if name != group:
                    close()
                    group, target, files = name, base + name + suffix, files + 1
                    folder, last = target.rsplit("/", 1)
                    hidden = f"{folder}/.{last}.{uuid.uuid4().hex}"
                    fs.create_dir(folder, recursive=True)
                    out, mark = fs.open_output_stream(hidden, buffer_size=1 << 16), uuid.uuid4().bytes
                    # Version 6, the two classes, no compression and no metadata.
                    unsynced = out.write(b"SEQ\x06" + b"".join(_text(_WRITABLES[k]) for k in kinds) + bytes(6) + mark)
                if unsynced >= _SYNC_BYTES:
                    out.write(b"\xff\xff\xff\xff" + mark)
                    unsynced = 0
                k, v = encode_key(key), encode_value(value)
                unsynced += out.write(struct.pack(">ii", len(k) + len(v), len(k)) + k + v)
        close()
        yield pa.RecordBatch.from_arrays([pa.array([files], pa.int64())], names=["files"])

    return run


def write_per_file(
    spark: SparkSession, df: DataFrame, out: str, group: str = "path", key: str = "key", value: str = "value",
    suffix: str = ".seq",
) -> int:
    """Write one SequenceFile per ``group`` value, at ``out`` + group + ``suffix``, and return their number.

    ``out`` must not exist.  One shuffle brings each group's pairs
    together, in key order.  A task writes many files one after the other,
    because a task for each would take longer to start than to write.
    """
    if path_exists(spark, out):
        raise FileExistsError(out)
    pairs = df.where(F.col(group).isNotNull()).select(group, key, value)
    kinds = tuple(pairs.schema[c].dataType.simpleString() for c in (key, value))
    laid = pairs.repartition(group).sortWithinPartitions(group, key)
    written = laid.mapInArrow(_write_files(*arrow_location(spark, out), kinds, suffix), "files bigint")
    return written.agg(F.sum("files")).first()[0] or 0
