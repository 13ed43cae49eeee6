"""Session helpers: a local session for tests and a shared scratch root.

Jobs that write intermediate or output folders place them under the
folder named by ``spark.checkpoint.dir``, which on a cluster is a
shared file system every executor can reach.  A local temporary folder
is used only when the session has none (local runs and tests).
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

BATCH_BYTES = 4 << 20


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library expects."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("linework")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for job-owned intermediate data.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set and the master is local does it create a
    local one and register it as the checkpoint folder, so later
    ``checkpoint()`` calls agree; on a cluster it asks for the setting.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linework-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path under the scratch root."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def small_batches(spark: SparkSession) -> None:
    """Hands rows to Python tasks ``BATCH_BYTES`` at a time from now on, unless the session sets a limit of its own.

    By default a batch holds 10,000 rows.  With long texts that takes
    hundreds of MB beside the heap, in the JVM and again in Python.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(BATCH_BYTES))


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem serving ``path`` (driver-side metadata calls only)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def arrow_location(spark: SparkSession, path: str) -> tuple[str, str]:
    """(uri, base) of ``path`` for Arrow's file systems, which tasks can open without a JVM.

    ``pyarrow.fs.FileSystem.from_uri(uri)`` gives the file system, and
    ``base`` is how that file system names ``path``.
    """
    import pyarrow.fs as pafs

    fs, jpath = hadoop_fs(spark, path)
    uri = fs.makeQualified(jpath).toUri()
    # Arrow takes local paths as they are, and knows S3 by one scheme only.
    uri = uri.getPath() if uri.getScheme() == "file" else re.sub(r"^s3[an]:", "s3:", uri.toString())
    return uri, pafs.FileSystem.from_uri(uri)[1].rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))
