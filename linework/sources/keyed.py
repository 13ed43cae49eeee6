"""A table with one row per key, kept in storage and merged piece by piece.

Rows are spread over a fixed number of parts by a hash of their key.  A
merge reads the parts that its keys fall into, finds which of its rows
are newer than the stored ones, and writes new versions of just the parts
that change::

    root/parts=64/merge=3/part=17/*.parquet

The newest finished merge that holds a part gives its rows, so readers
see each part as a whole, before or after a merge.  One merge may run at
a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.session import hadoop_fs, new_run_dir


def _numbers(spark: SparkSession, folder: str, name: str, finished: bool = False) -> list[int]:
    """The numbers N of the subfolders ``name=N``, ascending; only those that a job ended if ``finished``."""
    fs, path = hadoop_fs(spark, folder)
    if not fs.exists(path):
        return []
    found = [s.getPath() for s in fs.listStatus(path) if s.getPath().getName().startswith(f"{name}=")]
    return sorted(int(p.getName().split("=")[1]) for p in found if not finished or fs.exists(p.suffix("/_SUCCESS")))


def _newest(spark: SparkSession, base: str) -> dict[int, int]:
    """For each stored part the merge that wrote it last."""
    return {part: m for m in _numbers(spark, base, "merge", finished=True) for part in _numbers(spark, f"{base}/merge={m}", "part")}


def _read(spark: SparkSession, base: str, parts: dict[int, int]) -> DataFrame:
    folders = [f"{base}/merge={m}/part={p}" for p, m in parts.items()]
    return spark.read.option("basePath", base).parquet(*folders).drop("merge")


def read(spark: SparkSession, root: str) -> DataFrame | None:
    """The table's rows, or None before anything was merged."""
    for n in _numbers(spark, root, "parts"):
        parts = _newest(spark, f"{root}/parts={n}")
        if parts:
            return _read(spark, f"{root}/parts={n}", parts).drop("part")
    return None


def _same(left: str, right: str, keys: Sequence[str]) -> Column:
    """Equality of all keys, null being equal to null."""
    same = F.lit(True)
    for k in keys:
        same &= F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
    return same


def merge(spark: SparkSession, root: str, rows: DataFrame, keys: Sequence[str], order: Sequence[str], n_parts: int = 64) -> int:
    """Merge ``rows`` into the table under ``root``; returns how many parts were rewritten.

    Of all rows with equal ``keys`` ever merged, the one with the greatest
    ``order`` columns stays, whole and with its nulls (a null orders
    first).  So neither the order of merges nor repeating one matters.
    ``n_parts`` is fixed by the first merge; choose it so that a part fits
    one task.  Columns must be the same in every merge, and none may be
    named ``part`` or ``merge``.
    """
    n_parts = (_numbers(spark, root, "parts") or [n_parts])[0]
    base = f"{root}/parts={n_parts}"
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in rows.columns]), F.struct(*order)).alias("_r"))
    part = F.pmod(F.xxhash64(*keys), F.lit(n_parts)).cast("int")
    staged = new_run_dir(spark, "merge-rows")
    newest.select("_r.*").withColumn("part", part).write.parquet(staged)
    fresh = spark.read.parquet(staged)
    stored = _newest(spark, base)
    touched = {r["part"] for r in fresh.select("part").distinct().collect()}
    old = {p: m for p, m in stored.items() if p in touched}
    if old:
        now = _read(spark, base, old).select("part", *keys, F.struct(*order).alias("_seen"))
        same = _same("f", "t", keys) & (F.col("f.part") == F.col("t.part"))
        newer = F.col("t._seen").isNull() | (F.struct(*[F.col(f"f.{c}") for c in order]) > F.col("t._seen"))
        changed = new_run_dir(spark, "merge-changes")
        fresh.alias("f").join(now.alias("t"), same, "left").where(newer).select("f.*").write.parquet(changed)
        fresh = spark.read.schema(fresh.schema).parquet(changed)
        touched = {r["part"] for r in fresh.select("part").distinct().collect()}
        old = {p: m for p, m in old.items() if p in touched}
    if not touched:
        return 0
    merged = fresh
    if old:
        same = _same("t", "f", keys) & (F.col("t.part") == F.col("f.part"))
        merged = _read(spark, base, old).alias("t").join(fresh.alias("f"), same, "left_anti").unionByName(fresh)
    number = max(_numbers(spark, base, "merge"), default=-1) + 1
    merged.repartition("part").write.partitionBy("part").parquet(f"{base}/merge={number}")
    return len(touched)
