"""Running population totals over city files landing in a folder.

Sources pick up each new file once (progress is kept in the query's
checkpoint); lines are validated with the shared batch rule.  State is
one running total per country code, kept in the checkpointed state
store, so a restarted query continues from its saved totals.

All outputs are append-only streams written to a caller-chosen sink
(``start_append``); with Spark's file sinks each micro-batch is
committed exactly once:

* ``valid_cities``: the passing lines (stateless);
* ``population_changes``: after each micro-batch, the new total of every
  code that changed, with a per-code ``version`` that grows by one per
  change, so the latest total of a code is the row with its highest
  version;
* ``running_totals``: one row per valid line with the total so far.

``apply_changes`` merges such a change log into a keyed table, one
snapshot per merge; replaying already applied changes leaves it equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from linework.functions import field, parse_long, strip_line_terminator
from linework.session import hadoop_fs
from linework.sources.lines import decoded_path
from linework.streaming.rules import stream_fields, valid_stream_line

# Spark skips files much older than the newest one it has seen (a week by
# default).  Late deliveries count here, so no file is ever too old.
ANY_AGE = "36500d"

STATE_SCHEMA = T.StructType([T.StructField("total", T.LongType()), T.StructField("version", T.LongType())])
CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("countryCode", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("version", T.LongType()),
    ]
)
RUNNING_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("countryCode", T.StringType()),
        T.StructField("total", T.LongType()),
    ]
)


def landed_text(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of (file, city): the base name of each landed file and each of its lines.

    Lines end at LF, CR or CRLF; files are picked up once, oldest first.
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(folder)
    base = F.regexp_extract(decoded_path(F.col("_metadata.file_path")), r"([^/]*)$", 1)
    return df.select(base.alias("file"), F.col("value").alias("city"))


def landed_records(
    spark: SparkSession, folder: str, schema: T.StructType | str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of line records (for example file, seq, line, landed_at) from Parquet landing files."""
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def valid_cities(lines: DataFrame, line: str = "city", keep: tuple[str, ...] = ()) -> DataFrame:
    """(countryCode, city) of lines with 7+ fields and a 64-bit integer field 4."""
    text = strip_line_terminator(line)
    f = stream_fields(text)
    return lines.where(valid_stream_line(text)).select(
        *keep, field(f, 0).alias("countryCode"), text.alias("city")
    )


def _with_population(valid: DataFrame, line: str = "city") -> DataFrame:
    return valid.withColumn("population", parse_long(field(stream_fields(F.col(line)), 4)))


def _in_range(total: int, code: str) -> int:
    """``total``, or an error when it no longer fits 64 bits."""
    if not -(1 << 63) <= total < 1 << 63:
        raise OverflowError(f"the population total of {code!r} exceeds 64 bits")
    return total


def _partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each batch's sum per code, as sums of upper and lower halves, which can't wrap."""
    for pdf in batches:
        v = pdf["population"].astype("int64")
        halves = pd.DataFrame({"countryCode": pdf["countryCode"], "high": v // (1 << 32), "low": v % (1 << 32)})
        yield halves.groupby("countryCode", as_index=False, dropna=False).sum()


def _changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    total, version = state.get if state.exists else (0, 0)
    for pdf in batches:
        total += (int(pdf["high"].sum()) << 32) + int(pdf["low"].sum())
    total = _in_range(total, key[0])
    version += 1
    state.update((total, version))
    yield pd.DataFrame({"countryCode": [key[0]], "population": [total], "version": [version]})


def population_changes(valid: DataFrame, line: str = "city") -> DataFrame:
    """After each micro-batch, (countryCode, population, version) of every changed code.

    Lines are summed per code before the shuffle, so a code holding most of
    them sends one row per Arrow batch to its state.
    """
    rows = _with_population(valid, line).select("countryCode", "population")
    sums = rows.mapInPandas(_partial_sums, "countryCode string, high bigint, low bigint")
    return sums.groupBy("countryCode").applyInPandasWithState(
        _changes, CHANGE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def _running(order: tuple[str, ...]):
    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        total, version = state.get if state.exists else (0, 0)
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(list(order), kind="stable")
        running = pdf["population"].astype(object).cumsum() + total  # Python integers, which don't wrap
        _in_range(running.min(), key[0])
        _in_range(running.max(), key[0])
        total = int(running.iloc[-1])
        state.update((total, version + 1))
        yield pd.DataFrame(
            {"file": pdf["file"], "seq": pdf["seq"], "countryCode": key[0], "total": running.astype("int64")}
        )

    return run


def running_totals(
    records: DataFrame, line: str = "line", order: tuple[str, ...] = ("landed_at", "file", "seq")
) -> DataFrame:
    """(file, seq, countryCode, total) for every valid line, total up to and including it.

    Within a micro-batch a code's lines are ordered by ``order``; files
    must arrive in that order across micro-batches.  A code's lines of
    one micro-batch are held together, bounded by the trigger size.
    """
    valid = valid_cities(records, line, keep=tuple(c for c in {*order, "file", "seq"}))
    rows = _with_population(valid, "city").select(*dict.fromkeys((*order, "file", "seq")), "countryCode", "population")
    return rows.groupBy("countryCode").applyInPandasWithState(
        _running(order), RUNNING_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def start_append(
    stream: DataFrame,
    out: str | None,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = True,
    name: str | None = None,
    state_partitions: int | None = None,
    **options: str,
) -> StreamingQuery:
    """Append ``stream`` to the caller's sink (a format plus options), exactly once per micro-batch.

    File formats commit each micro-batch through the sink's own log; other
    append sinks (for example a message bus) take their usual options.
    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running and picks up new files as they arrive.
    ``state_partitions`` sets the number of state-store partitions of a new
    query (a restarted query keeps the number in its checkpoint); the
    session setting is changed only while the query starts.
    """
    writer = stream.writeStream.format(fmt).option("checkpointLocation", checkpoint).outputMode("append")
    for key, value in options.items():
        writer = writer.option(key, value)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    spark = stream.sparkSession
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    if state_partitions is not None:
        spark.conf.set(key, str(state_partitions))
    try:
        return writer.start(out) if out is not None else writer.start()
    finally:
        spark.conf.set(key, previous)


def latest_totals(changes: DataFrame) -> DataFrame:
    """The current (countryCode, population) from a change log: each code's highest version."""
    return changes.groupBy("countryCode").agg(F.max_by("population", "version").alias("population"))


# ---- keyed table maintained from a change log --------------------------------------


def _snapshots(spark: SparkSession, root: str) -> list[int]:
    fs, jroot = hadoop_fs(spark, root)
    if not fs.exists(jroot):
        return []
    done = []
    for st in fs.listStatus(jroot):
        name = st.getPath().getName()
        if name.startswith("snapshot-") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            done.append(int(name[len("snapshot-"):]))
    return sorted(done)


def read_keyed_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed snapshot of a keyed table, or None before the first merge."""
    snaps = _snapshots(spark, root)
    if not snaps:
        return None
    return spark.read.parquet(f"{root}/snapshot-{snaps[-1]:012d}")


def apply_changes(spark: SparkSession, changes: DataFrame, root: str, key: str = "countryCode") -> DataFrame:
    """Merge change-log rows into the keyed table under ``root``; returns the new table.

    For each key the change with the highest version replaces the table's
    row when it is newer; other rows stay.  The merged table is written
    as a new snapshot, so readers always see a complete table, and
    re-applying old changes yields the same rows.
    """
    latest = changes.groupBy(key).agg(
        F.max_by(F.struct("population", "version"), "version").alias("_c")
    ).select(key, "_c.population", "_c.version")
    current = read_keyed_table(spark, root)
    if current is None:
        merged = latest
    else:
        both = current.alias("t").join(latest.alias("c"), key, "full_outer")
        newer = F.col("c.version").isNotNull() & (F.col("t.version").isNull() | (F.col("c.version") > F.col("t.version")))
        merged = both.select(
            key,
            F.when(newer, F.col("c.population")).otherwise(F.col("t.population")).alias("population"),
            F.when(newer, F.col("c.version")).otherwise(F.col("t.version")).alias("version"),
        )
    snaps = _snapshots(spark, root)
    nxt = (snaps[-1] + 1) if snaps else 0
    merged.write.mode("errorifexists").parquet(f"{root}/snapshot-{nxt:012d}")
    return spark.read.parquet(f"{root}/snapshot-{nxt:012d}")
