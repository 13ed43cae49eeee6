"""Mixing sources to target weights by Poisson replication.

Every source gets a mean repetition rate: the rows it should contribute
divided by the rows it has.  Each document then draws its own number of
copies from a Poisson distribution with that mean.  The draw inverts the
distribution function at a uniform number hashed from the document, so a
retried task or a later run draws the same.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from linework.operators.joins import checked_broadcast
from linework.session import new_run_dir

# Sources whose rates are copied to every task; more are joined by shuffle.
BROADCAST_SOURCES = 500_000
SOURCE_PARTS = 64


def poisson_counts(rate: np.ndarray, u: np.ndarray) -> np.ndarray:
    """The smallest k with ``P(X <= k) > u`` for ``X`` Poisson with mean ``rate``.

    The distribution function is summed term by term in logarithms, so
    large means do not underflow.
    """
    rate, u = np.asarray(rate, float), np.asarray(u, float)
    out = np.zeros(len(rate), np.int64)
    left = np.flatnonzero(rate > 0)
    below = np.zeros(len(left))
    log_term = -rate[left]
    k = 0
    while len(left):
        below = below + np.exp(log_term)
        # Past the mean, terms only shrink: once they vanish, rounding can't bring the sum nearer to 1.
        done = (below > u[left]) | ((k > rate[left]) & (log_term < -45))
        out[left[done]] = k
        left, below, log_term = left[~done], below[~done], log_term[~done]
        k += 1
        log_term = log_term + np.log(rate[left]) - math.log(k)
    return out


def source_rates(
    docs: DataFrame, weights: Mapping[str | None, float] | None = None, temperature: float = 0.7, source: str = "source"
) -> DataFrame:
    """(source, n_docs, rate): how often a document of each source should appear on average.

    ``weights`` gives each source's share of the result; sources it leaves
    out get no rows.  Without it, shares follow the sources' sizes raised
    to ``temperature``, which lifts small sources and tames large ones.
    The expected size of the result is that of the input.
    """
    spark = docs.sparkSession
    sizes = docs.groupBy(F.col(source).cast("string").alias("source")).agg(F.count(F.lit(1)).alias("n_docs"))
    path = new_run_dir(spark, "source-sizes")
    sizes.write.parquet(path)
    sizes = spark.read.parquet(path)
    if weights is None:
        sizes = sizes.withColumn("w", F.pow("n_docs", F.lit(float(temperature))))
    else:
        given = spark.createDataFrame([(k, float(v)) for k, v in weights.items()], "s string, w double")
        sizes = sizes.join(F.broadcast(given), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    total_docs, total_weight = sizes.agg(F.sum("n_docs"), F.sum("w")).first()
    share = F.col("w") / F.lit(float(total_weight or 1))
    return sizes.select("source", "n_docs", (share * float(total_docs or 0) / F.col("n_docs")).alias("rate"))


@F.pandas_udf(LongType())
def _copies(rate: pd.Series, bits: pd.Series) -> pd.Series:
    u = (bits.to_numpy().astype(np.uint64) >> np.uint64(11)).astype(float) / float(1 << 53)
    return pd.Series(poisson_counts(rate.to_numpy(), u))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 0.7,
    source: str = "source",
    id_col: str = "doc_id",
    seed: int = 17,
    copy_col: str | None = None,
    order_col: str | None = None,
) -> DataFrame:
    """Each document repeated by its Poisson count, in one global random order.

    Rows keep all their columns.  ``copy_col`` adds the number of the copy
    (from 0) and ``order_col`` the random key that orders the result:
    rows go to partitions by its hash and lie sorted by it in each one.
    The draw depends on the id alone, so rows with equal ids (null ids
    too) draw the same count.  A null source is a source of its own.
    """
    rates = source_rates(docs, weights, temperature, source)
    rates = rates.select(F.struct("source", "rate").alias("s"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("r"))
    key = F.col(f"r.`{source}`").cast("string")
    path = new_run_dir(docs.sparkSession, "source-rates")
    rates.write.parquet(path)
    rates = docs.sparkSession.read.parquet(path)
    small = checked_broadcast(rates, BROADCAST_SOURCES)
    if small is rates:
        rows = rows.withColumn("part", F.pmod(F.xxhash64(f"r.`{id_col}`"), F.lit(SOURCE_PARTS)).cast("int"))
        rates = rates.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SOURCE_PARTS - 1))))
        joined = rows.alias("l").join(
            rates.alias("t"), key.eqNullSafe(F.col("s.source")) & (F.col("l.part") == F.col("t.part"))
        )
    else:
        joined = rows.join(small, key.eqNullSafe(F.col("s.source")))
    bits = F.xxhash64(F.lit(seed), F.col(f"r.`{id_col}`"))
    drawn = joined.select("r", _copies(F.col("s.rate"), bits).alias("n")).where("n > 0")
    each = drawn.select("r", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("copy"))
    each = each.withColumn("key", F.xxhash64(F.lit(seed + 1), F.col(f"r.`{id_col}`"), F.col("copy")))
    spread = each.repartition("key").sortWithinPartitions("key")
    out = [F.col(f"r.`{c}`") for c in docs.columns if c not in (copy_col, order_col)]
    out += [F.col("copy").alias(copy_col)] if copy_col else []
    out += [F.col("key").alias(order_col)] if order_col else []
    return spread.select(*out)
