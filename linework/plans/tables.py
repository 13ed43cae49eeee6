"""Loading the input tables of a folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("linework")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def report(job: str, counts: dict) -> dict:
    """Log a job's counters and hand them back."""
    log.info("%s: %s", job, ", ".join(f"{k}={v}" for k, v in counts.items()))
    return counts
