"""Bad-record policy shared by the parsing jobs.

``fail`` (the default) stops the job at the first rejected record with
an error naming it; ``drop`` skips rejected records and leaves them to
be counted.  The check is a plain column expression evaluated in the
same pass as the rest of the job, so it costs no extra scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POLICIES = ("fail", "drop")


def check_policy(on_error: str) -> str:
    if on_error not in POLICIES:
        raise ValueError(f"on_error must be one of {POLICIES}, got {on_error!r}")
    return on_error


def keep_where(df: DataFrame, keep: Column, rejected: Column, on_error: str, what: Column) -> DataFrame:
    """Rows meeting ``keep``; a ``rejected`` row stops the job (``fail``) or is skipped (``drop``).

    Under ``fail`` both tests form one ``CASE`` predicate that checks for
    rejection first.  Spark may evaluate separate filter conditions in any
    order (null checks first), so a separate keep filter could discard a
    rejected row before its check ran.
    """
    check_policy(on_error)
    rejected = F.coalesce(rejected, F.lit(False))
    keep = F.coalesce(keep, F.lit(False))
    if on_error == "fail":
        message = F.concat(F.lit("rejected record: "), F.coalesce(what, F.lit("NULL")))
        return df.where(F.when(rejected, F.raise_error(message).isNull()).otherwise(keep))
    return df.where(~rejected & keep)


def fail_on(df: DataFrame, condition: Column, what: Column) -> DataFrame:
    """Stop the job at the first row meeting ``condition``; keep all rows otherwise."""
    return keep_where(df, F.lit(True), condition, "fail", what)
