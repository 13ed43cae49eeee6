"""Connected components of an edge table, computed with joins and minima.

Stars are rebuilt around smaller and smaller centres until every node
points straight at the smallest node of its component.  No step gathers
edges, nodes or components on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from linework.session import new_run_dir


# Tables of up to so many rows are worked on in one task, which spares them every shuffle.
SMALL_ROWS = 200_000
# Rows of a few numbers that are worth a task and a file of their own.
TASK_ROWS = 1 << 16


def sized(df: DataFrame, rows: int) -> DataFrame:
    """``df`` in no more partitions than up to ``rows`` narrow rows are worth; never in more than it has."""
    return df.coalesce(max(1, -(-rows // TASK_ROWS)))


def saved(df: DataFrame, name: str, *measures: Column, gather: bool = False) -> tuple[DataFrame, dict]:
    """``df`` written and read back, with its row count ``n`` and other measures taken while writing.

    ``gather`` puts a small table into one partition.
    """
    path, seen = new_run_dir(df.sparkSession, name), Observation()
    df.observe(seen, F.count(F.lit(1)).alias("n"), *measures).write.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return (back.coalesce(1) if gather and seen.get["n"] <= SMALL_ROWS else back), seen.get


def _each(df: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """(u, v): one row for every row of ``df`` and pair of its columns."""
    ends = F.array(*[F.struct(F.col(a).alias("u"), F.col(b).alias("v")) for a, b in pairs])
    return df.select(F.explode(ends).alias("e")).select("e.*")


def _around_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """One star step: neighbours of ``u`` are linked to the smallest among them and ``u``.

    With ``larger_only`` the neighbours above ``u`` move, otherwise ``u``
    and its neighbours below it do.
    """
    # Rows are turned by explode, not by union, which would break up a table held in one partition.
    if larger_only:
        near = _each(edges, ("u", "v"), ("v", "u"))
    else:
        near = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    smallest = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = near.join(smallest, "u")
    if larger_only:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = _each(moved, ("v", "m"), ("u", "m"))
    return moved.where("u != v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``u`` and ``v``).

    A component is named by its smallest node.  Self-loops, repeated edges
    and edges with a null end are ignored.
    """
    checksum = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("checksum")
    edges, seen = saved(edges.select("u", "v").where("u != v").distinct(), "edges", checksum, gather=True)
    while True:
        edges, now = saved(_around_smallest(_around_smallest(edges, True), False), "edges", checksum, gather=True)
        if now == seen:
            break
        seen = now
    return _each(edges, ("u", "v"), ("v", "v")).distinct().toDF("node", "component")
