"""Exact duplicates by sorting whole contents.

Texts are stripped of white space and dealt out by ranges of that content,
with splitters sampled from the data.  Sorting each range puts equal
contents next to each other, where they are compared in full.  A content
held by very many documents would fill a range of its own, so a salt cuts
it into parts; what each part keeps is then merged.

All steps are built-in DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.session import new_run_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Parts into which the copies of one content can be cut.
PARTS = 64
# Characters of a content that its range depends on.
PREFIX = 32


def normalised(text: Column) -> Column:
    """``text`` without space, tab, LF, VT, FF and CR; a null text is empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Of equal contents, the text with the most characters stays, then the
    smallest id (a null id comes last).  Rows that repeat an id count one
    by one and share ``kept``.  Other columns of ``docs`` play no part.
    """
    content = normalised(F.col(text))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.length(F.coalesce(F.col(text), F.lit(""))).alias("chars"),
        content.alias("content"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(PARTS)).cast("int").alias("part"),
        # Ranges are cut by short keys, as samples of them pass through the driver.
        F.left(content, F.lit(PREFIX)).alias("prefix"),
        F.xxhash64(content).alias("digest"),
    ).repartitionByRange("prefix", "digest", "part")
    # Ranges already hold equal contents of a part together: these windows only sort.
    equal = Window.partitionBy("prefix", "digest", "part", "content")
    best_first = equal.orderBy(F.col("chars").desc(), F.col("id").asc_nulls_last())
    compared = rows.select(
        "id",
        "chars",
        F.sha2("content", 256).alias("text_sha256"),
        F.row_number().over(best_first).alias("place"),
        F.count(F.lit(1)).over(equal).alias("n"),
    )
    path = new_run_dir(docs.sparkSession, "compared")
    compared.write.parquet(path)
    compared = docs.sparkSession.read.parquet(path)
    best = F.struct((-F.col("chars")).alias("c"), F.col("id").isNull().alias("none"), F.col("id").alias("id"))
    merged = (
        compared.where("place = 1")
        .groupBy("text_sha256")
        .agg(F.min(best).alias("best"), F.sum("n").alias("group_size"))
        .where("group_size > 1")
    )
    joined = compared.join(merged, "text_sha256", "left")
    keep = F.when(F.col("best").isNull(), F.col("id")).otherwise(F.col("best.id"))
    return joined.select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )
