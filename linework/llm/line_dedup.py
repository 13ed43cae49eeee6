"""Removing boilerplate lines by how many of a site's pages carry them.

A menu, a banner or a licence note stands on a large share of one site's
pages, while a sentence of real text does not.  Per site, the number of
pages holding a line is divided by the site's number of pages; lines over
a given ratio go from every page of that site.

Copies of one text, changed or not, must not vote out their own lines.
Equal texts count as one page.  For changed copies, each page is marked
with a few of its lines, drawn by hashes: copies mostly bear the same
marks, while the pages around real boilerplate bear many different ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.operators.joins import checked_broadcast
from linework.session import new_run_dir

# A site's boilerplate hashes are copied to every task up to this many rows.
BROADCAST_SITES = 20_000
# Rows that one site is spread over when its list is joined by shuffle.
SITE_PARTS = 64
# Frequent lines that are copied to every task to look at the pages around them.
BROADCAST_LINES = 200_000
MARKS = 4
# Different marks that a line's pages must bear, as a share of these pages.
MIN_VARIETY = 0.3


def _digest(line: Column) -> Column:
    return F.unhex(F.md5(line))


def boilerplate_lines(
    docs: DataFrame, site: str = "source", text: str = "text", max_ratio: float = 0.01, min_pages: int = 3
) -> DataFrame:
    """(site, lines, n_pages): digests of the lines that each site repeats too often.

    Pages of a site with equal texts are one page here, and a line counts
    once per page.  It is boilerplate when it stands on at
    least ``min_pages`` pages and on more than ``max_ratio`` of the site's
    pages, and these are no copies of each other (``MIN_VARIETY``).  Blank lines are never boilerplate.  Pages without a site form
    one site of their own.  A site can only have as many such lines as a
    page has on average, divided by ``max_ratio``.
    """
    pages = docs.select(F.col(site).alias("site"), F.coalesce(F.col(text), F.lit("")).alias("text")).distinct()
    lines = F.array_distinct(F.split("text", "\n"))
    # A null element stands for the page itself, so one pass counts pages and lines.
    seen = pages.select(
        "site",
        F.explode(F.concat(F.array(F.lit(None).cast("string")), lines)).alias("line"),
    ).where(F.col("line").isNull() | (F.trim("line") != ""))
    counts = seen.groupBy("site", _digest(F.col("line")).alias("line")).agg(F.count(F.lit(1)).alias("pages"))
    # Lines on too few pages can't qualify; leaving them here keeps the next step small.
    counts = counts.where(F.col("line").isNull() | (F.col("pages") >= min_pages))
    path = new_run_dir(docs.sparkSession, "line-pages")
    counts.write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    totals = counts.where(F.col("line").isNull()).select(F.col("site").alias("_site"), F.col("pages").alias("n_pages"))
    frequent = (
        counts.where(F.col("line").isNotNull())
        .join(totals, F.col("site").eqNullSafe(F.col("_site")))
        .where(F.col("pages") > F.col("n_pages") * max_ratio)
    )
    path = new_run_dir(docs.sparkSession, "frequent-lines")
    frequent.select("site", "line", "pages", "n_pages").write.parquet(path)
    frequent = docs.sparkSession.read.parquet(path)
    lines = F.array_distinct(F.split(text, "\n"))
    marks = [F.array_min(F.transform(lines, lambda x, k=k: F.xxhash64(F.lit(k), x))) for k in range(MARKS)]
    around = docs.select(F.col(site).alias("_site"), F.array(*marks).alias("marks"), F.explode(lines).alias("_line"))
    around = around.select("_site", "marks", _digest(F.col("_line")).alias("_line")).join(
        checked_broadcast(frequent, BROADCAST_LINES), F.col("site").eqNullSafe(F.col("_site")) & (F.col("line") == F.col("_line"))
    )
    marked = around.select("site", "line", "pages", "n_pages", F.posexplode("marks").alias("k", "mark")).distinct()
    kinds = marked.groupBy("site", "line", "pages", "n_pages", "k").agg(F.count(F.lit(1)).alias("kinds"))
    varied = kinds.groupBy("site", "line", "pages", "n_pages").agg(F.max("kinds").alias("kinds"))
    varied = varied.where(F.col("kinds") >= F.col("pages") * MIN_VARIETY)
    return varied.groupBy("site").agg(F.collect_list("line").alias("lines"), F.max("n_pages").alias("n_pages"))


def drop_boilerplate(
    docs: DataFrame,
    site: str = "source",
    text: str = "text",
    max_ratio: float = 0.01,
    min_pages: int = 3,
    removed: str | None = None,
) -> DataFrame:
    """``docs`` with every site's boilerplate lines cut out of ``text``.

    All rows and all other columns stay as they are; the kept lines keep
    their order.  A null text stays null, and a page made of boilerplate
    only ends up empty.  ``removed`` names an extra column for the number
    of lines cut; it replaces a column of that name.
    """
    bad = boilerplate_lines(docs, site, text, max_ratio, min_pages)
    path = new_run_dir(docs.sparkSession, "boilerplate")
    bad.select(F.struct("site", "lines").alias("b")).write.parquet(path)
    bad = docs.sparkSession.read.parquet(path)
    # Everything the input has travels in one column, so its names can't clash with those used here.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("r"))
    if bad.count() <= BROADCAST_SITES:
        joined = rows.join(F.broadcast(bad), F.col(f"r.`{site}`").eqNullSafe(F.col("b.site")), "left")
    else:
        parts = F.sequence(F.lit(0), F.lit(SITE_PARTS - 1))
        part = F.pmod(F.xxhash64(f"r.`{text}`"), F.lit(SITE_PARTS)).cast("int")
        joined = rows.withColumn("part", part).join(
            bad.withColumn("b_part", F.explode(parts)),
            F.col(f"r.`{site}`").eqNullSafe(F.col("b.site")) & (F.col("part") == F.col("b_part")),
            "left",
        )
    lines = F.split(F.col(f"r.`{text}`"), "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains(F.col("b.lines"), _digest(x)))
    changed = F.when(F.col("b").isNull(), F.col(f"r.`{text}`")).otherwise(F.array_join(kept, "\n"))
    out = [changed.alias(c) if c == text else F.col(f"r.`{c}`") for c in docs.columns if c != removed]
    if removed:
        n = F.when(F.col("b").isNull(), F.lit(0)).otherwise(F.size(lines) - F.size(kept))
        out.append(F.coalesce(n, F.lit(0)).cast("long").alias(removed))
    return joined.select(*out)
