"""Jobs of ``(spark, folder)`` that run each operator over a folder of tables.

``folder`` holds ``documents``, ``labels``, ``conversations``,
``embeddings``, ``pages`` and ``benchmark`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm import (
    ann,
    collocations,
    exact_dedup,
    lexical_search,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    quality_crf,
    repeats,
    toxicity,
    warc,
)
from linework.session import new_run_dir

TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The text of the tokenizer file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER).read_text(encoding="utf-8")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def held_out(id_col: str | Column = "doc_id") -> Column:
    """The fifth of the documents that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, folder: str) -> quality_crf.LineModel:
    """The line model learnt from the labelled documents outside the held-out fifth."""
    labels = _table(spark, folder, "labels").where(~held_out())
    return quality_crf.train(_table(spark, folder, "documents"), labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document and whether it is worth keeping."""
    score = quality_crf.quality_score(quality_model(spark, folder))
    scored = _table(spark, folder, "documents").select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality_crf.MIN_SCORE).cast("int"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All documents repeated towards balanced sources, in one random order."""
    return mixing.mix_sources(_table(spark, folder, "documents"), copy_col="copy", order_col="shuffle_key")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate class and whether it represents that class."""
    classes = near_dedup.near_duplicate_classes(_table(spark, folder, "documents"))
    return classes.select(F.col("id").alias("doc_id"), "class_id", F.col("id").eqNullSafe(F.col("class_id")).alias("kept"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that their source repeats on too many pages."""
    return line_dedup.drop_boilerplate(_table(spark, folder, "documents"), removed="n_lines_removed")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of all with the same content."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    found = ann.nearest_vectors(_table(spark, folder, "embeddings"), F.col("id") % 50 == 0)
    return found.withColumnRenamed("id", "vec_id")


def _page_number(record_id: str) -> Column:
    return F.regexp_extract(record_id, r"(-?\d+)$", 1).cast("long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its archive record tells it, after writing all pages as web archives.

    Of pages with equal content the first is stored, the others refer to it.
    """
    warc.register(spark)
    pages = _table(spark, folder, "pages").select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digest = F.sha2("payload", 256)
    first = pages.groupBy(digest.alias("digest")).agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    again = pages.join(first.where("n > 1"), digest == F.col("digest"), "left")
    revisit = F.col("first") != F.col("page_id")
    path = new_run_dir(spark, "archives")
    again.select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.concat(F.lit("urn:page:"), F.col("page_id").cast("string")).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.when(revisit, F.concat(F.lit("urn:page:"), F.col("first").cast("string"))).alias("refers_to"),
        "payload",
    ).write.format("warc").mode("append").save(path)
    records = spark.read.format("warc").load(path)
    records = records.where(F.col("record_type").isin("response", "revisit"))
    return records.select(
        _page_number("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), F.col("payload_bytes")).alias("payload_bytes"),
        "payload_digest",
        "record_type",
        _page_number("refers_to").alias("refers_to"),
    )


def passages_seen_before(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document an earlier document already holds, and what is left of it."""
    return repeats.remove_repeats(_table(spark, folder, "documents")).drop("kept")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document and whether it counts as toxic.

    A quarter of the documents is held out from learning.
    """
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.train(docs, labels.where(~held_out))
    score = toxicity.toxicity_score(model)
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.MIN_SCORE).cast("int"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, folder, "documents"))
