"""Packing documents into fixed token windows next to lexically related ones.

Documents are tokenised once.  Each shard of them is indexed by BM25.  A
document that leaves room in its window is the seed of a search; the best
matching unused documents follow it until the window is full.  The last
one is cut there, and its rest begins the next window as the next seed,
so windows carry no padding but for the last one of a partition.

A search sees the shard its seed lies in: documents that are stored near
each other.  Word statistics cover all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.tokens import TokenEncoder
from linework.session import new_run_dir

WINDOW = 1024
SHARD_TOKENS = 6 << 20
QUERY_TERMS = 16
K1, B = 1.2, 0.75
_STEP = 1 << 18  # postings weighed at once
SEQUENCES_PER_TASK = 1 << 40
SCHEMA = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def tokenize(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, tokens): every whole text as little-endian token ids, without an end mark."""
    file = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TokenEncoder(file.value).encode
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                tokens = [encode(t or "") for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(tokens, pa.binary())], names=["id", "tokens"])

    kind = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).mapInArrow(run, f"id {kind}, tokens binary")


def document_frequencies(tokens: DataFrame, size: int, dtype: np.dtype) -> tuple[np.ndarray, int, float]:
    """(documents per token, documents, mean length) over all of ``tokens``.

    What reaches the driver is one number per vocabulary entry.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df, n, total = np.zeros(size + 2, np.int64), 0, 0
        places = np.zeros(size, np.int64)
        for batch in batches:
            for x in batch.column(0):
                ids = np.frombuffer(x.as_buffer(), dtype)
                n, total = n + 1, total + len(ids)
                # Each place writes its number; the one that stays stands for the token.
                places[ids] = np.arange(len(ids))
                df[ids[places[ids] == np.arange(len(ids))]] += 1
        df[size:] = n, total
        some = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(df[some])], names=["term", "n"])

    sums = tokens.select("tokens").mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    table = sums.toPandas()
    df = np.zeros(size + 2, np.int64)
    df[table["term"].to_numpy(np.int64)] = table["n"].to_numpy(np.int64)
    return df[:size], int(df[size]), float(df[size + 1]) / max(1, int(df[size]))


class ShardIndex:
    """BM25 postings of one shard's documents, sorted by term."""

    def __init__(self, tokens: list[np.ndarray], idf: np.ndarray, mean_length: float) -> None:
        n = len(tokens)
        lengths = np.array([len(t) for t in tokens], np.int64)
        # A shard has millions of tokens, so arrays of them are changed in place and dropped early.
        keys = np.repeat(np.arange(n), lengths)
        keys *= len(idf)
        if n:
            keys += np.concatenate(tokens)
        keys.sort()
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        at = np.flatnonzero(new)
        keys = keys[at]
        tf = np.diff(at, append=len(new)).astype(np.int32)
        del new, at
        doc = (keys // len(idf)).astype(np.int32)
        keys %= len(idf)
        term = keys.astype(np.int32)
        del keys
        norm = K1 * (1 - B + B * lengths / max(mean_length, 1))
        weight = np.empty(len(term), np.float32)
        for first in range(0, len(term), _STEP):
            s = slice(first, first + _STEP)
            weight[s] = idf[term[s]] * tf[s].astype(np.int64) * (K1 + 1) / (tf[s] + norm[doc[s]])
        del tf
        self.by_doc = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=n))])
        self.term, self.weight = term, weight
        order = np.argsort(term, kind="stable")
        self.doc, self.posted = doc[order], weight[order]
        self.by_term = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=len(idf)))])
        self.unused = np.ones(n, bool)

    def neighbours(self, seed: int, most: int = 16) -> np.ndarray:
        """The best unused documents for the seed's most telling terms, best first."""
        own = slice(self.by_doc[seed], self.by_doc[seed + 1])
        terms, weight = self.term[own], self.weight[own]
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(-weight, QUERY_TERMS)[:QUERY_TERMS]]
        spans = [slice(self.by_term[t], self.by_term[t + 1]) for t in terms]
        if not spans:
            return np.zeros(0, np.int64)
        docs = np.concatenate([self.doc[s] for s in spans])
        scores = np.bincount(docs, np.concatenate([self.posted[s] for s in spans]), minlength=len(self.unused))
        scores *= self.unused
        best = np.argpartition(-scores, most)[:most] if len(scores) > most else np.arange(len(scores))
        best = best[scores[best] > 0]
        return best[np.lexsort((best, -scores[best]))]


def _order(index: ShardIndex, lengths: np.ndarray, room: int, window: int) -> Iterator[int]:
    """The shard's documents in the order in which they fill windows.

    ``room`` is what the shard before left free in its last window.
    """
    following, seed, found = 0, None, iter(())
    for _ in range(len(lengths)):
        # A full window ends the search: the next document starts afresh in it.
        doc = next((int(d) for d in found if index.unused[d]), None) if room < window else None
        if doc is None and room < window and seed is not None:
            found = iter(index.neighbours(seed))
            doc = next((int(d) for d in found), None)
        if doc is None:
            while not index.unused[following]:
                following += 1
            doc = following
        index.unused[doc] = False
        yield doc
        if seed is None or lengths[doc] >= room:
            seed, found = doc, iter(())
        room = window - (window - room + int(lengths[doc])) % window


def pack(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text: str = "text",
    window: int = WINDOW,
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """(id, start, length, doc_tokens, sequence_id, offset, ids): pieces that fill windows.

    ``tokenizer`` is the text of a byte-level BPE vocabulary file.  Every
    document is its token ids and ``end_id``; a null or empty text is the
    end mark alone.  Each token lies in one piece.  ``ids`` holds a piece's
    token ids as little-endian unsigned 32-bit integers.  Rows that share
    an id are packed one by one.  The id column keeps its name.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "tokens")
    tokenize(docs, tokenizer, id_col, text).write.parquet(path)
    tokens = spark.read.parquet(path)
    encoder = TokenEncoder(tokenizer)
    size, dtype = encoder.size, encoder.dtype
    df, n_docs, mean_length = document_frequencies(tokens, size, dtype)
    idf = np.log1p((n_docs - df + 0.5) / (df + 0.5)).astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = TaskContext.get().partitionId() * SEQUENCES_PER_TASK * window
        for ids, texts in _shards(batches, dtype, shard_tokens):
            lengths = np.array([len(t) + 1 for t in texts], np.int64)
            order = _order(ShardIndex(texts, idf, mean_length), lengths, window - used % window, window)
            rows: list[tuple] = []
            for doc in order:
                raw = np.append(texts[doc], end_id).astype("<u4").tobytes()
                start = 0
                while start < lengths[doc]:
                    sequence, offset = divmod(used, window)
                    length = int(min(window - offset, lengths[doc] - start))
                    rows.append((doc, start, length, lengths[doc], sequence, offset, raw[4 * start : 4 * (start + length)]))
                    start, used = start + length, used + length
                if len(rows) >= 2000:
                    yield _pieces(ids, rows)
                    rows = []
            if rows:
                yield _pieces(ids, rows)

    kind = tokens.schema["id"].dataType.simpleString()
    return tokens.mapInArrow(run, f"id {kind}, {SCHEMA}").withColumnRenamed("id", id_col)


def _shards(batches: Iterator[pa.RecordBatch], dtype: np.dtype, limit: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """A partition's documents in runs of about ``limit`` tokens."""
    ids, texts, total = [], [], 0
    for batch in batches:
        first = 0
        for i, x in enumerate(batch.column(1)):
            texts.append(np.frombuffer(x.as_buffer(), dtype))
            total += len(texts[-1])
            if total >= limit:
                ids.append(batch.column(0).slice(first, i + 1 - first))
                yield pa.concat_arrays(ids), texts
                ids, texts, total, first = [], [], 0, i + 1
        ids.append(batch.column(0).slice(first))
    if texts:
        yield pa.concat_arrays(ids), texts


def _pieces(ids: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
    doc, *numbers, raw = zip(*rows, strict=True)
    names = ["start", "length", "doc_tokens", "sequence_id", "offset"]
    columns = [ids.take(pa.array(doc)), *(pa.array(x, pa.int64()) for x in numbers), pa.array(raw, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["id", *names, "ids"])
