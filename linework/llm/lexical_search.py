"""Ranked lexical search with bit-sliced Bloom signatures.

Every document gets a Bloom filter of its terms.  The filters of a block
of documents are stored by bit: one bitmap over the documents for each
bit position.  The documents that may hold a term are then the AND of a
few bitmaps, never too few of them.  Terms that stand twice or four times
in a document are also entered as such, so that weighted sums of bitmaps
bound each document's score from above, and closely.

A search takes the documents with the highest bounds, scores them
exactly, and so learns which score the last place needs.  Every document
whose bound reaches it is then scored exactly; no other can be among the
results.

Terms are runs of letters, digits and non-ASCII characters, with A-Z read
as lower case.  They are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linework.llm.textbytes import LOWER, TERM_BYTES, WordHasher, text_chunks
from linework.operators.joins import checked_broadcast
from linework.session import new_run_dir

TIMES = (1, 2, 4)  # a term is entered once for each of these frequencies it reaches
PROBES = 3  # bit positions of an entry
BITS_PER_ENTRY = 12
CHUNK_BYTES = 4 << 20  # text whose documents are grouped into blocks at a time
# Terms of queries that are searched for together; more queries take further turns.
TERMS_AT_ONCE = 1 << 16
# Documents with the highest bounds that are scored to learn a query's threshold, as a multiple of the places.
FIRST_TRIES = 4
BROADCAST_CANDIDATES = 200_000
_TERM_BITS = np.uint64(44)
_ODD = np.random.default_rng(7).integers(1, 1 << 62, (len(TIMES), PROBES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _terms(hasher: WordHasher, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every term in reading order."""
    _, _, row, h = hasher.words(LOWER[data], offsets, TERM_BYTES[data])
    return row, h


def _positions(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """The bit positions of each term (``PROBES`` columns) in filters of ``width`` bits, a power of two."""
    return ((terms[:, None] * _ODD[level]) >> np.uint64(65 - width.bit_length())).astype(np.int64)


def _blocks(row: np.ndarray, h: np.ndarray, n_rows: int) -> Iterator[tuple[int, np.ndarray, bytes]]:
    """(width, rows, bitmaps) for documents of about equal size, which share one filter width."""
    key = np.sort((row.astype(np.uint64) << _TERM_BITS) | (h >> (np.uint64(64) - _TERM_BITS)))
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    times = np.diff(np.append(first, len(key)))
    doc = (key[first] >> _TERM_BITS).astype(np.int64)
    term = key[first] & ((np.uint64(1) << _TERM_BITS) - np.uint64(1))
    entries = np.bincount(doc, (times[:, None] >= TIMES).sum(axis=1), minlength=n_rows)
    size = np.ceil(np.log2(np.maximum(64, entries * BITS_PER_ENTRY))).astype(int)
    place = np.zeros(n_rows, np.int64)
    for s in np.unique(size):
        rows = np.flatnonzero(size == s)
        place[rows] = np.arange(len(rows))
        bits = np.zeros((1 << s, len(rows)), bool)
        mine = size[doc] == s
        for level, least in enumerate(TIMES):
            entered = mine & (times >= least)
            at = _positions(term[entered], level, 1 << int(s))
            bits[at, place[doc[entered]][:, None]] = True
        yield 1 << int(s), rows, np.packbits(bits, axis=1).tobytes()


def build_index(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(width, docs, n_terms, bitmaps): the signatures of all documents, block by block, saved once.

    A null text has no terms.  Ids are integers and may be null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for start, data, offsets in text_chunks(batch.column(1), CHUNK_BYTES):
                n_rows = len(offsets) - 1
                row, h = _terms(hasher, data, offsets)
                n_terms = np.bincount(row, minlength=n_rows)
                for width, rows, bitmaps in _blocks(row, h, n_rows):
                    ids = batch.column(0).take(pa.array(rows + start))
                    ends = pa.array([0, len(rows)], pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([width], pa.int32()),
                            pa.ListArray.from_arrays(ends, ids),
                            pa.ListArray.from_arrays(ends, pa.array(n_terms[rows])),
                            pa.array([bitmaps], pa.binary()),
                        ],
                        names=["width", "docs", "n_terms", "bitmaps"],
                    )

    schema = "width int, docs array<bigint>, n_terms array<bigint>, bitmaps binary"
    path = new_run_dir(docs.sparkSession, "signatures")
    docs.select(F.col(id_col).cast("bigint").alias("id"), text).mapInArrow(run, schema).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


@dataclass
class Questions:
    """Some queries, the terms they ask for, and what scores depend on."""

    ids: list[int | None]
    terms: np.ndarray  # sorted hashes of all terms asked for
    asked: list[np.ndarray]  # per query, indexes into terms
    weights: np.ndarray | None = None
    n_docs: int = 0
    n_terms: int = 0

    def lookup(self, row: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, index of term) of those occurrences that are asked for."""
        at = np.minimum(np.searchsorted(self.terms, h), len(self.terms) - 1)
        hit = self.terms[at] == h
        return row[hit], at[hit]

    def mass(self, doc_terms: np.ndarray) -> np.ndarray:
        """Each document's length relative to the average one, as a share of it and in hundredths."""
        return 100 - 90 + (90 * doc_terms * self.n_docs) // max(1, self.n_terms)

    def bounds(self, width: int, doc_terms: np.ndarray, bitmaps: bytes) -> np.ndarray:
        """(query, document): no less than each document's score for each query."""
        n = len(doc_terms)
        slices = np.frombuffer(bitmaps, np.uint8).reshape(width, -1)
        short = self.terms >> (np.uint64(64) - _TERM_BITS)
        at = [_positions(short, level, width) for level in range(len(TIMES))]
        mass = self.mass(doc_terms).astype(float)
        # The most that one term can add when it stands fewer times than the next level asks for.
        most = [1e9 * (t - 1) / (1e3 * (t - 1) + 8 * mass) for t in TIMES[1:]] + [np.full(n, 1e6)]
        steps = np.diff(np.stack([np.zeros(n), *most]), axis=0)
        out = np.zeros((len(self.asked), n))
        for q, terms in enumerate(self.asked):
            for level, step in enumerate(steps):
                held = np.bitwise_and.reduce(slices[at[level][terms]], axis=1)
                out[q] += step * (self.weights[terms] @ np.unpackbits(held, axis=1, count=n))
        return np.where(out > 0, out * (1 + 1e-9), 0)  # above any error of rounding


def _questions(queries: DataFrame, id_col: str, text: str, at_once: int) -> Iterator[Questions]:
    """All queries in turns of about ``at_once`` terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for start, data, offsets in text_chunks(batch.column(1)):
                row, h = _terms(hasher, data, offsets)
                cuts = np.searchsorted(row, np.arange(len(offsets)))
                found = [np.unique(h[a:b]).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(found)), pa.array(found)], names=["id", "terms"])

    # Rows with one id are one query.
    whole = queries.groupBy(F.col(id_col).cast("bigint").alias("id")).agg(F.array_join(F.collect_list(text), " ").alias("text"))
    ids, asked, n = [], [], 0
    for r in whole.mapInArrow(run, "id bigint, terms binary").toLocalIterator():
        ids.append(r["id"])
        asked.append(np.frombuffer(r["terms"], np.uint64))
        n += len(asked[-1])
        if n >= at_once:
            yield _numbered(ids, asked)
            ids, asked, n = [], [], 0
    if n:
        yield _numbered(ids, asked)


def _numbered(ids: list[int | None], asked: list[np.ndarray]) -> Questions:
    terms = np.unique(np.concatenate(asked))
    return Questions(ids, terms, [np.searchsorted(terms, a) for a in asked])


def _weigh(questions: Questions, docs: DataFrame) -> None:
    """Set each term's weight from the number of documents that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held = WordHasher(), np.zeros(len(questions.terms), np.int64)
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(1)):
                row, term = questions.lookup(*_terms(hasher, data, offsets))
                pairs = np.unique(row * len(held) + term)
                held += np.bincount(pairs % len(held), minlength=len(held))
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], names=["term", "docs"])

    held = np.zeros(len(questions.terms), np.int64)
    counted = docs.mapInArrow(run, "term bigint, docs bigint").groupBy("term").agg(F.sum("docs").alias("docs"))
    for r in counted.toLocalIterator():
        held[r["term"]] = r["docs"]
    n = questions.n_docs
    questions.weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in held], float)


def _best_bounds(questions: Questions, index: DataFrame, places: int) -> DataFrame:
    """(query, doc): for each query the ``places`` documents with the highest bounds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(questions.asked)
        best, docs = np.zeros((n, 0)), np.zeros((n, 0), np.int64)
        for batch in batches:
            for b in batch.to_pylist():
                ids = np.array([-1 if i is None else i for i in b["docs"]], np.int64)
                bound = questions.bounds(b["width"], np.array(b["n_terms"]), b["bitmaps"])
                best = np.concatenate([best, bound], axis=1)
                docs = np.concatenate([docs, np.broadcast_to(ids, bound.shape)], axis=1)
                top = np.argsort(-best, axis=1, kind="stable")[:, :places]
                best, docs = np.take_along_axis(best, top, 1), np.take_along_axis(docs, top, 1)
        q, at = np.nonzero(best)
        yield pa.RecordBatch.from_arrays(
            [pa.array(q.astype(np.int32)), pa.array(docs[q, at]), pa.array(best[q, at])], names=["query", "doc", "bound"]
        )

    order = Window.partitionBy("query").orderBy(F.desc("bound"))
    found = index.mapInArrow(run, "query int, doc bigint, bound double")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= places).select("query", "doc")


def _not_excluded(questions: Questions, index: DataFrame, least: np.ndarray) -> DataFrame:
    """(query, doc): every document whose bound reaches the query's least score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                bound = questions.bounds(b["width"], np.array(b["n_terms"]), b["bitmaps"])
                q, at = np.nonzero((bound > 0) & (bound >= least[:, None]))
                docs = pa.array(b["docs"], pa.int64()).take(pa.array(at))
                yield pa.RecordBatch.from_arrays([pa.array(q.astype(np.int32)), docs], names=["query", "doc"])

    return index.mapInArrow(run, "query int, doc bigint")


def _exact_scores(questions: Questions, docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """(query, doc, score) of the given pairs, in 64-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, weights = WordHasher(), questions.weights.astype(np.int64)
        for batch in batches:
            for start, data, offsets in text_chunks(batch.column(1)):
                row, h = _terms(hasher, data, offsets)
                n_rows = len(offsets) - 1
                mass = questions.mass(np.bincount(row, minlength=n_rows))
                row, term = questions.lookup(row, h)
                cuts = np.searchsorted(row, np.arange(n_rows + 1))
                out = []
                for r, wanted in enumerate(batch.column(2).slice(start, n_rows).to_pylist()):
                    tf = np.bincount(term[cuts[r] : cuts[r + 1]], minlength=len(weights))
                    share = weights * ((1_000_000_000 * tf) // (1000 * tf + 8 * mass[r]))
                    out += [(q, start + r, share[questions.asked[q]].sum()) for q in wanted]
                q, at, score = np.array(out, np.int64).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q.astype(np.int32)), batch.column(0).take(pa.array(at)), pa.array(score)],
                    names=["query", "doc", "score"],
                )

    wanted = pairs.groupBy("doc").agg(F.collect_set("query").alias("queries"))
    path = new_run_dir(docs.sparkSession, "candidates")
    wanted.write.parquet(path)
    wanted = checked_broadcast(docs.sparkSession.read.parquet(path), BROADCAST_CANDIDATES)
    rows = docs.join(wanted, F.col("id").eqNullSafe(F.col("doc"))).select("id", "text", "queries")
    return rows.mapInArrow(run, "query int, doc bigint, score bigint").where("score > 0")


def search(
    docs: DataFrame,
    queries: DataFrame,
    places: int = 10,
    id_col: str = "doc_id",
    query_id: str = "item_id",
    text: str = "text",
    terms_at_once: int = TERMS_AT_ONCE,
) -> DataFrame:
    """(query_id, rank, id_col, score): each query's ``places`` best documents, ties to the smaller id.

    With N documents that have terms, holding L terms together, a term
    in df of them weighs ``w = floor(1000 ln((2N+2)/(2df+1)))``.  A
    document of n terms scores ``w * (10^9 tf / (1000 tf + 8m))`` for each
    term it holds tf times, where ``m = 10 + 90 n N / L``; divisions round
    down.  Only scores above 0 count, so a query may get fewer places, and
    one without terms gets none.  A null text is an empty one, at the
    length of any text; documents that share an id are ranked each, and
    queries that share one are a single query.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    index = build_index(docs, id_col, text)
    each = index.select(F.explode("n_terms").alias("n"))
    n_docs, n_terms = each.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text).alias("text"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("doc"))
    schema = f"`{query_id}` bigint, rank int, `{id_col}` bigint, score bigint"
    path = new_run_dir(spark, "ranked")
    spark.createDataFrame([], schema).write.parquet(path)
    for questions in _questions(queries, query_id, text, terms_at_once):
        questions.n_docs, questions.n_terms = n_docs, n_terms
        _weigh(questions, docs)
        tried = _exact_scores(questions, docs, _best_bounds(questions, index, FIRST_TRIES * places))
        last = tried.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == places)
        least = np.zeros(len(questions.ids))
        for r in last.toLocalIterator():
            least[r["query"]] = r["score"]
        scored = _exact_scores(questions, docs, _not_excluded(questions, index, least))
        ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= places)
        names = F.broadcast(spark.createDataFrame(list(enumerate(questions.ids)), "number int, name bigint"))
        ranked = ranked.join(names, F.col("query") == F.col("number"))
        ranked.select(F.col("name").alias(query_id), "rank", F.col("doc").alias(id_col), "score").write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
