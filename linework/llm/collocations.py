"""Phrases whose words occur together far more often than chance.

Words are numbered by frequency, so pairs of common words lie close
together in the square of all pairs.  That square is cut into tiles: in a
crowded tile every pair has a counter of its own (``numpy.bincount``),
elsewhere pairs are sorted and equal ones counted.  Frequent pairs are
then numbered by frequency themselves.  A pair of overlapping pairs is a
phrase of three words, counted in the same way, and so on: only phrases
whose parts are frequent are ever counted.

Tasks count what they read; Spark adds up the counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linework.llm.textbytes import LOWER, WordHasher, mix, text_chunks
from linework.session import new_run_dir

# Words, and phrases of each length, whose numbers are copied to every task (16 bytes each).
MAX_RANKED = 1 << 21
TILE = 1 << 10  # words on each side of a tile
TILES = 1 << 5  # tiles on each side of the square that can be crowded
CROWDED = TILE * TILE // 16  # pairs that are worth a counter for every cell
PAIRS_AT_ONCE = 1 << 20
ROW_NUMBERS = 1 << 11  # word numbers in a row, as Spark reads thousands of rows at once
_HASHED = np.uint64(1 << 63)
_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(10, 14)]] = True
_INSIDE = ~_BREAKS
_INSIDE[[9, 32]] = False


class Tally:
    """Counts of words by key, with a language and a spelling for each key."""

    def __init__(self) -> None:
        self.held, self.parts = 0, []

    def add(self, keys: np.ndarray, counts: np.ndarray, names: pa.Table) -> None:
        self.parts.append((keys, counts, names))
        self.held += len(keys)

    def take(self) -> pa.Table:
        """(lang, key, word, n) of all words held, which are then forgotten."""
        keys, first, where = np.unique(np.concatenate([p[0] for p in self.parts]), return_index=True, return_inverse=True)
        counts = np.bincount(where, np.concatenate([p[1] for p in self.parts]), minlength=len(keys)).astype(np.int64)
        names = pa.concat_tables([p[2] for p in self.parts]).take(pa.array(first))
        self.held, self.parts = 0, []
        return pa.table({"lang": names["lang"], "key": pa.array(keys.view(np.int64)), "word": names["word"], "n": pa.array(counts)})


def _cut_out(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The given spans of UTF-8 bytes as strings."""
    ends = np.append(0, np.cumsum(end - start))
    at = np.arange(ends[-1]) + np.repeat(start - ends[:-1], end - start)
    buffers = [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data[at]))]
    return pa.Array.from_buffers(pa.string(), len(start), buffers)


@dataclass
class Ranks:
    """Numbers (from 1) of the most frequent keys.

    ``hashed`` tells that there are frequent keys beyond those.  Any other
    key may then be one of them and keeps itself as its number, with the
    highest bit set; otherwise it is infrequent and gets 0.
    """

    keys: np.ndarray  # sorted
    numbers: np.ndarray
    hashed: bool

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[mix(self.keys) >> np.uint64(44)] = True

    def of(self, keys: np.ndarray) -> np.ndarray:
        out = keys | _HASHED if self.hashed else np.zeros(len(keys), np.uint64)
        some = np.flatnonzero(self.maybe[mix(keys) >> np.uint64(44)])
        if len(some):
            at = np.minimum(np.searchsorted(self.keys, keys[some]), len(self.keys) - 1)
            known = self.keys[at] == keys[some]
            out[some[known]] = self.numbers[at[known]]
        return out


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One key for each pair of numbers; exact for ranked ones, a hash for others."""
    exact = (left << np.uint64(31)) | right
    hashed = mix(left * np.uint64(0x9E3779B97F4A7C15) + mix(right)) | _HASHED
    return np.where((left | right) >= _HASHED, hashed, exact)


def count_pairs(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(left, right, count) of all pairs, tile by tile and then the rest."""
    rest = np.ones(len(left), bool)
    near = np.flatnonzero((left < TILE * TILES) & (right < TILE * TILES))
    x, y = left[near].astype(np.int64), right[near].astype(np.int64)
    tile = x // TILE * TILES + y // TILE
    for t in np.flatnonzero(np.bincount(tile, minlength=1) >= CROWDED):
        here = tile == t
        cells = np.bincount(x[here] % TILE * TILE + y[here] % TILE)
        at = np.flatnonzero(cells)
        rest[near[here]] = False
        yield (t // TILES * TILE + at // TILE).astype(np.uint64), (t % TILES * TILE + at % TILE).astype(np.uint64), cells[at]
    left, right = left[rest], right[rest]
    if len(left):
        order = np.lexsort((right, left)) if (left | right).max() >= _HASHED else np.argsort(pair_keys(left, right))
        left, right = left[order], right[order]
        first = np.flatnonzero(np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])))
        yield left[first], right[first], np.diff(np.append(first, len(left)))


def _language_codes(langs: pa.Array) -> np.ndarray:
    langs = langs.dictionary_encode()
    codes = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs.dictionary.to_pylist()]
    return np.array(codes, np.uint64)[langs.indices.to_numpy()]


def _words(hasher: WordHasher, langs: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(start, end, row, key) of every word; the key tells languages apart."""
    start, end, row, h = hasher.words(data, offsets, _INSIDE[data])
    return start, end, row, mix(h + langs[row])


def _saved(df: DataFrame, name: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _count_words(docs: DataFrame) -> DataFrame:
    """(lang, key, word, n): every word, and without a key all words of each language together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, tally, totals = WordHasher(), Tally(), {}
        for batch in batches:
            codes = _language_codes(batch.column(0))
            names = batch.column(0).to_pylist()
            for first, data, offsets in text_chunks(batch.column(1)):
                data = LOWER[data]
                start, end, row, keys = _words(hasher, codes[first:], data, offsets)
                for r, n in enumerate(np.bincount(row, minlength=len(offsets) - 1).tolist(), first):
                    totals[names[r]] = totals.get(names[r], 0) + n
                keys, one, counts = np.unique(keys, return_index=True, return_counts=True)
                langs = batch.column(0).take(pa.array(row[one] + first))
                tally.add(keys, counts, pa.table({"lang": langs, "word": _cut_out(data, start[one], end[one])}))
                if tally.held > PAIRS_AT_ONCE:
                    yield from tally.take().to_batches()
        if tally.held:
            yield from tally.take().to_batches()
        if totals:
            nothing = [pa.nulls(len(totals), kind) for kind in (pa.int64(), pa.string())]
            columns = [pa.array(list(totals), pa.string()), *nothing, pa.array(list(totals.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "key", "word", "n"])

    counted = docs.mapInArrow(run, "lang string, key bigint, word string, n bigint")
    return counted.groupBy("lang", "key", "word").agg(F.sum("n").alias("n"))


def _rank(frequent: DataFrame, columns: list[str], max_ranked: int) -> Broadcast:
    """What ``Ranks`` is made of, for the rows of ``frequent``: the most frequent first, ties by key."""
    top = frequent.orderBy(F.desc("n"), *columns).limit(max_ranked).select(*columns).toPandas()
    parts = [top[c].to_numpy(np.int64).view(np.uint64) for c in columns]
    keys = parts[0] if len(parts) == 1 else pair_keys(*parts)
    order = np.argsort(keys)
    hashed = len(keys) == max_ranked and frequent.count() > max_ranked
    # Plain arrays, as workers may not be able to import this module.
    return frequent.sparkSession.sparkContext.broadcast((keys[order], (order + 1).astype(np.uint64), hashed))


def _number_words(docs: DataFrame, ranks: Broadcast) -> DataFrame:
    """(numbers): the numbers of all words in reading order, with 0 between pieces and for infrequent words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, known = WordHasher(), Ranks(*ranks.value)
        for batch in batches:
            codes = _language_codes(batch.column(0))
            for first, data, offsets in text_chunks(batch.column(1)):
                data = LOWER[data]
                start, _, row, keys = _words(hasher, codes[first:], data, offsets)
                if not len(keys):
                    continue
                piece = np.cumsum(_BREAKS[data])[start]
                parted = (piece[1:] != piece[:-1]) | (row[1:] != row[:-1])
                at = np.arange(len(keys)) + np.append(0, np.cumsum(parted))
                numbers = np.zeros(at[-1] + 2, np.uint64)
                numbers[at] = known.of(keys)
                yield pa.RecordBatch.from_arrays([_runs(numbers)], names=["numbers"])

    return docs.mapInArrow(run, "numbers binary")


def _runs(numbers: np.ndarray) -> pa.Array:
    """The numbers with one 0 for each run of them, cut behind some of these into rows."""
    numbers = numbers[(numbers > 0) | np.append(True, numbers[:-1] > 0)]
    ends = np.flatnonzero(numbers == 0) + 1
    ends = ends[np.diff(ends // ROW_NUMBERS, prepend=0) > 0]
    return pa.array([part.tobytes() for part in np.split(numbers, ends) if part.any()], pa.binary())


def _count_neighbours(runs: DataFrame) -> DataFrame:
    """(left, right, n) for all neighbouring numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def rows() -> Iterator[pa.RecordBatch]:
            numbers = np.concatenate(held) if held else np.zeros(0, np.uint64)
            both = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
            for left, right, n in count_pairs(numbers[both], numbers[both + 1]):
                columns = [pa.array(left.view(np.int64)), pa.array(right.view(np.int64)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, names=["left", "right", "n"])

        for batch in batches:
            for x in batch.column(0):
                held.append(np.frombuffer(x.as_buffer(), np.uint64))
                size += len(held[-1])
                if size > PAIRS_AT_ONCE:
                    yield from rows()
                    held, size = [], 0
        yield from rows()

    pairs = runs.mapInArrow(run, "left bigint, right bigint, n bigint")
    return pairs.groupBy("left", "right").agg(F.sum("n").alias("n"))


def _number_pairs(runs: DataFrame, ranks: Broadcast) -> DataFrame:
    """(numbers): the same runs, with each number replaced by that of the pair it begins."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Ranks(*ranks.value)
        for batch in batches:
            # Every row ends with a 0, so no pair reaches into the next and many rows are numbered together.
            for _, data, _ in text_chunks(batch.column(0)):
                numbers = data.view(np.uint64)
                both = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
                pairs = np.zeros(len(numbers), np.uint64)
                pairs[both] = known.of(pair_keys(numbers[both], numbers[both + 1]))
                yield pa.RecordBatch.from_arrays([_runs(pairs)], names=["numbers"])

    return runs.mapInArrow(run, "numbers binary")


def frequent_phrases(
    docs: DataFrame, min_count: int, max_words: int, text: str = "text", lang: str = "lang", max_ranked: int = MAX_RANKED
) -> tuple[DataFrame, list[DataFrame]]:
    """Words per language, and for each length the phrases that occur at least ``min_count`` times.

    The first table is (lang, n).  The others are (id, lang, words, left,
    right, f), where ``left`` and ``right`` are the ids of the phrases
    without the last and the first word, in the table before.
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), text)
    counts = _count_words(rows).where(F.col("key").isNull() | (F.col("n") >= min_count))
    counts = _saved(counts, "word-counts")
    frequent = counts.where(F.col("key").isNotNull())
    ranks = _rank(frequent, ["key"], max_ranked)

    def ids_of(*columns: str):
        @F.arrow_udf("bigint")
        def numbered(*parts: pa.Array) -> pa.Array:
            parts = [p.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) for p in parts]
            return pa.array(Ranks(*ranks.value).of(parts[0] if len(parts) == 1 else pair_keys(*parts)).view(np.int64))

        return numbered(*columns).alias("id")

    runs = _saved(_number_words(rows, ranks), "word-numbers")
    nothing = F.lit(None).cast("bigint")
    words = frequent.select(ids_of("key"), "lang", F.array("word").alias("words"), nothing.alias("left"), nothing.alias("right"), F.col("n").alias("f"))
    tables = [_saved(words, "phrases")]
    for length in range(2, max_words + 1):
        pairs = _saved(_count_neighbours(runs).where(F.col("n") >= min_count), "phrase-counts")
        ranks = _rank(pairs, ["left", "right"], max_ranked)
        a = tables[-1].select(F.col("id").alias("left"), "lang", F.col("words").alias("begin"))
        b = tables[-1].select(F.col("id").alias("right"), F.slice("words", -1, 1).alias("end"))
        phrases = pairs.select(ids_of("left", "right"), "left", "right", F.col("n").alias("f")).join(a, "left").join(b, "right")
        tables.append(_saved(phrases.select("id", "lang", F.concat("begin", "end").alias("words"), "left", "right", "f"), "phrases"))
        if length < max_words:
            runs = _saved(_number_pairs(runs, ranks), "phrase-numbers")
    return counts.where(F.col("key").isNull()).select("lang", "n"), tables


def collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    places: int = 2_000,
    text: str = "text",
    lang: str = "lang",
    max_ranked: int = MAX_RANKED,
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's phrases that hold together best.

    Words end at spaces and tabs; no phrase reaches across ``.,;:!?`` or a
    line break.  A-Z count as lower case.  A phrase that occurs ``a`` times
    among its language's ``n`` words, cut into parts that occur ``l`` and
    ``r`` times, scores ``1000 a n / (l r)``, rounded down, at the cut where
    that is lowest (of equal ones the first).  Phrases that occur only
    within one longer phrase are left out.  Ties go to the more frequent,
    then to the smaller phrase in byte order.

    A null text is an empty one and a null language is ``und``.  Repeated
    rows count each time.  An empty table gives no rows.
    """
    totals, tables = frequent_phrases(docs, min_count, max_words, text, lang, max_ranked)
    parts = [t.select("lang", F.array_join("words", " ").alias("phrase"), "f") for t in tables[:-1]]
    known = parts[0]
    for p in parts[1:]:
        known = known.unionByName(p)
    kept = []
    for i, t in enumerate(tables[1:], 1):
        if i + 1 < len(tables):
            longer = tables[i + 1].select(F.explode(F.array("left", "right")).alias("id"), F.col("f").alias("longer"))
            longer = longer.groupBy("id").agg(F.max("longer").alias("longer"))
            t = t.join(longer, "id", "left").where(F.coalesce("longer", F.lit(0)) < F.col("f"))
        kept.append(t.select("lang", "words", F.col("f").alias("a")))
    phrases = kept[0]
    for t in kept[1:]:
        phrases = phrases.unionByName(t)
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select(
        "lang",
        F.array_join("words", " ").alias("phrase"),
        "a",
        "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("begin"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("end"),
    )
    begin = known.select("lang", F.col("phrase").alias("begin"), F.col("f").alias("l"))
    end = known.select("lang", F.col("phrase").alias("end"), F.col("f").alias("r"))
    cuts = cuts.join(begin, ["lang", "begin"]).join(end, ["lang", "end"]).join(totals, "lang")
    a, n, l, r = (F.col(c).cast("decimal(18,0)") for c in ("a", "n", "l", "r"))
    score = F.expr("up div down")
    cuts = cuts.withColumns({"up": (a * 1000 * n).cast("decimal(38,0)"), "down": (l * r).cast("decimal(38,0)")})
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(lowest).select("lang", "phrase", "a", "n", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= places)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
