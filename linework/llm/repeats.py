"""Removing byte passages that an earlier document already holds.

A byte goes when a string of ``width`` bytes around it also starts in a
document with a smaller id.  Deciding that needs all suffixes of all
documents in order, which no single machine can hold, so the work is cut
in a way that keeps it exact:

1. Every string of ``width`` bytes is named by the smallest hash of the
   short grams in it.  Equal strings have equal names wherever they stand.
   Neighbouring strings of one name form a span.
2. Names are dealt to buckets.  A span that an earlier document holds in
   full is removed there and then.  A span whose name also occurs with
   other bytes around it is contested.
3. Contested spans, and only they, are shipped with their bytes, again by
   name.  Each bucket sorts all suffixes of its spans by induction and
   compares neighbours over ``width`` bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.suffixes import repeated_windows, sort_suffixes, symbol_keys
from linework.llm.textbytes import SpanHasher, text_chunks
from linework.session import new_run_dir

WIDTH = 50
GRAM = 16
BUCKET_BYTES = 64 << 20  # text behind one bucket; its names take about as much memory
LEAST_BUCKETS = 64
_CHUNK = 4 << 20


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` entries."""
    reach = 1
    while 2 * reach <= width:
        x, reach = np.minimum(x[:-reach], x[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(x[: len(x) - rest], x[rest:]) if rest else x


def spans(
    hasher: SpanHasher, data: np.ndarray, offsets: np.ndarray, width: int = WIDTH
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, end, name, content hash) of every span; ``start`` and ``end`` are places in ``data``."""
    if len(data) < width:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    gram = min(GRAM, width)
    sums = hasher.sums(data)
    at = np.arange(len(data) - gram + 1)
    names = _smallest(hasher.spans(sums, at, at + gram), width - gram + 1)
    per_row = np.maximum(np.diff(offsets) - width + 1, 0)
    row = np.repeat(np.arange(len(per_row)), per_row)
    first = np.cumsum(per_row) - per_row
    string = np.arange(len(row)) - first[row] + offsets[row]
    names = names[string]
    new = np.ones(len(row), bool)
    new[1:] = (names[1:] != names[:-1]) | (row[1:] != row[:-1])
    head = np.flatnonzero(new)
    start, end = string[head], string[np.append(head[1:], len(row)) - 1] + width
    return row[head], start, end, names[head], hasher.spans(sums, start, end)


def _ordinals(row: np.ndarray) -> np.ndarray:
    """The number of each span within its text."""
    return np.arange(len(row)) - np.searchsorted(row, row)


def _binary(parts: list[np.ndarray]) -> pa.Array:
    return pa.array([p.tobytes() for p in parts], pa.binary())


def _packed(parts: list[np.ndarray]) -> pa.Array:
    """Each part's numbers as their first bytes, then their second ones and so on, which compress well."""
    return _binary([p.view(np.uint8).reshape(len(p), p.itemsize).T for p in parts])


def _unpacked(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    """The numbers of all rows of a packed column."""
    size = np.dtype(kind).itemsize
    parts = [np.frombuffer(x.as_buffer(), np.uint8).reshape(size, -1).T for x in column]
    return np.ascontiguousarray(np.concatenate(parts)).view(kind)[:, 0]


def _split(order: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """(distinct keys, the entries of ``order`` for each), for ``keys`` sorted alike."""
    cuts = np.flatnonzero(np.diff(keys)) + 1
    return keys[np.append(0, cuts)], np.split(order, cuts)


def _named(batches: Iterator[pa.RecordBatch], width: int, buckets: int, unique: bool) -> Iterator[pa.RecordBatch]:
    hasher = SpanHasher()
    for batch in batches:
        key, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        for first, data, offsets in text_chunks(batch.column(2), _CHUNK):
            row, _, _, name, content = spans(hasher, data, offsets, width)
            if not len(row):
                continue
            number = _ordinals(row).astype("<u4")
            bucket = (name % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            which, parts = _split(order, bucket[order])
            columns = [(name >> np.uint64(32)).astype("<u4"), content, key[first + row], ids[first + row], number]
            arrays = [_packed([c[p] for p in parts]) for c in columns]
            if unique:
                arrays[2] = pa.array([b""] * len(parts), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(which), *arrays], names=["bucket", "name", "content", "key", "id", "number"]
            )


def _judged(table: pa.Table) -> pa.Table:
    """For the spans of one bucket: which are held by an earlier document, and which are contested."""
    kinds = {"name": "<u4", "content": "<u8", "key": "<i8", "id": "<i8", "number": "<u4"}
    name, content, key, ids, number = (_unpacked(table[c], k) for c, k in kinds.items())
    key = key if len(key) else ids
    order = np.lexsort((ids, content, name))
    name, content, ids = name[order], content[order], ids[order]
    new_name = np.append(True, name[1:] != name[:-1])
    new_content = new_name | np.append(True, content[1:] != content[:-1])
    heads = np.flatnonzero(new_name)
    held = ids > ids[np.flatnonzero(new_content)][np.cumsum(new_content) - 1]
    group = np.cumsum(new_name) - 1
    several = np.add.reduceat(new_content, heads)[group] > 1
    several &= (np.minimum.reduceat(ids, heads) < np.maximum.reduceat(ids, heads))[group]
    flagged = np.flatnonzero(held | several)
    where = order[flagged]
    by_text = np.lexsort((number[where], key[where]))
    where, held = where[by_text], held[flagged][by_text]
    if not len(where):
        return pa.table({"key": pa.array([], pa.int64()), "held": pa.array([], pa.binary()), "open": pa.array([], pa.binary())})
    which, parts = _split(np.arange(len(where)), key[where])
    return pa.table(
        {
            "key": pa.array(which),
            "held": _binary([number[where[p[held[p]]]] for p in parts]),
            "open": _binary([number[where[p[~held[p]]]] for p in parts]),
        }
    )


def _numbers(lists: pa.Array, i: int, kind: str = "<u4") -> np.ndarray:
    """All numbers in one row's list of binary values."""
    value = lists[i].as_py()
    return np.frombuffer(b"".join(value), kind).astype(np.int64) if value else np.zeros(0, np.int64)


def _contested(batches: Iterator[pa.RecordBatch], width: int, buckets: int, unique: bool) -> Iterator[pa.RecordBatch]:
    """The bytes of contested spans, by bucket."""
    hasher = SpanHasher()
    for batch in batches:
        key, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        for first, data, offsets in text_chunks(batch.column(2), _CHUNK):
            row, start, end, name, _ = spans(hasher, data, offsets, width)
            head = np.searchsorted(row, np.arange(len(offsets)))
            chosen = [head[i] + _numbers(batch.column(3), first + i) for i in range(len(offsets) - 1)]
            chosen = np.concatenate(chosen)
            if not len(chosen):
                continue
            bucket = (name[chosen] % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            which, parts = _split(chosen[order], bucket[order])
            place = start - offsets[row]
            texts = [b"".join(data[a:b].tobytes() for a, b in zip(start[p], end[p], strict=True)) for p in parts]
            numbers = [key[first + row], ids[first + row], place.astype("<i8"), (end - start).astype("<i8")]
            arrays = [_packed([c[p] for p in parts]) for c in numbers]
            if unique:
                arrays[0] = pa.array([b""] * len(parts), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(which), *arrays, pa.array(texts, pa.binary())],
                names=["bucket", "key", "id", "place", "length", "bytes"],
            )


def _compared(width: int):
    def run(table: pa.Table) -> pa.Table:
        """Places of strings that an earlier document of the bucket also holds."""
        key, ids, place, length = (_unpacked(table[c], "<i8") for c in ("key", "id", "place", "length"))
        key = key if len(key) else ids
        data = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in table["bytes"].combine_chunks()])
        # Every span is followed by a 0, which no byte maps to, so strings never run from one into the next.
        span = np.repeat(np.arange(len(length)), length)
        x = np.zeros(len(data) + len(length), np.uint16)
        x[np.arange(len(data)) + span] = data.astype(np.uint16) + 1
        head = np.cumsum(length + 1) - length - 1
        symbols = symbol_keys(x)
        order = sort_suffixes(x, symbols)
        owner = np.repeat(np.arange(len(length)), length + 1)
        order = order[order - head[owner[order]] + width <= length[owner[order]]]
        new = np.append(True, ~repeated_windows(x, symbols, order, width))
        earliest = np.minimum.reduceat(ids[owner[order]], np.flatnonzero(new))[np.cumsum(new) - 1]
        again = order[ids[owner[order]] > earliest]
        again = again[np.argsort(key[owner[again]], kind="stable")]
        if not len(again):
            return pa.table({"key": pa.array([], pa.int64()), "places": pa.array([], pa.binary())})
        which, parts = _split(again, key[owner[again]])
        places = [(p - head[owner[p]] + place[owner[p]]).astype("<i8") for p in parts]
        return pa.table({"key": pa.array(which), "places": _binary(places)})

    return run


def _cut(batches: Iterator[pa.RecordBatch], width: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    hasher = SpanHasher()
    for batch in batches:
        for first, data, offsets in text_chunks(batch.column(1), _CHUNK):
            row, start, end, _, _ = spans(hasher, data, offsets, width)
            head = np.searchsorted(row, np.arange(len(offsets)))
            n = len(offsets) - 1
            rows = []
            for i in range(n):
                text = data[offsets[i] : offsets[i + 1]]
                held = head[i] + _numbers(batch.column(2), first + i)
                places = _numbers(batch.column(3), first + i, "<i8")
                if not len(held) and not len(places):
                    rows.append((len(text), 0, 0, text.tobytes()))
                    continue
                change = np.zeros(len(text) + 1, np.int64)
                np.add.at(change, np.concatenate([start[held] - offsets[i], places]), 1)
                np.add.at(change, np.concatenate([end[held] - offsets[i], places + width]), -1)
                gone = np.cumsum(change[:-1]) > 0
                runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((len(text), int(gone.sum()), runs, text[~gone].tobytes()))
            n_bytes, removed, runs, kept = zip(*rows, strict=True)
            digests = [hashlib.sha256(k).hexdigest() for k in kept]
            columns = [pa.array(c, pa.int64()) for c in (n_bytes, removed, runs)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, n), *columns, pa.array(kept, pa.binary()), pa.array(digests)], names=names
            )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept, kept_sha256) for every row of ``docs``.

    Texts are their UTF-8 bytes, a null text is empty, and ids are
    integers.  ``kept`` holds the bytes that stay, joined; a cut may fall
    inside a character.  Rows that share an id do not count as earlier
    than one another.  A row without an id stays whole, and no other row
    is held against it.

    Contested spans are compared whenever the result is computed, so that
    texts are shuffled only once; save it to use it more than once.
    """
    spark = docs.sparkSession
    number = F.col(id_col).cast("long")
    seen = docs.agg(F.sum(F.octet_length(text)), F.count(number), F.count_distinct(number)).first()
    buckets = max(LEAST_BUCKETS, (seen[0] or 0) // BUCKET_BYTES + 1)
    # Spans name their row by its id alone, unless ids repeat.
    unique = seen[1] == seen[2]
    rows = docs.select(
        (number if unique else F.xxhash64(id_col, text)).alias("key"),
        number.alias("id"),
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
    )
    known = rows.where("id IS NOT NULL")

    named = known.mapInArrow(
        lambda b: _named(b, width, buckets, unique),
        "bucket bigint, name binary, content binary, key binary, id binary, number binary",
    )
    judged = named.groupBy("bucket").applyInArrow(_judged, "key bigint, held binary, open binary")
    path = new_run_dir(spark, "spans")
    judged.write.parquet(path)
    judged = spark.read.parquet(path)

    opened = judged.where(F.length("open") > 0).groupBy("key").agg(F.collect_list("open").alias("open"))
    shipped = (
        known.join(opened, "key")
        .select("key", "id", "text", "open")
        .mapInArrow(
            lambda b: _contested(b, width, buckets, unique),
            "bucket bigint, key binary, id binary, place binary, length binary, bytes binary",
        )
    )
    compared = shipped.groupBy("bucket").applyInArrow(_compared(width), "key bigint, places binary")
    found = judged.where(F.length("held") > 0).select("key", "held", F.lit(None).cast("binary").alias("places"))
    found = found.union(compared.select("key", F.lit(None).cast("binary"), "places"))
    found = found.groupBy("key").agg(F.collect_list("held").alias("held"), F.collect_list("places").alias("places"))

    names = [id_col, "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
    # The same shuffled texts serve this join and the one before.
    marked = known.join(found, "key", "left").select("id", "text", "held", "places")
    none = F.lit(None).cast("array<binary>")
    return marked.union(rows.where("id IS NULL").select("id", "text", none, none)).mapInArrow(
        lambda b: _cut(b, width, names),
        f"`{id_col}` bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string",
    )
