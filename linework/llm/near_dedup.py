"""Near-duplicate documents by BagMinHash signatures over word shingles.

A document is the multiset of its runs of five words.  Two documents are
near duplicates when the weighted Jaccard similarity of their multisets
is at least 0.8.

1. ``signatures``: every (shingle, weight) pair runs Poisson processes on
   dyadic pieces of its weight axis.  Documents that share weight share
   the points on it, so the first point to reach each component agrees
   between two documents with a probability equal to their similarity.
2. Documents with equal word sequences are copies and are replaced by one
   representative before any comparison.
3. Components are banded, and texts that agree in a band share a bucket.
   The members of each bucket are first compared with the one in most
   company, which joins most copies of a text at a price proportional to
   their number.
4. Buckets that still hold several groups are compared in full: the
   overlaps of all their members are one matrix product.  Large buckets
   are dealt over rooms in which any two members of different groups meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.components import SMALL_ROWS, components, saved, sized
from linework.llm.textbytes import CHUNK_BYTES, WordHasher, mix, text_chunks
from linework.session import small_batches

WORDS = 5
SIMILARITY = 0.8
BANDS = 24
ROOM = 1 << 19  # shingles that meet in one task; more than twice as many only if one text or few hold them
TEXT_COST = 512  # a text takes as much of a room as so many shingles, which bounds the texts that meet
RARE_SHARE = 16  # shingles in fewer than one of so many texts are counted pair by pair
PAIRS_AT_ONCE = 1 << 20
ROWS = 4  # components per band: two documents at 0.8 miss every band once in 300,000 times
_ROW_BITS = np.uint64(44)  # the upper 20 bits of a key hold the text's place in its chunk


def shingle_bags(
    hasher: WordHasher, data: np.ndarray, offsets: np.ndarray, words: int = WORDS
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, shingle, count, fingerprints): each text's distinct shingles with their counts.

    A text of fewer than ``words`` words has one shingle, holding them
    all; a text without words has none.  The two fingerprint columns
    cover a text's whole word sequence.
    """
    n_rows = len(offsets) - 1
    _, _, row, h = hasher.words(data, offsets)
    per_row = np.bincount(row, minlength=n_rows)
    first = np.concatenate([[0], np.cumsum(per_row)])
    mul = np.uint64(0xD6E8FEB86659FD93)
    s = h.copy()
    for k in range(1, words):
        s[: max(0, len(h) - k)] = s[: max(0, len(h) - k)] * mul + h[k:]
    place = np.arange(len(h)) - first[row]
    whole = place + words <= per_row[row]
    short = np.flatnonzero((per_row > 0) & (per_row < words))
    short_hash = np.zeros(len(short), np.uint64)
    for k in range(words - 1):
        has = per_row[short] > k
        short_hash[has] = short_hash[has] * mul + h[first[short[has]] + k]
    rows = np.concatenate([row[whole], short]).astype(np.uint64)
    keys = np.concatenate([mix(s[whole]), mix(short_hash)]) >> np.uint64(20)
    keys = np.sort(keys | (rows << _ROW_BITS))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    at = np.flatnonzero(new)
    counts = np.diff(np.append(at, len(keys)))
    keys = keys[at]

    marks = np.zeros((2, n_rows), np.uint64)
    filled = np.flatnonzero(per_row)
    if len(filled):
        order = place.astype(np.uint64) + np.uint64(1)
        for i, salt in enumerate((0x9FB21C651E98DF25, 0xC2B2AE3D27D4EB4F)):
            marks[i, filled] = np.add.reduceat(mix(h ^ (order * np.uint64(salt))), first[filled])
    return (keys >> _ROW_BITS).astype(np.int64), keys & ((np.uint64(1) << _ROW_BITS) - np.uint64(1)), counts, marks


def bag_signatures(row: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """BagMinHash signatures, one row of ``size`` arrival times per text.

    The weight axis of a shingle is cut into (0,1], (1,2], (2,4], (4,8]
    and so on.  Each piece carries a Poisson process whose rate is its
    length; every point has a time, a position on the piece and a
    component.  Points beyond the shingle's weight are not its own.  Only
    points up to a time limit are made; texts that leave a component
    empty are done again with twice the limit, which changes no point.
    """
    piece = [(np.arange(len(row)), 0, 1)]
    low = 1
    while len(more := np.flatnonzero(count > low)):
        piece.append((more, low, low))
        low *= 2
    owner = np.concatenate([p[0] for p in piece])
    start = np.concatenate([np.full(len(p[0]), p[1], np.float64) for p in piece])
    length = np.concatenate([np.full(len(p[0]), p[2], np.float64) for p in piece])
    seed = mix(shingle[owner] * np.uint64(0xA24BAED4963EE407) + start.astype(np.uint64))
    owner_row, weight = row[owner], count[owner].astype(np.float64)

    signature = np.full((n_rows, size), np.inf)
    total = np.bincount(row, weights=count, minlength=n_rows)
    limit = np.where(total > 0, size * (math.log(size) + 5) / np.maximum(total, 1), 0)
    pending = total > 0
    while pending.any():
        live = np.flatnonzero(pending[owner_row])
        time = np.zeros(len(live))
        turn = 0
        while len(live):
            bits = mix(seed[live] + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
            time = time - np.log(((bits >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / length[live]
            near = time <= limit[owner_row[live]]
            live, time, bits = live[near], time[near], mix(bits[near])
            component = ((bits >> np.uint64(32)) % np.uint64(size)).astype(np.int64)
            position = start[live] + np.ceil(((bits & np.uint64(0xFFFFFFFF)).astype(np.float64) + 0.5) / (1 << 32) * length[live])
            own = position <= weight[live]
            np.minimum.at(signature.reshape(-1), owner_row[live[own]] * size + component[own], time[own])
            turn += 1
        pending &= np.isinf(signature).any(axis=1)
        limit = limit * 2
    return signature


def _band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each text and band."""
    # Single precision hides the last bits, in which processors may round differently.
    bits = signature.astype(np.float32).view(np.uint32).astype(np.uint64).reshape(len(signature), bands, -1)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), bits.shape[:2]).copy()
    for k in range(bits.shape[2]):
        key = mix(key * np.uint64(0xD6E8FEB86659FD93) + bits[:, :, k])
    return key.view(np.int64)


def signatures(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", words: int = WORDS, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """(id, f1, f2, size, bands): word-sequence fingerprints, shingle count and band keys of every whole text.

    Texts are compared in lower case and by their words alone.  A text
    without words has no band keys.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                n = len(offsets) - 1
                row, shingle, count, marks = shingle_bags(hasher, data, offsets, words)
                keys = _band_keys(bag_signatures(row, shingle, count, n, bands * rows), bands)
                some = np.bincount(row, minlength=n) > 0
                ends = np.concatenate([[0], np.cumsum(some * bands)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, n),
                        pa.array(marks[0].view(np.int64)),
                        pa.array(marks[1].view(np.int64)),
                        pa.array(np.bincount(row, count, minlength=n).astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[some].reshape(-1))),
                    ],
                    names=["id", "f1", "f2", "size", "bands"],
                )

    kind = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.lower(F.col(text)).alias("text")).mapInArrow(
        run, f"id {kind}, f1 bigint, f2 bigint, size bigint, bands array<bigint>"
    )


def bag_similarity(a: pa.Array, b: pa.Array, words: int = WORDS) -> np.ndarray:
    """Weighted Jaccard similarity of the shingle multisets of texts paired by row.

    Two texts without words have similarity 1.
    """
    hasher, out = WordHasher(), np.ones(len(a))
    size = sum(pc.fill_null(pc.binary_length(x), 0).to_numpy(zero_copy_only=False).astype(np.int64) for x in (a, b))
    cuts = np.flatnonzero(np.diff(np.cumsum(size) // CHUNK_BYTES, prepend=-1))
    for first, n in zip(cuts, np.diff(np.append(cuts, len(a))), strict=True):
        keys, counts = [], []
        for side in (a, b):
            ((_, data, offsets),) = text_chunks(side.slice(first, n), limit=1 << 62)
            row, shingle, count, _ = shingle_bags(hasher, data, offsets, words)
            keys.append((row.astype(np.uint64) << _ROW_BITS) | shingle)
            counts.append(count)
        _, i, j = np.intersect1d(*keys, assume_unique=True, return_indices=True)
        pair = [(k >> _ROW_BITS).astype(np.int64) for k in keys]
        shared = np.bincount(pair[0][i], np.minimum(counts[0][i], counts[1][j]), minlength=n)
        either = sum(np.bincount(p, c, minlength=n) for p, c in zip(pair, counts, strict=True)) - shared
        out[first : first + n] = np.where(either > 0, shared / np.maximum(either, 1), 1.0)
    return out


def verified_links(pairs: DataFrame, texts: DataFrame, similarity: float = SIMILARITY, words: int = WORDS) -> DataFrame:
    """(u, v, linked) for each pair, by the exact overlap of the two whole texts."""

    @F.arrow_udf("double")
    def overlap(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(bag_similarity(a, b, words))

    right = texts.select(F.col("id").alias("v"), F.col("text").alias("v_text"))
    left = texts.select(F.col("id").alias("u"), F.col("text").alias("u_text"))
    both = pairs.join(left, "u").join(right, "v")
    return both.select("u", "v", (overlap("u_text", "v_text") >= similarity).alias("linked"))


def _copied_if_small(ids: DataFrame) -> DataFrame:
    """A saved list of ids, sent to every task when it is short, so that texts need no shuffle."""
    ids, seen = saved(ids, "ids")
    return F.broadcast(ids) if seen["n"] <= SMALL_ROWS else ids


def _shared_buckets(keys: DataFrame, most: int) -> tuple[DataFrame, dict]:
    """(id, key, size, n, company), saved, for buckets of ``n`` > 1 texts; ``company`` counts whom a text meets in all of them.

    ``keys`` has up to ``most`` rows.

    The text that others were copied from meets more of them than they
    meet each other, which makes it the best first leader.
    """
    crowded = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members, _ = saved(sized(keys.join(crowded, "key"), most), "buckets", gather=True)
    company = members.groupBy("id").agg(F.sum("n").alias("company"))
    return saved(members.join(company, "id"), "buckets", gather=True)


def _first_pairs(members: DataFrame) -> DataFrame:
    """(id, l, size, l_size): every member of a bucket with the one in most company."""
    best = F.min_by(F.struct("id", "size"), F.struct(-F.col("company"), "id"))
    leaders = members.groupBy("key").agg(best.alias("best")).select("key", F.col("best.id").alias("l"), F.col("best.size").alias("l_size"))
    return members.join(leaders, "key").where("id != l")


def _rooms(members: DataFrame, label: DataFrame, most: int) -> tuple[DataFrame, dict]:
    """(id, key, room), saved, for all members of buckets that hold several components.

    Any two members of a bucket that are in different components share a
    room.  Small buckets share rooms with others.  A large bucket is dealt
    into blocks, those of its largest component apart from the rest, and
    any two blocks have a room unless both are of that component.
    """
    cost = F.col("size") + TEXT_COST
    members = members.select("id", "key", "size")
    members = members.join(label, "id", "left").withColumn("c", F.coalesce("c", "id"))
    parts = members.groupBy("key", "c").agg(F.sum(cost).alias("cost"))
    buckets = parts.groupBy("key").agg(
        F.max_by("c", F.struct("cost", "c")).alias("main"), F.max("cost").alias("largest"), F.sum("cost").alias("all"), F.count(F.lit(1)).alias("parts")
    )
    still = members.join(buckets.where("parts > 1").drop("parts"), "key")
    still, seen = saved(sized(still, most), "buckets", F.coalesce(F.sum(cost), F.lit(0)).alias("cost"), gather=True)

    others, largest = F.ceil((F.col("all") - F.col("largest")) / ROOM), F.ceil(F.col("largest") / ROOM)
    apart, mixed = F.col("c") != F.col("main"), F.xxhash64("id")
    block = F.when(apart, F.pmod(mixed, others)).otherwise(others + F.pmod(mixed, largest))
    met = F.sequence(F.lit(0).cast("bigint"), F.when(apart, others + largest).otherwise(others) - 1)
    dealt = F.transform(met, lambda m: F.xxhash64("key", F.least(block, m), F.greatest(block, m)))
    together = F.array(F.pmod("key", F.lit(seen["cost"] // ROOM + 1)))
    rooms = F.when(F.col("all") <= ROOM, together).otherwise(dealt)
    return still.select("id", "key", F.explode(rooms).alias("room")), seen


def shingle_sets(texts: DataFrame, words: int = WORDS) -> DataFrame:
    """(id, shingles): each text's shingles as 64-bit numbers, of which repeated ones have several."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                n = len(offsets) - 1
                row, shingle, count, _ = shingle_bags(hasher, data, offsets, words)
                turn = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                numbers = mix(np.repeat(shingle, count) | (turn.astype(np.uint64) << _ROW_BITS))
                ends = np.cumsum(np.bincount(row, count, minlength=n).astype(np.int64))
                packed = pa.array([part.tobytes() for part in np.split(numbers, ends[:-1])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), packed], names=["id", "shingles"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(run, f"id {kind}, shingles binary")


def overlaps(row: np.ndarray, shingle: np.ndarray, n: int) -> np.ndarray:
    """How many shingles any two of ``n`` texts share, for texts ``i < j`` at ``[i, j]``.

    ``row`` ascends and has the text of each shingle.
    """
    order = np.argsort(shingle, kind="stable")
    row, shingle = row[order], shingle[order]
    start = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
    held = np.diff(np.append(start, len(row)))
    shared = np.zeros((n, n), np.float32 if len(row) < 1 << 24 else np.float64)
    common = held * RARE_SHARE > n
    for k in np.unique(held[~common & (held > 1)]):
        i, j = np.triu_indices(k, 1)
        at = start[~common & (held == k)]
        step = max(1, PAIRS_AT_ONCE // len(i))
        for first in range(0, len(at), step):
            texts = row[at[first : first + step, None] + np.arange(k)]
            np.add.at(shared.reshape(-1), (texts[:, i] * n + texts[:, j]).reshape(-1), 1)
    at = np.flatnonzero(common & (held > 1))
    step = max(1, PAIRS_AT_ONCE // n)
    for first in range(0, len(at), step):
        some = at[first : first + step]
        column = np.repeat(np.arange(len(some)), held[some])
        place = np.arange(len(column)) - np.repeat(np.cumsum(held[some]) - held[some], held[some])
        holds = np.zeros((n, len(some)), shared.dtype)
        holds[row[start[some][column] + place], column] = 1
        shared += holds @ holds.T
    return shared


def _linked_in_room(similarity: float):
    def run(table: pa.Table) -> pa.Table:
        """(u, v): links that join the texts of each bucket as all links between them would."""
        ids, key = table["id"].combine_chunks(), table["key"].to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"].combine_chunks()]
        size, n = np.array([len(x) for x in sets]), len(sets)
        shared = overlaps(np.repeat(np.arange(n), size), np.concatenate(sets), n)
        # Slightly too many pairs pass here; the quotient decides.
        least = (similarity / (1 + similarity) * (1 - 1e-5) * size).astype(shared.dtype)
        step = max(1, PAIRS_AT_ONCE // n)
        found = [np.nonzero(shared[a : a + step] >= np.add.outer(least[a : a + step], least)) for a in range(0, n, step)]
        i = np.concatenate([f[0] + k * step for k, f in enumerate(found)])
        j = np.concatenate([f[1] for f in found])
        near = (i < j) & (key[i] == key[j])
        i, j = i[near], j[near]
        both = shared[i, j].astype(np.float64)
        linked = both / (size[i] + size[j] - both) >= similarity
        i, j = i[linked], j[linked]
        first = np.arange(n)
        while True:
            low = np.minimum(first[i], first[j])
            after = first.copy()
            np.minimum.at(after, i, low)
            np.minimum.at(after, j, low)
            after = after[after]
            if (after == first).all():
                break
            first = after
        moved = np.flatnonzero(first != np.arange(n))
        return pa.table({"u": ids.take(pa.array(moved)), "v": ids.take(pa.array(first[moved]))})

    return run


def _labels(links: DataFrame) -> DataFrame:
    """(id, c), saved: the component of every linked text."""
    label = components(links).select(F.col("node").alias("id"), F.col("component").alias("c"))
    return saved(label, "components", gather=True)[0]


def near_duplicate_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    similarity: float = SIMILARITY,
    words: int = WORDS,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """(id, class_id): every document with the smallest id of its near-duplicate class.

    Classes are the connected components of the links.  Null texts count
    as empty, and texts without words are copies of each other.  Rows that
    share an id are one document.  A null id has a null class.
    """
    small_batches(docs.sparkSession)
    ids = docs.where(F.col(id_col).isNotNull())
    signed, read = saved(signatures(ids, id_col, text, words, bands, rows), "signatures")
    copies = signed.groupBy("f1", "f2").agg(F.min("id").alias("rep"), F.first("size").alias("size"), F.min_by("bands", "id").alias("bands"))
    copies, distinct = saved(sized(copies, read["n"]), "representatives")
    owners = signed.select("id", "f1", "f2").join(copies.select("f1", "f2", "rep"), ["f1", "f2"]).select("id", "rep")
    owners, _ = saved(sized(owners, read["n"]), "owners")
    # Rows that share an id link their texts, however different these are.
    several = owners.groupBy("id").agg(F.min("rep").alias("v"), F.max("rep").alias("last")).where("v < last")
    several = owners.join(several, "id").where("rep != v").select(F.col("rep").alias("u"), "v").distinct()

    keys = copies.select(F.col("rep").alias("id"), "size", F.explode("bands").alias("key"))
    members, met = _shared_buckets(keys, bands * distinct["n"])
    texts = ids.select(F.col(id_col).alias("id"), F.lower(F.coalesce(F.col(text), F.lit(""))).alias("text"))
    texts, _ = saved(texts.join(_copied_if_small(members.select("id").distinct()), "id", "left_semi"), "suspects")

    # The smaller of two bags can't share more than all it holds.
    pairs = _first_pairs(members).where(F.least("size", "l_size") / F.greatest("size", "l_size") >= similarity)
    pairs = pairs.select(F.greatest("id", "l").alias("u"), F.least("id", "l").alias("v")).distinct()
    pairs, made = saved(sized(pairs, met["n"]), "pairs", gather=True)
    if made["n"] <= SMALL_ROWS:
        pairs = F.broadcast(pairs)
    links = verified_links(pairs, texts, similarity, words).where("linked").select("u", "v")
    links, _ = saved(links.union(several), "links", gather=True)
    label = _labels(links)
    rooms, still = _rooms(members, label, met["n"])
    if still["n"]:
        open_texts = texts.join(_copied_if_small(rooms.select("id").distinct()), "id", "left_semi")
        rooms = F.broadcast(rooms) if still["n"] <= SMALL_ROWS else rooms
        kind = texts.schema["id"].dataType.simpleString()
        meeting = shingle_sets(open_texts, words).join(rooms, "id").select("room", "key", "id", "shingles")
        further = meeting.groupBy("room").applyInArrow(_linked_in_room(similarity), f"u {kind}, v {kind}")
        further, found = saved(further, "links", gather=True)
        if found["n"]:
            label = _labels(links.union(further))

    classes = sized(owners.join(label.withColumnRenamed("id", "rep"), "rep", "left"), read["n"])
    classes = sized(classes.groupBy("id").agg(F.min(F.coalesce("c", "rep")).alias("class_id")), read["n"])
    kind = docs.select(F.col(id_col)).schema[0].dataType
    nulls = docs.where(F.col(id_col).isNull()).select(F.col(id_col).alias("id"), F.lit(None).cast(kind).alias("class_id"))
    return classes.union(nulls)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that are not the smallest id of their class.

    All columns stay.  Rows with a null id are kept.
    """
    classes = near_duplicate_classes(docs, id_col, text, **options)
    extra = _copied_if_small(classes.where("id != class_id").select(F.col("id").alias(id_col)))
    return docs.join(extra, id_col, "left_anti")
