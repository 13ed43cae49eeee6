"""Nearest vectors by cosine, scanning only as many dimensions as needed.

Vectors are scaled to length one and dealt to lists around centroids.  A
random rotation spreads every vector's information evenly over its
dimensions.  A query walks through its nearest lists column block by
column block; a candidate is dropped as soon as its distance so far makes
a place among the nearest improbable.  Survivors are scored exactly on
the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.session import new_run_dir

SAMPLE = 20_000  # vectors that centroids and the number of probed lists are fitted on
LIST_ROWS = 4_000
MAX_LISTS = 1_024
BLOCK_ROWS = 20_000  # candidates, and queries, that one task step holds
COLUMNS = 16
PAIRS = 1 << 19  # pairs of queries and candidates whose distances are held at once
DOUBT = 2.1  # a higher value abandons later and loses less


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors stored as raw doubles, one per row."""
    rows = [np.frombuffer(v.as_buffer(), "<f8") for v in vectors]
    return np.stack(rows) if rows else np.zeros((0, 0))


def _unit(x: np.ndarray) -> np.ndarray:
    # Scaling by the largest entry first keeps squares of tiny and huge numbers in range.
    x = x / np.abs(x).max(axis=1, keepdims=True, initial=1e-300)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def usable_vectors(vectors: DataFrame, id_col: str, vector: str) -> DataFrame:
    """(id, v): vectors as raw doubles, without null, zero and non-finite ones."""

    @F.arrow_udf("binary")
    def raw(x: pa.Array) -> pa.Array:
        x = x.cast(pa.list_(pa.float64()))
        flat, ends = x.flatten().to_numpy(zero_copy_only=False), np.cumsum(pc.list_value_length(x).to_numpy())
        return pa.array([flat[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends, strict=True)], pa.binary())

    v = F.col("v")
    good = v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    return rows.where(good & F.exists(v, lambda x: x != 0)).select("id", raw("v").alias("v"))


@dataclass
class Lists:
    """A rotation, the centroids of the lists and how many of them a query visits."""

    rotation: np.ndarray
    centroids: np.ndarray
    probes: int

    def nearest(self, x: np.ndarray, n: int) -> np.ndarray:
        close = _unit(x) @ self.rotation @ self.centroids.T
        return np.argsort(-close, axis=1, kind="stable")[:, :n]


def fit_lists(sample: np.ndarray, n_lists: int, k: int, recall: float, seed: int = 11) -> Lists:
    """Centroids by spherical k-means, and the fewest lists that hold the wanted share of true neighbours.

    Neighbours within the sample lie farther off than those among all
    vectors, so the share found later tends to be higher.
    """
    random = np.random.default_rng(seed)
    rotation = np.linalg.qr(random.standard_normal((sample.shape[1], sample.shape[1])))[0]
    x = np.unique(_unit(sample) @ rotation, axis=0)
    centroids = x[random.choice(len(x), min(n_lists, len(x)), replace=False)]
    for _ in range(10):
        member = np.argmax(x @ centroids.T, axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, member, x)
        full = np.linalg.norm(sums, axis=1) > 0
        centroids[full] = _unit(sums[full])
    lists = Lists(rotation, centroids, len(centroids))
    asked = random.choice(len(x), min(300, len(x)), replace=False)
    close = x[asked] @ x.T
    close[np.arange(len(asked)), asked] = -2
    true = np.argsort(-close, axis=1)[:, :k]
    ranks = np.argsort(np.argsort(-(x[asked] @ centroids.T), axis=1), axis=1)
    needed = np.take_along_axis(ranks, np.argmax(x @ centroids.T, axis=1)[true], axis=1)
    lists.probes = min(len(centroids), int(np.quantile(needed, recall)) + 1)
    return lists


def scan(queries: np.ndarray, candidates: np.ndarray, k: int, at_once: int = 2048) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(query, candidate) pairs that may be among the ``k`` nearest; both sides are rotated unit vectors.

    Memory is bounded by ``PAIRS``, however many queries and candidates meet.
    """
    some = max(1, PAIRS // at_once)
    for first in range(0, len(queries), some):
        for q, c in _scan_together(queries[first : first + some], candidates, k, at_once):
            yield q + first, c


def _scan_together(queries: np.ndarray, candidates: np.ndarray, k: int, at_once: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``scan`` for a few queries.

    The k-th best squared distance so far is each query's bar.  After some
    columns the distance is projected to all of them, and a candidate
    whose projection exceeds the bar by more than the projection's likely
    error is abandoned.  The first candidates have no bar to fail, so their
    distances are computed in full.
    """
    d = queries.shape[1]
    best = np.full((len(queries), k), np.inf)
    for first in range(0, len(candidates), at_once):
        block = candidates[first : first + at_once]
        if first == 0:
            far = (queries * queries).sum(1)[:, None] + (block * block).sum(1) - 2 * queries @ block.T
            bar = np.partition(far, k - 1, axis=1)[:, k - 1] if len(block) > k else np.full(len(queries), np.inf)
            q, c = np.nonzero(far <= (bar * (1 + 1e-9) + 1e-9)[:, None])
            far = far[q, c]
        else:
            bar = best[:, -1] * (1 + 1e-9) + 1e-9  # equal distances may differ in their last digits
            q = c = None
            for low in range(0, d, COLUMNS):
                a, b = queries[:, low : low + COLUMNS], block[:, low : low + COLUMNS]
                if q is None:
                    far = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
                else:
                    far = far + ((a[q] - b[c]) ** 2).sum(1)
                seen = min(low + COLUMNS, d)
                margin = (1 + DOUBT / np.sqrt(seen)) ** 2 if seen < d else 1.0
                if q is None:
                    q, c = np.nonzero(far * (d / seen) <= (bar * margin)[:, None])
                    far = far[q, c]
                else:
                    near = far * (d / seen) <= bar[q] * margin
                    q, c, far = q[near], c[near], far[near]
        order = np.lexsort((far, q))
        q, c, far = q[order], c[order], far[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        top = place < k
        merged = np.full((len(queries), 2 * k), np.inf)
        merged[:, :k] = best
        merged[q[top], k + place[top]] = far[top]
        best = np.sort(merged, axis=1)[:, :k]
        near = far <= best[q, -1] * (1 + 1e-9) + 1e-9
        yield q[near], c[near] + first


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``, in double precision."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def _nearest_in_block(lists: Lists, k: int, out: pa.Schema):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return out.empty_table()
        left = left.sort_by("id")
        ids, raw = left["id"].to_numpy(), left["v"].to_pylist()
        # Of equal vectors only the smallest ids can be among the nearest; one more makes up for the query itself.
        seen: dict[bytes, int] = {}
        keep = []
        for i, v in enumerate(raw):
            seen[v] = seen.get(v, 0) + 1
            if seen[v] <= k + 1:
                keep.append(i)
        ids, x = ids[keep], np.stack([np.frombuffer(raw[i], "<f8") for i in keep])
        query_ids, q = right["query_id"].to_numpy(), _matrix(right["query"].combine_chunks())
        parts = []
        for a, b in scan(_unit(q) @ lists.rotation, _unit(x) @ lists.rotation, k + 1):
            other = ids[b] != query_ids[a]
            a, b = a[other], b[other]
            for low in range(0, len(a), 50_000):
                s = slice(low, low + 50_000)
                parts.append((a[s], b[s], cosines(q[a[s]], x[b[s]])))
        if not parts:
            return out.empty_table()
        a, b, score = (np.concatenate(p) for p in zip(*parts, strict=True))
        order = np.lexsort((ids[b], -score, a))
        a, b, score = a[order], b[order], score[order]
        top = np.arange(len(a)) - np.searchsorted(a, a) < k
        columns = [query_ids[a[top]], ids[b[top]], score[top]]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, out.types, strict=True)], schema=out)

    return run


def nearest_vectors(
    vectors: DataFrame,
    queries: Column,
    k: int = 5,
    recall: float = 0.97,
    id_col: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest of each row that ``queries`` selects.

    ``queries`` is a condition on a column named ``id``.  Ids are integers.
    A query is never its own neighbour; equal scores go to the smaller id,
    and fewer than ``k`` candidates are all returned.  Null vectors, zero
    vectors and vectors with null or non-finite parts take no part, and
    neither do those of another length than most (of equally many, than
    the longest).
    ``recall`` is the share of true neighbours that the visited lists
    should hold.
    """
    spark = vectors.sparkSession
    path = new_run_dir(spark, "vectors")
    usable_vectors(vectors, id_col, vector).select(F.col("id").cast("long"), "v").write.parquet(path)
    rows = spark.read.parquet(path)
    lengths = {r["length"]: r["count"] for r in rows.groupBy(F.octet_length("v").alias("length")).count().collect()}
    if len(lengths) > 1:
        rows = rows.where(F.octet_length("v") == max(lengths, key=lambda x: (lengths[x], x)))
    n = max(lengths.values(), default=0)
    share = int(min(1.0, SAMPLE / max(n, 1)) * (1 << 20))
    sample = rows.where(F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(1 << 20)) < share).select("v").toArrow()
    schema = "query_id bigint, id bigint, score double"
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id bigint, rank int, id bigint, score double")
    n_lists = max(1, min(MAX_LISTS, n // LIST_ROWS))
    lists = fit_lists(_matrix(sample["v"].combine_chunks()), n_lists, k, recall)

    def visited(most: int):
        @F.arrow_udf("array<int>")
        def nearest(v: pa.Array) -> pa.Array:
            return pa.array(list(lists.nearest(_matrix(v), most).astype(np.int32)), pa.list_(pa.int32()))

        return nearest("v")

    path = new_run_dir(spark, "lists")
    rows.select("id", "v", visited(1)[0].alias("list")).write.parquet(path)
    index = spark.read.parquet(path)
    sizes = dict.fromkeys(range(len(lists.centroids)), 0) | dict(index.groupBy("list").count().collect())
    asked = index.where(queries).select(F.col("id").alias("query_id"), F.col("v").alias("query"), "v")
    # Large lists, and large sets of queries, are cut into parts that meet pair by pair.
    parts = F.element_at(F.array(*[F.lit(max(1, -(-sizes[i] // BLOCK_ROWS))) for i in sorted(sizes)]), F.col("list") + 1)
    few = sum(sorted(sizes.values())[: lists.probes]) <= k  # so few vectors that the visited lists might not hold k
    probes = len(lists.centroids) if few else lists.probes
    path = new_run_dir(spark, "visits")
    asked.withColumn("list", F.explode(visited(probes))).drop("v").write.parquet(path)
    asked = spark.read.parquet(path)
    visits = dict(asked.groupBy("list").count().collect())
    query_parts = F.element_at(F.array(*[F.lit(-(-visits.get(i, 0) // BLOCK_ROWS)) for i in sorted(sizes)]), F.col("list") + 1)
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).withColumn(
        "query_part", F.pmod(F.xxhash64("query_id"), query_parts).cast("int")
    )
    # A list that no query visits is not read further.
    held = index.where(query_parts > 0).withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
    held = held.withColumn("query_part", F.explode(F.sequence(F.lit(0), query_parts - 1)))
    key = ["list", "part", "query_part"]
    out = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])
    found = held.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(_nearest_in_block(lists, k, out), schema)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
