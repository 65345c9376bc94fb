"""Approximate nearest neighbours with an adaptive scan of dimensions.

Vectors are listed by their nearest centre, and a query visits the lists
nearest to it.  Within a list all vectors are rotated at random and compared
a block of columns at a time: as the rotation spreads a distance evenly over
the columns, a part of it tests the hypothesis that the whole is below the
query's current limit, and most candidates are given up after a few columns.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP_ROWS = 4096


@dataclass(frozen=True)
class VectorIndex:
    """Random rotation and list centres (in original coordinates)."""

    rotation: np.ndarray
    centres: np.ndarray


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows as ``key`` and ``vector`` (doubles), without null keys and vectors that are null,
    empty, zero, or hold a null or a number that isn't finite."""
    value = F.col(vector).cast("array<double>")
    sound = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.where(F.col(key).isNotNull() & sound & F.exists(value, lambda x: x != 0)).select(
        F.col(key).alias("key"), value.alias("vector"))


def fit_index(vectors: DataFrame, max_sample: int = 20_000, rounds: int = 8, seed: int = 7) -> VectorIndex:
    """Choose a rotation and about the square root of n centres.

    The centres are fitted to a sample of at most about ``max_sample`` vectors,
    picked by a hash of their key; every vector is then listed under them.
    Vectors of another length than most of the sample are not searched.
    """
    n = vectors.count()
    share = min(1.0, max_sample / max(1, n))
    pick = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) <= int(share * (1 << 30))
    rows = vectors.where(pick).select("vector").toArrow()["vector"].to_pylist()
    widths = [len(r) for r in rows] or [1]
    width = max(sorted(set(widths)), key=widths.count)
    x = np.array([r for r in rows if len(r) == width]).reshape(-1, width)
    rng = np.random.default_rng(seed)
    rotation, _ = np.linalg.qr(rng.normal(size=(width, width)))
    distinct = np.unique(x, axis=0)
    count = min(len(distinct), max(1, math.isqrt(n)), max_sample // 16)
    centres = distinct[rng.choice(len(distinct), count, replace=False)] if count else np.zeros((1, width))
    for _ in range(rounds if count else 0):
        near = _nearest_lists(x, centres, 1)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        sizes = np.bincount(near, minlength=count)[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return VectorIndex(rotation, centres)


def _nearest_lists(x: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    far = (centres ** 2).sum(1) - 2 * x @ centres.T
    return np.argsort(far, 1, kind="stable")[:, :n] if n > 1 else far.argmin(1)[:, None]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _list_vectors(vectors: DataFrame, index: VectorIndex, probes: int,
                  sizes: np.ndarray | None = None, least: int = 0) -> DataFrame:
    """Each vector with its ``probes`` nearest lists, and with further ones until they hold ``least`` keys."""
    width = index.centres.shape[1]

    def assign(batches):
        for batch in batches:
            lists = _nearest_lists(_matrix(batch.column(1), width), index.centres,
                                   probes if sizes is None else len(index.centres)).astype(np.int32)
            visit = np.ones(lists.shape, bool)
            if sizes is not None:
                held = sizes[lists]
                visit = (np.arange(lists.shape[1]) < probes) | (np.cumsum(held, 1) - held < least)
            ends = np.concatenate([[0], np.cumsum(visit.sum(1))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(lists[visit]))],
                names=["key", "vector", "lists"])

    kind = vectors.schema["key"].dataType.simpleString()
    return vectors.where(F.size("vector") == width).mapInArrow(
        assign, f"key {kind}, vector array<double>, lists array<int>").select(
        "key", "vector", F.explode("lists").alias("list"))


def scan_columns(queries: np.ndarray, candidates: np.ndarray, limit: np.ndarray,
                 block: int = 16, caution: float = 2.1) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, candidate) whose distance may be below the query's ``limit``.

    Both sides are rotated.  After d of D columns a pair goes on only while
    its partial distance, scaled to D columns, is under the limit widened by
    ``caution`` / sqrt(d), the test of a random projection's error.
    """
    width = queries.shape[1]
    q = np.repeat(np.arange(len(queries)), len(candidates))
    c = np.tile(np.arange(len(candidates)), len(queries))
    part = np.zeros(len(q))
    for start in range(0, width, block):
        end = min(width, start + block)
        a, b = queries[:, start:end], candidates[:, start:end]
        if start == 0:  # every pair is alive: one matrix product
            part = np.maximum(((a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T), 0).ravel()
        else:
            part = part + ((a[q] - b[c]) ** 2).sum(1)
        bound = limit[q] ** 2 * (end / width if end < width else 1.0)
        slack = (1 + caution / math.sqrt(end)) ** 2 if end < width else 1 + 1e-9
        alive = part <= bound * slack + 1e-12
        q, c, part = q[alive], c[alive], part[alive]
    return q, c


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, index: VectorIndex,
                       k: int = 10, probes: int = 16) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance.

    Both tables come from ``usable_vectors``.  Returns query, rank (from 1),
    key and distance, nearest first and ties by key.  A query's own key is no
    candidate and repeated rows count once; an empty table gives no rows.
    A query visits its ``probes`` nearest lists, and more if these hold too few.
    Lists longer than ``GROUP_ROWS`` are cut into parts that are searched
    apart, so a vector that many rows share burdens no single task.
    """
    listed = _list_vectors(vectors, index, 1)
    sizes = {r["list"]: r["count"] for r in listed.groupBy("list").count().collect()}  # one row a list
    keys_in = np.zeros(len(index.centres), np.int64)  # a key with several vectors counts in one list only
    for r in listed.groupBy("key").agg(F.min("list").alias("list")).groupBy("list").count().collect():
        keys_in[r["list"]] = r["count"]
    parts = F.array(*(F.lit(-(-sizes.get(i, 0) // GROUP_ROWS)) for i in range(len(index.centres))))
    in_list = parts[F.col("list")]
    placed = listed.withColumn("part", F.pmod(F.xxhash64("key"), in_list).cast("int"))
    asked = _list_vectors(queries, index, min(probes, len(index.centres)), keys_in, k + 1).where(in_list > 0).select(
        "key", "vector", "list", F.explode(F.sequence(F.lit(0), in_list - 1)).alias("part"))
    kind, width = vectors.schema["key"].dataType.simpleString(), index.centres.shape[1]

    def search(found: pa.Table, wanted: pa.Table) -> pa.Table:
        keys = found["key"].to_numpy()
        own = wanted["key"].to_numpy()
        x = _matrix(found["vector"].combine_chunks(), width)
        y = _matrix(wanted["vector"].combine_chunks(), width)
        turned_x, turned_y = x @ index.rotation, y @ index.rotation
        out = ([], [], [])
        for lo in range(0, len(own), 64):
            ask, turned = slice(lo, lo + 64), turned_y[lo:lo + 64]
            first = _distances(y[ask, None], x[None, :4 * k])
            first[own[ask, None] == keys[None, :4 * k]] = np.inf
            distinct = len(np.unique(keys[:4 * k]))
            limit = np.sort(first, 1)[:, k - 1] if len(keys) > 4 * k == distinct else np.full(len(turned), np.inf)
            q, c = scan_columns(turned, turned_x, np.where(np.isfinite(limit), limit * (1 + 1e-9), 1e150))
            distance = _distances(y[ask][q], x[c])
            order = np.lexsort((keys[c], distance, q))
            q, c, distance = q[order], c[order], distance[order]
            fresh = own[ask][q] != keys[c]
            fresh[1:] &= (q[1:] != q[:-1]) | (keys[c[1:]] != keys[c[:-1]])
            q, c, distance = q[fresh], c[fresh], distance[fresh]
            top = np.arange(len(q)) - np.searchsorted(q, q) < k
            for column, values in zip(out, (own[ask][q[top]], keys[c[top]], distance[top])):
                column.append(values)
        columns = [np.concatenate(v) if v else np.zeros(0) for v in out]
        return pa.table({"query": pa.array(columns[0], wanted["key"].type),
                         "key": pa.array(columns[1], found["key"].type), "distance": columns[2]})

    near = (placed.groupBy("list", "part").cogroup(asked.groupBy("list", "part"))
            .applyInArrow(search, f"query {kind}, key {kind}, distance double")
            .groupBy("query", "key").agg(F.min("distance").alias("distance")))
    order = Window.partitionBy("query").orderBy("distance", "key")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query", "rank", "key", "distance")


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a - b) ** 2).sum(-1))
