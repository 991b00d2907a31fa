"""Approximate nearest neighbours with a permutation index.

A vector is represented by its nearest pivots in order of nearness. Vectors
near each other see the pivots in like order, so the footrule distance between
two such lists ranks candidates, and only the best are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 512  # a sample of this size, taken from the vectors by a hash
PREFIX = 64  # pivots kept per vector
VECTOR_BLOCK = 8192
QUERY_BLOCK = 4096
CANDIDATE_SHARE = 0.25  # of a block, compared exactly
MIN_CANDIDATES = 200


def usable(vector: str) -> Column:
    """Neither null nor zero, and every component a finite number."""
    value = F.col(vector)
    return F.coalesce(
        F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(value, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1)


def lifted(vectors: np.ndarray, largest: float | None) -> np.ndarray:
    """Give vectors one more component that makes them equally long, so that the
    largest inner product with a query (whose extra component is 0) is the nearest."""
    extra = np.zeros(len(vectors)) if largest is None else np.sqrt(
        np.maximum(largest ** 2 - (vectors ** 2).sum(1), 0))
    return np.column_stack([vectors, extra]).astype(np.float32)


def nearest_pivots(points: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """Each point's ``prefix`` nearest pivots, nearest first."""
    near = points @ pivots.T
    some = np.argpartition(-near, prefix - 1, axis=1)[:, :prefix]
    return np.take_along_axis(some, np.argsort(-np.take_along_axis(near, some, 1), axis=1, kind="stable"), 1)


class InvertedFiles:
    """For each pivot, the vectors that list it and at which place."""

    def __init__(self, lists: np.ndarray, pivots: int) -> None:
        self.size, self.prefix = lists.shape
        order = np.argsort(lists, axis=None, kind="stable")
        self.rows, self.places = np.divmod(order, self.prefix)
        self.starts = np.searchsorted(lists.ravel()[order], np.arange(pivots + 1))

    def closeness(self, query: np.ndarray) -> np.ndarray:
        """How far each vector's footrule distance from the query's list lies below the greatest.

        A pivot missing from a list counts as standing just after its end.
        """
        spans = [slice(self.starts[p], self.starts[p + 1]) for p in query]
        place = np.repeat(np.arange(len(query)), [s.stop - s.start for s in spans])
        other = np.concatenate([self.places[s] for s in spans])
        gain = 2 * (self.prefix - np.maximum(place, other))
        return np.bincount(np.concatenate([self.rows[s] for s in spans]), gain, self.size)


def search(vector_ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
           pivots: np.ndarray, largest: float, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of one block of vectors for each query: query ids, vector ids, inner products."""
    order = np.argsort(vector_ids, kind="stable")
    vector_ids, vectors = vector_ids[order], vectors[order]
    # Of equal vectors only the k + 1 with the smallest ids can be among anyone's best.
    _, same = np.unique(vectors, axis=0, return_inverse=True)
    by_group = np.argsort(same.ravel(), kind="stable")
    group = same.ravel()[by_group]
    place = np.arange(len(group)) - np.searchsorted(group, group)
    chosen = np.sort(by_group[place <= k])
    vector_ids, vectors = vector_ids[chosen], vectors[chosen]
    prefix = min(PREFIX, len(pivots))
    files = InvertedFiles(nearest_pivots(lifted(vectors, largest), pivots, prefix), len(pivots))
    wanted = min(len(vectors), max(MIN_CANDIDATES, int(CANDIDATE_SHARE * len(vectors))) + 1)
    found = []
    for query_id, query, near in zip(query_ids, queries, nearest_pivots(lifted(queries, None), pivots, prefix)):
        # Equal distances go to the smaller id, which comes first.
        rank = -files.closeness(near) * len(vectors) + np.arange(len(vectors))
        some = np.sort(np.argpartition(rank, wanted - 1)[:wanted])
        some = some[vector_ids[some] != query_id]
        scores = (vectors[some] * query).sum(1)
        best = np.argsort(-scores, kind="stable")[:k]
        found.append((np.full(len(best), query_id), vector_ids[some[best]], scores[best]))
    return tuple(map(np.concatenate, zip(*found)))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """Search the vectors for which ``is_query`` holds among all others by largest inner product.

    ``vectors`` has ``vec_id`` and ``embedding``. The result has ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller vec_id.
    Vectors that are null, zero or hold null or non-finite components take no
    part, nor do those without a vec_id or of another size than the most frequent one. A vec_id counts
    once, with its least vector. Other columns are not read.

    Vectors and queries are dealt into blocks of bounded size. Every block of
    queries meets every block of vectors, whose inverted files are built where
    they are searched.
    """
    usable_rows = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", "embedding", is_query.alias("is_query"))
    sizes = usable_rows.groupBy(F.size("embedding").alias("size")).agg(
        F.count("*").alias("n"), F.sum(F.col("is_query").cast("int")).alias("queries"),
        F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("largest"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    schema = "query_id long, vec_id long, score double"
    if most is None or not most.queries:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    known = usable_rows.where(F.size("embedding") == most["size"]).groupBy("vec_id").agg(
        F.min("embedding").alias("embedding"), F.max("is_query").alias("is_query"))
    largest = float(np.sqrt(most.largest))
    sample = known.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toArrow()
    pivots = lifted(matrix(sample.column("embedding")), largest)

    blocks, query_blocks = -(-most.n // VECTOR_BLOCK), -(-most.queries // QUERY_BLOCK)
    own, every = F.xxhash64("vec_id"), lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = known.select("vec_id", "embedding", F.pmod(own, F.lit(blocks)).cast("int").alias("block"),
                         every(query_blocks).alias("query_block"))
    asked = known.where("is_query").select(
        "vec_id", "embedding", every(blocks).alias("block"),
        F.pmod(own, F.lit(query_blocks)).cast("int").alias("query_block"))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table([[], [], []], schema=pa.schema(
                [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))
        found = search(left.column("vec_id").to_numpy(), matrix(left.column("embedding")),
                       right.column("vec_id").to_numpy(), matrix(right.column("embedding")), pivots, largest, k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    found = dealt.groupBy("block", "query_block").cogroup(asked.groupBy("block", "query_block")).applyInArrow(
        meet, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
