"""Exact top-k search by inner product, reading sorted lists without random access.

Each dimension is a list of vectors in the order of what they add to a query's score. All lists
are read from the top, to the same depth. What was read of a vector so far, plus the least or the
most that the unread lists can still add, bounds its score from below and above. Vectors whose
upper bound is under a query's k-th lower bound are out; reading stops once few are left, and
their scores are then resolved in whole numbers.

A query reads a list from its top where its own component is positive and from its bottom where it
is negative. That leaves two states of the lists for all queries, so the bounds of a block of
queries and a block of vectors are matrix products.

Vectors are compared in blocks of bounded size. Components are multiplied by ``scale`` and rounded
down. Vectors that are null, empty, or hold null or non-finite components take no part, nor do pairs
of different length. Ties go to the smaller id. Rows of equal id are the same vector's; a query's rows
share its ranks. Components and scores beyond 64 bits count as the largest or smallest that fit.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK, QUERIES = 8192, 512
DEPTHS = (0.4, 0.7)
FEW = 0.02
LARGEST = float(1 << 62)


def bounds(queries: np.ndarray, vectors: np.ndarray, ranks: np.ndarray, ordered: np.ndarray,
           depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of all scores after reading ``depth`` entries of each list.

    ``ranks`` has each vector's place in each list, counted from the top; ``ordered`` the lists.
    """
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    top, bottom = ranks < depth, ranks >= len(vectors) - depth
    seen = up @ np.where(top, vectors, 0).T + down @ np.where(bottom, vectors, 0).T
    highest, lowest = ordered[0], ordered[-1]
    # an unread entry lies between the last one read and the far end of the list
    above, below = ordered[depth - 1], ordered[len(vectors) - depth]
    most = up @ np.where(top, 0, above[None]).T + down @ np.where(bottom, 0, below[None]).T
    least = up @ np.where(top, 0, lowest[None]).T + down @ np.where(bottom, 0, highest[None]).T
    return seen + least, seen + most


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray,
                 vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``k`` vectors of a block for each query: query, vector and score."""
    places = np.argsort(-vectors, axis=0, kind="stable")
    ranks = np.empty_like(places)
    np.put_along_axis(ranks, places, np.arange(len(vectors))[:, None], axis=0)
    ordered = np.take_along_axis(vectors, places, axis=0).astype(np.float64)
    wide, wanted = vectors.astype(np.float64), queries.astype(np.float64)
    own = query_ids[:, None] == ids[None]
    # sums of whole numbers up to 2^53 are exact; beyond, bounds keep a margin for rounding
    margin = np.abs(wanted).max(initial=0) * np.abs(wide).max(initial=0) * wide.shape[1]
    margin = 0.0 if margin < 2 ** 53 else margin * 2.0 ** -48
    exact = vectors, queries
    if np.abs(wanted).sum(axis=1).max(initial=0) * np.abs(wide).max(initial=0) >= 2.0 ** 62:
        exact = vectors.astype(object), queries.astype(object)
    left = ~own
    for share in DEPTHS:
        depth = max(1, int(share * len(vectors)))
        low, high = bounds(wanted, wide, ranks, ordered, depth)
        low[own] = -np.inf
        if len(ids) > k:
            kth = np.partition(low, len(ids) - k, axis=1)[:, len(ids) - k]
            left &= high + margin >= kth[:, None]
        if left.mean() <= FEW:
            break
    found = []
    for q in range(len(queries)):
        at = np.flatnonzero(left[q])
        scores = exact[0][at] @ exact[1][q]
        if scores.dtype == object:
            scores = np.array([max(-(1 << 63) + 1, min((1 << 63) - 1, x)) for x in scores], np.int64)
        best = np.lexsort((ids[at], -scores))[:k]
        found.append((np.full(len(best), query_ids[q]), ids[at][best], scores[best]))
    return tuple(np.concatenate(column) for column in zip(*found))


def _packed(rows: DataFrame, size: int, block: str) -> DataFrame:
    """Rows of ``id`` and ``v`` (whole numbers) as blocks of about ``size`` rows of one length."""
    count = max(1, -(-rows.count() // size))
    return (rows.withColumn(block, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
            .groupBy(block, F.size("v").alias("width"))
            .agg(F.collect_list("id").alias("ids"), F.flatten(F.collect_list("v")).alias("values")))


def search(candidates: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
           id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` candidates of highest score for each query, never the query itself:
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``."""

    def whole(rows: DataFrame) -> DataFrame:
        value = F.col(vector).cast("array<double>")
        fine = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        cut = F.transform(value, lambda x: F.greatest(F.lit(-LARGEST), F.least(
            F.lit(LARGEST), F.floor(x * scale))).cast("long"))
        return (rows.where(F.col(id_column).isNotNull() & (F.size(value) > 0) & fine)
                .select(F.col(id_column).cast("long").alias("id"), cut.alias("v")))

    blocks = _packed(whole(candidates), BLOCK, "block")
    asked = _packed(whole(queries), QUERIES, "part").select(
        "width", "part", F.col("ids").alias("query_ids"), F.col("values").alias("query_values"))
    parts = asked.groupBy("width").agg(F.max("part").alias("last_part"))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                query_ids, query_values, ids, values = (
                    batch.column(name)[row].values.to_numpy(zero_copy_only=False)
                    for name in ("query_ids", "query_values", "ids", "values"))
                found = search_block(query_ids, query_values.reshape(len(query_ids), -1),
                                     ids, values.reshape(len(ids), -1), k)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found],
                                                 ["query_id", "vec_id", "score"])

    # every block of queries meets every block of vectors of the same length, under its own part
    dealt = blocks.join(parts, "width").withColumn("part", F.explode(F.sequence(
        F.lit(0), F.col("last_part"))))
    pairs = asked.join(dealt, ["width", "part"]).select("query_ids", "query_values", "ids", "values")
    found = (pairs.repartition(F.xxhash64(F.col("ids")[0], F.col("query_ids")[0]))
             .mapInArrow(best, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
