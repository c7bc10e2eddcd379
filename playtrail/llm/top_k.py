"""Exact top-k search by inner product: the threshold algorithm (Fagin, Lotem and Naor, 2003)."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtrail.llm.sharding import iter_bounded_blocks
from playtrail.llm.tasks import map_batches, materialize

# Memory budget for each broadcast block of queries, including their results.
BLOCK_BYTES = 16 * 2**20
_QUERIES_PER_BATCH = 128
_INITIAL_DEPTH = 16
_INT64_INFO = np.iinfo(np.int64)
_SCORES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    values = F.col("embedding").cast("array<double>")
    # NaN sorts above infinity, and a null component makes the whole condition null.
    is_finite = F.forall(values, lambda x: F.abs(x) < float("inf"))
    vector = F.transform(values, lambda x: F.floor(x * scale))
    return embeddings.where(is_finite).select("vec_id", vector.alias("vector"))


def top_k_search(
    queries: DataFrame, candidates: DataFrame, k: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each query's top ``k``: ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``, as produced by :func:`quantize`. The
    score is the inner product, and ties go to the smaller id. Candidates with the query's own id
    are excluded; if fewer than ``k`` remain, all are returned.

    Candidates are never shuffled. Each task searches its partition with one block of queries at a
    time, and only its local top ``k`` per query are merged.

    Rows with null ids or vectors are dropped, and an empty input returns no rows. Shorter vectors
    are zero-padded, and scores are clamped to the int64 range. Candidates are not deduplicated.
    Queries are deduplicated by id, keeping the greatest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    queries, candidates = (
        df.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")
        ).dropna()
        for df in (queries, candidates)
    )
    queries = materialize(
        queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def select_top_k(scores: DataFrame) -> DataFrame:
        rank = F.row_number().over(rank_window).alias("rank")
        return scores.select("query_id", rank, "vec_id", "score").where(
            F.col("rank") <= k
        )

    results = []
    for block in iter_bounded_blocks(
        queries, 8 * (F.size("vector") + 3 * k), block_bytes
    ):
        broadcast_queries = spark.sparkContext.broadcast(block)
        scores = map_batches(
            candidates,
            functools.partial(_search_batches, broadcast_queries, k),
            _SCORES_SCHEMA,
        )
        results.append(materialize(select_top_k(scores)))
        broadcast_queries.destroy()
    return functools.reduce(
        DataFrame.union,
        results or [select_top_k(spark.createDataFrame([], _SCORES_SCHEMA))],
    )


class SortedLists:
    """A block of candidate vectors, indexed by one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.rows = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.rows, axis=0)
        self.magnitude = _max_abs_value(vectors)


class TopKBuffer:
    """Running top-k results for a batch of queries, sorted by query and then descending score."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.query_nos = self.ids = self.scores = np.empty(0, np.int64)

    def search(self, index: SortedLists) -> int:
        """Merge a block's top candidates into the buffer and return the number of rows scored.

        Each list is scanned to increasing depth from the end that maximizes a query's score. The
        inner product with the components at the current depth is an upper bound for unseen rows, so
        a query stops once that bound is below its k-th score. Seen rows are shared across queries.
        """
        n_rows = len(index.ids)
        n_dims = min(self.queries.shape[1], index.vectors.shape[1])
        # Floating point is much faster, and exact as long as every sum fits in 53 bits.
        fits_float64 = _max_abs_value(self.queries) * index.magnitude * n_dims < 2**53
        weights = self.queries[:, :n_dims].astype(
            np.float64 if fits_float64 else object
        )
        rows = index.rows[:, :n_dims]
        values = index.values[:, :n_dims]

        active = np.arange(len(weights))
        seen = np.zeros(n_rows, bool)
        depth = 0
        while not seen.all():
            pos_weights = np.maximum(weights[active], 0)
            neg_weights = np.minimum(weights[active], 0)
            upper_bounds = _as_long(
                pos_weights @ values[-1 - depth] + neg_weights @ values[depth]
            )
            active = active[upper_bounds >= self._kth_scores()[active]]
            if not len(active):
                break
            next_depth = max(4 * depth // 3, _INITIAL_DEPTH)
            scanned = np.zeros(n_rows, bool)
            scanned[
                rows[::-1][depth:next_depth, (weights[active] >= 0).any(axis=0)]
            ] = True
            scanned[rows[depth:next_depth, (weights[active] < 0).any(axis=0)]] = True
            new_rows = np.flatnonzero(scanned & ~seen)
            scores = weights[active] @ index.vectors[new_rows, :n_dims].T.astype(
                weights.dtype
            )
            self._offer(active, index.ids[new_rows], _as_long(scores))
            seen, depth = seen | scanned, next_depth
        return int(seen.sum())

    def _kth_scores(self) -> np.ndarray:
        """Return each query's k-th score, or the int64 minimum if it has fewer than k results."""
        scores = np.full(len(self.queries), _INT64_INFO.min)
        is_kth = self._places(self.query_nos) == self.k - 1
        scores[self.query_nos[is_kth]] = self.scores[is_kth]
        return scores

    def _offer(self, active: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        is_eligible = self.query_ids[active, None] != ids
        thresholds = self._kth_scores()[active]
        if len(ids) > self.k:
            new_kth_scores = np.partition(
                np.where(is_eligible, scores, _INT64_INFO.min), -self.k
            )[:, -self.k]
            thresholds = np.maximum(thresholds, new_kth_scores)
        query, row = np.nonzero(is_eligible & (scores >= thresholds[:, None]))
        query_indices = np.append(self.query_nos, active[query])
        ids = np.append(self.ids, ids[row])
        scores = np.append(self.scores, scores[query, row])
        order = np.lexsort((ids, ~scores, query_indices))
        top_k = order[self._places(query_indices[order]) < self.k]
        self.query_nos, self.ids, self.scores = (
            query_indices[top_k],
            ids[top_k],
            scores[top_k],
        )

    @staticmethod
    def _places(query_indices: np.ndarray) -> np.ndarray:
        return np.arange(len(query_indices)) - np.searchsorted(
            query_indices, query_indices
        )


def _search_batches(
    queries: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    query_batches = queries.value.combine_chunks().to_batches(_QUERIES_PER_BATCH)
    buffers = [
        TopKBuffer(*_unpack_batch(query_batch), k) for query_batch in query_batches
    ]
    for batch in batches:
        index = SortedLists(*_unpack_batch(batch))
        for buffer in buffers:
            buffer.search(index)
    for buffer in buffers:
        yield [buffer.query_ids[buffer.query_nos], buffer.ids, buffer.scores]


def _unpack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    lengths = batch["vector"].value_lengths().to_numpy()
    vectors = np.zeros((len(batch), lengths.max(initial=1)), np.int64)
    value_mask = np.arange(vectors.shape[1]) < lengths[:, None]
    vectors[value_mask] = batch["vector"].flatten().fill_null(0).to_numpy()
    return batch["vec_id"].to_numpy(), vectors


def _max_abs_value(vectors: np.ndarray) -> int:
    return max(int(vectors.max(initial=0)), -int(vectors.min(initial=0)))


def _as_long(scores: np.ndarray) -> np.ndarray:
    if scores.dtype == object:
        scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max)
    return scores.astype(np.int64)
