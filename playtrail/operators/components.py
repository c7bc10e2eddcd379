"""Connected components of a large graph."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.operators.joins import join_lookup
from playtrail.workspace import materialize_as_parquet

# Number of Arrow batches a task processes at a time: about 2.5 million edges by default.
BATCHES_PER_CHUNK = 256


def connected_components(
    edges: DataFrame, batches_per_chunk: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` of the ``a``-``b`` edges with a representative of its ``component``.

    Each iteration merges every node into the lowest-ranked node it is known to be connected to,
    using a new random ranking (randomised contraction; Bögeholz, Brand and Todor, 2020). This
    shrinks the graph by a constant factor regardless of topology, so even a long chain needs only
    a logarithmic number of iterations. Nodes with only self-loops are excluded.
    """
    label_maps = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        label_map = materialize_as_parquet(
            _compute_local_min_labels(edges, len(label_maps), batches_per_chunk)
        )
        label_maps.append(label_map)
        edges = _normalize_edges(
            _relabel(_relabel(edges, "a", label_map), "b", label_map)
        )
    if not label_maps:
        return edges.toDF("node", "component")

    labels = label_maps.pop()
    while label_maps:
        labels = materialize_as_parquet(_relabel(label_maps.pop(), "component", labels))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return materialize_as_parquet(
        edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )


def _compute_local_min_labels(
    edges: DataFrame, seed: int, batches_per_chunk: int
) -> DataFrame:
    """Label each ``node`` with the lowest-ranked node reachable within any one chunk of edges."""

    # A nested function is pickled by value, so executors do not need this package installed.
    def label_chunk_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(itertools.islice(batches, batches_per_chunk)):
            a, b, rank_a, rank_b = (
                column.to_numpy() for column in pa.Table.from_batches(chunk)
            )
            nodes, first_indices, endpoints = np.unique(
                np.append(a, b), return_index=True, return_inverse=True
            )
            ranks = np.append(rank_a, rank_b)[first_indices]
            rank_order = np.argsort(ranks, kind="stable")
            nodes = nodes[rank_order]
            ranks = ranks[rank_order]
            endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)

            root = np.arange(len(nodes))
            while (root[endpoints[0]] != root[endpoints[1]]).any():
                np.minimum.at(
                    root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pa.record_batch(
                {"node": nodes, "lowest": nodes[root], "rank": ranks[root]}
            )

    ranked_edges = edges.select(
        "a", "b", *[F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b")]
    )
    candidate_labels = ranked_edges.mapInArrow(
        label_chunk_components, "node bigint, lowest bigint, rank bigint"
    )
    return candidate_labels.groupBy("node").agg(
        F.min_by("lowest", "rank").alias("component")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each value in ``column`` with its label, leaving unmatched values unchanged."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("label")
    )
    labelled = join_lookup(df, lookup, [column])
    return labelled.withColumn(column, F.coalesce("label", column)).drop("label")
