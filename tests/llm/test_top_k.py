import operator
import random

import duckdb
import numpy as np
import pytest

from playtrail.llm.queries import run_nearest_embeddings
from playtrail.llm.queries_sql import NEAREST_EMBEDDINGS
from playtrail.llm.top_k import TopKBuffer, SortedLists, quantize, top_k_search
from playtrail.sources.parquet import table_path
from tests.llm.corpus import sort_rows
from tests.support import settings


def reference_top_k(queries, rows, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(operator.mul, query, row)), n) for n, row in rows if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def vectors(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id bigint, vector array<bigint>"
    ).repartition(2)


@pytest.mark.parametrize(
    ("n_dims", "largest"), [(1, 2), (3, 1), (16, 1000), (4, 2**29)]
)
def test_search_matches_brute_force(spark, n_dims, largest):
    rng = random.Random(n_dims)
    rows = [
        (n, [rng.randint(-largest, largest) for _ in range(n_dims)]) for n in range(600)
    ]
    queries = rows[::4]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "110"}):
        actual = top_k_search(
            vectors(spark, queries), vectors(spark, rows), 7, block_bytes=30_000
        )
    assert sort_rows(actual.collect()) == sort_rows(reference_top_k(queries, rows, 7))


def test_search_terminates_early_near_row_by_row_scan_depth():
    points = np.random.default_rng(0).normal(0, 1000, (20_000, 3)).astype(np.int64)
    query = np.array([5, -2, 1])
    top_scores = sorted(points @ query, reverse=True)[:10]
    bounds = np.sort(points * query, axis=0)[::-1].sum(axis=1)
    required_ids = np.unique(
        np.argsort(-points * query, axis=0)[: np.argmax(bounds < top_scores[-1])]
    )

    buffer = TopKBuffer(np.array([-1]), query[None], 10)
    n_scored = buffer.search(SortedLists(np.arange(len(points)), points))
    assert len(required_ids) <= n_scored <= 1.4 * len(required_ids) < len(points) / 10
    assert buffer.scores.tolist() == top_scores
    assert buffer.search(SortedLists(np.arange(len(points)), points // 10)) == 0


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_embeddings = [
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf")],
        [float("-inf")],
    ]
    rows = [(1, [0.5, -0.01]), (2, [1.0]), (2, [1.0]), (3, [])]
    rows += [(4, [1e30, 0.0, 1.0]), (None, [9.0])]
    df = spark.createDataFrame(
        [(*row, "clash") for row in [*rows, *enumerate(invalid_embeddings, 10)]],
        "vec_id bigint, embedding array<float>, vector string",
    )
    valid_df = quantize(df, 10)
    actual = top_k_search(valid_df.where("vec_id NOT IN (3, 4)"), valid_df, 10)
    assert sorted(map(tuple, actual.collect())) == [
        *[(1, 1, 4, 2**63 - 1), (1, 2, 2, 50), (1, 3, 2, 50), (1, 4, 3, 0)],
        *[(2, 1, 4, 2**63 - 1), (2, 2, 1, 50), (2, 3, 3, 0)],
    ]
    assert top_k_search(valid_df, valid_df.limit(0), 3).collect() == []
    assert top_k_search(valid_df.limit(0), valid_df, 3).collect() == []


def test_query_matches_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(table_path(sample_dir, "embeddings")).create_view(
        "embeddings"
    )
    expected = connection.sql(NEAREST_EMBEDDINGS)
    actual = run_nearest_embeddings(spark, sample_dir)
    assert actual.columns == expected.columns
    assert sort_rows(actual.collect()) == sort_rows(expected.fetchall())
