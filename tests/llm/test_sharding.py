import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playtrail.llm.queries import run_balanced_shards
from playtrail.llm.sharding import assign_shards, iter_bounded_blocks, write_shards
from playtrail.sources.parquet import read_table
from tests.llm.corpus import documents, sort_rows
from tests.support import settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_shards(rows, n_shards):
    doc_sizes = [(doc_id, len((text or "").encode()) + 8) for doc_id, text in rows]
    total_size = sum(size for _, size in doc_sizes)
    offset = 0
    shard_counts = Counter()
    for doc_id, size in sorted(doc_sizes, key=lambda row: (row[0] is not None, row)):
        shard = (2 * offset + size) * n_shards // (2 * total_size)
        yield doc_id, size, shard, shard_counts[shard]
        shard_counts[shard] += 1
        offset += size


def test_shard_boundaries_fall_at_equal_size_targets(spark):
    rows = [(n, "x" * length) for n, length in enumerate([12, 12, 32, 2, 2, 2, 2])]
    assignments = sorted(assign_shards(documents(spark, rows), 3).collect())
    assert [row[2:] for row in assignments] == [
        (0, 0),
        (0, 1),
        (1, 0),
        (2, 0),
        (2, 1),
        (2, 2),
        (2, 3),
    ]


@pytest.mark.parametrize("n_shards", [1, 7, 500])
def test_handles_edge_case_rows_across_range_partitions(spark, n_shards):
    rows = [(n * 37 % 101, "é" * (n % 13)) for n in range(150)] + [(50, "copy")] * 80
    rows += [(None, "no id"), (-3, None), (2**62, "long " * 400)]
    with settings(spark, NO_COALESCE_CONF):
        assignments_df = assign_shards(
            documents(spark, rows), n_shards, keep=["size", "row"]
        )
        assert assignments_df.columns == ["doc_id", "size", "shard", "slot", "row"]
        assert sort_rows(assignments_df.drop("row").collect()) == sort_rows(
            reference_shards(rows, n_shards)
        )


def test_empty_table(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []


def test_written_shards_contain_all_documents(spark, tmp_path):
    rows = [(n, f"text {n}") for n in range(40)] + [(7, "text 7"), (None, None)]
    write_shards(documents(spark, rows), 4, str(tmp_path / "shards"))
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sort_rows((row.doc_id, row.text) for row in written_rows) == sort_rows(rows)
    assert sort_rows(
        (row.doc_id, row.shard, row.slot) for row in written_rows
    ) == sort_rows(
        (doc_id, shard, slot) for doc_id, _, shard, slot in reference_shards(rows, 4)
    )


def test_blocks_are_bounded_and_complete(spark):
    blocks = [
        block["id"].to_pylist()
        for block in iter_bounded_blocks(spark.range(25), F.lit(10), 100)
    ]
    assert list(map(sorted, blocks)) == [
        [*range(10)],
        [*range(10, 20)],
        [*range(20, 25)],
    ]


def test_query_on_sample_data(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    rows = run_balanced_shards(spark, sample_dir).collect()
    assert sort_rows(rows) == sort_rows(
        (doc_id, size, zlib.crc32(texts[doc_id].encode()), "bytes", shard, slot, None)
        for doc_id, size, shard, slot in reference_shards(texts.items(), 24)
    )
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(24)
    ]
    assert max(abs(size - sum(shard_sizes) / 24) for size in shard_sizes) <= max(
        row.size for row in rows
    )
