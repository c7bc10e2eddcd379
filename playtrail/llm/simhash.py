"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007)."""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtrail.llm.documents import document_key, text_or_empty
from playtrail.llm.tasks import apply_arrow_udf, materialize
from playtrail.operators.components import connected_components
from playtrail.operators.joins import join_lookup

HASH_SEED = 42
# Near-duplicate fingerprints match in at least this many blocks. At distance 2 that gives a join
# key of about 43 bits, so unrelated documents rarely collide even among hundreds of billions.
SHARED_BLOCKS = 4
# Buckets with more fingerprints than this are split again before pairwise comparison.
BUCKET_LIMIT = 128
_SHINGLES_PER_BATCH = 65_536


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer, or 0 if it has no words.

    ASCII letters are lower-cased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 of more than half the shingles. A text shorter than a shingle forms one shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is the
    minimum ``doc_id`` in the connected component.

    Returns one row per input row, including duplicates; empty input returns no rows. Null, empty
    and blank texts have fingerprint 0 and are matched like any other. Texts are never truncated.
    A row with a null id belongs to its component but never supplies the component id, which is
    null only if every id in the component is null.
    """
    groups = _assign_components(docs, shingle_words, max_distance)
    return groups.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the minimum id in each component, deduplicating its rows."""
    groups = _assign_components(docs, shingle_words, max_distance)
    canonical = groups.where(
        F.col("key.doc_id").eqNullSafe(F.col("component_id"))
    ).select("key")
    keyed = docs.select(document_key().alias("key"), F.struct("*").alias("document"))
    key_window = Window.partitionBy("key").orderBy(
        F.hash(F.col("document").cast("string"))
    )
    # Duplicates are pruned before the shuffle, which the join then reuses.
    deduplicated = keyed.withColumn("n", F.row_number().over(key_window)).where(
        F.col("n") == 1
    )
    return deduplicated.join(canonical.distinct(), "key").select("document.*")


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return pairs ``a`` < ``b`` of distinct ``fingerprint`` values within ``max_distance`` bits.

    The bits are split into ``max_distance + SHARED_BLOCKS`` blocks. By the pigeonhole principle a
    near-duplicate pair matches in at least ``SHARED_BLOCKS`` of them, so each combination of that
    many blocks is the join key of one hash table. Oversized buckets are split recursively on their
    remaining bits. No pair is missed, but a pair may appear once per table in which it collides.
    """
    # A bucket with only max_distance free bits cannot be split, and has at most this many members.
    bucket_limit = max(bucket_limit, 2**max_distance)
    members = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("parent"))
    parents, pairs = [0], []
    while parents:
        tables = fingerprints.sparkSession.createDataFrame(
            _build_block_masks(parents, max_distance)
        )
        keyed = members.join(F.broadcast(tables), "parent").select(
            "fingerprint",
            "table",
            "mask",
            F.col("fingerprint").bitwiseAND(F.col("mask")).alias("blocks"),
        )
        bucket_sizes = (
            keyed.groupBy("table", "blocks").count().where(F.col("count") > 1)
        )
        buckets = materialize(
            keyed.join(materialize(bucket_sizes), ["table", "blocks"])
        )

        small = buckets.where(F.col("count") <= bucket_limit)
        a, b = (
            small.select("table", "blocks", F.col("fingerprint").alias(side))
            for side in "ab"
        )
        within_distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
        candidates = a.join(b, ["table", "blocks"])
        pairs.append(
            candidates.where((F.col("a") < F.col("b")) & within_distance).select(
                "a", "b"
            )
        )

        oversized = buckets.where(F.col("count") > bucket_limit)
        members = oversized.select(
            "fingerprint", F.col("mask").alias("parent")
        ).distinct()
        parents = [row.mask for row in oversized.select("mask").distinct().collect()]
    return functools.reduce(DataFrame.union, pairs)


def _build_block_masks(parents: list[int], max_distance: int) -> pa.Table:
    """Build the child bitmasks that subdivide the buckets of each parent mask."""
    rows = []
    for parent in parents:
        free_bits = np.array(
            [1 << bit for bit in range(64) if not parent >> bit & 1], np.uint64
        )
        n_blocks = min(max_distance + SHARED_BLOCKS, len(free_bits))
        blocks = [
            block.view(np.int64).sum().item()
            for block in np.array_split(free_bits, n_blocks)
        ]
        rows += [
            (parent, ~sum(omitted))
            for omitted in itertools.combinations(blocks, max_distance)
        ]
    parent, mask = np.array(rows, np.int64).T
    return pa.table(
        {"table": np.arange(len(rows), dtype=np.int32), "parent": parent, "mask": mask}
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError("shingles need a word, and the distance must be from 0 to 63")
    fingerprint_fn = functools.partial(fingerprint, shingle_words=shingle_words)
    simhash = apply_arrow_udf(fingerprint_fn, "bigint", text_or_empty().cast("binary"))
    hashed = materialize(
        docs.select(document_key().alias("key"), simhash.alias("fingerprint"))
    )

    # Deduplicate identical fingerprints before pairwise comparison.
    min_id = F.min("key.doc_id").alias("least_id")
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(min_id, F.count("*").alias("n_rows"))
    )
    components = connected_components(find_near_duplicate_pairs(distinct, max_distance))
    joined = distinct.join(components, F.col("fingerprint") == F.col("node"), "left")
    matched = materialize(
        joined.where((F.col("n_rows") > 1) | F.col("node").isNotNull()).select(
            "fingerprint",
            "least_id",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    min_ids = materialize(
        matched.groupBy("component").agg(F.min("least_id").alias("component_id"))
    )
    lookup = materialize(
        join_lookup(matched, min_ids, ["component"]).select(
            "fingerprint", "component_id"
        )
    )
    labelled = join_lookup(hashed, lookup, ["fingerprint"])
    return labelled.withColumn("component_id", F.coalesce("component_id", "key.doc_id"))
