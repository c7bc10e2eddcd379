import itertools
import random
import re

import pytest
import xxhash

from playtrail.llm.queries import run_simhash_groups
from playtrail.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from playtrail.sources.parquet import read_table
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    sort_rows,
    random_words,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join(str(int(2 * c.count("1") > len(bits))) for c in zip(*bits)), 2
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_components(fingerprints, max_distance):
    labels = {doc_id: doc_id for doc_id in fingerprints}
    for a, b in itertools.combinations(fingerprints, 2):
        if (
            hamming_distance(fingerprints[a], fingerprints[b]) <= max_distance
            and labels[a] != labels[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return labels


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "ÉCOLE École",
        "a b c d",
        "a\x0bb\x0cc\xa0d\x1ce",
        "x y z " * 30_000,
    ],
    ids=range(7),
)
def test_fingerprint(text):
    assert fingerprint(text.encode(), 3) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("max_distance", "bucket_limit"), [(0, 128), (1, 2), (2, 6), (3, 128)]
)
def test_blocking_finds_all_pairs_in_oversized_buckets(
    spark, max_distance, bucket_limit
):
    rng = random.Random(2)
    fingerprints = set()
    for variable_bits in (range(6), range(58, 64), range(0, 64, 7), range(64)):
        base_fingerprint = rng.getrandbits(64)
        for _ in range(60):
            flipped_bits = rng.sample(variable_bits, rng.randrange(5))
            fingerprints.add(
                (base_fingerprint ^ sum(1 << bit for bit in flipped_bits)) - 2**63
            )
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    pairs = itertools.combinations(sorted(fingerprints), 2)
    assert set(
        map(tuple, find_near_duplicate_pairs(df, max_distance, bucket_limit).collect())
    ) == {pair for pair in pairs if hamming_distance(*pair) <= max_distance}


def test_transitive_near_duplicates_form_one_component(spark):
    words = random_words(3, 9000)
    texts = {100 - n: " ".join(words[6 * n : 6 * n + 8000]) for n in range(40)}
    fingerprints = {
        doc_id: fingerprint(text.encode(), 3) for doc_id, text in texts.items()
    }
    expected = reference_components(fingerprints, 2)
    assert (
        max(
            hamming_distance(fingerprints[a], fingerprints[b])
            for a, b in expected.items()
        )
        > 2
    )
    actual = find_near_duplicate_groups(documents(spark, list(texts.items())))
    assert dict(actual.select("doc_id", "component_id").collect()) == expected


def test_handles_null_empty_and_duplicate_rows(spark):
    rows = [
        (5, None),
        (4, ""),
        (6, " \n"),
        (1, "a b"),
        (1, "a b"),
        (None, "A  B"),
        (None, "alone"),
    ]
    docs = documents(spark, rows)
    assert sort_rows(
        find_near_duplicate_groups(docs).drop("fingerprint").collect()
    ) == sort_rows([(5, 4), (4, 4), (6, 4), (1, 1), (1, 1), (None, 1), (None, None)])
    assert sort_rows(drop_near_duplicates(docs).collect()) == sort_rows(
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row in [(4, ""), (1, "a b"), (None, "alone")]
    )
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").collect()
    fingerprints = {row.doc_id: reference_fingerprint(row.text) for row in docs}
    component_ids = reference_components(fingerprints, 2)
    assert sort_rows(run_simhash_groups(spark, sample_dir).collect()) == sort_rows(
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    )
