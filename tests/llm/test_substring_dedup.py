import random

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st

from playtrail.llm.queries import run_repeated_passages
from playtrail.llm.queries_sql import REPEATED_PASSAGES
from playtrail.llm.stretches import cut_stretches
from playtrail.llm.substring_dedup import remove_repeated_passages
from playtrail.sources.parquet import table_path
from tests.llm.corpus import documents, sort_rows, random_words


def reference_dedup(texts, width):
    """Yield each document's words after deduplication, given word lists in document ID order."""
    seen = set()
    for words in texts:
        windows = [tuple(words[n : n + width]) for n in range(len(words) - width + 1)]
        removed = {
            n + k
            for n, window in enumerate(windows)
            if window in seen
            for k in range(width)
        }
        seen.update(windows)
        yield [word for n, word in enumerate(words) if n not in removed]


def assert_matches_reference_dedup(spark, texts, width, shard_words):
    docs = documents(spark, [(n, " ".join(words)) for n, words in enumerate(texts)])
    rows = sorted(remove_repeated_passages(docs, width, shard_words).collect())
    assert any(0 < row.n_removed < row.n_words for row in rows)
    assert [(row.text.split(), row.n_words, row.n_removed) for row in rows] == [
        (retained_words, len(words), len(words) - len(retained_words))
        for words, retained_words in zip(texts, reference_dedup(texts, width))
    ]


@given(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=60), st.integers(1, 9))
def test_each_window_is_covered_once_with_a_content_defined_anchor(words, width):
    anchors, starts = {}, []
    for anchor, _, offset, n_words in cut_stretches(b" ".join(words), width):
        for start in range(offset, offset + n_words - width + 1):
            assert (
                anchors.setdefault(tuple(words[start : start + width]), anchor)
                == anchor
            )
            starts.append(start)
    assert starts == list(range(len(words) - width + 1))


@pytest.mark.parametrize(("width", "n_distinct"), [(1, 300), (5, 4), (12, 2)])
def test_removes_random_repeats_in_small_vocabulary(spark, width, n_distinct):
    texts = [random_words(n, n % 70, n_distinct) for n in range(90)]
    assert_matches_reference_dedup(spark, texts, width, shard_words=150)


def test_deduplicates_frequent_passage_in_varied_contexts_across_shards(spark):
    rng = random.Random(8)
    shared_words = random_words(-1, 130)
    texts = [
        ["again"] * 200,
        ["again"] * 60 + ["and", "again"] * 40,
        ["and", "again"] * 30,
    ]
    for n in range(150):
        start = rng.randrange(70)
        passage = shared_words[start : start + 45 + n % 20]
        texts.append(random_words(n % 100, 30) + passage + random_words(n + 500, n % 3))
    assert_matches_reference_dedup(spark, texts, 50, shard_words=300)


def test_handles_edge_cases_and_preserves_whitespace(spark):
    long_text = " ".join(random_words(9, 150_000))
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (6, " x\na\tb\x0bc\n\ny "),
        (7, "A b c"),
        (8, "a\xa0b c"),
    ]
    rows += [
        (None, "a b c"),
        (1, None),
        (2, ""),
        (3, "p q r p q r"),
        (6, "other text here"),
    ]
    rows += [(9, f"{long_text} a b c"), (-4, "u v w"), (-3, "u v w"), (-3, "u v w")]
    actual = remove_repeated_passages(documents(spark, rows), window_words=3).collect()
    expected_changes = {
        rows[2]: (" x\ny ", 5, 3, [(1, 4)]),
        rows[10]: (long_text + " ", 150_003, 3, [(150_000, 150_003)]),
        rows[12]: ("", 3, 3, [(0, 3)]),
    }
    assert sort_rows(
        (*row[:4], list(map(tuple, row.spans))) for row in actual
    ) == sort_rows(
        (
            n,
            *expected_changes.get(
                (n, text), (text or "", len((text or "").encode().split()), 0, [])
            ),
        )
        for n, text in rows
    )
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_matches_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(table_path(sample_dir, "documents")).create_view(
        "documents"
    )
    expected = connection.sql(REPEATED_PASSAGES)
    actual = run_repeated_passages(spark, sample_dir)
    assert actual.columns == expected.columns
    assert sort_rows(actual.collect()) == sort_rows(expected.fetchall())
