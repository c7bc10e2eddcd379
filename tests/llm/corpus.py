"""Small corpora for the tests. All texts are synthetic."""

import random

import pyarrow as pa

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key document size shard slot spans score fingerprint row length piece count n".split()


def documents(spark, rows, n_partitions=3):
    """Build a DataFrame of ``(doc_id, text)`` rows, with extra columns to expose name collisions."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        n_partitions
    )


def random_words(seed, n_words, n_distinct=5000):
    """Return ``n_words`` random words from a vocabulary of size ``n_distinct``."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(n_distinct)}x" for _ in range(n_words)]


def sort_rows(rows):
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def edit_distances(pattern, text, anywhere=False):
    """Return the last row of the Levenshtein matrix: one distance per end position in ``text``."""
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row
