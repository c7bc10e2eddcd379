"""Tests for decontamination. All benchmark items and their corrupted copies are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from playtrail.llm.cgk import find_closest_passage
from playtrail.llm.decontamination import (
    ItemIndex,
    MatchConfig,
    build_contamination_report,
    drop_contaminated,
    find_benchmark_items,
)
from playtrail.llm.queries import run_contamination_report
from playtrail.sources.parquet import read_table
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    edit_distances,
    sort_rows,
    random_words,
)

QUESTION = (
    "Which river runs through the old town of Élan before it reaches the northern sea?"
)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for pos in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        new_word = f"other{rng.randrange(1000)}"
        words[pos : pos + 1] = rng.choice([[], [new_word], [new_word, words[pos]]])
    return words


def build_item_index(items, config):
    texts = [" ".join(item) for item in items]
    return ItemIndex(pa.table({"item_id": range(len(items)), "text": texts}), config)


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 4))
)
def test_bit_parallel_distance_matches_reference(pattern, text):
    distances = edit_distances(pattern, text, anywhere=True)
    assert find_closest_passage(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


def test_recall_at_max_edit_distance():
    config, rng = MatchConfig(), random.Random(4)
    items = [random_words(n, n) for n in [*range(5, 70, 3), 150, 400]]
    expected_ids = [item_id for item_id in range(len(items)) for _ in range(25)]
    texts = [
        random_words(-n - 1, n % 7)
        + apply_random_edits(items[item_id], len(items[item_id]) // 5, rng)
        + ["end"]
        for n, item_id in enumerate(expected_ids)
    ]
    matches = list(
        build_item_index(items, config).matches(pa.array(map(" ".join, texts)))
    )
    assert all(expected_ids[row] == item_id for row, item_id, *_ in matches)
    assert len(matches) >= config.target_recall * len(expected_ids)


@pytest.mark.parametrize("n_around", [0, 20])
@pytest.mark.parametrize("kind", ["deleted", "inserted", "replaced"])
def test_recall_at_max_edit_distance_with_contiguous_edits(kind, n_around):
    config, rng = MatchConfig(), random.Random(6)
    items = [
        random_words(n, length)
        for n, length in enumerate([*range(5, 70), 150, 400] * 4)
    ]
    texts = []
    for n, item in enumerate(items):
        n_deleted = 0 if kind == "inserted" else len(item) // 5
        n_inserted = 0 if kind == "deleted" else len(item) // 5
        max_start = len(item) - n_deleted
        start = (0, max_start // 2, max_start, rng.randint(0, max_start))[n % 4]
        noise = random_words(len(items) + n, n_inserted + n_around)
        texts.append(
            noise[n_inserted:]
            + item[:start]
            + noise[:n_inserted]
            + item[start + n_deleted :]
            + noise[n_inserted:]
        )
    matches = list(
        build_item_index(items, config).matches(pa.array(map(" ".join, texts)))
    )
    assert all(row == item_id for row, item_id, *_ in matches)
    assert len(matches) >= config.target_recall * len(items)


def test_index_matches_brute_force_on_small_vocabulary():
    config = MatchConfig(target_recall=0.999)
    rng = random.Random(5)
    items = [random_words(n, 10 + 3 * n, n_distinct=25) for n in range(8)]
    texts = [
        random_words(100 + n, 20, 25)
        + apply_random_edits(items[n % 8], n % 9, rng)
        + random_words(200 + n, n % 5, 25)
        for n in range(72)
    ]
    distances = {
        (row, item_id): min(edit_distances(item, text, anywhere=True))
        for row, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    expected = {
        key: distance
        for key, distance in distances.items()
        if distance <= len(items[key[1]]) // 5
    }
    matches = build_item_index(items, config).matches(pa.array(map(" ".join, texts)))
    assert 20 < len(expected) < 72
    assert {
        (row, item_id): distance for row, item_id, _, distance, _ in matches
    } == expected


@pytest.mark.parametrize(
    "item, n_words",
    [
        ("哪条河流经古城，最后流入北方的大海？", 16),
        ("古い町を通って北の海へ流れる川はどれですか？", 21),
        ("GPU在2031年的价格是多少？", 10),
        ("แม่น้ำสายใดไหลผ่านเมืองเก่า", 22),
    ],
)
def test_matches_items_in_scripts_without_spaces(item, n_words):
    texts = [item, f"问题{item.rstrip('？')}答案", f"{item[:8]}猫{item[9:]}", item[:7]]
    matches = sorted(build_item_index([[item]], MatchConfig()).matches(pa.array(texts)))
    assert [(row, length, distance) for row, _, length, distance, _ in matches] == [
        (0, n_words, 0),
        (1, n_words, 0),
        (2, n_words, 1),
    ]


def test_ignores_single_words_in_scripts_without_spaces():
    words = ["是的。", "コンピューター", "ありがとう", "ประเทศไทย"]
    assert (
        list(
            build_item_index([[word] for word in words], MatchConfig()).matches(
                pa.array(words)
            )
        )
        == []
    )


def test_matches_do_not_cross_document_boundaries():
    item = random_words(1, 30)
    texts = pa.array([" ".join(item[:15]), " ".join(item[15:])])
    assert list(build_item_index([item], MatchConfig()).matches(texts)) == []


@pytest.mark.parametrize("block_bytes", [60, 10_000])
def test_handles_edge_case_rows(spark, block_bytes):
    long_text = " ".join(random_words(6, 400_000)) + " " + QUESTION
    reformatted = f"Quiz:\n“{QUESTION.upper().replace(' ', ' — ')}”"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, reformatted),
        (4, reformatted),
        (5, "Yes."),
    ]
    rows += [(None, QUESTION.replace("old", "very odl")), (6, QUESTION[:40])]
    items_df = benchmark(
        spark, [(1, QUESTION), (2, None), (3, ""), (4, "Yes."), (None, "a b c " * 9)]
    )
    matches_df = find_benchmark_items(
        documents(spark, rows), items_df, block_bytes=block_bytes
    )
    assert sort_rows(matches_df.collect()) == sort_rows(
        [
            (3, 1, 15, 0, 400_015),
            (4, 1, 15, 0, 16),
            (4, 1, 15, 0, 16),
            (None, 1, 15, 2, 16),
        ]
    )


def test_reports_and_drops_contaminated_documents(spark):
    docs_df = documents(
        spark, [(1, QUESTION), (2, "clean"), (2, None), (None, QUESTION)]
    )
    items_df = benchmark(
        spark, [(9, QUESTION), (8, QUESTION), (8, QUESTION), (7, QUESTION + " Why?")]
    )
    assert sort_rows(
        build_contamination_report(docs_df, items_df).collect()
    ) == sort_rows(
        [(1, True, 3, 8, 0), (None, True, 3, 8, 0), *[(2, False, 0, None, None)] * 2]
    )
    assert sort_rows(drop_contaminated(docs_df, items_df).collect()) == sort_rows(
        [(2, "clean", *CONFLICTING_COLUMN_NAMES), (2, None, *CONFLICTING_COLUMN_NAMES)]
    )
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == 4
    assert drop_contaminated(docs_df, benchmark(spark, [(1, None)])).count() == 4
    assert build_contamination_report(documents(spark, []), items_df).collect() == []


def test_query_on_sample_data(spark, sample_dir):
    items = [row.text for row in read_table(spark, sample_dir, "benchmark").collect()]
    docs = read_table(spark, sample_dir, "documents").collect()
    exact_match_ids = {
        row.doc_id for row in docs if any(item in row.text for item in items)
    }
    report = run_contamination_report(spark, sample_dir).collect()
    flagged_ids = {row.doc_id for row in report if row.contaminated}
    assert len(report) == len(docs)
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
