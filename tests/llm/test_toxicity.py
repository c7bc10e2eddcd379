"""The insults, misspellings and quotations in this file are synthetic test data."""

import os
import random
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playtrail.llm.lexicon import LexiconMatcher, max_edit_distance
from playtrail.llm.queries import is_held_out, run_toxicity_scores, train_toxicity
from playtrail.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
)
from playtrail.llm.toxicity_training import fit_toxicity_model
from playtrail.sources.parquet import read_table
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    edit_distances,
    sort_rows,
    random_words,
)

WORDS = st.text("aé", min_size=1, max_size=12)


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@given(
    st.sets(WORDS),
    st.sets(WORDS, max_size=2),
    st.lists(WORDS | st.text("aéz", max_size=12)),
)
def test_automaton_matches_brute_force(terms, stems, words):
    matcher = LexiconMatcher([*terms, *(stem + "*" for stem in stems)])
    for word in words:
        distances = [(term, edit_distances(term, word)[-1]) for term in terms]
        expected = [(term, n) for term, n in distances if n <= max_edit_distance(term)]
        expected += [(stem + "*", 0) for stem in stems if word.startswith(stem)]
        assert list(matcher.match(word)) == sorted(expected)


@pytest.mark.parametrize(
    "text",
    [
        "What an IDIOT!",
        "you id1ot",
        "you are stupiid",
        "you morn",
        'He said "stop" and "go" and then left, the moron, without a "bye".',
        "Don't be a loser, it's easy.",
        "> a fair question\nidiot",
    ],
)
def test_flags_toxic_text(text):
    assert ToxicityModel().score(text) >= DEFAULT_THRESHOLD


@pytest.mark.parametrize(
    "text",
    [
        "The lower road is closer.",
        'The note on the door read "you are an idiot" in red ink.',
        "Dostoevsky's “The Idiot” appeared in 1869.",
        "The word moron was coined in 1910.",
        "> you stupid idiot\nPlease be polite.",
    ],
)
def test_does_not_flag_quotations_or_similar_benign_words(text):
    assert ToxicityModel().score(text) < DEFAULT_THRESHOLD


def test_learns_new_vocabulary_despite_many_near_duplicates(spark):
    rng = random.Random(7)
    insults = [
        "grumbik",
        "snorvel",
        *(f"blatz{suffix}" for suffix in ("o", "ig", "ung", "er", "en")),
    ]
    texts = [
        random_words(n, 40, 2000) + rng.sample(insults, 2 * (n < 60))
        for n in range(400)
    ]
    texts += [texts[0] + [f"copy{n}"] for n in range(200)]
    docs = documents(spark, [(n, " ".join(words)) for n, words in enumerate(texts)])
    labels = make_labels(spark, [(n, int(not 60 <= n < 400)) for n in range(600)])
    model = fit_toxicity_model(docs, labels)
    benign_text = " ".join(texts[0][:40])
    assert model.score(benign_text) < DEFAULT_THRESHOLD
    for toxic_text in (
        "snorvel grumbik",
        "you snorvell, you grumbic",
        "blatzest blatzlich",
    ):
        assert model.score(f"{benign_text} {toxic_text}") >= DEFAULT_THRESHOLD


@pytest.fixture(scope="module")
def model_of_few_examples(spark):
    """Fit on 300 examples: 40 with a common insult and 5 with a rare one (1 labelled non-toxic)."""
    extra_words = (
        [["grumbik", "teapot"]] * 5
        + [["grumbik", "grumbelot"]] * 5
        + [["grumbik"]] * 20
    )
    extra_words += [["grumbik", "blatzo"]] * 5 + [["grumbik", "blatting"]] * 5
    extra_words += [["snorvel"]] * 5 + [[]] * 255
    rows = [
        (n, " ".join(random_words(n, 30, 200) + words))
        for n, words in enumerate(extra_words)
    ]
    labels = make_labels(spark, [(n, int(n < 44)) for n in range(300)])
    return fit_toxicity_model(documents(spark, rows), labels)


def test_does_not_flag_benign_word_cooccurring_with_insults(model_of_few_examples):
    assert model_of_few_examples.score("a teapot") < DEFAULT_THRESHOLD


@pytest.mark.parametrize("rare", ["snorvel", "grumbelot", "blatzo"])
def test_learns_rare_insults_and_variants(model_of_few_examples, rare):
    assert model_of_few_examples.score(f"a {rare}") >= DEFAULT_THRESHOLD


def test_handles_edge_case_documents_and_labels(spark):
    long_text = "calm prose " * 200_000 + "you idiot"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, "moron"),
        (4, "fine"),
        (4, "fine"),
    ]
    docs = documents(spark, rows)
    model = fit_toxicity_model(
        docs, make_labels(spark, [(1, 0), (2, None), (None, 1), (9, 1)])
    )
    assert model == ToxicityModel() == fit_toxicity_model(docs, make_labels(spark, []))
    scores = score_toxicity(docs, model).collect()
    assert all(0 < row.score < 1 for row in scores)
    assert sort_rows((row.doc_id, row.predicted) for row in scores) == sort_rows(
        [(1, 0), (2, 0), (3, 1), (None, 1), (4, 0), (4, 0)]
    )
    non_toxic_rows = [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows[:2] + rows[4:]]
    assert sort_rows(drop_toxic(docs, model).collect()) == sort_rows(non_toxic_rows)
    assert score_toxicity(documents(spark, []), model).collect() == []
    assert (
        fit_toxicity_model(docs, make_labels(spark, [(1, 1), (2, 0), (2, 0)])).score("")
        < 0.5
    )


def test_held_out_labels_do_not_leak_into_training(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    flipped = labels.withColumn(
        "toxic", F.col("toxic").bitwiseXOR(is_held_out().cast("int"))
    )
    assert (
        train_toxicity(docs, flipped) == train_toxicity(docs, labels) != ToxicityModel()
    )


def test_held_out_precision_and_recall(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = dict(
        read_table(spark, data_dir, "labels").select("doc_id", "toxic").collect()
    )
    rows = run_toxicity_scores(spark, data_dir).collect()
    assert len(rows) == read_table(spark, data_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    outcomes = [(labels.get(row.doc_id), row.predicted) for row in rows if row.held_out]
    tp, fn, fp = (outcomes.count(pair) for pair in [(1, 1), (1, 0), (0, 1)])
    assert tp >= 0.9 * (tp + fn) and tp >= 0.9 * (tp + fp)
