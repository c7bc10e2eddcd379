"""Tests for the corpus pipeline. The toxic text, benchmark item and password are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playtrail.llm.queries import tokenize_and_pack
from playtrail.llm.tasks import materialize
from playtrail.sources.parquet import read_table, table_path
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, sort_rows, random_words

BENCHMARK_ITEM = " ".join(random_words(1, 30))
LONG_TEXT = " ".join(random_words(2, 50_000))
TEXTS = {
    1: LONG_TEXT + " you stupid idiot",
    2: LONG_TEXT,
    3: LONG_TEXT.upper() + " again",
    4: f"before {BENCHMARK_ITEM} after",
    5: "log in with password=madeupvalue123 today",
    6: None,
    7: "",
    8: "a clean text",
}
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_tables(spark, output_dir, texts):
    rows = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in texts
    ]
    tables = {
        "documents": (rows, DOCUMENT_SCHEMA),
        "labels": ([], "doc_id bigint, quality int, toxic int"),
        "benchmark": ([(0, BENCHMARK_ITEM)], "item_id bigint, text string"),
    }
    for name, (data, schema) in tables.items():
        df = spark.createDataFrame(data, schema).withColumns(
            {c: F.lit(c) for c in CONFLICTING_COLUMN_NAMES}
        )
        df.write.parquet(table_path(str(output_dir), name))
    return str(output_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, [*TEXTS.items(), (8, TEXTS[8])])
    docs_df = read_table(spark, data_dir, "documents")
    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert doc_ids_by_stage == [
        [2, 3, 4, 5, 6, 7, 8, 8],
        [2, 4, 5, 6, 8],
        [2, 5, 6, 8],
        [2, 5, 6, 8],
    ]
    redacted_row = (
        5,
        "log in with [REDACTED] today",
        None,
        "web",
        28,
        *CONFLICTING_COLUMN_NAMES,
    )
    assert docs_df.where("doc_id = 5").first() == redacted_row
    expected = tokenize_and_pack(docs_df).collect()
    corpus_pipeline.main([data_dir, f"{data_dir}/packed"])
    assert sort_rows(spark.read.parquet(f"{data_dir}/packed").collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize("texts", [[], [(None, None)]], ids=["no rows", "only nulls"])
def test_handles_empty_and_all_null_input(spark, tmp_path, texts):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, texts)
    ).count() == len(texts)
