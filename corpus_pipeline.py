"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages but the last return the ``documents``
columns and pass through any extra columns unchanged, regardless of name. No stage truncates its
input text, and every stage returns an empty result for empty input.

Run it with ``spark-submit corpus_pipeline.py <input directory> <new output directory>``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from playtrail.llm.credentials import redact_secrets
from playtrail.llm.decontamination import drop_contaminated
from playtrail.llm.queries import tokenize_and_pack, train_toxicity
from playtrail.llm.simhash import drop_near_duplicates
from playtrail.llm.tasks import materialize
from playtrail.llm.toxicity import drop_toxic
from playtrail.sources.parquet import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``.

    Classification uses only the text. Null and empty texts are treated like any non-toxic text.
    """
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with similar SimHash fingerprints.

    Each cluster keeps the document with the lowest non-null id, and only one row if that document
    is duplicated. Null, empty and blank texts form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from ``benchmark``.

    Matching uses only the text. Rows with null or empty text are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder, without dropping any documents.

    ``n_chars`` is updated for redacted texts. All other rows, including null texts, are unchanged.
    """
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence.

    Rows with null ids are packed too. A null or empty text uses a single end-of-document token.
    """
    return tokenize_and_pack(docs)


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and write the result as Parquet."""
    parser = argparse.ArgumentParser(description="Filter, redact and pack a corpus.")
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the packing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
