"""Run each corpus operator on a directory of tables with production settings.

Texts and token ids are reported as digests, so that results are small and easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.llm.credentials import CREDENTIAL_PATTERNS, scan_secrets
from playtrail.llm.decontamination import build_contamination_report
from playtrail.llm.documents import text_or_empty
from playtrail.llm.html_text import extract_main_text
from playtrail.llm.licenses import scan_licenses
from playtrail.llm.packing import pack_pieces
from playtrail.llm.sharding import assign_shards
from playtrail.llm.simhash import find_near_duplicate_groups
from playtrail.llm.substring_dedup import remove_repeated_passages
from playtrail.llm.tokenizing import tokenize_pieces
from playtrail.llm.top_k import quantize, top_k_search
from playtrail.llm.toxicity import ToxicityModel, score_toxicity
from playtrail.llm.toxicity_training import fit_toxicity_model
from playtrail.sources.parquet import read_table

NUM_SHARDS = 24
SEQUENCE_LENGTH = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the strong findings."""
    strong_kinds = [pattern.kind for pattern in CREDENTIAL_PATTERNS if pattern.strong]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ],
        F.sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def run_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum ``doc_id`` in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def run_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of near-equal byte size."""
    docs = read_table(spark, data_dir, "documents")
    checksummed = docs.select(
        "doc_id", "text", F.crc32(text_or_empty()).alias("text_crc32")
    )
    return assign_shards(checksummed, NUM_SHARDS, keep=["text_crc32"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def run_contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, along with its closest match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(docs, benchmark)


def run_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences and reuse restriction score."""
    findings = scan_licenses(read_table(spark, data_dir, "documents")).drop(
        "expressions"
    )
    return findings.withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    )


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(
        docs, train_toxicity(docs, read_table(spark, data_dir, "labels"))
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones, and hash the remaining words."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def run_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other embeddings by inner product for every hundredth ``vec_id``."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=1024)
    return top_k_search(vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10)


def run_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position after packing into 4,096-token sequences."""
    return tokenize_and_pack(read_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on the labels that are not held out."""
    return fit_toxicity_model(docs, labels.where(~is_held_out()))


def tokenize_and_pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with a checksum."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_pieces(docs, tokenizer_file, END_OF_DOCUMENT, SEQUENCE_LENGTH)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )
