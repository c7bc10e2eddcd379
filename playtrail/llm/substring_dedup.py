"""Substring deduplication: remove passages that already occur in an earlier document.

1. **Detect.** An aggregation finds the word windows shared by multiple documents. Windows that
   always co-occur are merged into one repeated passage, whose text is taken from the first
   document containing it.
2. **Compile.** The passages are partitioned into shards, and each shard is compiled into a
   word-level Aho-Corasick automaton.
3. **Match.** The automata locate every occurrence in the documents. Scanning each document against
   every shard would be quadratic in corpus size, so documents are split into segments (see
   :mod:`playtrail.llm.stretches`), and each is routed to the one shard holding its passages.
   Segments with the same content hash (the ``wording`` column) are scanned once, regardless of how
   many documents contain them.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.llm.documents import document_key, text_or_empty
from playtrail.llm.stretches import cut_stretches, hash_ngrams, hash_words
from playtrail.llm.tasks import (
    apply_arrow_udf,
    map_batches,
    materialize,
    iter_text_chunks,
)
from playtrail.operators.joins import join_lookup

WINDOW_WORDS = 50
# Average number of words scanned per automaton. An automaton needs about 100 bytes per word.
SHARD_WORDS = 30_000
_CHUNK_BYTES = 2**20
_WORD = re.compile(rb"(\S+)")
_SEGMENT_TYPE = "struct<anchor: bigint, wording: bigint, start: int, n_words: int>"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_OCCURRENCES_SCHEMA = (
    "anchor bigint, wording bigint, offset bigint, length bigint, first_doc bigint"
)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_words``, ``n_removed`` and ``spans``.

    Words are split on ASCII whitespace. A word is removed if it falls in a window of
    ``window_words`` words that also occurs in the input text of a document with a smaller id.
    ``spans`` are the removed word ranges, zero-based and end-exclusive. The remaining text keeps
    its original whitespace.

    Returns one row per input row; empty input returns no rows. Null text is treated as empty, and
    texts are never truncated. Rows with the same id, including duplicate rows, are not deduplicated
    against each other, nor is a document against itself. Rows with a null id have no ordering
    relative to other rows, so they are left unchanged.
    """
    if window_words < 1 or shard_words < 1:
        raise ValueError("a window and a shard need at least one word")
    texts = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    candidates = _find_candidate_segments(texts, window_words)
    segments = _shard_distinct_segments(candidates, texts, shard_words)
    passages = _find_repeated_passages(segments, window_words)
    by_shard = passages.groupBy("shard").cogroup(
        _realias_columns(segments).groupBy("shard")
    )
    occurrences = materialize(
        by_shard.applyInArrow(_locate_passages, _OCCURRENCES_SCHEMA)
    )

    start = F.col("start") + F.col("offset")
    span = F.struct(start.alias("start"), (start + F.col("length")).alias("end"))
    duplicate_spans = (
        candidates.join(occurrences, ["anchor", "wording"])
        .where(F.col("key.doc_id") > F.col("first_doc"))
        .groupBy("key")
        .agg(F.collect_set(span).alias("spans"))
    )
    result_type = f"text string, n_words bigint, n_removed bigint, spans {_SPANS_TYPE}"
    deduplicated = apply_arrow_udf(
        _remove_spans, result_type, F.col("text"), F.col("spans")
    )
    with_spans = texts.join(materialize(duplicate_spans), "key", "left")
    return with_spans.select("key.doc_id", deduplicated.alias("cut")).select(
        "doc_id", "cut.*"
    )


def _find_candidate_segments(texts: DataFrame, window_words: int) -> DataFrame:
    """Locate segments whose anchor occurs in multiple documents, without shuffling any text."""
    segment_fn = functools.partial(cut_stretches, window_words=window_words)
    segments = apply_arrow_udf(segment_fn, f"array<{_SEGMENT_TYPE}>", F.col("text"))
    exploded = materialize(
        texts.where(F.col("key.doc_id").isNotNull()).select("key", F.inline(segments))
    )
    in_multiple_docs = F.min("key.doc_id") < F.max("key.doc_id")
    shared_anchors = (
        exploded.groupBy("anchor").agg(in_multiple_docs.alias("shared")).where("shared")
    )
    return materialize(
        exploded.join(materialize(shared_anchors), "anchor", "left_semi")
    )


def _shard_distinct_segments(
    candidates: DataFrame, texts: DataFrame, shard_words: int
) -> DataFrame:
    """Return each distinct segment with its ``text``, document id range and ``shard``.

    Segments with the same anchor have passages in common, so they are co-located in one shard.
    A skewed anchor that exceeds the shard size is salted across as many shards as it needs.
    """
    first = F.min(F.struct("key", "start", "n_words")).alias("first")
    last_doc = F.max("key.doc_id").alias("last_doc")
    distinct = candidates.groupBy("anchor", "wording").agg(first, last_doc)
    distinct = materialize(distinct.select("anchor", "wording", "first.*", "last_doc"))
    n_shards = (distinct.agg(F.sum("n_words")).first()[0] or 0) // shard_words + 1
    salt_counts = distinct.groupBy("anchor").agg(
        F.ceil(F.sum("n_words") / shard_words).alias("spread")
    )
    salt = F.pmod("wording", F.coalesce("spread", F.lit(1)))
    shard = F.pmod(F.xxhash64("anchor", salt), F.lit(n_shards)).alias("shard")
    segment = F.struct("anchor", "wording", "start", "n_words", "last_doc", shard)
    doc_segments = (
        join_lookup(
            distinct, materialize(salt_counts.where(F.col("spread") > 1)), ["anchor"]
        )
        .groupBy("key")
        .agg(F.collect_list(segment).alias("wanted"))
    )
    range_columns = F.col("wanted.start"), F.col("wanted.n_words")
    excerpts = apply_arrow_udf(
        _extract_excerpts, "array<string>", F.col("text"), *range_columns
    )
    joined = texts.join(materialize(doc_segments), "key").select(
        "key", "wanted", excerpts.alias("text")
    )
    exploded = joined.select("key", F.inline(F.arrays_zip("wanted", "text")))
    return materialize(
        exploded.select("wanted.*", F.col("key.doc_id").alias("first_doc"), "text")
    )


def _find_repeated_passages(segments: DataFrame, window_words: int) -> DataFrame:
    """Return each repeated passage's ``text`` and ``first_doc``, once per ``shard`` needing it."""
    schema = (
        "anchor bigint, wording bigint, first_doc bigint, last_doc bigint, shard bigint,"
        " window bigint, offset int"
    )
    hash_windows_fn = functools.partial(_hash_windows, window_words=window_words)
    repeated_windows = (
        map_batches(segments, hash_windows_fn, schema)
        .groupBy("anchor", "window")
        .agg(
            F.min(F.struct("first_doc", "wording", "offset")).alias("first"),
            F.max("last_doc").alias("last_doc"),
            F.sum(F.col("wording").cast("decimal(20, 0)")).alias("company"),
            F.collect_set("shard").alias("shards"),
        )
        .where(F.col("first.first_doc") < F.col("last_doc"))
    )
    # Windows found in the same set of segments (checksummed as "company") are contiguous around
    # their anchor in all of them, so they can be merged into one passage.
    passages = repeated_windows.groupBy(
        "anchor", "first.wording", "first.first_doc", "company"
    ).agg(
        F.min("first.offset").alias("offset"),
        (F.max("first.offset") - F.min("first.offset") + window_words).alias("length"),
        F.any_value("shards").alias("shards"),
    )
    segment_texts = segments.select("anchor", "wording", "text")
    words = F.slice(F.split("text", " "), F.col("offset") + 1, F.col("length"))
    return (
        materialize(passages.drop("company"))
        .join(segment_texts, ["anchor", "wording"])
        .select(F.array_join(words, " ").alias("text"), "first_doc", "shards")
        .select("text", "first_doc", F.explode("shards").alias("shard"))
    )


def _locate_passages(passages: pa.Table, wordings: pa.Table) -> pa.Table:
    """Compile one shard's passages into an automaton and scan its distinct segments for matches."""
    texts = pa.concat_arrays([*passages["text"].chunks, *wordings["text"].chunks])
    encoded_texts = _encode_words_as_chars(texts)
    automaton = ahocorasick.Automaton()
    for encoded, first_doc in zip(encoded_texts, passages["first_doc"].to_pylist()):
        automaton.add_word(encoded, (len(encoded), first_doc))
    automaton.make_automaton()
    matches = [
        (row, end_index + 1 - length, length, first_doc)
        for row, encoded in enumerate(
            encoded_texts[len(passages) :] if len(passages) else []
        )
        for end_index, (length, first_doc) in automaton.iter(encoded)
    ]
    rows, offsets, lengths, first_docs = np.array(matches, np.int64).reshape(-1, 4).T
    columns = {"offset": offsets, "length": lengths, "first_doc": first_docs}
    return pa.table(
        {name: wordings[name].take(rows) for name in ("anchor", "wording")} | columns
    )


def _encode_words_as_chars(texts: pa.Array) -> list[str]:
    """Dictionary-encode each word as a single character so that automata match word by word."""
    words = pc.split_pattern(texts, " ")
    codes = words.flatten().dictionary_encode().indices.to_numpy() + 1
    chars = codes.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
    return [
        chars[start:end] for start, end in itertools.pairwise(words.offsets.to_pylist())
    ]


def _hash_windows(
    batches: Iterator[pa.RecordBatch], window_words: int
) -> Iterator[list]:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        words = b" ".join(chunk["text"].cast(pa.binary()).to_pylist()).split()
        hashes = hash_ngrams(hash_words(words), window_words).view(np.int64)
        n_words = chunk["n_words"].to_numpy()
        n_windows = n_words - window_words + 1
        rows = np.repeat(np.arange(len(chunk)), n_windows)
        offsets = np.arange(len(rows)) - (np.cumsum(n_windows) - n_windows)[rows]
        starts = (np.cumsum(n_words) - n_words)[rows] + offsets
        metadata = chunk.select(
            ["anchor", "wording", "first_doc", "last_doc", "shard"]
        ).take(rows)
        yield [*metadata.columns, hashes[starts], offsets.astype(np.int32)]


def _extract_excerpts(
    text: bytes, starts: list[int], lengths: list[int]
) -> list[bytes]:
    words = text.split()
    return [
        b" ".join(words[start : start + length])
        for start, length in zip(starts, lengths)
    ]


def _remove_spans(text: bytes, spans: list[dict] | None) -> tuple:
    if not spans:
        return text, len(text.split()), 0, []
    merged: list[tuple[int, int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    # Whitespace and words alternate. Removing a word also removes its trailing whitespace.
    parts = _WORD.split(text)
    bounds = [
        0,
        *(2 * word_index + 1 for span in merged for word_index in span),
        len(parts),
    ]
    cleaned = b"".join(
        b"".join(parts[start:end]) for start, end in zip(bounds[::2], bounds[1::2])
    )
    return cleaned, len(parts) // 2, sum(end - start for start, end in merged), merged


def _realias_columns(df: DataFrame) -> DataFrame:
    """Re-alias all columns to avoid ambiguous references when a plan reads ``df`` on both sides."""
    return df.select([F.col(name).alias(name) for name in df.columns])
