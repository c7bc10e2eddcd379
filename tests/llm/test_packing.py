import os
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playtrail.llm.packing import build_sequences, pack_pieces, plan_best_fit
from playtrail.llm.queries import run_packed_pieces
from playtrail.llm.tokenizing import TextEncoder, tokenize_pieces
from playtrail.sources.parquet import read_table
from tests.llm.corpus import documents, sort_rows

FRAGMENTS = [*" \t\n\x0b\x0c\r\x1c\x85\xa0́ΣİA1.😀中", "'s", "word", "<|endoftext|>"]


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(tokenizer_file(request.param))
    return tokenizer, TextEncoder(tokenizer.to_str())


def reference_chunks(rows, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for chunk_index, start in enumerate(range(0, len(token_ids), max_length)):
            chunk = token_ids[start : start + max_length]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def reference_best_fit(lengths, capacity):
    bin_sizes = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            n for n, size in enumerate(bin_sizes) if size + length <= capacity
        ]
        if candidate_bins:
            bin_sizes[max(candidate_bins, key=bin_sizes.__getitem__)] += length
        else:
            bin_sizes.append(length)
    return sorted(bin_sizes)


def validate_and_get_bin_sizes(placements):
    bin_sizes = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == bin_sizes[sequence_id]
        bin_sizes[sequence_id] += length
    assert list(bin_sizes) == list(range(len(bin_sizes)))
    return sorted(bin_sizes.values())


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_word_cache_preserves_token_ids(encoders, texts):
    tokenizer, encoder = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


@given(st.lists(st.integers(1, 30), max_size=120))
def test_histogram_plan_matches_reference_best_fit(lengths):
    plan = plan_best_fit(Counter(lengths), 30)
    placements = {
        (length, first_rank + n): (
            first_bin + n // per_bin,
            offset + n % per_bin * length,
            length,
        )
        for length, first_rank, n_chunks, first_bin, per_bin, offset in plan
        for n in range(n_chunks)
    }
    assert set(placements) == {
        (length, n) for length in lengths for n in range(lengths.count(length))
    }
    assert validate_and_get_bin_sizes(placements.values()) == reference_best_fit(
        lengths, 30
    )


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**12 // length for length in range(1, 4097)}
    plan = plan_best_fit(histogram, 4096)
    assert sum(entry.n_pieces for entry in plan) == sum(histogram.values())
    assert len(plan) < 10 * 4096


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 15),
        (4, "a " * 16),
        (5, "long words here " * 3000),
    ]
    rows += [(None, "no id"), (6, "other"), *[(6, "the same row")] * 40]
    chunks_df = tokenize_pieces(documents(spark, rows), tokenizer_file(), 1, 16)
    packed_df = pack_pieces(
        chunks_df.selectExpr("*", "'clash' AS offset", "'kept' AS rank"), 16
    )
    sequences = {
        row.sequence_id: row.ids for row in build_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    assert {row.rank for row in packed_rows} == {"kept"}
    assert sort_rows(
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_rows
    ) == sort_rows(reference_chunks(rows, 16))
    bin_sizes = validate_and_get_bin_sizes(
        (row.sequence_id, row.offset, row.length) for row in packed_rows
    )
    assert bin_sizes == reference_best_fit([row.length for row in packed_rows], 16)

    assert pack_pieces(chunks_df.limit(0), 16).collect() == []
    with pytest.raises(ValueError, match="from 1 to 15"):
        pack_pieces(chunks_df, 15)


def test_query_on_sample_data(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    rows = run_packed_pieces(spark, sample_dir).collect()
    assert sort_rows(row[:5] for row in rows) == sort_rows(
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in reference_chunks(docs, 4096)
    )
    bin_sizes = validate_and_get_bin_sizes(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert bin_sizes == reference_best_fit([row.length for row in rows], 4096)
