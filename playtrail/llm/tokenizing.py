"""Tokenize documents and split their token ids into pieces of bounded length."""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playtrail.llm.documents import text_or_empty
from playtrail.llm.tasks import map_batches, iter_text_chunks

ID_TYPE = np.dtype("<u4")
_CHUNK_BYTES = 4 * 2**20
_ENCODE_BYTES = 2**15
_MAX_CACHE_BYTES = 32 * 2**20
_IDS_ARROW_TYPE = pa.list_(pa.uint32())
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# A tokenizer is whitespace-insensitive if encoding this whole or word by word gives the same ids.
_WHITESPACE_PROBE = " It's  a\ttest ,\n\n12 34\r\nof \x0b é\x0c中 文 ! ? . "


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of at most ``max_length``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the submitting machine. The output columns
    are ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset in the document, its
    ``length``, and the ``ids`` as little-endian unsigned 32-bit integers. Only a document's last
    piece may be shorter than ``max_length``.

    Null and empty texts produce one piece containing only ``end_id``. Texts are never truncated.
    Every row is encoded, including duplicates and rows with null ids.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Workers reuse a broadcast across tasks, which preserves the encoder's word cache.
    encoder = docs.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer_json))
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return map_batches(
        texts,
        functools.partial(_tokenize_batches, encoder, end_id, max_length),
        _PIECES_SCHEMA,
    )


class TextEncoder:
    """Tokenizer wrapper that caches ids per word when the tokenizer is whitespace-insensitive."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _IDS_ARROW_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        if not self._ignores_spacing:
            return self._encode_each(texts)
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids_per_word = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        positions = pc.index_in(self._words, words)
        cache_hits = positions.drop_null().to_numpy()
        cache_misses = np.setdiff1d(
            np.arange(len(words)), cache_hits, assume_unique=True
        )
        new_ids = self._encode_each(words.take(cache_misses))
        token_ids = pa.concat_arrays(
            [self._word_ids.filter(positions.is_valid()), new_ids]
        )
        if self._words.nbytes + self._word_ids.nbytes < _MAX_CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, words.take(cache_misses)])
            self._word_ids = pa.concat_arrays([self._word_ids, new_ids])
        return token_ids.take(np.argsort(np.append(cache_hits, cache_misses)))

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encoded = [pa.array([], _IDS_ARROW_TYPE)]
        for chunk in iter_text_chunks(
            [pa.record_batch({"text": texts})], _ENCODE_BYTES
        ):
            chunk_texts = chunk["text"].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                chunk_texts, add_special_tokens=False
            )
            encoded.append(
                pa.array([encoding.ids for encoding in encodings], _IDS_ARROW_TYPE)
            )
        return pa.concat_arrays(encoded)

    @functools.cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @functools.cached_property
    def _ignores_spacing(self) -> bool:
        probes = pa.array([_WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()])
        full_text_ids, *ids_per_word = self._encode_each(probes).to_pylist()
        return full_text_ids == list(itertools.chain(*ids_per_word))


def _tokenize_batches(
    encoder: Broadcast, end_id: int, max_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        encoded = encoder.value.encode(chunk["text"])
        n_tokens = encoded.value_lengths().to_numpy().astype(np.int64)
        ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(n_tokens), end_id
        ).astype(ID_TYPE)

        n_pieces = n_tokens // max_length + 1
        row_indices = np.repeat(np.arange(len(chunk)), n_pieces)
        piece_indices = (
            np.arange(len(row_indices)) - (np.cumsum(n_pieces) - n_pieces)[row_indices]
        )
        starts = piece_indices * max_length
        lengths = np.minimum(n_tokens[row_indices] + 1 - starts, max_length)
        piece_bytes = [
            piece.tobytes() for piece in np.split(ids, np.cumsum(lengths)[:-1])
        ]
        yield [
            chunk["doc_id"].take(row_indices),
            piece_indices.astype(np.int32),
            starts,
            lengths,
            piece_bytes,
        ]
