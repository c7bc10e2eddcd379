"""Benchmark decontamination: detect exact and near-duplicate benchmark items in a corpus."""

from __future__ import annotations

import functools
import itertools
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.llm.cgk import (
    PADDING,
    HashFamily,
    find_closest_passage,
    generate_random_symbols,
)
from playtrail.llm.documents import KEY_TYPE, document_key, text_or_empty
from playtrail.llm.sharding import iter_bounded_blocks
from playtrail.llm.tasks import map_batches, materialize, iter_text_chunks

# Bytes of benchmark text indexed and broadcast per block. The index is about 30 times as large.
BLOCK_BYTES = 4 * 2**20
# CGK random walks diverge on long inputs, so longer items are indexed in pieces. If an item is
# within the maximum edit rate, at least one of its pieces is too.
MAX_PIECE_WORDS = 64
# Pieces whose lengths are within this factor share one window width and one hash family.
_WIDTH_GROWTH_FACTOR = 1.25
_CHUNK_BYTES = 2 * 2**20
_SYMBOLS_PER_EMBEDDING = 2**21
_UNKNOWN_WORD = 0
_MATCHES_SCHEMA = f"key {KEY_TYPE}, item_id bigint, item_words int, edit_distance int, end_word bigint"
_ASCII_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)
# These scripts have no word delimiters, so each character is tokenized as one word.
_IDEOGRAPHS = r"\p{Han}\p{Yi}"
_UNSPACED_LETTERS = (
    r"\p{Hiragana}\p{Katakana}ーｰﾞﾟ\p{Bopomofo}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
    r"\p{Tai_Le}\p{New_Tai_Lue}\p{Tai_Tham}\p{Tai_Viet}\p{Javanese}\p{Balinese}"
)
# Unspaced letters counted as one word for ``min_words``. Otherwise one real word could be a match.
_LETTERS_PER_WORD = 3


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds and search parameters for matching passages to benchmark items."""

    # Maximum word substitutions, insertions and deletions, as a fraction of the item's word count.
    max_edit_rate: float = 0.2
    # Probability of finding a passage at the maximum edit rate, with scattered or contiguous edits.
    # Recall is higher with fewer edits, and exact copies are always found.
    target_recall: float = 0.99
    # Shorter items are skipped because they occur in ordinary text by chance.
    min_words: int = 5
    # Positions sampled per hash key. More give fewer false positives but need more repetitions.
    sample_size: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.max_edit_rate <= 0.35 and 0 < self.target_recall < 1):
            raise ValueError(
                "the edit rate must be from 0 to 0.35, and the recall between 0 and 1"
            )
        if self.min_words < 2 or self.sample_size < 1:
            raise ValueError("an item needs two words, and a sample one position")

    def max_edits(self, n_words: int) -> int:
        return math.floor(round(self.max_edit_rate * n_words, 9))


def find_benchmark_items(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rules: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document and matching item in ``benchmark_df`` (``item_id``, ``text``).

    The columns are ``doc_id``, ``item_id``, ``item_words``, the exact word-level ``edit_distance``
    to the closest passage found, and that passage's ``end_word`` (exclusive; earliest on a tie).
    Words are runs of letters and digits, compared in lower case. In scripts without spaces, such as
    Chinese, Japanese and Thai, each character with its combining marks is a word.

    The corpus is never shuffled: it is scanned once per ``block_bytes`` of the benchmark.

    Null and empty texts on either side never match, and empty input returns no rows. Long texts are
    not truncated. Duplicate documents or items produce duplicate rows, and null ids are preserved.
    """
    matches_df = _find_matches(docs_df, benchmark_df, rules, block_bytes)
    return matches_df.select("key.doc_id", *matches_df.columns[1:])


def build_contamination_report(
    docs_df: DataFrame, benchmark_df: DataFrame, rules: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the closest item per ``docs_df`` row.

    The closest item's ``item_id`` and ``edit_distance`` are null for clean documents. Ties are
    broken by the lowest id. See :func:`find_benchmark_items` for the matching semantics.
    """
    matches_df = _find_matches(docs_df, benchmark_df, rules, BLOCK_BYTES).distinct()
    summary_df = matches_df.groupBy("key").agg(
        F.count("*").alias("n_items"),
        F.min(F.struct("edit_distance", "item_id")).alias("closest"),
    )
    return (
        docs_df.select(document_key().alias("key"))
        .join(summary_df, "key", "left")
        .select(
            "key.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "closest.item_id",
            "closest.edit_distance",
        )
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rules: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs_df`` that contain no item from ``benchmark_df``."""
    keyed_df = docs_df.select(
        document_key().alias("key"), F.struct("*").alias("document")
    )
    matches_df = _find_matches(docs_df, benchmark_df, rules, BLOCK_BYTES)
    return keyed_df.join(matches_df, "key", "left_anti").select("document.*")


def _find_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, rules: MatchConfig, block_bytes: int
) -> DataFrame:
    spark = docs_df.sparkSession
    texts_df = docs_df.select(
        document_key().alias("key"), text_or_empty().alias("text")
    )
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    )
    match_dfs = []
    for block in iter_bounded_blocks(items_df, F.octet_length("text") + 8, block_bytes):
        index = spark.sparkContext.broadcast(ItemIndex(block, rules))
        match_dfs.append(
            materialize(
                map_batches(
                    texts_df, functools.partial(_search_batches, index), _MATCHES_SCHEMA
                )
            )
        )
        index.destroy()
    return functools.reduce(
        DataFrame.union, match_dfs or [spark.createDataFrame([], _MATCHES_SCHEMA)]
    )


def _search_batches(
    index: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        if matches := list(index.value.matches(chunk["text"])):
            row_indices, *match_columns = zip(*matches)
            yield [chunk["key"].take(list(row_indices)), *match_columns]


class ItemIndex:
    """Index over a block of benchmark items for sliding-window search.

    A window starts at every word. A lossless prefilter skips windows that share too few bigrams
    with the items to match any. The remaining windows are embedded and hashed, and each item with
    a colliding key is verified by its exact edit distance.
    """

    def __init__(self, items: pa.Table, rules: MatchConfig):
        items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
        texts = items["text"].combine_chunks()
        words, bounds = _split_words(texts)
        has_min_words = (
            np.diff(_split_words(texts, _LETTERS_PER_WORD)[1]) >= rules.min_words
        )
        rng = np.random.default_rng(rules.seed)
        self.rules = rules
        self.item_ids = items["item_id"].to_pylist()
        self.vocabulary = pc.unique(words)
        self.symbols = generate_random_symbols(len(self.vocabulary) + 1, rng)
        word_ids = self._word_ids(words)
        self.items = np.split(word_ids, bounds[1:-1])
        self.word_pairs = _ApproximateKeySet(_hash_bigrams(self.symbols[word_ids]))

        pieces_by_width = defaultdict(list)
        for item_idx, item in enumerate(self.items):
            if has_min_words[item_idx]:
                n_pieces = math.ceil(len(item) / MAX_PIECE_WORDS)
                piece_bounds = [len(item) * n // n_pieces for n in range(n_pieces + 1)]
                for start, end in itertools.pairwise(piece_bounds):
                    piece = (item_idx, start, self.symbols[item[start:end]])
                    pieces_by_width[_window_width(end - start)].append(piece)
        self.tables = [
            _WindowHashTable(width, pieces_by_width[width], rules)
            for width in sorted(pieces_by_width)
        ]

    def matches(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield (text index, item id, item length, edit distance, end word) for each match."""
        words, bounds = _split_words(texts)
        word_ids = self._word_ids(words)
        # Left-pad each text with unknown words so that a window can align with the end of a
        # shortened copy even if the text begins with that copy.
        n_padding = self.rules.max_edits(MAX_PIECE_WORDS)
        symbols = self.symbols[
            np.insert(word_ids, np.repeat(bounds[:-1], n_padding), _UNKNOWN_WORD)
        ]
        symbol_bounds = bounds + n_padding * np.arange(len(bounds))
        bigram_hits = np.zeros(len(symbols) + MAX_PIECE_WORDS, np.int32)
        bigram_hits[1 : len(symbols)] = self.word_pairs.may_hold(_hash_bigrams(symbols))
        bigram_cumsum = np.cumsum(bigram_hits, dtype=np.int32)

        candidates = defaultdict(set)
        for table in self.tables:
            for row, item_idx, start in table.candidates(
                symbols, symbol_bounds, bigram_cumsum
            ):
                candidates[row, item_idx].add(start - n_padding)
        for (row, item_idx), starts in candidates.items():
            item = self.items[item_idx].tolist()
            distance, end = self._verify(
                item, word_ids[bounds[row] : bounds[row + 1]], starts
            )
            if distance <= self.rules.max_edits(len(item)):
                yield row, self.item_ids[item_idx], len(item), distance, end

    def _verify(
        self, item: list[int], text: np.ndarray, starts: set[int]
    ) -> tuple[int, int]:
        """Find the closest passage around any candidate start, searching nearby starts together."""
        margin = 2 * self.rules.max_edits(len(item))
        sorted_starts = np.array(sorted(starts))
        best = (len(item), 0)
        for cluster in np.split(
            sorted_starts, np.flatnonzero(np.diff(sorted_starts) > len(item)) + 1
        ):
            low = max(int(cluster[0]) - margin, 0)
            distance, end = find_closest_passage(
                item, text[low : cluster[-1] + len(item) + margin].tolist()
            )
            best = min(best, (distance, low + end))
        return best

    def _word_ids(self, words: pa.Array) -> np.ndarray:
        return (
            pc.index_in(words, self.vocabulary).fill_null(_UNKNOWN_WORD - 1).to_numpy()
            + 1
        )


class _WindowHashTable:
    """Locality-sensitive hash table for the item pieces that share a window width."""

    def __init__(
        self, width: int, pieces: list[tuple[int, int, np.ndarray]], rules: MatchConfig
    ):
        item_indices, offsets, symbols = zip(*pieces)
        self.item_nos = np.array(item_indices)
        self.offsets = np.array(offsets)
        lengths = sorted(set(map(len, symbols)))
        # Each edit changes at most two of a piece's bigrams.
        self.pairs_needed = {n: n - 1 - 2 * rules.max_edits(n) for n in lengths}
        worst_case_length = max(lengths, key=lambda n: (rules.max_edits(n) / n, n))
        self.family = _build_hash_family(width, worst_case_length, rules)
        self.batch_size = max(_SYMBOLS_PER_EMBEDDING // self.family.coins.size, 1)

        windows = np.array([piece[:width] for piece in symbols])
        batches = np.split(
            windows, range(self.batch_size, len(windows), self.batch_size)
        )
        keys = np.hstack([self.family.keys(batch) for batch in batches]).ravel()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.pieces = (order % len(windows)).astype(np.int32)
        self.key_filter = _ApproximateKeySet(keys)

    def candidates(
        self, symbols: np.ndarray, bounds: np.ndarray, bigram_cumsum: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, estimated item start in the text) for each candidate."""
        starts, rows = self._starts_in_reach(bounds, bigram_cumsum)
        for offset in range(0, len(starts), self.batch_size):
            batch_starts, batch_rows = (
                array[offset : offset + self.batch_size] for array in (starts, rows)
            )
            positions = batch_starts[:, None] + np.arange(self.family.width)
            windows = symbols.take(positions, mode="clip")
            windows[positions >= bounds[batch_rows + 1, None]] = PADDING
            window_idx, piece_idx = self._collisions(windows)
            item_starts = (
                batch_starts[window_idx]
                - bounds[batch_rows[window_idx]]
                - self.offsets[piece_idx]
            )
            yield from zip(
                batch_rows[window_idx].tolist(),
                self.item_nos[piece_idx].tolist(),
                item_starts.tolist(),
            )

    def _starts_in_reach(
        self, bounds: np.ndarray, bigram_cumsum: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_words = bounds[-1]
        span = max(self.pairs_needed) - 1
        max_hits = bigram_cumsum[span : span + n_words] - bigram_cumsum[:n_words]
        starts = np.flatnonzero(max_hits >= min(self.pairs_needed.values()))
        rows = np.searchsorted(bounds, starts, "right") - 1
        is_candidate = np.zeros(len(starts), bool)
        for length, required_hits in self.pairs_needed.items():
            last_word = np.minimum(starts + length, bounds[rows + 1]) - 1
            is_candidate |= (
                bigram_cumsum[last_word] - bigram_cumsum[starts] >= required_hits
            )
        return starts[is_candidate], rows[is_candidate]

    def _collisions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the distinct (window, piece) pairs that share a hash key."""
        keys = self.family.keys(windows).ravel()
        filter_hits = np.flatnonzero(self.key_filter.may_hold(keys))
        low, high = (
            np.searchsorted(self.keys, keys[filter_hits], side)
            for side in ("left", "right")
        )
        counts = high - low
        entries = np.repeat(high - np.cumsum(counts), counts) + np.arange(counts.sum())
        pairs = (
            np.repeat(filter_hits % len(windows), counts) * len(self.offsets)
            + self.pieces[entries]
        )
        return np.divmod(np.unique(pairs), len(self.offsets))


class _ApproximateKeySet:
    """Fast membership filter for well-mixed 64-bit keys. False positives are possible."""

    def __init__(self, keys: np.ndarray):
        n_bits = min(len(keys).bit_length() + 5, 22)
        self.shift = np.uint64(64 - n_bits)
        self.taken = np.zeros(2**n_bits, bool)
        self.taken[keys >> self.shift] = True

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        return self.taken[(keys >> self.shift).view(np.int64)]


@functools.cache
def _build_hash_family(width: int, length: int, rules: MatchConfig) -> HashFamily:
    rng = np.random.default_rng([rules.seed, width])
    n_edits = rules.max_edits(length)
    return HashFamily.for_recall(
        width, length, n_edits, rules.target_recall, rules.sample_size, rng
    )


def _window_width(length: int) -> int:
    return min(
        length,
        math.ceil(
            _WIDTH_GROWTH_FACTOR ** math.floor(math.log(length, _WIDTH_GROWTH_FACTOR))
        ),
    )


def _hash_bigrams(symbols: np.ndarray) -> np.ndarray:
    bigrams = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
    return bigrams * np.uint64(0x9E3779B97F4A7C15)


def _split_words(
    texts: pa.Array, letters_per_word: int = 1
) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into a flat array of lower-case words and each text's offsets into it."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
    )
    unspaced_pattern = (
        rf"[{_IDEOGRAPHS}]\pM*|(?:[{_UNSPACED_LETTERS}]\pM*){{1,{letters_per_word}}}"
    )
    texts = pc.replace_substring_regex(texts, unspaced_pattern, r" \0 ")
    validity, offsets, content = texts.buffers()
    content = pa.py_buffer(content.to_pybytes().translate(_ASCII_TO_SPACE))
    normalized = pa.Array.from_buffers(
        texts.type, len(texts), [validity, offsets, content]
    )
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(normalized))
    return words.flatten(), words.offsets.to_numpy()
