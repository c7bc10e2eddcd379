"""Locality-sensitive hashing for edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each
step emits the current symbol, then advances or stays based on a hash of the step and symbol. Walks
over two similar sequences realign soon after each edit, so their outputs are close in Hamming
distance. A few sampled positions of the output form a hash key (Zhang and Zhang, 2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Pads a window past the end of its text. It always hashes to 0, so a walk never advances past it.
PADDING = 0
SAMPLES_PER_WALK = 8
_WALKS_PER_ATTEMPT = 4
_NUM_TRIALS = 1000
_STEPS_PER_SYMBOL = 2


@dataclass(frozen=True)
class HashFamily:
    """LSH family of random walks and sampled positions for windows of ``width`` 32-bit symbols."""

    width: int
    coins: (
        np.ndarray
    )  # Hash multipliers that decide when to advance, indexed by (walk, step).
    positions: (
        np.ndarray
    )  # Sampled output positions, indexed by (walk, sample, offset in sample).
    weights: (
        np.ndarray
    )  # Same shape as positions; used to combine a sample into one hash key.

    @classmethod
    def draw(
        cls, width: int, n_walks: int, sample_size: int, random: np.random.Generator
    ) -> HashFamily:
        """Generate a random hash family, sampling positions uniformly from each walk.

        Walks rarely realign after a long run of edits, so a sample must be able to fall entirely on
        one side of the run.
        """
        n_steps = _STEPS_PER_SYMBOL * width
        shape = (n_walks, SAMPLES_PER_WALK, sample_size)
        positions = random.integers(0, n_steps, shape)
        multipliers = random.integers(
            0, 2**32, (n_walks, n_steps), np.uint32
        ) | np.uint32(1)
        return cls(
            width, multipliers, positions, random.integers(0, 2**64, shape, np.uint64)
        )

    @classmethod
    def for_recall(
        cls,
        width: int,
        length: int,
        n_edits: int,
        recall: float,
        sample_size: int,
        random: np.random.Generator,
    ) -> HashFamily:
        """Build a family with enough walks to match sequences of ``length`` after ``n_edits`` edits.

        Walks are added until simulated pairs reach the target ``recall``, reserving half of the
        allowed misses as a margin for sampling error. The target must be met for each edit type:
        scattered edits, and one deleted, inserted or replaced run. An edited copy must match in the
        window aligned with its start or, for a run of edits, with either its start or its end.
        """
        families: list[HashFamily] = []
        for edit_fn in (_apply_random_edits, _delete_run, _insert_run, _replace_run):
            originals = generate_random_symbols((_NUM_TRIALS, length), random)
            edited_copies = [
                edit_fn(row, n_edits, random) for row in originals.tolist()
            ]
            windows = np.stack(
                [_get_boundary_windows(copy, length, random) for copy in edited_copies],
                axis=1,
            )
            n_windows = 1 if edit_fn is _apply_random_edits else 2
            originals, windows, n_tried = (
                originals[:, :width],
                windows[:n_windows, :, :width],
                0,
            )
            while len(originals) > _NUM_TRIALS * (1 - recall) / 2:
                if n_tried == len(families):
                    families.append(
                        cls.draw(width, _WALKS_PER_ATTEMPT, sample_size, random)
                    )
                original_keys, *window_keys = map(
                    families[n_tried].keys, (originals, *windows)
                )
                is_missed = (original_keys != np.array(window_keys)).all(axis=(0, 1))
                originals, windows, n_tried = (
                    originals[is_missed],
                    windows[:, is_missed],
                    n_tried + 1,
                )
        arrays = zip(
            *((family.coins, family.positions, family.weights) for family in families)
        )
        return cls(width, *map(np.concatenate, arrays))

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the CGK embeddings as an array of symbols indexed by (step, walk, window)."""
        symbols = np.pad(windows, ((0, 0), (0, 1)), constant_values=PADDING).ravel()
        n_walks, n_steps = self.coins.shape
        offsets = np.tile(np.arange(len(windows)) * (self.width + 1), (n_walks, 1))
        embeddings = np.empty((n_steps, *offsets.shape), np.uint32)
        for step in range(n_steps):
            symbols.take(offsets, out=embeddings[step], mode="clip")
            offsets += embeddings[step] * self.coins[:, step, None] >= 2**31
        return embeddings

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return hash keys with one row per sample and one column per window."""
        embeddings = self.embed(windows)
        walk_indices = np.arange(len(self.coins))[:, None]
        keys = np.zeros((*self.positions.shape[:2], len(windows)), np.uint64)
        for offset in range(self.positions.shape[2]):
            keys += (
                embeddings[self.positions[..., offset], walk_indices]
                * self.weights[..., offset, None]
            )
        return keys.reshape(-1, len(windows))


def generate_random_symbols(
    shape: int | tuple[int, ...], random: np.random.Generator
) -> np.ndarray:
    """Generate uniformly random 32-bit symbols suitable for hashing, excluding ``PADDING``."""
    return random.integers(PADDING + 1, 2**32, shape, np.uint32)


def find_closest_passage(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``.

    Each column of the edit distance matrix is stored as bit vectors of deltas (Myers, 1999).
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    last_bit = len(pattern) - 1
    full_mask = (2 << last_bit) - 1
    vertical_pos = full_mask
    vertical_neg = 0
    distance = len(pattern)
    best_match = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += (horizontal_pos >> last_bit & 1) - (horizontal_neg >> last_bit & 1)
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & full_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & full_mask
        if distance < best_match[0]:
            best_match = (distance, end)
    return best_match


def _get_boundary_windows(
    symbols: list[int], length: int, random: np.random.Generator
) -> np.ndarray:
    """Return the first and last ``length`` symbols, padded with random context if too short."""
    prefix, suffix = generate_random_symbols((2, length), random).tolist()
    return np.array(
        [(symbols + suffix)[:length], (prefix + symbols)[-length:]], np.uint32
    )


def _apply_random_edits(
    original: list[int], n_edits: int, random: np.random.Generator
) -> list[int]:
    """Substitute, insert or delete symbols at distinct random positions."""
    symbols = list(original)
    positions = np.sort(random.permutation(len(symbols))[:n_edits])[::-1].tolist()
    new_symbols = generate_random_symbols(n_edits, random).tolist()
    for position, symbol in zip(positions, new_symbols):
        symbols[position : position + 1] = ([symbol], [symbol, symbols[position]], [])[
            symbol % 3
        ]
    return symbols


def _delete_run(
    original: list[int], n_edits: int, random: np.random.Generator
) -> list[int]:
    return _splice(original, n_edits, 0, random)


def _insert_run(
    original: list[int], n_edits: int, random: np.random.Generator
) -> list[int]:
    return _splice(original, 0, n_edits, random)


def _replace_run(
    original: list[int], n_edits: int, random: np.random.Generator
) -> list[int]:
    return _splice(original, n_edits, n_edits, random)


def _splice(
    original: list[int], n_deleted: int, n_inserted: int, random: np.random.Generator
) -> list[int]:
    """Replace ``n_deleted`` symbols at a random position with ``n_inserted`` random symbols."""
    start = random.integers(len(original) - n_deleted + 1)
    return (
        original[:start]
        + generate_random_symbols(n_inserted, random).tolist()
        + original[start + n_deleted :]
    )
