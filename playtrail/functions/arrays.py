"""Array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_MIN_BLOCK_SIZE = 16


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def projection_barrier(*columns: Column) -> Column:
    """Wrap named columns for a ``select`` so downstream operators do not recompute them.

    Spark inlines a projection's expressions into subsequent filters and projections, but it does
    not inline across a generator.
    """
    return F.inline(F.array(F.struct(*columns)))


def array_scan(
    items: Column,
    initial_state: Column,
    step: Callable[[Column, Column], Column],
    stop_at: int | None = None,
) -> Column:
    """Return the running integer states of a fold: ``initial_state``, then one per item.

    The array ends early at the first state that reaches ``stop_at``. Appending to an array copies
    it, so a long input is folded in blocks of about the square root of its length.
    """

    def extend_unless_stopped(states: Column, extended_states: Column) -> Column:
        if stop_at is None:
            return extended_states
        return F.when(F.element_at(states, -1) < stop_at, extended_states).otherwise(
            states
        )

    def scan_item(states: Column, item: Column) -> Column:
        return extend_unless_stopped(
            states, F.array_append(states, step(F.element_at(states, -1), item))
        )

    def fold_blocks(array: Column) -> Column:
        block_size = F.greatest(
            F.lit(_MIN_BLOCK_SIZE), F.sqrt(F.size(array)).cast("int")
        )

        def scan_block(states: Column, offset: Column) -> Column:
            block_states = F.aggregate(
                F.slice(array, offset + 1, block_size),
                F.slice(states, -1, 1),
                scan_item,
            )
            return extend_unless_stopped(
                states, F.concat(states, F.slice(block_states, 2, block_size))
            )

        initial_states = F.array(initial_state).cast("array<bigint>")
        return F.aggregate(
            F.sequence(F.lit(0), F.size(array), block_size), initial_states, scan_block
        )

    return let(items, fold_blocks)


def format_vector(vector: Column) -> Column:
    """Format a numeric array as a string such as ``[1,1,0]``, for formats without array support."""
    return F.to_json(vector)


def format_path(codes: Column) -> Column:
    """Format an array of event codes as a string such as ``1>2>4``."""
    return F.array_join(codes.cast("array<string>"), ">")
