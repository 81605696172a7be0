"""Array expressions that are not built into Spark."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def exclusive_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the exclusive prefix scan of an integer array, starting from zero.

    Appending to an array copies it, so only the prefix at the start of each block is appended.
    """

    def scan(values: Column) -> Column:
        def fold_block(block: Column, length: Column | int, initial: Column) -> Column:
            return F.aggregate(
                F.slice(values, block * _BLOCK_SIZE + 1, length), initial, combine
            )

        def prefix_at(index: Column, block_prefixes: Column) -> Column:
            block = (index / _BLOCK_SIZE).cast("int")
            return fold_block(block, index % _BLOCK_SIZE, block_prefixes[block])

        block_prefixes = F.aggregate(
            F.sequence(F.lit(0), (F.size(values) / _BLOCK_SIZE).cast("int")),
            F.array(F.lit(0)),
            lambda acc, block: F.concat(
                acc, F.array(fold_block(block, _BLOCK_SIZE, acc[block]))
            ),
        )
        return let(
            block_prefixes,
            lambda prefixes: F.transform(values, lambda _, i: prefix_at(i, prefixes)),
        )

    return let(numbers, scan)
