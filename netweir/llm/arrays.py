"""Building blocks for SQL expressions over the arrays of one row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    sqrt,
    transform,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often the body uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """0, followed by the running sum or maximum of an array of non-negative integers.

    Appending to an array copies it. Working in blocks keeps that cheap for the longest arrays too.
    """

    def scan(items: Column) -> Column:
        return aggregate(
            items,
            array(lit(0)),
            lambda done, item: array_append(done, combine(element_at(done, -1), item)),
        )

    def scan_blocks(items: Column) -> Column:
        width = sqrt(size(items)).cast("int") + 16
        starts = sequence(lit(1), size(items) + 1, width)
        return transform(starts, lambda start: scan(F.slice(items, start, width)))

    def carry_over(blocks: Column) -> Column:
        def raised(block: Column, carry: Column) -> Column:
            return transform(
                F.slice(block, 2, size(block) - 1), lambda item: combine(carry, item)
            )

        carries = scan(transform(blocks, lambda block: element_at(block, -1)))
        return array_prepend(
            flatten(zip_with(blocks, F.slice(carries, 1, size(blocks)), raised)), 0
        )

    return let(let(values, scan_blocks), carry_over)
