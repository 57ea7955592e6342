"""Column expressions that stay fast on very long texts and arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    ceil,
    length,
    lit,
    lower,
    octet_length,
    sequence,
    size,
    sqrt,
    transform,
    translate,
    when,
)

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per array element inside ``func``."""
    return transform(array(value), func)[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def indices(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def array_drop_indices(items: Column, drop_indices: Column) -> Column:
    """Remove the elements at ``drop_indices`` from the array ``items`` in linear time."""
    return bind_once(
        items,
        lambda xs: transform(
            array_except(indices(size(xs)), drop_indices), lambda i: xs[i]
        ),
    )


def reduce_array(items: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Aggregate a non-empty array with an associative ``combine`` function.

    Spark copies the accumulator at every step. Reducing chunks of sqrt(n) elements first, and then the
    partial results, avoids quadratic cost when the accumulator grows.
    """

    def reduce(xs: Column) -> Column:
        return aggregate(F.slice(xs, 2, size(xs)), xs[0], combine)

    def reduce_chunks(xs: Column) -> Column:
        chunk_size = ceil(sqrt(size(xs))).cast("int")
        starts = sequence(lit(1), size(xs), chunk_size)
        return transform(
            starts, lambda start: bind_once(F.slice(xs, start, chunk_size), reduce)
        )

    return bind_once(bind_once(items, reduce_chunks), reduce)
