"""Prefix scan over an array, for which Spark has no built-in function."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

StepFunction = Callable[[Column, Column], Column]

# Appending to an array copies it, so long arrays are scanned in chunks of this size.
_SCAN_CHUNK_SIZE = 128


def exclusive_scan(items: Column, initial: Column, step: StepFunction) -> Column:
    """For each item of a non-empty array, return the result of folding ``step`` over the preceding items."""
    chunks = transform(
        sequence(lit(1), size(items), lit(_SCAN_CHUNK_SIZE)),
        lambda start: F.slice(items, start, _SCAN_CHUNK_SIZE),
    )
    chunk_initial_states = _scan(
        chunks, initial, lambda state, chunk: aggregate(chunk, state, step)
    )
    return flatten(
        zip_with(
            chunks, chunk_initial_states, lambda chunk, state: _scan(chunk, state, step)
        )
    )


def _scan(items: Column, initial: Column, step: StepFunction) -> Column:
    return aggregate(
        items,
        array(initial),
        lambda states, item: concat(states, array(step(element_at(states, -1), item))),
        lambda states: F.slice(states, 1, size(states) - 1),
    )
