"""64-bit names of strings, computed in numpy and emitted as columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.rows import batch_rows, tidy_worker

_FLUSH_ROWS = 100_000
_TEXT_BYTES = 1 << 19
_WORDS = 22  # most binary digits of a name that pick a 64-bit word of a bit table, which so has up to 32 MiB
_STEP = 0x9E3779B97F4A7C15


def name_of(*parts: np.ndarray) -> np.ndarray:
    """One 64-bit name for each tuple of names."""
    total = parts[0] * np.uint64(_STEP)
    for i, part in enumerate(parts[1:], 2):
        total += part * np.uint64((_STEP ** i | 1) & 0xFFFFFFFFFFFFFFFF)
    total ^= total >> np.uint64(29)
    total *= np.uint64(0xC2B2AE3D27D4EB4F)
    total ^= total >> np.uint64(32)
    return total


def grouped(rows: Iterable[tuple]) -> Iterator[tuple[list, ...]]:
    """Rows put together until their last columns hold half a megabyte, as one list for each column."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1])
        if size >= _TEXT_BYTES:
            yield tuple(map(list, zip(*held)))
            held, size = [], 0
    if held:
        yield tuple(map(list, zip(*held)))


def bit_table(names: DataFrame) -> np.ndarray:
    """A table of bounded size that says of any name whether ``names`` (``name``) may hold it: see :func:`may_hold`.

    It has at least 16 bits for each name, as long as that takes no more than 32 MiB.
    """
    digits = min(_WORDS, max(1, (names.count() // 4).bit_length()))
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(name, {64 - digits - 6}) & 63 AS int))")
    words = names.groupBy(F.shiftrightunsigned("name", 64 - digits).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << digits, np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def may_hold(table: np.ndarray, names: np.ndarray) -> np.ndarray:
    """True for every name in the table, and for few others while the table is not crowded."""
    digits = len(table).bit_length() - 1
    return (table[names >> np.uint64(64 - digits)] >> (names >> np.uint64(64 - digits - 6) & np.uint64(63)) & np.uint64(1)) > 0


def holders(rows: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """The ``rows`` whose name in ``column`` is in ``names`` (``name``), and few others.

    A join that follows has only these to move, however many ``names`` there are.
    """
    table = rows.sparkSession.sparkContext.broadcast(bit_table(names))

    @F.arrow_udf("boolean")
    def held(found: pa.Array) -> pa.Array:
        return pa.array(may_hold(table.value, found.to_numpy(zero_copy_only=False).view(np.uint64)))

    return rows.filter(held(column))


def emit(rows: DataFrame, find: Callable[..., Iterable[tuple]], schema: str, together: bool = False) -> DataFrame:
    """Rows of 64-bit integers: ``find(*row)`` yields tuples of arrays in the order of ``schema``.

    With ``together``, ``find`` gets the lists of :func:`grouped`, which spares short texts a call each.
    """
    def every(batches):
        for row in grouped(batch_rows(batches)) if together else batch_rows(batches):
            yield from find(*row)

    return emit_batches(rows, every, schema)


def emit_batches(rows: DataFrame, find: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]], schema: str) -> DataFrame:
    """Like :func:`emit`, but ``find`` gets all Arrow batches of a partition."""
    names = [c.split()[0] for c in schema.split(", ")]

    def batch(held):
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).view(np.int64)) for c in zip(*held)], names)

    def run(batches):
        held, size = [], 0
        with tidy_worker():
            for found in find(batches):
                held.append(found)
                size += len(found[0])
                if size > _FLUSH_ROWS:
                    yield batch(held)
                    held, size = [], 0
            if held:
                yield batch(held)
            held = []

    return rows.mapInArrow(run, schema)
