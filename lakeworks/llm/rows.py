"""Row-wise Python over Arrow batches, and caches that outlive a task."""

from __future__ import annotations

import ctypes
import sys
import types
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_READ_ROWS = 256
_WRITE_ROWS = 4096
_WRITE_VALUES = 1 << 20


def _worker_state() -> types.ModuleType:
    return sys.modules.setdefault("_lakeworks_worker_state", types.ModuleType("_lakeworks_worker_state"))


def worker_cache(name: str, make: Callable[[], object]) -> object:
    """An object built once per Python worker process and kept between the tasks of a stage."""
    state = _worker_state()
    if not hasattr(state, name):
        setattr(state, name, make())
    return getattr(state, name)


@contextmanager
def tidy_worker() -> Iterator[None]:
    """Free what this worker process has cached for other stages, and return unused memory after the task.

    Workers outlive their tasks, also while they wait for the next, and several share an executor's memory.
    """
    from pyspark import TaskContext

    state, stage = vars(_worker_state()), TaskContext.get().stageId()
    if state.get("stage") != stage:
        for name in [n for n in state if not n.startswith("__")]:
            del state[name]
        state["stage"] = stage
    try:
        yield
    finally:
        pa.default_memory_pool().release_unused()
        with suppress(OSError, AttributeError):  # other C libraries than glibc have no such call
            ctypes.CDLL(None).malloc_trim(0)


def tidy(fn: Callable[[Iterator], Iterable]) -> Callable[[Iterator], Iterator]:
    """``fn`` within :func:`tidy_worker`."""
    def run(batches):
        with tidy_worker():
            yield from fn(batches)

    return run


def batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, a few hundred in memory at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, _READ_ROWS):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, _READ_ROWS).columns))


def map_rows(df: DataFrame, fn: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """Run ``fn`` (row tuples in, row tuples out) on each partition."""
    fields = StructType.fromDDL(schema)

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(fields)

        def batch(rows):
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

        held: list[tuple] = []
        size = 0
        with tidy_worker():
            for row in fn(batch_rows(batches)):
                held.append(row)
                size += sum(len(v) for v in row if isinstance(v, (str, bytes, list)))
                if len(held) >= _WRITE_ROWS or size >= _WRITE_VALUES:
                    yield batch(held)
                    held, size = [], 0
            if held:
                yield batch(held)
            held = []

    return df.mapInArrow(run, fields)
