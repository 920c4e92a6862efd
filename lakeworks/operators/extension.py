"""Extension points for user-supplied Python functions.

Four shapes, each on Spark's Arrow-based Python paths: a vectorised per-row
function (``pandas_udf``), a per-partition batch function (``mapInArrow``), a
row-to-rows table function (Arrow UDTF with a lateral join) and a per-group
function (``applyInPandas``).  Built-in expressions remain the fast path; these
are for logic that cannot be written with them.

Functions defined in this package are serialised by value, so Python workers
do not need the package installed or on their path; user functions from other
modules must be importable on the workers (e.g. shipped with ``--py-files``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import lakeworks

cloudpickle.register_pickle_by_value(lakeworks)


def map_values(fn: Callable[[pd.Series], pd.Series], return_type: str) -> Callable[..., Column]:
    """Wrap a Series -> Series function as a vectorised column function."""
    return F.pandas_udf(fn, return_type)


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Run ``fn`` on every Arrow record batch of every partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield fn(batch)
    return df.mapInArrow(run, schema)


def flat_map(df: DataFrame, handler: type, return_type: str, args: Sequence[str]) -> DataFrame:
    """Expand every row into zero or more rows with a table function class.

    ``handler.eval(*values)`` yields tuples of ``return_type``; the output keeps
    the input columns next to the generated ones.
    """
    table_fn = F.udtf(handler, returnType=return_type, useArrow=True)
    return df.lateralJoin(table_fn(*[F.col(a).outer() for a in args]))


def map_groups(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
               schema: str, small_groups: bool = False) -> DataFrame:
    """Run ``fn`` once per group; every group must fit in one task's memory.

    With ``small_groups`` the groups of a task are read in key order, many to an Arrow
    batch, which avoids a JVM-Python round trip per group.  A task holds one batch and
    the group that it ends in.
    """
    if not small_groups:
        return df.groupBy(*keys).applyInPandas(fn, schema)
    key_list = list(keys)

    def same_group(a: pd.DataFrame, b: pd.DataFrame) -> bool:
        return len(pd.concat([a[key_list].tail(1), b[key_list].head(1)]).drop_duplicates()) == 1

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_group: list[pd.DataFrame] = []
        for frame in frames:
            groups = [group for _, group in frame.groupby(key_list, sort=False, dropna=False)]
            if open_group and groups and same_group(open_group[-1], groups[0]):
                open_group.append(groups.pop(0))
            if groups:
                closed = [pd.concat(open_group)] if open_group else []
                open_group = [groups.pop()]
                if closed or groups:
                    yield pd.concat([fn(group) for group in closed + groups], ignore_index=True)
        if open_group:
            yield fn(pd.concat(open_group))

    return df.repartition(*key_list).sortWithinPartitions(*key_list).mapInPandas(run, schema)
