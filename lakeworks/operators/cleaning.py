"""Standard record clean-up steps, each a built-in DataFrame operation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame


def clean_records(df: DataFrame, fill: Mapping[str, object], replace: Mapping[str, str],
                  keep: Column, columns: Sequence[str]) -> DataFrame:
    """De-duplicate, drop all-NULL rows, fill NULLs, replace whole values, filter, project.

    The steps run in that order.  Replacement applies to every column of the
    value's type; rows that were distinct before the projection stay separate.
    """
    out = df.dropDuplicates().na.drop(how="all").na.fill(dict(fill))
    if replace:
        out = out.na.replace(dict(replace))
    return out.filter(keep).select(*columns)
