"""Add or replace fields of nested structs addressed by dotted paths.

All new values are computed from the input row in one ``select``, so updates
never see each other's results (two fields can be swapped).  Existing fields
keep their position; new fields are appended to their parent; a missing or
NULL parent on a written path becomes a struct whose other fields are NULL.
Structs that are not on a written path, arrays and maps pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def _tree(updates: Mapping[str, Column]) -> dict:
    tree: dict = {}
    for path, value in updates.items():
        parts = path.split(".")
        if any(not p for p in parts):
            raise ValueError(f"bad path {path!r}")
        node = tree
        for depth, part in enumerate(parts):
            if depth == len(parts) - 1:
                if part in node:
                    raise ValueError(f"path {path!r} overlaps another path")
                node[part] = value
            else:
                child = node.setdefault(part, {})
                if not isinstance(child, dict):
                    raise ValueError(f"path {path!r} overlaps another path")
                node = child
    return tree


def _build(current: Column | None, dtype: DataType | None, node, path: str) -> Column:
    if isinstance(node, Column):
        return node
    if dtype is not None and not isinstance(dtype, StructType):
        raise ValueError(f"{path!r} is a {dtype.simpleString()}, not a struct")
    existing = list(dtype.fields) if dtype is not None else []
    names = {f.name for f in existing}
    fields = []
    for f in existing:
        sub = current.getField(f.name)
        if f.name in node:
            fields.append(_build(sub, f.dataType, node[f.name], f"{path}.{f.name}").alias(f.name))
        else:
            fields.append(sub.alias(f.name))
    for name, child in node.items():
        if name not in names:
            fields.append(_build(None, None, child, f"{path}.{name}").alias(name))
    return F.struct(*fields)


def update_fields(df: DataFrame, updates: Mapping[str, Column]) -> DataFrame:
    """Apply ``{dotted path: Column}`` to ``df`` and return the new DataFrame.

    Raises ``ValueError`` for overlapping paths (one a prefix of another) and
    for a path that runs through a field that is not a struct.
    """
    tree = _tree(updates)
    top = {f.name: f for f in df.schema.fields}
    cols = []
    for f in df.schema.fields:
        if f.name in tree:
            cols.append(_build(F.col(f"`{f.name}`"), f.dataType, tree[f.name], f.name).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    for name, node in tree.items():
        if name not in top:
            cols.append(_build(None, None, node, name).alias(name))
    return df.select(*cols)
