"""Near-duplicate vectors within groups, by int8 tile products with exact error bounds.

Vectors are scaled to length one and rounded to int8.  The product of two rounded vectors
differs from the true cosine by no more than their rounding errors allow, so most pairs
are settled by integer products of whole tiles; only pairs whose bound straddles the
threshold are computed again in double precision.  Equal vectors are compared once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.components import forest, smallest_members
from lakeworks.llm.storage import stored

TILE = 2_048  # vectors on one side of a tile
_EXACT_DIMS = 1_024  # int8 products of so many components add up exactly in single precision
_SLACK = 1e-9  # covers the rounding of the bounds themselves


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes of unit vectors, the scale of each, and the length of each rounding error."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def close_pairs(x: np.ndarray, y: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in x, in y) of all pairs whose cosine is at least ``threshold``."""
    x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (x, y))
    (p, sp, ep), (q, sq, eq) = quantise(x), quantise(y)
    product = np.zeros((len(x), len(y)))
    for d in range(0, x.shape[1], _EXACT_DIMS):
        product += p[:, d:d + _EXACT_DIMS].astype(np.float32) @ q[:, d:d + _EXACT_DIMS].T.astype(np.float32)
    product *= sp[:, None]
    product *= sq
    bound = ep[:, None] + (1 + ep[:, None]) * eq + _SLACK
    sure = product - bound >= threshold
    a, b = np.nonzero((product + bound >= threshold) & ~sure)
    hit = np.concatenate([np.einsum("ij,ij->i", x[a[i:i + 65536]], y[b[i:i + 65536]]) >= threshold
                          for i in range(0, len(a), 65536)] or [np.zeros(0, bool)])
    sure[a[hit], b[hit]] = True
    return np.nonzero(sure)


def near_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Per row: ``vec_id``, ``n_links``, ``component_id`` and ``kept`` (it is its component's smallest id).

    Only vectors with equal, non-NULL ``label`` are compared.  A vector that is NULL, zero or
    of another dimension, or that holds NULL or non-finite components, links with nothing.
    """
    usable = (F.col("label").isNotNull() & F.coalesce(
        F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))
        & F.coalesce(F.exists("embedding", lambda v: v != 0), F.lit(False)))
    rows = vectors.select("vec_id", "label", "embedding", usable.alias("usable"))
    keyed = rows.select("vec_id", "label", "embedding", F.when(
        F.col("usable"), F.xxhash64("label", "embedding")).alias("key"))
    classes = stored(keyed.filter("key is not null").groupBy("key").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"),
        F.count("*").alias("copies"), F.min("vec_id").alias("first")))
    size = F.size("embedding")
    tiles = classes.groupBy("label", size.alias("dims")).agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    placed = (classes.withColumn("dims", size).join(tiles, ["label", "dims"])
              .withColumn("own", F.pmod(F.xxhash64("key"), F.col("tiles")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
              .select("label", "dims", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                      "own", "key", "copies", "embedding"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        left = (group["own"] == group["i"]).to_numpy()
        whole = np.stack(group["embedding"].to_numpy()).astype(np.float64)
        keys, copies = group["key"].to_numpy(), group["copies"].to_numpy()
        here, there = np.flatnonzero(left), np.flatnonzero(group["own"] == group["j"])
        a, b = close_pairs(whole[here], whole[there], threshold) if len(here) and len(there) else ([], [])
        a, b = here[a], there[b]
        a, b = a[a != b], b[a != b]
        links = np.bincount(a, copies[b], len(keys))
        if group["i"].iloc[0] != group["j"].iloc[0]:
            links += np.bincount(b, copies[a], len(keys))
        root = np.arange(len(keys))
        hung, top = forest(a, b, len(keys))
        root[hung] = top
        linked = links > 0
        return pd.DataFrame({"key": keys[linked], "links": links[linked].astype(np.int64), "root": keys[root[linked]]})

    found = stored(placed.groupBy("label", "dims", "i", "j").applyInPandas(
        compare, "key bigint, links bigint, root bigint"))
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    components = smallest_members(classes, found.select(F.col("key").alias("a"), F.col("root").alias("b")))
    known = classes.select("key", "copies").join(components, "key").join(links, "key", "left")
    component = F.coalesce("component_id", "vec_id")
    return keyed.join(known, "key", "left").select(
        "vec_id", (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
