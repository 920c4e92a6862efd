"""SimHash fingerprints and an exact join of those that differ in few bits.

The join is a vantage-point tree.  A tree fitted on a bounded sample deals the distinct
fingerprints out to leaves by their Hamming distance to vantage points; by the triangle
inequality a fingerprint near a boundary may have partners beyond it, so a copy visits
that side too.  Each leaf goes on splitting in the same way until it is small enough to
compare all its members.  Sampling only shapes the tree: every pair is found.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.components import forest, smallest_members
from lakeworks.llm.rows import map_rows
from lakeworks.llm.storage import stored

LEAF = 4_000  # fingerprints that one leaf is meant to hold
SAMPLE = 50_000  # fingerprints that shape the tree
_BRUTE = 1 << 21  # comparisons made at once


def fingerprint(data: bytes, shingle: int) -> int:
    """The SimHash of a text in UTF-8 as a signed 64-bit integer; 0 for a text without words."""
    import xxhash

    words = data.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    width = min(shingle, len(words))
    starts = np.concatenate(([0], ends))[:len(words) - width + 1].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    stops = (ends[width - 1:] - 1).tolist()
    for at in range(0, len(starts), 1 << 16):
        hashes = np.array([digest(joined[a:b], 42) for a, b in
                           zip(starts[at:at + (1 << 16)], stops[at:at + (1 << 16)])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    found = np.packbits(2 * ones > len(starts), bitorder="little")
    return int(found.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row; a NULL text has no words."""
    return map_rows(docs.select("doc_id", F.col("text").cast("binary")),
                    lambda rows: ((i, fingerprint(t or b"", shingle)) for i, t in rows),
                    "doc_id bigint, fingerprint bigint")


def _distance(points: np.ndarray, vantage: int) -> np.ndarray:
    return np.bitwise_count(points ^ np.uint64(vantage))


def grow(sample: np.ndarray, leaf: float) -> list[tuple[int, int, int, int]]:
    """A vantage-point tree as (vantage point, radius, inner node, outer node); -1 marks a leaf's sides."""
    nodes: list = []

    def add(points: np.ndarray) -> int:
        at = len(nodes)
        nodes.append((0, -1, -1, -1))
        if len(points) > leaf:
            vantage = int(points[0])
            d = _distance(points, vantage)
            radius = int(np.median(d))
            inside = d <= radius
            if 0 < inside.sum() < len(points):
                nodes[at] = (vantage, radius, add(points[inside]), add(points[~inside]))
        return at

    add(sample)
    return nodes


def _sides(points: np.ndarray, home: np.ndarray, vantage: int, radius: int, reach: int):
    """For the inner and the outer side: who goes there, and whether it lives there.

    Of two partners on different sides the inner one visits the outer one.
    """
    d = _distance(points, vantage).astype(np.int64)
    inner = np.where(home, d <= radius, d - reach <= radius)
    outer = d + reach > radius
    return (inner, home[inner]), (outer, home[outer] & (d[outer] > radius))


def deal(points: np.ndarray, nodes: list, reach: int):
    """Yield (leaf, its fingerprints, whether each lives there) for a batch of fingerprints."""
    todo = [(0, points, np.ones(len(points), bool))]
    while todo:
        at, here, home = todo.pop()
        vantage, radius, inner, outer = nodes[at]
        if inner < 0:
            yield at, here, home
            continue
        for node, (who, lives) in zip((inner, outer), _sides(here, home, vantage, radius, reach)):
            if who.any():
                todo.append((node, here[who], lives))


def near_pairs(points: np.ndarray, home: np.ndarray, reach: int):
    """Positions of all pairs within ``reach`` bits of which one at least lives here."""
    todo, tries = [(np.arange(len(points)), home, 0)], 8
    while todo:
        ids, lives, failed = todo.pop()
        own = np.flatnonzero(lives)
        if not len(own):
            continue
        if len(own) * len(ids) > _BRUTE and failed < tries:
            vantage = int(points[ids[own[failed * len(own) // tries]]])
            radius = int(np.median(_distance(points[ids[own]], vantage)))
            sides = _sides(points[ids], lives, vantage, radius, reach)
            if all(len(k) < 0.9 * len(ids) for _, k in sides):
                todo += [(ids[who], k, 0) for who, k in sides]
            else:
                todo.append((ids, lives, failed + 1))
            continue
        step = max(1, _BRUTE // len(ids))
        for at in range(0, len(own), step):
            mine = ids[own[at:at + step]]
            a, b = np.nonzero(np.bitwise_count(points[mine][:, None] ^ points[ids][None]) <= reach)
            apart = mine[a] != ids[b]
            yield mine[a[apart]], ids[b[apart]]


def link_fingerprints(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (column ``key``) within ``max_bits`` of each other.

    Each leaf reports a spanning forest of its pairs, never the pairs themselves.
    """
    count = distinct.count()
    sample = distinct.orderBy(F.xxhash64("key"), "key").limit(SAMPLE).collect()
    points = np.array([r.key for r in sample], np.int64).view(np.uint64)
    nodes = grow(points, max(16.0, LEAF * len(points) / max(1, count)))

    def spread(batches):
        for frame in batches:
            for leaf, who, home in deal(frame["key"].to_numpy(np.int64).view(np.uint64), nodes, max_bits):
                yield pd.DataFrame({"leaf": np.int32(leaf), "key": who.view(np.int64), "home": home})

    def join(group: pd.DataFrame) -> pd.DataFrame:
        keys = group["key"].to_numpy(np.int64)
        a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for x, y in near_pairs(keys.view(np.uint64), group["home"].to_numpy(bool), max_bits):
            a, b = forest(np.concatenate([a, x]), np.concatenate([b, y]), len(keys))
        return pd.DataFrame({"a": keys[a], "b": keys[b]})

    dealt = distinct.select("key").mapInPandas(spread, "leaf int, key bigint, home boolean")
    return dealt.groupBy("leaf").applyInPandas(join, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    ``component_id`` is the smallest doc_id reachable over links of at most ``max_bits``
    differing bits, the row's own included.  Texts without words share fingerprint zero.
    """
    marked = stored(fingerprints(docs, shingle))
    classes = stored(marked.groupBy(F.col("fingerprint").alias("key")).agg(F.min("doc_id").alias("first")))
    components = smallest_members(classes, link_fingerprints(classes, max_bits))
    return marked.join(components, marked.fingerprint == components.key).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
