"""Hard negatives for contrastive training: close to an anchor, but clearly less so than its positives.

Every search is a threshold join of anchors with all rows.  Vectors are cut into blocks
of components, each with an inverted list of the rows indexed there; a row's last blocks
are left out where their norm cannot reach the threshold on its own.  Partial scores
add up block by block, and a pair is dropped once the norms that remain cannot lift it to
the threshold.  Thresholds start high and are lowered only for windows that stay unfilled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.storage import stored
from lakeworks.operators.ranking import top_k_per_group

CHUNK = 8192  # anchors that are sent to the executors at once
_BLOCK = 16  # components
_PAIRS = 1 << 18  # pairs of a row and an anchor looked at together
_SLACK = 1 + 1e-9  # keeps rounded norms above the exact ones
_FOUND = "anchor_id bigint, positive_id bigint, found_id bigint, score bigint"


def vectors(column: pa.Array, width: int = 0) -> np.ndarray:
    """Lists of whole numbers as rows of doubles; shorter lists are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), max(width, sizes.max(initial=1))))
    before = np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - before] = values
    return out


def rest_norms(x: np.ndarray) -> np.ndarray:
    """For each block of components, the norm of a row from that block on; the last entry is zero."""
    squares = np.add.reduceat(x * x, np.arange(0, x.shape[1], _BLOCK), axis=1)
    norms = np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]) * _SLACK
    return np.hstack([norms, np.zeros((len(x), 1))]).T


def close_pairs(rows: np.ndarray, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and inner products of all pairs of a row and an anchor that reach the anchor's ``least``."""
    row_rest, anchor_rest = rest_norms(rows), rest_norms(anchors)
    # How many blocks of a row are indexed: the others together stay below every threshold.
    indexed = (row_rest * anchor_rest.max(axis=1, initial=0)[:, None] >= least.min(initial=np.inf)).sum(axis=0)
    indexed = np.minimum(indexed, len(row_rest) - 1)
    listed = np.flatnonzero(indexed)
    partial = rows[listed, :_BLOCK] @ anchors[:, :_BLOCK].T
    at, j = np.nonzero(partial + np.outer(row_rest[1, listed], anchor_rest[1]) >= least)
    i, score = listed[at], partial[at, j]
    for block in range(1, len(row_rest) - 1):
        part = slice(block * _BLOCK, (block + 1) * _BLOCK)
        more = np.flatnonzero(indexed[i] > block)
        score[more] += np.einsum("pc,pc->p", rows[i[more], part], anchors[j[more], part])
        rest = np.minimum(block + 1, indexed[i])
        able = score + row_rest[rest, i] * anchor_rest[rest, j] >= least[j]
        i, j, score = i[able], j[able], score[able]
    for block in range(1, len(row_rest) - 1):  # add what the index left out
        part = slice(block * _BLOCK, (block + 1) * _BLOCK)
        more = np.flatnonzero(indexed[i] <= block)
        score[more] += np.einsum("pc,pc->p", rows[i[more], part], anchors[j[more], part])
    able = score >= least[j]
    return i[able], j[able], score[able]


def best_of(found: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best rows (window, id, score) of every window: high scores first, ties by smaller id."""
    found = found[np.lexsort((found[:, 1], -found[:, 2], found[:, 0]))]
    starts = np.flatnonzero(np.diff(found[:, 0], prepend=-1))
    rank = np.arange(len(found)) - np.repeat(starts, np.diff(starts, append=len(found)))
    return found[rank < k]


def search_chunk(rows: DataFrame, chunk: pa.Table, k: int, same_label: bool) -> DataFrame:
    """For each window of ``chunk``, the ``k`` best rows of every partition between its bounds."""
    chunk = chunk.sort_by("anchor_id").combine_chunks()
    ids, first = np.unique(chunk["anchor_id"].to_numpy(), return_index=True)
    windows = np.diff(first, append=len(chunk))  # of each anchor
    low, high = chunk["low"].to_numpy(), chunk["high"].to_numpy()
    codes = vectors(chunk["codes"].take(pa.array(first)).combine_chunks())
    shared = rows.sparkSession.sparkContext.broadcast(
        (ids, first, windows, low, high, codes, chunk["label"].to_numpy()[first], chunk["positive_id"].to_numpy()))

    def run(batches):
        ids, first, windows, low, high, codes, labels, positives = shared.value
        least, held = np.minimum.reduceat(low, first), np.empty((0, 3), np.int64)
        step = max(1, _PAIRS // len(ids))
        for batch in batches:
            row_ids, row_labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            x = vectors(batch.column("codes"), codes.shape[1])
            anchors = np.pad(codes, ((0, 0), (0, x.shape[1] - codes.shape[1])))
            for start in range(0, len(x), step):
                i, j, score = close_pairs(x[start:start + step], anchors, least)
                i += start
                wanted = ((row_labels[i] == labels[j]) == same_label) & (row_ids[i] != ids[j])
                i, j, score = i[wanted], j[wanted], score[wanted].astype(np.int64)
                pair = np.repeat(np.arange(len(i)), windows[j])
                nth = np.arange(len(pair)) - np.repeat(np.cumsum(windows[j]) - windows[j], windows[j])
                window = first[j][pair] + nth
                inside = (score[pair] >= low[window]) & (score[pair] <= high[window])
                pair, window = pair[inside], window[inside]
                held = best_of(np.vstack([held, np.column_stack([window, row_ids[i[pair]], score[pair]])]), k)
        owner = np.repeat(ids, windows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (owner[held[:, 0]], positives[held[:, 0]], held[:, 1], held[:, 2])],
            ["anchor_id", "positive_id", "found_id", "score"])

    return rows.select("vec_id", "label", "codes").mapInArrow(run, _FOUND)


def fill_windows(rows: DataFrame, windows: DataFrame, levels: Sequence[Column], k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of each window with their ``rank``; fewer only if no more lie within its bounds.

    ``windows`` has ``anchor_id``, ``positive_id``, ``label``, ``codes`` and the upper bound ``high``.
    ``levels`` are lower bounds, highest first; a window goes on to the next one only if unfilled.
    """
    key, order = ["anchor_id", "positive_id"], [F.col("score").desc(), F.col("found_id").asc()]
    found = [rows.sparkSession.createDataFrame([], _FOUND + ", rank int")]
    for level, low in enumerate(levels):
        chunks = math.ceil(windows.select("anchor_id").distinct().count() / CHUNK)
        part = F.pmod(F.xxhash64("anchor_id"), F.lit(max(1, chunks)))
        best = []
        for n in range(chunks):
            chunk = windows.filter(part == n).withColumn("low", low.cast("double")).toArrow()
            if chunk.num_rows:
                best.append(stored(top_k_per_group(search_chunk(rows, chunk, k, same_label), key, order, k, "rank")))
        if not best:
            break
        best = reduce(DataFrame.unionByName, best)
        if level < len(levels) - 1:
            full = best.filter(F.col("rank") == k).select(*key)
            best = best.join(full, key, "left_semi")
            windows = stored(windows.join(full, key, "left_anti"))
        found.append(best)
    return reduce(DataFrame.unionByName, found)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        least_percent: int = 30, most_percent: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within a window of scores.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``.  Scores are inner products of components
    multiplied by ``scale`` and rounded down; they are exact while products of norms stay below 2^53.
    An anchor's positives are the other rows of its label that score highest.  A negative scores
    at least ``least_percent`` and at most ``most_percent`` of the positive.  Equal scores go by smaller id.

    Rows take no part if the id, label or vector is NULL or a component is NULL or not finite.
    Shorter vectors are filled up with zeros.  A row that occurs twice can be found twice, but
    an anchor's id is mined once, for its smallest label and vector.  Other columns are ignored.
    """
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    codes = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & sound
    rows = stored(rows.filter(usable).select(
        "vec_id", F.col("label").cast("bigint").alias("label"), codes.alias("codes"), is_anchor.alias("is_anchor")))
    anchors = (rows.filter("is_anchor").groupBy(F.col("vec_id").alias("anchor_id"))
               .agg(F.min(F.struct("label", "codes")).alias("a")).select("anchor_id", "a.label", "a.codes"))
    itself = F.aggregate("codes", F.lit(0.0), lambda s, c: s + c * c)
    everyone = anchors.withColumns({"positive_id": F.col("anchor_id"), "high": F.lit(float("inf"))})
    close = stored(fill_windows(
        rows, stored(everyone), [itself / 2, itself / 5, F.lit(0), F.lit(float("-inf"))], positives, True)
        .select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")))
    # A positive with a score below zero has an empty window.
    windows = stored(close.distinct().filter("positive_score >= 0").join(anchors, "anchor_id").withColumn(
        "high", F.expr(f"positive_score * {most_percent} div 100").cast("double")))
    floor = F.expr(f"(positive_score * {least_percent} + 99) div 100")
    levels = [F.greatest(floor, F.col("high") * share) for share in (0.85, 0.6)] + [floor]
    found = fill_windows(rows, windows, levels, negatives, False)
    return found.join(close.distinct(), ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
