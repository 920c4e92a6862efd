"""Removal of long byte strings that occur more than once, within or across documents.

The search follows difference-cover suffix sorting.  Positions are sampled so that any two
equal strings of the wanted length have samples at the same places: a position is taken if
the name of the few bytes after it is the least among its neighbours.  A name stands for
3, 9, 27 and 81 bytes in turn, each made of a triple of the names below it.  Sampled
suffixes are brought together by name, those alone with theirs drop out, and the suffixes
between samples are merged in by comparing the strings that start there: first all that a
sample stands for at once, then a few at a time, and one by one only where a repeat begins
or ends.

Names are 64-bit hashes rather than ranks.  That makes every level of the recursion local
to a document, and only names of sampled positions are ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.names import emit, name_of
from lakeworks.llm.rows import map_rows
from lakeworks.llm.storage import stored

NEIGHBOURS = 128  # positions of which at least one is sampled
STEP = 8  # neighbouring strings compared at once; what they do not share fits in two integers
_NAMED = 81
_PART = 1 << 20


def _names(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the 9 and of the 81 bytes from every position on."""
    names, short = data.astype(np.uint64) + np.uint64(1), None
    for step in (1, 3, 9, 27):
        names = name_of(names[:-2 * step], names[step:-step], names[2 * step:])
        short = names if step == 3 else short
    return short, names


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values, a power of two."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


class _Part:
    """Names of one stretch of a text, and the strings of ``length`` bytes that its samples stand for."""

    def __init__(self, data: bytes, start: int, end: int, length: int):
        self.base, self.length = start, length
        self.codes = np.frombuffer(data[start:end], np.uint8)
        self.short, self.long = _names(self.codes)
        self.last = len(self.codes) - length  # the last string that fits

    def strings(self, at: np.ndarray, less: int = 0) -> np.ndarray:
        """Names of the strings of ``length - less`` bytes from the given positions on."""
        rest = self.length - less - _NAMED
        return name_of(*[self.long[at + s] for s in [*range(0, rest, _NAMED), rest]])

    def bytes_at(self, at: np.ndarray, step: int, count: np.ndarray) -> np.ndarray:
        """Up to STEP - 1 bytes, ``count`` of them, from each position on in steps of 1 or -1, as one integer."""
        total = np.zeros(len(at), np.uint64)
        for i in range(STEP - 1):
            inside = i < count
            total[inside] |= self.codes[at[inside] + step * i].astype(np.uint64) << np.uint64(8 * i)
        return total

    def samples(self) -> tuple[np.ndarray, ...]:
        """Per sample: its name and position, the first and last string it stands for, and how many more
        it would stand for if the text went on.  The name covers all bytes that those strings share."""
        order = (self.short >> np.uint64(32)).astype(np.uint32)
        least = _slide(order, NEIGHBOURS, np.minimum)
        # The greatest minimum of the runs that hold a position equals its value if it was the least in one.
        edge = np.zeros(NEIGHBOURS - 1, np.uint32)
        at = np.flatnonzero(_slide(np.concatenate([edge, least, edge]), NEIGHBOURS, np.maximum) == order)
        low = np.concatenate([[0], np.maximum(0, at[:-1] - NEIGHBOURS + 2)])
        high = np.minimum(at - NEIGHBOURS + 1, self.last)
        used = high >= low
        at, low, high = at[used], low[used], high[used]
        end = at - NEIGHBOURS + 1
        return self.strings(end, NEIGHBOURS - 1), at, low, high, end - high


def _parts(data: bytes, length: int) -> Iterator[tuple[_Part, int, int]]:
    """Stretches of a text with the range of sample positions to take from each."""
    margin = 4 * NEIGHBOURS
    for start in range(0, len(data), _PART):
        begin, end = max(0, start - margin), min(len(data), start + _PART + margin + length)
        if end - begin >= length:
            yield _Part(data, begin, end, length), start - begin, start + _PART - begin


def _blocks(data: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per sample: its name, the name of all it stands for, the first such string, their number, and how many
    the end of the text cut off."""
    for part, first, stop in _parts(data, length):
        name, at, low, high, cut = part.samples()
        own = (at >= first) & (at < stop)
        name, low, high, cut = name[own], low[own], high[own], cut[own]
        block = name_of(part.strings(low), part.strings(high), (high - low).astype(np.uint64))
        yield name, block, low + part.base, high - low + 1, cut


def _steps(key: int, data: bytes, places: list, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The strings in ``places`` (start, n, cut, settled), up to STEP neighbours at a time.

    Per step: the name of the bytes that all its strings share, the row, the first string, how far
    before the shared bytes the last and the first string start, and the bytes on both sides of them.
    """
    start, n, cut, settled = np.array(sorted(map(tuple, places)), np.int64).T
    done = 0
    for part, _, stop in _parts(data, length):
        last = np.searchsorted(start, part.base + stop)
        first, high, more, known = start[done:last], (start + n - 1)[done:last], cut[done:last], settled[done:last]
        done = last
        # Steps are counted from the sample, so that equal strings fall into equal steps.
        size = (high + more - first) // STEP - more // STEP + 1
        place = np.repeat(np.arange(len(size)), size)
        step = np.arange(len(place)) - np.repeat(np.cumsum(size) - size, size) + (more // STEP)[place]
        top = (high + more)[place] - STEP * step
        near, far = top - np.minimum(high[place], top), top - np.maximum(first[place], top - STEP + 1)
        at = top - part.base
        yield (part.strings(at, STEP - 1), np.full(len(at), key), top - far, near, far, part.bytes_at(at - 1, -1, far),
               part.bytes_at(at + length - STEP + 1, 1, STEP - 1 - near), known[place])


def repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Runs ``start`` to ``stop`` of bytes under strings that occur more than once, by row ``key``.

    ``docs`` has ``key``, a 64-bit name of the row, and ``data``.  Runs of a row may overlap.
    """
    if length < 3 * NEIGHBOURS + 9:
        raise ValueError(f"length must be at least {3 * NEIGHBOURS + 9} bytes")
    texts = docs.select("key", "data")
    names = emit(texts, lambda key, data: ((name,) for name, *_ in _blocks(data, length)), "name bigint")
    shared = stored(names.groupBy("name").agg(F.count("*").alias("n")).filter("n > 1").select("name"))
    blocks = emit(texts, lambda key, data: ((*b[:2], np.full(len(b[0]), key), *b[2:]) for b in _blocks(data, length)),
                  "name bigint, block bigint, key bigint, start bigint, n bigint, cut bigint")
    met = stored(blocks.join(shared, "name"))
    kinds = stored(met.groupBy("name", "block").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start", "n", "cut")).alias("one")))
    whole = met.join(kinds.filter("copies > 1").select("name", "block"), ["name", "block"], "left_semi").select(
        "key", "start", (F.col("start") + F.col("n") - 1 + length).alias("stop"))

    # Where a repeat begins or ends, or a copy was edited, a few strings are compared at a time.
    wanted = _mixed(kinds).select("one.*", (F.col("copies") > 1).cast("bigint").alias("settled")).groupBy("key").agg(
        F.collect_list(F.struct("start", "n", "cut", "settled")).alias("places"))
    steps = stored(emit(texts.join(wanted, "key"), lambda key, data, places: _steps(
        key, data, [p.values() for p in places], length),
        "name bigint, key bigint, start bigint, near bigint, far bigint, left bigint, right bigint, settled bigint"))
    same = ["name", "near", "far", "left", "right"]
    step_kinds = stored(steps.groupBy(*same).agg(
        F.count("*").alias("copies"), F.max("settled").alias("settled"), F.min(F.struct("key", "start")).alias("one")))
    parts = steps.filter("settled = 0").join(step_kinds.filter("copies > 1").select(*same), same, "left_semi").select(
        "key", "start", (F.col("start") + F.col("far") - F.col("near") + length).alias("stop"))

    # What is still open is compared string by string: the shared bytes and what each string adds to them.
    low_bytes = "{0} & (shiftleft(1L, cast(8 * ({1}) as int)) - 1)"
    single = stored(_mixed(step_kinds).select("*", F.explode(F.sequence("near", "far")).alias("i")).select(
        F.xxhash64("name", "i", F.expr(low_bytes.format("left", "i")),
                   F.expr(low_bytes.format("right", f"{STEP - 1} - i"))).alias("name"),
        "one.key", (F.col("one.start") + F.col("far") - F.col("i")).alias("start"),
        ((F.col("copies") > 1) | (F.col("settled") > 0)).alias("settled")))
    again = single.groupBy("name").agg(F.count("*").alias("n")).filter("n > 1").select("name")
    edges = single.filter("not settled").join(again, "name", "left_semi").select(
        "key", "start", (F.col("start") + length).alias("stop"))
    return whole.union(parts).union(edges)


def _mixed(kinds: DataFrame) -> DataFrame:
    """The rows of ``kinds`` whose name has several kinds."""
    names = kinds.groupBy("name").agg(F.count("*").alias("kinds")).filter("kinds > 1").select("name")
    return kinds.join(names, "name", "left_semi")


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Per row: ``doc_id``, the remaining bytes ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else in
    the table, the same text included.  A NULL text is empty; other columns are ignored and
    repeated rows count as copies.
    """
    data = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data")).withColumn(
        "key", F.xxhash64("doc_id", "data"))
    long = data.filter(F.length("data") >= length).select("key", "data")
    runs = repeated_strings(long, length).groupBy("key").agg(
        F.collect_list(F.struct("start", "stop")).alias("runs"))

    def cut(rows):
        for doc_id, text, runs in rows:
            spans, kept, at = [], [], 0
            for start, stop in sorted((r["start"], r["stop"]) for r in runs or ()):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], stop)
                else:
                    spans.append([start, stop])
            for start, stop in spans:
                kept.append(text[at:start])
                at = stop
            kept.append(text[at:])
            rest = b"".join(kept)
            yield doc_id, rest, len(text), len(text) - len(rest), len(spans)

    return map_rows(data.join(runs, "key", "left").select("doc_id", "data", "runs"), cut,
                    "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
