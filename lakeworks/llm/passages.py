"""Near-duplicate passages by compact windows over min-hashes.

A passage is a run of ``words`` words, compared by its five-word shingles.  For each hash
function, all passages whose least shingle hash is the same one form a compact window: a
node of the Cartesian tree over the hashes.  The nodes wide enough to hold a passage are
the runs of equal positions in the sliding minimum, which yields them without the tree.
A near duplicate shares most of its shingles with another passage, so windows are made only
of passages with few shingles that occur nowhere else; a fixed part of all shingles is counted
to tell.  Windows that share their least shingle are brought together.  Equal windows are
repeats as they stand, and one hash function finds them all.  Of the others, those whose
shingles recur in the group at all are compared with one another: two passages are near
duplicates if they share enough shingles with each other.  Sketches of the windows tell most
pairs apart before that.

Windows are compared in the order of their documents, and one whose passages have all found
their first document is not compared again.  So a passage that very many documents share
takes one comparison per document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.names import bit_table, emit, emit_batches, holders, may_hold, name_of
from lakeworks.llm.rows import map_rows, tidy
from lakeworks.llm.storage import scratch_tables, stored

SHINGLE = 5
_SEEDS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1)
_PART = 1 << 20
_SAMPLE = np.uint64(4)  # one shingle in so many, picked by its name, is counted in the whole corpus
_SKETCH = 512  # bits of a window's sketch
_PAIRS = 1 << 15  # sketches that are compared at once
_GRIDS = 128  # pairs of windows whose passages are compared at once
GROUP = 2_000  # windows of a group that are dealt out together
_BATCH = 1 << 18  # shingles that are looked up at once
_WINDOWS = 1 << 10  # windows that are written or read at once
_TEXT_BYTES = 1 << 19  # texts whose shingles are named at once
_NO_ID = (1 << 63) - 1  # stands for a NULL doc_id, after all others
_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint64) + np.uint64(1)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text in UTF-8 start and end; words hold no ASCII white space."""
    space = np.concatenate([[True], _SPACE[np.frombuffer(data, np.uint8)], [True]])
    turns = np.flatnonzero(space[1:] != space[:-1])
    return turns[::2], turns[1::2]


def shingles(data: bytes) -> np.ndarray:
    """64-bit names of all runs of SHINGLE words, with A-Z in lower case."""
    starts, ends = word_bounds(data)
    if len(starts) < SHINGLE:
        return np.zeros(0, np.uint64)
    found = []
    for at in range(0, len(starts), _PART // 8):
        first, last = starts[at:at + _PART // 8], ends[at:at + _PART // 8]
        codes = _LOWER[np.frombuffer(data[first[0]:last[-1]], np.uint8)]
        place = np.arange(len(codes)) - np.repeat(first - first[0], np.diff(np.append(first, last[-1])))
        codes *= name_of((place + 1).astype(np.uint64))  # each byte is weighted by its place in the word
        codes[_SPACE[np.frombuffer(data[first[0]:last[-1]], np.uint8)]] = 0
        found.append(np.add.reduceat(codes, first - first[0]))
    words = np.concatenate(found)
    return name_of(*[words[i:len(words) - SHINGLE + 1 + i] for i in range(SHINGLE)])


def _slide(values: np.ndarray, width: int, join) -> np.ndarray:
    """``join`` over every run of ``width`` values, from runs half as long that may overlap."""
    step = 1
    while 2 * step <= width:
        values = join(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return join(values[:-rest], values[rest:]) if rest else values


def compact_windows(texts: list[bytes], width: int, hashes: int, recurs: Callable[[np.ndarray], np.ndarray] | None = None,
                    enough: int = 0) -> Iterator[tuple[np.ndarray, ...]]:
    """Per window: the names of its least shingle and its content, its text, the first passage and how many.

    With ``recurs``, which says of sampled shingles whether they may occur elsewhere, passages that cannot
    share ``enough`` shingles with another are left out.  Only names by the first hash function are odd.
    """
    data = b" ".join(texts)
    names = shingles(data)
    begin = np.cumsum([0, *(len(t) + 1 for t in texts)])
    first_word = np.searchsorted(word_bounds(data)[0], begin)  # of each text, and the number of words
    passages = np.maximum(0, np.diff(first_word) - width - SHINGLE + 2)
    if not passages.any():
        return
    # Shingles that reach into the next text exist, but no passage that does is looked at.
    owner = np.repeat(np.arange(len(texts)), passages)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(passages) - passages, passages) + first_word[owner]
    start = at - first_word[owner]
    if recurs:
        picked = np.flatnonzero(names % _SAMPLE == 0)
        lone = np.zeros(len(names) + 1, np.int64)
        lone[picked + 1] = ~recurs(names[picked])
        lone = np.cumsum(lone)
        left = lone[at + width] - lone[at] <= width - enough
        at, owner, start = at[left], owner[left], start[left]
        if not len(at):
            return
        # From here on only shingles of passages that are left count; those of one passage stay together.
        edges = np.bincount(at, minlength=len(names) + 1) - np.bincount(at + width, minlength=len(names) + 1)
        used = np.cumsum(edges)[:-1] > 0
        at, names = (np.cumsum(used) - 1)[at], names[used]
    gap = np.diff(start, prepend=-1) != 1
    content = _slide(names, width, name_of)
    place = np.arange(len(names), dtype=np.uint64)
    for i, seed in enumerate(_SEEDS[:hashes]):
        order = (names * np.uint64(2 * seed + 1)) >> np.uint64(32) << np.uint64(32) | place
        least = (_slide(order, width, np.minimum)[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(gap | (np.diff(least, prepend=-1) != 0))
        n = np.diff(np.append(first, len(least)))
        name = name_of(names[least[first]] + np.uint64(seed)) >> np.uint64(1) << np.uint64(1) | np.uint64(i == 0)
        kind = name_of(content[at[first]], content[at[first + n - 1]], n.astype(np.uint64))
        yield name, kind, owner[first], start[first], n


def _recurring(flat: np.ndarray, owner: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles numbered by occurrence in their window, and whether each is in another window of its group."""
    names = group[owner] << 32 | flat
    order = np.argsort(names, kind="stable")
    names, who = names[order], owner[order]
    first = np.flatnonzero(np.diff(names, prepend=-1))
    sizes = np.diff(np.append(first, len(names)))
    shared = np.empty(len(flat), bool)
    shared[order] = np.repeat(who[first] != who[first + sizes - 1], sizes)
    fresh = np.ones(len(flat), bool)
    fresh[1:] = (names[1:] != names[:-1]) | (who[1:] != who[:-1])
    begin = np.flatnonzero(fresh)
    times = np.arange(len(flat)) - np.repeat(begin, np.diff(np.append(begin, len(flat))))
    numbered = np.empty(len(flat), np.int64)
    numbered[order] = (names & 0xFFFFFFFF) | times << 32
    return numbered, shared


def _alike_in_order(at: np.ndarray, n: np.ndarray, n_one: np.ndarray, ahead: np.ndarray, gap: np.ndarray,
                    width: int, enough: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What :func:`_alike` finds, and for which pairs it holds: those whose shared shingles stand in the same order.

    Two passages then share enough of them just if both hold some ``enough`` shared shingles that follow
    one another.  Passages count if at least ``gap`` words lie between their starts; ``ahead`` is how
    many words the window starts after the one it is paired with.
    """
    k, p = np.nonzero(at >= 0)
    q = at[k, p]
    ordered = np.ones(len(at), bool)
    ordered[k[1:][(k[1:] == k[:-1]) & (q[1:] < q[:-1])]] = False
    first, last = np.arange(max(0, len(k) - enough + 1)), np.arange(enough - 1, max(len(k), enough - 1))
    same = k[first] == k[last]
    first, last = first[same], last[same]
    k = k[first]
    top, left = np.maximum(p[last] - width + 1, 0), np.maximum(q[last] - width + 1, 0)
    end, right = np.minimum(p[first] + 1, n[k]), np.minimum(q[first] + 1, n_one[k])
    some = (top < end) & (left < right)
    k, top, end, left, right = (x[some] for x in (k, top, end, left, right))
    ahead, gap = ahead[k], gap[k]

    def covered(*runs):
        turns = np.zeros(len(at) * (width + 1), np.int64)
        for begin, stop in runs:
            some = begin < stop
            row = k[some] * (width + 1)
            turns += np.bincount(row + begin[some], minlength=len(turns)) - np.bincount(row + stop[some], minlength=len(turns))
        return turns.reshape(len(at), width + 1).cumsum(1)[:, :-1] > 0

    theirs = covered((np.maximum(top, left - ahead + gap), end), (top, np.minimum(end, right - ahead - gap)))
    own = covered((left, np.minimum(right, end + ahead - gap)), (np.maximum(left, top + ahead + gap), right))
    return theirs, own, ordered


def _alike(at: np.ndarray, n: np.ndarray, start: np.ndarray, n_one: np.ndarray, start_one: np.ndarray,
           apart: np.ndarray, width: int, enough: int) -> tuple[np.ndarray, np.ndarray]:
    """Which passages of some windows have a near duplicate in the window each is paired with, and which there have.

    ``at`` has the place in the other window of each shingle, or -1.  Passages of one text
    (where ``apart`` is false) count only if they do not overlap.
    """
    rows, columns = int(n.max()), int(n_one.max())
    k, p = np.nonzero(at >= 0)
    q = at[k, p]
    # A shared shingle counts for a rectangle of passages in both windows; its corners are added up.
    top, left = np.maximum(p - width + 1, 0), np.maximum(q - width + 1, 0)
    end, right = np.minimum(p + 1, rows), np.minimum(q + 1, columns)
    shape = (len(at), rows + 1, columns + 1)
    both = np.zeros(math.prod(shape), np.int16)
    for x, y, add in ((top, left, 1), (end, right, 1), (top, right, -1), (end, left, -1)):
        both += (add * np.bincount((k * shape[1] + x) * shape[2] + y, minlength=len(both))).astype(np.int16)
    both = both.reshape(shape).cumsum(1, np.int16).cumsum(2, np.int16)[:, :-1, :-1]
    row, column = np.arange(rows), np.arange(columns)
    good = (both >= enough) & (row < n[:, None])[:, :, None] & (column < n_one[:, None])[:, None]
    for k in np.flatnonzero(~apart):
        good[k] &= np.abs((start[k] + row)[:, None] - start_one[k] - column) >= width + SHINGLE - 1
    theirs, own = np.zeros((2, len(at), width), bool)
    theirs[:, :rows], own[:, :columns] = good.any(2), good.any(1)
    return theirs, own


def _sketches(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A bit for each shingle of a window, and how many of its shingles found their bit taken."""
    bits = np.zeros((len(runs), _SKETCH), bool)
    row, column = np.nonzero(runs >= 0)
    one = runs[row, column]
    bits[row, (one + (one >> 32) * 0x9E37) % _SKETCH] = True
    words = np.ascontiguousarray(np.packbits(bits, axis=1).view(np.uint64).T)
    return words, np.bincount(row, minlength=len(runs)) - bits.sum(1)


def _pairs(group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each window with every later one of its group, in order, some at a time."""
    later = np.searchsorted(group, group, "right") - np.arange(len(group)) - 1
    total = np.cumsum(later)
    for at in range(0, int(total[-1]), _PAIRS):
        pair = np.arange(at, min(at + _PAIRS, total[-1]))
        one = np.searchsorted(total, pair, "right")
        yield one, one + 1 + pair - total[one] + later[one]


def _candidates(group: np.ndarray, runs: np.ndarray, enough: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of :func:`_pairs` that may share ``enough`` shingles, in order within each group.

    Of two such windows, one of the rarest shingles of each is the same: there are only so many others.
    Groups in which that rules out too little are left to be compared in all pairs.
    """
    group = np.cumsum(np.diff(group, prepend=group[0]) != 0)
    row, column = np.nonzero(runs >= 0)
    _, shingle, times = np.unique(group[row] << 40 | runs[row, column], return_inverse=True, return_counts=True)
    row, shingle = row[times[shingle] > 1], shingle[times[shingle] > 1]
    rarity = np.empty(len(times), np.int64)
    rarity[np.argsort(times, kind="stable")] = np.arange(len(times))
    order = np.argsort(row * len(times) + rarity[shingle])
    row, shingle = row[order], shingle[order]
    sizes = np.bincount(row, minlength=len(runs))
    rare = np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row] <= sizes[row] - enough
    order = np.argsort(shingle[rare], kind="stable")
    row, shingle = row[rare][order], shingle[rare][order]
    later = np.searchsorted(shingle, shingle, "right") - np.arange(len(shingle)) - 1
    members = np.bincount(group)
    few = 16 * np.bincount(group[row], later, len(members)) < members * (members - 1)
    rest = np.flatnonzero(~few[group])
    if len(rest):
        for one, other in _pairs(group[rest]):
            yield rest[one], rest[other]
    later[~few[group[row]]] = 0
    one = np.repeat(np.arange(len(row)), later)
    other = one + 1 + np.arange(len(one)) - np.repeat(np.cumsum(later) - later, later)
    pairs = np.unique(row[one] * len(runs) + row[other])
    for at in range(0, len(pairs), _PAIRS):
        yield np.divmod(pairs[at:at + _PAIRS], len(runs))


def _stretches(good: np.ndarray, hit: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last shared shingle within the passages that are ``good``."""
    place = np.arange(hit.shape[1])
    first, last = good.argmax(1)[:, None], good.shape[1] - 1 - good[:, ::-1].argmax(1)[:, None]
    inside = hit & (place >= first) & (place < last + width)
    return inside.argmax(1), hit.shape[1] - 1 - inside[:, ::-1].argmax(1)


def _matches(group: np.ndarray, key: np.ndarray, start: np.ndarray, n: np.ndarray, equal: np.ndarray, runs: np.ndarray,
             possible: np.ndarray, width: int, enough: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(window, start, stop, first window) of the near duplicates among the windows of each group, sorted by doc.

    ``runs`` has a window's shingles per row, filled up with -1; ``possible`` says which
    passages have enough shingles that recur in the group.
    """
    open_ = possible.copy()  # passages without a first document yet
    left = open_.any(1)
    mine, used = np.zeros_like(open_), np.zeros(runs.shape, bool)
    bits, taken = _sketches(runs)
    row, column = np.nonzero(runs >= 0)
    known = row << 40 | runs[row, column]
    order = np.argsort(known)
    known, column = known[order], column[order]

    apart = width + SHINGLE - 1  # words between the starts of passages of one text that don't overlap
    stop = start + n - 1

    def wanted(one, other):
        some = left[other] | left[one] & ~equal[one]
        one, other = one[some], other[some]
        some = (key[one] != key[other]) | (np.maximum(stop[one] - start[other], stop[other] - start[one]) >= apart)
        return one[some], other[some]

    for one, other in _candidates(group, runs, enough):
        one, other = wanted(one, other)
        shared = np.zeros(len(one), np.int16)
        for word in bits:
            shared += np.bitwise_count(word[one] & word[other])
        near = shared + np.minimum(taken[one], taken[other]) >= enough
        ones, others = one[near], other[near]
        for some in range(0, len(ones), 8 * _GRIDS):
            one, other = wanted(ones[some:some + 8 * _GRIDS], others[some:some + 8 * _GRIDS])
            look = one[:, None] << 40 | runs[other]  # -1 stays -1
            place = np.minimum(np.searchsorted(known, look), len(known) - 1)
            at = np.where(known[place] == look, column[place], -1)
            hits = np.zeros((len(at), 2 * width), np.int16)
            np.cumsum(at >= 0, axis=1, out=hits[:, 1:])
            near = (hits[:, width:] - hits[:, :-width] >= enough).any(1)
            one, other, at = one[near], other[near], at[near]
            if not len(one):
                continue
            theirs, own, ordered = _alike_in_order(
                at, n[other], n[one], start[other] - start[one], np.where(key[other] == key[one], apart, 0), width, enough)
            rest = np.flatnonzero(~ordered)
            rest = rest[np.argsort(n[other[rest]] * n[one[rest]])]  # alike in size, so in grid
            for k in np.split(rest, range(_GRIDS, len(rest), _GRIDS)) if len(rest) else ():
                a, b = other[k], one[k]
                theirs[k], own[k] = _alike(at[k], n[a], start[a], n[b], start[b], key[a] != key[b], width, enough)
            k, p = np.nonzero(own)
            mine[one[k], p] = True
            k, p = np.nonzero((at >= 0) & own.any(1)[:, None])
            used[one[k], at[k, p]] = True
            k, p = np.nonzero(theirs & open_[other])
            first = np.unique(other[k] * width + p, return_index=True)[1]  # pairs are in the order of documents
            new = np.zeros_like(theirs)
            new[k[first], p[first]] = True
            open_[other[k], p] = False
            left[other] = open_[other].any(1)
            new, at, one, other = (x[new.any(1)] for x in (new, at, one, other))
            begin, end = _stretches(new, at >= 0, width)
            yield other, start[other] + begin, start[other] + end + SHINGLE, one
    alone = np.flatnonzero((mine & open_).any(1) & ~equal)
    begin, end = _stretches((mine & open_)[alone], used[alone], width)
    yield alone, start[alone] + begin, start[alone] + end + SHINGLE, alone


def _window_batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Texts (``key``, ``data``, ``places``) to their windows: a place each, its part and its shingles."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["data"]).to_numpy(zero_copy_only=False), dtype=np.int64)
        edges = np.flatnonzero(np.diff(ends // _TEXT_BYTES, prepend=-1))
        for at, stop in zip(edges, np.append(edges[1:], batch.num_rows)):
            some = batch.slice(at, stop - at)
            texts, places = some["data"].to_pylist(), some["places"]
            data = b" ".join(texts)
            found = (shingles(data) >> np.uint64(32)).astype(np.uint32)
            first_word = np.searchsorted(word_bounds(data)[0], np.cumsum([0, *(len(t) + 1 for t in texts[:-1])]))
            owner = np.repeat(np.arange(len(texts)), places.value_lengths().to_numpy(zero_copy_only=False))
            name, kind, start, n, doc, copies, parts = (
                c.to_numpy(zero_copy_only=False) for c in places.flatten().flatten())
            # Windows of a large group meet in every pair of its parts.
            times = np.maximum(parts - 1, 1)
            row = np.repeat(np.arange(len(parts)), times)
            other = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
            mine, parts = (kind % parts)[row], parts[row]
            other += (other >= mine) & (parts > 1)
            part = np.minimum(mine, other) * parts + np.maximum(mine, other)
            for i in range(0, len(row), _WINDOWS):
                r = row[i:i + _WINDOWS]
                size = n[r] + width - 1
                offsets = np.append(0, np.cumsum(size))
                runs = found[np.arange(offsets[-1]) + np.repeat(first_word[owner[r]] + start[r] - offsets[:-1], size)]
                runs = pa.Array.from_buffers(pa.binary(), len(r), [
                    None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(runs)])
                key = some["key"].to_numpy(zero_copy_only=False)[owner[r]]
                yield pa.RecordBatch.from_arrays([
                    *map(pa.array, (name[r], part[i:i + _WINDOWS], kind[r], key, start[r], n[r], doc[r], copies[r] > 1)), runs],
                    ["name", "part", "kind", "key", "start", "n", "doc", "equal", "shingles"])


def _whole_groups(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.Table]:
    """Windows sorted by group, which is their first two columns, some groups at a time."""
    held, size, last = [], 0, (0, 0)
    for batch in batches:
        for at in range(0, batch.num_rows, _WINDOWS):
            some = batch.slice(at, _WINDOWS)
            group = [some[c].to_numpy() for c in ("name", "part")]
            turns = np.flatnonzero(np.any([np.diff(g, prepend=g.dtype.type(one)) != 0 for g, one in zip(group, last)], axis=0))
            last = [g[-1] for g in group]
            if size > _BATCH and len(turns):
                yield pa.Table.from_batches([*held, some.slice(0, turns[0])])
                held, size, some = [], 0, some.slice(turns[0])
            held.append(some)
            size += int(some["n"].to_numpy().sum()) + (width - 1) * some.num_rows
    if held:
        yield pa.Table.from_batches(held)


def _compared(batches: Iterator[pa.RecordBatch], width: int, enough: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``_matches`` of every group; rows are sorted by group, which is their first two columns, and doc."""
    for held in _whole_groups(batches, width):
        name, part, kind, key, start, n, doc, equal = (c.to_numpy() for c in held.columns[:-1])
        sizes = n + width - 1
        owner = np.repeat(np.arange(len(n)), sizes)
        flat = np.frombuffer(b"".join(held["shingles"].to_pylist()), np.uint32).astype(np.int64)
        group = np.cumsum((np.diff(name, prepend=name[0]) != 0) | (np.diff(part, prepend=part[0]) != 0))
        numbered, shared = _recurring(flat, owner, group)
        place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        total = np.append(0, np.cumsum(shared))
        begin = np.flatnonzero(place <= sizes[owner] - width)
        begin = begin[total[begin + width] - total[begin] >= enough]
        left, row = np.unique(owner[begin], return_inverse=True)
        if not len(left):
            continue
        possible = np.zeros((len(left), width), bool)
        possible[row, place[begin]] = True
        runs = np.full((len(left), 2 * width - 1), -1, np.int64)
        slot = np.full(len(n), -1)
        slot[left] = np.arange(len(left))
        inside = slot[owner] >= 0
        runs[slot[owner[inside]], place[inside]] = numbered[inside]
        for i, start_, stop, first in _matches(
                group[left], key[left], start[left], n[left], equal[left], runs, possible, width, enough):
            i = left[i]
            yield name[i], kind[i], key[i], start_, stop, doc[left[first]], equal[i].astype(np.int64), start[i]


def _least_first(found: list[dict], words: int) -> Iterator[tuple[int, int, int]]:
    """(first, start, stop) of one text without those that lie in a stretch with a smaller first.

    ``found`` is sorted.  Stretches of equal first become one if no passage of ``words``
    words lies in the whole but in none of them.
    """
    whole: list[list[int]] = []
    for f in found:
        if whole and whole[-1][0] == f["first"] and f["start"] <= whole[-1][2] - words + 1:
            whole[-1][2] = max(whole[-1][2], f["stop"])
        else:
            whole.append([f["first"], f["start"], f["stop"]])
    first, start, stop = np.array(whole, np.int64).T
    for i, one in enumerate(whole):
        less = np.searchsorted(first, one[0])
        if not ((start[:less] <= one[1]) & (stop[:less] >= one[2])).any():
            yield tuple(one)


def repeated_passages(docs: DataFrame, words: int = 50, similarity: float = 0.8, hashes: int = 5) -> DataFrame:
    """``key``, ``doc_id``, ``start``, ``stop`` (words) and ``first_id`` of passages that recur nearly unchanged.

    ``docs`` has ``key`` (a 64-bit name of the row), ``doc_id`` and ``data``.  ``first_id`` is the
    smallest doc_id in which the passage itself or a near duplicate of it was found.  Rows may overlap.
    """
    width = words - SHINGLE + 1
    enough = math.ceil(2 * width * similarity / (1 + similarity) - 1e-9)  # shared shingles at that Jaccard index
    texts = docs.select("key", F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc"), "data")
    with scratch_tables() as keep:
        def sampled(data):
            names = shingles(b" ".join(data))  # a few reach over two texts, which only keeps more
            yield (names[names % _SAMPLE == 0],)

        names = emit(texts.select("data"), sampled, "name bigint", together=True)
        with scratch_tables() as brief:
            table = docs.sparkSession.sparkContext.broadcast(bit_table(brief(
                names.groupBy("name").agg(F.count("*").alias("n")).filter("n > 1").select("name"))))

        def windows(keys, ids, data):
            keys, ids = np.array(keys, np.int64), np.array(ids, np.int64)
            for name, kind, owner, start, n in compact_windows(
                    data, width, hashes, lambda names: may_hold(table.value, names), enough):
                yield name, kind, keys[owner], start, n, ids[owner]

        met = keep(emit(texts, windows, "name bigint, kind bigint, key bigint, start bigint, n bigint, doc bigint",
                        together=True))
        with scratch_tables() as brief:
            kinds = brief(met.groupBy("name", "kind").agg(
                F.count("*").alias("copies"), F.min(F.struct("doc", "key", "start", "n")).alias("one"),
                (F.min("key") == F.max("key")).alias("one_text")))
            equal = stored(met.filter("name & 1 = 1").join(
                kinds.filter("copies > 1 and name & 1 = 1").select("name", "kind", F.col("one.doc").alias("first")),
                ["name", "kind"]).select("key", "start", (F.col("start") + F.col("n") - 1 + words).alias("stop"), "first"))
            # In a text that repeats a phrase over and over, each hash function finds other equal windows.
            again = keep(kinds.filter("one_text and copies > 1 and name & 1 = 0").selectExpr(
                "name", "kind", "one.start AS start", f"one.start + one.n - 1 + {words} AS stop", "one.doc AS first",
                "one.start AS origin"))
            # Windows of a single place in one text have no passages that don't overlap.
            mixed = kinds.groupBy("name").agg(
                F.count("*").alias("kinds"), F.max("copies").alias("copies"), F.min("one.key").alias("low"),
                F.max("one.key").alias("high"), F.expr("max(one.start + one.n - 1) - min(one.start)").alias("apart")).filter(
                f"kinds > 1 and (copies > 1 or low < high or apart >= {words})").select(
                "name", F.ceil(F.col("kinds") / GROUP).cast("bigint").alias("parts"))
            wanted = keep(kinds.join(mixed, "name").select("name", "kind", "copies", "parts", "one.*").groupBy("key").agg(
                F.collect_list(F.struct("name", "kind", "start", "n", "doc", "copies", "parts")).alias("places")))
        # Most texts have no window to compare, and stay where they are.
        compared = holders(texts.select("key", "data"), "key", wanted.select(F.col("key").alias("name")))
        held = compared.join(wanted, "key").select("key", "data", "places").mapInArrow(
            tidy(lambda batches: _window_batches(batches, width)),
            "name bigint, part bigint, kind bigint, key bigint, start bigint, n bigint, doc bigint, equal boolean, "
            "shingles binary")
        edited = keep(emit_batches(
            held.repartition("name", "part").sortWithinPartitions("name", "part", "doc", "key", "start"),
            lambda batches: _compared(batches, width, enough),
            "name bigint, kind bigint, key bigint, start bigint, stop bigint, first bigint, equal bigint, origin bigint"))
        # What holds for one of several equal windows holds for all.
        copied = met.select("name", "kind", "key", F.col("start").alias("place")).join(
            edited.filter("equal = 1").select(again.columns).union(again), ["name", "kind"]).select(
            "key", (F.col("start") - F.col("origin") + F.col("place")).alias("start"),
            (F.col("stop") - F.col("origin") + F.col("place")).alias("stop"), "first")
        near = stored(edited.filter("equal = 0").select("key", "start", "stop", "first").union(copied))
    found = equal.union(near)
    by_text = found.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("first", "start", "stop"))).alias("found"))
    least = map_rows(by_text, lambda rows: ((key, *f) for key, found in rows for f in _least_first(found, words)),
                     "key bigint, first bigint, start bigint, stop bigint")
    first = F.when(F.col("first") == _NO_ID, F.col("doc_id")).otherwise(F.col("first"))
    return least.join(docs.select("key", "doc_id").distinct(), "key").select(
        "key", "doc_id", "start", "stop", first.alias("first_id"))


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``data``, the text in UTF-8 (empty if NULL), and ``key``, a name of the row."""
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.withColumn("data", data).withColumn("key", F.xxhash64("doc_id", "data"))


def merged_runs(found: DataFrame, *by: str) -> DataFrame:
    """Overlapping or touching runs of each ``by`` as ``runs``, an array of (start, stop) in order."""
    merge = """aggregate(array_sort(collect_set(struct(start, stop))), cast(array() as array<struct<start:bigint,stop:bigint>>),
        (done, r) -> if(size(done) > 0 and r.start <= element_at(done, -1).stop,
            concat(slice(done, 1, size(done) - 1), array(struct(element_at(done, -1).start as start,
                greatest(element_at(done, -1).stop, r.stop) as stop))),
            concat(done, array(r))))"""
    return found.groupBy(*by).agg(F.expr(merge).alias("runs"))


def near_duplicate_passages(docs: DataFrame, words: int = 50, similarity: float = 0.8, hashes: int = 5) -> DataFrame:
    """Per document and first document: ``doc_id``, ``first_id``, ``start`` and ``stop`` of each passage, in words.

    Passages of at least ``words`` words that recur with a Jaccard index of ``similarity`` or
    more over five-word shingles, in another document or the same one.  Texts that are NULL
    or shorter have none; repeated rows count as copies; other columns are ignored.
    """
    found = repeated_passages(keyed(docs.select("doc_id", "text")), words, similarity, hashes)
    runs = merged_runs(found, "doc_id", "key", "first_id")
    return runs.select("doc_id", "first_id", F.explode("runs").alias("r")).select("doc_id", "first_id", "r.*")


def drop_copies(docs: DataFrame, words: int = 50, similarity: float = 0.8, hashes: int = 5) -> DataFrame:
    """``docs`` with each near-duplicate passage left only in the document with the smallest id that has it.

    Words go with the white space after them; what is left is otherwise unchanged.  All columns
    of ``docs`` stay as they are but ``text``.
    """
    texts = keyed(docs.select("doc_id", "text"))
    copies = repeated_passages(texts, words, similarity, hashes).filter("doc_id > first_id")
    runs = merged_runs(copies, "key").select(F.col("key").alias("_key"), F.col("runs").alias("_runs"))
    mine = F.xxhash64("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")))

    @F.arrow_udf("string")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        def one(text, runs):
            if text is None or runs is None or not len(runs):
                return text
            data = text.encode()
            starts, kept, at = np.append(word_bounds(data)[0], len(data)), [], 0
            for r in runs:
                kept.append(data[at:starts[r["start"]]])
                at = starts[min(r["stop"], len(starts) - 1)]
            return b"".join([*kept, data[at:]]).decode()
        return pa.array((one(*pair) for pair in zip(texts.to_pylist(), runs.to_pylist())), pa.string())

    joined = docs.withColumn("_mine", mine).join(runs, F.col("_mine") == F.col("_key"), "left")
    return joined.withColumn("text", F.when(F.col("_runs").isNull(), F.col("text")).otherwise(
        cut("text", "_runs"))).select(*[F.col(f"`{c}`") for c in docs.columns])
