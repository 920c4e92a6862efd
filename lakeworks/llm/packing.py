"""Best-fit packing of tokenised documents into fixed-length training sequences.

Documents are tokenised, closed with an end token and cut only when longer than a
sequence.  Packing is hierarchical: every partition packs its pieces best-fit,
largest first; bins with next to no room left are done, and the others go on as
single items into fewer partitions, until one round gains nothing.  A partition
only ever holds a fixed number of items, however many documents there are.
"""

from __future__ import annotations

import json
import math
import struct
import zlib
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.pretokens import PretokenEncoder
from lakeworks.llm.rows import map_rows, worker_cache
from lakeworks.llm.storage import stored
from lakeworks.llm.wordpieces import WordEncoder, slabs

PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
ITEMS_PER_TASK = 100_000
ROOM_LEFT = 8  # tokens; a bin with no more room than this is full


class _Encoder:
    """Token ids of texts in UTF-8: by pre-token in common scripts, else by word."""

    def __init__(self, spec: str):
        self.words = WordEncoder(spec, lambda ids, _: struct.pack(f"<{len(ids)}I", *ids), b"")
        self.common = PretokenEncoder(self.words.model, json.loads(spec))

    def __call__(self, data: bytes) -> bytes:
        ids = self.common(data.decode("utf-8", "replace"))
        return b"".join(self.words(data.split())) if ids is None else ids


def token_pieces(docs: DataFrame, tokenizer_json: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """Pieces of at most ``length`` tokens with the CRC-32 of their little-endian 32-bit ids.

    A NULL or empty text is the end token alone.  Columns other than ``doc_id`` and
    ``text`` are ignored; repeated rows give repeated pieces.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(rows):
        encoder = worker_cache("piece_ids", lambda: _Encoder(spec.value))
        for doc_id, text in rows:
            held, piece, width = b"", 0, 4 * length
            for slab in slabs(text or b""):
                held += encoder(slab)
                while len(held) > width:
                    yield doc_id, piece, piece * length, length, zlib.crc32(held[:width])
                    held, piece = held[width:], piece + 1
            held += end_id.to_bytes(4, "little")
            for at in range(0, len(held), width):
                part = held[at:at + width]
                yield doc_id, piece, piece * length, len(part) // 4, zlib.crc32(part)
                piece += 1

    return map_rows(docs.select("doc_id", F.col("text").cast("binary")), cut, PIECE)


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins as lists of item positions: largest item first, each into the fullest bin that takes it."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins: list[list[int]] = []
    rooms = 0  # bit r is set if a bin with room r is open
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[item]
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target = capacity, len(bins)
            bins.append([])
        bins[target].append(item)
        by_room[room - size].append(target)
        rooms |= 1 << (room - size)
    return bins


def pack(pieces: DataFrame, length: int = 4096) -> DataFrame:
    """Place every piece: its columns, ``sequence_id`` and gapless ``offset``.

    ``pieces`` has the columns of :func:`token_pieces`; an empty table gives an empty one.
    """
    member = f"array<struct<{', '.join(c.replace(' ', ':', 1) for c in PIECE.split(', '))}>>"
    schema = f"size bigint, members {member}, offsets array<bigint>, sequence_id bigint"
    names = [c.split()[0] for c in PIECE.split(", ")]
    items = pieces.select(F.col("length").alias("size"), F.array(F.struct(*names)).alias("members"))
    done: list[DataFrame] = []
    count, level = pieces.count(), 0
    while True:
        tasks = max(1, math.ceil(count / ITEMS_PER_TASK))

        def fill(rows, level=level):
            from pyspark import TaskContext

            base = (level << 56) | (TaskContext.get().partitionId() << 32)
            rows = list(rows)
            for n, chosen in enumerate(best_fit([r[0] for r in rows], length)):
                members = [m for i in chosen for m in rows[i][1]]
                ends = list(accumulate(m["length"] for m in members))
                yield ends[-1], members, [0, *ends[:-1]], base + n

        dealt = items.repartition(tasks, F.xxhash64(F.col("members")[0])) if tasks > 1 else items.coalesce(1)
        bins = stored(map_rows(dealt, fill, schema))
        full = F.col("size") >= length - ROOM_LEFT
        left = bins.filter(~full).count()
        if tasks == 1 or left > 0.98 * count:
            done.append(bins)
            break
        done.append(bins.filter(full))
        items, count, level = bins.filter(~full).select("size", "members"), left, level + 1
    placed = done[0]
    for more in done[1:]:
        placed = placed.unionByName(more)
    return (placed.select("sequence_id", F.explode(F.arrays_zip("members", "offsets")).alias("p"))
            .select(*[F.col(f"p.members.{c}") for c in names], "sequence_id", F.col("p.offsets").alias("offset")))
