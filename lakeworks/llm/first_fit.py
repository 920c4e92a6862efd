"""First-fit decreasing packing of tokenised documents in randomised groups.

Documents are dealt at random, so every group sees the corpus's mix of lengths and
copies of one text spread out.  A group is packed on its own: whole sequences are cut
from long documents, what is left goes, largest first, into the first sequence with
room for it, and a tournament tree over the room left finds that sequence.  Gaps that
remain are filled with tokens cut from the emptiest sequences, and the last sequence
falls into powers of two, so nothing is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.rows import map_rows, worker_cache
from lakeworks.llm.spaced_words import TextEncoder

GROUP = 10_000  # documents that one group holds in memory
PLACED = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")

#: A run of one item's tokens: item, first token, number of tokens.
Cut = tuple[int, int, int]


class Rooms:
    """A tournament tree over bins: each node holds the most room that a bin below it has left."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.most = [capacity] * (2 * self.leaves)

    def take(self, size: int) -> int:
        """Put ``size`` into the first bin with room for it and return that bin."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        found = node - self.leaves
        most[node] -= size
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return found


def first_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins as lists of item positions: largest item first, each into the first bin that takes it."""
    rooms, bins = Rooms(len(sizes), capacity), []
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        at = rooms.take(sizes[item])
        if at == len(bins):
            bins.append([])
        bins[at].append(item)
    return bins


def without_gaps(bins: list[list[Cut]], capacity: int) -> Iterator[list[Cut]]:
    """Fill the bins' gaps from the emptiest bins; the last one is split into powers of two."""
    fill = lambda cuts: sum(c[2] for c in cuts)
    bins = sorted(bins, key=fill, reverse=True)
    at = 0
    while at < len(bins):
        cuts, room = bins[at], capacity - fill(bins[at])
        while room and at < len(bins) - 1:
            item, start, length = bins[-1].pop()
            taken = min(room, length)
            cuts.append((item, start + length - taken, taken))
            room -= taken
            if taken < length:
                bins[-1].append((item, start, length - taken))
            elif not bins[-1]:
                bins.pop()
        if room:
            yield from powers_of_two(cuts)
        else:
            yield cuts
        at += 1


def powers_of_two(cuts: list[Cut]) -> Iterator[list[Cut]]:
    """Split a bin into bins whose sizes are the powers of two that its own size adds up from."""
    left = sum(c[2] for c in cuts)
    cuts = cuts[::-1]
    while left:
        room, part = 1 << (left.bit_length() - 1), []
        left -= room
        while room:
            item, start, length = cuts.pop()
            taken = min(room, length)
            part.append((item, start, taken))
            room -= taken
            if taken < length:
                cuts.append((item, start + taken, length - taken))
        yield part


def fill_sequences(docs: DataFrame, tokenizer_json: str, length: int = 1024, end_id: int = 0,
                   seed: int = 42) -> DataFrame:
    """Every token of every document in sequences of ``length`` tokens, or of a smaller power of two.

    A document is the ids of ``text`` and ``end_id``; a NULL or empty text is the end token
    alone.  Each row of the result is a run of one document's tokens: ``start`` counts the
    document's tokens before it, ``ids`` holds little-endian 32-bit ids, ``doc_tokens`` is the
    document's length, and ``offset`` the run's place in its sequence.  Other columns are ignored,
    repeated rows are packed as often as they occur, and an empty table gives an empty one.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = end_id.to_bytes(4, "little")

    def pack(rows):
        from pyspark import TaskContext

        encoder = worker_cache("text_ids", lambda: TextEncoder(spec.value))
        sequence = TaskContext.get().partitionId() << 36
        held: list[tuple] = []  # document, tokens before the rest, ids of the rest, tokens

        def flush():
            nonlocal sequence
            held.sort(key=lambda d: (len(d[2]), d[2], d[0] or 0))
            bins = first_fit([len(d[2]) // 4 for d in held], length)
            cuts = [[(i, 0, len(held[i][2]) // 4) for i in chosen] for chosen in bins]
            for found in without_gaps(cuts, length):
                offset = 0
                for item, start, size in found:
                    doc_id, before, ids, total = held[item]
                    yield (doc_id, before + start, size, ids[4 * start:4 * (start + size)], total, sequence, offset)
                    offset += size
                sequence += 1
            held.clear()

        for doc_id, text in rows:
            ids = encoder(text or "") + end
            total, width = len(ids) // 4, 4 * length
            whole = len(ids) // width * width
            for at in range(0, whole, width):
                yield doc_id, at // 4, length, ids[at:at + width], total, sequence, 0
                sequence += 1
            if whole < len(ids):
                held.append((doc_id, whole // 4, ids[whole:], total))
            if len(held) >= GROUP:
                yield from flush()
        yield from flush()

    dealt = docs.select("doc_id", "text").repartition(F.rand(seed))
    return map_rows(dealt, pack, PLACED)
