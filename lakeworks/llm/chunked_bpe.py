"""BPE encoding and decoding that reuses content-defined chunks.

A rolling hash over the bytes cuts every text where the last few bytes say so, so
passages that documents share fall into the same chunks wherever they stand.  A worker
encodes a chunk it keeps meeting once and reuses the tokens.  A cut may run through a
word; such joins are repaired by encoding the words on both sides of the cut together,
over as many chunks as it takes to reach white space, where both encodings agree.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.rows import map_rows, worker_cache
from lakeworks.llm.wordpieces import WordEncoder

CHUNK_BITS = 10  # a cut every 2**10 bytes on average
LONGEST_CHUNK = 1 << 14
CACHED_CHUNKS = 12_000
_SPACE = b" \t\n\r\x0b\x0c"


def chunks(data: bytes, bits: int = CHUNK_BITS) -> list[bytes]:
    """Cut ``data`` after each 8 bytes whose hash ends in ``bits`` zeros, and in overlong chunks."""
    cuts = [0]
    for base in range(0, max(0, len(data) - 7), 1 << 20):  # one part at a time bounds the memory
        h = np.frombuffer(data[base:base + (1 << 20) + 7], np.uint8).astype(np.uint32) + np.uint32(1)
        for step, factor in ((1, 0x01000193), (2, 0x9E3779B1), (4, 0x85EBCA6B)):
            h = h[:-step] * np.uint32(factor) + h[step:]
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x2C1B3C6D)
        for cut in (np.flatnonzero(h >> np.uint32(32 - bits) == 0) + base + 8).tolist():
            cuts.extend(range(cuts[-1] + LONGEST_CHUNK, cut, LONGEST_CHUNK))
            cuts.append(cut)
    cuts.extend(range(cuts[-1] + LONGEST_CHUNK, len(data), LONGEST_CHUNK))
    cuts.append(len(data))
    return [data[a:b] for a, b in zip(cuts, cuts[1:]) if a < b]


class ChunkEncoder:
    """Token ids and token strings of texts, as bytes joined by single spaces."""

    def __init__(self, spec: str):
        render = lambda ids, tokens: (" ".join(map(str, ids)) + "\0" + " ".join(tokens)).encode() if ids else b""
        self.words = WordEncoder(spec, render, b"\1", max_words=300_000)
        self.known: dict[bytes, tuple] = {}
        self.seen = np.zeros(1 << 22, np.bool_)  # chunks met before; only those are worth keeping

    def _render(self, words: list[bytes]) -> tuple[bytes, bytes]:
        values = b"\1".join(filter(None, self.words(words)))
        if not values:
            return b"", b""
        pairs = values.replace(b"\1", b"\0").split(b"\0")
        return b" ".join(pairs[::2]), b" ".join(pairs[1::2])

    def _chunk(self, chunk: bytes) -> tuple[bytes, tuple[bytes, bytes], bytes] | None:
        """What stands before the first white space, the tokens between, and what follows the last.

        None if the chunk has no white space.
        """
        found = self.known.get(chunk)
        if found is None:
            words = chunk.split()
            opens, closes = chunk[0] in _SPACE, chunk[-1] in _SPACE
            if len(words) < 2 and not opens and not closes:
                return None
            head = b"" if opens or not words else words.pop(0)
            tail = b"" if closes or not words else words.pop()
            found = head, self._render(words), tail
            slot = hash(chunk) & (len(self.seen) - 1)
            if self.seen[slot]:
                if len(self.known) >= CACHED_CHUNKS:
                    self.known.clear()
                self.known[chunk] = found
            self.seen[slot] = True
        return found

    def encode(self, data: bytes):
        """Yield (ids, tokens) runs of one text; the parts of a run are joined by spaces."""
        open_word: list[bytes] = []
        for chunk in chunks(data):
            found = self._chunk(chunk)
            if found is None:
                open_word.append(chunk)
                continue
            head, middle, tail = found
            open_word.append(head)
            yield self._render(b"".join(open_word).split())
            yield middle
            open_word = [tail]
        yield self._render(b"".join(open_word).split())


def encode_texts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Per row: ``doc_id``, ``ids`` (decimal token ids joined by spaces) and ``decoded``, the text they decode to.

    A NULL text counts as empty; other columns are ignored and repeated rows are kept.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(rows):
        encoder = worker_cache("chunk_encoder", lambda: ChunkEncoder(spec.value))
        for doc_id, text in rows:
            runs = [run for run in encoder.encode(text or b"") if run[0]]
            yield doc_id, b" ".join(r[0] for r in runs).decode(), b" ".join(r[1] for r in runs).decode()

    return map_rows(docs.select("doc_id", F.col("text").cast("binary")), encode,
                    "doc_id bigint, ids string, decoded string")
