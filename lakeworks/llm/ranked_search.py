"""The best-matching documents of the whole corpus for each item of a query set.

One pass over the texts writes an inverted index of the items' terms in shards of a few
thousand documents.  Postings lie in compressed blocks, each with bounds on what a
document in it can score.  Each shard is then searched with Block-Max MaxScore: lists
whose bounds together cannot lift a new document into the results only serve candidates
from the others, and a block is unpacked only if its bound keeps a candidate alive.
The best documents of all shards are merged.
"""

from __future__ import annotations

import math
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.rows import map_rows
from lakeworks.llm.storage import stored
from lakeworks.llm.wordpieces import slabs
from lakeworks.operators.ranking import top_k_per_group

SHARD_DOCS = 8192
SHARD_HITS = 2_000_000
QUERY_BYTES = 16 << 20  # item texts that are sent to the executors at once
_BLOCK = 128  # postings
_SHARD = ("n_docs bigint, n_terms bigint, doc_ids binary, sizes binary, terms array<int>, found_in array<bigint>, "
          "block_terms binary, last_docs binary, most binary, shortest binary, blocks array<binary>")

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_LETTERS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a text, with A to Z in lower case."""
    return text.translate(_LETTERS).split()


def packed_shard(doc_ids: list[int], sizes: list[int], hits: array, owners: array) -> tuple:
    """An index row: ``hits`` are the query terms found, ``owners`` the documents they stand in."""
    keys, times = np.unique((np.array(hits, np.int64) << 32) | np.array(owners, np.int64), return_counts=True)
    term, doc, length = keys >> 32, keys & 0xFFFFFFFF, np.array(sizes, np.int64)
    start = np.flatnonzero(np.diff(term, prepend=-1))
    found_in = np.diff(start, append=len(term))
    nth = np.arange(len(term)) - np.repeat(start, found_in)
    first = np.flatnonzero(nth % _BLOCK == 0)
    last = np.append(first[1:], len(term))[:len(first)]
    most, shortest = ((np.maximum.reduceat(times, first), np.minimum.reduceat(length[doc], first))
                      if len(first) else (first, first))
    blocks = [zlib.compress(np.stack([doc[a:b], times[a:b]]).astype(np.uint32).tobytes(), 1) for a, b in zip(first, last)]
    return (int((length > 0).sum()), int(length.sum()), np.array(doc_ids, np.int64).tobytes(), length.tobytes(),
            term[start].tolist(), found_in.tolist(), term[first].tobytes(), doc[last - 1].tobytes(),
            most.astype(np.int64).tobytes(), shortest.astype(np.int64).tobytes(), blocks)


def index_terms(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """An inverted index of ``terms`` over whole texts, one row per shard of documents."""
    numbers = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(terms)})

    def index(rows):
        known = numbers.value
        doc_ids, sizes, hits, owners = [], [], array("i"), array("i")
        for doc_id, text in rows:
            size, before = 0, len(hits)
            for part in slabs(text or b""):
                found = terms_of(part)
                size += len(found)
                hits.extend([n for n in map(known.get, found) if n is not None])
            owners.extend([len(doc_ids)] * (len(hits) - before))
            doc_ids.append(doc_id)
            sizes.append(size)
            if len(doc_ids) == SHARD_DOCS or len(hits) >= SHARD_HITS:
                yield packed_shard(doc_ids, sizes, hits, owners)
                doc_ids, sizes, hits, owners = [], [], array("i"), array("i")
        if doc_ids:
            yield packed_shard(doc_ids, sizes, hits, owners)

    named = docs.filter("doc_id IS NOT NULL").select("doc_id", F.col("text").cast("binary"))
    return map_rows(named, index, _SHARD)


class Shard:
    """Scores of one shard's documents, given the size of the corpus and the weights of the terms."""

    def __init__(self, row: tuple, n_docs: int, n_terms: int, weights: np.ndarray):
        numbers = [np.frombuffer(row[i], np.int64) for i in (2, 3, 6, 7, 8, 9)]
        self.doc_ids, sizes, self.block_terms, self.last_docs, most, shortest = numbers
        self.blocks, self.weights = row[10], weights
        relative = lambda size: 50 + 50 * size * n_docs // n_terms
        self.lengths = relative(sizes)
        self.bounds = self.score(self.block_terms, most, relative(shortest))

    def score(self, term, times, length):
        return self.weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length))

    def unpack(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and what its term adds to their scores."""
        docs, times = np.frombuffer(zlib.decompress(self.blocks[block]), np.uint32).reshape(2, -1).astype(np.int64)
        return docs, self.score(self.block_terms[block], times, self.lengths[docs])

    def best(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the documents that can be among the ``k`` best and score ``least`` or more."""
        lists = [(a, b) for a, b in zip(np.searchsorted(self.block_terms, terms),
                                        np.searchsorted(self.block_terms, terms, "right")) if a < b]
        lists.sort(key=lambda ab: -self.bounds[slice(*ab)].max())
        rest = np.cumsum([0, *(self.bounds[slice(*ab)].max() for ab in lists[::-1])])[::-1]  # of a list and those after it
        scores, alive = np.zeros(len(self.doc_ids), np.int64), None
        for n, (a, b) in enumerate(lists):
            if rest[n] >= least:  # essential: a document found first here can still get in
                for block in range(a, b):
                    docs, more = self.unpack(block)
                    scores[docs] += more
            else:
                if alive is None:
                    alive = np.flatnonzero(scores)
                block = a + np.searchsorted(self.last_docs[a:b], alive)
                bound = np.where(block < b, self.bounds[np.minimum(block, b - 1)], 0)
                able = scores[alive] + bound + rest[n + 1] >= least
                alive, block = alive[able], block[able]
                for wanted in np.unique(block[block < b]):
                    docs, more = self.unpack(wanted)
                    scores[docs] += more
            reached = scores if alive is None else scores[alive]
            if len(reached) > k:
                least = max(least, int(np.partition(reached, -k)[-k]))
        alive = np.flatnonzero(scores) if alive is None else alive
        alive = alive[scores[alive] >= least]
        return scores[alive], self.doc_ids[alive]


def search_shards(shards: DataFrame, items: list[tuple], n_docs: int, n_terms: int, weights: np.ndarray,
                  k: int) -> DataFrame:
    """The ``k`` best documents of every partition for each item: its id and its terms' numbers."""
    shared = shards.sparkSession.sparkContext.broadcast((items, weights))

    def search(rows) -> Iterator[tuple]:
        items, weights = shared.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(items)
        for row in rows:
            shard = Shard(row, n_docs, n_terms, weights)
            for n, (_, terms) in enumerate(items):
                scores, ids = best[n]
                found = shard.best(terms, k, int(scores[-1]) if len(scores) == k else 1)
                scores, ids = np.append(scores, found[0]), np.append(ids, found[1])
                first = np.lexsort((ids, -scores))[:k]
                best[n] = scores[first], ids[first]
        for (item_id, _), (scores, ids) in zip(items, best):
            yield from ((item_id, int(i), int(s)) for s, i in zip(scores, ids))

    return map_rows(shards, search, "item_id bigint, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A term weighs more the fewer documents hold it; its repeats add less and less, and less in
    long documents.  Equal scores go by smaller id, and documents that share no term are left out.
    Rows of ``items`` with equal ids are one item.  Documents without an id take no part;
    a repeated row is a document of its own.  A NULL text has no terms.  Other columns are ignored.
    """
    found = [docs.sparkSession.createDataFrame([], "item_id bigint, doc_id bigint, score bigint, rank int")]
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = math.ceil(size / QUERY_BYTES)
    for n in range(chunks):
        of_chunk = F.pmod(F.xxhash64("item_id"), F.lit(chunks)) == n
        wanted: dict[int | None, set[bytes]] = {}
        for item_id, text in items.filter(of_chunk).select("item_id", "text").collect():
            wanted.setdefault(item_id, set()).update(terms_of((text or "").encode()))
        terms = sorted(set().union(*wanted.values()))
        shards = stored(index_terms(docs, terms))
        n_docs, n_terms = shards.agg(F.sum("n_docs"), F.sum("n_terms")).first()
        if not n_terms:
            continue
        held = np.zeros(len(terms), np.int64)
        pairs = shards.select(F.explode(F.arrays_zip("terms", "found_in")).alias("p"))
        for term, count in pairs.groupBy("p.terms").agg(F.sum("p.found_in")).collect():
            held[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held], np.int64)
        number = {t: i for i, t in enumerate(terms)}
        numbered = [(i, np.array(sorted(number[t] for t in ts), np.int64)) for i, ts in wanted.items()]
        best = search_shards(shards, numbered, n_docs, n_terms, weights, k)
        found.append(stored(top_k_per_group(
            best, ["item_id"], [F.col("score").desc(), F.col("doc_id").asc()], k, "rank")))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.select("item_id", "rank", "doc_id", "score")
