"""Token counts of whole texts for a byte-level BPE tokenizer.

Pre-tokens (the pieces its split pattern makes) are encoded apart from each other, so
a text's count is the sum over its pre-tokens.  Lengths are looked up in two tiers on
the map side: a broadcast table of the most frequent pre-tokens of the whole corpus,
then a cache in each worker that encodes what it has not seen.  No pre-token is shuffled;
only each task's short list of frequent ones is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.rows import map_rows, worker_cache
from lakeworks.llm.wordpieces import byte_letters

#: The split pattern of byte-level BPE vocabularies of this family.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that newer Unicode versions made letters or digits, on which libraries may
#: differ; a text that holds one is encoded as a whole.
UNSETTLED = ("[՘֋֌࢏౜೜₏₝-₟꟎-꟱꭬꭭"
             "\U00010000-\U0001efff\U00020000-\U0010ffff]")
FREQUENT = 50_000  # entries of the broadcast table
PER_TASK = 5_000  # frequent pre-tokens that one task reports
CACHED = 400_000  # pre-tokens that a worker remembers
LONGEST_CACHED = 40  # characters
_PART = 1 << 20


def parts(text: str, size: int = _PART) -> Iterator[str]:
    """Cut a long text before a space that follows a letter and precedes one, where no pre-token is cut."""
    start = 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while 0 <= cut < len(text) - 1 and not (text[cut - 1].isalpha() and text[cut + 1].isalpha()):
            cut = text.find(" ", cut + 1)
        if not 0 <= cut < len(text) - 1:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def frequent_pretokens(docs: DataFrame, size: int = FREQUENT) -> list[str]:
    """The most frequent pre-tokens over all texts, from one bounded list of each task."""
    def top(rows):
        import regex

        split, seen = regex.compile(PRE_TOKENS), Counter()
        for (text,) in rows:
            for part in parts(text or ""):
                seen.update(split.findall(part))
            if len(seen) > 4 * CACHED:
                seen = Counter(dict(seen.most_common(CACHED)))
        for token, n in seen.most_common(PER_TASK):
            if len(token) <= LONGEST_CACHED:
                yield token, n

    found = map_rows(docs.select("text"), top, "token string, n bigint").groupBy("token").agg(F.sum("n").alias("n"))
    return [r.token for r in found.orderBy(F.desc("n"), "token").limit(size).collect()]


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row; a NULL text counts as empty.

    Special strings inside a text count as the tokenizer's library counts them.  Other
    columns are ignored and repeated rows are kept.
    """
    import json

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    common = frequent_pretokens(docs)
    lengths = bytes(min(255, len(e)) for e in tokenizer.encode_batch(common, add_special_tokens=False))
    specials = [t["content"] for t in json.loads(tokenizer_json).get("added_tokens", [])]
    table = docs.sparkSession.sparkContext.broadcast((tokenizer_json, common, lengths))

    def load():
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        coder = Tokenizer.from_str(table.value[0])
        coder.no_truncation()
        coder.no_padding()
        return coder

    def count(rows):
        import regex

        coder = worker_cache("count_coder", load)
        first = dict(zip(table.value[1], table.value[2]))
        second = worker_cache("count_lengths", dict)
        split = regex.compile(PRE_TOKENS)
        whole = regex.compile("|".join([UNSETTLED, *map(regex.escape, specials)]))
        model, letters = coder.model, byte_letters()
        length = lambda token: len(model.tokenize(token.encode().decode("latin-1").translate(letters)))
        for doc_id, text in rows:
            text = text or ""
            size = len(text.encode())
            if whole.search(text):
                yield doc_id, size, len(coder.encode(text, add_special_tokens=False))
                continue
            total = 0
            for part in parts(text):
                tokens = split.findall(part)
                found = list(map(first.get, tokens))
                if None in found:
                    rest = [t for t, n in zip(tokens, found) if n is None]
                    missing = list({t for t in rest if t not in second})
                    if len(second) + len(missing) > CACHED:
                        second.clear()
                        missing = list(set(rest))
                    fresh = {t: length(t) for t in missing}
                    second.update((t, n) for t, n in fresh.items() if len(t) <= LONGEST_CACHED)
                    total += sum(second[t] if t in second else fresh[t] for t in rest)
                    total += sum(filter(None, found))
                else:
                    total += sum(found)
            yield doc_id, size, total

    return map_rows(docs.select("doc_id", "text"), count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
