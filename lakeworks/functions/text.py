"""Tokens and adjacent pairs as array expressions, so long texts are processed
inside the JVM without a Python round trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode letters, Unicode numbers and underscore; everything else separates tokens.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"

MAX_STOP_WORDS = 10_000  # longest word list inlined into the plan; longer lists are joined


def tokenize(text: Column) -> Column:
    """Lower-case ``text`` (full Unicode mapping) and return its runs of word characters."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def remove_words(tokens: Column, words: Sequence[str]) -> Column:
    """Drop every token exactly equal to one of ``words``; order and repeats are kept."""
    if not words:
        return tokens
    stop = F.array(*[F.lit(w) for w in sorted(set(words))])
    return F.filter(tokens, lambda t: ~F.array_contains(stop, t))


def adjacent_pairs(tokens: Column) -> Column:
    """``[a, b, c]`` -> ``[{w1: a, w2: b}, {w1: b, w2: c}]``; fewer than two tokens give ``[]``."""
    n = F.size(tokens)
    return F.zip_with(F.slice(tokens, 1, F.greatest(n - 1, F.lit(0))),
                      F.slice(tokens, 2, F.greatest(n - 1, F.lit(0))),
                      lambda a, b: F.struct(a.alias("w1"), b.alias("w2")))


def positions_with_next(tokens: Column) -> Column:
    """One struct per token: the token as ``w1`` and the token after it as ``w2`` (NULL at the end).

    Counting these structs gives word counts (group by ``w1``) and pair counts
    (rows with ``w2`` set) from one explode and one shuffle.
    """
    n = F.size(tokens)
    return F.zip_with(tokens, F.slice(tokens, 2, F.greatest(n - 1, F.lit(0))),
                      lambda a, b: F.struct(a.alias("w1"), b.alias("w2")))
