"""Quality rules whose thresholds follow each language and source.

Four measures of every text are compared with fences around the middle half of the texts
of the same language and source.  The quartiles come from mergeable quantile sketches
(KLL): one sketch per language and source, merged upwards into one per language and one
for everything, which stand in where a group is too small to judge by.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.rows import map_rows
from lakeworks.operators.sizing import small_side

COUNTS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
          "n_lines bigint")
SYMBOLS = b"#*$%&|<>"
MIN_GROUP = 200  # texts; a smaller group borrows the thresholds of its language
FENCE = 3.0  # interquartile ranges beyond the quartiles
#: Each measure with the least distance from the quartile at which a text may be rejected.
MEASURES = {
    "word_length": ("try_divide(word_chars, n_words)", 3.0),
    "symbol_share": ("try_divide(n_symbols, n_words)", 0.3),
    "dup_line_share": ("try_divide(n_dup_lines, n_lines)", 0.5),
    "repeat_share": ("try_divide(n_repeat_words, n_words)", 0.3),
}


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """How many words lie in a window of ``width`` words that the text holds twice or more."""
    if len(words) <= width:
        return 0
    ids: dict[bytes, int] = {}
    codes = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    named = codes
    for step in range(1, width):  # name longer and longer windows, so that codes stay small
        named = named[:-1] * len(ids) + codes[step:]
        if step < width - 1 and len(ids) ** (step + 2) >= 1 << 62:
            named = np.unique(named, return_inverse=True)[1]
    _, where, n = np.unique(named, return_inverse=True, return_counts=True)
    hit = n[where] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(width):
        inside[shift:shift + len(hit)] |= hit
    return int(inside.sum())


def text_counts(data: bytes) -> tuple[int, ...]:
    """The columns of COUNTS for one text in UTF-8; words are runs of anything but ASCII white space."""
    words = data.split()
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    chars = sum(map(len, words))
    if not data.isascii():  # bytes that continue a character
        chars -= int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) == 0x80))
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated_window_words(words), len(lines)


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns of COUNTS and ``base_failed``; a NULL text has no words.

    Columns of ``docs`` that carry one of these names are replaced.
    """
    made = {c.split()[0] for c in COUNTS.split(", ")} | {"base_failed"}
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in made])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    rows = kept.withColumn("_bytes", F.col("text").cast("binary"))
    counted = map_rows(rows, lambda rs: ((*r[:-1], *text_counts(r[-1] or b"")) for r in rs), f"{schema}, {COUNTS}")
    few, repeats = F.col("n_words") < 50, 100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    return counted.withColumn("base_failed", few | repeats)


def thresholds(counted: DataFrame) -> DataFrame:
    """Per language and source: ``limits``, an array of (low, high) in the order of MEASURES."""
    sound = counted.filter(~F.col("base_failed"))
    sketches = sound.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(F.expr(m)).alias(c) for c, (m, _) in MEASURES.items()])
    merged = sketches.cube("lang", "source").agg(
        F.grouping_id().alias("level"), F.sum("n").alias("n"),
        *[F.kll_merge_agg_double(c).alias(c) for c in MEASURES]).filter("level != 2")
    quartile = lambda c, q: F.kll_sketch_get_quantile_double(F.col(c), F.lit(q))
    fences = []
    for c, (_, least) in MEASURES.items():
        reach = F.greatest(FENCE * (quartile(c, 0.75) - quartile(c, 0.25)), F.lit(least))
        fences.append(F.struct((quartile(c, 0.25) - reach).alias("low"), (quartile(c, 0.75) + reach).alias("high")))
    judged = merged.select("lang", "source", "level", "n", F.array(*fences).alias("limits"))
    groups = judged.filter("level = 0").select("lang", "source", "n", "limits")
    by_lang = judged.filter("level = 1").select(F.col("lang").alias("l"), F.col("n").alias("ln"),
                                                F.col("limits").alias("ll"))
    overall = judged.filter("level = 3").select(F.col("limits")).scalar()
    chosen = (F.when(F.col("n") >= MIN_GROUP, F.col("limits")).when(F.col("ln") >= MIN_GROUP, F.col("ll"))
              .otherwise(overall))
    return groups.join(by_lang, F.col("lang").eqNullSafe(F.col("l"))).select("lang", "source", chosen.alias("limits"))


def judge(counted: DataFrame, measures: DataFrame | None = None) -> DataFrame:
    """``counted`` with ``kept``: it passes the base rules and lies within its group's fences.

    The fences are taken from ``measures``, a stored table of the same rows that need not have their
    texts; without it, ``counted`` is read twice and should be stored.  NULL languages and sources
    form groups of their own; a group without a sound text rejects nothing beyond the base rules.
    """
    limits = small_side(thresholds(counted if measures is None else measures).select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.col("limits").alias("_limits")))
    inside = F.lit(True)
    for i, (measure, _) in enumerate(MEASURES.values()):
        limit = F.get(F.col("_limits"), F.lit(i))
        inside = inside & F.expr(measure).between(limit["low"], limit["high"])
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return (counted.join(limits, same, "left")
            .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(F.coalesce(inside, F.lit(True))))
            .drop("_lang", "_source", "_limits"))
