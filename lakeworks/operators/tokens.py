"""Removing listed words from token arrays, for word lists of any size.

A short list (up to ``inline_limit`` distinct words) is inlined into the plan
as a literal array and filtered inside each row.  A longer list is applied
with a join instead: the tokens of every distinct row are exploded with their
positions, listed words are removed with a left anti join on the word, the
remaining tokens are gathered back in position order, and the result is joined
to every input row by a 128-bit row hash (repeated rows share one entry).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.text import MAX_STOP_WORDS, remove_words


def remove_listed_tokens(df: DataFrame, tokens: str, words: DataFrame, word: str = "word",
                         inline_limit: int = MAX_STOP_WORDS) -> DataFrame:
    """Drop from the array column ``tokens`` every element equal to a listed word.

    Order and repeats of the kept tokens are preserved; a NULL array stays NULL.
    """
    listed = words.select(F.col(word).alias("_w")).filter(F.col("_w").isNotNull()).distinct()
    head = [r[0] for r in listed.limit(inline_limit + 1).collect()]
    if len(head) <= inline_limit:
        return df.withColumn(tokens, remove_words(F.col(tokens), head))

    cols = df.columns
    keys = [F.xxhash64(F.lit(1), *cols).alias("_k1"), F.xxhash64(F.lit(2), *cols).alias("_k2")]
    rows = df.select(*cols, *keys)
    distinct = rows.dropDuplicates(["_k1", "_k2"])
    exploded = distinct.select("_k1", "_k2", F.posexplode(tokens).alias("_pos", "_tok"))
    kept = exploded.join(listed, exploded["_tok"] == listed["_w"], "left_anti")
    rebuilt = kept.groupBy("_k1", "_k2").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_pos", "_tok"))), lambda x: x["_tok"]).alias("_kept"))
    joined = rows.join(rebuilt, ["_k1", "_k2"], "left")
    cleaned = F.when(F.col(tokens).isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("_kept"), F.array().cast(df.schema[tokens].dataType)))
    return joined.select(*[cleaned.alias(c) if c == tokens else F.col(c) for c in cols])
