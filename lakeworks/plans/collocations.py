"""Word statistics over ``article_lines`` (``article_id TAB text``) and ``stop_words``:
token lists, word counts, bigram counts and shares, and NPMI collocations.

A line without a tab yields nothing; the text is everything after the first tab.
Tokens are lower-cased runs of Unicode letters, numbers and ``_``.  Stop words are
removed before pairing, so a pair may bridge a removed word.  Pairs never cross
lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.text import adjacent_pairs, positions_with_next, tokenize
from lakeworks.operators.ranking import top_k_per_group
from lakeworks.operators.sizing import small_side
from lakeworks.operators.tokens import remove_listed_tokens
from lakeworks.session import job_dir, shared_root
from lakeworks.sources.tables import read_delimited, read_lines, read_table, write_delimited


def article_texts(spark: SparkSession, tables_dir: str, distinct: bool = False) -> DataFrame:
    """(article_id, text) of every line with a tab, or of every distinct one."""
    line, lines = F.col("line"), read_lines(spark, tables_dir, "article_lines")
    tab = F.instr(line, "\t")
    return ((lines.distinct() if distinct else lines).filter(tab > 0)
            .select(F.substring_index(line, "\t", 1).alias("article_id"),
                    F.expr("substring(line, instr(line, '\t') + 1)").alias("text")))


def article_tokens(spark: SparkSession, tables_dir: str, distinct: bool = False) -> DataFrame:
    """Token list of every article line, stop words removed (any size of stop list)."""
    raw = article_texts(spark, tables_dir, distinct).select("article_id", tokenize(F.col("text")).alias("tokens"))
    return remove_listed_tokens(raw, "tokens", read_table(spark, tables_dir, "stop_words"))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every token after stop-word removal."""
    return (article_tokens(spark, tables_dir).select(F.explode("tokens").alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("word_count")))


def bigram_counts(spark: SparkSession, tables_dir: str, first_word: str | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Counts of the adjacent pairs starting with ``first_word`` (no stop-word removal).

    The default first word is the corpus's most frequent token.  The result is
    also written as ``w1 TAB w2 TAB pair_count`` lines.
    """
    tokens = article_texts(spark, tables_dir).select(tokenize(F.col("text")).alias("tokens"))
    if first_word is None:
        # One tokenising pass gives both the most frequent token and its pairs.
        pc = position_counts(tokens)
        row = (pc.groupBy("w1").agg(F.sum("n").alias("c"))
               .orderBy(F.col("c").desc(), F.col("w1").asc()).first())
        first_word = row["w1"] if row else None
        pairs = (pc.filter((F.col("w1") == F.lit(first_word)) & F.col("w2").isNotNull())
                 .select("w1", "w2", F.col("n").alias("pair_count")))
    else:
        fw = F.lit(first_word)
        pairs = (tokens.filter(F.array_contains("tokens", fw))
                 .select(F.explode(F.filter(adjacent_pairs(F.col("tokens")), lambda p: p["w1"] == fw)).alias("p"))
                 .groupBy(F.col("p.w1").alias("w1"), F.col("p.w2").alias("w2"))
                 .agg(F.count(F.lit(1)).alias("pair_count")))
    out_dir = out_dir or job_dir(spark, "bigram_counts")
    write_delimited(pairs.orderBy("w1", "w2"), out_dir)
    return read_delimited(spark, out_dir, "w1 string, w2 string, pair_count bigint").orderBy("w1", "w2")


def position_counts(tokens: DataFrame) -> DataFrame:
    """(w1, w2, n): every token with its successor (w2 NULL for the last token of a line).

    The result is checkpointed to the shared folder: word counts, pair counts
    and both corpus totals are all read from it, so the texts are tokenised
    once however many results use them.
    """
    shared_root(tokens.sparkSession)
    return (tokens.select(F.explode(positions_with_next(F.col("tokens"))).alias("p"))
            .groupBy(F.col("p.w1").alias("w1"), F.col("p.w2").alias("w2"))
            .agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True))


def bigram_share_of_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every adjacent pair (after stop-word removal) with its share of all pairs."""
    pc = position_counts(article_tokens(spark, tables_dir))
    pairs = pc.filter(F.col("w2").isNotNull())
    total = pairs.agg(F.sum("n")).scalar()
    return pairs.select("w1", "w2", F.col("n").alias("pair_count"),
                        (F.col("n") / total).alias("share"))


def npmi_collocations(spark: SparkSession, tables_dir: str, min_count: int = 500,
                      k: int = 39) -> DataFrame:
    """The k pairs with the highest normalised PMI among pairs seen at least ``min_count`` times.

    npmi = ln((n_ab/B) / ((n_a/W)(n_b/W))) / -ln(n_ab/B), with W the number of
    tokens and B the number of pairs of the whole corpus, taken before the
    threshold; NULL when n_ab = B.  Ordered by unrounded npmi, then w1, w2;
    rounded to 3 decimals afterwards.
    """
    pc = position_counts(article_tokens(spark, tables_dir))
    words = pc.groupBy("w1").agg(F.sum("n").alias("n_word"))
    tokens_total = pc.agg(F.sum("n")).scalar()
    pairs_total = pc.filter(F.col("w2").isNotNull()).agg(F.sum("n")).scalar()
    frequent = pc.filter(F.col("w2").isNotNull() & (F.col("n") >= min_count))
    a = words.select(F.col("w1"), F.col("n_word").alias("n_a"))
    b = words.select(F.col("w1").alias("w2"), F.col("n_word").alias("n_b"))
    scored = frequent.join(a, "w1").join(b, "w2")
    p_ab = F.col("n") / pairs_total
    p_a = F.col("n_a") / tokens_total
    p_b = F.col("n_b") / tokens_total
    npmi = F.try_divide(F.ln(p_ab / (p_a * p_b)), -F.ln(p_ab))
    best = scored.select("w1", "w2", npmi.alias("npmi")).orderBy(
        F.col("npmi").desc_nulls_last(), "w1", "w2").limit(k)
    return best.select("w1", "w2", F.round("npmi", 3).alias("npmi"))


def keywords(tokens: DataFrame, k: int = 10) -> DataFrame:
    """(article_id, rank, word, score): the words that are frequent in an article and rare in others.

    A word's score is its occurrences in the article times ln(articles / articles that have it).
    Rows of ``tokens`` with one id are one article, and articles without tokens do not count.
    """
    shared_root(tokens.sparkSession)
    inside = (tokens.select("article_id", F.explode("tokens").alias("word")).groupBy("article_id", "word")
              .agg(F.count("*").alias("tf")).checkpoint())
    articles = inside.select("article_id").distinct().count()
    held = small_side(inside.groupBy("word").agg(F.count("*").alias("df")))
    score = F.round(F.col("tf") * F.ln(F.lit(articles) / F.col("df")), 6)
    best = top_k_per_group(inside.join(held, "word").withColumn("score", score), ["article_id"],
                           [F.col("score").desc(), F.col("word").asc()], k, "rank")
    return best.select("article_id", "rank", "word", "score")


def article_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that mark out each article; repeated lines count once."""
    return keywords(article_tokens(spark, tables_dir, distinct=True), k)


# Reference SQL (DuckDB).
TEXTS_SQL = r"""
texts AS (
  SELECT split_part(line, chr(9), 1) AS article_id,
         substring(line, strpos(line, chr(9)) + 1) AS text
  FROM article_lines WHERE strpos(line, chr(9)) > 0
),
raw AS (SELECT article_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+', 0) AS t FROM texts),
sw AS (SELECT list(word) AS sw FROM stop_words),
toks AS (SELECT article_id, list_filter(t, lambda x: NOT list_contains(sw, x)) AS tokens FROM raw, sw)"""

ARTICLE_TOKENS_SQL = "WITH " + TEXTS_SQL + "\nSELECT article_id, tokens FROM toks"

WORD_COUNTS_SQL = "WITH " + TEXTS_SQL + """
SELECT word, count(*) AS word_count FROM (SELECT unnest(tokens) AS word FROM toks) GROUP BY word
"""

_PAIRS_SQL = """,
pairs AS (
  SELECT tokens[i] AS w1, tokens[i + 1] AS w2
  FROM (SELECT tokens, unnest(range(1, len(tokens))) AS i FROM toks)
)"""

BIGRAM_SHARE_SQL = "WITH " + TEXTS_SQL + _PAIRS_SQL + """
SELECT w1, w2, count(*) AS pair_count, count(*) / (SELECT count(*) FROM pairs) AS share
FROM pairs GROUP BY w1, w2
"""

NPMI_SQL = "WITH " + TEXTS_SQL + _PAIRS_SQL + """,
wc AS (SELECT word, count(*) AS n FROM (SELECT unnest(tokens) AS word FROM toks) GROUP BY word),
tot AS (SELECT (SELECT sum(n) FROM wc) AS W, (SELECT count(*) FROM pairs) AS B),
pc AS (SELECT w1, w2, count(*) AS n_ab FROM pairs GROUP BY w1, w2),
scored AS (
  SELECT pc.w1, pc.w2,
         CASE WHEN n_ab = B THEN NULL ELSE
           ln((n_ab / B) / ((a.n / W) * (b.n / W))) / -ln(n_ab / B) END AS npmi
  FROM pc JOIN wc a ON pc.w1 = a.word JOIN wc b ON pc.w2 = b.word, tot
  WHERE n_ab >= 500
)
SELECT w1, w2, round(npmi, 3) AS npmi FROM scored ORDER BY npmi DESC NULLS LAST, w1, w2 LIMIT 39
"""

BIGRAM_COUNTS_SQL = r"""
WITH texts AS (
  SELECT substring(line, strpos(line, chr(9)) + 1) AS text FROM article_lines WHERE strpos(line, chr(9)) > 0
),
toks AS (SELECT regexp_extract_all(lower(text), '[\p{L}\p{N}_]+', 0) AS tokens FROM texts),
fw AS (SELECT w FROM (SELECT unnest(tokens) AS w FROM toks) GROUP BY w ORDER BY count(*) DESC, w LIMIT 1),
pairs AS (SELECT tokens[i] AS w1, tokens[i + 1] AS w2 FROM (SELECT tokens, unnest(range(1, len(tokens))) AS i FROM toks))
SELECT w1, w2, count(*) AS pair_count FROM pairs WHERE w1 = (SELECT w FROM fw) GROUP BY w1, w2 ORDER BY w1, w2
"""

KEYWORDS_SQL = "WITH " + TEXTS_SQL.replace("FROM article_lines", "FROM (SELECT DISTINCT line FROM article_lines)") + """,
tf AS (SELECT article_id, word, count(*) AS tf FROM (SELECT article_id, unnest(tokens) AS word FROM toks) GROUP BY ALL),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
scored AS (SELECT article_id, word, round(tf * ln((SELECT count(DISTINCT article_id) FROM tf) / df), 6) AS score
           FROM tf JOIN df USING (word))
SELECT article_id, CAST(row_number() OVER (PARTITION BY article_id ORDER BY score DESC, word) AS INTEGER) AS rank, word, score
FROM scored QUALIFY rank <= 10
"""
