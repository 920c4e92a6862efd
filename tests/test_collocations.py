import pytest
from pyspark.sql import functions as F

from lakeworks.functions.text import adjacent_pairs, remove_words, tokenize
from lakeworks.plans import collocations as co
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_article_tokens(spark, sf001, con):
    assert_same(co.article_tokens(spark, sf001), con, co.ARTICLE_TOKENS_SQL)


def test_word_counts(spark, sf001, con):
    assert_same(co.word_counts(spark, sf001), con, co.WORD_COUNTS_SQL)


def test_bigram_counts(spark, sf001, con):
    assert_same(co.bigram_counts(spark, sf001), con, co.BIGRAM_COUNTS_SQL)


def test_bigram_share(spark, sf001, con):
    df = co.bigram_share_of_total(spark, sf001)
    assert_same(df, con, co.BIGRAM_SHARE_SQL)
    assert abs(df.agg(F.sum("share")).first()[0] - 1.0) < 1e-9


def test_npmi(spark, sf001, con):
    assert_same(co.npmi_collocations(spark, sf001), con, co.NPMI_SQL)


def test_token_rules(spark):
    # A decomposed accent (e + U+0301) splits a token; a precomposed one does not.
    text = "H\u00e9llo, W\u00d6RLD_1 e\u0301t\u00e9 NA le  x"
    df = spark.createDataFrame([(text,)], "t string")
    toks = df.select(tokenize(F.col("t")).alias("t")).first().t
    assert toks == ["h\u00e9llo", "w\u00f6rld_1", "e", "t\u00e9", "na", "le", "x"]
    kept = df.select(remove_words(tokenize(F.col("t")), ["na", "NA", "le "]).alias("t")).first().t
    assert kept == ["h\u00e9llo", "w\u00f6rld_1", "e", "t\u00e9", "le", "x"]


def test_pairs_of_short_lists(spark):
    df = spark.createDataFrame([([],), (["a"],), (["a", "b", "a"],)], "t array<string>")
    got = [[(p.w1, p.w2) for p in r.p] for r in df.select(adjacent_pairs(F.col("t")).alias("p")).collect()]
    assert got == [[], [], [("a", "b"), ("b", "a")]]


def test_empty_corpus_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([("no tab here",)], "line string").write.parquet(str(tmp_path / "article_lines.parquet"))
    spark.createDataFrame([("na",)], "word string").write.parquet(str(tmp_path / "stop_words.parquet"))
    assert co.npmi_collocations(spark, str(tmp_path)).count() == 0


def test_joined_stop_word_removal_equals_inline(spark, odd):
    from lakeworks.operators.tokens import remove_listed_tokens

    raw = co.article_texts(spark, odd).select("article_id", tokenize(F.col("text")).alias("tokens"))
    raw = raw.unionByName(spark.createDataFrame([("x", None), ("y", [])], raw.schema))
    stop = spark.read.parquet(f"{odd}/stop_words.parquet")
    inline = remove_listed_tokens(raw, "tokens", stop)
    joined = remove_listed_tokens(raw, "tokens", stop, inline_limit=0)
    key = lambda r: (r.article_id, tuple(r.tokens) if r.tokens is not None else None)
    assert sorted(map(key, inline.collect()), key=str) == sorted(map(key, joined.collect()), key=str)


def test_article_keywords(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(co.article_keywords(spark, folder), duck(folder), co.KEYWORDS_SQL)


def test_keywords_of_joined_lines(spark):
    rows = [("1", ["x", "y", "y"]), ("1", ["x"]), ("2", ["y", "é", "z"]), ("3", [])]
    tokens = spark.createDataFrame(rows, "article_id string, tokens array<string>")
    got = sorted(map(tuple, co.keywords(tokens, 2).collect()))
    # "x" occurs twice in one of two articles; "y" is in both and marks out neither.
    assert got == [("1", 1, "x", 1.386294), ("1", 2, "y", 0.0), ("2", 1, "z", 0.693147), ("2", 2, "é", 0.693147)]
