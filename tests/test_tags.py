import pytest

from lakeworks.plans import tags
from lakeworks.sources.posts import parse_post_lines
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_post_rows(spark, sf001, con):
    assert_same(tags.post_xml_parse(spark, sf001), con, tags.POST_ROWS_SQL)


def test_tag_year_counts(spark, sf001, con):
    assert_same(tags.tag_year_counts(spark, sf001), con, tags.TAG_YEAR_COUNTS_SQL)


def test_top_tags_by_year(spark, sf001, con):
    assert_same(tags.top_tags_by_year(spark, sf001), con, tags.TOP_TAGS_BY_YEAR_SQL)


def test_top_tags_equal_full_counts_cut(spark, sf001):
    full = tags.tag_year_counts(spark, sf001).filter("year = '2016'").orderBy("count", "tag", ascending=[False, True]).limit(10)
    top = tags.top_tags_by_year(spark, sf001, years=[2016])
    assert sorted(full.collect()) == sorted(top.collect())


def test_malformed_lines_are_skipped(spark):
    # Made-up dump lines: declaration, frame, a good row, a cut row, junk after a row,
    # a wrong element name, a tag repeated within one row.
    lines = ['<?xml version="1.0" encoding="utf-8"?>', "<posts>",
             '  <row Id="1" PostTypeId="1" CreationDate="2010-01-01T00:00:00.000" Score="2" '
             'Title="a &amp; b" Tags="&lt;c#&gt;&lt;.net&gt;" />',
             '<row Id="2" PostTypeId="1" CreationDate="2010-01-01T00:00:00.000" Tags="&lt;x&gt',
             '<row Id="3" PostTypeId="2" CreationDate="2016-05-01T00:00:00.000" ParentId="1" '
             'Score="99999999999" /> <!-- trailing -->',
             '<rowx Id="4" Tags="&lt;y&gt;" />',
             '<row Id="5" CreationDate="2010-02-02T00:00:00.000" Tags="&lt;x&gt;&lt;x&gt;" />',
             "</posts>"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = parse_post_lines(df).orderBy("post_id").collect()
    assert [r.post_id for r in rows] == [1, 3, 5]
    assert rows[0].title == "a & b" and rows[0].tags == ["c#", ".net"]
    assert rows[1].score is None and rows[1].parent_id == 1 and rows[1].tags is None
    counts = {(r.year, r.tag): r["count"] for r in tags.tag_year_counts_of(parse_post_lines(df)).collect()}
    assert counts == {("2010", "c#"): 1, ("2010", ".net"): 1, ("2010", "x"): 2}


def test_suggestion_rules(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(tags.tag_suggestion_rules(spark, folder), duck(folder), tags.TAG_RULES_SQL, allow_empty=True)


def test_rules_at_the_bounds(spark):
    # Made-up questions: a and b stand together in two of the five with a, and c and d in one.
    sets = [["a", "b"], ["b", "a", "a"], ["a"], ["a", "e"], ["a", "e", "f"], ["c", "d"]]
    posts = [(n, 1, "2012-01-01T00:00:00", 0, "", s, None) for n, s in enumerate(sets)]
    posts = spark.createDataFrame(posts + posts[-1:], "post_id bigint, post_type int, creation_date string, score int, "
                                                      "title string, tags array<string>, parent_id bigint")
    got = {(tuple(r.given), r.suggested): (r.together, r.confidence, round(r.lift, 6)) for r in tags.suggestion_rules(posts, 0.001, 0.4).collect()}
    assert got == {(("a",), "b"): (2, 0.4, 1.2), (("b",), "a"): (2, 1.0, 1.2), (("a",), "e"): (2, 0.4, 1.2), (("e",), "a"): (2, 1.0, 1.2)}
    assert tags.suggestion_rules(posts.filter("post_id < 1")).count() == 0
