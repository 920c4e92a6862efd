"""Exact medians against sorting, and the answer times built on them."""

import random
import statistics
from collections import defaultdict

from lakeworks.operators.medians import exact_medians
from lakeworks.plans import tags
from lakeworks.sources.posts import parse_post_lines
from tests.oracle import assert_same, duck


def test_equals_sorting(spark):
    rng = random.Random(2)
    rows = [(g, rng.choice([rng.randint(-50, 50), rng.randint(0, 10**12), 7])) for g in range(40) for _ in range(rng.randint(1, 60))]
    rows += [(99, rng.randint(0, 3)) for _ in range(4000)] + [(98, None), (None, 4), (97, 1), (97, 10**15)]
    groups = defaultdict(list)
    for g, v in rows:
        if g is not None and v is not None:
            groups[g].append(v)
    table = spark.createDataFrame(rows, "g int, v bigint")
    for widths in ([], [10**9, 1000]):
        got = {r.g: r["median"] for r in exact_medians(table, ["g"], "v", widths).collect()}
        assert got == {g: statistics.median(vs) for g, vs in groups.items()}


def test_answer_times(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(tags.tag_response_times(spark, folder), duck(folder), tags.TAG_RESPONSE_TIMES_SQL)


def test_answers_before_their_question_do_not_count(spark):
    # Made-up posts: two answers to question 1, one of them early; question 2 has none; question 3 has no valid time.
    post = '<row Id="{}" PostTypeId="{}" CreationDate="{}" {}/>'
    tag = 'Tags="&lt;a&gt;&lt;b&gt;&lt;a&gt;"'
    lines = [post.format(1, 1, "2012-01-01T10:00:00", tag), post.format(1, 1, "2012-01-01T10:00:00", tag),
             post.format(2, 1, "2012-05-01T00:00:00.5", 'Tags="&lt;a&gt;"'), post.format(3, 1, "2012-13-01T00:00:00", tag),
             post.format(4, 2, "2012-01-01T09:00:00", 'ParentId="1"'), post.format(5, 2, "2012-01-01T11:30:00.000", 'ParentId="1"')]
    posts = parse_post_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
    got = sorted(tuple(r) for r in tags.response_times(posts).collect())
    assert got == [("2012", "a", 2, 1, 1.5), ("2012", "b", 1, 1, 1.5)]
