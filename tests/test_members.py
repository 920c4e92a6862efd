import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeworks.operators.batching import size_probabilities
from lakeworks.operators.nested import update_fields
from lakeworks.plans import members
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_nested_update(spark, sf001, con):
    df = members.nested_field_update(spark, sf001)
    assert_same(df, con, members.NESTED_UPDATE_SQL)
    assert df.schema["profile"].dataType.simpleString() == (
        "struct<name:string,contact:struct<email:string,city:string>,account:struct<balance:double,segment:string>>")


def test_nested_add(spark, sf001, con):
    df = members.nested_field_add(spark, sf001)
    assert_same(df, con, members.NESTED_ADD_SQL)
    assert df.schema["profile"].dataType.simpleString() == (
        "struct<name:string,contact:struct<email:string,city:string>,"
        "account:struct<balance:double,segment:string,currency:string>,flags:struct<is_vip:boolean>>")


def test_nested_odd_rows(spark, odd):
    assert_same(members.nested_field_update(spark, odd), duck(odd), members.NESTED_UPDATE_SQL)
    assert_same(members.nested_field_add(spark, odd), duck(odd), members.NESTED_ADD_SQL)


def test_nested_refusals_and_passthrough(spark):
    df = spark.createDataFrame([(1, {"x": 1, "y": None}, [1, 2], None)],
                               "id int, s struct<x:int,y:int>, a array<int>, t struct<z:int>")
    with pytest.raises(ValueError):
        update_fields(df, {"s": F.lit(1), "s.x": F.lit(2)})
    with pytest.raises(ValueError):
        update_fields(df, {"a.b": F.lit(1)})
    out = update_fields(df, {"s.y": F.col("s.x") + 1, "new.deep.v": F.lit("v")}).first()
    assert out.s.x == 1 and out.s.y == 2 and out.a == [1, 2] and out.t is None
    assert out.new.deep.v == "v"


def test_profile_json_round_trip(spark, sf001):
    df = members.members(spark, sf001)
    js = members.profile_to_json(spark, sf001)
    schema = df.schema["profile"].dataType
    back = js.select("member_id", F.from_json("profile_json", schema).alias("profile"))
    assert sorted(back.collect()) == sorted(df.select("member_id", "profile").collect())
    assert js.filter(F.col("profile_json").contains("null")).count() == 0


def test_uuid_tags(spark, sf001):
    rows = members.row_uuid_tag(spark, sf001).collect()
    pattern = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(pattern.match(r.uuid) for r in rows)
    assert len({r.uuid for r in rows}) == len(rows)


def test_batch_laws(spark, sf001):
    ids = sorted(r.member_id for r in members.members(spark, sf001).collect())
    batches = [r.batch for r in members.random_id_batches(spark, sf001).collect()]
    parts = [b.split(",") for b in batches]
    assert sorted(x for p in parts for x in p) == ids
    assert all(1 <= len(p) <= 5 for p in parts)
    again = members.random_batches(members.members(spark, sf001).repartition(5).orderBy(F.rand()), "member_id")
    assert sorted(batches) == sorted(r.batch for r in again.collect())


def test_batch_size_distribution(spark):
    assert [round(p, 4) for p in size_probabilities(5)] == [0.2, 0.32, 0.288, 0.1536, 0.0384]
    ids = spark.range(40000).select(F.format_string("%018x", "id").alias("member_id"))
    sizes = Counter(len(r.batch.split(",")) for r in members.random_batches(ids, "member_id", 7).collect())
    total = sum(sizes.values())
    assert total >= 5000
    for k, p in enumerate(size_probabilities(5), start=1):
        assert abs(sizes[k] / total - p) <= 0.02


def test_user_functions_match_builtin_expressions(spark, sf001):
    got = {r.member_id: tuple(r)[1:] for r in members.user_function_extension(spark, sf001).collect()}
    df = members.members(spark, sf001)
    email = F.col("profile.contact.email")
    bal = F.col("profile.account.balance")
    want_df = df.select(
        "member_id",
        F.when(email.contains("@"), F.lower(F.substring_index(email, "@", -1))).alias("d"),
        F.array_join(F.array_sort(F.array_distinct(F.filter(F.transform(F.coalesce("tags", F.array()), lambda t: F.trim(t)),
                                                             lambda t: t != "")), ), ",").alias("t"),
        F.when(bal < 0, "negative").when(bal < 1000, "low").when(bal.isNotNull(), "high").alias("b"))
    want = {r.member_id: (r.d, r.t, r.b) for r in want_df.collect()}
    assert got == want


def test_bucketed_group_calls_match_plain_groups(spark):
    import pandas as pd

    from lakeworks.operators.extension import map_groups

    def summary(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [group["k"].iloc[0]], "n": [len(group)], "s": [int(group["v"].sum())]})

    df = spark.range(3000).select((F.col("id") % 97).alias("k"), F.col("id").alias("v"))
    plain = map_groups(df, ["k"], summary, "k long, n long, s long")
    batched = map_groups(df, ["k"], summary, "k long, n long, s long", small_groups=True)
    assert sorted(plain.collect()) == sorted(batched.collect())
