"""Member-profile jobs over ``member_profiles``: nested-field updates, JSON
rendering, row tagging, random id batches and user-function hooks."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.batching import random_batches
from lakeworks.operators.extension import flat_map, map_batches, map_groups, map_values
from lakeworks.operators.nested import update_fields
from lakeworks.session import job_dir, replace_mode
from lakeworks.sources.tables import read_table


def members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "member_profiles")


def nested_field_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Swap contact email and city and lower-case the account segment, in place."""
    return update_fields(members(spark, tables_dir), {
        "profile.contact.email": F.col("profile.contact.city"),
        "profile.contact.city": F.col("profile.contact.email"),
        "profile.account.segment": F.lower(F.col("profile.account.segment")),
    })


def nested_field_add(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append ``profile.account.currency`` and a new ``profile.flags.is_vip`` struct field."""
    return update_fields(members(spark, tables_dir), {
        "profile.account.currency": F.lit("EUR"),
        "profile.flags.is_vip": F.array_contains(F.col("tags"), F.lit("vip")),
    })


def profile_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each profile as JSON text (NULL fields left out) that parses back to the same struct."""
    return members(spark, tables_dir).select("member_id", F.to_json("profile").alias("profile_json"))


def row_uuid_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member row tagged with a fresh random version-4 UUID."""
    return members(spark, tables_dir).select("member_id", F.uuid().alias("uuid"))


def random_id_batches(spark: SparkSession, tables_dir: str, seed: int = 42, max_size: int = 5) -> DataFrame:
    """All member ids packed into seeded random batches, written one batch per text line."""
    batches = random_batches(members(spark, tables_dir), "member_id", seed, max_size)
    path = job_dir(spark, "id_batches")
    batches.write.mode(replace_mode(path)).text(path)
    return spark.read.text(path).select(F.col("value").alias("batch"))


def _email_domain(emails: pd.Series) -> pd.Series:
    has_at = emails.str.contains("@", na=False)
    return emails.where(has_at).str.rsplit("@", n=1).str[-1].str.lower()


class _CleanTags:
    """Yields each tag of a list trimmed, skipping NULL and blank tags."""

    def eval(self, tags):
        for tag in tags or []:
            if tag is not None and tag.strip():
                yield (tag.strip(),)


def _tag_summary(group: pd.DataFrame) -> pd.DataFrame:
    tags = sorted(set(group["tag"]))
    return pd.DataFrame({"member_id": [group["member_id"].iloc[0]], "tags_clean": [",".join(tags)]})


def _balance_band(batch: pa.RecordBatch) -> pa.RecordBatch:
    balance = batch.column("balance")
    band = pc.if_else(pc.less(balance, 0), "negative", pc.if_else(pc.less(balance, 1000), "low", "high"))
    return pa.RecordBatch.from_arrays([batch.column("member_id"), band], ["member_id", "balance_band"])


def user_function_extension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member summary built with each user-function shape.

    email_domain comes from a vectorised per-row function, the cleaned tag list
    from a row-to-rows table function followed by a per-member group function,
    and the balance band from a per-partition Arrow batch function.
    """
    rows = members(spark, tables_dir)
    domain = map_values(_email_domain, "string")
    domains = rows.select("member_id", domain(F.col("profile.contact.email")).alias("email_domain"))
    tag_rows = flat_map(rows.select("member_id", "tags"), _CleanTags, "tag string", ["tags"])
    tags = map_groups(tag_rows.select("member_id", "tag"), ["member_id"], _tag_summary,
                      "member_id string, tags_clean string", small_groups=True)
    bands = map_batches(rows.select("member_id", F.col("profile.account.balance").alias("balance")),
                        _balance_band, "member_id string, balance_band string")
    return (domains.join(tags, "member_id", "left").join(bands, "member_id", "left")
            .select("member_id", "email_domain", F.coalesce("tags_clean", F.lit("")).alias("tags_clean"),
                    "balance_band"))


# Reference SQL (DuckDB).
NESTED_UPDATE_SQL = """
SELECT member_id,
  struct_pack(name := profile.name,
              contact := struct_pack(email := profile.contact.city, city := profile.contact.email),
              account := struct_pack(balance := profile.account.balance, segment := lower(profile.account.segment))) AS profile,
  tags, CAST(timezone('UTC', signup_ts) AS TIMESTAMP) AS signup_ts
FROM member_profiles
"""
NESTED_ADD_SQL = """
SELECT member_id,
  struct_pack(name := profile.name, contact := profile.contact,
              account := struct_pack(balance := profile.account.balance, segment := profile.account.segment,
                                     currency := 'EUR'),
              flags := struct_pack(is_vip := list_contains(tags, 'vip'))) AS profile,
  tags, CAST(timezone('UTC', signup_ts) AS TIMESTAMP) AS signup_ts
FROM member_profiles
"""
