"""CSV deliveries whose column types nobody declared.

Spark's own inference accepts more than a reader would call a number (``2d``) and gives no
account of the columns.  Here every value is read as text and decides: a column has the
first of bigint, double and boolean that fits all its filled values, and is text otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_text_columns(spark: SparkSession, path: str) -> DataFrame:
    """The delivered rows with every value as text; the names come from the header line."""
    return spark.read.options(**CSV_OPTIONS, inferSchema="false").csv(path)


def _fits(value: Column) -> dict[str, Column]:
    """Whether a value has the form of each type, in the order in which types are tried."""
    number = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
    return {"bigint": value.rlike(r"\A[+-]?[0-9]+\z") & value.try_cast("bigint").isNotNull(),
            "double": value.rlike(number) | value.isin("NaN", "Infinity", "-Infinity"),
            "boolean": F.lower(value).isin("true", "false")}


def profile(delivered: DataFrame) -> DataFrame:
    """(column_name, type, filled, distinct_values) of every column; NULL and empty values are not filled."""
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in delivered.columns]))
    counts = (delivered.select(each.alias("v")).select("v.*").withColumn("value", F.nullif("value", F.lit("")))
              .groupBy("column_name", "value").agg(F.count("*").alias("n")))
    value = F.col("value")
    fits = {t: F.bool_and(F.when(value.isNotNull(), ok)) for t, ok in _fits(value).items()}
    found = F.coalesce(*[F.when(ok, F.lit(t)) for t, ok in fits.items()], F.lit("string"))
    return counts.groupBy("column_name").agg(
        found.alias("type"), F.sum(F.when(value.isNotNull(), F.col("n")).otherwise(0)).alias("filled"),
        F.count("value").alias("distinct_values"))


def typed(delivered: DataFrame, types: dict[str, str]) -> DataFrame:
    """The delivered rows with the types found; empty values of columns that are not text become NULL."""
    return delivered.select(*[
        (F.col(f"`{c}`") if types[c] == "string" else F.col(f"`{c}`").try_cast(types[c])).alias(c) for c in delivered.columns])


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """A delivery as a table with the types that its values have."""
    delivered = read_text_columns(spark, path)
    return typed(delivered, {r.column_name: r.type for r in profile(delivered).collect()})


def csv_delivery_profile(spark: SparkSession, path: str) -> DataFrame:
    """How each column of the CSV files in ``path`` is filled, and the type that fits it."""
    return profile(read_text_columns(spark, path))
