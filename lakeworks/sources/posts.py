"""Q&A-site XML dumps stored one ``<row .../>`` element per line.

A line counts when, after leading and trailing spaces, it begins with one
complete, well-formed element named ``row``; text after that element is ignored.
Declarations, the ``<posts>`` frame and cut-short lines yield nothing.  Values
are entity-decoded by Spark's XML parser; nothing here raises on a bad line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_XML_SCHEMA = ("_Id string, _PostTypeId string, _CreationDate string, _Score string, "
               "_Title string, _Tags string, _ParentId string, _corrupt string")
_ROW_START = r"^<row[ \t\r\n/>]"

POST_COLUMNS = ["post_id", "post_type", "creation_date", "score", "title", "tags", "parent_id"]


def tag_list(tags: Column) -> Column:
    """``<a><b>`` -> ``[a, b]``: drop the outer characters, split on ``><``, drop empty pieces."""
    inner = F.expr("substring(_tags_raw, 2, length(_tags_raw) - 2)")
    return F.when(tags.isNotNull(), F.filter(F.split(inner, "><", -1), lambda t: t != F.lit("")))


def parse_post_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed post rows, one per line holding a complete row element."""
    text = F.trim(F.col(line_col))
    xml = F.from_xml(text, _XML_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt", "ignoreSurroundingSpaces": "false"})
    rows = (lines.select(F.when(text.rlike(_ROW_START), xml).alias("x"))
            .filter(F.col("x").isNotNull() & F.col("x._corrupt").isNull())
            .select(F.col("x._Id").try_cast("long").alias("post_id"),
                    F.col("x._PostTypeId").try_cast("int").alias("post_type"),
                    F.col("x._CreationDate").alias("creation_date"),
                    F.col("x._Score").try_cast("int").alias("score"),
                    F.col("x._Title").alias("title"),
                    F.col("x._Tags").alias("_tags_raw"),
                    F.col("x._ParentId").try_cast("long").alias("parent_id")))
    return rows.withColumn("tags", tag_list(F.col("_tags_raw"))).select(*POST_COLUMNS)
