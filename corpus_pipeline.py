"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and writes its result as
Parquet for the next: language identification, quality rules, near-duplicate documents,
near-duplicate passages, packing.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm import language_id, packing, passages, quality_rules, simhash
from lakeworks.llm.queries import tokenizer_json
from lakeworks.llm.storage import stored
from lakeworks.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter, and fill in a missing ``lang`` with the predicted one.

    If no document has a ``lang`` to learn from, it is ``und`` for all.
    """
    found = language_id.predict(docs, language_id.fit(docs), *COLUMNS)
    lettered = (F.col("lang_pred") != language_id.UNDETERMINED) | F.col("text").rlike(r"\p{L}")
    return found.filter(lettered).withColumn(
        "lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail the base rules or lie beyond the fences of their language and source."""
    counted = quality_rules.measured(docs)
    return quality_rules.judge(counted, stored(counted.drop("text"))).filter("kept").select(*COLUMNS)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked by two bits or fewer."""
    groups = simhash.near_duplicates(docs, shingle=3, max_bits=2)
    first = groups.filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").select(*COLUMNS)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave passages of 50 words or more that recur nearly unchanged only in the first document."""
    left = passages.drop_copies(docs, words=50, similarity=0.8)
    return left.withColumn("n_chars", F.length("text").cast("bigint")).filter("n_chars > 0").select(*COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in sequences of 4,096 tokens."""
    return packing.pack(stored(packing.token_pieces(docs, tokenizer_json("word_bpe_49k.json"))))


STAGES = [
    ("language identification", known_language),
    ("quality rules", good_quality),
    ("near-duplicate documents", distinct_documents),
    ("near-duplicate passages", distinct_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
