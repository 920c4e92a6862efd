"""The training-data operators applied to a folder of tables, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.chunked_bpe import encode_texts
from lakeworks.llm.embeddings import near_vectors
from lakeworks.llm.first_fit import fill_sequences
from lakeworks.llm.language_id import fit, predict
from lakeworks.llm.packing import pack, token_pieces
from lakeworks.llm.page_text import extract_text
from lakeworks.llm.passages import near_duplicate_passages
from lakeworks.llm.quality_rules import judge, measured
from lakeworks.llm.ranked_search import rank_documents
from lakeworks.llm.repeated_bytes import remove_repeats
from lakeworks.llm.simhash import near_duplicates
from lakeworks.llm.storage import stored
from lakeworks.llm.token_counts import count_tokens
from lakeworks.sources.tables import read_table


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    counts = count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_json("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4,096 tokens."""
    pieces = token_pieces(read_table(spark, tables_dir, "documents"), tokenizer_json("word_bpe_49k.json"))
    return pack(stored(pieces))


def bpe_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    coded = encode_texts(read_table(spark, tables_dir, "documents"), tokenizer_json("word_bpe_49k.json"))
    spaces = F.length("ids") - F.length(F.replace("ids", F.lit(" "), F.lit("")))
    n_tokens = F.when(F.col("ids") == "", 0).otherwise(spaces + 1).cast("bigint")
    return coded.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a third of them, by hash of the id, is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    return predict(docs, fit(docs.filter(~held_out)), "doc_id", held_out.alias("held_out"))


def repeats_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses to strings of 400 bytes that start more than once, and what is left."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"), 400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                       F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and the components that differ in at most two bits a link."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, max_bits=2)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page."""
    return extract_text(read_table(spark, tables_dir, "pages"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures of every document and whether the rules for its language and source keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return judge(stored(measured(docs).drop("text"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that recur nearly unchanged, with the first document that has them."""
    return near_duplicate_passages(read_table(spark, tables_dir, "documents"), words=50, similarity=0.8)


def vector_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all vectors of equal label whose cosine is at least 0.93."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"), 0.93)


def filled_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's runs of tokens in sequences of 1,024 tokens, with a digest of each run."""
    runs = fill_sequences(read_table(spark, tables_dir, "documents"), tokenizer_json("byte_bpe_50k.json"))
    return runs.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                       "sequence_id", "offset")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), 50)
