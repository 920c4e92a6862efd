"""The corpus pipeline from end to end.  All texts are made up for the tests."""

import os
import random

import pytest

import corpus_pipeline


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n))


def test_one_document_of_each_group_stays(spark):
    texts = [prose(90, n) for n in range(20)]
    rows = [(n, t, "en", "web", len(t)) for n, t in enumerate([*texts, *texts[:5], texts[0]])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    left = corpus_pipeline.distinct_documents(spark, docs, "").collect()
    assert sorted(r.doc_id for r in left) == list(range(20))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_every_kept_document_is_packed(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    docs = packed.select("doc_id").distinct().count()
    assert 500 < docs < 1000
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 4096").count() == 0
