"""Sequences filled by first-fit packing: every token once, no padding, ids as the tokenizer gives them."""

import os
import random
import zlib
from array import array
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeworks.llm import queries
from lakeworks.llm.first_fit import fill_sequences, first_fit, without_gaps
from lakeworks.llm.queries import tokenizer_json
from lakeworks.llm.spaced_words import TextEncoder

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")


def first_fit_by_scan(sizes, capacity):
    rooms, bins = [], []
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        at = next((i for i, room in enumerate(rooms) if room >= sizes[item]), len(rooms))
        if at == len(rooms):
            rooms.append(capacity)
            bins.append([])
        rooms[at] -= sizes[item]
        bins[at].append(item)
    return bins


@given(st.lists(st.integers(1, 64), max_size=60))
def test_the_tree_finds_the_first_bin_with_room(sizes):
    assert first_fit(sizes, 64) == first_fit_by_scan(sizes, 64)


@given(st.lists(st.integers(1, 64), max_size=60))
def test_gaps_are_closed_and_every_token_is_placed_once(sizes):
    bins = [[(i, 0, sizes[i]) for i in chosen] for chosen in first_fit(sizes, 64)]
    found = list(without_gaps(bins, 64))
    totals = [sum(c[2] for c in cuts) for cuts in found]
    assert all(t == 64 or t & (t - 1) == 0 for t in totals)
    assert sum(t < 64 for t in totals) <= 6
    tokens = sorted((i, s + k) for cuts in found for i, s, n in cuts for k in range(n))
    assert tokens == [(i, k) for i, size in enumerate(sizes) for k in range(size)]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(tokenizer_json("byte_bpe_50k.json"))


@needs_tokenizers
@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["the", "Café", "don't", "x", " ", "  ", "\n", "\t", " ", "\x1c", " ", "!", ",", "42",
                                 "é", "é", "<|endoftext|>", "日本", "\U0001f600", "_"]), max_size=14))
def test_words_give_the_ids_of_the_whole_text(encoder, pieces):
    text = "".join(pieces)
    expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert array("I", encoder(text)).tolist() == expected
    assert array("I", encoder(text)).tolist() == expected  # now from the cache


@needs_tokenizers
def test_common_texts_never_take_the_whole_tokenizer(monkeypatch):
    encoder = TextEncoder(tokenizer_json("byte_bpe_50k.json"))
    text = "It's the cat, the Cat.\n\nThe cat  (42)"
    expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(encoder, "_whole", None)
    assert array("I", encoder(text)).tolist() == expected


@needs_tokenizers
def test_documents_come_back_whole(spark):
    rng = random.Random(5)
    words = ["alpha", "beta,", "Gamma.", "don't", "naïve", "\n\n", "1234"]
    texts = [None, "", " ", "same text", "same text"] + [" ".join(rng.choices(words, k=rng.randint(1, 900))) for _ in range(60)]
    texts.append(" ".join(rng.choices(words, k=400_000)))  # over one MiB, read in parts
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, ids string, length int").repartition(3)
    spec = tokenizer_json("byte_bpe_50k.json")
    rows = fill_sequences(docs, spec).collect()
    encode = TextEncoder(spec).tokenizer.encode
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        runs = sorted(by_doc[i], key=lambda r: r.start)
        ids = array("I", b"".join(r.ids for r in runs)).tolist()
        assert ids == encode(text or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in runs] == [sum(p.length for p in runs[:k]) for k in range(len(runs))]
        assert {r.doc_tokens for r in runs} == {len(ids)}
    for runs in by_sequence.values():
        runs.sort(key=lambda r: r.offset)
        assert [r.offset for r in runs] == [sum(p.length for p in runs[:k]) for k in range(len(runs))]
        total = sum(r.length for r in runs)
        assert total <= 1024 and total & (total - 1) == 0


@needs_tokenizers
def test_odd_tables(spark):
    spec = tokenizer_json("byte_bpe_50k.json")
    schema = "doc_id bigint, text string"
    assert fill_sequences(spark.createDataFrame([], schema), spec).count() == 0
    twice = fill_sequences(spark.createDataFrame([(None, None), (1, "a b"), (1, "a b")], schema), spec).collect()
    assert sorted((r.doc_id is None, r.doc_tokens) for r in twice if r.start == 0) == [(False, 3), (False, 3), (True, 1)]


@needs_tokenizers
def test_query_gives_the_digest_of_each_run(spark, sf001):
    found = queries.filled_sequences(spark, sf001).filter("doc_id < 5").collect()
    encode = TextEncoder(tokenizer_json("byte_bpe_50k.json")).tokenizer.encode
    texts = {r.doc_id: r.text for r in queries.read_table(spark, sf001, "documents").filter("doc_id < 5").collect()}
    assert found
    for r in found:
        ids = encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert r.ids_crc32 == zlib.crc32(array("I", ids[r.start:r.start + r.length]).tobytes())
