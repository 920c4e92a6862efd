"""Text operators against brute force, the tokenizer library and held-out labels.

All texts and pages here are made up for the tests.
"""

import json
import os
import random
import re
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import good_quality, known_language
from lakeworks.llm import language_id, names, passages, quality_rules, simhash
from lakeworks.llm.chunked_bpe import encode_texts
from lakeworks.llm.packing import best_fit, pack, token_pieces
from lakeworks.llm.page_text import extract_text, slot_text
from lakeworks.llm.pretokens import PretokenEncoder
from lakeworks.llm.queries import tokenizer_json
from lakeworks.llm.repeated_bytes import remove_repeats
from lakeworks.llm.token_counts import count_tokens

SCHEMA = "doc_id bigint, text string, lang string, source string, n_tokens string, key string"


def words(n, seed, letters="abcdefgh"):
    pick = random.Random(seed)
    return ["".join(pick.choice(letters) for _ in range(pick.randint(1, 7))) for _ in range(n)]


def table(spark, texts):
    """Rows with further columns whose names clash with those that the operators make."""
    rows = [(i, t, None if i == 1 else "xx", "s", "clash", "clash") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    shared = " ".join(words(400, 1))
    return [(1, shared), (2, "Über " + shared[:700] + " — naïve ’s CAN'T don't"), (3, None), (4, ""), (5, "  \n\t "),
            (6, shared), (6, shared), (None, "<|endoftext|>x <|ENDOFTEXT|>. a b"), (7, "x" * 5000), (8, "!!! ... 12 345"),
            (9, " ".join(words(9000, 2))), (10, "é́ İstanbul ΣΑΣ. 日本語 🙂🙂 ᾭ Å"), (11, "ab" * 900), (12, "One")]


def by_id(rows):
    return sorted(rows, key=lambda r: tuple((v is None, v) for v in r))


def test_counts_ids_and_decoded_text_equal_the_library(spark, odd_texts):
    from tokenizers import Tokenizer

    docs = table(spark, odd_texts)
    spec = tokenizer_json("byte_bpe_50k.json")
    library = Tokenizer.from_str(spec)
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in odd_texts]
    assert by_id(map(tuple, count_tokens(docs, spec).collect())) == by_id(want)
    spec = tokenizer_json("word_bpe_49k.json")
    library = Tokenizer.from_str(spec)
    want = []
    for i, t in odd_texts:
        ids = library.encode(t or "", add_special_tokens=False).ids
        want.append((i, " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)))
    assert by_id(map(tuple, encode_texts(docs, spec).collect())) == by_id(want)


def test_packing_places_every_piece_without_gaps(spark, odd_texts):
    pieces = token_pieces(table(spark, odd_texts), tokenizer_json("word_bpe_49k.json"), length=512)
    placed = pack(pieces, length=512).collect()
    assert by_id(tuple(r)[:5] for r in placed) == by_id(map(tuple, pieces.collect()))
    sequences = defaultdict(list)
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(p[1] for p in parts[:i]) for i in range(len(parts))]
        assert sum(p[1] for p in parts) <= 512
    assert pack(pieces.limit(0)).count() == 0
    assert sorted(map(len, best_fit([6, 4, 5, 5, 3, 7], 10))) == [2, 2, 2]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_the_model_encodes_each_pretoken_once(name):
    from tokenizers import Tokenizer

    spec = tokenizer_json(name)
    tokenizer, seen = Tokenizer.from_str(spec), []

    class Model:
        def tokenize(self, text):
            seen.append(text)
            return tokenizer.model.tokenize(text)

    encoder = PretokenEncoder(Model(), json.loads(spec))
    pick = random.Random(8)
    parts = ["the", "The", "THE", "don't", "'S", "'s", " ", "  ", "\n", "\t", ",", ".", "...", "42", "Été", "ÿŸ", "“", "—", "_", "Жук", "ſ"]
    for text in ["", "a the, the. (the) the"] + ["".join(pick.choices(parts, k=pick.randint(1, 30))) for _ in range(500)]:
        assert array("I", encoder(text)).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
    assert len(seen) == len(set(seen))
    for text in ["e\u0301", "İ", "ΟΔΟΣ", "日本", "a\u00a0b", "\x1c", "a<|endoftext|>b"]:
        assert encoder(text) is None


def test_packing_in_several_rounds(spark, monkeypatch):
    monkeypatch.setattr("lakeworks.llm.packing.ITEMS_PER_TASK", 100)
    pieces = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit(0).alias("piece"), F.lit(0).cast("bigint").alias("start"),
                                      (F.pmod(F.xxhash64("id"), F.lit(300)) + 1).alias("length"), F.lit(0).cast("bigint").alias("ids_crc32"))
    placed = pack(pieces, length=512)
    total = pieces.agg(F.sum("length")).first()[0]
    assert placed.select("doc_id").distinct().count() == 1000 == placed.count()
    assert placed.select("sequence_id").distinct().count() <= 1.1 * total / 512 + 1


def test_repeated_bytes_equal_brute_force(spark, odd_texts):
    base = " ".join(words(500, 3))
    texts = odd_texts + [(20, base), (21, "z" * 90 + base[500:899] + "y"), (22, "q" * 90 + base[500:900] + "w"), (23, "-" * 401)]
    pick = random.Random(4)
    for i in range(30, 70):  # copies that start, end or were edited anywhere
        start, stop, edit = pick.randint(0, 300), pick.randint(700, len(base)), pick.randint(300, 2000)
        texts.append((i, base[start:edit] + "X" + base[edit + 1:stop] if i % 2 else base[start:stop]))
    data = [(i, (t or "").encode()) for i, t in texts]
    count = Counter(b[p:p + 400] for _, b in data for p in range(len(b) - 399))
    want = []
    for i, b in data:
        gone = np.zeros(len(b), bool)
        for p in range(len(b) - 399):
            if count[b[p:p + 400]] > 1:
                gone[p:p + 400] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        want.append((i, np.frombuffer(b, np.uint8)[~gone].tobytes(), len(b), int(gone.sum()), spans))
    got = [(r[0], bytes(r[1]), *r[2:]) for r in remove_repeats(table(spark, texts)).collect()]
    assert by_id(got) == by_id(want)
    assert remove_repeats(table(spark, [])).count() == 0


def test_simhash_components_equal_brute_force(spark, odd_texts):
    base = words(300, 4)
    texts = odd_texts + [(30 + i, " ".join(base[:i] + ["new"] + base[i:])) for i in range(40)]
    prints = np.array([simhash.fingerprint((t or "").encode(), 3) for _, t in texts], np.int64).view(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 2
    reach = near.copy()
    while True:
        more = reach @ near
        if (more == reach).all():
            break
        reach = more
    want = [(i, f"{int(p):016x}", min(texts[j][0] for j in np.flatnonzero(r) if texts[j][0] is not None) if any(
        texts[j][0] is not None for j in np.flatnonzero(r)) else None) for (i, _), p, r in zip(texts, prints, reach)]
    assert by_id(map(tuple, simhash.near_duplicates(table(spark, texts)).collect())) == by_id(want)
    assert simhash.near_duplicates(table(spark, [])).count() == 0


def test_vantage_tree_finds_every_pair(monkeypatch):
    monkeypatch.setattr(simhash, "_BRUTE", 1 << 12)
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 62, 500).astype(np.uint64)
    flip = lambda n: np.uint64(1) << rng.integers(0, 64, n).astype(np.uint64)
    points = np.unique(np.concatenate([base, base ^ flip(500), base[0] ^ flip(900) ^ flip(900)]))
    rng.shuffle(points)
    found = set()
    leaves = defaultdict(list)
    for leaf, who, home in simhash.deal(points, simhash.grow(points[:300], 40), 2):
        leaves[leaf].append((who, home))
    for parts in leaves.values():
        who, home = (np.concatenate(c) for c in zip(*parts))
        for a, b in simhash.near_pairs(who, home, 2):
            found |= {frozenset(p) for p in zip(who[a].tolist(), who[b].tolist())}
    a, b = np.nonzero(np.triu(np.bitwise_count(points[:, None] ^ points[None]) <= 2, 1))
    assert found == {frozenset(p) for p in zip(points[a].tolist(), points[b].tolist())}


def test_near_duplicate_passages(spark):
    passage = words(70, 5)
    edited = passage[:35] + ["edited"] + passage[36:]
    texts = [(1, words(90, 6) + passage + words(90, 7)), (2, words(30, 8) + passage), (3, edited + words(20, 9)),
             (4, words(300, 10)), (5, words(20, 11) + passage[:20] + words(40, 12)), (6, [])]
    docs = table(spark, [(i, " ".join(t)) for i, t in texts] + [(7, None)])
    found = {(r.doc_id, r.first_id): (r.start, r.stop) for r in passages.near_duplicate_passages(docs).collect()}
    assert found == {(1, 1): (90, 160), (2, 1): (30, 100), (3, 1): (0, 70)}
    left = {r.doc_id: r.text for r in passages.drop_copies(docs).collect()}
    assert left[1] == " ".join(texts[0][1]) and left[2].split() == texts[1][1][:30] and left[3].split() == texts[2][1][70:]
    assert left[4] == " ".join(texts[3][1]) and left[7] is None
    assert passages.near_duplicate_passages(table(spark, [])).count() == 0


def test_first_document_holds_the_passage_itself(spark):
    def least(text):
        return {int(n) for names, *_ in passages.compact_windows([" ".join(text).encode()], 46, 2) for n in names}

    texts = [[t[:28] + words(5, i) + t[33:] for t in (words(60, 21), words(60, 22))] for i in range(100, 2000)]
    one, two = next(t for t in texts if least(t[0]) & least(t[1]))  # both have the phrase as a least shingle
    docs = table(spark, [(1, " ".join(one)), (2, " ".join(words(9, 23) + one)), (3, " ".join(two)),
                         (4, " ".join(words(9, 24) + two))])
    every = passages.near_duplicate_passages(docs).collect()
    assert {(r.doc_id, r.first_id) for r in every} == {(1, 1), (2, 1), (3, 3), (4, 3)}
    left = {r.doc_id: r.text for r in passages.drop_copies(docs).collect()}
    assert left[1] == " ".join(one) and left[3] == " ".join(two)


def test_passage_pieced_together_from_several_is_no_near_duplicate(spark):
    parts = [words(17, 30 + i) for i in range(4)]
    docs = [(0, sum(parts, []))] + [(i + 1, words(40, 40 + i) + parts[i] + parts[i + 1] + words(40, 50 + i)) for i in range(3)]
    docs = table(spark, [(i, " ".join(t)) for i, t in docs])
    assert passages.near_duplicate_passages(docs).count() == 0
    assert by_id(passages.drop_copies(docs).collect()) == by_id(docs.collect())


def test_short_passages_with_an_edit_are_found(spark):
    texts = []
    for i in range(150):
        passage = words(50, 1000 + i)
        texts += [(2 * i, passage), (2 * i + 1, passage[:25] + ["edited"] + passage[26:])]
    found = passages.near_duplicate_passages(table(spark, [(i, " ".join(t)) for i, t in texts])).collect()
    assert {(r.doc_id, r.first_id) for r in found} == {(i, i - i % 2) for i, _ in texts}


def test_windows_with_shingles_in_the_same_order_are_compared_as_pairs_of_passages_are():
    pick, width, enough, seen = random.Random(3), 6, 4, Counter()
    for _ in range(3000):
        n, n_one, ahead, gap = pick.randint(1, width), pick.randint(1, width), pick.randint(-14, 14), pick.choice([0, 10])
        there = sorted(pick.sample(range(n_one + width - 1), min(n, n_one) + width - 1))
        at = [q if pick.random() < 0.8 else -1 for q in there]
        if pick.random() < 0.1:
            pick.shuffle(at)
        at += [-1] * (2 * width - 1 - len(at))
        theirs, own, ordered = passages._alike_in_order(*map(np.array, ([at], [n], [n_one], [ahead], [gap])), width, enough)
        held = [q for q in at if q >= 0]
        assert ordered[0] == (held == sorted(held))
        if ordered[0]:
            good = [(p, q) for p in range(n) for q in range(n_one)
                    if sum(q <= a < q + width for a in at[p:p + width] if a >= 0) >= enough and abs(ahead + p - q) >= gap]
            assert set(np.flatnonzero(theirs[0])) == {p for p, _ in good} and set(np.flatnonzero(own[0])) == {q for _, q in good}
            seen[gap, bool(good)] += 1
    assert len(seen) == 4 and min(seen.values()) > 50


def test_windows_of_a_large_group_are_compared_with_likely_partners_only():
    pick = np.random.default_rng(5)
    runs = pick.integers(0, 1 << 32, (600, 91))
    for i in range(0, 600, 6):  # near copies, some far apart
        runs[(i + 301) % 600, 20:66] = runs[i, 10:56]
        runs[(i + 301) % 600, pick.choice(46, 5, replace=False) + 20] = pick.integers(0, 1 << 32, 5)
    runs[:, 0] = 7  # the shingle that brings them together
    runs[::3, 80:] = -1
    group = np.repeat([4, 9], [500, 100])
    near = {(a, b) for a in range(600) for b in range(a + 1, 600)
            if group[a] == group[b] and len(np.intersect1d(runs[a][runs[a] >= 0], runs[b][runs[b] >= 0])) >= 41}
    found = [pair for one, other in passages._candidates(group, runs, 41) for pair in zip(one.tolist(), other.tolist())]
    assert len(near) > 30 and near <= set(found) and len(found) == len(set(found)) < 1000
    assert found == sorted(found)


def test_rows_without_a_wanted_name_are_left_out_before_a_join(spark):
    rows = spark.range(20_000).select(F.xxhash64("id").alias("key"), "id")
    left = {r.id for r in names.holders(rows, "key", rows.filter("id % 100 = 0").select(F.col("key").alias("name"))).collect()}
    assert set(range(0, 20_000, 100)) <= left and len(left) < 4_000


def test_passages_of_one_text_count_only_if_they_do_not_overlap(spark):
    phrase = words(50, 70)
    edited = phrase[:25] + ["edited"] + phrase[26:]
    texts = [(1, phrase + edited), (2, (words(9, 72) + ["x"] + words(9, 72) + ["y"]) * 3)]
    found = passages.near_duplicate_passages(table(spark, [(i, " ".join(t)) for i, t in texts])).collect()
    assert {(r.doc_id, r.first_id) for r in found} == {(1, 1)}


def test_large_passage_groups_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(passages, "GROUP", 2)
    passage = words(60, 13)
    docs = table(spark, [(i, " ".join(words(30, 50 + i) + passage + words(30, 90 + i))) for i in range(8)])
    found = {(r.doc_id, r.first_id, r.start, r.stop) for r in passages.near_duplicate_passages(docs).collect()}
    assert found == {(i, 0, 30, 90) for i in range(8)}


def test_quality_counts_and_adaptive_verdicts(spark, odd_texts):
    texts = odd_texts + [(100 + i, " ".join(words(80, i)) + "\nline a\nline b\nline a") for i in range(250)]
    texts.append((999, " ".join(w + "###" for w in words(80, 999))))
    counted = quality_rules.measured(table(spark, texts))
    for r in counted.collect():
        text = r.text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(found[i:i + 3]) for i in range(len(found) - 2))
        inside = {i + k for i in range(len(found) - 2) for k in range(3) if windows[tuple(found[i:i + 3])] > 1}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
    kept = {r.doc_id: r.kept for r in quality_rules.judge(counted).collect()}
    assert not kept[999] and not kept[4] and all(kept[100 + i] for i in range(250))


def test_language_of_held_out_texts(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    docs = spark.read.parquet(path).withColumn("held", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0)
    net = language_id.fit(docs.filter("not held"))
    held = language_id.predict(docs.filter("held"), net, "lang").filter("lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held)
    none = language_id.predict(spark.createDataFrame([(None,), ("12 !",), ("",)], "text string"), net).collect()
    assert [tuple(r) for r in none] == [("und", 0.0)] * 3
    assert language_id.fit(docs.limit(0)).languages == []


def test_documents_without_any_label_are_kept(spark):
    rows = [(i, " ".join(words(80, i)), None, "s", 0) for i in range(5)] + [(5, "12 !", None, "s", 0), (6, None, None, "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    known = known_language(spark, docs, "")
    assert {(r.doc_id, r.lang) for r in known.collect()} == {(i, "und") for i in range(5)}
    assert good_quality(spark, known, "").count() == 5


def test_article_text(spark):
    shell = ("<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><a>Home</a></nav><div class='ad'>Buy</div>"
             "<article><h1>Head &amp; {0}</h1><p>one<br> two <b>three{0}</b><p>four<!-- x --></p><div class='comments'><p>no</p></div>"
             "</article><footer>f</footer></body></html>")
    pages = [(i, f"https://h.example/{i}", shell.format(i)) for i in range(8)] + [(8, None, None), (9, "junk", "<p>a < b")]
    got = {r.page_id: (r.text, r.n_chars) for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i in range(8):
        assert got[i][0] == f"Head & {i}\n\none two three{i}\n\nfour"
    assert got[8] == ("", 0) and got[9] == ("a < b", 5)
    assert slot_text("<body><header>S</header><div><p>x</div><aside>y", None, None) == "x"


def test_checksums_are_of_little_endian_ids(spark):
    from tokenizers import Tokenizer

    spec = tokenizer_json("word_bpe_49k.json")
    ids = Tokenizer.from_str(spec).encode("some words", add_special_tokens=False).ids + [1]
    row = token_pieces(table(spark, [(1, "some words")]), spec).first()
    assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes()) and row.length == len(ids)


def test_windows_of_texts_taken_together_are_those_of_each(spark):
    texts = [" ".join(words(n, n)).encode() for n in (0, 3, 49, 50, 51, 200, 0, 400)] + [b"", b" a  b ", " ".join(words(90, 5)).encode()]
    alone = [{(i, *map(int, w)) for name, kind, _, start, n in passages.compact_windows([t], 46, 3) for w in zip(name, kind, start, n)}
             for i, t in enumerate(texts)]
    both = {tuple(map(int, (owner, *w))) for name, kind, owners, start, n in passages.compact_windows(texts, 46, 3)
            for owner, *w in zip(owners, name, kind, start, n)}
    assert both == set().union(*alone) and {w[0] for w in both} == {3, 4, 5, 7, 10}


def test_bit_table_holds_its_names(spark):
    from lakeworks.llm.names import bit_table, may_hold

    rng = np.random.default_rng(1)
    inside, outside = (rng.integers(-2**63, 2**63 - 1, 5000) for _ in range(2))
    table = bit_table(spark.createDataFrame([(int(n),) for n in inside], "name bigint"))
    assert may_hold(table, inside.view(np.uint64)).all() and may_hold(table, outside.view(np.uint64)).mean() < 0.1


def test_labelled_excerpts_move_no_text(spark):
    docs = spark.createDataFrame([(1, "some text", "en"), (2, "ein Text", "de"), (3, "x", None)], "doc_id bigint, text string, lang string")
    plan = language_id.labelled_excerpts(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and language_id.labelled_excerpts(docs).count() == 2
