"""Main text of web pages by deducing each host's template.

Tokens of a page (its containers, told apart by their place in the page, and its text
blocks) that occur equally often on every page of a host form an equivalence class.
Classes that most pages of the host share make up its template, nested as the pages nest
them.  What the template leaves open are slots; the slot that holds the article is kept,
without the menus, forms, notices and comments inside it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.rows import map_rows
from lakeworks.llm.storage import stored

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|template|svg|iframe|select|button)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>|<[!?][^>]*>", re.S | re.I)
CONTAINERS = frozenset("html head body div section article main nav header footer aside form ul ol dl table "
                       "figure menu dialog fieldset details".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th blockquote pre hr figcaption address "
                                "caption summary center".split())
UNWANTED_TAGS = frozenset("head nav footer aside form menu dialog fieldset".split())
#: Words in a container's class, id or role that mark it as no part of an article.
UNWANTED_NAMES = re.compile(
    r"(?<![a-z])(ads?|advert[a-z]*|banner|sponsor(ed)?|promo(tion)?|menu|nav(bar|igation)?|breadcrumbs?|sidebar|footer|"
    r"cookies?|consent|notices?|newsletter|subscribe|popup|modal|share|social|comments?|replies|respond|disqus|related|"
    r"pagination|widget|login|search|complementary)(?![a-z])", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
MIN_PAGES = 5  # pages of a host that show what is fixed
MIN_SHARE = 0.5  # of a host's pages that a template token is on


def _key(*parts) -> int:
    import xxhash

    return xxhash.xxh64_intdigest("\0".join(map(str, parts))) >> 1


def read_page(page: str) -> Iterator[tuple[str, int, tuple]]:
    """Yield ("open", key, (tag, wanted)), ("close", key, ()) and ("text", key, (text, wanted)) in page order.

    ``key`` names a container by the tags, classes and ids that lead to it; ``wanted`` is
    false inside menus, forms and the like.  An end tag closes all that it leaves open, and
    one without a start tag is passed over.
    """
    stack: list[tuple[str, int, bool, bool]] = [("", 0, True, False)]
    depth: Counter = Counter()
    held: list[str] = []
    at = 0

    def flush():
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            yield "text", stack[-1][1], (text, stack[-1][2])

    for mark in _MARKUP.finditer(page):
        held.append(page[at:mark.start()])
        at = mark.end()
        tag = (mark[3] or "").lower()
        if tag == "br":
            held.append(" ")
        if tag not in BLOCKS:
            continue
        yield from flush()
        if tag not in CONTAINERS:
            continue
        if not mark[2]:
            if mark[4].endswith("/"):
                continue
            names = " ".join(n.strip("\"'") for n in _NAMES.findall(mark[4]))
            _, parent, wanted, article = stack[-1]
            unwanted = tag in UNWANTED_TAGS or tag == "header" and not article or (
                tag not in ("html", "body") and UNWANTED_NAMES.search(names))
            stack.append((tag, _key(parent, tag, re.sub(r"\d+", "", names)), wanted and not unwanted,
                          article or tag in ("article", "main")))
            depth[tag] += 1
            yield "open", stack[-1][1], (tag, stack[-1][2])
        elif depth[tag]:
            while True:
                closed = stack.pop()
                depth[closed[0]] -= 1
                yield "close", closed[1], ()
                if closed[0] == tag:
                    break
    held.append(page[at:])
    yield from flush()
    while len(stack) > 1:
        yield "close", stack.pop()[1], ()


def page_tokens(page: str) -> list[tuple[int, int, int, bool, int]]:
    """Per token of a page: key, occurrences, characters of wanted text in it, whether it is an article, depth."""
    found: dict[int, list] = {}
    starts, total, articles = [], 0, False
    texts: Counter = Counter()
    for kind, key, more in read_page(page):
        if kind == "open":
            entry = found.setdefault(key, [0, 0, more[0] in ("article", "main") and more[1], len(starts)])
            entry[0] += 1
            articles |= entry[2]
            starts.append(total)
        elif kind == "close":
            found[key][1] += total - starts.pop()
        elif more[1]:
            total += len(more[0])
            texts[_key(key, more[0])] += 1
    tokens = [(k, *v) for k, v in found.items()]
    return tokens if articles else tokens + [(k, n, 0, False, -1) for k, n in texts.items()]


def templates(pages: DataFrame) -> DataFrame:
    """Per ``host``: ``slot``, the key of the container that holds the articles, and ``fixed``, the keys
    of the texts that belong to the template."""
    def tokens(rows):
        for host, page in rows:
            page_hash = _key(page) >> 24
            for key, n, chars, article, depth in page_tokens(page or ""):
                yield host, key, n, chars, article, depth, page_hash * n

    found = map_rows(pages.select("host", "html"), tokens,
                     "host string, key bigint, n bigint, chars bigint, article boolean, depth int, part bigint")
    sums = stored(found.groupBy("host", "key").agg(
        F.count("*").alias("pages"), F.sum("n").alias("n"), F.sum("chars").alias("chars"),
        F.max("article").alias("article"), F.min("depth").alias("depth"),
        F.sum(F.col("part").cast("decimal(38,0)")).alias("vector")))  # equal for equal occurrence vectors
    hosts = pages.groupBy("host").agg(F.count("*").alias("all"))
    shared = (sums.join(hosts, "host").filter(F.col("pages") >= F.greatest(F.lit(1), MIN_SHARE * F.col("all")))
              .withColumn("once", F.col("n") == F.col("pages")))
    classes = shared.filter("depth >= 0 and once").groupBy("host", "vector").agg(
        F.max("chars").alias("chars"), F.max(F.when(F.col("article"), F.struct(-F.col("depth"), "key"))).alias("article"),
        F.max(F.struct(F.col("chars"), "depth", "key")).alias("fullest"))
    slots = classes.groupBy("host").agg(
        F.max("article").getField("key").alias("article"), F.max("fullest").getField("key").alias("fullest"))
    fixed = shared.filter((F.col("depth") < 0) & (F.col("all") >= MIN_PAGES)).groupBy("host").agg(
        F.collect_list("key").alias("fixed"))
    return hosts.select("host").join(slots, "host", "left").join(fixed, "host", "left").select(
        "host", F.coalesce("article", "fullest").alias("slot"), "fixed")


def slot_text(page: str, slot: int | None, fixed: list[int] | None) -> str:
    """The wanted text blocks in ``slot``, or those of the whole page if it has no such container."""
    fixed_keys, inside, whole, article = set(fixed or ()), [], [], []
    open_slots, open_articles, keys = 0, 0, []
    for kind, key, more in read_page(page):
        if kind == "open":
            keys.append(more[0] in ("article", "main"))
            open_slots += key == slot
            open_articles += keys[-1]
        elif kind == "close":
            open_slots -= key == slot
            open_articles -= keys.pop()
        elif more[1]:
            if open_articles:
                article.append(more[0])
            if open_articles or _key(key, more[0]) not in fixed_keys:
                whole.append(more[0])
                if open_slots:
                    inside.append(more[0])
    return "\n\n".join(inside or article or whole)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    NULL html counts as empty and gives an empty text.  Pages without a host in their url
    form one group.  Other columns are ignored and repeated rows are kept.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    named = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    known = stored(templates(named))
    joined = named.join(known, "host", "left").select("page_id", "url", "html", "slot", "fixed")
    texts = map_rows(joined, lambda rows: ((i, u, slot_text(p, s, f)) for i, u, p, s, f in rows),
                     "page_id bigint, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
