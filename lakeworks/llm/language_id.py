"""Language identification with a byte convolutional network.

Filters of several widths slide over the bytes of a text, their responses are max-pooled
over windows of fixed length, and a softmax layer turns the pooled responses into language
probabilities.  A text's verdict is the mean over all its windows.  The network is trained
in numpy on a bounded sample of labelled excerpts; no other column enters a prediction.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.rows import map_rows

WINDOW = 256
WIDTHS = (2, 4)
FILTERS = 16  # of each width
UNDETERMINED = "und"
LANGUAGES = 1000  # labels that a network can tell apart
_BLOCK = 64  # windows scored at once


@dataclass
class ByteConvNet:
    """``filters[w]`` is (w, 256, FILTERS): the response to each byte at each place of a filter."""

    languages: list[str]
    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def pairs(self) -> list[list[np.ndarray]]:
        """Responses to two neighbouring bytes at once, which halves the look-ups."""
        return [[(f[j][:, None] + f[j + 1][None]).reshape(65536, -1).astype(np.float32)
                 for j in range(0, len(f), 2)] for f in self.filters]


def _windows(data: bytes) -> np.ndarray:
    """The text in rows of WINDOW bytes, the last one filled up with spaces."""
    rows = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(rows * WINDOW), np.uint8).reshape(rows, WINDOW)


def _responses(windows: np.ndarray, tables: list[list[np.ndarray]]) -> list[np.ndarray]:
    """(window, position, filter) responses for every width."""
    codes = windows[:, :-1].astype(np.uint16) * np.uint16(256) + windows[:, 1:]
    found = []
    for table in tables:
        width = 2 * len(table)
        steps = WINDOW - width + 1
        total = table[0].take(codes[:, :steps], axis=0)
        for k, part in enumerate(table[1:], 1):
            total += part.take(codes[:, 2 * k:2 * k + steps], axis=0)
        found.append(total)
    return found


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[bytes], labels: list[str], epochs: int = 8, rate: float = 0.02, seed: int = 7) -> ByteConvNet:
    """Fit the network with Adam on all windows of the labelled texts."""
    languages = sorted(set(labels))
    parts = [_windows(t) for t in texts]
    x = np.concatenate(parts)
    y = np.repeat([languages.index(v) for v in labels], [len(p) for p in parts])
    rng = np.random.default_rng(seed)
    net = ByteConvNet(languages, [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                      rng.normal(0, 0.3, (FILTERS * len(WIDTHS), len(languages))), np.zeros(len(languages)))
    weights = [*net.filters, net.dense, net.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    balance = len(y) / len(languages) / np.maximum(1, np.bincount(y, minlength=len(languages)))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for chosen in np.array_split(order, max(1, len(x) // 256)):
            step += 1
            rs = _direct(x[chosen], net.filters)
            tops = [r.argmax(axis=1) for r in rs]
            pooled = np.concatenate([r.max(axis=1) for r in rs], axis=1)
            active = np.maximum(pooled, 0)
            error = _softmax(active @ net.dense + net.bias)
            error[np.arange(len(chosen)), y[chosen]] -= 1
            error *= balance[y[chosen]][:, None] / len(chosen)
            back = (error @ net.dense.T) * (pooled > 0)
            grads = []
            for k, top in enumerate(tops):
                part, grad = back[:, k * FILTERS:(k + 1) * FILTERS], np.zeros_like(net.filters[k])
                for j in range(WIDTHS[k]):
                    byte = np.take_along_axis(x[chosen], top + j, axis=1)
                    np.add.at(grad[j], (byte, np.arange(FILTERS)[None].repeat(len(chosen), 0)), part)
                grads.append(grad)
            grads += [active.T @ error, error.sum(axis=0)]
            for w, g, m, v in zip(weights, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def _direct(windows: np.ndarray, filters: list[np.ndarray]) -> list[np.ndarray]:
    """The responses while training, when tables of byte pairs would be stale after each step."""
    found = []
    for f in filters:
        steps = WINDOW - len(f) + 1
        found.append(sum(f[j][windows[:, j:j + steps]] for j in range(len(f))))
    return found


def probabilities(net: ByteConvNet, tables: list[list[np.ndarray]], data: bytes) -> np.ndarray:
    """Mean language probabilities over all windows of a text."""
    windows, total = _windows(data), np.zeros(len(net.languages))
    for start in range(0, len(windows), _BLOCK):
        pooled = [r.max(axis=1) for r in _responses(windows[start:start + _BLOCK], tables)]
        total += _softmax(np.maximum(np.concatenate(pooled, axis=1), 0) @ net.dense + net.bias).sum(axis=0)
    return total / len(windows)


def labelled_excerpts(docs: DataFrame, per_language: int = 500, length: int = 1024) -> DataFrame:
    """About ``per_language`` labelled texts of each language, each cut to ``length`` characters at a
    place that its hash picks.  Rows are chosen by hash, so the sample is the same on every run.

    Of more than LANGUAGES labels, the most frequent are learnt.
    """
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    counts = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    # The shares are part of the plan, so that no text is moved to be chosen.
    share = F.try_element_at(F.create_map(*[F.lit(v) for r in counts for v in (r["lang"], per_language / r["count"])]), F.col("lang")) \
        if counts else F.lit(0.0)
    h = F.xxhash64("doc_id", "text")
    unit = F.pmod(h, F.lit(1 << 20)) / F.lit(float(1 << 20))
    start = F.pmod(F.shiftright(h, 20), F.greatest(F.lit(1), F.length("text") - length + 1)).cast("int") + 1
    return known.filter(unit < share).select("lang", F.substring("text", start, F.lit(length)).alias("text"))


def fit(docs: DataFrame, per_language: int = 500) -> ByteConvNet:
    """Train on a bounded sample of the labelled rows of ``docs`` (``doc_id``, ``text``, ``lang``)."""
    rows = labelled_excerpts(docs, per_language).orderBy("lang", "text").collect()
    if not rows:
        return ByteConvNet([], [], np.zeros((0, 0)), np.zeros(0))
    return train([r.text.encode() for r in rows], [r.lang for r in rows])


def predict(docs: DataFrame, net: ByteConvNet, *keep: str | Column) -> DataFrame:
    """``keep`` columns of every row with ``lang_pred`` and its probability ``score``.

    A text that is NULL or has no letter, or any text when no labelled row was there to
    learn from, gets ``und`` with score 0.
    """
    model = docs.sparkSession.sparkContext.broadcast((net.languages, net.filters, net.dense, net.bias))
    wanted = docs.select(*keep, F.col("text").alias("_text"))
    kept_columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in wanted.schema.fields[:-1]]

    def score(rows):
        import regex

        net, letter = ByteConvNet(*model.value), regex.compile(r"\p{L}")
        tables = net.pairs()
        for *kept, text in rows:
            if not net.languages or text is None or not letter.search(text):
                yield *kept, UNDETERMINED, 0.0
                continue
            p = probabilities(net, tables, text.encode())
            yield *kept, net.languages[int(p.argmax())], float(min(1.0, p.max()))

    return map_rows(wanted, score, ", ".join([*kept_columns, "lang_pred string", "score double"]))
