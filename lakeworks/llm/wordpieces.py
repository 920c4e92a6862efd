"""Encoding words with a tokenizer whose tokens never cross white space.

The text is split at ASCII white space and each word's encoding is cached in the
worker, so the tokenizer sees a word once and a text costs one lookup per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from unicodedata import is_normalized

_SLAB_BYTES = 1 << 20
_CACHED_WORD_BYTES = 64
_TRAILING = ".,;:!?"


def slabs(data: bytes, size: int = _SLAB_BYTES) -> Iterator[bytes]:
    """Cut a long text into parts of about ``size`` bytes, at spaces or line feeds only."""
    start = 0
    while len(data) - start > size:
        cuts = [c for c in (data.find(b" ", start + size), data.find(b"\n", start + size)) if c >= 0]
        if not cuts:
            break
        yield data[start:min(cuts)]
        start = min(cuts)
    yield data[start:] if start else data


def byte_letters() -> dict[int, str]:
    """How byte-level vocabularies spell bytes: printable Latin-1 as is, the others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(256 + others.index(b)) if b in others else chr(b) for b in range(256)}


class WordEncoder:
    """Encodings of single words, rendered by ``render`` and joined by ``joiner``.

    ``spec`` is the tokenizer's JSON text.  ``render`` turns ids and tokens into bytes.
    Plain words in lower case go straight to the BPE model, as splitting and
    normalising would leave them alone; all others take the whole tokenizer.
    The cache is emptied when it holds ``max_words`` words, which bounds its memory.
    """

    def __init__(self, spec: str, render: Callable, joiner: bytes, max_words: int = 300_000):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model, self.letters = self.tokenizer.model, byte_letters()
        self.render, self.joiner, self.max_words = render, joiner, max_words
        self.known: dict[bytes, bytes] = {}

    def _encode(self, words: dict[bytes, bool]) -> dict[bytes, bytes]:
        done = {}
        for word, plain in words.items():
            if plain:
                found = self.model.tokenize(word.decode("latin-1").translate(self.letters))
                done[word] = self.render([t.id for t in found], [t.value for t in found])
        rest = [w for w, plain in words.items() if not plain]
        texts = [w.decode("utf-8", "replace") for w in rest]
        encodings = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return done | {w: self.render(e.ids, e.tokens) for w, e in zip(rest, encodings)}

    def _split(self, word: bytes) -> tuple[bytes, bytes, bool]:
        """A plain word in lower case and its closing mark, which are encoded apart, or the word as it is."""
        text = word.decode("utf-8", "replace")
        stem, tail = (text[:-1], text[-1]) if text[-1] in _TRAILING else (text, "")
        low = stem.lower()
        if stem.isalpha() and len(low) == len(stem) and "Σ" not in stem and is_normalized("NFC", low):
            return low.encode(), tail.encode(), True
        return word, b"", False

    def __call__(self, words: list[bytes]) -> list[bytes]:
        found = list(map(self.known.get, words))
        if None not in found:
            return found
        missing = {w: self._split(w) for w, v in zip(words, found) if v is None}
        values = {p: self.known[p] for a, b, _ in missing.values() for p in (a, b) if p in self.known}
        fresh = {b: False for _, b, _ in missing.values() if b} | {a: plain for a, _, plain in missing.values()}
        values |= self._encode({p: plain for p, plain in fresh.items() if p not in values})
        for word, (stem, tail, _) in missing.items():
            values[word] = self.joiner.join(filter(None, (values[stem], values[tail]))) if tail else values[stem]
        if len(self.known) + len(values) > self.max_words:
            self.known.clear()
        self.known.update((k, v) for k, v in values.items() if len(k) <= _CACHED_WORD_BYTES)
        return [values[w] if v is None else v for w, v in zip(words, found)]
