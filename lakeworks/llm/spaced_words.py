"""Token ids of whole texts for byte-level BPE, one cached lookup per word.

The split pattern of these vocabularies never joins a character to white space that
follows it, and a single space always opens the next pre-token.  A text can therefore
be cut before its spaces and each part encoded apart, with the same ids as the whole.
"""

from __future__ import annotations

import json
import re
from array import array

from lakeworks.llm.pretokens import PretokenEncoder
from lakeworks.llm.token_counts import parts
from lakeworks.llm.wordpieces import byte_letters

_CACHED_CHARS = 40
_SPACE_RUN = re.compile(r" \s")
# White space as the vocabularies see it, which leaves out the four separators U+001C to U+001F.
_WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
# Letters of the Latin and Cyrillic blocks, on which all versions of Unicode agree, and marks but the apostrophe.
_LETTERS = "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0400-\u0481\u048a-\u052f]+"
_MARKS = r"[!-&(-/:-@\[-`{-~]*"
# A word and its marks; a line feed and the next line's first word may follow.
_PLAIN = re.compile(f"({_LETTERS})({_MARKS})(?:(\n)({_LETTERS})({_MARKS}))?")


def splits_at_spaces(spec: dict) -> bool:
    """Whether a tokenizer is one whose texts may be cut before their spaces."""
    before = spec.get("pre_tokenizer") or {}
    return (before.get("type") == "ByteLevel" and not before.get("add_prefix_space") and before.get("use_regex", True)
            and spec.get("normalizer") is None and spec["model"]["type"] == "BPE"
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"])
                        for t in spec.get("added_tokens", [])))


class TextEncoder:
    """``encoder(text)`` gives the ids of a text as little-endian 32-bit integers.

    The cache holds at most ``max_words`` words and is emptied when full.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 600_000):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(tokenizer_json)
        self.by_word = splits_at_spaces(spec)
        self.common = PretokenEncoder(self.tokenizer.model, spec, max_words)
        self.model, self.letters, self.max_words = self.tokenizer.model, byte_letters(), max_words
        self.known: dict[str, bytes] = {}  # ids of a word and the space before it
        self.stems: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _stem(self, text: str) -> bytes:
        if text not in self.stems:
            found = self.model.tokenize(text.encode().decode("latin-1").translate(self.letters))
            self.stems[text] = array("I", [t.id for t in found]).tobytes()
        return self.stems[text]

    def _spaced(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if not plain:
            return self._whole(" " + word)
        first, *others = plain.groups()
        return self._stem(" " + first) + b"".join(map(self._stem, filter(None, others)))

    def _learn(self, words: set[str]) -> None:
        if len(self.known) + len(words) > self.max_words:
            self.known.clear()
            self.stems.clear()
        for word in words:
            self.known[word] = self._spaced(word)

    def _part(self, text: str) -> bytes:
        ids = self.common(text)
        if ids is not None:
            return ids
        if _SPACE_RUN.search(text):
            return b"".join(self._one(w) for w in _WORD.findall(text))
        first, *words = text.split(" ")
        found = list(map(self.known.get, words))
        if None in found:
            self._learn({w for w, ids in zip(words, found) if ids is None and len(w) <= _CACHED_CHARS})
            found = [self._one(" " + w) if ids is None else ids for w, ids in zip(words, found)]
        return (self._whole(first) if first else b"") + b"".join(found)

    def _one(self, word: str) -> bytes:
        known = self.known.get(word[1:]) if word[0] == " " else None
        return self._whole(word) if known is None else known

    def __call__(self, text: str) -> bytes:
        if not self.by_word:
            return self._whole(text)
        return b"".join(map(self._part, parts(text)))
