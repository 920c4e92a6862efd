"""Token ids of texts in common scripts, one cached lookup per pre-token.

Byte-level vocabularies cut a text into pre-tokens, which the BPE model encodes apart from
each other.  On characters that all versions of Unicode class alike, a short pattern finds
the same pre-tokens as the tokenizer does, and the model needs to see each of them once.
"""

from __future__ import annotations

import re
from array import array

from lakeworks.llm.wordpieces import byte_letters

_MARKS = "!-/:-@\\[-`{-~¡§«»¿‐-‧"
# Latin and Cyrillic letters that are one letter of these in lower case as well.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ſЀ-ҁҊ-ԯ"
_OTHER = re.compile(f"[^{_LETTERS}{_MARKS}0-9 \t\n\r]")
_LETTER = f"[^{_MARKS}0-9 \t\n\r]"  # in a text without others
_SUFFIX = "'(?:s|t|re|ve|m|ll|d)"
_SPACED = re.compile(rf"{_SUFFIX}| ?{_LETTER}+| ?[0-9]+| ?[{_MARKS}]+|\s+(?!\S)|\s+")
_LOWERED = re.compile(rf"{_LETTER}+|{_SUFFIX}|[{_MARKS}]+|[0-9]")
_LOWERED_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CACHED_CHARS = 40


def _pattern(spec: dict) -> tuple[re.Pattern | None, bool]:
    """What finds a tokenizer's pre-tokens, if it is of a known kind, and whether it does so in lower case."""
    before, normal = spec.get("pre_tokenizer") or {}, spec.get("normalizer")
    steps = before.get("pretokenizers", [before])
    if (spec["model"]["type"] != "BPE" or spec["model"].get("dropout") or steps[-1].get("type") != "ByteLevel"
            or steps[-1].get("add_prefix_space")):
        return None, False
    if len(steps) == 1 and normal is None and steps[0].get("use_regex", True):
        return _SPACED, False
    kinds = [n["type"] for n in (normal or {}).get("normalizers", [])]
    if (len(steps) == 2 and kinds == ["NFC", "Replace", "Lowercase"] and not steps[1].get("use_regex", True)
            and normal["normalizers"][1]["pattern"] == {"Regex": r"\s+"} and normal["normalizers"][1]["content"] == " "
            and steps[0].get("pattern") == {"Regex": _LOWERED_SPLIT} and steps[0]["behavior"] == "Removed"
            and steps[0]["invert"] and not any(t["normalized"] for t in spec.get("added_tokens", []))):
        return _LOWERED, True
    return None, False


class _Ids(dict):
    """The ids of pre-tokens, found by the BPE model at first sight; emptied when it holds ``most`` of them."""

    def __init__(self, model, most: int):
        self.model, self.most, self.letters = model, most, byte_letters()

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():
            spelled = word.replace(" ", self.letters[32])
        else:
            spelled = word.encode().decode("latin-1").translate(self.letters)
        ids = array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()
        if len(word) <= _CACHED_CHARS:
            if len(self) >= self.most:
                self.clear()
            self[word] = ids
        return ids


class PretokenEncoder:
    """``encoder(text)`` gives the ids of a text as 32-bit integers, or None if it holds other characters.

    ``model`` is the BPE model of the tokenizer that ``spec`` describes.  Texts that hold a special
    string give None too.  At most ``most`` pre-tokens are remembered.
    """

    def __init__(self, model, spec: dict, most: int = 300_000):
        self.pattern, self.lower = _pattern(spec)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.known = _Ids(model, most)

    def __call__(self, text: str) -> bytes | None:
        if self.pattern is None or _OTHER.search(text) or any(s in text for s in self.special):
            return None
        words = self.pattern.findall(text.lower() if self.lower else text)
        return b"".join(map(self.known.__getitem__, words))
