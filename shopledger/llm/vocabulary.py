"""Byte-pair vocabularies with word ends, read from a tokenizer's JSON file.

Text is prepared as the file's own settings ask: NFC form, lower case, white space dropped,
then cut into letters, single digits and runs of other signs. Two ways to use a piece are in
:mod:`shopledger.llm.bpe_encoding` (identifiers) and :mod:`shopledger.llm.bpe_counts`
(numbers of tokens).
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import regex

#: What the pre-tokenizer keeps as pieces; everything else separates them.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: White space for ``str.split`` but ordinary signs for the tokenizer.
SEPARATOR_SIGNS = re.compile("[\x1c-\x1f]")
WHITE = regex.compile(r"[^\S\x1c-\x1f]+")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in own)
    letters = {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [letters[b] for b in range(256)]


class Vocabulary:
    """Token ids, merge ranks and special strings of one tokenizer file."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        ids, end = parsed["model"]["vocab"], parsed["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.strings = [""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in [*ids.items(), *self.special.items()]:
            self.strings[i] = token
        letters = byte_letters()
        self.end = end
        self.inner = [ids[c] for c in letters]
        self.last = [ids[c + end] for c in letters]
        #: (left id, right id) -> (rank, merged id)
        self.merges = {(ids[a], ids[b]): (r, ids[a + b]) for r, (a, b) in enumerate(map(tuple, parsed["model"]["merges"]))}
        marks = "|".join(re.escape(s) for s in sorted(self.special, key=len, reverse=True))
        self.marks = re.compile(f"({marks})") if marks else None

    def symbols(self, piece: str) -> list[int]:
        """The ids of a piece's bytes, the last one marked as a word end."""
        data = piece.encode("utf-8", "replace")
        return [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]

    def segments(self, text: str) -> list[tuple[str, bool]]:
        """The text cut at special strings, each part with whether it is such a string."""
        if self.marks is None or not any(s in text for s in self.special):
            return [(text, False)]
        return [(s, i % 2 == 1) for i, s in enumerate(self.marks.split(text)) if s]


def words(text: str) -> list[str]:
    """The normalized text's stretches without white space; no piece spans two of them."""
    if not text.isascii():
        # one letter at a time, so a final sigma has no form of its own
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    text = text.lower()
    if SEPARATOR_SIGNS.search(text):
        return [w for w in WHITE.split(text) if w]
    return text.split()


def pieces(word: str) -> list[str]:
    return PIECES.findall(word)


class Memo(dict):
    """Answers of ``compute`` by word; starts afresh when full, so its memory is bounded."""

    def __init__(self, compute, most: int = 400_000):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.compute(key)
        return value


@lru_cache(maxsize=2)
def vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def read_definition(path: str | None) -> str:
    """The text of a tokenizer file; by default word_bpe_49k.json of the folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()
