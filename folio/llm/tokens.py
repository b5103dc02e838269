"""Tokenizer access inside tasks, with words encoded once per worker.

Byte-level tokenizers split a text into words before merging, so the ids of
a text are the ids of its words. Each Python worker keeps the words it has
met; texts whose spacing or special strings could interact across words go
through the tokenizer whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

import numpy as np

# New words per worker before those not met since the last time are dropped.
KEPT_WORDS = 300_000

# Letters that stand for themselves under composition, lower-casing and splitting.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_WORD = re.compile(f"( ?[{_LETTERS}]+)([^\\s{_LETTERS}0-9'\\x80-\\U0010ffff]*)")
_UNEVEN_SPACE = re.compile(r"\s\s|[^\S \n]")


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each
    byte: printable Latin-1 bytes stand for themselves, the others follow
    from U+0100 on in order."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


_BYTE_LETTERS = _byte_letters()


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, to send to the tasks that use it."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def tokenizer_version(definition: str) -> str:
    return hashlib.sha256(definition.encode("utf-8")).hexdigest()


class _Words(dict):
    """word -> its ids (packed) or their number, worked out when first met.

    Most words of a large table are rare. Every so often all words become
    ``old``; only those met again return, so the store stays small and keeps
    the frequent ones.
    """

    def __init__(self, definition: str, lower: bool):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.lower = lower
        self.old: dict = {}

    def letters(self, word: str) -> list[int]:
        word = word.lower() if self.lower else word
        spelled = word.encode("utf-8").decode("latin-1").translate(_BYTE_LETTERS)
        return [t.id for t in self.model.tokenize(spelled)]

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def make_room(self) -> None:
        if len(self) > KEPT_WORDS:
            self.old = dict(self)
            self.clear()

    def __missing__(self, word):
        found = self.old.get(word)
        self[word] = found = self.work_out(word) if found is None else found
        return found


class _PackedWords(_Words):
    """Words as UTF-8 bytes -> little-endian unsigned 32-bit ids."""

    def work_out(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        match = _WORD.fullmatch(text)
        if match is None:
            return np.array(self.whole(text), "<u4").tobytes()
        if match[2]:
            return self[match[1].encode("utf-8")] + self[match[2].encode("utf-8")]
        return np.array(self.letters(text), "<u4").tobytes()

    def pack(self, text: str) -> bytes:
        self.make_room()
        if "<|" in text:
            return np.array(self.whole(text), "<u4").tobytes()
        return b"".join(map(self.__getitem__, text.encode("utf-8").lower().split()))


class _CountedWords(_Words):
    """Words with the space before them -> number of ids."""

    def work_out(self, word: str) -> int:
        match = _WORD.fullmatch(word)
        if match is None:
            return len(self.whole(word))
        return self[match[1]] + self[match[2]] if match[2] else len(self.letters(word))

    def count(self, text: str) -> int:
        self.make_room()
        if "<|" in text or _UNEVEN_SPACE.search(text):
            return len(self.whole(text))
        return (sum(map(self.__getitem__, text.replace(" ", "\n ").split("\n")))
                + text.count("\n") * self["\n"])


def forget_words() -> None:
    """Drop this worker's stores, once tasks of another kind run here."""
    _STORES.clear()


_STORES: dict[tuple[type, str], _Words] = {}


def _store(kind: type, definition: str, lower: bool) -> _Words:
    key = (kind, tokenizer_version(definition))
    if key not in _STORES:
        _STORES[key] = kind(definition, lower)
    return _STORES[key]


def pack_ids(definition: str, texts: Iterable[str], by_word: bool) -> Iterable[bytes]:
    """Ids of each text as little-endian unsigned 32-bit numbers.

    ``by_word`` is for tokenizers that lower-case and drop white space.
    """
    store = _store(_PackedWords, definition, True)
    for text in texts:
        yield store.pack(text) if by_word else np.array(store.whole(text), "<u4").tobytes()


def count_ids(definition: str, texts: Iterable[str], by_word: bool) -> Iterable[int]:
    """Number of ids of each text.

    ``by_word`` is for byte-level tokenizers that keep case and white space.
    """
    store = _store(_CountedWords, definition, False)
    for text in texts:
        yield store.count(text) if by_word else len(store.whole(text))
