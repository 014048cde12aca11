"""Tokenising whole texts in Spark's Python workers, word by word through caches.

A byte-pair tokenizer treats the words of a text independently, and a corpus
repeats its words. So each worker process keeps the result of every word it has
met and calls the tokenizer library only for new ones. The caches outlive tasks
and are emptied when they reach a fixed number of entries, which bounds memory.
"""

from __future__ import annotations

import functools
import gc
import os
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import compress
from operator import not_

import numpy as np
import regex

# Texts holding white space other than ASCII's are given to the library whole,
# where words are told apart by the white space around them.
_WIDE_SPACE = re.compile(
    rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
_SPACED_WORD = re.compile(rb" ?[^\s]+|\s+(?!\S)|\s")
_BYTE_LEVEL_PRETOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_LOWER_CASE_PRETOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_JOINED = 256


def load_tokenizer(path: str):
    """The tokenizer in a ``tokenizers`` JSON file, running on the caller's thread only."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _special_strings(tokenizer) -> list[bytes]:
    return [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]


@contextmanager
def _without_cycle_search() -> Iterator[None]:
    """Keeps Python from searching the caches for cycles, which they can't have, at every few new words."""
    on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if on:
            gc.enable()


def _look_up(cache: dict, texts: list[list[bytes] | None], learn: Callable[[list[bytes]], None]) -> list[list | None]:
    """What ``cache`` has for each word of each text, after ``learn`` has added what it lacked."""
    get = cache.get
    found = [None if words is None else list(map(get, words)) for words in texts]
    lacking = {k: list(compress(range(len(values)), map(not_, values)))
               for k, values in enumerate(found) if values is not None and None in values}
    new = set()
    for k, places in lacking.items():
        new.update(map(texts[k].__getitem__, places))
    if new:
        learn(list(new))
    for k, places in lacking.items():
        words, values = texts[k], found[k]
        for i in places:
            values[i] = get(words[i])
    return found


class WordIds:
    """Token ids of texts under a lower-casing BPE whose last piece of a word carries ``</w>``."""

    def __init__(self, path: str, max_entries: int = 900_000):
        self.tokenizer = load_tokenizer(path)
        self.special = _special_strings(self.tokenizer)
        self.max_entries = max_entries
        self.words: dict[bytes, bytes] = {}
        self.pretokens: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4")
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn_pretokens(self, new: list[str]) -> None:
        """Encodes many pre-tokens per call and cuts the ids after each last piece."""
        joined = [new[i:i + _JOINED] for i in range(0, len(new), _JOINED)]
        for group, ids in zip(joined, self._encode([" ".join(g) for g in joined])):
            cuts = np.flatnonzero(self.ends[ids]) + 1
            if len(cuts) != len(group):
                self.pretokens.update(zip(group, (i.tobytes() for i in self._encode(group))))
                continue
            data, start = ids.tobytes(), 0
            for pretoken, end in zip(group, (cuts * 4).tolist()):
                self.pretokens[pretoken] = data[start:end]
                start = end

    def _learn(self, new: list[bytes]) -> None:
        whole, plain, other = {}, {}, []
        for word in new:
            text = word.decode()
            if not (text.isascii() or max(text) < "Ā"):
                other.append(word)
                continue
            text = text.lower()
            if text.isalpha():
                whole[word] = text
            elif text[:-1].isalpha() and text[-1] in ".,":
                plain[word] = text[:-1], text[-1]
            else:
                plain[word] = _LOWER_CASE_PRETOKEN.findall(text)
        if len(self.pretokens) > self.max_entries:
            self.pretokens.clear()
        unknown = {p for parts in plain.values() for p in parts}
        unknown.update(whole.values())
        known = self.pretokens
        self._learn_pretokens(list(unknown - known.keys()))
        self.words.update(zip(whole, map(known.__getitem__, whole.values())))
        for word, parts in plain.items():
            self.words[word] = b"".join([known[p] for p in parts])
        self.words.update(zip(other, (i.tobytes() for i in self._encode([w.decode() for w in other]))))

    def ids(self, texts: list[bytes | None]) -> list[bytes]:
        """Little-endian 32-bit ids of each text, without added special tokens; a null has none."""
        split = [None if t and any(s in t for s in self.special) else (t or b"").split() for t in texts]
        if len(self.words) > self.max_entries:
            self.words.clear()
        with _without_cycle_search():
            found = _look_up(self.words, split, self._learn)
            return [self._encode([t.decode()])[0].tobytes() if ids is None else b"".join(ids)
                    for t, ids in zip(texts, found)]


class WordLengths:
    """Token counts of texts under a byte-level BPE, through a shared table and a worker's cache.

    ``frequent`` holds the counts of the corpus's most frequent words, each with
    the space before it; words outside it are encoded once per worker.
    """

    def __init__(self, path: str, frequent: dict[bytes, int] | None = None, max_entries: int = 500_000):
        self.tokenizer = load_tokenizer(path)
        self.special = _special_strings(self.tokenizer)
        self.frequent = frequent or {}
        self.max_entries = max_entries
        self.lengths = dict(self.frequent)
        self.pretokens: dict[str, int] = {}

    def _learn(self, new: list[bytes]) -> None:
        parts = {w: _BYTE_LEVEL_PRETOKEN.findall(w.decode()) for w in new}
        if len(self.pretokens) > self.max_entries:
            self.pretokens.clear()
        unknown = list({p for ps in parts.values() for p in ps} - self.pretokens.keys())
        encoded = self.tokenizer.encode_batch_fast(unknown, add_special_tokens=False)
        self.pretokens.update(zip(unknown, map(len, encoded)))
        get = self.pretokens.__getitem__
        for word, ps in parts.items():
            self.lengths[word] = sum(map(get, ps))

    def count(self, texts: list[bytes | None]) -> list[int]:
        """The number of tokens of each whole text; a null has none."""
        split = [None if t and self.needs_library(t) else spaced_words(t or b"") for t in texts]
        if len(self.lengths) > self.max_entries:
            self.lengths = dict(self.frequent)
        with _without_cycle_search():
            found = _look_up(self.lengths, split, self._learn)
            return [len(self.tokenizer.encode(t.decode(), add_special_tokens=False)) if n is None else sum(n)
                    for t, n in zip(texts, found)]

    def needs_library(self, text: bytes) -> bool:
        return any(s in text for s in self.special) or _WIDE_SPACE.search(text) is not None


def spaced_words(text: bytes) -> list[bytes]:
    """The words of a text, each with one space before it, and the white space left between them."""
    return _SPACED_WORD.findall(text)


@functools.lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """This worker's cache for a tokenizer file."""
    return WordIds(path)
