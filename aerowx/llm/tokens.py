"""Token ids of whole texts with a word-wise tokenizer, cached by word."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np

CACHE_WORDS = 500_000

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BEFORE_MARK = re.compile(rb"(?<=[a-z])(?=[!-&(-/:-@])")


def _words(text: str) -> list[bytes]:
    """Stretches of a text that the tokenizer treats one by one.

    It lower-cases and cuts between letters and marks by itself; doing both here
    leaves fewer distinct stretches. Texts that may hold one of the tokenizer's
    special tokens, as in ``<|name|>``, are only cut at white space.
    """
    data = text.encode("utf-8", "replace")
    if b"<|" not in data:
        data = _BEFORE_MARK.sub(b" ", data.translate(_LOWER))
    return data.split()


class WordTokenizer:
    """Encodes texts as ``tokenizers`` does, for vocabularies without case and white space.

    Each distinct stretch is encoded once and then looked up; when the cache
    holds ``CACHE_WORDS`` stretches, later ones are encoded anew for every call.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_str(definition)
        # For words of lower-case letters, which need neither normalizing nor cutting.
        self._letters = Tokenizer.from_str(definition)
        self._letters.normalizer = None
        self._letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._places: dict[bytes, int] = {}
        self._pool = np.zeros(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)

    def _learn(self, words: list[bytes]) -> None:
        groups: tuple[list[str], list[str]] = ([], [])
        for word in words:
            text = word.decode()
            groups[text.isalpha() and text == text.lower() and is_normalized("NFC", text)].append(text)
        ids = [e.ids for tokenizer, group in zip((self._tokenizer, self._letters), groups)
               for e in tokenizer.encode_batch_fast(group, add_special_tokens=False)]
        for text in chain(*groups):
            self._places[text.encode()] = len(self._places)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self._pool = np.concatenate([self._pool, np.fromiter(chain.from_iterable(ids), np.uint32, sizes.sum())])
        self._bounds = np.concatenate([self._bounds, self._bounds[-1] + np.cumsum(sizes)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without special tokens."""
        split = [_words(t) for t in texts]
        new = list(set().union(*split).difference(self._places))
        kept = self._pool, self._bounds
        if new:
            self._learn(new)
        out = [self._look_up(words) for words in split]
        if len(self._places) > CACHE_WORDS:
            for word in new:
                del self._places[word]
            self._pool, self._bounds = kept
        return out

    def _look_up(self, words: list[bytes]) -> np.ndarray:
        place = np.fromiter(map(self._places.__getitem__, words), np.int64, len(words))
        start = self._bounds[place]
        size = self._bounds[place + 1] - start
        before = np.cumsum(size) - size
        return self._pool[np.arange(size.sum()) + np.repeat(start - before, size)]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a definition, with the cache that earlier tasks of this process filled."""
    return WordTokenizer(definition)


def read_tokenizer(path: str) -> str:
    """The definition in a ``tokenizers`` JSON file, to be shipped to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
