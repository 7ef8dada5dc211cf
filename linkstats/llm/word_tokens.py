"""Token ids of many texts at once, by tokenizing each distinct word a single time.

This holds for tokenizers that never join text across white space, such as
those whose pre-tokenizer splits at it and drops it.
"""

from __future__ import annotations

from array import array
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

KEPT_WORDS = 200_000
WORDS_AT_ONCE = 20_000


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """A worker's own copy, kept between tasks."""
    return WordTokenizer(path)


class WordTokenizer:
    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        #: Whether letters a to z in either case are one part, in lower case, and stops and commas after them another.
        self.plain_letters = self._parts(f"{ascii_letters}.,") == [ascii_letters.lower(), ".,"]
        self.known: dict[str, bytes] = {}

    def _parts(self, text: str) -> list[str]:
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))]

    def _part(self, part: str) -> bytes:
        """The ids of one part of a word; parts in plain letters are words themselves and are remembered."""
        if not (self.plain_letters and part.isascii()):
            return array("I", [token.id for token in self.tokenizer.model.tokenize(part)]).tobytes()
        ids = self.known.get(part)
        if ids is None:
            ids = self.known[part] = array("I", [token.id for token in self.tokenizer.model.tokenize(part)]).tobytes()
        return ids

    def _split_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, splitting all words into their parts in one call."""
        joined = self.tokenizer.normalizer.normalize_str(" ".join(words))
        lengths = np.fromiter(map(len, joined.split(" ")), np.int64)
        if len(lengths) != len(words) or any(mark in joined for mark in self.special):
            return [array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes() for word in words]
        found = self.tokenizer.pre_tokenizer.pre_tokenize_str(joined)
        ids = [self._part(part) for part, _ in found]
        firsts = np.fromiter((place[0] for _, place in found), np.int64, len(found))
        cuts = np.searchsorted(firsts, np.cumsum(lengths + 1)).tolist()
        return [ids[a] if b == a + 1 else b"".join(ids[a:b]) for a, b in zip([0, *cuts], cuts)]

    def _words(self, words: list[str]) -> list[bytes]:
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        ids = list(map(self.known.get, words))
        others = []
        for i, known in enumerate(ids):
            if known is None:
                letters = words[i].rstrip(".,")
                if self.plain_letters and letters.isascii() and letters.isalpha():
                    ids[i] = self._part(letters.lower())
                    if len(letters) < len(words[i]):
                        ids[i] += self._part(words[i][len(letters) :])
                else:
                    others.append(i)
        if others:
            for i, found in zip(others, self._split_words([words[i] for i in others])):
                ids[i] = self.known[words[i]] = found
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the number of ids of each text; a null text has none."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        ids = [x for i in range(0, len(distinct), WORDS_AT_ONCE) for x in self._words(distinct[i : i + WORDS_AT_ONCE])]
        sizes = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
        starts = np.cumsum(sizes, dtype=np.int32) - sizes
        word = words.indices.to_numpy()
        each = sizes[word]
        ends = np.cumsum(each, dtype=np.int32)
        flat = np.frombuffer(b"".join(ids), "<u4")[np.arange(ends[-1] if len(ends) else 0, dtype=np.int32) + np.repeat(starts[word] - ends + each, each)]
        ends = np.concatenate([[0], ends])
        bounds = split.offsets.to_numpy()
        return flat, np.diff(ends[bounds - bounds[0]])
