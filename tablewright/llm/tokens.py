"""Subword ids for whole columns of text, with the ids of every distinct word computed once."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Bytes that are ASCII white space, and bytes that surely begin or are a visible character.
_IS_BLANK = np.array([9 <= b <= 13 or b == 32 for b in range(256)])
_IS_VISIBLE = np.array([33 <= b <= 126 or b >= 0xC3 and b not in (0xE1, 0xE2, 0xE3) for b in range(256)])
#: Western letters, then punctuation without apostrophes: each run is one unit to the vocabulary.
_PLAIN_WORD = re.compile(r"( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!-&(-/:-@\[-`{-~]*)")


def _byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte, by their public rule."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]


_BYTE_LETTERS = dict(enumerate(_byte_letters()))


def word_starts(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places in UTF-8 bytes where a subword never reaches across, in order; ``ends`` are those of the texts.

    White space after a visible character starts a new piece, and so does the last white space before
    one; a space belongs to the word after it, other white space stands alone.
    """
    blank = np.flatnonzero(_IS_BLANK[text])
    padded = np.append(text, np.zeros(3, np.uint8))
    before, after = padded[blank - 1], padded[blank + 1]
    # Dashes and quotation marks share their first byte with some wide spaces.
    seen = _IS_VISIBLE[after] | (after == 0xE2) & (padded[blank + 3] - np.uint8(0x90) < 0x0F)
    seen &= ~np.isin(blank, ends - 1)
    starts = np.zeros(len(text) + 1, bool)
    starts[0] = starts[ends] = True
    starts[blank[seen | (before > 32) & (before < 127)]] = True
    starts[blank[seen & (text[blank] != 32)] + 1] = True
    return np.flatnonzero(starts)


class WordTokenizer:
    """Encodes texts like the tokenizer file does, but asks it for each distinct word only once.

    A space before a visible character always starts a new piece in a byte-level vocabulary, and
    white space never joins pieces in a vocabulary that drops it, so a text's ids are its words'
    ids in a row. For any other kind of file, and for texts that hold one of its special tokens,
    whole texts are encoded. About ``keep`` words stay cached in a worker process; when there are more,
    those that came up again stay, because most of the others are rare and will not.
    """

    def __init__(self, path: str, keep: int = 600_000):
        self._model = Tokenizer.from_file(path)
        self._keep = keep
        self._known: dict[str, bytes] = {}
        self._again: set[str] = set()
        self._units: dict[str, bytes] = {}
        self._merges = self._model.model
        settings = json.loads(self._model.to_str())
        self._special = [token["content"] for token in settings["added_tokens"]]
        split = settings["pre_tokenizer"] or {}
        first = (split.get("pretokenizers") or [split])[0]
        #: Whether spaces count, as part of the word after them.
        self._spaced = split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and not settings["normalizer"]
        self._by_word = self._spaced or first.get("type") == "Split" and first["behavior"] == "Removed" and first["invert"]

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._model.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _encode_unit(self, text: str) -> bytes:
        """Ids of letters or punctuation that the vocabulary takes as one unit."""
        if text.isascii():
            letters = text.replace(" ", _BYTE_LETTERS[32])
        else:
            letters = text.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return array("I", [x.id for x in self._merges.tokenize(letters)]).tobytes()

    def _learn(self, words: list[str]) -> None:
        """Add words that follow a space to the cache; most are letters with or without punctuation after them."""
        known, units, odd = self._known, self._units, []
        for word in words:
            plain = _PLAIN_WORD.fullmatch(" " + word if self._spaced else word.lower())
            if not plain:
                odd.append(" " + word)
                continue
            letters, marks = plain.groups()
            ids = units.get(letters)
            if ids is None:
                ids = units[letters] = self._encode_unit(letters)
            if marks:
                if marks not in units:
                    units[marks] = self._encode_unit(marks)
                ids += units[marks]
            known[" " + word] = ids
        known.update(zip(odd, self._encode(odd)))

    def forget_words(self) -> None:
        """Empty the cache, and give its memory and what Arrow has left over back to the system."""
        self._known, self._again, self._units = {}, set(), {}
        pa.default_memory_pool().release_unused()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if not self._by_word:
            return self._encode(texts)
        whole = {i for i, text in enumerate(texts) if any(token in text for token in self._special)}
        if whole:
            found = iter(self._encode([texts[i] for i in sorted(whole)]))
            rest = iter(self.encode([text for i, text in enumerate(texts) if i not in whole]))
            return [next(found if i in whole else rest) for i in range(len(texts))]
        if len(self._known) > self._keep:
            self._known = {word: self._known[word] for word in self._again}
            self._again = set()
        if len(self._units) > self._keep:
            self._units.clear()
        raw = [text.encode() for text in texts]
        ends = np.cumsum([0, *map(len, raw)])
        text = b"".join(raw)
        starts = word_starts(np.frombuffer(text, np.uint8), ends)
        words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(text)).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self._known.get, distinct))
        missing = [i for i, ids in enumerate(found) if ids is None]
        new = [distinct[i] for i in missing]
        self._again.update(compress(distinct, found))
        self._learn([word[1:] for word in new if word[0] == " "])
        others = [word for word in new if word[0] != " "]
        self._known.update(zip(others, self._encode(others)))
        for i, word in zip(missing, new):
            found[i] = self._known[word]
        ids = pa.array(found, pa.large_binary()).take(words.indices)
        _, places, data = ids.buffers()
        data = data.to_pybytes() if data else b""
        bounds = np.frombuffer(places, np.int64)[np.searchsorted(starts, ends)].tolist()
        return [data[a:b] for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=4)
def load_tokenizer(path: str, keep: int = 600_000) -> WordTokenizer:
    """The tokenizer of a file with a cache of ``keep`` words, kept for the life of the process.

    A relative path is looked up in the folder that the environment variable TOKENIZER_DIR names
    in the process that encodes.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(os.path.join(os.environ.get("TOKENIZER_DIR", ""), path), keep)
