"""Token ids of many texts at once with a tokenizer file of the tokenizers library.

Texts repeat most of their words, and the tokenizer never joins a token across the white
space in front of a word. So each different piece (a word with the space before it) is
encoded once in a worker process and its ids are looked up afterwards.
"""

from __future__ import annotations

import os
import zlib
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa

from safemart.llm.words import RangeHash, runs, text_bytes

TOKENIZER_FILE = "byte_bpe_50k.json"
REMEMBERED_PIECES = 4_000_000
# The tokenizer's result for a piece takes some hundred times the memory of its ids.
ENCODED_AT_ONCE = 4096
# White space outside ASCII, and marks of special tokens: texts with them are encoded whole.
_UNUSUAL = (
    r"[\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|<\|"
)

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def default_tokenizer() -> str:
    """Path of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def gather(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """values[start[i] : start[i] + size[i]] for every i, end to end."""
    ends = np.cumsum(size)
    step = np.repeat(start - (ends - size), size)
    return values[np.arange(len(step)) + step]


def crc32(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


class Encoder:
    """Encodes columns of texts; one per process and tokenizer file keeps what it has encoded."""

    _known: dict[str, Encoder] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self.dtype = np.uint16 if self._tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._place = np.zeros((2, 0), np.int64)
        self._ids = np.zeros(0, self.dtype)

    @classmethod
    def of(cls, path: str) -> Encoder:
        if path not in cls._known:
            cls._known[path] = cls(path)
        return cls._known[path]

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and each text's number of ids."""
        ids, sizes = [], []
        for first in range(0, len(texts), ENCODED_AT_ONCE):
            part = texts[first : first + ENCODED_AT_ONCE]
            encoded = [e.ids for e in self._tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, encoded), np.int64, len(encoded)))
            ids.append(np.fromiter(chain.from_iterable(encoded), self.dtype, int(sizes[-1].sum())))
        return np.concatenate(ids), np.concatenate(sizes)

    def _remember(self, keys: np.ndarray, pieces: list[str]) -> None:
        flat, size = self._encode(pieces)
        place = np.stack([len(self._ids) + np.cumsum(size) - size, size])
        at = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, at, keys)
        self._place = np.insert(self._place, at, place, axis=1)
        self._ids = np.concatenate([self._ids, flat])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and each text's number of ids; null texts have none."""
        data, bounds = text_bytes(column)
        space = _IS_SPACE[data]
        start, end = runs(~space, bounds)
        blank_start, blank_end = runs(space, bounds)
        # The last white-space character before a word is a space of that word or stands alone.
        before_word = np.zeros(len(data) + 1, bool)
        before_word[start] = True
        before_word[bounds[1:]] = False
        led = before_word[blank_end]
        split = blank_end[led] - 1
        joined = split[data[split] == 32]
        start[np.searchsorted(start, joined)] -= 1
        alone = split[data[split] != 32]
        rest_end = np.where(led, blank_end - 1, blank_end)
        rest = rest_end > blank_start
        start = np.concatenate([start, alone, blank_start[rest]])
        end = np.concatenate([end, alone + 1, rest_end[rest]])
        order = np.argsort(start, kind="stable")
        start, end = start[order], end[order]

        hashed = RangeHash(data)(start, end)
        which, keys = pd.factorize(hashed)
        if len(self._keys) > REMEMBERED_PIECES:
            self._forget()
        at = np.searchsorted(self._keys, keys)
        new = np.append(self._keys, np.uint64(0))[at] != keys
        new |= at == len(self._keys)
        if new.any():
            any_place = np.zeros(len(keys), np.int64)
            any_place[which] = np.arange(len(which))
            order = np.flatnonzero(new)[np.argsort(keys[new])]
            raw, where = data.tobytes(), any_place[order]
            self._remember(keys[order], [raw[a:b].decode() for a, b in zip(start[where], end[where])])
            at = np.searchsorted(self._keys, keys)
        place, length = self._place[0, at][which], self._place[1, at][which]
        total = np.concatenate([[0], np.cumsum(length)])
        size = np.diff(total[np.searchsorted(start, bounds)])
        return self._whole_texts(column, gather(self._ids, place, length), size)

    def _whole_texts(self, column: pa.Array, ids: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        import pyarrow.compute as pc

        unusual = np.flatnonzero(pc.fill_null(pc.match_substring_regex(column, _UNUSUAL), False).to_numpy(zero_copy_only=False))
        if not len(unusual):
            return ids, size
        parts = np.split(ids, np.cumsum(size)[:-1])
        whole, length = self._encode([column[int(i)].as_py() for i in unusual])
        size[unusual] = length
        for i, part in zip(unusual, np.split(whole, np.cumsum(length)[:-1])):
            parts[i] = part
        return np.concatenate(parts), size
