"""Token ids of whole texts, by the ``tokenizers`` library.

A byte-level tokenizer never joins characters across the start of a run of white
space, so a text's ids are the ids of its words, each with the white space before
it.  The ids of common words are kept, and only new words go through the tokenizer.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from functools import cache

import numpy as np

END_ID = 2
#: Words whose ids are kept, in each of two generations; about 200 bytes each.
MOST_KEPT = 200_000
_TOGETHER = 50
#: Characters with Unicode's White_Space property.
_SPACE = "".join(map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                           0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_UNIT = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_MARKS = ".,;:!?"
#: Most words: Latin letters, and perhaps a mark after them.
_LETTERS = re.compile(f"([A-Za-zÀ-ÖØ-öø-ɏ]+)([{_MARKS}]?)")
# A byte-level vocabulary shows each byte as one character.  Bytes that have no visible
# Latin-1 character are shown by those from 256 on, in order.
_HIDDEN = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE)]
_SHOWN = {b: 256 + n for n, b in enumerate(_HIDDEN)}
_RARE_SPACE = [c for c in _SPACE if c not in " \n"]
_SPACE_RUNS = ["  ", " \n", "\n ", "\n\n"]


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts with one byte-level vocabulary file and remembers word ids."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._model = self._tokenizer.model
        self._marks = {mark: self._model.token_to_id(mark) for mark in _MARKS}
        vocabulary = self._tokenizer.get_vocab()
        self._bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self._bytes[number] = len(token)
        self._kept: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in
                self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word(self, letters: str, mark: str) -> bytes:
        """Ids of a space, letters and perhaps a mark, which the tokenizer never joins."""
        tokens = self._model.tokenize("Ġ" + (letters if letters.isascii() else
                                             letters.encode().decode("latin-1").translate(_SHOWN)))
        ids = [t.id for t in tokens]
        if mark:
            ids.append(self._marks[mark])
        return struct.pack(f"<{len(ids)}I", *ids)

    def _learn(self, keys: list[str]) -> None:
        """Keep the ids of new words.  A key without white space stands for a word after
        one space, a key that ends in a space for a word at the start of a text."""
        joined, alone = [], []
        for key in keys:
            plain = _LETTERS.fullmatch(key)
            if plain:
                self._kept[key] = self._word(plain[1], plain[2])
            elif key[-1] in _SPACE:
                alone.append(key)
            else:
                joined.append(key)
        for key, ids in zip(alone, self._ids([k if k[0] in _SPACE else k[:-1] for k in alone])):
            self._kept[key] = ids.tobytes()
        words = [k if k[0] in _SPACE else " " + k for k in joined]
        groups = range(0, len(words), _TOGETHER)
        for at, ids in zip(groups, self._ids(["".join(words[i:i + _TOGETHER]) for i in groups])):
            ends = np.cumsum([len(w.encode()) for w in words[at:at + _TOGETHER]])
            cuts = 4 * (np.searchsorted(np.cumsum(self._bytes[ids]), ends) + 1)
            raw, start = ids.tobytes(), 0
            for key, cut in zip(joined[at:at + _TOGETHER], cuts.tolist()):
                self._kept[key], start = raw[start:cut], cut

    @staticmethod
    def _keys(text: str) -> list[str]:
        if (text[0] in _SPACE or text[-1] in _SPACE or any(r in text for r in _SPACE_RUNS)
                or any(c in text for c in _RARE_SPACE)):
            # Not all words are parted by one space or line end.
            units = _UNIT.findall(text)
            keys = [u[1:] if u[0] == " " and u[1:2] not in _SPACE else u for u in units]
            if text[0] in _SPACE:
                return keys
        else:
            keys = text.replace("\n", " \n").split(" ")
        keys[0] += " "
        return keys

    def _recall(self, keys: set[str]) -> None:
        """Have the ids of all these words at hand; words not seen for long are forgotten."""
        if len(self._kept) + len(keys) > MOST_KEPT:
            self._older, self._kept = self._kept, {}
        new = []
        for key in keys:
            ids = self._older.get(key)
            if ids is None:
                new.append(key)
            else:
                self._kept[key] = ids
        if new:
            self._learn(new)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers; none for a missing one.

        A special token's name in a text stands for that token, as in the tokenizer's own
        ``encode``.
        """
        special = [bool(t) and any(name in t for name in self._special) for t in texts]
        keys = [self._keys(t) if t and not s else [] for t, s in zip(texts, special)]
        found = [list(map(self._kept.get, k)) for k in keys]
        missing = {key for k, ids in zip(keys, found) if None in ids
                   for key, i in zip(k, ids) if i is None}
        if missing:
            self._recall(missing)
        return [self._ids([t])[0].tobytes() if s else b"".join(
            [self._kept[key] if i is None else i for key, i in zip(k, ids)] if None in ids else ids)
            for t, s, k, ids in zip(texts, special, keys, found)]


@cache
def encoder(path: str) -> TextEncoder:
    """The encoder of a vocabulary file, one for each Python process."""
    return TextEncoder(path)


def ids_crc32(ids) -> int:
    """CRC-32 of token ids as little-endian unsigned 32-bit numbers."""
    return zlib.crc32(np.asarray(ids, "<u4").tobytes())
