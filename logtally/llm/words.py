"""Words of whole texts as 64-bit numbers, for the jobs that compare word sequences.

A word is a run of characters other than space and the ASCII controls 0x09 to
0x0D.  A batch of texts is handled as one byte array, so the work per word is a
few numpy operations, and a text of any length needs memory for one block at a
time plus eight bytes per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 1 << 21
GAP = b" \t\n\x0b\x0c\r"

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(GAP)] = False
_rng = np.random.default_rng(20)
_BYTE_VALUE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93
_powers: dict[str, np.ndarray] = {}


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if not _powers or len(_powers["up"]) < size:
        up, down = np.ones(size, np.uint64), np.ones(size, np.uint64)
        up[1:], down[1:] = _BASE, pow(_BASE, -1, 1 << 64)
        _powers["up"], _powers["down"] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _powers["up"][:size], _powers["down"][:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of each number over all of its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _hash_block(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    edge = np.diff(_IS_WORD[data].view(np.int8), prepend=np.int8(0), append=np.int8(0))
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    up, down = _power_table(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:-1], out=total[1:])
    return mix((total[end] - total[start]) * down[start]), start, end


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of the texts.

    Returns the word hashes, the index of the first word of each text (with the
    total at the end), and each word's start and end byte in the texts joined by
    one space.
    """
    joined = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    hashes, starts, ends, at = [], [], [], 0
    while at < len(joined):
        stop = min(at + BLOCK_BYTES, len(joined))
        while stop < len(joined) and _IS_WORD[joined[stop - 1]]:
            gap = np.flatnonzero(~_IS_WORD[joined[stop:stop + 4096]])
            stop = stop + int(gap[0]) + 1 if len(gap) else min(stop + 4096, len(joined))
        h, s, e = _hash_block(joined[at:stop])
        hashes.append(h)
        starts.append(s + at)
        ends.append(e + at)
        at = stop
    h, s, e = (np.concatenate(x) for x in (hashes, starts, ends))
    first = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=first[1:])
    return h, np.searchsorted(s, first), s, e


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive numbers, by doubling."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    done, have, out = 0, words, None
    width, step = 1, _STEP
    while True:
        if size & width:
            if out is None:
                out, done = have, width
            else:
                n = len(words) - done - width + 1
                out = out[:n] + np.uint64(pow(_STEP, done, 1 << 64)) * have[done:done + n]
                done += width
        if done == size:
            return mix(out[:len(words) - size + 1])
        have = have[:-width] + np.uint64(step) * have[width:]
        width, step = 2 * width, step * step % (1 << 64)


def inside(first: np.ndarray, size: int) -> np.ndarray:
    """For each window of ``size`` words over all texts, whether it lies in one text."""
    n = max(int(first[-1]) - size + 1, 0)
    ok = np.ones(n, bool)
    for edge in first[1:-1]:
        ok[max(edge - size + 1, 0):edge] = False
    return ok


def text_batches(batches: Iterator, limit: int = BLOCK_BYTES) -> Iterator:
    """Cut pandas or Arrow batches so that each holds about ``limit`` characters of text.

    A row is never cut; a longer text comes alone.
    """
    for batch in batches:
        sizes = batch["text"].str.len().fillna(0).to_numpy(np.int64)
        group = np.cumsum(sizes) // limit
        for at in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(group)) + 1):
            if len(at):
                yield batch.iloc[at[0]:at[-1] + 1]


def text_blocks(texts) -> Iterator:
    """The texts in runs of about one block of characters; a longer text comes alone."""
    run = np.cumsum(texts.str.len().fillna(0).to_numpy(np.int64)) // BLOCK_BYTES
    return (texts.iloc[at] for at in
            np.split(np.arange(len(texts)), np.flatnonzero(np.diff(run)) + 1) if len(at))


def as_bytes(texts) -> list[bytes]:
    """The texts as UTF-8, a missing one as no bytes."""
    return [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in texts]
