"""Vectorised word hashing and streaming of sorted rows, shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

_FACTOR = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_FACTOR, -1, 1 << 64)
#: One fixed random 64-bit value per byte.
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
#: Word characters are ASCII letters and digits and every byte of a non-ASCII character.
_IS_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the factor and of its inverse, modulo 2**64; kept between calls."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 20)
        grown = []
        for base in (_FACTOR, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            grown.append(np.multiply.accumulate(steps))
        _powers = grown[0], grown[1]
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of every bit of ``h`` over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def rolling_sums(buf: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes any stretches ``buf[first:last]`` by their content, not their place."""
    up, down = _power_tables(len(buf) + 1)
    total = np.zeros(len(buf) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[buf] * up[: len(buf)], out=total[1:])
    return lambda first, last: (total[last] - total[first]) * down[first]


def hash_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the lower-cased words of all texts, and where each text's words start.

    Words are maximal runs of letters and digits; punctuation separates them. The second array
    has ``len(texts) + 1`` entries, so text i owns ``hashes[starts[i]:starts[i + 1]]``.
    """
    raw = [t.lower().encode() for t in texts]
    begins = np.concatenate([[0], np.cumsum([len(r) + 1 for r in raw])])
    return _hash_runs(np.frombuffer(b"\n".join(raw) + b"\n", np.uint8), begins)


def hash_line_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`hash_words`, but for each line of the texts, one text after the other."""
    buf = np.frombuffer(b"\n".join([t.lower().encode() for t in texts]) + b"\n", np.uint8)
    return _hash_runs(buf, np.append(0, np.flatnonzero(buf == ord("\n")) + 1))


def _hash_runs(buf: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of word characters, and how many runs start before each of ``begins``."""
    edge = np.flatnonzero(np.diff(_IS_WORD[buf], prepend=False))
    first, last = edge[::2], edge[1::2]
    return mix(rolling_sums(buf)(first, last)), np.searchsorted(first, begins)


def text_blocks(texts: pa.Array, limit: int = 500_000) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts in blocks of about ``limit`` characters, each with its first position.

    A longer text makes a block of its own; a missing text counts as empty.
    """
    block: list[str] = []
    size = start = 0
    for i, value in enumerate(texts):
        text = value.as_py() or ""
        if block and size + len(text) > limit:
            yield start, block
            block, size, start = [], 0, i
        block.append(text)
        size += len(text)
    if block:
        yield start, block


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup sorted batches so that rows with equal ``key`` never fall into two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)
