"""Texts as NumPy byte blocks, shared by the operators that run vectorised Python.

Words and grams are found on UTF-8 bytes: all separators are ASCII, so byte
runs between them are exactly the words, and no per-character Python runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled at once, which bounds the temporaries of a task; one longer text makes a block of its own.
BLOCK_BYTES = 2 << 20

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SPACES = bytes([32, *range(9, 14)])

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def table_of(separators: bytes) -> np.ndarray:
    """A 256-entry table that is true for the bytes that belong to words."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


NOT_SPACE = table_of(SPACES)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; a null text counts as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def blocks(texts: list[bytes], most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts whose bytes sum to about ``most``."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def _grow(n: int) -> None:
    global _powers, _inverse_powers
    if len(_powers) <= n:
        size = 1 << int(n).bit_length()
        _powers = np.cumprod(np.r_[np.uint64(1), np.full(size, _MULTIPLIER, np.uint64)])
        _inverse_powers = np.cumprod(np.r_[np.uint64(1), np.full(size, _INVERSE, np.uint64)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(texts: list[bytes], is_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and the first word of each text (one more entry at the end)."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    offsets = np.r_[0, np.cumsum([len(t) + 1 for t in texts])]
    inside = np.r_[False, is_word[data], False]
    inside[offsets[1:]] = False
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    _grow(len(data))
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[: len(data)])]
    hashes = mix((sums[ends] - sums[starts]) * _inverse_powers[starts])
    return hashes, np.searchsorted(starts, offsets)


def sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``run_hashes`` hashes any run of ``data``."""
    _grow(len(data))
    return np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[: len(data)])]


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte runs between ``starts`` and ``ends``; equal runs have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _inverse_powers[starts])


def places_in(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """The position of each value in the sorted, non-empty array ``among``, or -1."""
    place = np.searchsorted(among, values).clip(max=len(among) - 1)
    return np.where(among[place] == values, place, -1)
