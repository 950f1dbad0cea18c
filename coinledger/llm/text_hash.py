"""Vectorised hashing of the words and character n-grams of whole text columns.

Python workers receive texts as Arrow batches. A batch is cut into blocks of
whole documents, each block is one array of code points, and every hash is
computed with a handful of numpy passes over it, so memory is bounded by the
block size (or by the longest single text).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_CHARS = 1 << 19
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


class Block(NamedTuple):
    """Consecutive documents as code points; a line feed follows each document."""

    first: int
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def size(self) -> int:
        return len(self.bounds) - 1


def blocks(texts: pa.Array, chars: int = BLOCK_CHARS) -> Iterator[Block]:
    """Cut a string column into blocks of whole documents; null counts as the empty text."""
    rows, first, held = [], 0, 0
    for text in texts.to_pylist():
        rows.append(text or "")
        held += len(rows[-1]) + 1
        if held >= chars:
            yield _block(first, rows)
            first, rows, held = first + len(rows), [], 0
    if rows:
        yield _block(first, rows)


def _block(first: int, rows: list[str]) -> Block:
    joined = "\n".join(rows) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
    bounds = np.concatenate([[0], np.cumsum([len(r) + 1 for r in rows])])
    return Block(first, codes, bounds)


def lower_ascii(codes: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and leave every other character alone."""
    return codes + ((codes - np.uint32(65)) < 26) * np.uint32(32)


def word_characters(codes: np.ndarray) -> np.ndarray:
    """True for digits, ASCII letters and every character beyond ASCII."""
    return (codes >= 128) | ((codes - np.uint32(48)) < 10) | (((codes | 32) - np.uint32(97)) < 26)


def spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true values; the last value must be false."""
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=np.int8(0)))
    return edges[::2], edges[1::2]


def _power(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        factors = np.full(max(n, BLOCK_CHARS * 2), base, np.uint64)
        factors[0] = 1
        have = _powers[base] = np.cumprod(factors)
    return have[:n]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """A polynomial over the characters, summed up to each place."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(codes)), out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hashes of spans of the characters whose prefix sums are given."""
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(sums) - 1)[starts])


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the characters of each span, equal wherever the span stands."""
    return run_hashes(prefix_sums(codes), starts, ends)


def sums_by_document(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive bounds (positions in ``values``); empty ranges give zero."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]
