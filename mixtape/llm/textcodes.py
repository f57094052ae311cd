"""Whole texts as flat numpy arrays of code points.

Tasks scan texts with array operations instead of a Python loop per character.
A block joins several texts with a line break between them; it holds about
``BLOCK_CHARS`` characters, or one longer text, so memory follows the longest
text and not the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

BLOCK_CHARS = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class CharTables:
    """For every code point: is it a letter, and its lower case."""

    letter: np.ndarray
    lower: np.ndarray


def char_tables() -> CharTables:
    """Build the tables once, on the driver; models carry them to the tasks."""
    size = 0x110000
    letter = np.fromiter((chr(c).isalpha() for c in range(size)), bool, size)
    lower = np.arange(size, dtype=np.uint32)
    for c in np.flatnonzero(letter).tolist():
        small = chr(c).lower()
        if len(small) == 1:
            lower[c] = ord(small)
    return CharTables(letter, lower)


@dataclass(frozen=True)
class Block:
    """Texts ``first`` to ``last`` of a batch; text i is codes[starts[i]:stops[i]]."""

    first: int
    last: int
    codes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def cuts(texts: Sequence[str], most_chars: int) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of whole texts of about ``most_chars`` characters, or one longer text."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if i > first and held + len(text) > most_chars:
            yield first, i
            first, held = i, 0
        held += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def blocks(texts: Sequence[str], block_chars: int = BLOCK_CHARS) -> Iterator[Block]:
    """Cut a batch into blocks of whole texts."""
    for first, last in cuts(texts, block_chars):
        yield _block(texts, first, last)


def _block(texts: Sequence[str], first: int, last: int) -> Block:
    own = texts[first:last]
    sizes = np.fromiter(map(len, own), np.int64, len(own))
    starts = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))
    codes = np.frombuffer(("\n".join(own) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    return Block(first, last, codes, starts, starts + sizes)


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of the runs of True."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.view(np.int8), [0]))))
    return edges[::2], edges[1::2]


class SpanHasher:
    """Hashes spans of a code array in constant time each; equal code points give equal hashes anywhere."""

    def __init__(self, codes: np.ndarray):
        weighted = np.cumprod(np.full(len(codes), _BASE, np.uint64))
        weighted *= codes
        self._total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(weighted, dtype=np.uint64)))
        self._back = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(len(codes), _INVERSE, np.uint64))))

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        found = (self._total[stops] - self._total[starts]) * self._back[starts]
        return (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def segment_sums(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The sum of values[start:stop] for ascending segments; 0 for empty ones."""
    if not len(starts):
        return np.zeros(0)
    stops = np.maximum(starts, stops)
    padded = np.concatenate((values, np.zeros(1, values.dtype)))
    pairs = np.column_stack((starts, stops)).ravel()
    sums = np.add.reduceat(padded, np.minimum(pairs, len(values)), dtype=np.float64)[::2]
    return np.where(stops > starts, sums, 0.0)
