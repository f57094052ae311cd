"""Byte-level byte-pair encoding and decoding by tree reduction.

Token sequences form a monoid. Its operation joins the tokens of two
neighbouring byte strings into the tokens of both together, so a word is encoded
by encoding its halves, recursively, and joining them.

A join merges the last token on the left and the first on the right anew, as one
window. The tokens outside the window are right if the window still begins and
ends with the tokens it had there: tokens are the encoding of a byte string
exactly if every two neighbours among them are the encoding of their own bytes,
and each pair of neighbours then lies inside the left part, the window or the
right part. A window that ends otherwise grows on that side.

Nothing is merged across words, so there joining is putting one after the other,
as it is for the bytes of decoded tokens.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtape.llm.columns import with_results
from mixtape.llm.textcodes import cuts

#: The public split pattern of this family of vocabularies; nothing is merged across its matches.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 1 << 21
HELD_RUNS = 600_000
_CACHED = 1 << 18
_SHORT = 64
_LEAF = 8
_FAN_IN = 256
_NEVER = 1 << 62
_ID_BYTES = 4
#: A space before a visible character begins a new match of the split pattern.
_SPACE = re.compile(r" (?=\S)")
_OTHER_SPACE = re.compile(r" (?:\s|\Z)")


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file on the driver: a token in base 64 and its id on every line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class ByteEncoder:
    """Encodes and decodes texts; remembers short words up to a bound."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {number: token for token, number in ranks.items()}
        self.ids = {token: number.to_bytes(_ID_BYTES, "little") for token, number in ranks.items()}
        self.matches = regex.compile(SPLIT).findall
        self.runs = _Runs(self)
        self.merge = lru_cache(_CACHED)(self._merge)

    def encode(self, text: str) -> bytes:
        """The ids of a text's tokens, 4 bytes each."""
        first, *others = _SPACE.split(text) if _OTHER_SPACE.search(text) else text.split(" ")
        return b"".join(map(self.encode_word, self.matches(first))) + b"".join(map(self.runs.__getitem__, others))

    def encode_word(self, match: str) -> bytes:
        """The ids of one match of the split pattern."""
        word = match.encode()
        return self.ids.get(word) or b"".join(map(self.ids.__getitem__, self.reduce(word)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes of all tokens, put together in a tree."""
        parts = list(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        while len(parts) > 1:
            parts = [b"".join(parts[i : i + _FAN_IN]) for i in range(0, len(parts), _FAN_IN)]
        return parts[0] if parts else b""

    def reduce(self, data: bytes) -> tuple[bytes, ...]:
        """The tokens of a word, from those of its halves."""
        if len(data) <= _LEAF:
            return self.merge(data)
        # Whole powers of two on the left: runs of one character are then cut between their tokens.
        half = 1 << ((len(data) - 1).bit_length() - 1)
        return self.join(self.reduce(data[:half]), self.reduce(data[half:]))

    def join(self, left: tuple[bytes, ...], right: tuple[bytes, ...]) -> tuple[bytes, ...]:
        """The tokens of two neighbouring byte strings together."""
        before = after = 1
        while True:
            data = b"".join(left[-before:] + right[:after])
            window = self.merge(data) if len(data) <= _LEAF else self._merge(data)
            begins = before >= len(left) or window[0] == left[-before]
            ends = after >= len(right) or window[-1] == right[after - 1]
            if begins and ends:
                return left[:-before] + window + right[after:]
            before, after = before if begins else 2 * before, after if ends else 2 * after

    def _merge(self, data: bytes) -> tuple[bytes, ...]:
        """Merge neighbours in ascending rank, the leftmost first."""
        rank = self.ranks.get
        at = list(range(len(data) + 1))
        found = [rank(data[i : i + 2], _NEVER) for i in range(len(data) - 1)]
        while found and (least := min(found)) < _NEVER:
            i = found.index(least)
            del found[i], at[i + 1]
            if i:
                found[i - 1] = rank(data[at[i - 1] : at[i + 1]], _NEVER)
            if i < len(found):
                found[i] = rank(data[at[i] : at[i + 2]], _NEVER)
        return tuple([data[a:b] for a, b in pairwise(at)])


class _Runs(dict[str, bytes]):
    """The ids of stretches of text that follow a space, space included, encoded when first asked for."""

    def __init__(self, encoder: ByteEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, run: str) -> bytes:
        if run.isalpha():
            ids = self.encoder.encode_word(" " + run)
        else:
            first, *others = self.encoder.matches(" " + run)
            begin = self[first[1:]] if others and first[1:].isalpha() else self.encoder.encode_word(first)
            ids = begin + b"".join(map(self.encoder.encode_word, others))
        if len(run) <= _SHORT:
            if len(self) >= HELD_RUNS:
                self.clear()
            self[run] = ids
        return ids


def _coded(docs: DataFrame, ranks: dict[bytes, int], text_col: str, names: dict[str, str]) -> DataFrame:
    @F.pandas_udf(", ".join(f"{field} binary" for field in names.values()))
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = ByteEncoder(ranks)
        for batch in batches:
            texts = batch.tolist()
            for first, last in cuts(texts, PIECE_CHARS):
                ids = list(map(encoder.encode, texts[first:last]))
                columns = {"ids": ids}
                if "bytes" in names.values():
                    columns["bytes"] = list(map(encoder.decode, ids))
                yield pd.DataFrame(columns, dtype=object)

    return with_results(docs, code(F.coalesce(F.col(text_col), F.lit(""))), names)


def encode_bytes(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` to every row: the ids as unsigned 32-bit integers, little end first, in one binary value.

    Null and empty texts have no tokens, and no text gives special tokens.
    Repeated rows stay, an empty table stays empty, and an input column of that
    name is replaced.
    """
    return _coded(docs, ranks, text_col, {"token_ids": "ids"})


def encode_and_decode_bytes(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text") -> DataFrame:
    """Like :func:`encode_bytes`, and add ``decoded``, the bytes of these tokens, from the same Python worker."""
    return _coded(docs, ranks, text_col, {"token_ids": "ids", "decoded": "bytes"})


def decode_bytes(docs: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes of the tokens in ``ids_col``; empty for null. An input column of that name is replaced."""

    @F.pandas_udf("bytes binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = ByteEncoder(ranks)
        for batch in batches:
            yield pd.DataFrame({"bytes": list(map(encoder.decode, batch))}, dtype=object)

    return with_results(docs, decode(F.coalesce(F.col(ids_col), F.lit(b""))), {"decoded": "bytes"})
