"""Byte-pair encoding and decoding with a public word-level vocabulary.

The distinct words of a partition are encoded together. An index maps every
mergeable pair to all its positions in those words; active pairs are applied in
ascending rank, each at all its positions at once, and only the lists of the
neighbouring pairs are updated. Words are then looked up for every text.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtape.llm.columns import with_results
from mixtape.llm.textcodes import cuts

HELD_WORDS = 200_000
PIECE_CHARS = 1 << 21
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECES = rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_BLANK}\p{{L}}\p{{N}}]+"
_RARE_SPACE = regex.compile(f"[{_BLANK}--[\\t-\\r ]]", regex.V1)


@dataclass(frozen=True)
class Vocabulary:
    """Tokens by id, ids of single bytes (inside a word, at its end), and merges as sorted pairs with ranks."""

    tokens: list[str]
    special: dict[str, int]
    inside: np.ndarray
    final: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    left: np.ndarray
    right: np.ndarray
    merged: np.ndarray


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(byte if byte in shown else next(spare)) for byte in range(256)]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file (JSON) with byte-level tokens and marked word ends, on the driver."""
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    model = described["model"]
    ids, suffix = model["vocab"], model["end_of_word_suffix"]
    special = {token["content"]: token["id"] for token in described["added_tokens"]}
    tokens = [""] * (1 + max([*ids.values(), *special.values()]))
    for token, number in (ids | special).items():
        tokens[number] = token
    merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
    left, right = (np.array([ids[merge[side]] for merge in merges], np.int64) for side in (0, 1))
    pairs = left * len(tokens) + right
    ranks = np.argsort(pairs, kind="stable")
    shown = _byte_characters()
    return Vocabulary(
        tokens,
        special,
        np.array([ids[c] for c in shown], np.int64),
        np.array([ids[c + suffix] for c in shown], np.int64),
        pairs[ranks],
        ranks,
        left,
        right,
        np.array([ids[a + b] for a, b in merges], np.int64),
    )


def encode_words(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all (non-empty) words in a row, and how many each word has."""
    data = np.frombuffer(b"".join(words), np.uint8)
    size = np.fromiter(map(len, words), np.int64, len(words))
    end, n = np.cumsum(size), len(data)
    token = np.append(vocabulary.inside[data], -1)
    token[end - 1] = vocabulary.final[data[end - 1]]
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    after[end - 1], before[end - size] = n, n

    places: dict[int, list[np.ndarray]] = defaultdict(list)
    active: list[int] = []

    def add(positions: np.ndarray) -> None:
        """Enter the pairs that begin at these positions into the index."""
        follow = token[after[positions]]
        pair = np.where(follow >= 0, token[positions] * len(vocabulary.tokens) + follow, -1)
        at = np.minimum(np.searchsorted(vocabulary.pairs, pair), len(vocabulary.pairs) - 1)
        known = vocabulary.pairs[at] == pair
        positions, rank = positions[known], vocabulary.ranks[at[known]]
        if not len(rank):
            return
        order = np.argsort(rank, kind="stable")
        positions, rank = positions[order], rank[order]
        cuts = np.flatnonzero(np.diff(rank, prepend=-1)).tolist()
        for a, b in zip(cuts, [*cuts[1:], len(rank)], strict=True):
            number = int(rank[a])
            if number not in places:
                heapq.heappush(active, number)
            places[number].append(positions[a:b])

    if len(vocabulary.pairs):
        add(np.arange(n))
    while active:
        rank = heapq.heappop(active)
        own = np.unique(np.concatenate(places.pop(rank)))
        own = own[(token[own] == vocabulary.left[rank]) & (token[after[own]] == vocabulary.right[rank])]
        if vocabulary.left[rank] == vocabulary.right[rank]:
            own = _apart(own, after)
        if not len(own):
            continue
        gone = after[own]
        token[own], token[gone] = vocabulary.merged[rank], -1
        after[own] = after[gone]
        before[after[own]] = own
        ahead = before[own]
        add(np.concatenate((own, ahead[ahead < n])))
    token = token[:n]
    return token[token >= 0], np.add.reduceat(token >= 0, end - size, dtype=np.int64) if n else size


def _apart(own: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of overlapping places of a pair of equal tokens, keep the leftmost, as in aaa."""
    if not (after[own[:-1]] == own[1:]).any():
        return own
    kept, taken = [], -1
    for place in own.tolist():
        if place != taken:
            kept.append(place)
            taken = int(after[place])
    return np.array(kept, np.int64)


class _Encoder:
    """Encodes batches of texts; remembers the words of the partition up to a bound.

    Words are in lower case, so the capitals ``S0``, ``S1``, ... can stand for
    special tokens.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pieces = regex.compile(_PIECES)
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self.marks = {token: f"S{i}" for i, token in enumerate(vocabulary.special)}
        self._forget()

    def _forget(self) -> None:
        ids = np.array(list(self.vocabulary.special.values()), np.int32)
        self.known = {mark: i for i, mark in enumerate(self.marks.values())}
        self.start, self.size, self.pool = np.arange(len(ids)), np.ones(len(ids), np.int64), ids

    def _normal(self, text: str) -> str:
        """Lower case, with plain white space, and special tokens marked and set apart."""
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return " ".join(self.marks[part] if i % 2 else self._plain(part) for i, part in enumerate(parts))
        return self._plain(text)

    def _plain(self, text: str) -> str:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return text if text.isascii() else _RARE_SPACE.sub(" ", text)

    def _learn(self, words: list[str]) -> None:
        """Encode new words together and add them to the pool of known ones."""
        split = list(map(self.pieces.findall, words))
        pieces = list(chain.from_iterable(split))
        distinct = {piece: i for i, piece in enumerate(dict.fromkeys(pieces))}
        ids, sizes = encode_words([piece.encode() for piece in distinct], self.vocabulary)
        at = np.fromiter(map(distinct.__getitem__, pieces), np.int64, len(pieces))
        ends = np.concatenate(([0], np.cumsum(sizes[at])))
        last = np.cumsum(np.fromiter(map(len, split), np.int64, len(split)))
        starts, stops = ends[np.concatenate(([0], last[:-1]))], ends[last]
        self.known.update(zip(words, range(len(self.start), len(self.start) + len(words)), strict=True))
        self.start = np.concatenate((self.start, starts + len(self.pool)))
        self.size = np.concatenate((self.size, stops - starts))
        self.pool = np.concatenate((self.pool, ragged(ids, np.cumsum(sizes) - sizes, sizes, at).astype(np.int32)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        if len(self.known) > HELD_WORDS:
            self._forget()
        split = pc.ascii_split_whitespace(pa.array(map(self._normal, texts), pa.large_string()))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if new := [word for word in words if word not in self.known]:
            self._learn(new)
        known = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        at = known[coded.indices.to_numpy()]
        ids = ragged(self.pool, self.start, self.size, at)
        ends = np.concatenate(([0], np.cumsum(self.size[at])))[split.offsets.to_numpy()]
        return [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]


def ragged(pool: np.ndarray, start: np.ndarray, size: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The segments numbered ``at`` of a pool, one after the other."""
    own = size[at]
    shift = start[at] - np.cumsum(own) + own
    return pool[np.repeat(shift, own) + np.arange(own.sum())]


def encode(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) to every row, without added start or end tokens.

    Null and empty texts have no tokens; the names of special tokens in a text
    become those tokens. Repeated rows stay, an empty table stays empty, and an
    input column of that name is replaced.
    """

    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _Encoder(vocabulary)
        for batch in batches:
            texts = batch.tolist()
            for first, last in cuts(texts, PIECE_CHARS):
                yield pd.Series(encoder.encode(texts[first:last]), dtype=object)

    return docs.withColumn("token_ids", encoded(F.coalesce(F.col(text_col), F.lit(""))))


def _spelled(ids: np.ndarray, tokens: list[str]) -> str:
    return " ".join([tokens[i] for i in ids.tolist()])


def decode(docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the tokens of ``ids_col`` joined by spaces; empty for null or empty arrays."""
    tokens = vocabulary.tokens

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([_spelled(ids, tokens) for ids in batch], dtype=object)

    return docs.withColumn("decoded", decoded(F.coalesce(F.col(ids_col), F.array().cast("array<int>"))))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``decoded`` as :func:`encode` and :func:`decode` do, from one Python worker a task."""

    @F.pandas_udf("ids array<int>, text string")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _Encoder(vocabulary)
        for batch in batches:
            texts = batch.tolist()
            for first, last in cuts(texts, PIECE_CHARS):
                ids = encoder.encode(texts[first:last])
                yield pd.DataFrame({"ids": ids, "text": [_spelled(own, vocabulary.tokens) for own in ids]}, dtype=object)

    return with_results(docs, coded(F.coalesce(F.col(text_col), F.lit(""))), {"token_ids": "ids", "decoded": "text"})
