"""A quality classifier with supervised subword embeddings.

Every word, and every character 3- and 4-gram within a word and its borders,
has a learned vector in a hashed table; a word equal to the one before it adds
a shared repeat mark. A document is the average of its vectors, and a softmax
layer turns the average into class probabilities. Vectors and layer are
trained together by stochastic gradient descent in numpy.

The layer is linear in the average, so after training each table entry is
folded into the one number it adds to the difference of the class scores. Whole
texts are then scored with one lookup for each word and n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtape.llm.textcodes import Block, SpanHasher, blocks, runs, segment_sums

BUCKET_BITS = 17
_SPACES = np.array([9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x2028, 0x2029, 0x3000], np.uint32)


@dataclass(frozen=True)
class QualityModel:
    """What each table entry adds to the class difference once averaged, and the layer's own difference."""

    entries: np.ndarray
    bias: float


def _features(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Table entries of a block's words, repeat marks and n-grams, with each text's first and last place."""
    blank = (block.codes <= 32) | np.isin(block.codes, _SPACES)
    begins, ends = runs(~blank)
    words = SpanHasher(block.codes).hashes(begins, ends)
    first, last = np.searchsorted(begins, block.starts), np.searchsorted(begins, block.stops)
    yield (words >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), first, last

    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    again[first[first < len(words)]] = False
    place = np.concatenate(([0], np.cumsum(again)))
    yield np.zeros(place[-1], np.int64), place[first], place[last]

    codes = np.where(blank, 0, block.codes).astype(np.uint32)
    hashed = codes * np.uint32(0x01000193) + np.append(codes[1:], np.uint32(0))
    inner = ~blank
    for order in (3, 4):
        size = max(0, len(codes) - order + 1)
        hashed = hashed[:size] * np.uint32(0x01000193) + codes[len(codes) - size :]
        inside = inner[1 : 1 + size] if order == 3 else inner[1 : 1 + size] & inner[2 : 2 + size]
        entries = ((hashed[inside] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)
        place = np.concatenate(([0], np.cumsum(inside)))
        yield entries, place[np.minimum(block.starts, size)], place[np.clip(block.stops - order + 1, 0, size)]


def fit_quality(
    texts: list[str], labels: list[int], dimensions: int = 8, epochs: int = 8, rate: float = 4.0, seed: int = 7
) -> QualityModel:
    """Train on a bounded sample. With fewer than two classes every text gets the score of the one there is."""
    bags, truth = [], []
    for i, text in enumerate(texts):
        block = next(iter(blocks([text])))
        own = np.concatenate([entries for entries, _, _ in _features(block)])
        if len(own):
            entries, times = np.unique(own, return_counts=True)
            bags.append((entries, (times / len(own)).astype(np.float32)))
            truth.append(int(bool(labels[i])))
    share = (sum(truth) + 1) / (len(truth) + 2)
    if len(set(truth)) < 2:
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), float(np.log(share / (1 - share))))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (1 << BUCKET_BITS, dimensions)).astype(np.float32) / dimensions
    layer, bias = np.zeros((2, dimensions)), np.zeros(2)
    steps = epochs * len(bags)
    for step in range(steps):
        if step % len(bags) == 0:
            order = random.permutation(len(bags))
        at = order[step % len(bags)]
        entries, share_of = bags[at]
        mean = share_of @ vectors[entries]
        chance = np.exp(layer @ mean + bias - (layer @ mean + bias).max())
        error = -chance / chance.sum()
        error[truth[at]] += 1
        pace = rate * (1 - step / steps)
        back = (error @ layer).astype(np.float32)
        layer += pace * 0.1 * np.outer(error, mean)
        bias += pace * 0.01 * error
        vectors[entries] += pace * share_of[:, None] * back
    return QualityModel((vectors @ (layer[1] - layer[0])).astype(np.float32), float(bias[1] - bias[0]))


def quality_scores(texts: list[str], model: QualityModel) -> np.ndarray:
    """The probability of the good class for each text."""
    score = np.zeros(len(texts))
    for block in blocks(texts):
        total, count = np.zeros(len(block.starts)), np.zeros(len(block.starts))
        for entries, first, last in _features(block):
            total += segment_sums(model.entries[entries], first, last)
            count += np.maximum(0, last - first)
        score[block.first : block.last] = total / np.maximum(1, count)
    return 1 / (1 + np.exp(-np.clip(score + model.bias, -500, 500)))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher for better texts) to every row.

    Null, empty and blank texts have no feature and get the classifier's bias
    alone. Equal texts get equal scores, repeated rows stay, an empty table
    stays empty, and an input column of that name is replaced.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(quality_scores(batch.tolist(), model))

    return docs.withColumn("quality_score", score(F.coalesce(F.col(text_col), F.lit(""))))
