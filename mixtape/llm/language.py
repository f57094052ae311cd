"""Language identification by multinomial naive Bayes over hashed character n-grams.

A text is read as lower-case letters with one boundary mark between words; its
1- to 3-grams are hashed into a fixed number of buckets. Every task holds the
whole matrix of log-probabilities, whose size follows the number of languages
and buckets and not the data, and sums it over the n-grams of each whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtape.llm.columns import with_results
from mixtape.llm.textcodes import Block, CharTables, blocks, char_tables, segment_sums

UNDETERMINED = "und"
BUCKET_BITS = 16
_ORDERS = (1, 2, 3)
_RESULT = "lang string, score double"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of each n-gram bucket, and of the language itself, per language in name order."""

    tables: CharTables
    languages: list[str]
    grams: np.ndarray
    priors: np.ndarray


def _grams(block: Block, tables: CharTables) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each order: the buckets of a block's n-grams, and each text's first and last place among them."""
    codes = np.where(tables.letter[block.codes], tables.lower[block.codes], 0).astype(np.uint32)
    kept = np.ones(len(codes), bool)
    kept[1:] = (codes[1:] != 0) | (codes[:-1] != 0)
    place = np.concatenate(([0], np.cumsum(kept)))
    codes = codes[kept]
    starts, stops = place[block.starts], place[block.stops]
    hashed = np.zeros(len(codes), np.uint32)
    for order in _ORDERS:
        hashed = hashed[: len(codes) - order + 1] * np.uint32(0x01000193) + codes[order - 1 :]
        buckets = (hashed * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
        yield buckets, np.minimum(starts, len(buckets)), np.clip(stops - order + 1, 0, len(buckets))


def fit_languages(texts: list[str], languages: list[str], counts: dict[str, int]) -> LanguageModel:
    """Count n-grams of a bounded sample per language; ``counts`` (documents per language) gives the priors."""
    tables = char_tables()
    names = sorted(set(languages))
    totals = np.full((len(names), 1 << BUCKET_BITS), 0.1)
    for i, name in enumerate(names):
        own = [text for text, language in zip(texts, languages, strict=True) if language == name]
        for block in blocks(own):
            for buckets, _, _ in _grams(block, tables):
                totals[i] += np.bincount(buckets, minlength=1 << BUCKET_BITS)
    priors = np.array([max(1, counts.get(name, 1)) for name in names], float)
    grams = np.log(totals / totals.sum(axis=1, keepdims=True))
    return LanguageModel(tables, names, grams.astype(np.float32), np.log(priors / priors.sum()) if names else priors)


def predict_languages(texts: list[str], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its posterior probability."""
    found, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    if not model.languages:
        return found, score
    for block in blocks(texts):
        letters = segment_sums(model.tables.letter[block.codes].astype(np.int64), block.starts, block.stops)
        logs = np.tile(model.priors, (len(block.starts), 1))
        for buckets, starts, stops in _grams(block, model.tables):
            for i, row in enumerate(model.grams):
                logs[:, i] += segment_sums(row[buckets], starts, stops)
        best = logs.argmax(axis=1)
        share = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        for i in np.flatnonzero(letters).tolist():
            found[block.first + i] = model.languages[best[i]]
            score[block.first + i] = share[i]
    return found, score


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to every row.

    Texts that are null or hold no letter give ``und`` and 0; so does every
    text if the model knows no language. On a tie the first language by name
    wins. Repeated rows stay, an empty table stays empty, and an input column
    with one of the two names is replaced.
    """

    @F.pandas_udf(_RESULT)
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, score = predict_languages(batch.tolist(), model)
            yield pd.DataFrame({"lang": found, "score": score})

    found = identify(F.coalesce(F.col(text_col), F.lit("")))
    return with_results(docs, found, {"lang_pred": "lang", "lang_score": "score"})
