"""Toxic spans and document scores from a linear-chain conditional random field.

Only documents carry labels, so tokens are labelled first. A word form or a
word beginning offends if toxic documents use it more often than chance
allows, tested over all forms and beginnings at a fixed false discovery rate,
with near copies counted once; beginnings catch inflected words. A two-state
chain is trained on tokens labelled so, with these forms as its features. For each whole text,
forward-backward gives every token's marginal probability of being offensive;
a document's score is its highest marginal, and runs of tokens at 0.5 or more
are its offending spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import exp, lgamma, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtape.llm.columns import with_results
from mixtape.llm.textcodes import Block, CharTables, SpanHasher, blocks, char_tables, cuts, runs

CHAIN_CHARS = 1 << 22
_WINDOW = 64
_BEGINNINGS = (4, 5, 6)
_WHOLE = np.uint64(0x5851F42D4C957F2D)
_RESULT = "score double, spans array<struct<start: int, stop: int>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the telling forms (by hash, ascending), and the chain's factors relative to clean-clean."""

    tables: CharTables
    forms: np.ndarray
    weights: np.ndarray
    bias: float
    enter: float
    leave: float
    stay: float


def _tokens(block: Block, tables: CharTables) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The forms of the lower-cased words of a block, and where the words start and stop.

    A row of forms holds the hash of the word and of its first 4, 5 and 6
    letters; 0 stands for a beginning longer than the word.
    """
    starts, stops = runs(tables.letter[block.codes])
    hasher = SpanHasher(tables.lower[block.codes])
    forms = np.empty((1 + len(_BEGINNINGS), len(starts)), np.uint64)
    forms[0] = hasher.hashes(starts, stops) ^ _WHOLE
    for row, size in enumerate(_BEGINNINGS, 1):
        cut = np.minimum(starts + size, stops)
        forms[row] = np.where(cut == starts + size, hasher.hashes(starts, cut), 0)
    return forms, starts, stops


def _forms(texts: list[str], tables: CharTables) -> Iterator[tuple[int, np.ndarray, np.ndarray, Block]]:
    """For each block of texts: the number of tokens before it, its tokens' forms and starts, and the block."""
    begin = 0
    for block in blocks(texts):
        forms, starts, _ = _tokens(block, tables)
        yield begin, forms, starts, block
        begin += len(starts)


def _places(forms: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where each form stands in ``known`` (ascending); its length for unknown ones."""
    if not len(known):
        return np.zeros(forms.shape, np.int64)
    at = np.searchsorted(known, forms)
    return np.where(known[np.minimum(at, len(known) - 1)] == forms, at, len(known))


def _chain_odds(factor: np.ndarray, starts: np.ndarray, sizes: np.ndarray, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward odds (offensive to clean) of every token.

    All sequences advance together, longest first, so that one array operation
    serves a position of every sequence that is long enough.
    """
    order = np.argsort(-sizes, kind="stable")
    first, length = starts[order], sizes[order]
    alive = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
    ahead, behind = np.empty_like(factor), np.empty_like(factor)
    odds = np.zeros(len(first))
    for t, k in enumerate(alive.tolist()):
        at, odds = first[:k] + t, odds[:k]
        odds = factor[at] * (model.enter + odds * model.stay) / (1 + odds * model.leave)
        ahead[at] = odds
    odds = np.ones(len(first))
    for t in range(len(alive) - 1, -1, -1):
        k = int(alive[t])
        at = first[:k] + t
        behind[at] = odds[:k]
        ahead_of = factor[at] * odds[:k]
        odds[:k] = (model.leave + model.stay * ahead_of) / (1 + model.enter * ahead_of)
    return ahead, behind


def _distinct_texts(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Mark sequences that share no minimum hash of five-word runs with an earlier one."""
    seen: list[set[int]] = [set() for _ in range(12)]
    mixers = np.random.default_rng(5).integers(1 << 62, size=12).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    keep = np.ones(len(starts), bool)
    for i, (start, size) in enumerate(zip(starts.tolist(), sizes.tolist(), strict=True)):
        own = hashes[start : start + size]
        grams = np.zeros(max(1, size - 4), np.uint64)
        for k in range(min(5, size)):
            grams = grams * np.uint64(0x100000001B3) + own[k : k + len(grams)]
        least = (grams[None, :] * mixers[:, None]).min(axis=1).tolist()
        keep[i] = not any(x in s for x, s in zip(least, seen, strict=True))
        for x, s in zip(least, seen, strict=True):
            s.add(x)
    return keep


def _offending(forms: np.ndarray, toxic: np.ndarray, clean: np.ndarray, share: float, rate: float = 0.01) -> np.ndarray:
    """Forms that toxic documents hold significantly often (binomial tail, Benjamini-Hochberg)."""
    def tail(k: int, n: int) -> float:
        return sum(
            exp(lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(share) + (n - i) * log(1 - share))
            for i in range(k, n + 1)
        )

    known: dict[tuple[int, int], float] = {}
    pairs = list(zip(toxic.tolist(), (toxic + clean).tolist(), strict=True))
    for k, n in set(pairs):
        known[k, n] = tail(k, n) if k > n * share else 1.0
    chance = np.array([known[p] for p in pairs])
    order = np.argsort(chance, kind="stable")
    passed = np.flatnonzero(chance[order] <= rate * np.arange(1, len(order) + 1) / max(1, len(order)))
    found = order[: passed[-1] + 1] if len(passed) else order[:0]
    return np.sort(forms[found[toxic[found] >= 9 * clean[found]]])


def fit_toxicity(texts: list[str], labels: list[int], rounds: int = 150, windows: int = 20000) -> ToxicityModel:
    """Label the tokens of a bounded sample and train the chain on them.

    ``windows`` bounds the training sequences of 64 tokens; up to three quarters
    of them hold a telling form. Without a toxic or a clean text every score is
    near 0.
    """
    tables = char_tables()
    untrained = ToxicityModel(tables, np.zeros(0, np.uint64), np.zeros(0), -8.0, 1.0, 1.0, 1.0)
    kept = [text for text in texts if text]
    if not kept:
        return untrained
    marks = np.array([bool(x) for x, text in zip(labels, texts, strict=True) if text])
    # The forms of all tokens take much more room than the texts, so each step below works them out again, block by block.
    words, sizes = [], []
    for _, forms, starts, block in _forms(kept, tables):
        words.append(forms[0].copy())
        sizes.append(np.diff(np.searchsorted(starts, np.append(block.starts, len(block.codes)))))
    size = np.concatenate(sizes)
    first = np.cumsum(size) - size
    own = (size > 0) & _distinct_texts(np.concatenate(words), first, size)
    del words
    share = float(marks[own].mean()) if own.any() else 0.0
    if not 0 < share < 1:
        return untrained

    def held(wanted: np.ndarray) -> Iterator[np.ndarray]:
        """The distinct forms of each wanted text."""
        for begin, forms, _, block in _forms(kept, tables):
            for i in np.flatnonzero(wanted[block.first : block.last]) + block.first:
                yield np.unique(forms[:, first[i] - begin : first[i] - begin + size[i]])

    candidates, toxic = np.unique(np.concatenate(list(held(own & marks))), return_counts=True)
    candidates, toxic = candidates[(toxic > 1) & (candidates > 0)], toxic[(toxic > 1) & (candidates > 0)]
    clean = np.zeros(len(candidates) + 1, np.int64)
    for forms in held(own & ~marks):
        clean[_places(forms, candidates)] += 1
    offending = _offending(candidates, toxic, clean[:-1], share)
    if not len(offending):
        return untrained
    places = np.empty((1 + len(_BEGINNINGS), size.sum()), np.int32)
    for begin, forms, _, _ in _forms(kept, tables):
        places[:, begin : begin + forms.shape[1]] = _places(forms, offending)
    telling = (places < len(offending)).any(axis=0)
    truth = telling & np.repeat(marks, size)

    own = np.flatnonzero(own)
    begun = np.concatenate([np.arange(first[i], first[i] + size[i], _WINDOW) for i in own])
    ends = np.concatenate([np.full(-(-size[i] // _WINDOW), first[i] + size[i]) for i in own])
    length = np.minimum(begun + _WINDOW, ends) - begun
    before = np.concatenate(([0], np.cumsum(telling)))
    order = np.random.default_rng(3).permutation(len(begun))
    order = order[np.argsort(before[begun + length][order] == before[begun][order], kind="stable")]
    order = np.concatenate((order[: windows - windows // 4], order[windows - windows // 4 :][::-1][: windows // 4]))
    begun, length = begun[order], length[order]
    begins = np.cumsum(length) - length
    at = np.repeat(begun - begins, length) + np.arange(length.sum())
    places, truth = places[:, at], truth[at].astype(float)
    return _train(untrained, offending, places, truth, begins, length, rounds)


def _train(
    model: ToxicityModel, forms: np.ndarray, places: np.ndarray, truth: np.ndarray, starts: np.ndarray, sizes: np.ndarray, rounds: int
) -> ToxicityModel:
    """Maximise the chain's conditional likelihood by adaptive gradient steps, with a small penalty on the weights."""
    n = len(forms)
    known = places < n
    token, form = np.nonzero(known)[1], places[known]
    del places, known
    inner = np.ones(len(truth), bool)
    inner[starts] = False
    here = np.flatnonzero(inner)
    was, now = truth[here - 1], truth[here]
    moves = np.array([((1 - was) * now).sum(), (was * (1 - now)).sum(), (was * now).sum()])
    value, step = np.zeros(n + 5), np.full(n + 5, 1e-8)
    value[n + 1] = -4.0
    for _ in range(rounds):
        model = replace(model, forms=forms, weights=value[:n].copy(), bias=float(value[n + 1]))
        model = replace(model, **dict(zip(("enter", "leave", "stay"), np.exp(value[n + 2 :]).tolist(), strict=True)))
        factor = np.exp(np.bincount(token, value[form], len(truth)) + model.bias)
        ahead, behind = _chain_odds(factor, starts, sizes, model)
        error = truth - ahead * behind / (1 + ahead * behind)
        before, after = ahead[here - 1], factor[here] * behind[here]
        joint = np.array([model.enter * after, model.leave * before, model.stay * before * after])
        joint /= 1 + joint.sum(axis=0)
        slope = np.concatenate((np.bincount(form, error[token], n + 1), [error.sum()], moves - joint.sum(axis=1)))
        slope[:n] -= 0.01 * value[:n]
        slope[n] = 0.0
        step += slope**2
        value = np.clip(value + 0.5 * slope / np.sqrt(step), -12, 12)
    return model


def score_texts(texts: list[str], model: ToxicityModel) -> tuple[np.ndarray, list[list[dict[str, int]]]]:
    """The score and the offending spans (code points, stop exclusive) of each text."""
    score = np.zeros(len(texts))
    spans: list[list[dict[str, int]]] = [[] for _ in texts]
    factors, begins, ends, owner = [], [], [], []
    for block in blocks(texts):
        forms, starts, stops = _tokens(block, model.tables)
        weight = np.append(model.weights, 0.0)[_places(forms, model.forms)].sum(axis=0) + model.bias
        doc = np.searchsorted(block.starts, starts, "right") - 1
        factors.append(np.exp(weight))
        begins.append((starts - block.starts[doc]).astype(np.int32))
        ends.append((stops - block.starts[doc]).astype(np.int32))
        owner.append((doc + block.first).astype(np.int32))
    if not factors:
        return score, spans
    factor, doc = np.concatenate(factors), np.concatenate(owner)
    first = np.searchsorted(doc, np.arange(len(texts)))
    sizes = np.diff(np.append(first, len(doc)))
    some = np.flatnonzero(sizes)
    if not len(some):
        return score, spans
    ahead, behind = _chain_odds(factor, first[some], sizes[some], model)
    odds = ahead * behind
    marginal = odds / (1 + odds)
    score[some] = np.maximum.reduceat(marginal, first[some])
    begin, end = np.concatenate(begins), np.concatenate(ends)
    last = -2
    for i in np.flatnonzero(marginal >= 0.5).tolist():
        own = spans[doc[i]]
        if own and last == i - 1:
            own[-1]["stop"] = int(end[i])
        else:
            own.append({"start": int(begin[i]), "stop": int(end[i])})
        last = i
    return score, spans


def tag_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_spans`` to every row.

    Null, empty and letterless texts score 0 and have no span. Equal texts get
    equal results, repeated rows stay, an empty table stays empty, and an
    input column with one of the two names is replaced.
    """

    @F.pandas_udf(_RESULT)
    def tag(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.tolist()
            for first, last in cuts(texts, CHAIN_CHARS):
                score, spans = score_texts(texts[first:last], model)
                yield pd.DataFrame({"score": score, "spans": spans})

    found = tag(F.coalesce(F.col(text_col), F.lit("")))
    return with_results(docs, found, {"toxicity": "score", "toxic_spans": "spans"})
