"""The best documents for every query by weighted term overlap, exactly, with hashed max-sketches.

A document's impact for a term grows with the term's frequency and falls with
the document's length. All impacts of a document fold into a sketch: every term
hashes to a coordinate, which keeps the greatest impact there. Looking up a
query's terms in the sketch and weighing what it finds gives an upper bound of
the score. One matrix product gives the bounds of a block of documents for all
queries. Each query then scores documents exactly in descending order of their
bounds, until no bound reaches its tenth best score so far.

The collection is read twice, for its term statistics and for the search. A task
keeps only the best documents of its own part for every query.
"""

from __future__ import annotations

from bisect import insort
from collections import Counter
from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixtape.functions.ranking import top_k_per_group
from mixtape.llm.textcodes import cuts

COORDINATES = 2048
QUERIES_PER_PASS = 1000
QUERY_CHARS_PER_PASS = 1 << 24
BLOCK_CHARS = 1 << 20
#: Letters beyond ASCII, digits and lower-cased letters stay; every other character parts two terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8, only A-Z lower-cased; none for null."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def impact(times, length):
    """What a term adds to the score for each unit of its weight; grows with ``times``, and falls with the document's length mark."""
    return 1_000_000_000 * times // (1000 * times + 8 * length)


class _Search:
    """A block of queries with the weights of their terms, and the collection's size."""

    def __init__(self, queries: list[Counter[bytes]], frequency: dict[bytes, int], documents: int, total: int):
        self.documents, self.total = documents, total
        weight = {term: floor(1000 * log((2 * documents + 2) / (2 * df + 1))) for term, df in frequency.items()}
        self.queries = [{term: n * weight[term] for term, n in query.items() if term in weight} for query in queries]
        self.lookups = np.zeros((COORDINATES, len(queries)))
        for i, query in enumerate(self.queries):
            for term, value in query.items():
                self.lookups[crc32(term) % COORDINATES, i] += value

    def length_mark(self, length: int) -> int:
        """25 for an empty document, 100 for one of mean length."""
        return 25 + 75 * length * self.documents // self.total

    def bounds(self, held: list[Counter[bytes]], marks: list[int]) -> np.ndarray:
        """Upper bounds of the score for every document and query; whole numbers, so sums are exact."""
        size = np.fromiter(map(len, held), np.int64, len(held))
        owner, count = np.repeat(np.arange(len(held)), size), int(size.sum())
        place = np.fromiter((crc32(term) for own in held for term in own), np.int64, count) % COORDINATES
        times = np.fromiter((n for own in held for n in own.values()), np.int64, count)
        sketches = np.zeros((len(held), COORDINATES))
        np.maximum.at(sketches, (owner, place), impact(times, np.array(marks, np.int64)[owner]).astype(float))
        return sketches @ self.lookups

    def score(self, query: int, own: Counter[bytes], mark: int) -> int:
        return sum(value * impact(own[term], mark) for term, value in self.queries[query].items() if term in own)


def _passes(queries: DataFrame) -> Iterator[list]:
    """Distinct queries, a bounded number at a time."""
    distinct = queries.where(F.col("text").isNotNull()).distinct()
    rows, chars = distinct.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    parts = max(-(-rows // QUERIES_PER_PASS), -(-chars // QUERY_CHARS_PER_PASS))
    for part in range(parts):
        yield distinct.where(F.pmod(F.xxhash64("query_id", "text"), F.lit(parts)) == part).collect()


def _frequencies(docs: DataFrame, wanted: frozenset[bytes]) -> dict[bytes, int]:
    """How many documents hold each wanted term; under the empty term, how many hold any, and under a blank, all terms."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                own = terms(text)
                if own:
                    found.update(wanted.intersection(own))
                    found[b""] += 1
                    found[b" "] += len(own)
        yield pd.DataFrame({"term": list(found), "n": list(found.values())})

    counted = docs.select("text").mapInPandas(count, "term binary, n long")
    return {bytes(row.term): row.n for row in counted.groupBy("term").agg(F.sum("n").alias("n")).collect()}


def _best(docs: DataFrame, search: _Search, k: int) -> DataFrame:
    """Each task's ``k`` best documents for every query, which goes by its number."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in search.queries]
        least = np.ones(len(best))
        kind = pa.null()
        for batch in batches:
            kind = batch.schema.field("id").type
            texts, numbers = batch["text"].fill_null("").to_pylist(), batch["id"].to_pylist()
            for first, last in cuts(texts, BLOCK_CHARS):
                held = [Counter(terms(text)) for text in texts[first:last]]
                marks = [search.length_mark(own.total()) for own in held]
                bounds = search.bounds(held, marks)
                for query in np.flatnonzero((bounds >= least).any(axis=0)).tolist():
                    own = bounds[:, query]
                    near = np.flatnonzero(own >= least[query])
                    for i in near[np.argsort(-own[near], kind="stable")].tolist():
                        if own[i] < least[query]:
                            break
                        score = search.score(query, held[i], marks[i])
                        if score >= least[query]:
                            number = numbers[first + i]
                            insort(best[query], (-score, number is not None, number))
                            if len(best[query]) >= k:
                                del best[query][k:]
                                least[query] = -best[query][-1][0]
        rows = [(query, number, -score) for query, own in enumerate(best) for score, _, number in own]
        if rows:
            query, number, score = zip(*rows, strict=True)
            columns = [pa.array(query, pa.int64()), pa.array(number, kind), pa.array(score, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    long = T.LongType()
    fields = {"query": long, "doc_id": docs.schema["id"].dataType, "score": long}
    return docs.mapInArrow(find, T.StructType([T.StructField(name, kind) for name, kind in fields.items()]))


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "query_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each query: ``query_id, rank, doc_id, score``.

    Terms are runs of ASCII letters, digits and characters beyond ASCII. Equal
    scores go by ascending document id, null first. Every row of ``docs`` is a
    document of its own, also if it repeats another; equal queries count once,
    and null or empty texts find nothing and are not found. Queries are
    searched for 1,000 at a time, each time over all documents.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id_col).alias("query_id"), F.col(query_text_col).alias("text"))
    spark = docs.sparkSession
    kinds = {"query_id": asked.schema["query_id"].dataType, "doc_id": texts.schema["id"].dataType, "score": T.LongType()}
    found = spark.createDataFrame([], T.StructType([T.StructField(name, kind) for name, kind in kinds.items()]))
    for rows in _passes(asked):
        held = [Counter(terms(row.text)) for row in rows]
        frequency = _frequencies(texts, frozenset().union(*held))
        documents, total = frequency.pop(b"", 0), frequency.pop(b" ", 0)
        if documents:
            search = _Search(held, frequency, documents, total)
            names = T.StructType([T.StructField("query", T.LongType()), asked.schema["query_id"]])
            named = spark.createDataFrame([(i, row.query_id) for i, row in enumerate(rows)], names)
            found = found.unionByName(_best(texts, search, k).join(F.broadcast(named), "query").drop("query"))
    ranked = top_k_per_group(found, ["query_id"], [F.col("score").desc(), F.col("doc_id")], k)
    return ranked.select("query_id", "rank", "doc_id", "score")
