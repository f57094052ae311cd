"""Jobs over a folder of landed tables: each applies one operation to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixtape.llm.bpe import encode_and_decode, read_vocabulary
from mixtape.llm.byte_bpe import encode_and_decode_bytes, read_ranks
from mixtape.llm.language import fit_languages, identify_languages
from mixtape.llm.merkle import folded, merkle_manifest, row_digest
from mixtape.llm.mixing import length_merit, mix_sources, word_count
from mixtape.llm.near_vectors import near_vector_groups
from mixtape.llm.pivot_search import top_products
from mixtape.llm.quality import fit_quality, score_quality
from mixtape.llm.ranked_search import rank_documents
from mixtape.llm.samples import held_in, labelled_texts
from mixtape.llm.secret_scan import BASE_KINDS, find_secrets
from mixtape.llm.simhash import simhash_groups
from mixtape.llm.toxicity import ToxicityModel, fit_toxicity, tag_toxicity
from mixtape.llm.url_examples import labelled_urls
from mixtape.llm.url_filter import filter_urls, fit_url_filter

PASSING_SCORE = 0.3
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from three quarters of the labelled documents; the rest stays for testing."""
    return fit_toxicity(*labelled_texts(docs, labels.where(held_in("doc_id", 4, 2)), "toxic"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic is each document, and where?"""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    tagged = tag_toxicity(docs, toxicity_model(docs, read(spark, data_dir, "labels")))
    return _scored(tagged, ~held_in("doc_id", 4, 2), "toxicity", "toxic_spans")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good is the text of each document? Learned from four fifths of the labelled documents."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").where(held_in("doc_id", 5, 0))
    scored = score_quality(docs, fit_quality(*labelled_texts(docs, labels, "quality")))
    return _scored(scored, ~held_in("doc_id", 5, 0), "quality_score")


def _scored(scored: DataFrame, held_out: Column, score: str, *more: str) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col(score).alias("score"),
        (F.col(score) >= PASSING_SCORE).cast("int").alias("predicted"),
        *more,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which language is each document in? Learned from three quarters of the documents that state one."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    known = docs.where(held_in("doc_id", 4, 2) & F.col("lang").isNotNull())
    texts, langs = labelled_texts(docs, known, "lang")
    learned = known.where(F.col("lang").isin(sorted(set(langs)))).groupBy("lang").count()
    model = fit_languages(texts, langs, {row.lang: row["count"] for row in learned.collect()})
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (~held_in("doc_id", 4, 2)).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which embeddings nearly equal others, and which one of each group stays?"""
    return near_vector_groups(read(spark, data_dir, "embeddings"))


def near_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have nearly the same fingerprint, directly or over others?"""
    groups = simhash_groups(read(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often does a mix of all sources at weights 1, 2, 3, ... take each document?"""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", word_count().alias("words"))
    mixed = mix_sources(docs, F.col("words"), merit=length_merit(F.col("words")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def best_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth one."""
    return top_products(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets does each document hold, and where?"""
    found = find_secrets(read(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")
    base = F.filter("secrets", lambda s: s.kind.isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be crawled, by rule or by the look of their address?"""
    model = fit_url_filter(spark.createDataFrame(labelled_urls(), "url string, blocked int"))
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, model, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and checksums of every document's tokens and of their decoded text.

    ``tokenizer_dir`` holds word_bpe_49k.json and defaults to the environment
    variable TOKENIZER_DIR.
    """
    vocabulary = read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    coded = encode_and_decode(read(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which ten documents answer each benchmark item best? Such documents may give its answer away in training."""
    found = rank_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), query_id_col="item_id")
    return found.select(F.col("query_id").alias("item_id"), F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection's manifest, and whether each document would still pass if some texts were altered.

    A third of the documents, picked by a checksum of their id, are tried with
    capital letters made small: their proofs must fail if anything changed.
    """
    docs = read(spark, data_dir, "documents")
    fields = ("doc_id", "source", "lang", "n_chars")
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tried = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, row_digest(*fields, small))
    digests = docs.select("doc_id", "lang", row_digest(*fields, "text").alias("digest"), tried.alias("tried"))
    manifest = merkle_manifest(digests, F.col("digest"), "lang", "doc_id")
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return manifest.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.coalesce("tried", "leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def byte_encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and checksums of every document's byte-level tokens and of their decoded bytes.

    ``tokenizer_dir`` holds byte_bpe_50k.tiktoken and defaults to the
    environment variable TOKENIZER_DIR.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = encode_and_decode_bytes(read(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
