"""From raw documents to training tokens, in five stages.

Each stage is a function of (spark, docs, data_dir). Its result is written as
Parquet and read again as the next stage's documents, so a lost executor or a
stopped run never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixtape.llm.bpe import encode, read_vocabulary
from mixtape.llm.columns import held_columns
from mixtape.llm.mixing import length_merit, mix_sources, word_count
from mixtape.llm.queries import PASSING_SCORE, read, toxicity_model
from mixtape.llm.secret_scan import redact_secrets
from mixtape.llm.simhash import drop_near_copies
from mixtape.llm.toxicity import tag_toxicity
from mixtape.session import scratch_location


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score as toxic go."""
    packed = docs.select(F.struct("*").alias("row"), "text")
    tagged = tag_toxicity(packed, toxicity_model(docs, read(spark, data_dir, "labels")))
    return tagged.where(F.col("toxicity") < PASSING_SCORE).select(*held_columns(docs, ()))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id stays."""
    return drop_near_copies(docs).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Secrets in the texts are replaced by a mark; all documents stay, and those without a secret as they are."""
    clean = redact_secrets(docs.select(F.struct("*").alias("row"), "text"))
    changed = F.col("text") != F.col("row.text")
    new = {"text": F.col("text"), "n_chars": F.when(changed, F.length("text").cast("long")).otherwise(F.col("row.n_chars"))}
    return clean.select(*(new.get(name, F.col("row").getField(name)).alias(name) for name in docs.columns))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents are repeated or left out so that the sources meet their target weights."""
    packed = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count().alias("words"))
    mixed = mix_sources(packed, F.col("words"), merit=length_merit(F.col("words"))).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(*held_columns(docs, ()))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every remaining text as token ids."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokens = encode(docs.select("doc_id", "source", "text"), vocabulary)
    return tokens.select("doc_id", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_copies),
    ("secrets", hide_secrets),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; intermediate results go to the shared checkpoint folder."""
    docs = read(spark, data_dir, "documents")
    folder = scratch_location(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
