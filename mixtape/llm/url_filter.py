"""URL filtering: path rules first, then a logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixtape.llm.columns import held_columns

BUCKETS = 1 << 12
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: (verdict, host, beginning of the path)
Rule = tuple[str, str, str]


def url_host(url: Column) -> Column:
    """The part between the first :// and the path, A-Z in lower case; empty for null or other texts."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The path from its slash up to the query or fragment; may be empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _grams(text: Column, mark: str, size: int) -> Column:
    """Character n-grams of a text with its borders, marked with the part of the URL they come from."""
    whole = F.concat(F.lit("^"), text, F.lit("$"))
    places = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(whole) - (size - 1)))
    return F.transform(places, lambda at: F.concat(F.lit(mark), F.substr(whole, at, F.lit(size))))


def _with_grams(urls: DataFrame, host: Column, path: Column) -> DataFrame:
    sizes = (3, 4, 5)
    return urls.withColumn("_grams", F.concat(*(_grams(host, "h", n) for n in sizes), *(_grams(path, "p", n) for n in sizes)))


def fit_url_filter(examples: DataFrame, url_col: str = "url", label_col: str = "blocked") -> PipelineModel:
    """Train on a small table of URLs labelled 1 (block) or 0 (allow). Both labels must occur."""
    grams = _with_grams(examples, url_host(F.col(url_col)), url_path(F.col(url_col)))
    hashing = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=BUCKETS, binary=True)
    regression = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        rawPredictionCol="_raw",
        probabilityCol="_chance",
        predictionCol="_blocked",
        regParam=0.01,
        maxIter=60,
    )
    return Pipeline(stages=[hashing, regression]).fit(grams.withColumn("_label", F.col(label_col).cast("double")))


def filter_urls(urls: DataFrame, model: PipelineModel, rules: Sequence[Rule], url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every row.

    A rule fits its host and all subdomains if the path starts with the rule's.
    The longest fitting rule (host and path together) decides, of equally long
    ones the first by host; ``rule`` names it. Without one, ``rule`` is null and
    the model decides, also for null and malformed URLs. The rules are a
    hand-kept list of up to some hundred entries; they become part of the
    query. Input columns with one of the four names are replaced.
    """
    ordered = sorted(rules, key=lambda rule: (-len(rule[1] + rule[2]), rule[1], rule[2]))
    packed = urls.select(F.struct("*").alias("row"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    fits = [
        ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        for _, host, path in ordered
    ]
    decided = model.transform(_with_grams(packed, F.col("host"), F.col("path")))
    learned = F.when(F.col("_blocked") == 1.0, "block").otherwise("allow")
    rule = F.coalesce(F.lit(None).cast("string"), *(F.when(fit, host + path) for fit, (_, host, path) in zip(fits, ordered, strict=True)))
    verdict = F.coalesce(*(F.when(fit, verdict) for fit, (verdict, _, _) in zip(fits, ordered, strict=True)), learned)
    results = ("host", "path", "rule", "verdict")
    return decided.withColumns({"rule": rule, "verdict": verdict}).select(*held_columns(urls, results), *results)
