"""Decide which URLs to keep: host and path rules first, gradient-boosted trees for the rest.

Everything here is DataFrame expressions and Spark's own tree learner. The trees see lexical
features of a URL only. They learn from a bounded number of labelled URLs, with statistics
of each host suffix (its last two labels) counted over all URLs.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in a host name that mark spam; they label URLs to learn from where no labels are at hand.
SPAM_WORDS = ["adult", "bet", "casino", "escort", "gambling", "lottery", "pills", "poker", "porn", "slots", "viagra", "xxx"]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SUFFIX_STATISTICS = ["suffix_urls", "suffix_url_length", "suffix_digits"]


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rules(urls: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest rule that fits each row's host and path.

    A rule (host, path, verdict) fits its host and all subdomains if the path starts with its
    path. Rows that no rule fits get nulls. Equally long rules count in the order given.
    """
    ranked = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, path, what in reversed(ranked):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, what).otherwise(verdict)
    return urls.withColumns({"rule": rule, "rule_verdict": verdict})


def _share(pattern: str, text: Column) -> Column:
    return F.length(F.regexp_replace(text, pattern, "")) / F.greatest(F.length(text), F.lit(1))


def _entropy(text: Column) -> Column:
    """Bits per character of a text's own character distribution."""
    chars = F.filter(F.split(text, ""), lambda c: c != "")
    share = lambda c: F.size(F.filter(chars, lambda x: x == c)) / F.size(chars)
    return F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))


def features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    url = F.coalesce(url, F.lit(""))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return {
        "url_length": F.length(url).cast("double"),
        "host_length": F.length(host).cast("double"),
        "depth": F.size(F.filter(F.split(path, "/"), lambda x: x != "")).cast("double"),
        "host_labels": F.size(F.split(host, r"\.")).cast("double"),
        "host_hyphens": (F.length(host) - F.length(F.translate(host, "-", ""))).cast("double"),
        "digits": _share(r"[^0-9]", url),
        "host_entropy": _entropy(host),
        "parameters": F.when(query == "", 0.0).otherwise(F.size(F.split(query, "&")).cast("double")),
    }


def _with_features(urls: DataFrame) -> DataFrame:
    return urls.withColumns(features(F.col("url"), F.col("host"), F.col("path"))).withColumn("suffix", suffix_of(F.col("host")))


def suffix_of(host: Column) -> Column:
    return F.substring_index(host, ".", -2)


def suffix_statistics(urls: DataFrame) -> DataFrame:
    """Per host suffix: log of its number of URLs, their mean length and mean share of digits."""
    return urls.groupBy(suffix_of(F.col("host")).alias("suffix")).agg(
        F.log1p(F.count(F.lit(1))).alias("suffix_urls"),
        F.avg(F.length("url")).alias("suffix_url_length"),
        F.avg(_share(r"[^0-9]", F.col("url"))).alias("suffix_digits"),
    )


def spam_labels(urls: DataFrame, words: list[str] = SPAM_WORDS) -> DataFrame:
    """Label 1 for URLs whose host has one of ``words`` as a part between dots and hyphens, else 0."""
    parts = F.split("host", r"[.\-]")
    return urls.withColumn("label", F.arrays_overlap(parts, F.array(*[F.lit(w) for w in words])).cast("double"))


def train(labelled: DataFrame, statistics: DataFrame, key_col: str = "url", max_rows: int = 20_000) -> PipelineModel | None:
    """Fit the trees on about ``max_rows`` rows of (url, host, path, label), half of each label if possible.

    Returns None if only one label occurs: there is nothing to tell apart then.
    """
    totals = {row["label"]: row["count"] for row in labelled.where("label in (0, 1)").groupBy("label").count().collect()}
    if len(totals) < 2:
        return None
    position = F.pmod(F.xxhash64(F.col(key_col)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    total = F.when(F.col("label") == 1, totals[1.0]).otherwise(totals[0.0])
    sample = _with_features(labelled.where(position * total < max_rows / 2)).join(statistics, "suffix", "left")
    names = [*features(F.lit(""), F.lit(""), F.lit("")), *SUFFIX_STATISTICS]
    stages = [VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep"), GBTClassifier(maxIter=10, maxDepth=4, seed=5)]
    return Pipeline(stages=stages).fit(sample.select(*names, "label"))


def judge(
    pages: DataFrame, rules: list[tuple[str, str, str]], labels: DataFrame | None = None, url_col: str = "url", key_col: str = "page_id"
) -> DataFrame:
    """(key, host, path, rule, verdict, spam_probability) of every page.

    ``labels`` holds known URLs (``url`` and ``label``: 1 for spam, 0 for others; other rows are left out), which the trees learn from.
    Without it they learn from the pages themselves, where words of :data:`SPAM_WORDS` in a host mark spam.

    The verdict is the fitting rule's, else ``block`` if the trees find spam more likely than
    not, else ``allow``. A null URL or one without ``://`` has neither host nor path and is
    judged by the trees like any other. If no URL can be labelled spam, the trees allow all.
    """
    url = F.col(url_col).cast("string")
    urls = pages.select(F.col(key_col).alias("key"), url.alias("url")).withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    statistics = suffix_statistics(urls)
    if labels is None:
        known = spam_labels(urls.where("url is not null"))
    else:
        known = labels.where("url is not null and label in (0, 1)").select("url", F.col("label").cast("double")).withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    model = train(known, statistics)
    ruled = match_rules(urls, rules)
    if model is None:
        scored = ruled.withColumn("spam_probability", F.lit(0.0))
    else:
        joined = _with_features(ruled).join(statistics, "suffix", "left").fillna(0.0, SUFFIX_STATISTICS)
        scored = model.transform(joined).withColumn("spam_probability", vector_to_array("probability")[1])
    verdict = F.coalesce("rule_verdict", F.when(F.col("spam_probability") > 0.5, "block").otherwise("allow"))
    return scored.select(F.col("key").alias(key_col), "host", "path", "rule", verdict.alias("verdict"), "spam_probability")
