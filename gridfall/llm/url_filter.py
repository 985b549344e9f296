"""URL filter: host and path rules first, boosted trees on the URL's shape for the rest.

The trees learn from labelled URLs. They see length, depth, digit share, entropy of the
characters, numbers of parameters and hyphens, and how often labelled URLs with the same
host suffix are unwanted. Everything is DataFrame expressions and Spark's own gradient
boosting.

Null URLs and those without ``://`` have an empty host and path; no rule fits them, and
the trees judge them like others. If the labelled URLs hold only one label, or none,
whatever no rule blocks is allowed. Repeated URLs get the same verdict.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.llm.runtime import stored, table

#: Host, path and verdict of each rule.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: Words in host names that label a URL as unwanted.
UNWANTED_WORDS = ("adult", "bets", "casino", "spam")

FEATURES = ["url_length", "host_length", "host_depth", "path_depth", "digit_share", "entropy", "host_entropy", "parameters", "hyphens", "suffix_rate"]


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_parts(urls: DataFrame) -> DataFrame:
    """Add ``host`` (lower case) and ``path`` to rows with a ``url``."""
    part = lambda number: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", number), F.lit(""))
    return urls.withColumns({"host": _lower(part(1)), "path": part(2)})


def rule_of(rules: tuple[tuple[str, str, str], ...] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; null without one."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, path, says in sorted(rules, key=lambda r: len(r[0] + r[1])):  # a longer rule overrides
        fits = ((F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host))) & F.startswith(F.col("path"), F.lit(path))
        name, verdict = F.when(fits, host + path).otherwise(name), F.when(fits, says).otherwise(verdict)
    return name, verdict


def _entropy(text: Column) -> Column:
    """Bits per character of a short text."""
    size = F.length(text)
    share = lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size
    return F.when(size > 0, F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda sum_, c: sum_ - F.when(c != "", share(c) * F.log2(share(c))).otherwise(0.0))).otherwise(0.0)


def with_features(urls: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    return urls.withColumns({
        "url_length": F.length(url).cast("double"),
        "host_length": F.length("host").cast("double"),
        "host_depth": count(F.col("host"), r"\."),
        "path_depth": count(F.col("path"), "/"),
        "digit_share": count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(url),
        "host_entropy": _entropy(F.col("host")),
        "parameters": count(url, "[?&][^?&#=]+="),
        "hyphens": count(F.col("host"), "-"),
        "suffix": F.substring_index("host", ".", -2),
    })


class UrlFilter:
    """Trees and suffix statistics learned from labelled URLs."""

    def __init__(self, model, suffixes: DataFrame | None, rate: float):
        self.model, self.suffixes, self.rate = model, suffixes, rate

    @classmethod
    def fit(cls, labelled: DataFrame, most: int = 20_000, rounds: int = 10, depth: int = 3) -> UrlFilter:
        """Learn from ``labelled`` (url, unwanted as 0 or 1).

        The trees see ``most`` rows, those with the smallest hashes; suffix statistics
        count all rows, and pull rare suffixes towards the overall rate.
        """
        rows = stored(with_features(with_parts(labelled.where(F.col("unwanted").isNotNull()).select("url", F.col("unwanted").cast("double").alias("label")))), "labelled-urls")
        counts = rows.agg(F.count("*"), F.avg("label")).first()
        if not counts[0] or counts[1] in (0.0, 1.0):
            return cls(None, None, counts[1] or 0.0)
        counted = stored(rows.groupBy("suffix").agg(F.sum("label").alias("bad"), F.count("*").alias("all")), "url-suffixes")
        rate = lambda bad, all_: ((bad + 20 * counts[1]) / (all_ + 20)).alias("suffix_rate")
        suffixes = counted.select("suffix", rate(F.col("bad"), F.col("all")))
        # A URL's own label doesn't count in the rate that the trees learn from.
        sample = rows.join(counted, "suffix").select(*rows.columns, rate(F.col("bad") - F.col("label"), F.col("all") - 1)).orderBy(F.xxhash64("url"), "url", "label").limit(most)
        trees = GBTClassifier(maxIter=rounds, maxDepth=depth, seed=7, featuresCol="features", labelCol="label")
        return cls(trees.fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample)), suffixes, counts[1])

    def judge(self, urls: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
        """Add ``host, path, rule, verdict`` (block or allow) and ``unwanted_score`` to ``urls`` (url and others).

        Columns of ``urls`` with these names are replaced; all others pass unchanged.
        """
        rule, verdict = rule_of(rules)
        others = [c for c in urls.columns if c.lower() not in ("url", "host", "path", "rule", "verdict", "unwanted_score")]
        judged = with_parts(urls.select("url", F.struct(*[F.col(f"`{c}`") for c in others]).alias("other_columns") if others else F.lit(None).alias("other_columns")))
        if self.model is None:
            judged = judged.withColumn("unwanted_score", F.lit(0.0))
        else:
            kept = judged.columns
            judged = with_features(judged).join(self.suffixes, "suffix", "left").fillna(self.rate, ["suffix_rate"])
            judged = self.model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(judged))
            judged = judged.select(*kept, vector_to_array("probability")[1].alias("unwanted_score"))
        method = F.when(F.col("unwanted_score") > 0.5, "block").otherwise("allow")
        judged = judged.withColumns({"rule": rule, "verdict": F.coalesce(verdict, method)})
        return judged.select("url", *[F.col("other_columns").getField(c).alias(c) for c in others], "host", "path", "rule", "verdict", "unwanted_score")


def labelled_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """URLs with labels: unwanted by a word in the host, wanted if the page's document is good.

    A page's address holds its document's number after the language.
    """
    host = F.lower(F.regexp_extract("url", "://([^/?#]*)", 1))
    found = pages.select("url", host.rlike("|".join(UNWANTED_WORDS)).alias("bad"), F.expr("try_cast(regexp_extract(url, '/[a-z]{2}/([0-9]+)', 1) as bigint)").alias("doc_id"))
    good = labels.where("quality = 1 and toxic = 0").select("doc_id").distinct().withColumn("good", F.lit(True))
    label = F.when(F.col("bad"), 1).when(F.col("good"), 0)
    return found.join(good, "doc_id", "left").select("url", label.alias("unwanted")).where("unwanted is not null")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict on the URL of every page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    judge = UrlFilter.fit(labelled_pages(pages, table(spark, data_dir, "labels")))
    return judge.judge(pages).select("page_id", "host", "path", "rule", "verdict", "unwanted_score")
