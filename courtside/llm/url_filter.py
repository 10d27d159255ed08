"""Allow or block URLs: by rules on host and path, else by a trained classifier.

The classifier is a logistic regression on hashed character n-grams of host
and path. It learns from a small table of labelled URLs, or from those that the
rules decide where there is none, and judges the URLs that no rule fits.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.session import WorkTables, table

NGRAMS = (3, 4, 5)
FEATURES = 1 << 15
TRAINING_ROWS = 20_000

# Host suffix and path prefix, and the verdict for URLs below them.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower case; else empty."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does.

    A rule fits its host and every subdomain, where the path starts with the
    rule's own path.
    """
    cases = None
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        cases = F.when(fits, found) if cases is None else cases.when(fits, found)
    return cases


def _vectors(urls: DataFrame) -> DataFrame:
    """Hashed character n-grams of host and path, with a mark at either end."""
    cut = urls.withColumn("characters", F.split(F.concat(F.lit("^"), "host", "path", F.lit("$")), ""))
    for n in NGRAMS:
        cut = NGram(n=n, inputCol="characters", outputCol=f"grams{n}").transform(cut)
    grams = cut.withColumn("grams", F.concat(*(f"grams{n}" for n in NGRAMS)))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(grams)


def learn_blocking(labelled: DataFrame, training_rows: int = TRAINING_ROWS):
    """Fit the classifier to rows of host, path and verdict.

    Returns a function that adds block_chance to rows with host and path. Of
    more than ``training_rows`` rows those with the lowest hashes are used.
    Both verdicts weigh the same in all, however often each occurs. With one
    verdict only, that verdict is certain; with none, all is allowed.
    """
    work = WorkTables(labelled.sparkSession, "url-filter")
    rows = labelled.select("host", "path", (F.col("verdict") == "block").cast("double").alias("label")).dropna().distinct()
    rows = work.save(rows.orderBy(F.xxhash64("host", "path"), "host", "path", "label").limit(training_rows))
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        work.drop(rows)
        certain = next(iter(counts), 0.0)
        return lambda urls: urls.withColumn("block_chance", F.lit(certain))
    weighed = _vectors(rows).withColumn("weight", F.when(F.col("label") == 1, 1 / counts[1.0]).otherwise(1 / counts[0.0]) * sum(counts.values()) / 2)
    model = LogisticRegression(regParam=1e-3, maxIter=30, weightCol="weight").fit(weighed.select("label", "features", "weight"))
    work.drop(rows)

    def judge(urls: DataFrame) -> DataFrame:
        judged = model.transform(_vectors(urls))
        return judged.withColumn("block_chance", vector_to_array("probability")[1]).select(*urls.columns, "block_chance")

    return judge


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """A verdict on every url of ``pages`` (page_id, url; other columns are ignored).

    ``labelled`` has url and verdict (allow or block) and teaches the
    classifier; without it, the URLs that the rules decide do.

    Returns page_id, host, path, rule (the longest that fits, else null),
    verdict (allow or block) and block_chance (the classifier's estimate, null
    where a rule decides). A null url, or one without ``://``, has an empty
    host and path.
    """
    found = longest_rule(F.col("host"), F.col("path"), rules)
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).withColumn("found", found)
    ruled = urls.filter("found is not null").select("page_id", "host", "path", "found.rule", "found.verdict", F.lit(None).cast("double").alias("block_chance"))
    taught = ruled if labelled is None else labelled.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "verdict")
    judge = learn_blocking(taught)
    open_urls = judge(urls.filter("found is null").select("page_id", "host", "path"))
    verdict = F.when(F.col("block_chance") >= 0.5, "block").otherwise("allow")
    judged = open_urls.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), verdict.alias("verdict"), "block_chance")
    return ruled.unionByName(judged)


def page_verdicts(spark, data_dir: str) -> DataFrame:
    """Verdicts on the whole ``pages`` table."""
    return judge_urls(table(spark, data_dir, "pages"))
