"""Document quality as a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents; every path from a root to a
node becomes a rule, a conjunction of thresholds on statistics of the text. A
lasso logistic regression gives most rules weight zero, and what is left is
one Spark column expression: no model is loaded to score a table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.words import text_chunks, word_hashes
from courtside.session import WorkTables, ship_package, table

STATISTICS = (
    "words",
    "characters_a_word",
    "upper_share",
    "digit_share",
    "stop_share",
    "symbol_share",
    "line_share",
    "distinct_words",
    "repeated_words",
)
HELD_OUT_FOLDS = 5
TRAINING_ROWS = 20_000
KEEP_FROM = 0.3

_BYTES = np.arange(256)
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_DIGIT = (_BYTES >= ord("0")) & (_BYTES <= ord("9"))
_STOP = np.isin(_BYTES, [ord(c) for c in ".,;:?'-"])
_LETTER = _UPPER | ((_BYTES >= ord("a")) & (_BYTES <= ord("z"))) | (_BYTES >= 0x80)
_SYMBOL = (_BYTES > 0x20) & (_BYTES < 0x7F) & ~(_LETTER | _DIGIT | _STOP)


def _statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Each statistic of every text of a chunk; a text without words has zeros."""

    def count(flags: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return np.diff(sums[offsets]).astype(float)

    accented_upper = np.zeros(len(data), bool)
    accented_upper[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    characters = np.maximum(count((data & 0xC0) != 0x80), 1)
    hashes, rows = word_hashes(data, offsets)
    words = np.diff(rows).astype(float)
    same = np.zeros(len(hashes) + 1, np.int64)
    if len(hashes):
        np.cumsum(hashes[1:] == hashes[:-1], out=same[2:])
    firsts = np.minimum(rows[:-1] + 1, rows[1:])
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(rows[:-1].tolist(), rows[1:].tolist())], float)
    some = np.maximum(words, 1)
    return {
        "words": words,
        "characters_a_word": np.where(words > 0, characters / some, 0),
        "upper_share": count(_UPPER[data] | accented_upper) / characters,
        "digit_share": count(_DIGIT[data]) / characters,
        "stop_share": count(_STOP[data]) / characters,
        "symbol_share": count(_SYMBOL[data]) / characters,
        "line_share": count(data == 0x0A) / some,
        "distinct_words": distinct / some,
        "repeated_words": (same[rows[1:]] - same[firsts]) / some,
    }


def with_statistics(documents: DataFrame, name: str) -> DataFrame:
    """Add a struct column ``name`` that holds the ``STATISTICS`` of the column text."""
    ship_package(documents.sparkSession)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch):
                found = _statistics(data, offsets)
                struct = pa.StructArray.from_arrays([pa.array(found[s], pa.float64()) for s in STATISTICS], STATISTICS)
                rows = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*rows.columns, struct], names=[*batch.schema.names, name])

    kind = "struct<" + ",".join(f"{s}: double" for s in STATISTICS) + ">"
    schema = documents.withColumn(name, F.lit(None).cast(kind)).schema
    return documents.mapInArrow(add, schema)


@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, whether above, threshold), and its weight."""

    tests: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self, statistics: str) -> Column:
        each = [F.col(f"{statistics}.{s}") > t if above else F.col(f"{statistics}.{s}") <= t for s, above, t in self.tests]
        out = each[0]
        for test in each[1:]:
            out = out & test
        return out


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules and an intercept; ``score`` is the chance of label 1."""

    rules: tuple[Rule, ...]
    intercept: float

    def score(self, statistics: str) -> Column:
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + F.when(rule.holds(statistics), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str, names: tuple[str, ...] = STATISTICS) -> set[Rule]:
    """The path to every node of the trees in a Spark tree ensemble's printed form."""
    found, path = set(), []
    for line in description.splitlines():
        test = re.search(r"^(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not test:
            continue
        depth = len(test[1])
        path = [step for step in path if step[0] < depth]
        path.append((depth, (names[int(test[2])], test[3] == ">", float(test[4]))))
        found.add(Rule(tuple(step for _, step in path)))
    return found


def fit_rules(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.001) -> RuleModel:
    """Fit a rule ensemble to rows with a struct column statistics and a 0/1 column label.

    Without rows of both labels there is nothing to separate, and the score is
    the smoothed share of label 1 everywhere.
    """
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    positive, negative = counts.get(1, 0), counts.get(0, 0)
    if not positive or not negative:
        return RuleModel((), float(np.log((positive + 1) / (negative + 1))))
    flat = labelled.select(F.col("label").cast("double"), *(F.col(f"statistics.{s}").alias(s) for s in STATISTICS))
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(flat)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird").fit(vectors)
    rules = sorted(tree_rules(forest.toDebugString), key=lambda r: r.tests)
    held = labelled.select(F.col("label").cast("double"), *(r.holds("statistics").cast("double").alias(f"rule{i}") for i, r in enumerate(rules)))
    held = VectorAssembler(inputCols=[f"rule{i}" for i in range(len(rules))], outputCol="features").transform(held)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=50, standardization=False)
    fitted = lasso.fit(held.select("label", "features"))
    weighted = (Rule(r.tests, float(w)) for r, w in zip(rules, fitted.coefficients.toArray()) if w)
    return RuleModel(tuple(weighted), float(fitted.intercept))


def is_held_out(doc_id: str) -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % HELD_OUT_FOLDS == 0, F.lit(False))


def learn_quality(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> RuleModel:
    """Fit the rules to documents that ``labels`` (doc_id, quality) marks 0 or 1.

    Held-out documents and other labels are left out. Of more than
    ``training_rows`` labelled documents, those with the lowest hashed ids are
    used, so that a larger corpus does not make a larger fit.
    """
    work = WorkTables(documents.sparkSession, "quality")
    chosen = (
        labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out("doc_id"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(training_rows)
    )
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = work.save(with_statistics(texts.join(F.broadcast(chosen), "doc_id"), "statistics").select("label", "statistics"))
    model = fit_rules(rows)
    work.drop(rows)
    return model


def _free_name(df: DataFrame, name: str) -> str:
    while name in df.columns:
        name += "_"
    return name


def keep_good(documents: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents, all columns as they were, whose score is at least ``keep_from``."""
    model = learn_quality(documents, labels)
    name = _free_name(documents, "text_statistics")
    return with_statistics(documents, name).filter(model.score(name) >= keep_from).select(*documents.columns)


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document; null, empty and blank texts have the statistics zero.

    Returns doc_id, held_out, score (0 to 1, higher where label 1 is likelier)
    and predicted (1 from a score of ``KEEP_FROM``). Only the text enters a
    score: other columns of ``documents`` are ignored.
    """
    model = learn_quality(documents, labels)
    texts = documents.select("doc_id", F.col("text").cast("string"))
    scored = with_statistics(texts, "statistics").withColumn("score", model.score("statistics"))
    return scored.select("doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table, learned from ``labels``."""
    return score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
