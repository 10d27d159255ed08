"""Prepare a training corpus: score, deduplicate, decontaminate, pseudonymise and mix documents.

Each stage takes the documents that the one before it kept and returns
documents. ``run`` writes every stage's result to the shared folder and reads
it back, so that a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.llm.decontamination import without_contaminated
from courtside.llm.mixing import mixed_documents
from courtside.llm.near_duplicates import one_of_each
from courtside.llm.pseudonyms import session_key, with_pseudonyms
from courtside.llm.quality import keep_good
from courtside.session import WorkTables, table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good(docs, table(spark, data_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_contaminated(docs, table(spark, data_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by pseudonyms."""
    return with_pseudonyms(docs, session_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources by weight; a document has a row for each time it is taken."""
    return mixed_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_passages),
    ("personal data", hide_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixed training corpus made from the ``documents`` table."""
    work = WorkTables(spark, "corpus")
    docs = table(spark, data_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        before, docs = docs, work.save(stage(spark, docs, data_dir))
        if place:
            work.drop(before)
    return docs
