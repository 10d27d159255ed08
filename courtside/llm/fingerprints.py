"""Near-duplicate documents by 64-bit similarity fingerprints, met in the middle.

A text's fingerprint is the bitwise majority of the hashes of its word
shingles, so texts that share most shingles differ in few bits. Documents whose
fingerprints differ in at most ``RADIUS`` bits are linked. The steps:

1. Documents of equal fingerprints are one class from here on, however many.
2. Each fingerprint is blanked in one of ``PARTS`` parts at a time. Of three
   differing bits one lies in some part; without it at most two are left, so
   both fingerprints reach a value midway by changing one bit at most. Every
   fingerprint therefore emits its blanked forms with all their one-bit
   changes: a fixed number of variants, whatever the data.
3. Fingerprints that emit the same variant meet. Each is compared with the
   smallest one there, and, where that leaves several components, with the
   members of the other components. Only pairs within the radius become links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh64_intdigest

from courtside.llm.components import connected_components
from courtside.session import WorkTables, ship_package, table

BITS, RADIUS, PARTS = 64, 3, 4
SHINGLE_WORDS = 3
SEED = 42


def fingerprint(text: str) -> int:
    """The majority bits of a text's shingle hashes; 0 without words, the whole text's hash for fewer words."""
    words = text.encode("utf-8", "replace").lower().split()  # of bytes, both know ASCII only
    if not words:
        return 0
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends[:-1]]
    joined = b" ".join(words)
    spans = zip(starts, ends[SHINGLE_WORDS - 1 :] or ends[-1:])
    hashes = np.array([xxh64_intdigest(joined[a : b - 1], SEED) for a, b in spans], "<u8")
    counts = np.zeros(BITS, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        block = hashes[first : first + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(text.as_py() or "") for text in batch.column("text")], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _variants(print_: Column) -> Column:
    """The fingerprint without each part in turn, each with no bit or one bit changed."""
    width = BITS // PARTS

    def forms(part: int) -> Column:
        blanked = ((1 << width) - 1) << (part * width)
        changes = [0, *(1 << bit for bit in range(BITS) if not blanked >> bit & 1)]
        # The blanked bits hold the part's number, so that forms of different parts stay apart.
        marked = F.array(*(F.lit(_signed(change | (part + 1) << (part * width))) for change in changes))
        kept = print_.bitwiseAND(F.lit(_signed(~blanked & ((1 << BITS) - 1))))
        return F.transform(marked, lambda change: kept.bitwiseXOR(change))

    return F.concat(*map(forms, range(PARTS)))


def _near(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= RADIUS


def _components(prints: DataFrame, work: WorkTables) -> DataFrame:
    """(node, component) of all fingerprints that are linked with another one."""
    same = Window.partitionBy("variant")
    # A few megabytes of fingerprints emit many rows, so they are spread over tasks first.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prints = prints.repartition(tasks, "fingerprint")
    emitted = prints.select("fingerprint", F.explode(_variants(F.col("fingerprint"))).alias("variant"))
    met = emitted.select("*", F.min("fingerprint").over(same).alias("pivot"), F.max("fingerprint").over(same).alias("last"))
    met = work.save(met.filter("pivot < last").drop("last"))
    links = met.filter((F.col("fingerprint") != F.col("pivot")) & _near("fingerprint", "pivot"))
    links = work.save(links.select(F.col("pivot").alias("a"), F.col("fingerprint").alias("b")).distinct())
    components = work.save(connected_components(links, work))

    labelled = met.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "variant", "fingerprint", F.coalesce("component", "fingerprint").alias("component")
    )
    labelled = work.save(labelled)
    split = labelled.groupBy("variant").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    members = labelled.join(split.select("variant"), "variant", "left_semi")
    others = members.select("variant", F.col("fingerprint").alias("other"), F.col("component").alias("other_component"))
    found = members.join(others, "variant").filter((F.col("component") < F.col("other_component")) & _near("fingerprint", "other"))
    found = work.save(found.select(F.col("fingerprint").alias("a"), F.col("other").alias("b")).distinct())
    work.drop(met, labelled)
    if not found.isEmpty():
        components = work.save(connected_components(links.unionByName(found), work))
    return components


def similar_documents(documents: DataFrame) -> DataFrame:
    """Group documents into components of similar fingerprints.

    ``documents`` has doc_id and text; other columns are ignored. Returns per
    document doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id that its links reach, its own included. A null, empty or
    blank text has the fingerprint zero and is linked like any other. Rows that
    share a doc_id keep a row each. A row without a doc_id gets the component
    of its fingerprint, if documents with an id have that fingerprint, else null.
    """
    spark = documents.sparkSession
    ship_package(spark)
    work = WorkTables(spark, "fingerprints")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    printed = work.save(texts.mapInArrow(_fingerprint_batches, "doc_id long, fingerprint long"))
    classes = work.save(printed.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("leader")))
    components = _components(classes.select("fingerprint"), work)
    joined = classes.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint")
    leaders = joined.groupBy("component").agg(F.min("leader").alias("component_leader"))
    labelled = classes.join(joined.join(leaders, "component").select("fingerprint", "component_leader"), "fingerprint", "left")
    labelled = labelled.select("fingerprint", F.coalesce("component_leader", "leader").alias("component_id"))
    return printed.join(labelled, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"), "component_id"
    )


def document_fingerprints(spark, data_dir: str) -> DataFrame:
    """Fingerprints and groups of similar documents of the whole ``documents`` table."""
    return similar_documents(table(spark, data_dir, "documents"))
