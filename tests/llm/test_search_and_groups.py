"""Fingerprint groups, ranked search and the prefix trie against brute force, on rows made up for the tests."""

import collections
import hashlib
import math
import random
import re
import string

import pytest
import xxhash
from pyspark.sql import functions as F

from courtside.llm import fingerprints as FP
from courtside.llm import lexical_search as LS
from courtside.llm import prefix_trie as PT

DOCUMENTS = "doc_id long, text string"
ODD_TEXTS = [None, "", " \t\n", "One", "one  TWO", "ONE two three", "é É ß", "x " * 40_000]


def plain_fingerprint(text):
    words = (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    words = [w for w in re.split("[ \t-\r]+", words) if w]
    runs = [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64(" ".join(run).encode(), seed=42).intdigest() for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reached(nodes, linked):
    leader = {n: n for n in nodes}
    for _ in nodes:
        before = dict(leader)
        for a in nodes:
            for b in nodes:
                if linked(a, b):
                    leader[a] = leader[b] = min(leader[a], leader[b])
        if leader == before:
            return leader
    return leader


def test_fingerprint_groups_equal_brute_force(spark):
    rng = random.Random(8)
    texts = list(ODD_TEXTS)
    for _ in range(4):
        base = [f"w{rng.randrange(500)}" for _ in range(300)]
        for copy in range(12):
            texts.append(" ".join(w if rng.random() > 0.002 * copy else "changed" for w in base))
    texts += texts[-3:]
    rows = [(900 - i, t) for i, t in enumerate(texts)]
    prints = {i: plain_fingerprint(t) for i, t in rows}
    leader = smallest_reached(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert len(set(leader.values())) < len(set(prints.values()))
    frame = spark.createDataFrame(rows, DOCUMENTS).withColumn("fingerprint", F.lit("clash"))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in FP.similar_documents(frame).collect()}
    assert got == {i: (f"{p:016x}", leader[i]) for i, p in prints.items()}


@pytest.mark.parametrize("bits", [(0, 1, 2), (0, 20, 63), (15, 16, 17), (31, 32, 48)])
def test_any_three_bits_share_a_variant(spark, bits):
    a = 0x0123456789ABCDEF
    b = a ^ sum(1 << bit for bit in bits)
    rows = spark.createDataFrame([(FP._signed(a), FP._signed(b))], "a long, b long")
    shared = rows.select(F.size(F.array_intersect(FP._variants(F.col("a")), FP._variants(F.col("b"))))).first()[0]
    assert shared > 0


def test_ranks_equal_brute_force(spark):
    rng = random.Random(9)
    texts = ODD_TEXTS + [" ".join(f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(rng.randrange(5, 200))) for _ in range(150)]
    texts += [texts[20]] * 15
    documents = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    items = [(1, "W1, w2! w2 w250"), (2, texts[20]), (3, "absent"), (4, None), (5, "É é x one"), (None, "w7-w8")]
    terms = lambda text: re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)))
    counts = {i: collections.Counter(terms(t)) for i, t in documents}
    sizes = {i: c.total() for i, c in counts.items()}
    n_docs, n_terms = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    holders = collections.Counter(t for c in counts.values() for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
    expected = []
    for item, text in items:
        scored = []
        for doc, held in counts.items():
            m = 25 + 75 * sizes[doc] * n_docs // n_terms
            score = sum(weight(t) * (10**9 * held[t] // (1000 * held[t] + 8 * m)) for t in terms(text) if held[t])
            scored += [(-score, doc)] if score else []
        expected += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:10], 1)]
    frame = spark.createDataFrame(documents, DOCUMENTS).withColumn("score", F.lit("clash")).repartition(3)
    got = LS.best_matches(frame, spark.createDataFrame(items + items[:1], "item_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)


def plain_trie(conversations):
    """Node facts of {conv_id: [(role, text), ...]}, found by listing every prefix."""
    members = collections.defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = []
    for prefix, ids in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        has_child = {p[:-1] for p in members if p}
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(prefix))
        rows.append(
            (
                ids[0],
                len(prefix),
                members[prefix[:-1]][0] if prefix else None,
                len(ids),
                sum(len(p) == len(prefix) + 1 for p in below),
                sum(p not in has_child for p in below),
                sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(rows, key=repr)


def test_trie_equals_brute_force(spark):
    rng = random.Random(10)
    conversations = {i: [("user", rng.choice(["hi", "héllo", ""])) for _ in range(rng.randrange(1, 6))] for i in range(0, 3000, 40)}
    conversations[7] = conversations[1300] = [("user", f"turn {i}") for i in range(150)]
    conversations[2999] = conversations[7][:100] + [("assistant", "other")]
    conversations[5] = []
    rows = [(c, None if i == 0 else i, None if t == ("user", "") else t[0], t[1] or None) for c, ts in conversations.items() for i, t in enumerate(ts)]
    conversations = {c: [("", "") if t == ("user", "") else t for t in ts] for c, ts in conversations.items()}
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("depth", F.lit("clash"))
    report = PT.prefix_report(turns.repartition(3), spark.createDataFrame([(5,), (7,)], "conv_id long"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, report.select(columns).collect()), key=repr) == plain_trie(conversations)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], DOCUMENTS)
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert FP.similar_documents(nothing).count() == 0
    assert LS.best_matches(nothing, items).count() == 0
    assert LS.best_matches(spark.createDataFrame([(1, "w1")], DOCUMENTS), items.limit(0)).count() == 0
    assert PT.prefix_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
