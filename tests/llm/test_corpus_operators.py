"""Document operators against brute force, on small texts made up for the tests."""

import collections
import math
import random
import zlib

import pytest
from pyspark.sql import functions as F

from courtside.llm import decontamination as DC
from courtside.llm import language_model as LM
from courtside.llm import mixing as MX
from courtside.llm import near_duplicates as ND
from courtside.llm import quality as QU
from courtside.session import WorkTables

DOCUMENTS = "doc_id long, text string, source string"


def words(rng, count, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def odd_rows():
    """Null, empty, blank and short texts, repeats, and one long text."""
    return [(900, None, "a"), (901, "", None), (902, " \t\n", "b"), (903, "One two", "b"), (904, "one TWO", None), (905, "z " * 30_000, "a")]


@pytest.fixture(scope="module")
def documents():
    rng, rows = random.Random(3), odd_rows()
    for group in range(6):
        base = words(rng, 120)
        for copy in range(8):
            text = list(base)
            for _ in range(copy // 2):
                text[rng.randrange(120)] = "changed"
            rows.append((group * 10 + copy, " ".join(text), f"s{group % 4}"))
    return rows


def shingles(text):
    parts = (text or "").lower().split()
    return {tuple(parts[i : i + 5]) for i in range(len(parts) - 4)} if len(parts) >= 5 else {tuple(parts)} - {()}


def test_near_duplicates_equal_brute_force(spark, documents):
    sets = {i: shingles(t) for i, t, _ in documents}
    leader = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    leader[a] = leader[b] = min(leader[a], leader[b])
    frame = spark.createDataFrame(documents, DOCUMENTS).withColumn("component_id", F.lit("clash"))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in ND.near_duplicates(frame).collect()}
    assert got == {i: (len(s), leader[i], leader[i] == i) for i, s in sets.items()}


def test_contamination_equals_brute_force(spark, documents):
    rng = random.Random(4)
    lines = [(i, " ".join(t.split()[20:50])) for i, t, _ in documents if i in (0, 13, 25)]
    items = [*lines, (50, "One, two!"), (51, None), (52, "w1 w2"), (None, lines[0][1])]
    rows = [*documents, (70, " ".join(words(rng, 9)) + " " + lines[1][1].upper(), "a")]

    def windows(text):
        parts = [w for w in "".join(c.lower() if c.isalnum() else " " for c in text or "").split()]
        size = min(10, len(parts))
        return {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)} if parts else set(), parts

    expected = {}
    for i, text, _ in rows:
        _, parts = windows(text)
        hit, found = set(), set()
        for item, item_text in items:
            for window in windows(item_text)[0]:
                for start in range(len(parts) - len(window) + 1):
                    if tuple(parts[start : start + len(window)]) == window:
                        hit.update(range(start, start + len(window)))
                        found |= {str(item)} - {"None"}
        expected[i] = (len(parts), len(hit), sorted(found), bool(hit))
    got = DC.contamination(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got.collect()} == expected


@pytest.mark.parametrize("part_bytes", [LM.PART_BYTES, 2_000])
def test_language_model_equals_exact_counts(spark, documents, part_bytes):
    tokens = {i: [*(t or "").lower().split(), None] for i, t, _ in documents}
    single, pairs = collections.Counter(), collections.Counter()
    for i, own in tokens.items():
        if zlib.crc32(str(i).encode()) % 5 != 1:
            single.update(own)
            pairs.update(zip([None, *own], own))
    total, kinds = sum(single.values()), len(single)
    chance = lambda w: (single[w] + 0.5) / (total + 0.5 * (kinds + 1))
    rows = LM.score_documents(spark.createDataFrame(documents, DOCUMENTS), part_bytes).collect()
    assert len(rows) == len(documents)
    close = 0
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(single[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10(chance(w)) for w in own))
        level = lambda c: 2 ** int(math.log2(c)) if c else 0
        exact = sum(
            math.log10((level(pairs[v, w]) + LM.SMOOTHING * chance(w)) / (single[v] + LM.SMOOTHING)) for v, w in zip([None, *own], own)
        )
        close += abs(r.score - exact) < 0.05 * len(own)
    assert close >= 0.9 * len(rows)  # the rest: pairs that the filter takes for seen


def test_mix_reaches_targets_within_a_document(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(words(rng, rng.randint(1, 40))), rng.choice(["a", "b", "c", "tiny", None]) if i > 3 else "tiny") for i in range(900)]
    frame = spark.createDataFrame(rows, DOCUMENTS)
    got = MX.mix_amounts(frame).join(frame.select("doc_id", "source"), "doc_id").collect()
    by_source = collections.defaultdict(list)
    for r in got:
        assert r.taken % r.size == 0 and r.taken <= 3 * r.size
        by_source[r.source].append(r)
    for own in by_source.values():
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 80
    assert sum(own[0].target for own in by_source.values()) == pytest.approx(sum(r.size for r in got))
    assert sum(r.taken for r in got) == sum(len(r.text.split()) for r in MX.mixed_documents(frame).collect())


def test_targets_of_many_sources_equal_plain_sharing(spark):
    rng = random.Random(8)
    size = {f"site{i:03}": int(rng.paretovariate(0.7)) for i in range(300)} | {None: 50, "blank": 0}
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: MX.WEIGHTS[i % 3] for i, s in enumerate(order)}
    target, left = {}, sum(size.values())
    while True:
        share = left / sum(weight[s] for s in size if s not in target)
        above = [s for s in size if s not in target and weight[s] * share >= 3 * size[s]]
        if not above:
            break
        target |= {s: 3 * size[s] for s in above}
        left -= sum(3 * size[s] for s in above)
    target |= {s: weight[s] * share for s in size if s not in target}
    frame = spark.createDataFrame(list(size.items()), "source string, size long")
    got = {r.source: r.target for r in MX.source_targets(frame, WorkTables(spark, "targets")).collect()}
    assert got == pytest.approx(target)


def test_quality_rules_separate_held_out_documents(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(w.upper() + "!!" if i % 3 == 0 else w for w in words(rng, 60)), "a") for i in range(400)] + odd_rows()
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(400)] + [(900, None)], "doc_id long, quality int")
    got = QU.score_quality(spark.createDataFrame(rows, DOCUMENTS), labels).collect()
    held = [r for r in got if r.held_out and r.doc_id < 400]
    assert len(got) == len(rows) and len(held) > 40
    assert all(r.predicted == int(r.doc_id % 3 != 0) for r in held)
    assert all(0 <= r.score <= 1 for r in got)


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    assert ND.near_duplicates(none).isEmpty()
    assert DC.contamination(none, spark.createDataFrame([], "item_id long, text string")).isEmpty()
    assert LM.score_documents(none).isEmpty()
    assert MX.mix_amounts(none).isEmpty() and MX.mixed_documents(none).isEmpty()
    assert QU.score_quality(none, spark.createDataFrame([], "doc_id long, quality int")).isEmpty()
