"""The trie of conversation prefixes, built from vertical bitmaps.

Conversations that begin with the same turns share a path of nodes, so the trie
shows which prefixes are worth computing once. The steps:

1. Every turn gets its place in its conversation and a key of all turns up to
   it. Place 0 is the start that all conversations share.
2. Conversations are cut into shards of ``IDS`` neighbouring ids and ``PLACES``
   places. A shard keeps, for each place and turn, a bitmap of the
   conversations that have this turn there. Going down from the bitmap of a
   node's members, its intersection with the bitmap of a following turn is a
   child, the bits of which are counted and listed where conversations end.
3. The nodes of all shards are merged by key.
4. Each node belongs to its smallest member. The nodes of one conversation form
   a chain, so the sums over subtrees need each chain's sum once for every node
   above it, whatever the depth of the trie.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.session import WorkTables, ship_package

IDS, PLACES = 512, 64
KEY = ["key_a", "key_b"]
PARENT = ["parent_a", "parent_b"]
_NODE_FIELDS = "key_a long, key_b long, parent_a long, parent_b long, depth int, conv_id long, n_convs long, n_chars long, goes_on int"


@dataclass
class Trie:
    """``nodes`` has a row per distinct prefix, ``ends`` the conversations that end at a node.

    A node is identified by ``key_a`` and ``key_b``. ``ends`` has them, the
    ``block`` of ids and an ascending list ``conv_ids`` of up to ``IDS`` ids; a
    node's lists follow each other by block.
    """

    nodes: DataFrame
    ends: DataFrame


def _placed(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every turn and start with its place, the key of all up to it, and that of the one before."""
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    turns = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.lit(1).alias("kind"),
        "turn",
        role.alias("role"),
        F.xxhash64(role, text).alias("turn_a"),
        F.xxhash64(text, F.lit(1), role).alias("turn_b"),
        F.char_length(text).cast("long").alias("n_chars"),
    )
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long")))
    none = F.lit(0).cast("long")
    start = [F.lit(0).alias("kind"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit("").alias("role")]
    starts = ids.distinct().select("conv_id", *start, *(none.alias(c) for c in ("turn_a", "turn_b", "n_chars")))
    own = Window.partitionBy("conv_id").orderBy("kind", F.col("turn").asc_nulls_first(), "role", "turn_a")
    placed = turns.unionByName(starts).select(
        "conv_id",
        (F.row_number().over(own) - 1).alias("place"),
        "turn_a",
        "turn_b",
        "n_chars",
        F.lead("kind").over(own).isNull().alias("last"),
    )
    by_place = Window.partitionBy("conv_id").orderBy("place")
    keyed = placed.select(
        "*",
        F.bit_xor(F.xxhash64("place", "turn_a", "turn_b")).over(by_place).alias("key_a"),
        F.bit_xor(F.xxhash64("turn_b", "place", "turn_a")).over(by_place).alias("key_b"),
    )
    return keyed.select("*", F.lag("key_a").over(by_place).alias("parent_a"), F.lag("key_b").over(by_place).alias("parent_b"))


def _shard_nodes(rows: dict[str, list]) -> Iterator[tuple]:
    """The nodes of one shard, whose rows are sorted by conversation and place."""
    first_row: dict[int, int] = {}
    holders: dict[tuple, int] = defaultdict(int)
    ending: dict[int, int] = defaultdict(int)
    roots: dict[tuple, int] = defaultdict(int)
    low, base = min(rows["place"]), rows["conv_id"][0] // IDS * IDS
    turns = list(zip(rows["turn_a"], rows["turn_b"]))
    for row, (conv_id, place, last) in enumerate(zip(rows["conv_id"], rows["place"], rows["last"])):
        bit = 1 << (conv_id - base)
        holders[place, turns[row]] |= bit
        if last:
            ending[place] |= bit
        if place == low:
            first_row[conv_id - base] = row
            roots[rows["parent_a"][row], rows["parent_b"][row]] |= bit
    waiting = [(members, low) for members in roots.values()]
    while waiting:
        members, place = waiting.pop()
        while members:
            smallest = (members & -members).bit_length() - 1
            row = first_row[smallest] + place - low
            child = members & holders[place, turns[row]]
            members ^= child
            ended = child & ending[place]
            going_on = child ^ ended
            if going_on and (place + 1) % PLACES:
                waiting.append((going_on, place + 1))
            ends = []
            while ended:
                ends.append(base + (ended & -ended).bit_length() - 1)
                ended &= ended - 1
            keys = (rows[c][row] for c in (*KEY, *PARENT))
            yield *keys, place, base + smallest, child.bit_count(), rows["n_chars"][row], int(going_on > 0), base // IDS, ends


def _node_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather the rows of one shard after the other and emit its nodes."""
    kinds = [pa.int64()] * 4 + [pa.int32()] + [pa.int64()] * 3 + [pa.int32(), pa.int64(), pa.list_(pa.int64())]
    names = [*KEY, *PARENT, "depth", "conv_id", "n_convs", "n_chars", "goes_on", "block", "conv_ids"]

    def emit(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = zip(*_shard_nodes(pa.Table.from_batches(parts).to_pydict()))
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=names)

    shard, held = None, []
    for batch in batches:
        labels = list(zip(batch.column("block").to_pylist(), batch.column("section").to_pylist()))
        first = 0
        while first < len(labels):
            last = first + 1
            while last < len(labels) and labels[last] == labels[first]:
                last += 1
            if labels[first] != shard and held:
                yield emit(held)
                held = []
            shard = labels[first]
            held.append(batch.slice(first, last - first))
            first = last
    if held:
        yield emit(held)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations' prefixes.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. A
    conversation's turns are ordered by ``turn``, null first; turns that tie, by
    role, then in a fixed order. A null role or text is empty. Repeated rows are
    turns of their own. Turns without a conv_id belong to no conversation and
    are left out. ``conversations`` (conv_id) may name further conversations,
    which have no turns. Without any conversation there is no node.

    Nodes have, besides their key: conv_id (the smallest member), depth,
    parent_conv_id, n_chars (of the last turn), n_convs (members), n_children,
    n_leaves (childless nodes in the subtree, the node included) and
    saved_tokens (code points that members after the first need not compute
    again, summed over the subtree).
    """
    spark = turns.sparkSession
    ship_package(spark)
    work = WorkTables(spark, "prefix-trie")
    placed = work.save(_placed(turns, conversations))
    shards = placed.withColumn("block", F.floor(F.col("conv_id") / IDS)).withColumn("section", F.floor(F.col("place") / PLACES))
    dealt = shards.repartition("block", "section").sortWithinPartitions("block", "section", "conv_id", "place")
    found = work.save(dealt.mapInArrow(_node_batches, _NODE_FIELDS + ", block long, conv_ids array<long>"))
    nodes = found.groupBy(*KEY, "depth").agg(
        *(F.max(c).alias(c) for c in (*PARENT, "n_chars", "goes_on")), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")
    )
    nodes = nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("n_chars")).withColumn("leaf", 1 - F.col("goes_on"))
    nodes = work.save(nodes)

    chains = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.sum("saved").alias("saved"), F.sum("leaf").alias("leaves"))
    above = placed.select("conv_id", "place", *KEY).join(chains, "conv_id").filter("place < top")
    parents = nodes.filter("depth > 0").select(F.col("parent_a").alias("key_a"), F.col("parent_b").alias("key_b"), F.lit(1).alias("children"))
    below = above.select(*KEY, F.lit(0).alias("children"), "saved", "leaves").unionByName(
        parents.withColumns({"saved": F.lit(0).cast("long"), "leaves": F.lit(0).cast("long")})
    )
    below = below.groupBy(*KEY).agg(*(F.sum(c).alias(f"{c}_below") for c in ("children", "saved", "leaves")))
    chain = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    own = nodes.withColumns({"saved": F.sum("saved").over(chain), "leaves": F.sum("leaf").over(chain)})
    owners = nodes.select(F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    known = own.join(below, KEY, "left").join(owners, PARENT, "left")

    def total(name: str) -> F.Column:
        return F.coalesce(f"{name}_below", F.lit(0)).cast("long")

    nodes = known.select(
        *KEY,
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_chars",
        "n_convs",
        total("children").alias("n_children"),
        (F.col("leaves") + total("leaves")).alias("n_leaves"),
        (F.col("saved") + total("saved")).alias("saved_tokens"),
    )
    return Trie(nodes, found.filter(F.size("conv_ids") > 0).select(*KEY, "block", "conv_ids"))


def _checksum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One checksum per node; its lists arrive in order, so only the running state is kept."""

    def row(node: tuple, state) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, state.hexdigest())], names=[*KEY, "ends_sha256"])

    current, state = None, None
    for batch in batches:
        rows = []
        for *node, conv_ids in zip(*(batch.column(c).to_pylist() for c in (*KEY, "conv_ids"))):
            text = ",".join(map(str, conv_ids)).encode()
            if node == current:
                state.update(b"," + text)
                continue
            if current:
                rows.append(row(current, state))
            current, state = node, hashlib.sha256(text)
        if rows:
            yield pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
    if current:
        yield row(current, state)


def ends_checksums(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ascending ids of the conversations that end at each node, by key."""
    ordered = ends.repartition(*KEY).sortWithinPartitions(*KEY, "block")
    return ordered.mapInArrow(_checksum_batches, "key_a long, key_b long, ends_sha256 string")


def prefix_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie's nodes with a checksum of the conversations that end there, without the keys."""
    trie = prefix_trie(turns, conversations)
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return (
        trie.nodes.join(ends_checksums(trie.ends), KEY, "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
        .drop(*KEY, "n_chars")
    )
