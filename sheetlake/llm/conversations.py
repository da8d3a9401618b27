"""A trie of the prefixes that forked conversations share, found from fingerprints alone.

A fork takes the first turns of another conversation and goes on with its own. A turn's hash
makes a map x -> a * x + b modulo a prime; maps applied one after the other make the fingerprint
of a sequence. Such products can be cut and joined, so a fork's fingerprints follow from those of
the two conversations that it is made of, and its text is never put together.

Equal fingerprints are checked: sequences are equal when their last turns have the same digest and
so do all shorter ones. Should unequal ones ever meet, all is done again with other hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetlake.llm.ordered import shuffle_partitions
from sheetlake.operators.joins import materialize

PRIME = (1 << 61) - 1
# Depths whose savings are summed in one step, and conversation ids hashed at once.
_DEPTHS = 4096
_IDS = 10_000
_SAME = (1, 0)


def _after(one: tuple[int, int], other: tuple[int, int], prime: int) -> tuple[int, int]:
    """The fingerprint of one sequence followed by the other."""
    return one[0] * other[0] % prime, (one[0] * other[1] + one[1]) % prime


def _without(whole: tuple[int, int], prime: int) -> tuple[int, int]:
    """What a sequence's fingerprint must follow to cancel it."""
    a = pow(whole[0], -1, prime)
    return a, -a * whole[1] % prime


def _element(digest: bytes, prime: int) -> tuple[int, int]:
    return 1 + int.from_bytes(digest[:12]) % (prime - 1), int.from_bytes(digest[12:24]) % prime


def _running(prime: int):
    """Fingerprints of the turns so far of each conversation, as far as they are in this block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, last, place, print_ = TaskContext.get().partitionId(), None, 0, _SAME
        for batch in batches:
            rows = []
            for conv, digest in zip(batch.column("conv").to_pylist(), batch.column("digest").to_pylist()):
                if conv != last or not place:
                    last, place, print_ = conv, 0, _SAME
                before, place = print_, place + 1
                print_ = _after(print_, _element(digest, prime), prime)
                rows.append((place, *print_, *before))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv"), pa.array([block] * len(rows), pa.int32()), *columns, batch.column("bytes"), batch.column("digest")],
                ["conv", "block", "place", "a", "b", "pa", "pb", "bytes", "digest"])

    return run


_RUNNING = "conv long, block int, place long, a long, b long, pa long, pb long, bytes long, digest binary"


def _prefixes(turns: DataFrame, prime: int, seed: int) -> DataFrame:
    """Every turn with its place and the fingerprints of its conversation up to it and before it.

    Turns are dealt out by conversation and turn, so a long conversation is divided among
    tasks. The parts of those few are then joined up.
    """
    spark = turns.sparkSession
    text = F.concat(F.lit(f"{seed} "), F.octet_length("role").cast("string"), F.lit(" "), F.col("role"), F.col("text"))
    dealt = (turns.select("conv", "turn", "role", F.octet_length("text").cast("long").alias("bytes"),
                          F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))
             .repartitionByRange(shuffle_partitions(spark), "conv", "turn", "role", "digest")
             .sortWithinPartitions("conv", "turn", "role", "digest"))
    rows = materialize(dealt.mapInArrow(_running(prime), _RUNNING))
    # No more conversations than blocks can lie in several of them.
    divided = rows.groupBy("conv").agg(F.min("block").alias("lo"), F.max("block").alias("hi")).where("lo < hi")
    ends = (rows.join(F.broadcast(divided), "conv").groupBy("conv", "block")
            .agg(F.max(F.struct("place", "a", "b")).alias("end")).orderBy("conv", "block").collect())
    if not ends:
        return rows.drop("block")
    before, conv, place, print_ = [], None, 0, _SAME
    for row in ends:
        if row["conv"] != conv:
            conv, place, print_ = row["conv"], 0, _SAME
        before.append((conv, row["block"], place, *print_))
        place, print_ = place + row["end"]["place"], _after(print_, (row["end"]["a"], row["end"]["b"]), prime)
    before = spark.createDataFrame(before, "conv long, block int, earlier long, ea long, eb long")
    joined = rows.join(F.broadcast(before), ["conv", "block"], "left")
    moved = _joined(prime)
    return materialize(joined.select(
        "conv", (F.col("place") + F.coalesce("earlier", F.lit(0))).alias("place"), moved("ea", "eb", "a", "b").alias("now"),
        moved("ea", "eb", "pa", "pb").alias("old"), "bytes", "digest")
        .select("conv", "place", "now.*", F.col("old.a").alias("pa"), F.col("old.b").alias("pb"), "bytes", "digest"))


def _joined(prime: int):
    """Fingerprints of sequences put one after the other; a null first one is empty."""
    def join(*columns: pa.Array) -> pa.Array:
        found = [_after((a, b), (c, d), prime) if a is not None else (c, d)
                 for a, b, c, d in zip(*(x.to_pylist() for x in columns))]
        return pa.StructArray.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return F.arrow_udf(join, "a long, b long")


def _swapped(prime: int):
    """What a conversation's own turns follow in a fork: the head, instead of its own first turns."""
    def swap(*columns: pa.Array) -> pa.Array:
        found = [_after((a, b) if a is not None else _SAME, _without((c, d), prime) if c is not None else _SAME, prime)
                 for a, b, c, d in zip(*(x.to_pylist() for x in columns))]
        return pa.StructArray.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return F.arrow_udf(swap, "a long, b long")


def _members(rows: DataFrame, forks: DataFrame, prime: int) -> DataFrame:
    """Every prefix of every fork: its depth, its and its parent's fingerprint, and its last turn."""
    last = ["a", "b", "pa", "pb", "bytes", "digest"]
    heads = materialize(forks.select(F.col("conv").alias("fork"), F.col("base").alias("conv"), "head")
                        .join(rows, "conv").where("place <= head")
                        .select(F.col("fork").alias("conv"), F.col("place").alias("depth"), *last))
    ends = heads.groupBy("conv").agg(F.max(F.struct("depth", "a", "b")).alias("end"))
    own = rows.join(forks.where("head > 0"), "conv").where("place = head").select("conv", F.struct("a", "b").alias("own"))
    swaps = (forks.join(ends, "conv", "left").join(own, "conv", "left")
             .select("conv", "head", F.coalesce("end.depth", F.lit(0)).alias("depth"),
                     _swapped(prime)("end.a", "end.b", "own.a", "own.b").alias("swap")))
    moved = _joined(prime)
    tails = (rows.join(swaps, "conv").where("place > head")
             .select("conv", F.expr("depth + place - head AS depth"), moved("swap.a", "swap.b", "a", "b").alias("now"),
                     moved("swap.a", "swap.b", "pa", "pb").alias("old"), "bytes", "digest")
             .select("conv", "depth", "now.a", "now.b", F.col("old.a").alias("pa"), F.col("old.b").alias("pb"), "bytes", "digest"))
    root = forks.selectExpr("conv", "0L AS depth", "1L AS a", "0L AS b", "NULL AS pa", "NULL AS pb", "0L AS bytes", "X'' AS digest")
    return materialize(heads.unionByName(tails).unionByName(root))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's texts, which come in order, joined by commas."""
    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"depth": [node[0]], "a": [node[1]], "b": [node[2]], "ends_sha256": [state.hexdigest()]})

    node = state = None
    for batch in batches:
        for *key, text in zip(*(batch.column(c).to_pylist() for c in ("depth", "a", "b", "text"))):
            if key == node:
                state.update(b",")
            else:
                if node:
                    yield done()
                node, state = key, hashlib.sha256()
            state.update(text.encode())
    if node:
        yield done()


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted conversation ids of each node, joined by commas, in texts of bounded length."""
    def text() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"depth": [node[0]], "a": [node[1]], "b": [node[2]], "first": [ids[0]],
                                           "text": [",".join(map(str, ids))]})

    node, ids = None, []
    for batch in batches:
        for *key, conv in zip(*(batch.column(c).to_pylist() for c in ("depth", "a", "b", "conv"))):
            if ids and (key != node or len(ids) == _IDS):
                yield text()
                ids = []
            node = key
            ids.append(conv)
    if ids:
        yield text()


def _end_digests(members: DataFrame) -> DataFrame:
    """For each node at which conversations end, the digest of their ids."""
    parts, node = shuffle_partitions(members.sparkSession), ["depth", "a", "b"]
    ends = members.groupBy("conv").agg(F.max(F.struct(*node)).alias("end")).select("conv", "end.*")
    texts = (ends.repartitionByRange(parts, *node, "conv").sortWithinPartitions(*node, "conv")
             .mapInArrow(_listed, "depth long, a long, b long, first long, text string"))
    return (texts.repartition(parts, *node).sortWithinPartitions(*node, "first")
            .mapInArrow(_hashed, "depth long, a long, b long, ends_sha256 string"))


def _saved_above(nodes: DataFrame) -> DataFrame:
    """For each node, what is saved above it on the path of its least member, at nodes with the same one."""
    steps = nodes.withColumn("step", F.expr(f"depth DIV {_DEPTHS}"))
    earlier = steps.groupBy("conv", "step").agg(F.sum("saved").alias("sum")).withColumn(
        "earlier", F.expr("sum(sum) OVER (PARTITION BY conv ORDER BY step) - sum")).drop("sum")
    within = F.expr("sum(saved) OVER (PARTITION BY conv, step ORDER BY depth) - saved")
    return steps.withColumn("within", within).join(earlier, ["conv", "step"]).withColumn("above", F.expr("within + earlier"))


def prefix_trie(turns: DataFrame, forks: DataFrame, prime: int = PRIME, seed: int = 0) -> DataFrame:
    """The distinct prefixes of forked conversations, a row for each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``forks`` has a row for each
    ``conv_id``, whose first ``head`` turns are replaced by those of the conversation ``base_id``:
    fewer, if that has fewer, and none, if there is no such conversation.

    A row has ``conv_id``, the least of the node's members, which are the forks that begin with
    this prefix, and its ``depth`` in turns; ``parent_conv_id``; ``n_convs``, its members;
    ``n_children``; ``n_leaves`` and ``saved_tokens`` of its subtree: nodes without children, and
    the bytes of last turns that need not be stored again for all but one member; and
    ``ends_sha256``, the digest of the ids of the members that end there.

    Turns without a number come first, and turns of equal number are ordered by role and then by
    their digest. A null role or text is empty. Rows without a ``conv_id`` take no part. Repeated
    turns are turns of their own. Without forks, there are no rows.
    """
    given = turns.select(F.col("conv_id").cast("long").alias("conv"), F.col("turn").alias("turn"),
                         *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))).where("conv IS NOT NULL")
    plan = materialize(forks.selectExpr("CAST(conv_id AS bigint) AS conv", "CAST(base_id AS bigint) AS base",
                                        "CAST(head AS bigint) AS head").where("conv IS NOT NULL"))
    members = _members(_prefixes(given, prime, seed), plan, prime)
    nodes = materialize(members.groupBy("depth", "a", "b").agg(
        F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"), F.min("pa").alias("pa"), F.min("pb").alias("pb"),
        F.max("bytes").alias("bytes"),
        F.expr("min(pa) <> max(pa) OR min(pb) <> max(pb) OR min(digest) <> max(digest)").alias("mixed")))
    if not nodes.where("mixed").isEmpty():
        return prefix_trie(turns, forks, prime, seed + 1)

    children = nodes.where("depth > 0").groupBy(F.expr("depth - 1 AS depth"), F.col("pa").alias("a"), F.col("pb").alias("b")).agg(
        F.count(F.lit(1)).alias("n_children"))
    parents = nodes.selectExpr("depth + 1 AS depth", "a AS pa", "b AS pb", "conv AS parent_conv_id")
    nodes = materialize(nodes.join(children, ["depth", "a", "b"], "left").join(parents, ["depth", "pa", "pb"], "left")
                        .select("depth", "a", "b", "conv", "parent_conv_id", "n_convs",
                                F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
                                F.expr("(n_convs - 1) * bytes AS saved")))
    # What lies below a node is on the paths of its members, each part on that of its least member.
    paths = nodes.groupBy("conv").agg(F.sum(F.expr("int(n_children = 0)")).alias("leaves"), F.sum("saved").alias("saved"))
    below = members.select("conv", "depth", "a", "b").join(paths, "conv").groupBy("depth", "a", "b").agg(
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("below"))
    return (_saved_above(nodes).join(below, ["depth", "a", "b"]).join(_end_digests(members), ["depth", "a", "b"], "left")
            .select(F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    F.expr("below - above AS saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
