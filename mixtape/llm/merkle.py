"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

The rows of every group are the leaves of a tree; the roots of these trees, in
the order of the groups, are the leaves of one more. Trees are worked through by
time-forward processing. Nodes carry labels that put children before their
parents, and a digest travels to the parent as a message in a priority queue
ordered by label, so that it arrives just when the parent's turn has come. A
sweep in reverse order sends every node's siblings down to its leaves, which
makes their proofs.

The queue is external: Spark deals the messages to tasks by parts of a tree of
512 leaves and sorts them there by label, spilling to disk. A task holds one
part. The roots of the parts are the leaves of the next tier, so ever fewer rows
remain, whatever the size of the largest group.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixtape.functions.indexing import with_row_index
from mixtape.llm.columns import held_columns
from mixtape.session import ensure_checkpoint_dir

FAN_OUT = 8
_HEIGHT = 3
_PART = FAN_OUT**_HEIGHT
MOST_BROADCAST_GROUPS = 100_000
_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
_PROOF = "array<struct<before: string, after: string>>"

Label = tuple[int, int]
Proof = list[tuple[str, str]]


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row's values as lowercase hex: each as byte count, colon and value, or a dash for null."""

    def field(column: Column | str) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it equals the manifest's root if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def _joint(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _end(place: int, level: int, count: int) -> int:
    """The last leaf under the node of a level that covers a leaf; with the level it is the node's label."""
    span = FAN_OUT**level
    return min((place // span + 1) * span, count) - 1


def rise(leaves: list[str], height: int) -> tuple[str, dict[Label, list[str]]]:
    """The root of a tree and the digests that every inner node receives, by label."""
    queue: list[tuple[int, int, int, str]] = []
    received: dict[Label, list[str]] = {}
    digest = ""
    for place, digest in enumerate(leaves):
        if height:
            heapq.heappush(queue, (_end(place, 1, len(leaves)), 1, place, digest))
        while queue and queue[0][0] == place:
            end, level = queue[0][:2]
            own = []
            while queue and queue[0][:2] == (end, level):
                own.append(heapq.heappop(queue)[3])
            received[end, level] = own
            digest = _joint(own)
            if level < height:
                heapq.heappush(queue, (_end(place, level + 1, len(leaves)), level + 1, place, digest))
    return digest, received


def fall(received: dict[Label, list[str]], count: int, height: int, above: Proof) -> list[Proof]:
    """The proof of every leaf, nearest siblings first, given that of the root."""
    proofs: list[Proof] = [[] for _ in range(count)]
    queue: list[tuple[int, int, Proof]] = [(1 - count, -height, above)]
    while queue:
        end, level, proof = heapq.heappop(queue)
        end, level = -end, -level
        if not level:
            proofs[end] = proof
            continue
        own = received[end, level]
        first = end // FAN_OUT**level * FAN_OUT**level
        for i in range(len(own)):
            step = ("".join(own[:i]), "".join(own[i + 1 :]))
            child = _end(first + i * FAN_OUT ** (level - 1), level - 1, count)
            heapq.heappush(queue, (-child, 1 - level, [step, *proof]))
    return proofs


def _height(size: int) -> int:
    """Levels above the leaves of a part, for a tree of so many nodes on this tier."""
    height = 0
    while height < _HEIGHT and FAN_OUT**height < size:
        height += 1
    return height


def _by_part(rows: DataFrame) -> DataFrame:
    """Deal nodes and messages by parts of trees, and sort them by label; a message to a part comes before its nodes."""
    return rows.repartition("tree", "part").sortWithinPartitions("tree", "part", "place")


def _each_part(work: Callable[[pa.Table], pa.Table]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``work`` to all rows of every part, which may lie in several batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        key = None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.column_stack([batch[name].to_numpy() for name in ("tree", "part")])
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for first, last in zip(cuts, cuts[1:], strict=False):
                if held and key != tuple(keys[first]):
                    yield from work(pa.Table.from_batches(held)).to_batches()
                    held = []
                key = tuple(keys[first])
                held.append(batch.slice(first, last - first))
        if held:
            yield from work(pa.Table.from_batches(held)).to_batches()

    return run


def _root_of_part(nodes: pa.Table) -> pa.Table:
    size = nodes["size"][0].as_py()
    root, _ = rise(nodes["digest"].to_pylist(), _height(size))
    part = nodes["part"][0].as_py()
    columns = {"tree": nodes["tree"][:1], "place": [part], "size": [-(-size // _PART)], "digest": [root], "part": [part // _PART]}
    return pa.table(columns)


def _proofs_of_part(rows: pa.Table) -> pa.Table:
    """The first row is the message from above; its proof goes on in those of all nodes."""
    message, nodes = rows.slice(0, 1), rows.slice(1)
    above = [(step["before"], step["after"]) for step in message["proof"][0].as_py()]
    height = _height(nodes["size"][0].as_py())
    _, received = rise(nodes["digest"].to_pylist(), height)
    proofs = fall(received, len(nodes), height, above)
    steps = [step for proof in proofs for step in proof]
    sides = [pa.array([step[side] for step in steps], pa.string()) for side in (0, 1)]
    ends = np.cumsum([0, *map(len, proofs)]).astype(np.int32)
    found = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(sides, fields=list(_STEP)))
    nodes = nodes.set_column(nodes.column_names.index("proof"), "proof", found)
    subroot = pa.array([message["subroot"][0].as_py()] * len(nodes), pa.string())
    return nodes.set_column(nodes.column_names.index("subroot"), "subroot", subroot)


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the roots of their parts, and so on up to one root a tree."""
    tiers = [nodes]
    while not tiers[-1].where("size > 1").isEmpty():
        rows = _by_part(tiers[-1].select("tree", "place", "size", "digest", "part"))
        schema = "tree long, place long, size long, digest string, part long"
        tiers.append(rows.mapInArrow(_each_part(_root_of_part), schema).checkpoint())
    return tiers


def _with_proofs(tiers: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The first tier's nodes with their proofs, given ``tree``, ``proof`` and ``subroot`` of every root."""
    above = roots.withColumn("place", F.lit(0).cast("long"))
    for nodes in reversed(tiers[:-1] or tiers):
        messages = above.select("tree", F.col("place").alias("part"), F.lit(-1).cast("long").alias("place"), "proof", "subroot")
        rows = nodes.withColumns({"proof": F.lit(None).cast(_PROOF), "subroot": F.lit(None).cast("string")})
        dealt = _by_part(rows.unionByName(messages, allowMissingColumns=True).select(*rows.columns))
        above = dealt.mapInArrow(_each_part(_proofs_of_part), dealt.schema)
    return above


def merkle_manifest(rows: DataFrame, leaf: Column, group_col: str, id_col: str) -> DataFrame:
    """Add ``leaf``, ``subroot``, ``root`` and ``proof`` to every row.

    ``leaf`` is the digest of a row (see :func:`row_digest`). In each group the
    leaves ascend by id; while several nodes remain, every 8 neighbours become
    their joint digest, and the last few too, even a single one. What remains is
    the group's ``subroot``; the subroots, by group, give ``root`` in the same
    way. A proof lists, level by level up to the root, the digests before and
    after the own one; :func:`folded` checks it without any other row.

    Rows are shuffled with all their columns, so leave long texts out. Groups
    and ids that are null come first, rows with equal ids are ordered by digest,
    an empty table gives no rows, and columns with one of the four names are
    replaced.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(F.struct("*").alias("row"), group.alias("group"), F.col(id_col).alias("id"), leaf.alias("digest")).checkpoint()
    ordered = with_row_index(leaves, [F.col("group"), F.col("id").asc_nulls_first(), F.col("digest")], "index")
    groups = ordered.groupBy("group").agg(F.min("index").alias("first"), F.count("*").alias("size"))
    trees = with_row_index(groups, ["first"], "tree")
    if trees.count() <= MOST_BROADCAST_GROUPS:
        trees = F.broadcast(trees)
    place = F.col("index") - F.col("first")
    part = F.floor(F.col("place") / _PART)
    nodes = ordered.join(trees, "group").select("row", "tree", place.alias("place"), "size", "digest").withColumn("part", part)

    tiers = _tiers(nodes)
    subroots = tiers[-1].select("tree", F.col("digest").alias("subroot"))
    count = subroots.count()
    top = _tiers(
        subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(count).cast("long").alias("size"), F.col("subroot").alias("digest"))
        .withColumn("part", part)
    )
    last = top[-1].select("digest").first()
    root = F.lit(last[0] if last else None).cast("string")
    start = top[-1].select("tree", F.array().cast(_PROOF).alias("proof"), F.lit(None).cast("string").alias("subroot"))
    above = _with_proofs(top, start).select(F.col("place").alias("tree"), "proof", F.col("digest").alias("subroot"))
    results = {"leaf": F.col("digest"), "subroot": F.col("subroot"), "root": root, "proof": F.col("proof")}
    return _with_proofs(tiers, above).select(*held_columns(rows, results), *(value.alias(name) for name, value in results.items()))
