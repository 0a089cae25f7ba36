"""A Merkle manifest: one hash that vouches for every row of a table.

Rows are the leaves of one tree for each group (for instance each language), in a stated
order; runs of ARITY nodes become their common hash, until one is left. The groups' roots
are the leaves of a last tree, whose root vouches for the whole table.

Trees are stored in blocks: an aligned subtree with up to BLOCK leaves each. The roots of
the blocks are the leaves of the next blocks, and so on up. Within a block the nodes lie in
van Emde Boas order: a tree is split at half its height, the upper part is stored first and
the lower subtrees after it, each in the same way. Addresses are computed, not stored, and
a path from a leaf to the root stays within a few short ranges of any size of cache.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewership.session import checkpoint_root

ARITY = 8
HEIGHT = 4
BLOCK = ARITY ** HEIGHT
STEPS = "array<struct<before:string,after:string>>"
_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def tree_size(levels: int) -> int:
    """Nodes of a full tree with so many levels."""
    return (ARITY ** levels - 1) // (ARITY - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where nodes lie in van Emde Boas order: the index-th ones at a depth (the root has 0)
    of a tree of so many levels."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, index)
    lower, leaves = levels - upper, ARITY ** (depth - upper)
    return tree_size(upper) + index // leaves * tree_size(lower) + address(lower, depth - upper, index % leaves)


def height_of(leaves: int) -> int:
    """Levels above the leaves of a block in a tree with so many leaves."""
    return next((h for h in range(HEIGHT) if ARITY ** h >= leaves), HEIGHT)


def joint_hash(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_hash(*columns: Column) -> Column:
    """The hash of a row: each value is written as its length in bytes, a colon and its
    text, and a null as a hyphen, so that different rows never read alike."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to with the siblings in `steps`."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


@dataclass
class Manifest:
    """`leaves` are the rows with tree, place, size (leaves of the tree) and digest; `blocks`
    the stored subtrees, lowest first; `roots` one row for each tree."""

    leaves: DataFrame
    blocks: list[DataFrame]
    roots: DataFrame


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds place, counted from 0 in each tree, and the tree's size. Rows are sorted in
    ranges, and each range learns how many rows of the tree come before it."""
    rows = (rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
            .withColumn("at", F.monotonically_increasing_id()).withColumn("range", F.shiftright("at", 33)).checkpoint())
    before = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "tree", "range", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    return rows.join(ranges, ["tree", "range"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "range", "shift")


def _build(nodes: pa.Table) -> pa.Table:
    """One block from up to BLOCK nodes."""
    nodes = nodes.sort_by("place")
    height = height_of(nodes["size"][0].as_py())
    level = nodes["digest"].to_pylist()
    stored = np.zeros((tree_size(height + 1), 32), dtype=np.uint8)
    for depth in range(height, -1, -1):
        stored[address(height + 1, depth, np.arange(len(level)))] = np.frombuffer(
            bytes.fromhex("".join(level)), dtype=np.uint8).reshape(-1, 32)
        if depth:
            level = [joint_hash(level[i:i + ARITY]) for i in range(0, len(level), ARITY)]
    return pa.table({"tree": nodes["tree"][:1], "place": nodes["block"][:1], "size": nodes["size"][:1],
                     "n": pa.array([len(nodes)], pa.int32()), "digest": pa.array(level), "nodes": pa.array([stored.tobytes()])})


def _paths(height: int, leaves: int, stored: bytes, above: list[dict]) -> list[list[dict]]:
    """The siblings on the way from each leaf of a block to the root of all."""
    nodes = np.frombuffer(stored, dtype=np.uint8).reshape(-1, 32)
    paths = [above]
    for depth in range(1, height + 1):
        n = -(-leaves // ARITY ** (height - depth))
        level = nodes[address(height + 1, depth, np.arange(n))].tobytes().hex()
        paths = [[{"before": level[i // ARITY * ARITY * 64:i * 64], "after": level[i * 64 + 64:(i // ARITY + 1) * ARITY * 64]},
                  *paths[i // ARITY]] for i in range(n)]
    return paths


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def build_manifest(leaves: DataFrame, order: list[str]) -> Manifest:
    """The manifest of `leaves` (tree, digest, the columns to order by, any others).

    Nulls come first, rows equal in `order` by their digest. `tree` may not be null. Without
    rows there are no roots.
    """
    checkpoint_root(leaves.sparkSession)
    leaves = _numbered(leaves, [*order, "digest"]).checkpoint()
    nodes = leaves.select("tree", "place", "size", "digest")
    blocks, roots = [], None
    while True:
        built = _in_blocks(nodes).groupBy("tree", "block").applyInArrow(
            _build, "tree string, place long, size long, n int, digest string, nodes binary").checkpoint()
        blocks.append(built)
        whole = built.where(F.col("size") <= BLOCK).select("tree", "digest")
        roots = whole if roots is None else roots.unionByName(whole)
        nodes = built.where(F.col("size") > BLOCK).select(
            "tree", "place", F.ceil(F.col("size") / BLOCK).alias("size"), "digest")
        if nodes.isEmpty():
            return Manifest(leaves, blocks, roots)


def _proved(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """`nodes` (tree, place) with `steps` and `subroot`, from the blocks that hold them
    (with `above` and `subroot`)."""
    nodes = _in_blocks(nodes)

    def prove(own: pa.Table, block: pa.Table) -> pa.Table:
        paths = [[]]
        if len(own):
            paths = _paths(height_of(block["size"][0].as_py()), block["n"][0].as_py(), block["nodes"][0].as_py(), block["above"][0].as_py())
        steps = pa.array([paths[p % BLOCK] for p in own["place"].to_pylist()], _STEPS)
        subroots = pa.array([block["subroot"][0].as_py()] * len(own) if len(own) else [], pa.string())
        return own.append_column("steps", steps).append_column("subroot", subroots)

    schema = T.StructType([*nodes.schema.fields, T.StructField("steps", T.DataType.fromDDL(STEPS)), T.StructField("subroot", T.StringType())])
    holders = blocks.select("tree", F.col("place").alias("block"), "size", "n", "nodes", "above", "subroot")
    return nodes.groupBy("tree", "block").cogroup(holders.groupBy("tree", "block")).applyInArrow(prove, schema).drop("block")


def prove(manifest: Manifest, above: DataFrame | None = None) -> DataFrame:
    """The manifest's leaves with `subroot`, the root of their tree, and `steps`, the siblings
    on the way up: those before and after each node. `above` (tree, above) continues the way
    beyond the roots of the trees."""
    held = None
    for blocks in reversed(manifest.blocks):
        top = blocks.where(F.col("size") <= BLOCK).withColumn("subroot", F.col("digest"))
        top = top.join(above, "tree") if above is not None else top.withColumn("above", F.array().cast(STEPS))
        if held is not None:
            lower = _proved(blocks.where(F.col("size") > BLOCK), held).withColumnRenamed("steps", "above")
            top = top.unionByName(lower)
        held = top
    return _proved(manifest.leaves, held)


def proved_rows(rows: DataFrame, group: str, order: list[str], digest: str) -> DataFrame:
    """`rows` with subroot, root and steps: each row's proof that it is part of the table.

    Rows form a tree for each value of `group`, in the order of the columns `order`; `digest`
    holds their hashes. Groups are ordered by their UTF-8 bytes, null first. To check a copy
    of a row later, hash it in the same way and compare fold(hash, steps) with the root. All
    columns of `rows` are kept, except that the three new ones replace any of their names.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("subroot", "root", "steps")]
    keys = [F.col(f"`{c}`").alias(f"order{i}") for i, c in enumerate(order)]
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    groups = build_manifest(rows.select(tree.alias("tree"), F.col(f"`{digest}`").alias("digest"), *keys, F.struct(*kept).alias("row")),
                            [f"order{i}" for i in range(len(order))])
    subroots = groups.roots.select(F.lit("all").alias("tree"), F.col("tree").alias("group"), "digest")
    table = build_manifest(subroots, ["group"])
    above = prove(table).select(F.col("group").alias("tree"), F.col("steps").alias("above")).checkpoint()
    root = (table.roots.first() or {"digest": None})["digest"]
    return prove(groups, above).select("row.*", "subroot", F.lit(root).cast("string").alias("root"), "steps")
