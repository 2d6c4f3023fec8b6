"""A Merkle tree over a table of documents, to prove later which rows are unchanged.

Every row is hashed.  The rows of each group form a binary hash tree in order of
their ids, and the groups' top hashes form one more, whose top stands for the
whole table.  A row's proof holds its neighbour on each level, so anyone with the
row, its proof and the table's hash can check the row alone.

The trees are cut into aligned blocks of up to 4096 nodes, so that each task holds
one block at a time; the tops of the blocks are the nodes of the blocks above.  A row
that has changed makes a new version of its block by path copying: its ancestors
are copied, all other nodes are shared.  The version goes on upwards along the proof
of its block.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderscope.llm.documents import stored

BLOCK_LEVELS = 12
NODE = "*"
_TOPS = pa.schema([("tree", pa.string()), ("at", pa.int64()), ("height", pa.int32()), ("digest", pa.string())])


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class HashTree:
    """A binary hash tree over a list of nodes, with so many levels above them."""

    def __init__(self, nodes: list[str], levels: int):
        self.levels = [nodes]
        for _ in range(levels):
            below = self.levels[-1]
            self.levels.append([digest("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
        self.top = self.levels[-1][0]

    def proof(self, at: int) -> list[str]:
        """For each level, the text whose hash is the parent, with ``*`` for the node itself."""
        steps = []
        for nodes in self.levels[:-1]:
            pair = [NODE if i == at else nodes[i] for i in range(at & ~1, min((at | 1) + 1, len(nodes)))]
            steps.append("".join(pair))
            at >>= 1
        return steps

    def version(self, at: int, node: str) -> list[str]:
        """The version of the tree in which node ``at`` is another one: the copied nodes from
        there to the top.  All others are those of this tree."""
        copied = [node]
        for nodes in self.levels[:-1]:
            pair = nodes[at & ~1 : (at | 1) + 1]
            pair[at & 1] = copied[-1]
            copied.append(digest("".join(pair)))
            at >>= 1
        return copied


def climb(node: str, proof: list[str]) -> str:
    """The top hash that a node and its proof lead to."""
    for step in proof:
        node = digest(step.replace(NODE, node))
    return node


def row_hash(values: list[Column]) -> Column:
    """Hash of a row's values: each is ``-`` if null, else its length in bytes, ``:`` and its text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Adds ``at``, each row's place within its ``tree``, and ``height``, the levels of that tree.

    The rows are sorted over all tasks; only the number of rows that each task has of each
    tree is added up, so a tree of any size is numbered in parallel."""
    placed = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(placed.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), "ordered_nodes")
    parts = placed.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    shift = F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")
    size = F.sum("n").over(tree)
    height = F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0)
    parts = parts.select("tree", "part", shift.alias("shift"), height.alias("height"))
    return placed.join(parts, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("at", BLOCK_LEVELS))


def _tree(block: pa.Table) -> HashTree:
    """The tree of a block, whose rows are in order."""
    return HashTree(block["digest"].to_pylist(), min(BLOCK_LEVELS, block["height"][0].as_py()))


def _top(block: pa.Table) -> pa.Table:
    """The top of a block as a node of the block above."""
    height = max(0, block["height"][0].as_py() - BLOCK_LEVELS)
    row = {"tree": block["tree"][0].as_py(), "at": block["block"][0].as_py(), "height": height, "digest": _tree(block.sort_by("at")).top}
    return pa.Table.from_pylist([row], _TOPS)


def _prove(block: pa.Table, above: pa.Table) -> pa.Table:
    """The nodes of a block with their proofs up to the table's hash, which begin in the
    block and end with the proof of the block."""
    block = block.sort_by("at")
    tree = _tree(block)
    rest, group_hash, root = (above[c][0].as_py() for c in ("proof", "group_hash", "root"))
    first = block["at"][0].as_py()
    places = [at - first for at in block["at"].to_pylist()]
    now = block["now"].to_pylist()
    found = {
        "proof": pa.array([tree.proof(at) + rest for at in places], pa.list_(pa.string())),
        "group_hash": pa.array([group_hash] * len(places), pa.string()),
        "root": pa.array([root] * len(places), pa.string()),
        "root_now": pa.array([climb(tree.version(at, node)[-1], rest) for at, node in zip(places, now, strict=True)], pa.string()),
    }
    for name, column in found.items():
        block = block.append_column(name, column)
    return block.select(["tree", "at", "id", "digest", *found])


def _proofs(nodes: DataFrame, one_tree: bool) -> DataFrame:
    """Proofs of numbered nodes (tree, at, height, id, digest, now)."""
    kept = [nodes]
    height = nodes.agg(F.max("height")).first()[0] or 0
    while True:
        tops = _blocks(kept[-1]).groupBy("tree", "block").applyInArrow(_top, "tree string, at long, height int, digest string")
        tops = stored(tops, "block_hashes")
        if height <= BLOCK_LEVELS:
            break
        kept.append(tops.withColumns({"id": F.lit(None).cast(nodes.schema["id"].dataType), "now": F.col("digest")}))
        height -= BLOCK_LEVELS
    if one_tree:
        nothing = F.array().cast("array<string>")
        above = tops.select("tree", "at", nothing.alias("proof"), F.col("digest").alias("group_hash"), F.col("digest").alias("root"))
    else:
        groups = tops.select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest", F.col("digest").alias("now"))
        above = _proofs(_numbered(groups, "id"), one_tree=True)
        above = above.select(F.col("id").alias("tree"), F.lit(0).cast("long").alias("at"), "proof", F.col("digest").alias("group_hash"), "root")
    fields = T.StructType([nodes.schema[c] for c in ("tree", "at", "id", "digest")])
    fields = fields.add("proof", T.ArrayType(T.StringType())).add("group_hash", "string").add("root", "string").add("root_now", "string")
    for level in reversed(kept):
        blocks = above.select("tree", F.col("at").alias("block"), "proof", "group_hash", "root").groupBy("tree", "block")
        above = _blocks(level).groupBy("tree", "block").cogroup(blocks).applyInArrow(_prove, fields)
    return above


def prove_rows(
    docs: DataFrame,
    columns: list[str],
    now: dict[str, str] | None = None,
    group: str = "lang",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Per row: doc_id, leaf (hash of ``columns``), proof, group_hash, root and root_now.

    ``root`` is the table's hash and the same in every row.  ``now`` names, for columns that
    may have changed since, the columns with their present values; ``root_now`` is the hash
    that the present row leads to with its old proof, so it differs from ``root`` exactly
    where a value does.

    Groups are ordered by their value as UTF-8 bytes, rows by id and then by hash; null comes
    first in both, and a null group is a group.  Repeated rows are leaves of their own.  Very
    long texts are hashed where they are read and never move; an empty table gives no rows.
    """
    later = {c: docs[name] for c, name in (now or {}).items()}
    changed = F.lit(False)
    for c, value in later.items():
        changed = changed | ~docs[c].eqNullSafe(value)
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), docs[group].cast("string")), F.lit("")).alias("tree"),
        docs[doc_id].alias("id"),
        row_hash([docs[c] for c in columns]).alias("digest"),
        F.when(changed, row_hash([later.get(c, docs[c]) for c in columns])).alias("now"),
    ).withColumn("now", F.coalesce("now", "digest"))
    proven = _proofs(_numbered(leaves, "id", "digest"), one_tree=False)
    return proven.select(F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "proof", "group_hash", "root", "root_now")


def proof_hash(proof: Column) -> Column:
    """Hash of all neighbours in a proof, from the row upwards."""
    return F.sha2(F.replace(F.array_join(proof, ""), F.lit(NODE), F.lit("")), 256)
