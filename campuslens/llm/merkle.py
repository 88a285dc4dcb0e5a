r"""A dataset manifest as a persistent Merkle tree: a proof for every row, and a version for every change.

Each row is a leaf. The leaves of a group stand in order, and every two neighbours have one parent,
the digest of both; the last node of a level may be an only child. A group's top node is its subroot,
and the subroots of all groups, in order, have a tree of their own with the dataset's root on top.

Changing a leaf never rewrites the tree. It makes a version that copies the leaf's ancestors and shares all
other nodes, so each of many changes costs one path, and every version stays readable beside the first.

The tree is cut into aligned blocks of ``2 ** BLOCK_LEVELS`` nodes, each built by one task. The top nodes of the
blocks are the leaves of the next tier, and so on until one node is left. The tiers are then read from
the top down: a block gets the siblings that stand above it, and the versions of its leaves go on with them
up to the root. Only digests move, never rows, and no task holds a whole group, however large that is.

Null groups and ids come first. Rows that are equal in group and id are ordered by digest, and equal
rows are leaves of their own. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens._shipping import ship_by_value
from campuslens.llm.scratch import written
from campuslens.operators.surrogate import with_places
from campuslens.sources.workspace import run_folder

ship_by_value(__name__)

BLOCK_LEVELS = 10


def row_digest(*columns: Column) -> Column:
    """SHA-256 over the columns' values, each after its length in bytes, so that no two rows read alike."""

    def part(column: Column) -> Column:
        value = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[part(c) for c in columns]), 256)


def _parent(*children: str) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def block_tree(leaves: list[str], levels: int) -> list[list[str]]:
    """The nodes of a block by level, from its leaves up."""
    tree = [leaves]
    for _ in range(levels):
        below = tree[-1]
        tree.append([_parent(*below[i : i + 2]) for i in range(0, len(below), 2)])
    return tree


def siblings(tree: list[list[str]], place: int) -> list[str]:
    """The other child of each ancestor, after ``<`` if it stands left and ``>`` if right; empty if there is none."""
    found = []
    for nodes in tree[:-1]:
        if place & 1:
            found.append("<" + nodes[place - 1])
        else:
            found.append(">" + nodes[place + 1] if place + 1 < len(nodes) else "")
        place >>= 1
    return found


def version(leaf: str, beside: list[str]) -> list[str]:
    """The nodes of a version that differs in one leaf: that leaf and copies of its ancestors up to the root."""
    path = [leaf]
    for other in beside:
        path.append(_parent(other[1:], path[-1]) if other[:1] == "<" else _parent(path[-1], other[1:]))
    return path


def _levels(n: int) -> int:
    """How many levels a block has above its leaves, in a tier of ``n`` nodes."""
    return min((n - 1).bit_length(), BLOCK_LEVELS)


def _placed(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    return with_places(rows, order, run_folder(rows.sparkSession, name))


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("place", BLOCK_LEVELS))


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` (tree, place, n nodes in the tree, digest), the top nodes of their blocks, and so on up to one per tree."""

    def top(key: tuple, block: pa.Table) -> pa.Table:
        n = block["n"][0].as_py()
        tree = block_tree(block.sort_by("place")["digest"].to_pylist(), _levels(n))
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "n": [((n - 1) >> BLOCK_LEVELS) + 1], "digest": tree[-1]})

    tiers = [nodes]
    while len(tiers) == 1 or tiers[-1].where("n > 1").take(1):
        blocks = _in_blocks(tiers[-1].select("tree", "place", "n", "digest")).groupBy("tree", "block")
        tiers.append(written(blocks.applyInArrow(top, "tree long, place long, n long, digest string"), "tree-tier"))
    return tiers


def _descend(nodes: DataFrame, tops: DataFrame, schema: str, describe: Callable[[pa.Table, list, dict], pa.Table]) -> DataFrame:
    """``describe(block, siblings of each of its nodes up to the root, row of its top node)`` for every block."""

    def go_on(key: tuple, block: pa.Table, above: pa.Table) -> pa.Table:
        block, above = block.sort_by("place"), above.to_pylist()[0]
        tree = block_tree(block["digest"].to_pylist(), _levels(block["n"][0].as_py()))
        return describe(block, [siblings(tree, i) + above["beside"] for i in range(block.num_rows)], above)

    above = tops.withColumnRenamed("place", "block").groupBy("tree", "block")
    return _in_blocks(nodes).groupBy("tree", "block").cogroup(above).applyInArrow(go_on, schema)


def _inner(block: pa.Table, beside: list[list[str]], above: dict) -> pa.Table:
    """The nodes of an upper tier, as top nodes of the blocks below."""
    n = block.num_rows
    return pa.table(
        {
            "tree": block["tree"], "place": block["place"], "digest": block["digest"],
            "beside": pa.array(beside, pa.list_(pa.string())),
            "subroot": pa.array([above["subroot"]] * n, pa.string()), "root": [above["root"]] * n,
        }
    )


_TOPS = "tree long, place long, digest string, beside array<string>, subroot string, root string"


def manifest(leaves: DataFrame) -> DataFrame:
    """The proof and the version of every leaf in ``leaves``.

    ``leaves`` has group, id, digest, and changed, the digest that the row has now, or null if it is the same.
    Returns id, leaf, subroot, root, proof and version. The last two are digests in one string, 64 characters
    each: the siblings on the way from the leaf to the root, and the nodes that the leaf's version does not share,
    from the leaf to the version's root. A row is unchanged exactly if its version ends in ``root``.
    """
    kind = leaves.schema["id"].dataType.simpleString()
    placed = _placed(leaves.select("group", "id", "digest", "changed"), ["group", "id", "digest"], "leaves")
    groups = placed.groupBy(F.col("group").alias("of")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    groups = written(_placed(groups, ["first"], "groups").withColumnRenamed("place", "tree"), "group-places")
    within = placed.join(groups, F.col("group").eqNullSafe(F.col("of")))
    within = within.select("tree", (F.col("place") - F.col("first")).alias("place"), "n", "digest", "id", "changed")
    lower = _tiers(written(within, "placed-leaves"))
    whole = F.lit(0).cast("long")
    upper = _tiers(lower[-1].select(whole.alias("tree"), F.col("tree").alias("place"), F.lit(groups.count()).cast("long").alias("n"), "digest"))
    tops = upper[-1].select(
        "tree", "place", "digest", F.array().cast("array<string>").alias("beside"),
        F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"),
    )
    for tier in reversed(upper[:-1]):
        tops = written(_descend(tier, tops, _TOPS, _inner), "paths")
    # The nodes of the groups' tree are the subroots.
    tops = tops.select(F.col("place").alias("tree"), whole.alias("place"), "digest", "beside", F.col("digest").alias("subroot"), "root")
    for tier in reversed(lower[1:-1]):
        tops = written(_descend(tier, tops, _TOPS, _inner), "paths")

    def described(block: pa.Table, beside: list[list[str]], above: dict) -> pa.Table:
        now = [b or a for a, b in zip(block["digest"].to_pylist(), block["changed"].to_pylist())]
        return pa.table(
            {
                "id": block["id"], "leaf": block["digest"], "subroot": [above["subroot"]] * len(now), "root": [above["root"]] * len(now),
                "proof": ["".join(other[1:] for other in path) for path in beside],
                "version": ["".join(version(leaf, path)) for leaf, path in zip(now, beside)],
            }
        )

    return _descend(lower[0], tops, f"id {kind}, leaf string, subroot string, root string, proof string, version string", described)
