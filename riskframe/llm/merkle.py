"""A Merkle manifest of a dataset: one root for all documents, and a proof for each.

Each source's documents form a tree in doc_id order, and the sources' roots
form another. A node is the hash of up to three consecutive nodes. Trees are
handled in superblocks of ``BLOCK`` nodes. Going up, a superblock becomes one
node of the next tier. Going down, each superblock meets the nodes outside it
that its proofs need, and finishes its hashes, its proofs and their checks in
one step. So no task holds more than one superblock, however large a source is.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import written
from riskframe.llm.ranking import group_key, ranked

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Nodes that become one node.
ARITY = 3
#: Levels of a superblock, and the nodes that it holds.
LEVELS = 7
BLOCK = ARITY ** LEVELS
PATH = "array<struct<before: string, after: string>>"
OUTER = f"tree string, place long, subroot string, path {PATH}"
PROVEN = "doc_id long, source string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def leaf_hash(*columns: str | Column) -> Column:
    """The SHA-256 of a row: each value as byte count, colon and text, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def fold(leaf: str, path: Sequence[tuple[str, str]]) -> str:
    """The root that follows from a leaf and the hashes before and after it on each level."""
    for before, after in path:
        leaf = _hash(before + leaf + after)
    return leaf


def _levels(nodes: list[str], first: bool) -> list[list[str]]:
    """All levels of a superblock, up to its one node.

    If it is the tree's first and not full, it is the whole tree and ends as
    soon as one node remains; otherwise single nodes are hashed up as well.
    """
    whole_tree, levels = first and len(nodes) < BLOCK, [nodes]
    while len(levels[-1]) > 1 or not whole_tree and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([_hash("".join(below[i:i + ARITY])) for i in range(0, len(below), ARITY)])
    return levels


def _paths(levels: list[list[str]], outer: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """The path of every node of a superblock to the root, given that of the superblock."""
    paths = [outer]
    for level in reversed(levels[:-1]):
        paths = [[("".join(level[i - i % ARITY:i]), "".join(level[i + 1:i - i % ARITY + ARITY]))] + paths[i // ARITY]
                 for i in range(len(level))]
    return paths


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The tiers of all trees (tree, place, node), from the given nodes to one for each tree."""

    def reduce(rows: pd.DataFrame) -> pd.DataFrame:
        block = rows["place"].iloc[0] // BLOCK
        top = _levels(rows.sort_values("place")["node"].tolist(), block == 0)[-1]
        return pd.DataFrame({"tree": rows["tree"].iloc[:1], "place": block, "node": top})

    tiers = [nodes]
    while not tiers[-1].where("place > 0").isEmpty():
        block = F.floor(F.col("place") / BLOCK).alias("block")
        tiers.append(written(tiers[-1].select("tree", "place", "node").groupBy("tree", block)
                             .applyInPandas(reduce, "tree string, place long, node string"), "merkle-tier"))
    return tiers


def _with_outer(nodes: DataFrame, outer: DataFrame, finish, schema: str) -> DataFrame:
    """Brings each superblock of ``nodes`` together with the path (tree, place, path) of its own node.

    ``finish`` gets the superblock's rows in order, the path of each, and the
    row of the superblock; it returns the columns of the result.
    """

    def join(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows, above = rows.sort_values("place", ignore_index=True), above.iloc[0]
        levels = _levels(rows["node"].tolist(), rows["place"][0] < BLOCK)
        return finish(rows, _paths(levels, [(p["before"], p["after"]) for p in above["path"]]), above)

    return nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")) \
        .cogroup(outer.groupBy("tree", "place")).applyInPandas(join, schema)


def _descend(tiers: list[DataFrame], outer: DataFrame) -> DataFrame:
    """Carries the paths of the trees' roots (tree, place, subroot, path) down to the nodes of the lowest tier."""

    def finish(rows: pd.DataFrame, paths: list, above: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"tree": rows["tree"], "place": rows["place"], "subroot": above["subroot"],
                             "path": [[{"before": b, "after": a} for b, a in p] for p in paths]})

    for tier in reversed(tiers):
        outer = _with_outer(tier, outer, finish, OUTER)
    return outer


def manifest(docs: DataFrame, claimed: str | None = None, fields: Sequence[str] = FIELDS, paths: bool = False) -> DataFrame:
    """The manifest of ``docs``: a leaf for each row, its proof, and whether that leads to the root.

    Returns doc_id, source, leaf, subroot (of the source), root (of all
    sources, in byte order, null first) and proof_sha256, a hash of the other
    nodes on the leaf's way to the root. ``claimed`` names a column with the
    leaf that a copy of the row has now; folded_root is what it leads to, and
    verified says whether that is the root. Without it, the row's own leaf is
    folded. ``paths`` adds these other nodes themselves, for ``fold``: about
    130 bytes for each level.

    Rows that repeat a doc_id stand in the order of their leaves, and each has
    its own proof. Null doc_ids come first. Columns that are not in ``fields``
    are ignored. An empty table gives no rows.
    """
    leaf = leaf_hash(*fields)
    # dealing by ranges reads its input twice, so the texts are hashed before
    rows = written(docs.select(group_key("source").alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf.alias("node"),
                               (F.col(claimed) if claimed else leaf).alias("claimed")), "merkle-hashes")
    sources = _climb(ranked(rows, "tree", ["doc_id", "node", "claimed"], "merkle-leaves"))
    subroots = ranked(sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node"), "tree", ["source"], "merkle-subroots")
    whole = _climb(subroots)
    top = whole[-1].first()
    root = top["node"] if top else None

    start = docs.sparkSession.createDataFrame([("", 0, None, [])], OUTER)
    tops = _descend(whole[:-1] or whole, start).select("place", "path").join(subroots, "place") \
        .select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("node").alias("subroot"), "path")

    def finish(rows: pd.DataFrame, proofs: list, above: pd.Series) -> pd.DataFrame:
        folded = [fold(leaf, path) for leaf, path in zip(rows["claimed"], proofs)]
        found = pd.DataFrame({
            "doc_id": rows["doc_id"], "source": above["tree"][1:] if above["tree"] else None, "leaf": rows["node"], "subroot": above["subroot"],
            "root": root, "proof_sha256": [_hash("".join([b + a for b, a in path])) for path in proofs],
            "folded_root": folded, "verified": [f == root for f in folded]})
        if paths:
            found["path"] = [[{"before": b, "after": a} for b, a in path] for path in proofs]
        return found

    return _with_outer(sources[0], _descend(sources[1:-1], tops), finish, PROVEN + (f", path {PATH}" if paths else ""))
