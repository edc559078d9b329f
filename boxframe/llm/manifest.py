"""A Merkle manifest of a data set: one digest that vouches for every row.

Each group of rows has a tree over its leaves in order, and the groups' roots have a
tree above them.  A row's proof is the list of nodes beside its path, from which
anyone who knows the root can check the row alone.

Proofs of neighbouring rows share almost all their nodes.  Leaves are therefore
dealt out in blocks that fill whole subtrees; a block works out which nodes
outside it all its proofs need together, fetches each of them once, derives the inner ones
from its own leaves, and expands the single proofs locally.  A group of any size is
spread over as many blocks as it needs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxframe.llm.common import stored
from boxframe.operators.ranking import global_row_number

FAN = 8  # nodes under one
ROOTS = "tree bigint, i bigint, n bigint, digest string"
PROOFS = "row bigint, subroot string, root string, proof_sha256 string, folded_root string"


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row in lower-case hex: every value with its length in bytes before it, and ``-`` for a null."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def _hash(text: str) -> str:
    return sha256(text.encode("ascii")).hexdigest()


def _sizes(n: int) -> Iterator[int]:
    """How many nodes each level of a tree over ``n`` leaves has, while there are several."""
    while n > 1:
        yield n
        n = -(-n // FAN)


def _subtree(leaves: list[str], n: int, depth: int) -> list[list[str]]:
    """Up to ``depth`` levels above one block's ``leaves``, in a tree over ``n`` leaves."""
    levels = [leaves]
    for _ in list(_sizes(n))[:depth]:
        below = levels[-1]
        levels.append([_hash("".join(below[at:at + FAN])) for at in range(0, len(below), FAN)])
    return levels


def _block_root(depth: int):
    def root(rows: pd.DataFrame) -> pd.DataFrame:
        leaves, n = rows.sort_values("i")["leaf"].tolist(), int(rows["n"].iloc[0])
        return pd.DataFrame({"tree": rows["tree"].iloc[:1], "i": rows["block"].iloc[:1], "n": -(-n // FAN ** depth),
                             "digest": _subtree(leaves, n, depth)[-1][0]})

    return root


def _expand(trees: int, depth: int):
    """All proofs of a block from its leaves and the nodes that it fetched."""
    def steps(kind: str, place: int, n: int, fetched: dict) -> list[tuple[str, str]]:
        """The fetched nodes before and after the path, level by level."""
        found = []
        for level, size in enumerate(_sizes(n)):
            first = place // FAN * FAN
            run = range(first, min(first + FAN, size))
            found.append(("".join(fetched[kind, level, i] for i in run if i < place),
                          "".join(fetched[kind, level, i] for i in run if i > place)))
            place //= FAN
        return found

    def fold(digest: str, path: list[tuple[str, str]]) -> str:
        for before, after in path:
            digest = _hash(before + digest + after)
        return digest

    def expand(rows: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("i")
        n, tree, block = (int(rows[c].iloc[0]) for c in ("n", "tree", "block"))
        fetched = dict(zip(zip(nodes["kind"], nodes["level"], nodes["i"]), nodes["digest"]))
        levels = _subtree(rows["leaf"].tolist(), n, depth)
        above = steps("block", block, -(-n // FAN ** depth), fetched)
        top = steps("tree", tree, trees, fetched)
        subroot = fold(levels[-1][0], above)
        root = fold(subroot, top)
        shared = "".join(before + after for before, after in above + top)
        proofs, folded = [], []
        for place, found in enumerate(rows["found"]):
            path = []
            for level in levels[:-1]:
                first = place // FAN * FAN
                path.append(("".join(level[first:place]), "".join(level[place + 1:first + FAN])))
                place //= FAN
            proofs.append(_hash("".join(before + after for before, after in path) + shared))
            folded.append(fold(found, path + above + top))
        return pd.DataFrame({"row": rows["row"], "subroot": subroot, "root": root, "proof_sha256": proofs,
                             "folded_root": folded})

    return expand


def _levels(nodes: DataFrame, most: int) -> list[DataFrame]:
    """``nodes`` (tree, i, n, digest) and the levels above them, in trees of at most ``most`` nodes."""
    levels = [nodes]
    for _ in _sizes(most):
        run = F.array_sort(F.collect_list(F.struct("i", "digest")))
        above = levels[-1].where("n > 1").groupBy("tree", F.expr(f"i div {FAN}").alias("run"), "n").agg(run.alias("nodes"))
        levels.append(above.select(
            "tree", F.col("run").alias("i"), F.expr(f"(n + {FAN - 1}) div {FAN}").alias("n"),
            F.sha2(F.array_join(F.transform("nodes", lambda x: x["digest"]), ""), 256).alias("digest")))
    return levels


def _beside(blocks: DataFrame, kind: str, levels: list[DataFrame], place: str, n: Column) -> DataFrame | None:
    """Each block's nodes beside its path through ``levels``, where its path starts at ``place`` of ``n``."""
    found = None
    for level, nodes in enumerate(levels[:-1]):
        width = FAN ** level
        own, size = F.expr(f"{place} div {width}"), F.floor((n + (width - 1)) / width)
        first = F.expr(f"{place} div {width * FAN} * {FAN}")
        run = F.sequence(first, F.least(first + (FAN - 1), size - 1))
        wanted = blocks.where(size > 1).select(
            "tree", "block", (F.col("tree") if kind == "block" else F.lit(0)).cast("long").alias("of"),
            F.explode(F.filter(run, lambda i: i != own)).alias("i"))
        some = wanted.join(nodes.select(F.col("tree").alias("of"), "i", "digest"), ["of", "i"]).select(
            "tree", "block", F.lit(kind).alias("kind"), F.lit(level).alias("level"), "i", "digest")
        found = some if found is None else found.unionByName(some)
    return found


def prove_rows(rows: DataFrame, group: str, order: str, depth: int = 4) -> DataFrame:
    """Prove every row of ``rows``, which has ``group``, ``order``, leaf and found: the
    digests of the row as the manifest has it and as it is found now.

    Adds subroot (the root of the group's tree), root, proof_sha256 (digest of the proof's nodes),
    folded_root (what found and the proof give) and verified (whether that is the root).
    Within a group, leaves stand by ``order`` and then by digest, nulls first; a null
    group is one of its own and comes first.  Equal rows get a leaf each; an empty table
    gives an empty one; other columns are kept, but for those of these names.  A block has
    up to 8 ** ``depth`` leaves, and so many meet in a task at once."""
    spark = rows.sparkSession
    added = ["subroot", "root", "proof_sha256", "folded_root", "verified"]
    kept = [c for c in rows.columns if c not in added]
    whole = rows.select(F.struct(*kept).alias("own"), F.col(group).alias("tree_key"), F.col(order).alias("leaf_key"),
                        "leaf", "found")
    placed = global_row_number(whole, ["leaf_key", "leaf", "found"], name="i", start=0, group=["tree_key"])
    placed = stored(placed.withColumn("row", F.monotonically_increasing_id()), "leaves")
    trees = placed.groupBy("tree_key").agg(F.count(F.lit(1)).alias("n"))
    trees = stored(global_row_number(trees, ["tree_key"], name="tree", start=0), "trees")
    leaves = placed.join(trees.withColumnRenamed("tree_key", "key"), F.col("tree_key").eqNullSafe(F.col("key"))).select(
        "tree", F.expr(f"i div {FAN ** depth}").alias("block"), "i", "n", "row", "leaf", "found")
    blocks = stored(leaves.select("tree", "block", "i", "n", "leaf").groupBy("tree", "block")
                    .applyInPandas(_block_root(depth), ROOTS), "blocks")
    tallest, n_trees = trees.agg(F.max("n"), F.count(F.lit(1))).first()
    levels = _levels(blocks, -(-(tallest or 0) // FAN ** depth))
    subroots = levels[0].where("n = 1")
    for level in levels[1:]:
        subroots = subroots.unionByName(level.where("n = 1"))
    top = _levels(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("i"),
                                  F.lit(n_trees).cast("long").alias("n"), "digest"), n_trees)
    paths = blocks.select("tree", F.col("i").alias("block"), "n")
    nodes = [found for found in (_beside(paths, "block", levels, "block", F.col("n")),
                                 _beside(paths, "tree", top, "tree", F.lit(n_trees))) if found is not None]
    fetched = (nodes[0] if len(nodes) == 1 else nodes[0].unionByName(nodes[1])) if nodes else spark.createDataFrame(
        [], "tree bigint, block bigint, kind string, level int, i bigint, digest string")
    proofs = leaves.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInPandas(_expand(n_trees, depth), PROOFS)
    return placed.select("row", "own").join(proofs, "row").select(
        *[F.col("own")[c].alias(c) for c in kept], *added[:-1], (F.col("folded_root") == F.col("root")).alias("verified"))
