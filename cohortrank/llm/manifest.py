"""A Merkle manifest of a dataset: one root hash for all rows, and a proof for each of them.

Every row has a leaf hash. Nodes are hashed pair by pair up to one root per tree, and the
roots of the trees likewise up to one for all. With the hashes beside its way up, its
proof, a row can be checked against the root alone.

Blocks of `WIDTH` nodes are hashed at once. A block keeps each of its levels as one string
of hashes in hexadecimal. As all have one width, substrings give the parents' input, and
those that flank a node are its part of the proof. The blocks' own roots are the nodes of
the next pass, so a few passes do for any number of rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrank.llm.stored import passing_tables, stored
from cohortrank.operators.ranking import rank_within

DIGEST = 64  # hexadecimal digits of a hash
HEIGHT = 8
WIDTH = 2 ** HEIGHT
PATH = "array<struct<left:string,right:string>>"


def leaf_hash(columns: list[Column | str]) -> Column:
    """SHA-256 of a row's values: `-` for null, else the value's length in UTF-8 bytes, a colon and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf hash leads to along a `path`; it is the true one only if the leaf is."""
    return F.aggregate(path, leaf, lambda h, step: F.sha2(F.concat(step["left"], h, step["right"]), 256))


def proof_hash(path: Column) -> Column:
    """SHA-256 of all hashes of a `path`, from the leaf's level to the root's, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _parents(level: Column) -> Column:
    pairs = F.sequence(F.lit(0), F.expr("0") + F.ceil(F.length(level) / (2 * DIGEST)).cast("int") - 1)
    return F.array_join(F.transform(pairs, lambda i: F.sha2(F.substring(level, i * 2 * DIGEST + 1, F.lit(2 * DIGEST)), 256)), "")


def _beside(levels: Column, place: Column) -> Column:
    """For each level below the block's root, the hashes left and right of the node above `place` in its pair."""
    def step(level: Column, height: Column) -> Column:
        node = F.floor(place / F.pow(F.lit(2), height)).cast("int")
        odd = node % 2
        return F.struct(F.substring(level, (node - 1) * DIGEST + 1, odd * DIGEST).alias("left"),
                        F.substring(level, (node + 1) * DIGEST + 1, (1 - odd) * DIGEST).alias("right"))
    return F.transform(F.slice(levels, 1, F.size(levels) - 1), step)


def _blocks(nodes: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Blocks of `nodes` (`tree`, `place` from 0, `size` of the tree, `node`, other columns) with `levels`, `above`, `root`."""
    members = F.array_sort(F.collect_list(F.struct("place", *[c for c in nodes.columns if c not in ("tree", "place", "size")])))
    blocks = (nodes.groupBy("tree", "size", F.floor(F.col("place") / WIDTH).alias("block")).agg(members.alias("members"))
              .withColumn("level", F.array_join(F.col("members")["node"], "")))
    height = F.least(F.lit(HEIGHT), F.ceil(F.log2("size")).cast("int"))
    steps = F.when(height > 0, F.sequence(F.lit(1), height)).otherwise(F.array().cast("array<int>"))
    levels = F.aggregate(steps, F.array("level").cast("array<string>"),
                         lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1)))))
    blocks = store(blocks.select("tree", "size", "block", "members", levels.alias("levels")), "blocks")
    top = F.element_at("levels", -1)
    if not blocks.where("block > 0").limit(1).count():
        return blocks.select("tree", "members", "levels", F.array().cast(PATH).alias("above"), top.alias("root"))
    parents = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / WIDTH).alias("size"), top.alias("node"))
    above = _paths(_blocks(parents, store)).select("tree", F.col("place").alias("block"), F.col("path").alias("above"), "root")
    return blocks.join(above, ["tree", "block"]).select("tree", "members", "levels", "above", "root")


def _paths(blocks: DataFrame) -> DataFrame:
    """The members of `blocks` with their `path` to the `root`."""
    rows = blocks.select("*", F.explode("members").alias("row"))
    path = F.concat(_beside(F.col("levels"), F.col("row.place") % WIDTH), F.col("above"))
    return rows.select("tree", "row.*", path.alias("path"), "root")


def _numbered(rows: DataFrame, by: str, order: list[str], store: Callable) -> DataFrame:
    """`rows` with their `place` from 0 within each `by`, and its `size`."""
    ranked = rank_within(rows, [by], [F.col(c).asc_nulls_first() for c in order], "place", kind="long")
    sizes = store(rows.groupBy(by).agg(F.count("*").alias("size")), "sizes")
    return ranked.join(sizes, by).withColumn("place", F.col("place") - 1)


def manifest(rows: DataFrame, group: str, order: str) -> DataFrame:
    """`rows` with `subroot`, `root` and the `path` of each from its `leaf` to the root.

    `rows` has a `leaf` hash, a `group` and an `order` column; others stay. Each group is a
    tree over its rows in that order, null first; equal places go by leaf. Trees follow the
    group's text, null first, bytewise. Of a level's nodes each two neighbours are hashed
    together, an odd last one alone. A tree of one row has its leaf as root. No rows give no rows.
    """
    own = [c for c in rows.columns if c != "leaf"]
    with passing_tables(rows.sparkSession) as store:
        # a group's key starts with "=", so that of null sorts first and joins like any other
        tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
        nodes = store(rows.select(tree.alias("tree"), F.col(order).alias("by"), F.col("leaf").alias("node"),
                                  F.struct(*own).alias("own")), "leaves")
        blocks = store(_blocks(_numbered(nodes, "tree", ["by", "node"], store), store), "trees")
        roots = blocks.select(F.col("tree").alias("name"), F.col("root").alias("node"), F.lit("").alias("tree")).distinct()
        tops = _paths(_blocks(_numbered(roots, "tree", ["name", "node"], store), store))
        tops = tops.select(F.col("name").alias("tree"), F.col("path").alias("last"), F.col("root").alias("top"))
        blocks = stored(blocks.join(tops, "tree").select(
            "tree", "members", "levels", F.concat("above", "last").alias("above"),
            F.struct(F.col("root").alias("subroot"), F.col("top").alias("root")).alias("root")), "manifest")
    return _paths(blocks).select("own.*", F.col("node").alias("leaf"), "root.subroot", "root.root", "path")
