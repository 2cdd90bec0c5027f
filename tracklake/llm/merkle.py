"""Merkle manifest of a dataset: one digest for the whole, and a proof for every row.

The rows of each group (a language, say) are the leaves of a tree whose nodes
hash up to eight children; the groups' roots are the leaves of a last tree.  A
proof lists the digests beside the path from a leaf to the root, so one row can
be checked against the root without any of the others.

The proofs come from pointer jumping.  Every inner node starts with a pointer to
its parent and the digests beside it there.  Joining the table with itself
appends the segment of the node pointed to and takes over its pointer, which
doubles the distance covered, so after a few joins every node points to the
root.  The leaves, most of the tree by far, take one last step to their parents
and never move between tasks with a whole proof.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.order import numbered, small
from tracklake.sources import lake

FAN_OUT = 8
#: Nodes near the root up to which a doubling step broadcasts them; their segments hold under 4 KB each.
BROADCAST_NODES = 4096
#: The tree over the groups' roots; the groups' own trees are numbered from 0.
TOP = -1


def row_digest(*values: Column) -> Column:
    """SHA-256 in hexadecimal digits of a row's values.

    A value counts as its length in UTF-8 bytes, a colon and its text, a NULL
    as a hyphen, so no two different rows give the same input.
    """
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to with the digests of its proof."""
    return F.aggregate(proof, leaf, lambda h, step: F.sha2(F.concat(step["left"], h, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's level up and from left to right."""
    return F.sha2(F.array_join(F.flatten(F.transform(proof, lambda s: F.array(s["left"], s["right"]))), ""), 256)


def _key(tree: Column, level: Column, pos: Column) -> Column:
    return F.struct(tree.cast("long").alias("tree"), level.cast("int").alias("level"), pos.cast("long").alias("pos"))


def _runs(nodes: DataFrame, *more: str) -> DataFrame:
    """Consecutive nodes that share a parent: (tree, n, pos) of the parent and its children in order."""
    return (nodes.groupBy("tree", F.ceil(F.col("n") / FAN_OUT).alias("n"), F.floor(F.col("pos") / FAN_OUT).alias("parent"))
            .agg(F.array_sort(F.collect_list(F.struct("pos", "digest", *more))).alias("members"))
            .withColumnRenamed("parent", "pos").checkpoint())


def _parents(runs: DataFrame, level: int) -> DataFrame:
    return runs.select("tree", "n", "pos", F.sha2(F.array_join("members.digest", ""), 256).alias("digest"),
                       _key(F.col("tree"), F.lit(level), F.col("pos")).alias("node"))


def _beside(place: Column) -> Column:
    """The digests left and right of the member at *place* of a run."""
    digests = F.col("members.digest")
    return F.struct(F.array_join(F.slice(digests, F.lit(1), place), "").alias("left"),
                    F.array_join(F.slice(digests, place + 2, F.lit(FAN_OUT)), "").alias("right"))


def _climb(nodes: DataFrame, first: int = 0) -> tuple[DataFrame, list[DataFrame]]:
    """Build trees over *nodes* (tree, n, pos, digest, node) upwards.

    Returns the roots and, for each level, the pointers (node, up, path).
    """
    most = nodes.agg(F.max("n")).first()[0] or 0
    roots, pointers, level = [nodes.where(F.col("n") == 1)], [], first
    while most > 1:
        runs, level = _runs(nodes.where(F.col("n") > 1), "node"), level + 1
        up = _key(F.col("tree"), F.lit(level), F.col("pos"))
        pointers.append(runs.select("members", up.alias("up"), F.posexplode("members").alias("place", "member"))
                        .select("member.node", "up", F.array(_beside(F.col("place"))).alias("path")))
        nodes, most = _parents(runs, level), -(-most // FAN_OUT)
        roots.append(nodes.where(F.col("n") == 1))
    return reduce(DataFrame.unionByName, roots), pointers


def _to_root(pointers: DataFrame, height: int) -> DataFrame:
    """Double the distance that each pointer covers until all of them end at the root."""
    reach = 1
    while reach < height:
        # Only nodes that far up can be pointed to; the others are most of the table.
        ahead = pointers.where((F.col("node.level") > reach) | F.col("upper")).select(
            F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("more"))
        pointers = (pointers.join(small(ahead, BROADCAST_NODES), "up", "left")
                    .select("node", F.coalesce("next", "up").alias("up"), "upper",
                            F.when(F.col("more").isNull(), F.col("path")).otherwise(F.concat("path", "more")).alias("path"))
                    .checkpoint())
        reach *= 2
    return pointers


def manifest(rows: DataFrame, fields: list[str], group: str = "lang", order: str = "doc_id",
             keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row for each of *rows*: the columns *keep*, ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``leaf`` is the digest of the columns *fields*.  The leaves of a *group*
    (NULL is one) stand in the order of the column *order*, with ties in that
    of their digests; the groups are ordered by their bytes, NULL first.
    ``proof`` has a (left, right) pair of joined digests for each level.
    Repeated rows are leaves of their own, a lone row is its own root, and an
    empty table gives no rows.
    """
    lake.shared_dir(rows.sparkSession)
    leaves = rows.select(F.col(group).alias("group"), F.col(order).alias("order"),
                         row_digest(*map(F.col, fields)).alias("digest"), F.struct(*keep).alias("kept")).checkpoint()
    leaves = numbered(leaves, "group", "order", "digest")
    groups = numbered(leaves.groupBy("group").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")),
                      "first", at="tree").checkpoint()
    listed = small(groups.withColumnRenamed("group", "of"))
    leaves = leaves.join(listed, F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", "n", (F.col("at") - F.col("first")).alias("pos"), "digest", "kept")

    runs = _runs(leaves.where(F.col("n") > 1), "kept")
    lone = leaves.where(F.col("n") == 1).select("tree", "digest", "kept").checkpoint()
    alone = lone.select("tree", F.lit(1).cast("long").alias("n"), F.lit(0).cast("long").alias("pos"), "digest",
                        _key(F.col("tree"), F.lit(0), F.lit(0)).alias("node"))
    subroots, pointers = _climb(_parents(runs, 1).unionByName(alone), first=1)
    subroots = subroots.select("tree", "digest", "node").checkpoint()
    top = subroots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(groups.count()).cast("long").alias("n"),
                          F.col("tree").alias("pos"), "digest", "node")
    roots, upper = _climb(top)
    root = roots.select("digest").first()

    height = len(pointers) + len(upper)
    parts = ([p.withColumn("upper", F.lit(False)) for p in pointers] + [p.withColumn("upper", F.lit(True)) for p in upper])
    none = subroots.limit(0).select("node", F.col("node").alias("up"), F.array(F.struct(
        F.lit("").alias("left"), F.lit("").alias("right"))).alias("path"), F.lit(False).alias("upper"))
    paths = _to_root(reduce(DataFrame.unionByName, parts, none).checkpoint(), height).select("node", F.col("path").alias("above"))

    inner = runs.select("tree", "members", _key(F.col("tree"), F.lit(1), F.col("pos")).alias("node"))
    single = lone.select("tree", F.array(F.struct(F.lit(0).cast("long").alias("pos"), "digest", "kept")).alias("members"),
                         _key(F.col("tree"), F.lit(0), F.lit(0)).alias("node"))
    found = (inner.unionByName(single).join(paths, "node", "left")
             .join(small(subroots.select("tree", F.col("digest").alias("subroot"))), "tree")
             .select("node", "members", "above", "subroot", F.posexplode("members").alias("place", "member")))
    steps = F.when(F.col("node.level") == 1, F.array(_beside(F.col("place")))).otherwise(F.array())
    return found.select("member.kept.*", F.col("member.digest").alias("leaf"), "subroot",
                        F.lit(root[0] if root else None).cast("string").alias("root"),
                        F.concat(steps, F.coalesce("above", F.array())).alias("proof"))
