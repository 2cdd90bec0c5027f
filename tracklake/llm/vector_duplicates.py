"""Near-duplicates among vectors: links by cosine, and the groups that they form.

1. Equal vectors are one class from the start.
2. Binary codes (:mod:`tracklake.llm.binary_codes`) are learned on a bounded
   sample.  Every class goes into one cell of each table, and vectors that
   share a cell are compared by the cosine of the original vectors, cell by
   cell as a product of two blocks.  A pair counts in the first table that
   brings it together.  Only counts and a spanning star of each linked group
   leave a cell, never its pairs.  A cell with many vectors is dealt out as
   pairs of blocks.
3. Groups that hold a good part of all rows would make such cells grow with the
   square of the table.  They show up in the sample as balls so small that all
   their members are linked.  How any other vector stands to a ball follows from its
   angle to the centre; a ball for which that fails for even one vector isn't used.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.binary_codes import Balls, Tables, find_balls, fit_tables, unit
from tracklake.llm.order import small
from tracklake.operators.graph import connected_components
from tracklake.sources import lake

#: Vectors that the codes and the balls are learned from, about.
SAMPLE = 8192
#: Vectors of the sample that make a group worth a ball.
BALL_MEMBERS = 16
#: Vectors in a cell on average, and in a block at most (about).
CELL, BLOCK = 512, 1024
#: Share of the pairs right at the limit that meet in a cell; closer ones meet more often.
RECALL = 0.95
#: Angles this close to a limit (in radians) are left to the exact comparison.
MARGIN = 1e-6


def _usable(v: Column) -> Column:
    infinite = F.lit(float("inf"))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    return v.isNotNull() & finite & F.exists(v, lambda x: x != 0)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows or [np.empty(0)]), kind))


def _sound(classes: DataFrame, balls: Balls, link: float) -> Balls:
    """The balls to which every vector is either linked as a whole or not at all."""
    def unclear(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bad = np.zeros(len(balls.radii), dtype=bool)
        for batch in batches:
            if len(batch):
                angle = balls.angles(unit(_matrix(batch.column(0))))
                bad |= ((angle > np.maximum(balls.radii, link - balls.radii - MARGIN))
                        & (angle < link + balls.radii + MARGIN)).any(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(bad), pa.int32())], ["ball"])

    if not len(balls.radii):
        return balls
    bad = [r.ball for r in classes.select("vector").mapInArrow(unclear, "ball int").distinct().collect()]
    return balls.only(~np.isin(np.arange(len(balls.radii)), bad))


def _placed(classes: DataFrame, tables: Tables, balls: Balls, link: float) -> DataFrame:
    """(node, copies, ball, near, cells, vector): the ball of each class or its cells, and the balls it is linked to."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            units = unit(_matrix(batch.column("vector")))
            own, near = np.full(len(units), -1), [np.empty(0)] * len(units)
            if len(balls.radii):
                angle = balls.angles(units)
                inside = np.where(angle <= balls.radii, angle, np.inf)
                own = np.where(np.isfinite(inside.min(axis=1)), inside.argmin(axis=1), -1)
                close = angle <= np.maximum(balls.radii, link - balls.radii - MARGIN)
                close[np.arange(len(units))[own >= 0], own[own >= 0]] = False
                near = [np.flatnonzero(row) for row in close]
            cells = [c if b < 0 else c[:0] for c, b in zip(tables.cells(units), own)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("copies"), pa.array(own, pa.int32()), _lists(near, pa.int32()),
                 _lists(cells, pa.int64()), batch.column("vector")],
                ["node", "copies", "ball", "near", "cells", "vector"])

    kind = classes.schema["vector"].dataType.simpleString()
    return classes.select("node", "copies", "vector").mapInArrow(
        place, f"node long, copies long, ball int, near array<int>, cells array<long>, vector {kind}").checkpoint()


def _labels(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of *n* nodes the smallest node that the links *i*-*j* connect it with."""
    label = np.arange(n)
    while True:
        a, b = label[i], label[j]
        if (a == b).all():
            return label
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label != label[label]).any():
            label = label[label]


def _cell_links(placed: DataFrame, cosine: float) -> DataFrame:
    """(node, links, hub) for each class and cell with links: how many rows it is linked to, and a class of its group."""
    def compare(table: pa.Table) -> pa.Table:
        node, copies, block = (table[c].to_numpy() for c in ("node", "copies", "block"))
        cells = _matrix(table["cells"])
        at, same = int(table["at"][0].as_py()), table["low"][0] == table["high"][0]
        units = unit(_matrix(table["vector"]))
        rows, others = (np.arange(len(node)),) * 2 if same else (np.flatnonzero(block == b) for b in np.unique(block)[[0, -1]])
        i, j = np.nonzero(units[rows] @ units[others].T >= cosine)
        i, j = rows[i], others[j]
        keep = (i < j) if same else (i != j)
        i, j = i[keep], j[keep]
        new = ~(cells[i, :at] == cells[j, :at]).any(axis=1)
        i, j = i[new], j[new]
        links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
        found = np.flatnonzero(links)
        return pa.table({"node": node[found], "links": links[found].astype(np.int64),
                         "hub": node[_labels(len(node), i, j)[found]]})

    spread = placed.where(F.col("ball") < 0).select("node", "copies", "cells", "vector", F.posexplode("cells").alias("at", "cell"))
    crowded = (placed.select(F.posexplode("cells").alias("at", "cell")).groupBy("at", "cell").count()
               .where(F.col("count") > BLOCK).select("at", "cell", F.ceil(F.col("count") / BLOCK).alias("blocks")).checkpoint())
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = (spread.join(small(crowded), ["at", "cell"], "left")
             .withColumn("block", F.pmod(F.xxhash64("node"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("node", "copies", "cells", "vector", "at", "cell", "block",
                     F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    return dealt.groupBy("at", "cell", "low", "high").applyInArrow(compare, "node long, links long, hub long")


def _ball_links(placed: DataFrame) -> DataFrame:
    """(node, links, hub) for the members of balls and the classes linked to balls."""
    members = placed.where(F.col("ball") >= 0)
    sizes = members.groupBy("ball").agg(F.sum("copies").alias("size"), F.min("node").alias("hub"))
    linked = placed.select("node", "copies", F.explode("near").alias("ball"))
    outside = linked.groupBy("ball").agg(F.sum("copies").alias("outside"))
    # A ball takes several vectors of the sample, so there are few.
    balls = F.broadcast(sizes.join(outside, "ball", "left").checkpoint())
    own = members.join(balls, "ball").select(
        "node", (F.col("size") - F.col("copies") + F.coalesce("outside", F.lit(0))).alias("links"), "hub")
    in_ball = members.select("node").withColumn("member", F.lit(True))
    # What members are linked to outside their ball is counted above for the ball as a whole.
    beside = linked.join(balls, "ball").join(in_ball, "node", "left").select(
        "node", F.when(F.col("member"), 0).otherwise(F.col("size")).alias("links"), "hub")
    return own.unionByName(beside)


def _linked(classes: DataFrame, n: int, cosine: float) -> DataFrame:
    """(node, links, hub) of classes whose vectors have one length."""
    share = min(1.0, SAMPLE / n)
    chosen = F.pmod(F.xxhash64("vector", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = unit(_matrix(classes.where(chosen | F.lit(share == 1.0)).select("vector").toArrow()["vector"]))
    link = math.acos(cosine)
    balls = _sound(classes, find_balls(sample, link, BALL_MEMBERS), link)
    tables = fit_tables(sample, max(0, math.ceil(math.log2(n / CELL))), cosine, RECALL)
    placed = _placed(classes, tables, balls, link)
    found = _cell_links(placed, cosine)
    return found.unionByName(_ball_links(placed)) if len(balls.radii) else found


def duplicate_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id): one row for each of *rows*.

    ``n_links`` counts the other rows whose vector has a cosine of at least
    *cosine* with this one, ``component_id`` is the smallest id reachable over
    links.  Vectors that are NULL, empty or zero, or that hold NULL or
    non-finite components, are linked with nothing, and neither are vectors of
    different lengths.  Repeated rows are linked like any equal vectors.  No
    pair below *cosine* is linked; of the pairs right at it, the share
    :data:`RECALL` is found, and nearly all of the closer ones.
    """
    lake.shared_dir(rows.sparkSession)
    v = F.col(vector)
    # Two hashes of 64 bits stand for a vector when rows look for their class.
    keyed = rows.select(F.col(vec_id).alias("vec_id"), v.alias("vector"), _usable(v).alias("usable"))
    named = F.when(F.coalesce("usable", F.lit(False)), F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")))
    keyed = keyed.withColumn("key", named)
    classes = (keyed.where(F.col("key").isNotNull()).groupBy("key")
               .agg(F.first("vector").alias("vector"), F.min("vec_id").alias("lowest"), F.count(F.lit(1)).alias("copies"))
               .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    lengths = classes.groupBy(F.size("vector").alias("length")).count().collect()
    found = rows.sparkSession.createDataFrame([], "node long, links long, hub long")
    for length, n in lengths:
        found = found.unionByName(_linked(classes.where(F.size("vector") == length), n, cosine))
    found = found.checkpoint()

    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    ends = found.select("node").union(found.select("hub")).distinct()
    groups = connected_components(ends, found.select(F.col("node").alias("src"), F.col("hub").alias("dst")))
    groups = groups.join(classes.select("node", "lowest"), "node").checkpoint()
    lowest = groups.groupBy("component").agg(F.min("lowest").alias("reachable"))
    named = groups.join(lowest, "component").join(counts, "node").select("node", "links", "reachable")
    answers = classes.join(named, "node", "left").select(
        "key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("reachable", "lowest").alias("component_id"))
    return keyed.select("vec_id", "key").join(answers, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
