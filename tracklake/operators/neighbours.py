"""Nearest neighbours of every vector: an index of cells, then exact ranking.

Cells around centres are fitted on a bounded sample of the vectors.  Every vector
is filed in the cell of its nearest centre and looks for neighbours in several
near cells; how many that takes is measured on the sample against all its
pairs.  Inside a cell, blocks of vectors are compared by matrix products, so a
full cell is shared by many tasks.  Cells are as large as a task can well hold,
as every vector is sent once to each cell that it looks into.  Equal vectors look
for their neighbours once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.sources import lake

#: Vectors that the cells are fitted on, about, and the share of their neighbours that a search must reach.
SAMPLE, RECALL = 8192, 0.97
#: Vectors in a cell on average, and in a block at most (about); most cells fit into one block.
CELL, BLOCK = 12288, 16384
#: Vectors of a block that are compared with another block at once.
STRIP = 256
ROUNDS = 10


def usable(v: Column) -> Column:
    """Does a vector have a direction: finite components without NULL, one of them not zero?"""
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def _units(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long vectors as rows of length one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_cells(sample: np.ndarray, cells: int, k: int) -> tuple[np.ndarray, int]:
    """Centres of *cells* cells, and how many near cells hold the *k* nearest of most vectors."""
    rng = np.random.default_rng(5)
    centres = sample[rng.choice(len(sample), cells, replace=False)]
    for _ in range(ROUNDS if cells > 1 else 0):
        own = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
    asked = rng.choice(len(sample), min(len(sample), 512), replace=False)
    near = sample[asked] @ sample.T
    near[np.arange(len(asked)), asked] = -2
    nearest = np.argsort(-near, axis=1)[:, :k]
    place = np.argsort(np.argsort(-(sample[asked] @ centres.T), axis=1), axis=1)  # of each cell, seen from each vector
    needed = np.take_along_axis(place, (sample @ centres.T).argmax(axis=1)[nearest], axis=1)
    return centres, int(np.quantile(needed, RECALL, method="higher")) + 1


def _search(filed: DataFrame, asking: DataFrame, k: int) -> DataFrame:
    """(node, other, similarity): the *k* nearest classes of *filed*, and equally near ones, in the cells that *asking* looks into."""
    def compare(table: pa.Table) -> pa.Table:
        node, asks = table["node"].to_numpy(), table["asks"].to_numpy()
        units = _units(table["vector"])
        asking, others = units[asks], units[~asks].T
        most = min(k, others.shape[1])
        best, similarity = np.empty((len(asking), most), int), np.empty((len(asking), most))
        for lo in range(0, len(asking) if most else 0, STRIP):
            similar = asking[lo:lo + STRIP] @ others
            best[lo:lo + STRIP] = np.argpartition(similar, -most, axis=1)[:, -most:]
            similarity[lo:lo + STRIP] = np.take_along_axis(similar, best[lo:lo + STRIP], axis=1)
        return pa.table({"node": np.repeat(node[asks], most), "other": node[~asks][best.ravel()], "similarity": similarity.ravel()})

    looking = asking.select("node", "vector", F.explode("near").alias("cell"))

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias(name))

    # One row for each cell, of which there are fewer than vectors in the sample.
    sizes = F.broadcast(blocks(filed, "files").join(blocks(looking, "questions"), "cell").checkpoint())

    def dealt(rows: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        return (rows.join(sizes, "cell").withColumn("_own", F.pmod(F.xxhash64("node"), own))
                .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
                .select("node", "vector", F.lit(asks).alias("asks"), "cell", F.col("_own").alias(own), F.col("_other").alias(other)))

    left = dealt(filed.select("node", "vector", "cell"), "files", "questions", False)
    right = dealt(looking, "questions", "files", True)
    found = left.unionByName(right).groupBy("cell", "files", "questions").applyInArrow(compare, "node long, other long, similarity double")
    place = F.rank().over(Window.partitionBy("node").orderBy(F.desc("similarity")))
    return found.withColumn("place", place).where(F.col("place") <= k).drop("place")


def _nearest_classes(classes: DataFrame, n: int, k: int) -> DataFrame:
    """(node, other, similarity) among classes whose vectors have one length; a class finds itself too."""
    share = min(1.0, SAMPLE / n)
    chosen = F.pmod(F.xxhash64("vector", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = _units(classes.where(chosen | F.lit(share == 1.0)).select("vector").toArrow()["vector"])
    centres, probes = fit_cells(sample, min(math.ceil(n / CELL), max(1, len(sample) // 16)), k)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                order = np.argsort(-(_units(batch.column("vector")) @ centres.T), axis=1)
                near = pa.FixedSizeListArray.from_arrays(pa.array(order[:, :probes].ravel(), pa.int32()), probes)
                yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("vector"), pa.array(order[:, 0], pa.int32()),
                                                  near.cast(pa.list_(pa.int32()))], ["node", "vector", "cell", "near"])

    kind = classes.schema["vector"].dataType.simpleString()
    filed = classes.select("node", "vector").mapInArrow(file, f"node long, vector {kind}, cell int, near array<int>").checkpoint()
    found = _search(filed, filed, k).checkpoint()
    # Vectors whose cells hold too few others look into all of them.
    short = found.groupBy("node").count().where(F.col("count") < min(k, n)).select("node").checkpoint()
    if probes < len(centres) and not short.isEmpty():
        everywhere = filed.join(short, "node").withColumn("near", F.sequence(F.lit(0), F.lit(len(centres) - 1)))
        found = found.join(short, "node", "left_anti").unionByName(_search(filed, everywhere, k))
    return found


def nearest(rows: DataFrame, vec_id: str, vector: str, k: int = 10) -> DataFrame:
    """(vec_id, neighbour_id, rank, similarity): the *k* most similar other rows of each of *rows*, by cosine.

    Only vectors of equal length are compared; those without a direction
    have no rows.  Most of what is returned belongs to the true neighbours
    (:data:`RECALL`); its similarities are exact.  Ties rank by id.
    """
    lake.shared_dir(rows.sparkSession)
    keyed = rows.where(usable(F.col(vector))).select(
        F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"), F.struct(F.xxhash64(vector), F.xxhash64(F.lit(1), vector)).alias("key"))
    # A class shows its k + 1 smallest ids, enough for its own members and for all others.
    first = Window.partitionBy("key").orderBy("vec_id")
    classes = (keyed.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1).groupBy("key")
               .agg(F.first("vector").alias("vector"), F.collect_list("vec_id").alias("ids"))
               .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    lengths = classes.groupBy(F.size("vector").alias("length")).count().collect()
    found = rows.sparkSession.createDataFrame([], "node long, other long, similarity double")
    for length, n in lengths:
        found = found.unionByName(_nearest_classes(classes.where(F.size("vector") == length), n, k + 1))

    shown = found.join(classes.select(F.col("node").alias("other"), F.explode("ids").alias("neighbour_id")), "other")
    order = [F.desc("similarity"), "neighbour_id"]
    best = shown.withColumn("n", F.row_number().over(Window.partitionBy("node").orderBy(*order))).where(F.col("n") <= k + 1)
    own = keyed.select("vec_id", "key").join(classes.select("key", "node"), "key")
    pairs = own.join(best.select("node", "neighbour_id", "similarity"), "node").where(F.col("vec_id") != F.col("neighbour_id"))
    rank = F.row_number().over(Window.partitionBy("vec_id").orderBy(*order))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("vec_id", "neighbour_id", "rank", "similarity")
