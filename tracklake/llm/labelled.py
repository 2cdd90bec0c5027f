"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts into which hashes of ids are dealt to sample them, far more than there are documents for each sampled one.
PARTS = 1 << 40


def fold(doc_id: Column | str, folds: int = 5) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo *folds*."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(text, label): the *rows* labelled documents outside fold 0 with the lowest hashes of their ids.

    Rows without an id or a label are left out.  The choice is the same
    whenever it is computed.  The chosen labels are bounded by *rows* and
    therefore broadcast, so no text is shuffled.
    """
    known = labels.where(F.col(label).isNotNull() & (fold(doc_id) != 0)).select(
        F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("label"))
    part = F.pmod(F.xxhash64("_id"), F.lit(PARTS))
    share = 1.5 * rows / max(known.count(), 1)
    if share < 1:  # leave most labels out before the rest is ordered
        known = known.where(part < int(PARTS * share))
    return (docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text"))
            .join(F.broadcast(known.orderBy(part, "_id", "label").limit(rows)), "_id").select("text", "label"))
