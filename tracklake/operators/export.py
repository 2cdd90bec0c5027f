"""Usage rows to search-index documents and bulk request text.

Documents are built and written by the executors: one JSON object per
usage row, an action line before it, the pair kept in one text row so
no file boundary can separate them.  Nothing is collected on the driver.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklake.sources import lake
from tracklake.functions.columns import iso_text, utc_text

JSON_OPTIONS = {"ignoreNullFields": "false"}


def document(df: DataFrame, as_of: _dt.datetime, exclude: tuple[str, ...] = ("dt",)) -> Column:
    """JSON text of a row: every column but *exclude*, then ``import_timestamp``.

    NULLs are written as null, integers stay integers and timestamps
    become ISO-8601 UTC text like the import time.
    """
    fields = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = utc_text(c)
        fields.append(c.alias(f.name))
    fields.append(F.lit(iso_text(as_of)).alias("import_timestamp"))
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def index_documents(df: DataFrame, index: str, as_of: _dt.datetime,
                    id_cols: list[str] | None = None) -> DataFrame:
    """One document per usage row: index_name, dt, [doc_id,] document.

    With *id_cols* each document gets a stable id, the JSON array of
    those columns' values, so reindexing a date replaces its documents.
    Without it documents have no id and a rerun appends again.
    """
    cols = [F.lit(index).alias("index_name"), F.col("dt")]
    if id_cols:
        cols.append(F.to_json(F.array(*[F.col(c).cast("string") for c in id_cols])).alias("doc_id"))
    cols.append(document(df, as_of).alias("document"))
    return df.select(*cols)


def action_line(index_name: Column, doc_id: Column | None = None) -> Column:
    """The bulk action line: ``{"index":{"_index":"<name>"}}`` (+ ``_id``)."""
    meta = [index_name.alias("_index")]
    if doc_id is not None:
        meta.append(doc_id.alias("_id"))
    return F.to_json(F.struct(F.struct(*meta).alias("index")))


def bulk_lines(docs: DataFrame) -> DataFrame:
    """Action line, newline and source line in one text value per document."""
    doc_id = F.col("doc_id") if "doc_id" in docs.columns else None
    line = F.concat(action_line(F.col("index_name"), doc_id), F.lit("\n"), F.col("document"))
    return docs.select("index_name", "dt", line.alias("line"))


def write_bulk(lines: DataFrame, path: str, index_name: str, dates: list[str]) -> dict[str, int]:
    """Write one index's bulk request text per date, from the executors.

    The text becomes the content of *dates*: a date without documents is
    emptied.  Returns the documents of each date (two lines of text each).
    """
    counts = lake.write_dated_counted(lines.select("line", "dt"), f"{path}/index_name={index_name}", dates, fmt="text")
    return {dt: n // 2 for dt, n in counts.items()}


def send_bulk(lines: DataFrame, transport_factory: Callable[[], Callable[[list[str]], None]],
              batch_size: int = 500) -> int:
    """Send bulk request text from the executors through a caller's transport.

    Each partition builds its own transport with *transport_factory* and
    sends its lines in batches of *batch_size* documents; an action and
    its source travel in one line, so no batch splits a pair.  Returns
    the number of documents sent (counted once per successful task).
    A retried task sends its partition again, so delivery is at least
    once: give documents ids when the index must not hold repeats.
    """
    sent = lines.sparkSession.sparkContext.accumulator(0)

    def send_partition(rows) -> None:
        send = transport_factory()
        batch: list[str] = []
        for row in rows:
            batch.append(row["line"])
            if len(batch) >= batch_size:
                send(batch)
                sent.add(len(batch))
                batch = []
        if batch:
            send(batch)
            sent.add(len(batch))

    lines.select("line").foreachPartition(send_partition)
    return sent.value


#: Answers of a transport for one document, and what they make of it.
BUSY = "busy"
OUTCOMES = {"ok": "indexed", "refused": "refused"}
SENT = "index_name string, dt string, document string, status string, attempts long"


def _send_until_answered(lines: list[str], send: Callable[[list[str]], list[str]], pause: float,
                         most: int) -> tuple[list[str], list[int]]:
    """Status and number of attempts of each line; busy ones are sent again, together and in order."""
    status, attempts = [""] * len(lines), [0] * len(lines)
    left = list(range(len(lines)))
    while left:
        answers = send([lines[i] for i in left])
        busy = []
        for i, answer in zip(left, answers, strict=True):
            attempts[i] += 1
            if answer == BUSY:
                busy.append(i)
            else:
                status[i] = OUTCOMES[answer]
        if busy:
            if attempts[busy[0]] >= most:
                raise TimeoutError(f"{len(busy)} documents still answered busy after {most} attempts")
            time.sleep(pause)
            pause = min(2 * pause, 60.0)
        left = busy
    return status, attempts


def send_documents(docs: DataFrame, transport_factory: Callable[[], Callable[[list[str]], list[str]]],
                   batch_size: int = 500, pause: float = 0.5, most: int = 20) -> DataFrame:
    """Send index documents from the executors; one row for each with its outcome.

    A transport takes a batch of bulk texts (action line and source line each)
    and answers for each of them ``ok``, ``refused`` or ``busy``.  Busy ones are
    sent again after a pause that doubles each time, before anything else; a
    document still busy after *most* attempts fails the task, so none is lost.
    Documents are sent whenever the result is computed, so write it before
    using it.  A retried task sends its documents again.
    """
    def send_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send = transport_factory()
        for batch in batches:
            for lo in range(0, len(batch), batch_size):
                part = batch.iloc[lo:lo + batch_size]
                status, attempts = _send_until_answered(part["line"].tolist(), send, pause, most)
                yield part.drop(columns="line").assign(status=status, attempts=attempts)

    line = F.concat(action_line(F.col("index_name")), F.lit("\n"), F.col("document"))
    return docs.select("index_name", "dt", "document", line.alias("line")).mapInPandas(send_partition, SENT)
