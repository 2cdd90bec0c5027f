"""Lasting changes of level in many short series."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Values in a run at least, and what a break costs beside the squared deviations.
SHORTEST, PENALTY = 3, 0.5
TIE = 1e-9


def level_breaks(values: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> tuple[int, ...]:
    """Where the runs begin, but the first, that deviate least from their means.

    Of equally good divisions the one with fewer breaks counts, then the one
    whose first different break is earlier.
    """
    n = len(values)
    shifted = values - values.mean() if n else values  # keeps the squares small
    total, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (shifted, shifted**2))
    cost = np.full(n + 1, np.inf)
    cost[0], breaks = -penalty, [()] * (n + 1)
    for end in range(shortest, n + 1):
        begin = np.arange(end - shortest + 1)
        run = squares[end] - squares[begin] - (total[end] - total[begin]) ** 2 / (end - begin)
        whole = cost[begin] + penalty + np.maximum(run, 0)
        cost[end] = whole.min()
        ties = np.flatnonzero(whole <= cost[end] + TIE)
        breaks[end] = min(((*breaks[b], int(b)) if b else () for b in ties), key=lambda s: (len(s), s))
    return breaks[n] if n >= 2 * shortest else ()


def series_breaks(points: DataFrame, keys: list[str], at: str, value: str) -> DataFrame:
    """One row for each break: *keys*, ``at``, ``before`` (the last point of the old run) and both mean levels.

    *points* has one *value* for each key and *at*, so a series is as long as
    there are dates.
    """
    series = (points.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(F.col(at).alias("at"), F.col(value).alias("value")))).alias("s"))
              .where(F.size("s") >= 2 * SHORTEST).select(*keys, F.col("s.at").alias("at"), F.col("s.value").alias("value")))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                *key, at, value = row
                value = np.asarray(value, dtype=np.float64)
                edges = (0, *level_breaks(value), len(value))
                for a, b, c in zip(edges, edges[1:], edges[2:]):
                    out.append((*key, at[b], at[b - 1], value[a:b].mean(), value[b:c].mean()))
            yield pd.DataFrame(out, columns=[*keys, "at", "before", "level_before", "level_after"])

    kinds = ", ".join(f"{k} {points.schema[k].dataType.simpleString()}" for k in keys)
    when = points.schema[at].dataType.simpleString()
    return series.mapInPandas(find, f"{kinds}, at {when}, before {when}, level_before double, level_after double")
