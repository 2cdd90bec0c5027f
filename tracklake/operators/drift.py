"""What the interfaces really send, compared with the declared record schemas."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklake.sources.responses import RECORD_TYPES, parsed, record_array

FIELDS = "array<struct<path:string,json_type:string>>"
JSON_TYPES = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}
DECLARED_TYPES = {T.StringType: "string", T.LongType: "number", T.BooleanType: "boolean", T.StructType: "object",
                  T.ArrayType: "array"}


def json_fields(text: str) -> set[tuple[str, str]]:
    """Every (path, JSON type) inside a JSON object; ``[]`` in a path stands for the elements of an array."""
    found, left = set(), [("", json.loads(text))]
    while left:
        path, value = left.pop()
        if isinstance(value, dict):
            inside = [(f"{path}.{name}" if path else name, v) for name, v in value.items()]
        else:
            inside = [(f"{path}[]", v) for v in value]
        found.update((p, JSON_TYPES[type(v)]) for p, v in inside)
        left += [(p, v) for p, v in inside if isinstance(v, (dict, list))]
    return found


def declared_fields(data_type: T.DataType, path: str = "") -> Iterator[tuple[str, str]]:
    """Every (path, JSON type) that a declared type allows."""
    if isinstance(data_type, T.StructType):
        inside = [(f"{path}.{f.name}" if path else f.name, f.dataType) for f in data_type.fields]
    elif isinstance(data_type, T.ArrayType):
        inside = [(f"{path}[]", data_type.elementType)]
    else:
        return
    for p, t in inside:
        yield p, DECLARED_TYPES[type(t)]
        yield from declared_fields(t, p)


def _fields(record: Column) -> Column:
    @F.pandas_udf(FIELDS)
    def fields(records: pd.Series) -> pd.Series:
        return pd.Series([[{"path": p, "json_type": t} for p, t in json_fields(r)] for r in records], dtype=object)

    return fields(record)


def schema_drift(spark: SparkSession, pages: dict[str, DataFrame]) -> DataFrame:
    """Fields and types in the records of each feed's pages, and whether they depart from its declared records.

    Every stored copy of a page counts.  A NULL in a declared field is no
    departure.  Bodies that aren't valid JSON, and elements that aren't
    objects, have no fields.
    """
    found = None
    for feed, of_feed in pages.items():
        records = of_feed.select("dt", F.explode(record_array(parsed("body"), feed)).alias("record")).where(
            F.schema_of_variant("record").startswith("OBJECT"))
        fields = records.select(F.lit(feed).alias("feed"), "dt", F.explode(_fields(F.to_json("record"))).alias("field"))
        found = fields if found is None else found.unionByName(fields)
    declared = spark.createDataFrame([(feed, *f) for feed in pages for f in declared_fields(RECORD_TYPES[feed])],
                                     "feed string, path string, declared string")
    kinds = found.groupBy("feed", "field.path", "field.json_type").agg(
        F.count(F.lit(1)).alias("records"), F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
    departs = F.col("declared").isNull() | (
        (F.col("json_type") != "null") & (F.col("json_type") != F.col("declared")))
    return kinds.join(declared, ["feed", "path"], "left").select(
        "feed", "path", "json_type", "records", "first_dt", "last_dt", departs.alias("drift"))
