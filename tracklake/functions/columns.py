"""Column expressions shared by every job.

Each function takes and returns a ``Column`` built from Spark's own
functions, so all of them stay inside whole-stage code generation and
behave the same whether ANSI mode is on or off.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A chart counter read leniently: optional white space, optional sign,
# digits, an optional '.' with digits (dropped), optional white space.
LENIENT_INTEGER_PATTERN = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"

# Text format of timestamps in index documents: ISO-8601, UTC, no zone.
ISO_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Snapshot dates are written as yyyyMMdd text.
SNAPSHOT_KEY_FORMAT = "yyyyMMdd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: Column | str) -> Column:
    """Key used to match names across feeds.

    Leading and trailing ASCII spaces are removed (tabs and other white
    space stay), then the text is lower-cased with Spark's full Unicode
    mapping.  NULL stays NULL, so it never equals anything in a join.
    """
    return F.lower(F.trim(_col(c)))


def lenient_long(c: Column | str) -> Column:
    """Read a text counter as a 64-bit integer.

    ``' 12 '`` gives 12, ``'12.7'`` gives 12 and ``'-3'`` gives -3, while
    ``''``, ``'1,234'``, ``'n/a'``, NULL and values beyond 64 bits give
    NULL.  ``try_cast`` keeps this identical under ANSI mode.
    """
    digits = F.regexp_extract(_col(c).cast("string"), LENIENT_INTEGER_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("long"))



def first_artist(field: str, artists: str = "artists") -> Column:
    """One field of the first credited artist; NULL for a NULL or empty array.

    Taking the field's array first (``artists.name``) and then its first
    element lets Parquet scans read only that leaf of the nested records.
    """
    return F.get(F.col(f"{artists}.{field}"), 0)


def image_by_size(images: Column | str, size: str = "extralarge") -> Column:
    """``#text`` of the first image whose ``size`` equals *size*."""
    matching = F.filter(_col(images), lambda i: i["size"] == F.lit(size))
    return F.get(matching, 0)["#text"]


def image_by_height(images: Column | str, min_height: int = 300) -> Column:
    """``url`` of the first image at least *min_height* tall.

    The first qualifying element wins, not the largest; a NULL height
    never qualifies.
    """
    matching = F.filter(_col(images), lambda i: i["height"] >= F.lit(min_height))
    return F.get(matching, 0)["url"]


def market_count(markets: Column | str, if_null: int = -1) -> Column:
    """Element count of a market array, repeats included; *if_null* for NULL."""
    return F.coalesce(F.array_size(_col(markets)), F.lit(if_null)).cast("int")


def dual_score(plays: Column | str, popularity: Column | str) -> Column:
    """Plays times popularity; NULL when either is NULL or on overflow."""
    return F.try_multiply(_col(plays), _col(popularity))


def duration_minutes(ms: Column | str) -> Column:
    """Milliseconds as minutes, rounded half up to two decimals."""
    return F.round(_col(ms) / F.lit(60000), 2)


def audit_time(as_of: _dt.datetime | None = None) -> Column:
    """One processing timestamp for a whole query.

    An explicit *as_of* makes reruns reproducible; without it the
    query's own start time is used (one value per query).
    """
    if as_of is None:
        return F.current_timestamp()
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    return F.lit(as_of).cast("timestamp")


def _utc_wall(ts: Column | str) -> Column:
    """A timestamp's wall-clock time in UTC, counted from the epoch so that no local clock change matters."""
    seconds = (F.unix_micros(_col(ts)).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def utc_text(ts: Column | str, fmt: str = ISO_MICROS_FORMAT) -> Column:
    """Format a timestamp as UTC wall-clock text, whatever the session zone."""
    return F.date_format(_utc_wall(ts), fmt)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session zone."""
    return F.to_date(_utc_wall(ts))


def iso_text(as_of: _dt.datetime) -> str:
    """ISO-8601 UTC text of one instant, without zone suffix."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    return as_of.astimezone(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")



def snapshot_key(day: Column | str) -> Column:
    """The ``yyyyMMdd`` key of a run date (a DATE or TIMESTAMP column)."""
    return F.date_format(_col(day), SNAPSHOT_KEY_FORMAT)


def run_day(dt: Column | str) -> Column:
    """A ``yyyyMMdd`` run date as a DATE."""
    return F.to_date(_col(dt), SNAPSHOT_KEY_FORMAT)
