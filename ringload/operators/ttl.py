"""Time-to-live expiry of keyed-table rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def epoch_seconds(value: int | float | str | dt.datetime) -> int:
    """Epoch seconds of an ``as_of`` given as seconds, ISO text or datetime (UTC)."""
    if isinstance(value, (int, float)):
        return int(value)
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return int(value.timestamp())


def live_condition(
    df: DataFrame, write_time: str, ttl: int | None, as_of: int | str | dt.datetime
) -> Column:
    """``write_time + ttl > as_of``; a row exactly on the boundary has expired.

    ``write_time`` may hold epoch seconds or a timestamp. A TTL that is unset,
    zero or negative keeps every row. The comparison is against a constant,
    so Parquet scans can skip row groups whose write times are all too old.
    """
    if ttl is None or ttl <= 0:
        return F.lit(True)
    cutoff = epoch_seconds(as_of) - int(ttl)
    dtype = df.schema[write_time].dataType
    col = F.col(write_time)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        bound = dt.datetime.fromtimestamp(cutoff, dt.timezone.utc)
        if isinstance(dtype, T.TimestampNTZType):
            text = bound.strftime("%Y-%m-%d %H:%M:%S")
            return col > F.lit(text).cast(T.TimestampNTZType())
        return col > F.lit(bound.strftime("%Y-%m-%dT%H:%M:%SZ")).cast(T.TimestampType())
    return col > F.lit(cutoff)


def expire_by_ttl(
    df: DataFrame, write_time: str, ttl: int | None, as_of: int | str | dt.datetime
) -> DataFrame:
    """The rows still live at ``as_of``, copies kept."""
    return df.where(live_condition(df, write_time, ttl, as_of))
