"""Column expressions for times, base64 and null-marked text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def base64_text(binary: Column) -> Column:
    """Padded standard base64 without the line breaks Spark inserts every 76 characters."""
    return F.regexp_replace(F.base64(binary), "[\\r\\n]", "")


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds as a timestamp, the fraction of a second dropped (toward zero)."""
    return F.timestamp_seconds(seconds.cast("long"))


def epoch_seconds(ts: Column) -> Column:
    """A timestamp as epoch seconds with microsecond fraction."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def time_label(ts: Column, session_zone: str = "UTC") -> Column:
    """``yyyyMMdd_HHmmss`` label of a timestamp in UTC, whatever the session time zone."""
    utc = ts if session_zone == "UTC" else F.to_utc_timestamp(ts, session_zone)
    return F.date_format(utc, "yyyyMMdd_HHmmss")


def utc_hour(ts: Column) -> Column:
    """The start of the UTC hour holding a timestamp, independent of the session time zone."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def null_marked(col: Column) -> Column:
    """Text of a value with null written as ``\\N``."""
    return F.coalesce(col.cast("string"), F.lit("\\N"))
