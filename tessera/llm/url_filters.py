"""Filtering captures of web pages by dated lists of domains.

A list changes: a domain is blocked on one day and dropped from the list on another. Each
domain's dated entries become intervals in which they are valid, and a capture is judged by the
entries that were valid when it was fetched. A domain's entry holds for its subdomains too,
unless one of these has an entry of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Entries in the order in which the last of one moment is chosen: a drop ends what was there before.
ACTIONS = ("drop", "allow", "block")
LONGEST_HOST = 253
#: Intervals are looked up by domain and period, so that a domain with a long history is not compared as a whole.
PERIOD_DAYS = 90


def host(url: Column) -> Column:
    """The lower-cased host of a URL without its final dot; null where there is none or it is no possible name."""
    name = F.regexp_extract(F.lower(F.trim(url)), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    name = F.regexp_replace(name, r"\.$", "")
    return F.when((name != "") & (F.length(name) <= LONGEST_HOST), name)


def domains(name: Column) -> Column:
    """A host and all domains above it, each with its number of labels."""
    labels = F.split(name, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.struct(
        F.array_join(F.slice(labels, F.size(labels) - n + 1, n), ".").alias("domain"), n.alias("labels")))


def period(time: Column) -> Column:
    return F.floor(F.unix_date(time.cast("date")) / PERIOD_DAYS)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(domain, action, valid_from, valid_to) of dated entries (domain, action, dated); the last one stays open.

    Of several entries for one domain and moment the strictest counts. Entries without domain
    or date, or with an unknown action, are left out.
    """
    rank = F.array_position(F.array(*map(F.lit, ACTIONS)), F.col("action"))
    name = F.regexp_replace(F.lower(F.trim("domain")), r"^\.+|\.+$", "")
    strictest = entries.select(name.alias("domain"), "dated", rank.alias("rank")).where(
        "domain <> '' and dated is not null and rank > 0").groupBy("domain", "dated").agg(F.max("rank").alias("rank"))
    following = F.lead("dated").over(Window.partitionBy("domain").orderBy("dated"))
    return strictest.withColumn("valid_to", following).where("rank > 1").select(
        "domain", F.element_at(F.array(*map(F.lit, ACTIONS)), F.col("rank").cast("int")).alias("action"),
        F.col("dated").alias("valid_from"), "valid_to")


def filter_urls(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """``captures`` with a struct column ``listing``: domain, action and valid_from of the entry that decides, and ``kept``.

    A capture is kept unless the entry is a block. One without a host or a fetch time meets no
    entry. Hosts and times are judged once each, however many captures share them.
    """
    last = captures.agg(F.max(fetched)).first()[0]
    intervals = validity_intervals(entries)
    if last is not None:
        intervals = intervals.where(F.col("valid_from") <= F.lit(last))
        end = F.least(F.coalesce("valid_to", F.lit(last)), F.lit(last))
        intervals = intervals.withColumn("period", F.explode(F.sequence(period(F.col("valid_from")), period(end))))
    else:
        intervals = intervals.withColumn("period", F.lit(0).cast("bigint"))
    moments = captures.select(host(F.col(url)).alias("host"), F.col(fetched).alias("time")).where(
        "host is not null and time is not null").distinct()
    asked = moments.select("host", "time", F.explode(domains(F.col("host"))).alias("d")).select(
        "host", "time", "d.*", period(F.col("time")).alias("period"))
    valid = (F.col("time") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("time") < F.col("valid_to")))
    decided = asked.join(intervals, ["domain", "period"]).where(valid).groupBy("host", "time").agg(
        F.max_by(F.struct("domain", "action", "valid_from"), "labels").alias("_listing"))
    decided = decided.select(F.col("host").alias("_host"), F.col("time").alias("_time"), "_listing")
    found = captures.join(decided, (host(captures[url]) == F.col("_host")) & (captures[fetched] == F.col("_time")), "left")
    listing = F.col("_listing")
    kept = F.coalesce(listing.action != "block", F.lit(True))
    return found.withColumn("listing", F.struct(
        listing.domain.alias("domain"), listing.action.alias("action"), listing.valid_from.alias("valid_from"),
        kept.alias("kept"))).drop("_host", "_time", "_listing")
