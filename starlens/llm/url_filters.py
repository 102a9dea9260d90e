"""Filters captured URLs by lists that change over time.

A list is a log of dated entries: from a day on, a target is blocked, allowed or no longer listed. Each
entry holds until the next one for the same target, so the log becomes validity intervals, and every
capture is judged by the intervals that hold when it was fetched. A target is a domain, with all its
subdomains, a host with the leading parts of a path, or a whole URL. The longest target that holds decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK, ALLOW, UNLIST = "block", "allow", "unlist"
#: Length of the periods that captures and intervals are matched in, so that a site with a third of
#: all captures is spread over the periods.
PERIOD_DAYS = 30
_NONE = "array<string>"


def _host(url: Column) -> Column:
    found = F.regexp_extract(url, r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.regexp_replace(found, r"\.+$", "")


def _path(url: Column) -> Column:
    return F.array_remove(F.split(F.regexp_extract(url, r"^[^/]*//[^/?#]*(/[^?#]*)", 1), "/"), "")


def _whole(url: Column) -> Column:
    return F.concat(F.concat_ws("/", _host(url), _path(url)), F.regexp_extract(url, r"^[^?#]*(\?[^#]+)", 1))


def url_targets(url: Column) -> Column:
    """All targets that cover a URL: its host, the domains above it, and its host with every leading part of the path.

    The last one is the whole URL with its query. Scheme, user, port, case, a final dot, repeated or final slashes
    and fragments don't matter. Null and text without a host have none.
    """
    url = F.lower(F.trim(url))
    name, path = _host(url), _path(url)
    host = F.split(name, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(host)), lambda i: F.array_join(F.slice(host, i, F.size(host)), "."))
    paths = F.transform(path, lambda _, i: F.concat_ws("/", name, F.slice(path, F.lit(1), i + 1)))
    return F.when(name != "", F.array_distinct(F.concat(domains, paths, F.array(_whole(url))))).otherwise(F.array().cast(_NONE))


def listed_target(target: Column) -> Column:
    """A list entry in the form of ``url_targets``; it can be a domain, a domain with a path, or a URL."""
    plain = F.lower(F.trim(target))
    url = F.when(plain.rlike(r"^(?:[a-z][a-z0-9+.-]*:)?//"), plain).otherwise(F.concat(F.lit("//"), plain))
    return F.when(_host(url) != "", _whole(url))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``target``, ``action``, ``since`` and ``until`` (null: still valid) from dated list entries.

    ``entries`` has ``target``, ``action`` and ``listed_at``. Of several entries for one target and time,
    blocking wins over allowing and allowing over unlisting. Entries with a null do nothing.
    """
    rank = F.when(F.col("action") == BLOCK, 2).when(F.col("action") == ALLOW, 1).otherwise(0)
    dated = (entries.withColumn("target", listed_target(F.col("target"))).dropna(subset=["target", "action", "listed_at"])
             .groupBy("target", F.col("listed_at").alias("since"))
             .agg(F.max_by("action", rank).alias("action")))
    until = F.lead("since").over(Window.partitionBy("target").orderBy("since"))
    return dated.withColumn("until", until).where(F.col("action") != UNLIST)


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Each different capture with the entry that decided: ``action``, ``target`` and ``since``.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``. An entry holds from its own time on, up to but not at
    the time of the next. A capture that no entry covers, or without URL or time, is allowed with a null target.
    Repeated captures count once. Other columns are ignored.
    """
    period = lambda when: F.floor(F.unix_timestamp(when) / (PERIOD_DAYS * 86400))
    seen = captures.select("page_id", "url", F.col("fetched_at").cast("timestamp").alias("fetched_at"))
    spread = seen.withColumn("period", period(F.col("fetched_at"))).withColumn("target", F.explode_outer(url_targets(F.col("url"))))
    span = seen.agg(F.max(period(F.col("fetched_at"))).alias("last"), F.min(period(F.col("fetched_at"))).alias("first")).first()
    first, last = (F.lit(x if x is not None else 0).cast("long") for x in (span["first"], span["last"]))
    begin = F.greatest(period(F.col("since").cast("timestamp")), first)
    end = F.least(F.coalesce(period(F.col("until").cast("timestamp")), last), last)
    valid = (validity_intervals(entries).where(begin <= end).withColumn("period", F.explode(F.sequence(begin, end))))
    joined = spread.alias("c").join(valid.alias("v"), (F.col("c.target") == F.col("v.target")) & (F.col("c.period") == F.col("v.period"))
                                    & (F.col("fetched_at") >= F.col("since"))
                                    & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until"))), "left")
    decided = F.struct(F.length("v.target").alias("reach"), F.col("v.target").alias("target"), "since", "action")
    return (joined.groupBy("page_id", "url", "fetched_at").agg(F.max(F.when(F.col("v.target").isNotNull(), decided)).alias("d"))
            .select("page_id", "url", "fetched_at", F.coalesce("d.action", F.lit(ALLOW)).alias("action"), "d.target", "d.since"))
