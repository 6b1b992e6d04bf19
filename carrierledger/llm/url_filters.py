"""Filter web captures by the block lists as they were when each page was fetched.

Lists change: an entry is added, removed, perhaps added again. The dated
changes become intervals in which an entry is active, and an as-of join holds
every capture against the entries active at its fetch time. Both sides are cut
by month, so a capture only meets the intervals of its own month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def active_intervals(changes: DataFrame) -> DataFrame:
    """list_name, pattern, active_from and active_to (NULL: still active) from dated changes.

    ``changes`` has list_name, pattern, action (``add`` or ``remove``) and
    changed_at. Of several changes at one time, a removal wins. Rows with a
    NULL in any of these columns are ignored, repeated rows change nothing.
    """
    changes = changes.select("list_name", F.lower("pattern").alias("pattern"), "action", "changed_at").dropna()
    states = changes.groupBy("list_name", "pattern", "changed_at").agg(F.min((F.col("action") == "add").cast("int")).alias("active"))
    history = Window.partitionBy("list_name", "pattern").orderBy("changed_at")
    return states.withColumn("active_to", F.lead("changed_at").over(history)).where("active = 1").select(
        "list_name", "pattern", F.col("changed_at").alias("active_from"), "active_to"
    )


def url_host(url: Column) -> Column:
    """The lower-case host of a URL without user and port; NULL if it has none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", F.rtrim(host, F.lit(".")))


def url_patterns(url: Column, depth: int) -> Column:
    """The entries that would cover a URL: its host, every parent domain, and up to ``depth`` leading path parts."""
    host = url_host(url)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.lower(F.regexp_extract(url, r"^[^:]+://[^/?#]*/([^?#]*)", 1))
    parts = F.filter(F.split(path, "/"), lambda part: part != "")
    if depth < 1:
        return F.array_distinct(domains)
    known = F.least(F.size(parts), F.lit(depth))
    paths = F.when(known > 0, F.transform(F.sequence(F.lit(1), known), lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(parts, 1, i), "/"))))
    return F.array_distinct(F.concat(domains, F.coalesce(paths, F.array().cast("array<string>"))))


def blocked_captures(captures: DataFrame, changes: DataFrame, id_col: str = "page_id") -> DataFrame:
    """page_id, url, fetched_at and ``blocked_by``: the lists with an entry for the URL at fetch time.

    An entry is a domain, which covers its subdomains, or a host with leading
    parts of a path. Every row of ``captures`` is returned once, with an empty
    ``blocked_by`` if no list covers it, if its URL has no host or if any of
    its URL and fetch time is NULL. Other columns are not read.
    """
    pages = captures.select(F.col(id_col).alias("page_id"), "url", "fetched_at")
    intervals = active_intervals(changes).withColumn("pattern", F.rtrim("pattern", F.lit("/")))
    depth = intervals.agg(F.max(F.size(F.split("pattern", "/")))).first()[0] or 1
    span = pages.agg(F.min("fetched_at").alias("low"), F.max("fetched_at").alias("high"))
    month = lambda time: F.year(time) * 12 + F.month(time)
    start = F.greatest("active_from", "low")
    end = F.least(F.coalesce("active_to", "high"), "high")
    monthly = (
        intervals.join(F.broadcast(span))
        .where(start <= end)
        .select("list_name", "pattern", "active_from", "active_to", F.explode(F.sequence(month(start), month(end))).alias("month"))
    )
    fetched = pages.dropna(subset=["url", "fetched_at"]).distinct()
    asked = fetched.select("url", "fetched_at", F.explode(url_patterns(F.col("url"), depth - 1)).alias("pattern"), month(F.col("fetched_at")).alias("month"))
    found = (
        asked.distinct()
        .join(monthly, ["pattern", "month"])
        .where((F.col("fetched_at") >= F.col("active_from")) & (F.col("active_to").isNull() | (F.col("fetched_at") < F.col("active_to"))))
        .groupBy("url", "fetched_at")
        .agg(F.array_sort(F.collect_set("list_name")).alias("lists"))
    )
    return pages.join(found, ["url", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", F.coalesce("lists", F.array().cast("array<string>")).alias("blocked_by")
    )
