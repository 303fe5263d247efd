"""Judging page captures by the block lists that were in force when they were fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def host(url: Column) -> Column:
    """The host of an absolute URL in lower case, without user, port and closing dot; null if there is none."""
    found = F.regexp_extract(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.rtrim(F.lower(found), F.lit(".")), F.lit(""))


def validity(entries: DataFrame) -> DataFrame:
    """``list, domain, since, until`` for the times at which a domain was on a list.

    ``entries`` are dated changes ``list, domain, changed_at, listed``. Of changes at the same time the
    listing one counts. Entries with a null in any of the columns are ignored.
    """
    at = ["list", "domain", "changed_at"]
    changes = entries.dropna(subset=[*at, "listed"]).withColumn("domain", F.lower("domain"))
    changes = changes.groupBy(*at).agg(F.max("listed").alias("listed"))
    later = F.lead("changed_at").over(Window.partitionBy("list", "domain").orderBy("changed_at"))
    return changes.withColumn("until", later).where("listed").select("list", "domain", F.col("changed_at").alias("since"), "until")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every capture with the lists that held its host, or a parent domain, at the time of the fetch.

    ``captures`` has ``page_id, url, fetched_at``; returns these, ``lists`` (sorted) and ``blocked``. A
    listing holds from its time up to, not including, the next change. Captures without a host or time are
    not blocked. Repeated captures give one row; other columns are ignored.
    """
    keys = ["page_id", "url", "fetched_at"]
    rows = captures.select(*keys).distinct()
    labels = F.split(host(F.col("url")), r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    domains = rows.select(*keys, F.explode_outer(F.when(host(F.col("url")).isNotNull(), parents)).alias("domain"))
    spans = validity(entries)
    active = (
        (domains["domain"] == spans["domain"])
        & (domains["fetched_at"] >= spans["since"])
        & (spans["until"].isNull() | (domains["fetched_at"] < spans["until"]))
    )
    judged = domains.join(spans, active, "left").groupBy(*keys).agg(F.array_sort(F.collect_set("list")).alias("lists"))
    return judged.withColumn("blocked", F.size("lists") > 0)
