"""Filtering web captures by dated lists of domains and paths.

A list is kept as dated entries: from some time on, a domain or a path is blocked,
allowed, or no longer listed. Each entry holds until the next one for the same name, so
the entries become validity intervals, and every capture is judged by the intervals
that were open when it was fetched. Later changes of the list never alter old verdicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmove.llm.filters import likely_in
from tickmove.llm.tables import stored

#: What an entry can say.
BLOCK, ALLOW, REMOVE = "block", "allow", "remove"


def intervals(entries: DataFrame) -> DataFrame:
    """(name, verdict, since, until) from dated entries (name, verdict, at); ``until`` is null while an entry is open.

    Of several entries for a name at the same time, a block outweighs an allow, and that
    a removal. Repeated entries make one interval. Entries without name or time are ignored.
    """
    order = F.expr(f"case verdict when '{BLOCK}' then 3 when '{ALLOW}' then 2 else 1 end")
    named = entries.where("name is not null and at is not null").select(tidy(F.col("name")).alias("name"), "at", "verdict")
    one = named.groupBy("name", "at").agg(F.max_by("verdict", order).alias("verdict"))
    until = F.lead("at").over(Window.partitionBy("name").orderBy("at"))
    return one.select("name", "verdict", F.col("at").alias("since"), until.alias("until")).where(F.col("verdict").isin(BLOCK, ALLOW))


#: Host, port and path of a URL, as browsers read them: any signs may stand in a path, and the scheme may be missing.
URL = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?[/\\]{2}(?:[^/\\?#]*@)?([^/\\?#:@\s]+)(?::[0-9]*)?([/\\][^?#]*)?"


def tidy(name: Column) -> Column:
    """A name as lists and captures share it: lower case, one kind of slash, no dot after the host and no slash at the end."""
    slashed = F.regexp_replace(F.lower(F.trim(name)), r"[/\\]+", "/")
    return F.regexp_replace(F.regexp_replace(slashed, r"^([^/]*?)\.+(?=/|$)", "$1"), "/$", "")


def names_of(url: Column) -> Column:
    """What a list may call a URL: its host and every parent domain of two labels or more, alone and with each leading part of the path."""
    whole = tidy(F.concat(F.regexp_extract(url, URL, 1), F.regexp_extract(url, URL, 2)))
    parts = F.split(whole, "/")
    labels, folders = F.split(parts[0], r"\."), F.slice(parts, 2, F.size(parts))
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.when(F.size(folders) > 0, F.transform(F.sequence(F.lit(1), F.greatest(F.size(folders), F.lit(1))), lambda i: F.array_join(F.slice(folders, 1, i), "/")))
    below = F.flatten(F.transform(domains, lambda domain: F.transform(paths, lambda part: F.concat(domain, F.lit("/"), part))))
    return F.filter(F.array_distinct(F.concat(domains, F.coalesce(below, F.array().cast("array<string>")))), lambda name: name != "")


def judged(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """``captures`` with listed_as (the name that decided, or null) and blocked.

    Of the intervals open at the fetch time, that with the longest name decides. Captures
    without a usable URL or time match nothing and aren't blocked. Rows that repeat stay.
    """
    open_ = stored(intervals(entries), "url-list")
    asked = captures.select(F.col(url).alias("_url"), F.col(fetched).alias("_at")).where("_url is not null and _at is not null").distinct()
    named = likely_in(asked.select("_url", "_at", F.explode(names_of(F.col("_url"))).alias("name")), "name", open_)
    held = (F.col("since") <= F.col("_at")) & (F.col("until").isNull() | (F.col("_at") < F.col("until")))
    found = named.join(open_, "name").where(held).groupBy("_url", "_at").agg(
        F.max_by(F.struct("name", "verdict"), F.struct(F.length("name"), "name")).alias("_entry"))
    # the capture travels as one column, so its own names can't clash
    rows = captures.select(F.struct(*[captures[f"`{c}`"] for c in captures.columns]).alias("_row"), F.col(url).alias("_url"), F.col(fetched).alias("_at"))
    return rows.join(found, ["_url", "_at"], "left").select(
        "_row.*", F.col("_entry.name").alias("listed_as"), F.coalesce(F.col("_entry.verdict") == BLOCK, F.lit(False)).alias("blocked"))
