"""Judging web captures by the blocklists that were in force when they were fetched.

List entries come as dated changes. For every entry they become intervals in
which it holds, cut at fixed periods, so a capture meets only the intervals of
its own period. A domain entry covers its subdomains. Everything runs as
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.joins import bounded_broadcast
from forecourt.operators.lineage import materialize

PERIOD_DAYS = 32
_DAY = 86_400


def host(url: str) -> Column:
    """Host of a URL in lower case, without user, port and final dot; empty if there is none."""
    found = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.regexp_replace(F.lower(found), r"\.$", "")


def domains(name: Column) -> Column:
    """A host and all domains above it that have a dot: a.b.example.org gives three."""
    parts = F.split(name, r"\.")
    n = F.size(parts)
    return F.when((name != "") & (n > 1), F.transform(
        F.sequence(F.lit(1), n - 1), lambda i: F.array_join(F.slice(parts, i, n), "."))).otherwise(
        F.when(name != "", F.array(name)))


def _period(at: Column, days: int) -> Column:
    return F.floor(F.unix_seconds(at) / (days * _DAY))


def validity(changes: DataFrame) -> DataFrame:
    """Turn changes (list, domain, listed, changed_at) into intervals (list, domain, since, until).

    An interval starts when an entry is listed and ends before its next change;
    the last one has no end. Of changes at one instant, delisting counts. Rows
    without domain, time or ``listed`` say nothing and are left out.
    """
    known = (changes.where("domain is not null and changed_at is not null and listed is not null")
             .groupBy("list", F.lower(F.trim("domain")).alias("domain"), F.col("changed_at").alias("since"))
             .agg(F.min("listed").alias("listed")))
    entry = Window.partitionBy("list", "domain").orderBy("since")
    return (known.withColumn("until", F.lead("since").over(entry)).where("listed")
            .select("list", "domain", "since", "until"))


def judge(captures: DataFrame, changes: DataFrame, period_days: int = PERIOD_DAYS) -> DataFrame:
    """Add ``lists`` and ``blocked`` to every capture (url, fetched_at).

    ``lists`` has the names of the lists with an entry for the capture's domain
    in force at ``fetched_at``, in order. A capture without host or time is not
    blocked. Equal captures get equal answers; columns of these names are replaced.
    """
    captures = captures.drop("lists", "blocked")
    asked = captures.select(host("url").alias("_host"), F.col("fetched_at").alias("_at")).distinct()
    # Periods in which something was fetched: some per year, whatever single dates are wrong.
    fetched = asked.select(_period(F.col("_at"), period_days)).where("_at is not null").distinct().collect()
    periods = F.array(*[F.lit(period) for period, in sorted(fetched)]).cast("array<long>")
    intervals = materialize(validity(changes).withColumn("period", F.explode(F.filter(
        periods, lambda period: (period >= _period(F.col("since"), period_days))
        & (F.col("until").isNull() | (period <= _period(F.col("until"), period_days)))))))
    keys = asked.select("_host", "_at", _period(F.col("_at"), period_days).alias("period"),
                        F.explode(domains(F.col("_host"))).alias("domain"))
    active = (F.col("since") <= F.col("_at")) & (F.col("until").isNull() | (F.col("_at") < F.col("until")))
    found = (keys.join(bounded_broadcast(intervals), ["domain", "period"]).where(active)
             .groupBy("_host", "_at").agg(F.sort_array(F.collect_set("list")).alias("lists")))
    names = captures.columns
    return (captures.withColumn("_host", host("url")).withColumn("_at", F.col("fetched_at"))
            .join(bounded_broadcast(materialize(found)), ["_host", "_at"], "left")
            .select(*names, F.coalesce("lists", F.array().cast("array<string>")).alias("lists"),
                    F.col("lists").isNotNull().alias("blocked")))
