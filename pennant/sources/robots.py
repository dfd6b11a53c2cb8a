"""Robots rules from stored robots files, applied to captured URLs as a join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_AGENT = "statsbot"

# scheme://authority, then path and query up to any fragment
_URL_PARTS = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)([^#]*)"


def url_host(url_col: str = "url"):
    """Lower-cased authority of a URL."""
    return F.lower(F.regexp_extract(F.col(url_col), _URL_PARTS, 1))


def url_path(url_col: str = "url"):
    """Path plus query of a URL; '/' when empty."""
    p = F.regexp_extract(F.col(url_col), _URL_PARTS, 2)
    return F.when(p == "", F.lit("/")).otherwise(p)


def robots_rules(robots: DataFrame, agent: str = DEFAULT_AGENT) -> DataFrame:
    """(host, rule_no, allow, prefix) of the group that applies to ``agent``.

    Groups are runs of User-agent lines followed by rules; a blank line or a
    User-agent line after rules starts a new group. The first group whose
    agent name is contained in ``agent`` (case-insensitive) applies, else the
    first '*' group. Only hosts with a 200 robots file and a body have rules.
    """
    lines = (robots.filter((F.col("status") == 200) & F.col("body").isNotNull())
             .select(F.lower("host").alias("host"),
                     F.posexplode(F.split("body", r"\r\n|\r|\n")).alias("line_no", "raw")))
    stripped = F.trim(F.regexp_replace("raw", "#.*$", ""))
    lines = lines.select(
        "host", "line_no",
        F.when(stripped == "", F.lit("")).otherwise(
            F.lower(F.trim(F.regexp_extract(stripped, r"^([^:]*):", 1)))).alias("field"),
        F.trim(F.regexp_extract(stripped, r"^[^:]*:(.*)$", 1)).alias("value"),
        (F.trim(F.regexp_replace("raw", "#.*$", "")) == "").alias("blank"),
        F.trim(F.col("raw")).startswith("#").alias("comment"),
    ).filter(~F.col("comment"))
    w = Window.partitionBy("host").orderBy("line_no")
    prev_field = F.lag("field").over(w)
    starts = ((F.col("field") == "user-agent")
              & (prev_field.isNull() | (prev_field != "user-agent")))
    lines = lines.withColumn("group_no", F.sum(starts.cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    # a blank line closes the group: later rules without a new agent line are dropped
    lines = lines.withColumn("closed", F.max(F.col("blank").cast("int")).over(
        Window.partitionBy("host", "group_no").orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)))
    agents = (lines.filter(F.col("field") == "user-agent")
              .groupBy("host", "group_no")
              .agg(F.collect_set(F.lower("value")).alias("agents")))
    named = F.exists("agents", lambda a: (a != "*") & F.lit(agent.lower()).contains(a))
    star = F.array_contains("agents", "*")
    chosen = (agents.select("host", "group_no",
                            F.when(named, 0).when(star, 1).alias("pref"))
              .filter(F.col("pref").isNotNull())
              .groupBy("host")
              .agg(F.min_by("group_no", F.struct("pref", "group_no")).alias("group_no")))
    rules = lines.filter(F.col("field").isin("allow", "disallow") & (F.col("group_no") > 0)
                         & (F.col("closed") == 0))
    return (rules.join(chosen, ["host", "group_no"])
            .select("host", F.col("line_no").alias("rule_no"),
                    ((F.col("field") == "allow") | (F.col("value") == "")).alias("allow"),
                    F.col("value").alias("prefix")))


def robots_filter(urls: DataFrame, robots: DataFrame, agent: str = DEFAULT_AGENT) -> DataFrame:
    """(url, host, allowed) for each distinct URL.

    The first rule, in file order, whose value prefixes the URL's path and
    query decides; no rule, no robots file, or a failed one allows.
    """
    u = urls.select("url").distinct().select("url", url_host().alias("host"),
                                              url_path().alias("path"))
    rules = robots_rules(robots, agent)
    hits = (u.join(rules, "host")
            .filter(F.col("path").startswith(F.col("prefix")))
            .groupBy("url")
            .agg(F.min_by("allow", "rule_no").alias("allow")))
    return (u.join(hits, "url", "left")
            .select("url", "host", F.coalesce("allow", F.lit(True)).alias("allowed")))
