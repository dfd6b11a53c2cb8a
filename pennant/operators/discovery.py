"""League discovery for the BC sites and the hockey team pages.

All patterns run on raw markup or parsed anchors as column expressions;
page-to-page hops are equi-joins on URL against the newest capture of each
URL, so nothing is walked on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.functions.columns import slug, stable_key
from pennant.operators.htmlparse import parse_pages
from pennant.operators.pages import (FEED_ENDPOINT, HOCKEY_HOME, SOURCE_BASES, embedded_league_id, page_links,
                                     redirect_target, resolve_url, source_base)
from pennant.operators.records import BC_SOURCES, league_param
from pennant.session import keep_keys, materialize
from pennant.sources.captures import is_usable, usable_pages
from pennant.sources.robots import robots_filter

# Client ids of the two BC sites, part of their league URLs.
CLIENT_IDS = {"bc_football": "652", "bc_basketball": "2192"}
ENDPOINT_FILES = {"standings": "standings.cfm", "schedules": "schedules.cfm",
                  "stats": None, "teams": "teams.cfm"}


def client_id(source: Column) -> Column:
    """Client id of a BC site, part of every league URL there."""
    return (F.when(source == "bc_football", F.lit(CLIENT_IDS["bc_football"]))
            .when(source == "bc_basketball", F.lit(CLIENT_IDS["bc_basketball"])))


def seed_page() -> Column:
    """Seed and picker pages of the two BC sites."""
    url = F.col("url")
    return (((F.col("source") == "bc_football") & url.contains("front_pagePro.cfm"))
            | ((F.col("source") == "bc_basketball")
               & (url.contains("slider.cfm") | url.contains("pick_league.cfm"))))


def discover_leagues(pages: DataFrame) -> DataFrame:
    """(source, league_id, first_capture_id) linked from seed pages.

    ``pages`` are usable HTML captures with bodies. Each id keeps the
    earliest seed capture (fetched_at, then capture_id) that links it.
    """
    seeds = pages.filter(seed_page())
    pattern = F.when(
        F.col("source") == "bc_football",
        F.lit(r"(?i)clear\.cfm\?clientid=652(?:&amp;|&)leagueid=([0-9]+)")).otherwise(
        F.lit(r"(?i)clear\.cfm\?clientid=2192(?:&amp;|&)leagueid=([0-9]+)"))
    ids = seeds.select("source", "capture_id", "fetched_at",
                       F.explode(F.regexp_extract_all(F.col("body"), pattern, 1)).alias("league_id"))
    ids = ids.filter(~((F.col("source") == "bc_basketball") & (F.col("league_id") == "0")))
    return (ids.groupBy("source", "league_id")
            .agg(F.min_by("capture_id", F.struct("fetched_at", "capture_id")).alias("first_capture_id"),
                 F.min(F.struct("fetched_at", "capture_id")).alias("first_seen")))


def entry_url(source: Column, league_id: Column) -> Column:
    """A league's entry URL on its BC site, the start of its redirect chain."""
    return F.concat(source_base(source), F.lit("clear.cfm?leagueID="), league_id,
                    F.lit("&clientID="), client_id(source))


def latest_by_url(captures: DataFrame, kind: str = "html") -> DataFrame:
    """Newest capture per URL with its usable flag and redirect target.

    The winner of each URL is picked on narrow columns (a partial aggregate,
    reduced map-side even for a URL captured very many times); bodies are
    then read only for the winners, through a semi join on capture_id with
    the winning ids broadcast after a check of their count, and only their
    markup is searched for a redirect.
    """
    c = captures.filter(F.col("kind") == kind)
    winners = materialize(
        c.groupBy("url")
        .agg(F.max_by("capture_id", F.struct("fetched_at", "capture_id")).alias("capture_id"))
        .select("capture_id"), "newest_capture_ids")
    latest = keep_keys(c, winners, "capture_id")
    usable = F.coalesce(is_usable(), F.lit(False))
    return latest.select("url", "capture_id", usable.alias("usable"),
                         F.when(usable, redirect_target(F.col("body"))).alias("target"))


def resolve_landing(leagues: DataFrame, captures: DataFrame,
                    latest: DataFrame | None = None) -> DataFrame:
    """Follow at most two script redirects from each league's entry URL.

    ``latest`` is :func:`latest_by_url` of ``captures`` when the caller has it.
    """
    df = redirect_chain(leagues, latest_by_url(captures) if latest is None else latest)
    hops = (F.when(F.col("url2").isNotNull(), 2).when(F.col("url1").isNotNull(), 1).otherwise(0))
    landing_url = F.coalesce("url2", "url1", "url0")
    cap = (F.when(F.col("url2").isNotNull(), F.when(F.col("ok2"), F.col("cap2")))
           .when(F.col("url1").isNotNull(), F.when(F.col("ok1"), F.col("cap1")))
           .otherwise(F.when(F.col("ok0"), F.col("cap0"))))
    return df.select("source", "league_id", landing_url.alias("landing_url"),
                     cap.alias("landing_capture_id"), hops.cast("int").alias("hops"))


def redirect_chain(leagues: DataFrame, latest: DataFrame) -> DataFrame:
    """Each league's entry URL ``url0`` and the pages ``url1`` and ``url2`` it leads to, NULL beyond the last.

    ``cap``, ``ok`` and ``tgt`` with the same number are the page's newest
    capture, whether it is usable, and its redirect.
    """
    start = leagues.select("source", "league_id",
                           entry_url(F.col("source"), F.col("league_id")).alias("url0"))
    base = source_base(F.col("source"))

    def hop(df: DataFrame, i: int) -> DataFrame:
        page = latest.select(F.col("url").alias(f"url{i}"), F.col("capture_id").alias(f"cap{i}"),
                             F.col("usable").alias(f"ok{i}"), F.col("target").alias(f"tgt{i}"))
        return df.join(page, f"url{i}", "left")

    df = hop(start, 0)
    df = df.withColumn("url1", F.when(F.col("tgt0").isNotNull(), resolve_url(base, F.col("tgt0"))))
    df = hop(df, 1)
    df = df.withColumn("url2", F.when(F.col("cap1").isNotNull() & F.col("tgt1").isNotNull(),
                                      resolve_url(base, F.col("tgt1"))))
    return hop(df, 2)


def league_endpoints(landing: DataFrame) -> DataFrame:
    """Standings, schedules, stats and teams URL of each league.

    ``landing`` holds the newest usable landing page per league (source,
    league_id, body). The first double-quoted href naming the file wins;
    otherwise the URL is templated from the league and client ids.
    """
    base = source_base(F.col("source"))
    sport = F.when(F.col("source") == "bc_football", F.lit("football")).otherwise(F.lit("basketball"))
    rows = []
    for kind, file in ENDPOINT_FILES.items():
        fname = F.concat(F.lit("stats_"), sport, F.lit(".cfm")) if file is None else F.lit(file)
        found = F.nullif(_first_href(F.col("source"), kind), F.lit(""))
        found_url = resolve_url(base, F.replace(found, F.lit("&amp;"), F.lit("&")))
        template = F.concat(base, fname, F.lit("?leagueID="), F.col("league_id"),
                            F.lit("&clientID="), client_id(F.col("source")))
        rows.append(F.struct(F.lit(kind).alias("kind"),
                             F.coalesce(F.when(found.isNotNull(), found_url), template).alias("url")))
    return landing.select("source", "league_id", F.inline(F.array(*rows)))


def _first_href(source: Column, kind: str) -> Column:
    """First double-quoted href naming the endpoint file of ``kind``."""
    def pattern(sport: str) -> str:
        file = ENDPOINT_FILES[kind] or f"stats_{sport}.cfm"
        return r'(?i)href="([^"]*' + file.replace(".", r"\.") + r'[^"]*)"'
    body = F.col("body")
    return (F.when(source == "bc_football", F.regexp_extract(body, pattern("football"), 1))
            .otherwise(F.regexp_extract(body, pattern("basketball"), 1)))


def league_endpoint_templates(leagues: DataFrame) -> DataFrame:
    """Templated endpoint URLs for leagues without a usable landing page."""
    base = source_base(F.col("source"))
    sport = F.when(F.col("source") == "bc_football", F.lit("football")).otherwise(F.lit("basketball"))
    rows = []
    for kind, file in ENDPOINT_FILES.items():
        fname = F.concat(F.lit("stats_"), sport, F.lit(".cfm")) if file is None else F.lit(file)
        rows.append(F.struct(F.lit(kind).alias("kind"),
                             F.concat(base, fname, F.lit("?leagueID="), F.col("league_id"),
                                      F.lit("&clientID="), client_id(F.col("source"))).alias("url")))
    return leagues.select("source", "league_id", F.inline(F.array(*rows)))


def landing_bodies(pages: DataFrame) -> DataFrame:
    """Newest usable landing.cfm capture per BC league, with its body.

    The winner per league is picked on narrow columns; bodies are then kept
    only for the winners through the checked-broadcast semi join.
    """
    landing = pages.filter(F.col("source").isin(BC_SOURCES) & F.col("url").contains("landing.cfm"))
    landing = landing.withColumn("league_id", league_param(F.col("url")))
    winners = (landing.groupBy("source", "league_id")
               .agg(F.max_by("capture_id", F.struct("fetched_at", "capture_id")).alias("capture_id"))
               .select("capture_id"))
    return keep_keys(landing, winners, "capture_id")


def team_page_links(pages: DataFrame) -> DataFrame:
    """Sorted distinct /teams/<id>/<slug>/ links of the newest hockey home page."""
    home = pages.filter(F.col("url") == HOCKEY_HOME)
    newest = home.groupBy().agg(F.max_by("capture_id", F.struct("fetched_at", "capture_id")).alias("capture_id"))
    home = home.join(newest, "capture_id", "left_semi")
    paths = home.select(F.explode(F.array_sort(F.array_distinct(F.regexp_extract_all(
        F.col("body"), F.lit(r'(?i)href="(/teams/[0-9]+/[^/"]*/)"'), 1)))).alias("path"))
    team_id = F.coalesce(F.nullif(F.regexp_extract("path", r"^/teams/([0-9]+)/", 1), F.lit("")),
                         stable_key(F.concat(F.lit("hmhshl|"), F.col("path")), length=12))
    return paths.select("path", team_id.alias("team_id"),
                        F.concat(F.lit(HOCKEY_HOME.rstrip("/")), F.col("path")).alias("url"))


def ranking_links(links: DataFrame) -> DataFrame:
    """Ranking pages linked from basketball pages: url, label, page_id."""
    a = links.filter((F.col("source") == "bc_basketball") & F.col("href").contains("custom_page.cfm")
                     & (F.lower("text").contains("rank") | F.lower("href").contains("ranking")))
    first = (a.groupBy(F.col("target").alias("url"))
             .agg(F.min_by("text", F.struct("fetched_at", "capture_id", "pos")).alias("text")))
    label = F.when(F.col("text") == "", F.lit("Rankings")).otherwise(F.col("text"))
    page_id = F.coalesce(F.nullif(F.regexp_extract("url", r"(?i)pageid=([0-9]+)", 1), F.lit("")),
                         slug(label))
    return first.select("url", label.alias("label"), page_id.alias("page_id"))


def current_season_filter(landing: DataFrame, year: int) -> DataFrame:
    """Basketball leagues whose landing markup mentions ``year`` or the year before."""
    bb = landing.filter(F.col("source") == "bc_basketball")
    keep = F.col("body").contains(str(year)) | F.col("body").contains(str(year - 1))
    return bb.select("league_id", "capture_id", keep.alias("keep"))


def quarantine_failures(leagues: DataFrame, landing: DataFrame, endpoints: DataFrame,
                        captures: DataFrame, robots: DataFrame,
                        latest: DataFrame | None = None) -> DataFrame:
    """Per BC league: whether any needed page failed, and how many.

    A needed page (landing page or one of four endpoints) fails when its
    newest capture is missing, unusable, or refused by robots rules.
    """
    needed = (landing.select("source", "league_id", F.col("landing_url").alias("url"))
              .unionByName(endpoints.select("source", "league_id", "url")))
    latest = (latest_by_url(captures) if latest is None else latest).select("url", "usable")
    allowed = robots_filter(needed, robots).select("url", "allowed")
    checked = (needed.join(latest, "url", "left").join(allowed, "url", "left")
               .withColumn("bad", ~(F.coalesce("usable", F.lit(False)) & F.coalesce("allowed", F.lit(True)))))
    per_league = checked.groupBy("source", "league_id").agg(
        F.count_if("bad").cast("int").alias("failed_pages"))
    out = leagues.select("source", "league_id").join(per_league, ["source", "league_id"], "left")
    failed_pages = F.coalesce("failed_pages", F.lit(0)).cast("int")
    return out.select("source", "league_id", (failed_pages > 0).alias("failed"),
                      failed_pages.alias("failed_pages"),
                      F.when(failed_pages > 0, F.lit("error")).alias("severity"))


HOCKEY_PATHS = ["", "standings/", "stats/", "schedule/", "results/"]


def fetch_plan(captures: DataFrame, robots: DataFrame, year: int) -> DataFrame:
    """Every address that a full run must fetch: url, allowed, last_good.

    The frontier follows all links that a run follows: seed and picker pages,
    each league's redirects and endpoints (basketball leagues outside the season
    have none), ranking pages, feed pages and their documents, and the hockey
    pages. ``last_good`` is the time of the newest usable capture; addresses that
    were never captured and refused ones are listed too.
    """
    url = F.col("url")
    html = usable_pages(captures, "html")
    seeds = url.contains("front_pagePro.cfm") | url.contains("slider.cfm")
    pickers = page_links(parse_pages(html.where(seeds))).where(F.col("target").contains("pick_league.cfm"))
    leagues = materialize(discover_leagues(html), "leagues")
    chain = redirect_chain(leagues, materialize(latest_by_url(captures), "latest_by_url"))
    landing = materialize(landing_bodies(html), "landing")
    skipped = current_season_filter(landing, year).where("NOT keep") \
        .select(F.lit("bc_basketball").alias("source"), "league_id")
    known = leagues.select("source", "league_id").join(skipped, ["source", "league_id"], "left_anti")
    endpoints = league_endpoints(landing).join(known, ["source", "league_id"], "left_semi")
    # only pages that name a ranking page are parsed for links to it
    ranked = html.where((F.col("source") == "bc_basketball") & F.col("body").contains("custom_page"))
    feed_pages = captures.where((F.col("kind") == "html") & (F.col("source") == "rseq"))
    embedded = html.where(F.col("source") == "rseq").groupBy("url").agg(
        F.max_by(F.struct(embedded_league_id(F.col("body")).alias("id")), F.struct("fetched_at", "capture_id")).alias("p"))
    hockey = html.sparkSession.createDataFrame([(HOCKEY_HOME + path,) for path in HOCKEY_PATHS], "url string")
    frontier = [
        captures.where(seeds).select("url"), pickers.select(F.col("target").alias("url")),
        chain.select(F.explode(F.array_compact(F.array("url0", "url1", "url2"))).alias("url")),
        endpoints.select("url"), ranking_links(page_links(parse_pages(ranked))).select("url"),
        feed_pages.select("url"), embedded.where("p.id IS NOT NULL").select(
            F.concat(F.lit(FEED_ENDPOINT), "p.id").alias("url")),
        hockey, team_page_links(html).select("url")]
    wanted = materialize(reduce(DataFrame.union, frontier).distinct(), "frontier")
    good = captures.where(is_usable()).groupBy("url").agg(F.max("fetched_at").alias("last_good"))
    return robots_filter(wanted, robots).select("url", "allowed").join(good, "url", "left")


__all__ = ["fetch_plan", "SOURCE_BASES", "discover_leagues", "resolve_landing", "league_endpoints",
           "team_page_links", "ranking_links", "current_season_filter", "quarantine_failures"]
