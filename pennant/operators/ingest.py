"""One ingest run over the captured archive: from raw responses to typed records.

A run sees the archive as a crawler would at run time: the newest capture
of each URL is what a fetch returns, and a fetch fails when that capture is
missing, has an error status or empty body, or is refused by the host's
robots rules. The pages a run needs are found from raw markup (seed links,
script redirects, endpoint links, team links) with column expressions and
joins on URL, so the Python HTML parse runs only on pages that are needed.

The result is a :class:`Payload`: six record DataFrames (leagues, teams,
standings, games, player stats, issues), each carrying ``source`` and an
order struct ``o`` that stands in for the list order of a row-by-row crawl,
plus ``fatal``, the reasons (if any) that fail the whole run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.functions.columns import canonical_json_of_map
from pennant.operators import discovery, feed, pages, records, textgames
from pennant.operators.htmlparse import parse_pages
from pennant.session import keep_keys, materialize
from pennant.sources.captures import is_usable
from pennant.sources.robots import robots_filter

# Sources in the order a run over all of them visits them.
SOURCES = ["rseq", "hmhshl", "bc_football", "bc_basketball"]
SOURCE_RANK = {name: i for i, name in enumerate(SOURCES)}

HOCKEY_LEAGUE_ID = records.HOCKEY_LEAGUE["league_id"]
HOCKEY_STAGES = {
    "standings": [pages.HOCKEY_HOME + "standings/", pages.HOCKEY_HOME + "stats/"],
    "team_pages": [pages.HOCKEY_HOME],
    "games": [pages.HOCKEY_HOME + "schedule/", pages.HOCKEY_HOME + "results/"],
}


@dataclass(frozen=True)
class Scope:
    """What one run covers: every source, one source, or one league of one source."""

    source: str | None = None
    league_id: str | None = None

    def __post_init__(self) -> None:
        if self.source is not None and self.source not in SOURCES:
            raise ValueError(f"Unknown source: {self.source}")
        if self.league_id is not None and self.source is None:
            raise ValueError("A league run needs its source")

    @property
    def label(self) -> str:
        if self.source is None:
            return "all"
        if self.league_id is None:
            return self.source
        return f"{self.source}:{self.league_id}"

    def covers(self, source: str) -> bool:
        return self.source is None or self.source == source


@dataclass
class Payload:
    leagues: DataFrame
    teams: DataFrame
    standings: DataFrame
    games: DataFrame
    player_stats: DataFrame
    issues: DataFrame
    fatal: DataFrame


# --- record shapes -------------------------------------------------------------------

def _s(name: str) -> Column:
    return F.lit(None).cast("string").alias(name)


def order(source: Column | str, stage: int, *parts: Column) -> Column:
    """Order struct: source rank, stage within the source, then capture order."""
    src = F.col(source) if isinstance(source, str) else source
    rank = F.lit(None).cast("int")
    for name, i in SOURCE_RANK.items():
        rank = F.when(src == name, F.lit(i)).otherwise(rank)
    padded = list(parts) + [F.lit(None).cast("bigint")] * (5 - len(parts))
    return F.struct(rank.alias("s"), F.lit(stage).alias("stage"),
                    *[p.cast("bigint").alias(f"k{i}") for i, p in enumerate(padded)])


def _ts(c: str = "fetched_at") -> Column:
    return F.unix_micros(F.col(c))


LEAGUE_COLS = ["source", "source_league_id", "sport", "province", "season_label",
               "display_name", "metadata_json", "o"]
TEAM_COLS = ["source", "source_league_id", "source_team_id", "name", "short_code", "o"]
STANDING_COLS = ["source", "source_league_id", "source_team_id", "team_name", "rank", "gp", "w",
                 "l", "pts", "custom_json", "o"]
GAME_COLS = ["source", "source_league_id", "source_game_id", "date_time", "home_team",
             "away_team", "home_score", "away_score", "status", "venue", "custom_json", "o"]
STAT_COLS = ["source", "source_league_id", "source_player_id", "player_name", "team_name",
             "stat_group", "rank", "metric_1", "metric_2", "metric_3", "metric_4", "metric_5",
             "metrics_json", "o"]
ISSUE_COLS = ["source", "source_league_id", "severity", "message", "raw_pointer", "o"]


def issue(df: DataFrame, source: Column, league: Column, severity: str, message: Column | str,
          pointer: Column, o: Column) -> DataFrame:
    """Issue records (source, league, severity, message, pointer, order) for the rows of ``df``."""
    msg = F.lit(message) if isinstance(message, str) else message
    return df.select(source.alias("source"), league.cast("string").alias("source_league_id"),
                     F.lit(severity).alias("severity"), msg.alias("message"),
                     pointer.cast("string").alias("raw_pointer"), o.alias("o"))


def _empty(spark, cols: list[str], like: dict[str, str]) -> DataFrame:
    schema = ", ".join(f"`{c}` {like.get(c, 'string')}" for c in cols if c != "o")
    o_type = ("struct<s:int,stage:int,k0:bigint,k1:bigint,k2:bigint,k3:bigint,k4:bigint>")
    return spark.createDataFrame([], f"{schema}, o {o_type}")


NUM_TYPES = {"rank": "bigint", "gp": "bigint", "w": "bigint", "l": "bigint", "pts": "double",
             "home_score": "bigint", "away_score": "bigint", "metric_1": "double",
             "metric_2": "double", "metric_3": "double", "metric_4": "double",
             "metric_5": "double"}


def union_all(spark, frames: list[DataFrame], cols: list[str]) -> DataFrame:
    """Union of record frames projected to ``cols``; an empty list gives an empty frame with the schema."""
    out = _empty(spark, cols, NUM_TYPES)
    for f in frames:
        out = out.unionByName(f.select(*cols))
    return out


SKIPPED_MESSAGE = "Skipped league outside current season"


# --- the fetch view of the archive --------------------------------------------------

def fetch_table(captures: DataFrame, robots: DataFrame) -> DataFrame:
    """Newest capture per (url, kind) with an ``ok`` flag: usable and allowed by robots.

    The newest capture is chosen on narrow columns with a partial aggregate,
    then bodies are fetched with a semi join on capture_id against the
    winning ids, broadcast after a check of their count, so bodies pass
    through neither the aggregation nor a shuffle. Robots rules are applied to
    the winners' addresses alone.
    """
    newest = captures.groupBy("url", "kind").agg(
        F.max_by("capture_id", F.struct("fetched_at", "capture_id")).alias("capture_id"))
    winners = materialize(newest.join(robots_filter(newest, robots).select("url", "allowed"), "url", "left").select(
        "capture_id", F.coalesce("allowed", F.lit(True)).alias("allowed")), "newest_captures")
    usable = F.coalesce(is_usable(), F.lit(False))
    allowed = keep_keys(captures, winners.where("allowed"), "capture_id").withColumn("ok", usable)
    refused = keep_keys(captures, winners.where("NOT allowed"), "capture_id").withColumn("ok", F.lit(False))
    return allowed.unionByName(refused)


def _lookup(fetched: DataFrame, needed: DataFrame, url_col: str = "url") -> DataFrame:
    """``needed`` rows joined to the fetch of their URL (ok False when never captured).

    The fetch table is first cut to the needed URLs with a semi join whose
    small side is broadcast after a count check, so pages with bodies are
    never shuffled; the outer join then runs on that small result.
    """
    f = fetched.filter(F.col("kind") == "html").select(
        F.col("url").alias("_u"), "capture_id", "fetched_at", "ok", "body")
    f = keep_keys(f, needed.select(F.col(url_col).alias("_u")).distinct(), "_u")
    return (needed.join(f, needed[url_col] == f["_u"], "left").drop("_u")
            .withColumn("ok", F.coalesce(F.col("ok"), F.lit(False))))


# --- league feed -----------------------------------------------------------------------

def feed_payload(spark, fetched: DataFrame, scope: Scope) -> Payload:
    """Feed records: league pages, their embedded ids, the JSON documents, then the five record kinds."""
    src = F.lit("rseq")
    league_pages = fetched.filter((F.col("source") == "rseq") & (F.col("kind") == "html"))
    if scope.league_id is not None:
        league_pages = league_pages.filter(F.col("url") == scope.league_id)
    failed_pages = league_pages.filter(~F.col("ok"))
    ok_pages = league_pages.filter(F.col("ok"))
    ids = ok_pages.select("url", "capture_id", "fetched_at",
                          pages.embedded_league_id(F.col("body")).alias("league_id"))
    page_o = order(src, 0, _ts(), F.col("capture_id"))
    issues = [
        issue(failed_pages, src, F.lit(None), "error", "League page could not be fetched",
              F.col("url"), page_o),
        issue(ids.filter(F.col("league_id").isNull()), src, F.lit(None), "warning",
              "The page embeds no league id",
              F.col("url"), page_o),
    ]
    found = ids.filter(F.col("league_id").isNotNull()).select(
        F.col("league_id"), F.col("url").alias("hint_url"),
        F.col("fetched_at").alias("page_fetched_at"), F.col("capture_id").alias("page_capture_id"))
    if scope.league_id is not None and not scope.league_id.startswith("http"):
        found = spark.createDataFrame([(scope.league_id,)], "league_id string").select(
            "league_id", _s("hint_url"), F.lit(None).cast("timestamp").alias("page_fetched_at"),
            F.lit(None).cast("bigint").alias("page_capture_id"))
    found = found.withColumn("feed_url", F.concat(F.lit(pages.FEED_ENDPOINT), F.col("league_id")))
    docs_f = fetched.filter(F.col("kind") == "json").select(
        F.col("url").alias("feed_url"), "capture_id", "fetched_at", "status", "body", "ok")
    docs_f = keep_keys(docs_f, found.select("feed_url").distinct(), "feed_url")
    joined = materialize(found.join(docs_f, "feed_url", "left").withColumn(
        "ok", F.coalesce(F.col("ok"), F.lit(False))), "feed_documents")
    doc_o = order(src, 0, F.unix_micros(F.col("page_fetched_at")), F.col("page_capture_id"))
    issues.append(issue(joined.filter(~F.col("ok")), src, F.col("league_id"), "error",
                        "Feed document could not be fetched", F.col("feed_url"), doc_o))
    good = joined.filter(F.col("ok")).select(
        "capture_id", F.col("feed_url").alias("url"), F.lit("rseq").alias("source"),
        "fetched_at", "league_id", "hint_url", "page_fetched_at", "page_capture_id",
        *feed.document_columns("body"))
    docs = good.filter(F.col("doc").isNotNull())
    issues.append(issue(good.filter(F.col("doc").isNull()), src,
                        F.col("league_id"), "error", "Feed document is not a JSON object",
                        F.col("url"), doc_o))
    docs = docs.withColumn("doc_o", F.struct(F.unix_micros("page_fetched_at").alias("a"),
                                             F.col("page_capture_id").alias("b"),
                                             F.col("capture_id").alias("c")))
    # a document that several pages embed counts once for each of them
    docs = docs.withColumn("capture_id", F.xxhash64("capture_id", "page_capture_id"))

    def o_of(df: DataFrame, stage: int, pos: str | None) -> Column:
        parts = [F.col("doc_o.a"), F.col("doc_o.b"), F.col("doc_o.c")]
        if pos:
            parts.append(F.col(pos))
        return order(src, stage, *parts)

    lg = feed.feed_leagues(docs)
    lg = lg.join(docs.select("capture_id", "doc_o"), "capture_id")
    leagues = lg.select(src.alias("source"), F.col("league_id").alias("source_league_id"), "sport",
                        "province", "season_label", "display_name",
                        F.to_json(F.struct("league_url", "api_url")).alias("metadata_json"),
                        o_of(lg, 0, None).alias("o"))
    d2 = docs.select("capture_id", "fetched_at", "league_id", "hint_url", "doc", "typed", "doc_o")
    t = feed.feed_teams(d2).join(d2.select("capture_id", "doc_o"), "capture_id")
    teams = t.select(src.alias("source"), F.col("league_id").alias("source_league_id"),
                     F.col("team_id").alias("source_team_id"), "name", "short_code",
                     o_of(t, 1, "pos").alias("o"))
    s = feed.feed_standings(d2).join(d2.select("capture_id", "doc_o"), "capture_id")
    standings = s.select(src.alias("source"), F.col("league_id").alias("source_league_id"),
                         F.col("team_id").alias("source_team_id"), "team_name", "rank", "gp", "w",
                         "l", "pts", "custom_json", o_of(s, 2, "pos").alias("o"))
    g = feed.feed_games(d2).join(d2.select("capture_id", "doc_o"), "capture_id")
    games = g.select(src.alias("source"), F.col("league_id").alias("source_league_id"),
                     "source_game_id", "date_time", "home_team", "away_team", "home_score",
                     "away_score", "status", "venue", "custom_json", o_of(g, 3, "pos").alias("o"))
    ps = feed.feed_player_stats(d2)
    ps = ps.join(d2.select("capture_id", "doc_o"), "capture_id")
    stats = ps.select(src.alias("source"), F.col("league_id").alias("source_league_id"),
                      "source_player_id", "player_name", "team_name", "stat_group", "rank",
                      "metric_1", "metric_2", "metric_3", "metric_4", "metric_5", "metrics_json",
                      order(src, 4, F.col("doc_o.a"), F.col("doc_o.b"), F.col("doc_o.c"),
                            F.col("group_pos"), F.col("pos")).alias("o"))
    return Payload(leagues, teams, standings, games, stats,
                   union_all(spark, issues, ISSUE_COLS),
                   _feed_fatal(spark, scope, league_pages, joined))


def _feed_fatal(spark, scope: Scope, league_pages: DataFrame, documents: DataFrame) -> DataFrame:
    """A run for one feed league fails when its page or document can't be had."""
    if scope.league_id is None:
        return _no_fatal(spark)
    failed = documents.filter(~F.col("ok")).select(
        F.lit("rseq"), F.lit("Feed document could not be fetched"), "feed_url")
    if scope.league_id.startswith("http"):
        wanted = spark.createDataFrame([(scope.league_id,)], "url string")
        failed = failed.union(
            wanted.join(league_pages.filter(F.col("ok")), "url", "left_anti").select(
                F.lit("rseq"), F.lit("League page could not be fetched"), "url"))
    return failed.toDF("source", "message", "raw_pointer")


def _no_fatal(spark) -> DataFrame:
    return spark.createDataFrame([], "source string, message string, raw_pointer string")


# --- shared HTML helpers ---------------------------------------------------------------

def parsed_needed(fetched: DataFrame, urls: DataFrame) -> DataFrame:
    """Parse the usable fetched HTML pages whose URL is in ``urls`` (column url)."""
    needed = urls.select("url").distinct()
    ok_html = fetched.filter((F.col("kind") == "html") & F.col("ok"))
    return parse_pages(keep_keys(ok_html, needed, "url"))


def standings_records(rows: DataFrame, titles: DataFrame | None, stage: int) -> DataFrame:
    """Standing records of the given pages' standings tables; hockey adds the section title."""
    st = records.html_standings(rows, url_filter=False)
    if titles is None:
        st = st.withColumn("title", F.lit(None).cast("string"))
    else:
        st = st.join(titles, ["capture_id", "table_idx"], "left")
    hockey = F.col("source") == "hmhshl"
    custom_map = F.map_from_arrays("keys", "vals")
    custom = F.when(hockey, canonical_json_of_map(F.map_concat(
        F.create_map(F.lit("section"), F.coalesce(F.nullif(F.col("title"), F.lit("")),
                                                  F.lit("Standings"))),
        F.map_filter(custom_map, lambda k, v: k != "section")))).otherwise(
        canonical_json_of_map(custom_map))
    return st.select("source", F.col("league_id").alias("source_league_id"),
                     F.col("team_key").alias("source_team_id"), "team_name", "rank", "gp", "w",
                     "l", "pts", custom.alias("custom_json"),
                     order(F.col("source"), stage, _ts(), F.col("capture_id"), F.col("table_idx"),
                           F.col("row_idx")).alias("o"))


def standing_teams(st: DataFrame) -> DataFrame:
    """A team record for each standing, keyed by the standing's hashed team id."""
    return st.select("source", "source_league_id", "source_team_id",
                     F.col("team_name").alias("name"), _s("short_code"), "o")


def stat_records(st: DataFrame, stage: int) -> DataFrame:
    """Player-statistic records with their metrics as compact JSON and the crawl order."""
    return st.select("source", F.col("league_id").alias("source_league_id"),
                     _s("source_player_id"), "player_name", "team_name", "stat_group", "rank",
                     "metric_1", "metric_2", "metric_3", "metric_4", "metric_5",
                     canonical_json_of_map(F.map_from_arrays("metric_keys", "metric_vals"))
                     .alias("metrics_json"),
                     order(F.col("source"), stage, _ts(), F.col("capture_id"), F.col("table_idx"),
                           F.col("row_idx")).alias("o"))


def game_records(parsed: DataFrame, source: str, league: Column, stage: int,
                 fallback: bool) -> tuple[DataFrame, DataFrame]:
    """Table games of schedule pages; FB and hockey pages without any use text cards."""
    rows = pages.table_rows(parsed)
    table = records.html_games(rows)
    table_out = table.select(
        "source", league.alias("source_league_id"), "source_game_id", "date_time", "home_team",
        "away_team", "home_score", "away_score", "status", "venue",
        F.lit("{}").alias("custom_json"),
        order(F.col("source"), stage, _ts(), F.col("capture_id"), F.col("table_idx"),
              F.col("row_idx")).alias("o"))
    if not fallback:
        return table_out, None
    text_pages = parsed.where(~records.has_table_games())
    text = textgames.text_games(text_pages)
    custom = (F.lit('{"fallback":true}') if source == "bc_football"
              else F.to_json(F.struct(F.col("url").alias("raw_pointer"))))
    text_out = text.select(
        "source", league.alias("source_league_id"), _s("source_game_id"), "date_time",
        "home_team", "away_team", "home_score", "away_score", "status", _s("venue"),
        custom.alias("custom_json"),
        order(F.col("source"), stage, _ts(), F.col("capture_id"), F.lit(1_000_000),
              F.col("line_no")).alias("o"))
    issue_out = issue(text_pages, F.col("source"), league, "info",
                      F.lit(textgames.FALLBACK_MESSAGE), F.col("url"),
                      order(F.col("source"), stage, _ts(), F.col("capture_id"),
                            F.lit(2_000_000)))
    return table_out.unionByName(text_out), issue_out


# --- hockey site --------------------------------------------------------------------------

def hockey_payload(spark, fetched: DataFrame, scope: Scope) -> Payload:
    """Hockey records in three stages: standings, team pages, games.

    A stage with a failed page drops itself and every later stage.
    """
    src = F.lit("hmhshl")
    league = F.lit(HOCKEY_LEAGUE_ID)
    empty = Payload(*[union_all(spark, [], c) for c in (LEAGUE_COLS, TEAM_COLS, STANDING_COLS,
                                                         GAME_COLS, STAT_COLS, ISSUE_COLS)],
                    _no_fatal(spark))
    if scope.league_id is not None and scope.league_id != HOCKEY_LEAGUE_ID:
        wrong = spark.createDataFrame([(scope.league_id,)], "lid string")
        empty.issues = union_all(spark, [issue(
            wrong, src, F.col("lid"), "warning",
            f"Hockey site supports only league id {HOCKEY_LEAGUE_ID}", F.lit(None),
            order(src, 0))], ISSUE_COLS)
        return empty
    one = spark.range(1)
    leagues = one.select(src.alias("source"), league.alias("source_league_id"),
                         F.lit("hockey").alias("sport"), F.lit("NS").alias("province"),
                         _s("season_label"), F.lit(records.HOCKEY_LEAGUE["display_name"])
                         .alias("display_name"),
                         F.to_json(F.struct(F.lit(pages.HOCKEY_HOME).alias("source_url")))
                         .alias("metadata_json"), order(src, 0).alias("o"))

    stage_urls = [(i, u) for i, name in enumerate(HOCKEY_STAGES) for u in HOCKEY_STAGES[name]]
    needed = spark.createDataFrame(stage_urls, "stage int, url string")
    checked = materialize(_lookup(fetched, needed), "hockey_pages")
    # the first stage with a failed page; it and every later stage are dropped
    failed = checked.filter(~F.col("ok")).groupBy().agg(F.min("stage").alias("failed_stage"))
    first_bad = failed.select(F.coalesce("failed_stage", F.lit(99)).alias("failed_stage"))
    stage_issue = (checked.filter(~F.col("ok")).join(first_bad, checked.stage == first_bad.failed_stage)
                   .groupBy("stage").agg(F.min("url").alias("url")))
    issues = [issue(stage_issue, src, league, "error",
                    F.concat(F.lit("Hockey records are incomplete without this page: "), F.col("url")),
                    F.lit(pages.HOCKEY_HOME), order(src, 9, F.col("stage").cast("bigint")))]

    home = checked.filter((F.col("stage") == 1) & F.col("ok"))
    links = discovery.team_page_links(home.select("url", "capture_id", "fetched_at", "body"))
    team_pages = _lookup(fetched, links.select("path", "team_id", F.col("url").alias("url")))
    no_links = home.withColumn("k", F.lit(1)).join(
        links.select(F.lit(1).alias("k")).distinct(), "k", "left_anti")
    issues.append(issue(no_links, src, league, "warning",
                        "The home page links to no team page",
                        F.col("url"), order(src, 1)))
    issues.append(issue(team_pages.filter(~F.col("ok")), src, league, "warning",
                        F.concat(F.lit("Team left out, its page could not be fetched: "), F.col("url")), F.col("url"),
                        order(src, 1, F.xxhash64("path"))))

    urls = (checked.select("url").unionByName(team_pages.filter(F.col("ok")).select("url")))
    parsed = materialize(parsed_needed(fetched, urls), "hockey_parsed")
    parsed = (parsed.withColumn("k", F.lit(1))
              .join(F.broadcast(first_bad.withColumn("k", F.lit(1))), "k").drop("k"))

    def live(stage: int) -> Column:
        return F.lit(stage) < F.col("failed_stage")

    std_pages = parsed.filter(F.col("url").isin(HOCKEY_STAGES["standings"]) & live(0))
    st = standings_records(pages.table_rows(std_pages), pages.table_titles(std_pages), 1)
    tp = parsed.filter(F.col("url").rlike(r"^[A-Za-z]+://[^/]*/teams/") & live(1))
    tp_named = tp.select("capture_id", "title", "url", "fetched_at")
    tp_teams = (tp_named.join(team_pages.select("url", "team_id"), "url")
                .select(src.alias("source"), league.alias("source_league_id"),
                        F.col("team_id").alias("source_team_id"),
                        pages.page_name(F.lit("|")).alias("name"), _s("short_code"),
                        order(src, 2, _ts(), F.col("capture_id")).alias("o")))
    roster = records.roster_stats(pages.table_rows(tp))
    sched = parsed.filter(F.col("url").isin(HOCKEY_STAGES["games"]) & live(2))
    games, fallback_issues = game_records(sched, "hmhshl", league, 4, fallback=True)
    issues.append(fallback_issues)
    return Payload(leagues, standing_teams(st).unionByName(tp_teams), st.select(*STANDING_COLS),
                   games, stat_records(roster, 3), union_all(spark, issues, ISSUE_COLS),
                   _no_fatal(spark))


# --- the two BC sites ------------------------------------------------------------------------

SEED_PATTERNS = {"bc_football": "front_pagePro.cfm", "bc_basketball": "slider.cfm"}


def _linked_pages(fetched: DataFrame, links: DataFrame, source: str, what: str,
                  spark) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(usable pages, fatal reasons, warnings) for pages a seed page links to.

    A linked page that was captured but failed (error status, empty body,
    robots refusal) fails the run, as a failed fetch would. A linked page
    the archive never captured is skipped with a warning: the archive, not
    the site, lacks it.
    """
    src = F.lit(source)
    checked = _lookup(fetched, links)
    fatal = checked.filter(F.col("capture_id").isNotNull() & ~F.col("ok")).select(
        src.alias("source"), F.concat(F.lit(f"{what} page could not be fetched: "),
                                      F.col("url")).alias("message"),
        F.col("url").alias("raw_pointer"))
    warn = issue(checked.filter(F.col("capture_id").isNull()), src, F.lit(None), "warning",
                 F.concat(F.lit(f"{what} page is not in the capture archive: "), F.col("url")),
                 F.col("url"), order(src, 0, F.xxhash64("url")))
    return checked.filter(F.col("ok")), fatal, warn


def bc_payload(spark, fetched: DataFrame, scope: Scope, source: str, year: int) -> Payload:
    """Records of one BC site: discovery, landing pages, four endpoint pages per league.

    Two written stages keep plans small and make the parse run once: the
    checked page list (every needed URL with its league, kind and fetch
    status), then the parse of the usable ones.
    """
    src = F.lit(source)
    base = pages.SOURCE_BASES[source]
    html = fetched.filter((F.col("kind") == "html") & (F.col("source") == source))
    fatal, issues = [], []
    seeds = None
    if scope.league_id is None:
        seeds = html.filter(F.col("url").contains(SEED_PATTERNS[source]))
        fatal.append(seeds.filter(~F.col("ok")).select(
            src.alias("source"), F.concat(F.lit("Seed page could not be fetched: "),
                                          F.col("url")).alias("message"),
            F.col("url").alias("raw_pointer")))
        seeds = seeds.filter(F.col("ok"))
        seed_pages = seeds.select("capture_id", "url", "fetched_at", "body")
        if source == "bc_basketball":
            pick = seeds.select(F.explode(F.regexp_extract_all(
                F.col("body"), F.lit(r'(?i)href="(pick_league\.cfm\?[^"]+)"'), 1)).alias("href"))
            pick = pick.select(F.concat(F.lit(base), F.replace(
                F.col("href"), F.lit("&amp;"), F.lit("&"))).alias("url")).distinct()
            pickers, bad, warn = _linked_pages(fetched, pick, source, "Picker", spark)
            fatal.append(bad)
            issues.append(warn)
            seed_pages = seed_pages.unionByName(pickers.select("capture_id", "url", "fetched_at",
                                                               "body"))
        found = discovery.discover_leagues(seed_pages.withColumn("source", src))
        leagues = found.select("source", "league_id", F.col("first_seen").alias("seen"))
        none_found = spark.range(1).select(F.lit(1).alias("k")).join(
            leagues.select(F.lit(1).alias("k")).distinct(), "k", "left_anti")
        issues.append(issue(none_found, src, F.lit(None), "error",
                            f"The seed pages of {source} link to no league", F.lit(None), order(src, 0)))
    else:
        leagues = spark.createDataFrame([(source, scope.league_id)],
                                        "source string, league_id string")
        leagues = leagues.withColumn("seen", F.struct(
            F.lit(None).cast("timestamp").alias("fetched_at"),
            F.lit(None).cast("bigint").alias("capture_id")))
    leagues = leagues.select("league_id", F.struct(
        F.unix_micros("seen.fetched_at").alias("a"), F.col("seen.capture_id").alias("b"),
        F.xxhash64("league_id").alias("c")).alias("lo"))

    def lo(stage: int, *p: Column) -> Column:
        return order(src, stage, F.col("lo.a"), F.col("lo.b"), F.col("lo.c"), *p)

    # the fetch table already holds the newest capture of each URL
    newest = fetched.filter((F.col("kind") == "html") & (F.col("source") == source))
    usable = F.coalesce(is_usable(), F.lit(False))
    newest = newest.select("url", "capture_id", usable.alias("usable"),
                           F.when(usable, pages.redirect_target(F.col("body"))).alias("target"))
    landing = discovery.resolve_landing(leagues.select(src.alias("source"), "league_id"),
                                        fetched, latest=newest)
    land = _lookup(fetched, landing.select("league_id", F.col("landing_url").alias("url")))
    if source == "bc_basketball":
        current = F.col("body").contains(str(year)) | F.col("body").contains(str(year - 1))
        land = land.withColumn("current", ~F.col("ok") | current)
    else:
        land = land.withColumn("current", F.lit(True))
    endpoints = discovery.league_endpoints(
        land.filter(F.col("ok") & F.col("current")).select(src.alias("source"), "league_id",
                                                           "body"))
    needed = (land.filter(F.col("current")).select("league_id", "url",
                                                   F.lit("landing").alias("kind"))
              .unionByName(endpoints.select("league_id", "url", "kind")))
    checked = _lookup(fetched, needed).select("league_id", "url", "kind", "ok", "capture_id")
    bad = checked.filter(~F.col("ok")).groupBy("league_id").agg(
        F.min_by("url", F.struct("kind", "url")).alias("bad_url"))
    plan = (checked.join(bad, "league_id", "left")
            .unionByName(land.filter(~F.col("current")).select(
                "league_id", "url", F.lit("stale").alias("kind"), "ok", "capture_id",
                F.lit(None).cast("string").alias("bad_url")))
            .join(leagues, "league_id"))
    plan = materialize(plan, f"{source}_pages")

    if source == "bc_basketball":
        issues.append(issue(plan.filter(F.col("kind") == "stale"), src, F.col("league_id"), "info",
                            SKIPPED_MESSAGE,
                            F.col("url"), lo(1)))
    failed = plan.filter(F.col("bad_url").isNotNull() & (F.col("kind") == "landing"))
    failed_msg = F.concat(F.lit("A page of the league could not be fetched: "),
                          F.col("bad_url"))
    issues.append(issue(failed, src, F.col("league_id"), "error", failed_msg,
                        F.col("league_id"), lo(1)))
    if scope.league_id is not None:
        fatal.append(failed.select(src.alias("source"), failed_msg.alias("message"),
                                   F.col("league_id").alias("raw_pointer")))
    kept = plan.filter(F.col("bad_url").isNull() & (F.col("kind") != "stale"))
    parsed = materialize(parsed_needed(fetched, kept.select("url")), f"{source}_parsed")

    def of_kind(kind: str) -> DataFrame:
        k = kept.filter(F.col("kind") == kind).select("url", "lo").dropDuplicates(["url"])
        return parsed.join(k, "url")

    seasons = keep_keys(fetched, plan.filter(F.col("kind") == "landing"), "capture_id").select(
        "capture_id", pages.season_label(F.col("body")).alias("season_label"))
    landing_pages = of_kind("landing").join(seasons, "capture_id")
    lg = (landing_pages.join(kept.filter(F.col("kind") == "landing").select("url", "league_id"),
                             "url")
          .select(src.alias("source"), F.col("league_id").alias("source_league_id"),
                  F.lit(records.SOURCE_SPORT[source]).alias("sport"), F.lit("BC").alias("province"),
                  "season_label", pages.page_name(F.lit("-")).alias("display_name"),
                  F.to_json(F.struct(F.col("url").alias("landing_url"))).alias("metadata_json"),
                  lo(0).alias("o")))
    st = standings_records(pages.table_rows(of_kind("standings")), None, 1)
    link_t = records.link_teams(pages.page_links(of_kind("teams")), url_filter=False)
    link_teams = link_t.select("source", F.col("league_id").alias("source_league_id"),
                               F.col("team_id").alias("source_team_id"), "name", _s("short_code"),
                               order(src, 2, F.unix_micros("o.fetched_at"), F.col("o.capture_id"),
                                     F.col("o.pos")).alias("o"))
    ps = records.html_player_stats(pages.table_rows(of_kind("stats")), url_filter=False)
    games, fb_issues = game_records(of_kind("schedules"), source,
                                    records.league_param(F.col("url")), 4,
                                    fallback=(source == "bc_football"))
    if fb_issues is not None:
        issues.append(fb_issues)
    leagues_out, teams_out, standings_out = lg, standing_teams(st).unionByName(link_teams), \
        st.select(*STANDING_COLS)
    if source == "bc_basketball" and seeds is not None:
        rk = ranking_payload(spark, fetched, seeds, year)
        leagues_out = leagues_out.unionByName(rk.leagues)
        teams_out = teams_out.unionByName(rk.teams)
        standings_out = standings_out.unionByName(rk.standings)
        fatal.append(rk.fatal)
        issues.append(rk.issues)
    all_fatal = _no_fatal(spark)
    for f in fatal:
        all_fatal = all_fatal.unionByName(f)
    return Payload(leagues_out, teams_out, standings_out, games, stat_records(ps, 3),
                   union_all(spark, issues, ISSUE_COLS), all_fatal)


def ranking_payload(spark, fetched: DataFrame, seeds: DataFrame, year: int) -> Payload:
    """Ranking pages linked from the basketball seed pages, as extra leagues."""
    src = F.lit("bc_basketball")
    seed_parsed = parse_pages(seeds.select("capture_id", "url", "source", "fetched_at", "body"))
    links = materialize(discovery.ranking_links(pages.page_links(seed_parsed)), "ranking_links")
    usable, fatal, warn = _linked_pages(fetched, links.select("url"), "bc_basketball", "Ranking",
                                        spark)
    parsed = materialize(parsed_needed(fetched, usable.select("url")), "ranking_parsed")
    rows = pages.table_rows(parsed)
    titles = pages.table_titles(parsed)
    rk = records.ranking_tables(rows, links, titles, year)
    ro = order(src, 5, _ts(), F.col("capture_id"), F.col("table_idx"), F.col("row_idx"))
    leagues = (rk.groupBy("league_id")
               .agg(F.max_by(F.struct("display_name", "season_label", F.to_json(F.struct(
                   F.col("url").alias("ranking_url"), "section")).alias("metadata_json")),
                             F.struct("fetched_at", "capture_id", "table_idx", "row_idx")).alias("x"),
                    F.min(ro).alias("o"))
               .select(src.alias("source"), F.col("league_id").alias("source_league_id"),
                       F.lit("basketball").alias("sport"), F.lit("BC").alias("province"),
                       "x.season_label", "x.display_name",
                       "x.metadata_json", "o"))
    teams = rk.select(src.alias("source"), F.col("league_id").alias("source_league_id"),
                      F.col("team_key").alias("source_team_id"), F.col("team_name").alias("name"),
                      _s("short_code"), ro.alias("o"))
    none_l = F.lit(None).cast("bigint")
    standings = rk.select(src.alias("source"), F.col("league_id").alias("source_league_id"),
                          F.col("team_key").alias("source_team_id"), "team_name", "rank",
                          none_l.alias("gp"), none_l.alias("w"), none_l.alias("l"),
                          F.lit(None).cast("double").alias("pts"),
                          canonical_json_of_map(F.map_from_arrays("keys", "vals")).alias("custom_json"),
                          ro.alias("o"))
    return Payload(leagues, teams, standings, None, None, warn, fatal)


# --- a whole run ------------------------------------------------------------------------------

def run_payload(spark, captures: DataFrame, robots: DataFrame, scope: Scope,
                year: int, fetched: DataFrame | None = None,
                enabled: dict[str, bool] | None = None) -> Payload:
    """Records, issues and fatal reasons of one run over the sources in scope.

    ``enabled`` switches sources off for a run over all of them; a run over
    one source or one league ignores it, so a disabled source can still be
    run on its own.
    """
    fetched = fetch_table(captures, robots) if fetched is None else fetched
    parts = []
    for source in SOURCES:
        if not scope.covers(source):
            continue
        if scope.source is None and enabled is not None and not enabled.get(source, True):
            continue
        if source == "rseq":
            parts.append(feed_payload(spark, fetched, scope))
        elif source == "hmhshl":
            parts.append(hockey_payload(spark, fetched, scope))
        else:
            parts.append(bc_payload(spark, fetched, scope, source, year))
    cols = {"leagues": LEAGUE_COLS, "teams": TEAM_COLS, "standings": STANDING_COLS,
            "games": GAME_COLS, "player_stats": STAT_COLS, "issues": ISSUE_COLS}
    merged = {k: union_all(spark, [getattr(p, k) for p in parts], c) for k, c in cols.items()}
    fatal = _no_fatal(spark)
    for p in parts:
        fatal = fatal.unionByName(p.fatal)
    return Payload(fatal=fatal, **merged)
