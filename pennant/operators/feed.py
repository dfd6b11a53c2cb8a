"""Typed records from the league feed's JSON documents.

A feed document is one JSON object per league with lists of teams,
standings, games in six season phases, and any number of player statistic
lists named ``League...Stats``. Everything here is a column expression over
the document text:

* ``from_json`` to ``map<string,string>`` keeps the keys in document order
  and gives each value as its JSON text (nested values as compact JSON),
  which is what metric order and text fields need;
* ``try_parse_json`` to a Variant keeps each value's JSON type, which the
  fallback rules need: numeric 0, false, null and empty text count as
  missing, while the text "0" does not.

No document is parsed on the driver and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.functions.columns import (canonical_json, canonical_json_of_map, classify_sport,
                                       clean_text, stable_key, to_double, to_long)
from pennant.operators.records import primary_metric_slots

FEED_SOURCE = "rseq"
FEED_PROVINCE = "QC"

# Season-phase game lists of a feed document, in the order they are read.
GAME_LISTS = ["PreSeasonGames", "RegularSeasonGames", "PostSeasonGames", "ChampionshipGames",
              "ConferenceChampionshipGames", "AllStarGames"]

# Fields of the document itself that are read with their JSON type.
TYPED_FIELDS = ["LeagueName", "SportName", "SchoolYearYears"]

# Keys of a player statistics row that identify the player or team; never metrics.
STAT_IDENTITY_KEYS = ["LeagueId", "TeamId", "TeamName", "TeamCode", "AthleteId",
                      "AthleteLastName", "AthleteFirstName", "FullName", "LastName", "FirstName"]

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def feed_league_param(url: Column) -> Column:
    """The leagueId query parameter of a feed document URL."""
    return F.nullif(F.regexp_extract(url, r"(?i)[?&]leagueid=([^&#]*)", 1), F.lit(""))


def feed_documents(captures: DataFrame) -> DataFrame:
    """Usable JSON captures whose body is a JSON object.

    Output: capture_id, url, source, fetched_at, league_id, doc (ordered map of
    top-level keys to JSON text), typed (its league fields as a Variant).
    """
    docs = captures.filter((F.col("kind") == "json") & (F.col("status") == 200)
                           & F.col("body").isNotNull() & (F.length("body") > 0))
    return (docs.select("capture_id", "url", "source", "fetched_at",
                        feed_league_param(F.col("url")).alias("league_id"),
                        *document_columns("body"))
            .filter(F.col("doc").isNotNull()))


def document_columns(body: str) -> tuple[Column, Column]:
    """``doc`` and ``typed`` of a document's text; ``doc`` is NULL unless it is a JSON object.

    A Variant holds 128 MiB at most, so only the named fields become one and
    documents of any length keep their records.
    """
    fields = F.from_json(body, ", ".join(f"{name} variant" for name in TYPED_FIELDS))
    return (F.from_json(body, "map<string,string>").alias("doc"),
            F.to_variant_object(fields).alias("typed"))


# --- JSON value helpers ------------------------------------------------------------

def field(v: Column, name: str) -> Column:
    """Member ``name`` of a Variant object, as a Variant (NULL when absent)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def json_text(v: Column, name: str) -> Column:
    """Member ``name`` as text: strings as themselves, other values as JSON."""
    x = field(v, name)
    kind = F.schema_of_variant(x)
    return (F.when(x.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
            .when(kind == "STRING", F.try_variant_get(x, "$", "string"))
            .otherwise(F.to_json(x)))


def truthy(v: Column, name: str) -> Column:
    """Whether member ``name`` is present and not null, '', 0, false, [] or {}."""
    x = field(v, name)
    kind = F.schema_of_variant(x)
    text = F.try_variant_get(x, "$", "string")
    empty = (F.when(kind == "VOID", True)
             .when(kind == "STRING", text == "")
             .when(kind == "BOOLEAN", text == "false")
             .when(kind.rlike(_NUMERIC), F.try_variant_get(x, "$", "double") == 0)
             .when(kind.startswith("ARRAY"), F.to_json(x) == "[]")
             .when(kind.startswith("OBJECT"), F.to_json(x) == "{}")
             .otherwise(False))
    return x.isNotNull() & ~F.coalesce(empty, F.lit(False))


def first_truthy(v: Column, *names: str) -> Column:
    """Text of the first truthy member among ``names``, else NULL."""
    out = F.lit(None).cast("string")
    for name in reversed(names):
        out = F.when(truthy(v, name), json_text(v, name)).otherwise(out)
    return out


def truthy_or(v: Column, name: str, fallback: str) -> Column:
    """Text of ``name`` when truthy, else of ``fallback`` as it is (even 0 or empty)."""
    return F.when(truthy(v, name), json_text(v, name)).otherwise(json_text(v, fallback))


def _element_list(doc: Column, key: str) -> Column:
    """Elements of the top-level list ``key`` as JSON texts (empty if absent or null)."""
    return F.coalesce(F.from_json(F.try_element_at(doc, F.lit(key)), "array<string>"),
                      F.array().cast("array<string>"))


# --- records -----------------------------------------------------------------------

def league_sport() -> Column:
    """A document's sport: by its sport name, else by the address ``hint_url`` of the page that embeds it."""
    t = F.col("typed")
    name = F.when(F.schema_of_variant(field(t, "SportName")) == "STRING", F.nullif(json_text(t, "SportName"), F.lit("")))
    return classify_sport(F.coalesce(name, F.col("hint_url"), F.lit("")))


def with_hints(docs: DataFrame, page_hints: DataFrame) -> DataFrame:
    """Documents with ``hint_url``, the newest usable league page that embeds each one's id.

    ``page_hints`` (league_id, url) has one short row per league and is to be a
    stored table, so that its size is known and documents need not move.
    """
    return docs.join(page_hints.select("league_id", F.col("url").alias("hint_url")), "league_id", "left")


def feed_leagues(docs: DataFrame, page_hints: DataFrame | None = None) -> DataFrame:
    """One league per document.

    ``page_hints`` holds (league_id, url) of the newest usable league page that
    embeds each id; its URL gives the sport when the document names none.
    Without it, ``docs`` carries that URL as ``hint_url`` (NULL when unknown).
    """
    t = F.col("typed")
    docs = docs if page_hints is None else with_hints(docs, page_hints)
    name = first_truthy(t, "LeagueName")
    season = clean_text(first_truthy(t, "SchoolYearYears"))
    return (docs
            .select("capture_id", "fetched_at", "league_id",
                    league_sport().alias("sport"),
                    F.lit(FEED_PROVINCE).alias("province"),
                    F.nullif(season, F.lit("")).alias("season_label"),
                    clean_text(F.coalesce(name, F.concat(F.lit("RSEQ "), F.col("league_id"))))
                    .alias("display_name"),
                    F.col("url").alias("api_url"),
                    F.col("hint_url").alias("league_url")))


def _elements(docs: DataFrame, key: str) -> DataFrame:
    """(capture_id, fetched_at, league_id, pos, e, ev) per element of list ``key``."""
    return (docs.select("capture_id", "fetched_at", "league_id",
                        F.posexplode(_element_list(F.col("doc"), key)).alias("pos", "e"))
            .withColumn("pos", F.col("pos").cast("int"))
            .withColumn("ev", F.try_parse_json("e")))


def feed_teams(docs: DataFrame) -> DataFrame:
    """One team per element of Teams whose name is non-empty after cleaning."""
    e = F.col("ev")
    out = _elements(docs, "Teams").select(
        "capture_id", "fetched_at", "pos", "league_id",
        first_truthy(e, "TeamId").alias("team_id"),
        clean_text(first_truthy(e, "TeamName")).alias("name"),
        F.nullif(clean_text(first_truthy(e, "TeamCode")), F.lit("")).alias("short_code"))
    return out.filter(F.col("name") != "")


def feed_standings(docs: DataFrame) -> DataFrame:
    """One standing per element of Standings with a name; points fall back to LeaguePoints."""
    e = F.col("ev")
    out = _elements(docs, "Standings").select(
        "capture_id", "fetched_at", "pos", "league_id",
        first_truthy(e, "TeamId").alias("team_id"),
        clean_text(first_truthy(e, "TeamName", "TeamNameDiffusionHtml")).alias("team_name"),
        to_long(json_text(e, "Position")).alias("rank"),
        to_long(json_text(e, "GamesPlayed")).alias("gp"),
        to_long(json_text(e, "Wins")).alias("w"),
        to_long(json_text(e, "Losses")).alias("l"),
        to_double(truthy_or(e, "TotalPoints", "LeaguePoints")).alias("pts"),
        canonical_json("e", exclude=["TeamNameDiffusionHtml"]).alias("custom_json"))
    return out.filter(F.col("team_name") != "")


def feed_games(docs: DataFrame) -> DataFrame:
    """Games of the six phase lists, numbered across them; both teams required."""
    lists = F.concat(*[_element_list(F.col("doc"), k) for k in GAME_LISTS])
    g = (docs.select("capture_id", "fetched_at", "league_id",
                     F.posexplode(lists).alias("pos", "e"))
         .withColumn("pos", F.col("pos").cast("int"))
         .withColumn("ev", F.try_parse_json("e")))
    e = F.col("ev")
    custom = F.create_map(F.lit("season_type"), json_text(e, "SeasonType"),
                          F.lit("description"), json_text(e, "Description"),
                          F.lit("is_released"), json_text(e, "IsReleased"))
    out = g.select(
        "capture_id", "fetched_at", "pos", "league_id",
        first_truthy(e, "GameId").alias("source_game_id"),
        F.nullif(clean_text(first_truthy(e, "GameDate", "GameDateFormatted")), F.lit(""))
        .alias("date_time"),
        clean_text(first_truthy(e, "HomeTeamName")).alias("home_team"),
        clean_text(first_truthy(e, "VisitingTeamName")).alias("away_team"),
        to_long(json_text(e, "HomeTeamScore")).alias("home_score"),
        to_long(json_text(e, "VisitingTeamScore")).alias("away_score"),
        F.nullif(clean_text(first_truthy(e, "GameResultFormatted")), F.lit("")).alias("status"),
        F.nullif(clean_text(first_truthy(e, "SportFacilityDescription")), F.lit("")).alias("venue"),
        json_text(e, "SeasonType").alias("season_type"),
        canonical_json_of_map(custom).alias("custom_json"))
    return out.filter((F.col("home_team") != "") & (F.col("away_team") != ""))


def feed_player_stats(docs: DataFrame) -> DataFrame:
    """Player statistics of every top-level ``League...Stats`` list of objects.

    The list's key is the stat group. Metrics are the row's other members in
    document order, cleaned, with empty and null values left out; the five
    slots follow the league's sport, for which ``docs`` carries ``hint_url``
    (see :func:`with_hints`).
    """
    groups = docs.select("capture_id", "fetched_at", "league_id", league_sport().alias("sport"),
                         F.posexplode(F.map_entries("doc")).alias("group_pos", "g"))
    groups = groups.filter(F.col("g.key").startswith("League") & F.col("g.key").endswith("Stats"))
    groups = groups.select("capture_id", "fetched_at", "league_id", "sport", "group_pos",
                           F.col("g.key").alias("stat_group"),
                           F.from_json("g.value", "array<string>").alias("rows"))
    # a list whose first element is an object
    groups = groups.filter((F.size("rows") > 0)
                           & F.get(F.col("rows"), 0).startswith("{"))
    rows = (groups.select("capture_id", "fetched_at", "league_id", "sport", "group_pos", "stat_group",
                          F.posexplode("rows").alias("pos", "e"))
            .withColumn("pos", F.col("pos").cast("int"))
            .withColumn("ev", F.try_parse_json("e"))
            .withColumn("m", F.from_json("e", "map<string,string>")))
    e = F.col("ev")

    def part(name: str) -> Column:
        return F.coalesce(json_text(e, name), F.lit(""))

    full = F.when(truthy(e, "FullName"), json_text(e, "FullName")).otherwise(
        F.concat(part("AthleteFirstName"), F.lit(" "), part("AthleteLastName")))
    skip = F.array(*[F.lit(k) for k in STAT_IDENTITY_KEYS])
    entries = F.filter(
        F.transform(F.map_entries("m"), lambda x: F.struct(x["key"].alias("k"),
                                                           clean_text(x["value"]).alias("v"))),
        lambda x: ~F.array_contains(skip, x["k"]) & (x["v"] != ""))
    rank = F.coalesce(F.nullif(to_long(json_text(e, "Position")), F.lit(0)),
                      (F.col("pos") + 1).cast("bigint"))
    out = rows.select(
        "capture_id", "fetched_at", "group_pos", "pos", "league_id", "sport", "stat_group",
        first_truthy(e, "AthleteId").alias("source_player_id"),
        clean_text(full).alias("player_name"),
        F.nullif(clean_text(first_truthy(e, "TeamName")), F.lit("")).alias("team_name"),
        rank.alias("rank"),
        F.transform(entries, lambda x: x["k"]).alias("metric_keys"),
        F.transform(entries, lambda x: x["v"]).alias("metric_vals"))
    out = out.filter(F.col("player_name") != "")
    return out.select("*", *primary_metric_slots(F.col("metric_keys"), F.col("metric_vals"), F.col("sport")),
                      canonical_json_of_map(F.map_from_arrays("metric_keys", "metric_vals"))
                      .alias("metrics_json"))


def feed_league_key(league_id: Column) -> Column:
    """Stored league id of a feed league: 16 hex of SHA-1 of 'rseq|<id>'."""
    return stable_key(F.lit(FEED_SOURCE), league_id, length=16)
