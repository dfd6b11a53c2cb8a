"""Games over a whole season: one record per game, team ratings, dates and title odds.

Every run stores the games it read anew, so one game has many snapshot rows. They
are folded into one record first; everything else here builds on those records.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennant.functions.columns import clean_text
from pennant.session import materialize

RESULT_COLUMNS = ["id", "league_id", "source_game_id", "date_time", "home_team", "away_team",
                  "home_score", "away_score", "status", "venue"]


def successful_runs(ledger: DataFrame) -> DataFrame:
    """(run_id, started_at) of the runs that ended well."""
    return ledger.where(F.col("status") == "success").select("run_id", "started_at")


def season_results(ledger: DataFrame, games: DataFrame) -> DataFrame:
    """One lasting record per game over all successful runs.

    Rows of a league are one game if their site id is equal or, without one, if
    date text and both teams are. The newest row gives the details; ``runs``
    counts the runs that hold the game and ``score_changes`` how often its pair
    of scores changed from one row to the next.
    """
    g = games.select(*RESULT_COLUMNS, "run_id", "ord").join(successful_runs(ledger), "run_id")
    g = g.withColumn("unnumbered", F.when(F.col("source_game_id").isNull(),
                                          F.struct("date_time", "home_team", "away_team")))
    game = ["league_id", "source_game_id", "unnumbered"]
    order = ["started_at", "run_id", "ord", "id"]
    # the window and the aggregate share one shuffle; rows of one run are neighbours
    w = Window.partitionBy(*game).orderBy(*order)
    before = F.lag(F.struct("run_id", F.struct("home_score", "away_score").alias("score"))).over(w)
    g = g.withColumn("before", before)
    same_score = F.col("before.score").eqNullSafe(F.struct("home_score", "away_score"))
    return g.groupBy(*game).agg(
        F.max_by(F.struct(*RESULT_COLUMNS), F.struct(*order)).alias("last"),
        F.count_if(F.col("before").isNull() | (F.col("before.run_id") != F.col("run_id"))).alias("runs"),
        F.min("started_at").alias("first_seen"), F.max("started_at").alias("last_seen"),
        F.count_if(F.col("before").isNotNull() & ~same_score).alias("score_changes"),
    ).select("last.*", "runs", "first_seen", "last_seen", "score_changes")


def team_name_key(name: Column | str) -> Column:
    """What makes two team names equal: their cleaned text in lower case."""
    return F.lower(clean_text(name))


def team_sides(results: DataFrame, *carried: str) -> DataFrame:
    """Two rows per game, one for each team: league_id, team, opponent, scored, conceded, at_home.

    Games of a team against itself are left out.
    """
    home, away = team_name_key("home_team"), team_name_key("away_team")
    g = results.select("league_id", *carried, "home_score", "away_score", home.alias("h"), away.alias("a")) \
        .where("h != a")

    def side(team: str, opponent: str, scored: str, conceded: str, at_home: bool) -> Column:
        return F.struct(F.col(team).alias("team"), F.col(opponent).alias("opponent"),
                        F.col(scored).alias("scored"), F.col(conceded).alias("conceded"),
                        F.lit(at_home).alias("at_home"))

    both = F.array(side("h", "a", "home_score", "away_score", True), side("a", "h", "away_score", "home_score", False))
    return g.select("league_id", *carried, F.inline(both))


RATING_RESIDUAL = 1e-9      # a rating is off by half of this at most


def team_ratings(results: DataFrame) -> DataFrame:
    """Strength of each team from all its results, allowing for that of its opponents.

    With n games, (n + 2) r = 1 + (wins - losses) / 2 + the sum of the opponents'
    ratings. These equations are sparse, symmetric and positive definite, so
    conjugate gradients solve all leagues side by side: every step is a join over
    the pairs of teams that met and a sum per league, and no league is gathered.
    Steps needed grow with the square root of the games per team at most; where
    everyone meets everyone it is about a dozen, whatever the number of leagues.
    """
    sides = team_sides(results.where("home_score IS NOT NULL AND away_score IS NOT NULL"))
    pairs = materialize(sides.groupBy("league_id", "team", "opponent").agg(
        F.count("*").alias("games"), F.count_if(F.col("scored") > F.col("conceded")).alias("wins"),
        F.count_if(F.col("scored") < F.col("conceded")).alias("losses")), "team-pairs")
    # r is the rating less one half, so that the right side is (wins - losses) / 2
    right = (F.col("wins") - F.col("losses")) / 2
    state = pairs.groupBy("league_id", "team").agg(*[F.sum(c).alias(c) for c in ("games", "wins", "losses")]) \
        .select("*", F.lit(0.0).alias("r"), right.alias("rest"), (right / (F.col("games") + 2)).alias("way"))
    state = materialize(state, "ratings")
    while (state.agg(F.max(F.abs("rest"))).first()[0] or 0) > RATING_RESIDUAL:
        state = materialize(_solver_step(state, pairs), "ratings")
    return state.select("league_id", "team", "games", "wins", "losses", (F.col("r") + 0.5).alias("rating"))


def _solver_step(state: DataFrame, pairs: DataFrame) -> DataFrame:
    """One step of conjugate gradients, scaled by the diagonal, for every league at once."""
    own = F.col("games") + 2
    met = pairs.select("league_id", "team", "opponent", F.col("games").alias("times")).join(
        state.select("league_id", F.col("team").alias("opponent"), "way"), ["league_id", "opponent"])
    pull = met.groupBy("league_id", "team").agg(F.sum(F.col("times") * F.col("way")).alias("pull"))
    s = state.join(pull, ["league_id", "team"]).withColumn("turn", own * F.col("way") - F.col("pull"))
    sums = s.groupBy("league_id").agg(
        F.sum(F.col("way") * F.col("turn")).alias("bend"), F.sum(F.col("rest") ** 2 / own).alias("left"),
        F.sum(F.col("rest") * F.col("turn") / own).alias("cross"), F.sum(F.col("turn") ** 2 / own).alias("square"))
    # a league that is solved stays as it is
    length = F.when(F.col("bend") > 0, F.col("left") / F.col("bend")).otherwise(0.0)
    after = F.greatest(F.col("left") - 2 * length * F.col("cross") + length ** 2 * F.col("square"), F.lit(0.0))
    sums = sums.select("league_id", length.alias("length"),
                       F.when(F.col("left") > 0, after / F.col("left")).otherwise(0.0).alias("keep"))
    rest = F.col("rest") - F.col("length") * F.col("turn")
    return s.join(sums, "league_id").select(
        "league_id", "team", "games", "wins", "losses", (F.col("r") + F.col("length") * F.col("way")).alias("r"),
        rest.alias("rest"), (rest / own + F.col("keep") * F.col("way")).alias("way"))


# --- dates -----------------------------------------------------------------------

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
MONTH = "(" + "|".join(MONTHS) + ")"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:t[0-9]{2}:[0-9]{2}:[0-9]{2})?$"
LONG_DATE = "^" + MONTH + r" [0-9]{1,2}, [0-9]{4}(?: [0-9]{1,2}:[0-9]{2} ?(?:am|pm))?$"
CARD_DATE = r"^[a-z]{3} " + MONTH + r"\. [0-9]{1,2}(?: at [0-9]{1,2}:[0-9]{2} ?(?:am|pm))?$"
DATE_PARTS = "[0-9]+|[a-z]+"


def _date(year: Column, month: Column, day: Column) -> Column:
    """A date from numbers, NULL where there is none such."""
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(year.isNotNull() & month.isNotNull() & day.isNotNull(), text.try_cast("date"))


def game_dates(results: DataFrame) -> DataFrame:
    """``results`` with ``game_date`` and ``start_time`` read from the site's date text.

    The whole text must be a date, alone or with a time: ISO, 'Oct 3, 2025' or
    'FRI OCT. 3'. A date without a year is the one closest to the day when the
    game was first seen, the earlier of two. Anything else gives NULL in both.
    """
    text = F.col("_text")
    form = F.when(text.rlike(ISO_DATE), "iso").when(text.rlike(LONG_DATE), "long").when(text.rlike(CARD_DATE), "card")
    # a step for each, so that no text is cleaned or taken apart more than once
    read = results.withColumn("_text", F.lower(clean_text("date_time"))).withColumn("_form", form) \
        .withColumn("_parts", F.when(F.col("_form").isNotNull(), F.regexp_extract_all("_text", F.lit(DATE_PARTS), F.lit(0))))

    def part(place: int) -> Column:
        return F.get("_parts", F.lit(place))

    def number(place: int) -> Column:
        return part(place).try_cast("int")

    def month(place: int) -> Column:
        return F.nullif(F.array_position(F.array(*map(F.lit, MONTHS)), part(place)), F.lit(0)).cast("int")

    def clock(place: int) -> Column:
        """HH:MM from an hour, a minute and am or pm, or NULL where there is no such time."""
        hour, minute = number(place), number(place + 1)
        late = F.when(part(place + 2) == "pm", 12).otherwise(0)
        return F.when(hour.between(1, 12) & (minute < 60), F.format_string("%02d:%02d", hour % 12 + late, minute))

    seen = F.to_date(F.to_utc_timestamp("first_seen", F.current_timezone()))

    def nearest(years: int) -> Column:
        near = F.array(*[_date(F.year(seen) + k, month(1), number(2)) for k in range(-years, years + 1)])
        return F.array_min(F.transform(F.array_compact(near), lambda d: F.struct(
            F.abs(F.datediff(d, seen)).alias("gap"), d.alias("d"))))["d"]

    is_iso, is_long, is_card = (F.col("_form") == name for name in ("iso", "long", "card"))
    leap_day = (part(1) == "feb") & (number(2) == 29)       # up to eight years from one to the next
    day = (F.when(is_iso, _date(number(0), number(1), number(2)))
           .when(is_long, _date(number(2), month(0), number(1)))
           .when(is_card & leap_day, nearest(8)).when(is_card, nearest(1)))
    time = (F.when(is_iso & (number(4) < 24) & (number(5) < 60) & (number(6) < 60),
                   F.format_string("%02d:%02d", number(4), number(5)))
            .when(is_long, clock(3)).when(is_card, clock(4)))
    timed = F.size("_parts") > 3
    out = read.select("*", day.alias("_day"), time.alias("_time"), timed.alias("_timed"))
    good = F.col("_day").isNotNull() & (~F.col("_timed") | F.col("_time").isNotNull())
    return out.select(*results.columns, F.when(good, F.col("_day")).alias("game_date"),
                      F.when(good, F.col("_time")).alias("start_time"))


def game_calendar(results: DataFrame) -> DataFrame:
    """Every game on a real date, with the days since each team's latest earlier date in the league."""
    # read once: a filter on the date would otherwise repeat all that it is made of
    dated = materialize(game_dates(results), "game-dates")
    home, away = team_name_key("home_team"), team_name_key("away_team")
    days = dated.where("game_date IS NOT NULL").select(
        "league_id", F.explode(F.array_distinct(F.array(home, away))).alias("team"), "game_date").distinct()
    before = F.lag("game_date").over(Window.partitionBy("league_id", "team").orderBy("game_date"))
    rest = days.select("league_id", "team", "game_date", F.datediff("game_date", before).alias("rest"))
    for side, name in (("home", home), ("away", away)):
        own = rest.withColumnsRenamed({"team": f"_{side}", "rest": f"{side}_rest"})
        dated = dated.withColumn(f"_{side}", name).join(own, ["league_id", f"_{side}", "game_date"], "left")
    return dated.select("id", "league_id", "game_date", "start_time", "home_team", "away_team", "home_rest", "away_rest")


# --- title odds ------------------------------------------------------------------

SEASONS = 40_000        # simulated ends of the season: odds are off by 0.0025 as a rule, 0.01 hardly ever
SEASONS_AT_ONCE = 4_000


def title_odds(results: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each team's chance to finish its league with the most wins.

    Open games are played out many times: the home team wins with one half plus
    its rating less its opponent's. Games still open between the same two teams
    at the same place are alike, so a simulation needs one draw per such pair
    and its size doesn't grow with the games. Teams level at the top share it.
    """
    sides = team_sides(results)
    played = F.col("scored").isNotNull() & F.col("conceded").isNotNull()
    teams = sides.groupBy("league_id", "team").agg(
        F.count_if(played & (F.col("scored") > F.col("conceded"))).alias("wins"),
        F.count_if(~played).alias("open_games"))
    teams = materialize(teams.join(ratings.select("league_id", "team", "rating"), ["league_id", "team"], "left")
                        .withColumn("rating", F.coalesce("rating", F.lit(0.5))), "title-teams")
    open_pairs = sides.where(~played & F.col("at_home")).groupBy("league_id", "team", "opponent") \
        .agg(F.count("*").alias("times"))
    # one row per team (without opponent) and per pair with open games
    rows = teams.select("league_id", "team", F.lit(None).cast("string").alias("opponent"), "wins", "rating") \
        .unionByName(open_pairs.select("league_id", "team", "opponent", F.col("times").alias("wins"),
                                       F.lit(None).cast("double").alias("rating")))
    still_open = open_pairs.select("league_id").distinct().withColumn("parts", F.lit(SEASONS // SEASONS_AT_ONCE))
    parts = F.sequence(F.lit(1), F.coalesce("parts", F.lit(1)))
    rows = rows.join(still_open, "league_id", "left").select(
        "league_id", "team", "opponent", "wins", "rating", F.explode(parts).alias("part"))
    shares = rows.groupBy("league_id", "part").applyInPandas(
        _play_out, "league_id string, team string, share double").groupBy("league_id", "team").agg(F.avg("share").alias("odds"))
    return teams.join(shares, ["league_id", "team"]).select("league_id", "team", "wins", "open_games", "odds")


def _play_out(group: pd.DataFrame) -> pd.DataFrame:
    """The share of simulated seasons that each team of one league wins."""
    is_team = group["opponent"].isna()
    teams = group[is_team].sort_values("team")
    pairs = group[~is_team].sort_values(["team", "opponent"])
    names = pd.Index(teams["team"])
    home, away = names.get_indexer(pairs["team"]), names.get_indexer(pairs["opponent"])
    rating, times = teams["rating"].to_numpy(), pairs["wins"].to_numpy()
    chance = np.clip(0.5 + rating[home] - rating[away], 0, 1)
    league = str(group["league_id"].iloc[0])
    random = np.random.default_rng([int(group["part"].iloc[0]), *league.encode()])
    share, left = np.zeros(len(names)), SEASONS_AT_ONCE if len(pairs) else 1
    total = left
    while left:     # a bounded number of draws at a time
        n = min(left, max(1, 2_000_000 // (len(names) + 1)))
        wins = np.tile(teams["wins"].to_numpy(np.int64), (n, 1))
        for h, a, k, p in zip(home, away, times, chance, strict=True):
            won = random.binomial(k, p, n)
            wins[:, h] += won
            wins[:, a] += k - won
        top = wins == wins.max(1, keepdims=True)
        share += (top / top.sum(1, keepdims=True)).sum(0)
        left -= n
    return pd.DataFrame({"league_id": league, "team": names, "share": share / total})
