"""Games read from schedule text cards, for schedule pages without a games table.

A card starts at a date line such as ``FRI SEP. 12 at 7:00PM``; the lines
that follow it (a fixed window that does not stop at the next card) carry
the two team names, two scores and perhaps a FINAL marker.

All of it runs on each page's own array of lines with higher-order
functions: a page's cards, windows and de-duplication never leave the row
of that page, so no shuffle is needed however many pages there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.functions.columns import LINE_BREAKS, clean_text

# A whole date line: weekday, three-letter month with a dot, day, 'at', time.
DATE_LINE = r"(?i)^(MON|TUE|WED|THU|FRI|SAT|SUN)\s+[A-Z]{3}\.\s+\d{1,2}\s+at\s+\d{1,2}:\d{2}(AM|PM)$"
SCORE_LINE = r"^[0-9]{1,3}$"

# Lines a card window spans, the date line included, per source.
WINDOW = {"bc_football": 14, "hmhshl": 12}


def schedule_text_pages() -> Column:
    """Schedule pages that may fall back to text cards."""
    url = F.col("url")
    return (((F.col("source") == "bc_football") & url.contains("schedules.cfm"))
            | ((F.col("source") == "hmhshl") & (url.contains("/schedule/") | url.contains("/results/"))))


def window_width(source: Column) -> Column:
    """Lines in a text card's window, the date line included, for the page's site."""
    return F.when(source == "bc_football", F.lit(WINDOW["bc_football"])).otherwise(
        F.lit(WINDOW["hmhshl"]))


def page_line_array(text: Column) -> Column:
    """Cleaned, non-empty lines of a page's visible text."""
    return F.filter(F.transform(F.split(text, LINE_BREAKS), lambda s: clean_text(s)),
                    lambda s: s != "")


def _marked_lines(text: Column) -> Column:
    """Lines with their number and the date, score and team-candidate flags."""
    def mark(line: Column, i: Column) -> Column:
        is_date = line.rlike(DATE_LINE)
        is_score = line.rlike(SCORE_LINE)
        return F.struct(i.alias("line_no"), line.alias("line"), is_date.alias("is_date"),
                        is_score.alias("is_score"),
                        ((F.length(line) >= 3) & ~is_date & ~is_score
                         & ~F.upper(line).isin("FINAL", "TBA")).alias("is_team"))
    return F.transform(page_line_array(text), mark)


def _nearest(window: Column, score: Column) -> Column:
    """Closest team-candidate line before ``score`` inside the window, or NULL."""
    before = F.filter(window, lambda e: e["is_team"] & (e["line_no"] < score["line_no"]))
    return F.when(score.isNotNull() & (F.size(before) > 0), F.element_at(before, -1)["line"])


def _with_lines(pages: DataFrame) -> DataFrame:
    """Adds ``lines`` (marked lines) and ``width`` as columns, computed once per page.

    Lambdas below refer to these columns rather than to the expressions, so
    the page text is split and cleaned once, not once per card.
    """
    return pages.withColumn("lines", _marked_lines(F.col("text"))).withColumn(
        "width", window_width(F.col("source")))


def card_windows(pages: DataFrame) -> DataFrame:
    """One row per date line: capture_id, date_line_no, date_time and its window.

    ``pages`` are parsed schedule pages with capture_id, url, source, text.
    The window holds the date line and the next width-1 lines.
    """
    p = _with_lines(pages)
    cards = F.transform(
        F.filter("lines", lambda e: e["is_date"]),
        lambda e: F.struct(e["line_no"].alias("date_line_no"), e["line"].alias("date_time"),
                           F.slice(F.col("lines"), e["line_no"] + 1, F.col("width"))
                           .alias("window")))
    return p.select("capture_id", "url", "source", F.inline(cards))


def score_lines(windows: DataFrame) -> DataFrame:
    """Adds the first two score lines (away, home) of each window."""
    scores = F.filter("window", lambda e: e["is_score"])
    return windows.withColumn("away_s", F.get(scores, 0)).withColumn("home_s", F.get(scores, 1))


def nearest_team(windows: DataFrame) -> DataFrame:
    """For each card and each of its first two score lines, the nearest team line."""
    s = score_lines(windows)
    entries = F.array_compact(F.array(
        F.when(F.col("away_s").isNotNull(), F.struct(
            F.col("away_s.line_no").alias("score_line_no"),
            _nearest(F.col("window"), F.col("away_s")).alias("team"))),
        F.when(F.col("home_s").isNotNull(), F.struct(
            F.col("home_s.line_no").alias("score_line_no"),
            _nearest(F.col("window"), F.col("home_s")).alias("team")))))
    return s.select("capture_id", F.col("date_line_no").cast("int").alias("date_line_no"),
                    F.inline(entries)).withColumn("score_line_no",
                                                  F.col("score_line_no").cast("int"))


def card_candidates(windows: DataFrame) -> DataFrame:
    """Every card with two scores and two team names, before de-duplication."""
    s = score_lines(windows)
    final = F.exists("window", lambda e: F.lower(e["line"]).contains("final"))
    out = s.select(
        "capture_id", "url", "source",
        F.col("date_line_no").cast("int").alias("line_no"), "date_time",
        _nearest(F.col("window"), F.col("away_s")).alias("away_team"),
        _nearest(F.col("window"), F.col("home_s")).alias("home_team"),
        F.col("away_s.line").cast("bigint").alias("away_score"),
        F.col("home_s.line").cast("bigint").alias("home_score"),
        F.when(final, F.lit("FINAL")).otherwise(F.lit("SCHEDULED")).alias("status"))
    return out.filter(F.col("away_team").isNotNull() & F.col("home_team").isNotNull()
                      & F.col("home_score").isNotNull())


def keep_first(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """First row per key by ``order``: a grouped ``min_by``, reduced map-side.

    Unlike ``dropDuplicates`` the survivor is decided by order, not by
    whichever copy arrives first.
    """
    rest = [c for c in df.columns if c not in keys]
    first = F.min_by(F.struct(*rest), F.struct(*order))
    return df.groupBy(*keys).agg(first.alias("_first")).select(*keys, "_first.*")


def text_games(pages: DataFrame) -> DataFrame:
    """Text-card games per page, the first of equal (date line, away, home) kept.

    The de-duplication runs inside each page's row: a card is kept when no
    earlier card of the same page has the same key. Lines, then cards, are
    computed in their own projections so each is built once per page.
    """
    def card(e: Column) -> Column:
        window = F.slice(F.col("lines"), e["line_no"] + 1, F.col("width"))
        scores = F.filter(window, lambda x: x["is_score"])
        away_s, home_s = F.get(scores, 0), F.get(scores, 1)
        final = F.exists(window, lambda x: F.lower(x["line"]).contains("final"))
        return F.struct(
            e["line_no"].alias("line_no"), e["line"].alias("date_time"),
            _nearest(window, away_s).alias("away_team"),
            _nearest(window, home_s).alias("home_team"),
            away_s["line"].cast("bigint").alias("away_score"),
            home_s["line"].cast("bigint").alias("home_score"),
            F.when(final, F.lit("FINAL")).otherwise(F.lit("SCHEDULED")).alias("status"))

    p = _with_lines(pages)
    cards = F.filter(F.transform(F.filter("lines", lambda e: e["is_date"]), card),
                     lambda c: c["away_team"].isNotNull() & c["home_team"].isNotNull()
                     & c["home_score"].isNotNull())
    p = p.select("capture_id", "url", "source", "fetched_at", cards.alias("cards"))

    def unseen(c: Column, i: Column) -> Column:
        earlier = F.slice(F.col("cards"), 1, i)
        return ~F.exists(earlier, lambda q: (q["date_time"] == c["date_time"])
                         & (q["away_team"] == c["away_team"])
                         & (q["home_team"] == c["home_team"]))

    kept = F.filter("cards", unseen)
    out = p.select("capture_id", "url", "source", "fetched_at", F.inline(kept))
    return out.withColumn("line_no", F.col("line_no").cast("int"))


FALLBACK_MESSAGE = "No table games found; used text fallback"


def games_with_fallback(pages: DataFrame, table_games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(games, issues) of schedule pages: table games, else text games plus an info issue.

    ``pages`` are parsed schedule pages that may fall back (see
    :func:`schedule_text_pages`) and know whether they have table games as
    ``has_games``; ``table_games`` are the games of those that do.
    """
    table = table_games.select(
        "capture_id",
        F.concat(F.lit("t:"), F.col("table_idx").cast("string"), F.lit(":"),
                 F.col("row_idx").cast("string")).alias("row_id"),
        "home_team", "away_team", "home_score", "away_score", "status",
        F.lit(False).alias("fallback"))
    fallback_pages = pages.where("NOT has_games")
    text = text_games(fallback_pages).select(
        "capture_id", F.concat(F.lit("l:"), F.col("line_no").cast("string")).alias("row_id"),
        "home_team", "away_team", "home_score", "away_score", "status",
        F.lit(True).alias("fallback"))
    issues = fallback_pages.select(
        "capture_id", "source", F.lit("info").alias("severity"),
        F.lit(FALLBACK_MESSAGE).alias("message"), F.col("url").alias("raw_pointer"))
    return table.unionByName(text), issues
