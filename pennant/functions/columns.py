"""Column expressions that clean and type scraped values.

Every helper takes and returns a Spark ``Column`` so that it runs inside
whole-stage code generation on the executors; none of them is a UDF.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the information separators U+001C..U+001F, which
# Python's str.isspace() also treats as blanks.
WHITESPACE_RUN = r"(?U)[\s\x{1C}-\x{1F}]+"

# Line terminators that split a page's text into lines (str.splitlines set).
LINE_BREAKS = r"\r\n|[\n\r\x{0B}\x{0C}\x{1C}\x{1D}\x{1E}\x{85}\x{2028}\x{2029}]"

# Metric keys ranked first when picking the five metric slots, per sport.
METRIC_PRIORITY = {
    "basketball": ["TotalPoints", "PTS", "Points", "PointsPerGame", "PPG",
                   "Rebounds", "TotalRebounds", "Assists", "A", "G"],
    "hockey": ["PTS", "Pts", "Points", "G", "Goals", "A", "Assists", "PIM",
               "SV%", "GAA"],
    "football": ["Points", "PTS", "Touchdowns", "TD", "QbPassYards", "WrYards",
                 "RbYards", "YDS", "CMP", "ATT"],
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Collapse runs of white space to one space and trim; NULL gives ''."""
    return F.trim(F.regexp_replace(F.coalesce(_col(c), F.lit("")), WHITESPACE_RUN, " "))


def to_long(c: Column | str) -> Column:
    """First signed integer after removing commas; NULL if none or too large."""
    digits = F.regexp_extract(F.replace(_col(c), F.lit(","), F.lit("")), r"-?[0-9]+", 0)
    return digits.try_cast("bigint")


def to_double(c: Column | str) -> Column:
    """First signed decimal number after removing commas ('.915' reads 915)."""
    text = F.regexp_extract(F.replace(_col(c), F.lit(","), F.lit("")), r"-?[0-9]+(\.[0-9]+)?", 0)
    return text.try_cast("double")


def slug(c: Column | str) -> Column:
    """Lower-case, runs outside a-z0-9 to '-', trimmed; empty gives 'unknown'."""
    s = F.regexp_replace(F.lower(_col(c)), r"[^a-z0-9]+", "-")
    s = F.btrim(s, F.lit("-"))
    return F.coalesce(F.nullif(s, F.lit("")), F.lit("unknown"))


def stable_key(*parts: Column | str, length: int = 40) -> Column:
    """SHA-1 hex of the parts joined by '|', NULL parts read as '', cut to length."""
    joined = F.concat_ws("|", *[F.coalesce(_col(p), F.lit("")) for p in parts])
    digest = F.sha1(joined.cast("binary"))
    return digest if length >= 40 else F.substring(digest, 1, length)


def classify_sport(c: Column | str) -> Column:
    """basketball, hockey or football by substring, in that priority."""
    low = F.lower(_col(c))
    return (F.when(low.contains("basket"), "basketball")
            .when(low.contains("hockey"), "hockey")
            .when(low.contains("football"), "football")
            .otherwise("unknown"))


def infer_source(c: Column | str) -> Column:
    """Source of a league from the shape of its id."""
    x = _col(c)
    return (F.when(x.startswith("hmhshl"), "hmhshl")
            .when(x.startswith("ranking-"), "bc_basketball")
            .when(x.rlike(r"\A[0-9A-Fa-f-]{36}\z"), "rseq")
            .when(x.rlike(r"\A[0-9]+\z"), "bc")
            .otherwise("unknown"))


def iso_timestamp(c: Column | str) -> Column:
    """UTC text YYYY-MM-DDTHH:MM:SSZ, fractions dropped, whatever the session zone.

    The epoch seconds are split into a day number and a second of day, so the
    session time zone never enters the formatting.
    """
    secs = F.unix_seconds(_col(c))
    day = F.floor(secs / 86400)
    sod = secs - day * 86400
    date = F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd")
    return F.format_string("%sT%02d:%02d:%02dZ", date,
                           (sod / 3600).cast("int"), ((sod % 3600) / 60).cast("int"),
                           (sod % 60).cast("int"))


# A JSON text's strings, numbers and what lies between them.
JSON_TOKENS = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.eE+-]*|[^"0-9-]+|["-]'
# Starts the text of a number while it passes through a JSON reader.
NUMBER_MARK = r"\u0001#"


def canonical_json(c: Column | str, exclude: list[str] | None = None) -> Column:
    """Object JSON with keys sorted by code point, compact, non-ASCII unescaped.

    Numbers keep the text they are written with (readers would turn 1.50 into
    1.5), nested ones too; nested objects have sorted keys as well. Keys in
    ``exclude`` are left out. Text that is not a JSON object gives NULL.
    """
    tokens = F.regexp_extract_all(_col(c), F.lit(JSON_TOKENS), 0)
    marked = F.array_join(F.transform(tokens, lambda t: F.when(
        t.rlike("^-?[0-9]"), F.concat(F.lit('"' + NUMBER_MARK), t, F.lit('"'))).otherwise(t)), "")
    typed = F.from_json(marked, "map<string,variant>")

    def entry(k: Column) -> Column:
        key = F.regexp_extract(F.to_json(F.array(k)), r"^\[(.*)\]$", 1)
        return F.concat(key, F.lit(":"), F.coalesce(F.to_json(F.try_element_at(typed, k)), F.lit("null")))

    keys = F.array_sort(F.map_keys(typed))
    if exclude:
        dropped = F.array(*[F.lit(k) for k in exclude])
        keys = F.filter(keys, lambda k: ~F.array_contains(dropped, k))
    body = F.regexp_replace(F.array_join(F.transform(keys, entry), ","), '"' + re.escape(NUMBER_MARK) + '([^"]*)"', "$1")
    return F.when(typed.isNotNull(), F.concat(F.lit("{"), body, F.lit("}")))


def canonical_json_of_map(m: Column | str) -> Column:
    """JSON object of a string map with keys sorted by code point, compact."""
    entries = F.array_sort(F.map_entries(_col(m)))
    return F.to_json(F.map_from_entries(entries))
