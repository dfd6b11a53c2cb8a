"""Page structure: tables, titles, links, lines and markup patterns.

Everything here starts from usable HTML captures. Patterns that need only
the raw markup (redirects, embedded ids, years) are regex column
expressions; the rest explode the single parse of
:func:`pennant.operators.htmlparse.parse_pages`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.functions.columns import LINE_BREAKS, clean_text
from pennant.operators.htmlparse import TITLE_TAGS, parse_pages

# Base URL that relative links of each source resolve against; other
# sources resolve against the page's own URL.
SOURCE_BASES = {
    "bc_football": "https://www.gridiron-bc.test/leagues/",
    "bc_basketball": "https://www.hoops-bc.test/leagues/",
}
HOCKEY_HOME = "https://www.rinkhs-ns.test/"
FEED_ENDPOINT = "https://api.ligue-stats-qc.test/api/LeagueApi/GetLeagueDiffusion/?leagueId="


def table_rows(parsed: DataFrame) -> DataFrame:
    """Data rows of every table, keyed by cleaned headers.

    Output: capture_id, url, source, fetched_at, title, table_idx, row_idx,
    position, headers, keys, vals. table_idx counts all tables and row_idx all
    tr elements; position is the 1-based rank among the table's data rows.
    Rows are filtered inside each table's array before it is exploded, so
    the position needs no window and no shuffle.
    """
    rows = _data_tables(parsed).select("capture_id", "url", "source", "fetched_at", "title", "table_idx",
                                       "headers", F.posexplode("rows").alias("pos", "r"))
    rows = rows.select("capture_id", "url", "source", "fetched_at", "title", "table_idx",
                       F.col("r.row_idx").alias("row_idx"),
                       (F.col("pos") + 1).cast("bigint").alias("position"),
                       "headers", F.col("r.vals").alias("vals"))
    raw_keys = F.transform(
        "vals", lambda v, i: F.coalesce(F.get(F.col("headers"), i),
                                        F.concat(F.lit("col_"), (i + 1).cast("string"))))
    rows = rows.withColumn("raw_keys", raw_keys)
    # a repeated key keeps its first position and its last value
    keys = F.array_distinct("raw_keys")
    vals = F.transform(keys, lambda k: F.element_at(
        F.col("vals"),
        (F.size("raw_keys") - F.array_position(F.reverse("raw_keys"), k) + 1).cast("int")))
    return rows.select("capture_id", "url", "source", "fetched_at", "title",
                       F.col("table_idx").cast("int").alias("table_idx"),
                       F.col("row_idx").cast("int").alias("row_idx"), "position",
                       "headers", keys.alias("keys"), vals.alias("vals"))


def data_tables() -> Column:
    """The parsed page's tables, each with cleaned headers, its data rows and the elements before it."""
    def cleaned(t: Column) -> Column:
        headers = F.transform(t["headers"], lambda h, i: F.coalesce(
            F.nullif(F.btrim(clean_text(h), F.lit("#")), F.lit("")), F.concat(F.lit("col_"), (i + 1).cast("string"))))
        rows = F.transform(t["rows"], lambda r, i: F.struct(
            i.alias("row_idx"), r["has_th"].alias("has_th"), r["has_td"].alias("has_td"),
            F.transform(r["cells"], lambda c: clean_text(c)).alias("vals")))
        return F.struct(t["prev"].alias("prev"), headers.alias("headers"), rows.alias("rows"))

    def keep(headers: Column, r: Column) -> Column:
        n = F.size(r["vals"])
        return (~(r["has_th"] & ~r["has_td"]) & (n > 0)
                & F.exists(r["vals"], lambda v: v != "")
                & ~((F.size(headers) > 0) & (F.slice(headers, 1, n) == r["vals"])))

    return F.transform(F.transform("tables", cleaned), lambda t: F.struct(
        t["prev"].alias("prev"), t["headers"].alias("headers"),
        F.filter(t["rows"], lambda r: keep(t["headers"], r)).alias("rows")))


def _data_tables(parsed: DataFrame) -> DataFrame:
    """One row per table of :func:`data_tables`."""
    return parsed.select("capture_id", "url", "source", "fetched_at", "title",
                         F.posexplode(data_tables()).alias("table_idx", "t")).select("*", "t.*").drop("t")


def cell(key: str) -> Column:
    """Value under an exact key of a table row, NULL when absent."""
    pos = F.array_position("keys", key)
    return F.when(pos > 0, F.element_at("vals", F.greatest(pos, F.lit(1)).cast("int")))


def first_nonempty(*keys: str) -> Column:
    """First alias whose cell is present and non-empty, else NULL."""
    return F.coalesce(*[F.nullif(cell(k), F.lit("")) for k in keys])


def table_titles(parsed: DataFrame) -> DataFrame:
    """Nearest heading-like element among the 8 start tags before each table with data rows."""
    tables = _data_tables(parsed).where(F.size("rows") > 0)
    tags = F.array(*[F.lit(t) for t in sorted(TITLE_TAGS)])
    candidates = F.filter("prev", lambda p: F.array_contains(tags, p["tag"])
                          & (clean_text(p["text"]) != ""))
    return tables.select("capture_id", F.col("table_idx").cast("int").alias("table_idx"),
                         F.coalesce(clean_text(F.get(candidates, 0)["text"]),
                                    F.lit("")).alias("title"))


def page_links(parsed: DataFrame) -> DataFrame:
    """Anchors in order with cleaned text and an absolute target."""
    base = F.coalesce(_source_base(F.col("source")), F.col("url"))
    a = parsed.select("capture_id", "url", "source", "fetched_at",
                      F.posexplode("anchors").alias("pos", "a"))
    return a.select("capture_id", "url", "source", "fetched_at",
                    F.col("pos").cast("int").alias("pos"),
                    F.col("a.href").alias("href"),
                    clean_text("a.text").alias("text"),
                    resolve_url(base, F.col("a.href")).alias("target"))


def page_lines(parsed: DataFrame) -> DataFrame:
    """Visible text split into cleaned, non-empty lines, numbered from 0."""
    lines = F.filter(F.transform(F.split("text", LINE_BREAKS), lambda s: clean_text(s)),
                     lambda s: s != "")
    return parsed.select("capture_id", "url", "source", "fetched_at",
                         F.posexplode(lines).alias("line_no", "line")) \
        .withColumn("line_no", F.col("line_no").cast("int"))


def page_names(parsed: DataFrame, sep: Column | str = "-") -> DataFrame:
    """Name before the first separator of the page title, with a default."""
    return parsed.select("capture_id", "url", "source", page_name(sep).alias("name"))


def page_name(sep: Column | str = "-") -> Column:
    """Column form of :func:`page_names` over a parsed page's ``title``."""
    sep_col = F.lit(sep) if isinstance(sep, str) else sep
    title = clean_text("title")
    default = F.when(sep_col == "|", F.lit("Unknown Team")).otherwise(F.lit("Unknown League"))
    before = F.when(sep_col == "|", F.substring_index(title, "|", 1)).otherwise(
        F.substring_index(title, "-", 1))
    return F.when(title == "", default).otherwise(F.trim(before))


def title_separator(source: Column) -> Column:
    """Team pages of the hockey site use '|', everything else '-'."""
    return F.when(source == "hmhshl", F.lit("|")).otherwise(F.lit("-"))


def redirect_target(body: Column) -> Column:
    """First double-quoted script redirect by priority this, top, window."""
    def pat(obj: str) -> Column:
        return F.nullif(F.regexp_extract(body, rf'(?i){obj}\.location\s*=\s*"([^"]+)"', 1),
                        F.lit(""))
    return F.coalesce(pat("this"), pat("top"), pat("window"))


def redirect_edges(pages: DataFrame) -> DataFrame:
    """capture_id, url, target for pages with a script redirect."""
    return (pages.select("capture_id", "url", redirect_target(F.col("body")).alias("target"))
            .filter(F.col("target").isNotNull()))


def embedded_league_id(body: Column) -> Column:
    """Run of up to 36 hex digits or hyphens after the first 'LeagueId='."""
    return F.nullif(F.regexp_extract(body, r"(?i)LeagueId=([0-9a-f-]{0,36})", 1)
                    .substr(1, 36), F.lit(""))


def embedded_league_ids(pages: DataFrame) -> DataFrame:
    """Feed league id embedded in a feed league page, with its document URL."""
    lid = embedded_league_id(F.col("body"))
    return pages.select(
        "capture_id", "url", lid.alias("league_id"),
        F.concat(F.lit(FEED_ENDPOINT), lid).alias("feed_url"),
        lid.isNull().alias("warning"))


def season_label(body: Column) -> Column:
    """Largest '20dd' in the markup, matched left to right without overlap."""
    years = F.regexp_extract_all(body, F.lit(r"(20[0-9]{2})"), 1)
    return F.array_max(years)


def season_labels(pages: DataFrame) -> DataFrame:
    """(capture_id, season_label) for each page: the largest 20dd in its markup."""
    return pages.select("capture_id", season_label(F.col("body")).alias("season_label"))


def classify_tables(rows: DataFrame) -> DataFrame:
    """(capture_id, table_idx, kind) for each kind a table's headers satisfy, told from its first data row."""
    return rows.where("position = 1").select("capture_id", "table_idx", F.explode(table_kinds()).alias("kind"))


def table_kinds(headers: Column | str = "headers") -> Column:
    """Array of the kinds of a table, computed from its headers."""
    h = F.transform(headers, lambda x: F.lower(x))

    def has(name: str) -> Column:
        return F.array_contains(h, name)

    def any_of(*names: str) -> Column:
        return F.arrays_overlap(h, F.array(*[F.lit(n) for n in names]))

    return F.array_compact(F.array(
        F.when(has("team") & has("gp"), F.lit("standings")),
        F.when(has("player"), F.lit("players")),
        F.when(has("player") & any_of("g", "a", "pts"), F.lit("skaters")),
        F.when(any_of("home", "away", "home team", "away team"), F.lit("games")),
        F.when(has("rank") & has("team"), F.lit("ranking")),
    ))


def _source_base(source: Column) -> Column:
    expr = None
    for name, base in SOURCE_BASES.items():
        expr = (F.when(source == name, F.lit(base)) if expr is None
                else expr.when(source == name, F.lit(base)))
    return expr


def source_base(source: Column) -> Column:
    """Base URL of a BC source, NULL for others."""
    return _source_base(source)


def resolve_url(base: Column, ref: Column) -> Column:
    """RFC 3986 resolution of a reference against an absolute base URL.

    Handles absolute references, network-path ('//host'), absolute-path,
    query-only, fragment-only and relative-path references, and removes dot
    segments from the merged path.
    """
    scheme = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*):", 1)
    authority = F.regexp_extract(base, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    bpath = F.regexp_extract(base, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    bquery = F.regexp_extract(base, r"^[^?#]*(\?[^#]*)?", 1)
    rpath = F.regexp_extract(ref, r"^([^?#]*)", 1)
    rquery = F.regexp_extract(ref, r"^[^?#]*(\?[^#]*)?", 1)
    rfrag = F.regexp_extract(ref, r"^[^#]*(#.*)?$", 1)
    prefix = F.concat(scheme, F.lit("://"), authority)
    merged_dir = F.when(authority != "", F.when(bpath == "", F.lit("/")).otherwise(
        F.regexp_replace(bpath, r"[^/]*$", "")))
    merged = F.when(rpath.startswith("/"), rpath).otherwise(F.concat(merged_dir, rpath))
    path = F.when(rpath == "", bpath).otherwise(_remove_dots(merged))
    query = F.when((rpath == "") & (rquery == ""), bquery).otherwise(rquery)
    relative = F.concat(prefix, path, query, rfrag)
    is_absolute = ref.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:")
    network = ref.startswith("//")
    return (F.when(ref.isNull(), F.lit(None))
            .when(is_absolute, ref)
            .when(network, F.concat(scheme, F.lit(":"), ref))
            .otherwise(relative))


def _remove_dots(path: Column) -> Column:
    """Dot-segment removal on an absolute path, as an array fold."""
    segs = F.split(path, "/")
    # first element is '' for an absolute path; fold the rest
    folded = F.aggregate(
        F.slice(segs, 2, F.size(segs)),
        F.array().cast("array<string>"),
        lambda acc, s: F.when(s == ".", acc)
        .when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .otherwise(F.concat(acc, F.array(s))))
    last = F.element_at(segs, -1)
    trailing = (last == ".") | (last == "..")
    joined = F.concat(F.lit("/"), F.array_join(folded, "/"))
    return F.when(trailing & (F.size(folded) > 0), F.concat(joined, F.lit("/"))).otherwise(joined)
