"""Page structure jobs on small pages built here, broken markup included."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa

from pennant.operators import htmlparse, pages
from pennant.operators.htmlparse import parse_page, parse_pages
from tests.conftest import captures_frame

T0 = dt.datetime(2025, 9, 1, 12, 0, 0)

STANDINGS_PAGE = """<html><head><title>Harbour League - Standings</title></head><body>
<h3>North Shore</h3>
<table><tr><th>#</th><th>Team</th><th>GP</th><th>W</th><th>L</th><th>PTS</th></tr>
<tr><td>4</td><td>Tidewater</td><td>17</td><td>9</td><td>8</td><td>31</td></tr>
</table></body></html>"""

# Unclosed cells and rows, a repeated header row, a blank row and a duplicate header.
BROKEN_PAGE = """<html><body><strong>Pool A</strong><p>x</p>
<table><tr><th>Team<th>GP<th>GP<th></tr>
<tr><td>North&nbsp; Owls<td>3<td>4<td>z
<tr><th>Team<th>GP<th>GP<th>
<tr><td> <td><td><td>
<tr><td>Team<td>GP<td>GP
<tr><td>South<td>1,234<td>n/a<td>q</table>
<script>var x = "<table><tr><td>no</td></tr></table>";</script>
<a href="/teams/1/a/">A&amp;B</a><a href="standings.cfm?x=1">  Go  </a><a>no href</a>
</body></html>"""


def _pages(spark, bodies, source="bc_football", url="https://www.gridiron-bc.test/leagues/x.cfm"):
    rows = [(i + 1, url, "html", source, 200, T0, b) for i, b in enumerate(bodies)]
    return captures_frame(spark, rows)


def test_table_rows_and_title_of_standings_page(spark):
    parsed = parse_pages(_pages(spark, [STANDINGS_PAGE]))
    rows = pages.table_rows(parsed).collect()
    assert len(rows) == 1
    cells = dict(zip(rows[0]["keys"], rows[0]["vals"]))
    assert cells["Team"] == "Tidewater" and cells["PTS"] == "31" and cells["col_1"] == "4"
    titles = pages.table_titles(parsed).collect()
    assert titles[0]["title"] == "North Shore"


def test_broken_table_rows(spark):
    parsed = parse_pages(_pages(spark, [BROKEN_PAGE]))
    rows = pages.table_rows(parsed).orderBy("row_idx").collect()
    # header-only, blank and header-equal rows are dropped; the script's table is not parsed
    assert [r["row_idx"] for r in rows] == [1, 5]
    first = rows[0]
    # every th of the table is a header, the repeated header row's too
    assert first["headers"] == ["Team", "GP", "GP", "col_4", "Team", "GP", "GP", "col_8"]
    # a repeated key keeps its first position and its last value
    assert first["keys"] == ["Team", "GP", "col_4"]
    assert first["vals"] == ["North Owls", "4", "z"]
    assert pages.table_titles(parsed).collect()[0]["title"] == "Pool A"


def test_links_lines_and_names(spark):
    parsed = parse_pages(_pages(spark, [BROKEN_PAGE, STANDINGS_PAGE]))
    links = pages.page_links(parsed).filter("capture_id = 1").orderBy("pos").collect()
    assert [(r["href"], r["text"], r["target"]) for r in links] == [
        ("/teams/1/a/", "A&B", "https://www.gridiron-bc.test/teams/1/a/"),
        ("standings.cfm?x=1", "Go", "https://www.gridiron-bc.test/leagues/standings.cfm?x=1")]
    lines = [r["line"] for r in pages.page_lines(parsed).filter("capture_id = 1")
             .orderBy("line_no").collect()]
    assert "North Owls" in lines and not any("var x" in x for x in lines)
    names = {r["capture_id"]: r["name"] for r in pages.page_names(parsed).collect()}
    assert names == {1: "Unknown League", 2: "Harbour League"}


def test_resolve_url_rfc3986(spark):
    base = "http://a/b/c/d;p?q"
    cases = {"g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/",
             "/g": "http://a/g", "//g": "http://g", "?y": "http://a/b/c/d;p?y",
             "#s": "http://a/b/c/d;p?q#s", "../g": "http://a/b/g", "../..": "http://a/",
             "../../../g": "http://a/g", "g;x=1/../y": "http://a/b/c/y", "": "http://a/b/c/d;p?q"}
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(k,) for k in cases], "ref string")
    got = {r["ref"]: r["t"] for r in df.select(
        "ref", pages.resolve_url(F.lit(base), F.col("ref")).alias("t")).collect()}
    assert got == cases


def test_markup_patterns(spark):
    bodies = ['<script>window.location = "w.cfm"; this.location="t.cfm";</script>',
              '<iframe src="x?LEAGUEID=4be1c0de-77aa-4d10-9c3e-5f00a1b2c3d4&y=1">',
              "<p>leagueID=20871 in 2019</p>"]
    df = _pages(spark, bodies)
    edges = {r["capture_id"]: r["target"] for r in pages.redirect_edges(df).collect()}
    assert edges == {1: "t.cfm"}
    ids = {r["capture_id"]: r["league_id"] for r in pages.embedded_league_ids(df).collect()}
    # the parameter name matches in any case, so leagueID=20871 is an id too
    assert ids == {1: None, 2: "4be1c0de-77aa-4d10-9c3e-5f00a1b2c3d4", 3: "20871"}
    seasons = {r["capture_id"]: r["season_label"] for r in pages.season_labels(df).collect()}
    assert seasons == {1: None, 2: None, 3: "2087"}


def test_response_cache_folder_reads_as_captures(spark):
    import hashlib
    import json
    import os
    import tempfile

    from pennant.sources.captures import read_response_cache

    folder = tempfile.mkdtemp(prefix="cache-")
    # made-up cached responses: one page and one feed document with their sidecars
    for url, ext, body in [("https://www.rinkhs-ns.test/standings/", "html", STANDINGS_PAGE),
                           ("https://api.ligue-stats-qc.test/x?leagueId=L1", "json", '{"a": 1}')]:
        key = hashlib.sha1(url.encode()).hexdigest()
        with open(os.path.join(folder, f"{key}.{ext}"), "w", encoding="utf-8") as fh:
            fh.write(body)
        with open(os.path.join(folder, f"{key}.meta.json"), "w", encoding="utf-8") as fh:
            json.dump({"url": url}, fh)
    caps = read_response_cache(spark, folder)
    rows = {r["url"]: r for r in caps.collect()}
    assert set(rows) == {"https://www.rinkhs-ns.test/standings/",
                         "https://api.ligue-stats-qc.test/x?leagueId=L1"}
    page = rows["https://www.rinkhs-ns.test/standings/"]
    assert (page["kind"], page["source"], page["status"], page["body"]) == (
        "html", "hmhshl", 200, STANDINGS_PAGE)
    assert rows["https://api.ligue-stats-qc.test/x?leagueId=L1"]["source"] == "rseq"
    assert caps.columns == ["capture_id", "url", "kind", "source", "status", "fetched_at", "body"]
    # the cache feeds the same jobs as the captures table
    assert pages.table_rows(parse_pages(caps.filter("kind = 'html'"))).count() == 1


def test_cut_off_and_stray_markup():
    def rows(body):
        return [r["cells"] for t in parse_page(body)["tables"] for r in t["rows"]]

    assert rows("<table><tr><td>x</td><td>1</td") == [["x", "1"]]
    assert rows("<table><tr><td>a</div></td><td>b</td></tr></table>") == [["a", "b"]]
    assert rows("<table><tr><th>a</th></tr><table><tr><td>b</td></tr></table>") == [["a"], ["b"]]
    assert parse_page("<p>a<5</p>z<!-- never closed")["text"] == "a<5\nz"


def test_large_batches_are_parsed_in_parts():
    body = "<title>T</title>" + "<p>x</p>" * 25_000
    batch = pa.RecordBatch.from_pylist([{"capture_id": i, "url": "u", "source": "s", "fetched_at": None,
                                         "body": None if i == 3 else body} for i in range(12)])
    parts = list(htmlparse._parse_batches(iter([batch])))
    assert [i for p in parts for i in p.column("capture_id").to_pylist()] == list(range(12))
    assert max(len(p) for p in parts) <= 6 and parts[0].column("title")[0].as_py() == "T"
