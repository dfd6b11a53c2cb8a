"""Robots rules applied to URLs as a join, on made-up robots files."""

from __future__ import annotations

import datetime as dt

from pennant.sources.robots import robots_filter

T0 = dt.datetime(2025, 1, 1)


def test_robots_rules(spark):
    robots = spark.createDataFrame([
        ("a.test", 200, "User-agent: *\nDisallow: /api/\n", T0),
        ("b.test", 404, None, T0),
        ("c.test", 200, "User-agent: otherbot\nDisallow: /\n\nUser-agent: StatsBot\n"
                        "Allow: /x/open\nDisallow: /x/\nDisallow:\n", T0),
    ], "host string, status int, body string, fetched_at timestamp")
    urls = spark.createDataFrame([(u,) for u in [
        "https://a.test/standings/", "https://a.test/api/league/standings",
        "https://b.test/anything", "https://C.test/x/open/1", "https://c.test/x/closed",
        "https://c.test/y", "https://d.test/"]], "url string")
    got = {r["url"]: r["allowed"] for r in robots_filter(urls, robots).collect()}
    assert got == {"https://a.test/standings/": True, "https://a.test/api/league/standings": False,
                   "https://b.test/anything": True, "https://C.test/x/open/1": True,
                   "https://c.test/x/closed": False, "https://c.test/y": True,
                   "https://d.test/": True}
