"""Column helpers checked on small inputs built here, including odd values."""

from __future__ import annotations

import datetime as dt

from pennant.functions import columns as C


def _one(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn("v")).collect()]


def test_clean_text_collapses_unicode_space(spark):
    values = ["a b", None, "  x \t\n y  ", " z ", "a\x1cb", "École  Été"]
    assert _one(spark, values, C.clean_text) == ["a b", "", "x y", "z", "a b", "École Été"]


def test_clean_text_is_idempotent(spark):
    values = [" a  b ", " ", "c  d"]
    once = _one(spark, values, C.clean_text)
    assert _one(spark, once, C.clean_text) == once


def test_coerce_numbers_examples(spark):
    values = ["1,234", "-4.5", "T-3", "12:34", "12,5", "n/a", ".915", "", None,
              "99999999999999999999"]
    longs = _one(spark, values, C.to_long)
    doubles = _one(spark, values, C.to_double)
    assert longs == [1234, -4, -3, 12, 125, None, 915, None, None, None]
    assert doubles[:7] == [1234.0, -4.5, -3.0, 12.0, 125.0, None, 915.0]


def test_slug_examples(spark):
    values = ["Top 10 (4A)", "***", None, "École Nord", "--A--b--"]
    assert _one(spark, values, C.slug) == ["top-10-4a", "unknown", "unknown", "cole-nord", "a-b"]


def test_stable_key_known_digest(spark):
    df = spark.createDataFrame([("a", "b"), (None, "b")], "x string, y string")
    out = df.select(C.stable_key("x", "y").alias("k40"),
                    C.stable_key("x", "y", length=16).alias("k16")).collect()
    assert out[0]["k40"] == "9abe6de24a871364bf412a1c301698b5ed30dbb7"
    assert out[0]["k16"] == out[0]["k40"][:16]
    # NULL reads as empty text, so the separator is still there
    import hashlib
    assert out[1]["k40"] == hashlib.sha1(b"|b").hexdigest()


def test_classify_sport_priority(spark):
    values = ["Football and Basketball", "HOCKEY night", "football", "soccer", None]
    assert _one(spark, values, C.classify_sport) == [
        "basketball", "hockey", "football", "unknown", "unknown"]


def test_infer_source_shapes(spark):
    values = ["hmhshl-main", "ranking-7-top", "4be1c0de-77aa-4d10-9c3e-5f00a1b2c3d4",
              "969A2F20-08C5-4BE6-BA54-13B60F2A8300", "20871", "12a", ""]
    assert _one(spark, values, C.infer_source) == [
        "hmhshl", "bc_basketball", "rseq", "rseq", "bc", "unknown", "unknown"]


def test_iso_timestamp_truncates_and_ignores_session_zone(spark):
    ts = [dt.datetime(2025, 1, 2, 3, 4, 5, 999999), dt.datetime(1999, 12, 31, 23, 59, 59)]
    df = spark.createDataFrame([(t,) for t in ts], "v timestamp")
    before = [r[0] for r in df.select(C.iso_timestamp("v")).collect()]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Halifax")
    try:
        after = [r[0] for r in df.select(C.iso_timestamp("v")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == ["2025-01-02T03:04:05Z", "1999-12-31T23:59:59Z"]
    assert after == before


def test_canonical_json_sorts_and_keeps_types(spark):
    values = ['{"b": 1, "a": "É", "c": null, "d": [2, {"z": 1, "y": 0}], "e": true, "f": 1.50}',
              "[1, 2]", "not json"]
    out = _one(spark, values, C.canonical_json)
    assert out[0] == '{"a":"É","b":1,"c":null,"d":[2,{"y":0,"z":1}],"e":true,"f":1.50}'
    assert out[1] is None and out[2] is None
    assert _one(spark, [out[0]], C.canonical_json) == [out[0]]


def test_canonical_json_leaves_numbers_and_texts_as_written(spark):
    long = "x, 1.50: " * 20_000 + r"\\" * 3_000
    cases = {
        '{"b":1e3,"a":-0.10,"c":12345678901234567890.1200}': '{"a":-0.10,"b":1e3,"c":12345678901234567890.1200}',
        r'{"q":"say \"1.50\", -2: 3","p":"1.50","r":[1.0,{"z":2E+1,"a":"7"}]}':
            r'{"p":"1.50","q":"say \"1.50\", -2: 3","r":[1.0,{"a":"7","z":2E+1}]}',
        r'{"1.50":"caf\u00e9","":{}}': '{"":{},"1.50":"café"}',
        '{"t":"%s"}' % long: '{"t":"%s"}' % long, "{}": "{}", "": None, '{"a":1"}': None, "5": None, '"x"': None}
    assert _one(spark, list(cases), C.canonical_json) == list(cases.values())
