"""Properties: column helpers equal their plain-Python definitions on random text, and
job results do not depend on how the input is partitioned."""

from __future__ import annotations

import collections
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from pennant.functions import columns as C

# letters, digits, punctuation, accents and every kind of white space the cleaners handle
ALPHABET = st.sampled_from(list("aZé9-_ .,#|") + [
    "\t", "\n", "\r", "\x0b", "\x0c", "\x1c", "\x1f", "\x85", "\xa0", "\u1680", "\u2003",
    "\u2028", "\u202f", "\u3000", "\u200b"])


def py_clean(s):
    return " ".join(s.split()) if s is not None else ""


def py_slug(s):
    out = re.sub(r"[^a-z0-9]+", "-", (s or "").lower()).strip("-")
    return out or "unknown"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=12)), min_size=20, max_size=60))
def test_clean_text_and_slug_equal_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r["i"]: (r["c"], r["s"]) for r in df.select(
        "i", C.clean_text("v").alias("c"), C.slug("v").alias("s")).collect()}
    assert got == {i: (py_clean(v), py_slug(v)) for i, v in enumerate(values)}


def _bag(df):
    return collections.Counter(map(tuple, df.collect()))
