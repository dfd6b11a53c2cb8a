"""Passages of benchmark items in documents, against a plain search for every window."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from pennant.llm import benchmarks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, overlap string, item string"


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_report(docs, items):
    """n_words, hit words and items of each text by comparing all runs of words."""
    windows = {}
    for name, text in items:
        words = words_of(text)
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[k:k + size]), set()).add(name)
    out = []
    for doc, text in docs:
        words, hit, names = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                own = windows.get(tuple(words[k:k + size]))
                if own:
                    hit |= set(range(k, k + size))
                    names |= own
        names = ",".join(sorted(str(n) for n in names if n is not None))
        out.append((doc, len(words), len(hit), hashlib.sha256(names.encode()).hexdigest()))
    return sorted(out, key=str)


def cases():
    """Made-up items over few words, so that many runs repeat, and texts that quote them."""
    random = np.random.default_rng(4)
    letters = ["Da", "no", "é", "ß9", "x", "to"]
    items = [(k, " ".join(random.choice(letters, n))) for k, n in enumerate([30, 12, 10, 9, 60, 25, 7])]
    items += [(7, None), (8, ""), (9, "?!"), (None, items[0][1]), (3, items[5][1]), (10, items[0][1])]
    docs = [(k, " ".join(random.choice(letters, int(n)))) for k, n in enumerate(random.integers(1, 200, 60))]
    for k, (_, text) in enumerate(items[:7]):
        docs.append((100 + k, f"before, {text.upper().replace(' ', '--')}! after"))
        docs.append((200 + k, "filler " * 50 + " ".join(text.split()[1:])))
    docs += [(300, None), (301, ""), (302, "..."), (100, docs[60][1]), (None, items[0][1])]
    docs.append((303, "word " * 150_000 + items[1][1] + " word" * 10))      # longer than one part of a batch
    return docs, items


def test_overlaps_equal_a_plain_search(spark):
    docs, items = cases()
    table = spark.createDataFrame([(d, t, "x", "y") for d, t in docs], SCHEMA)
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = benchmarks.overlap_report(table, bench).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.items_sha256) for r in found), key=str) == plain_report(docs, items)
    assert all(r.contaminated == (r.n_hit > 0) for r in found)
    # several automata, one after the other, find the same
    parted = benchmarks.find_overlaps(table, bench, most=60).select("doc_id", "overlap.*").collect()
    whole = benchmarks.find_overlaps(table, bench).select("doc_id", "overlap.*").collect()
    assert sorted(map(str, parted)) == sorted(map(str, whole))


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    (row,) = benchmarks.overlap_report(docs, items).collect()
    assert (row.n_words, row.n_hit, row.contaminated) == (3, 0, False)
    assert benchmarks.overlap_report(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_spans_are_cut_out_and_covered_documents_go(spark):
    item = "one two three four five six seven eight nine ten eleven"
    text = f"Ünder {'start ' * 20}: {item.title()}. The end"
    docs = spark.createDataFrame([(1, text, "a"), (2, item, "b"), (3, None, "c"), (4, "two three", "d")],
                                 "doc_id long, text string, overlap string").withColumnRenamed("overlap", "lang")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = benchmarks.remove_overlaps(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {
        1: f"Ünder {'start ' * 20}: . The end", 3: None, 4: "two three"}
    assert benchmarks.remove_overlaps(docs, items, longest=12).count() == 4
