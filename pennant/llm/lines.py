"""Removing lines that repeat, exactly or but for one word, an earlier line of the corpus.

Equal lines are found by their hashes. For lines that differ by a word, every
line is turned into the variants that are left when one word is deleted: two
lines within one edit share such a variant. A line of n words has n of them, so
they are only made for lines that can have a partner. Such lines agree, left or
right of the edit, in at least half of their words, and both halves of every
line are compared first. Lines that lost a word at the same place to reach a
variant are all within one edit of each other, and a line that equals the variant
is within one of all its holders; so each line meets the earliest of those. They
are verified by their edit distance, and the earliest line stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pennant.llm.graph import settle
from pennant.llm.words import _C, LINES, SPACED, Texts, Words, mix, parts, powers

LEAST_EDITED = 5    # with one word edited, lines this long still agree in four words of five


def hash_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of word hashes by place, and the inverse powers that make runs comparable."""
    base = 0xD6E8FEB86659FD93
    weights = powers(len(words) + 1, base)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * weights[:-1])])
    return sums, powers(len(words) + 1, pow(base, -1, 1 << 64))


def run_hash(sums: np.ndarray, inverse: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the words from ``start`` to before ``end``, equal wherever they stand."""
    return (sums[end] - sums[start]) * inverse[start]


class TextLines:
    """Lines of some texts that are not empty: number in the text, words and hashes."""

    def __init__(self, texts: Texts):
        self.lines, self.words = Words(texts, LINES), Words(texts, SPACED)
        self.first = np.searchsorted(self.words.starts, self.lines.starts)
        self.last = np.searchsorted(self.words.starts, self.lines.ends)
        self.n_words = self.last - self.first
        breaks = np.concatenate([[0], np.cumsum(texts.data == 10)])
        self.numbers = breaks[self.lines.starts] - breaks[texts.bounds[self.lines.texts]]
        self.sums, self.inverse = hash_runs(self.words)

    def whole(self) -> np.ndarray:
        return run_hash(self.sums, self.inverse, self.first, self.last) + self.n_words.astype(np.uint64)

    def halves(self) -> np.ndarray:
        """Keys (lines x 4) of which lines within one edit share at least one.

        What is left of both after the edit has n or n - 1 words; either its
        first or its last half lies clear of the edit.
        """
        out = np.empty((len(self.first), 4), np.uint64)
        for k, size in enumerate((self.n_words, self.n_words - 1)):
            half = np.maximum(size, 0) // 2
            left = run_hash(self.sums, self.inverse, self.first, self.first + half)
            right = run_hash(self.sums, self.inverse, self.last - (np.maximum(size, 0) - half), self.last)
            out[:, 2 * k] = mix(left * _C + size.astype(np.uint64))
            out[:, 2 * k + 1] = mix(right * _C + size.astype(np.uint64) + np.uint64(1 << 32))
        return out


def _list(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)),
                                    pa.array(values))


def within_one_edit(a: list[int], b: list[int]) -> bool:
    """Word sequences that differ by one changed, missing or added word at most."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    left = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[left + (len(a) == len(b)):] == b[left + 1:]


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, line) of every line that repeats an earlier one; lines count from 0.

    Earlier means a smaller document id, then a smaller line number. Empty
    lines are never repeats. Lines of fewer than five words repeat only lines
    that are equal, since one word is over a fifth of them. Null texts have no
    lines; rows without an id take no part.
    """
    known = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = known.schema["id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in parts(batches):
            own = TextLines(texts)
            keep = own.n_words > 0
            counts = np.bincount(own.lines.texts[keep], minlength=len(texts))
            halves = own.halves()[keep]
            halves[own.n_words[keep] < LEAST_EDITED] = 0
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(np.repeat(np.arange(len(texts)), counts))),
                 pa.array(own.numbers[keep].astype(np.int32)), pa.array(own.whole()[keep].view(np.int64)),
                 *(pa.array(h) for h in np.ascontiguousarray(halves.T).view(np.int64))],
                names=["id", "line", "whole", "a", "b", "c", "d"])

    place = F.struct("id", "line")
    every = settle(known.mapInArrow(find, f"id {kind}, line int, whole long, a long, b long, c long, d long"))
    firsts = every.groupBy("whole").agg(F.min(F.struct("id", "line", "a", "b", "c", "d")).alias("at"),
                                        F.count("*").alias("n"))
    firsts = settle(firsts)
    again = firsts.where("n > 1").select("whole", "at.id", "at.line")
    equal = every.select("whole", "id", "line").join(again.toDF("whole", "i", "l"), "whole") \
        .where("id <> i or line <> l").select("id", "line")
    halves = firsts.where("at.a <> 0").select("at.id", "at.line", F.explode(F.array("at.a", "at.b", "at.c", "at.d")).alias("half"))
    met = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    likely = halves.join(met, "half").groupBy("id").agg(F.collect_set("line").alias("lines"))

    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in parts(batches):
            own = TextLines(texts)
            lines = part.column("lines")
            wanted = np.repeat(np.arange(len(texts)), np.diff(lines.offsets.to_numpy())) << 32 | \
                lines.flatten().to_numpy().astype(np.int64)
            at = np.flatnonzero(np.isin(own.lines.texts << 32 | own.numbers, wanted))
            n = own.n_words[at]
            line = np.repeat(at, n)
            gap = np.arange(len(line)) - np.repeat(np.cumsum(n) - n, n) + own.first[line]
            left = run_hash(own.sums, own.inverse, own.first[line], gap)
            right = run_hash(own.sums, own.inverse, gap + 1, own.last[line])
            shift = powers(int(n.max(initial=0)) + 1)[gap - own.first[line]]
            one = mix(left + right * shift + (own.n_words[line] - 1).astype(np.uint64))
            none = mix(run_hash(own.sums, own.inverse, own.first[at], own.last[at]) + n.astype(np.uint64))
            keys = np.insert(one, np.cumsum(n) - n, none)
            words = own.words.hashes[gap].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(own.lines.texts[at])), pa.array(own.numbers[at].astype(np.int32)),
                 _list(keys.view(np.int64), n + 1), _list(words, n)],
                names=["id", "line", "variants", "words"])

    edited = settle(known.join(likely, "id").mapInArrow(
        variants, f"id {kind}, line int, variants array<long>, words array<long>"))
    # gap 0 is the line itself, and gap n the line without its n-th word
    keyed = edited.select(place.alias("at"), F.posexplode("variants").alias("gap", "variant"))
    holders = keyed.groupBy("variant").agg(
        F.min("at").alias("any"), F.max("at").alias("last"), F.min(F.when(F.col("gap") == 0, F.col("at"))).alias("itself")) \
        .where("any < last").drop("last")
    shared = settle(keyed.join(holders, "variant"))
    alike = shared.where("gap > 0").groupBy("variant", "gap").agg(F.min("at").alias("first"))
    pairs = shared.where("gap = 0").select("at", F.col("any").alias("first")) \
        .union(shared.where("gap > 0").select("at", F.col("itself").alias("first"))) \
        .union(shared.join(alike, ["variant", "gap"]).select("at", "first")).where("at > first").distinct()
    texts = edited.select(place.alias("at"), "words").dropDuplicates(["at"])
    both = pairs.join(texts, "at").join(texts.toDF("first", "other"), "first")
    close = F.udf(within_one_edit, "boolean", useArrow=True)
    near = both.where(close("words", "other")).select("at.id", "at.line")
    return settle(equal.union(near).distinct())


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without repeated lines, with ``n_removed``, the number of lines taken out.

    Documents keep their row even if nothing is left of their text. Texts
    without repeats come back unchanged; a column ``n_removed`` is replaced.
    """
    gone = repeated_lines(docs, key, text).groupBy(F.col("id").alias(key)).agg(F.collect_set("line").alias("_gone"))
    docs = docs.drop("n_removed", "_gone")
    joined = docs.join(gone, key, "left")
    schema = T.StructType([*docs.schema, T.StructField("n_removed", T.LongType())])
    names, place = docs.columns, docs.columns.index(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in parts(batches, text):
            texts, removed = part.column(text).to_pylist(), part.column("_gone").to_pylist()
            for i, lines in enumerate(removed):
                if lines and texts[i]:
                    lines = set(lines)
                    texts[i] = "\n".join(x for n, x in enumerate(texts[i].split("\n")) if n not in lines)
            columns = [part.column(c) for c in names]
            columns[place] = pa.array(texts, columns[place].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array([len(r or ()) for r in removed])],
                                             names=[*names, "n_removed"])

    return joined.select(*docs.columns, "_gone").mapInArrow(cut, schema)
