"""Passages of fifty words or more that near-repeat a passage of an earlier document.

For each of several hash functions, the shingle with the smallest hash stands
for every run of fifty words in which it is the smallest: one node of the
Cartesian tree over the hashes, or compact window, covers them all. Only nodes
that span fifty words are needed, and sliding minima find just those. Passages
that are much alike share most of these shingles. So windows with equal
shingles are joined, document pairs with a matching window are aligned word by
word, and runs with four equal words in five are reported.

Each window is first joined with the earliest one of its shingle, so a passage in
thousands of documents gives thousands of pairs and not millions. The earliest
may hold a short quote only. So windows outside the passages found are compared
with each other by the words around them, and aligned with the earliest alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.llm.graph import settle
from pennant.llm.near_duplicates import word_frequencies
from pennant.llm.words import _C, FOLDED, Words, mix, parts
from pennant.session import materialize

WORDS = 50          # least length of a passage
SHINGLE = 5
HASHES = 3
DRIFT = 64          # places by which edits may shift matching windows against each other
MISS = 4            # a differing word weighs as much as this many equal ones
AROUND = 64         # words on either side by which windows of one shingle are compared
RARE = 256          # documents that may hold a word before its shingles stand back in a window
BLOCK = 500         # windows of one shingle that are compared with as many others in one go
WORDS_AT_ONCE = 1 << 18     # pairs of words that are compared in one go
_SEEDS = mix(np.arange(1, HASHES + 1, dtype=np.uint64) * _C)


def common_levels(docs: DataFrame, text: str = "text") -> np.ndarray:
    """For each bucket of words, how many times the number of its documents doubles beyond ``RARE``."""
    idf = word_frequencies(docs, text).astype(np.float64)
    # a bucket without words tells the number of documents
    return np.clip(np.log2(np.exp(idf.max() - idf) / RARE), 0, 31).astype(np.uint8)


def shingle_levels(words: Words, at: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The level of each shingle's rarest word."""
    own = levels[(words.hashes >> np.uint64(44)).astype(np.int64)]
    return np.min([own[np.minimum(at + k, len(own) - 1)] for k in range(SHINGLE)], 0) if len(own) else own


def compact_windows(shingles: np.ndarray, texts: np.ndarray, number: int, level: np.ndarray | int = 0,
                    width: int = WORDS - SHINGLE + 1) -> np.ndarray:
    """Places of the shingles that are smallest in some run of ``width`` shingles of one text.

    Shingles of a lower ``level`` are smaller than all others; equal ones are
    ordered by their hash.
    """
    if len(shingles) < width:
        return np.empty(0, np.int64)
    order = mix(shingles ^ _SEEDS[number]) >> np.uint64(5) | np.asarray(level, np.uint64) << np.uint64(59)
    order = order & ~np.uint64(0xFFFFFFFF) | np.arange(len(shingles), dtype=np.uint64)
    low, span = order, 1
    while span < width:
        step = min(span, width - span)
        low = np.minimum(low[:len(low) - step], low[step:])
        span += step
    low = low[texts[:len(low)] == texts[width - 1:]]
    return np.unique(low & np.uint64(0xFFFFFFFF)).astype(np.int64)


def surroundings(words: Words, at: np.ndarray) -> np.ndarray:
    """A byte for each word around the shingles at ``at``, 0 beyond the text."""
    places = at[:, None] + np.arange(-AROUND, SHINGLE + AROUND)
    inside = np.clip(places, 0, max(len(words) - 1, 0))
    codes = np.maximum(words.hashes & np.uint64(255), np.uint64(1)).astype(np.uint8)
    return np.where((places == inside) & (words.texts[inside] == words.texts[at][:, None]), codes[inside], np.uint8(0))


def make_passage(same: np.ndarray) -> np.ndarray:
    """Whether the best run of equal words around each shingle is long enough."""
    gain = np.where(same, np.int8(1), np.int8(-MISS))
    right = np.cumsum(gain[:, AROUND:], axis=1, dtype=np.int16)
    left = np.cumsum(gain[:, AROUND - 1::-1], axis=1, dtype=np.int16)
    return right.argmax(1) + 1 + np.where(left.max(1) > 0, left.argmax(1) + 1, 0) >= WORDS


def earliest_alike(keys: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row, earlier row) of equal key whose surroundings are alike.

    Each row comes with the first that is alike word for word, and with the first
    that is alike if up to five words may be added or missing.
    """
    first = np.full((2, len(keys)), -1)
    for k in range(1, len(keys)):
        at = np.flatnonzero(keys[k:] == keys[:-k])
        if not len(at):
            break
        a, b = near[at], near[at + k]
        some = np.flatnonzero(((a == b) & (a > 0)).sum(1) > SHINGLE)     # chance alone gives few
        at, a, b = at[some], a[some], b[some]
        step = (a == b) & (a > 0)
        loose = step.copy()
        for shift in range(1, SHINGLE + 1):
            loose[:, shift:] |= (a[:, shift:] == b[:, :-shift]) & (a[:, shift:] > 0)
            loose[:, :-shift] |= (a[:, :-shift] == b[:, shift:]) & (a[:, :-shift] > 0)
        for n, same in enumerate((step, loose)):
            found = at[make_passage(same)]
            first[n, found + k] = found
    rows = np.concatenate([np.flatnonzero(f >= 0) for f in first])
    return rows, np.concatenate([f[f >= 0] for f in first])


def best_runs(same: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every place, start and end of the run around it in which equal words most outweigh others.

    ``starts`` are where the lines of compared words begin; no run leaves its line.
    """
    n = len(same)
    total = np.cumsum(np.where(same, 1, -MISS), dtype=np.int64)
    before = np.concatenate([[0], total[:-1]])
    line = np.zeros(n, np.int64)
    line[starts[1:]] = 1
    line = np.cumsum(line)
    # sums of other lines lie far away, and of equal sums the nearest place counts
    far, at = np.int64(2 * (MISS + 1) * n + 1), np.arange(n)
    best = np.maximum.accumulate(((total - line * far) * n + n - 1 - at)[::-1])[::-1]
    least = np.minimum.accumulate((before - line * far) * n + n - 1 - at)
    return n - 1 - least % n, n - best % n


def shared_runs(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray, ends: np.ndarray,
                other_ends: np.ndarray, pair: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """(pair, start, words, start in the other text, equal words) of the passages around matches.

    ``a`` and ``b`` hold the words of all pairs of texts, which end at ``ends`` and
    ``other_ends``; each match has a ``pair`` and a place in either text.
    """
    order = np.lexsort((x, x - y, pair))
    x, y, pair = x[order], y[order], pair[order]
    first = np.concatenate([[0], ends[:-1]])[pair], np.concatenate([[0], other_ends[:-1]])[pair]
    low = np.minimum(x, y)
    # matches with equal shifts lie on one line of compared words
    new = np.concatenate([[True], (np.diff(x - y) != 0) | (np.diff(pair) != 0)])
    line = np.cumsum(new) - 1
    left, other = (first[0] + x - low)[new], (first[1] + y - low)[new]
    size = np.minimum(ends[pair[new]] - left, other_ends[pair[new]] - other)
    runs: list[tuple[int, int, int, int, int]] = []
    bounds, start = np.concatenate([[0], np.cumsum(size)]), 0
    while start < len(size):    # some lines at a time
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + WORDS_AT_ONCE, "right")) - 1)
        begins = bounds[start:end] - bounds[start]
        step = np.arange(bounds[end] - bounds[start]) - np.repeat(begins, size[start:end])
        same = a[np.repeat(left[start:end], size[start:end]) + step] == b[np.repeat(other[start:end], size[start:end]) + step]
        own = slice(*np.searchsorted(line, [start, end]))
        at = begins[line[own] - start] + low[own]
        lefts, rights = (r[at] for r in best_runs(same, begins))
        equal = np.concatenate([[0], np.cumsum(same)])
        # neighbouring matches mostly lie in one run
        fresh = np.concatenate([[True], (np.diff(rights) != 0) | (np.diff(line[own]) != 0)])
        lefts, rights, shift, p = lefts[fresh], rights[fresh], at[fresh], pair[own][fresh]
        runs += zip(p.tolist(), (x[own][fresh] + lefts - shift).tolist(), (x[own][fresh] + rights - shift).tolist(),
                    (y[own][fresh] + lefts - shift).tolist(), (equal[rights] - equal[lefts]).tolist(), strict=True)
        start = end
    last: list[int] | None = None
    for p, s, e, t, equal in sorted(runs):      # an added or missing word splits a passage in two runs
        if last and p == last[0] and s <= last[2] + SHINGLE and abs((s - t) - (last[1] - last[3])) <= DRIFT:
            last[4] += round(equal * max(0, e - max(s, last[2])) / max(e - s, 1))
            last[2] = max(last[2], e)
            continue
        if last and last[2] - last[1] >= WORDS:
            yield last[0], last[1], last[2] - last[1], last[3], last[4]
        last = [p, s, e, t, equal]
    if last and last[2] - last[1] >= WORDS:
        yield last[0], last[1], last[2] - last[1], last[3], last[4]


def joined_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 16-bit words of all texts in a row, and where each text ends."""
    words = np.frombuffer(b"".join(texts.to_pylist()), np.uint16)
    return words, np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // 2


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per repeated passage: its document and place, and those of an earlier occurrence.

    Columns: ``doc_id``, ``first_word``, ``n_words``, ``earlier_id``,
    ``earlier_word`` and ``similarity``, the share of equal words; words are
    runs of letters and digits of the whole text, counted from 0. A document
    copied whole gives one row for each later copy. Documents under fifty words,
    null texts and rows without an id have no passages. Rows that repeat an id
    are one document, and repeats within one document are not reported.
    """
    known = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = known.schema["id"].dataType.simpleString()

    levels = docs.sparkSession.sparkContext.broadcast(common_levels(known))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in parts(batches):
            words = Words(texts, FOLDED)
            shingles, at = words.shingles(SHINGLE)
            owners, places = words.texts[at], words.places()[at]
            level = shingle_levels(words, at, levels.value)
            for number in range(HASHES):
                found = compact_windows(shingles, owners, number, level)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mix(shingles[found] + np.uint64(number)).view(np.int64)),
                     part.column("id").take(pa.array(owners[found])), pa.array(places[found].astype(np.int32))],
                    names=["shingle", "id", "at"])

    # finding the windows again for the join costs less than keeping them all on disk
    every = known.mapInArrow(windows, f"shingle long, id {kind}, at int")
    # plain columns are aggregated without sorting all windows; places are compared for shared shingles only
    lowest = every.groupBy("shingle").agg(F.min("id").alias("other"), F.max("id").alias("last")) \
        .where("other < last").select("shingle", "other")
    shared = settle(every.join(lowest, "shingle"))
    firsts = shared.where("id = other").groupBy("shingle").agg(F.min("at").alias("to"))
    met = settle(shared.where("id <> other").join(firsts, "shingle").select("shingle", "id", "at", "other", "to"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in parts(batches):
            words = Words(texts, FOLDED)
            codes = (words.hashes >> np.uint64(48)).astype(np.uint16)     # 1 in 65,536 pairs of words looks equal by chance
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([codes[a:b].tobytes() for a, b in zip(words.bounds, words.bounds[1:], strict=False)],
                                             pa.binary())], names=["id", "words"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            (a, ends), (b, other_ends) = (joined_words(batch.column(c)) for c in ("words", "earlier"))
            lists = batch.column("matches")
            pair = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            x, y = (lists.flatten().field(n).to_numpy().astype(np.int64) for n in range(2))
            found = np.array(list(shared_runs(a, b, x, y, ends, other_ends, pair)), np.int64).reshape(-1, 5).T
            rows = pa.array(found[0])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), pa.array(found[1]), pa.array(found[2]), batch.column("other").take(rows),
                 pa.array(found[3]), pa.array(found[4] / found[2])],
                names=[key, "first_word", "n_words", "earlier_id", "earlier_word", "similarity"])

    def passages(matches: DataFrame) -> DataFrame:
        pairs = settle(matches.groupBy("id", "other").agg(F.collect_set(F.struct("at", "to")).alias("matches")))
        wanted = pairs.select("id").union(pairs.select("other")).distinct()
        texts = materialize(known.join(wanted, "id").dropDuplicates(["id"]).mapInArrow(
            hashed, f"id {kind}, words binary"), "words")
        both = pairs.join(texts, "id").join(texts.toDF("other", "earlier"), "other")
        return settle(both.mapInArrow(align, f"`{key}` {kind}, first_word long, n_words long, earlier_id {kind}, "
                                             "earlier_word long, similarity double").where("similarity >= 0.8"))

    found = passages(met)
    inside = found.select(F.col(key).alias("id"), F.col("earlier_id").alias("other"), "first_word", "n_words")
    rest = met.join(inside, ["id", "other"], "left").groupBy("shingle", "id", "at").agg(
        F.max(F.coalesce(F.expr("at between first_word and first_word + n_words - 1"), F.lit(False))).alias("done")) \
        .where("not done")
    rest = settle(rest.select("shingle", "id", "at"))
    groups = rest.groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("low"), F.max("id").alias("high")) \
        .where("low < high").select("shingle", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    rest = rest.join(groups, "shingle")
    marks = rest.groupBy("id").agg(F.collect_list(F.struct("at", "shingle", "blocks")).alias("marks"))

    def look_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in parts(batches):
            words, lists = Words(texts, FOLDED), part.column("marks")
            owners, marks = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy())), lists.flatten()
            at, shingles, blocks = (marks.field(n).to_numpy() for n in range(3))
            held = at < words.counts[owners]        # rows that repeat an id may differ in length
            owners, at, shingles, blocks = owners[held], at[held], shingles[held], blocks[held]
            near = surroundings(words, words.bounds[owners] + at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingles), part.column("id").take(pa.array(owners)), pa.array(at), pa.array(blocks),
                 pa.array([n.tobytes() for n in near], pa.binary())], names=["shingle", "id", "at", "blocks", "near"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            if batch is not None and batch.num_rows:
                held.append(batch)
            if not held:
                continue
            last = held[-1].column("cell")
            if batch is not None and held[0].column("cell")[0] == last[len(last) - 1]:
                continue
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            cells = rows.column("cell").to_numpy()
            # the last cell may go on in the next batch
            end = len(cells) if batch is None else int(np.flatnonzero(cells != cells[-1])[-1]) + 1
            held = [rows.slice(end)] if end < len(cells) else []
            rows = rows.slice(0, end)
            near = np.frombuffer(b"".join(rows.column("near").to_pylist()), np.uint8).reshape(end, -1)
            own, other = (pa.array(x) for x in earliest_alike(cells[:end], near))
            yield pa.RecordBatch.from_arrays(
                [rows.column("id").take(own), rows.column("at").take(own), rows.column("id").take(other),
                 rows.column("at").take(other)], names=["id", "at", "other", "to"])

    around = settle(known.join(marks, "id").mapInArrow(
        look_around, f"shingle long, id {kind}, at int, blocks int, near binary"))
    # a row meets all blocks of its shingle, each in a cell of its own
    block = F.pmod(F.xxhash64("id", "at"), F.col("blocks")).cast("int")
    cells = around.withColumn("own", block).withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select(F.xxhash64("shingle", F.least("own", "met"), F.greatest("own", "met")).alias("cell"), "id", "at", "near")
    more = cells.repartition("cell").sortWithinPartitions("cell", "id", "at").mapInArrow(
        compare, f"id {kind}, at int, other {kind}, to int").where("id <> other")
    return found.union(passages(more)).distinct()
