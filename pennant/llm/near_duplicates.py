"""Near-duplicate documents by weighted min-hashing of TF-IDF shingles.

A document is a set of five-word shingles, each weighing its frequency times
the mean inverse document frequency of its words. Improved consistent weighted
sampling draws, for each of several hash functions, a shingle and a level of
its weight, so that two documents draw the same with a chance equal to their
weighted Jaccard similarity. The smallest value drawn stands for both. Bands of
three values bring likely pairs together, and these are verified by their exact
weighted similarity.

Exact copies are merged first. In a bucket, documents are compared with one
leader, then with several others, and last with all that are still in another
class. A group of thousands is thus one class after thousands of comparisons and
not millions, and yet no pair that could join two classes is left out. That last
comparison takes a large bucket in blocks, so that a task holds two blocks at most
and gives out nothing but links.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.llm.graph import connected_components, settle
from pennant.llm.words import _C, FOLDED, Texts, Words, mix, parts
from pennant.session import materialize

SIMILARITY = 0.8
SHINGLE = 5
BANDS, ROWS = 8, 3      # finds 99.7 % of the pairs at the threshold, more above it
WORD_BUCKETS = 1 << 20  # counters of document frequencies; rare words share them
AGREEING = 12           # of the BANDS * ROWS draws; 1 in 4,600 pairs at the threshold has fewer
LEADERS = (1, 16)       # about as many lead each bucket, round by round
BATCH = 256             # documents' shingles that go to a Python worker at a time
BLOCK = 256             # documents of a bucket that are compared at a time with as many others


def _gamma_quantiles(n: int) -> np.ndarray:
    """Quantiles of the gamma distribution with shape 2 and scale 1."""
    x = np.concatenate([np.linspace(0, 2, 20001), np.linspace(2, 40, 20001)[1:]])
    return np.interp((np.arange(n) + 0.5) / n, 1 - np.exp(-x) * (1 + x), x)


_R = _gamma_quantiles(1 << 12).astype(np.float32)
_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * _C)


def word_frequencies(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Inverse document frequency for each bucket of words, over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(WORD_BUCKETS, np.int64), 0
        for _, texts in parts(batches, text):
            words = Words(texts, FOLDED)
            slots = (words.hashes >> np.uint64(44)).astype(np.int64)
            seen = np.sort(words.texts * WORD_BUCKETS + slots)
            seen = seen[np.diff(seen, prepend=-1) > 0]
            total += np.bincount(seen % WORD_BUCKETS, minlength=WORD_BUCKETS)
            rows += len(texts)
        blocks = total.reshape(64, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(64)), pa.array([rows] * 64), pa.array(list(blocks), pa.list_(pa.int64()))],
            names=["block", "rows", "counts"])

    counted = docs.select(text).mapInArrow(count, "block long, rows long, counts array<long>")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        rows: dict[int, int] = {}
        for batch in batches:
            flat = batch.column("counts").flatten().to_numpy().reshape(batch.num_rows, -1)
            for block, n, own in zip(batch.column("block").to_pylist(), batch.column("rows").to_pylist(),
                                     flat, strict=True):
                sums[block] = sums.get(block, 0) + own
                rows[block] = rows.get(block, 0) + n
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int64()), pa.array(list(rows.values()), pa.int64()),
             pa.array(list(sums.values()), pa.list_(pa.int64()))], names=["block", "rows", "counts"])

    table = counted.repartition(16, "block").mapInArrow(add, counted.schema).toArrow().sort_by("block")
    if not table.num_rows:
        return np.ones(WORD_BUCKETS, np.float32)
    total = table["counts"].combine_chunks().flatten().to_numpy()
    return np.log((table["rows"][0].as_py() + 2) / (total + 1)).astype(np.float32)


def weighted_shingles(texts: Texts, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle (44 bits), weight and text of every distinct shingle of each text."""
    words = Words(texts, FOLDED)
    shingles, at = words.shingles(SHINGLE)
    own = idf[(words.hashes >> np.uint64(44)).astype(np.int64)] if len(words) else np.empty(0, np.float32)
    total, n = np.zeros(len(at), np.float32), np.minimum(words.counts[words.texts[at]], SHINGLE)
    for k in range(SHINGLE):
        total += np.where(k < n, own[np.minimum(at + k, max(len(own) - 1, 0))], 0)
    key = (words.texts[at].astype(np.uint64) << np.uint64(44)) | (shingles >> np.uint64(20))
    order = np.argsort(key, kind="stable")
    key, total = key[order], (total / np.maximum(n, 1))[order]
    first = np.flatnonzero(np.diff(key, prepend=key[:1] + np.uint64(1)) != 0)
    times = np.diff(np.append(first, len(key))).astype(np.float32)
    return (key[first] & np.uint64((1 << 44) - 1), np.maximum(total[first], 1e-3) * times,
            (key[first] >> np.uint64(44)).astype(np.int64))


def draw(shingles: np.ndarray, weights: np.ndarray, owners: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Band keys (texts x BANDS) from the smallest values drawn for each text, and a byte of each value."""
    values = np.zeros((n, BANDS * ROWS), np.uint32)
    if len(shingles):
        first = np.flatnonzero(np.diff(owners, prepend=-1))
        mixed, log_weight = mix(shingles), np.log(weights.astype(np.float32))
        unit = np.float32(2.0 ** -20)
        for k, seed in enumerate(_SEEDS):
            bits = (mixed ^ seed) * _C
            bits ^= bits >> np.uint64(29)
            r = _R[bits & np.uint64(0xFFF)]
            beta = ((bits >> np.uint64(12)) & np.uint64(0xFFF)).astype(np.float32) / np.float32(4096)
            u = (((bits >> np.uint64(24)) & np.uint64(0xFFFFF)).astype(np.float32) + np.float32(0.5)) * unit
            v = ((bits >> np.uint64(44)).astype(np.float32) + np.float32(0.5)) * unit
            c = -np.log(u * v)
            value = np.log(c) - r * (np.floor(log_weight / r + beta) - beta + 1)
            values[owners[first], k] = np.minimum.reduceat(value, first).view(np.uint32)
    keys = np.zeros((n, BANDS), np.uint64)
    for row in range(ROWS):
        keys = mix(keys * _C + values[:, row::ROWS].astype(np.uint64) + np.uint64(1))
    marks = (mix(values.astype(np.uint64)) >> np.uint64(56)).astype(np.uint8)
    return mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64), marks.view(np.int64)


def differing(x: Column, y: Column) -> Column:
    """In how many draws two texts differ, from the bytes that ``draw`` packs into longs."""
    total = F.lit(0)
    for k in range(BANDS * ROWS // 8):
        bits = x[k].bitwiseXOR(y[k])
        for shift in (4, 2, 1):     # the lowest bit of a byte becomes 1 if any of them is
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        total = total + F.bit_count(bits.bitwiseAND(F.lit(0x0101010101010101)))
    return total


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two sorted sets of shingles."""
    _, x, y = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = float(np.minimum(a[1][x], b[1][y]).sum(dtype=np.float64))
    return both / max(float(a[1].sum(dtype=np.float64) + b[1].sum(dtype=np.float64)) - both, 1e-9)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside hand over at most ``BATCH`` rows at a time, as rows with all shingles are large."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, BATCH)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _ends(owners: np.ndarray, n: int) -> pa.Array:
    return pa.array(np.searchsorted(owners, np.arange(n + 1)).astype(np.int32))


def verified(pairs: DataFrame, features: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The pairs (a, b) whose weighted similarity is ``least`` or more."""
    kind = pairs.schema["a"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c) for c in ("xs", "xw", "ys", "yw")]
            close = [similarity((xs, xw), (ys, yw)) >= least for xs, xw, ys, yw in
                     zip(*([v.values.to_numpy() for v in c] for c in columns), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    both = pairs.join(features.toDF("a", "xs", "xw"), "a").join(features.toDF("b", "ys", "yw"), "b")
    return both.select("a", "b", "xs", "xw", "ys", "yw").mapInArrow(compare, f"a {kind}, b {kind}")


def _links(cell: pa.Table) -> pa.Table:
    """The links (a, b) between documents of one or two blocks of a bucket."""
    n = cell.num_rows
    part, block = (cell[c].to_numpy() for c in ("part", "block"))
    bands = cell["bands"].combine_chunks().flatten().to_numpy().reshape(n, BANDS)
    marks = cell["marks"].combine_chunks().flatten().to_numpy().view(np.uint8).reshape(n, BANDS * ROWS)
    sets = [(x.values.to_numpy(), w.values.to_numpy()) for x, w in zip(cell["shingles"], cell["weights"], strict=True)]
    total = np.array([w.sum(dtype=np.float64) for _, w in sets])
    bucket, within = cell["bucket"][0].as_py(), cell["within"][0].as_py()
    pairs: list[tuple[int, int]] = []
    for x in range(n - 1):
        rest = slice(x + 1, n)
        able = (part[rest] != part[x]) & (within | (block[rest] != block[x]))
        able &= np.minimum(total[rest], total[x]) >= SIMILARITY * 0.999 * np.maximum(total[rest], total[x])
        able &= (marks[rest] == marks[x]).sum(axis=1) >= AGREEING
        # a pair that shares several buckets is compared in the first
        able &= bands[x][(bands[rest] == bands[x]).argmax(axis=1)] == bucket
        pairs += [(x, y) for y in np.flatnonzero(able) + x + 1 if similarity(sets[x], sets[y]) >= SIMILARITY]
    a, b = np.array(pairs, np.int64).reshape(-1, 2).T
    return pa.table({"a": cell["id"].take(pa.array(a)), "b": cell["id"].take(pa.array(b))})


def links_between(members: DataFrame, features: DataFrame) -> DataFrame:
    """All links (a, b) between the members of each bucket that are in different classes.

    ``members`` has a row for each document and bucket, with the bucket's ``size``.
    """
    kind, blocks = members.schema["id"].dataType.simpleString(), F.ceil(F.col("size") / BLOCK)
    cells = members.withColumn("block", F.pmod(F.xxhash64("id"), blocks)) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))) \
        .select("id", "part", "bands", "marks", "bucket", "block", (F.col("block") == F.col("other")).alias("within"),
                F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("cell"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            cell = batch.column("cell").to_numpy()
            starts = np.flatnonzero(np.diff(cell, prepend=cell[:1] - 1))
            for start, end in zip(starts, np.append(starts[1:], len(cell)), strict=True):
                if held and held[0].column("cell")[0].as_py() != cell[start]:
                    yield from _links(pa.Table.from_batches(held)).to_batches()
                    held = []
                held.append(batch.slice(start, end - start))
        if held:
            yield from _links(pa.Table.from_batches(held)).to_batches()

    return cells.join(features, "id").repartition("cell").sortWithinPartitions("cell") \
        .mapInArrow(compare, f"a {kind}, b {kind}")


def duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, class_id) for every document: the smallest id among its near duplicates.

    Texts count as equal words whatever their case and punctuation. A text
    without words is a duplicate of equal texts only; a null text counts as
    empty. Rows that repeat an id are one document and give one row. Rows
    without an id are left out.
    """
    known = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text"))
    spark, kind = docs.sparkSession, known.schema["id"].dataType.simpleString()
    idf = spark.sparkContext.broadcast(word_frequencies(known))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in parts(batches):
            shingles, weights, owners = weighted_shingles(texts, idf.value)
            keys, marks = draw(shingles, weights, owners, len(texts))
            full = np.bincount(owners, minlength=len(texts)) > 0
            ends = np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32)
            data = texts.data.tobytes()
            copies = [xxhash.xxh3_128_digest(data[a:b]) for a, b in zip(texts.bounds, texts.bounds[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(copies, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[full].ravel())),
                 pa.array(list(marks), pa.list_(pa.int64()))],
                names=["id", "copy", "bands", "marks"])

    signed = settle(known.mapInArrow(sign, f"id {kind}, copy binary, bands array<long>, marks array<long>"))
    texts = signed.groupBy("copy").agg(F.min("id").alias("first"), F.min("bands").alias("bands"),
                                       F.min("marks").alias("marks"))
    texts = settle(texts)
    members = texts.select(F.col("first").alias("id"), F.explode("bands").alias("bucket")).distinct()
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    near = settle(members.join(shared, "bucket").select("id").distinct())
    bands = settle(texts.join(near, texts["first"] == near["id"], "left_semi")
                   .select(F.col("first").alias("id"), "bands", "marks"))

    def features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, own in parts(batches):
            shingles, weights, owners = weighted_shingles(own, idf.value)
            ends = _ends(owners, len(own))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.ListArray.from_arrays(ends, pa.array(shingles.view(np.int64))),
                 pa.ListArray.from_arrays(ends, pa.array(weights.astype(np.float32)))],
                names=["id", "shingles", "weights"])

    features = materialize(known.join(near, "id").dropDuplicates(["id"]).select("id", "text").mapInArrow(
        features_of, f"id {kind}, shingles array<long>, weights array<float>"), "shingles")

    links = [signed.join(texts, "copy").select(F.col("id").alias("a"), F.col("first").alias("b")).where("a <> b")]
    found: list[DataFrame] = []
    parts_now = bands.select("id", F.col("id").alias("part"))
    for number, leaders in enumerate((*LEADERS, None)):
        placed = bands.join(parts_now, "id").select(
            "*", F.explode("bands").alias("bucket"),
            F.shiftrightunsigned(F.xxhash64(F.lit(number), "id"), 1).alias("rank"))
        shared = placed.groupBy("bucket").agg(
            F.count("*").alias("size"), F.min("rank").alias("least"),
            (F.min("part") < F.max("part")).alias("open")).where("open").drop("open")
        members = placed.join(shared, "bucket")
        if leaders is None:
            with small_batches(spark):
                found.append(settle(links_between(members, features)))
            break
        share = F.col("rank") / F.lit(2.0 ** 63) * F.col("size")
        first = members.where((F.col("rank") == F.col("least")) | (share < leaders - 1))
        pairs = first.select("bucket", F.struct("id", "part", "marks", "rank").alias("lead")).join(placed, "bucket") \
            .where((F.col("lead.part") != F.col("part")) & (F.col("lead.rank") < F.col("rank"))
                   & (differing(F.col("lead.marks"), F.col("marks")) <= BANDS * ROWS - AGREEING)) \
            .select(F.least("id", "lead.id").alias("a"), F.greatest("id", "lead.id").alias("b")).distinct()
        with small_batches(spark):
            found.append(settle(verified(pairs, features)))
        joined = connected_components(reduce(DataFrame.union, found))
        parts_now = settle(bands.select("id").join(joined, "id", "left")
                           .select("id", F.coalesce("component", "id").alias("part")))
    classes = connected_components(reduce(DataFrame.union, [*links, *found]))
    return signed.select("id").distinct().join(classes, "id", "left").select(
        F.col("id").alias(key), F.coalesce("component", "id").alias("class_id"))


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Every document with its class of near duplicates and whether it is the one to keep."""
    return duplicate_classes(docs).withColumn("kept", F.col("doc_id") == F.col("class_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One document of each class, with all its columns; rows without an id stay."""
    keep = duplicate_classes(docs, key).where(F.col(key) == F.col("class_id")).select(key)
    one = docs.join(keep, key, "left_semi").dropDuplicates([key])
    return one.unionByName(docs.where(F.col(key).isNull())).select(*docs.columns)
