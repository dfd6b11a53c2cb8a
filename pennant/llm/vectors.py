"""Near-duplicate embeddings, found by counting collisions of one-dimensional projections.

Vectors are projected on many random directions. Two vectors collide on a
direction if one lies in a window around the other. Directions are first used
in groups: the windows of a group, taken on a shifted grid, form a cell, and
only vectors that share a cell in some group are compared, so that the work
does not grow with the square of their number. Within a cell, collisions are
counted over separate directions with windows centred on each vector; pairs
with enough of them are verified by their cosine. The number of groups and the
least count follow from the wanted recall at the similarity threshold.

Equal vectors are compared once, in the place of all their rows, so that copies add
work in proportion to their number only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.llm.graph import connected_components, settle
from pennant.llm.words import _C, mix
from pennant.session import keep_keys

SIMILARITY = 0.9
RECALL = 0.98           # expected at exactly the threshold, higher above it
CELL = 2.0              # width of a cell's windows, in deviations of a projection
COUNTED = 32            # directions on which collisions are counted
BLOCK = 1000            # vectors of one cell that are compared in one task at a time
UNIT_STEPS, AXIS_STEPS = 1 << 20, 1 << 10   # rounding that keeps projections on cells exact


def phi(x: float) -> float:
    return (1 + math.erf(x / math.sqrt(2))) / 2


def spread(similarity: float) -> float:
    """Deviation of the difference of two unit vectors' projections."""
    return math.sqrt(2 - 2 * similarity)


def same_cell(similarity: float, width: float = CELL) -> float:
    """Chance that two vectors share one window of a randomly shifted grid."""
    z = width / spread(similarity)
    return 2 * phi(z) - 1 - 2 / z * (1 - math.exp(-z * z / 2)) / math.sqrt(2 * math.pi)


def calibrate(n: int, similarity: float = SIMILARITY, recall: float = RECALL) -> tuple[int, int, float, int]:
    """Directions per group, number of groups, half window and least count for ``n`` vectors."""
    size = max(4, math.ceil(math.log(max(n, 2)) / -math.log(same_cell(0.0))) - 2)
    found = same_cell(similarity) ** size
    groups = math.ceil(math.log((1 - recall) / 2) / math.log1p(-found))
    half = 1.5 * spread(similarity)
    hit, least, missed = 2 * phi(1.5) - 1, 0, 0.0
    while True:     # the largest count that hardly any pair at the threshold stays below
        missed += math.comb(COUNTED, least) * hit ** least * (1 - hit) ** (COUNTED - least)
        if missed > (1 - recall) / 2:
            return size, groups, half, least
        least += 1


@cache
def directions(dimension: int, n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).normal(0, 1, (dimension, n)).astype(np.float32)


def read_vectors(column: pa.Array, dimension: int) -> np.ndarray:
    """An array column of equally long vectors as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def cells(units: np.ndarray, size: int, groups: int) -> np.ndarray:
    """A 64-bit cell key for each vector and group, the same in whatever company it is computed.

    Both factors are rounded to whole steps, whose products add up exactly in any order.
    """
    dimension = units.shape[1]
    shift = np.random.default_rng(5).uniform(0, 1, size * groups).astype(np.float32)
    key = np.zeros((len(units), groups), np.uint64)
    axes = np.rint(directions(dimension, size * groups, 3).astype(np.float64) * AXIS_STEPS)
    slots = np.floor(np.rint(units * UNIT_STEPS) @ axes / (UNIT_STEPS * AXIS_STEPS * CELL) + shift)
    slots = slots.astype(np.int64).astype(np.uint64).reshape(len(units), groups, size)
    for k in range(size):
        key = mix(key * _C + slots[:, :, k] + np.uint64(k + 1))
    return mix(key + np.arange(groups, dtype=np.uint64))


def pairs_within(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows with the same key, for sorted keys, a step of distance at a time."""
    at = np.arange(len(keys))
    step = 1
    while len(at):
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        if len(at):
            yield at, at + step
        step += 1


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the first row that the links (a, b) lead to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def link_vectors(vectors: DataFrame, similarity: float = SIMILARITY, key: str = "vec_id",
                 column: str = "embedding") -> DataFrame:
    """Every vector with ``n_links``, ``component_id`` and ``kept`` (it is its component's first).

    Vectors link if their cosine, in double precision, is ``similarity`` or
    more. Vectors that are null, empty, zero or hold nulls or non-finite values
    link with nothing. Vectors of different lengths never link. Rows without an
    id link with nothing either. Rows that repeat an id count as one vector, the
    least of theirs.
    """
    everything = vectors.select(F.col(key).alias("id"), F.col(column).cast("array<double>").alias("v"))
    # a null entry makes this null, and NaN is greater than infinity
    sizes = F.aggregate("v", F.lit(0.0), lambda s, x: F.when(x.isNotNull() & s.isNotNull(), F.greatest(s, F.abs(x))))
    usable = everything.where(F.col("id").isNotNull() & (sizes > 0) & (sizes < float("inf")))
    # one row per length
    lengths = sorted(tuple(r) for r in usable.groupBy(F.size("v")).count().collect())
    none = everything.select(F.col("id").alias(key)).distinct()
    if not lengths:
        return none.select(key, F.lit(0).cast("long").alias("n_links"),
                           F.col(key).alias("component_id"), F.lit(True).alias("kept"))
    usable = settle(usable.groupBy("id").agg(F.min("v").alias("v")))
    # equal vectors, told by 128 bits of hash, are represented by their first row
    marked = usable.select("id", F.xxhash64("v").alias("x"), F.xxhash64(F.lit(1), "v").alias("y"))
    groups = settle(marked.groupBy("x", "y").agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    members = marked.join(groups, ["x", "y"]).select(F.col("id").alias(key), "first", "copies")
    copies = groups.select(F.col("first").alias("id"), "copies")
    distinct = keep_keys(usable, copies, "id")
    found = settle(reduce(DataFrame.union, [
        _find_links(distinct.where(F.size("v") == dimension), copies, dimension, rows, similarity)
        for dimension, rows in lengths]))
    counts = found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    parts = connected_components(found.select("a", "b")).withColumnRenamed("id", "first")
    joined = none.join(members.join(counts, "first", "left").join(parts, "first", "left"), key, "left")
    component = F.coalesce("component", "first", key)
    return joined.select(
        key, (F.coalesce("n", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col(key), F.lit(True)).alias("kept"))


def _find_links(usable: DataFrame, copies: DataFrame, dimension: int, rows: int, similarity: float) -> DataFrame:
    """(a, b, n): rows n that a vector is linked with in a place, and the first vector b linked there.

    All vectors have one length, differ from each other, and stand for ``copies`` rows each.
    """
    size, groups, half, least = calibrate(rows, similarity)

    def unit(v: np.ndarray) -> np.ndarray:
        v = v / np.abs(v).max(1, keepdims=True)
        return v / np.sqrt((v * v).sum(1, keepdims=True))

    def find_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                found = cells(unit(read_vectors(part.column("v"), dimension)), size, groups)
                ends = np.arange(len(found) + 1, dtype=np.int32) * groups
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel().view(np.int64)))],
                    names=["id", "cells"])

    kind = usable.schema["id"].dataType.simpleString()
    placed = usable.mapInArrow(find_cells, f"id {kind}, cells array<long>").select(
        "id", F.explode("cells").alias("cell"))
    shared = placed.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    # a large cell is split in blocks, and every two blocks meet in one place
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    meets = F.transform(F.sequence(F.lit(0), blocks - 1),
                        lambda k: F.struct(F.least(k, "own").alias("x"), F.greatest(k, "own").alias("y")))
    met = placed.join(shared, "cell").withColumn("own", own).select("id", "cell", "own", F.explode(meets).alias("m")) \
        .select("id", "own", F.xxhash64("cell", "m.x", "m.y").alias("place"), (F.col("m.x") == F.col("m.y")).alias("one"), "cell")
    lists = met.groupBy("id").agg(F.collect_list(F.struct("place", "own", "one", "cell")).alias("at")).join(copies, "id")
    sent = usable.join(lists, "id").select("id", "v", "copies", F.explode("at").alias("at")) \
        .select("id", "v", "copies", "at.*")
    gathered = sent.repartition("place").sortWithinPartitions("place")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            place = table["place"].to_numpy()
            cut = int(np.searchsorted(place, place[-1], "left")) if len(place) else 0
            yield from links_of(table.slice(0, cut))
            held = pa.Table.from_batches(table.slice(cut).to_batches()).combine_chunks().to_batches()
            held = held[0] if held else None
        if held is not None:
            yield from links_of(pa.Table.from_batches([held]))

    def links_of(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if table.num_rows < 2:
            return
        table = table.combine_chunks()
        ids, place, own, copies = (table[c].to_numpy() for c in ("id", "place", "own", "copies"))
        one = table["one"].to_numpy(zero_copy_only=False)
        units = unit(read_vectors(table["v"].chunk(0), dimension))
        marks = units.astype(np.float32) @ directions(dimension, COUNTED, 4)
        cell = table["cell"].to_numpy().view(np.uint64)
        keys, keyed = np.zeros((len(ids), groups), np.uint64), np.zeros(len(ids), bool)
        a, b = [], []
        for x, y in pairs_within(place):
            keep = one[x] | (own[x] != own[y])
            x, y = x[keep], y[keep]
            near = (np.abs(marks[x] - marks[y]) <= half).sum(1) >= least
            x, y = x[near], y[near]
            close = np.einsum("ij,ij->i", units[x], units[y]) >= similarity
            x, y = x[close], y[close]
            # pairs count in the first group whose cell they share; few vectors need all their cells for that
            new = np.unique(np.concatenate([x, y]))
            new = new[~keyed[new]]
            keys[new], keyed[new] = cells(units[new], size, groups), True
            first = (keys[x] == keys[y]).argmax(1) == (keys[x] == cell[x, None]).argmax(1)
            a.append(x[first])
            b.append(y[first])
        a, b = (np.concatenate(s) if s else np.empty(0, np.int64) for s in (a, b))
        if len(a):
            links = np.zeros(len(ids), np.int64)
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            head = smallest_linked(len(ids), a, b)
            at = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(ids[head[at]]), pa.array(links[at])],
                                             names=["a", "b", "n"])

    return gathered.mapInArrow(compare, f"a {kind}, b {kind}, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
