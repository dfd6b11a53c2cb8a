"""Hard negatives for contrastive training: rows of other labels that score almost like a positive.

All vectors are laid out along a Hilbert curve and stored in blocks of neighbours,
each with the least and greatest value of every dimension. For an anchor, interval
arithmetic on these bounds tells which scores a block can hold, so that only
blocks that may change its result are read and multiplied. Anchors are taken in
waves of bounded size; each wave is sent to all tasks, and the blocks stay where
they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennant.llm.whitening import usable
from pennant.session import keep_keys, materialize

STEPS = 256             # grid steps in a component's unit
POSITIVES = 5
NEGATIVES = 3
LEAST, MOST = 50, 95    # percent of the positive's score that a negative must lie between
CURVE_DIMENSIONS, CURVE_BITS = 12, 5
BLOCK = 1024            # vectors in a block
TASK_BYTES = 64 << 20   # vectors that one partition of blocks holds
WAVE_BYTES = 32 << 20   # anchors that are sent to all tasks at a time
TILE = 2048             # anchors that a task multiplies with a block at a time


def hilbert_numbers(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of grid coordinates of ``bits`` bits.

    Coordinates are turned into the curve's own by undoing its rotations bit by
    bit, then their bits are interleaved.
    """
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for bit in range(bits - 1, 0, -1):
        high, low = 1 << bit, (1 << bit) - 1
        for i in range(n):
            set_ = (x[i] & high) != 0
            swap = np.where(set_, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(set_, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << bit), (1 << bit) - 1, 0)
    x ^= turn
    number = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            number = number << 1 | (x[i] >> bit) & 1
    return number


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def store_blocks(rows: DataFrame, size: int, count: int) -> DataFrame:
    """Vectors of one length in blocks along the Hilbert curve: one row per block, written as Parquet.

    ``rows`` has id, label, anchor and x. The curve runs through the dimensions
    that vary most.
    """
    moments = rows.select(F.posexplode("x").alias("at", "x")).groupBy("at") \
        .agg(F.avg("x").alias("mean"), F.coalesce(F.stddev_pop("x"), F.lit(0.0)).alias("spread")) \
        .orderBy(F.desc("spread"), "at").limit(CURVE_DIMENSIONS).collect()
    at = [m.at for m in moments]
    start = np.array([m.mean - 2 * m.spread for m in moments])
    width = np.array([max(m.spread, 1e-9) for m in moments]) * 4 / (1 << CURVE_BITS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.floor((_matrix(batch.column("x"), size)[:, at] - start) / width)
            number = hilbert_numbers(cells.clip(0, (1 << CURVE_BITS) - 1), CURVE_BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(number)], names=[*batch.schema.names, "curve"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) >= BLOCK:
                table = pa.Table.from_batches(held)
                yield block(table.slice(0, BLOCK))
                held = table.slice(BLOCK).to_batches()
        if sum(b.num_rows for b in held):
            yield block(pa.Table.from_batches(held))

    def block(table: pa.Table) -> pa.RecordBatch:
        # in order of ids, so that the first of equal scores is the one that counts
        table = table.sort_by("id").combine_chunks()
        x = _matrix(table["x"].chunk(0), size)
        columns = [table["id"].to_numpy(), table["label"].to_numpy(), table["anchor"].to_numpy(zero_copy_only=False),
                   x.ravel(), x.min(0), x.max(0)]
        return pa.RecordBatch.from_arrays([pa.array([c]) for c in columns], names=BLOCK_FIELDS)

    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-count * size * 4 // TASK_BYTES))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema) + ", curve long"
    # ids part equal vectors, however many there are
    ordered = rows.mapInArrow(place, schema).repartitionByRange(tasks, "curve", "id").sortWithinPartitions("curve", "id")
    blocks = ordered.select("id", "label", "anchor", "x").mapInArrow(
        gather, "ids array<long>, labels array<long>, anchors array<boolean>, x array<int>, low array<int>, high array<int>")
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()), "vector-blocks")


BLOCK_FIELDS = ["ids", "labels", "anchors", "x", "low", "high"]


class Search(NamedTuple):
    """Some anchors and, for each, windows of scores in which its first rows are wanted."""

    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray           # anchors x dimensions
    low: np.ndarray         # anchors x windows: least and greatest score
    high: np.ndarray
    same: bool              # rows of the anchor's own label are wanted, else those of others
    count: int

    def part(self, rows: slice) -> Search:
        return self._replace(**{k: getattr(self, k)[rows] for k in ("ids", "labels", "x", "low", "high")})

    def reachable(self, low: np.ndarray, high: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Which anchors (rows) may find better scores than ``known`` in which blocks (columns)."""
        up, down = np.maximum(self.x, 0), np.minimum(self.x, 0)
        most, least = up @ high.T + down @ low.T, up @ low.T + down @ high.T
        wanted = np.zeros(most.shape, bool)
        for window in range(self.low.shape[1]):
            bottom = np.maximum(self.low, known)[:, window, None]
            wanted |= (most >= bottom) & (least <= self.high[:, window, None])
        return wanted

    def needed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Numbers of the blocks that any anchor must read."""
        size = self.x.shape[1]
        for batch in batches:
            low, high = (_matrix(batch.column(c), size).astype(np.float64) for c in ("low", "high"))
            keep = np.zeros(batch.num_rows, bool)
            for start in range(0, len(self.ids), TILE):
                own = self.part(slice(start, start + TILE))
                keep |= own.reachable(low, high, own.low).any(0)
            yield pa.RecordBatch.from_arrays([batch.column("block").filter(pa.array(keep))], names=["block"])

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The first rows of every window among all blocks of one task."""
        size = self.x.shape[1]
        scores = np.full((*self.low.shape, self.count), -np.inf)
        found = np.zeros(scores.shape, np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                ids, labels, x = (batch.column(c)[row].values.to_numpy() for c in ("ids", "labels", "x"))
                x = x.reshape(-1, size).astype(np.float64)
                for start in range(0, len(self.ids), TILE):
                    own = self.part(slice(start, start + TILE))
                    reach = own.reachable(x.min(0)[None], x.max(0)[None], scores[start:start + TILE, :, -1])
                    anchors = start + np.flatnonzero(reach[:, 0])
                    if len(anchors):
                        self._merge(anchors, x, ids, labels, scores, found)
        anchor, window, place = np.nonzero(np.isfinite(scores))
        yield pa.RecordBatch.from_pydict({
            "anchor_id": self.ids[anchor], "slot": window.astype(np.int32), "id": found[anchor, window, place],
            "score": scores[anchor, window, place].astype(np.int64)})

    def _merge(self, anchors: np.ndarray, x: np.ndarray, ids: np.ndarray, labels: np.ndarray,
               scores: np.ndarray, found: np.ndarray) -> None:
        """Let rows of a block take the places of those that they beat."""
        k, new = self.count, self.x[anchors] @ x.T
        fitting = (self.labels[anchors, None] == labels) == self.same
        fitting &= self.ids[anchors, None] != ids
        last = np.maximum(scores[anchors, :, -1], self.low[anchors])
        fitting &= (new >= last.min(1)[:, None]) & (new <= self.high[anchors].max(1)[:, None])
        near, place = np.nonzero(fitting)
        value = new[near, place]
        for window in range(self.low.shape[1]):
            ahead = (value > scores[anchors[near], window, -1]) | (ids[place] < found[anchors[near], window, -1])
            own = np.flatnonzero((value >= last[near, window]) & (value <= self.high[anchors[near], window]) & ahead)
            if not len(own):
                continue
            a, b = near[own], place[own]
            hit = np.unique(a)
            owner = np.concatenate([np.repeat(hit, k), a])
            score = np.concatenate([scores[anchors[hit], window].ravel(), value[own]])
            name = np.concatenate([found[anchors[hit], window].ravel(), ids[b]])
            order = np.lexsort((name, -score, owner))
            owner, score, name = owner[order], score[order], name[order]
            rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
            keep = rank < k
            scores[anchors[owner[keep]], window, rank[keep]] = score[keep]
            found[anchors[owner[keep]], window, rank[keep]] = name[keep]


def search(blocks: DataFrame, wanted: Search) -> DataFrame:
    """The first rows of each anchor's windows over all blocks: anchor_id, slot, id, score, rank."""
    sent = blocks.sparkSession.sparkContext.broadcast(wanted)
    needed = blocks.select("block", "low", "high").mapInArrow(lambda rows: sent.value.needed(rows), "block long")
    read = keep_keys(blocks, needed, "block").select("ids", "labels", "x")
    found = read.mapInArrow(lambda rows: sent.value.best(rows), "anchor_id long, slot int, id long, score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted.count)


def anchors_in_waves(blocks: DataFrame, size: int) -> Iterator[pa.Table]:
    """All anchors with id, label, x and floor, in parts of about ``WAVE_BYTES``.

    ``floor`` is a score that enough rows of the anchor's label reach within its
    own block: what scores less elsewhere is no positive.
    """
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, labels, x = (batch.column(c)[row].values.to_numpy() for c in ("ids", "labels", "x"))
                own = np.flatnonzero(batch.column("anchors")[row].values.to_numpy(zero_copy_only=False))
                x = x.reshape(-1, size).astype(np.float64)
                score = x[own] @ x.T
                score[(labels[own, None] != labels) | (ids[own, None] == ids)] = NONE
                floor = np.full(len(own), NONE)
                if len(ids) > POSITIVES:
                    floor = np.partition(score, -POSITIVES, 1)[:, -POSITIVES]
                ends = np.arange(len(own) + 1, dtype=np.int32) * size
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[own]), pa.array(labels[own]),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(x[own].ravel())), pa.array(floor)],
                    names=["id", "label", "x", "floor"])

    rows = materialize(blocks.select("ids", "labels", "anchors", "x").mapInArrow(
        take, "id long, label long, x array<double>, floor double"), "anchors")
    waves = -(-rows.count() * size * 8 // WAVE_BYTES)
    for wave in range(waves):
        table = rows.where(F.pmod(F.xxhash64("id"), F.lit(waves)) == wave).toArrow()
        if table.num_rows:
            yield table.sort_by("id").combine_chunks()


NONE = -2.0 ** 62       # less than any score
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def mine_hard_negatives(vectors: DataFrame, anchor: Column, key: str = "vec_id", column: str = "embedding",
                        label: str = "label") -> DataFrame:
    """For every anchor and each of its positives, the first rows of other labels in the score window.

    A score is the inner product of vectors counted in steps of 1/256. Higher
    scores come first, ties by smaller id. Positives are an anchor's first five
    other rows of its label; a negative scores 50 to 95 % of the positive, and the
    first three are returned, all where there are fewer.

    Rows with a null id or label, or with a vector that is null, empty or holds
    null, non-finite or huge entries take no part. Ids are to be unique; of rows
    that repeat one, any one counts. Vectors of other lengths don't meet.
    """
    def steps(v: Column) -> Column:
        return F.transform(v, lambda c: F.floor(c.cast("double") * STEPS).cast("int"))

    small = F.forall(column, lambda c: F.abs(c) < 4096)     # products of larger ones would be inexact
    rows = vectors.where(usable(F.col(column)) & small & F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"), steps(F.col(column)).alias("x")).dropDuplicates(["id"])
    rows = materialize(rows, "vectors")
    out = [vectors.sparkSession.createDataFrame([], RESULT)]
    for size, count in sorted((r.size, r.rows) for r in rows.groupBy(F.size("x").alias("size"))
                              .agg(F.count("*").alias("rows")).collect()):
        blocks = store_blocks(rows.where(F.size("x") == size), size, count)
        for anchors in anchors_in_waves(blocks, size):
            out.append(_mine(blocks, anchors, size))
    return reduce(DataFrame.unionByName, out)


def _mine(blocks: DataFrame, anchors: pa.Table, size: int) -> DataFrame:
    """Hard negatives of one wave of anchors."""
    ids, labels, floor = (anchors[c].to_numpy() for c in ("id", "label", "floor"))
    x = _matrix(anchors["x"].chunk(0), size)
    top = np.full((len(ids), 1), -NONE)
    positives = materialize(search(blocks, Search(ids, labels, x, floor[:, None], top, True, POSITIVES)).select(
        "anchor_id", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score")), "positives")
    table = positives.select("anchor_id", "slot", "positive_score").toArrow()   # a few per anchor of the wave
    low, high = np.full((len(ids), POSITIVES), -NONE), np.full((len(ids), POSITIVES), NONE)
    at = np.searchsorted(ids, table["anchor_id"].to_numpy()), table["slot"].to_numpy()
    low[at] = np.ceil(table["positive_score"].to_numpy() * LEAST / 100)
    high[at] = np.floor(table["positive_score"].to_numpy() * MOST / 100)
    found = search(blocks, Search(ids, labels, x, low, high, False, NEGATIVES))
    found = found.withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
    return materialize(found.join(positives, ["anchor_id", "slot"]).select(*[
        part.split()[0] for part in RESULT.split(", ")]), "negatives")
