"""Whitened embeddings: leading principal components, scaled to unit variance.

Vectors are counted in whole steps of a grid, and each distinct one counts once, so
that copies don't pull the components towards themselves. Sums of whole numbers
are exact in any order, which makes the covariance the same on every run. Its
leading eigenvalues are isolated by spectrum slicing: the signs in an LDL'
decomposition of the shifted matrix count how many eigenvalues lie above the shift.
Rayleigh quotient iteration then converges cubically to the pair in each slice, and
two more counts certify the pair's number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.session import materialize

STEPS = 64              # grid steps in a component's unit
OFFSET = 1_000_000      # added to every step number, so that all are usually positive
COMPONENTS = 16
LARGEST = 2.0 ** 40     # entries of this size and more are no embedding and count as infinite
BATCH = 4096            # vectors that a task multiplies at a time


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``, by the signs of its LDL'.

    A pivot is the largest entry of the diagonal, unless others in its row are
    much larger: then it is the block of the two rows that hold the largest
    entry of all, which has one eigenvalue of each sign.
    """
    a = matrix - shift * np.eye(len(matrix))
    count = 0
    while len(a):
        i = int(np.abs(a.diagonal()).argmax())
        if a[i, i] != 0 and abs(a[i, i]) >= 0.6 * np.abs(a[i]).max():
            a[[0, i]] = a[[i, 0]]
            a[:, [0, i]] = a[:, [i, 0]]
            count += bool(a[0, 0] > 0)
            a = a[1:, 1:] - a[1:, :1] * (a[0, 1:] / a[0, 0])
        elif a.any():
            two = list(divmod(int(np.abs(a).argmax()), len(a)))
            rest = np.delete(np.arange(len(a)), two)
            both = a[np.ix_(rest, two)]
            count += 1
            a = a[np.ix_(rest, rest)] - both @ np.linalg.solve(a[np.ix_(two, two)], both.T)
        else:
            break
    return count


def leading_pairs(matrix: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues of a covariance matrix, falling, and unit eigenvectors as columns.

    Eigenvalues that rounding cannot tell from zero are left out. Each vector's
    largest entry is positive.
    """
    size = len(matrix)
    top = float(np.abs(matrix).sum(1).max(initial=0))
    tiny = 8 * size * np.finfo(float).eps * top
    values, vectors = [], np.zeros((size, 0))
    random = np.random.default_rng(17)
    above = {top + tiny: 0}     # counts at all shifts tried so far
    if top > 0:
        above[tiny] = eigenvalues_above(matrix, tiny)
    for number in range(1, min(count, max(above.values())) + 1):
        pair = None
        while pair is None:
            low = max(s for s, n in above.items() if n >= number)
            high = min(s for s, n in above.items() if n < number and s > low)
            equal = high - low <= tiny      # equal eigenvalues never part
            if equal or above[low] - above[high] == 1:
                value, vector = _iterate(matrix, vectors, (low + high) / 2, tiny, random)
                if equal or eigenvalues_above(matrix, value + tiny) < number <= \
                        eigenvalues_above(matrix, value - tiny):
                    pair = value, vector
                    continue
            middle = (low + high) / 2
            above[middle] = eigenvalues_above(matrix, middle)
        values.append(pair[0])
        vectors = np.column_stack([vectors, pair[1]])
    return np.array(values), vectors


def _iterate(matrix: np.ndarray, found: np.ndarray, shift: float, tiny: float,
             random: np.random.Generator) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, at right angles to the vectors already found."""
    def unit(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - found @ (found.T @ v)
            v = v / np.linalg.norm(v)
        return v

    eye = np.eye(len(matrix))
    vector, value = unit(random.normal(size=len(matrix))), shift
    for step in range(30):
        try:
            new = unit(np.linalg.solve(matrix - value * eye, vector))
        except np.linalg.LinAlgError:   # the shift is an eigenvalue to the last digit
            new = unit(np.linalg.solve(matrix - (value + tiny / 8) * eye, vector))
        moved = min(np.abs(new - vector).max(), np.abs(new + vector).max())
        vector = new
        if step:        # the first steps keep the slice's middle, so that the nearest pair wins
            value = float(vector @ matrix @ vector)
        if step > 1 and moved < 1e-14 * len(matrix):
            break
    value = float(vector @ matrix @ vector)
    return value, vector * np.sign(vector[np.abs(vector).argmax()])


def grid_steps(vector: Column, steps: int = STEPS, offset: int = OFFSET) -> Column:
    """Each entry's number on the grid, as whole numbers."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long") + offset)


def usable(vector: Column) -> Column:
    """The vector has entries, all of them finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(
        F.abs(c.cast("double")) < LARGEST, F.lit(False))), F.lit(False))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _sums(rows: DataFrame, size: int, centre: np.ndarray, weights: np.ndarray | None = None,
          ) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the vectors less ``centre`` (times ``weights``) and of their products with each other."""
    width = size if weights is None else weights.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                y = _matrix(batch.column("x").slice(start, BATCH), size) - centre
                y = y if weights is None else y @ weights
                total[0] += y.sum(0)
                total[1:] += y.T @ y
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "sum": total.ravel()})

    # one row for each pair of dimensions, whatever the number of vectors
    table = rows.select("x").mapInArrow(add, "place long, sum double").groupBy("place") \
        .agg(F.sum("sum").alias("sum")).toArrow()
    total = np.zeros((width + 1, width))
    total.ravel()[table["place"].to_numpy()] = table["sum"].to_numpy()
    return total[0], total[1:]


def whiten(vectors: DataFrame, key: str = "vec_id", column: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """Every usable vector on the leading components of all distinct ones.

    One row per vector and component: ``key``, ``component`` (from 1), ``n``
    (distinct vectors), ``deviation`` (squared distance from their sum after
    multiplying by n, exact; null where it doesn't fit a long), ``whitened``,
    ``explained`` (share of the variance) and ``identity_error`` (how far the
    whitened vectors' covariance is from the identity at most).

    Vectors that are null, empty or hold null, non-finite or huge entries are
    left out. Repeated rows give rows each but count once in the fit, and so
    do vectors that are equal on the grid. If lengths differ, each length is a
    space of its own. There are fewer components where there is no more
    variance, and no rows if all vectors are equal.
    """
    rows = vectors.where(usable(F.col(column))).select(F.col(key).alias("key"), grid_steps(F.col(column)).alias("x"))
    distinct = materialize(rows.select("x").distinct(), "distinct-vectors")
    lengths = [r[0] for r in distinct.select(F.size("x")).distinct().collect()]
    spaces = [_whiten(rows.where(F.size("x") == size), distinct.where(F.size("x") == size), size, components)
              for size in sorted(lengths)]
    nothing = vectors.sparkSession.createDataFrame([], _schema(rows))
    return reduce(DataFrame.unionByName, spaces, nothing).withColumnRenamed("key", key)


FIELDS = {"component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double",
          "identity_error": "double"}


def _schema(rows: DataFrame) -> str:
    kind = rows.schema["key"].dataType.simpleString()
    return f"key {kind}, " + ", ".join(f"{name} {own}" for name, own in FIELDS.items())


def _whiten(rows: DataFrame, distinct: DataFrame, size: int, components: int) -> DataFrame:
    totals = distinct.select(F.posexplode("x").alias("at", "x")).groupBy("at") \
        .agg(F.sum("x").alias("sum"), F.count("*").alias("n")).orderBy("at").collect()     # one row per dimension
    n, sums = totals[0].n, np.array([r.sum for r in totals], np.int64)
    centre = (sums // n).astype(np.float64)     # a whole number near the mean keeps products exact
    rest = (sums - sums // n * n) / n
    _, products = _sums(distinct, size, centre)
    covariance = products / n - np.outer(rest, rest)
    values, axes = leading_pairs(covariance, components)
    weights = axes / np.sqrt(values)
    first, second = _sums(distinct, size, centre + rest, weights) if len(values) else (values, covariance[:0, :0])
    error = second / n - np.outer(first / n, first / n) - np.eye(len(values))
    explained, worst = values / covariance.trace(), float(np.abs(error).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            for start in range(0, batch.num_rows if k else 0, BATCH):
                part = batch.slice(start, BATCH)
                x = _matrix(part.column("x"), size)
                white = (x - centre - rest) @ weights
                far = x * n - sums
                fits = (far.astype(np.float64) ** 2).sum(1) < 2.0 ** 63 * (1 - 1e-9)
                deviation = np.where(fits, (far * far).sum(1), 0)
                m = part.num_rows
                yield pa.RecordBatch.from_arrays([
                    part.column("key").take(pa.array(np.repeat(np.arange(m), k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)), pa.array(np.full(m * k, n)),
                    pa.array(np.repeat(deviation, k), mask=np.repeat(~fits, k)), pa.array(white.ravel()),
                    pa.array(np.tile(explained, m)), pa.array(np.full(m * k, worst))], names=["key", *FIELDS])

    return rows.mapInArrow(project, _schema(rows))
