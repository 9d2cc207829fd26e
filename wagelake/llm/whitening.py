"""Whitening of vectors: uncorrelated components of unit variance, fitted on exact sums.

The covariance of two dimensions follows from variances alone (polarisation):
cov(a, b) = (var(a + b) - var(a) - var(b)) / 2.  So one kind of aggregate is
enough: squared centred values, of every dimension and of the sum of every
pair of dimensions.

Vectors are first rounded down to whole steps of 1/64.  All sums are then
whole numbers: they are exact, and the same in whatever order tasks end.
Values are centred on the whole number nearest to the mean before they are
squared; the rest of the mean, less than one step, is taken off exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelake.session import checkpoint_dir

STEPS = 64  # steps in a unit
TASK_VECTORS = 16_384  # a task sums at least so many vectors where there are more, so partial sums are few beside them
LARGEST = 2.0 ** 40  # entries from here on count as infinite
FLAT = 1e-12  # share of the total variance below which a component is rounding noise


@dataclass(frozen=True)
class Whitening:
    """A fitted transform.  Lists are by component, by falling variance."""

    n: int  # different vectors it was fitted on
    total: np.ndarray  # their sum for each dimension, in steps
    components: np.ndarray  # dimensions x components, of unit length
    variance: np.ndarray
    explained: np.ndarray  # share of the total variance
    identity_error: float  # largest difference between the covariance of the fitted vectors, whitened, and the identity


def in_steps(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """id and x, the vector in whole steps; vectors that are null, empty or hold null or non-finite entries are left out."""

    def finite(c: Column) -> Column:
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST)

    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    return rows.where((F.size("v") > 0) & F.forall("v", finite)).select("id", F.transform("v", lambda c: F.floor(c * STEPS)).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _whole(values: np.ndarray, largest: int) -> np.ndarray:
    """The values in 64 bits if results up to `largest` fit, else as integers of any size."""
    return values if largest < 2 ** 62 else values.astype(object)


def _exact_sums(rows: DataFrame, terms: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """The sum over all rows of x of what terms() gives for each batch of them; nothing else reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            if batch.num_rows:
                new = terms(_matrix(batch.column(0))).astype(object)
                sums = new if sums is None else sums + new
        if sums is not None:
            amounts = pa.array([Decimal(int(v)) for v in sums], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums), dtype=np.int32)), amounts], ["place", "amount"])

    sums = rows.select("x").mapInArrow(run, "place int, amount decimal(38,0)").groupBy("place").agg(F.sum("amount").alias("amount"))
    return [int(r["amount"]) for r in sums.orderBy("place").collect()]


def _squares(centre: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Squared centred values, summed: first every dimension, then every sum of two dimensions."""

    def terms(x: np.ndarray) -> np.ndarray:
        d = x - centre
        d = _whole(d, 4 * len(d) * int(np.abs(d).max()) ** 2)
        pairs = [((d[:, i + 1:] + d[:, i: i + 1]) ** 2).sum(axis=0) for i in range(d.shape[1] - 1)]
        return np.concatenate([(d ** 2).sum(axis=0), *pairs])

    return terms


def covariance(squares: list[int], rest: list[int], n: int) -> np.ndarray:
    """The covariance matrix from sums of squares about a centre, and the sums left over about it, of n rows."""
    size = len(rest)
    out = np.empty((size, size))
    var = [n * q - r * r for q, r in zip(squares, rest)]  # times n squared, exact
    place = size
    for i in range(size):
        out[i, i] = Fraction(var[i], n * n)
        for j in range(i + 1, size):
            both = n * squares[place] - (rest[i] + rest[j]) ** 2
            out[i, j] = out[j, i] = Fraction(both - var[i] - var[j], 2 * n * n)
            place += 1
    return out


def _from_mean(x: np.ndarray, total: np.ndarray, n: int) -> np.ndarray:
    """n times the distance from the mean, exact."""
    centre = total // n
    d = x - centre.astype(np.int64)
    return _whole(d, n * (int(np.abs(d).max()) + 1)) * n - (total - centre * n).astype(np.int64)


def fit(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", n_components: int = 16) -> Whitening | None:
    """Fit on each different vector once; None if no usable vector is there.

    Where lengths differ, vectors of the most frequent length count (of equally
    frequent ones, the longest).  Components without variance are left out.
    """
    checkpoint_dir(vectors.sparkSession)
    distinct = in_steps(vectors, id_col, vector_col).select("x").distinct().checkpoint()
    lengths = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return None
    size, n = lengths
    fitted = distinct.where(F.size("x") == size).coalesce(-(-n // TASK_VECTORS))
    total = np.array(_exact_sums(fitted, lambda x: _whole(x, len(x) * int(np.abs(x).max())).sum(axis=0)), object)
    centre = (2 * total + n) // (2 * n)
    matrix = covariance(_exact_sums(fitted, _squares(centre.astype(np.int64))), list(total - n * centre), n)
    variance, components = np.linalg.eigh(matrix)
    order = [i for i in np.argsort(-variance, kind="stable") if variance[i] > FLAT * np.trace(matrix)][:n_components]
    model = Whitening(n, total, components[:, order], variance[order], variance[order] / np.trace(matrix), 0.0)
    return Whitening(**{**model.__dict__, "identity_error": _identity_error(fitted, model)})


def _project(x: np.ndarray, model: Whitening) -> tuple[np.ndarray, np.ndarray]:
    far = _from_mean(x, model.total, model.n)
    return far, (far / model.n).astype(float) @ model.components / np.sqrt(model.variance)


def _identity_error(fitted: DataFrame, model: Whitening) -> float:
    """Measured: whitened values of all fitted vectors, multiplied pair by pair and averaged."""
    k = len(model.variance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            if batch.num_rows:
                white = _project(_matrix(batch.column(0)), model)[1]
                total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k * k, dtype=np.int32)), pa.array(total.ravel())], ["place", "amount"])

    sums = fitted.mapInArrow(run, "place int, amount double").groupBy("place").agg(F.sum("amount").alias("amount")).orderBy("place").collect()
    found = np.array([r["amount"] for r in sums]).reshape(k, k) / model.n
    return float(np.abs(found - np.eye(k)).max(initial=0.0))


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """id, deviation and whitened (a value for each component) of every usable vector of the fitted length.

    deviation is the squared distance from the mean, times the square of the
    number of fitted vectors, in steps: a whole number, null beyond 38 digits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            far, white = _project(_matrix(batch.column(1)), model)
            squares = _whole(far, far.shape[1] * int(np.abs(far).max()) ** 2) ** 2
            deviation = [Decimal(int(v)) if v < 10 ** 38 else None for v in squares.sum(axis=1)]
            cuts = pa.array(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(deviation, pa.decimal128(38, 0)),
                                              pa.ListArray.from_arrays(cuts, pa.array(white.ravel()))], ["id", "deviation", "whitened"])

    rows = in_steps(vectors, id_col, vector_col).where(F.size("x") == len(model.total))
    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, deviation decimal(38,0), whitened array<double>")
