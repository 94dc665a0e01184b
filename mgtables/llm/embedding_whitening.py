"""Whitens embeddings: projects them on the leading principal components and scales each to variance one.

The covariance is summed within tasks and is small (dimensions squared). Its leading eigenvalues are found by slicing the
spectrum: the signs of D in an LDL' factorisation of the covariance minus a shift tell how many eigenvalues lie above the
shift, so halving intervals isolates the k-th largest. Rayleigh quotient iteration then converges on it, and counts right
below and above the result certify that it is number k.

Entries are read as fixed-point numbers, ``floor(scale * entry) + offset``. Sums of these are whole numbers, so neither the
order of rows nor a repeated task changes a digit.

Defined results: vectors that are null, empty, or hold null or non-finite entries are left out, as are vectors of another
length than the most common one (the longest of equally common ones). Repeated rows count as often as they occur.
Components without variance are left out, so fewer than asked for may remain; equal rows only give none. Other columns
stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from mgtables.llm.columns import packed
from mgtables.session import materialise


@dataclass(frozen=True)
class WhiteningSettings:
    components: int = 32
    scale: int = 64
    offset: int = 1_000_000


@dataclass(frozen=True)
class Whitening:
    """What a set of vectors was fitted to. ``centre`` is the rounded mean, ``rest`` the sum of what it leaves over."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are larger than ``shift``.

    The matrix minus the shift is factorised into LDL' with pivots of one or two rows, chosen so that entries don't grow;
    D has as many positive eigenvalues as the shifted matrix.
    """
    a = matrix - shift * np.eye(len(matrix))
    growth, above = (1 + 17**0.5) / 8, 0
    while len(a):
        size, other = 1, 0
        if len(a) > 1:
            r = 1 + int(np.abs(a[1:, 0]).argmax())
            beside = abs(a[r, 0])
            if abs(a[0, 0]) < growth * beside:
                far = np.abs(np.delete(a[r], r)).max()
                if abs(a[0, 0]) * far < growth * beside**2:
                    size, other = (1, r) if abs(a[r, r]) >= growth * far else (2, r)
        if other != size - 1:
            order = np.arange(len(a))
            order[[size - 1, other]] = other, size - 1
            a = a[np.ix_(order, order)]
        pivot, side = a[:size, :size], a[size:, :size]
        above += 1 if size == 2 else int(pivot[0, 0] > 0)  # a pivot of two rows has one eigenvalue of each sign
        a = a[size:, size:] if size == 1 and pivot[0, 0] == 0 else a[size:, size:] - side @ np.linalg.solve(pivot, side.T)
    return above


def _refine(matrix: np.ndarray, shift: float, found: np.ndarray, start: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenpair near ``shift``, at right angles to those found: two steps of inverse iteration, then Rayleigh quotients."""
    norm, eye = np.abs(matrix).sum(1).max(), np.eye(len(matrix))
    v, value, error = start, shift, np.inf
    for step in range(30):
        v = v - found @ (found.T @ v)
        v /= np.linalg.norm(v)
        if step > 2:
            value = float(v @ matrix @ v)
            last, error = error, float(np.linalg.norm(matrix @ v - value * v))
            if error <= 1e-15 * norm or (error >= last and error <= 1e-12 * norm):
                break
        try:
            v = np.linalg.solve(matrix - value * eye, v)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            v = np.linalg.solve(matrix - (value + 1e-15 * norm) * eye, v)
    return value, v


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues above zero of a covariance, in falling order, and their unit vectors as columns."""
    norm = float(np.abs(matrix).sum(1).max()) if len(matrix) else 0.0
    least = 1e-13 * norm * len(matrix)  # below this, rounding decides
    counts = {least: count_above(matrix, least), 2 * norm: 0} if norm else {least: 0}
    rng = np.random.default_rng(1)
    values, vectors = [], np.zeros((len(matrix), 0))
    for number in range(1, min(k, counts[least]) + 1):
        while True:
            low = max(s for s, c in counts.items() if c >= number)
            high = min(s for s, c in counts.items() if c < number)
            narrow = high - low <= 1e-13 * norm
            if narrow or counts[low] - counts[high] == 1:
                value, v = _refine(matrix, (low + high) / 2, vectors, rng.standard_normal(len(matrix)))
                if narrow or low <= value <= high:
                    break
            counts[(low + high) / 2] = count_above(matrix, (low + high) / 2)
        edge = 1e-12 * norm
        if not count_above(matrix, value + edge) < number <= count_above(matrix, value - edge):
            raise ArithmeticError(f"eigenvalue {number} could not be certified")
        v = v if v[np.abs(v).argmax()] > 0 else -v
        values.append(value)
        vectors = np.column_stack([vectors, v])
    return np.array(values), vectors


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _fixed(column: pa.ListArray, settings: WhiteningSettings) -> np.ndarray:
    """The vectors of a batch, all of one length, as rows of whole numbers."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype("float64")
    whole = np.clip(np.floor(settings.scale * entries), -(2.0**62), 2.0**62).astype("int64") + settings.offset
    return whole.reshape(len(column), -1)


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype="int32") * rows.shape[1]), pa.array(rows.reshape(-1)))


def _summed_products(rows: DataFrame, to_matrix, size: int) -> np.ndarray:
    """Sum of M'M over all batches' matrices M (``size`` columns), added up in tasks, one row of the result each."""

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            m = to_matrix(batch.column(0))
            total += m.T @ m
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype="int32")), _lists(total)], ["i", "products"])

    def add(table: pa.Table) -> pa.Table:
        parts = table.column("products").combine_chunks().flatten().to_numpy().reshape(table.num_rows, size)
        return pa.table({"i": table.column("i")[:1], "products": _lists(parts.sum(0, keepdims=True))})

    out = "i int, products array<double>"
    summed = rows.mapInArrow(partial, out).groupBy("i").applyInArrow(add, out)
    products = np.zeros((size, size))
    for row in summed.collect():  # one row for each dimension
        products[row.i] = row.products
    return products


def fit(vectors: DataFrame, column: str, settings: WhiteningSettings = WhiteningSettings()) -> Whitening | None:
    """Mean and leading components of all usable vectors; None if there are none."""
    good = vectors.select(F.col(f"`{column}`").cast("array<double>").alias("v")).where(usable(F.col("v")))
    common = good.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    size, n = common["size"], common["count"]
    good = good.where(F.size("v") == size)

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, "int64")
        for batch in batches:
            total += _fixed(batch.column(0), settings).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype="int32")), pa.array(total)], ["i", "total"])

    total = np.zeros(size, object)
    for row in good.mapInArrow(sums, "i int, total long").groupBy("i").agg(F.sum("total").alias("total")).collect():
        total[row.i] = row.total
    centre = np.array([(2 * s + n) // (2 * n) for s in total], "int64")
    rest = total - n * centre.astype(object)
    products = _summed_products(good, lambda v: (_fixed(v, settings) - centre).astype("float64"), size)
    # Whole numbers up to here: the centre's rounding is taken out before anything is divided.
    whole = np.array([[int(x) for x in row] for row in products], object)
    covariance = ((n * whole - np.outer(rest, rest)) / (n * n)).astype("float64")
    values, components = leading_eigenpairs(covariance, settings.components)
    return Whitening(n, centre, rest.astype("int64"), values, components, float(np.trace(covariance)))


def whiten(vectors: DataFrame, column: str, fitted: Whitening, settings: WhiteningSettings = WhiteningSettings()) -> DataFrame:
    """Usable rows as struct ``row``, with ``whitened`` (one number for each component) and ``deviation``.

    ``deviation`` is the squared distance from the mean times the squared number of fitted rows, a whole number; null where
    it exceeds the range of a long.
    """
    size = len(fitted.centre)
    scaled = fitted.vectors / np.sqrt(fitted.values)
    rows = packed(vectors, v=vectors[f"`{column}`"].cast("array<double>"))
    rows = rows.where(usable(F.col("v")) & (F.size("v") == size))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _fixed(batch.column(1), settings) - fitted.centre
            whitened = (apart - fitted.rest / fitted.n) @ scaled
            exact = fitted.n * apart - fitted.rest
            too_large = (fitted.n * apart.astype("float64") - fitted.rest) ** 2
            deviation = pa.array((exact * exact).sum(1), mask=too_large.sum(1) >= 9.2e18)
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(whitened), deviation], ["row", "whitened", "deviation"])

    out = StructType([rows.schema["row"]]).add("whitened", ArrayType(DoubleType())).add("deviation", LongType())
    return rows.mapInArrow(run, out)


def identity_error(whitened: DataFrame, fitted: Whitening) -> float:
    """Largest difference between the covariance of the whitened rows and the identity."""
    k = len(fitted.values)
    if not k:
        return 0.0
    # A first column of ones gives the means.
    with_one = lambda v: np.column_stack([np.ones(len(v)), v.flatten().to_numpy().reshape(len(v), k)])
    products = _summed_products(whitened.select("whitened"), with_one, k + 1) / fitted.n
    return float(np.abs(products[1:, 1:] - np.outer(products[0, 1:], products[0, 1:]) - np.eye(k)).max())


def whitened_components(vectors: DataFrame, column: str, settings: WhiteningSettings = WhiteningSettings()) -> DataFrame:
    """One line for each usable row and component.

    Columns: the struct ``row``, component (from 1), n (fitted rows), deviation, whitened, explained (the component's part
    of all variance) and identity_error (of the whole result).
    """
    fitted = fit(vectors, column, settings)
    if fitted is None:
        fitted = Whitening(0, np.zeros(0, "int64"), np.zeros(0, "int64"), np.zeros(0), np.zeros((0, 0)), 0.0)
        rows = packed(vectors, whitened=F.array().cast("array<double>"), deviation=F.lit(None).cast("long")).where("false")
    else:
        rows = materialise(vectors.sparkSession, whiten(vectors, column, fitted, settings), "whitened")
    explained = F.array(*[F.lit(float(v / fitted.trace)) for v in fitted.values]).cast("array<double>")
    return rows.select("row", "deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        "row", (F.col("i") + 1).cast("int").alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("i")).alias("explained"), F.lit(identity_error(rows, fitted)).alias("identity_error"),
    )
