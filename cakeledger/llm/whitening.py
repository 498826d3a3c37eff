"""Whitening of embedding vectors by a shifted Cholesky QR factorisation.

The centred vectors of the table are the rows of a tall matrix that never leaves its
partitions. A pass sums its Gram matrix, whose Cholesky factor R turns the rows, by a
triangular solve, into nearly orthogonal ones. The first factor is shifted to stay positive;
further passes repair what the shift and rounding left. The product of all factors has the
matrix's singular values, so its SVD gives the principal components to double precision,
without squaring the condition number as an eigenvalue solver of the covariance would.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cakeledger.llm.storage import stored, with_id

#: Orthogonalising passes: one shifted, two that repair.
PASSES = 3


@dataclass
class Whitening:
    """Components as columns, with the standard deviation of the fitted vectors along each.

    ``n`` vectors with sums ``sums`` were fitted; ``explained`` is each component's share of
    their variance. ``identity_error`` tells how far the whitened vectors' covariance is from
    the identity.
    """

    n: int
    sums: list[int]
    components: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    deviations: np.ndarray = field(default_factory=lambda: np.zeros(0))
    explained: np.ndarray = field(default_factory=lambda: np.zeros(0))
    identity_error: float = 0.0


def whole_steps(vector: Column, steps: int) -> Column:
    """Every entry in whole steps of ``1 / steps``, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long"))


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its entries are numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) != float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """The vectors of a column as rows."""
    return column.flatten().to_numpy().reshape(-1, size)


def _scaled_offsets(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n * x - sums``, exactly: as 64-bit numbers where they are large enough, else as Python's."""
    bound = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums), default=0)
    if bound < 1 << 62:
        return n * x - np.array(sums, np.int64)
    return n * x.astype(object) - np.array(sums, object)


def _squared_length(offsets: np.ndarray) -> list[int | None]:
    """Exact sums of squares; None where one is too large for a 64-bit number."""
    if offsets.dtype != object and float(np.abs(offsets).max(initial=0)) ** 2 * offsets.shape[1] < 1 << 62:
        return (offsets ** 2).sum(axis=1).tolist()
    totals = (offsets.astype(object) ** 2).sum(axis=1).tolist()
    return [t if t < 1 << 63 else None for t in totals]


def _gram(vectors: DataFrame, size: int, rows_of: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Gram matrix of ``rows_of(x)`` over all of ``vectors(x)``; a partition sends its sum only."""
    def summed(batches):
        total = np.zeros((width, width))
        for batch in batches:
            rows = rows_of(_matrix(batch.column(0), size))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["at", "value"])

    found = vectors.select("x").mapInArrow(summed, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(width * width)
    out[found.column("at").to_numpy()] = found.column("value").to_numpy()
    return out.reshape(width, width)


def _factor(gram: np.ndarray, n: int, shifted: bool) -> np.ndarray:
    """Upper triangular R with R'R = ``gram``, shifted on request or where it isn't positive."""
    size = len(gram)
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    shift = 11 * size * (n + size + 1) * 2.0 ** -53 * np.linalg.norm(gram, 2)
    return np.linalg.cholesky(gram + shift * np.eye(size)).T


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit on the distinct vectors of ``vectors(x)``, all of one length; None if there are none.

    Directions in which the vectors don't differ have no component.
    """
    distinct = stored(vectors.select("x").distinct(), "whitening")
    n, size = distinct.agg(F.count("*"), F.max(F.size("x"))).first()
    if not n or not size:
        return None
    sums = [0] * size
    for row in (distinct.select(F.posexplode("x").alias("at", "value")).groupBy("at")
                .agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("total")).collect()):
        sums[row["at"]] = int(row["total"])

    def centred(x: np.ndarray) -> np.ndarray:
        return _scaled_offsets(x, n, sums).astype(float) / n

    factors: list[np.ndarray] = []

    def orthogonal(x: np.ndarray) -> np.ndarray:
        rows = centred(x).T
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows)
        return rows.T

    for turn in range(PASSES):
        gram = _gram(distinct, size, orthogonal, size)
        if not gram.any():
            return Whitening(n, sums)
        factors.append(_factor(gram, n, shifted=turn == 0))
    # What the last pass left, as a root of its Gram matrix; the identity but for rounding.
    values, directions = np.linalg.eigh(_gram(distinct, size, orthogonal, size))
    product = np.sqrt(np.maximum(values, 0))[:, None] * directions.T
    for factor in reversed(factors):
        product = product @ factor
    _, singular, rows = np.linalg.svd(product)
    found = min(components, int((singular > singular[0] * size * 2.0 ** -52).sum()))
    fitted = Whitening(n, sums, rows[:found].T, singular[:found] / np.sqrt(n), singular[:found] ** 2 / (singular ** 2).sum())

    def whitened(x: np.ndarray) -> np.ndarray:
        return np.column_stack([centred(x) @ fitted.components / fitted.deviations, np.ones(len(x))])

    check = _gram(distinct, size, whitened, found + 1) / n
    covariance = check[:found, :found] - np.outer(check[found, :found], check[found, :found])
    fitted.identity_error = float(np.abs(covariance - np.eye(found)).max())
    return fitted


def whiten_embeddings(vectors: DataFrame, components: int = 4, steps: int = 256, id_col: str = "vec_id",
                      vector_col: str = "embedding") -> DataFrame:
    """Every usable vector's place along the first principal components, with unit variance.

    Entries are rounded down to whole steps of ``1 / steps``; each distinct vector is fitted
    once, however many rows repeat it. Returns one row per row of ``vectors`` and component:
    ``id_col``, ``component`` (from 1, by falling variance), ``n`` (vectors fitted),
    ``deviation`` (exact squared distance from the mean, times ``n`` squared, in steps; NULL if
    it exceeds 64 bits), ``whitened``, ``explained`` and ``identity_error``.

    Rows whose vector is null or holds null or infinite entries, or NaN, are left out. Shorter
    vectors than the longest end in zeros. Repeated rows are repeated in the result, null ids
    are kept, other columns are not read. There are fewer components where the vectors differ
    in fewer directions, and none, so no rows, in an empty table or one of equal vectors.
    """
    usable = stored(vectors.filter(is_finite(F.col(vector_col)))
                    .select(F.col(id_col).alias("id"), whole_steps(F.col(vector_col), steps).alias("x")), "whitening")
    longest = usable.agg(F.max(F.size("x"))).first()[0] or 0
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("x"))
    usable = usable.withColumn("x", F.when(F.size("x") < longest, F.concat("x", missing)).otherwise(F.col("x")))
    fitted = fit_whitening(usable, components)
    schema = with_id(usable.schema["id"], "component int, n long, deviation long, whitened double, explained double, "
                     "identity_error double")
    if fitted is None or not len(fitted.deviations):
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    shared = vectors.sparkSession.sparkContext.broadcast(fitted)

    def placed(batches):
        model = shared.value
        count = len(model.deviations)
        for batch in batches:
            offsets = _scaled_offsets(_matrix(batch.column(1), len(model.sums)), model.n, model.sums)
            places = offsets.astype(float) / model.n @ model.components / model.deviations
            rows = np.repeat(np.arange(batch.num_rows), count)
            size = len(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                 pa.array(np.full(size, model.n)), pa.array(_squared_length(offsets), pa.int64()).take(pa.array(rows)),
                 pa.array(places.ravel()), pa.array(np.tile(model.explained, batch.num_rows)),
                 pa.array(np.full(size, model.identity_error))], schema.names)

    return usable.mapInArrow(placed, schema).withColumnRenamed("id", id_col)
