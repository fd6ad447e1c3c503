"""Whitening of embeddings by shifted Cholesky QR.

Whitened vectors have uncorrelated components of variance one, the directions of
most variance first, so distances are not ruled by a few strong directions. The
directions are the right singular vectors of the centred rows. Forming their
covariance and splitting it would square the condition number; instead the rows
are orthogonalised: the Gram matrix of all rows, summed up in Spark, gives a
triangular factor, each task divides its rows by it, and the next pass does the
same with the result. The first factor is shifted, so that it exists for any
rows; three passes give orthogonal rows to double precision. The product of the
factors has the singular values of all rows and is as small as one vector is long.

Entries are taken as whole numbers, ``SCALE`` to one, so that sums over the table
are exact. No pass returns more than a square of the vector length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.documents import written

SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8
PASSES = 3
#: Rows worked on at once.
ROWS = 4096
#: Variance, as a share of the greatest, below which a direction counts as none.
NO_VARIANCE = 1e-12
_LARGEST = 2.0**62


@dataclass
class Rows:
    """What turns whole-number vectors into rows to be multiplied: their count
    and sums, the entries that are used, and the triangular factors so far."""

    n: int
    sums: np.ndarray
    used: np.ndarray
    factors: list[np.ndarray] = field(default_factory=list)

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x less the mean; only the division rounds."""
        return (self.n * x - self.sums) / self.n

    def orthogonal(self, centred: np.ndarray) -> np.ndarray:
        """The centred rows divided by each factor, one column after another."""
        rows = centred[:, self.used]
        for r in self.factors:
            solved = np.empty_like(rows)
            for j in range(len(r)):
                solved[:, j] = (rows[:, j] - solved[:, :j] @ r[:j, j]) / r[j, j]
            rows = solved
        return rows


@dataclass
class Whitening:
    """``directions`` has a column for each component, scaled to variance one;
    ``explained`` its share of all variance."""

    rows: Rows
    directions: np.ndarray
    explained: np.ndarray


def scaled_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and x, the whole-number vector, of every usable row: vectors that
    are null, empty or hold a null or non-finite entry are left out."""
    entry = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall("entries", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = embeddings.select("vec_id", entry.alias("entries")).where((F.size("entries") > 0) & finite)
    return usable.select("vec_id", F.transform("entries", lambda c: F.floor(c * SCALE) + OFFSET).alias("x"))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for whole in batches:
        for start in range(0, whole.num_rows, ROWS):
            batch = whole.slice(start, ROWS)
            yield batch, batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _summed(vectors: DataFrame, product, shape: tuple[int, int], kind: type) -> np.ndarray:
    """The sum over all rows of ``product(x)``, a matrix of ``shape``: summed up
    in each task, then by entry in Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, kind)
        for _, x in _matrices(batches):
            total += product(x)
        i, j = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(total[i, j])], ["i", "j", "v"])

    result = np.zeros(shape, kind)
    parts = vectors.select("x").mapInArrow(run, f"i int, j int, v {'bigint' if kind is np.int64 else 'double'}")
    found = parts.groupBy("i", "j").agg(F.sum("v").alias("v")).toArrow()
    result[found.column("i").to_numpy(), found.column("j").to_numpy()] = found.column("v").to_numpy()
    return result


def _independent(gram: np.ndarray) -> np.ndarray:
    """Entries that no others determine, by Cholesky steps on the greatest rest."""
    rest, chosen = gram.copy(), []
    least = NO_VARIANCE * max(gram.diagonal().max(), 1e-300)
    while len(chosen) < len(gram) and rest.diagonal().max() > least:
        j = int(rest.diagonal().argmax())
        chosen.append(j)
        rest -= np.outer(rest[:, j], rest[j]) / rest[j, j]
        rest[j], rest[:, j] = 0, 0
    return np.array(sorted(chosen), int)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening of the rows of ``scaled_vectors``; None if there are none.

    Rows without spread in ``components`` directions give fewer. Raises
    ValueError if vectors differ in length.
    """
    short, long, n = vectors.agg(F.min(F.size("x")), F.max(F.size("x")), F.count(F.lit(1))).first()
    if not n:
        return None
    if short != long:
        raise ValueError(f"vectors have between {short} and {long} entries")
    sums = _summed(vectors, lambda x: x.sum(axis=0, keepdims=True), (1, long), np.int64)[0]
    rows = Rows(n, sums, np.arange(long))

    def gram(x: np.ndarray) -> np.ndarray:
        q = rows.orthogonal(rows.centred(x))
        return q.T @ q

    first = _summed(vectors, gram, (long, long), np.float64)
    variance = first.trace()
    rows.used = used = _independent(first)
    d = len(used)
    if not d:
        return Whitening(rows, np.zeros((long, 0)), np.zeros(0))
    shift = 11 * (n * d + d * (d + 1)) * np.finfo(float).eps / 2 * np.linalg.norm(first, 2)
    rows.factors = [np.linalg.cholesky(first[np.ix_(used, used)] + shift * np.eye(d)).T]
    for _ in range(PASSES - 1):
        rows.factors.append(np.linalg.cholesky(_summed(vectors, gram, (d, d), np.float64)).T)
    r = np.zeros((d, long))
    r[:, used] = np.linalg.multi_dot(rows.factors[::-1])
    if d < long:  # the other entries as combinations of the orthogonal rows
        others = np.setdiff1d(np.arange(long), used)

        def combined(x: np.ndarray) -> np.ndarray:
            centred = rows.centred(x)
            return rows.orthogonal(centred).T @ centred[:, others]

        r[:, others] = _summed(vectors, combined, (d, len(others)), np.float64)
    _, singular, directions = np.linalg.svd(r, full_matrices=False)
    kept = min(components, int((singular**2 > NO_VARIANCE * singular[0] ** 2).sum()))
    return Whitening(rows, directions[:kept].T * (np.sqrt(n) / singular[:kept]), singular[:kept] ** 2 / variance)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """One row for each row of ``vectors`` and component: vec_id, component, n
    (fitted rows), deviation (sum of squares of n * x less the sums; null if it
    exceeds 64 bits), whitened and explained."""
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, k = shared.value.rows, len(shared.value.explained)
        for batch, x in _matrices(batches):
            centred = rows.centred(x)
            fits = (centred**2).sum(axis=1) * float(rows.n) ** 2 < _LARGEST
            deviation = pa.array(((rows.n * x - rows.sums) ** 2).sum(axis=1), mask=~fits)
            each = np.repeat(np.arange(len(x)), k)
            columns = [
                batch.column("vec_id").take(pa.array(each)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), rows.n)),
                deviation.take(pa.array(each)),
                pa.array((centred @ shared.value.directions).ravel()),
                pa.array(np.tile(shared.value.explained, len(x))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"vec_id {id_type}, component int, n bigint, deviation bigint, whitened double, explained double")


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Greatest entry, in size, of the whitened rows' covariance less the identity."""
    k = len(model.explained)

    def products(x: np.ndarray) -> np.ndarray:
        white = np.column_stack((np.ones(len(x)), model.rows.centred(x) @ model.directions))
        return white.T @ white

    moments = _summed(vectors, products, (k + 1, k + 1), np.float64) / model.rows.n
    return float(np.abs(moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) - np.eye(k)).max(initial=0.0))


def whitened_rows(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every usable row of ``embeddings`` (vec_id,
    embedding), fitted on all of them, with the whitening's ``identity_error``.

    Repeated rows count and are returned as often as they occur, rows without an
    id too. A table without usable rows gives no rows, as does one in which all
    vectors are equal.
    """
    vectors = written(scaled_vectors(embeddings), "vectors")
    model = fit_whitening(vectors, components)
    if model is None:
        model = Whitening(Rows(1, np.zeros(1, np.int64), np.zeros(1, int)), np.zeros((1, 0)), np.zeros(0))
    return whiten(vectors, model).withColumn("identity_error", F.lit(identity_error(vectors, model)))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of the ``embeddings`` table."""
    return whitened_rows(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
