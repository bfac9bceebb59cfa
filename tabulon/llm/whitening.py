"""Whitening of embeddings: projection on the leading components, each scaled to variance one.

Components come from Chebyshev-filtered subspace iteration. The covariance matrix is never built. A
pass over the centred vectors multiplies it by a thin matrix, and a polynomial of such passes damps
the unwanted part of the spectrum. Orthogonalising the result and solving the small problem inside
its span (Rayleigh-Ritz) gives better components, until their residuals certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.session import fresh_dir

#: Bytes of one stored block of vectors.
BLOCK_BYTES = 4_000_000
#: Passes per filter, and passes that bound the spectrum from below.
DEGREE, FLOOR_STEPS = 10, 10
#: Residuals relative to the largest eigenvalue: met in any case, and aimed at.
CERTIFIED, EXACT = 1e-10, 1e-13

Product = Callable[[np.ndarray], np.ndarray]


def spectrum_floor(multiply: Product, dims: int) -> float:
    """A lower bound of the eigenvalues, by some steps of the Lanczos method."""
    vector = np.random.default_rng(1).standard_normal(dims)
    basis = np.empty((dims, 0))
    diagonal, beside = [], []
    for _ in range(min(FLOOR_STEPS, dims)):
        basis = np.column_stack([basis, vector / np.linalg.norm(vector)])
        vector = multiply(basis[:, -1:])[:, 0]
        diagonal.append(basis[:, -1] @ vector)
        for _ in range(2):
            vector = vector - basis @ (basis.T @ vector)
        beside.append(np.linalg.norm(vector))
        if beside[-1] <= 1e-9 * max(diagonal):
            break
    small = np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1)
    return max(0.0, np.linalg.eigvalsh(small)[0] - beside[-1])


def damp(multiply: Product, basis: np.ndarray, image: np.ndarray, low: float, high: float,
         top: float) -> np.ndarray:
    """A Chebyshev polynomial of the matrix times ``basis``, small between ``low`` and ``high``.

    ``image`` is the matrix times ``basis``. The recurrence is scaled to stay near 1 at ``top``.
    """
    centre, half = (high + low) / 2, max((high - low) / 2, 1e-6 * top)
    first = scale = half / (top - centre)
    before, now = basis, (image - centre * basis) * (scale / half)
    for _ in range(DEGREE - 1):
        scale_next = 1 / (2 / first - scale)
        before, now = now, ((multiply(now) - centre * now) * (2 * scale_next / half)
                            - scale * scale_next * before)
        scale = scale_next
    return now


def leading_components(multiply: Product, dims: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns."""
    width = min(dims, 2 * wanted + 16)
    basis = np.linalg.qr(np.random.default_rng(2).standard_normal((dims, width)))[0]
    low = spectrum_floor(multiply, dims) if width < dims else 0.0
    last = np.inf
    while True:
        image = multiply(basis)
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        off = np.linalg.norm(image - basis * values, axis=0)[:wanted].max()
        if off <= EXACT * values[0] or last / 2 < off <= CERTIFIED * values[0]:
            return values[:wanted], basis[:, :wanted]
        last = off
        basis = np.linalg.qr(damp(multiply, basis, image, low, max(values[-1], low), values[0]))[0]


def offsets(data: pa.Scalar, n: int, sums: np.ndarray) -> np.ndarray:
    """n times the distance of every vector of a block from the mean, exactly."""
    return np.frombuffer(data.as_buffer(), np.int64).reshape(-1, len(sums)) * n - sums


@dataclass(frozen=True)
class Centred:
    """Blocks (ids, data) of integer vectors, stored so that passes read whole matrices."""

    blocks: DataFrame
    n: int
    sums: np.ndarray

    def total(self, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Mean of ``part``, a matrix of fixed shape that adds up over the centred vectors.

        Every task adds up its own blocks; their rows are added by key, so the driver receives the
        one resulting matrix.
        """
        n, sums = self.n, self.sums

        def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = None
            for batch in batches:
                for data in batch.column("data"):
                    found = part(offsets(data, n, sums) / n)
                    held = found if held is None else held + found
            if held is not None:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(held)), pa.int32()), pa.array(list(held))],
                    names=["row", "sums"])

        width = part(np.zeros((1, len(sums)))).shape[1]
        rows = self.blocks.select("data").mapInArrow(added, "row int, sums array<double>").groupBy(
            "row").agg(*[F.sum(F.col("sums")[i]) for i in range(width)]).collect()
        return np.array([r[1:] for r in sorted(rows)]) / n


def centre(vectors: DataFrame) -> Centred | None:
    """Store (vec_id, vector array<bigint>) as blocks and sum it up; None if there are no vectors.

    Vectors of the commonest length count, ties to the longer one; others take no part.
    """
    vectors = vectors.select("vec_id", "vector").filter(F.size("vector") > 0)
    length = vectors.groupBy(F.size("vector").alias("dims")).count().orderBy(
        F.desc("count"), F.desc("dims")).first()
    if length is None:
        return None
    dims = length["dims"]
    most = max(1, BLOCK_BYTES // (8 * dims))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, most):
                batch = whole.slice(at, most)
                data = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
                sums = data.reshape(-1, dims).sum(axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                     pa.array([data.tobytes()], pa.binary()), pa.array([sums.tolist()])],
                    names=["ids", "data", "sums"])

    spark = vectors.sparkSession
    folder = fresh_dir(spark, "whitening")
    vectors.filter(F.size("vector") == dims).mapInArrow(
        pack, "ids array<bigint>, data binary, sums array<bigint>").write.parquet(folder)
    blocks = spark.read.parquet(folder)
    sums = blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect()
    return Centred(blocks, length["count"], np.array([r[1] for r in sorted(sums)], np.int64))


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Whitened coordinates of (vec_id, vector array<bigint>), one row per vector and component.

    Returns (vec_id, component, n, deviation, whitened, explained, identity_error): the component's
    number from 1 by falling variance, the number of vectors, n squared times the squared distance
    from the mean (an exact integer), the coordinate, the component's share of the total variance,
    and the largest entry of the whitened covariance minus the identity, measured in a pass of its
    own. Components without variance are left out, so equal vectors give no rows. Repeated rows all
    count. Raises OverflowError if a deviation needs more than 63 bits.
    """
    centred = centre(vectors)
    found = 0
    if centred is not None:
        variance = float(centred.total(lambda c: np.array([[np.square(c).sum()]]))[0, 0])
        values, basis = leading_components(lambda q: centred.total(lambda c: c.T @ (c @ q)),
                                           len(centred.sums), min(components, len(centred.sums)))
        found = int((values > 1e-12 * variance).sum())
    if not found:
        return vectors.sparkSession.createDataFrame([], "vec_id bigint, component int, n bigint, "
                                                    "deviation bigint, whitened double, "
                                                    "explained double, identity_error double")
    scaled = basis[:, :found] / np.sqrt(values[:found])

    def moments(c: np.ndarray) -> np.ndarray:
        z = np.column_stack([c @ scaled, np.ones(len(c))])
        return z.T @ z

    moment = centred.total(moments)
    error = np.abs(moment[:-1, :-1] - np.outer(moment[-1, :-1], moment[-1, :-1]) - np.eye(found)).max()

    n, sums = centred.n, centred.sums

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data in zip(batch.column("ids"), batch.column("data"), strict=True):
                apart = offsets(data, n, sums)
                if np.square(apart.astype(np.float64)).sum(axis=1).max() >= 2.0 ** 63:
                    raise OverflowError("a deviation needs more than 63 bits")
                white = (apart / n) @ scaled
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(np.full(len(white), n)),
                     pa.array(np.square(apart).sum(axis=1)), pa.array(list(white))],
                    names=["vec_id", "n", "deviation", "whitened"])

    share = F.array(*[F.lit(float(v / variance)) for v in values[:found]])
    return centred.blocks.select("ids", "data").mapInArrow(
        project, "vec_id bigint, n bigint, deviation bigint, whitened array<double>").select(
        "vec_id", "n", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
        share[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error"))
