"""Whitens embeddings: their leading principal components, each scaled to variance 1.

The covariance V of all distinct vectors is never formed. A block of directions
is multiplied by it in a pass over the centred vectors, V Q = X'XQ / n. Between
two orthogonalisations several passes form a Chebyshev polynomial of V, which is
small on the part of the spectrum that isn't wanted and grows fast above it.
Rayleigh-Ritz then finds the best components inside the block, until what V
makes of each differs from a multiple of it by no more than rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchrank.llm.common import written

DEGREE = 6  # of the polynomial
ROUNDS = 12  # after which a block that isn't certified is widened
CERTIFIED = 1e-13  # largest residual, as a share of the first component's variance
NO_VARIANCE = 1e-11  # share of the first component's variance that can't be told from none


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, work: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of the matrices that `work` makes of all vectors, part by part.

    Each task adds up its own; Spark adds those row by row, so the driver
    receives one matrix only.
    """
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(work(_matrix(batch.column(0))) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total))], names=["row", "sums"])

    rows = vectors.select("x").mapInArrow(of_task, "row int, sums array<double>").groupBy("row").agg(
        F.array(*[F.sum(F.get("sums", F.lit(j))) for j in range(width)]).alias("sums")).collect()
    return np.array([r["sums"] for r in sorted(rows, key=lambda r: r["row"])])


def least_variance(times: Callable[[np.ndarray], np.ndarray], size: int, rng: np.random.Generator, steps: int = 8) -> float:
    """A bound below which hardly any direction's variance lies, from a few Lanczos steps."""
    basis = [rng.standard_normal(size)]
    basis[0] /= np.linalg.norm(basis[0])
    matrix = np.zeros((steps, steps))
    for i in range(steps):
        following = times(basis[i][:, None])[:, 0]
        for _ in range(2):
            for j, own in enumerate(basis):
                part = own @ following
                matrix[j, i] += part
                following = following - part * own
        rest = np.linalg.norm(following)
        if rest <= CERTIFIED * abs(matrix[0, 0]) * size or i == steps - 1:
            found = np.linalg.eigvalsh((matrix + matrix.T)[:i + 1, :i + 1] / 2)
            return max(0.0, float(found[0] - rest))
        basis.append(following / rest)
    return 0.0


def leading_components(times: Callable[[np.ndarray], np.ndarray], size: int, count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Variances, falling, and unit vectors (columns) of the `count` leading components.

    `times` multiplies a block of columns by the covariance, a `size` by `size` matrix.
    """
    rng = np.random.default_rng(seed)
    width, rounds, last = min(size, 2 * count), 0, np.inf
    block = np.linalg.qr(rng.standard_normal((size, width)))[0]
    low = least_variance(times, size, rng) if width < size else 0.0
    while True:
        product = times(block)
        variance, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        variance, turn = np.maximum(variance[::-1], 0), turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residual = np.linalg.norm(product - block * variance, axis=0)[:count].max()
        # rounding may keep the residual a little above the mark; then it stops falling
        if width == size or residual <= CERTIFIED * variance[0] or last / 2 < residual <= 100 * CERTIFIED * variance[0]:
            return variance[:count], block[:, :count]
        last, rounds = residual, rounds + 1
        if rounds % ROUNDS == 0:
            wider = min(size, 2 * width)
            block = np.linalg.qr(np.hstack((block, rng.standard_normal((size, wider - width)))))[0]
            width = wider
            continue
        # the unwanted part of the spectrum reaches up to the least variance in the block
        low = min(low, 0.9 * variance[-1])
        middle, half = (variance[-1] + low) / 2, (variance[-1] - low) / 2
        if half <= NO_VARIANCE * variance[0]:
            block = np.linalg.qr(product)[0]
            continue
        scale = first = half / (variance[0] - middle)
        before, block = block, (product - middle * block) * scale / half
        for _ in range(DEGREE - 1):
            following = 1 / (2 / first - scale)
            before, block = block, 2 * (times(block) - middle * block) * following / half - scale * following * before
            scale = following
        block = np.linalg.qr(block)[0]


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Each row's values on the leading components of all distinct vectors.

    `vectors` has vec_id and x, an array of whole numbers. Returns a row for each
    row of `vectors` and component: vec_id, component (from 1, by falling
    variance), n (distinct vectors), deviation (n squared times the squared distance from
    the mean, exact), whitened, explained (the component's share of the total
    variance) and identity_error (how far the covariance of whitened is from the
    identity, at most, over the distinct vectors).

    Repeated vectors count once for the components, and each of their rows is
    returned. Only vectors of the most frequent length take part, of the longer one
    if two are as frequent. Components without variance are left out, so equal
    vectors, or none, give no rows.
    """
    kept = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    spark = vectors.sparkSession
    lengths = vectors.where(F.size("x") > 0).groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return spark.createDataFrame([], kept)
    size = lengths["size"]
    sound = vectors.where(F.size("x") == size).select("vec_id", "x")
    distinct = written(sound.select("x").distinct(), "distinct-vectors")
    totals = distinct.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("sum"), F.count("*").alias("n")).collect()
    n, sums = totals[0]["n"], np.array([r["sum"] for r in sorted(totals, key=lambda r: r["at"])])

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n  # whole numbers up to the division, so nothing is lost to the mean

    def times(block: np.ndarray) -> np.ndarray:
        def work(x: np.ndarray) -> np.ndarray:
            own = centred(x)
            return own.T @ (own @ block)

        return _summed(distinct, work, block.shape[1]) / n

    total = float(_summed(distinct, lambda x: np.array([[(centred(x) ** 2).sum()]]), 1)[0, 0]) / n
    if not total:
        return spark.createDataFrame([], kept)
    variance, directions = leading_components(times, size, components)
    real = variance > NO_VARIANCE * variance[0]
    variance, directions = variance[real], directions[:, real]
    onto = directions / np.sqrt(variance)

    def squared(x: np.ndarray) -> np.ndarray:
        own = centred(x) @ onto
        return own.T @ own

    error = float(np.abs(_summed(distinct, squared, len(variance)) / n - np.eye(len(variance))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(variance)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            away = n * x - sums
            if float(np.abs(away).max()) ** 2 * size >= 2.0 ** 62:
                away = away.astype(object)  # Python's whole numbers have no limit
            deviation = pa.array((away * away).sum(1)).cast(pa.decimal128(38, 0)) if away.dtype != object else pa.array(
                [int(d) for d in (away * away).sum(1)], pa.decimal128(38, 0))
            row = pa.array(np.repeat(np.arange(len(x)), count))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))), pa.array(np.full(len(row), n)),
                 deviation.take(row), pa.array((centred(x) @ onto).ravel()), pa.array(np.tile(variance / total, len(x))),
                 pa.array(np.full(len(row), error))], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return sound.mapInArrow(project, kept)


def whitened_embeddings(embeddings: DataFrame, scale: int = 64, shift: int = 1_000_000, components: int = 16) -> DataFrame:
    """`whiten` over embeddings in whole steps of 1 / `scale`, moved up by `shift`.

    Vectors that are null or hold a null or a number that isn't finite take no
    part. Numbers may reach 10 ** 9 in size.
    """
    sound = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + F.lit(shift).cast("long"))
    return whiten(embeddings.where(F.coalesce(sound, F.lit(False))).select(F.col("vec_id").cast("long").alias("vec_id"), steps.alias("x")), components)
