"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The strongest components of the vectors' covariance ``V`` are found without
forming ``V``. Each pass over the vectors computes ``V Q`` for a narrow block
``Q`` as ``Xᵀ(X Q) / n``, with centred vectors ``X``; a polynomial of ``V``
that is small on the unwanted part of the spectrum and grows fast above it
takes one pass for each degree. The filtered block is made orthonormal (QR),
the small problem ``Qᵀ V Q`` is solved (Rayleigh-Ritz), and this goes on until
the residuals certify every wanted component.

Entries are rounded down to steps of a 64th and shifted, so that they are
whole numbers. Their sums, and with them the means, are exact whatever the
order in which Spark adds them up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from leaselake.llm.texts import map_arrow

#: An entry ``c`` is read as ``floor(STEPS * c) + SHIFT``.
STEPS, SHIFT = 64, 1_000_000
#: Columns of the block beyond the wanted components, as a share of them.
GUARD = 0.5
#: Largest degree of the filter, which is the number of passes before each
#: solution, and how much more it may strengthen one wanted component than another.
DEGREE, DROWNED = 12, 1e8
#: Residuals of certified components, relative to the largest eigenvalue, and
#: the rounds after which the best solution must do.
CERTIFIED, ROUNDS = 2e-14, 40
#: Passes with a single vector that look for the lower end of the spectrum.
BOUND_STEPS = 8
#: Vectors that a task works on at once.
BLOCK = 4096


def whole_vectors(column: pa.Array, dims: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can be used and those as rows of whole numbers, not yet
    shifted. Null vectors, vectors with a null, infinite or undefined entry
    (or one beyond 32 bits of steps) and vectors that haven't ``dims`` entries
    (default: as many as the first) cannot."""
    sizes = np.asarray(column.value_lengths().fill_null(-1))
    if dims is None:
        dims = int(sizes[sizes > 0][0]) if (sizes > 0).any() else 0
    usable = (sizes == dims) & (sizes > 0)
    flat = column.filter(pa.array(usable)).flatten()
    entries = flat.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, max(dims, 1))
    steps = np.floor(entries * STEPS)
    fine = (np.abs(steps) < 2**31).all(axis=1)
    usable[np.flatnonzero(usable)[~fine]] = False
    return usable, steps[fine].astype(np.int64)


class Vectors:
    """The usable vectors of a table, kept as blocks of whole numbers, with
    their number ``n`` and the exact sum of each of their ``dims``."""

    def __init__(self, rows: DataFrame, folder: str, vector_col: str):
        vectors = rows.select(vector_col)
        # Vectors of another length than most have no place in the covariance.
        lengths = vectors.where(F.size(vector_col) > 0).groupBy(F.size(vector_col).alias("dims")).count()
        common = lengths.orderBy(F.desc("count"), F.desc("dims")).first()
        self.dims = dims = common["dims"] if common else 0

        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, BLOCK):
                    _, steps = whole_vectors(batch.column(0).slice(at, BLOCK), dims)
                    if len(steps):
                        data = pa.array([steps.astype("<i4").tobytes()], pa.binary())
                        yield pa.RecordBatch.from_arrays([data], names=["block"])

        map_arrow(vectors, blocks, "block binary").write.parquet(f"{folder}/vectors")
        self.blocks = rows.sparkSession.read.parquet(f"{folder}/vectors")
        self.n, self.sums = 0, np.zeros(dims, np.int64)
        totals = self._added_up(lambda steps: np.append((steps + SHIFT).sum(0), len(steps)), "long")
        if totals is not None:
            self.n, self.sums = int(totals[-1]), totals[:-1]

    def _added_up(self, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray | None:
        """The sum of ``measure`` over all blocks, one number per place: tasks
        add up their own blocks, and Spark adds up the tasks."""
        dims = self.dims

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for block in batch.column(0):
                    steps = np.frombuffer(block.as_buffer(), "<i4").reshape(-1, dims).astype(np.int64)
                    found = measure(steps).ravel()
                    total = found if total is None else total + found
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

        parts = map_arrow(self.blocks, run, f"place long, value {kind}")
        added = parts.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        order = np.argsort(added["place"].to_numpy())
        return added["value"].to_numpy()[order] if len(order) else None

    def times(self, block: np.ndarray) -> np.ndarray:
        """``V block``, in one pass over the vectors."""
        n, sums = self.n, self.sums

        def measure(steps: np.ndarray) -> np.ndarray:
            x = centred(steps, n, sums)
            return x.T @ (x @ block)

        return self._added_up(measure, "double").reshape(block.shape) / n

    def trace(self) -> float:
        """The trace of ``V``: the variance of all dimensions together."""
        n, sums = self.n, self.sums
        return float(self._added_up(lambda steps: np.square(centred(steps, n, sums)).sum(keepdims=True), "double")[0]) / n

    def identity_error(self, components: np.ndarray) -> float:
        """The largest absolute entry of the whitened vectors' covariance minus the identity."""
        n, sums, k = self.n, self.sums, components.shape[1]

        def measure(steps: np.ndarray) -> np.ndarray:
            white = centred(steps, n, sums) @ components
            return np.vstack([white.T @ white, white.sum(0)])

        total = self._added_up(measure, "double").reshape(k + 1, k) / n
        return float(np.abs(total[:k] - np.outer(total[k], total[k]) - np.eye(k)).max())


def centred(steps: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Vectors minus their mean ``sums / n``, rounded once: the difference is exact before it is divided."""
    return deviations(steps, n, sums) / n


def deviations(steps: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n`` times each vector minus all sums, exact."""
    return (steps + SHIFT) * n - sums


def lower_bound(times: Callable[[np.ndarray], np.ndarray], dims: int) -> float:
    """A value that hardly any eigenvalue lies below, from a few Lanczos steps
    with one vector: the smallest found less the last step's remainder."""
    now, before = np.random.default_rng(1).standard_normal((dims, 1)), np.zeros((dims, 1))
    now, beta, diagonal, beside = now / np.linalg.norm(now), 0.0, [], []
    for _ in range(min(BOUND_STEPS, dims)):
        after = times(now) - beta * before
        diagonal.append(float((now.T @ after)[0, 0]))
        after -= diagonal[-1] * now
        beta = float(np.linalg.norm(after))
        beside.append(beta)
        if beta <= 1e-12 * abs(diagonal[0]):
            break
        before, now = now, after / beta
    small = np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1)
    return max(0.0, float(np.linalg.eigvalsh(small)[0]) - beta)


def filtered(
    times: Callable[[np.ndarray], np.ndarray], block: np.ndarray, top: float, last: float, low: float, cut: float
) -> np.ndarray:
    """A Chebyshev polynomial of ``V`` times ``block``: at most 1 where
    eigenvalues lie between ``low`` and ``cut``, large towards ``top``. It is
    scaled at ``top``, so that nothing overflows, and its degree is such that
    the strongest component does not drown the ``last`` wanted one."""
    half, middle = (cut - low) / 2, (cut + low) / 2
    growth = np.arccosh((top - middle) / half) - np.arccosh(max(1.0, (last - middle) / half))
    degree = int(np.clip(np.log(DROWNED) / max(growth, 1e-9), 2, DEGREE))
    scale = first = half / (top - middle)
    before, now = block, (times(block) - middle * block) * (scale / half)
    for _ in range(degree - 1):
        after = 1 / (2 / first - scale)
        before, now = now, (times(now) - middle * now) * (2 * after / half) - scale * after * before
        scale = after
    return now


def leading_components(times: Callable[[np.ndarray], np.ndarray], dims: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit
    eigenvectors as columns, given only the product with a block."""
    width = min(dims, wanted + max(4, int(wanted * GUARD)))
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((dims, width)))[0]
    low = lower_bound(times, dims) if width < dims else 0.0
    best, found = np.inf, None
    for _ in range(ROUNDS):
        product = times(block)
        small = block.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residual = np.linalg.norm(product - block * values, axis=0)[:wanted].max()
        if residual < best:
            stalled, best, found = residual > best / 2, residual, (values[:wanted], block[:, :wanted])
        else:
            stalled = True
        # Residuals that stop falling have reached what rounding leaves.
        if width == dims or best <= CERTIFIED * values[0] or (stalled and best <= 1e3 * CERTIFIED * values[0]):
            break
        cut = max(values[-1], 1e-10 * values[0])
        block = np.linalg.qr(filtered(times, block, values[0], values[wanted - 1], min(low, 0.99 * cut), cut))[0]
    return found


def whiten(
    rows: DataFrame, folder: str, wanted: int = 32, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For each usable vector and each of the strongest ``wanted`` components:
    ``id_col``, ``component`` (from 1), the number ``n`` of usable vectors,
    ``deviation`` (the squared distance of ``n`` times the vector from the
    sum of all, exact; null where it exceeds 64 bits), ``whitened`` (the
    centred vector along the component, in standard deviations), ``explained``
    (the component's share of the variance) and ``identity_error``.

    Rows whose vector is null, holds a null, infinite or undefined entry, or
    has another length than most are left out. Repeated rows and ids count
    each. Components without variance can't be whitened and have no rows, so
    equal vectors, a single one or an empty table give none. Other columns
    are ignored. The vectors are kept in ``folder`` as whole numbers.
    """
    vectors = Vectors(rows, folder, vector_col)
    n, sums, dims = vectors.n, vectors.sums, vectors.dims
    trace = vectors.trace() if n else 0.0
    components, explained, error = np.zeros((dims, 0)), np.zeros(0), 0.0
    if trace > 0:
        values, found = leading_components(vectors.times, dims, min(wanted, dims))
        varied = values > 1e-12 * values[0]
        components, explained = found[:, varied] / np.sqrt(values[varied]), values[varied] / trace
        error = vectors.identity_error(components)
    k = components.shape[1]

    picked = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    fields = [StructField("component", IntegerType()), *(StructField(f, LongType()) for f in ("n", "deviation"))]
    fields += [StructField(f, DoubleType()) for f in ("whitened", "explained", "identity_error")]
    schema = StructType([picked.schema["id"], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows if k else 0, BLOCK):
                part = batch.slice(at, BLOCK)
                usable, steps = whole_vectors(part.column(1), dims)
                white = centred(steps, n, sums) @ components
                apart = deviations(steps, n, sums)
                fits = np.square(apart.astype(float)).sum(1) < 2.0**63 * (1 - 1e-9)
                distances = pa.array(np.square(apart).sum(1), mask=~fits)
                each = np.repeat(np.arange(len(steps)), k)
                constant = lambda value, kind: pa.array(np.full(len(each), value, kind))
                columns = [
                    part.column(0).filter(pa.array(usable)).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(steps))),
                    constant(n, np.int64),
                    distances.take(pa.array(each)),
                    pa.array(white.ravel()),
                    pa.array(np.tile(explained, len(steps))),
                    constant(error, float),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return map_arrow(picked, run, schema).withColumnRenamed("id", id_col)
