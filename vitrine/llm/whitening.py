"""Whitening of embeddings by exact arithmetic.

Vector entries are put on a grid of whole numbers. Their scatter matrix is then
a matrix of whole numbers too, summed without rounding whatever the number of
rows or the order of the tasks. Its characteristic polynomial is found modulo
many primes by Hessenberg reduction, one prime to a task, and put together by
the Chinese remainder theorem. The roots, all real, are isolated exactly;
inverse iteration with each gives its principal components.

Only sums of products, the polynomial and the components reach the driver.
They depend on the number of dimensions, which should stay in the hundreds.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bits to which roots are found, and digits that inverse iteration works with.
BITS, DIGITS = 120, 80
#: Sums are handed on in parts below this, so that they may have any size.
PART = 1 << 60


def usable(vector: str) -> F.Column:
    """A vector without NULL, infinite or undefined entries."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & (F.size(vector) > 0) & ~odd, F.lit(False))


def _on_grid(vectors: pa.ListArray, scale: int) -> np.ndarray:
    """floor(scale * entry) of vectors that all have one length, as exact doubles."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * entries).reshape(len(vectors), -1)


def _whole(values: np.ndarray) -> np.ndarray:
    """Whole numbers of any size."""
    return np.array([int(x) for x in values.ravel()], dtype=object).reshape(values.shape)


def exact_products(rows: np.ndarray) -> np.ndarray:
    """Sums of the products of all pairs of columns, without rounding.

    So many rows are multiplied at once as keep every sum within the 53 bits that doubles hold exactly.
    """
    largest = int(max(1.0, np.abs(rows).max(initial=0))) ** 2
    step = (1 << 53) // largest
    if not step:
        return _whole(rows).T @ _whole(rows)
    parts = (rows[at : at + step] for at in range(0, len(rows), step))
    return sum((_whole(part.T @ part) for part in parts), np.zeros((rows.shape[1],) * 2, dtype=object))


def _summed(rows: DataFrame, vector: str, scale: int) -> tuple[int, np.ndarray]:
    """The most common vector length, and the summed products of (1, vector) for vectors of that length."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = batch["_vt_size"].to_numpy()
            for size in np.unique(lengths).tolist():
                grid = _on_grid(batch.filter(pa.array(lengths == size))[vector], scale)
                sums[size] = sums.get(size, 0) + exact_products(np.hstack([np.ones((len(grid), 1)), grid]))
        found = []
        for size, total in sums.items():
            for i, j in zip(*np.triu_indices(size + 1)):
                value, place = abs(total[i, j]), 0
                while value:
                    value, part = divmod(value, PART)
                    found.append((size, i, j, place, part if total[i, j] > 0 else -part))
                    place += 1
        columns = zip(*found) if found else [[]] * 5
        types = (pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["size", "i", "j", "place", "part"])

    parts = rows.select(F.size(vector).alias("_vt_size"), vector).mapInArrow(products, "size int, i int, j int, place int, part long")
    totals = parts.groupBy("size", "i", "j", "place").agg(F.sum(F.col("part").cast("decimal(20,0)")).alias("part"))
    counts = totals.where("i = 0 AND j = 0").groupBy("size").agg(F.max(F.struct("place", "part")).alias("n"))
    common = counts.orderBy(F.desc("n"), F.desc("size")).limit(1)
    found = totals.join(common.select("size"), "size").collect()  # one number for each pair of dimensions
    size = found[0]["size"] if found else 0
    sums = np.zeros((size + 1, size + 1), dtype=object)
    for row in found:
        sums[row["i"], row["j"]] += int(row["part"]) * PART ** row["place"]
    return size, np.triu(sums) + np.triu(sums, 1).T


def _primes(product: int) -> list[int]:
    """The largest primes below 2**31 whose product exceeds ``product``."""
    found, total, n = [], 1, (1 << 31) + 1
    while total <= product:
        n -= 2
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        # Miller-Rabin; these bases leave no doubt below 2**31.
        if all(pow(b, odd, n) == 1 or any(pow(b, odd << t, n) == n - 1 for t in range(twos)) for b in (2, 3, 5, 7)):
            found.append(n)
            total *= n
    return found


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo ``prime``, constant first."""
    h, size = (matrix % prime).astype(np.int64), len(matrix)
    for k in range(size - 2):
        pivots = np.flatnonzero(h[k + 1 :, k])
        if not len(pivots):
            continue
        swap = [k + 1, k + 1 + int(pivots[0])]
        h[swap] = h[swap[::-1]]
        h[:, swap] = h[:, swap[::-1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1] % prime) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % prime).sum(axis=1)) % prime
    # Polynomials of the leading minors; ``chain`` holds the products of the subdiagonal below each row.
    minors, chain = np.zeros((size + 1, size + 1), dtype=np.int64), np.ones(size, dtype=np.int64)
    minors[0, 0] = 1
    for k in range(size):
        if k:
            chain[:k] = chain[:k] * h[k, k - 1] % prime
        weights = h[: k + 1, k] * chain[: k + 1] % prime
        minors[k + 1, 1:] = minors[k, :-1]
        minors[k + 1] = (minors[k + 1] - (weights[:, None] * minors[: k + 1] % prime).sum(axis=0)) % prime
    return minors[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(x - matrix), highest power first, for a whole matrix without negative eigenvalues."""
    size, mean = len(matrix), int(np.trace(matrix)) // len(matrix) + 1
    largest = max(math.comb(size, k) * mean**k for k in range(size + 1))  # by Maclaurin's inequality
    primes = _primes(2 * largest)

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [polynomial_modulo(matrix, p).tolist() for p in batch["prime"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["prime"], pa.array(rows, pa.list_(pa.int64()))], ["prime", "found"])

    tasks = spark.createDataFrame([(p,) for p in primes], "prime long")
    found = tasks.mapInArrow(residues, "prime long, found array<long>").collect()
    total, joined = math.prod(primes), [0] * (size + 1)
    for prime, residue in found:
        rest = total // prime
        unit = rest * pow(rest, -1, prime)
        joined = [(c + r * unit) % total for c, r in zip(joined, residue)]
    return [c - total if 2 * c > total else c for c in reversed(joined)]


def _roots_above(polynomial: list[int], at: int) -> int:
    """How many roots exceed ``at``, repeated ones as often as they occur.

    All roots are real, so Descartes' rule is exact: they are as many as the
    sign changes in the coefficients of the polynomial shifted by ``at``.
    """
    shifted = list(polynomial)
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += at * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], most: int) -> list[tuple[Decimal, int]]:
    """The ``most`` largest positive roots, falling, each with how often it occurs.

    ``polynomial`` has its highest power first and no root but real ones that
    are not negative. Roots that agree in ``BITS`` bits count as equal.
    """
    while len(polynomial) > 1 and not polynomial[-1]:
        polynomial = polynomial[:-1]
    found: list[tuple[Decimal, int]] = []
    # Intervals (low, high] / 2**scale with the numbers of roots above either end; the highest is looked at first.
    work = [(0, 1 << (abs(polynomial[1]).bit_length() if len(polynomial) > 1 else 0), 0, len(polynomial) - 1, 0)]
    while work:
        low, high, scale, above_low, above_high = work.pop()
        if above_low == above_high or above_high >= most:
            continue
        if high - low == 1:
            if low.bit_length() > BITS:
                with localcontext(prec=DIGITS):
                    found.append((Decimal(2 * low + 1) / (1 << scale + 1), min(above_low, most) - above_high))
                continue
            low, high, scale = 2 * low, 2 * high, scale + 1
        middle = (low + high) // 2
        scaled = [c << scale * i for i, c in enumerate(polynomial)]
        if above_low - above_high > 1:
            above = _roots_above(scaled, middle)
        else:  # one root is left: the sign of the polynomial tells its side
            value = 0
            for c in scaled:
                value = value * middle + c
            above = above_high + (value != 0 and (value < 0) != above_high % 2)
        work += [(low, middle, scale, above_low, above), (middle, high, scale, above, above_high)]
    return found


def null_vectors(matrix: np.ndarray, root: Decimal, times: int) -> list[list[float]]:
    """``times`` orthogonal unit eigenvectors for ``root``, by inverse iteration with ``DIGITS`` digits.

    Of each the entry of largest size is positive.
    """
    size = len(matrix)
    start = np.random.default_rng(size).standard_normal((size, times))
    with localcontext(prec=DIGITS):
        number = np.vectorize(Decimal, otypes=[object])
        shifted, vectors = number(matrix) - root * number(np.eye(size, dtype=int)), number(start)
        least = root * Decimal(10) ** -DIGITS
        for _ in range(3):
            work = np.hstack([shifted, vectors])
            for k in range(size):
                pivot = k + int(np.argmax(np.abs(work[k:, k])))
                work[[k, pivot]] = work[[pivot, k]]
                work[k, k] = work[k, k] or least
                work[k + 1 :, k:] -= np.outer(work[k + 1 :, k] / work[k, k], work[k, k:])
            for k in reversed(range(size)):
                work[k, size:] = (work[k, size:] - work[k, k + 1 : size] @ work[k + 1 :, size:]) / work[k, k]
            vectors = work[:, size:]
            for j in range(times):
                for i in range(j):
                    vectors[:, j] -= (vectors[:, i] @ vectors[:, j]) * vectors[:, i]
                vectors[:, j] /= (vectors[:, j] @ vectors[:, j]).sqrt()
        turned = [v if v[int(np.argmax(np.abs(v)))] > 0 else -v for v in vectors.T]
        return [[float(x) for x in v] for v in turned]


def principal_components(spark: SparkSession, scatter: np.ndarray, most: int) -> list[tuple[Decimal, list[float]]]:
    """Eigenvalues above 0 and unit eigenvectors of ``scatter``, by falling eigenvalue; one eigenvalue to a task."""
    roots = largest_roots(characteristic_polynomial(spark, scatter), most)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [null_vectors(scatter, roots[k][0], roots[k][1]) for k in batch["id"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(rows, pa.list_(pa.list_(pa.float64())))], ["id", "found"])

    found = dict(tuple(r) for r in spark.range(len(roots)).mapInArrow(solve, "id long, found array<array<double>>").collect())
    return [(root, vector) for k, (root, _) in enumerate(roots) for vector in found[k]]


def _identity_error(projected: DataFrame, n: int, most: int) -> float:
    """The largest absolute entry of the covariance of ``whitened`` minus the identity; ``most`` components have one."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((most + 1, most + 1))
        for batch in batches:
            values = batch["whitened"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)[:, :most]
            rows = np.hstack([np.ones((len(values), 1)), values])
            total += rows.T @ rows
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (i, j, total)], ["i", "j", "value"])

    sums = projected.select("whitened").mapInArrow(products, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value"))
    total = np.zeros((most + 1, most + 1))
    for i, j, value in sums.collect():
        total[i, j] = value / n
    covariance = total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:])
    return float(np.abs(covariance - np.eye(most)).max(initial=0))


def whiten(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 32, scale: int = 64) -> DataFrame:
    """Every usable vector on its first principal components, each scaled to variance 1.

    Entries count as floor(``scale`` * entry). A row comes for each vector and
    each of the ``components`` components that there are dimensions for:
    ``key``, ``component`` from 1, ``n`` (vectors used), ``deviation`` (n**2
    times the squared distance from the mean on the grid; NULL beyond 38
    digits), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` (how far the covariance of ``whitened`` is
    from the identity, one value for all).

    Vectors that are NULL, empty or hold NULL, infinite or undefined entries
    are left out, and so are those of another length than most have (of the
    longer, if two are as common). Repeated rows count each. Components
    without variance have ``whitened`` NULL; without any variance at all
    ``explained`` is NULL too. An empty table gives an empty result. Other
    columns are not read. The table is read three times.
    """
    spark, rows = embeddings.sparkSession, embeddings.where(usable(vector)).select(key, vector)
    size, sums = _summed(rows, vector, scale)
    n, total = int(sums[0, 0]), sums[0, 1:]
    scatter = n * sums[1:, 1:] - np.outer(total, total)
    trace, most = int(np.trace(scatter)), min(components, size)
    found = principal_components(spark, scatter, most) if trace else []
    basis = np.array([np.array(v) / float(root.sqrt()) for root, v in found]).reshape(len(found), size).T

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = _on_grid(batch[vector], scale)
            bound = n * int(np.abs(grid).max(initial=0)) + max(map(abs, total), default=0)
            exact = size * bound**2 < 1 << 63
            away = n * (grid.astype(np.int64) if exact else _whole(grid)) - total.astype(np.int64 if exact else object)
            squares: Iterable[int] = (away**2).sum(axis=1).tolist()
            values = np.full((len(grid), most), np.nan)
            values[:, : len(found)] = away.astype(np.float64) @ basis
            flat = pa.array(values.ravel(), mask=np.isnan(values.ravel()))
            offsets = pa.array(np.arange(0, values.size + 1, most), pa.int32())
            deviation = pa.array([Decimal(s) if s < 10**38 else None for s in squares], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([batch[key], deviation, pa.ListArray.from_arrays(offsets, flat)], [key, "deviation", "whitened"])

    kind = embeddings.schema[key].dataType.simpleString()
    chosen = rows.where(F.size(vector) == size)
    projected = chosen.mapInArrow(project, f"`{key}` {kind}, deviation decimal(38,0), whitened array<double>")
    error = _identity_error(projected, n, len(found)) if found else 0.0
    with localcontext(prec=DIGITS):
        shares = [float(root / trace) for root, _ in found] + [0.0 if trace else None] * (most - len(found))
    explained = F.array(*[F.lit(s).cast("double") for s in shares]).cast("array<double>")
    return projected.select(key, "deviation", F.posexplode("whitened").alias("_vt_at", "whitened")).select(
        key, (F.col("_vt_at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("_vt_at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
