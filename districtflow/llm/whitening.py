"""Whitened principal components of embeddings.

1. Every partition keeps the spectrum of its vectors up to date by rank-one terms (``spectrum``); spectra are then
   added to each other in groups of a few, until one is left. Exact sums of all vectors are taken on the way.
2. A Rayleigh-Ritz step makes the directions exact: all vectors, centred by the exact mean, are projected on them,
   and the eigenvectors of the projections' covariance turn the directions into place.
3. A last pass over all vectors measures how far the whitened values are from unit covariance.

What a task or the driver holds is a few matrices of dimensions x dimensions, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from districtflow.llm.common import small_batches
from districtflow.llm.spectrum import EPS, Spectrum
from districtflow.session import materialize

SCALE = 1024
OFFSET = 100_000
#: Scaled entries beyond this magnitude count as this magnitude, so that whole numbers stay exact.
LARGEST = 1 << 40
#: Spectra that one task adds to each other.
FAN_IN = 16
BLOCK_ROWS = 4096


@dataclass
class Components:
    """Unit directions in columns, by falling variance, and the exact count and sums of the vectors behind them."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``x``: the vectors without null and non-finite entries, as whole numbers.

    An entry c becomes floor(1024 c) + 100000. Only vectors of the most frequent length are kept (the longer one
    of two equally frequent); empty vectors are dropped like null ones.
    """
    entry = F.transform(F.col(vector_col), lambda c: c.cast("double"))
    finite = F.forall(entry, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), F.lit(False)))
    usable = table.select(F.col(id_col).alias("id"), entry.alias("entry")).where(finite & (F.size("entry") > 0))
    length = usable.groupBy(F.size("entry").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    whole = F.transform("entry", lambda c: F.floor(F.greatest(F.least(c * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))) + OFFSET)
    return usable.where(F.size("entry") == (length["length"] if length else 0)).select("id", whole.alias("x"))


def _matrix(column: pa.Array, dtype=np.int64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in small_batches(batches, BLOCK_ROWS):
        if batch.num_rows:
            yield _matrix(batch["x"])


def _add_up(parts: DataFrame, add: Callable[[list[dict]], dict]) -> dict | None:
    """Add up one row per partition in groups of ``FAN_IN``, until one row is left for the driver."""
    schema = parts.schema
    names = parts.columns

    def add_group(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        return pa.Table.from_pylist([{"part": rows[0]["part"] // FAN_IN} | add(rows)], schema=table.schema)

    parts = materialize(parts)
    while (parts.agg(F.max("part")).first()[0] or 0) > 0:
        parts = materialize(parts.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(add_group, schema).select(*names))
    rows = [row.asDict() for row in parts.collect()]  # one row, or a few of part 0
    return add(rows) if rows else None


def _fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spectrum = sums = None
    for x in _blocks(batches):
        if spectrum is None:
            spectrum, sums = Spectrum.empty(x.shape[1]), np.zeros(x.shape[1], object)
        sums += x.sum(axis=0)
        spectrum.add_rows(x.astype(float))
    if spectrum is not None:
        yield pa.RecordBatch.from_pylist([_as_row(spectrum, sums)], schema=_FIT_SCHEMA)


#: Sums are text, as they may need more digits than a 64-bit number has.
_FIT_SCHEMA = pa.schema([("count", pa.int64()), ("sums", pa.list_(pa.string())), ("mean", pa.list_(pa.float64())),
                         ("values", pa.list_(pa.float64())), ("vectors", pa.list_(pa.float64()))])


def _as_row(spectrum: Spectrum, sums: np.ndarray) -> dict:
    return {"count": spectrum.count, "sums": [str(s) for s in sums], "mean": spectrum.mean.tolist(),
            "values": spectrum.values.tolist(), "vectors": spectrum.vectors.ravel().tolist()}


def _add_spectra(rows: list[dict]) -> dict:
    dims = len(rows[0]["mean"])
    total, sums = Spectrum.empty(dims), np.zeros(dims, object)
    for row in rows:
        total.add_spectrum(Spectrum(row["count"], np.array(row["mean"]), np.array(row["values"]), np.array(row["vectors"]).reshape(dims, dims)))
        sums += [int(s) for s in row["sums"]]
    return _as_row(total, sums)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Distance from the exact mean: whole numbers first, as the mean is large beside the distances."""
    whole = np.array([int(s) // n for s in sums])
    rest = np.array([int(s) % n / n for s in sums])
    return (x - whole) - rest


def projected_covariance(vectors: DataFrame, n: int, sums: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Covariance of all vectors' projections on the columns of ``directions``."""
    width = directions.shape[1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((width, width))
        for x in _blocks(batches):
            y = _centred(x, n, sums) @ directions
            products += y.T @ y
        yield pa.record_batch([pa.array([products.ravel().tolist()], pa.list_(pa.float64()))], names=["products"])

    parts = vectors.mapInArrow(project, "products array<double>").select(F.spark_partition_id().cast("long").alias("part"), "products")
    total = _add_up(parts, lambda rows: {"products": np.sum([row["products"] for row in rows], axis=0).tolist()})
    return np.array(total["products"]).reshape(width, width) / n


def fit_components(vectors: DataFrame) -> Components | None:
    """All components of the vectors ``x``; None if there are no vectors."""
    parts = vectors.mapInArrow(_fit_partition, "count long, sums array<string>, mean array<double>, values array<double>, vectors array<double>")
    fitted = _add_up(parts.select(F.spark_partition_id().cast("long").alias("part"), "*"), _add_spectra)
    if not fitted:
        return None
    n, sums = fitted["count"], np.array([int(s) for s in fitted["sums"]], object)
    directions, _ = np.linalg.qr(np.array(fitted["vectors"]).reshape(len(sums), -1))
    covariance = projected_covariance(vectors, n, sums, directions)
    variances, turn = np.linalg.eigh(covariance)
    falling = np.argsort(-variances, kind="stable")
    return Components(n, sums, variances[falling], directions @ turn[:, falling], float(np.trace(covariance)))


def whiten(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", n_components: int = 8) -> DataFrame:
    """Whitened components of every usable vector: one row per vector and component, numbered from 1.

    Columns: the id, ``component``, ``n`` (vectors behind the fit), ``deviation`` (sum over dimensions of
    (n x - sums)^2, exact, as decimal; null beyond 38 digits), ``whitened``, ``explained`` (share of the variance) and
    ``identity_error`` (largest difference between the whitened values' covariance and the identity).

    Vectors that are null, empty, of an unusual length or hold null or non-finite entries are left out, repeated
    rows count as often as they occur, null ids stay, and other columns are ignored. A direction in which the
    vectors do not vary has null as ``whitened``; an empty table gives no rows.
    """
    vectors = materialize(usable_vectors(table, id_col, vector_col))
    schema = f"id {vectors.schema['id'].dataType.simpleString()}, component int, deviation string, whitened double"
    fit = fit_components(vectors)
    if fit is None:
        empty = vectors.select("id", F.lit(None).cast("int").alias("component"), F.lit(None).cast("string").alias("deviation"),
                               F.lit(None).cast("double").alias("whitened"))
        return _named(empty, id_col, 0, [], None)
    varying = fit.variances[:n_components] > len(fit.sums) * EPS * fit.total_variance
    scaled = fit.directions[:, :n_components] / np.sqrt(np.where(varying, fit.variances[:n_components], np.nan))
    error = None
    if varying.any():
        covariance = projected_covariance(vectors, fit.n, fit.sums, scaled[:, varying])
        error = float(np.abs(covariance - np.eye(len(covariance))).max())
    n, sums, width = fit.n, fit.sums, scaled.shape[1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, BLOCK_ROWS):
            if batch.num_rows:
                x = _matrix(batch["x"])
                whitened = (_centred(x, n, sums) @ scaled).ravel()
                deviation = [str(d) for d in _deviations(x, n, sums)]
                at = np.repeat(np.arange(len(x)), width)
                yield pa.record_batch([batch["id"].take(pa.array(at)), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                                       pa.array(deviation).take(pa.array(at)), pa.array(whitened, mask=np.isnan(whitened))],
                                      names=["id", "component", "deviation", "whitened"])

    explained = (fit.variances[:n_components] / fit.total_variance).tolist() if fit.total_variance > 0 else []
    return _named(vectors.mapInArrow(project, schema), id_col, n, explained, error)


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Sum of (n x - sums)^2 per row, in 64 bits where that is enough and in Python's whole numbers elsewhere."""
    largest = max(int(np.abs(x).max()) * n, *(abs(int(s)) for s in sums))
    if largest < 1 << 62:
        away = n * x - sums.astype(np.int64)
        if int(np.abs(away).max()) ** 2 * x.shape[1] < 1 << 63:
            return (away * away).sum(axis=1)
    away = n * x.astype(object) - sums
    return (away * away).sum(axis=1)


def _named(rows: DataFrame, id_col: str, n: int, explained: list[float], error: float | None) -> DataFrame:
    share = F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("component") - 1)
    return rows.select(F.col("id").alias(id_col), "component", F.lit(n).cast("long").alias("n"),
                       F.col("deviation").try_cast("decimal(38,0)").alias("deviation"), "whitened", share.alias("explained"),
                       F.lit(error).cast("double").alias("identity_error"))
