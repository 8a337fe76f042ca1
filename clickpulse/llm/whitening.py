"""Whitening of embeddings by a covariance in which every distinct vector appears once.

Embeddings repeat: copies of a document, of a title or of an empty text share one vector, and a
vector held by a third of all rows would bend the covariance towards itself. So equal vectors are
grouped first. All later steps work on the distinct vectors, weighted by one or by their number
of copies, and a last join brings the results back to the rows.

Vectors are rounded to whole steps before they are compared. Their sums are then exact, whatever
the order in which tasks add them, and each vector is centred exactly before it is multiplied.
The covariance is a matrix product per batch; tasks add up their products in two levels, so that
neither a task nor the session ever holds more than a few of these small matrices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored

#: Steps per unit to which vector entries are rounded down.
STEPS = 256
COMPONENTS = 4
#: A vector with more than this share of all rows is joined back in ``SPREAD`` parts. At most 1000 can have it.
HOT_SHARE = 1 / 1000
SPREAD = 64
#: Tasks that add up matrices, level by level.
_LEVELS = (16, 1)
# Sums of 64-bit numbers are kept exact as sums of three parts of 22 bits.
_BITS = 22
_LARGEST = (1 << 63) - 1

_SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def stepped(vector: Column) -> Column:
    """The vector's entries in whole steps; null if the vector or an entry is null or not finite."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def _key(x: str) -> list[Column]:
    """128 bits that stand for a vector in the join."""
    return [F.xxhash64(x).alias("_key1"), F.xxhash64(F.lit(1), F.col(x)).alias("_key2")]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(len(batch), -1)


def _summed(vectors: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | None:
    """Sum of ``measure(x, weight)``, an array of fixed shape, over all batches of vectors."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from added(measure(_matrix(b), b.column("weight").to_numpy()) for b in batches if len(b))

    def added(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for array in arrays:
            total = array if total is None else total + array
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([total.dtype.str])], names=["sum", "type"])

    def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from added(np.frombuffer(r["sum"], r["type"]) for b in batches for r in b.to_pylist())

    parts = vectors.select("x", "weight").mapInArrow(measured, "sum binary, type string")
    for tasks in _LEVELS:
        parts = parts.repartition(tasks).mapInArrow(combined, "sum binary, type string")
    row = parts.first()
    return None if row is None else np.frombuffer(row["sum"], row["type"])


@dataclass
class Fit:
    """Number and sums of the fitted vectors, and their leading components."""

    n: int
    sums: np.ndarray  # exact, as Python integers
    axes: np.ndarray  # one column per component, divided by the root of its eigenvalue
    explained: list[float | None]
    identity_error: float | None = None

    def scaled(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``, exactly: in 64 bits if the squares of a row can be added in them."""
        largest = self.n * max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0)))) + max(map(abs, self.sums), default=0)
        if largest ** 2 * max(1, x.shape[1]) <= _LARGEST:
            return x * self.n - self.sums.astype(np.int64)
        return x.astype(object) * self.n - self.sums

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.scaled(x) / self.n).astype(np.float64)


def fitted(vectors: DataFrame, size: int, components: int = COMPONENTS) -> Fit:
    """Fit distinct vectors ``x`` of one ``size``, each counted ``weight`` times."""

    def totals(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        mask = (1 << _BITS) - 1
        parts = [x & mask, x >> _BITS & mask, x >> 2 * _BITS]
        return np.concatenate([[weight.sum()], *(weight @ part for part in parts)])

    found = [int(v) for v in _summed(vectors, totals)]
    low, middle, high = (np.array(found[1 + k * size:1 + (k + 1) * size], object) for k in range(3))
    fit = Fit(found[0], low + middle * (1 << _BITS) + high * (1 << 2 * _BITS), np.zeros((size, 0)), [])

    def products(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        centred = fit.centred(x)
        return ((centred * weight[:, None]).T @ centred).ravel()

    covariance = _summed(vectors, products).reshape(size, size) / fit.n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    varied = values > trace * size * np.finfo(float).eps
    with np.errstate(divide="ignore", invalid="ignore"):
        fit.axes = np.where(varied, axes / np.sqrt(np.where(varied, values, 1)), np.nan)
    fit.explained = [float(v) / trace if trace else None for v in values]

    def whitened_products(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        white = fit.centred(x) @ fit.axes[:, varied]
        return ((white * weight[:, None]).T @ white).ravel()

    if varied.any():
        moments = _summed(vectors, whitened_products).reshape(varied.sum(), -1) / fit.n
        fit.identity_error = float(np.abs(moments - np.eye(len(moments))).max())
    return fit


def _whitened(vectors: DataFrame, fit: Fit) -> DataFrame:
    """Whiten each distinct vector once."""

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch)
            scaled = fit.scaled(x)
            deviation = [d if d <= _LARGEST else None for d in (scaled * scaled).sum(1).tolist()]
            white = (scaled / fit.n).astype(np.float64) @ fit.axes
            yield pa.RecordBatch.from_arrays(
                [batch.column("_key1"), batch.column("_key2"), batch.column("copies"), pa.array(deviation, pa.int64()),
                 pa.array(list(white), pa.list_(pa.float64()))], names=["_key1", "_key2", "copies", "deviation", "white"])

    return vectors.select("x", "copies", *_key("x")).mapInArrow(
        whiten, "_key1 long, _key2 long, copies long, deviation long, white array<double>")


def whitened_vectors(embeddings: DataFrame, column: str = "embedding", components: int = COMPONENTS,
                     count_copies: bool = False) -> DataFrame:
    """Project every vector on the leading components of all distinct vectors, each scaled to unit variance.

    Returns per row and component ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (fitted
    vectors), ``deviation`` (squared distance from the mean in steps, times ``n`` squared), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error`` (how far the covariance of
    the whitened vectors is from the identity). With ``count_copies`` a vector weighs as much as it has rows.

    Rows without a vector, or with an entry that is null or not finite, are left out; repeated rows and null
    ids are kept. Vectors of different lengths are fitted apart. A component without variance, as in a table
    of equal vectors, has a null ``whitened``; a ``deviation`` beyond 64 bits is null. Other columns are ignored.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), stepped(F.col(column)).alias("x")).filter("x is not null")
    distinct = stored(rows.groupBy("x").agg(F.count("*").alias("copies"))
                      .select("x", "copies", (F.col("copies") if count_copies else F.lit(1).cast("long")).alias("weight")))
    sizes = distinct.groupBy(F.size("x").alias("size")).agg(F.sum("copies").alias("rows")).filter("size > 0").orderBy("size").collect()
    results = [_joined_back(rows.filter(F.size("x") == s["size"]), distinct.filter(F.size("x") == s["size"]), s["size"], s["rows"], components)
               for s in sizes]
    return reduce(DataFrame.unionByName, results) if results else embeddings.sparkSession.createDataFrame([], _SCHEMA)


def _joined_back(rows: DataFrame, distinct: DataFrame, size: int, count: int, components: int) -> DataFrame:
    fit = fitted(distinct, size, components)
    white = stored(_whitened(distinct, fit))
    is_hot = F.col("copies") > count * HOT_SHARE
    hot = white.filter(is_hot).select("_key1", "_key2", F.lit(SPREAD).alias("_parts"))
    part = F.pmod(F.monotonically_increasing_id(), F.coalesce("_parts", F.lit(1))).cast("int").alias("_part")
    keyed = rows.select("vec_id", *_key("x")).join(F.broadcast(hot), ["_key1", "_key2"], "left").select("vec_id", "_key1", "_key2", part)
    parts = F.explode(F.sequence(F.lit(0), F.when(is_hot, SPREAD - 1).otherwise(0))).alias("_part")
    joined = keyed.join(white.select("_key1", "_key2", "deviation", "white", parts), ["_key1", "_key2", "_part"])
    explained = F.array(*[F.lit(e).cast("double") for e in fit.explained])
    return (joined.select("vec_id", "deviation", F.posexplode("white").alias("k", "w"))
            .select("vec_id", (F.col("k") + 1).cast("int").alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation",
                    F.when(~F.isnan("w"), F.col("w")).alias("whitened"), F.get(explained, F.col("k")).alias("explained"),
                    F.lit(fit.identity_error).cast("double").alias("identity_error")))
