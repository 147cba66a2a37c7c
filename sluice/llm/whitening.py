"""Whiten embeddings along the leading directions of their covariance.

Spark removes repeated vectors, sums them, and sums the products of the
centred ones.  The covariance has one row and column per dimension, so its
size does not depend on the number of vectors; its leading eigenpairs come
from spectrum slicing (see ``sluice.llm.spectrum``).  A last pass projects
every row.

Components are read as floor(scale * c), whole numbers, so that equal vectors
are equal and sums are exact.  Vectors that are null or empty, or hold null,
non-finite or huge entries (2**40 or more after scaling), take no part.
Shorter vectors count as if they ended in zeros.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.spectrum import leading_eigenpairs
from sluice.llm.storage import stored
from sluice.llm.tree_sums import PARTIAL, partial_vectors, tree_summed

HUGE = 2.0**40
BLOCK = 4096  # vectors multiplied at once


def whole_vectors(vectors: DataFrame, scale: float, id_col: str, vector_col: str) -> DataFrame:
    """(id, x): the usable vectors as whole numbers."""
    scaled = F.transform(F.col(vector_col), lambda c: F.lit(float(scale)) * c.cast("double"))
    rows = vectors.select(F.col(id_col).alias("id"), scaled.alias("v"))
    usable = F.forall("v", lambda c: c.isNotNull() & (F.abs(c) < HUGE))
    return rows.where((F.size("v") > 0) & usable).select("id", F.transform("v", lambda c: F.floor(c)).alias("x"))


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches, and their vectors as a matrix."""
    for batch in batches:
        for a in range(0, batch.num_rows, BLOCK):
            part = batch.slice(a, BLOCK)
            yield part, pc.list_flatten(part.column("x")).to_numpy().reshape(-1, width)


def _matrix(sums: DataFrame, height: int, width: int) -> np.ndarray:
    """The summed rows of a matrix on the Spark driver, as many as dimensions."""
    out = np.zeros((height, width))
    for row in sums.collect():
        out[row["slot"]] = np.frombuffer(row["vector"], float)
    return out


def _products(points: DataFrame, width: int, mean: np.ndarray, towards: np.ndarray) -> DataFrame:
    """Sums of w w' over all points, as rows; w is a centred point along the
    columns of ``towards``."""

    def multiply(batches):
        total = np.zeros((towards.shape[1],) * 2)
        for _, x in _blocks(batches, width):
            w = (x - mean) @ towards
            total += w.T @ w
        yield partial_vectors(np.arange(len(total)), total)

    return tree_summed(points.mapInArrow(multiply, PARTIAL), float)


def whiten(vectors: DataFrame, components: int = 4, scale: float = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per usable row and component: the id, component (from 1, by falling
    variance), n (distinct vectors), deviation (squared length of n times the
    centred vector, exact; null beyond 63 bits), whitened (the centred vector
    along the component, at unit variance), explained (the component's share of
    all variance) and identity_error (how far the whitened vectors' covariance
    is from the identity, at most).

    Means and covariances count every distinct vector once.  Directions
    without variance are left out, so a table whose vectors are all equal, or
    an empty one, gives no rows.  Rows with one id are rows of their own."""
    kind = vectors.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    names = [f.split()[0] for f in schema.split(", ")]
    rows = stored(whole_vectors(vectors, scale, id_col, vector_col), "vectors")
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    padded = F.concat("x", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("x")))
    rows = rows.select("id", padded.alias("x"))
    points = stored(rows.select("x").distinct(), "distinct-vectors")

    def add(batches):
        total = np.zeros(width + 1, np.int64)
        for _, x in _blocks(batches, width):
            total += np.append(x.sum(axis=0), len(x))
        yield partial_vectors(np.zeros(1), total[None, :])

    held = tree_summed(points.mapInArrow(add, PARTIAL), np.int64).collect() if width else []
    sums = np.frombuffer(held[0]["vector"], np.int64) if held else np.zeros(1, np.int64)
    n, sums = int(sums[-1]), sums[:-1]
    mean = sums / max(n, 1)
    covariance = _matrix(_products(points, width, mean, np.eye(width)), width, width) / max(n, 1) if n else np.zeros((0, 0))
    values, directions = leading_eigenpairs((covariance + covariance.T) / 2, components)
    k = len(values)
    towards = (directions / np.sqrt(values)[:, None]).T
    explained = values / max(np.trace(covariance), np.finfo(float).tiny)
    error = float(np.abs(_matrix(_products(points, width, mean, towards), k, k) / n - np.eye(k)).max()) if k else 0.0

    def project(batches):
        for part, x in _blocks(batches, width):
            apart = n * x - sums
            deviation = pa.array((apart**2).sum(axis=1), mask=(apart.astype(float) ** 2).sum(axis=1) >= 2.0**63)
            row = pa.array(np.repeat(np.arange(len(x)), k))
            each = lambda v: pa.array(np.tile(v, len(x)))
            columns = [part.column("id").take(row), each(np.arange(1, k + 1, dtype=np.int32)), pa.array(np.full(len(row), n)), deviation.take(row), pa.array(((x - mean) @ towards).ravel()), each(explained), pa.array(np.full(len(row), error))]
            yield pa.RecordBatch.from_arrays(columns, names)

    found = rows.mapInArrow(project, schema) if k else vectors.sparkSession.createDataFrame([], schema)
    return found.withColumnRenamed("id", id_col)
