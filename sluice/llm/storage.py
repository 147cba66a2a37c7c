"""Intermediate tables in the shared work folder, and gapless numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from sluice.workspace import new_workdir

BROADCAST_ROWS = 500_000  # of three numbers each, about 30 MB


def stored(df: DataFrame, label: str) -> DataFrame:
    """The same rows, written as Parquet under the shared work folder and read
    again: later steps neither repeat the work nor depend on any executor."""
    path = new_workdir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ranks_within(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's number among the rows of its key, from 0 in row order; then
    the distinct keys and how many rows each has."""
    order = np.argsort(keys, kind="stable")
    distinct, first, counts = np.unique(keys[order], return_index=True, return_counts=True)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.arange(len(keys)) - np.repeat(first, counts)
    return ranks, distinct, counts


def local_ranks(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Add _part, the running task, and _rank, the row's number from 0 among
    that task's rows of the same integer key."""
    part, seen = TaskContext.get().partitionId(), {}
    for b in batches:
        keys = b.column(key).to_numpy(zero_copy_only=False)
        ranks, distinct, counts = ranks_within(keys)
        before = np.array([seen.get(k, 0) for k in distinct.tolist()], np.int64)
        seen.update(zip(distinct.tolist(), (before + counts).tolist()))
        ranks += before[np.searchsorted(distinct, keys)]
        yield pa.RecordBatch.from_arrays([*b.columns, pa.array(np.full(len(keys), part, np.int32)), pa.array(ranks)], [*b.schema.names, "_part", "_rank"])


def with_local_ranks(df: DataFrame, key: str, label: str) -> DataFrame:
    """Store df with the columns of ``local_ranks``."""
    schema = StructType([*df.schema.fields, StructField("_part", IntegerType()), StructField("_rank", LongType())])
    return stored(df.mapInArrow(lambda batches: local_ranks(batches, key), schema), label)


def numbered(ranked: DataFrame, key: str, out: str) -> DataFrame:
    """Number the rows of each key from 0 without gaps.  Takes the result of
    ``with_local_ranks``.  Only one row per task and key is sorted, so a key
    that holds most rows costs no more than another."""
    sizes = ranked.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(sizes.select(key, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")), "starts")
    if starts.count() <= BROADCAST_ROWS:  # then the rows themselves need no shuffle
        starts = F.broadcast(starts)
    return ranked.join(starts, [key, "_part"]).withColumn(out, F.col("_start") + F.col("_rank")).drop("_start", "_rank", "_part")
