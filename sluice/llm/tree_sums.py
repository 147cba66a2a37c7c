"""Sums of dense vectors that many tasks hold in part."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAN = 256  # partial vectors added by one task at the lower level

PARTIAL = "slot bigint, part bigint, vector binary"


def partial_vectors(slots: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    """One row of PARTIAL for every slot that this task has a vector for."""
    part = np.full(len(slots), TaskContext.get().partitionId())
    return pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int64)), pa.array(part), pa.array([v.tobytes() for v in vectors], pa.binary())], ["slot", "part", "vector"])


def tree_summed(partials: DataFrame, kind: type) -> DataFrame:
    """(slot, vector): the vectors of every slot, of one length each, added up
    in two levels, so that no task holds those of all others."""

    def add(table: pa.Table) -> pa.Table:
        total = 0
        for v in table.column("vector"):
            total = total + np.frombuffer(v.as_buffer(), kind)
        return pa.table({"slot": table.column("slot")[:1], "part": table.column("part")[:1], "vector": pa.array([total.tobytes()], pa.binary())})

    lower = partials.withColumn("part", F.floor(F.col("part") / FAN)).groupBy("slot", "part").applyInArrow(add, PARTIAL)
    return lower.groupBy("slot").applyInArrow(add, PARTIAL).select("slot", "vector")
