"""Reference lookups: flag rows whose key is found in a reference table, so
that ordinary rules can validate the flag.

The reference side is reduced to its distinct keys before the join, so a
row never multiplies.  When the reference holds at most ``broadcast_rows``
distinct keys (counted first, one small job), it is broadcast: every
executor gets the keys and the large side is never shuffled, however skewed
its keys are.  Above the bound the join is left to Spark, which shuffles
both sides and, under adaptive execution, splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reference keys broadcast to every executor at most.
BROADCAST_ROWS = 1_000_000


def with_lookup_flag(
    df: DataFrame,
    key: str | Column,
    reference: DataFrame,
    reference_key: str | Column,
    flag: str,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """``df`` plus boolean ``flag``: TRUE when ``key`` is among the reference
    keys, FALSE when it is not, NULL when ``key`` is NULL."""
    key_col = F.expr(key) if isinstance(key, str) else key
    ref_col = F.expr(reference_key) if isinstance(reference_key, str) else reference_key
    keys = reference.select(ref_col.alias("__ref_key")).where(F.col("__ref_key").isNotNull()).distinct()
    n_keys = keys.count()
    right = keys.withColumn("__hit", F.lit(True))
    if n_keys <= broadcast_rows:
        right = F.broadcast(right)
    left = df.withColumn("__key", key_col)
    joined = left.join(right, left["__key"] == right["__ref_key"], "left")
    value = F.when(F.col("__key").isNull(), F.lit(None).cast("boolean")).otherwise(F.coalesce(F.col("__hit"), F.lit(False)))
    return joined.select(*[left[f"`{c}`"] for c in df.columns], value.alias(flag))
