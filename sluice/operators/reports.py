"""Quarantine and data-quality reports.

Every report is one grouped aggregation.  Spark aggregates each input
partition before the shuffle (partial aggregation), so a key holding a large
share of the rows, such as one office code or one landing batch, sends one
row per partition across the network, not all of its rows.

Approximate distinct counts use HyperLogLog sketches (``hll_sketch_agg``),
which have a fixed size per group but are far larger than a count.  One
sketch per input partition sent to a single task would not scale to many
thousands of partitions, so sketches are merged in two levels: first within
``SKETCH_FANIN`` buckets keyed by the (deterministic) input partition id,
then the bucket sketches are merged per group with ``hll_union_agg``.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# log2 of the number of HyperLogLog registers.  2^12 registers give a
# relative standard error near 1.6%, so an estimate is within 5% of the
# exact count with well over 95% confidence, for about 4 KB per sketch.
SKETCH_LG_K = 12

# Buckets of the first merge level of sketches.
SKETCH_FANIN = 512


def _sketch_input(col: Column, dtype: DataType) -> Column:
    """A one-to-one image of a value in the types the sketch accepts.

    Strings get a fixed prefix because the sketch ignores empty strings;
    doubles go in as their shortest text, timestamps as epoch microseconds.
    """
    if isinstance(dtype, StringType):
        return F.concat(F.lit("s"), col)
    if isinstance(dtype, (LongType, IntegerType, ShortType, ByteType)):
        return col.cast("long")
    if isinstance(dtype, BinaryType):
        return F.concat(F.lit(b"b"), col)
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.unix_micros(col.cast("timestamp"))
    if isinstance(dtype, DateType):
        return F.unix_date(col).cast("long")
    if isinstance(dtype, BooleanType):
        return col.cast("long")
    return F.concat(F.lit("s"), col.cast("string"))


def sketch(col: Column, dtype: DataType, lg_k: int = SKETCH_LG_K) -> Column:
    """Aggregate: a HyperLogLog sketch of the distinct non-NULL values."""
    return F.hll_sketch_agg(_sketch_input(col, dtype), lg_k)


def merged_estimate(sketch_col: Column) -> Column:
    """Aggregate: merge sketches and estimate the distinct count (a double)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketch_col)), F.lit(0)).cast("double")


def _bucket() -> Column:
    return (F.spark_partition_id() % SKETCH_FANIN).alias("__bucket")


def _rate(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def reject_rate_by(outcomes: DataFrame, key: str, outcome_col: str = "outcome") -> DataFrame:
    """Rows read, accepted and rejected per key value (NULL is a value)."""
    rejected = (F.col(outcome_col) == "ko").cast("long")
    return (
        outcomes.groupBy(key)
        .agg(F.count(F.lit(1)).alias("input_rows"), F.sum(rejected).alias("rejected_rows"))
        .withColumn("accepted_rows", F.col("input_rows") - F.col("rejected_rows"))
        .withColumn("reject_rate", _rate(F.col("rejected_rows"), F.col("input_rows")))
    )


def message_counts(
    outcomes: DataFrame,
    step_of_message: Mapping[str, int],
    errors_col: str = "errors",
) -> DataFrame:
    """Per failure message: rejected rows carrying it, the step of its rule,
    and its share of all input rows.

    Each row contributes its messages plus one NULL marker, so the input row
    count comes out of the same aggregation as the message counts, in one
    pass.  The share is then taken over the aggregated rows, one per message
    plus the marker, whose number is bounded by the number of declared rules.
    """
    marked = outcomes.select(
        F.explode(F.concat(F.col(errors_col), F.array(F.lit(None).cast(StringType())))).alias("message")
    )
    counts = marked.groupBy("message").agg(F.count(F.lit(1)).alias("rows"))
    total = F.max(F.when(F.col("message").isNull(), F.col("rows"))).over(Window.partitionBy(F.lit(0)))
    pairs = [x for m, s in step_of_message.items() for x in (F.lit(m), F.lit(int(s)))]
    steps = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,int>")
    return (
        counts.withColumn("total", total)
        .filter(F.col("message").isNotNull())
        .select(
            "message",
            steps[F.col("message")].cast("int").alias("step_no"),
            "rows",
            (F.col("rows") / F.col("total")).alias("share"),
        )
    )


def approx_distinct_by_message(rejected: DataFrame, id_col: str, errors_col: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per message: exact rejected row count and approximate distinct ids."""
    id_type = rejected.schema[id_col].dataType
    exploded = rejected.select(_bucket(), F.col(id_col).alias("__id"), F.explode(errors_col).alias("message"))
    partial = exploded.groupBy("message", "__bucket").agg(
        F.count(F.lit(1)).alias("__n"), sketch(F.col("__id"), id_type, lg_k).alias("__s")
    )
    return partial.groupBy("message").agg(
        F.sum("__n").alias("rejected_rows"), merged_estimate(F.col("__s")).alias("distinct_records_approx")
    )


def column_profile(df: DataFrame, columns: Sequence[str], lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One row per column: rows, NULLs, empty strings (NULL for non-string
    columns) and approximate distinct non-NULL values, from one pass."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    first = [F.count(F.lit(1)).alias("__rows")]
    second = [F.sum("__rows").alias("__rows")]
    for i, c in enumerate(columns):
        col = F.col(f"`{c}`")
        first.append(F.sum(col.isNull().cast("long")).alias(f"__n{i}"))
        second.append(F.sum(f"__n{i}").alias(f"__n{i}"))
        if isinstance(types[c], StringType):
            first.append(F.sum((col == "").cast("long")).alias(f"__e{i}"))
            second.append(F.coalesce(F.sum(f"__e{i}"), F.lit(0)).cast("long").alias(f"__e{i}"))
        else:
            second.append(F.lit(None).cast("long").alias(f"__e{i}"))
        first.append(sketch(col, types[c], lg_k).alias(f"__s{i}"))
        second.append(merged_estimate(F.col(f"__s{i}")).alias(f"__d{i}"))
    wide = df.groupBy(_bucket()).agg(*first).agg(*second)
    entries = ", ".join(
        f"'{c}', __rows, coalesce(__n{i}, 0L), __e{i}, __d{i}" for i, c in enumerate(columns)
    )
    return wide.selectExpr(
        f"stack({len(columns)}, {entries}) AS (column_name, rows, null_count, empty_count, distinct_approx)"
    ).withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long"))
