"""Pick the few rows of a large table whose keys lie in another one, without
moving the other rows between machines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16  # about one row in 16 without such a key is still taken for likely
MOST_BITS = 1 << 28  # 32 MB; beyond that more rows are likely, and the result is the same


def by_likelihood(rows: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may occur among ``keys``, its only column, and
    those for which it cannot.  A join has to tell for the likely rows alone.

    Every key sets one bit of a map that all tasks get."""
    bits = min(MOST_BITS, max(1 << 15, BITS_PER_KEY * keys.count()))
    place = lambda of: F.pmod(F.xxhash64(of), F.lit(bits)) + 1
    wanted = keys.select(place(keys.columns[0]).alias("_place"))
    marks = wanted.groupBy(F.bitmap_bucket_number("_place").alias("_part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_marks"))
    marked = rows.withColumn("_place", place(key)).withColumn("_part", F.bitmap_bucket_number("_place")).join(F.broadcast(marks), "_part", "left")
    likely = F.coalesce(_bit("_marks", F.bitmap_bit_position("_place")), F.lit(False))
    return marked.where(likely).select(*rows.columns), marked.where(~likely).select(*rows.columns)


def _bit(marks: str, at: Column) -> Column:
    """Whether one bit of a binary column is set."""
    byte = F.conv(F.hex(F.substring(marks, F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1
