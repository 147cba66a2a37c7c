"""Deal documents to shards by vector bin packing.

Bytes, tokens and rows are balanced together.  Equal texts form a group.  A
group's demand is a vector of its shares of all bytes, tokens and rows, and it
goes to the shard whose remaining room has the largest dot product with that
vector.

The placing runs over a bounded number of items, whatever the corpus holds:
groups that fill a noticeable part of a shard are items of their own, and all
others are gathered by hash into cells, apart by the length of their texts.
Cells come in sizes that halve from level to level and are placed from the
largest to the smallest, so the last ones even out what the first ones left.
A group larger than a shard is split by document id into as many parts as there
are shards.

Null texts form one group of no bytes and no tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import numbered, stored, with_local_ranks

LEVELS = 8
CELLS = 256  # per level and length class
CLASSES = 4
ROW_BYTES = 16


def place(demand: np.ndarray, shards: int, weights: tuple[float, ...]) -> np.ndarray:
    """A shard for every item; demand has a row per item with its share of
    each dimension.  Large items are placed first."""
    room = np.full((shards, demand.shape[1]), 1.0 / shards)
    where = np.zeros(len(demand), np.int64)
    weighted = demand * np.array(weights)
    for i in np.argsort(-demand.max(axis=1), kind="stable"):
        # squared, with its sign: nearly full dimensions count for little, overfull ones against a shard
        where[i] = np.argmax((np.abs(room) * room) @ weighted[i])
        room[where[i]] -= demand[i]
    return where


def balanced_shards(docs: DataFrame, shards: int = 40, weights: tuple[float, float, float] = (16, 1, 1), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, size (UTF-8 bytes plus 16), text_crc32, tokens (words
    between spaces), shard and slot (gapless from 0 in each shard).  weights
    says how much an even share of bytes, tokens and rows matters."""
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.length(text) - F.length(F.replace(text, F.lit(" "))) + F.when(text == "", 0).otherwise(1)
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            words.cast("long").alias("tokens"),
            F.xxhash64(F.col(text_col).isNull(), text).alias("_group"),
        ),
        "shard-rows",
    )
    sums = [F.sum("size").cast("double"), F.sum("tokens").cast("double"), F.count(F.lit(1)).cast("double")]
    total = np.maximum([x or 0 for x in rows.agg(*sums).first()], 1)
    share = F.greatest(*(s / float(t) for s, t in zip(sums, total))) * shards

    # at most 64 groups per shard and dimension; each gets a number for every part it is split into
    large = rows.groupBy("_group").agg(share.alias("share")).where(F.col("share") > 1 / 64).collect()
    parts = [1 if r["share"] <= 1 else shards for r in large]
    first = LEVELS * CLASSES * CELLS + np.cumsum([0, *parts])
    known = spark.createDataFrame([(r["_group"], int(f), p) for r, f, p in zip(large, first, parts)], "_group long, _first long, _parts int")

    level = F.least(F.lit(LEVELS - 1), F.floor(-F.log2((F.pmod("_group", F.lit(1 << 20)) + 1) / (1 << 20))))
    kind = F.least(F.lit(CLASSES - 1), F.greatest(F.lit(0), F.floor((F.log2("size") - 8) / 2)))
    cell = (level * CLASSES + kind) * CELLS + F.pmod(F.xxhash64("_group"), F.lit(CELLS))
    item = F.coalesce(F.col("_first") + F.pmod(F.xxhash64("id"), F.col("_parts")), cell).cast("long")
    rows = rows.join(F.broadcast(known), "_group", "left").withColumn("_item", item)
    items = rows.groupBy("_item").agg(*sums).collect()
    demand = np.array([r[1:] for r in items]).reshape(-1, 3) / total
    placed = spark.createDataFrame([(r["_item"], int(s)) for r, s in zip(items, place(demand, shards, weights))], "_item long, shard int")
    dealt = rows.join(F.broadcast(placed), "_item").select("id", "size", "text_crc32", "tokens", "shard")
    return numbered(with_local_ranks(dealt, "shard", "shards"), "shard", "slot").withColumnRenamed("id", id_col)
