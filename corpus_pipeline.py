"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept: bad quality goes,
one document of every group of near-duplicates stays, documents with benchmark
items go, secrets are masked, and the rest is packed into sequences.  Every
stage's result is written to the shared work folder before the next one reads
it.

    run(spark, "/data/corpus")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import decontamination, near_duplicates, packing, quality, secrets
from sluice.llm.jobs import tokenizer_file
from sluice.llm.membership import by_likelihood
from sluice.llm.storage import stored
from sluice.workspace import table


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key of id and text, which also tells apart rows
    without an id or with a repeated one."""
    key = "_key"
    while key.lower() in (c.lower() for c in docs.columns):
        key += "_"
    return docs.withColumn(key, F.xxhash64("doc_id", "text")), key


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train(docs, table(spark, data_dir, "labels"))
    scored = quality.score_quality(docs.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns))), model, f"c{docs.columns.index('text')}")
    return scored.where("score >= 0.5").drop("score").toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    keyed, key = _keyed(docs)
    found = near_duplicates.near_duplicates(keyed.select(key, "text"), id_col=key)
    groups = found.groupBy(key).agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("copies"))
    groups = stored(groups.where("not kept or copies > 1"), "duplicate-keys")
    likely, others = by_likelihood(keyed, key, groups.select(key))
    single = others.unionByName(likely.join(groups, key, "left_anti"))
    # rows that equal a kept one in id and text
    repeated = likely.join(groups.where("kept").select(key), key, "left_semi").dropDuplicates([key])
    return single.unionByName(repeated).drop(key)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    keyed, key = _keyed(docs)
    leaks = decontamination.find_leaks(keyed.select(key, "text"), table(spark, data_dir, "benchmark"), id_col=key)
    return keyed.join(leaks.select(key).distinct(), key, "left_anti").drop(key)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts and count their characters again."""
    clean = secrets.redact_secrets(docs, secrets.train(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens, with the token ids."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
