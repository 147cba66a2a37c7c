"""Named jobs over a folder of corpus tables, each (spark, data_dir) -> DataFrame.

They read ``documents`` (doc_id, text), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
Tokenizer files are taken from ``tokenizers``, by default the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import alignment, decontamination, licenses, mixing, near_duplicates as near, nearest as top, packing, quality, secrets, sharding, token_counts, token_files, whitening
from sluice.workspace import new_workdir, table


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents dealt to 40 shards of nearly equal size: doc_id, size,
    text_crc32, law, shard, slot, grown_shard (null: adding a shard deals all
    documents anew) and tokens."""
    dealt = sharding.balanced_shards(table(spark, data_dir, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "tokens")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked when they share 85% of their runs of three words:
    doc_id, n_shingles, component_id and kept."""
    return near.near_duplicates(table(spark, data_dir, "documents"), size=3, percent=85)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels:
    doc_id, held_out, score and predicted."""
    docs = table(spark, data_dir, "documents")
    model = quality.train(docs, table(spark, data_dir, "labels"))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", quality.held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: doc_id, n_assign, n_access, n_hex,
    base_sha256 and spans."""
    docs = table(spark, data_dir, "documents")
    return secrets.find_secrets(docs, secrets.train(docs))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document: doc_id, n_bytes, n_tokens and over_limit."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document; see
    ``sluice.llm.licenses.find_licenses``."""
    return licenses.find_licenses(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, coverage,
    start_word, end_word and changed."""
    return decontamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def token_file_index(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document's tokens as coded blocks and read them back:
    doc_id, start, n_tokens and ids_crc32."""
    path = new_workdir(spark, "token-files")
    token_files.write_tokens(table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json", tokenizers), end_id=1)
    return token_files.read_tokens(spark, path)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Documents packed into sequences of 1024 tokens: doc_id, piece, start,
    length, ids_crc32, sequence_id and offset."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others:
    query_id, rank, vec_id and score."""
    return top.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents mixed so that their sources share the words by the weights 1,
    2 and 3 in turn: doc_id, size, source_size, target, taken, copies and rate."""
    return mixing.mix_sources(table(spark, data_dir, "documents"))


def token_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens by a byte-level and a sentence-piece tokenizer,
    aligned by their bytes: doc_id, n_a, n_b, n_groups, n_links, n_best,
    count_sum and groups_sha256."""
    return alignment.align_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers), tokenizer_file("piece_bpe_32k.model", tokenizers))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four directions of most variance: vec_id,
    component, n, deviation, whitened, explained and identity_error."""
    return whitening.whiten(table(spark, data_dir, "embeddings"))
