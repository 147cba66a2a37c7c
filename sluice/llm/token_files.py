"""Token ids of a corpus as compressed binary blocks, in order of document id.

``write_tokens`` makes a folder with two Parquet tables: ``blocks``, whose
``payload`` is a block coded by ``sluice.llm.rans`` with the ids and lengths of
its documents beside it, and ``frequencies``, the table that all blocks share.
A block holds whole documents and decodes on its own, so readers can split the
work anywhere.  Spark's writer commits the files, so a lost executor leaves no
partial block.

Null and empty texts hold the end id alone.  Documents with equal ids stay side
by side; nulls among the ids come first.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.batches import by_text_bytes, text_of
from sluice.llm.rans import Coder, scaled
from sluice.llm.storage import stored
from sluice.llm.tokens import encoder

BLOCK_TOKENS = 1 << 20


def token_blocks(docs: DataFrame, tokenizer: str, end_id: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Uncoded blocks of (doc_id, text) rows in order of doc_id: file and
    block number, the documents' ids and lengths, and the token ids.  The last
    row of a file has block -1 and the file's counts of its token ids."""

    def build(batches):
        table, part, number = encoder(tokenizer), TaskContext.get().partitionId(), 0
        counts = np.zeros(max(table.tokenizer.get_vocab_size(), end_id + 1), np.int64)
        width = "<u2" if len(counts) <= 1 << 16 else "<u4"
        names, sizes, tokens, held = [], [], [], 0

        def row(block, doc_ids, lengths, ids, total):
            columns = [pa.array([part], pa.int32()), pa.array([block], pa.int32()), doc_ids, lengths, pa.array([ids], pa.binary()), pa.array([total], pa.map_(pa.int32(), pa.int64()))]
            return pa.RecordBatch.from_arrays(columns, ["file", "block", "doc_ids", "lengths", "ids", "counts"])

        def flush():
            ids = np.concatenate(tokens)
            counts[:] += np.bincount(ids, minlength=len(counts))
            listed = pa.chunked_array(names).combine_chunks()
            return row(number, pa.ListArray.from_arrays([0, len(listed)], listed), pa.array([np.concatenate(sizes)]), ids.astype(width).tobytes(), None)

        for b in by_text_bytes(batches, "text", 3 * block_tokens):
            ids, lengths = table.encode(text_of(b, "text"))
            tokens.append(np.insert(ids, np.cumsum(lengths), end_id))
            sizes.append(lengths + 1)
            names.append(b.column("doc_id"))
            held += len(tokens[-1])
            if held >= block_tokens:
                yield flush()
                names, sizes, tokens, held, number = [], [], [], 0, number + 1
        if held:
            yield flush()
        yield row(-1, pa.array([None], pa.list_(kind)), pa.array([None], pa.list_(pa.int64())), None, [(i, int(counts[i])) for i in np.flatnonzero(counts).tolist()])

    from pyspark.sql.pandas.types import to_arrow_type

    field = docs.schema["doc_id"]
    kind = to_arrow_type(field.dataType)
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(build, f"file int, block int, doc_ids array<{field.dataType.simpleString()}>, lengths array<bigint>, ids binary, counts map<int,bigint>")


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize every document, append end_id, and write the coded blocks and
    their shared frequencies under path."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    blocks = stored(token_blocks(texts, tokenizer, end_id), "token-blocks")
    totals = blocks.where("block = -1").select(F.explode("counts").alias("token_id", "n"))
    totals = totals.groupBy("token_id").agg(F.sum("n").alias("n")).collect()  # one row per id of the vocabulary
    counts = np.zeros(1 + max((r["token_id"] for r in totals), default=0), np.int64)
    for r in totals:
        counts[r["token_id"]] = r["n"]
    freqs = scaled(counts)
    shared = docs.sparkSession.createDataFrame([(int(i), int(freqs[i]), int(counts[i])) for i in np.flatnonzero(freqs)], "token_id int, frequency int, n bigint")
    shared.coalesce(1).write.parquet(f"{path}/frequencies")

    def code(batches):
        coder = Coder(freqs)
        for b in batches:
            for k in range(b.num_rows):
                lengths = b.column("lengths")[k].values.to_numpy()
                raw = b.column("ids")[k].as_buffer()
                ids = np.frombuffer(raw, "<u2" if len(raw) == 2 * lengths.sum() else "<u4")
                one = b.slice(k, 1)
                columns = [one.column(c) for c in ("file", "block", "doc_ids", "lengths")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([len(ids)]), pa.array([coder.encode(ids)], pa.binary())], ["file", "block", "doc_ids", "lengths", "n_tokens", "payload"])

    full = blocks.where("block >= 0").drop("counts")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in full.schema if f.name != "ids")
    full.mapInArrow(code, f"{schema}, n_tokens bigint, payload binary").write.parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str, keep_ids: bool = False) -> DataFrame:
    """Decode a folder of ``write_tokens``: one row per document with doc_id,
    start (tokens of all documents before it), n_tokens, ids_crc32 (of the ids
    as little-endian 32-bit numbers) and, if asked for, the ids."""
    shared = spark.read.parquet(f"{path}/frequencies").collect()  # one row per id of the vocabulary
    freqs = np.zeros(1 + max((r["token_id"] for r in shared), default=0), np.int64)
    for r in shared:
        freqs[r["token_id"]] = r["frequency"]
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.select("file", "block", "n_tokens")
    files = sizes.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(before.orderBy("file")), F.lit(0)).alias("_before"))
    starts = sizes.join(files, "file").select("file", "block", (F.col("_before") + F.coalesce(F.sum("n_tokens").over(before.partitionBy("file").orderBy("block")), F.lit(0))).alias("_start"))

    def decode(batches):
        coder = Coder(freqs)
        for b in batches:
            for k in range(b.num_rows):
                ids = coder.decode(b.column("payload")[k].as_buffer()).astype("<u4")
                lengths = b.column("lengths")[k].values.to_numpy()
                ends = np.cumsum(lengths)
                raw = memoryview(ids.tobytes())
                parts = [raw[4 * a : 4 * e] for a, e in zip((ends - lengths).tolist(), ends.tolist())]
                columns = [b.column("doc_ids")[k].values, pa.array(ends - lengths), pa.array(lengths), pa.array(np.fromiter(map(zlib.crc32, parts), np.int64, len(parts)))]
                columns += [pa.array(np.full(len(parts), b.column(c)[k].as_py(), np.int32)) for c in ("file", "block")]
                if keep_ids:
                    columns.append(pa.array([np.frombuffer(p, "<u4").astype(np.int64) for p in parts], pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "file", "block"] + ["ids"] * keep_ids)

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint, file int, block int" + ", ids array<bigint>" * keep_ids
    found = blocks.select("file", "block", "doc_ids", "lengths", "payload").mapInArrow(decode, schema)
    rows = found.join(starts, ["file", "block"]).withColumn("start", F.col("start") + F.col("_start"))
    return rows.drop("file", "block", "_start")
