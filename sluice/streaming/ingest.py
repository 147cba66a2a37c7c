"""Continuous validation of landing files with Structured Streaming.

``start_ingest`` reads a landing folder as a stream and, per micro-batch,
applies the dataflow's validation: accepted rows (stamped with the
micro-batch's processing time) and quarantined rows (with the time and the
error list) are written to their own datasets.

Exactly once.  Progress lives in the checkpoint folder.  Each micro-batch
writes its rows into a folder named after its epoch id with overwrite mode,
so when a micro-batch is replayed after a failure (same files, same epoch)
its output replaces the partial one instead of being appended twice.  A
micro-batch whose input holds malformed records raises before writing, which
stops the stream with that epoch uncommitted.

``start_dataflow_stream`` does the same for any one-source dataflow spec:
rules, derivations and sinks with their formats and options, each sink
writing a folder per epoch under its target.

``start_reject_counts`` keeps running counts of records read and rejected
per event hour.  It is a stateful streaming aggregation without a
watermark, so rows arriving days late still update their hour; the state
holds one row per event hour, so it grows with the time span covered, not
with the number of records, and is checkpointed with the stream.
"""

from __future__ import annotations

import datetime as _dt
from typing import Any, Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from sluice.functions.catalog import Catalog
from sluice.operators.validate import DEFAULT_DT, DEFAULT_ERRORS, plan
from sluice.sinks import fs
from sluice.sources.read import CorruptSourceError, DEFAULT_CORRUPT, normalized_options

EPOCH_COLUMN = "epoch"

# Files read per micro-batch unless the caller says otherwise: it bounds
# the micro-batch that foreachBatch holds while writing both outputs.
MAX_FILES_PER_TRIGGER = 1000


def read_stream(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema: str | StructType,
    options: Mapping[str, Any] | None = None,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    corrupt_col: str | None = None,
) -> DataFrame:
    """A file stream over a landing folder, with a declared schema (file
    streams cannot infer one).  Text formats get the corrupt-record column.
    A path naming a single file streams that file from its folder."""
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    opts = normalized_options(options)
    if corrupt_col and corrupt_col not in struct.fieldNames():
        struct = StructType(struct.fields + [StructField(corrupt_col, StringType(), True)])
        opts.setdefault("columnNameOfCorruptRecord", corrupt_col)
    reader = spark.readStream.format(fmt.lower()).schema(struct).options(**opts)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fs.is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def start_ingest(
    spark: SparkSession,
    stream: DataFrame,
    validations: Sequence[Mapping[str, Any]] | Sequence[Sequence[Mapping[str, Any]]],
    out_dir: str,
    checkpoint: str,
    catalog: Catalog | None = None,
    out_format: str = "parquet",
    corrupt_col: str | None = None,
    available_now: bool = True,
    dt_col: str = DEFAULT_DT,
    errors_col: str = DEFAULT_ERRORS,
) -> StreamingQuery:
    """Start validating ``stream`` into ``<out_dir>/accepted`` and
    ``<out_dir>/quarantine``.  With ``available_now`` the query processes
    what has landed and stops; otherwise it keeps running."""
    catalog = catalog or Catalog()

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        run_ts = _dt.datetime.now(_dt.timezone.utc)
        df = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if corrupt_col and corrupt_col in df.columns:
                bad = df.filter(F.col(corrupt_col).isNotNull()).count()
                if bad:
                    raise CorruptSourceError(f"micro-batch {epoch_id} has {bad} malformed record(s)")
                df = df.drop(corrupt_col)
            v = plan(df, validations, catalog, run_ts)
            accepted = v.accepted().withColumn(dt_col, F.lit(run_ts))
            rejected = v.rejected(run_ts, dt_col, errors_col)
            for name, out in (("accepted", accepted), ("quarantine", rejected)):
                out.write.mode("overwrite").format(out_format).save(f"{out_dir}/{name}/{EPOCH_COLUMN}={epoch_id}")
        finally:
            df.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_dataflow_stream(
    spark: SparkSession,
    flow: Mapping[str, Any],
    stream: DataFrame,
    checkpoint: str,
    catalog: Catalog | None = None,
    corrupt_col: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Run a one-source dataflow spec on every micro-batch of ``stream``.

    The spec is checked once, before the stream starts.  Each micro-batch
    runs the flow with its own run time; every sink writes into
    ``<target>/epoch=<id>`` with overwrite mode, so a replayed micro-batch
    replaces its own output and the target reads back as one table holding
    every micro-batch.  Malformed records stop the stream before that
    micro-batch writes anything.
    """
    from sluice.plans.dataflow import Dataflow, SpecError

    if len(flow.get("sources", [])) != 1:
        raise SpecError("a streaming dataflow reads exactly one source")
    name = flow["sources"][0]["name"]
    Dataflow(spark, flow, catalog, sources={name: stream})  # preflight

    def run_batch(batch: DataFrame, epoch_id: int) -> None:
        df = batch
        if corrupt_col and corrupt_col in df.columns:
            bad = df.filter(F.col(corrupt_col).isNotNull()).count()
            if bad:
                raise CorruptSourceError(f"micro-batch {epoch_id} has {bad} malformed record(s)")
            df = df.drop(corrupt_col)
        run_ts = _dt.datetime.now(_dt.timezone.utc)
        Dataflow(spark, flow, catalog, run_ts, sources={name: df}, part=f"{EPOCH_COLUMN}={epoch_id}").run()

    writer = stream.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested(spark: SparkSession, out_dir: str, name: str, out_format: str = "parquet") -> DataFrame:
    """Rows written so far to ``accepted`` or ``quarantine``."""
    return spark.read.format(out_format).load(f"{out_dir}/{name}")


def start_reject_counts(
    spark: SparkSession,
    stream: DataFrame,
    validations: Sequence[Mapping[str, Any]],
    time_col: str,
    out_dir: str,
    checkpoint: str,
    catalog: Catalog | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running counts per UTC hour of ``time_col``: rows read and rows
    rejected.  After each micro-batch the whole (small) count table is
    written to ``<out_dir>/epoch=<id>``; the latest epoch holds the answer."""
    v = plan(stream, validations, catalog or Catalog())
    micros_per_hour = 3_600_000_000
    hour = F.timestamp_micros(F.floor(F.unix_micros(F.col(time_col)) / micros_per_hour) * micros_per_hour)
    marked = v.annotated("__failed", "__errors").filter(F.col(time_col).isNotNull())
    counts = marked.groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.sum(F.col("__failed").isNotNull().cast("long")).alias("rejected_rows"),
    )

    def write_snapshot(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/{EPOCH_COLUMN}={epoch_id}")

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_snapshot).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The count table of the latest micro-batch."""
    snaps = spark.read.parquet(out_dir)
    last = snaps.agg(F.max(EPOCH_COLUMN).alias(EPOCH_COLUMN))
    return snaps.join(last, EPOCH_COLUMN).drop(EPOCH_COLUMN)


__all__ = [
    "DEFAULT_CORRUPT",
    "ingested",
    "latest_counts",
    "read_stream",
    "start_dataflow_stream",
    "start_ingest",
    "start_reject_counts",
]
