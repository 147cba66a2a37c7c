"""Jobs that exercise sinks: formats, writer options, save modes, naming,
single-file output and file size limits.  Every job writes person records
under a fresh folder of the shared work root and reads them back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.jobs.common import PERSON_COLUMNS, STANDARD_RULES, person_raw
from sluice.jobs.flows import JSON_KEEP_NULLS, require_ok, written_targets, person_source, standard_flow
from sluice.operators.validate import plan
from sluice.plans.dataflow import run_flow
from sluice.sinks import fs
from sluice.sinks.write import write_target
from sluice.workspace import new_workdir, now_utc, table

# Sink formats as a spec writes them.
SINK_FORMATS = ["JSON", "PARQUET", "ORC"]


def sink_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records written by JSON, Parquet and ORC sinks and read back
    with the written schema."""
    out = new_workdir(spark, "sink_formats")
    flow = standard_flow("formats", person_source(data_dir), out, add_dt=False)
    ok = flow["sinks"][0]
    flow["sinks"] = [
        {**ok, "name": f"ok-{fmt.lower()}", "format": fmt, "options": JSON_KEEP_NULLS if fmt == "JSON" else {}}
        for fmt in SINK_FORMATS
    ] + flow["sinks"][1:]
    result = require_ok(run_flow(spark, flow))
    parts = []
    for fmt in SINK_FORMATS:
        for t in written_targets(result, f"ok-{fmt.lower()}"):
            parts.append(t.read(spark).select(F.lit(fmt.lower()).alias("format"), *PERSON_COLUMNS))
    return reduce(DataFrame.unionByName, parts)


_ACCEPTED = "office <> '' AND age IS NOT NULL"
SINK_FORMATS_SQL = " UNION ALL ".join(
    f"SELECT '{fmt}' AS format, record_id, batch_id, "
    + ("date_trunc('millisecond', event_ts)" if fmt == "json" else "event_ts")
    + f" AS event_ts, name, age, office, email, phones, address, salary, bonus, status, notes FROM person_raw WHERE {_ACCEPTED}"
    for fmt in ("json", "parquet", "orc")
)


def sink_options_null_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writer options reach the sink: with ignoreNullFields false every JSON
    line holds all fourteen keys, nulls written as explicit nulls."""
    out = new_workdir(spark, "sink_options_null_fields")
    flow = standard_flow("null_fields", person_source(data_dir), out)
    result = require_ok(run_flow(spark, flow, run_ts=now_utc()))
    target = written_targets(result, "raw-ok")[0]
    lines = spark.read.text(target.path)
    obj = F.from_json("value", "map<string,string>")
    return lines.select(obj.alias("m")).select(
        F.col("m")["record_id"].cast("long").alias("record_id"),
        F.size(F.map_keys("m")).cast("int").alias("n_keys"),
        F.size(F.filter(F.map_values("m"), lambda v: v.isNull())).cast("int").alias("null_keys"),
    )


SINK_OPTIONS_NULL_FIELDS_SQL = (
    "SELECT record_id, 14 AS n_keys, CAST("
    + " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in PERSON_COLUMNS)
    + f" AS INTEGER) AS null_keys FROM person_raw WHERE {_ACCEPTED}"
)

# Landing time splitting the first and the second write of save_modes.
SAVE_MODES_SPLIT = "2026-04-01 00:00:00"
SAVE_MODE_NAMES = ["overwrite", "append", "ignore", "error"]


def save_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save modes act on the real target: write A (accepted rows of batches
    landed before April 2026) to an empty target, then B (later batches) to
    the same target under each mode."""
    root = new_workdir(spark, "save_modes")
    accepted = plan(person_raw(spark, data_dir), STANDARD_RULES).accepted()
    landed = table(spark, data_dir, "landing_batches").select("batch_id", "landed_at")
    dated = accepted.join(landed, "batch_id").select(*PERSON_COLUMNS, "landed_at")
    split = F.col("landed_at") < F.expr(f"TIMESTAMP'{SAVE_MODES_SPLIT.replace(' ', 'T')}Z'")
    first = dated.filter(split).drop("landed_at")
    second = dated.filter(~split).drop("landed_at")
    parts = []
    for mode in SAVE_MODE_NAMES:
        sink = {"name": "people", "format": "PARQUET", "saveMode": mode}
        path = f"{root}/{mode}"
        first_out = write_target(spark, first, sink, path)
        try:
            outcome = write_target(spark, second, sink, path).outcome
        except Exception:  # the error mode refuses to write over the target
            outcome = "failed"
        back = spark.read.schema(first_out.schema).parquet(first_out.path)
        parts.append(back.groupBy().count().select(F.lit(mode).alias("mode"), F.lit(outcome).alias("second_write"), F.col("count").alias("rows_in_target")))
    return reduce(DataFrame.unionByName, parts)


SAVE_MODES_SQL = f"""
WITH d AS (
  SELECT b.landed_at < TIMESTAMPTZ '{SAVE_MODES_SPLIT}+00' AS early
  FROM person_raw p JOIN landing_batches b ON p.batch_id = b.batch_id WHERE p.{_ACCEPTED.replace(' AND ', ' AND p.')}),
c AS (SELECT count(*) FILTER (WHERE early) AS a, count(*) FILTER (WHERE NOT early) AS b FROM d)
SELECT 'overwrite' AS mode, 'done' AS second_write, b AS rows_in_target FROM c
UNION ALL SELECT 'append', 'done', a + b FROM c
UNION ALL SELECT 'ignore', 'skipped', a FROM c
UNION ALL SELECT 'error', 'failed', a FROM c
"""


def quarantine_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine sink writes each rejected record as a JSON line with
    explicit nulls, its run time and reasons; read back with its schema."""
    out = new_workdir(spark, "quarantine_sink")
    flow = standard_flow("quarantine", person_source(data_dir), out)
    result = require_ok(run_flow(spark, flow, run_ts=now_utc()))
    back = written_targets(result, "raw-ko")[0].read(spark)
    return back.select("record_id", "batch_id", "name", "age", "office", "dt", "arraycoderrorbyfield")


# The note left under the output path by named_output_single_file.
OTHER_FILE = "README.txt"


def named_output_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sink writes to '<path>/<name>.<format>', here compacted into one
    data file, and leaves an unrelated file under the path untouched."""
    root = new_workdir(spark, "named_output_single_file")
    other = f"{root}/{OTHER_FILE}"
    fs.write_text(spark, other, "files under this folder belong to other jobs\n")
    flow = standard_flow("single", person_source(data_dir), root, add_dt=False)
    flow["sinks"][0]["paths"] = [root]
    flow["sinks"][0]["singleFile"] = True
    result = require_ok(run_flow(spark, flow))
    target = written_targets(result, "raw-ok")[0]
    files = len(fs.data_files(spark, target.path))
    kept = fs.exists(spark, other)
    name = target.path.rstrip("/").split("/")[-1]
    return (
        target.read(spark)
        .groupBy()
        .count()
        .select(
            F.lit(name).alias("target_name"),
            F.lit(files).cast("int").alias("data_files"),
            F.col("count").alias("rows"),
            F.lit(kept).alias("other_file_kept"),
        )
    )


NAMED_OUTPUT_SINGLE_FILE_SQL = (
    f"SELECT 'raw-ok.json' AS target_name, 1 AS data_files, count(*) AS rows, true AS other_file_kept "
    f"FROM person_raw WHERE {_ACCEPTED}"
)


def csv_quarantine_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A CSV quarantine sink writes the error list as compact JSON text;
    read back as text columns."""
    out = new_workdir(spark, "csv_quarantine_errors")
    flow = standard_flow("csv_errors", person_source(data_dir), out, fmt="CSV", options={"header": True}, add_dt=False)
    flow["sinks"][0] = {**flow["sinks"][0], "format": "PARQUET", "options": {}}
    result = require_ok(run_flow(spark, flow))
    target = written_targets(result, "raw-ko")[0]
    back = spark.read.option("header", True).option("multiLine", True).csv(target.path)
    return back.select(
        F.col("record_id").cast("long").alias("record_id"),
        F.col("batch_id").cast("long").alias("batch_id"),
        "arraycoderrorbyfield",
    )


CSV_QUARANTINE_ERRORS_SQL = f"""
SELECT record_id, batch_id, CAST(to_json(e) AS VARCHAR) AS arraycoderrorbyfield
FROM (SELECT record_id, batch_id,
             list_concat(CASE WHEN (office <> '') IS NOT TRUE THEN ['office: error validation notEmpty'] ELSE []::VARCHAR[] END,
                         CASE WHEN age IS NULL THEN ['age: error validation notNull'] ELSE []::VARCHAR[] END) AS e
      FROM person_raw WHERE NOT coalesce({_ACCEPTED}, false))
"""

# The writer's limit of records per file in max_records_per_file.
RECORDS_PER_FILE = 1000


def max_records_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Parquet sink with maxRecordsPerFile splits its output into files of
    at most that many rows without losing any row."""
    out = new_workdir(spark, "max_records_per_file")
    sink = {"name": "people", "format": "PARQUET", "saveMode": "overwrite", "options": {"maxRecordsPerFile": RECORDS_PER_FILE}}
    target = write_target(spark, person_raw(spark, data_dir), sink, out)
    back = spark.read.parquet(target.path).select(F.col("_metadata.file_path").alias("file"))
    per_file = back.groupBy("file").agg(F.count(F.lit(1)).alias("n"))
    return per_file.agg(
        F.sum("n").cast("long").alias("rows_read"),
        F.count(F.lit(1)).cast("long").alias("files"),
        F.max("n").cast("long").alias("max_rows_per_file"),
    )
