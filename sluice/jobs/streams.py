"""Continuous and incremental loads of person records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.jobs.common import PERSON_SCHEMA, STANDARD_ERRORS_SQL, STANDARD_PASS_SQL, STANDARD_RULES, person_raw
from sluice.plans.incremental import IncrementalLoad
from sluice.streaming.ingest import latest_counts, read_stream, start_reject_counts
from sluice.workspace import new_workdir, table

# Share of the listed batches that batch_append_restart loads before its stop.
FIRST_RUN = 0.4


def streaming_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """person_raw read as a stream: running counts of records read and
    rejected per UTC event hour, late records counted in their own hour."""
    out = new_workdir(spark, "streaming_reject_counts")
    stream = read_stream(spark, f"{data_dir.rstrip('/')}/person_raw.parquet", "parquet", PERSON_SCHEMA)
    query = start_reject_counts(spark, stream, STANDARD_RULES, "event_ts", f"{out}/counts", f"{out}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return latest_counts(spark, f"{out}/counts").select("hour_start", "input_rows", "rejected_rows")


STREAMING_REJECT_COUNTS_SQL = f"""
SELECT date_trunc('hour', event_ts) AS hour_start, count(*) AS input_rows,
       CAST(sum(CASE WHEN {STANDARD_PASS_SQL} THEN 0 ELSE 1 END) AS BIGINT) AS rejected_rows
FROM person_raw WHERE event_ts IS NOT NULL GROUP BY 1
"""


class Stopped(RuntimeError):
    """Ends a run before it publishes its batches."""


def batch_append_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing batches validated in arrival order and appended to an accepted
    and a quarantine table.  The first run loads some of them, the second is
    stopped with its rows written but not published, and a new load resumes
    where the first one ended.  Per row: batch_id, record_id, outcome and
    errors."""
    out = new_workdir(spark, "batch_append_restart")
    batches = table(spark, data_dir, "landing_batches")

    def load(**options) -> IncrementalLoad:
        return IncrementalLoad(spark, person_raw(spark, data_dir), batches, STANDARD_RULES, out, **options)

    def stop(batch_ids: list[int]) -> None:
        raise Stopped(f"stopped before publishing {len(batch_ids)} batches")

    first = load(group_size=1 + int(FIRST_RUN * batches.count()))
    first.run_once()
    try:
        first.run_once(audit=stop)
    except Stopped:
        pass
    resumed = load()
    resumed.run()
    return resumed.outcomes()


BATCH_APPEND_RESTART_SQL = f"""
SELECT p.batch_id, p.record_id, CASE WHEN {STANDARD_PASS_SQL} THEN 'ok' ELSE 'ko' END AS outcome,
       {STANDARD_ERRORS_SQL} AS errors
FROM person_raw p WHERE p.batch_id IN (SELECT batch_id FROM landing_batches)
"""


def redelivery_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files loaded so that a file delivered again replaces all that its
    earlier deliveries left in both outputs.  First deliveries are loaded
    first, then all others.  Per row of a file's last delivery: file_path,
    attempt, batch_id, record_id, outcome and errors."""
    out = new_workdir(spark, "redelivery_replace")
    batches = table(spark, data_dir, "landing_batches")
    for landed in (batches.where("attempt = 1"), batches):
        load = IncrementalLoad(spark, person_raw(spark, data_dir), landed, STANDARD_RULES, out, key="file_path", newest=["attempt", "landed_at", "batch_id"])
        load.run()
    return load.outcomes(["file_path", "attempt", "batch_id", "record_id", "outcome", "errors"])


REDELIVERY_REPLACE_SQL = f"""
WITH last AS (
  SELECT * FROM landing_batches
  QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY attempt DESC, landed_at DESC, batch_id DESC) = 1)
SELECT b.file_path, b.attempt, p.batch_id, p.record_id, CASE WHEN {STANDARD_PASS_SQL} THEN 'ok' ELSE 'ko' END AS outcome,
       {STANDARD_ERRORS_SQL} AS errors
FROM person_raw p JOIN last b ON p.batch_id = b.batch_id
"""
