"""Replaying a quarantine after the rules change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.jobs.common import STANDARD_ERRORS_SQL, STANDARD_PASS_SQL, STANDARD_RULES
from sluice.jobs.flows import require_ok, written_targets, metadata_flows
from sluice.jobs.reports import STRICT_STEP1_SQL, STRICT_STEP2_SQL
from sluice.operators.validate import DEFAULT_DT, DEFAULT_ERRORS
from sluice.plans.dataflow import run_flow
from sluice.workspace import new_workdir


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict flow of the rule tables, then replay its quarantine
    under the standard rules.  Quarantined records that now pass are written
    to a released output, the others to a new quarantine.  The first run's
    messages travel with each record as an ordinary column, so repeated
    records never have to be matched again.  One row per quarantined record:
    its first messages, the replay outcome and the replay messages."""
    out = new_workdir(spark, "quarantine_replay")
    specs, catalog = metadata_flows(spark, data_dir, out)
    strict = next(s for s in specs if s["name"] == "people_strict")
    first = require_ok(run_flow(spark, strict, catalog=catalog))
    quarantined = written_targets(first, "raw-ko")[0].read(spark)
    records = quarantined.drop(DEFAULT_DT).withColumnRenamed(DEFAULT_ERRORS, "first_errors")
    replay = {
        "name": "replay",
        "sources": [{"name": "quarantined"}],
        "transformations": [
            {"name": "again", "type": "validate_fields", "params": {"input": "quarantined", "validations": STANDARD_RULES}}
        ],
        "sinks": [
            {"input": "again_ok", "name": "released", "paths": [f"{out}/replay"], "format": "PARQUET", "saveMode": "OVERWRITE"},
            {"input": "again_ko", "name": "raw-ko", "paths": [f"{out}/replay"], "format": "PARQUET", "saveMode": "OVERWRITE"},
        ],
    }
    second = require_ok(run_flow(spark, replay, catalog=catalog, sources={"quarantined": records}))
    released = written_targets(second, "released")[0].read(spark).select(
        "record_id",
        "batch_id",
        "first_errors",
        F.lit("ok").alias("replay_outcome"),
        F.array().cast("array<string>").alias("replay_errors"),
    )
    still = written_targets(second, "raw-ko")[0].read(spark).select(
        "record_id", "batch_id", "first_errors", F.lit("ko").alias("replay_outcome"), F.col(DEFAULT_ERRORS).alias("replay_errors")
    )
    return released.unionByName(still)


QUARANTINE_REPLAY_SQL = f"""
WITH s AS (
  SELECT record_id, batch_id, office, age, {STRICT_STEP1_SQL} AS e1, {STRICT_STEP2_SQL} AS e2 FROM person_raw)
SELECT record_id, batch_id,
       CASE WHEN len(e1) > 0 THEN e1 ELSE e2 END AS first_errors,
       CASE WHEN {STANDARD_PASS_SQL} THEN 'ok' ELSE 'ko' END AS replay_outcome,
       {STANDARD_ERRORS_SQL} AS replay_errors
FROM s WHERE len(e1) > 0 OR len(e2) > 0
"""
