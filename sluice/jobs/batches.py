"""Landing batches judged as a whole, and what became of rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.jobs.common import STANDARD_ERRORS_SQL, STANDARD_PASS_SQL, STANDARD_RULES, person_raw
from sluice.operators.validate import plan
from sluice.workspace import new_workdir, now_utc, table

REJECT_LIMIT = 17  # percent of a batch's rows


def batch_reject_limit(spark: SparkSession, data_dir: str, percent: int = REJECT_LIMIT) -> DataFrame:
    """Hold back every batch of which more than ``percent`` of the rows fail a
    rule.  All its rows go to an output of their own; the other batches load as
    usual.  Counts per batch are joined back, so a large batch stays spread over
    tasks.  Per row: batch_id, record_id, destination and errors."""
    out = new_workdir(spark, "batch_reject_limit")
    judged = plan(person_raw(spark, data_dir), STANDARD_RULES).outcomes().drop("failed_step")
    failed = F.count(F.when(F.col("outcome") == "ko", 1))
    held = judged.groupBy("batch_id").agg((100 * failed > percent * F.count(F.lit(1))).alias("held"))
    place = F.when(F.col("held"), "held").when(F.col("outcome") == "ok", "accepted").otherwise("quarantine")
    routed = judged.join(held, "batch_id").withColumn("destination", place).withColumn("dt", F.lit(now_utc())).drop("held", "outcome")
    routed.write.partitionBy("destination").parquet(out)
    return spark.read.schema(routed.schema).parquet(out).select("batch_id", "record_id", "destination", "errors")


BATCH_REJECT_LIMIT_SQL = f"""
SELECT batch_id, record_id,
       CASE WHEN 100 * count(*) FILTER (WHERE NOT {STANDARD_PASS_SQL}) OVER (PARTITION BY batch_id) > {REJECT_LIMIT} * count(*) OVER (PARTITION BY batch_id) THEN 'held'
            WHEN {STANDARD_PASS_SQL} THEN 'accepted' ELSE 'quarantine' END AS destination,
       {STANDARD_ERRORS_SQL} AS errors
FROM person_raw
"""


def quarantine_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every record that was ever rejected: how often and why, when first,
    and when a later batch brought an accepted version."""
    landed = table(spark, data_dir, "landing_batches").select("batch_id", "landed_at")
    checks = plan(person_raw(spark, data_dir), STANDARD_RULES)
    rows = checks.outcomes().join(landed, "batch_id").select("record_id", "outcome", "errors", "landed_at")
    ko = F.col("outcome") == "ko"
    messages = [F.max(F.array_contains("errors", c.message)).alias(f"m{i}") for i, c in enumerate(checks.checks)]
    # one row per record and landing moment is all that the second step needs
    moments = rows.groupBy("record_id", "landed_at").agg(F.count(F.when(ko, 1)).alias("rejected"), F.max(~ko).alias("accepted"), *messages)
    first = moments.where("rejected > 0").groupBy("record_id").agg(F.sum("rejected").alias("rejected_rows"), F.min("landed_at").alias("rejected_at"), *(F.max(f"m{i}").alias(f"m{i}") for i in range(len(messages))))
    good = moments.where("accepted").select(F.col("record_id").alias("of"), F.col("landed_at").alias("at"))
    later = first.join(good, F.col("record_id").eqNullSafe(F.col("of")) & (F.col("at") > F.col("rejected_at")), "left")
    kept = ["record_id", "rejected_rows", "rejected_at", *(f"m{i}" for i in range(len(messages)))]
    done = later.groupBy(*kept).agg(F.min("at").alias("corrected_at"))
    errors = F.array_compact(F.array(*(F.when(F.col(f"m{i}"), c.message) for i, c in enumerate(checks.checks))))
    hours = (F.unix_micros("corrected_at") - F.unix_micros("rejected_at")) / 3.6e9
    return done.select("record_id", "rejected_rows", errors.alias("errors"), "rejected_at", "corrected_at", hours.alias("hours_open"))


QUARANTINE_RESOLUTION_SQL = f"""
WITH rows AS (SELECT p.*, b.landed_at, {STANDARD_PASS_SQL} AS ok FROM person_raw p JOIN landing_batches b ON p.batch_id = b.batch_id),
ko AS (
  SELECT record_id, count(*) AS rejected_rows, min(landed_at) AS rejected_at,
         list_concat(CASE WHEN bool_or((office <> '') IS NOT TRUE) THEN ['office: error validation notEmpty'] ELSE []::VARCHAR[] END,
                     CASE WHEN bool_or(age IS NULL) THEN ['age: error validation notNull'] ELSE []::VARCHAR[] END) AS errors
  FROM rows WHERE NOT ok GROUP BY record_id),
done AS (SELECT ko.record_id, min(r.landed_at) AS corrected_at FROM ko JOIN rows r ON r.record_id = ko.record_id AND r.ok AND r.landed_at > ko.rejected_at GROUP BY 1)
SELECT ko.record_id, rejected_rows, errors, rejected_at, corrected_at,
       (epoch_us(corrected_at) - epoch_us(rejected_at)) / 3.6e9 AS hours_open
FROM ko LEFT JOIN done ON ko.record_id = done.record_id
"""
