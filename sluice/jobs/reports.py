"""Quarantine reports and metadata-driven validation over person records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.jobs.common import STANDARD_PASS_SQL, STANDARD_RULES, person_raw
from sluice.operators.reports import approx_distinct_by_message, column_profile as profile, message_counts, reject_rate_by
from sluice.operators.validate import Validation, plan
from sluice.plans.metadata import flows_from_rows
from sluice.workspace import bounded_rows, load_catalog, now_utc, table


def metadata_validation(spark: SparkSession, data_dir: str, flow_name: str) -> Validation:
    """The staged validation of one flow declared in field_rules, over all
    person_raw rows."""
    rows = bounded_rows(table(spark, data_dir, "field_rules"), "field_rules")
    flows = flows_from_rows([r.asDict() for r in rows])
    flow = flows[flow_name]
    catalog = load_catalog(spark, data_dir)
    flow.check_catalog(catalog)
    df = table(spark, data_dir, flow.source_name)
    return plan(df, flow.steps, catalog, now_utc(), flow.step_numbers)


def rules_table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow people_strict from the rule tables: staged steps, rules in
    declared order, per-row outcome, rejecting step and messages."""
    v = metadata_validation(spark, data_dir, "people_strict")
    return v.outcomes().select("record_id", "batch_id", "outcome", "failed_step", "errors")


def reject_counts_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records each rule of people_strict rejected, with its step
    and its share of all input rows."""
    v = metadata_validation(spark, data_dir, "people_strict")
    step_of = {}
    for n, step in zip(v.step_numbers, v.steps):
        for c in step:
            step_of.setdefault(c.message, n)
    return message_counts(v.outcomes(), step_of)


def _standard_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan(person_raw(spark, data_dir), STANDARD_RULES).outcomes()


def reject_rate_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing batch of the person senders: rows read, accepted and
    quarantined, and the reject rate (NULL for an empty batch)."""
    rates = reject_rate_by(_standard_outcomes(spark, data_dir), "batch_id")
    batches = table(spark, data_dir, "landing_batches").filter(F.col("source_name") != "web_signups")
    joined = batches.join(rates, "batch_id", "left")
    return joined.select(
        "batch_id",
        "source_name",
        "landed_at",
        "attempt",
        F.coalesce("input_rows", F.lit(0)).cast("long").alias("input_rows"),
        F.coalesce("accepted_rows", F.lit(0)).cast("long").alias("accepted_rows"),
        F.coalesce("rejected_rows", F.lit(0)).cast("long").alias("rejected_rows"),
        "reject_rate",
    )


REJECT_RATE_BY_BATCH_SQL = f"""
WITH r AS (
  SELECT batch_id, count(*) AS n, sum(CASE WHEN {STANDARD_PASS_SQL} THEN 0 ELSE 1 END) AS ko
  FROM person_raw GROUP BY batch_id)
SELECT b.batch_id, b.source_name, b.landed_at, b.attempt,
       CAST(coalesce(r.n, 0) AS BIGINT) AS input_rows,
       CAST(coalesce(r.n - r.ko, 0) AS BIGINT) AS accepted_rows,
       CAST(coalesce(r.ko, 0) AS BIGINT) AS rejected_rows,
       CASE WHEN coalesce(r.n, 0) > 0 THEN r.ko / r.n END AS reject_rate
FROM landing_batches b LEFT JOIN r ON b.batch_id = r.batch_id
WHERE b.source_name <> 'web_signups'
"""


def reject_rate_by_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per office value exactly as landed (NULL included): rows read and
    rejected, exposing the skewed office distribution."""
    rates = reject_rate_by(_standard_outcomes(spark, data_dir), "office")
    return rates.select("office", "input_rows", "rejected_rows", "reject_rate")


REJECT_RATE_BY_OFFICE_SQL = f"""
SELECT office, count(*) AS input_rows,
       CAST(sum(CASE WHEN {STANDARD_PASS_SQL} THEN 0 ELSE 1 END) AS BIGINT) AS rejected_rows,
       sum(CASE WHEN {STANDARD_PASS_SQL} THEN 0 ELSE 1 END) / count(*) AS reject_rate
FROM person_raw GROUP BY office
"""

# The atomic columns of person_raw that the profile covers.
PROFILED_COLUMNS = ["event_ts", "name", "age", "office", "email", "salary", "bonus", "status", "notes", "record_id", "batch_id"]


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, empty strings and approximate distinct values per column, to
    choose rules."""
    return profile(person_raw(spark, data_dir), PROFILED_COLUMNS)


def approx_distinct_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per failure message: rejected rows and approximately how many
    distinct record ids they hold."""
    rejected = plan(person_raw(spark, data_dir), STANDARD_RULES).rejected(now_utc())
    return approx_distinct_by_message(rejected, "record_id", "arraycoderrorbyfield")





def _flag(cond: str, message: str) -> str:
    return f"CASE WHEN ({cond}) IS NOT TRUE THEN ['{message}'] ELSE []::VARCHAR[] END"


def _concat(parts: list[str]) -> str:
    out = parts[0]
    for p in parts[1:]:
        out = f"list_concat({out}, {p})"
    return out


# people_strict written out by hand: step 1 (validation) and step 2 (quality).
STRICT_STEP1_SQL = _concat(
    [
        _flag("office <> ''", "office: error validation notEmpty"),
        _flag("age IS NOT NULL", "age: error validation notNull"),
        _flag("regexp_matches(email, '^[^@ ]+@[^@ ]+[.][a-z]+$')", "email: error validation emailShape"),
        _flag("age BETWEEN 0 AND 120", "age: error validation ageInRange"),
    ]
)
STRICT_STEP2_SQL = _concat(
    [
        _flag("trim(name) <> ''", "name: error validation notBlank"),
        _flag("address.city IS NOT NULL", "address.city: error validation notNull"),
        _flag("trim(office) = upper(trim(trim(office)))", "trim(office): error validation upperCode"),
        _flag("length(name) >= 3", "name: error validation minLength"),
    ]
)
_STRICT_ROWS = f"""
SELECT record_id, batch_id,
       CASE WHEN len(e1) > 0 OR len(e2) > 0 THEN 'ko' ELSE 'ok' END AS outcome,
       CAST(CASE WHEN len(e1) > 0 THEN 1 WHEN len(e2) > 0 THEN 2 END AS INTEGER) AS failed_step,
       CASE WHEN len(e1) > 0 THEN e1 WHEN len(e2) > 0 THEN e2 ELSE []::VARCHAR[] END AS errors
FROM (SELECT record_id, batch_id, {STRICT_STEP1_SQL} AS e1, {STRICT_STEP2_SQL} AS e2 FROM person_raw)
"""

RULES_TABLE_VALIDATION_SQL = _STRICT_ROWS

REJECT_COUNTS_BY_RULE_SQL = f"""
SELECT message, CAST(min(failed_step) AS INTEGER) AS step_no, count(*) AS rows,
       count(*) / (SELECT count(*) FROM person_raw) AS share
FROM (SELECT unnest(errors) AS message, failed_step FROM ({_STRICT_ROWS}))
GROUP BY message
"""

COLUMN_PROFILE_EXACT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS null_count, "
    + (f"CAST(sum(CASE WHEN {c} = '' THEN 1 ELSE 0 END) AS BIGINT)" if c in ("name", "office", "email", "status", "notes") else "CAST(NULL AS BIGINT)")
    + f" AS empty_count, CAST(count(DISTINCT {c}) AS DOUBLE) AS distinct_exact FROM person_raw"
    for c in PROFILED_COLUMNS
)
