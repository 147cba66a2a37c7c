"""Validation against reference tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.catalog import RULE, Catalog, CatalogEntry
from sluice.jobs.common import STANDARD_ERRORS_SQL, STANDARD_RULES, person_raw
from sluice.operators.lookup import with_lookup_flag
from sluice.operators.validate import plan
from sluice.workspace import table

# The office code as it should be written: trimmed and upper case.
OFFICE_CODE = "upper(trim(office))"

# Rules that pass when a lookup flag is TRUE.
LOOKUP_RULES = [
    CatalogEntry("knownOffice", RULE, "field1", description="office code is in the office table"),
    CatalogEntry("activeOffice", RULE, "field1", description="office is still open"),
]


def office_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person records validated in two steps: the standard rules, then the
    normalised office code looked up in the offices table (known, and still
    active).  The office table is small and fixed, so it is broadcast after
    its size is counted; the hot office code never causes a shuffle."""
    offices = table(spark, data_dir, "offices")
    people = with_lookup_flag(person_raw(spark, data_dir), OFFICE_CODE, offices, "office_code", "office_known")
    people = with_lookup_flag(people, OFFICE_CODE, offices.filter(F.col("is_active")), "office_code", "office_active")
    lookups = [
        {"field": "office_known", "validations": ["knownOffice"]},
        {"field": "office_active", "validations": ["activeOffice"]},
    ]
    v = plan(people, [STANDARD_RULES, lookups], Catalog().extend(LOOKUP_RULES))
    return v.outcomes().select(
        "record_id",
        "batch_id",
        "office",
        F.expr(OFFICE_CODE).alias("office_code"),
        "office_known",
        "office_active",
        "outcome",
        "failed_step",
        "errors",
    )


OFFICE_REFERENCE_CHECK_SQL = f"""
WITH f AS (
  SELECT record_id, batch_id, office, age, upper(trim(office)) AS office_code,
         CASE WHEN office IS NULL THEN NULL
              ELSE upper(trim(office)) IN (SELECT office_code FROM offices) END AS office_known,
         CASE WHEN office IS NULL THEN NULL
              ELSE upper(trim(office)) IN (SELECT office_code FROM offices WHERE is_active) END AS office_active
  FROM person_raw),
e AS (
  SELECT *, {STANDARD_ERRORS_SQL} AS e1,
         list_concat(CASE WHEN office_known IS NOT TRUE THEN ['office_known: error validation knownOffice'] ELSE []::VARCHAR[] END,
                     CASE WHEN office_active IS NOT TRUE THEN ['office_active: error validation activeOffice'] ELSE []::VARCHAR[] END) AS e2
  FROM f)
SELECT record_id, batch_id, office, office_code, office_known, office_active,
       CASE WHEN len(e1) = 0 AND len(e2) = 0 THEN 'ok' ELSE 'ko' END AS outcome,
       CAST(CASE WHEN len(e1) > 0 THEN 1 WHEN len(e2) > 0 THEN 2 END AS INTEGER) AS failed_step,
       CASE WHEN len(e1) > 0 THEN e1 WHEN len(e2) > 0 THEN e2 ELSE []::VARCHAR[] END AS errors
FROM e
"""
