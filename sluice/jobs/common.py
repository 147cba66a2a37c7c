"""Definitions shared by the person-record jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.workspace import table

# The standard rules of the person dataflow, in declared order.
STANDARD_RULES = [
    {"field": "office", "validations": ["notEmpty"]},
    {"field": "age", "validations": ["notNull"]},
]

# person_raw's columns in table order.
PERSON_COLUMNS = [
    "record_id",
    "batch_id",
    "event_ts",
    "name",
    "age",
    "office",
    "email",
    "phones",
    "address",
    "salary",
    "bonus",
    "status",
    "notes",
]

# The flat (atomic) columns, which every file format can carry.
PERSON_FLAT_COLUMNS = ["record_id", "batch_id", "name", "age", "office", "email", "salary", "bonus", "status"]

PERSON_SCHEMA = (
    "record_id bigint, batch_id bigint, event_ts timestamp, name string, age bigint, office string, "
    "email string, phones array<string>, "
    "address struct<street:string,city:string,zip:string,country:string>, "
    "salary double, bonus double, status string, notes string"
)


def person_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "person_raw")


# DuckDB text of the standard error list, used by the DuckDB SQL of the jobs.
STANDARD_ERRORS_SQL = (
    "list_concat("
    "CASE WHEN (office <> '') IS NOT TRUE THEN ['office: error validation notEmpty'] ELSE []::VARCHAR[] END, "
    "CASE WHEN age IS NULL THEN ['age: error validation notNull'] ELSE []::VARCHAR[] END)"
)
STANDARD_PASS_SQL = "coalesce(office <> '' AND age IS NOT NULL, false)"

# Reader and writer options for person records as semicolon-separated CSV:
# a header line, '\N' for null so that '' stays an empty string, quotes
# doubled inside quoted values, spaces kept, and quoted line breaks allowed.
PERSON_CSV_OPTIONS = {
    "header": True,
    "sep": ";",
    "nullValue": "\\N",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

PERSON_FLAT_SCHEMA = (
    "record_id bigint, batch_id bigint, name string, age bigint, office string, email string, "
    "salary double, bonus double, status string"
)

# How sign-up lines are declared when read from landed JSON-lines files.
SIGNUP_SCHEMA = "name string, age bigint, office string"
SIGNUP_ADDRESS_SCHEMA = "name string, age bigint, office string, address struct<city:string,zip:string>"

# Timestamps with microseconds and zone offset, for JSON that keeps them exact.
MICROS_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
