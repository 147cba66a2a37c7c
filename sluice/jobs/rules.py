"""Jobs that judge person records with rules and report verdicts per row.

Each job is one projection (and at most one filter) over ``person_raw``: no
shuffle, whole-stage code generation, and filters that reach the Parquet
scan.  The ``*_SQL`` constants state the same results in DuckDB SQL over the
same tables and are used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.jobs.common import STANDARD_ERRORS_SQL, STANDARD_PASS_SQL, STANDARD_RULES, person_raw
from sluice.operators.validate import plan, plan_step
from sluice.workspace import load_catalog, now_utc


def _single_rule(spark: SparkSession, data_dir: str, field: str, rule: str, keep: list[str]) -> DataFrame:
    df = person_raw(spark, data_dir)
    (check,) = plan_step(df, [{"field": field, "validations": [rule]}])
    return df.select(*keep, F.coalesce(check.verdict, F.lit(False)).alias("passed"))


def rule_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """notNull on age: presence only, so 0, -1 and 999 pass."""
    return _single_rule(spark, data_dir, "age", "notNull", ["record_id", "batch_id", "age"])


RULE_NOT_NULL_SQL = "SELECT record_id, batch_id, age, age IS NOT NULL AS passed FROM person_raw"


def rule_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """notEmpty on office: NULL and '' fail, anything else (' ', padded,
    lower case, unknown codes) passes."""
    return _single_rule(spark, data_dir, "office", "notEmpty", ["record_id", "batch_id", "office"])


RULE_NOT_EMPTY_SQL = (
    "SELECT record_id, batch_id, office, coalesce(office <> '', false) AS passed FROM person_raw"
)


def rule_not_empty_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """notEmpty on number and time columns judges their text form: every
    present value passes, in ANSI and non-ANSI sessions alike."""
    df = person_raw(spark, data_dir)
    checks = plan_step(
        df,
        [
            {"field": "age", "validations": ["notEmpty"]},
            {"field": "salary", "validations": ["notEmpty"]},
            {"field": "event_ts", "validations": ["notEmpty"]},
        ],
    )
    names = ["age_ok", "salary_ok", "event_ts_ok"]
    return df.select(
        "record_id", "batch_id", *[F.coalesce(c.verdict, F.lit(False)).alias(n) for c, n in zip(checks, names)]
    )


RULE_NOT_EMPTY_NUMERIC_SQL = (
    "SELECT record_id, batch_id, age IS NOT NULL AS age_ok, salary IS NOT NULL AS salary_ok, "
    "event_ts IS NOT NULL AS event_ts_ok FROM person_raw"
)

# The standard rules with notEmpty on office declared a second time.
ERROR_LIST_RULES = STANDARD_RULES + [{"field": "office", "validations": ["notEmpty"]}]


def error_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with its failure messages, in order of first
    declaration; a (field, rule) declared twice is reported once."""
    df = person_raw(spark, data_dir)
    v = plan(df, ERROR_LIST_RULES)
    return v.annotated().select("record_id", "batch_id", "errors")


ERROR_LIST_SQL = f"SELECT record_id, batch_id, {STANDARD_ERRORS_SQL} AS errors FROM person_raw"


def accepted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records passing every standard rule, in the input's own schema."""
    return plan(person_raw(spark, data_dir), STANDARD_RULES).accepted()


ACCEPTED_ROWS_SQL = "SELECT * FROM person_raw WHERE office <> '' AND age IS NOT NULL"


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table: each failing record once, with the run time
    and its messages in declared order."""
    return plan(person_raw(spark, data_dir), STANDARD_RULES).rejected(now_utc())


def nested_field_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """notNull aimed at a struct member by its dotted path."""
    df = person_raw(spark, data_dir)
    v = plan(df, [{"field": "address.city", "validations": ["notNull"]}])
    a = v.annotated()
    return a.select("record_id", "batch_id", F.col("failed_step").isNull().alias("passed"), "errors")


NESTED_FIELD_RULE_SQL = (
    "SELECT record_id, batch_id, address.city IS NOT NULL AS passed, "
    "CASE WHEN address.city IS NULL THEN ['address.city: error validation notNull'] ELSE []::VARCHAR[] END AS errors "
    "FROM person_raw"
)


def computed_field_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """notEmpty aimed at an expression: the trimmed office, so blank codes
    fail.  trim removes spaces only; a no-break space is kept."""
    df = person_raw(spark, data_dir)
    v = plan(df, [{"field": "trim(office)", "validations": ["notEmpty"]}])
    a = v.annotated()
    return a.select("record_id", "batch_id", "office", F.col("failed_step").isNull().alias("passed"), "errors")


COMPUTED_FIELD_RULE_SQL = (
    "SELECT record_id, batch_id, office, coalesce(trim(office) <> '', false) AS passed, "
    "CASE WHEN coalesce(trim(office) <> '', false) THEN []::VARCHAR[] "
    "ELSE ['trim(office): error validation notEmpty'] END AS errors FROM person_raw"
)

# notNull on every column, then notEmpty on the text columns.
WIDE_RULES = [
    {"field": c, "validations": ["notNull"]}
    for c in ["event_ts", "name", "age", "office", "email", "phones", "address", "salary", "bonus", "status", "notes"]
] + [{"field": c, "validations": ["notEmpty"]} for c in ["name", "office", "email", "status", "notes"]]


def wide_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """A wide quality gate: sixteen rules over every column, all failures
    reported per record."""
    df = person_raw(spark, data_dir)
    a = plan(df, WIDE_RULES).annotated()
    return a.select("record_id", "batch_id", F.size("errors").cast("int").alias("n_errors"), "errors")


def _wide_sql() -> str:
    parts = []
    for r in WIDE_RULES:
        c = r["field"]
        rule = r["validations"][0]
        cond = f"{c} IS NULL" if rule == "notNull" else f"({c} <> '') IS NOT TRUE"
        parts.append(f"CASE WHEN {cond} THEN ['{c}: error validation {rule}'] ELSE []::VARCHAR[] END")
    errors = parts[0]
    for p in parts[1:]:
        errors = f"list_concat({errors}, {p})"
    return (
        f"SELECT record_id, batch_id, CAST(len(e) AS INTEGER) AS n_errors, e AS errors "
        f"FROM (SELECT record_id, batch_id, {errors} AS e FROM person_raw)"
    )


WIDE_VALIDATION_SQL = _wide_sql()


def _catalog_rule(spark: SparkSession, data_dir: str, validations: list) -> DataFrame:
    df = person_raw(spark, data_dir)
    v = plan(df, validations, load_catalog(spark, data_dir))
    a = v.annotated()
    return a.select("record_id", "batch_id", F.col("failed_step").isNull().alias("passed"), "errors")


def custom_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rule minLength with extra argument 3 on name: at least three
    characters, counted as Unicode code points."""
    return _catalog_rule(spark, data_dir, [{"field": "name", "validations": [{"rule": "minLength", "additional": "3"}]}])


CUSTOM_RULE_SQL = (
    "SELECT record_id, batch_id, coalesce(length(name) >= 3, false) AS passed, "
    "CASE WHEN coalesce(length(name) >= 3, false) THEN []::VARCHAR[] "
    "ELSE ['name: error validation minLength'] END AS errors FROM person_raw"
)


def cross_field_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rule notAbove over [bonus, salary]: a bonus must not exceed
    the salary; a missing value fails."""
    return _catalog_rule(spark, data_dir, [{"field": ["bonus", "salary"], "validations": ["notAbove"]}])


CROSS_FIELD_RULE_SQL = (
    "SELECT record_id, batch_id, coalesce(bonus <= salary, false) AS passed, "
    "CASE WHEN coalesce(bonus <= salary, false) THEN []::VARCHAR[] "
    "ELSE ['[''bonus'', ''salary'']: error validation notAbove'] END AS errors FROM person_raw"
)

__all__ = [
    "STANDARD_PASS_SQL",
    "accepted_rows",
    "computed_field_rule",
    "cross_field_rule",
    "custom_rule",
    "error_list",
    "nested_field_rule",
    "rejected_rows",
    "rule_not_empty",
    "rule_not_empty_numeric",
    "rule_not_null",
    "wide_validation",
]
