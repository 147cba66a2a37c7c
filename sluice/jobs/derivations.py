"""Jobs that derive columns on accepted person records from catalog templates.

Derived columns exist only on accepted rows.  Each job validates with the
standard rules (one filter pushed to the scan) and appends projections, so
it stays a single narrow stage; the window template is the one job with a
shuffle, planned as a pre-aggregated join (see ``sluice.operators.derive``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.functions.catalog import Catalog
from sluice.jobs.common import STANDARD_RULES, person_raw
from sluice.operators.derive import add_fields as derive
from sluice.operators.validate import plan
from sluice.workspace import load_catalog, now_utc


def _accepted(spark: SparkSession, data_dir: str, rules=STANDARD_RULES) -> DataFrame:
    return plan(person_raw(spark, data_dir), rules).accepted()


def add_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records with a normalised office code and the run time."""
    catalog = load_catalog(spark, data_dir)
    out = derive(
        _accepted(spark, data_dir),
        [
            {"name": "office_code", "function": "normalizeCode", "fields": ["office"]},
            {"name": "dt", "function": "current_timestamp"},
        ],
        catalog,
        now_utc(),
    )
    return out.select("record_id", "batch_id", "office", "office_code", "dt")


def chained_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay gap (salary - bonus), then its square from the column just added."""
    out = derive(
        _accepted(spark, data_dir),
        [
            {"name": "pay_gap", "function": "difference", "fields": ["bonus", "salary"]},
            {"name": "pay_gap_sq", "function": "square", "fields": ["pay_gap"]},
        ],
        load_catalog(spark, data_dir),
    )
    return out.select("record_id", "batch_id", "pay_gap", "pay_gap_sq")


CHAINED_FIELDS_SQL = (
    "SELECT record_id, batch_id, salary - bonus AS pay_gap, (salary - bonus) * (salary - bonus) AS pay_gap_sq "
    "FROM person_raw WHERE office <> '' AND age IS NOT NULL"
)


def concat_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """name immediately followed by office; NULL when either is NULL."""
    out = derive(
        _accepted(spark, data_dir),
        [{"name": "name_office", "function": "concat", "fields": ["name", "office"]}],
        load_catalog(spark, data_dir),
    )
    return out.select("record_id", "batch_id", "name_office")


CONCAT_FIELDS_SQL = (
    "SELECT record_id, batch_id, name || office AS name_office "
    "FROM person_raw WHERE office <> '' AND age IS NOT NULL"
)

# A caller-registered function: monthly pay from a yearly salary.
MONTHLY_PAY = {"monthlyPay": "round(field1 / 12, 2)"}


def custom_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller-added template used as a derived column, on top of the
    built-in catalog."""
    catalog = Catalog().extend(MONTHLY_PAY)
    out = derive(
        _accepted(spark, data_dir),
        [{"name": "monthly_pay", "function": "monthlyPay", "fields": ["salary"]}],
        catalog,
    )
    return out.select("record_id", "batch_id", "salary", "monthly_pay")


# Spark rounds a double half-up from its shortest decimal text
# (1487.5249999999999 gives 1487.52), so the DuckDB SQL rounds that text
# as a decimal rather than multiplying by 100 first.
CUSTOM_FUNCTION_SQL = (
    "SELECT record_id, batch_id, salary, "
    "CAST(round(CAST(CAST(salary / 12 AS VARCHAR) AS DECIMAL(38, 24)), 2) AS DOUBLE) AS monthly_pay "
    "FROM person_raw WHERE office <> '' AND age IS NOT NULL"
)


def extra_argument(spark: SparkSession, data_dir: str) -> DataFrame:
    """joinWith: name and office joined by a quoted separator literal passed
    as the extra argument."""
    out = derive(
        _accepted(spark, data_dir),
        [{"name": "label", "function": "joinWith", "fields": ["name", "office"], "additional": "' - '"}],
        load_catalog(spark, data_dir),
    )
    return out.select("record_id", "batch_id", "label")


EXTRA_ARGUMENT_SQL = (
    "SELECT record_id, batch_id, concat_ws(' - ', name, office) AS label "
    "FROM person_raw WHERE office <> '' AND age IS NOT NULL"
)


def rule_as_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules used as boolean flag columns instead of rejecting: has_age and
    email_ok (NULL stays NULL) on rows with an office."""
    accepted = _accepted(spark, data_dir, [{"field": "office", "validations": ["notEmpty"]}])
    out = derive(
        accepted,
        [
            {"name": "has_age", "function": "notNull", "fields": ["age"]},
            {"name": "email_ok", "function": "emailShape", "fields": ["email"]},
        ],
        load_catalog(spark, data_dir),
    )
    return out.select("record_id", "batch_id", "has_age", "email_ok")


RULE_AS_FLAG_SQL = (
    "SELECT record_id, batch_id, age IS NOT NULL AS has_age, "
    "regexp_full_match(email, '^[^@ ]+@[^@ ]+[.][a-z]+$') AS email_ok "
    "FROM person_raw WHERE office <> ''"
)


def numbered_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markers bind by number: difference [salary, bonus] is bonus - salary;
    square [age] uses age twice."""
    out = derive(
        _accepted(spark, data_dir),
        [
            {"name": "gap", "function": "difference", "fields": ["salary", "bonus"]},
            {"name": "age_sq", "function": "square", "fields": ["age"]},
        ],
        load_catalog(spark, data_dir),
    )
    return out.select("record_id", "batch_id", "gap", "age_sq")


NUMBERED_MARKERS_SQL = (
    "SELECT record_id, batch_id, bonus - salary AS gap, age * age AS age_sq "
    "FROM person_raw WHERE office <> '' AND age IS NOT NULL"
)

# A caller-registered window template: rows sharing the same office.
OFFICE_ROWS = {"officeRows": "count(1) OVER (PARTITION BY field1)"}


def window_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows with the number of accepted rows sharing their exact
    office text."""
    catalog = Catalog().extend(OFFICE_ROWS)
    out = derive(
        _accepted(spark, data_dir),
        [{"name": "office_rows", "function": "officeRows", "fields": ["office"]}],
        catalog,
    )
    return out.select("record_id", "batch_id", "office", "office_rows")


WINDOW_TEMPLATE_SQL = (
    "SELECT record_id, batch_id, office, count(1) OVER (PARTITION BY office) AS office_rows "
    "FROM person_raw WHERE office <> '' AND age IS NOT NULL"
)


def every_add_fields_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three derivation steps on one validated source, all run in order:
    the run time, the office code, then a label built from the code."""
    catalog = load_catalog(spark, data_dir)
    ts = now_utc()
    out = _accepted(spark, data_dir)
    steps = [
        [{"name": "dt", "function": "current_timestamp"}],
        [{"name": "office_code", "function": "normalizeCode", "fields": ["office"]}],
        [{"name": "label", "function": "concat", "fields": ["office_code", "name"]}],
    ]
    for step in steps:
        out = derive(out, step, catalog, ts)
    return out.select("record_id", "batch_id", "office_code", "label", "dt")
