"""Person records compared with the other rows of their group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.functions.catalog import RULE, Catalog, CatalogEntry
from sluice.jobs.common import STANDARD_PASS_SQL
from sluice.jobs.flows import outcomes_read_back, person_source, require_ok, standard_flow, written_targets
from sluice.plans.dataflow import run_flow
from sluice.workspace import new_workdir

UNIQUE_CATALOG = Catalog().extend(
    [
        CatalogEntry("isUnique", RULE, "field1 IS NULL OR count(1) OVER (PARTITION BY field1) = 1", description="no other row holds the value"),
        CatalogEntry("isUniquePair", RULE, "field1 IS NULL OR field2 IS NULL OR count(1) OVER (PARTITION BY field1, field2) = 1", description="no other row holds the two values"),
    ]
)
UNIQUE_RULES = [{"field": ["batch_id", "record_id"], "validations": ["isUniquePair"]}, {"field": "email", "validations": ["isUnique"]}]


def unique_record_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records repeated within their batch, and records whose e-mail address
    another record has, go to quarantine with all their like.  Per row:
    record_id, batch_id, outcome and errors."""
    out = new_workdir(spark, "unique_record_gate")
    flow = standard_flow("unique", person_source(data_dir), out, fmt="PARQUET", options={}, add_dt=False, rules=UNIQUE_RULES)
    return outcomes_read_back(spark, require_ok(run_flow(spark, flow, catalog=UNIQUE_CATALOG)), ["record_id", "batch_id"])


UNIQUE_RECORD_GATE_SQL = """
WITH judged AS (
  SELECT record_id, batch_id,
         batch_id IS NOT NULL AND record_id IS NOT NULL AND count(*) OVER (PARTITION BY batch_id, record_id) > 1 AS pair,
         email IS NOT NULL AND count(*) OVER (PARTITION BY email) > 1 AS mail
  FROM person_raw)
SELECT record_id, batch_id, CASE WHEN pair OR mail THEN 'ko' ELSE 'ok' END AS outcome,
       list_concat(CASE WHEN pair THEN ['[''batch_id'', ''record_id'']: error validation isUniquePair'] ELSE []::VARCHAR[] END,
                   CASE WHEN mail THEN ['email: error validation isUnique'] ELSE []::VARCHAR[] END) AS errors
FROM judged
"""

PAY_CATALOG = Catalog().extend(
    {
        "payShare": "field1 / nullif(sum(field1) OVER (PARTITION BY field2), 0)",
        "payRank": "CASE WHEN field1 IS NOT NULL THEN rank() OVER (PARTITION BY field2 ORDER BY field1 DESC NULLS LAST) END",
        "topGap": "max(field1) OVER (PARTITION BY field2) - field1",
    }
)


def office_pay_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted person's salary beside those of their office: its share of
    the sum, its rank and its distance to the highest one."""
    out = new_workdir(spark, "office_pay_comparison")
    flow = standard_flow("pay", person_source(data_dir), out, fmt="PARQUET", options={}, add_dt=False)
    fields = [{"name": n, "function": f, "fields": ["salary", "office"]} for n, f in (("pay_share", "payShare"), ("pay_rank", "payRank"), ("top_gap", "topGap"))]
    flow["transformations"].append({"name": "compare", "type": "add_fields", "params": {"input": "validation_ok", "addFields": fields}})
    result = require_ok(run_flow(spark, flow, catalog=PAY_CATALOG))
    return written_targets(result, "raw-ok")[0].read(spark).select("record_id", "batch_id", "office", "salary", "pay_share", "pay_rank", "top_gap")


OFFICE_PAY_COMPARISON_SQL = f"""
SELECT record_id, batch_id, office, salary, salary / nullif(sum(salary) OVER o, 0) AS pay_share,
       CASE WHEN salary IS NOT NULL THEN CAST(rank() OVER (PARTITION BY office ORDER BY salary DESC NULLS LAST) AS INTEGER) END AS pay_rank,
       max(salary) OVER o - salary AS top_gap
FROM person_raw WHERE {STANDARD_PASS_SQL} WINDOW o AS (PARTITION BY office)
"""
