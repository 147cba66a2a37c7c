"""Dataflows that keep stored tables whole: outputs that appear together, and
tables that stay joinable."""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.catalog import RULE, Catalog, CatalogEntry
from sluice.jobs.common import STANDARD_PASS_SQL, STANDARD_RULES
from sluice.jobs.flows import person_source, require_ok, written_targets
from sluice.plans.dataflow import run_all, run_flow
from sluice.sinks.write import Target
from sluice.workspace import new_workdir

RUN_TIMES = [_dt.datetime(2026, 7, day, tzinfo=_dt.timezone.utc) for day in (1, 2)]
FAILING_TARGETS = ["none", "json", "parquet", "quarantine"]


def all_or_nothing_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flow runs twice over the person records; its three targets are
    overwritten, appended to and overwritten.  In all variants but the first,
    the second run fails at one target, and all of them keep what the first run
    left, from which the next variant starts.  Per variant, target and run with
    rows there: the second run's status and the rows."""
    root = new_workdir(spark, "all_or_nothing_output")
    sink = lambda name, source, fmt, mode, **options: {"name": name, "input": source, "format": fmt, "saveMode": mode, "paths": [root], "options": options}
    flow = {
        "name": "people",
        "sources": [person_source(data_dir)],
        "transformations": [
            {"name": "rules", "type": "validate_fields", "params": {"input": "person_raw", "validations": STANDARD_RULES}},
            {"name": "stamp", "type": "add_fields", "params": {"input": "rules_ok", "addFields": [{"name": "dt", "function": "current_timestamp"}]}},
        ],
        "sinks": [sink("json", "rules_ok", "JSON", "OVERWRITE", compression="gzip"), sink("parquet", "rules_ok", "PARQUET", "APPEND"), sink("quarantine", "rules_ko", "PARQUET", "OVERWRITE")],
    }
    first = require_ok(run_flow(spark, flow, run_ts=RUN_TIMES[0]))
    held = []
    for variant in reversed(FAILING_TARGETS):  # the run that succeeds comes last

        def refuse(target: Target) -> None:
            if target.sink == variant:
                raise RuntimeError(f"'{variant}' is refused before it is published")

        second = run_flow(spark, flow, run_ts=RUN_TIMES[1], audit=refuse)
        for name in FAILING_TARGETS[1:]:
            run = F.when(F.col("dt") == F.lit(RUN_TIMES[0]), 1).otherwise(2)
            counts = written_targets(first, name)[0].read(spark).groupBy(run.alias("run")).count().collect()
            held += [(variant, name, r["run"], second.status, r["count"]) for r in counts]
    return spark.createDataFrame(held, "variant string, target string, run int, status string, rows bigint")


ALL_OR_NOTHING_OUTPUT_SQL = f"""
WITH n AS (SELECT count(*) FILTER (WHERE {STANDARD_PASS_SQL}) AS ok, count(*) FILTER (WHERE NOT {STANDARD_PASS_SQL}) AS ko FROM person_raw),
held AS (
  SELECT v AS variant, t AS target, r AS run, CASE v WHEN 'none' THEN 'OK' ELSE 'ERROR' END AS status,
         CASE t WHEN 'quarantine' THEN ko ELSE ok END AS rows
  FROM n, unnest(['none', 'json', 'parquet', 'quarantine']) a(v), unnest(['json', 'parquet', 'quarantine']) b(t), unnest([1, 2]) c(r)
  WHERE CASE WHEN v <> 'none' THEN r = 1 WHEN t = 'parquet' THEN true ELSE r = 2 END)
SELECT variant, target, CAST(run AS INTEGER) AS run, status, rows FROM held WHERE rows > 0
"""

RELATED_CATALOG = Catalog().extend(
    [
        CatalogEntry("notNegative", RULE, "field1 >= 0", description="value is 0 or more"),
        CatalogEntry("hasParent", RULE, "field1 IN (SELECT additional)", description="value is a key of the parent table"),
    ]
)


def related_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, orders and line items, each by its own flow and behind the one
    it depends on.  A row whose parent was not accepted is quarantined, so the
    accepted tables stay joinable.  Per input row: table_name, row_key, outcome
    and errors."""
    out = new_workdir(spark, "related_tables_load")
    source = data_dir.rstrip("/")

    def flow(name: str, rules: list[tuple[str, Any]], after: list[str]) -> dict[str, Any]:
        return {
            "name": name,
            "after": after,
            "sources": [{"name": name, "path": f"{source}/{name}.parquet", "format": "PARQUET"}],
            "transformations": [{"name": "rules", "type": "validate_fields", "params": {"input": name, "validations": [{"field": f, "validations": [r]} for f, r in rules]}}],
            "sinks": [{"name": kind, "input": f"rules_{kind}", "format": "PARQUET", "saveMode": "ERROR", "paths": [f"{out}/{name}"]} for kind in ("ok", "ko")],
        }

    parent = lambda key, name: {"rule": "hasParent", "additional": f"{key} FROM parquet.`{out}/{name}/ok.parquet`"}
    flows = [
        flow("customer", [("c_name", "notEmpty"), ("c_acctbal", "notNegative")], []),
        flow("orders", [("o_orderdate", "notNull"), ("o_custkey", parent("c_custkey", "customer"))], ["customer"]),
        flow("lineitem", [("l_shipdate", "notNull"), ("l_orderkey", parent("o_orderkey", "orders"))], ["orders"]),
    ]
    parts = []
    for result in run_all(spark, {"dataflows": flows}, catalog=RELATED_CATALOG):
        for target in require_ok(result).targets:
            rows = target.read(spark)
            errors = F.col("arraycoderrorbyfield") if target.sink == "ko" else F.array().cast("array<string>")
            parts.append(rows.select(F.lit(result.flow).alias("table_name"), F.col(rows.columns[0]).cast("long").alias("row_key"), F.lit(target.sink).alias("outcome"), errors.alias("errors")))
    return reduce(DataFrame.unionByName, parts)


RELATED_TABLES_LOAD_SQL = """
WITH c AS (SELECT c_custkey AS k, coalesce(c_name <> '', false) AS a, coalesce(c_acctbal >= 0, false) AS b FROM customer),
o AS (SELECT o_orderkey AS k, o_orderdate IS NOT NULL AS a, coalesce(o_custkey IN (SELECT k FROM c WHERE a AND b), false) AS b FROM orders),
l AS (SELECT l_orderkey AS k, l_shipdate IS NOT NULL AS a, coalesce(l_orderkey IN (SELECT k FROM o WHERE a AND b), false) AS b FROM lineitem)
SELECT t AS table_name, CAST(k AS BIGINT) AS row_key, CASE WHEN a AND b THEN 'ok' ELSE 'ko' END AS outcome,
       list_concat(CASE WHEN a THEN []::VARCHAR[] ELSE [first] END, CASE WHEN b THEN []::VARCHAR[] ELSE [second] END) AS errors
FROM (SELECT 'customer' AS t, 'c_name: error validation notEmpty' AS first, 'c_acctbal: error validation notNegative' AS second, * FROM c
      UNION ALL SELECT 'orders', 'o_orderdate: error validation notNull', 'o_custkey: error validation hasParent', * FROM o
      UNION ALL SELECT 'lineitem', 'l_shipdate: error validation notNull', 'l_orderkey: error validation hasParent', * FROM l)
"""
