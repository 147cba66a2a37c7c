"""End-to-end dataflows over person records.

Each job builds a spec, runs it with ``sluice.plans.dataflow`` into a fresh
folder under the shared work root, and reads the written outputs back, so
the returned rows are what the sinks hold.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from typing import Any, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.catalog import Catalog
from sluice.jobs.common import STANDARD_RULES, person_raw
from sluice.plans.dataflow import FlowResult, results_frame, run_all, run_flow
from sluice.plans.metadata import flows_from_rows
from sluice.sinks.write import Target
from sluice.workspace import bounded_rows, load_catalog, new_workdir, now_utc, table

def _no_errors():
    return F.array().cast("array<string>")

JSON_KEEP_NULLS = {"ignoreNullFields": False}


def person_source(data_dir: str, name: str = "person_raw") -> dict[str, Any]:
    return {"name": name, "path": f"{data_dir.rstrip('/')}/person_raw.parquet", "format": "parquet"}


def standard_flow(
    name: str,
    source: Mapping[str, Any],
    out_dir: str,
    fmt: str = "JSON",
    options: Mapping[str, Any] | None = None,
    add_dt: bool = True,
    rules: list | None = None,
) -> dict[str, Any]:
    """The standard person dataflow: standard rules, the run time on accepted
    rows, an accepted sink and the quarantine sink."""
    src = source["name"]
    transformations = [
        {"name": "validation", "type": "validate_fields", "params": {"input": src, "validations": rules or STANDARD_RULES}}
    ]
    if add_dt:
        transformations.append(
            {
                "name": "ok_with_date",
                "type": "add_fields",
                "params": {"input": src, "addFields": [{"name": "dt", "function": "current_timestamp"}]},
            }
        )
    opts = dict(options if options is not None else JSON_KEEP_NULLS)
    return {
        "name": name,
        "sources": [dict(source)],
        "transformations": transformations,
        "sinks": [
            {"input": src, "name": "raw-ok", "paths": [f"{out_dir}/ok"], "format": fmt, "saveMode": "OVERWRITE", "options": opts},
            {"input": "validation_ko", "name": "raw-ko", "paths": [f"{out_dir}/ko"], "format": fmt, "saveMode": "OVERWRITE", "options": opts},
        ],
    }


def require_ok(result: FlowResult) -> FlowResult:
    if result.status != "OK":
        raise RuntimeError(f"dataflow {result.flow} failed: {result.error}")
    return result


def written_targets(result: FlowResult, sink: str) -> list[Target]:
    return [t for t in result.targets if t.sink == sink and t.outcome == "done"]


def outcomes_read_back(
    spark: SparkSession,
    result: FlowResult,
    columns: list[str],
    ok_sink: str = "raw-ok",
    ko_sink: str = "raw-ko",
    errors_col: str = "arraycoderrorbyfield",
    extra: list[str] | None = None,
) -> DataFrame:
    """Accepted rows as 'ok' with no errors and quarantined rows as 'ko'
    with their messages, read back from the first target of each sink."""
    extra = extra or []
    parts = []
    for t in written_targets(result, ok_sink)[:1]:
        parts.append(t.read(spark).select(*columns, F.lit("ok").alias("outcome"), _no_errors().alias("errors"), *extra))
    for t in written_targets(result, ko_sink):
        parts.append(t.read(spark).select(*columns, F.lit("ko").alias("outcome"), F.col(errors_col).alias("errors"), *extra))
    return reduce(DataFrame.unionByName, parts)


def person_ingest_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard person dataflow end to end: person records validated by the
    standard rules, accepted rows stamped with the run time, both outputs
    written as JSON with explicit nulls and read back."""
    out = new_workdir(spark, "person_ingest_flow")
    flow = standard_flow("person_ingest", person_source(data_dir), out)
    result = require_ok(run_flow(spark, flow, run_ts=now_utc()))
    return outcomes_read_back(spark, result, ["record_id", "batch_id", "name", "age", "office"], extra=["dt"])


# The run time a caller fixes for the run_timestamp job.
FIXED_RUN_TS = _dt.datetime(2026, 7, 1, tzinfo=_dt.timezone.utc)


def run_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """One processing timestamp per run, fixed by the caller, shared by the
    accepted and quarantine outputs (written as Parquet to keep every
    microsecond)."""
    out = new_workdir(spark, "run_timestamp")
    flow = standard_flow("run_timestamp", person_source(data_dir), out, fmt="PARQUET", options={})
    result = require_ok(run_flow(spark, flow, run_ts=FIXED_RUN_TS))
    rows = outcomes_read_back(spark, result, ["record_id"], extra=["dt"])
    return rows.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("dt").alias("distinct_dt"), F.min("dt").alias("dt")
    )


RUN_TIMESTAMP_SQL = f"""
SELECT CASE WHEN coalesce(office <> '' AND age IS NOT NULL, false) THEN 'ok' ELSE 'ko' END AS outcome,
       count(*) AS n_rows, CAST(1 AS BIGINT) AS distinct_dt, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS dt
FROM person_raw GROUP BY 1
"""


def staged_validation_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two validation steps on one source: office, then age on the rows
    that passed; the quarantine holds both steps' rejects."""
    out = new_workdir(spark, "staged_validation_flow")
    src = person_source(data_dir)
    flow = {
        "name": "staged",
        "sources": [src],
        "transformations": [
            {"name": "offices", "type": "validate_fields", "params": {"input": "person_raw", "validations": [STANDARD_RULES[0]]}},
            {"name": "ages", "type": "validate_fields", "params": {"input": "person_raw", "validations": [STANDARD_RULES[1]]}},
        ],
        "sinks": [
            {"input": "person_raw", "name": "raw-ok", "paths": [f"{out}/ok"], "format": "PARQUET", "saveMode": "OVERWRITE"},
            {"input": "person_raw", "name": "raw-ko", "paths": [f"{out}/ko"], "format": "PARQUET", "saveMode": "OVERWRITE"},
        ],
    }
    result = require_ok(run_flow(spark, flow))
    rows = outcomes_read_back(spark, result, ["record_id", "batch_id"])
    # A rejected row carries the messages of the one step that rejected it.
    step_of = {"office: error validation notEmpty": 1, "age: error validation notNull": 2}
    steps = F.create_map(*[x for m, n in step_of.items() for x in (F.lit(m), F.lit(n))])
    step = F.when(F.col("outcome") == "ko", steps[F.col("errors")[0]])
    return rows.select("record_id", "batch_id", "outcome", step.cast("int").alias("failed_step"), "errors")


STAGED_VALIDATION_FLOW_SQL = """
SELECT record_id, batch_id,
       CASE WHEN coalesce(office <> '' AND age IS NOT NULL, false) THEN 'ok' ELSE 'ko' END AS outcome,
       CAST(CASE WHEN coalesce(office <> '', false) = false THEN 1 WHEN age IS NULL THEN 2 END AS INTEGER) AS failed_step,
       CASE WHEN coalesce(office <> '', false) = false THEN ['office: error validation notEmpty']
            WHEN age IS NULL THEN ['age: error validation notNull'] ELSE []::VARCHAR[] END AS errors
FROM person_raw
"""

# The person senders, in source order.
SENDERS = ["crm_people", "hr_people", "partner_people"]
# Rules of each sender in the multi-source flow.
SENDER_RULES = {
    "crm_people": STANDARD_RULES,
    "hr_people": [{"field": "age", "validations": ["notNull"]}, {"field": "salary", "validations": ["notNull"]}],
    "partner_people": [{"field": "email", "validations": ["notNull"]}],
}


def sender_sources(spark: SparkSession, data_dir: str, senders: list[str]) -> dict[str, DataFrame]:
    """person_raw rows per sending system, by their batch's source_name.

    A semi-join against the landing batches of each sender: the batch list
    has one row per landed file, and adaptive execution broadcasts it when
    it is small or shuffles both sides when it is not.  Rows whose batch is
    not listed belong to no sender.
    """
    raw = person_raw(spark, data_dir)
    batches = table(spark, data_dir, "landing_batches").select("batch_id", "source_name")
    return {
        s: raw.join(batches.filter(F.col("source_name") == s).select("batch_id"), "batch_id", "left_semi").select(*raw.columns)
        for s in senders
    }


def multi_source_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dataflow, three sources (one per sender) each with its own rules
    and outputs; sources never combine."""
    out = new_workdir(spark, "multi_source_flow")
    sources = sender_sources(spark, data_dir, SENDERS)
    flow = {
        "name": "senders",
        "sources": [{"name": s} for s in SENDERS],
        "transformations": [
            {"name": f"check_{s}", "type": "validate_fields", "params": {"input": s, "validations": SENDER_RULES[s]}}
            for s in SENDERS
        ],
        "sinks": [
            {"input": s, "name": f"ok-{s}", "paths": [f"{out}/ok"], "format": "PARQUET", "saveMode": "OVERWRITE"} for s in SENDERS
        ]
        + [
            {"input": "raw-ko", "name": "raw-ko", "paths": [f"{out}/ko/{s}" for s in SENDERS], "format": "PARQUET", "saveMode": "OVERWRITE"}
        ],
    }
    result = require_ok(run_flow(spark, flow, sources=sources))
    parts = []
    for s in SENDERS:
        for t in written_targets(result, f"ok-{s}"):
            parts.append(t.read(spark).select(F.lit(s).alias("source_name"), "record_id", "batch_id", F.lit("ok").alias("outcome"), _no_errors().alias("errors")))
    for i, t in enumerate(written_targets(result, "raw-ko")):
        sender = t.path.rstrip("/").split("/")[-2]
        parts.append(
            t.read(spark).select(
                F.lit(sender).alias("source_name"), "record_id", "batch_id", F.lit("ko").alias("outcome"), F.col("arraycoderrorbyfield").alias("errors")
            )
        )
    return reduce(DataFrame.unionByName, parts)


_NOT_EMPTY_OFFICE = "CASE WHEN (office <> '') IS NOT TRUE THEN ['office: error validation notEmpty'] ELSE []::VARCHAR[] END"
_NOT_NULL_AGE = "CASE WHEN age IS NULL THEN ['age: error validation notNull'] ELSE []::VARCHAR[] END"
_NOT_NULL_SALARY = "CASE WHEN salary IS NULL THEN ['salary: error validation notNull'] ELSE []::VARCHAR[] END"
_NOT_NULL_EMAIL = "CASE WHEN email IS NULL THEN ['email: error validation notNull'] ELSE []::VARCHAR[] END"

MULTI_SOURCE_FLOW_SQL = f"""
SELECT source_name, record_id, batch_id, CASE WHEN len(e) = 0 THEN 'ok' ELSE 'ko' END AS outcome, e AS errors
FROM (SELECT b.source_name, p.record_id, p.batch_id,
             CASE b.source_name
               WHEN 'crm_people' THEN list_concat({_NOT_EMPTY_OFFICE}, {_NOT_NULL_AGE})
               WHEN 'hr_people' THEN list_concat({_NOT_NULL_AGE}, {_NOT_NULL_SALARY})
               ELSE {_NOT_NULL_EMAIL} END AS e
      FROM person_raw p JOIN landing_batches b ON p.batch_id = b.batch_id
      WHERE b.source_name IN ('crm_people', 'hr_people', 'partner_people'))
"""



def quarantine_routing_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three sources, one quarantine sink with a path per source in source
    order; the unvalidated middle source writes nothing but keeps its
    position."""
    out = new_workdir(spark, "quarantine_routing_flow")
    sources = sender_sources(spark, data_dir, SENDERS)
    validated = [SENDERS[0], SENDERS[2]]
    flow = {
        "name": "routing",
        "sources": [{"name": s} for s in SENDERS],
        "transformations": [
            {"name": f"check_{s}", "type": "validate_fields", "params": {"input": s, "validations": STANDARD_RULES}}
            for s in validated
        ],
        "sinks": [
            {"input": s, "name": f"ok-{s}", "paths": [f"{out}/ok"], "format": "PARQUET", "saveMode": "OVERWRITE"} for s in SENDERS
        ]
        + [
            {
                "input": "raw-ko",
                "name": "raw-ko",
                "paths": [f"{out}/ko/path{i + 1}" for i in range(len(SENDERS))],
                "format": "PARQUET",
                "saveMode": "OVERWRITE",
            }
        ],
    }
    result = require_ok(run_flow(spark, flow, sources=sources))
    parts = []
    for t in written_targets(result, "raw-ko"):
        pos = int(t.path.rstrip("/").split("/")[-2][len("path"):])
        parts.append(
            t.read(spark).select(F.lit(pos).alias("path_position"), "record_id", "batch_id", F.col("arraycoderrorbyfield").alias("errors"))
        )
    return reduce(DataFrame.unionByName, parts)


QUARANTINE_ROUTING_FLOW_SQL = """
SELECT CASE b.source_name WHEN 'crm_people' THEN 1 ELSE 3 END AS path_position, p.record_id, p.batch_id,
       list_concat(CASE WHEN (p.office <> '') IS NOT TRUE THEN ['office: error validation notEmpty'] ELSE []::VARCHAR[] END,
                   CASE WHEN p.age IS NULL THEN ['age: error validation notNull'] ELSE []::VARCHAR[] END) AS errors
FROM person_raw p JOIN landing_batches b ON p.batch_id = b.batch_id
WHERE b.source_name IN ('crm_people', 'partner_people') AND NOT coalesce(p.office <> '' AND p.age IS NOT NULL, false)
"""


def fanout_write_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows to every path of a sink (JSON, two paths) and to a
    second sink (Parquet) on the same input; the source is read once."""
    out = new_workdir(spark, "fanout_write_flow")
    flow = standard_flow("fanout", person_source(data_dir), out, add_dt=False)
    flow["sinks"][0]["paths"] = [f"{out}/a1", f"{out}/a2"]
    flow["sinks"].insert(1, {"input": "person_raw", "name": "copy", "paths": [f"{out}/b"], "format": "PARQUET", "saveMode": "OVERWRITE"})
    result = require_ok(run_flow(spark, flow))
    parts = []
    for i, t in enumerate(written_targets(result, "raw-ok") + written_targets(result, "copy")):
        parts.append(t.read(spark).select(F.lit(i + 1).alias("target"), "record_id", "batch_id", "name", "age", "office"))
    return reduce(DataFrame.unionByName, parts)


FANOUT_WRITE_FLOW_SQL = """
SELECT t.target, p.record_id, p.batch_id, p.name, p.age, p.office
FROM person_raw p, (SELECT unnest([1, 2, 3]) AS target) t
WHERE p.office <> '' AND p.age IS NOT NULL
"""


def format_conversion_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dataflow with no validation copies its source whole into JSON lines
    (nulls kept); read back with the source's schema."""
    out = new_workdir(spark, "format_conversion_flow")
    src = person_source(data_dir)
    flow = {
        "name": "convert",
        "sources": [src],
        "transformations": [
            {"name": "stamp", "type": "add_fields", "params": {"input": "person_raw", "addFields": [{"name": "dt", "function": "current_timestamp"}]}}
        ],
        "sinks": [
            {"input": "person_raw", "name": "raw-ok", "paths": [f"{out}/ok"], "format": "JSON", "saveMode": "OVERWRITE", "options": JSON_KEEP_NULLS},
            {"input": "raw-ko", "name": "raw-ko", "paths": [f"{out}/ko"], "format": "JSON", "saveMode": "OVERWRITE", "options": JSON_KEEP_NULLS},
        ],
    }
    result = require_ok(run_flow(spark, flow))
    if written_targets(result, "raw-ko"):
        raise RuntimeError("an unvalidated source must not write quarantine rows")
    return written_targets(result, "raw-ok")[0].read(spark)


def derive_unvalidated_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """A derivation aimed at a source no step validates is skipped with a
    warning; the accepted sink writes the source whole, without dt."""
    return format_conversion_flow(spark, data_dir)


def every_add_fields_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three derivation steps on one validated source all run, in declared
    order: the run time, the office code, then a label from the code."""
    out = new_workdir(spark, "every_add_fields_step")
    flow = standard_flow("steps", person_source(data_dir), out, fmt="PARQUET", options={}, add_dt=False)
    flow["transformations"] += [
        {"name": "stamp", "type": "add_fields", "params": {"input": "validation_ok", "addFields": [{"name": "dt", "function": "current_timestamp"}]}},
        {"name": "codes", "type": "add_fields", "params": {"input": "person_raw", "addFields": [{"name": "office_code", "function": "normalizeCode", "fields": ["office"]}]}},
        {"name": "labels", "type": "add_fields", "params": {"input": "person_raw", "addFields": [{"name": "label", "function": "concat", "fields": ["office_code", "name"]}]}},
    ]
    result = require_ok(run_flow(spark, flow, catalog=load_catalog(spark, data_dir)))
    return written_targets(result, "raw-ok")[0].read(spark).select("record_id", "batch_id", "office_code", "label", "dt")


def step_alias_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps and sinks naming a validation step's outputs as
    'validation_ok' and 'validation_ko' instead of the source name."""
    out = new_workdir(spark, "step_alias_inputs")
    flow = standard_flow("aliases", person_source(data_dir), out, fmt="PARQUET", options={})
    flow["transformations"][1]["params"]["input"] = "validation_ok"
    flow["sinks"][0]["input"] = "validation_ok"
    flow["sinks"][1]["input"] = "validation_ko"
    flow["sinks"][1]["name"] = "quarantine"
    result = require_ok(run_flow(spark, flow))
    return outcomes_read_back(spark, result, ["record_id", "batch_id"], ko_sink="quarantine")


STANDARD_OUTCOMES_SQL = """
SELECT record_id, batch_id,
       CASE WHEN coalesce(office <> '' AND age IS NOT NULL, false) THEN 'ok' ELSE 'ko' END AS outcome,
       list_concat(CASE WHEN (office <> '') IS NOT TRUE THEN ['office: error validation notEmpty'] ELSE []::VARCHAR[] END,
                   CASE WHEN age IS NULL THEN ['age: error validation notNull'] ELSE []::VARCHAR[] END) AS errors
FROM person_raw
"""
STEP_ALIAS_INPUTS_SQL = STANDARD_OUTCOMES_SQL


def metadata_flows(spark: SparkSession, data_dir: str, out: str) -> tuple[list[dict[str, Any]], Catalog]:
    """One dataflow per flow_name of field_rules over person_raw, each with
    its own accepted and quarantine outputs."""
    rows = bounded_rows(table(spark, data_dir, "field_rules"), "field_rules")
    flows = flows_from_rows([r.asDict() for r in rows])
    specs = []
    for name, fr in flows.items():
        src = person_source(data_dir, fr.source_name)
        specs.append(
            {
                "name": name,
                "sources": [src],
                "transformations": fr.transformations(),
                "sinks": [
                    {"input": fr.source_name, "name": "raw-ok", "paths": [f"{out}/{name}/ok"], "format": "PARQUET", "saveMode": "OVERWRITE"},
                    {"input": fr.source_name, "name": "raw-ko", "paths": [f"{out}/{name}/ko"], "format": "PARQUET", "saveMode": "OVERWRITE"},
                ],
            }
        )
    return specs, load_catalog(spark, data_dir)


def multi_flow_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dataflow declared in the rule tables, run concurrently on one
    session; a failing flow writes nothing and the others finish.  One
    status row per flow, with the rows each output received."""
    out = new_workdir(spark, "multi_flow_batch")
    specs, catalog = metadata_flows(spark, data_dir, out)
    results = run_all(spark, {"dataflows": specs}, max_parallel=4, catalog=catalog)
    return results_frame(spark, results).select("flow_name", "status", "accepted_rows", "rejected_rows")


# Variants of the preflight job: each breaks the baseline spec in one way.
PREFLIGHT_VARIANTS = [
    "baseline",
    "unknown_rule",
    "unknown_function",
    "unknown_input",
    "no_quarantine_sink",
    "short_quarantine_paths",
    "duplicate_source_name",
    "unknown_type",
    "dt_in_input",
    "derived_name_clash",
]


def _variant(name: str, data_dir: str, out: str, broken_rules: list) -> dict[str, Any]:
    flow = standard_flow(name, person_source(data_dir), out, fmt="PARQUET", options={})
    if name == "unknown_rule":
        flow["transformations"][0]["params"]["validations"] = broken_rules
    elif name == "unknown_function":
        flow["transformations"][1]["params"]["addFields"][0]["function"] = "currentTimestamp"
    elif name == "unknown_input":
        flow["transformations"][1]["params"]["input"] = "people"
    elif name == "no_quarantine_sink":
        flow["sinks"] = flow["sinks"][:1]
    elif name == "short_quarantine_paths":
        flow["sources"].append(person_source(data_dir, "person_copy"))
    elif name == "duplicate_source_name":
        flow["sources"].append(person_source(data_dir))
    elif name == "unknown_type":
        flow["transformations"][0]["type"] = "validate_field"
    elif name == "derived_name_clash":
        flow["transformations"][1]["params"]["addFields"][0]["name"] = "age"
    return flow


def spec_preflight_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken specs are refused before any data is read or written; the
    baseline runs.  One row per variant with its status and files written."""
    rows = bounded_rows(table(spark, data_dir, "field_rules"), "field_rules")
    broken = flows_from_rows([r.asDict() for r in rows])["people_broken"].steps[0]
    catalog = load_catalog(spark, data_dir)
    root = new_workdir(spark, "spec_preflight_errors")
    statuses = []
    for variant in PREFLIGHT_VARIANTS:
        out = f"{root}/{variant}"
        flow = _variant(variant, data_dir, out, broken)
        sources = None
        if variant == "dt_in_input":
            sources = {"person_raw": person_raw(spark, data_dir).withColumn("dt", F.col("event_ts"))}
            flow["sources"][0] = {"name": "person_raw"}
        result = run_flow(spark, flow, catalog=catalog, sources=sources)
        files = result.files_written(spark) if result.status == "OK" else _files_under(spark, out)
        statuses.append((variant, result.status, files))
    return spark.createDataFrame(statuses, "variant string, status string, files_written bigint")


def _files_under(spark: SparkSession, out: str) -> int:
    from sluice.sinks import fs

    return sum(len(fs.data_files(spark, f"{out}/{sub}/raw-{kind}.parquet")) for sub, kind in (("ok", "ok"), ("ko", "ko")))


def generic_spec_run(spark: SparkSession, data_dir: str, spec: Mapping[str, Any] | None = None) -> DataFrame:
    """Run a user-written spec (by default a two-flow example over the
    person tables) and report each flow's status and rows written."""
    out = new_workdir(spark, "generic_spec_run")
    spec = spec or example_spec(data_dir, out)
    results = run_all(spark, spec, max_parallel=2)
    return results_frame(spark, results)


def example_spec(data_dir: str, out: str) -> dict[str, Any]:
    """A spec using a custom rule, an extra argument, a derived column and
    two formats: person records, and sign-up lines parsed from JSON text."""
    d = data_dir.rstrip("/")
    return {
        "catalog": {
            "isAdult": "field1 >= 18",
            "minLength": "length(field1) >= additional",
            "normalizeCode": "upper(trim(field1))",
            "parsedName": "from_json(field1, 'name string, age bigint, office string').name",
        },
        "dataflows": [
            {
                "name": "adults",
                "sources": [{"name": "people", "path": f"{d}/person_raw.parquet", "format": "PARQUET"}],
                "transformations": [
                    {
                        "name": "checks",
                        "type": "validate_fields",
                        "params": {
                            "input": "people",
                            "validations": [
                                {"field": "office", "validations": ["notEmpty"]},
                                {"field": "age", "validations": ["notNull", "isAdult"]},
                                {"field": "name", "validations": [{"rule": "minLength", "additional": 3}]},
                            ],
                        },
                    },
                    {
                        "name": "codes",
                        "type": "add_fields",
                        "params": {"input": "checks_ok", "addFields": [{"name": "office_code", "function": "normalizeCode", "fields": "office"}]},
                    },
                ],
                "sinks": [
                    {"input": "checks_ok", "name": "adults", "paths": [f"{out}/adults"], "format": "PARQUET", "saveMode": "OVERWRITE"},
                    {"input": "checks_ko", "name": "raw-ko", "paths": [f"{out}/adults_ko"], "format": "JSON", "saveMode": "OVERWRITE", "options": JSON_KEEP_NULLS},
                ],
            },
            {
                "name": "signup_lines",
                "sources": [{"name": "lines", "path": f"{d}/person_lines.parquet", "format": "parquet"}],
                "transformations": [
                    {
                        "name": "lines_check",
                        "type": "validate_fields",
                        "params": {"input": "lines", "validations": [{"field": "line", "validations": ["notEmpty"]}]},
                    },
                    {
                        "name": "parse",
                        "type": "add_fields",
                        "params": {"input": "lines", "addFields": [{"name": "signup_name", "function": "parsedName", "fields": ["line"]}]},
                    },
                ],
                "sinks": [
                    {"input": "lines", "name": "lines-ok", "paths": [f"{out}/lines"], "format": "PARQUET", "saveMode": "OVERWRITE"},
                    {"input": "lines_check_ko", "name": "raw-ko", "paths": [f"{out}/lines_ko"], "format": "PARQUET", "saveMode": "OVERWRITE"},
                ],
            },
        ],
    }


__all__ = [
    "derive_unvalidated_skip",
    "every_add_fields_step",
    "fanout_write_flow",
    "format_conversion_flow",
    "generic_spec_run",
    "multi_flow_batch",
    "multi_source_flow",
    "person_ingest_flow",
    "quarantine_routing_flow",
    "run_timestamp",
    "spec_preflight_errors",
    "staged_validation_flow",
    "step_alias_inputs",
]

# JSON keeps timestamps to the millisecond; every other column is unchanged.
FORMAT_CONVERSION_FLOW_SQL = """
SELECT record_id, batch_id, date_trunc('millisecond', event_ts) AS event_ts, name, age, office, email, phones,
       address, salary, bonus, status, notes
FROM person_raw
"""
DERIVE_UNVALIDATED_SKIP_SQL = FORMAT_CONVERSION_FLOW_SQL

MULTI_FLOW_BATCH_SQL = """
WITH daily AS (SELECT coalesce(office <> '' AND age IS NOT NULL, false) AS ok FROM person_raw),
strict AS (
  SELECT coalesce(office <> '' AND age IS NOT NULL AND regexp_matches(email, '^[^@ ]+@[^@ ]+[.][a-z]+$')
                  AND age BETWEEN 0 AND 120, false)
         AND coalesce(trim(name) <> '' AND address.city IS NOT NULL
                  AND trim(office) = upper(trim(trim(office))) AND length(name) >= 3, false) AS ok
  FROM person_raw),
pay AS (SELECT coalesce(bonus <= salary AND salary IS NOT NULL, false) AS ok FROM person_raw)
SELECT 'people_daily' AS flow_name, 'OK' AS status, count(*) FILTER (WHERE ok) AS accepted_rows,
       count(*) FILTER (WHERE NOT ok) AS rejected_rows FROM daily
UNION ALL SELECT 'people_strict', 'OK', count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM strict
UNION ALL SELECT 'people_pay', 'OK', count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM pay
UNION ALL SELECT 'people_broken', 'ERROR', NULL, NULL
"""
