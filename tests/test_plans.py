"""Physical plans: validation is narrow, JVM-only and pushes its filters."""

import datetime as dt
import io
import os
from contextlib import redirect_stdout

from sluice.operators.validate import plan
from sluice.plans.incremental import IncrementalLoad

STANDARD = [{"field": "office", "validations": ["notEmpty"]}, {"field": "age", "validations": ["notNull"]}]


def _plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_validation_has_no_shuffle_or_python(spark, data_dir):
    df = spark.read.parquet(os.path.join(data_dir, "person_raw.parquet"))
    v = plan(df, STANDARD)
    for out in (v.accepted(), v.rejected(), v.annotated()):
        text = _plan_text(out)
        assert "Exchange" not in text
        assert "Python" not in text and "ArrowEval" not in text


def test_accepted_filters_reach_the_parquet_scan(spark, data_dir):
    df = spark.read.parquet(os.path.join(data_dir, "person_raw.parquet"))
    text = _plan_text(plan(df, STANDARD).accepted().select("record_id"))
    assert "PushedFilters: [IsNotNull(office), Not(EqualTo(office,)), IsNotNull(age)]" in text
    assert "ReadSchema: struct<record_id:bigint,age:bigint,office:string>" in text


def test_window_template_is_a_pre_aggregated_join(spark, data_dir):
    from sluice.functions.catalog import Catalog
    from sluice.operators.derive import add_fields

    df = spark.read.parquet(os.path.join(data_dir, "person_raw.parquet"))
    cat = Catalog().extend({"officeRows": "count(1) OVER (PARTITION BY field1)"})
    out = add_fields(df, [{"name": "n", "function": "officeRows", "fields": ["office"]}], cat)
    text = _plan_text(out)
    assert "Window" not in text
    assert "partial_count" in text


def test_replacing_deliveries_does_not_shuffle_the_stored_rows(spark, scratch):
    t = dt.datetime(2026, 1, 1)
    batches = spark.createDataFrame([(1, "a", t), (2, "b", t), (3, "a", t)], "batch_id bigint, file_path string, landed_at timestamp")
    records = spark.createDataFrame([(b, b, "HQ") for b in (1, 2, 3)], "record_id bigint, batch_id bigint, office string")
    rules = [{"field": "office", "validations": ["notEmpty"]}]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the list of batches were long
    try:
        load = IncrementalLoad(spark, records, batches.where("batch_id < 3"), rules, f"{scratch}/out", key="file_path")
        load.run()
        text = _plan_text(load.outcomes())
        assert "BroadcastHashJoin" in text and "hashpartitioning" not in text
        gone = load._stored("loaded").where("batch_id = 1").select("load_run", "batch_id")
        left = load._without("accepted", [r["load_run"] for r in gone.collect()], gone)
        assert [r["batch_id"] for r in left.collect()] == [2]
        text = _plan_text(left)
        assert "BroadcastHashJoin" in text and "hashpartitioning" not in text
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
