"""Specs that would lose or overwrite rows are refused before any write."""

import os

import pytest
from pyspark.sql import functions as F

from sluice import add_fields
from sluice.functions.catalog import RULE, Catalog, CatalogEntry
from sluice.operators.validate import plan
from sluice.plans.dataflow import run_all, run_flow
from sluice.workspace import work_root


def _flow(name, out, sources, sinks):
    steps = [{"name": f"v{i}", "type": "validate_fields", "params": {"input": s["name"], "validations": [{"field": "x", "validations": ["notNull"]}]}} for i, s in enumerate(sources)]
    return {"name": name, "sources": sources, "transformations": steps, "sinks": [{"format": "PARQUET", "saveMode": "OVERWRITE", "paths": [out]} | s for s in sinks]}


@pytest.fixture()
def source(spark, scratch):
    spark.createDataFrame([(1, "a"), (None, "b")], "x int, name string").write.parquet(f"{scratch}/in")
    return {"name": "s0", "path": f"{scratch}/in", "format": "PARQUET"}


def test_unsafe_specs_write_nothing(spark, scratch, source):
    out = f"{scratch}/out"
    ok, ko = {"name": "ok", "input": "s0"}, {"name": "bad", "input": "v0_ko"}
    two = _flow("two", out, [source, source | {"name": "s1"}], [ok, ko])
    below = _flow("below", source["path"], [source], [ok, ko])
    for flow in (two, below):
        assert run_flow(spark, flow).status == "ERROR"
    same = [_flow(n, out, [source], [ok, ko]) for n in "ab"]
    assert [r.status for r in run_all(spark, {"dataflows": same})] == ["ERROR", "ERROR"]
    assert not os.path.exists(out) and spark.read.parquet(source["path"]).count() == 2


def test_audit_names_clash_in_any_case(spark, scratch, source):
    df = spark.read.parquet(source["path"]).withColumn("DT", F.lit(1))
    flow = _flow("case", f"{scratch}/out", [source], [{"name": "ok", "input": "s0"}, {"name": "bad", "input": "v0_ko"}])
    assert run_flow(spark, flow, sources={"s0": df}).status == "ERROR" and not os.path.exists(f"{scratch}/out")


def test_rejects_count_once_over_several_paths(spark, scratch, source):
    sinks = [{"name": "ok", "input": "s0"}, {"name": "bad", "input": "v0_ko", "paths": [f"{scratch}/a", f"{scratch}/b"]}]
    assert run_flow(spark, _flow("paths", f"{scratch}/out", [source], sinks)).rejected_rows == 1


def test_one_message_for_a_rule_with_two_arguments(spark):
    df = spark.createDataFrame([(1,)], "x int")
    rules = [{"rule": "above", "additional": "5"}, {"rule": "above", "additional": "9"}]
    v = plan(df, [{"field": "x", "validations": rules}], Catalog().extend({"above": "field1 > additional"}))
    assert v.outcomes().first()["errors"] == ["x: error validation above"]


@pytest.mark.parametrize("template", ["field1 / sum(field1) OVER (PARTITION BY field2)", "coalesce(count(1) OVER (PARTITION BY field1), 0)"])
def test_window_inside_an_expression(spark, template):
    df = spark.createDataFrame([(1.0, "a"), (3.0, "a"), (2.0, None)], "x double, k string")
    fields = ["x", "k"] if "field2" in template else ["k"]
    got = add_fields(df, [{"name": "y", "function": "f", "fields": fields}], Catalog().extend({"f": template}))
    want = df.withColumn("y", F.expr(template.replace("field2", "k").replace("field1", fields[0])))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_patterns_and_odd_spellings_of_the_source_are_refused(spark, scratch):
    spark.createDataFrame([(1, "a"), (None, "b"), (2, "c")], "x int, name string").write.json(f"{scratch}/in1.json")
    sinks = [{"name": "ok", "input": "s0", "paths": [f"{scratch}/ok"]}, {"name": "bad", "input": "v0_ko", "paths": [f"{scratch}/ko"]}]
    spellings = {
        f"{scratch}/in*.json": scratch,
        f"{scratch}/{{in,out}}[0-9].json": f"{scratch}/./x/..",
        f"file://{scratch}/in1.json": scratch,
        f"{scratch}/in?.json/*": scratch,
    }
    for path, out in spellings.items():
        flow = _flow("same", f"{scratch}/out", [{"name": "s0", "path": path, "format": "JSON"}], sinks)
        flow["sinks"][0] |= {"name": "in1", "format": "JSON", "paths": [out]}
        result = run_flow(spark, flow)
        assert result.status == "ERROR" and "in1.json" in result.error, path
    assert sorted(os.listdir(scratch)) == ["in1.json"] and spark.read.json(f"{scratch}/in1.json").count() == 3


def test_files_of_a_given_table_are_not_overwritten(spark, scratch, source):
    sinks = [{"name": "in", "input": "s0", "paths": [f"{scratch}/x"]}, {"name": "bad", "input": "v0_ko"}]
    spark.read.parquet(source["path"]).coalesce(1).write.parquet(f"{scratch}/x/in.parquet")
    part = next(f for f in os.listdir(f"{scratch}/x/in.parquet") if f.startswith("part"))
    for path, name in ((f"{scratch}/x", "in"), (f"{scratch}/x/in.parquet", part.removesuffix(".parquet"))):
        flow = _flow("given", f"{scratch}/out", [{"name": "s0"}], [sinks[0] | {"paths": [path], "name": name}, sinks[1]])
        assert run_flow(spark, flow, sources={"s0": spark.read.parquet(f"{scratch}/x/in.parquet")}).status == "ERROR"


def test_a_flow_reads_what_another_writes_only_behind_it(spark, scratch, source):
    quarantine = {"name": "bad", "input": "v0_ko", "paths": [f"{scratch}/ko"]}
    first = _flow("first", f"{scratch}/a", [source], [{"name": "ok", "input": "s0"}, quarantine])
    second = _flow("second", f"{scratch}/b", [{"name": "s0", "path": f"{scratch}/a/ok.parquet", "format": "PARQUET"}], [{"name": "ok", "input": "s0"}, quarantine | {"paths": [f"{scratch}/ko2"]}])
    results = run_all(spark, {"dataflows": [second, first]})
    assert [r.status for r in results] == ["ERROR", "ERROR"] and all("ok.parquet" in r.error for r in results)
    assert not os.path.exists(f"{scratch}/a")
    results = run_all(spark, {"dataflows": [second | {"after": ["first"]}, first]}, max_parallel=1)
    assert [(r.status, r.accepted_rows) for r in results] == [("OK", 1), ("OK", 1)]
    broken = first | {"sinks": first["sinks"][:1]}
    assert [r.status for r in run_all(spark, {"dataflows": [second | {"after": ["first"]}, broken]})] == ["ERROR", "ERROR"]
    for after in (["second"], ["nobody"]):
        with pytest.raises(ValueError):
            run_all(spark, {"dataflows": [second | {"after": after}, first]})


@pytest.mark.parametrize("mode", ["OVERWRITE", "APPEND"])
def test_a_failing_sink_leaves_every_target_as_it_was(spark, scratch, source, mode):
    sinks = [{"name": n, "input": "s0", "format": f, "saveMode": mode} for n, f in (("one", "JSON"), ("two", "PARQUET"))] + [{"name": "bad", "input": "v0_ko", "saveMode": mode}]
    flow = _flow("all", f"{scratch}/out", [source], sinks)
    assert run_flow(spark, flow).status == "OK"
    held = sorted(os.path.join(d, f) for d, _, files in os.walk(f"{scratch}/out") for f in files)

    rows = spark.read.parquet(source["path"])
    failing = rows.withColumn("name", F.when(F.col("x").isNull(), F.raise_error(F.lit("made up"))).otherwise(F.col("name")))

    def refuse(target):
        if target.sink == "bad":
            raise RuntimeError("refused by the audit")

    assert run_flow(spark, flow, sources={"s0": failing}).status == "ERROR"
    assert run_flow(spark, flow, audit=refuse).status == "ERROR"
    assert sorted(os.path.join(d, f) for d, _, files in os.walk(f"{scratch}/out") for f in files) == held
    assert run_flow(spark, flow).status == "OK"
    for name, fmt in (("one", "json"), ("two", "parquet"), ("bad", "parquet")):
        assert spark.read.format(fmt).load(f"{scratch}/out/{name}.{fmt}").count() == (2 if mode == "APPEND" else 1)
    assert not [f for f in os.listdir(f"{scratch}/out") if f.startswith("_")]


def test_a_failing_move_takes_the_earlier_ones_back(spark, scratch, source, monkeypatch):
    from sluice.sinks import fs

    sinks = [{"name": "ok", "input": "s0"}, {"name": "bad", "input": "v0_ko"}]
    flow = _flow("moves", f"{scratch}/out", [source], sinks)
    run_flow(spark, flow)
    before = {n: sorted(os.listdir(f"{scratch}/out/{n}.parquet")) for n in ("ok", "bad")}
    rename, calls = fs.rename, []

    def fourth_fails(session, a, b):
        calls.append(b)
        if len(calls) == 4:
            raise OSError("made up")
        rename(session, a, b)

    monkeypatch.setattr(fs, "rename", fourth_fails)
    assert run_flow(spark, flow).status == "ERROR"
    assert {n: sorted(os.listdir(f"{scratch}/out/{n}.parquet")) for n in ("ok", "bad")} == before


def test_replaced_rows_stay_if_moves_cannot_be_taken_back(spark, scratch, source, monkeypatch):
    from sluice.sinks import fs

    flow = _flow("moves", f"{scratch}/out", [source], [{"name": "ok", "input": "s0"}, {"name": "bad", "input": "v0_ko"}])
    run_flow(spark, flow)
    held = {f for _, _, files in os.walk(f"{scratch}/out") for f in files if f.startswith("part")}
    rename, calls = fs.rename, []

    def fails_from_the_second(session, a, b):
        calls.append(b)
        if len(calls) > 1:
            raise OSError("made up")
        rename(session, a, b)

    monkeypatch.setattr(fs, "rename", fails_from_the_second)
    assert run_flow(spark, flow).status == "ERROR"
    assert held <= {f for _, _, files in os.walk(f"{scratch}/out") for f in files}


def test_an_existing_quarantine_is_refused_before_accepted_rows_are_written(spark, scratch, source):
    flow = _flow("error", f"{scratch}/out", [source], [{"name": "ok", "input": "s0"}, {"name": "bad", "input": "v0_ko", "saveMode": "ERROR"}])
    spark.range(1).write.parquet(f"{scratch}/out/bad.parquet")
    assert run_flow(spark, flow).status == "ERROR" and os.listdir(f"{scratch}/out") == ["bad.parquet"]


def test_rules_over_other_rows_are_evaluated_once(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def look(batches):
        for b in batches:
            seen.add(b.num_rows)
            yield b

    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "x int, name string")
    catalog = Catalog().extend([CatalogEntry("once", RULE, "count(1) OVER (PARTITION BY field1) = 1"), CatalogEntry("known", RULE, "field1 IN (SELECT additional)")])
    for rule, passes in (({"rule": "known", "additional": "id FROM VALUES (2) AS t(id)"}, 1), ("once", 2)):
        seen.value = 0
        flow = _flow("once", f"{scratch}/{passes}", [{"name": "s0"}], [{"name": "ok", "input": "s0"}, {"name": "bad", "input": "v0_ko"}])
        flow["transformations"][0]["params"]["validations"] = [{"field": "x", "validations": [rule]}]
        result = run_flow(spark, flow, catalog=catalog, sources={"s0": rows.mapInArrow(look, rows.schema)})
        assert (result.status, result.accepted_rows, result.rejected_rows) == ("OK", 1, 2)
        assert seen.value == passes * 3  # a group's count and the rows that it is joined to; never once more per output


def test_other_targets_are_written_from_a_parquet_target(spark, scratch, source):
    def no_copy(target):
        assert not [d for d in os.listdir(work_root(spark).removeprefix("file:") + "/sluice") if d.startswith("staged-accepted-fan")]

    os.makedirs(work_root(spark).removeprefix("file:") + "/sluice", exist_ok=True)
    sinks = [{"name": "text", "input": "fan", "format": "JSON"}, {"name": "ok", "input": "fan"}, {"name": "bad", "input": "v0_ko"}]
    result = run_flow(spark, _flow("fan", f"{scratch}/out", [source | {"name": "fan"}], sinks), audit=no_copy)
    assert (result.status, result.accepted_rows) == ("OK", 1) and [t.sink for t in result.targets] == ["text", "ok", "bad"]
    assert [r.name for t in result.targets[:2] for r in t.read(spark).collect()] == ["a", "a"]
