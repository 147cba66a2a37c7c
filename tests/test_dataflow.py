import datetime as dt
import json
import os
import warnings

import pytest

from sluice.plans.dataflow import Dataflow, SkippedDerivationWarning, SpecError, run_all, run_flow
from sluice.sinks import fs

RUN_TS = dt.datetime(2023, 7, 18, 13, 18, 18, 394000, tzinfo=dt.timezone.utc)
STANDARD = [{"field": "office", "validations": ["notEmpty"]}, {"field": "age", "validations": ["notNull"]}]
KEEP_NULLS = {"ignoreNullFields": False}


def _write_lines(path: str, lines: list[str]) -> str:
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "input.json"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def _flow(src_path: str, out: str, fmt: str = "JSON", name: str = "people", src_format: str = "JSON", **source) -> dict:
    return {
        "name": name,
        "sources": [{"name": "person_inputs", "path": src_path, "format": src_format, **source}],
        "transformations": [
            {"name": "validation", "type": "validate_fields", "params": {"input": "person_inputs", "validations": STANDARD}},
            {
                "name": "ok_with_date",
                "type": "add_fields",
                "params": {"input": "person_inputs", "addFields": [{"name": "dt", "function": "current_timestamp"}]},
            },
        ],
        "sinks": [
            {"input": "person_inputs", "name": "raw-ok", "paths": [f"{out}/ok"], "format": fmt, "saveMode": "OVERWRITE", "options": KEEP_NULLS},
            {"input": "validation_ko", "name": "raw-ko", "paths": [f"{out}/ko"], "format": fmt, "saveMode": "OVERWRITE", "options": KEEP_NULLS},
        ],
    }


def _read_json_lines(folder: str) -> list[dict]:
    out = []
    for f in sorted(os.listdir(folder)):
        if f.startswith("part-"):
            with open(os.path.join(folder, f), encoding="utf-8") as fh:
                out += [json.loads(line) for line in fh if line.strip()]
    return out


GOLDEN = ['{"name":"Xabier","age":39,"office":""}', '{"name":"Miguel","office":"RIO"}', '{"name":"Fran","age":31,"office":"RIO"}']


def test_golden_case(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        src = _write_lines(f"{scratch}/in", GOLDEN)
        result = run_flow(spark, _flow(src, scratch), run_ts=RUN_TS)
        assert result.status == "OK", result.error
        ok = _read_json_lines(f"{scratch}/ok/raw-ok.json")
        ko = _read_json_lines(f"{scratch}/ko/raw-ko.json")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert ok == [{"age": 31, "name": "Fran", "office": "RIO", "dt": "2023-07-18T15:18:18.394+02:00"}]
    assert sorted(ko, key=lambda r: r["name"]) == [
        {"age": None, "name": "Miguel", "office": "RIO", "dt": "2023-07-18T15:18:18.394+02:00", "arraycoderrorbyfield": ["age: error validation notNull"]},
        {"age": 39, "name": "Xabier", "office": "", "dt": "2023-07-18T15:18:18.394+02:00", "arraycoderrorbyfield": ["office: error validation notEmpty"]},
    ]
    assert result.accepted_rows == 1 and result.rejected_rows == 2


def test_corrupt_json_fails_before_any_write(spark, scratch):
    # A damaged line made up for the test.
    src = _write_lines(f"{scratch}/in", ['{"name":"a","age":1,"office":"X"}', "{oops", '{"name":"b","age":2,"office":"Y"}'])
    result = run_flow(spark, _flow(src, scratch))
    assert result.status == "ERROR"
    assert not fs.exists(spark, f"{scratch}/ok") and not fs.exists(spark, f"{scratch}/ko")
    declared = run_flow(spark, _flow(src, f"{scratch}/declared", schema="name string, age bigint, office string"))
    assert declared.status == "ERROR"
    assert not fs.exists(spark, f"{scratch}/declared/ok")
    renamed = run_flow(
        spark,
        _flow(src, f"{scratch}/renamed", schema="name string, age bigint, office string", options={"columnNameOfCorruptRecord": "bad"}),
    )
    assert renamed.status == "ERROR"


def test_drop_malformed_keeps_well_formed_rows(spark, scratch):
    src = _write_lines(f"{scratch}/in", ['{"name":"a","age":1,"office":"X"}', "{oops", '{"name":"b","age":"2","office":"Y"}', '{"name":"c","age":3,"office":"Z"}'])
    flow = _flow(src, scratch, schema="name string, age bigint, office string", options={"mode": "DROPMALFORMED"})
    result = run_flow(spark, flow)
    assert result.status == "OK", result.error
    assert result.accepted_rows == 2 and result.rejected_rows == 0


def test_every_row_valid_still_creates_an_empty_quarantine(spark, scratch):
    src = _write_lines(f"{scratch}/in", ['{"name":"a","age":1,"office":"X"}'])
    result = run_flow(spark, _flow(src, scratch, fmt="PARQUET"))
    assert result.status == "OK"
    back = spark.read.parquet(f"{scratch}/ko/raw-ko.parquet")
    assert back.count() == 0
    assert back.columns == ["age", "name", "office", "dt", "arraycoderrorbyfield"]


def test_append_twice_doubles_rows_and_overwrite_replaces(spark, scratch):
    src = _write_lines(f"{scratch}/in", GOLDEN)
    flow = _flow(src, scratch, fmt="PARQUET")
    for s in flow["sinks"]:
        s["saveMode"] = "APPEND"
    run_flow(spark, flow)
    run_flow(spark, flow)
    assert spark.read.parquet(f"{scratch}/ok/raw-ok.parquet").count() == 2
    assert spark.read.parquet(f"{scratch}/ko/raw-ko.parquet").count() == 4
    for s in flow["sinks"]:
        s["saveMode"] = "OVERWRITE"
    run_flow(spark, flow)
    assert spark.read.parquet(f"{scratch}/ok/raw-ok.parquet").count() == 1


def test_max_records_per_file_keeps_every_row(spark, scratch):
    src = _write_lines(f"{scratch}/in", [json.dumps({"name": f"n{i}", "age": i, "office": "X"}) for i in range(10)])
    flow = _flow(src, scratch, fmt="PARQUET")
    flow["sinks"][0]["options"] = {"maxRecordsPerFile": 4}
    flow["sources"][0]["options"] = {}
    run_flow(spark, flow)
    target = f"{scratch}/ok/raw-ok.parquet"
    assert spark.read.parquet(target).count() == 10
    assert len(fs.data_files(spark, target)) >= 3


def test_csv_quarantine_holds_error_list_as_json(spark, scratch):
    src = _write_lines(f"{scratch}/in", GOLDEN)
    flow = _flow(src, scratch)
    flow["sinks"][1].update({"format": "CSV", "options": {"header": True}})
    assert run_flow(spark, flow).status == "OK"
    back = spark.read.option("header", True).csv(f"{scratch}/ko/raw-ko.csv")
    got = sorted(r["arraycoderrorbyfield"] for r in back.collect())
    assert got == ['["age: error validation notNull"]', '["office: error validation notEmpty"]']


@pytest.mark.parametrize(
    "breakage",
    ["unknown_type", "unknown_rule", "unknown_function", "unknown_input", "no_quarantine", "short_paths", "duplicate_source", "dt_in_input", "name_clash", "ambiguous_alias"],
)
def test_broken_specs_write_nothing(spark, scratch, breakage):
    src = _write_lines(f"{scratch}/in", GOLDEN)
    flow = _flow(src, f"{scratch}/out")
    t = flow["transformations"]
    if breakage == "unknown_type":
        t[0]["type"] = "validate_field"
    elif breakage == "unknown_rule":
        t[0]["params"]["validations"] = [{"field": "age", "validations": ["isPositive"]}]
    elif breakage == "unknown_function":
        t[1]["params"]["addFields"][0]["function"] = "now"
    elif breakage == "unknown_input":
        t[1]["params"]["input"] = "people"
    elif breakage == "no_quarantine":
        flow["sinks"] = flow["sinks"][:1]
    elif breakage == "short_paths":
        flow["sources"].append({"name": "more", "path": src, "format": "JSON"})
    elif breakage == "duplicate_source":
        flow["sources"].append(dict(flow["sources"][0]))
    elif breakage == "dt_in_input":
        _write_lines(f"{scratch}/dt", ['{"name":"a","age":1,"office":"X","dt":"2020-01-01"}'])
        flow["sources"][0]["path"] = f"{scratch}/dt"
        t.pop(1)
    elif breakage == "name_clash":
        t[1]["params"]["addFields"][0]["name"] = "age"
    elif breakage == "ambiguous_alias":
        flow["sources"].append({"name": "more", "path": src, "format": "JSON"})
        flow["sinks"][1]["paths"].append(f"{scratch}/out/ko2")
        t.append({"name": "validation", "type": "validate_fields", "params": {"input": "more", "validations": STANDARD}})
    result = run_flow(spark, flow)
    assert result.status == "ERROR"
    assert not fs.exists(spark, f"{scratch}/out")


def test_derivation_on_unvalidated_source_is_skipped_with_a_warning(spark, scratch):
    src = _write_lines(f"{scratch}/in", GOLDEN)
    flow = _flow(src, scratch, fmt="PARQUET")
    flow["transformations"] = flow["transformations"][1:]
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        result = Dataflow(spark, flow).run()
    assert any(issubclass(w.category, SkippedDerivationWarning) for w in caught)
    assert result.warnings
    back = spark.read.parquet(f"{scratch}/ok/raw-ok.parquet")
    assert back.count() == 3 and "dt" not in back.columns
    assert not fs.exists(spark, f"{scratch}/ko/raw-ko.parquet")


def test_failed_flow_does_not_stop_the_others(spark, scratch):
    src = _write_lines(f"{scratch}/in", GOLDEN)
    good1 = _flow(src, f"{scratch}/a", name="a")
    good2 = _flow(src, f"{scratch}/b", name="b")
    bad = _flow(f"{scratch}/missing", f"{scratch}/c", name="c")
    results = run_all(spark, {"dataflows": [good1, bad, good2]}, max_parallel=3)
    assert [(r.flow, r.status) for r in results] == [("a", "OK"), ("c", "ERROR"), ("b", "OK")]
    assert spark.read.json(f"{scratch}/b/ok/raw-ok.json").count() == 1
    with pytest.raises(SpecError):
        run_all(spark, {"dataflows": []})


def test_one_run_timestamp_for_both_outputs(spark, scratch):
    src = _write_lines(f"{scratch}/in", GOLDEN)
    run_flow(spark, _flow(src, scratch, fmt="PARQUET"))
    ok = {r[0] for r in spark.read.parquet(f"{scratch}/ok/raw-ok.parquet").select("dt").collect()}
    ko = {r[0] for r in spark.read.parquet(f"{scratch}/ko/raw-ko.parquet").select("dt").collect()}
    assert len(ok | ko) == 1


def test_validations_run_before_derivations_whatever_the_declared_order(spark, scratch):
    src = _write_lines(f"{scratch}/in", GOLDEN)
    flow = _flow(src, scratch, fmt="PARQUET")
    flow["transformations"].reverse()
    assert run_flow(spark, flow).status == "OK"
    ok = spark.read.parquet(f"{scratch}/ok/raw-ok.parquet")
    assert ok.count() == 1 and "dt" in ok.columns
    assert "dt" in spark.read.parquet(f"{scratch}/ko/raw-ko.parquet").columns


def test_field_missing_from_every_row_is_an_error_not_a_failure(spark, scratch):
    src = _write_lines(f"{scratch}/in", GOLDEN)
    flow = _flow(src, f"{scratch}/out")
    flow["transformations"][0]["params"]["validations"] = [{"field": "salary", "validations": ["notNull"]}]
    result = run_flow(spark, flow)
    assert result.status == "ERROR"
    assert not fs.exists(spark, f"{scratch}/out")


def test_step_without_rules_accepts_every_row(spark, scratch):
    src = _write_lines(f"{scratch}/in", GOLDEN)
    flow = _flow(src, scratch, fmt="PARQUET")
    flow["transformations"][0]["params"]["validations"] = []
    result = run_flow(spark, flow)
    assert result.status == "OK"
    assert (result.accepted_rows, result.rejected_rows) == (3, 0)


def test_malformed_csv_fails_before_any_write(spark, scratch):
    os.makedirs(f"{scratch}/in")
    # A row with a value that is not a number, made up for the test.
    with open(f"{scratch}/in/people.csv", "w") as f:
        f.write("name;age;office\nann;31;RIO\nbob;not-a-number;RIO\n")
    flow = _flow(f"{scratch}/in", f"{scratch}/out", src_format="CSV", schema="name string, age bigint, office string", options={"header": True, "sep": ";"})
    result = run_flow(spark, flow)
    assert result.status == "ERROR"
    assert not fs.exists(spark, f"{scratch}/out")
    ok_flow = _flow(f"{scratch}/in", f"{scratch}/out2", src_format="CSV", schema="name string, age bigint, office string", options={"header": True, "sep": ";", "mode": "DROPMALFORMED"})
    result = run_flow(spark, ok_flow)
    assert result.status == "OK" and result.accepted_rows == 1


def test_sources_given_as_dataframes(spark, scratch):
    people = spark.createDataFrame([(1, 30, "HQ"), (2, None, "")], "id bigint, age bigint, office string")
    flow = _flow("unused", scratch, fmt="PARQUET")
    flow["sources"] = [{"name": "person_inputs"}]
    result = run_flow(spark, flow, sources={"person_inputs": people})
    assert (result.accepted_rows, result.rejected_rows) == (1, 1)


def test_command_line_runs_a_spec_file(spark, scratch, capsys):
    from sluice.cli import main

    src = _write_lines(f"{scratch}/in", GOLDEN)
    spec = {"dataflows": [_flow(src, f"{scratch}/a", name="a"), _flow(f"{scratch}/missing", f"{scratch}/b", name="b")]}
    path = f"{scratch}/spec.json"
    with open(path, "w") as f:
        json.dump(spec, f)
    assert main([path, "--max-parallel", "2"]) == 1
    out = capsys.readouterr().out
    assert "a\tOK\taccepted=1\trejected=2" in out and "b\tERROR" in out


def test_staging_copies_are_removed_when_the_flow_ends(spark, scratch):
    from sluice.workspace import work_root

    root = f"{work_root(spark)}/sluice"

    def staged():
        return sorted(n for n in (os.listdir(root.replace("file:", "")) if os.path.isdir(root.replace("file:", "")) else []) if n.startswith("staged-"))

    before = staged()
    src = _write_lines(f"{scratch}/in", GOLDEN)
    flow = _flow(src, scratch, fmt="PARQUET", schema="name string, age bigint, office string")
    flow["sinks"][0]["paths"].append(f"{scratch}/ok2")
    result = run_flow(spark, flow)
    assert result.status == "OK" and result.accepted_rows == 1
    assert spark.read.parquet(f"{scratch}/ok2/raw-ok.parquet").count() == 1
    assert staged() == before


def test_two_sinks_on_one_target_are_refused(spark, scratch):
    src = _write_lines(f"{scratch}/in", GOLDEN)
    flow = _flow(src, f"{scratch}/out")
    flow["sinks"].append(dict(flow["sinks"][0]))
    result = run_flow(spark, flow)
    assert result.status == "ERROR" and "written by two sinks" in result.error
    assert not fs.exists(spark, f"{scratch}/out")


def test_a_flow_missing_a_key_aborts_the_run_before_any_flow_starts(spark, scratch):
    src = _write_lines(f"{scratch}/in", GOLDEN)
    good = _flow(src, f"{scratch}/a", name="a")
    broken = _flow(src, f"{scratch}/b", name="b")
    del broken["sinks"]
    with pytest.raises(SpecError):
        run_all(spark, {"dataflows": [good, broken]})
    assert not fs.exists(spark, f"{scratch}/a")
