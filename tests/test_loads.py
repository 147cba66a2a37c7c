"""Restarts of incremental and streaming loads."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sluice.plans.incremental import IncrementalLoad
from sluice.streaming.ingest import ingested, latest_counts, read_stream, start_ingest, start_reject_counts

STANDARD = [{"field": "office", "validations": ["notEmpty"]}, {"field": "age", "validations": ["notNull"]}]
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _records(spark):
    rows = []
    for b in range(6):
        for i in range(5):
            rows.append((b * 10 + i, b, None if i == 0 else 20 + i, "" if i == 1 else "HQ"))
    rows.append((999, 99, 30, "HQ"))  # a batch that is not listed
    rows.append((3, 0, 23, "HQ"))  # a repeated row
    return spark.createDataFrame(rows, "record_id bigint, batch_id bigint, age bigint, office string")


def _batches(spark):
    return spark.createDataFrame(
        [(b, T0 + dt.timedelta(days=6 - b)) for b in range(6)] + [(50, T0)], "batch_id bigint, landed_at timestamp"
    )


def _state(load):
    return Counter((r["batch_id"], r["record_id"], r["outcome"], tuple(r["errors"])) for r in load.outcomes().collect())


def test_stop_and_restart_neither_loses_nor_repeats(spark, scratch):
    straight = IncrementalLoad(spark, _records(spark), _batches(spark), STANDARD, f"{scratch}/a", group_size=2)
    straight.run()
    want = _state(straight)
    assert sum(want.values()) == 31
    assert 99 not in {k[0] for k in want}

    load = IncrementalLoad(spark, _records(spark), _batches(spark), STANDARD, f"{scratch}/b", group_size=2)
    first = load.run_once()
    assert first == [5, 4]  # arrival order: the latest ids landed first; batch 50 has no rows yet
    files = _files(f"{scratch}/b")

    def stop(ids):
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        load.run_once(audit=stop)
    assert _files(f"{scratch}/b") == files  # the stopped run leaves no rows behind
    load.run()
    assert _state(load) == want
    late = _records(spark).unionByName(spark.createDataFrame([(500, 50, 30, "HQ")], _records(spark).schema))
    later = IncrementalLoad(spark, late, _batches(spark), STANDARD, f"{scratch}/b")
    assert later.run_once() == [50] and later.run_once() == []
    assert _state(later) == want + Counter([(50, 500, "ok", ())])


def _files(path):
    return sorted(os.path.join(d, f) for d, _, files in os.walk(path) for f in files)


def test_loads_in_which_all_rows_pass_or_fail_can_be_read(spark, scratch):
    for name, age in (("pass", 5), ("fail", None)):
        rows = spark.createDataFrame([(1, 0, age, "HQ")], "record_id bigint, batch_id bigint, age bigint, office string")
        load = IncrementalLoad(spark, rows, _batches(spark), STANDARD, f"{scratch}/{name}")
        load.run()
        assert [r["outcome"] for r in load.outcomes().collect()] == ["ok" if age else "ko"]


def test_the_last_delivery_of_a_file_counts_in_any_order(spark, scratch):
    # file a comes three times, the last time empty; file b twice with one attempt number
    landed = [(1, "a", 1, 0), (2, "a", 2, 1), (3, "b", 1, 5), (4, "b", 1, 7), (5, "c", 1, 2), (6, "a", 3, 3)]
    batches = spark.createDataFrame([(b, f, n, T0 + dt.timedelta(days=d)) for b, f, n, d in landed], "batch_id bigint, file_path string, attempt int, landed_at timestamp")
    rows = [(10 * b + i, b, None if i else 5, "HQ") for b in range(1, 6) for i in range(3)]
    records = spark.createDataFrame(rows, "record_id bigint, batch_id bigint, age bigint, office string")
    states = []
    for n, order in enumerate([[[1, 2, 3, 4, 5, 6]], [[6], [4], [2], [1], [3], [5], [5]], [[1, 3], [2, 4], [5, 6, 1]]]):
        for group in order:
            load = IncrementalLoad(spark, records, batches.where(F.col("batch_id").isin(group)), STANDARD, f"{scratch}/{n}", key="file_path", newest=["attempt", "landed_at", "batch_id"])
            load.run()
        states.append(_state(load))
        assert {b for b, *_ in states[-1]} == {4, 5}
        stored = spark.read.parquet(f"{scratch}/{n}/accepted").unionByName(spark.read.parquet(f"{scratch}/{n}/quarantine"))
        assert stored.count() == 6  # earlier rows are gone, not only hidden
    assert states[0] == states[1] == states[2]


def test_folders_grow_with_the_runs_not_with_the_batches(spark, scratch):
    landed = [(b, f"f{b % 30}", b // 30) for b in range(40)]
    batches = spark.createDataFrame([(b, f, n, T0) for b, f, n in landed], "batch_id bigint, file_path string, attempt int, landed_at timestamp")
    records = spark.createDataFrame([(b, b, b if i else None, "HQ") for b in range(40) for i in range(2)], "record_id bigint, batch_id bigint, age bigint, office string")
    for part in (batches.where("attempt = 0"), batches):
        load = IncrementalLoad(spark, records, part, STANDARD, f"{scratch}/out", key="file_path", newest=["attempt", "landed_at", "batch_id"])
        load.run()
    assert _state(load).keys() == {(b, b, o, e) for b in range(10, 40) for o, e in (("ok", ()), ("ko", ("age: error validation notNull",)))}
    for name in ("accepted", "quarantine", "loaded"):
        assert len(os.listdir(f"{scratch}/out/{name}")) == 2


def test_folders_whose_rows_are_all_replaced_go(spark, scratch):
    batches = spark.createDataFrame([(b, "f", T0 + dt.timedelta(days=b)) for b in range(2)], "batch_id bigint, file_path string, landed_at timestamp")
    records = spark.createDataFrame([(b, b, 5, "HQ") for b in range(2)], "record_id bigint, batch_id bigint, age bigint, office string")
    for part in (batches.where("batch_id = 0"), batches):
        load = IncrementalLoad(spark, records, part, STANDARD, f"{scratch}/out", key="file_path")
        load.run()
    assert _state(load) == Counter([(1, 1, "ok", ())])
    for name in ("accepted", "loaded"):
        assert len(os.listdir(f"{scratch}/out/{name}")) == 1


def test_stream_restart_gives_the_batch_result(spark, scratch):
    rows = [(i, i % 3, None if i % 4 == 0 else i, "" if i % 5 == 0 else "HQ") for i in range(40)]
    schema = "record_id bigint, batch_id bigint, age bigint, office string"
    landing = f"{scratch}/landing"
    df = spark.createDataFrame(rows, schema)
    df.filter("record_id < 20").repartition(3).write.parquet(f"{landing}/w1")
    for wave in (1, 2):
        if wave == 2:
            df.filter("record_id >= 20").repartition(2).write.parquet(f"{landing}/w2")
        stream = read_stream(spark, f"{landing}/*", "parquet", schema, max_files_per_trigger=1)
        q = start_ingest(spark, stream, STANDARD, f"{scratch}/out", f"{scratch}/ckpt")
        q.awaitTermination()
        assert q.exception() is None
    ok = ingested(spark, f"{scratch}/out", "accepted")
    ko = ingested(spark, f"{scratch}/out", "quarantine")
    assert ok.count() + ko.count() == 40
    assert ok.select("record_id").distinct().count() == ok.count()
    want_ko = {r[0] for r in rows if r[2] is None or r[3] == ""}
    assert {r["record_id"] for r in ko.collect()} == want_ko


def test_stream_stops_on_corrupt_input_before_writing(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    # A damaged line made up for the test.
    with open(f"{landing}/a.json", "w") as f:
        f.write('{"record_id":1,"age":3,"office":"HQ"}\n{oops\n')
    stream = read_stream(spark, landing, "json", "record_id bigint, age bigint, office string", corrupt_col="_corrupt_record")
    q = start_ingest(spark, stream, STANDARD, f"{scratch}/out", f"{scratch}/ckpt", corrupt_col="_corrupt_record")
    with pytest.raises(Exception):
        q.awaitTermination()
    assert not os.path.exists(f"{scratch}/out/accepted")


def test_reject_counts_per_hour_include_late_rows(spark, scratch):
    base = dt.datetime(2026, 3, 1, 10, 15)
    rows = [(1, base, 30, "HQ"), (2, base, None, "HQ"), (3, base + dt.timedelta(hours=1), 30, ""), (4, None, 30, "HQ")]
    schema = "record_id bigint, event_ts timestamp, age bigint, office string"
    landing = f"{scratch}/landing"
    spark.createDataFrame(rows[:2], schema).write.parquet(f"{landing}/w1")
    for wave in (1, 2):
        if wave == 2:
            # A late row for the first hour arrives with the second wave.
            spark.createDataFrame(rows[2:] + [(5, base + dt.timedelta(minutes=30), None, "")], schema).write.parquet(f"{landing}/w2")
        stream = read_stream(spark, f"{landing}/*", "parquet", schema)
        q = start_reject_counts(spark, stream, STANDARD, "event_ts", f"{scratch}/counts", f"{scratch}/ckpt")
        q.awaitTermination()
    got = sorted((r["input_rows"], r["rejected_rows"]) for r in latest_counts(spark, f"{scratch}/counts").collect())
    assert got == [(1, 1), (3, 2)]
    hours = {r[0] for r in latest_counts(spark, f"{scratch}/counts").select(F.minute("hour_start")).collect()}
    assert hours == {0}


def test_dataflow_stream_runs_the_spec_per_micro_batch(spark, scratch):
    from sluice.streaming.ingest import start_dataflow_stream

    rows = [(i, i % 3, None if i % 4 == 0 else i, "" if i % 5 == 0 else "HQ") for i in range(30)]
    schema = "record_id bigint, batch_id bigint, age bigint, office string"
    landing = f"{scratch}/landing"
    df = spark.createDataFrame(rows, schema)
    flow = {
        "name": "stream",
        "sources": [{"name": "landing"}],
        "transformations": [
            {"name": "v", "type": "validate_fields", "params": {"input": "landing", "validations": STANDARD}},
            {"name": "d", "type": "add_fields", "params": {"input": "v_ok", "addFields": [{"name": "dt", "function": "current_timestamp"}]}},
        ],
        "sinks": [
            {"input": "v_ok", "name": "ok", "paths": [f"{scratch}/out"], "format": "JSON", "saveMode": "APPEND"},
            {"input": "v_ko", "name": "raw-ko", "paths": [f"{scratch}/out"], "format": "PARQUET", "saveMode": "APPEND"},
        ],
    }
    for wave, cond in ((1, "record_id < 15"), (2, "record_id >= 15")):
        df.filter(cond).repartition(2).write.parquet(f"{landing}/w{wave}")
        stream = read_stream(spark, f"{landing}/*", "parquet", schema, max_files_per_trigger=1)
        q = start_dataflow_stream(spark, flow, stream, f"{scratch}/ckpt")
        q.awaitTermination()
        assert q.exception() is None
    ok = spark.read.json(f"{scratch}/out/ok.json")
    ko = spark.read.parquet(f"{scratch}/out/raw-ko.parquet")
    assert ok.count() + ko.count() == 30
    want_ko = {r[0] for r in rows if r[2] is None or r[3] == ""}
    assert {r["record_id"] for r in ko.collect()} == want_ko
    assert "dt" in ok.columns and ok.select("epoch").distinct().count() >= 2


def test_dataflow_stream_stops_on_corrupt_input(spark, scratch):
    from sluice.streaming.ingest import start_dataflow_stream

    landing = f"{scratch}/landing"
    os.makedirs(landing)
    # A damaged line made up for the test.
    with open(f"{landing}/a.json", "w") as f:
        f.write('{"record_id":1,"age":3,"office":"HQ"}\n{oops\n')
    flow = {
        "name": "stream",
        "sources": [{"name": "landing"}],
        "transformations": [{"name": "v", "type": "validate_fields", "params": {"input": "landing", "validations": STANDARD}}],
        "sinks": [
            {"input": "v_ok", "name": "ok", "paths": [f"{scratch}/out"], "format": "PARQUET", "saveMode": "APPEND"},
            {"input": "v_ko", "name": "raw-ko", "paths": [f"{scratch}/out"], "format": "PARQUET", "saveMode": "APPEND"},
        ],
    }
    stream = read_stream(spark, landing, "json", "record_id bigint, age bigint, office string", corrupt_col="_corrupt_record")
    q = start_dataflow_stream(spark, flow, stream, f"{scratch}/ckpt", corrupt_col="_corrupt_record")
    with pytest.raises(Exception):
        q.awaitTermination()
    assert not os.path.exists(f"{scratch}/out")


def test_outcomes_before_any_load_are_empty(spark, scratch):
    load = IncrementalLoad(spark, _records(spark), _batches(spark), STANDARD, f"{scratch}/none")
    out = load.outcomes()
    assert out.count() == 0
    assert out.columns == ["batch_id", "record_id", "outcome", "errors"]
