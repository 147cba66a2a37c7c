"""Jobs whose output holds an open value (the run time) or a status report,
checked by DuckDB on every other column and by their laws."""

import math
import os
from collections import Counter

import pytest

from oracle import assert_same, duck_rows, spark_rows
from sluice.jobs import derivations, flows, rules, sinks

ACCEPTED = "office <> '' AND age IS NOT NULL"
ERRORS = (
    "list_concat(CASE WHEN (office <> '') IS NOT TRUE THEN ['office: error validation notEmpty'] ELSE []::VARCHAR[] END, "
    "CASE WHEN age IS NULL THEN ['age: error validation notNull'] ELSE []::VARCHAR[] END)"
)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _one_timestamp(df, col="dt"):
    assert df.select(col).distinct().count() == 1
    assert df.filter(df[col].isNull()).count() == 0


def test_rejected_rows(spark, folder):
    df = rules.rejected_rows(spark, folder)
    _one_timestamp(df)
    cols = [c for c in df.columns if c != "dt"]
    assert_same(df.select(*cols), folder, f"SELECT *, {ERRORS} AS arraycoderrorbyfield FROM person_raw WHERE NOT coalesce({ACCEPTED}, false)")


def test_quarantine_sink_round_trip(spark, folder):
    df = sinks.quarantine_sink(spark, folder)
    _one_timestamp(df)
    assert_same(
        df.drop("dt"),
        folder,
        f"SELECT record_id, batch_id, name, age, office, {ERRORS} AS arraycoderrorbyfield FROM person_raw WHERE NOT coalesce({ACCEPTED}, false)",
    )


def test_add_fields_and_every_step(spark, folder):
    df = derivations.add_fields(spark, folder)
    _one_timestamp(df)
    assert_same(df.drop("dt"), folder, f"SELECT record_id, batch_id, office, upper(trim(office)) AS office_code FROM person_raw WHERE {ACCEPTED}")
    steps = flows.every_add_fields_step(spark, folder)
    _one_timestamp(steps)
    assert_same(
        steps.drop("dt"),
        folder,
        f"SELECT record_id, batch_id, upper(trim(office)) AS office_code, upper(trim(office)) || name AS label FROM person_raw WHERE {ACCEPTED}",
    )


def test_person_ingest_flow_laws(spark, folder):
    df = flows.person_ingest_flow(spark, folder)
    _one_timestamp(df)
    rows = df.collect()
    want = Counter(tuple(r) for r in duck_rows(folder, "SELECT record_id, batch_id, name, age, office FROM person_raw"))
    assert Counter((r["record_id"], r["batch_id"], r["name"], r["age"], r["office"]) for r in rows) == want
    assert all(len(r["errors"]) >= 1 for r in rows if r["outcome"] == "ko")
    assert all(r["office"] and r["age"] is not None for r in rows if r["outcome"] == "ok")


def test_spec_preflight_errors(spark, folder):
    got = {r["variant"]: (r["status"], r["files_written"]) for r in flows.spec_preflight_errors(spark, folder).collect()}
    assert got.pop("baseline")[0] == "OK"
    assert set(got.values()) == {("ERROR", 0)}
    assert len(got) == 9


def test_max_records_per_file(spark, folder):
    (row,) = sinks.max_records_per_file(spark, folder).collect()
    (n,) = duck_rows(folder, "SELECT count(*) FROM person_raw")[0]
    assert row["rows_read"] == n
    assert row["files"] >= math.ceil(n / 1000)
    assert row["max_rows_per_file"] <= 1000


def test_generic_spec_run(spark, folder):
    got = {r["flow_name"]: r for r in flows.generic_spec_run(spark, folder).collect()}
    assert {k: v["status"] for k, v in got.items()} == {"adults": "OK", "signup_lines": "OK"}
    (n,) = duck_rows(folder, "SELECT count(*) FROM person_raw")[0]
    assert got["adults"]["accepted_rows"] + got["adults"]["rejected_rows"] == n
    (lines,) = duck_rows(folder, "SELECT count(*) FROM person_lines")[0]
    assert got["signup_lines"]["accepted_rows"] + got["signup_lines"]["rejected_rows"] == lines


def test_accepted_rows_validate_again_to_nothing(spark, folder):
    from sluice.jobs.common import STANDARD_RULES
    from sluice.operators.validate import plan

    accepted = rules.accepted_rows(spark, folder)
    assert plan(accepted, STANDARD_RULES).rejected().count() == 0
    assert spark_rows(accepted.groupBy().count())[0][0] == duck_rows(folder, f"SELECT count(*) FROM person_raw WHERE {ACCEPTED}")[0][0]
