"""Approximate reports against exact counts."""

import os

import pytest

from oracle import duck_rows, spark_rows
from sluice.jobs import reports
from sluice.operators.reports import column_profile, message_counts


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_column_profile_counts_exactly_and_estimates_within_five_percent(spark, folder):
    got = {r[0]: r for r in spark_rows(reports.column_profile(spark, folder))}
    want = duck_rows(folder, reports.COLUMN_PROFILE_EXACT_SQL)
    assert set(got) == {r[0] for r in want}
    for name, rows, nulls, empties, distinct in want:
        g = got[name]
        assert g[1:4] == (rows, nulls, empties), name
        assert abs(g[4] - distinct) <= 0.05 * distinct, (name, g[4], distinct)


def test_approx_distinct_rejected(spark, folder):
    sql = """
    SELECT message, count(*) AS n, count(DISTINCT record_id) AS d
    FROM (SELECT record_id, unnest(list_concat(
            CASE WHEN (office <> '') IS NOT TRUE THEN ['office: error validation notEmpty'] ELSE []::VARCHAR[] END,
            CASE WHEN age IS NULL THEN ['age: error validation notNull'] ELSE []::VARCHAR[] END)) AS message
          FROM person_raw)
    GROUP BY message
    """
    want = {m: (n, d) for m, n, d in duck_rows(folder, sql)}
    got = {r[0]: (r[1], r[2]) for r in spark_rows(reports.approx_distinct_rejected(spark, folder))}
    assert set(got) == set(want)
    for m, (n, d) in want.items():
        assert got[m][0] == n
        assert abs(got[m][1] - d) <= 0.05 * d


def test_profile_of_an_empty_table(spark):
    df = spark.createDataFrame([], "a string, b bigint")
    rows = {r["column_name"]: r for r in column_profile(df, ["a", "b"]).collect()}
    assert rows["a"]["rows"] == 0 and rows["a"]["distinct_approx"] == 0.0
    assert rows["b"]["empty_count"] is None


def test_message_counts_share_of_all_rows(spark):
    df = spark.createDataFrame([(["m1", "m2"],), (["m1"],), ([],), ([],)], "errors array<string>")
    got = {r["message"]: (r["step_no"], r["rows"], r["share"]) for r in message_counts(df, {"m1": 1, "m2": 2}).collect()}
    assert got == {"m1": (1, 2, 0.5), "m2": (2, 1, 0.25)}
