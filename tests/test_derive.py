import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sluice.functions.catalog import Catalog
from sluice.operators.derive import DerivationError, add_fields

CAT = Catalog().extend(
    {
        "difference": "field2 - field1",
        "square": "field1 * field1",
        "officeRows": "count(1) OVER (PARTITION BY field1)",
        "officePay": "sum(field2) OVER (PARTITION BY field1)",
        "rank": "row_number() OVER (PARTITION BY field1 ORDER BY field2)",
    }
)


def test_chained_fields_use_earlier_columns(spark):
    df = spark.createDataFrame([(1, 10.0, 3.0), (2, None, 1.0)], "id bigint, salary double, bonus double")
    out = add_fields(
        df,
        [
            {"name": "gap", "function": "difference", "fields": ["bonus", "salary"]},
            {"name": "gap_sq", "function": "square", "fields": ["gap"]},
        ],
        CAT,
    )
    assert out.columns == ["id", "salary", "bonus", "gap", "gap_sq"]
    assert sorted(tuple(r) for r in out.select("id", "gap", "gap_sq").collect()) == [(1, 7.0, 49.0), (2, None, None)]


def test_name_clash_is_refused(spark):
    df = spark.createDataFrame([(1, 2)], "id bigint, age bigint")
    with pytest.raises(DerivationError):
        add_fields(df, [{"name": "age", "function": "square", "fields": ["age"]}], CAT)


def test_current_timestamp_is_the_run_timestamp(spark):
    ts = dt.datetime(2026, 7, 1, 8, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(1,), (2,)], "id bigint")
    out = add_fields(df, [{"name": "dt", "function": "current_timestamp"}], run_ts=ts)
    assert {r[0] for r in out.select(F.unix_micros("dt")).collect()} == {int(ts.timestamp() * 1_000_000)}


def test_group_window_templates_equal_spark_windows(spark):
    # A skewed key, NULL keys, repeated rows and case-distinct keys.
    rows = [(i, "HOT", float(i)) for i in range(40)] + [
        (100, None, 1.0),
        (101, None, None),
        (102, "hot", 2.0),
        (103, " HOT ", 3.0),
        (103, " HOT ", 3.0),
    ]
    df = spark.createDataFrame(rows, "id bigint, office string, pay double").repartition(3)
    out = add_fields(
        df,
        [
            {"name": "n", "function": "officeRows", "fields": ["office"]},
            {"name": "total", "function": "officePay", "fields": ["office", "pay"]},
        ],
        CAT,
    )
    w = Window.partitionBy("office")
    want = df.select("*", F.count(F.lit(1)).over(w).alias("n"), F.sum("pay").over(w).alias("total"))
    assert out.columns == want.columns
    assert Counter(tuple(r) for r in out.collect()) == Counter(tuple(r) for r in want.collect())


def test_ordered_windows_keep_spark_window(spark):
    df = spark.createDataFrame([(1, "A", 2.0), (2, "A", 1.0), (3, "B", 5.0)], "id bigint, office string, pay double")
    out = add_fields(df, [{"name": "r", "function": "rank", "fields": ["office", "pay"]}], CAT)
    assert sorted(tuple(r) for r in out.select("id", "r").collect()) == [(1, 2), (2, 1), (3, 1)]
