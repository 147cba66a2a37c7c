"""Values over groups against Spark's own windows."""

import math

import pytest
from pyspark.sql import functions as F

from sluice import add_fields
from sluice.functions.catalog import Catalog
from sluice.operators.groups import lift
from sluice.operators.validate import plan

TEMPLATES = [
    "max(x) OVER (PARTITION BY k) - x",
    "x / nullif(sum(x) over (partition by k), 0)",
    "CASE WHEN x IS NOT NULL THEN rank() OVER (PARTITION BY k ORDER BY x DESC) END",
    "rank() OVER (PARTITION BY k, upper(k) ORDER BY x ASC NULLS LAST, n DESC) * 10 + count(*) OVER (PARTITION BY (k))",
    "concat(')over(', k, max(concat(k, ' over (partition by x)')) OVER (PARTITION BY k))",
    "sum(n) OVER (PARTITION BY k ORDER BY n, x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)",
    "(SELECT max(id) FROM range(3)) + count(1) OVER (PARTITION BY k)",
    "sum(n) OVER ()",
]


@pytest.fixture(scope="module")
def rows(spark):
    values = [None, 0.0, -0.0, 1.5, 1.5, float("nan"), 7.0]
    made = [(values[i % 7], [None, "a", "a", "b", ""][i % 5], i) for i in range(70)]
    return spark.createDataFrame(made, "x double, k string, n int")


def _plain(df):
    return sorted(str([None if v is None else "nan" if isinstance(v, float) and math.isnan(v) else round(v, 9) + 0 if isinstance(v, float) else v for v in r]) for r in df.collect())


@pytest.mark.parametrize("template", TEMPLATES)
def test_templates_give_what_spark_gives(rows, template):
    got = add_fields(rows, [{"name": "y", "function": "f"}], Catalog().extend({"f": template}))
    assert got.columns == ["x", "k", "n", "y"]
    assert _plain(got) == _plain(rows.withColumn("y", F.expr(template)))


def test_whole_groups_and_ranks_need_no_window(rows):
    for template in TEMPLATES[:5]:
        assert "over" not in lift(template.replace("')over('", "''").replace("' over (partition by x)'", "''"), {}).lower()


def test_rules_compare_rows_with_their_group(spark, rows):
    catalog = Catalog().extend({"alone": "field1 IS NULL OR count(1) OVER (PARTITION BY field1) = 1", "first": "row_number() OVER (PARTITION BY field1 ORDER BY n) = 1", "small": "field1 < 65"})
    steps = [[{"field": "n", "validations": ["small"]}], [{"field": "k", "validations": ["first"]}], [{"field": "k", "validations": ["alone"]}]]
    got = {r["n"]: (r["failed_step"], r["errors"]) for r in plan(rows, steps, catalog).outcomes().collect()}
    # the first of every k is the only one left for the last step
    assert {n for n, (step, _) in got.items() if step is None} == {0, 1, 3, 4}
    assert got[66] == (1, ["n: error validation small"]) and got[2] == (2, ["k: error validation first"])
    one = plan(rows, [{"field": "k", "validations": ["alone", "first"]}], catalog)
    assert one.accepted().columns == rows.columns and {r["n"] for r in one.accepted().collect()} == {0}
    assert one.rejected().columns == [*rows.columns, "dt", "arraycoderrorbyfield"] and one.rejected().count() == 69
