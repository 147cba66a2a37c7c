import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.functions.catalog import Catalog, CatalogEntry, CatalogError, field_label, split_fields, timestamp_literal

TEMPLATES = Catalog().extend(
    {
        "difference": "field2 - field1",
        "square": "field1 * field1",
        "sum2": "field1 + field2",
        "plusFee": "field1 + additional",
        "twice": "field1 * 2",
        "quoted": "concat(field1, 'field1 additional')",
    }
)


@pytest.mark.parametrize(
    "name,fields,additional,expected",
    [
        ("difference", ["a", "b"], None, 3),
        ("square", ["a"], None, 4),
        ("square", "a", None, 4),
        ("sum2", ["field2", "b"], None, 12),
        ("plusFee", ["additional_fee"], "10", 13),
        ("twice", ["a + b"], None, 14),
    ],
)
def test_templates_bind_by_marker_number(spark, name, fields, additional, expected):
    row = spark.createDataFrame([(2, 5, 7, 3)], "a int, b int, field2 int, additional_fee int")
    sql = TEMPLATES.bind(name, fields, additional)
    assert row.select(F.expr(sql)).first()[0] == expected


def test_wrong_field_count_is_refused():
    with pytest.raises(CatalogError):
        TEMPLATES.bind("sum2", ["a"])
    with pytest.raises(CatalogError):
        TEMPLATES.bind("square", ["a", "b"])
    with pytest.raises(CatalogError):
        TEMPLATES.bind("current_timestamp", ["a"])


def test_missing_additional_and_unknown_name_are_refused():
    with pytest.raises(CatalogError):
        TEMPLATES.bind("plusFee", ["a"])
    with pytest.raises(CatalogError):
        TEMPLATES.bind("noSuchRule", ["a"])


def test_markers_inside_quotes_are_kept():
    sql = TEMPLATES.bind("quoted", ["name"])
    assert sql == "concat((name), 'field1 additional')"


def test_run_timestamp_replaces_current_timestamp(spark):
    ts = dt.datetime(2026, 7, 1, 12, 30, 0, 123456, tzinfo=dt.timezone.utc)
    cat = Catalog().extend({"age_days": "datediff(current_timestamp(), field1)"})
    assert "current_timestamp" not in cat.bind("age_days", ["d"], run_ts=ts).lower()
    sql = Catalog().bind("current_timestamp", run_ts=ts)
    assert sql == timestamp_literal(ts)
    got = spark.range(1).select(F.unix_micros(F.expr(sql))).first()[0]
    assert got == int(ts.timestamp() * 1_000_000)


def test_naive_run_timestamp_is_refused():
    with pytest.raises(CatalogError):
        timestamp_literal(dt.datetime(2026, 1, 1))


def test_split_fields_respects_parentheses_and_quotes():
    assert split_fields("bonus,salary") == ["bonus", "salary"]
    assert split_fields("coalesce(a, b), c") == ["coalesce(a, b)", "c"]
    assert split_fields("concat(a, ','), b") == ["concat(a, ',')", "b"]
    assert split_fields("address.city") == ["address.city"]


def test_field_label_uses_list_text_for_lists():
    assert field_label("office") == "office"
    assert field_label(["bonus", "salary"]) == "['bonus', 'salary']"


def test_extend_adds_without_replacing_builtins_from_tables():
    rows = [
        {"rule_name": "notEmpty", "kind": "rule", "template": "field1 != ''"},
        {"rule_name": "isAdult", "kind": "rule", "template": "field1 >= 18"},
    ]
    cat = Catalog.from_rows(rows)
    assert "CAST" in cat.bind("notEmpty", "x")
    assert cat.bind("isAdult", "age") == "(age) >= 18"
    assert "notNull" in cat and "concat" in cat
    assert Catalog().extend([CatalogEntry("notNull", "rule", "field1 IS NULL")]).bind("notNull", "x") == "(x) IS NULL"
