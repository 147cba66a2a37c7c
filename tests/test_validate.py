import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.functions.catalog import Catalog, CatalogError
from sluice.operators.validate import ValidationError, plan, plan_step, split

STANDARD = [{"field": "office", "validations": ["notEmpty"]}, {"field": "age", "validations": ["notNull"]}]
E_OFFICE = "office: error validation notEmpty"
E_AGE = "age: error validation notNull"
RUN_TS = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)

EDGE_ROWS = [
    (1, 30, "HQ"),
    (2, 0, " "),
    (3, 30, ""),
    (4, 30, None),
    (5, None, "HQ"),
    (6, None, ""),
    (6, None, ""),
]


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, "id bigint, age bigint, office string")


def _errors_by_id(df, col="arraycoderrorbyfield"):
    return sorted((r["id"], tuple(r[col])) for r in df.collect())


def test_edge_rows_split(edge):
    accepted, rejected = split(edge, STANDARD, run_ts=RUN_TS)
    assert sorted(r["id"] for r in accepted.collect()) == [1, 2]
    assert accepted.columns == ["id", "age", "office"]
    assert _errors_by_id(rejected) == [
        (3, (E_OFFICE,)),
        (4, (E_OFFICE,)),
        (5, (E_AGE,)),
        (6, (E_OFFICE, E_AGE)),
        (6, (E_OFFICE, E_AGE)),
    ]
    assert rejected.columns == ["id", "age", "office", "dt", "arraycoderrorbyfield"]
    stamps = rejected.select(F.unix_micros("dt").alias("u")).distinct().collect()
    assert [r["u"] for r in stamps] == [int(RUN_TS.timestamp() * 1_000_000)]


def test_null_verdict_rejects_and_never_drops(spark):
    df = spark.createDataFrame([(1, None), (2, 5)], "id bigint, n bigint")
    cat = Catalog().extend({"positive": "field1 > 0"})
    accepted, rejected = split(df, [{"field": "n", "validations": ["positive"]}], cat)
    assert [r["id"] for r in accepted.collect()] == [2]
    assert [r["id"] for r in rejected.collect()] == [1]


def test_rule_declared_twice_is_reported_once(edge):
    v = plan(edge, STANDARD + [{"field": "office", "validations": ["notEmpty"]}])
    got = {r["id"]: tuple(r["errors"]) for r in v.annotated().collect()}
    assert got[6] == (E_OFFICE, E_AGE)
    assert got[1] == ()


def test_staged_steps_report_first_failing_step(edge):
    v = plan(edge, [[STANDARD[0]], [STANDARD[1]]])
    rows = sorted((r["id"], r["failed_step"], tuple(r["errors"])) for r in v.annotated().collect())
    assert rows == [
        (1, None, ()),
        (2, None, ()),
        (3, 1, (E_OFFICE,)),
        (4, 1, (E_OFFICE,)),
        (5, 2, (E_AGE,)),
        (6, 1, (E_OFFICE,)),
        (6, 1, (E_OFFICE,)),
    ]
    assert sorted(r["id"] for r in v.rejected(RUN_TS).collect()) == [3, 4, 5, 6, 6]


def test_staged_window_rule_sees_only_survivors(spark):
    # Step 2 counts rows per office among the rows that passed step 1.
    df = spark.createDataFrame([(1, "A", 1), (2, "A", None), (3, "B", 1)], "id bigint, office string, n bigint")
    cat = Catalog().extend({"alone": "count(1) OVER (PARTITION BY field1) = 1"})
    v = plan(df, [[{"field": "n", "validations": ["notNull"]}], [{"field": "office", "validations": ["alone"]}]], cat)
    assert v.windowed
    assert sorted(r["id"] for r in v.accepted().collect()) == [1, 3]
    assert sorted((r["id"], r["failed_step"]) for r in v.annotated().collect()) == [(1, None), (2, 1), (3, None)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_not_empty_judges_text_of_numbers_and_times(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame(
            [(1, 0, 0.0, dt.datetime(2026, 1, 1)), (2, None, None, None)],
            "id bigint, age bigint, salary double, ts timestamp",
        )
        checks = plan_step(df, [{"field": c, "validations": ["notEmpty"]} for c in ("age", "salary", "ts")])
        got = sorted(tuple([r[0]] + list(r[1:])) for r in df.select("id", *[F.coalesce(c.verdict, F.lit(False)) for c in checks]).collect())
        assert got == [(1, True, True, True), (2, False, False, False)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_not_empty_refuses_arrays_and_structs(spark):
    df = spark.createDataFrame([(["a"], (1,))], "tags array<string>, s struct<x:int>")
    for field in ("tags", "s"):
        with pytest.raises(ValidationError):
            plan_step(df, [{"field": field, "validations": ["notEmpty"]}])


def test_unknown_rule_and_non_boolean_rule_are_refused(edge):
    with pytest.raises(CatalogError):
        plan_step(edge, [{"field": "age", "validations": ["isPositive"]}])
    with pytest.raises(ValidationError):
        plan_step(edge, [{"field": ["office", "office"], "validations": ["concat"]}])


def test_nested_and_computed_fields(spark):
    df = spark.createDataFrame(
        [(1, ("Rio",), "  "), (2, (None,), "a"), (3, None, " ")],
        "id bigint, address struct<city:string>, office string",
    )
    v = plan(df, [{"field": "address.city", "validations": ["notNull"]}, {"field": "trim(office)", "validations": ["notEmpty"]}])
    got = sorted((r["id"], tuple(r["errors"])) for r in v.annotated().collect())
    assert got == [
        (1, ("trim(office): error validation notEmpty",)),
        (2, ("address.city: error validation notNull",)),
        (3, ("address.city: error validation notNull",)),
    ]


def test_cross_field_rule_message_uses_list_text(spark):
    df = spark.createDataFrame([(1, 5.0, 1.0), (2, 1.0, None)], "id bigint, bonus double, salary double")
    cat = Catalog().extend({"notAbove": "field1 <= field2"})
    v = plan(df, [{"field": ["bonus", "salary"], "validations": ["notAbove"]}], cat)
    got = sorted((r["id"], tuple(r["errors"])) for r in v.annotated().collect())
    assert got == [(1, ("['bonus', 'salary']: error validation notAbove",)), (2, ("['bonus', 'salary']: error validation notAbove",))]


def test_audit_column_clash_is_refused_unless_renamed(spark):
    df = spark.createDataFrame([(1, None, "x", "y")], "id bigint, age bigint, office string, dt string")
    v = plan(df, STANDARD)
    with pytest.raises(ValidationError):
        v.rejected(RUN_TS)
    renamed = v.rejected(RUN_TS, dt_col="rejected_at", errors_col="reasons")
    assert renamed.columns == ["id", "age", "office", "dt", "rejected_at", "reasons"]
    assert [tuple(r["reasons"]) for r in renamed.collect()] == [(E_AGE,)]


def test_wide_validation_keeps_the_split_exact(spark):
    # 300 rules; each row fails only the rules whose threshold is below its value.
    rows = [(i, float(i)) for i in range(0, 400, 7)] + [(999, None)]
    df = spark.createDataFrame(rows, "id bigint, x double")
    cat = Catalog().extend({f"below{k}": f"field1 < {k}" for k in range(100, 400)})
    checks = [{"field": "x", "validations": [f"below{k}"]} for k in range(100, 400)]
    v = plan(df, checks, cat)
    accepted = sorted(r["id"] for r in v.accepted().collect())
    rejected = {r["id"]: len(r["arraycoderrorbyfield"]) for r in v.rejected(RUN_TS).collect()}
    assert accepted == [i for i, x in rows if x is not None and x < 100]
    want = {i: (300 if x is None else sum(1 for k in range(100, 400) if not x < k)) for i, x in rows}
    assert rejected == {i: n for i, n in want.items() if n > 0}


def test_messages_keep_quotes_and_backslashes(spark):
    df = spark.createDataFrame([(1, None)], "id bigint, x string")
    field = "concat(x, '\\\\', \"it's\")"
    v = plan(df, [{"field": field, "validations": ["notNull"]}])
    (row,) = v.annotated().collect()
    assert list(row["errors"]) == [f"{field}: error validation notNull"]
    cat = Catalog().extend({"both": "field1 IS NOT NULL AND field2 IS NOT NULL"})
    (row,) = plan(df, [{"field": ["x", "x"], "validations": ["both"]}], cat).annotated().collect()
    assert list(row["errors"]) == ["['x', 'x']: error validation both"]
