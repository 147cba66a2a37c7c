"""Laws of validation checked on generated rows."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sluice.operators.validate import plan

STANDARD = [{"field": "office", "validations": ["notEmpty"]}, {"field": "age", "validations": ["notNull"]}]
SCHEMA = "id bigint, age bigint, office string"

rows = st.lists(
    st.tuples(
        st.integers(0, 5),
        st.one_of(st.none(), st.integers(-1, 999)),
        st.one_of(st.none(), st.sampled_from(["", " ", "HQ", "hq ", " ", "RIO"])),
    ),
    max_size=30,
)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(data=rows, parts=st.integers(1, 4))
def test_split_is_a_partition_of_the_input(spark, data, parts):
    df = spark.createDataFrame(data, SCHEMA).repartition(parts)
    v = plan(df, STANDARD)
    accepted = [tuple(r) for r in v.accepted().collect()]
    rejected = v.rejected().collect()
    assert Counter(accepted) + Counter((r["id"], r["age"], r["office"]) for r in rejected) == Counter(data)
    assert all(len(r["arraycoderrorbyfield"]) >= 1 for r in rejected)
    again = plan(v.accepted(), STANDARD).rejected().count()
    assert again == 0


@SETTINGS
@given(data=rows)
def test_results_do_not_depend_on_partitioning(spark, data):
    one = spark.createDataFrame(data, SCHEMA).coalesce(1)
    many = spark.createDataFrame(data, SCHEMA).repartition(5)
    cols = ["id", "age", "office", "errors"]
    a = Counter((r[0], r[1], r[2], tuple(r[3])) for r in plan(one, STANDARD).annotated().select(*cols).collect())
    b = Counter((r[0], r[1], r[2], tuple(r[3])) for r in plan(many, STANDARD).annotated().select(*cols).collect())
    assert a == b
