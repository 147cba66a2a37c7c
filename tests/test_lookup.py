from collections import Counter

from sluice.operators.lookup import with_lookup_flag


def test_lookup_flags_without_multiplying_rows(spark):
    rows = [(i, "HQ") for i in range(30)] + [(100, None), (101, "rio"), (102, "XX"), (102, "XX")]
    df = spark.createDataFrame(rows, "id bigint, office string").repartition(3)
    # The reference holds a repeated key and a NULL key.
    ref = spark.createDataFrame([("HQ",), ("HQ",), ("RIO",), (None,)], "code string")
    for limit in (1_000_000, 0):
        out = with_lookup_flag(df, "upper(office)", ref, "code", "known", broadcast_rows=limit)
        assert out.columns == ["id", "office", "known"]
        got = Counter((r["office"], r["known"]) for r in out.collect())
        assert got == Counter({("HQ", True): 30, (None, None): 1, ("rio", True): 1, ("XX", False): 2})
