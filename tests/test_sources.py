"""Sources and sinks on awkward values."""

import os
from collections import Counter

import pytest

from sluice.jobs.common import PERSON_CSV_OPTIONS
from sluice.sinks.write import write_target
from sluice.sources.read import CorruptSourceError, read_source
from sluice.workspace import work_root


def test_csv_round_trip_keeps_nulls_blanks_and_separators(spark, scratch):
    # Made-up values chosen to break naive CSV handling.
    rows = [(1, "a;b", 1.5), (2, 'q"uote', None), (3, "line\nbreak", 0.1 + 0.2), (4, " ", -0.0), (5, "", 1e300), (6, None, 2.0), (7, "naïve ü", 3.0)]
    df = spark.createDataFrame(rows, "id bigint, text string, x double")
    sink = {"name": "people", "format": "CSV", "saveMode": "overwrite", "options": PERSON_CSV_OPTIONS}
    target = write_target(spark, df, sink, scratch)
    src = {"name": "people", "path": target.path, "format": "csv", "options": PERSON_CSV_OPTIONS, "schema": "id bigint, text string, x double"}
    back = read_source(spark, src).check()
    assert Counter(tuple(r) for r in back.collect()) == Counter(rows)


def test_the_check_for_malformed_records_stores_no_copy(spark, scratch):
    # Landed lines made up for the test; the last one is cut off.
    lines = ['{"name":"Ann","age":30}', '{"name":"Bo","age":null}', '{"name":"Cy","age":']
    for name, n in (("unstored", 2), ("damaged", 3)):
        with open(f"{scratch}/{name}.json", "w") as f:
            f.write("\n".join(lines[:n]) + "\n")
        source = read_source(spark, {"name": name, "path": f"{scratch}/{name}.json", "format": "json", "schema": "name string, age bigint"})
        if n == 3:
            with pytest.raises(CorruptSourceError, match="1 malformed"):
                source.check()
        else:
            assert Counter(tuple(r) for r in source.check().collect()) == Counter([("Ann", 30), ("Bo", None)])
        made = work_root(spark).removeprefix("file:") + "/sluice"
        assert not os.path.isdir(made) or not [d for d in os.listdir(made) if d.startswith(f"staged-{name}")]
