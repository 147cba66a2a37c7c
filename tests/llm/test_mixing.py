"""The mix of sources against its laws and a plain computation of the targets."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sluice.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, target string"  # the last two clash with result names


def _rows():
    sizes = {"a": [1, 2, 3, 5, 8, 400] * 20, "b": [7] * 300, "é": [3, 90, 2000, 1, 1], None: [10, 0, 4], "z": [50] * 40 + [1] * 30, "empty": [0, 0]}
    rows = [(i, " ".join(["w"] * n), s, "x", "y") for i, (s, n) in enumerate((s, n) for s, ns in sizes.items() for n in ns)]
    return [*rows, (7000, None, "a", None, None), (7001, "\t one\x0btwo \r\n three four ", "b", None, None)]


def _targets(sizes: dict, weights, cap: float) -> dict:
    """Share by weight; whoever is above its limit stops there, and the rest share again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, fixed = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in fixed]
        level = (total - sum(fixed.values())) / max(1, sum(weight[s] for s in free))
        above = [s for s in free if weight[s] * level > cap * sizes[s]]
        if not above:
            return fixed | {s: weight[s] * level for s in free}
        fixed |= {s: cap * sizes[s] for s in above}


@pytest.mark.parametrize("weights,cap", [((1, 2, 3), 3), ((5, 1), 2)])
def test_sources_come_near_their_targets(spark, weights, cap):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r["doc_id"]: r for r in mixing.mix_sources(docs, weights, cap).collect()}
    assert found.keys() == {r[0] for r in rows}
    words = {r[0]: len([w for w in (r[1] or "").replace("\x0b", " ").replace("\t", " ").replace("\r", " ").replace("\n", " ").split(" ") if w]) for r in rows}
    size, taken = defaultdict(int), defaultdict(int)
    for doc, text, source, *_ in rows:
        r = found[doc]
        assert r["size"] == words[doc] and r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= cap
        size[source] += r["size"]
        taken[source] += r["taken"]
    targets = _targets(size, weights, cap)
    for doc, _, source, *_ in rows:
        assert found[doc]["source_size"] == size[source]
        assert math.isclose(found[doc]["target"], targets[source], rel_tol=1e-9, abs_tol=1e-9)
    for source, target in targets.items():
        few = source == "é"  # five documents, one of 2,000 words, cannot come closer
        assert abs(taken[source] - target) <= (1000 if few else max(0.01 * target, 10)), source


def test_rates_are_one_exponential_of_the_size(spark):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    rated = mixing.mix_sources(docs).where("size > 0").join(docs.select("doc_id", "source"), "doc_id")
    tilts = defaultdict(set)
    for r in rated.collect():
        assert 0 <= r["rate"] <= 3
        if r["rate"] < 3:
            tilts[r["source"]].add(round(math.log(r["rate"]) / r["size"], 9))
    assert all(len(t) <= 1 for t in tilts.values()) and any(tilts.values())


def test_order_and_partitions_change_nothing(spark):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    once, again = (sorted(mixing.mix_sources(d).collect()) for d in (docs, docs.orderBy(F.desc("doc_id")).repartition(5)))
    assert once == again


def test_slices_of_a_large_group_share_its_copies_evenly(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLICE_ROWS", 10)
    docs = spark.createDataFrame([(i, "w w", "a" if i < 300 else "b") for i in range(1000)], "doc_id long, text string, source string")
    taken = {r[0]: r[1] for r in mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(F.sum("taken")).collect()}
    assert abs(taken["a"] - 2000 / 3) <= 2 and abs(taken["b"] - 4000 / 3) <= 2


def test_empty_tables_and_tables_without_words(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = mixing.mix_sources(spark.createDataFrame([(1, None, None, "", ""), (2, "", "a", "", "")], SCHEMA)).collect()
    assert {(r["doc_id"], r["size"], r["target"], r["taken"]) for r in rows} == {(1, 0, 0.0, 0), (2, 0, 0.0, 0)}
