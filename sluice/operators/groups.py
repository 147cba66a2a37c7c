"""Values over all rows of a group, without sending a group to one task.

Spark evaluates a window by gathering every row of a key in one task, which a
key with a large share of the rows turns into the whole job.  Two kinds of
windows have an equal that spreads:

* an aggregate over a whole group, ``sum(x) OVER (PARTITION BY k)``, is a grouped
  aggregate joined back on the key.  Partial aggregation runs before the
  shuffle, and adaptive execution splits a hot key's side of the join;
* ``rank() OVER (PARTITION BY k ORDER BY x)`` is one more than the rows before x,
  a running sum over the counts of distinct values.  The values are cut into
  ranges, each is summed alone, and the ranges before it are added.

``lift`` replaces such calls wherever they stand in an expression by the names
of columns that ``with_group_values`` then adds.  All other windows stay as they
are written.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.catalog import split_fields
from sluice.workspace import new_workdir

_QUOTED = re.compile(r"'(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\"|`[^`]*`")
_OVER = re.compile(r"\)\s*over\s*\(", re.IGNORECASE)
_WHOLE = re.compile(r"^\s*partition\s+by\s+(?P<keys>.+?)\s*(?:\border\s+by\s+(?P<order>.+?)\s*)?$", re.IGNORECASE | re.DOTALL)
_DIRECTION = re.compile(r"(?P<down>\s+desc|\s+asc)?(?:\s+nulls\s+(?P<nulls>first|last))?\s*$", re.IGNORECASE)


class GroupValue(NamedTuple):
    """An aggregate over ``keys``, or with an ``order`` the rank of a row."""

    call: str
    keys: tuple[str, ...]
    order: tuple[str, ...] = ()


def _closing(text: str, start: int) -> int:
    """The bracket that closes the one at ``start``."""
    depth = 0
    for i in range(start, len(text)):
        depth += (text[i] == "(") - (text[i] == ")")
        if not depth:
            return i
    return -1


def _opening(text: str, end: int) -> int:
    return len(text) - 1 - _closing(text[::-1].translate(str.maketrans("()", ")(")), len(text) - 1 - end)


def lift(sql: str, values: dict[GroupValue, str]) -> str:
    """The expression with names in place of group values, which ``values``
    collects with their names."""
    plain = _QUOTED.sub(lambda m: "_" * len(m.group()), sql)  # brackets and words in quotes mean nothing
    out, at = [], 0
    for m in _OVER.finditer(plain):
        end = _closing(plain, m.end() - 1)
        start = _opening(plain, m.start())
        name = re.search(r"\w+\s*$", plain[:start])
        spec = _WHOLE.match(plain[m.end() : end])
        if end < 0 or start < at or not name or not spec or re.search(r"\b(over|rows|range)\b", plain[start:m.start()] + spec.group(), re.IGNORECASE):
            continue
        call = sql[name.start() : m.start() + 1]
        if plain[: name.start()].rstrip()[-1:] == "." or name.group().strip().lower() == "filter":
            continue
        part = lambda g: tuple(split_fields(sql[m.end() + spec.start(g) : m.end() + spec.end(g)])) if spec.group(g) else ()
        if bool(spec.group("order")) != bool(re.fullmatch(r"rank\s*\(\s*\)", call, re.IGNORECASE)):
            continue
        value = GroupValue("rank()" if part("order") else call, part("keys"), part("order"))
        out += [sql[at : name.start()], f"`{values.setdefault(value, f'__group{len(values)}')}`"]
        at = end + 1
    return "".join([*out, sql[at:]])


def _sorted(item: str) -> tuple[str, Column]:
    """An ORDER BY item's expression, and how to sort a column by it."""
    m = _DIRECTION.search(item)
    down = (m.group("down") or "").strip().lower() == "desc"
    nulls = (m.group("nulls") or ("last" if down else "first")).lower()
    return item[: m.start()], getattr(F, f"{'desc' if down else 'asc'}_nulls_{nulls}")


def _ranks(df: DataFrame, value: GroupValue, keys: list[str], name: str) -> tuple[DataFrame, list[str]]:
    """Keys, ordered values and the rank of every distinct combination, and the
    expressions to join it by."""
    items = [_sorted(i) for i in value.order]
    held = [f"__o{i}" for i in range(len(items))]
    order = [way(c) for c, (_, way) in zip(held, items)]
    counts = df.groupBy(*(F.expr(k).alias(c) for k, c in zip(value.keys, keys)), *(F.expr(e).alias(c) for c, (e, _) in zip(held, items))).agg(F.count(F.lit(1)).alias("__n"))
    path = new_workdir(df.sparkSession, "ranges")
    counts.repartitionByRange(*(F.asc_nulls_first(k) for k in keys), *order).withColumn("__part", F.spark_partition_id()).write.parquet(path)
    counts = df.sparkSession.read.parquet(path)
    earlier = lambda w: F.coalesce(F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = counts.groupBy(*keys, "__part").agg(F.sum("__n").alias("__n"))
    ranges = ranges.select(*(F.col(k).alias(f"{k}r") for k in keys), F.col("__part").alias("__range"), earlier(Window.partitionBy(*keys).orderBy("__part")).alias("__before"))
    counts = counts.withColumn("__own", earlier(Window.partitionBy(*keys, "__part").orderBy(*order)))
    same = F.col("__part") == F.col("__range")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"{k}r"))
    ranked = counts.join(ranges, same).select(*keys, *held, (1 + F.col("__before") + F.col("__own")).cast("int").alias(name))
    return ranked, [*value.keys, *(e for e, _ in items)]


def with_group_values(df: DataFrame, values: dict[GroupValue, str]) -> DataFrame:
    """df with a column per value; rows and other columns stay the same."""
    whole: dict[tuple[str, ...], list[Column]] = {}
    for value, name in values.items():
        if not value.order:
            whole.setdefault(value.keys, []).append(F.expr(value.call).alias(name))
    joins = []
    for keys, aggregates in whole.items():
        joins.append((df.groupBy(*(F.expr(k).alias(f"__k{i}") for i, k in enumerate(keys))).agg(*aggregates), list(keys)))
    for value, name in values.items():
        if value.order:
            joins.append(_ranks(df, value, [f"__k{i}" for i in range(len(value.keys))], name))
    out = df
    for n, (right, by) in enumerate(joins):
        mine, theirs = [f"__l{n}_{i}" for i in range(len(by))], [f"__r{n}_{i}" for i in range(len(by))]
        names = right.columns[len(by) :]
        right = right.toDF(*theirs, *names)
        same = F.lit(True)
        for a, b in zip(mine, theirs):
            same &= F.col(a).eqNullSafe(F.col(b))
        out = out.select("*", *(F.expr(e).alias(c) for e, c in zip(by, mine))).join(right, same, "left").drop(*mine, *theirs)
    return out
