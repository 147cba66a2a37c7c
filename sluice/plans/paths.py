"""Which folders a dataflow reads and writes, and where they meet.

Paths are compared as absolute locations.  A source may be a pattern: it meets
every target that it could match, whether that exists yet or not.
"""

from __future__ import annotations

import os
from typing import Any, Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from sluice.sinks.write import target_path


def _location(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The file system and the folders of an absolute path; ``.``, ``..`` and
    links on a local disk are resolved."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    uri = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toUri().normalize()
    scheme, text = uri.getScheme(), uri.getPath()
    if scheme == "file":
        text = os.path.realpath(text)
    return f"{scheme}://{uri.getAuthority() or ''}", *[x for x in text.split("/") if x]


def _patterns(spark: SparkSession, path: str) -> list[tuple[str, ...]]:
    """The locations of a source path, one per alternative in braces."""
    return [_location(spark, p) for p in spark.sparkContext._jvm.org.apache.hadoop.fs.GlobExpander.expand(path)]


def _matches(spark: SparkSession, pattern: str, name: str) -> bool:
    if pattern == name:
        return True
    return any(c in pattern for c in "*?[{\\") and bool(spark.sparkContext._jvm.org.apache.hadoop.fs.GlobPattern(pattern).matches(name))


class FlowPaths:
    """The places that one dataflow reads and writes.

    ``given`` holds sources that are DataFrames; their input files count."""

    def __init__(self, spark: SparkSession, flow: Mapping[str, Any], given: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.targets = [(t, _location(spark, t)) for s in flow["sinks"] if {"name", "paths", "format"} <= set(s) for t in (target_path(p, s["name"], str(s["format"])) for p in s["paths"])]
        self.sources: list[tuple[str, tuple[str, ...]]] = []
        self.files: set[tuple[str, ...]] = set()
        for s in flow["sources"]:
            if given and s["name"] in given:
                if not given[s["name"]].isStreaming:
                    read = [f.rsplit("/", 1) for f in given[s["name"]].inputFiles()]
                    folders = {f: _location(spark, f) for f in {f for f, _ in read}}
                    self.files |= {(*folders[f], unquote(name)) for f, name in read}
            elif s.get("path"):
                paths = s["path"] if isinstance(s["path"], (list, tuple)) else [s["path"]]
                self.sources += [(str(p), place) for p in paths for place in _patterns(spark, str(p))]

    def overwrites(self, other: "FlowPaths") -> str | None:
        """A target of this flow that is, holds or lies in a source of the
        other one, described for an error message."""
        for target, place in self.targets:
            for source, pattern in other.sources:
                if all(_matches(self.spark, p, name) for p, name in zip(pattern, place)):
                    return f"target '{target}' meets the source path '{source}'"
            if any(f[: len(place)] == place for f in other.files):
                return f"target '{target}' holds files that a source reads"
        return None

    def shared_target(self, other: "FlowPaths") -> str | None:
        """A target that is, holds or lies in one of the other flow."""
        theirs = {place[:n] for _, place in other.targets for n in range(1, len(place) + 1)}
        whole = {place for _, place in other.targets}
        for target, place in self.targets:
            if place in theirs or any(place[:n] in whole for n in range(1, len(place) + 1)):
                return target
        return None


def twice(targets: Iterable[tuple[str, tuple[str, ...]]]) -> str | None:
    """A target that equals or lies in another one."""
    ordered = sorted(targets, key=lambda t: t[1])
    for (_, above), (target, place) in zip(ordered, ordered[1:]):
        if place[: len(above)] == above:
            return target
    return None
