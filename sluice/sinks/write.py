"""Writing dataflow outputs.

A sink is ``{name, input, paths, format, saveMode, options?, singleFile?}``.
Each path receives a dataset named after the sink and its format,
``<path>/<name>.<format in lower case>``: a directory of part files that
Spark reads back as one table.  Nothing else under ``<path>`` is touched.

Writes run in parallel, one task per partition.  ``singleFile: true`` asks
for one data file: the rows are shuffled into a single partition just before
the write (the scan and the validation above it stay parallel).  It is meant
for small outputs.

The save mode applies to the named target: ``overwrite`` replaces it,
``append`` adds part files, ``ignore`` leaves an existing target alone and
``error`` refuses to write over one.

CSV cannot hold arrays, maps or structs; such columns (the quarantine's
error list above all) are written as compact JSON text.  CSV sinks also keep
leading and trailing spaces, which Spark's CSV writer would otherwise trim.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from sluice.sinks import fs
from sluice.sinks.publish import Publication
from sluice.sources.read import normalized_options

SAVE_MODES = {
    "overwrite": "overwrite",
    "append": "append",
    "ignore": "ignore",
    "error": "error",
    "errorifexists": "error",
}


class SinkError(ValueError):
    """A sink is declared wrongly."""


@dataclass
class Target:
    """One dataset written by a sink."""

    sink: str
    path: str
    fmt: str
    schema: StructType | None = None
    outcome: str = ""
    rows: int | None = None
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the dataset back with the schema it was written with."""
        reader = spark.read.format(self.fmt)
        if self.schema is not None:
            reader = reader.schema(self.schema)
        opts = {k: v for k, v in self.options.items() if k.lower() in _READ_BACK_OPTIONS}
        return reader.options(**opts).load(self.path)


_READ_BACK_OPTIONS = {
    "header",
    "sep",
    "delimiter",
    "nullvalue",
    "emptyvalue",
    "quote",
    "escape",
    "timestampformat",
    "dateformat",
    "multiline",
    "ignoreleadingwhitespace",
    "ignoretrailingwhitespace",
    "encoding",
    "linesep",
}


def target_path(path: str, sink_name: str, fmt: str) -> str:
    """``<path>/<sink name>.<format in lower case>``."""
    return f"{path.rstrip('/')}/{sink_name}.{fmt.lower()}"


def save_mode(sink: Mapping[str, Any]) -> str:
    mode = str(sink.get("saveMode", "error")).lower()
    if mode not in SAVE_MODES:
        raise SinkError(f"sink '{sink.get('name')}' has unknown saveMode '{sink.get('saveMode')}'")
    return SAVE_MODES[mode]


def csv_ready(df: DataFrame) -> DataFrame:
    """Complex columns as JSON text, for formats that hold atomic types only."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            c = F.to_json(c).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def write_target(
    spark: SparkSession,
    df: DataFrame,
    sink: Mapping[str, Any],
    path: str,
    part: str | None = None,
    publication: Publication | None = None,
) -> Target:
    """Write ``df`` to one path of ``sink`` and report what happened:
    outcome 'done' or 'skipped' (``ignore`` over an existing target).
    With a ``publication`` the rows wait there until it publishes them.

    ``part`` names a sub-folder of the target (``epoch=7``) that receives
    the rows instead, replacing what it held: a stream's micro-batch."""
    fmt = str(sink["format"]).lower()
    mode = "overwrite" if part else save_mode(sink)
    options = normalized_options(sink.get("options"))
    target = target_path(path, sink["name"], fmt) + (f"/{part}" if part else "")
    if fmt == "csv":
        df = csv_ready(df)
        options.setdefault("ignoreLeadingWhiteSpace", "false")
        options.setdefault("ignoreTrailingWhiteSpace", "false")
    if sink.get("singleFile"):
        df = df.repartition(1)
    out = Target(sink["name"], target, fmt, df.schema, options=options)
    if mode == "ignore" and fs.exists(spark, target):
        out.outcome = "skipped"
        return out
    if publication is None:
        df.write.format(fmt).mode(mode).options(**options).save(target)
    else:
        df.write.format(fmt).options(**options).save(publication.stage(target, mode))
    out.outcome = "done"
    return out
