"""Reading dataflow sources.

A source is ``{name, path, format, options?, schema?}``.  The format is any
Spark file format, named in any letter case; options go to the reader as
given.  ``schema`` is an optional DDL string; without it Spark infers one.

Corrupt input.  A dataflow must not write anything from a source holding
malformed records:

* JSON read with inference reports malformed lines in the corrupt-record
  column (``_corrupt_record`` or the name set by ``columnNameOfCorruptRecord``);
  its presence fails the source at once, since inference already read
  every line.
* JSON or CSV read with a declared schema in the default PERMISSIVE mode gets
  the corrupt-record column added to its schema; a full pass over the source
  checks it before the first write.  CSV defaults to FAILFAST, which fails
  the same pass on the first bad record.
* ``mode: DROPMALFORMED`` is respected: malformed records are dropped and do
  not fail the source.  Spark's file readers convert only the columns a
  query uses, so which records count as malformed would depend on the
  columns selected downstream.  To keep the result stable, JSON lines are
  read as text and parsed with ``from_json`` against the whole declared
  schema, and other text sources are parsed whole into the staging copy
  described below before the malformed records are dropped.

The checking pass parses every record against the whole schema and keeps none of
them, so it takes no disk; the outputs of the dataflow parse the text again.
Only text sources other than JSON lines that are read with DROPMALFORMED are
written, as parsed, to a Parquet copy in a staging folder under the shared work
root.  The dataflow deletes that folder when it finishes.  Columnar sources
(Parquet, ORC) cannot hold malformed records and are read in place.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

TEXT_FORMATS = {"json", "csv"}
DEFAULT_CORRUPT = "_corrupt_record"


class CorruptSourceError(RuntimeError):
    """A source holds malformed records."""


def _opt(value: Any) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def normalized_options(options: Mapping[str, Any] | None) -> dict[str, str]:
    return {str(k): _opt(v) for k, v in (options or {}).items()}


def _option(options: Mapping[str, str], key: str, default: str | None = None) -> str | None:
    for k, v in options.items():
        if k.lower() == key.lower():
            return v
    return default


@dataclass
class LoadedSource:
    """A source read lazily, with what its corrupt-record check needs."""

    name: str
    df: DataFrame
    fmt: str
    corrupt_col: str | None = None
    needs_pass: bool = False
    options: dict[str, str] = field(default_factory=dict)
    drop_malformed: bool = False
    staged: str | None = None

    def check(self) -> DataFrame:
        """Run the corrupt-record check and return the clean DataFrame.

        Raises CorruptSourceError when a malformed record exists.
        """
        df = self.df
        if self.drop_malformed:
            from sluice.workspace import new_workdir

            spark = df.sparkSession
            self.staged = new_workdir(spark, f"staged-{self.name}")
            df.write.option("compression", "zstd").parquet(self.staged)
            df = spark.read.parquet(self.staged).filter(F.col(f"`{self.corrupt_col}`").isNull())
        elif self.needs_pass:
            # Every column is asked for, so every record is parsed whole;
            # FAILFAST reading raises here.
            malformed = F.col(f"`{self.corrupt_col}`").isNotNull() if self.corrupt_col in df.columns else F.lit(False)
            seen = Observation()
            df.observe(seen, F.count_if(malformed).alias("bad")).write.format("noop").mode("overwrite").save()
            bad = seen.get["bad"]
            if bad:
                raise CorruptSourceError(f"source '{self.name}' has {bad} malformed record(s)")
        if self.corrupt_col and self.corrupt_col in df.columns:
            df = df.drop(self.corrupt_col)
        self.df = df
        return df

    def release(self) -> None:
        """Delete the staging copy this source made, if any."""
        if self.staged:
            from sluice.sinks import fs

            fs.delete_tree(self.df.sparkSession, self.staged)
            self.staged = None


def read_source(spark: SparkSession, source: Mapping[str, Any]) -> LoadedSource:
    """Read one source lazily (schema inference aside)."""
    name = source["name"]
    fmt = str(source["format"]).lower()
    options = normalized_options(source.get("options"))
    schema = source.get("schema")
    reader = spark.read.format(fmt)
    mode = (_option(options, "mode") or "").upper()
    corrupt_col = _option(options, "columnNameOfCorruptRecord", DEFAULT_CORRUPT)
    needs_pass = False
    if fmt == "csv" and not mode:
        options["mode"] = "FAILFAST"
        mode = "FAILFAST"
    if schema is not None:
        struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        if fmt in TEXT_FORMATS and mode == "DROPMALFORMED":
            return _read_dropping_malformed(spark, source, fmt, struct, options, corrupt_col)
        if fmt in TEXT_FORMATS and mode in ("", "PERMISSIVE"):
            if corrupt_col not in struct.fieldNames():
                struct = StructType(struct.fields + [StructField(corrupt_col, StringType(), True)])
            needs_pass = True
        elif fmt in TEXT_FORMATS and mode == "FAILFAST":
            needs_pass = True
        reader = reader.schema(struct)
    elif fmt == "csv" and mode in ("FAILFAST", "", "PERMISSIVE"):
        needs_pass = True
    df = reader.options(**options).load(source["path"])
    if schema is None and fmt == "json" and mode != "DROPMALFORMED" and corrupt_col in df.columns:
        raise CorruptSourceError(f"source '{name}' has malformed records (column {corrupt_col})")
    return LoadedSource(name, df, fmt, corrupt_col if fmt in TEXT_FORMATS else None, needs_pass, options=options)


def _read_dropping_malformed(
    spark: SparkSession,
    source: Mapping[str, Any],
    fmt: str,
    struct: StructType,
    options: dict[str, str],
    corrupt_col: str,
) -> LoadedSource:
    """Drop-malformed reading whose result does not depend on the columns a
    query later selects (see the module notes)."""
    name = source["name"]
    with_corrupt = struct
    if corrupt_col not in struct.fieldNames():
        with_corrupt = StructType(struct.fields + [StructField(corrupt_col, StringType(), True)])
    parse_opts = {k: v for k, v in options.items() if k.lower() != "mode"}
    parse_opts["mode"] = "PERMISSIVE"
    parse_opts["columnNameOfCorruptRecord"] = corrupt_col
    multiline = (_option(options, "multiLine", "false") or "false").lower() == "true"
    if fmt == "json" and not multiline:
        text = spark.read.text(source["path"])
        extra = [c for c in text.columns if c != "value"]  # columns from folder names
        parsed = text.select(*extra, F.from_json("value", with_corrupt, parse_opts).alias("__j"))
        kept = parsed.filter(F.col(f"__j.`{corrupt_col}`").isNull())
        df = kept.select(*[F.col(f"__j.`{f.name}`").alias(f.name) for f in struct.fields], *extra)
        return LoadedSource(name, df, fmt, None, False, options=options)
    df = spark.read.format(fmt).schema(with_corrupt).options(**parse_opts).load(source["path"])
    return LoadedSource(name, df, fmt, corrupt_col, True, options=options, drop_malformed=True)
