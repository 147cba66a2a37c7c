"""Incremental loading of landed batches.

Batches are loaded in arrival order (``landed_at``, then ``batch_id``), many at
a time.  A run

1. picks the next batches that have not been loaded;
2. validates their rows in one pass and writes them, with a record of what was
   loaded, to a folder of its own;
3. moves everything into place together (see ``sluice.sinks.publish``).

A run that stops earlier changes nothing, and the next one loads its batches
again, so a restart neither loses nor repeats a batch.

Each run adds one folder to ``accepted``, ``quarantine`` and ``loaded``, however
many batches it loads.  With a ``key``, such as the path of the landed file, a
batch is one delivery of that key, and only the newest delivery counts: its
rows, if any, replace what earlier ones left in both outputs.  The folders that
hold such rows are written again without them.  Deliveries may come in any
order, or twice.

Only the ids of a run's batches go through the Spark driver; records never do.
"""

from __future__ import annotations

from typing import Any, Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from sluice.functions.catalog import Catalog
from sluice.operators.validate import DEFAULT_DT, plan, taken_names
from sluice.sinks import fs
from sluice.sinks.publish import Publication
from sluice.workspace import now_utc

OUTPUTS = {"ok": "accepted", "ko": "quarantine"}
LOADED = "loaded"
RUN = "load_run"  # names the folders, and with them a column of what is read from them

# Up to so many loaded batches go to the rows; beyond, rows and batches are shuffled.
MAX_BROADCAST_BATCHES = 100_000


class IncrementalLoad:
    """Load ``records`` batch by batch into ``out_dir``.

    ``batches`` lists the landed batches: ``batch_id``, ``landed_at`` and, with
    a ``key``, that column and those of ``newest``, by which the deliveries of
    one key are ordered.  Without a key, batches that have no records yet wait
    until they have some.  ``group_size`` is the number of batches per run."""

    def __init__(
        self,
        spark: SparkSession,
        records: DataFrame,
        batches: DataFrame,
        validations: Sequence[Mapping[str, Any]],
        out_dir: str,
        catalog: Catalog | None = None,
        group_size: int = 100_000,
        key: str | None = None,
        newest: Sequence[str] = ("landed_at", "batch_id"),
    ):
        if taken_names(records, ["outcome", "errors", DEFAULT_DT, RUN]):
            raise ValueError(f"records must not have columns named outcome, errors, {DEFAULT_DT} or {RUN}")
        self.spark = spark
        self.records = records
        self.key = key or "batch_id"
        self.keyed = key is not None
        self.newest = list(newest) if key else ["landed_at", "batch_id"]
        self.batches = batches.select(*dict.fromkeys(["batch_id", "landed_at", self.key, *self.newest]))
        self.validations = validations
        self.out_dir = out_dir.rstrip("/")
        self.catalog = catalog or Catalog()
        self.group_size = group_size

    # -- state ------------------------------------------------------------
    def _stored(self, name: str) -> DataFrame:
        """What ``accepted``, ``quarantine`` or ``loaded`` holds."""
        if name == LOADED:
            schema = StructType([*self.batches.schema.fields])
        else:
            schema = StructType([*self.records.schema.fields]).add(DEFAULT_DT, "timestamp").add("errors", ArrayType(StringType()))
        schema = schema.add(RUN, "string")
        path = f"{self.out_dir}/{name}"
        if not fs.exists(self.spark, path):
            return self.spark.range(1).limit(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        return self.spark.read.schema(schema).parquet(path)

    def loaded(self) -> DataFrame:
        """The batches whose rows the outputs hold."""
        return self._stored(LOADED).drop(RUN)

    def pending(self) -> DataFrame:
        """Batches to load, in arrival order."""
        order = lambda side: F.struct(*(F.col(f"{side}.{c}") for c in self.newest))
        if self.keyed:
            rows = self.batches.groupBy(self.key).agg(F.max_by(F.struct(*self.batches.columns), F.struct(*self.newest)).alias("b")).select("b.*")
        else:
            rows = self.batches.join(self.records.select("batch_id").distinct(), "batch_id", "left_semi").select(*self.batches.columns)
        same = F.col(f"b.{self.key}").eqNullSafe(F.col(f"l.{self.key}")) & (order("l") >= order("b"))
        return rows.alias("b").join(self.loaded().alias("l"), same, "left_anti").orderBy("landed_at", "batch_id")

    # -- work ---------------------------------------------------------------
    def run_once(self, audit: Callable[[list[int]], None] | None = None) -> list[int]:
        """Load the next batches; returns their ids, none when all is done.
        ``audit`` is called when their rows are written and before any output
        changes; an error that it raises stops the run."""
        publication = Publication(self.spark)
        try:
            folder = publication.folder(self.out_dir)
            self.pending().limit(self.group_size).write.parquet(f"{folder}/{LOADED}")
            taken = self.spark.read.schema(self.batches.schema).parquet(f"{folder}/{LOADED}")
            ids = [r["batch_id"] for r in taken.orderBy("landed_at", "batch_id").select("batch_id").collect()]
            if not ids:
                return ids
            run_ts = now_utc()
            near = self.records.where(F.col("batch_id").between(min(ids), max(ids)))
            rows = near.join(F.broadcast(taken.select("batch_id")), "batch_id", "left_semi").select(*self.records.columns)
            judged = plan(rows, self.validations, self.catalog, run_ts).outcomes().drop("failed_step").withColumn(DEFAULT_DT, F.lit(run_ts))
            judged.write.partitionBy("outcome").parquet(f"{folder}/rows")
            self._replace_earlier(taken, folder, publication)
            if audit is not None:
                audit(ids)
            own = f"{RUN}={publication.name.strip('_')}"
            for outcome, name in OUTPUTS.items():
                publication.replace(f"{folder}/rows/outcome={outcome}", f"{self.out_dir}/{name}/{own}")
            publication.replace(f"{folder}/{LOADED}", f"{self.out_dir}/{LOADED}/{own}")
            publication.publish()
        finally:
            publication.close()
        return ids

    def _replace_earlier(self, taken: DataFrame, folder: str, publication: Publication) -> None:
        """Let the folders of earlier runs be replaced by ones without the rows of
        batches that the taken ones replace."""
        same = F.col(f"l.{self.key}").eqNullSafe(F.col(f"t.{self.key}"))
        gone = self._stored(LOADED).alias("l").join(taken.alias("t"), same, "left_semi").select(RUN, "batch_id")
        runs = [r[RUN] for r in gone.select(RUN).distinct().collect()]
        for name in [*OUTPUTS.values(), LOADED] if runs else []:
            left, path = self._without(name, runs, gone), f"{folder}/left/{name}"
            if len(runs) == 1 and not left.isEmpty():  # rows of one folder need no sorting by folder
                left.drop(RUN).write.parquet(f"{path}/{RUN}={runs[0]}")
            else:
                left.write.partitionBy(RUN).parquet(path)
            for run in runs:
                publication.replace(f"{path}/{RUN}={run}", f"{self.out_dir}/{name}/{RUN}={run}")

    def _without(self, name: str, runs: list[str], gone: DataFrame) -> DataFrame:
        """What the folders of ``runs`` hold, without the batches that are gone.
        These are at most as many as a run loads, so they go to the rows."""
        held = self._stored(name).where(F.col(RUN).isin(runs))
        return held.join(F.broadcast(gone), [RUN, "batch_id"], "left_anti").select(*held.columns)

    def run(self, max_groups: int | None = None) -> int:
        """Load until nothing is pending, or ``max_groups`` runs were made."""
        n = 0
        while (max_groups is None or n < max_groups) and self.run_once():
            n += 1
        return n

    # -- results ------------------------------------------------------------
    def output(self, name: str) -> DataFrame:
        """The rows of ``accepted`` or ``quarantine``: the records' columns, the
        run time and the messages, with the columns of their batch."""
        batch = self.loaded().select("batch_id", *(c for c in self.batches.columns if c != "batch_id" and c not in self.records.columns))
        if batch.count() <= MAX_BROADCAST_BATCHES:
            batch = F.broadcast(batch)
        return self._stored(name).drop(RUN).join(batch, "batch_id")

    def outcomes(self, columns: Sequence[str] = ("batch_id", "record_id", "outcome", "errors")) -> DataFrame:
        """Columns of every loaded row; its outcome is ok or ko."""
        ok, ko = (self.output(name).withColumn("outcome", F.lit(outcome)) for outcome, name in OUTPUTS.items())
        return ok.unionByName(ko).select(*columns)
