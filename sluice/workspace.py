"""Where jobs read their tables and write their outputs.

Outputs that a job writes and reads back go under the shared folder the
cluster names in ``spark.checkpoint.dir``: every executor and the Spark
driver see it, so a lost executor's work can be recomputed and written
again.  On a cluster a job never falls back to a machine-local temporary
folder; only a ``local[...]`` session, where driver and executors share one
machine, gets a fresh temporary folder when the setting is missing.
"""

from __future__ import annotations

import datetime as _dt
import re
import tempfile
import uuid
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from sluice.functions.catalog import Catalog

# Metadata tables (rules, catalog) describe the job rather than hold data;
# they are read on the Spark driver, so their size is bounded.
MAX_METADATA_ROWS = 100_000


class WorkspaceError(RuntimeError):
    """No shared folder is configured for job outputs."""


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise WorkspaceError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = _local_root()
    return root.rstrip("/")


@lru_cache(maxsize=1)
def _local_root() -> str:
    """One temporary folder per Python process, for sessions on one machine."""
    return tempfile.mkdtemp(prefix="sluice-")


def new_workdir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job under the shared root."""
    return f"{work_root(spark)}/sluice/{label}-{uuid.uuid4().hex[:12]}"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def bounded_rows(df: DataFrame, what: str, limit: int = MAX_METADATA_ROWS) -> list:
    """Collect a metadata table, refusing one too large for the Spark driver."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise WorkspaceError(f"{what} has more than {limit} rows; it is metadata and must stay small")
    return rows


def load_catalog(spark: SparkSession, data_dir: str, base: Catalog | None = None) -> Catalog:
    """The built-in catalog extended with the ``rule_catalog`` table."""
    rows = bounded_rows(table(spark, data_dir, "rule_catalog"), "rule_catalog")
    return Catalog.from_rows([r.asDict() for r in rows], base)


def now_utc() -> _dt.datetime:
    """The run timestamp: taken once and shared by every output of a run."""
    return _dt.datetime.now(_dt.timezone.utc)
