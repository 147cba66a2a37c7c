"""sluice: declarative validate-and-quarantine loading on Apache Spark.

A dataflow reads sources, judges every row with catalog rules, derives
columns on the rows that pass, and writes accepted rows to their sinks and
every other row, with the list of rules it broke, to a quarantine sink.
"""

from sluice.functions.catalog import Catalog, CatalogEntry, CatalogError
from sluice.operators.derive import add_fields
from sluice.operators.validate import Validation, plan, split
from sluice.plans.dataflow import Dataflow, FlowResult, SpecError, results_frame, run_all, run_flow
from sluice.plans.incremental import IncrementalLoad
from sluice.sources.read import read_source
from sluice.sinks.write import write_target

__all__ = [
    "Catalog",
    "CatalogEntry",
    "CatalogError",
    "Dataflow",
    "FlowResult",
    "IncrementalLoad",
    "SpecError",
    "Validation",
    "add_fields",
    "plan",
    "read_source",
    "results_frame",
    "run_all",
    "run_flow",
    "split",
    "write_target",
]
