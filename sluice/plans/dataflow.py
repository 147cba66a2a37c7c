"""Declarative dataflows: read, validate, derive, write.

A spec holds ``dataflows`` and may hold a ``catalog`` of templates.  Each
dataflow has ``name``, ``sources``, ``transformations`` and ``sinks``; the README
lists their keys and shows an example.

How a dataflow runs:

1. **Preflight** (no data read): required keys, known transformation types,
   rules and functions, field counts, inputs that name a source or a step
   alias, a quarantine sink with a path per source, no duplicate source
   names or targets.
2. **Plan**: sources are read lazily; validations and derivations are bound
   and type-checked by Spark's analyzer; audit columns and derived names may
   not clash with input columns.
3. **Corrupt-record check** of text sources, one pass each.
4. **Writes**: accepted rows to every accepted sink, rejected rows to the
   quarantine sink.  Nothing is written before steps 1-3 succeed.  All outputs
   wait beside their targets and move into place together at the end, so a
   flow that fails leaves every target as it was.

Semantics: a step's ``input`` is a source name or ``<validation step>_ok``;
a quarantine sink is the sink named ``raw-ko`` (source *i* goes to its path
*i*) or one whose input is ``<validation step>_ko``.  Several validation
steps on one source are staged: a later step judges only the rows that
passed the earlier ones, and the quarantine holds every step's rejects.  All
validations run before any derivation.  Derivations on a source that no step
validates are skipped with a warning, and the source is written whole.  One
run timestamp is shared by every output of the run.

Everything between reading and writing is projections and filters, so a
dataflow is a narrow, shuffle-free Spark job per output.  Accepted rows that
feed more than one target are written once to a Parquet staging folder
under the shared work root and every target is written from that copy, so
the source is read once; if a target is itself plain Parquet, the others are
written from its rows instead.  Rules that compare a row with other rows or
another table are evaluated once, into a staged copy that both outputs are cut
from.  Staging folders are deleted when the flow ends.
"""

from __future__ import annotations

import datetime as _dt
import logging
import warnings
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Any, Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sluice.functions.catalog import Catalog, CatalogError
from sluice.operators.derive import DerivationError, add_fields
from sluice.operators.validate import DEFAULT_DT, DEFAULT_ERRORS, Validation, plan, taken_names
from sluice.plans.paths import FlowPaths, twice
from sluice.sinks import fs
from sluice.sinks.publish import Publication
from sluice.sinks.write import SAVE_MODES, Target, save_mode, target_path, write_target
from sluice.sources.read import LoadedSource, read_source
from sluice.workspace import new_workdir

log = logging.getLogger("sluice")

# Transformation types of a spec, and the name of the mandatory quarantine sink.
VALIDATE = "validate_fields"
ADD = "add_fields"
QUARANTINE_NAME = "raw-ko"


class SpecError(ValueError):
    """A dataflow spec is incomplete or inconsistent."""


class SkippedDerivationWarning(UserWarning):
    """A derivation step was skipped because its source is not validated."""


@dataclass
class FlowResult:
    """What one dataflow did."""

    flow: str
    status: str
    error: str | None = None
    targets: list[Target] = field(default_factory=list)
    accepted_rows: int | None = None
    rejected_rows: int | None = None
    warnings: list[str] = field(default_factory=list)

    def files_written(self, spark: SparkSession) -> int:
        return sum(len(fs.data_files(spark, t.path)) for t in self.targets if t.outcome == "done")


def _need(obj: Mapping[str, Any], keys: Sequence[str], what: str) -> None:
    missing = [k for k in keys if k not in obj or obj[k] is None]
    if missing:
        raise SpecError(f"{what} lacks key(s) {missing}")


def _add_fields_list(params: Mapping[str, Any]) -> list[Mapping[str, Any]]:
    if "addFields" in params:
        return list(params["addFields"])
    raise SpecError("add_fields params need 'addFields'")


def _analysed(df: DataFrame) -> DataFrame:
    """``df`` after Spark has analysed it: unknown columns and type errors
    raise here rather than at the first write."""
    df.schema
    return df


@dataclass
class _Step:
    name: str
    kind: str
    source: str
    params: Mapping[str, Any]


class Dataflow:
    """One dataflow of a spec, planned against a Spark session.

    ``sources`` may supply DataFrames for some source names (for example
    rows Spark selected from larger tables); those sources need no path.
    ``run_ts`` fixes the run timestamp; by default it is taken once when the
    flow is created.  ``dt_col`` and ``errors_col`` name the quarantine's
    audit columns.  ``part`` makes every target write into that sub-folder
    with overwrite mode (used for the micro-batches of a stream).  ``audit``
    is called with every target once its rows are written and before any
    target changes; an error that it raises keeps the run from publishing.
    """

    def __init__(
        self,
        spark: SparkSession,
        flow: Mapping[str, Any],
        catalog: Catalog | None = None,
        run_ts: _dt.datetime | None = None,
        sources: Mapping[str, DataFrame] | None = None,
        dt_col: str = DEFAULT_DT,
        errors_col: str = DEFAULT_ERRORS,
        part: str | None = None,
        audit: Callable[[Target], None] | None = None,
    ):
        self.spark = spark
        self.audit = audit
        self.flow = flow
        self.part = part
        self.catalog = catalog or Catalog()
        self.run_ts = run_ts or _dt.datetime.now(_dt.timezone.utc)
        self.given = dict(sources or {})
        self.dt_col = dt_col
        self.errors_col = errors_col
        self.warnings: list[str] = []
        self._preflight()

    # ------------------------------------------------------------------ spec
    def _preflight(self) -> None:
        flow = self.flow
        _need(flow, ["name", "sources", "transformations", "sinks"], "dataflow")
        self.name = str(flow["name"])
        for key in ("sources", "transformations", "sinks"):
            if not isinstance(flow[key], list) or not flow[key]:
                raise SpecError(f"dataflow '{self.name}' needs a non-empty '{key}' list")

        self.source_names: list[str] = []
        for s in flow["sources"]:
            _need(s, ["name"], "source")
            if s["name"] not in self.given:
                _need(s, ["name", "path", "format"], f"source '{s['name']}'")
            if s["name"] in self.source_names:
                raise SpecError(f"source name '{s['name']}' is declared twice")
            self.source_names.append(s["name"])

        steps: list[tuple[str, str, Mapping[str, Any]]] = []
        for t in flow["transformations"]:
            _need(t, ["name", "type", "params"], "transformation")
            _need(t["params"], ["input"], f"transformation '{t['name']}' params")
            if t["type"] not in (VALIDATE, ADD):
                raise SpecError(f"transformation '{t['name']}' has unknown type '{t['type']}'")
            steps.append((t["name"], t["type"], t["params"]))

        # Aliases <step>_ok / <step>_ko of validation steps.
        validation_sources: dict[str, list[str]] = {}
        for name, kind, params in steps:
            if kind == VALIDATE:
                src = params["input"]
                if src not in self.source_names:
                    raise SpecError(f"validation '{name}' names unknown input '{src}'")
                validation_sources.setdefault(name, []).append(src)
        self._aliases = validation_sources

        self.steps: list[_Step] = []
        for name, kind, params in steps:
            src = self.resolve(params["input"], "_ok")
            if kind == VALIDATE:
                for v in params.get("validations", []):
                    _need(v, ["field"], f"validation '{name}' entry")
                    for rule in v.get("validations", []):
                        rname = rule if isinstance(rule, str) else rule.get("rule")
                        extra = None if isinstance(rule, str) else rule.get("additional")
                        self.catalog.bind(rname, v["field"], None if extra is None else str(extra), self.run_ts)
            else:
                for e in _add_fields_list(params):
                    _need(e, ["name", "function"], f"derivation in '{name}'")
                    self.catalog.bind(e["function"], e.get("fields"), e.get("additional"), self.run_ts)
            self.steps.append(_Step(name, kind, src, params))

        self.accepted_sinks: list[Mapping[str, Any]] = []
        self.quarantine_sinks: list[Mapping[str, Any]] = []
        seen_targets: set[str] = set()
        for s in flow["sinks"]:
            _need(s, ["name", "input", "paths", "format", "saveMode"], "sink")
            if not isinstance(s["paths"], list) or not s["paths"]:
                raise SpecError(f"sink '{s['name']}' needs a non-empty 'paths' list")
            if str(s["saveMode"]).lower() not in SAVE_MODES:
                raise SpecError(f"sink '{s['name']}' has unknown saveMode '{s['saveMode']}'")
            for p in s["paths"]:
                t = target_path(p, s["name"], str(s["format"]))
                if t in seen_targets:
                    raise SpecError(f"target '{t}' is written by two sinks")
                seen_targets.add(t)
            if self._is_quarantine(s):
                inp = str(s["input"])
                if inp.endswith("_ko") and inp[: -len("_ko")] in self._aliases:
                    self.resolve(inp[: -len("_ko")] + "_ok", "_ok")  # an ambiguous alias is refused
                self.quarantine_sinks.append(s)
            else:
                self.resolve(s["input"], "_ok")
                self.accepted_sinks.append(s)
        if not self.quarantine_sinks:
            raise SpecError(f"dataflow '{self.name}' has no quarantine sink (named '{QUARANTINE_NAME}')")
        for q in self.quarantine_sinks:
            if q["name"] == QUARANTINE_NAME and len(q["paths"]) < len(self.source_names):
                raise SpecError(
                    f"quarantine sink '{q['name']}' has {len(q['paths'])} path(s) for {len(self.source_names)} sources"
                )

        self._check_routes()
        paths = FlowPaths(self.spark, flow, self.given)
        hit = paths.overwrites(paths)
        if hit:
            raise SpecError(hit)
        hit = twice(paths.targets)
        if hit:
            raise SpecError(f"target '{hit}' lies in another target")

    def _check_routes(self) -> None:
        """Every validated source needs a place for its rejected rows."""
        if any(q["name"] == QUARANTINE_NAME for q in self.quarantine_sinks):
            return
        covered = {self.resolve(str(q["input"])[: -len("_ko")] + "_ok", "_ok") for q in self.quarantine_sinks}
        left = sorted({st.source for st in self.steps if st.kind == VALIDATE} - covered)
        if left:
            raise SpecError(f"rejected rows of {left} have no quarantine sink")

    def _is_quarantine(self, sink: Mapping[str, Any]) -> bool:
        if sink["name"] == QUARANTINE_NAME:
            return True
        inp = str(sink["input"])
        return inp.endswith("_ko") and inp[: -len("_ko")] in self._aliases

    def resolve(self, name: str, suffix: str) -> str:
        """A source name, or the source of ``<validation step><suffix>``."""
        if name in self.source_names:
            return name
        if name.endswith(suffix):
            step = name[: -len(suffix)]
            srcs = self._aliases.get(step, [])
            if len(srcs) > 1:
                raise SpecError(f"input '{name}' matches {len(srcs)} validation steps named '{step}'")
            if srcs:
                return srcs[0]
        raise SpecError(f"input '{name}' names no source or validation step")

    # ------------------------------------------------------------------ plan
    def plan(self) -> "FlowPlan":
        """Read sources lazily and bind every expression; writes nothing."""
        loaded: dict[str, LoadedSource] = {}
        for s in self.flow["sources"]:
            if s["name"] in self.given:
                loaded[s["name"]] = LoadedSource(s["name"], self.given[s["name"]], "dataframe")
            else:
                loaded[s["name"]] = read_source(self.spark, s)
        fp = FlowPlan(self, loaded, {}, {}, {})
        for src, ls in loaded.items():
            df = ls.df
            if ls.corrupt_col and ls.corrupt_col in df.columns:
                df = df.drop(ls.corrupt_col)
            fp.bind(src, df, warn=True)
        return fp

    def run(self) -> FlowResult:
        """Plan, check and write; raises on any error."""
        return self.plan().write()


@dataclass
class FlowPlan:
    """A planned dataflow: lazy accepted and rejected DataFrames per source."""

    flow: Dataflow
    sources: dict[str, LoadedSource]
    validations: dict[str, Validation]
    accepted: dict[str, DataFrame]
    rejected: dict[str, DataFrame]

    def bind(self, src: str, df: DataFrame, warn: bool = False, judged: DataFrame | None = None) -> None:
        """Plan one source's validation and derivations over ``df``, or over
        its rows as they were judged and stored before.

        Analysis runs here, so unresolved fields, type errors and column
        clashes surface before any write."""
        f = self.flow
        vsteps = [st for st in f.steps if st.kind == VALIDATE and st.source == src]
        if vsteps:
            clash = taken_names(df, [f.dt_col, f.errors_col])
            if clash:
                raise SpecError(f"source '{src}' already has column(s) {clash}; rename the quarantine's audit columns")
            v = plan(df, [st.params.get("validations", []) for st in vsteps], f.catalog, f.run_ts)
            v.judged = judged
            self.validations[src] = v
            acc = v.accepted()
            self.rejected[src] = _analysed(v.rejected(f.run_ts, f.dt_col, f.errors_col))
        else:
            acc = df
        for st in f.steps:
            if st.kind != ADD or st.source != src:
                continue
            if src not in self.validations:
                if warn:
                    msg = f"dataflow '{f.name}': derivation '{st.name}' skipped, source '{src}' is not validated"
                    warnings.warn(msg, SkippedDerivationWarning, stacklevel=3)
                    log.warning(msg)
                    f.warnings.append(msg)
                continue
            acc = add_fields(acc, _add_fields_list(st.params), f.catalog, f.run_ts)
        self.accepted[src] = _analysed(acc)

    def write(self) -> FlowResult:
        f = self.flow
        spark = f.spark
        result = FlowResult(f.name, "OK", warnings=list(f.warnings))
        staged: list[str] = []
        publication = Publication(spark)
        try:
            self._refuse_existing()
            for src, ls in self.sources.items():
                if ls.needs_pass:
                    self.bind(src, ls.check())
                v = self.validations.get(src)
                if v is not None and v.gathers:
                    self.bind(src, v.df, judged=self._staged(v.judgement(), f"judged-{src}", staged))
            accepted_counts: dict[str, int] = {}
            for src in f.source_names:
                places = [(s, p) for s in f.accepted_sinks if f.resolve(s["input"], "_ok") == src for p in s["paths"]]
                outs: dict[int, Target] = {}
                # Read the source once: the first target or a staged copy gives the others their rows.
                first = next((i for i, (s, _) in enumerate(places) if self._serves(s)), None) if len(places) > 1 else None
                if len(places) > 1 and first is None:
                    obs = Observation()
                    rows = self.accepted[src].observe(obs, F.count(F.lit(1)).alias("rows"))
                    self.accepted[src] = self._staged(rows, f"staged-accepted-{src}", staged)
                    accepted_counts[src] = int(obs.get["rows"])
                for i in sorted(range(len(places)), key=lambda i: i != first):
                    df = self.accepted[src]
                    obs = None
                    if src not in accepted_counts:
                        obs = Observation()
                        df = df.observe(obs, F.count(F.lit(1)).alias("rows"))
                    outs[i] = write_target(spark, df, *places[i], f.part, publication)
                    self._audit(outs[i])
                    if obs is not None and outs[i].outcome == "done":
                        accepted_counts[src] = int(obs.get["rows"])
                    if i == first:
                        self.accepted[src] = spark.read.parquet(publication.staged[-1][0])
                result.targets += [outs[i] for i in range(len(places))]
            rejected_counts: dict[str, int] = {}
            for sink in f.quarantine_sinks:
                for src, path in self._quarantine_routes(sink):
                    obs = Observation()
                    rows = self.rejected[src].observe(obs, F.count(F.lit(1)).alias("rows"))
                    out = write_target(spark, rows, sink, path, f.part, publication)
                    self._audit(out)
                    if out.outcome == "done":
                        out.rows = int(obs.get["rows"])
                        rejected_counts[src] = out.rows  # the same rows at each of its paths
                    result.targets.append(out)
            result.accepted_rows = sum(accepted_counts.values()) if accepted_counts else None
            result.rejected_rows = sum(rejected_counts.values())
            publication.publish()
            return result
        finally:
            publication.close()
            for path in staged:
                fs.delete_tree(spark, path)
            for ls in self.sources.values():
                ls.release()

    def _staged(self, df: DataFrame, label: str, staged: list[str]) -> DataFrame:
        """The rows, written to a folder that goes when the flow ends."""
        path = new_workdir(self.flow.spark, label)
        staged.append(path)
        df.write.option("compression", "zstd").parquet(path)
        return self.flow.spark.read.parquet(path)

    @staticmethod
    def _serves(sink: Mapping[str, Any]) -> bool:
        """Whether other targets can be written from this sink's rows."""
        plain = str(sink["format"]).lower() == "parquet" and not sink.get("options") and not sink.get("singleFile")
        return plain and save_mode(sink) != "ignore"

    def _refuse_existing(self) -> None:
        """Save mode ``error`` is checked before the first write."""
        f = self.flow
        for sink in f.accepted_sinks + f.quarantine_sinks:
            if f.part or save_mode(sink) != "error":
                continue
            for path in sink["paths"]:
                target = target_path(path, sink["name"], str(sink["format"]))
                if fs.exists(f.spark, target):
                    raise SpecError(f"target '{target}' already exists")

    def _audit(self, target: Target) -> None:
        if self.flow.audit is not None:
            self.flow.audit(target)

    def _quarantine_routes(self, sink: Mapping[str, Any]) -> list[tuple[str, str]]:
        f = self.flow
        inp = str(sink["input"])
        if sink["name"] != QUARANTINE_NAME:
            src = f.resolve(inp[: -len("_ko")] + "_ok", "_ok")
            return [(src, p) for p in sink["paths"] if src in self.rejected]
        routes = []
        for i, src in enumerate(f.source_names):
            if src in self.rejected:
                routes.append((src, sink["paths"][i]))
        return routes


def run_flow(
    spark: SparkSession,
    flow: Mapping[str, Any],
    catalog: Catalog | None = None,
    run_ts: _dt.datetime | None = None,
    sources: Mapping[str, DataFrame] | None = None,
    **kwargs: Any,
) -> FlowResult:
    """Run one dataflow, turning any error into an ERROR result."""
    name = str(flow.get("name", "?"))
    try:
        spark.sparkContext.setJobDescription(f"dataflow {name}")
        return Dataflow(spark, flow, catalog, run_ts, sources, **kwargs).run()
    except Exception as exc:  # a failed flow is reported in its result, not raised
        log.error("dataflow %s failed: %s", name, exc)
        return FlowResult(name, "ERROR", error=f"{type(exc).__name__}: {exc}")


def spec_catalog(spec: Mapping[str, Any], base: Catalog | None = None) -> Catalog:
    """The catalog of a spec: the built-ins (or ``base``) plus its ``catalog``."""
    cat = base or Catalog()
    extra = spec.get("catalog")
    return cat.extend(extra) if extra else cat


def _in_order(flows: Sequence[Mapping[str, Any]]) -> tuple[list[int], list[set[int]]]:
    """Positions with every flow behind those it comes after, and for each flow
    all flows that end before it starts."""
    named: dict[str, list[int]] = {}
    for i, fl in enumerate(flows):
        named.setdefault(str(fl["name"]), []).append(i)
    needs = []
    for fl in flows:
        after = fl.get("after") or []
        unknown = [n for n in after if len(named.get(n, [])) != 1]
        if unknown:
            raise SpecError(f"dataflow '{fl['name']}' comes after {unknown}, not the name of one dataflow")
        needs.append({named[n][0] for n in after})
    order: list[int] = []
    before: list[set[int]] = [set() for _ in flows]
    while len(order) < len(flows):
        ready = [i for i in range(len(flows)) if i not in order and needs[i] <= set(order)]
        if not ready:
            raise SpecError(f"dataflows {[flows[i]['name'] for i in range(len(flows)) if i not in order]} wait for one another")
        for i in ready:
            before[i] = needs[i].union(*(before[j] for j in needs[i]))
        order += ready
    return order, before


def _conflicts(spark: SparkSession, flows: Sequence[Mapping[str, Any]], before: Sequence[set[int]], sources: Mapping[str, DataFrame] | None) -> dict[int, str]:
    """Flows, by position, that would overwrite what another one writes or
    reads.  A flow may read what a flow before it wrote."""
    paths = [FlowPaths(spark, fl, sources) for fl in flows]
    found: dict[int, str] = {}
    for i, one in enumerate(paths):
        for j, other in enumerate(paths):
            if i == j:
                continue
            shared = one.shared_target(other) if i < j else None
            hit = f"target '{shared}' is also written by another dataflow" if shared else None
            if not hit and i not in before[j]:
                hit = one.overwrites(other)
                hit = hit and f"{hit} of another dataflow"
            if hit:
                for k in (i, j):
                    found.setdefault(k, hit)
    return found


def run_all(
    spark: SparkSession,
    spec: Mapping[str, Any],
    max_parallel: int = 4,
    catalog: Catalog | None = None,
    run_ts: _dt.datetime | None = None,
    sources: Mapping[str, DataFrame] | None = None,
) -> list[FlowResult]:
    """Run every dataflow of a spec concurrently on one session.

    Flows are independent: one failing does not stop the others, and each
    gets a status.  A flow with an ``after`` list starts when the flows it
    names have ended, and only if all of them succeeded; it may read their
    outputs.  Any other flow that writes what another one writes or reads is
    refused, and so is that other one.  A spec without a non-empty
    ``dataflows`` list is refused before any flow starts.  Spark schedules the
    concurrent jobs; each flow runs in its own scheduler pool when the fair
    scheduler is enabled.
    """
    flows = spec.get("dataflows")
    if not isinstance(flows, list) or not flows:
        raise SpecError("the spec needs a non-empty 'dataflows' list")
    for fl in flows:
        _need(fl, ["name", "sources", "transformations", "sinks"], "dataflow")
    cat = spec_catalog(spec, catalog)
    ts = run_ts or _dt.datetime.now(_dt.timezone.utc)
    order, before = _in_order(flows)
    refused = _conflicts(spark, flows, before, sources)
    running: dict[int, Future] = {}

    def one(i: int) -> FlowResult:
        fl = flows[i]
        if i in refused:
            return FlowResult(str(fl["name"]), "ERROR", error=f"SpecError: {refused[i]}")
        failed = [flows[j]["name"] for j in sorted(before[i]) if running[j].result().status != "OK"]
        if failed:
            return FlowResult(str(fl["name"]), "ERROR", error=f"needs dataflow(s) {failed}, which failed")
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", f"flow-{fl['name']}")
        return run_flow(spark, fl, cat, ts, sources)

    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        for i in order:  # a flow is submitted behind those it waits for, so it never keeps them from starting
            running[i] = pool.submit(one, i)
        return [running[i].result() for i in range(len(flows))]


def results_frame(spark: SparkSession, results: Sequence[FlowResult]) -> DataFrame:
    """Statuses as a DataFrame: one row per flow."""
    rows = [(r.flow, r.status, r.accepted_rows, r.rejected_rows, r.error) for r in results]
    return spark.createDataFrame(
        rows, "flow_name string, status string, accepted_rows bigint, rejected_rows bigint, error string"
    )


__all__ = [
    "CatalogError",
    "Dataflow",
    "DerivationError",
    "FlowResult",
    "SkippedDerivationWarning",
    "SpecError",
    "results_frame",
    "run_all",
    "run_flow",
    "spec_catalog",
]
