"""Row validation: verdicts, error lists and the accepted/rejected split.

A validation is a list of steps; a step is a list of (field, rule) checks.
Each check is a boolean Spark SQL expression bound from the catalog.  A check
passes only when its verdict is TRUE: FALSE and NULL both fail.

Every output is one projection and one filter over the input, so validation
never shuffles, stays inside whole-stage code generation and scales with the
number of input partitions:

* accepted rows: ``filter(v1 AND v2 AND ...)`` on the raw verdicts.  Spark
  drops rows whose condition is NULL, which is exactly "passes only when
  TRUE", and plain predicates such as ``office IS NOT NULL`` are pushed to
  Parquet and ORC scans.  Beyond 64 checks the extra verdicts are combined
  by one flat ``least`` so that the optimizer never nests thousands of
  conjuncts.
* rejected rows: ``filter(failed_step IS NOT NULL)`` plus the run timestamp
  and the error list.  The error list is built only for rejected rows, with
  ``array_remove(array(...), '')``, which keeps code generation.

Combined expressions (a step's pass condition, its error list) are written
as SQL text and parsed once, which keeps planning quick for wide rule sets.

Staged validation (a later step sees only the rows that passed the earlier
ones) is computed in the same single pass: the failing step of a row is the
first step whose verdict is not TRUE, and the row carries that step's
messages.  When a rule holds a window expression its verdict depends on
which rows a step sees, so those validations run the steps one after the
other instead.  Such rules compare a row with its whole group, and no group has
to fit in one task; see ``sluice.operators.groups``.
"""

from __future__ import annotations

import datetime as _dt
import logging
import re
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce
from typing import Any, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, MapType, StructType

from sluice.functions.catalog import Catalog, CatalogError, field_label, split_fields
from sluice.operators.groups import GroupValue, lift, with_group_values

# Default names of the quarantine's audit columns: the run time and the
# list of failure messages ('<field>: error validation <rule>').
DEFAULT_DT = "dt"
DEFAULT_ERRORS = "arraycoderrorbyfield"

log = logging.getLogger("sluice")

# Above this many checks the generated code of one validation outgrows the
# size HotSpot compiles to machine code (8000 bytes of bytecode per method).
WIDE_VALIDATION = 64

_WINDOWED = re.compile(r"\bover\s*\(", re.IGNORECASE)
_SUBQUERY = re.compile(r"\(\s*select\b", re.IGNORECASE)


class ValidationError(ValueError):
    """A validation cannot be planned against the input."""


@dataclass(frozen=True)
class RuleCheck:
    """One bound (field, rule) pair."""

    label: str
    rule: str
    sql: str

    @property
    def message(self) -> str:
        return f"{self.label}: error validation {self.rule}"

    @cached_property
    def verdict(self) -> Column:
        """The parsed verdict, built once and shared by every output."""
        return F.expr(self.sql)

    @property
    def windowed(self) -> bool:
        return bool(_WINDOWED.search(self.sql))

    @property
    def gathers(self) -> bool:
        """Whether the rule compares a row with others, which moves rows between tasks."""
        return self.windowed or bool(_SUBQUERY.search(self.sql))


def _as_fields(value: Any) -> str | list[str]:
    if isinstance(value, (list, tuple)):
        return [str(v) for v in value]
    return str(value)


def _rule_items(rules: Iterable[Any]) -> list[tuple[str, str | None]]:
    items = []
    for r in rules:
        if isinstance(r, str):
            items.append((r, None))
        elif isinstance(r, Mapping):
            extra = r.get("additional")
            items.append((r["rule"], None if extra is None else str(extra)))
        else:
            raise ValidationError(f"a rule is a name or {{rule, additional}}, not {r!r}")
    return items


def plan_step(
    df: DataFrame,
    validations: Sequence[Mapping[str, Any]],
    catalog: Catalog | None = None,
    run_ts: _dt.datetime | None = None,
) -> list[RuleCheck]:
    """Bind one step's checks against ``df``.

    ``validations`` is the spec's list of ``{"field": ..., "validations":
    [rule, ...]}``.  ``field`` is SQL text (a column, a dotted struct path or
    an expression) or a list of them for multi-field rules.  A rule is a name
    or ``{"rule": name, "additional": text}``.  A (field, rule) pair declared
    twice is kept once, at its first position.  Unknown rules, wrong field
    counts, non-boolean rules and text rules on arrays, maps or structs are
    refused here, before any data is read.
    """
    catalog = catalog or Catalog()
    checks: list[RuleCheck] = []
    seen: set[tuple[str, str, str | None]] = set()
    atomic_fields: list[tuple[str, str]] = []
    for v in validations:
        fields = _as_fields(v["field"])
        label = field_label(fields)
        for rule, extra in _rule_items(v.get("validations", [])):
            key = (label, rule, extra)
            if key in seen:
                continue
            seen.add(key)
            entry = catalog[rule]
            sql = catalog.bind(rule, fields, extra, run_ts)
            if entry.atomic_only:
                for f in [fields] if isinstance(fields, str) else fields:
                    atomic_fields.append((f, rule))
            checks.append(RuleCheck(label, rule, sql))
    if atomic_fields:
        types = df.select(*[F.expr(f) for f, _ in atomic_fields]).schema.fields
        for (f, rule), t in zip(atomic_fields, types):
            if isinstance(t.dataType, (ArrayType, MapType, StructType)):
                raise ValidationError(
                    f"rule '{rule}' judges text and cannot take '{f}' of type {t.dataType.simpleString()}"
                )
    if len(checks) > WIDE_VALIDATION:
        _warn_if_huge_methods_run_interpreted(df, len(checks))
    if checks:
        types = df.select(*[c.verdict for c in checks]).schema.fields
        for c, t in zip(checks, types):
            if not isinstance(t.dataType, BooleanType):
                raise ValidationError(f"rule '{c.rule}' on '{c.label}' is {t.dataType.simpleString()}, not boolean")
    return checks


def _warn_if_huge_methods_run_interpreted(df: DataFrame, n: int) -> None:
    limit = df.sparkSession.conf.get("spark.sql.codegen.hugeMethodLimit", "65535")
    if int(limit) > 8000:
        log.warning(
            "validation with %d checks: set spark.sql.codegen.hugeMethodLimit=8000 so that Spark splits "
            "its generated code into methods the JVM compiles (several times faster on HotSpot)",
            n,
        )


def _all(cols: Sequence[Column]) -> Column:
    """AND of the columns as a balanced tree: the same predicate, but shallow
    enough that analysing hundreds of rules stays quick."""
    if not cols:
        return F.lit(True)
    level = list(cols)
    while len(level) > 1:
        level = [level[i] & level[i + 1] if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
    return level[0]


def _accept_condition(checks: Sequence[RuleCheck]) -> Column:
    """Filter condition that keeps rows whose verdicts are all TRUE.

    Up to WIDE_VALIDATION verdicts form a plain conjunction, so simple rules
    reach the scan as pushed filters.  Spark splits a filter into conjuncts
    and rebuilds them one inside the other, so thousands of conjuncts would
    nest too deep for its optimizer; the remaining verdicts are therefore
    combined by one flat ``least`` over verdicts coalesced to FALSE.
    """
    head = [c.verdict for c in checks[:WIDE_VALIDATION]]
    rest = [f"coalesce(({c.sql}), false)" for c in checks[WIDE_VALIDATION:]]
    cond = _all(head)
    if len(rest) == 1:
        cond = cond & F.expr(rest[0])
    elif rest:
        cond = cond & F.expr(f"least({', '.join(rest)})")
    return cond


def _passed(checks: Sequence[RuleCheck]) -> Column:
    """TRUE when every check is TRUE; never NULL."""
    if not checks:
        return F.lit(True)
    return F.expr(f"coalesce({_balanced_and([f'({c.sql})' for c in checks])}, false)")


def _balanced_and(terms: Sequence[str]) -> str:
    """SQL AND of the terms, nested as a balanced tree (shallow for Spark)."""
    level = list(terms)
    while len(level) > 1:
        level = [f"({level[i]} AND {level[i + 1]})" if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
    return level[0]


def _sql_string(text: str) -> str:
    """A Spark SQL string literal holding ``text`` (backslash escapes)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def error_list(checks: Sequence[RuleCheck]) -> Column:
    """Messages of the failing checks, in declared order.

    The expression is written as SQL text and parsed once: building it from
    Column objects costs several calls into the JVM per check, which
    dominates planning for wide rule sets."""
    if not checks:
        return F.array().cast("array<string>")
    # one rule with two arguments gives the same message twice
    once = F.array_distinct if len({c.message for c in checks}) < len(checks) else (lambda messages: messages)
    session = SparkSession.getActiveSession()
    if session is not None and session.conf.get("spark.sql.parser.escapedStringLiterals", "false") == "true":
        parts = [F.when(F.coalesce(c.verdict, F.lit(False)), F.lit("")).otherwise(F.lit(c.message)) for c in checks]
        return once(F.array_remove(F.array(*parts), ""))
    items = ", ".join(f"CASE WHEN coalesce(({c.sql}), false) THEN '' ELSE {_sql_string(c.message)} END" for c in checks)
    return once(F.expr(f"array_remove(array({items}), '')"))


def _lifted(df: DataFrame, steps: Sequence[Sequence[RuleCheck]]) -> tuple[DataFrame, list[list[RuleCheck]]]:
    """Columns for the values over groups that the checks use, and the checks
    reading them.  Windows and subqueries that stay in a check become columns as
    well, so that each is evaluated once."""
    values: dict[GroupValue, str] = {}
    lifted = [[replace(c, sql=lift(c.sql, values)) for c in step] for step in steps]
    df = with_group_values(df, values)
    left = [c for step in lifted for c in step if c.gathers]
    named = {c: f"__window{i}" for i, c in enumerate(left)}
    df = df.select("*", *(F.expr(c.sql).alias(n) for c, n in named.items()))
    return df, [[replace(c, sql=f"`{named[c]}`") if c in named else c for c in step] for step in lifted]


def taken_names(df: DataFrame, names: Sequence[str]) -> list[str]:
    """The names that df's columns already have, as the session compares them."""
    exact = df.sparkSession.conf.get("spark.sql.caseSensitive", "false") == "true"
    fold = str if exact else str.lower
    held = {fold(c) for c in df.columns}
    return [n for n in names if fold(n) in held]


@dataclass
class Validation:
    """A planned, possibly staged, validation of one input.

    ``judged`` may hold a stored copy of ``judgement()``, from which both outputs
    are then cut."""

    df: DataFrame
    steps: list[list[RuleCheck]]
    step_numbers: list[int] = field(default_factory=list)
    judged: DataFrame | None = None

    def __post_init__(self) -> None:
        if not self.step_numbers:
            self.step_numbers = list(range(1, len(self.steps) + 1))

    @property
    def checks(self) -> list[RuleCheck]:
        return [c for s in self.steps for c in s]

    @property
    def windowed(self) -> bool:
        return any(c.windowed for c in self.checks)

    @property
    def gathers(self) -> bool:
        return any(c.gathers for c in self.checks)

    # --- row-level annotations -------------------------------------------
    def _failed_step(self) -> Column:
        branches = None
        for n, step in zip(self.step_numbers, self.steps):
            cond = ~_passed(step)
            branches = F.when(cond, F.lit(n)) if branches is None else branches.when(cond, F.lit(n))
        return branches if branches is not None else F.lit(None).cast("int")

    def _errors(self, failed: Column) -> Column:
        if len(self.steps) == 1:
            return error_list(self.steps[0])
        out = None
        for n, step in zip(self.step_numbers, self.steps):
            cond = failed == F.lit(n)
            out = F.when(cond, error_list(step)) if out is None else out.when(cond, error_list(step))
        empty = F.array().cast("array<string>")
        return out.otherwise(empty) if out is not None else empty

    def annotated(self, failed_col: str = "failed_step", errors_col: str = "errors") -> DataFrame:
        """Every input row with the number of the step that rejected it
        (NULL when accepted) and its messages (empty when accepted)."""
        if self.windowed and len(self.steps) > 1:
            return self._annotated_chained(failed_col, errors_col)
        if self.gathers:
            df, steps = _lifted(self.df, self.steps)
            own = [F.col(f"`{c}`") for c in self.df.columns]
            return Validation(df, steps, self.step_numbers).annotated(failed_col, errors_col).select(*own, failed_col, errors_col)
        failed = self._failed_step().cast("int")
        return self.df.select("*", failed.alias(failed_col), self._errors(failed).alias(errors_col))

    def _annotated_chained(self, failed_col: str, errors_col: str) -> DataFrame:
        current = self.df
        parts = []
        own = [F.col(f"`{c}`") for c in self.df.columns]
        for n, step in zip(self.step_numbers, self.steps):
            df, (lifted,) = _lifted(current, [step])
            marked = df.withColumn("__passed", _passed(lifted))
            failed = marked.filter(~F.col("__passed"))
            parts.append(failed.select(*own, F.lit(n).cast("int").alias(failed_col), error_list(lifted).alias(errors_col)))
            current = marked.filter(F.col("__passed")).select(*own)
        parts.append(
            current.withColumn(failed_col, F.lit(None).cast("int")).withColumn(
                errors_col, F.array().cast("array<string>")
            )
        )
        return reduce(DataFrame.unionByName, parts)

    def judgement(self) -> DataFrame:
        """Every input row with its verdict, under names of its own."""
        return self.annotated("__failed", "__errors")

    # --- the two outputs ---------------------------------------------------
    def accepted(self) -> DataFrame:
        """Rows passing every check, in the input's own schema."""
        if self.windowed or self.judged is not None:
            marked = self.judged if self.judged is not None else self.judgement()
            return marked.filter(F.col("__failed").isNull()).drop("__failed", "__errors")
        return self.df.filter(_accept_condition(self.checks))

    def rejected(
        self,
        run_ts: _dt.datetime | Column | None = None,
        dt_col: str = DEFAULT_DT,
        errors_col: str = DEFAULT_ERRORS,
    ) -> DataFrame:
        """Rows failing a check, once each: input columns, the run time and
        the messages of the step that rejected them."""
        clash = taken_names(self.df, [dt_col, errors_col])
        if clash:
            raise ValidationError(
                f"input already has column(s) {clash}; rename the quarantine's audit columns"
            )
        ts = run_ts if isinstance(run_ts, Column) else (F.lit(run_ts) if run_ts is not None else F.current_timestamp())
        cols = [F.col(f"`{c}`") for c in self.df.columns]
        if self.windowed or self.judged is not None:
            marked = self.judged if self.judged is not None else self.judgement()
            return marked.filter(F.col("__failed").isNotNull()).select(
                *cols, ts.alias(dt_col), F.col("__errors").alias(errors_col)
            )
        failed = self._failed_step()
        return self.df.filter(failed.isNotNull()).select(*cols, ts.alias(dt_col), self._errors(failed).alias(errors_col))

    def outcomes(self, outcome_col: str = "outcome", failed_col: str = "failed_step", errors_col: str = "errors") -> DataFrame:
        """Every input row with 'ok' or 'ko', the rejecting step and the
        messages: the per-row view both outputs are cut from."""
        a = self.annotated(failed_col, errors_col)
        return a.withColumn(
            outcome_col, F.when(F.col(failed_col).isNull(), F.lit("ok")).otherwise(F.lit("ko"))
        )


def plan(
    df: DataFrame,
    steps: Sequence[Sequence[Mapping[str, Any]]] | Sequence[Mapping[str, Any]],
    catalog: Catalog | None = None,
    run_ts: _dt.datetime | None = None,
    step_numbers: Sequence[int] | None = None,
) -> Validation:
    """Plan a validation.  ``steps`` is one step's list of
    ``{field, validations}`` or a list of such lists for staged validation."""
    if steps and isinstance(steps[0], Mapping):
        steps = [steps]  # a single step
    planned = [plan_step(df, s, catalog, run_ts) for s in steps]
    return Validation(df, planned, list(step_numbers) if step_numbers else [])


def split(
    df: DataFrame,
    validations: Sequence[Mapping[str, Any]] | Sequence[Sequence[Mapping[str, Any]]],
    catalog: Catalog | None = None,
    run_ts: _dt.datetime | None = None,
    dt_col: str = DEFAULT_DT,
    errors_col: str = DEFAULT_ERRORS,
) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) for one input."""
    v = plan(df, validations, catalog, run_ts)
    return v.accepted(), v.rejected(run_ts, dt_col, errors_col)


def rules_from_fields(field_text: str) -> str | list[str]:
    """Field text as stored in rule tables: one expression, or several
    separated by top-level commas for a multi-field rule."""
    parts = split_fields(field_text)
    if not parts:
        raise CatalogError("empty field text")
    return parts[0] if len(parts) == 1 else parts
